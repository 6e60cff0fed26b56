"""Guatemala sales orders: lines in local currency and the invoicing backlog.

Order lines are invoiced in GTQ or USD; a USD line becomes local at its
order's own rate (USD per GTQ). The order header, seller and product are
small next to the lines and are joined by key; the lines are never
shuffled more than once per job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import business_date, month_start
from ..functions.numeric import money
from ..operators.periods import ts_in_windows
from ..sources import read_source
from .report_base import nonmerch_contains

ORDER_LINE_COLUMNS = ["line_id", "order_id", "seller_id", "business_unit", "state", "business_date",
                      "categ_name", "qty_invoiced", "amount_local", "units_merch"]


def to_local(amount, currency, rate):
    """USD amounts divided by the order's rate (NULL without a usable rate);
    other or missing currencies are already local."""
    usd = F.round(F.try_divide(amount, F.when(rate != 0, rate)), 2)
    return money(F.when(currency == "USD", usd).otherwise(amount))


def order_lines(spark: SparkSession, root: str, windows=None) -> DataFrame:
    """Order lines with header, seller label and category (all columns), for orders
    of some business dates."""
    lines = read_source(spark, root, "sale_order_line")
    orders = read_source(spark, root, "sale_order").where(ts_in_windows(F.col("date_order"), windows)).select(
        F.col("id").alias("order_id"), F.col("create_uid").alias("seller_id"), "date_order",
        "state", "currency_rate")
    users = read_source(spark, root, "app_user").select(F.col("id").alias("seller_id"), "business_unit")
    product = read_source(spark, root, "product").select(F.col("id").alias("product_id"), "categ_name")
    out = (lines.join(orders, "order_id").join(product, "product_id")
           .join(users, "seller_id", "left"))
    return (out.withColumn("line_id", F.col("id"))
            .withColumn("business_date", business_date(F.col("date_order")))
            .withColumn("amount_local", to_local(F.col("untaxed_amount_invoiced"), F.col("currency_code"),
                                                 F.col("currency_rate")))
            .withColumn("units_merch", F.when(nonmerch_contains(F.col("categ_name")), F.lit(0))
                        .otherwise(F.col("qty_invoiced")).cast("decimal(18,3)")))


def order_lines_local(spark: SparkSession, root: str) -> DataFrame:
    """Guatemala order lines with USD lines in local currency, by business day."""
    return order_lines(spark, root).select(*ORDER_LINE_COLUMNS)


def order_invoicing_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Confirmed orders per business unit and month: ordered against invoiced."""
    lines = order_lines(spark, root).where(F.col("state").isin("sale", "done"))
    ordered = to_local(F.col("price_subtotal"), F.col("currency_code"), F.col("currency_rate"))
    out = (lines.groupBy(month_start(F.col("business_date")).alias("month"), "business_unit")
           .agg(money(F.coalesce(F.sum(ordered), F.lit(0))).alias("ordered"),
                money(F.coalesce(F.sum("amount_local"), F.lit(0))).alias("invoiced"),
                F.count(F.lit(1)).alias("lines"),
                F.count(F.when(F.col("invoice_status") == "to invoice", 1)).alias("lines_to_invoice"),
                F.count(F.when(ordered.isNull(), 1)).alias("lines_no_rate")))
    return out.select("month", "business_unit", "ordered", "invoiced",
                      money(F.col("ordered") - F.col("invoiced")).alias("open"),
                      "lines", "lines_to_invoice", "lines_no_rate")
