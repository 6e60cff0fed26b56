"""One canonical, signed sales-line table from every market source.

Columns: ``market, business_date, source, ticket_id, seller_id, unit_code,
store, category, state, amount decimal(18,2), quantity decimal(18,3),
currency``. Returns, credit notes and voids carry negative amounts; each
source keeps its own business-date rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import money, qty
from ..sources import read_source
from .flat_till import flat_invoices
from .ledger import CREDIT_NOTE, INVOICE, MANUAL, channel_label, journal_lines, ledger_lines, net_of_percent, \
    on_revenue_account, unit_names
from .orders import order_lines
from .pos import pos_lines

CANONICAL = [("market", "string"), ("business_date", "date"), ("source", "string"), ("ticket_id", "string"),
             ("seller_id", "bigint"), ("unit_code", "string"), ("store", "string"), ("category", "string"),
             ("state", "string"), ("amount", "decimal(18,2)"), ("quantity", "decimal(18,3)"),
             ("currency", "string")]


def _conform(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in CANONICAL if n != "currency"])


def canonical_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    pos = _conform(pos_lines(spark, root).select(
        "market", F.col("line_business_date").alias("business_date"), F.lit("pos").alias("source"),
        F.col("order_id").cast("string").alias("ticket_id"), "seller_id", F.col("store_code").alias("unit_code"),
        F.col("store_name").alias("store"), F.col("categ_name").alias("category"), "state",
        F.col("price_subtotal").alias("amount"), F.col("qty").alias("quantity")))
    orders = _conform(order_lines(spark, root).select(
        F.lit("GT").alias("market"), "business_date", F.lit("order").alias("source"),
        F.col("order_id").cast("string").alias("ticket_id"), "seller_id", F.lit(None).alias("unit_code"),
        F.col("business_unit").alias("store"), F.col("categ_name").alias("category"), "state",
        F.col("amount_local").alias("amount"), F.col("qty_invoiced").alias("quantity")))
    names = unit_names(spark, root)
    sign = F.when(F.col("obj_type") == CREDIT_NOTE, F.lit(-1)).otherwise(F.lit(1))
    docs = (ledger_lines(spark, root)
            .where(F.col("obj_type").isin(INVOICE, CREDIT_NOTE) & on_revenue_account(F.col("market"), F.col("acct_code")))
            .withColumnRenamed("ocrcode", "unit").join(names, ["market", "unit"], "left"))
    label, _ = channel_label(F.col("market"), F.col("unit"), F.col("name"))
    ledger = _conform(docs.select(
        "market", F.col("doc_date").alias("business_date"), F.lit("ledger").alias("source"),
        F.concat_ws("-", "obj_type", F.col("doc_entry").cast("string")).alias("ticket_id"),
        F.lit(None).alias("seller_id"), F.col("unit").alias("unit_code"), label.alias("store"),
        F.col("acct_code").alias("category"), F.lit(None).alias("state"),
        (net_of_percent(F.col("line_total"), F.col("disc_prcnt")) * sign).alias("amount"),
        (F.col("quantity") * sign).alias("quantity")))
    manual = (journal_lines(spark, root)
              .where((F.col("trans_type") == MANUAL) & on_revenue_account(F.col("market"), F.col("account")))
              .withColumnRenamed("profit_code", "unit").join(names, ["market", "unit"], "left"))
    label, _ = channel_label(F.col("market"), F.col("unit"), F.col("name"))
    journal = _conform(manual.select(
        "market", F.col("ref_date").alias("business_date"), F.lit("journal").alias("source"),
        F.concat_ws("-", F.lit("30"), F.col("trans_id").cast("string")).alias("ticket_id"),
        F.col("created_by").alias("seller_id"), F.col("unit").alias("unit_code"), label.alias("store"),
        F.col("account").alias("category"), F.lit(None).alias("state"),
        (F.col("credit") - F.col("debit")).alias("amount"), F.lit(0).alias("quantity")))
    flat = _conform(flat_invoices(spark, root).select(
        F.lit("PE").alias("market"), F.to_date("document_date").alias("business_date"), F.lit("flat").alias("source"),
        F.col("number").alias("ticket_id"), F.lit(None).alias("seller_id"), F.lit(None).alias("unit_code"),
        F.col("store_name").alias("store"), F.col("store_departament").alias("category"),
        F.lit(None).alias("state"), F.col("total_price").alias("amount"), F.col("total_quantity").alias("quantity")))
    ve = read_source(spark, root, "pos_config").where(F.col("market") == "VE").select(
        F.col("code").alias("c_localidad"), F.col("name").alias("store"))
    till = _conform(read_source(spark, root, "till_txn").join(ve, "c_localidad", "left").select(
        F.lit("VE").alias("market"), F.to_date("f_fecha").alias("business_date"), F.lit("till").alias("source"),
        F.col("id").cast("string").alias("ticket_id"), F.lit(None).alias("seller_id"),
        F.col("c_localidad").alias("unit_code"), "store", F.lit(None).alias("category"),
        F.col("c_concepto").alias("state"), F.col("total").alias("amount"), F.col("cantidad").alias("quantity")))
    out = pos
    for part in (orders, ledger, journal, flat, till):
        out = out.unionByName(part)
    currency = read_source(spark, root, "pos_config").groupBy("market").agg(F.first("currency").alias("currency"))
    return (out.join(F.broadcast(currency), "market", "left")
            .select(*[F.col(n) for n, _ in CANONICAL]).withColumn("amount", money(F.col("amount")))
            .withColumn("quantity", qty(F.col("quantity"))))
