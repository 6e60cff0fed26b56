"""Point-of-sale line set and the analytics built directly on it.

``pos_sales_lines`` is the clean input of every POS job: one row per
distinct ticket line that has a header, joined to the header's current
version, its store and the product category, with business dates under the
05:00 cut-off.

Plan shape: copies of a line are removed by an aggregate whose partial step
runs map-side, so even a line repeated across a third of the input leaves
at most one row per input partition before the shuffle. The join to the
current headers (aggregated by ``id``, also map-side first) then
hash-partitions the distinct lines by ``order_id``, and every later
per-ticket step reuses that partitioning; AQE may split a hot ticket's
partition in that join. Store and product are fixed-size dimensions,
joined by broadcast when Spark's size estimate allows it and by
sort-merge otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import business_date, business_hour, iso_weekday, month_start
from ..functions.numeric import money, qty
from ..operators.versions import latest_version, state_rank
from ..sources import read_source

POS_ORDER_COLUMNS = ["id", "name", "config_id", "user_id", "partner_id", "state",
                     "date_order", "create_date", "write_date"]


def current_headers(spark: SparkSession, root: str,
                    keep: Sequence[str] = POS_ORDER_COLUMNS) -> DataFrame:
    """Current version of each ticket header: greatest ``write_date``, then the
    later state in the ticket life cycle."""
    orders = read_source(spark, root, "pos_order")
    return latest_version(orders, "id", keep, [F.col("write_date"), state_rank(F.col("state"))])


def pos_order_current(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every POS ticket header, with the number of distinct
    versions seen for it.

    The merge form, which folds later batches into a stored table, is
    :func:`cuadre.plans.pos_merge.merge_pos_orders`.
    """
    from .pos_merge import current_from_versions

    orders = read_source(spark, root, "pos_order")
    return current_from_versions(orders.dropDuplicates())


def pos_lines(spark: SparkSession, root: str, line_filter=None,
              header_cols: Sequence[str] = ("state", "config_id", "create_date")) -> DataFrame:
    """Distinct POS lines joined to their current header, store and product.

    ``line_filter`` is an optional predicate on the raw line columns (for
    example literal ``create_date`` bounds), applied before the shuffle so it
    reaches the Parquet scan.
    """
    lines = read_source(spark, root, "pos_order_line")
    if line_filter is not None:
        lines = lines.where(line_filter)
    lines = lines.dropDuplicates(["order_id", "id"])
    keep = ["id", *dict.fromkeys(["state", "config_id", *header_cols])]
    headers = current_headers(spark, root, keep)
    hdr = headers.select(F.col("id").alias("order_id"),
                         *[F.col(c).alias(f"h_{c}") for c in keep if c != "id"])
    config = read_source(spark, root, "pos_config").select(
        F.col("id").alias("h_config_id"), "market", F.col("id").alias("store_id"),
        F.col("name").alias("store_name"), F.col("kind").alias("store_kind"),
        F.col("code").alias("store_code"))
    product = read_source(spark, root, "product").select(
        F.col("id").alias("product_id"), "categ_name")
    return (lines.join(hdr, "order_id")
            .join(config, "h_config_id", "left")
            .join(product, "product_id", "left")
            .withColumn("line_business_date", business_date(F.col("create_date")))
            .withColumn("header_business_date", business_date(F.col("h_create_date")))
            .withColumnRenamed("h_state", "state")
            .withColumnRenamed("create_uid", "seller_id"))


PSL_COLUMNS = ["line_id", "order_id", "market", "store_id", "store_name", "seller_id", "state",
               "line_business_date", "header_business_date", "product_id", "categ_name",
               "qty", "price_subtotal"]


def pos_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean POS line set of all markets (one row per distinct line id)."""
    return pos_lines(spark, root).select(F.col("id").alias("line_id"), *PSL_COLUMNS[1:])


def _dated(df: DataFrame, basis: str) -> DataFrame:
    col = {"line": "line_business_date", "header": "header_business_date"}[basis]
    return df.withColumn("d", F.col(col))


def store_business_day_sales(spark: SparkSession, root: str, basis: str = "line",
                             states: Sequence[str] | None = None) -> DataFrame:
    """Sales, lines and distinct tickets per POS store and business day."""
    lines = _dated(pos_lines(spark, root), basis)
    if states:
        lines = lines.where(F.col("state").isin(list(states)))
    return (lines.groupBy("market", "store_id", F.col("d").alias("business_date"))
            .agg(money(F.sum("price_subtotal")).alias("sales"),
                 F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("tickets")))


def ticket_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per POS ticket: lines, rounded units, amount and its business days."""
    lines = pos_lines(spark, root, header_cols=("state", "config_id", "create_date", "user_id"))
    return (lines.groupBy("order_id")
            .agg(F.first("market").alias("market"), F.first("store_id").alias("store_id"),
                 F.first("h_user_id").alias("seller_id"), F.first("state").alias("state"),
                 F.count(F.lit(1)).alias("lines"),
                 F.round(F.sum("qty"), 2).cast("decimal(18,2)").alias("units"),
                 money(F.sum("price_subtotal")).alias("amount"),
                 F.min("line_business_date").alias("first_day"),
                 F.max("line_business_date").alias("last_day"),
                 F.first("header_business_date").alias("header_day"))
            .withColumn("spans_days", F.col("first_day") != F.col("last_day")))


def hourly_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of each POS store's sales by hour of the business day."""
    lines = pos_lines(spark, root).withColumn("business_hour", business_hour(F.col("create_date")))
    per_hour = (lines.groupBy("market", "store_id", "business_hour")
                .agg(money(F.sum("price_subtotal")).alias("sales"), F.count(F.lit(1)).alias("lines")))
    total = F.sum("sales").over(Window.partitionBy("market", "store_id"))
    return per_hour.withColumn(
        "share", F.when(total != 0, F.col("sales").cast("double") / total.cast("double")))


def weekday_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Average invoiced POS sales per store for each ISO weekday."""
    lines = pos_lines(spark, root).where(F.col("state") == "invoiced")
    return (lines.groupBy("market", "store_id", iso_weekday(F.col("line_business_date")).alias("weekday"))
            .agg(money(F.sum("price_subtotal")).alias("sales"),
                 F.count_distinct("order_id").alias("tickets"),
                 F.count_distinct("line_business_date").cast("int").alias("days"))
            .withColumn("avg_daily_sales",
                        F.round(F.col("sales") / F.col("days"), 2).cast("decimal(18,2)")))


def category_sales_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly invoiced POS sales and units per market and product category,
    with each category's share of the market's month."""
    lines = pos_lines(spark, root).where(F.col("state") == "invoiced")
    per_cat = (lines.groupBy("market", month_start(F.col("line_business_date")).alias("month"), "categ_name")
               .agg(money(F.sum("price_subtotal")).alias("sales"), qty(F.sum("qty")).alias("units"),
                    F.count(F.lit(1)).alias("lines")))
    total = F.sum("sales").over(Window.partitionBy("market", "month"))
    return per_cat.withColumn("share", F.when(total != 0, F.col("sales").cast("double") / total.cast("double")))


def returns_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly POS returns per store and their share of gross sales."""
    lines = pos_lines(spark, root).where(F.col("state") != "cancel")
    ret = F.col("qty") < 0
    out = (lines.groupBy("market", "store_id", month_start(F.col("line_business_date")).alias("month"))
           .agg(F.count(F.when(ret, 1)).alias("return_lines"),
                qty(F.coalesce(-F.sum(F.when(ret, F.col("qty"))), F.lit(0))).alias("return_units"),
                money(F.coalesce(-F.sum(F.when(ret, F.col("price_subtotal"))), F.lit(0))).alias("return_amount"),
                money(F.coalesce(F.sum(F.when(~ret, F.col("price_subtotal"))), F.lit(0))).alias("gross_sales")))
    return out.withColumn("return_rate", F.when(F.col("gross_sales") != 0,
                                                F.col("return_amount").cast("double") / F.col("gross_sales").cast("double")))
