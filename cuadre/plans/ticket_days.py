"""Ticket-days: the sums that all POS store reports are made of.

One row holds what a ticket sold on one business day for one seller: amount, units under
each rule for merchandise, and number of lines. Ten reports of five markets start from
these rows, so a backfill computes them once. They can also be kept as a table, in which
only the months of tickets that changed are written again.

Guatemala and Honduras date a ticket by its header, the other markets by its lines. For
a range of days, the ids of tickets with a line or a header version in the range are
found first, from scans with literal date bounds. Only headers and lines of those ids go
on to the joins. Many lines meet ids and headers in tasks of a bounded number of lines:
repetitive rows shrink so much in a shuffle that its size says little about their memory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import business_date, month_start
from ..functions.numeric import qty
from ..operators.periods import date_in_windows, ts_in_windows
from ..operators.versions import latest_version, state_rank
from ..session import materialize
from ..sources import read_source
from ..sources.sinks import LARGE_FILE, write_partitions
from .report_base import nonmerch_contains, nonmerch_exact

#: Markets whose reports date a sale by the ticket's header.
BY_HEADER = ["GT", "HN"]
KEYS = ["market", "d", "store_id", "seller_id", "order_id", "state"]
#: Units of all products, without the exact non-merchandise names, and without names that contain such a word.
UNITS = ["units_all", "units_exact", "units_words"]
COLUMNS = [*KEYS, "sales", *UNITS, "lines"]
#: Lines that one task joins with ids or headers.
LINES_PER_TASK = 200_000


def _spread(rows: DataFrame, n_lines: int) -> DataFrame:
    """``rows`` dealt by ticket to as many tasks as ``n_lines`` lines need."""
    tasks = -(-n_lines // LINES_PER_TASK)
    return rows.repartition(tasks, "order_id") if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows


def _sums(spark: SparkSession, root: str, lines: DataFrame, orders: DataFrame, markets: Sequence[str] | None,
          n_lines: int) -> DataFrame:
    """Ticket-days of some raw lines, about ``n_lines``, and header versions."""
    stores = read_source(spark, root, "pos_config").select(F.col("id").alias("store_id"), "market").where("market is not null")
    if markets is not None:
        stores = stores.where(F.col("market").isin(list(markets)))
    headers = latest_version(orders, "id", ["config_id", "state", "create_date"], [F.col("write_date"), state_rank(F.col("state"))])
    headers = headers.select(F.col("id").alias("order_id"), F.col("config_id").alias("store_id"), "state",
                             business_date(F.col("create_date")).alias("header_day")).join(stores, "store_id")
    product = read_source(spark, root, "product").select(F.col("id").alias("product_id"), "categ_name")
    units = F.col("qty")
    sold = (lines.dropDuplicates(["order_id", "id"])
            .select("order_id", "product_id", "create_date", "qty", "price_subtotal", F.col("create_uid").alias("seller_id")))
    sold = (_spread(sold, n_lines).join(_spread(headers, n_lines), "order_id").join(product, "product_id", "left")
            .withColumn("d", F.when(F.col("market").isin(BY_HEADER), F.col("header_day")).otherwise(business_date(F.col("create_date")))))
    return sold.groupBy(*KEYS).agg(
        F.sum("price_subtotal").cast("decimal(18,2)").alias("sales"), qty(F.sum(units)).alias("units_all"),
        qty(F.sum(F.when(nonmerch_exact(F.col("categ_name")), F.lit(0)).otherwise(units))).alias("units_exact"),
        qty(F.sum(F.when(nonmerch_contains(F.col("categ_name")), F.lit(0)).otherwise(units))).alias("units_words"),
        F.count("*").alias("lines"))


def ticket_days(spark: SparkSession, root: str, windows: Sequence[tuple[dt.date, dt.date]] | None = None,
                markets: Sequence[str] | None = None) -> DataFrame:
    """Ticket-days of ``markets`` (default all) whose business day lies in ``windows``
    (inclusive ranges of dates, default all)."""
    lines, orders = read_source(spark, root, "pos_order_line"), read_source(spark, root, "pos_order")
    if windows is None:
        return _sums(spark, root, lines, orders, markets, lines.count())
    inside = ts_in_windows(F.col("create_date"), windows)
    by_line = markets is None or any(m not in BY_HEADER for m in markets)
    by_header = markets is None or any(m in BY_HEADER for m in markets)
    asked = []
    if by_line:
        asked.append(lines.where(inside).select(F.col("order_id").alias("id")))
    if by_header:
        asked.append(orders.where(inside).select("id"))
    ids = asked[0] if len(asked) == 1 else asked[0].union(asked[1])
    ids = ids.distinct()
    n_lines = lines.where(inside).count()
    if by_header:
        own = _spread(ids.withColumnRenamed("id", "order_id"), n_lines)
        lines = _spread(lines, n_lines).join(own, "order_id", "left_semi")
    else:
        lines = lines.where(inside)
    found = _sums(spark, root, lines, orders.join(ids, "id", "left_semi"), markets, n_lines)
    return found.where(date_in_windows(F.col("d"), windows))


def store_ticket_days(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Write the ticket-days of all markets and dates to the table at ``path``."""
    _write(ticket_days(spark, root), path)
    return read_ticket_days(spark, path)


def read_ticket_days(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).where("lines > 0").select(*COLUMNS)


def _write(rows: DataFrame, path: str) -> None:
    write_partitions(rows.select(*COLUMNS, month_start("d").alias("month")), path, ["market", "month"], rows_per_file=LARGE_FILE)


def refresh_ticket_days(spark: SparkSession, root: str, path: str, since: dt.datetime) -> DataFrame:
    """Take tickets with a header version or line written after ``since`` into the table.

    Their rows are computed anew from the sources. Only months that hold such a ticket,
    before or after, are written again. Where a ticket has left a month, a row
    without lines stays, so that a month left empty is replaced too; readers skip it.
    """
    moment = F.lit(since).cast("timestamp_ntz")
    lines, orders = read_source(spark, root, "pos_order_line"), read_source(spark, root, "pos_order")
    changed = materialize(orders.where(F.col("write_date") > moment).select("id")
                          .union(lines.where(F.col("create_date") > moment).select("order_id")).distinct(), "changed")
    own = changed.withColumnRenamed("id", "order_id")
    lines = lines.join(own, "order_id", "left_semi")
    fresh = _sums(spark, root, lines, orders.join(changed, "id", "left_semi"), None, lines.count())
    stored = spark.read.parquet(path).select(*COLUMNS, "month")
    before = stored.join(own, "order_id", "left_semi")
    left = before.select(*KEYS, *[F.lit(0).cast(stored.schema[c].dataType).alias(c) for c in COLUMNS if c not in KEYS], "month")
    new = materialize(fresh.withColumn("month", month_start("d")).select(*left.columns).unionByName(left), "fresh")
    months = new.select("market", "month").distinct()
    kept = stored.join(months, ["market", "month"], "left_semi").join(own, "order_id", "left_anti")
    _write(materialize(kept.select(*COLUMNS).unionByName(new.select(*COLUMNS)), "months"), path)
    return read_ticket_days(spark, path)
