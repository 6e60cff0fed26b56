"""Structured Streaming jobs that keep daily totals and the latest FX rates
current as source files land.

Progress is kept in a checkpoint folder, so a stopped job resumes where it
left off. Micro-batch writes are keyed by the batch id and replace on
replay, so a batch re-executed after a failure is neither lost nor counted
twice. ``trigger(availableNow=True)`` processes everything that has landed
and stops, which is how a scheduled run drives them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import business_date
from ..functions.numeric import money, qty
from ..session import scratch_path
from ..sources import SCHEMAS, read_source, source_path
from ..sources.files import exists, is_folder
from ..sources.fx_feed import parse_fx_payloads, quarantined_fx_payloads
from ..sources.sinks import write_partitions
from ..plans.pos import current_headers


STORED_LINES = ("line_id bigint, order_id bigint, market string, store_id bigint, price_subtotal decimal(18,2), "
                "business_date date, batch_id bigint")
DAY_TOTALS = ("market string, store_id bigint, sales decimal(18,2), lines bigint, tickets bigint, "
              "business_date date")
TILL_PARTIALS = ("store string, date date, id bigint, sales decimal(28,2), units decimal(28,3), rows bigint, "
                 "batch_id bigint")


def source_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A source read as a stream of files, with its declared schema.

    ``<root>/<name>.parquet`` may be a folder that files land in, or a
    single file (then its folder is watched for that name only).
    """
    path = source_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if is_folder(spark, path):
        return reader.parquet(path)
    folder, _, file = path.rpartition("/")
    return reader.option("pathGlobFilter", file).parquet(folder or "/")


def _state_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A state table, empty while no batch has written rows."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _run(query_builder, checkpoint: str):
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def stream_pos_day_totals(spark: SparkSession, root: str, state_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Per-store business-day POS totals kept current as line files land.

    Each batch's distinct lines with a known header are stored by business
    date and batch id; the totals of the dates a batch touches are then
    recomputed from all stored lines of those dates (a line delivered twice
    counts once) and replaced in place in the totals table.
    """
    state = state_dir or scratch_path(spark, "stream_pos_day_totals")
    lines_path, totals_path = os.path.join(state, "lines"), os.path.join(state, "totals")
    headers = current_headers(spark, root, ["id", "config_id"]).withColumnRenamed("id", "order_id")
    stores = read_source(spark, root, "pos_config").select(F.col("id").alias("config_id"), "market",
                                                            F.col("id").alias("store_id"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = (batch.dropDuplicates(["id"]).join(headers, "order_id").join(stores, "config_id")
                 .select(F.col("id").alias("line_id"), "order_id", "market", "store_id",
                         business_date(F.col("create_date")).alias("business_date"), "price_subtotal")
                 .withColumn("batch_id", F.lit(batch_id)))
        write_partitions(lines, lines_path, ["business_date", "batch_id"])
        touched = lines.select("business_date").distinct()
        stored = _state_table(spark, lines_path, STORED_LINES).join(touched, "business_date", "left_semi")
        totals = (stored.dropDuplicates(["line_id"]).groupBy("market", "store_id", "business_date")
                  .agg(money(F.sum("price_subtotal")).alias("sales"), F.count(F.lit(1)).alias("lines"),
                       F.count_distinct("order_id").alias("tickets")))
        write_partitions(totals, totals_path, ["business_date"])

    stream = source_stream(spark, root, "pos_order_line", files_per_batch)
    _run(stream.writeStream.foreachBatch(apply), os.path.join(state, "checkpoint"))
    return _state_table(spark, totals_path, DAY_TOTALS).select("market", "store_id", "business_date", "sales", "lines", "tickets")


def stream_fx_latest(spark: SparkSession, root: str, state_dir: str | None = None,
                     files_per_batch: int | None = None) -> DataFrame:
    """Latest usable rate per currency as feed payloads land.

    A stateful streaming aggregation keeps, per currency, the rate with the
    greatest rate date (then fetch time, then snapshot id), so a payload for
    an older date arriving later never replaces a newer rate. Unreadable
    payloads are appended to a quarantine table by a second query.
    """
    state = state_dir or scratch_path(spark, "stream_fx_latest")
    latest_path = os.path.join(state, "latest")
    snapshots = source_stream(spark, root, "fx_snapshot", files_per_batch)
    rates = parse_fx_payloads(snapshots)
    best = F.max_by(F.struct("rate_date", "units_per_usd", "snapshot_id", "fetched_at"),
                    F.struct("rate_date", "fetched_at", "snapshot_id"))
    latest = rates.groupBy("currency").agg(best.alias("b")).select("currency", "b.*")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(latest_path)

    _run(latest.writeStream.outputMode("complete").foreachBatch(publish), os.path.join(state, "checkpoint"))
    _run(quarantined_fx_payloads(snapshots).writeStream.format("parquet")
         .option("path", os.path.join(state, "quarantine")), os.path.join(state, "checkpoint_quarantine"))
    return spark.read.parquet(latest_path).select("currency", "rate_date", "units_per_usd", "snapshot_id",
                                                  "fetched_at")


def stream_till_day_sales(spark: SparkSession, root: str, state_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Running Venezuela till sales per store code and day.

    Each batch's sale rows are reduced to per (store, day, ticket) partial
    sums stored under the batch id; the running totals add the partials of
    all batches (identical rows all count, as in the till export).
    """
    state = state_dir or scratch_path(spark, "stream_till_day_sales")
    partials_path = os.path.join(state, "partials")

    def apply(batch: DataFrame, batch_id: int) -> None:
        part = (batch.where(F.col("c_concepto") == "VEN")
                .groupBy(F.col("c_localidad").alias("store"), F.to_date("f_fecha").alias("date"), "id")
                .agg(F.sum("total").alias("sales"), F.sum("cantidad").alias("units"),
                     F.count(F.lit(1)).alias("rows"))
                .withColumn("batch_id", F.lit(batch_id)))
        write_partitions(part, partials_path, ["batch_id"])

    stream = source_stream(spark, root, "till_txn", files_per_batch)
    _run(stream.writeStream.foreachBatch(apply), os.path.join(state, "checkpoint"))
    names = (read_source(spark, root, "pos_config").where(F.col("market") == "VE")
             .select(F.col("code").alias("store"), "name"))
    per_ticket = (_state_table(spark, partials_path, TILL_PARTIALS).groupBy("store", "date", "id")
                  .agg(F.sum("sales").alias("sales"), F.sum("units").alias("units"), F.sum("rows").alias("rows")))
    daily = (per_ticket.groupBy("store", "date")
             .agg(money(F.sum("sales")).alias("sales"), qty(F.sum("units")).alias("units"),
                  F.count(F.lit(1)).alias("tickets"), F.sum("rows").cast("long").alias("rows")))
    return daily.join(names, "store", "left").select("store", "date", "name", "sales", "units",
                                                                  "tickets", "rows")
