"""Store days whose sales are far from what is usual there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .markets import SPAN_END, daily_sales_all_markets

WEEKS = 8
FAR = 5


def _median(values: Column) -> Column:
    """Median of an array with an even number of values."""
    ordered = F.array_sort(values)
    return (F.element_at(ordered, WEEKS // 2) + F.element_at(ordered, WEEKS // 2 + 1)) / 2


def sales_anomaly_alerts(spark: SparkSession, root: str, k: float = FAR, last: dt.date = SPAN_END) -> DataFrame:
    """Days on which a store sold much more or less than on the same weekday of the
    ``WEEKS`` weeks before.

    What is usual is the median of those days, and its spread the median distance from it.
    A day is reported when it is more than ``k`` spreads away. Days without sales count as
    0 from a store's first day on, so a store gone silent is reported too.
    """
    keys = ["market", "source", "store"]
    daily = daily_sales_all_markets(spark, root).select("market", "source", F.upper(F.trim("store")).alias("store"), "business_date", "sales")
    span = F.sequence(F.min("business_date"), F.greatest(F.min("business_date"), F.lit(last)))
    every_day = (daily.groupBy(*keys).agg(span.alias("days"))
                 .select(*keys, F.explode("days").alias("business_date"), F.lit(0).cast("decimal(18,2)").alias("sales")))
    days = (daily.unionByName(every_day).groupBy(*keys, "business_date").agg(F.sum("sales").cast("decimal(18,2)").alias("sales")))
    weekday = Window.partitionBy(*keys, F.dayofweek("business_date")).orderBy("business_date")
    before = F.array(*[F.lag("sales", w).over(weekday) for w in range(1, WEEKS + 1)])
    usual = (days.withColumn("before", before).where(F.element_at("before", WEEKS).isNotNull() & (F.col("business_date") <= F.lit(last)))
             .withColumn("expected", _median(F.col("before"))))
    usual = usual.withColumn("spread", _median(F.transform("before", lambda x: F.abs(x - F.col("expected")))))
    away = F.abs(F.col("sales") - F.col("expected"))
    return usual.where((F.col("spread") > 0) & (away > F.col("spread") * F.lit(k))).select(
        *keys, "business_date", "sales", F.round("expected", 2).cast("decimal(18,2)").alias("expected"),
        F.round("spread", 2).cast("decimal(18,2)").alias("spread"),
        F.when(F.col("sales") > F.col("expected"), F.lit("high")).otherwise(F.lit("low")).alias("direction"))
