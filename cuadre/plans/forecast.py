"""Daily invoiced sales forecast per POS store, learned from its history.

The model is a blend of two seasonal views, all DataFrame steps:

* *market level*: the market's mean sales on the same weekday over the
  last eight weeks of training, scaled by its seasonal ratio (last year's
  sales over the target window divided by last year's sales over the window
  matching the recent eight weeks), times the store's share of the market
  over the last half year;
* *last year*: the store's sales on the same weekday 52 weeks earlier.

The forecast weighs them 0.8 and 0.2 and is never below 0. The training series is dense
(days without lines are 0) over the store's calendar; work grows with
stores x days, every step is partitioned by store or market.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .pos import store_business_day_sales

TRAIN_START = dt.date(2023, 1, 1)
TRAIN_END = dt.date(2024, 12, 31)
HORIZON_DAYS = 28
RECENT_DAYS = 56
YEAR_DAYS = 364  # 52 weeks keeps the weekday
BLEND = 0.2  # weight of last year's same weekday
SHARE_DAYS = 182


def training_series(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """``market, store_id, d, sales`` for every store and day of the range."""
    daily = (store_business_day_sales(spark, root, basis="line", states=["invoiced"])
             .where(F.col("business_date").between(F.lit(start), F.lit(end)))
             .select("market", "store_id", F.col("business_date").alias("d"), "sales"))
    stores = daily.select("market", "store_id").distinct()
    grid = stores.withColumn("d", F.explode(F.sequence(F.lit(start), F.lit(end))))
    return (grid.join(daily, ["market", "store_id", "d"], "left")
            .withColumn("sales", F.coalesce(F.col("sales").cast("double"), F.lit(0.0))))


def _targets(series: DataFrame, end: dt.date, days: int) -> DataFrame:
    first = end + dt.timedelta(days=1)
    last = end + dt.timedelta(days=days)
    return (series.select("market", "store_id").distinct()
            .withColumn("date", F.explode(F.sequence(F.lit(first), F.lit(last)))))


def forecast_from(series: DataFrame, end: dt.date, days: int = HORIZON_DAYS, blend: float = BLEND,
                  share_days: int = SHARE_DAYS) -> DataFrame:
    """Forecast ``days`` days after ``end`` from a dense training series."""
    recent_lo = end - dt.timedelta(days=RECENT_DAYS - 1)
    wd = F.dayofweek
    market_day = series.groupBy("market", "d").agg(F.sum("sales").alias("m"))
    level = (market_day.where(F.col("d") >= F.lit(recent_lo))
             .groupBy("market", wd("d").alias("wd")).agg(F.avg("m").alias("level")))
    year = dt.timedelta(days=YEAR_DAYS)
    ly_target = market_day.where(F.col("d").between(F.lit(end + dt.timedelta(days=1) - year),
                                                    F.lit(end + dt.timedelta(days=days) - year)))
    ly_recent = market_day.where(F.col("d").between(F.lit(recent_lo - year), F.lit(end - year)))
    ratio = (ly_target.groupBy("market").agg((F.sum("m") / days).alias("t"))
             .join(ly_recent.groupBy("market").agg((F.sum("m") / RECENT_DAYS).alias("r")), "market")
             .select("market", F.when(F.col("r") > 0, F.col("t") / F.col("r")).otherwise(F.lit(1.0)).alias("ratio")))
    share_lo = end - dt.timedelta(days=share_days - 1)
    recent = series.where(F.col("d") >= F.lit(share_lo))
    store_total = recent.groupBy("market", "store_id").agg(F.sum("sales").alias("s"))
    market_total = recent.groupBy("market").agg(F.sum("sales").alias("ms"))
    share = (store_total.join(F.broadcast(market_total), "market")
             .select("market", "store_id", F.when(F.col("ms") > 0, F.col("s") / F.col("ms")).otherwise(F.lit(0.0))
                     .alias("share")))
    ly_day = series.select("market", "store_id", F.date_add("d", YEAR_DAYS).alias("date"),
                           F.col("sales").alias("ly"))
    targets = _targets(series, end, days).withColumn("wd", wd("date"))
    out = (targets.join(F.broadcast(level), ["market", "wd"], "left")
           .join(F.broadcast(ratio), "market", "left")
           .join(share, ["market", "store_id"], "left")
           .join(ly_day, ["market", "store_id", "date"], "left"))
    scaled = (F.coalesce(F.col("level"), F.lit(0.0)) * F.coalesce(F.col("ratio"), F.lit(1.0))
              * F.coalesce(F.col("share"), F.lit(0.0)))
    blended = F.when(F.col("ly").isNull(), scaled).otherwise(
        F.lit(1 - blend) * scaled + F.lit(blend) * F.col("ly"))
    return out.select("market", "store_id", "date", F.greatest(blended, F.lit(0.0)).alias("forecast"))


def store_sales_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of each store's daily invoiced sales for the 28 days after
    the training data ends."""
    return forecast_from(training_series(spark, root, TRAIN_START, TRAIN_END), TRAIN_END)


def forecast_backtest(spark: SparkSession, root: str, end: dt.date = dt.date(2024, 11, 30),
                      days: int = HORIZON_DAYS) -> dict[str, float]:
    """Weighted absolute percentage error of the model and of the
    same-weekday-last-year forecast, refitted on data up to ``end``."""
    full = training_series(spark, root, TRAIN_START, end + dt.timedelta(days=days))
    train = full.where(F.col("d") <= F.lit(end))
    actual = full.where(F.col("d") > F.lit(end)).select("market", "store_id", F.col("d").alias("date"),
                                                        F.col("sales").alias("actual"))
    model = forecast_from(train, end, days)
    naive = train.select("market", "store_id", F.date_add("d", YEAR_DAYS).alias("date"),
                         F.col("sales").alias("naive"))
    scored = (actual.join(model, ["market", "store_id", "date"], "left")
              .join(naive, ["market", "store_id", "date"], "left")
              .agg(F.sum(F.abs(F.col("actual") - F.coalesce("forecast", F.lit(0.0)))).alias("e_model"),
                   F.sum(F.abs(F.col("actual") - F.coalesce("naive", F.lit(0.0)))).alias("e_naive"),
                   F.sum("actual").alias("total")).first())
    total = scored["total"] or 0.0
    return {"model": scored["e_model"] / total if total else float("nan"),
            "naive": scored["e_naive"] / total if total else float("nan")}
