"""Report periods and their measures for any number of run dates.

A report for run date ``T`` covers ``Y = T - 1`` (period ``day``) and the
month to date ``M0 .. Y`` (period ``mtd``) where ``M0`` is the first day of
``Y``'s month; on the 1st, the month to date is the whole previous month.
Last year's twin of a date is the same calendar date a year earlier
(Feb 29 becomes Feb 28), so last year's month to date runs from the first of
that month to the twin of ``Y``.

Month-to-date values for many run dates are running sums of per-day values
inside a ``(group, month)`` window. The work grows with the number of
(group, day) rows, never with (rows x run dates) as a range join would.
Measures that are not additive across days (distinct tickets, per-ticket
rounding, per-seller absolute values) are first turned into per-day
*increments* by the callers, so their running sums are exact.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import CUTOFF_HOURS, month_start, year_earlier

RunDates = Iterable[dt.date | str] | None


def _as_date(x) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))


def run_dates_frame(spark: SparkSession, run_dates: RunDates = None,
                    span: DataFrame | None = None) -> DataFrame:
    """Run dates with their period anchors.

    Columns: ``run_date``, ``y`` (day period), ``m0`` (month start),
    ``m1`` (``m0`` + 1 month), ``y_ly`` and ``m0_ly`` (last year's twins).

    ``run_dates`` is a list of dates. When it is None, every run date whose
    day period falls in the span of ``span.d`` is used: the daily backfill
    over the whole data. Only the two bounds of the span reach the driver;
    the table itself is a small literal relation (one row per run date), so
    every join to it is a broadcast that costs nothing to rebuild.
    """
    if run_dates is not None:
        rows = sorted({_as_date(x) for x in run_dates})
    else:
        if span is None:
            raise ValueError("run dates or a span of business dates is required")
        lo, hi = span.agg(F.min("d"), F.max("d")).first()
        rows = [] if lo is None else [lo + dt.timedelta(days=i + 1) for i in range((hi - lo).days + 1)]
    base = spark.createDataFrame([(d,) for d in rows], T.StructType([T.StructField("run_date", T.DateType())]))
    y = F.date_sub("run_date", 1)
    return (base.select("run_date", y.alias("y"))
            .withColumn("m0", month_start("y"))
            .withColumn("m1", F.add_months("m0", 1))
            .withColumn("y_ly", year_earlier("y"))
            .withColumn("m0_ly", month_start("y_ly")))


def date_windows(run_dates: RunDates, last_year: bool = False) -> list[tuple[dt.date, dt.date]] | None:
    """Inclusive business-date ranges a set of run dates reads, or None (all)."""
    if run_dates is None:
        return None
    ys = [_as_date(x) - dt.timedelta(days=1) for x in run_dates]
    if not ys:
        return []
    lo, hi = min(ys).replace(day=1), max(ys)
    out = [(lo, hi)]
    if last_year:
        out.append((_year_back(lo).replace(day=1), _year_back(hi)))
    return out


def _year_back(d: dt.date) -> dt.date:
    try:
        return d.replace(year=d.year - 1)
    except ValueError:  # Feb 29
        return d.replace(year=d.year - 1, day=28)


def ts_in_windows(ts: Column, windows, cutoff_hours: int = CUTOFF_HOURS) -> Column:
    """Predicate on a raw timestamp selecting the business dates of ``windows``.

    It compares the stored column with literal bounds, so Parquet scans can
    skip row groups with it.
    """
    if windows is None:
        return F.lit(True)
    cut = dt.timedelta(hours=cutoff_hours)
    pred = F.lit(False)
    for lo, hi in windows:
        start = dt.datetime.combine(lo, dt.time()) + cut
        end = dt.datetime.combine(hi + dt.timedelta(days=1), dt.time()) + cut
        pred = pred | ((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(end).cast("timestamp_ntz")))
    return pred


def date_in_windows(d: Column, windows) -> Column:
    if windows is None:
        return F.lit(True)
    pred = F.lit(False)
    for lo, hi in windows:
        pred = pred | d.between(F.lit(lo), F.lit(hi))
    return pred


def day_values(daily: DataFrame, keys: Sequence[str], runs: DataFrame,
               measures: Sequence[str], at: str = "y") -> DataFrame:
    """Values of business date ``runs[at]`` for each run date.

    The run-date table is bounded by the number of days asked for, so it is
    broadcast.
    """
    req = runs.select("run_date", F.col(at).alias("d"))
    return daily.join(F.broadcast(req), "d").select(*keys, "run_date", *measures)


def mtd_values(daily: DataFrame, keys: Sequence[str], runs: DataFrame,
               measures: Sequence[str], at: str = "y", present: str | None = None) -> DataFrame:
    """Month-to-date sums of ``measures`` up to business date ``runs[at]``.

    ``daily`` holds ``keys``, ``d`` and additive per-day ``measures``. The
    result has one row per group and run date whose month has input up to
    that date (when ``present`` names a count measure, rows where it is 0
    are dropped).
    """
    types = {f.name: f.dataType for f in daily.schema.fields}
    d = daily.select(*keys, "d", *measures).withColumn("month", month_start("d"))
    req_dates = (runs.select("run_date", F.col(at).alias("d"))
                 .withColumn("month", month_start("d")))
    groups = d.select(*keys, "month").distinct()
    req = (groups.join(F.broadcast(req_dates), "month")
           .select(*keys, "month", "d", "run_date", F.lit(1).alias("_req"),
                   *[F.lit(0).cast(types[m]).alias(m) for m in measures]))
    facts = d.select(*keys, "month", "d", F.lit(None).cast("date").alias("run_date"),
                     F.lit(0).alias("_req"), *measures)
    w = (Window.partitionBy(*keys, "month").orderBy("d", "_req")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = (facts.unionByName(req)
           .select(*keys, "run_date", "_req", *[F.sum(m).over(w).cast(types[m]).alias(m) for m in measures])
           .where(F.col("_req") == 1).drop("_req"))
    if present:
        out = out.where(F.col(present) > 0)
    return out
