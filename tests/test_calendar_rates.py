"""Report calendar cadences and as-of rate lookups."""

import datetime as dt
from decimal import Decimal

from cuadre.plans import operations
from cuadre.plans.fx import rate_as_of
from cuadre.plans.schedule import report_calendar


def test_due_reports_by_cadence():
    due = operations.due_dates(dt.date(2024, 3, 1), dt.date(2024, 3, 4))  # Fri, Sat, Sun, Mon
    assert due["report_sv"] == [dt.date(2024, 3, d) for d in (1, 2, 3, 4)]
    assert due["report_gt_weekend"] == [dt.date(2024, 3, 1), dt.date(2024, 3, 3)]
    assert due["report_mx_all_units"] == [dt.date(2024, 3, 1), dt.date(2024, 3, 3)]
    assert due["report_hn_monday"] == [dt.date(2024, 3, 4)]
    assert due["report_bo_month"] == due["report_gt_month"] == [dt.date(2024, 3, 1)]


def test_spark_calendar_matches(spark, small):
    first, last = dt.date(2024, 2, 26), dt.date(2024, 3, 10)
    got = {(r.report, r.run_date) for r in report_calendar(spark, small, first, last).collect()}
    want = {(n, d) for n, ds in operations.due_dates(first, last).items() for d in ds}
    assert got == want


def test_rate_as_of_carries_the_latest_rate_forward(spark):
    rates = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 1, 12), "feed", dt.date(2024, 3, 1), "GTQ", 7.8, Decimal("7.8")),
         (2, dt.datetime(2024, 3, 10, 12), "feed", dt.date(2024, 3, 10), "GTQ", 7.7, Decimal("7.7")),
         (3, dt.datetime(2024, 3, 10, 18), "feed", dt.date(2024, 3, 10), "GTQ", 7.75, Decimal("7.75"))],
        "snapshot_id long, fetched_at timestamp_ntz, provider string, rate_date date, currency string, "
        "units_per_usd double, units_per_usd_exact decimal(24,10)")
    asks = spark.createDataFrame([("GTQ", dt.date(2024, 3, d)) for d in (9, 10, 11)] + [("GTQ", dt.date(2024, 2, 28))],
                                 "currency string, as_of date")
    got = {r.as_of: (r.rate_date, r.units_per_usd) for r in rate_as_of(asks, rates).collect()}
    assert got == {dt.date(2024, 3, 9): (dt.date(2024, 3, 1), 7.8), dt.date(2024, 3, 10): (dt.date(2024, 3, 10), 7.75),
                   dt.date(2024, 3, 11): (dt.date(2024, 3, 10), 7.75), dt.date(2024, 2, 28): (None, None)}
