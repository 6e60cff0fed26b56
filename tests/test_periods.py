"""Report periods and month-to-date values against brute force."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from cuadre.operators.periods import date_windows, mtd_values, run_dates_frame
from cuadre.plans.report_base import day_and_mtd, per_ticket_rows, ticket_daily


def test_period_anchors(spark):
    runs = run_dates_frame(spark, ["2025-03-01", "2025-01-01", "2024-02-29", "2024-03-01"])
    got = {r.run_date: r for r in runs.collect()}
    r = got[dt.date(2025, 3, 1)]
    assert (r.y, r.m0, r.m1, r.y_ly, r.m0_ly) == (dt.date(2025, 2, 28), dt.date(2025, 2, 1), dt.date(2025, 3, 1),
                                                  dt.date(2024, 2, 28), dt.date(2024, 2, 1))
    r = got[dt.date(2025, 1, 1)]
    assert (r.y, r.m0) == (dt.date(2024, 12, 31), dt.date(2024, 12, 1))
    assert got[dt.date(2024, 2, 29)].y_ly == dt.date(2023, 2, 28)
    assert got[dt.date(2024, 3, 1)].y_ly == dt.date(2023, 2, 28)


def test_date_windows():
    assert date_windows(None) is None
    assert date_windows(["2024-03-05", "2024-04-02"], last_year=True) == [
        (dt.date(2024, 3, 1), dt.date(2024, 4, 1)), (dt.date(2023, 3, 1), dt.date(2023, 4, 1))]


def test_mtd_values_match_brute_force(spark):
    rnd = random.Random(7)
    start = dt.date(2024, 1, 20)
    rows = []
    for store in ("A", "B", None):
        for i in range(60):
            if rnd.random() < 0.4:
                rows.append((store, start + dt.timedelta(days=i), Decimal(rnd.randint(-50, 500)), 1))
    daily = spark.createDataFrame(rows, "store string, d date, sales decimal(18,2), lines bigint")
    run_dates = [start + dt.timedelta(days=i) for i in range(0, 62, 3)]
    runs = run_dates_frame(spark, run_dates)
    got = {(r.store, r.run_date): (r.sales, r.lines)
           for r in mtd_values(daily, ["store"], runs, ["sales", "lines"], present="lines").collect()}
    want = {}
    for t in run_dates:
        y = t - dt.timedelta(days=1)
        for store in ("A", "B", None):
            sel = [r for r in rows if r[0] == store and r[1].year == y.year and r[1].month == y.month and r[1] <= y]
            if sel:
                want[(store, t)] = (sum(r[2] for r in sel), sum(r[3] for r in sel))
    assert got == want


def test_ticket_increments_match_brute_force(spark):
    """Month-to-date units are the sum over tickets of each ticket's rounded
    quantity so far, and tickets count once per month, even across days."""
    rnd = random.Random(11)
    lines = []
    for order in range(40):
        day = dt.date(2024, 5, 1) + dt.timedelta(days=rnd.randint(0, 40))
        for _ in range(rnd.randint(1, 4)):
            d = day + dt.timedelta(days=rnd.choice([0, 0, 1]))
            lines.append(("S", order, d, Decimal(rnd.randint(1, 900)) / 100, Decimal(rnd.randint(-3, 7)) / 7))
    lines = [(s, o, d, p, q.quantize(Decimal("0.001"))) for s, o, d, p, q in lines]
    facts = spark.createDataFrame(lines, "store string, order_id long, d date, price decimal(18,2), qty decimal(18,3)")
    day, mtd = day_and_mtd(ticket_daily(per_ticket_rows(facts, ["store"], "price", "qty"), ["store"]), ["store"])
    run_dates = [dt.date(2024, 5, 2) + dt.timedelta(days=i) for i in range(45)]
    runs = run_dates_frame(spark, run_dates)
    got = {r.run_date: (r.units, r.tickets) for r in
           mtd_values(mtd, ["store"], runs, ["units", "tickets", "lines"], present="lines")
           .select("run_date", F.col("units").cast("decimal(18,3)").alias("units"), "tickets").collect()}
    for t in run_dates:
        y = t - dt.timedelta(days=1)
        sel = [r for r in lines if r[2].month == y.month and r[2] <= y]
        if not sel:
            assert t not in got
            continue
        per = {}
        for r in sel:
            per[r[1]] = per.get(r[1], Decimal(0)) + r[4]
        units = sum(q.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP") for q in per.values())
        assert got[t] == (units, len(per)), t
