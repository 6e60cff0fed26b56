"""Column expressions: business dates, growth policies, name forms, number text, FX payloads."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cuadre.functions.calendar import business_date, business_hour, iso_weekday, year_earlier
from cuadre.functions.numeric import growth
from cuadre.functions.text import latin_amount, parse_amount, percent_text, title_case, us_amount
from cuadre.sources.fx_feed import parse_fx_payloads, quarantined_fx_payloads


def test_business_date_cutoff(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 15, 4, 59, 59, 500000),), (dt.datetime(2024, 3, 15, 5, 0, 0),),
         (dt.datetime(2024, 3, 15, 0, 0, 0),)], "ts timestamp_ntz")
    got = [r[0] for r in df.select(business_date(F.col("ts"))).collect()]
    assert got == [dt.date(2024, 3, 14), dt.date(2024, 3, 15), dt.date(2024, 3, 14)]
    hours = [r[0] for r in df.select(business_hour(F.col("ts"))).collect()]
    assert hours == [23, 0, 19]


def test_year_earlier_and_weekday(spark):
    df = spark.createDataFrame([(dt.date(2024, 2, 29),), (dt.date(2025, 3, 1),), (dt.date(2024, 1, 1),)], "d date")
    got = df.select(year_earlier(F.col("d")), iso_weekday(F.col("d"))).collect()
    assert [r[0] for r in got] == [dt.date(2023, 2, 28), dt.date(2024, 3, 1), dt.date(2023, 1, 1)]
    assert [r[1] for r in got] == [4, 6, 1]


def test_growth_policies(spark):
    rows = [(Decimal("50"), Decimal("0")), (Decimal("0"), Decimal("80")), (Decimal("120"), Decimal("80")),
            (Decimal("0"), Decimal("0")), (Decimal("10"), Decimal("-20"))]
    df = spark.createDataFrame(rows, "cur decimal(18,2), prior decimal(18,2)")
    out = df.select(*[growth(F.col("cur"), F.col("prior"), p).alias(p)
                      for p in ("base_100", "closed_0", "either_100", "unit_base")]).collect()
    assert [tuple(map(float, r)) for r in out] == [
        (100, 100, 100, 5000),
        (-100, 0, 100, -100),
        (50, 50, 50, 50),
        (100, 100, 100, 0),
        (-150, -150, -150, -150),
    ]


def test_growth_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("201.01"), Decimal("200.00"))], "cur decimal(18,2), prior decimal(18,2)")
    assert df.select(growth(F.col("cur"), F.col("prior"), "base_100")).first()[0] == Decimal("0.51")


def test_title_case_forms(spark):
    names = ["mALL san-pedro ñandú", "pLAZA vel-quito ñandar 2", "  centro bodar ", "", None, "ÉL 3er piso"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(title_case(F.col("name"))).collect()]
    assert got == ["Mall San-Pedro Ñandú", "Plaza Vel-Quito Ñandar 2", "Centro Bodar", "", None, "Él 3Er Piso"]
    again = df.select(title_case(F.col("name")).alias("t")).select(title_case(F.col("t"))).collect()
    assert [r[0] for r in again] == got


def test_number_text_round_trip(spark):
    values = [Decimal("-1234567.80"), Decimal("0.00"), Decimal("999.99"), Decimal("1000.50"), Decimal("0.05")]
    df = spark.createDataFrame([(v,) for v in values], "v decimal(18,2)")
    out = df.select(us_amount(F.col("v"), 2).alias("us"), latin_amount(F.col("v"), 2).alias("latin"),
                    us_amount(F.col("v"), 0).alias("us0"))
    rows = out.collect()
    assert rows[0].us == "-1,234,567.80" and rows[0].latin == "-1.234.567,80" and rows[0].us0 == "-1,234,568"
    assert rows[1].us == "0.00" and rows[3].us0 == "1,001"
    back = out.select(parse_amount(F.col("us"), "us"), parse_amount(F.col("latin"), "latin")).collect()
    assert [r[0] for r in back] == values and [r[1] for r in back] == values


def test_parse_bad_text_is_zero(spark):
    df = spark.createDataFrame([("abc",), ("",), (None,), ("1,234,567.89",), ("12-3",)], "t string")
    got = [r[0] for r in df.select(parse_amount(F.col("t"), "us")).collect()]
    assert got == [Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("1234567.89"), Decimal("0.00")]
    latin = spark.createDataFrame([("1.234.567,89",)], "t string").select(parse_amount(F.col("t"), "latin"))
    assert latin.first()[0] == Decimal("1234567.89")


def test_percent_text(spark):
    df = spark.createDataFrame([(Decimal("12.5"),), (Decimal("-100"),), (None,)], "g decimal(18,2)")
    assert [r[0] for r in df.select(percent_text(F.col("g"))).collect()] == ["12.50%", "-100.00%", "0.00%"]


def test_fx_payloads(spark):
    # Made-up feed payloads: a good one, a null and a text rate, a truncated
    # body, an error body and a bad date.
    rows = [
        (1, dt.datetime(2024, 1, 2, 12), "feed", '{"base":"USD","date":"2024-01-02","rates":{"GTQ":7.8,"MXN":null,"X":"a","Y":5}}'),
        (2, dt.datetime(2024, 1, 3, 12), "feed", '{"base":"USD","date":"2024-01-03","rates":{"GTQ":7.9'),
        (3, dt.datetime(2024, 1, 3, 13), "feed", '{"error":"quota exceeded","rates":null}'),
        (4, dt.datetime(2024, 1, 4, 12), "feed", '{"base":"USD","date":"2024-13-45","rates":{"GTQ":7.7}}'),
        (5, dt.datetime(2024, 1, 5, 12), "feed", '[1,2,3]'),
    ]
    snaps = spark.createDataFrame(rows, "id long, fetched_at timestamp_ntz, provider string, payload string")
    rates = sorted((r.snapshot_id, r.currency, r.units_per_usd) for r in parse_fx_payloads(snaps).collect())
    assert rates == [(1, "GTQ", 7.8), (1, "Y", 5.0)]
    bad = {r.snapshot_id: r.reason for r in quarantined_fx_payloads(snaps).collect()}
    assert bad == {2: "not json", 3: "rates not an object", 4: "bad date", 5: "not an object"}


def test_section_titles(spark):
    from cuadre.functions.text import section_title

    rows = spark.createDataFrame([("stores", "day", dt.date(2024, 6, 6)), ("stores", "mtd", dt.date(2024, 3, 1)),
                                  ("channel", "day", dt.date(2024, 9, 10)), ("channel", "mtd", dt.date(2025, 1, 1)),
                                  ("all", "day", dt.date(2024, 3, 10)), ("all", "mtd", dt.date(2024, 3, 10))],
                                 "s string, p string, d date")
    got = [r[0] for r in rows.select(section_title(rows.s, rows.p, rows.d)).collect()]
    assert got == ["INFORME FECHA A FECHA 5 DE JUNIO", "INFORME ACUMULADO DEL 1 AL 29 DE FEBRERO",
                   "CANAL MODERNO FECHA A FECHA 9 DE SEPTIEMBRE", "CANAL MODERNO ACUMULADO 31 DE DICIEMBRE",
                   "TOTAL FECHA A FECHA 9 DE MARZO", "TOTAL ACUMULADO 9 DE MARZO"]
