"""Reports on small hand-made tables, with values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from cuadre.plans import ledger, ledger_reports, pos, pos_reports
from tables import write_tables

T = dt.datetime


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    # Made-up stores, sellers, tickets, documents and feed rates for the test.
    folder = str(tmp_path_factory.mktemp("small"))
    config = [
        (1, "SV001", "Portal A", "SV", "store", "R1", "USD"),
        (2, "SV002", None, "SV", "store", "R1", "USD"),
        (3, "MX001", "Tienda M", "MX", "store", "R2", "MXN"),
        (4, "HN001", "mALL san-pedro ", "HN", "store", "R3", "HNL"),
        (5, "HN002", "Paseo Dos", "HN", "store", "R3", "HNL"),
        (6, "CH1", "Canal Moderno X", "HN", "channel", None, "HNL"),
        (7, "BO001", "Plaza Bo", "BO", "store", "R4", "BOB"),
        (8, "BO002", "PLAZA BO", "BO", "store", "R4", "BOB"),
        (9, "CR001", "Centro C", "CR", "store", "R5", "CRC"),
        (10, "CM1", "Canal Moderno C", "CR", "channel", None, "CRC"),
    ]
    product = [
        (10, 10, "P10", "shirt", 1, "Textil", D("20.00")),
        (11, 11, "P11", "gift card", 2, "TARJETAS DE REGALO", D("25.00")),
        (12, 12, "P12", "bag", 3, "Bolsas ", D("1.00")),
    ]
    users = [
        (100, 1, "hn.seller", "HN A", "HN A", [4, 5], "HN"),
        (101, 1, "hn.channel", "HN C", "HN C", [6], "HN"),
        (200, 1, "bo.one", "BO", "BO", [8], "BO"),
        (201, 1, "bo.two", "BO", "BO", [7], "BO"),
        (300, 1, "sv", "SV", "SV", None, "SV"),
    ]
    w = T(2024, 3, 20)
    orders = [
        # id, name, config, user, partner, state, date_order, create_date, write_date
        (1000, "T1000", 1, 300, None, "paid", T(2024, 3, 15, 4, 50), T(2024, 3, 15, 4, 50), T(2024, 3, 15, 5)),
        (1000, "T1000", 1, 300, None, "invoiced", T(2024, 3, 15, 4, 50), T(2024, 3, 15, 4, 50), w),
        (1001, "T1001", 2, 300, None, "done", T(2024, 3, 15, 9), T(2024, 3, 15, 9), w),
        (2000, "M2000", 3, 300, None, "paid", T(2024, 3, 14, 12), T(2024, 3, 14, 12), w),
        (3000, "H3000", 4, 100, None, "invoiced", T(2024, 3, 14, 12), T(2024, 3, 14, 12), w),
        (3001, "H3001", 6, 101, None, "invoiced", T(2024, 3, 14, 13), T(2024, 3, 14, 13), w),
        (4000, "B4000", 7, 200, None, "invoiced", T(2024, 3, 14, 10), T(2024, 3, 14, 10), w),
        (4001, "B4001", 8, 201, None, "invoiced", T(2024, 3, 14, 11), T(2024, 3, 14, 11), w),
        (4001, "B4001", 8, 201, None, "invoiced", T(2024, 3, 14, 11), T(2024, 3, 14, 11), w),
    ]
    lines = [
        # id, order, product, name, seller, create_date, qty, price_unit, discount, subtotal
        (1, 1000, 10, "shirt", 300, T(2024, 3, 15, 4, 59, 59, 500000), D("1.005"), D("10"), D("0"), D("10.00")),
        (2, 1000, 10, "shirt", 300, T(2024, 3, 15, 5, 0, 0), D("2.000"), D("10"), D("0"), D("20.00")),
        (2, 1000, 10, "shirt", 300, T(2024, 3, 15, 5, 0, 0), D("2.000"), D("10"), D("0"), D("20.00")),
        (3, 1001, None, "misc", 300, T(2024, 3, 15, 9), D("1.000"), D("5"), D("0"), D("5.00")),
        (4, 9999, 10, "no header", 300, T(2024, 3, 15, 9), D("1.000"), D("5"), D("0"), D("5.00")),
        (10, 2000, 10, "shirt", 300, T(2024, 3, 14, 12), D("2.000"), D("20"), D("0"), D("40.00")),
        (11, 2000, 11, "gift card", 300, T(2024, 3, 14, 12), D("1.000"), D("25"), D("0"), D("25.00")),
        (20, 3000, 10, "shirt", 100, T(2024, 3, 14, 12), D("1.000"), D("10"), D("0"), D("10.00")),
        (21, 3001, 12, "bag", 101, T(2024, 3, 14, 13), D("1.000"), D("4"), D("0"), D("4.00")),
        (30, 4000, 10, "shirt", 200, T(2024, 3, 14, 10), D("3.000"), D("10"), D("0"), D("30.00")),
        (31, 4001, 10, "shirt", 201, T(2024, 3, 14, 11), D("-1.000"), D("10"), D("0"), D("-10.00")),
    ]
    fx = [(1, T(2024, 3, 10, 12), "feed",
           '{"base":"USD","date":"2024-03-10","rates":{"MXN":20,"HNL":25,"BOB":8,"CRC":500}}')]
    ledger_rows = [
        # doc_entry, obj_type, market, doc_date, disc_prcnt, disc_sum, vis_order, acct, ocrcode, qty, total
        (1, "13", "CR", dt.date(2024, 3, 14), D("10"), D("0"), 0, "4110101", "CR001", D("1"), D("100.00")),
        (1, "14", "CR", dt.date(2024, 3, 14), None, D("0"), 0, "4110101", "CR001", D("1"), D("20.00")),
        (7, "13", "PA", dt.date(2024, 3, 14), None, D("9.00"), 0, "4-01-01", "PA001", D("1"), D("30.00")),
        (7, "13", "PA", dt.date(2024, 3, 14), None, D("9.00"), 1, "4-01-01", "PA001", D("1"), D("30.00")),
        (7, "13", "PA", dt.date(2024, 3, 14), None, D("9.00"), 2, "4-01-01", "PA001", D("1"), D("30.00")),
        (7, "14", "PA", dt.date(2024, 3, 14), None, D("0.00"), 0, "4-01-01", "PA001", D("1"), D("10.00")),
    ]
    journal = [
        # trans_id, line_id, market, type, by, ref_date, account, profit_code, debit, credit, base_ref
        (50, 1, "CR", "30", 1, dt.date(2024, 3, 14), "4110101", "CR001", D("0"), D("5.00"), None),
        (60, 1, "PA", "13", 1, dt.date(2024, 3, 14), "4-01-01", "PA001", D("0"), D("81.00"), 7),
        (60, 2, "PA", "13", 1, dt.date(2024, 3, 14), "4-01-01", "PA001", D("0"), D("0.00"), 7),
        (60, 3, "PA", "13", 1, dt.date(2024, 3, 14), "1105001", "PA001", D("81.00"), D("0"), 7),
    ]
    return write_tables(spark, folder, {
        "pos_config": config, "product": product, "app_user": users, "pos_order": orders,
        "pos_order_line": lines, "fx_snapshot": fx, "ledger_line": ledger_rows, "journal_line": journal})


def _rows(df, **where):
    out = []
    for r in df.collect():
        if all(getattr(r, k) == v for k, v in where.items()):
            out.append(r)
    return out


def test_clean_lines(spark, root):
    got = {r.line_id: r for r in pos.pos_sales_lines(spark, root).collect()}
    assert sorted(got) == [1, 2, 3, 10, 11, 20, 21, 30, 31]  # copy of 2 once, line without header dropped
    assert got[1].line_business_date == dt.date(2024, 3, 14) and got[2].line_business_date == dt.date(2024, 3, 15)
    assert got[1].state == "invoiced"  # the later version of the header wins


def test_sv_cutoff_and_ticket_rounding(spark, root):
    df = pos_reports.report_sv(spark, root, run_dates=["2024-03-15", "2024-03-16"])
    day15 = _rows(df, run_date=dt.date(2024, 3, 15), period="day", row_type="detail")
    assert [(r.store, r.sales, r.units, r.tickets) for r in day15] == [("Portal A", D("10.00"), D("1.01"), 1)]
    mtd16 = _rows(df, run_date=dt.date(2024, 3, 16), period="mtd", row_type="detail")
    assert [(r.row_no, r.store, r.sales, r.units, r.tickets) for r in mtd16] == [
        (1, "Portal A", D("30.00"), D("3.01"), 1), (2, None, D("5.00"), D("1.00"), 1)]
    total = _rows(df, run_date=dt.date(2024, 3, 16), period="mtd", row_type="total")[0]
    assert (total.sales, total.units, total.tickets, total.avg_ticket) == (D("35.00"), D("4.01"), 2, D("18"))


def test_mx_gift_cards_keep_revenue_not_units(spark, root):
    df = pos_reports.report_mx(spark, root, run_dates=["2024-03-15"])
    r = _rows(df, period="day", row_type="detail")[0]
    assert (r.sales, r.units, r.tickets, r.sales_usd, r.avg_ticket_usd) == (D("65.00"), D("2.00"), 1, D("3.25"), D("3"))
    all_units = _rows(pos_reports.report_mx_all_units(spark, root, run_dates=["2024-03-15"]),
                      period="day", row_type="detail")[0]
    assert all_units.units == D("3.00")


def test_hn_seller_counts_in_every_branch(spark, root):
    df = pos_reports.report_hn(spark, root, run_dates=["2024-03-15"])
    got = {r.store: r.sales for r in _rows(df, period="day", row_type="detail")}
    assert got == {"Mall San-Pedro": D("10.00"), "Paseo Dos": D("10.00")}
    monday = pos_reports.report_hn_monday(spark, root, run_dates=["2024-03-15"])
    ch = _rows(monday, period="day", section="channel")
    assert {(r.row_type, r.store, r.sales, r.units) for r in ch} == {
        ("detail", "CANAL MODERNO", D("4.00"), D("1.00")), ("subtotal", None, D("4.00"), D("1.00"))}


def test_bo_sums_absolute_seller_nets(spark, root):
    df = pos_reports.report_bo(spark, root, run_dates=["2024-03-15"])
    r = _rows(df, period="day", row_type="detail")[0]
    assert (r.store, r.sales, r.units, r.tickets, r.sales_usd) == ("PLAZA BO", D("40.00"), D("4.000"), 2, D("3.54"))
    month = pos_reports.report_bo_month(spark, root, run_dates=["2024-03-15"])
    got = {r.store: r.sales for r in _rows(month, period="day", row_type="detail")}
    assert got == {"PLAZA BO": D("40.00")}


def test_ledger_net_revenue(spark, root):
    got = {(r.market, r.source): r.amount for r in ledger.ledger_net_revenue(spark, root).collect()
           if r.market == "CR"}
    assert got == {("CR", "invoice"): D("90.00"), ("CR", "credit_note"): D("-20.00"), ("CR", "journal"): D("5.00")}
    cr = ledger_reports.report_cr(spark, root, run_dates=["2024-03-15"])
    r = _rows(cr, period="day", row_type="detail")[0]
    assert (r.store, r.sales, r.sales_usd, r.sales_growth) == ("Centro C", D("75.00"), D("0.15"), D("100.00"))


def test_discount_spread_and_journal_revenue(spark, root):
    shares = {(r.obj_type, r.vis_order): r.share_by_position
              for r in ledger.header_discount_allocation(spark, root).collect()}
    assert shares == {("13", 0): D("3.000000"), ("13", 1): D("3.000000"), ("13", 2): D("3.000000")}
    jr = {(r.market, r.trans_type): r.amount for r in ledger.journal_revenue(spark, root).collect()}
    # Two journal lines post the account of entry 60: each document line counts once.
    assert jr[("PA", "13")] == D("81.00") and jr[("CR", "30")] == D("5.00")
    rec = {(r.obj_type, r.account): r.status for r in ledger.journal_document_reconcile(spark, root).collect()
           if r.market == "PA"}
    assert rec == {("13", "4-01-01"): "mismatch", ("14", "4-01-01"): "unposted"}
