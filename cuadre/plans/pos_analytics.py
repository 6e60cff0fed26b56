"""Analytics over the clean POS line set: store-day and store-month facts,
seller views, year-over-year comparisons, rankings, approximate counts and
store-name forms.

Every job starts from :func:`cuadre.plans.pos.pos_lines`. Aggregations are
partial (map-side) before their shuffle; rankings and running sums use
windows partitioned by store (or market) and month, whose partitions hold
at most one row per seller, product or day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import month_start, year_earlier
from ..functions.numeric import growth, money, qty, whole_ratio
from ..functions.text import latin_amount, parse_amount, percent_text, title_case, us_amount
from ..operators.components import connected_components
from ..sources import read_source
from .pos import pos_lines
from .report_base import nonmerch_contains, nonmerch_exact

# Year compared against the previous one by the year-over-year jobs.
COMPARE_YEAR = 2024


def _month(c: str = "line_business_date"):
    return month_start(F.col(c)).alias("month")


def _in_year(c: str, year: int):
    return F.col(c).between(F.lit(dt.date(year, 1, 1)), F.lit(dt.date(year, 12, 31)))


def merchandise_units(spark: SparkSession, root: str) -> DataFrame:
    """Units per store and business day under the exact-name and contains
    rules for non-merchandise categories."""
    lines = pos_lines(spark, root)
    exact = nonmerch_exact(F.col("categ_name"))
    contains = nonmerch_contains(F.col("categ_name"))
    return (lines.groupBy("market", "store_id", F.col("line_business_date").alias("business_date"))
            .agg(qty(F.sum("qty")).alias("units_all"),
                 qty(F.coalesce(F.sum(F.when(~exact, F.col("qty"))), F.lit(0))).alias("units_exact"),
                 qty(F.coalesce(F.sum(F.when(~contains, F.col("qty"))), F.lit(0))).alias("units_contains"),
                 money(F.coalesce(F.sum(F.when(exact, F.col("price_subtotal"))), F.lit(0))).alias("nonmerch_sales")))


def active_sellers(spark: SparkSession, root: str) -> DataFrame:
    """Sellers with at least one POS line in each business month."""
    lines = pos_lines(spark, root)
    users = read_source(spark, root, "app_user").select(
        F.col("id").alias("seller_id"), "login", F.col("market").alias("user_market"))
    per = (lines.groupBy(_month(), "seller_id")
           .agg(F.count_distinct("store_id").alias("stores"), F.count(F.lit(1)).alias("lines")))
    return per.join(users, "seller_id", "left").select("month", "seller_id", "login", "user_market",
                                                       "stores", "lines")


def seller_branches(spark: SparkSession, root: str) -> DataFrame:
    """(seller_id, branch_id) for every distinct branch a user works in."""
    users = read_source(spark, root, "app_user")
    return users.select(F.col("id").alias("seller_id"),
                        F.explode(F.array_distinct("branch_ids")).alias("branch_id"))


def seller_branch_sales(spark: SparkSession, root: str) -> DataFrame:
    """Monthly invoiced sales per branch and seller; a seller in two branches
    counts fully in both."""
    lines = pos_lines(spark, root).where(F.col("state") == "invoiced")
    base = (lines.select(_month("header_business_date"), "seller_id", "order_id", "price_subtotal")
            .join(seller_branches(spark, root), "seller_id"))
    config = read_source(spark, root, "pos_config").select(
        F.col("id").alias("branch_id"), F.col("name").alias("branch_name"), F.col("kind").alias("branch_kind"))
    out = (base.groupBy("month", "branch_id", "seller_id")
           .agg(money(F.sum("price_subtotal")).alias("sales"), F.count_distinct("order_id").alias("tickets")))
    return out.join(config, "branch_id", "left").select("month", "branch_id", "seller_id", "branch_name",
                                                        "branch_kind", "sales", "tickets")


def seller_abs_net_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Monthly store sales as the sum of sellers' absolute net totals, beside
    the plain net."""
    lines = pos_lines(spark, root).where(F.col("state") == "invoiced")
    per_seller = (lines.groupBy("market", _month(), F.upper("store_name").alias("store"), "seller_id")
                  .agg(F.sum("price_subtotal").alias("net")))
    return (per_seller.groupBy("market", "month", "store")
            .agg(money(F.sum(F.abs("net"))).alias("abs_sales"), money(F.sum("net")).alias("net_sales"),
                 F.count(F.lit(1)).alias("sellers"), F.count(F.when(F.col("net") < 0, 1)).alias("negative_sellers")))


def store_month_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales, units (per-ticket rounding), tickets and average ticket
    per POS store, with each market's zero-ticket rule."""
    lines = pos_lines(spark, root)
    per_ticket = (lines.groupBy("market", "store_id", _month(), "order_id")
                  .agg(F.sum("price_subtotal").alias("s"), F.round(F.sum("qty"), 2).alias("u")))
    out = (per_ticket.groupBy("market", "store_id", "month")
           .agg(money(F.sum("s")).alias("sales"), F.sum("u").cast("decimal(18,2)").alias("units"),
                F.count(F.lit(1)).alias("tickets")))
    on_zero = (F.when(F.col("market") == "SV", F.lit(0))
               .when(F.col("market").isin("HN", "MX"), F.round(F.col("sales"), 0)))
    avg = F.when(F.col("tickets") > 0, whole_ratio(F.col("sales"), F.col("tickets"))).otherwise(on_zero)
    return out.withColumn("avg_ticket", avg.cast("decimal(18,0)"))


def _monthly_invoiced(spark, root):
    lines = pos_lines(spark, root).where(F.col("state") == "invoiced")
    return (lines.groupBy("market", "store_id", _month())
            .agg(F.sum("price_subtotal").alias("sales")))


def growth_by_policy(spark: SparkSession, root: str, year: int = COMPARE_YEAR) -> DataFrame:
    """Monthly store growth against the same month a year earlier under the
    four zero policies of the reports."""
    m = _monthly_invoiced(spark, root)
    cur = m.where(F.year("month") == year).select("market", "store_id", "month",
                                                   F.col("sales").alias("cur"), F.lit(0).alias("prior"))
    ly = m.where(F.year("month") == year - 1).select("market", "store_id",
                                                      F.add_months("month", 12).alias("month"),
                                                      F.lit(0).alias("cur"), F.col("sales").alias("prior"))
    both = (cur.unionByName(ly).groupBy("market", "store_id", "month")
            .agg(money(F.sum("cur")).alias("cur"), money(F.sum("prior")).alias("prior")))
    return both.select("market", "store_id", "month", "cur", "prior",
                       *[growth(F.col("cur"), F.col("prior"), p).alias(p)
                         for p in ("base_100", "closed_0", "either_100", "unit_base")])


def mean_store_growth(spark: SparkSession, root: str) -> DataFrame:
    """Per market and month, the plain mean of the stores' growth beside the
    growth of summed sales (closed-store rule)."""
    g = growth_by_policy(spark, root)
    out = (g.groupBy("market", "month")
           .agg(F.count(F.lit(1)).alias("stores"),
                F.round(F.avg(F.coalesce(F.col("closed_0"), F.lit(0))), 2).cast("decimal(18,2)").alias("mean_growth"),
                money(F.sum("cur")).alias("_cur"), money(F.sum("prior")).alias("_prior")))
    return out.select("market", "month", "stores", "mean_growth",
                      growth(F.col("_cur"), F.col("_prior"), "closed_0").alias("sum_growth"))


def monthly_section_totals(spark: SparkSession, root: str, year: int = COMPARE_YEAR) -> DataFrame:
    """Per market and month, store rows in store and channel sections with
    section subtotals and a grand total; ratios from each row's sums."""
    lines = pos_lines(spark, root).where(F.col("state") == "invoiced")
    section = F.when(F.col("store_kind") == "channel", F.lit("channel")).otherwise(F.lit("stores"))
    base = lines.select("market", "store_id", section.alias("section"), _month(), "order_id", "price_subtotal")
    cur = (base.where(F.year("month") == year).groupBy("market", "store_id", "section", "month")
           .agg(F.sum("price_subtotal").alias("sales"), F.count_distinct("order_id").alias("tickets"))
           .withColumn("sales_ly", F.lit(0)))
    ly = (base.where(F.year("month") == year - 1)
          .groupBy("market", "store_id", "section", F.add_months("month", 12).alias("month"))
          .agg(F.sum("price_subtotal").alias("sales_ly"))
          .withColumn("sales", F.lit(0)).withColumn("tickets", F.lit(0)))
    det = (cur.unionByName(ly).groupBy("market", "store_id", "section", "month")
           .agg(money(F.sum("sales")).alias("sales"), money(F.sum("sales_ly")).alias("sales_ly"),
                F.sum("tickets").cast("long").alias("tickets"))
           .withColumn("row_type", F.lit("detail")))
    sums = [money(F.sum("sales")).alias("sales"), money(F.sum("sales_ly")).alias("sales_ly"),
            F.sum("tickets").cast("long").alias("tickets")]
    sub = (det.groupBy("market", "month", "section").agg(*sums)
           .withColumn("row_type", F.lit("subtotal")).withColumn("store_id", F.lit(None).cast("long")))
    tot = (det.groupBy("market", "month").agg(*sums).withColumn("section", F.lit("all"))
           .withColumn("row_type", F.lit("total")).withColumn("store_id", F.lit(None).cast("long")))
    out = det.unionByName(sub).unionByName(tot)
    return out.select("market", "month", "section", "row_type", "store_id", "sales", "sales_ly", "tickets",
                      whole_ratio(F.col("sales"), F.col("tickets")).alias("avg_ticket"),
                      growth(F.col("sales"), F.col("sales_ly"), "unit_base").alias("growth"))


def store_row_numbering(spark: SparkSession, root: str) -> DataFrame:
    """Stores of each market and month numbered by name and by sales."""
    kpis = store_month_kpis(spark, root)
    config = read_source(spark, root, "pos_config").select(F.col("id").alias("store_id"), "name", "kind")
    rows = kpis.join(config, "store_id", "left").withColumn(
        "section", F.when(F.col("kind") == "channel", F.lit("channel")).otherwise(F.lit("stores")))
    part = Window.partitionBy("market", "month", "section")
    return rows.select(
        "market", "month", "store_id", "section", "name", "sales",
        F.row_number().over(part.orderBy(F.col("name").asc_nulls_last(), "store_id")).alias("row_no_name"),
        F.row_number().over(part.orderBy(F.col("sales").desc(), "store_id")).alias("row_no_sales"))


def _daily_invoiced(spark, root):
    lines = pos_lines(spark, root).where(F.col("state") == "invoiced")
    return (lines.groupBy("market", "store_id", F.col("line_business_date").alias("d"))
            .agg(F.sum("price_subtotal").alias("sales")))


def store_yoy_daily(spark: SparkSession, root: str, year: int = COMPARE_YEAR) -> DataFrame:
    """Every store's business-day sales beside the same calendar date a year
    earlier (Feb 29 compares with Feb 28), keeping new and closed stores."""
    daily = _daily_invoiced(spark, root)
    cur = daily.where(_in_year("d", year)).select("market", "store_id", "d", "sales", F.lit(0).alias("sales_ly"))
    # A date of last year is the twin of its date a year on and, for Feb 28
    # before a leap day, of Feb 29 too.
    ahead = F.add_months("d", 12)
    ly = (daily.where(_in_year("d", year - 1))
          .select("market", "store_id", F.col("d").alias("e"), "sales",
                  F.explode(F.array(ahead, F.date_add(ahead, 1))).alias("d"))
          .where(year_earlier(F.col("d")) == F.col("e"))
          .select("market", "store_id", "d", F.lit(0).alias("sales"), F.col("sales").alias("sales_ly")))
    both = (cur.unionByName(ly).groupBy("market", "store_id", "d")
            .agg(money(F.sum("sales")).alias("sales"), money(F.sum("sales_ly")).alias("sales_ly")))
    return both.select("market", "store_id", F.col("d").alias("business_date"),
                       year_earlier(F.col("d")).alias("ly_date"), "sales", "sales_ly",
                       growth(F.col("sales"), F.col("sales_ly"), "base_100").alias("growth"))


def store_mtd_running(spark: SparkSession, root: str, year: int = COMPARE_YEAR) -> DataFrame:
    """For every store and business day of the year with sales, month-to-date
    sales so far beside last year's month-to-date to the twin date."""
    daily = _daily_invoiced(spark, root).withColumn("month", month_start("d"))
    run = Window.partitionBy("store_id", "month").orderBy("d", "_req").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    cur = daily.where(_in_year("d", year))
    mtd = cur.withColumn("_req", F.lit(0)).withColumn("mtd", F.sum("sales").over(run.orderBy("d")))
    # Last year's month to date at the twin date: twin-date requests are
    # merged into last year's daily rows and the running sum is read there.
    asks = cur.select("market", "store_id", year_earlier(F.col("d")).alias("ly_date"), F.col("d").alias("_for"))
    facts = daily.where(_in_year("d", year - 1)).select(
        "store_id", "month", "d", F.lit(0).alias("_req"), "sales", F.lit(None).cast("date").alias("_for"))
    reqs = asks.select("store_id", month_start("ly_date").alias("month"), F.col("ly_date").alias("d"),
                       F.lit(1).alias("_req"), F.lit(0).alias("sales"), "_for")
    ly = (facts.unionByName(reqs).withColumn("mtd_ly", F.sum("sales").over(run))
          .where(F.col("_req") == 1).select("store_id", F.col("_for").alias("d"), "mtd_ly"))
    out = mtd.join(ly, ["store_id", "d"], "left")
    mtd_c, ly_c = money(F.col("mtd")), money(F.coalesce(F.col("mtd_ly"), F.lit(0)))
    return out.select("market", "store_id", F.col("d").alias("business_date"),
                      year_earlier(F.col("d")).alias("ly_date"), mtd_c.alias("mtd"), ly_c.alias("mtd_ly"),
                      growth(mtd_c, ly_c, "base_100").alias("growth"))


def top_sellers_by_store_month(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The best-selling sellers of each POS store and month."""
    lines = pos_lines(spark, root).where(F.col("state") == "invoiced")
    per = (lines.groupBy("market", "store_id", _month(), "seller_id")
           .agg(money(F.sum("price_subtotal")).alias("sales"), F.count_distinct("order_id").alias("tickets")))
    w = Window.partitionBy("store_id", "month").orderBy(F.col("sales").desc(), "seller_id")
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("market", "store_id", "month", "rank", "seller_id", "sales", "tickets"))


def top_products_by_market_month(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The products with the most merchandise revenue per market and month."""
    lines = (pos_lines(spark, root).where(F.col("state") == "invoiced")
             .where(F.col("product_id").isNotNull() & ~nonmerch_exact(F.col("categ_name"))))
    per = (lines.groupBy("market", _month(), "product_id")
           .agg(money(F.sum("price_subtotal")).alias("sales"), qty(F.sum("qty")).alias("units")))
    w = Window.partitionBy("market", "month").orderBy(F.col("sales").desc(), "product_id")
    best = per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    names = read_source(spark, root, "product").select(F.col("id").alias("product_id"), "name")
    return best.join(names, "product_id", "left").select("market", "month", "rank", "product_id", "name",
                                                         "sales", "units")


def late_sync_impact(spark: SparkSession, root: str) -> DataFrame:
    """Sales recorded on a later business day than they happened, per store
    and sale day."""
    lines = pos_lines(spark, root, header_cols=("state", "config_id", "create_date", "date_order"))
    tickets = (lines.groupBy("order_id", "market", "store_id")
               .agg(F.first("header_business_date").alias("record_day"),
                    F.to_date(F.first("h_date_order") - F.expr("INTERVAL 5 HOURS")).alias("sale_day"),
                    F.sum("price_subtotal").alias("sales"))
               .where(F.col("record_day") > F.col("sale_day")))
    return (tickets.groupBy("market", "store_id", "sale_day")
            .agg(F.count(F.lit(1)).alias("late_tickets"), money(F.sum("sales")).alias("late_sales"),
                 F.max(F.datediff("record_day", "sale_day")).cast("int").alias("max_lag_days"),
                 F.min("record_day").alias("first_record_day")))


def approx_daily_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Exact sales and estimated distinct tickets per market and business day
    (a HyperLogLog sketch that is close to exact for small counts)."""
    lines = pos_lines(spark, root)
    return (lines.groupBy("market", F.col("line_business_date").alias("business_date"))
            .agg(money(F.sum("price_subtotal")).alias("sales"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("order_id", 16)).alias("tickets")))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Exact tickets and estimated distinct loyalty customers per store and month."""
    lines = pos_lines(spark, root, header_cols=("state", "config_id", "create_date", "partner_id"))
    tickets = lines.groupBy("order_id").agg(
        F.first("market").alias("market"), F.first("store_id").alias("store_id"),
        month_start(F.first("header_business_date")).alias("month"), F.first("h_partner_id").alias("partner_id"))
    return (tickets.groupBy("market", "store_id", "month")
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.approx_count_distinct("partner_id", 0.01).alias("customers")))


def approx_ticket_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile invoiced ticket value per
    market and month; each value is one of the group's ticket amounts."""
    from .pos import ticket_summary

    t = ticket_summary(spark, root).where(F.col("state") == "invoiced")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], 10000)
    out = (t.groupBy("market", month_start(F.col("header_day")).alias("month"))
           .agg(F.count(F.lit(1)).alias("tickets"), q.alias("_q")))
    return out.select("market", "month", "tickets", *[F.col("_q")[i].cast("decimal(18,2)").alias(n)
                                                      for i, n in enumerate(("p50", "p90", "p99"))])


def store_name_forms(spark: SparkSession, root: str) -> DataFrame:
    """Every store name as stored, upper-cased for grouping and title-cased
    for showing."""
    c = read_source(spark, root, "pos_config")
    return c.select("id", "market", "name", F.upper("name").alias("upper_name"),
                    title_case(F.col("name")).alias("title_name"))


def store_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Stores of one market whose names become equal once upper-cased.

    The store table is a fixed-size dimension, so collecting the ids of one
    name is bounded.
    """
    c = read_source(spark, root, "pos_config").where(F.col("name").isNotNull())
    g = (c.groupBy("market", F.upper("name").alias("upper_name"))
         .agg(F.array_sort(F.collect_list("id")).alias("store_ids"),
              F.array_sort(F.collect_set("name")).alias("names")))
    return g.where(F.size("store_ids") >= 2)


def _format_input(spark, root):
    kpis = store_month_kpis(spark, root).select("market", "store_id", "month", "sales")
    g = growth_by_policy(spark, root).select("market", "store_id", "month", "base_100")
    return kpis.join(g, ["market", "store_id", "month"], "left")


def amount_text_format(spark: SparkSession, root: str) -> DataFrame:
    """Monthly store sales and growth as report text, US and Latin styles."""
    rows = _format_input(spark, root)
    return rows.select("market", "store_id", "month", "sales",
                       us_amount(F.col("sales"), 2).alias("us_2"),
                       latin_amount(F.col("sales"), 2).alias("latin_2"),
                       us_amount(F.col("sales"), 0).alias("us_0"),
                       percent_text(F.col("base_100")).alias("growth_text"))


def amount_text_parse(spark: SparkSession, root: str) -> DataFrame:
    """Amount texts in US or Latin style parsed back to numbers; bad or
    missing text gives 0. Texts are the formatted monthly store sales plus
    invalid and missing examples."""
    values = store_month_kpis(spark, root).select("sales").distinct()
    texts = (values.select(us_amount(F.col("sales"), 2).alias("text"), F.lit("us").alias("style"))
             .unionByName(values.select(latin_amount(F.col("sales"), 2).alias("text"), F.lit("latin").alias("style"))))
    odd = spark.createDataFrame([(t, s) for t in ("abc", "", None) for s in ("us", "latin")],
                                "text string, style string")
    texts = texts.unionByName(odd).distinct()
    parsed = F.when(F.col("style") == "us", parse_amount(F.col("text"), "us")).otherwise(
        parse_amount(F.col("text"), "latin"))
    return texts.select("text", "style", parsed.alias("parsed"))


def seller_branch_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of stores linked by sellers working in more than one of them.

    Each user's branch list links every listed store to the list's least
    store (a star, not all pairs). A store without links is a group of its own.
    """
    stores = read_source(spark, root, "pos_config").select(F.col("id").alias("node"))
    members = (seller_branches(spark, root).join(stores, F.col("branch_id") == F.col("node"), "left_semi"))
    hub = members.groupBy("seller_id").agg(F.min("branch_id").alias("hub"))
    star = members.join(hub, "seller_id").select(F.col("hub").alias("a"), F.col("branch_id").alias("b"))
    labels = (stores.join(connected_components(star), "node", "left")
              .select("node", F.coalesce("component", "node").alias("comp")))
    size = labels.groupBy("comp").agg(F.count(F.lit(1)).cast("int").alias("size"))
    sellers = (members.join(labels, F.col("branch_id") == F.col("node"))
               .groupBy("comp").agg(F.count_distinct("seller_id").alias("sellers")))
    return (labels.join(size, "comp").join(sellers, "comp", "left")
            .select(F.col("node").alias("store_id"), F.col("comp").alias("component"), "size",
                    F.coalesce(F.col("sellers"), F.lit(0)).alias("sellers")))
