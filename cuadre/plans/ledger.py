"""Ledger revenue of Costa Rica and Panama: invoices, credit notes and
journal entries.

A document is ``(market, obj_type, doc_entry)``; invoice (``'13'``) and
credit-note (``'14'``) numbers overlap, so every join to a document uses all
three. Ledger lines are distinct by ``(market, obj_type, doc_entry,
vis_order)``; journal lines by ``(market, trans_id, line_id)``. Copies are
removed by aggregates whose partial step runs map-side, so repeated
exports collapse before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numeric import money, qty
from ..operators.periods import date_in_windows
from ..sources import read_source

# Revenue accounts of each ledger market.
REVENUE_ACCOUNTS = {
    "CR": ["4110101", "4110102", "4110103", "4120101", "4130101", "4130102"],
    "PA": ["4-01-01", "4-01-02", "4-02-01", "4-03-05"],
}
# Business units that are the modern (non-store) channel.
CHANNEL_UNITS = {"CR": ["CM1", "CM2", "CM3", "CM4"], "PA": ["PCM", "PWEB"]}
RECEIVABLE_ACCOUNT = "1105001"
INVOICE, CREDIT_NOTE, MANUAL = "13", "14", "30"
DOC_KEY = ["market", "obj_type", "doc_entry"]


def on_revenue_account(market: Column, account: Column) -> Column:
    pred = F.lit(False)
    for m, accounts in REVENUE_ACCOUNTS.items():
        pred = pred | ((market == m) & account.isin(accounts))
    return pred


def ledger_lines(spark: SparkSession, root: str, only: Column | None = None) -> DataFrame:
    """Distinct ledger lines (repeated exports of a line are copies), or those of
    them that ``only`` selects. Copies agree in all columns, so the scan applies it."""
    lines = read_source(spark, root, "ledger_line")
    return (lines if only is None else lines.where(only)).dropDuplicates([*DOC_KEY, "vis_order"])


def journal_lines(spark: SparkSession, root: str, only: Column | None = None) -> DataFrame:
    lines = read_source(spark, root, "journal_line")
    return (lines if only is None else lines.where(only)).dropDuplicates(["market", "trans_id", "line_id"])


def _bounds(day: str, windows, markets) -> Column | None:
    """Literal bounds of dates and markets for a scan."""
    if windows is None and markets is None:
        return None
    return date_in_windows(F.col(day), windows) & (F.lit(True) if markets is None else F.col("market").isin(list(markets)))


def net_of_percent(line_total: Column, pct: Column) -> Column:
    """Line amount net of the header percent discount, to 2 dp per line."""
    return money(F.round(line_total - line_total * F.coalesce(pct, F.lit(0)) / 100, 2))


def ledger_net_revenue(spark: SparkSession, root: str, windows=None, markets=None) -> DataFrame:
    """Net revenue per market, date, business unit and source (invoice,
    credit_note, journal) on the revenue accounts. ``windows`` (inclusive ranges of
    dates) and ``markets`` restrict what is read."""
    lines = ledger_lines(spark, root, _bounds("doc_date", windows, markets)).where(on_revenue_account(F.col("market"), F.col("acct_code"))
                                            & F.col("obj_type").isin(INVOICE, CREDIT_NOTE))
    sign = F.when(F.col("obj_type") == CREDIT_NOTE, F.lit(-1)).otherwise(F.lit(1))
    docs = lines.select(
        "market", F.col("doc_date").alias("date"), F.col("ocrcode").alias("unit"),
        F.when(F.col("obj_type") == INVOICE, F.lit("invoice")).otherwise(F.lit("credit_note")).alias("source"),
        (net_of_percent(F.col("line_total"), F.col("disc_prcnt")) * sign).alias("amount"),
        (F.col("quantity") * sign).alias("units"))
    journal = (journal_lines(spark, root, _bounds("ref_date", windows, markets))
               .where((F.col("trans_type") == MANUAL) & on_revenue_account(F.col("market"), F.col("account")))
               .select("market", F.col("ref_date").alias("date"), F.col("profit_code").alias("unit"),
                       F.lit("journal").alias("source"), (F.col("credit") - F.col("debit")).alias("amount"),
                       F.lit(0).cast("decimal(18,3)").alias("units")))
    return (docs.unionByName(journal).groupBy("market", "date", "unit", "source")
            .agg(money(F.sum("amount")).alias("amount"), qty(F.sum("units")).alias("units")))


def document_positions(lines: DataFrame) -> DataFrame:
    """Per document: positions (max vis_order + 1), distinct line count and
    header discount amount."""
    return (lines.groupBy(*DOC_KEY)
            .agg((F.max("vis_order") + 1).cast("int").alias("positions"),
                 F.count(F.lit(1)).cast("int").alias("line_count"),
                 F.max("disc_sum").alias("doc_disc_sum")))


def journal_revenue(spark: SparkSession, root: str, windows=None, markets=None) -> DataFrame:
    """Journal-driven revenue: manual entries, plus the document lines each
    invoice or credit-note entry reaches on its revenue accounts, net of the
    header discount spread evenly over the document's positions.

    For some ``windows`` (inclusive ranges of dates) or ``markets``, the entries with a
    line there are found first. Only their lines, and the documents that
    these name, go on to the joins, however old a document is.
    """
    only = _bounds("ref_date", windows, markets)
    j = journal_lines(spark, root, None if markets is None else F.col("market").isin(list(markets)))
    if only is not None:
        j = j.join(read_source(spark, root, "journal_line").where(only).select("market", "trans_id").distinct(),
                   ["market", "trans_id"], "left_semi")
    j = j.where(on_revenue_account(F.col("market"), F.col("account")))
    manual = j.where(F.col("trans_type") == MANUAL).select(
        "market", "ref_date", F.col("profit_code").alias("unit"), "trans_type",
        (F.col("credit") - F.col("debit")).alias("amount"), F.lit(0).cast("decimal(18,3)").alias("units"))
    # One posting per (transaction, account): the first journal line.
    first = F.min_by(F.struct("ref_date", "profit_code", "trans_type", "base_ref"), F.col("line_id"))
    posts = (j.where(F.col("trans_type").isin(INVOICE, CREDIT_NOTE))
             .groupBy("market", "trans_id", "account").agg(first.alias("p"))
             .select("market", "account", "p.*"))
    lines = read_source(spark, root, "ledger_line")
    if only is not None:
        named = posts.select("market", F.col("trans_type").alias("obj_type"), F.col("base_ref").alias("doc_entry"))
        lines = lines.join(named.distinct(), DOC_KEY, "left_semi")
    lines = lines.dropDuplicates([*DOC_KEY, "vis_order"])
    docs = lines.join(document_positions(lines), DOC_KEY)
    share = F.when(F.col("doc_disc_sum") == 0, F.lit(0)).otherwise(F.col("doc_disc_sum") / F.col("positions"))
    sign = F.when(F.col("obj_type") == CREDIT_NOTE, F.lit(-1)).otherwise(F.lit(1))
    reached = (posts.join(docs, (posts.market == docs.market) & (posts.trans_type == docs.obj_type)
                          & (posts.base_ref == docs.doc_entry) & (posts.account == docs.acct_code))
               .select(posts.market, "ref_date", F.col("profit_code").alias("unit"), "trans_type",
                       ((F.col("line_total") - share) * sign).alias("amount"),
                       (F.col("quantity") * sign).alias("units")))
    return (manual.unionByName(reached).where(date_in_windows(F.col("ref_date"), windows))
            .groupBy("market", "ref_date", "unit", "trans_type")
            .agg(F.round(F.sum("amount"), 2).cast("decimal(18,2)").alias("amount"),
                 qty(F.sum("units")).alias("units")))


def ledger_document_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per invoice or credit note: gross, percent discount, header
    discount amount and net, with the stored sign."""
    lines = ledger_lines(spark, root)
    net = net_of_percent(F.col("line_total"), F.col("disc_prcnt"))
    out = (lines.groupBy(*DOC_KEY)
           .agg(F.min("doc_date").alias("doc_date"),
                F.min_by("ocrcode", "vis_order").alias("unit"),
                F.count(F.lit(1)).cast("int").alias("lines"),
                money(F.sum("line_total")).alias("gross"),
                money(F.sum(F.col("line_total") - net)).alias("pct_discount"),
                F.max("disc_sum").alias("disc_sum")))
    kind = (F.when(F.col("obj_type") == INVOICE, F.lit("invoice"))
            .when(F.col("obj_type") == CREDIT_NOTE, F.lit("credit_note")))
    return out.select(*DOC_KEY, kind.alias("kind"), "doc_date", "unit", "lines", "gross", "pct_discount",
                      "disc_sum", money(F.col("gross") - F.col("pct_discount") - F.col("disc_sum")).alias("net"))


def header_discount_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Header discount amount spread evenly over each document's lines, by
    position count and by line count; negative for credit notes."""
    lines = ledger_lines(spark, root)
    docs = lines.join(document_positions(lines), DOC_KEY).where(F.col("doc_disc_sum") != 0)
    sign = F.when(F.col("obj_type") == CREDIT_NOTE, F.lit(-1)).otherwise(F.lit(1))
    d = F.col("doc_disc_sum")
    return docs.select(
        *DOC_KEY, "vis_order", d.alias("disc_sum"), "positions", "line_count",
        (F.round(d / F.col("positions"), 6) * sign).cast("decimal(18,6)").alias("share_by_position"),
        (F.round(d / F.col("line_count"), 6) * sign).cast("decimal(18,6)").alias("share_by_count"))


def journal_document_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Journal postings of each invoice and credit note against the document's
    net lines, per account: match, mismatch, unposted or orphan."""
    lines = ledger_lines(spark, root)
    doc_net = (lines.groupBy(*DOC_KEY, F.col("acct_code").alias("account"))
               .agg(money(F.sum(net_of_percent(F.col("line_total"), F.col("disc_prcnt")))).alias("doc_net")))
    docs = lines.select(*DOC_KEY).distinct().withColumn("_doc", F.lit(True))
    j = journal_lines(spark, root).where(F.col("trans_type").isin(INVOICE, CREDIT_NOTE))
    signed = F.when(F.col("trans_type") == INVOICE, F.col("credit") - F.col("debit")).otherwise(
        F.col("debit") - F.col("credit"))
    jj = j.select("market", F.col("trans_type").alias("obj_type"), F.col("base_ref").alias("doc_entry"),
                  "account", signed.alias("amt"))
    has_journal = jj.select(*DOC_KEY).distinct().withColumn("_posted", F.lit(True))
    posted = (jj.where(F.col("account") != RECEIVABLE_ACCOUNT)
              .groupBy(*DOC_KEY, "account").agg(money(F.sum("amt")).alias("posted")))
    both = doc_net.join(posted, [*DOC_KEY, "account"], "full_outer")
    zero = F.lit(0).cast("decimal(18,2)")
    out = (both.join(docs, DOC_KEY, "left").join(has_journal, DOC_KEY, "left")
           .withColumn("doc_net", F.coalesce("doc_net", zero)).withColumn("posted", F.coalesce("posted", zero))
           .withColumn("diff", money(F.col("posted") - F.col("doc_net"))))
    status = (F.when(F.col("_doc").isNull(), F.lit("orphan"))
              .when(F.col("_posted").isNull(), F.lit("unposted"))
              .when(F.col("diff") == 0, F.lit("match")).otherwise(F.lit("mismatch")))
    return out.select(*DOC_KEY, "account", "doc_net", "posted", "diff", status.alias("status"))


def channel_label(market: Column, unit: Column, name: Column) -> tuple[Column, Column]:
    """(label, section) of a ledger business unit and its store name."""
    is_channel = unit.isNull() | (unit == "") | name.isNull() | (F.trim(name) == "")
    for m, codes in CHANNEL_UNITS.items():
        is_channel = is_channel | ((market == m) & unit.isin(codes))
    label = F.when(is_channel, F.lit("CANAL MODERNO")).otherwise(name)
    section = F.when(is_channel, F.lit("channel")).otherwise(F.lit("stores"))
    return label, section


def unit_names(spark: SparkSession, root: str) -> DataFrame:
    return read_source(spark, root, "pos_config").select(
        "market", F.col("code").alias("unit"), "name")


def unit_channel_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger and journal business unit of CR and PA labelled as a named
    store or the modern channel."""
    markets = list(CHANNEL_UNITS)
    units = (read_source(spark, root, "ledger_line").select("market", F.col("ocrcode").alias("unit"))
             .unionByName(read_source(spark, root, "journal_line")
                          .select("market", F.col("profit_code").alias("unit")))
             .where(F.col("market").isin(markets)).distinct())
    named = units.join(unit_names(spark, root), ["market", "unit"], "left")
    label, section = channel_label(F.col("market"), F.col("unit"), F.col("name"))
    return named.select("market", "unit", "name", label.alias("label"), section.alias("section"))
