"""Compare a Spark result with the reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["account_move_line", "pos_config", "product", "app_user", "fx_snapshot", "pos_order", "pos_order_line",
          "sale_order", "sale_order_line", "ledger_line", "journal_line", "flat_invoice", "till_txn"]


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize() if v != 0 else decimal.Decimal(0)))
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, int):
        return ("d", str(decimal.Decimal(v)))
    if isinstance(v, dt.datetime):
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("t", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return ("s", str(v))


def rows_of(values) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in values), key=repr)


def compare(spark_df, con, sql: str, limit: int = 5):
    """Return (ok, message). Columns are matched by position after checking names."""
    rel = con.sql(sql)
    want_cols = [c.lower() for c in rel.columns]
    got_cols = [c.lower() for c in spark_df.columns]
    if want_cols != got_cols:
        return False, f"columns differ: spark {got_cols} vs sql {want_cols}"
    want = rows_of(rel.fetchall())
    got = rows_of([tuple(r) for r in spark_df.collect()])
    if want == got:
        return True, f"{len(got)} rows match"
    ws, gs = set(want), set(got)
    only_s = [r for r in got if r not in ws][:limit]
    only_w = [r for r in want if r not in gs][:limit]
    return False, (f"spark {len(got)} rows, sql {len(want)} rows\n only spark: {only_s}\n only sql: {only_w}")
