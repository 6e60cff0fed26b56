"""Parser of the landed FX feed payloads.

A payload is a JSON document ``{"base": "USD", "date": "YYYY-MM-DD",
"rates": {"GTQ": 7.8, ...}}`` giving local units per USD. It is valid when it
parses as an object whose ``rates`` is an object and whose ``date`` is a
``YYYY-MM-DD`` date. Each numeric rate gives one row; null or non-numeric
rates give none. Invalid payloads are set aside with a reason.

Parsing uses Spark's VARIANT type, so numbers keep their exact decimal text
and no per-row Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUMERIC = r"^(DECIMAL|BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT)"
_DATE = r"^\d{4}-\d{2}-\d{2}$"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _parsed(snapshots: DataFrame) -> DataFrame:
    v = F.try_parse_json("payload")
    doc = snapshots.select("id", "fetched_at", "provider", "payload", v.alias("_v"))
    date_v = F.try_variant_get("_v", "$.date", "variant")
    rates_v = F.try_variant_get("_v", "$.rates", "variant")
    date_s = F.try_variant_get("_v", "$.date", "string")
    reason = (F.when(F.col("_v").isNull(), F.lit("not json"))
              .when(~_kind(F.col("_v")).startswith("OBJECT"), F.lit("not an object"))
              .when(rates_v.isNull() | ~_kind(rates_v).startswith("OBJECT"), F.lit("rates not an object"))
              .when(date_v.isNull() | (_kind(date_v) != "STRING") | ~date_s.rlike(_DATE)
                    | F.try_to_date(date_s, "yyyy-MM-dd").isNull(), F.lit("bad date")))
    return doc.withColumn("reason", reason)


def parse_fx_payloads(snapshots: DataFrame) -> DataFrame:
    """One row per valid payload and numeric rate:
    ``snapshot_id, fetched_at, provider, rate_date, currency, units_per_usd``."""
    ok = _parsed(snapshots).where(F.col("reason").isNull())
    rates = F.try_variant_get("_v", "$.rates", "map<string,variant>")
    exploded = ok.select(
        F.col("id").alias("snapshot_id"), "fetched_at", "provider",
        F.to_date(F.try_variant_get("_v", "$.date", "string")).alias("rate_date"),
        F.explode(rates).alias("currency", "_rate"))
    numeric = _kind(F.col("_rate")).rlike(_NUMERIC)
    return (exploded.where(numeric)
            .select("snapshot_id", "fetched_at", "provider", "rate_date", "currency",
                    F.try_variant_get("_rate", "$", "double").alias("units_per_usd"),
                    F.try_variant_get("_rate", "$", "decimal(24,10)").alias("units_per_usd_exact")))


def quarantined_fx_payloads(snapshots: DataFrame) -> DataFrame:
    """Payloads that cannot be read: ``snapshot_id, fetched_at, provider, reason, payload``."""
    bad = _parsed(snapshots).where(F.col("reason").isNotNull())
    return bad.select(F.col("id").alias("snapshot_id"), "fetched_at", "provider", "reason", "payload")
