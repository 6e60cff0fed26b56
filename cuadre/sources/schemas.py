"""Declared schemas of the raw sources.

Money is ``decimal(18,2)`` in the market currency, quantities
``decimal(18,3)``, rates ``decimal(18,8)`` and times are local wall-clock
timestamps without zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(18, 3)
RATE = T.DecimalType(18, 8)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "pos_config": _schema(
        ("id", T.LongType()), ("code", T.StringType()), ("name", T.StringType()),
        ("market", T.StringType()), ("kind", T.StringType()),
        ("region", T.StringType()), ("currency", T.StringType())),
    "product": _schema(
        ("id", T.LongType()), ("product_tmpl_id", T.LongType()),
        ("default_code", T.StringType()), ("name", T.StringType()),
        ("categ_id", T.LongType()), ("categ_name", T.StringType()),
        ("list_price", MONEY)),
    "app_user": _schema(
        ("id", T.LongType()), ("partner_id", T.LongType()), ("login", T.StringType()),
        ("name_large", T.StringType()), ("business_unit", T.StringType()),
        ("branch_ids", T.ArrayType(T.LongType(), True)), ("market", T.StringType())),
    "fx_snapshot": _schema(
        ("id", T.LongType()), ("fetched_at", TS), ("provider", T.StringType()),
        ("payload", T.StringType())),
    "pos_order": _schema(
        ("id", T.LongType()), ("name", T.StringType()), ("config_id", T.LongType()),
        ("user_id", T.LongType()), ("partner_id", T.LongType()),
        ("state", T.StringType()), ("date_order", TS), ("create_date", TS),
        ("write_date", TS)),
    "pos_order_line": _schema(
        ("id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("full_product_name", T.StringType()), ("create_uid", T.LongType()),
        ("create_date", TS), ("qty", QTY), ("price_unit", MONEY),
        ("discount", T.DecimalType(5, 2)), ("price_subtotal", MONEY)),
    "sale_order": _schema(
        ("id", T.LongType()), ("name", T.StringType()), ("create_uid", T.LongType()),
        ("partner_id", T.LongType()), ("date_order", TS), ("state", T.StringType()),
        ("currency_rate", RATE)),
    "sale_order_line": _schema(
        ("id", T.LongType()), ("order_id", T.LongType()), ("product_id", T.LongType()),
        ("create_uid", T.LongType()), ("create_date", TS),
        ("invoice_status", T.StringType()), ("currency_code", T.StringType()),
        ("untaxed_amount_invoiced", MONEY), ("price_subtotal", MONEY),
        ("qty_invoiced", QTY)),
    "ledger_line": _schema(
        ("doc_entry", T.LongType()), ("obj_type", T.StringType()),
        ("market", T.StringType()), ("doc_date", T.DateType()),
        ("disc_prcnt", T.DecimalType(9, 4)), ("disc_sum", MONEY),
        ("vis_order", T.IntegerType()), ("acct_code", T.StringType()),
        ("ocrcode", T.StringType()), ("quantity", QTY), ("line_total", MONEY)),
    "journal_line": _schema(
        ("trans_id", T.LongType()), ("line_id", T.IntegerType()),
        ("market", T.StringType()), ("trans_type", T.StringType()),
        ("created_by", T.LongType()), ("ref_date", T.DateType()),
        ("account", T.StringType()), ("profit_code", T.StringType()),
        ("debit", MONEY), ("credit", MONEY), ("base_ref", T.LongType())),
    "flat_invoice": _schema(
        ("number", T.StringType()), ("store_name", T.StringType()),
        ("store_departament", T.StringType()), ("document_date", TS),
        ("total_quantity", QTY), ("total_price", MONEY)),
    "till_txn": _schema(
        ("id", T.LongType()), ("c_numero", T.StringType()),
        ("c_localidad", T.StringType()), ("c_concepto", T.StringType()),
        ("f_fecha", TS), ("cantidad", QTY), ("total", MONEY)),
    "account_move_line": _schema(
        ("id", T.LongType()), ("move_id", T.LongType()), ("account_id", T.LongType()),
        ("create_uid", T.LongType()), ("date", T.DateType()), ("currency_code", T.StringType()),
        ("debit", MONEY), ("credit", MONEY)),
}
