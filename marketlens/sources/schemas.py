"""Declared schemas of the marketplace tables.

Each table has a *stored* schema (what the Parquet or CSV source holds) and a *typed*
schema used after ingestion: money becomes exact two-decimal values and review dates,
stored as text, become timestamps. Columns are always bound by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_TOTAL = T.DecimalType(38, 2)

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


STORED: dict[str, T.StructType] = {
    "market_orders": _struct(
        ("order_id", _S),
        ("customer_id", _S),
        ("order_status", _S),
        ("order_purchase_timestamp", _TS),
        ("order_approved_at", _TS),
        ("order_delivered_carrier_date", _TS),
        ("order_delivered_customer_date", _TS),
        ("order_estimated_delivery_date", _TS),
    ),
    "order_items": _struct(
        ("order_id", _S),
        ("order_item_id", _I),
        ("product_id", _S),
        ("seller_id", _S),
        ("shipping_limit_date", _TS),
        ("price", _D),
        ("freight_value", _D),
    ),
    "order_payments": _struct(
        ("order_id", _S),
        ("payment_sequential", _I),
        ("payment_type", _S),
        ("payment_installments", _I),
        ("payment_value", _D),
    ),
    "order_reviews": _struct(
        ("review_id", _S),
        ("order_id", _S),
        ("review_score", _I),
        ("review_comment_title", _S),
        ("review_comment_message", _S),
        ("review_creation_date", _S),
        ("review_answer_timestamp", _S),
    ),
    "customers": _struct(
        ("customer_id", _S),
        ("customer_unique_id", _S),
        ("customer_zip_code_prefix", _S),
        ("customer_city", _S),
        ("customer_state", _S),
    ),
    "sellers": _struct(
        ("seller_id", _S),
        ("seller_zip_code_prefix", _S),
        ("seller_city", _S),
        ("seller_state", _S),
    ),
    "products": _struct(
        ("product_id", _S),
        ("product_category_name", _S),
        ("product_name_length", _I),
        ("product_description_length", _I),
        ("product_photos_qty", _I),
        ("product_weight_g", _I),
        ("product_length_cm", _I),
        ("product_height_cm", _I),
        ("product_width_cm", _I),
    ),
    "category_translation": _struct(
        ("product_category_name", _S),
        ("product_category_name_english", _S),
    ),
    "geolocation": _struct(
        ("geolocation_zip_code_prefix", _S),
        ("geolocation_lat", _D),
        ("geolocation_lng", _D),
        ("geolocation_city", _S),
        ("geolocation_state", _S),
    ),
    "advice_replies": _struct(
        ("reply_id", _L),
        ("seller_id", _S),
        ("attempt", _I),
        ("model", _S),
        ("received_at", _TS),
        ("content", _S),
    ),
}

# Columns whose type changes when a table is typed.
TYPED_OVERRIDES: dict[str, dict[str, T.DataType]] = {
    "order_items": {"price": MONEY, "freight_value": MONEY},
    "order_payments": {"payment_value": MONEY},
    "order_reviews": {"review_creation_date": _TS, "review_answer_timestamp": _TS},
}

# Tables every analysis needs; the others may be absent.
REQUIRED = ("market_orders", "order_payments")

TABLE_NAMES = tuple(STORED)


def typed_schema(name: str) -> T.StructType:
    overrides = TYPED_OVERRIDES.get(name, {})
    return T.StructType(
        [T.StructField(f.name, overrides.get(f.name, f.dataType), True) for f in STORED[name].fields]
    )


def check_name(name: str) -> str:
    if name not in STORED:
        raise KeyError(f"unknown table {name!r}; valid names: {', '.join(TABLE_NAMES)}")
    return name
