"""Data quality: repeated rows, links that lead nowhere and values that contradict each other."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.grouping import combine_single_rows
from marketlens.sources.tables import convert_column

REPEATED = "repeated"

# Per table: rule, column, and the table and column where its value must occur.
LINKS = {
    "market_orders": [("no_customer", "customer_id", "customers", "customer_id")],
    "order_items": [
        ("no_order", "order_id", "market_orders", "order_id"),
        ("no_product", "product_id", "products", "product_id"),
        ("no_seller", "seller_id", "sellers", "seller_id"),
    ],
    "order_payments": [("no_order", "order_id", "market_orders", "order_id")],
    "order_reviews": [("no_order", "order_id", "market_orders", "order_id")],
    "products": [("no_translation", "product_category_name", "category_translation", "product_category_name")],
    "customers": [("no_location", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix")],
    "sellers": [("no_location", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix")],
}


def _early_delivery() -> Column:
    return F.col("order_delivered_customer_date") < F.col("order_purchase_timestamp")


def _delivery_status() -> Column:
    """Delivered without a time of delivery, or the other way round."""
    return F.col("order_status").eqNullSafe("delivered") != F.col("order_delivered_customer_date").isNotNull()


def _bad_date() -> Column:
    """A date that typing the table would lose."""
    texts = [F.col("review_creation_date"), F.col("review_answer_timestamp")]
    lost = [t.isNotNull() & convert_column(t, T.StringType(), T.TimestampNTZType()).isNull() for t in texts]
    return lost[0] | lost[1]


# Per table: rules that a row breaks by itself.
CONTRADICTIONS: dict[str, dict[str, Callable[[], Column]]] = {
    "market_orders": {"early_delivery": _early_delivery, "delivery_status": _delivery_status},
    "order_reviews": {"bad_date": _bad_date},
}


def rules_of(name: str) -> list[str]:
    """The rules of a table, beside that of repeated rows."""
    return [rule for rule, *_ in LINKS.get(name, ())] + [*CONTRADICTIONS.get(name, ())]


def broken_rows(tables: Mapping[str, DataFrame], name: str) -> DataFrame:
    """The rows of a table that break a rule, with ``table_name`` and the ``rules`` they break.

    Every repeated row is there. A null leads nowhere and breaks no link. Links are looked up
    among the distinct values of the other table, so no row is repeated by it.
    """
    rows = tables[name]
    broken = {}
    for rule, column, other, key in LINKS.get(name, ()):
        known = tables[other].select(F.col(key).alias(f"_{rule}")).distinct()
        rows = rows.join(known, F.col(column) == F.col(f"_{rule}"), "left")
        broken[rule] = F.col(column).isNotNull() & F.col(f"_{rule}").isNull()
    broken |= {rule: condition() for rule, condition in CONTRADICTIONS.get(name, {}).items()}
    rules = F.array_compact(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in broken.items()]))
    flagged = rows.select(F.lit(name).alias("table_name"), *tables[name].columns, rules.alias("rules"))
    return flagged.where(F.size("rules") > 0)


def rule_counts(table: DataFrame, name: str, broken: DataFrame | None) -> DataFrame:
    """All rows of a table and those that break each rule; ``broken`` is from ``broken_rows``."""
    copies = table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("_n"))
    parts = [copies.agg(F.sum("_n").alias("rows"), F.sum(F.col("_n") - 1).alias(REPEATED))]
    if broken is not None:
        parts.append(broken.agg(*[F.count_if(F.array_contains("rules", r)).alias(r) for r in rules_of(name)]))
    found = [
        F.struct(F.lit(rule).alias("rule"), F.coalesce("rows", F.lit(0)).alias("rows"),
                 F.coalesce(rule, F.lit(0)).alias("bad_rows"))
        for rule in [REPEATED, *rules_of(name)]
    ]
    return combine_single_rows(*parts).select(F.lit(name).alias("table_name"), F.inline(F.array(*found)))
