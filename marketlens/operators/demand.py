"""Monthly order demand: distinct orders per purchase month, gap-filled per series.

A series is one group of ``by`` (the whole marketplace without keys). Each series runs
from its own first to its own last purchase month, with 0 for empty months in between,
so grouped and separate runs give the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import month_start
from marketlens.operators.grouping import Keys, grouped_agg, keys


def order_months(orders: DataFrame, keep: Keys = ()) -> DataFrame:
    """``(order_id, month)`` of every order row with a purchase time, plus ``keep`` columns.

    A repeated order row stays repeated: the counts below are distinct.
    """
    return orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", month_start("order_purchase_timestamp").alias("month"), *keys(keep)
    )


def with_month(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Rows that carry ``order_id``, such as items, with their order's purchase month.

    A repeated order row counts once, so no row is repeated; rows whose order is missing or
    undated drop out. Orders are dealt by ``order_id`` before they are made distinct, so the
    join finds them in place and moves them only once.
    """
    once = months.select("order_id", "month").repartition("order_id").distinct()
    return rows.join(once, "order_id", "inner")


def members_by_month(members: DataFrame, months: DataFrame, key: str) -> DataFrame:
    """Attach purchase months to ``(key, order_id)`` memberships, such as seller or category."""
    return with_month(members.select(key, "order_id"), months)


def monthly_counts(rows: DataFrame, by: Keys = ()) -> DataFrame:
    """Distinct orders per ``(by, month)`` over rows that carry ``order_id`` and ``month``."""
    by = keys(by)
    return rows.groupBy(*by, "month").agg(F.count_distinct("order_id").alias("order_count"))


def fill_month_gaps(counts: DataFrame, by: Keys = (), value: str = "order_count") -> DataFrame:
    """Add a 0 row for every missing month between each series' first and last month.

    Each series' months are gathered in one map, which the calendar bounds, and spread again
    over the whole span, so the counts are computed once and joined to nothing.
    """
    by = keys(by)
    series = grouped_agg(
        counts, by,
        F.min("month").alias("_first"),
        F.max("month").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("month", value))).alias("_values"),
    )
    spread = series.select(*by, "_values", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    found = F.col("_values")[F.col("month")]
    return spread.select(*by, "month", F.coalesce(found, F.lit(0)).cast("long").alias(value))


def monthly_series(rows: DataFrame, by: Keys = ()) -> DataFrame:
    """Gap-filled monthly distinct order counts per series (unordered).

    ``rows`` carry ``order_id``, ``month`` (null months are ignored) and the ``by`` columns.
    """
    by = keys(by)
    counts = monthly_counts(rows.where(F.col("month").isNotNull()), by)
    return fill_month_gaps(counts, by)


def monthly_demand(rows: DataFrame, by: Keys = ()) -> DataFrame:
    """:func:`monthly_series` ordered by series and month."""
    by = keys(by)
    return monthly_series(rows, by).orderBy(*by, "month")
