"""Table profiles, purchase date range and the dashboard's long-form metric cards."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import month_start


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, columns and missing cells (nulls, and NaN in floating columns) of one table."""
    missing = [
        F.count_if(F.col(f.name).isNull() | F.isnan(f.name))
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
        else F.count_if(F.col(f.name).isNull())
        for f in df.schema.fields
    ]
    total = reduce(lambda a, b: a + b, missing, F.lit(0).cast("long"))
    return df.agg(F.count(F.lit(1)).alias("rows"), total.alias("missing_cells")).select(
        F.lit(name).alias("table_name"),
        "rows",
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.col("missing_cells").cast("long"),
    )


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One profile row per table, largest first, ties by name."""
    parts = [profile_table(name, df) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts).orderBy(F.desc("rows"), F.asc("table_name"))


def date_range(orders: DataFrame) -> DataFrame:
    """Earliest and latest purchase time and their months (all null without purchases)."""
    agg = orders.agg(
        F.min("order_purchase_timestamp").alias("first_purchase"),
        F.max("order_purchase_timestamp").alias("last_purchase"),
    )
    return agg.select(
        "first_purchase",
        "last_purchase",
        month_start("first_purchase").alias("first_month"),
        month_start("last_purchase").alias("last_month"),
    )


OVERVIEW_CARDS = {
    "total_revenue": "Total revenue",
    "total_orders": "Total orders",
    "avg_order_value": "Average order value",
}
REVIEW_CARDS = {
    "review_count": "Review count",
    "avg_review_score": "Average review score",
    "low_score_share": "Share scores 1-2",
}
DELIVERY_CARDS = {
    "delivered_orders": "Delivered orders",
    "avg_delivery_days": "Average delivery days",
    "late_delivery_share": "Late delivery share",
}


def _cards(df: DataFrame, labels: dict[str, str], order: int) -> DataFrame:
    wide = df.select(*[F.col(c).cast("double").alias(label) for c, label in labels.items()])
    long = wide.unpivot([], list(labels.values()), "metric", "value")
    pos = F.create_map(*[x for i, label in enumerate(labels.values()) for x in (F.lit(label), F.lit(order + i))])
    return long.withColumn("_pos", pos[F.col("metric")])


def metric_cards(overview: DataFrame, reviews: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Headline figures as ``(metric, value)`` rows; review and delivery cards are absent
    when their summaries have no row."""
    parts = [_cards(overview, OVERVIEW_CARDS, 0), _cards(reviews, REVIEW_CARDS, 3), _cards(deliveries, DELIVERY_CARDS, 6)]
    return reduce(DataFrame.unionByName, parts).orderBy("_pos").drop("_pos")
