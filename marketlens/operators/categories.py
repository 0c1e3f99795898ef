"""Category sales: item revenue (price + freight) labelled with the English category.

Category label: the translation of the product's local category name, else the local
name, else 'unknown' (null category or product not in the catalogue).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import money, money_sum
from marketlens.operators.grouping import Keys, keys, top_n
from marketlens.sources.schemas import MONEY_TOTAL

UNKNOWN = "unknown"


def product_categories(products: DataFrame, translation: DataFrame) -> DataFrame:
    """``(product_id, category)`` for every catalogue product.

    The translation table is small and fixed by the category domain; the planner
    broadcasts it from its measured size, or falls back to a shuffle join.
    """
    tr = translation.select(
        F.col("product_category_name").alias("_local"),
        F.col("product_category_name_english").alias("_english"),
    )
    p = products.select("product_id", "product_category_name")
    labelled = p.join(tr, p["product_category_name"].eqNullSafe(tr["_local"]), "left")
    return labelled.select(
        "product_id",
        F.coalesce("_english", "product_category_name", F.lit(UNKNOWN)).alias("category"),
    )


def item_revenue_col():
    return (F.coalesce(money("price"), F.lit(0)) + F.coalesce(money("freight_value"), F.lit(0))).cast(MONEY_TOTAL)


def category_sales(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Every item row with its category and item revenue."""
    cats = product_categories(products, translation)
    return (
        items.join(cats, "product_id", "left")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "seller_id",
            F.coalesce("category", F.lit(UNKNOWN)).alias("category"),
            item_revenue_col().alias("item_revenue"),
        )
    )


def category_totals(sales: DataFrame, by: Keys = ()) -> DataFrame:
    """Item revenue, distinct orders and item rows per ``(by, category)``."""
    by = keys(by)
    return sales.groupBy(*by, "category").agg(
        money_sum("item_revenue").alias("item_revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
    )


def top_categories(sales: DataFrame, n: int = 5, by: Keys = ()) -> DataFrame:
    """The ``n`` categories with the highest item revenue per group; ties by name."""
    by = keys(by)
    ranked = top_n(category_totals(sales, by), by, [F.desc("item_revenue"), F.asc("category")], n)
    return ranked.select(*by, F.col("rank").cast("int"), "category", "item_revenue", "orders").orderBy(*by, "rank")


def category_revenue_by_month(sales_with_month: DataFrame) -> DataFrame:
    """Item revenue, distinct orders and items per category and purchase month."""
    return sales_with_month.groupBy("category", "month").agg(
        money_sum("item_revenue").alias("item_revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("items"),
    )


def rank_within(df: DataFrame, by: Keys, order, rank_col: str = "rank") -> DataFrame:
    """Number rows per group (all rows kept) in ``order``; for bounded group sizes."""
    by = keys(by)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w))
