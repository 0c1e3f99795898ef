"""One nested record per order, holding all that the other tables say about it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import money
from marketlens.operators.categories import UNKNOWN, product_categories
from marketlens.operators.customers import with_customer
from marketlens.operators.delivery import days_to_customer, is_delivered, is_late
from marketlens.sources.schemas import MONEY_TOTAL


def _listed(rows: DataFrame, name: str, *fields: str | Column) -> DataFrame:
    """Each order's different rows as a list that ascends by the first field."""
    return rows.groupBy("order_id").agg(F.array_sort(F.collect_set(F.struct(*fields))).alias(name))


def _cents(name: str) -> Column:
    return money(name).cast(MONEY_TOTAL).alias(name)


def order_records(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    products: DataFrame,
    translation: DataFrame,
    sellers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
) -> DataFrame:
    """One row per order id with its buyer, delivery, items, payments and reviews.

    Repeated rows of any table are copies and count once. Lists are empty, not null, where an
    order has no such rows; rows of unknown orders are left out. An order lists its own few
    rows, so no list grows with the marketplace.
    """
    sold = items.join(product_categories(products, translation), "product_id", "left").join(
        sellers.select("seller_id", "seller_state"), "seller_id", "left"
    )
    category = F.coalesce("category", F.lit(UNKNOWN)).alias("category")
    lists = {
        "items": _listed(
            sold, "items", "order_item_id", "product_id", category, "seller_id", "seller_state",
            _cents("price"), _cents("freight_value"),
        ),
        "payments": _listed(
            payments, "payments", "payment_sequential", "payment_type", "payment_installments", _cents("payment_value")
        ),
        "reviews": _listed(
            reviews, "reviews", "review_id", "review_score", "review_comment_title", "review_comment_message"
        ),
    }
    records = with_customer(orders, customers, ["customer_unique_id", "customer_state"]).dropDuplicates(["order_id"])
    for rows in lists.values():
        records = records.join(rows, "order_id", "left")
    return records.select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "customer_unique_id",
        "customer_state",
        F.when(is_delivered(), days_to_customer()).alias("delivery_days"),
        F.when(is_delivered(), is_late()).alias("is_late"),
        *[F.coalesce(name, F.array()).alias(name) for name in lists],
    )
