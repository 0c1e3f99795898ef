"""Payment revenue: per order, marketplace totals, by month, recent months and per customer.

Revenue is the payments of an order summed *before* the order join, so an order with
several payments is not fanned out, and attached to every order row: a repeated order
row counts its payments again, unpaid orders count 0, cancelled orders count, and
payments naming no order are dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import money, money_average, money_sum, month_start
from marketlens.operators.grouping import Keys, grouped_agg, keys
from marketlens.sources.schemas import MONEY_TOTAL


def payment_totals(payments: DataFrame) -> DataFrame:
    """One row per order id in ``payments``: exact payment total and payment rows."""
    return payments.groupBy("order_id").agg(
        money_sum(money("payment_value")).alias("order_payment_value"),
        F.count(F.lit(1)).alias("payment_rows"),
    )


def order_revenue(orders: DataFrame, payments: DataFrame, keep: Keys = ()) -> DataFrame:
    """Every order row with its payment total (0 if unpaid) and purchase month.

    ``keep`` names extra order columns (such as a joined customer state) to carry along.
    """
    base = ["order_id", "order_status", "order_purchase_timestamp"]
    extra = [c for c in keys(keep) if c not in base]
    totals = payment_totals(payments).select("order_id", "order_payment_value")
    return (
        orders.select(*base, *extra)
        .join(totals, "order_id", "left")
        .select(
            *base,
            F.coalesce("order_payment_value", F.lit(0).cast(MONEY_TOTAL)).alias("order_payment_value"),
            month_start("order_purchase_timestamp").alias("month"),
            *extra,
        )
    )


def business_overview(order_rev: DataFrame, by: Keys = (), with_span: bool = False) -> DataFrame:
    """Revenue, distinct orders and average order value, per group of ``by``; with
    ``with_span`` also the first and last purchase month (the span of the group's monthly
    demand series).

    Without keys this is one row, zeros when there are no orders.
    """
    by = keys(by)
    span = [F.min("month").alias("first_month"), F.max("month").alias("last_month")] if with_span else []
    agg = grouped_agg(
        order_rev,
        by,
        money_sum("order_payment_value").alias("total_revenue"),
        F.count_distinct("order_id").alias("total_orders"),
        *span,
    )
    return agg.select(
        *by,
        "total_revenue",
        "total_orders",
        money_average("total_revenue", "total_orders").alias("avg_order_value"),
        *(["first_month", "last_month"] if with_span else []),
    )


def revenue_by_month(order_rev: DataFrame, by: Keys = ()) -> DataFrame:
    """Revenue per purchase month (and group); months without orders are absent."""
    by = keys(by)
    return (
        order_rev.where(F.col("month").isNotNull())
        .groupBy(*by, "month")
        .agg(money_sum("order_payment_value").alias("revenue"))
        .orderBy(*by, "month")
    )


def recent_revenue(
    monthly_revenue: DataFrame, end: dt.date, n: int = 3, by: Keys = ()
) -> DataFrame:
    """The last ``n`` monthly revenue rows on or before the month of ``end``, ascending."""
    by = keys(by)
    end_month = F.trunc(F.lit(end), "month")
    w = Window.partitionBy(*by).orderBy(F.desc("month")) if by else Window.orderBy(F.desc("month"))
    return (
        monthly_revenue.where(F.col("month") <= end_month)
        .withColumn("_recency", F.row_number().over(w))
        .where(F.col("_recency") <= n)
        .drop("_recency")
        .orderBy(*by, "month")
    )


def payment_item_reconciliation(orders: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """Per distinct order: payment total versus item total (price + freight)."""
    pay = payment_totals(payments)
    item = items.groupBy("order_id").agg(
        money_sum(F.coalesce(money("price"), F.lit(0)) + F.coalesce(money("freight_value"), F.lit(0))).alias(
            "item_total"
        ),
        F.count(F.lit(1)).alias("item_rows"),
    )
    zero = F.lit(0).cast(MONEY_TOTAL)
    return (
        orders.select("order_id")
        .distinct()
        .join(pay, "order_id", "left")
        .join(item, "order_id", "left")
        .select(
            "order_id",
            F.coalesce("order_payment_value", zero).alias("payment_total"),
            F.coalesce("item_total", zero).alias("item_total"),
            (F.coalesce("order_payment_value", zero) - F.coalesce("item_total", zero))
            .cast(MONEY_TOTAL)
            .alias("difference"),
            F.coalesce("payment_rows", F.lit(0)).cast("long").alias("payment_rows"),
            F.coalesce("item_rows", F.lit(0)).cast("long").alias("item_rows"),
        )
    )


def orders_per_unique_customer(order_rev: DataFrame) -> DataFrame:
    """Orders, revenue and purchase span per real customer (``customer_unique_id``).

    ``order_rev`` is :func:`order_revenue` output carrying ``customer_unique_id``; rows
    without one (unknown customer) are dropped.
    """
    return (
        order_rev.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_unique_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            money_sum("order_payment_value").alias("revenue"),
            F.min("order_purchase_timestamp").alias("first_purchase"),
            F.max("order_purchase_timestamp").alias("last_purchase"),
        )
    )
