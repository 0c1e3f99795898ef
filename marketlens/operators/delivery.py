"""Delivery performance: elapsed days and lateness of delivered orders.

Delivered means both the purchase and the customer delivery time exist, whatever the
status. Late is strictly after the estimated time, full timestamps compared, so an
arrival during the promised day (after its midnight) is late; a null estimate is not late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import SECONDS_PER_DAY, elapsed_days, half_even, money, money_sum
from marketlens.operators.geo import great_circle_km
from marketlens.operators.grouping import Keys, grouped_agg, keys


def is_delivered() -> Column:
    return F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()


def days_to_customer() -> Column:
    return elapsed_days("order_purchase_timestamp", "order_delivered_customer_date")


def is_late() -> Column:
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return F.coalesce(late, F.lit(False))


def delivery_facts(orders: DataFrame, keep: Keys = ()) -> DataFrame:
    """One row per delivered order row: ``delivery_days`` (fractional) and ``is_late``."""
    return orders.where(is_delivered()).select(
        "order_id",
        "order_status",
        *keys(keep),
        days_to_customer().alias("delivery_days"),
        is_late().alias("is_late"),
    )


def delivery_summary(facts: DataFrame, by: Keys = (), rounded: bool = True) -> DataFrame:
    """Per group: distinct delivered orders, mean days and late share over rows.

    Groups without delivered rows are absent; without keys no deliveries gives no row.
    """
    by = keys(by)
    agg = grouped_agg(
        facts,
        by,
        F.count_distinct("order_id").alias("delivered_orders"),
        F.avg("delivery_days").alias("_days"),
        F.avg(F.col("is_late").cast("double")).alias("_late"),
        F.count(F.lit(1)).alias("_rows"),
    ).where(F.col("_rows") > 0)
    days = half_even("_days", 2) if rounded else F.col("_days")
    late = half_even("_late", 4) if rounded else F.col("_late")
    return agg.select(*by, "delivered_orders", days.alias("avg_delivery_days"), late.alias("late_delivery_share"))


BAND_KM = 100


def delivery_by_distance(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Freight, delivery time and lateness of items by the distance they travel.

    ``items`` carry ``seller_lat`` and ``seller_lng``; ``orders`` has one row per order id with
    ``buyer_lat``, ``buyer_lng`` and the order's times. Distances are rounded down to
    ``BAND_KM``; items whose distance is unknown share the null band. An order counts once in
    every band that holds an item of it.
    """
    km = great_circle_km(*(F.col(c) for c in ("seller_lat", "seller_lng", "buyer_lat", "buyer_lng")))
    facts = delivery_facts(orders).select("order_id", "delivery_days", "is_late", F.lit(1).alias("_delivered"))
    known = orders.select("order_id", "buyer_lat", "buyer_lng").join(facts, "order_id", "left")
    per_order = (
        items.join(known, "order_id", "left")
        .groupBy((F.floor(km / BAND_KM) * BAND_KM).cast("int").alias("distance_km"), "order_id")
        .agg(
            F.count(F.lit(1)).alias("_items"),
            money_sum(money("price")).alias("_price"),
            money_sum(money("freight_value")).alias("_freight"),
            F.count("freight_value").alias("_freights"),
            F.first("_delivered").alias("_delivered"),
            F.first("delivery_days").alias("_days"),
            F.first(F.col("is_late").cast("double")).alias("_late"),
        )
    )
    price, freight = (F.sum(c).cast("double") for c in ("_price", "_freight"))
    return per_order.groupBy("distance_km").agg(
        F.sum("_items").alias("items"),
        F.try_divide(freight, F.sum("_freights")).alias("avg_freight"),
        F.try_divide(freight, price).alias("freight_share"),
        F.count("_delivered").alias("delivered_orders"),
        F.avg("_days").alias("avg_delivery_days"),
        F.avg("_late").alias("late_share"),
    )


def late_delivery_causes(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Who caused each seller's late deliveries, and how long handover and transport take.

    ``orders`` has one row per order id. The seller's delay is how long after the latest
    shipping limit of their items the order reached the carrier. A late order is the
    seller's when keeping that limit would have saved the date, the carrier's when there was
    no delay, and both's otherwise; without a believable handover time nobody can tell.
    Medians are exact: equal durations are counted first, so a large seller's orders never
    meet in one task.
    """
    seconds = lambda start, end: F.timestamp_diff("SECOND", F.col(start), F.col(end))
    bought, handover = "order_purchase_timestamp", "order_delivered_carrier_date"
    arrived, promised = "order_delivered_customer_date", "order_estimated_delivery_date"
    limits = items.groupBy("seller_id", "order_id").agg(F.max("shipping_limit_date").alias("_limit"))
    delivered = orders.where(F.col(bought).isNotNull() & F.col(arrived).isNotNull())
    delay = F.greatest(F.coalesce(seconds("_limit", handover), F.lit(0)), F.lit(0))
    cause = (
        F.when(F.col(handover).isNull() | (F.col(handover) > F.col(arrived)), "by_unknown")
        .when(delay == 0, "by_transport")
        .when(delay >= seconds(promised, arrived), "by_seller")
        .otherwise("by_both")
    )
    known = F.col("_cause") != "by_unknown"
    rows = (
        limits.join(delivered.select("order_id", bought, handover, arrived, promised), "order_id")
        .select("*", cause.alias("_cause"), F.coalesce(F.col(arrived) > F.col(promised), F.lit(False)).alias("_late"))
        .select(
            "seller_id",
            F.when(F.col("_late"), F.col("_cause")).alias("_cause"),
            F.when(known, seconds(bought, handover)).alias("_handover"),
            F.when(known, seconds(handover, arrived)).alias("_transport"),
        )
    )
    entry = lambda cause, handover, transport: F.struct(
        cause.cast("string").alias("_cause"), handover.cast("long").alias("_handover"), transport.cast("long").alias("_transport")
    )
    nothing = F.lit(None)
    counted = (
        rows.select("seller_id", F.inline(F.array(
            entry(F.col("_cause"), nothing, nothing),
            entry(nothing, F.col("_handover"), nothing),
            entry(nothing, nothing, F.col("_transport")),
        )))
        .groupBy("seller_id", "_cause", "_handover", "_transport")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    of = lambda cause: F.coalesce(F.sum(F.when(F.col("_cause") == cause, F.col("_n"))), F.lit(0)).alias(cause)
    median = lambda column: (F.percentile(column, 0.5, F.col("_n")) / SECONDS_PER_DAY)
    late = F.coalesce(F.sum(F.when(F.col("_cause").isNotNull(), F.col("_n"))), F.lit(0))
    return counted.groupBy("seller_id").agg(
        late.alias("late_orders"),
        *map(of, ("by_seller", "by_transport", "by_both", "by_unknown")),
        median("_handover").alias("median_handover_days"),
        median("_transport").alias("median_transport_days"),
    )
