"""Customers: state of each order, state rankings, cohorts and what people buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import approx_distinct, money_sum
from marketlens.operators.grouping import keys, top_n
from marketlens.sources.schemas import MONEY_TOTAL


def with_customer(orders: DataFrame, customers: DataFrame, cols=("customer_state",)) -> DataFrame:
    """Orders with customer attributes by ``customer_id``; unknown customers get nulls.

    Customer ids are unique, so the join never repeats order rows.
    """
    return orders.join(customers.select("customer_id", *keys(cols)), "customer_id", "left")


def order_states(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per distinct order id with its customer state (null when unknown)."""
    return with_customer(orders.select("order_id", "customer_id"), customers).select(
        "order_id", "customer_state"
    ).dropDuplicates(["order_id"])


def top_customer_states(orders_with_state: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` states with the most distinct orders; unknown or null states are dropped."""
    totals = (
        orders_with_state.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count_distinct("order_id").alias("orders"))
    )
    ranked = top_n(totals, [], [F.desc("orders"), F.asc("customer_state")], n)
    return ranked.select(F.col("rank").cast("int"), "customer_state", "orders").orderBy("rank")


def buyer_retention(order_rev: DataFrame) -> DataFrame:
    """How many buyers of each cohort return, and what they spend, in every later month.

    ``order_rev`` is ``revenue.order_revenue`` output carrying ``customer_unique_id``; rows
    without one or without a purchase time are left out. A buyer belongs to the cohort of
    their first purchase month. Each cohort has a row for every month from then to the last
    purchase month of all, 0 where nobody returned.
    """
    monthly = (
        order_rev.where(F.col("customer_unique_id").isNotNull() & F.col("month").isNotNull())
        .groupBy("customer_unique_id", "month")
        .agg(money_sum("order_payment_value").alias("revenue"))
    )
    first = F.min("month").over(Window.partitionBy("customer_unique_id"))
    cells = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("buyers"), money_sum("revenue").alias("revenue"))
    )
    # From here on the calendar bounds the rows: one per pair of months.
    last = F.max(F.max("month")).over(Window.partitionBy(F.lit(0)))
    cohorts = cells.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("buyers", "revenue")))).alias("_months"),
        last.alias("_last"),
    )
    spread = cohorts.select(
        "cohort_month",
        F.col("_months")[F.col("cohort_month")]["buyers"].alias("cohort_size"),
        "_months",
        F.posexplode(F.sequence("cohort_month", "_last", F.expr("INTERVAL 1 MONTH"))).alias("months_since", "_month"),
    ).withColumn("_cell", F.col("_months")[F.col("_month")])
    buyers = F.coalesce(F.col("_cell")["buyers"], F.lit(0)).cast("long")
    return spread.select(
        "cohort_month",
        "months_since",
        "cohort_size",
        buyers.alias("buyers"),
        (buyers / F.col("cohort_size")).alias("retention"),
        F.coalesce(F.col("_cell")["revenue"], F.lit(0)).cast(MONEY_TOTAL).alias("revenue"),
    )


def bought_together(purchases: DataFrame) -> DataFrame:
    """Pairs of categories that the same buyers purchase, and how much more often than chance.

    ``purchases`` has ``customer_unique_id`` and ``category`` per item. A buyer counts once per
    category, however many orders they placed. ``lift`` is 1 where buying one category says
    nothing about the other. A buyer's categories are bounded by the taxonomy, so pairs are
    made on each buyer's row and nothing is joined with itself.
    """
    baskets = purchases.groupBy("customer_unique_id").agg(F.array_sort(F.collect_set("category")).alias("_all"))
    # Each buyer gives one pair per two categories, one of a category with itself, and one of
    # nothing with itself that counts the buyers.
    later = F.expr("transform(_all, (a, i) -> transform(slice(_all, i + 1, size(_all)), b -> struct(a AS a, b AS b)))")
    everyone = F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b")))
    counts = (
        baskets.select(F.inline(F.concat(F.flatten(later), everyone)))
        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("buyers"))
    )
    # The taxonomy bounds the rows from here on.
    everything = Window.partitionBy(F.lit(0))
    singles = F.map_from_entries(F.collect_list(F.when(F.col("a") == F.col("b"), F.struct("a", "buyers"))).over(everything))
    total = F.max(F.when(F.col("a").isNull(), F.col("buyers"))).over(everything)
    sized = counts.select("a", "b", "buyers", singles.alias("_single"), total.alias("_n")).where("a != b")
    one, other = F.col("_single")[F.col("a")], F.col("_single")[F.col("b")]
    return sized.select(
        F.col("a").alias("category_a"),
        F.col("b").alias("category_b"),
        "buyers",
        one.alias("buyers_a"),
        other.alias("buyers_b"),
        (F.col("buyers").cast("double") * F.col("_n") / (one.cast("double") * other)).alias("lift"),
    )


def approx_orders_by_state(orders_with_customer: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct orders and distinct real customers per state from HLL sketches,
    which merge across partitions, so the cost does not grow with distinct ids."""
    return (
        orders_with_customer.where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(
            approx_distinct("order_id", lg_k).alias("orders"),
            approx_distinct("customer_unique_id", lg_k).alias("buyers"),
        )
    )
