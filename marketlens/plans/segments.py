"""Segmented queries: the marketplace metrics for every customer state, seller or product
category in one job.

States come from the order's customer; an unknown customer or a null state forms the
null-state group. A seller's orders are the orders holding one of its items, and a
category's orders the orders holding an item of it; each such order counts once per
seller or category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens import settings
from marketlens.operators import categories, customers, delivery, demand, payments, reviews, revenue
from marketlens.operators.categories import item_revenue_col
from marketlens.operators.grouping import top_n
from marketlens.operators.ranking import global_rank
from marketlens.functions.columns import approx_distinct, money_sum
from marketlens.plans import inputs
from marketlens.plans.marketplace import CATEGORY_SALES_CTE, DELIVERY_FACTS_CTE

STATE = "customer_state"

# Order rows with their customer's state, payment totals and purchase month.
STATE_ORDERS_CTE = """
pay AS (
  SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS v FROM order_payments GROUP BY order_id
),
so AS (
  SELECT o.*, c.customer_state, CAST(COALESCE(p.v, 0) AS DECIMAL(38,2)) AS order_payment_value,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
  FROM market_orders o
  LEFT JOIN customers c ON o.customer_id = c.customer_id
  LEFT JOIN pay p ON o.order_id = p.order_id
),
ostate AS (SELECT DISTINCT order_id, customer_state FROM so)"""

# Distinct dated orders.
ORDER_MONTHS_CTE = """
om AS (
  SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
  FROM market_orders WHERE order_purchase_timestamp IS NOT NULL
)"""


def gap_filled_counts_sql(members: str, key: str) -> str:
    """Reference SQL of a gap-filled monthly distinct-order series per ``key``, from a
    query ``members`` yielding ``(key, order_id, month)``."""
    return f"""
counts AS (
  SELECT {key}, month, COUNT(DISTINCT order_id) AS order_count FROM ({members}) m GROUP BY {key}, month
),
bounds AS (SELECT {key}, MIN(month) AS lo, MAX(month) AS hi FROM counts GROUP BY {key}),
spine AS (
  SELECT {key}, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM bounds
),
series AS (
  SELECT s.{key}, s.month, CAST(COALESCE(c.order_count, 0) AS BIGINT) AS order_count
  FROM spine s LEFT JOIN counts c ON s.{key} IS NOT DISTINCT FROM c.{key} AND s.month = c.month
)"""


STATE_MEMBERS_SQL = """
SELECT DISTINCT c.customer_state, o.order_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
FROM market_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
WHERE o.order_purchase_timestamp IS NOT NULL"""

SELLER_MEMBERS_SQL = f"""
WITH {ORDER_MONTHS_CTE}
SELECT DISTINCT i.seller_id, i.order_id, om.month FROM order_items i JOIN om ON i.order_id = om.order_id"""

CATEGORY_MEMBERS_SQL = f"""
WITH {CATEGORY_SALES_CTE}, {ORDER_MONTHS_CTE}
SELECT DISTINCT s.category, s.order_id, om.month FROM sales s JOIN om ON s.order_id = om.order_id"""

STATE_SERIES_CTE = gap_filled_counts_sql(STATE_MEMBERS_SQL, STATE)
SELLER_SERIES_CTE = gap_filled_counts_sql(SELLER_MEMBERS_SQL, "seller_id")
CATEGORY_SERIES_CTE = gap_filled_counts_sql(CATEGORY_MEMBERS_SQL, "category")


# ------------------------------------------------------------------ helpers


@inputs.query
def state_order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.order_revenue(inputs.orders_with_state(spark, data_dir), inputs.payments(spark, data_dir), [STATE])


@inputs.query
def state_order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.order_months(inputs.orders_with_state(spark, data_dir), [STATE])


@inputs.query
def seller_order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    items = inputs.table(spark, data_dir, "order_items")
    return demand.members_by_month(items, inputs.order_months(spark, data_dir), "seller_id")


@inputs.query
def category_order_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.members_by_month(inputs.category_sales(spark, data_dir), inputs.order_months(spark, data_dir), "category")


# ------------------------------------------------------------------ states


@inputs.query
def business_overview_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, distinct orders and average order value per customer state."""
    return revenue.business_overview(state_order_revenue(spark, data_dir), [STATE])


BUSINESS_OVERVIEW_BY_STATE_SQL = f"""
WITH {STATE_ORDERS_CTE}
SELECT customer_state, CAST(SUM(order_payment_value) AS DECIMAL(38,2)) AS total_revenue,
       COUNT(DISTINCT order_id) AS total_orders,
       CAST(round_even(SUM(order_payment_value) / COUNT(DISTINCT order_id), 2) AS DECIMAL(38,2)) AS avg_order_value
FROM so GROUP BY customer_state
"""


@inputs.query
def revenue_by_month_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment revenue per customer state and purchase month; empty months absent."""
    return revenue.revenue_by_month(state_order_revenue(spark, data_dir), [STATE])


REVENUE_BY_MONTH_BY_STATE_SQL = f"""
WITH {STATE_ORDERS_CTE}
SELECT customer_state, month, CAST(SUM(order_payment_value) AS DECIMAL(38,2)) AS revenue
FROM so WHERE month IS NOT NULL GROUP BY customer_state, month
"""


@inputs.query
def monthly_demand_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled monthly distinct orders per customer state, each over its own span."""
    return demand.monthly_demand(state_order_months(spark, data_dir), [STATE])


MONTHLY_DEMAND_BY_STATE_SQL = f"""
WITH {STATE_SERIES_CTE}
SELECT customer_state, month, order_count FROM series
"""


@inputs.query
def top_categories_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-revenue categories within each customer state.

    Items are first summed per (order, category), so each row is one order and the
    distinct-order count per state and category becomes a row count.
    """
    per_order = (
        inputs.category_sales(spark, data_dir)
        .groupBy("order_id", "category")
        .agg(money_sum("item_revenue").alias("item_revenue"))
        .join(inputs.order_states(spark, data_dir), "order_id", "left")
    )
    totals = per_order.groupBy(STATE, "category").agg(
        money_sum("item_revenue").alias("item_revenue"), F.count(F.lit(1)).alias("orders")
    )
    ranked = top_n(totals, [STATE], [F.desc("item_revenue"), F.asc("category")], settings.TOP_N)
    return ranked.select(STATE, F.col("rank").cast("int"), "category", "item_revenue", "orders")


TOP_CATEGORIES_BY_STATE_SQL = f"""
WITH {STATE_ORDERS_CTE}, {CATEGORY_SALES_CTE},
t AS (
  SELECT os.customer_state, s.category, CAST(SUM(s.item_revenue) AS DECIMAL(38,2)) AS item_revenue,
         COUNT(DISTINCT s.order_id) AS orders
  FROM sales s LEFT JOIN ostate os ON s.order_id = os.order_id GROUP BY 1, 2
)
SELECT customer_state,
       CAST(row_number() OVER (PARTITION BY customer_state ORDER BY item_revenue DESC, category) AS INTEGER) AS rank,
       category, item_revenue, orders
FROM t QUALIFY rank <= 5
"""


@inputs.query
def payment_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five payment types with the highest paid value within each customer state."""
    per_order = payments.order_type_totals(inputs.payments(spark, data_dir)).join(
        inputs.order_states(spark, data_dir), "order_id", "left"
    )
    return payments.payment_mix(per_order, settings.TOP_N, [STATE])


PAYMENT_MIX_BY_STATE_SQL = f"""
WITH {STATE_ORDERS_CTE},
t AS (
  SELECT os.customer_state, p.payment_type,
         CAST(SUM(CAST(p.payment_value AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS payment_value,
         COUNT(DISTINCT p.order_id) AS orders
  FROM order_payments p LEFT JOIN ostate os ON p.order_id = os.order_id
  WHERE p.payment_type IS NOT NULL GROUP BY 1, 2
)
SELECT customer_state,
       CAST(row_number() OVER (PARTITION BY customer_state ORDER BY payment_value DESC, payment_type) AS INTEGER)
         AS rank,
       payment_type, payment_value, orders
FROM t QUALIFY rank <= 5
"""


@inputs.query
def delivery_summary_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, mean delivery days and late share per customer state."""
    facts = delivery.delivery_facts(inputs.orders_with_state(spark, data_dir), [STATE])
    return delivery.delivery_summary(facts, [STATE])


DELIVERY_SUMMARY_BY_STATE_SQL = """
WITH f AS (
  SELECT o.order_id, c.customer_state,
         (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400e6 AS days,
         COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, false) AS is_late
  FROM market_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
)
SELECT customer_state, COUNT(DISTINCT order_id) AS delivered_orders, round_even(AVG(days), 2) AS avg_delivery_days,
       round_even(AVG(CASE WHEN is_late THEN 1.0 ELSE 0.0 END), 4) AS late_delivery_share
FROM f GROUP BY customer_state
"""


@inputs.query
def review_summary_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count, mean score and low-score share per customer state."""
    rv = inputs.table(spark, data_dir, "order_reviews").join(inputs.order_states(spark, data_dir), "order_id", "left")
    return reviews.review_summary(rv, [STATE])


REVIEW_SUMMARY_BY_STATE_SQL = f"""
WITH {STATE_ORDERS_CTE}
SELECT os.customer_state, COUNT(DISTINCT r.review_id) AS review_count,
       round_even(AVG(r.review_score), 2) AS avg_review_score,
       round_even(COUNT(*) FILTER (WHERE r.review_score <= 2) / COUNT(*), 4) AS low_score_share
FROM order_reviews r LEFT JOIN ostate os ON r.order_id = os.order_id
GROUP BY os.customer_state
"""


# ------------------------------------------------------------------ sellers


@inputs.query
def seller_item_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue, items, distinct orders and products per seller, ranked by revenue."""
    items = inputs.table(spark, data_dir, "order_items")
    totals = items.groupBy("seller_id").agg(
        money_sum(item_revenue_col()).alias("item_revenue"),
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("order_id").alias("orders"),
    )
    # Two distinct counts in one aggregate would copy every item row for each of them.
    products = items.groupBy(F.col("seller_id").alias("_seller")).agg(F.count_distinct("product_id").alias("products"))
    totals = totals.join(products, F.col("seller_id").eqNullSafe(F.col("_seller"))).drop("_seller")
    ranked = global_rank(totals, [F.desc("item_revenue"), F.asc("seller_id")])
    return ranked.select("seller_id", F.col("rank").cast("long"), "item_revenue", "items", "orders", "products")


SELLER_ITEM_REVENUE_SQL = """
WITH t AS (
  SELECT seller_id,
         CAST(SUM(COALESCE(CAST(price AS DECIMAL(18,2)), 0) + COALESCE(CAST(freight_value AS DECIMAL(18,2)), 0))
              AS DECIMAL(38,2)) AS item_revenue,
         COUNT(*) AS items, COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT product_id) AS products
  FROM order_items GROUP BY seller_id
)
SELECT seller_id, row_number() OVER (ORDER BY item_revenue DESC, seller_id) AS rank, item_revenue, items, orders,
       products
FROM t
"""


@inputs.query
def seller_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue and distinct orders per seller and purchase month."""
    items = inputs.table(spark, data_dir, "order_items").select("seller_id", "order_id", item_revenue_col().alias("rev"))
    dated = demand.with_month(items, inputs.order_months(spark, data_dir))
    return dated.groupBy("seller_id", "month").agg(
        money_sum("rev").alias("item_revenue"), F.count_distinct("order_id").alias("orders")
    )


SELLER_REVENUE_BY_MONTH_SQL = f"""
WITH {ORDER_MONTHS_CTE}
SELECT i.seller_id, om.month,
       CAST(SUM(COALESCE(CAST(i.price AS DECIMAL(18,2)), 0) + COALESCE(CAST(i.freight_value AS DECIMAL(18,2)), 0))
            AS DECIMAL(38,2)) AS item_revenue,
       COUNT(DISTINCT i.order_id) AS orders
FROM order_items i JOIN om ON i.order_id = om.order_id GROUP BY 1, 2
"""


@inputs.query
def monthly_demand_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled monthly distinct orders per seller, each over its own span."""
    return demand.monthly_demand(seller_order_months(spark, data_dir), ["seller_id"])


MONTHLY_DEMAND_BY_SELLER_SQL = f"""
WITH {SELLER_SERIES_CTE}
SELECT seller_id, month, order_count FROM series
"""


@inputs.query
def delivery_summary_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, mean delivery days and late share over each seller's orders."""
    facts = delivery.delivery_facts(inputs.orders(spark, data_dir)).dropDuplicates(["order_id"])
    members = inputs.table(spark, data_dir, "order_items").select("seller_id", "order_id").distinct()
    return delivery.delivery_summary(members.join(facts, "order_id", "inner"), ["seller_id"])


DELIVERY_SUMMARY_BY_SELLER_SQL = f"""
WITH {DELIVERY_FACTS_CTE},
f1 AS (SELECT DISTINCT order_id, delivery_days, is_late FROM facts),
m AS (SELECT DISTINCT seller_id, order_id FROM order_items)
SELECT m.seller_id, COUNT(DISTINCT f1.order_id) AS delivered_orders,
       round_even(AVG(f1.delivery_days), 2) AS avg_delivery_days,
       round_even(AVG(CASE WHEN f1.is_late THEN 1.0 ELSE 0.0 END), 4) AS late_delivery_share
FROM m JOIN f1 ON m.order_id = f1.order_id GROUP BY m.seller_id
"""


@inputs.query
def review_summary_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count, mean score and low-score share over the orders holding each seller's items."""
    members = inputs.table(spark, data_dir, "order_items").select("seller_id", "order_id").distinct()
    rv = inputs.table(spark, data_dir, "order_reviews").join(members, "order_id", "inner")
    return reviews.review_summary(rv, ["seller_id"])


REVIEW_SUMMARY_BY_SELLER_SQL = """
WITH m AS (SELECT DISTINCT seller_id, order_id FROM order_items)
SELECT m.seller_id, COUNT(DISTINCT r.review_id) AS review_count,
       round_even(AVG(r.review_score), 2) AS avg_review_score,
       round_even(COUNT(*) FILTER (WHERE r.review_score <= 2) / COUNT(*), 4) AS low_score_share
FROM order_reviews r JOIN m ON r.order_id = m.order_id GROUP BY m.seller_id
"""


@inputs.query
def approx_monthly_demand_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct orders per seller and purchase month from HLL sketches.

    Item rows go straight into mergeable sketches, skipping the distinct step of an
    exact count; only one compact sketch per (seller, month) and partition is shuffled.
    """
    items = inputs.table(spark, data_dir, "order_items").select("seller_id", "order_id")
    dated = items.join(inputs.order_months(spark, data_dir), "order_id", "inner")
    return dated.groupBy("seller_id", "month").agg(approx_distinct("order_id").alias("order_count"))


# ------------------------------------------------------------------ categories


@inputs.query
def monthly_demand_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled monthly distinct orders per product category, each over its own span."""
    return demand.monthly_demand(category_order_months(spark, data_dir), ["category"])


MONTHLY_DEMAND_BY_CATEGORY_SQL = f"""
WITH {CATEGORY_SERIES_CTE}
SELECT category, month, order_count FROM series
"""


@inputs.query
def category_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item revenue, distinct orders and items per category and purchase month."""
    dated = demand.with_month(inputs.category_sales(spark, data_dir), inputs.order_months(spark, data_dir))
    return categories.category_revenue_by_month(dated)


CATEGORY_REVENUE_BY_MONTH_SQL = f"""
WITH {CATEGORY_SALES_CTE}, {ORDER_MONTHS_CTE}
SELECT s.category, om.month, CAST(SUM(s.item_revenue) AS DECIMAL(38,2)) AS item_revenue,
       COUNT(DISTINCT s.order_id) AS orders, COUNT(*) AS items
FROM sales s JOIN om ON s.order_id = om.order_id GROUP BY 1, 2
"""


# ------------------------------------------------------------------ delivery outcome


@inputs.query
def review_summary_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review count, mean score and low-score share for orders delivered late, delivered
    on time, and not delivered (or unknown), to measure how lateness shows in reviews."""
    facts = delivery.delivery_facts(inputs.orders(spark, data_dir)).dropDuplicates(["order_id"]).select(
        "order_id", "is_late"
    )
    outcome = (
        F.when(F.col("is_late").isNull(), F.lit("not_delivered"))
        .when(F.col("is_late"), F.lit("late"))
        .otherwise(F.lit("on_time"))
    )
    rv = inputs.table(spark, data_dir, "order_reviews").join(facts, "order_id", "left").withColumn(
        "delivery_outcome", outcome
    )
    return reviews.review_summary(rv, ["delivery_outcome"])


REVIEW_SUMMARY_BY_LATENESS_SQL = f"""
WITH {DELIVERY_FACTS_CTE},
f1 AS (SELECT DISTINCT order_id, is_late FROM facts)
SELECT CASE WHEN f1.is_late IS NULL THEN 'not_delivered' WHEN f1.is_late THEN 'late' ELSE 'on_time' END
         AS delivery_outcome,
       COUNT(DISTINCT r.review_id) AS review_count,
       round_even(AVG(r.review_score), 2) AS avg_review_score,
       round_even(COUNT(*) FILTER (WHERE r.review_score <= 2) / COUNT(*), 4) AS low_score_share
FROM order_reviews r LEFT JOIN f1 ON r.order_id = f1.order_id
GROUP BY 1
"""


@inputs.query
def repeat_buyers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer state: distinct real customers (``customer_unique_id``) with an order
    there, how many placed two or more distinct orders there, and that share."""
    people = customers.with_customer(
        inputs.orders(spark, data_dir), inputs.table(spark, data_dir, "customers"), [STATE, "customer_unique_id"]
    ).where(F.col("customer_unique_id").isNotNull())
    per_person = people.groupBy(STATE, "customer_unique_id").agg(F.count_distinct("order_id").alias("orders"))
    return per_person.groupBy(STATE).agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_buyers"),
        F.sum("orders").cast("long").alias("orders"),
    ).withColumn("repeat_share", F.bround(F.col("repeat_buyers") / F.col("buyers"), 4))


REPEAT_BUYERS_BY_STATE_SQL = """
WITH p AS (
  SELECT c.customer_state, c.customer_unique_id, COUNT(DISTINCT o.order_id) AS orders
  FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
  GROUP BY 1, 2
)
SELECT customer_state, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE orders >= 2) AS repeat_buyers,
       CAST(SUM(orders) AS BIGINT) AS orders,
       round_even(COUNT(*) FILTER (WHERE orders >= 2) / COUNT(*), 4) AS repeat_share
FROM p GROUP BY customer_state
"""


@inputs.query
def delivery_gap_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer state: delivered orders, mean delivery days and late share, and their
    gaps to the whole marketplace (positive: slower or later than the marketplace), to
    rank regions for logistics work.

    One ``rollup`` computes the states and the marketplace together; the marketplace row
    is attached to the states by a window over that small result.
    """
    facts = delivery.delivery_facts(inputs.orders_with_state(spark, data_dir), [STATE])
    rolled = facts.rollup(STATE).agg(
        F.count_distinct("order_id").alias("delivered_orders"),
        F.avg("delivery_days").alias("_days"),
        F.avg(F.col("is_late").cast("double")).alias("_late"),
        F.grouping(STATE).alias("_total"),
    )
    everything = Window.partitionBy(F.lit(0))
    market_days = F.max(F.when(F.col("_total") == 1, F.col("_days"))).over(everything)
    market_late = F.max(F.when(F.col("_total") == 1, F.col("_late"))).over(everything)
    return rolled.select(
        STATE, "delivered_orders", "_days", "_late", "_total",
        market_days.alias("_m_days"), market_late.alias("_m_late"),
    ).where(F.col("_total") == 0).select(
        STATE,
        "delivered_orders",
        F.bround("_days", 2).alias("avg_delivery_days"),
        F.bround("_late", 4).alias("late_delivery_share"),
        F.bround(F.col("_days") - F.col("_m_days"), 2).alias("days_vs_marketplace"),
        F.bround(F.col("_late") - F.col("_m_late"), 4).alias("late_share_vs_marketplace"),
    )


DELIVERY_GAP_BY_STATE_SQL = """
WITH f AS (
  SELECT o.order_id, c.customer_state,
         (epoch_us(o.order_delivered_customer_date) - epoch_us(o.order_purchase_timestamp)) / 86400e6 AS days,
         CASE WHEN COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, false)
              THEN 1.0 ELSE 0.0 END AS late
  FROM market_orders o LEFT JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
),
m AS (SELECT AVG(days) AS days, AVG(late) AS late FROM f)
SELECT f.customer_state, COUNT(DISTINCT f.order_id) AS delivered_orders,
       round_even(AVG(f.days), 2) AS avg_delivery_days, round_even(AVG(f.late), 4) AS late_delivery_share,
       round_even(AVG(f.days) - ANY_VALUE(m.days), 2) AS days_vs_marketplace,
       round_even(AVG(f.late) - ANY_VALUE(m.late), 4) AS late_share_vs_marketplace
FROM f, m GROUP BY f.customer_state
"""
