"""Marketplace-wide queries: revenue, demand, categories, payments, reviews, delivery,
states, profiles and geolocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens import settings
from marketlens.operators import categories, customers, delivery, demand, geo, payments, profile, reviews, revenue
from marketlens.plans import inputs
from marketlens.sources.schemas import STORED, TABLE_NAMES
from marketlens.functions.columns import elapsed_days, half_even, month_start
from marketlens.sources.tables import parse_timestamp_text, read_stored

# Order payment totals attached to order rows, shared by the revenue reference queries.
ORDER_REVENUE_CTE = """
pay AS (
  SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS v
  FROM order_payments GROUP BY order_id
),
orev AS (
  SELECT o.order_id, o.order_status, o.order_purchase_timestamp,
         CAST(COALESCE(p.v, 0) AS DECIMAL(38,2)) AS order_payment_value,
         CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
  FROM market_orders o LEFT JOIN pay p ON o.order_id = p.order_id
)"""

# Item rows labelled with their category and item revenue.
CATEGORY_SALES_CTE = """
cats AS (
  SELECT p.product_id,
         COALESCE(t.product_category_name_english, p.product_category_name, 'unknown') AS category
  FROM products p LEFT JOIN category_translation t
    ON p.product_category_name IS NOT DISTINCT FROM t.product_category_name
),
sales AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id,
         COALESCE(c.category, 'unknown') AS category,
         CAST(COALESCE(CAST(i.price AS DECIMAL(18,2)), 0)
              + COALESCE(CAST(i.freight_value AS DECIMAL(18,2)), 0) AS DECIMAL(38,2)) AS item_revenue
  FROM order_items i LEFT JOIN cats c ON i.product_id = c.product_id
)"""


@inputs.query
def order_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row with its exact payment total (0 if unpaid) and purchase month."""
    return inputs.order_revenue(spark, data_dir)


ORDER_REVENUE_SQL = f"""
WITH {ORDER_REVENUE_CTE}
SELECT order_id, order_status, order_purchase_timestamp, order_payment_value, month FROM orev
"""


@inputs.query
def business_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total payment revenue, distinct orders and average order value."""
    return revenue.business_overview(inputs.order_revenue(spark, data_dir))


BUSINESS_OVERVIEW_SQL = f"""
WITH {ORDER_REVENUE_CTE}
SELECT CAST(COALESCE(SUM(order_payment_value), 0) AS DECIMAL(38,2)) AS total_revenue,
       COUNT(DISTINCT order_id) AS total_orders,
       CAST(CASE WHEN COUNT(DISTINCT order_id) > 0
                 THEN round_even(COALESCE(SUM(order_payment_value), 0) / COUNT(DISTINCT order_id), 2)
                 ELSE 0 END AS DECIMAL(38,2)) AS avg_order_value
FROM orev
"""


@inputs.query
def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment revenue per purchase month; months without orders are absent."""
    return revenue.revenue_by_month(inputs.order_revenue(spark, data_dir))


REVENUE_BY_MONTH_SQL = f"""
WITH {ORDER_REVENUE_CTE}
SELECT month, CAST(SUM(order_payment_value) AS DECIMAL(38,2)) AS revenue
FROM orev WHERE month IS NOT NULL GROUP BY month ORDER BY month
"""


@inputs.query
def monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per purchase month, 0 for empty months between first and last."""
    return demand.monthly_demand(inputs.order_months(spark, data_dir))


MONTHLY_COUNTS_CTE = """
counts AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
         COUNT(DISTINCT order_id) AS order_count
  FROM market_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
),
spine AS (
  SELECT CAST(unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM counts
),
series AS (
  SELECT s.month, CAST(COALESCE(c.order_count, 0) AS BIGINT) AS order_count
  FROM spine s LEFT JOIN counts c ON s.month = c.month
)"""

MONTHLY_DEMAND_SQL = f"""
WITH {MONTHLY_COUNTS_CTE}
SELECT month, order_count FROM series ORDER BY month
"""


@inputs.query
def recent_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last three monthly revenue figures up to the holdout's end month."""
    monthly = revenue.revenue_by_month(inputs.order_revenue(spark, data_dir))
    return revenue.recent_revenue(monthly, settings.HOLDOUT_END, settings.RECENT_MONTHS)


RECENT_REVENUE_SQL = f"""
WITH {ORDER_REVENUE_CTE},
m AS (
  SELECT month, CAST(SUM(order_payment_value) AS DECIMAL(38,2)) AS revenue
  FROM orev WHERE month IS NOT NULL AND month <= DATE '2018-08-01' GROUP BY month
)
SELECT month, revenue FROM m ORDER BY month DESC LIMIT 3
"""


@inputs.query
def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item row with its English category and item revenue (price + freight)."""
    return inputs.category_sales(spark, data_dir)


CATEGORY_SALES_SQL = f"""
WITH {CATEGORY_SALES_CTE}
SELECT order_id, order_item_id, product_id, seller_id, category, item_revenue FROM sales
"""


@inputs.query
def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five categories with the highest item revenue."""
    return categories.top_categories(inputs.category_sales(spark, data_dir), settings.TOP_N)


CATEGORY_TOTALS_CTE = f"""{CATEGORY_SALES_CTE},
tot AS (
  SELECT category, CAST(SUM(item_revenue) AS DECIMAL(38,2)) AS item_revenue,
         COUNT(DISTINCT order_id) AS orders, COUNT(*) AS items
  FROM sales GROUP BY category
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY item_revenue DESC, category) AS INTEGER) AS rank, *
  FROM tot
)"""

TOP_CATEGORIES_SQL = f"""
WITH {CATEGORY_TOTALS_CTE}
SELECT rank, category, item_revenue, orders FROM ranked WHERE rank <= 5 ORDER BY rank
"""


@inputs.query
def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category ranked by item revenue, ties by name."""
    totals = categories.category_totals(inputs.category_sales(spark, data_dir))
    # One row per category of the product taxonomy: a bounded list, ranked in one window.
    ranked = totals.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("item_revenue"), F.asc("category"))))
    return ranked.select(F.col("rank").cast("int"), "category", "item_revenue", "orders", "items").orderBy("rank")


CATEGORY_RANKING_SQL = f"""
WITH {CATEGORY_TOTALS_CTE}
SELECT rank, category, item_revenue, orders, items FROM ranked ORDER BY rank
"""


@inputs.query
def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five payment types with the highest paid value."""
    return payments.payment_mix(payments.order_type_totals(inputs.payments(spark, data_dir)), settings.TOP_N)


PAYMENT_MIX_SQL = """
WITH t AS (
  SELECT payment_type, CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS payment_value,
         COUNT(DISTINCT order_id) AS orders
  FROM order_payments WHERE payment_type IS NOT NULL GROUP BY payment_type
)
SELECT CAST(row_number() OVER (ORDER BY payment_value DESC, payment_type) AS INTEGER) AS rank,
       payment_type, payment_value, orders
FROM t QUALIFY rank <= 5 ORDER BY rank
"""


@inputs.query
def review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews, mean score and share of scores 1-2."""
    return reviews.review_summary(inputs.table(spark, data_dir, "order_reviews"))


REVIEW_SUMMARY_SQL = """
SELECT COUNT(DISTINCT review_id) AS review_count,
       round_even(AVG(review_score), 2) AS avg_review_score,
       round_even(COUNT(*) FILTER (WHERE review_score <= 2) / COUNT(*), 4) AS low_score_share
FROM order_reviews HAVING COUNT(*) > 0
"""


@inputs.query
def delivery_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery days and late flag of every delivered order row."""
    return delivery.delivery_facts(inputs.orders(spark, data_dir))


DELIVERY_FACTS_CTE = """
facts AS (
  SELECT order_id, order_status,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS delivery_days,
         COALESCE(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_late
  FROM market_orders
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
)"""

DELIVERY_FACTS_SQL = f"""
WITH {DELIVERY_FACTS_CTE}
SELECT order_id, order_status, delivery_days, is_late FROM facts
"""


@inputs.query
def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders, mean delivery days and late share."""
    return delivery.delivery_summary(delivery.delivery_facts(inputs.orders(spark, data_dir)))


DELIVERY_SUMMARY_SQL = f"""
WITH {DELIVERY_FACTS_CTE}
SELECT COUNT(DISTINCT order_id) AS delivered_orders,
       round_even(AVG(delivery_days), 2) AS avg_delivery_days,
       round_even(AVG(CASE WHEN is_late THEN 1.0 ELSE 0.0 END), 4) AS late_delivery_share
FROM facts HAVING COUNT(*) > 0
"""


@inputs.query
def top_customer_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five customer states with the most distinct orders."""
    return customers.top_customer_states(inputs.orders_with_state(spark, data_dir), settings.TOP_N)


TOP_CUSTOMER_STATES_SQL = """
WITH t AS (
  SELECT c.customer_state, COUNT(DISTINCT o.order_id) AS orders
  FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_state IS NOT NULL GROUP BY c.customer_state
)
SELECT CAST(row_number() OVER (ORDER BY orders DESC, customer_state) AS INTEGER) AS rank, customer_state, orders
FROM t QUALIFY rank <= 5 ORDER BY rank
"""


@inputs.query
def metric_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline overview, satisfaction and delivery figures in long form."""
    overview = revenue.business_overview(inputs.order_revenue(spark, data_dir))
    review = reviews.review_summary(inputs.table(spark, data_dir, "order_reviews"), rounded=False)
    deliv = delivery.delivery_summary(delivery.delivery_facts(inputs.orders(spark, data_dir)), rounded=False)
    return profile.metric_cards(overview, review, deliv)


METRIC_CARDS_SQL = f"""
WITH {ORDER_REVENUE_CTE}, {DELIVERY_FACTS_CTE},
ov AS (
  SELECT CAST(COALESCE(SUM(order_payment_value), 0) AS DOUBLE) AS rev, COUNT(DISTINCT order_id) AS n FROM orev
),
rv AS (
  SELECT COUNT(DISTINCT review_id) AS c, AVG(review_score) AS a,
         COUNT(*) FILTER (WHERE review_score <= 2) / COUNT(*) AS s
  FROM order_reviews HAVING COUNT(*) > 0
),
dv AS (
  SELECT COUNT(DISTINCT order_id) AS c, AVG(delivery_days) AS a,
         AVG(CASE WHEN is_late THEN 1.0 ELSE 0.0 END) AS s
  FROM facts HAVING COUNT(*) > 0
)
SELECT 'Total revenue' AS metric, rev AS value FROM ov
UNION ALL SELECT 'Total orders', CAST(n AS DOUBLE) FROM ov
UNION ALL SELECT 'Average order value', CASE WHEN n > 0 THEN round_even(rev / n, 2) ELSE 0 END FROM ov
UNION ALL SELECT 'Review count', CAST(c AS DOUBLE) FROM rv
UNION ALL SELECT 'Average review score', a FROM rv
UNION ALL SELECT 'Share scores 1-2', s FROM rv
UNION ALL SELECT 'Delivered orders', CAST(c AS DOUBLE) FROM dv
UNION ALL SELECT 'Average delivery days', a FROM dv
UNION ALL SELECT 'Late delivery share', s FROM dv
"""


@inputs.query
def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns and missing cells of every marketplace table present, largest first.

    Tables are profiled as stored, so only the columns a file actually has are counted.
    """
    tables = {}
    for name in TABLE_NAMES:
        stored = read_stored(spark, data_dir, name)
        if stored is not None:
            tables[name] = stored
    return profile.table_profile(tables)


def _profile_sql() -> str:
    """Reference SQL of the table profile for tables holding all their declared columns."""
    parts = []
    for name in TABLE_NAMES:
        fields = STORED[name].fields
        nulls = " + ".join(
            f"COUNT(*) FILTER (WHERE {f.name} IS NULL"
            + (f" OR isnan({f.name})" if f.dataType.typeName() == "double" else "")
            + ")"
            for f in fields
        )
        parts.append(
            f"SELECT '{name}' AS table_name, COUNT(*) AS rows, {len(fields)} AS columns, "
            f"CAST({nulls} AS BIGINT) AS missing_cells FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


TABLE_PROFILE_SQL = _profile_sql()


@inputs.query
def date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest and latest purchase time and their months."""
    return profile.date_range(inputs.orders(spark, data_dir))


DATE_RANGE_SQL = """
SELECT MIN(order_purchase_timestamp) AS first_purchase, MAX(order_purchase_timestamp) AS last_purchase,
       CAST(date_trunc('month', MIN(order_purchase_timestamp)) AS DATE) AS first_month,
       CAST(date_trunc('month', MAX(order_purchase_timestamp)) AS DATE) AS last_month
FROM market_orders
"""


@inputs.query
def payment_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: payment total against item total (price + freight)."""
    return revenue.payment_item_reconciliation(
        inputs.orders(spark, data_dir), inputs.payments(spark, data_dir), inputs.table(spark, data_dir, "order_items")
    )


PAYMENT_ITEM_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM market_orders),
p AS (
  SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS v, COUNT(*) AS n
  FROM order_payments GROUP BY order_id
),
i AS (
  SELECT order_id,
         SUM(COALESCE(CAST(price AS DECIMAL(18,2)), 0) + COALESCE(CAST(freight_value AS DECIMAL(18,2)), 0)) AS v,
         COUNT(*) AS n
  FROM order_items GROUP BY order_id
)
SELECT o.order_id,
       CAST(COALESCE(p.v, 0) AS DECIMAL(38,2)) AS payment_total,
       CAST(COALESCE(i.v, 0) AS DECIMAL(38,2)) AS item_total,
       CAST(COALESCE(p.v, 0) - COALESCE(i.v, 0) AS DECIMAL(38,2)) AS difference,
       CAST(COALESCE(p.n, 0) AS BIGINT) AS payment_rows,
       CAST(COALESCE(i.n, 0) AS BIGINT) AS item_rows
FROM o LEFT JOIN p ON o.order_id = p.order_id LEFT JOIN i ON o.order_id = i.order_id
"""


@inputs.query
def geolocation_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct geolocation samples with the number of rows folded into each."""
    return geo.geolocation_dedup(inputs.table(spark, data_dir, "geolocation"))


GEOLOCATION_DEDUP_SQL = """
SELECT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state,
       COUNT(*) AS samples
FROM geolocation GROUP BY ALL
"""


@inputs.query
def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative coordinate per zip prefix from distinct samples."""
    return geo.zip_centroids(inputs.table(spark, data_dir, "geolocation"))


ZIP_CENTROIDS_SQL = """
WITH d AS (SELECT DISTINCT * FROM geolocation),
st AS (
  SELECT geolocation_zip_code_prefix AS z, geolocation_state AS state,
         row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY COUNT(*) DESC, geolocation_state) AS k
  FROM d GROUP BY 1, 2
)
SELECT d.geolocation_zip_code_prefix AS zip_code_prefix, AVG(geolocation_lat) AS lat, AVG(geolocation_lng) AS lng,
       COUNT(*) AS samples, ANY_VALUE(st.state) AS state, COUNT(DISTINCT geolocation_city) AS cities
FROM d JOIN st ON d.geolocation_zip_code_prefix = st.z AND st.k = 1
GROUP BY d.geolocation_zip_code_prefix
"""


@inputs.query
def orders_per_unique_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, payment revenue and purchase span per real customer."""
    orders = inputs.orders(spark, data_dir)
    with_person = customers.with_customer(orders, inputs.table(spark, data_dir, "customers"), ["customer_unique_id"])
    order_rev = revenue.order_revenue(with_person, inputs.payments(spark, data_dir), ["customer_unique_id"])
    return revenue.orders_per_unique_customer(order_rev)


ORDERS_PER_UNIQUE_CUSTOMER_SQL = """
WITH pay AS (
  SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS v FROM order_payments GROUP BY order_id
)
SELECT c.customer_unique_id, COUNT(DISTINCT o.order_id) AS orders,
       CAST(SUM(COALESCE(p.v, 0)) AS DECIMAL(38,2)) AS revenue,
       MIN(o.order_purchase_timestamp) AS first_purchase, MAX(o.order_purchase_timestamp) AS last_purchase
FROM market_orders o
JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN pay p ON o.order_id = p.order_id
GROUP BY c.customer_unique_id
"""


@inputs.query
def approx_orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct orders and real customers per customer state."""
    orders = customers.with_customer(
        inputs.orders(spark, data_dir), inputs.table(spark, data_dir, "customers"), ["customer_state", "customer_unique_id"]
    )
    return customers.approx_orders_by_state(orders)


@inputs.query
def review_answer_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of review creation: reviews whose creation and answer times both parse,
    their mean and longest time to answer in days, and the share answered after more
    than three days. Review dates are stored as text and parsed strictly."""
    rv = inputs.table(spark, data_dir, "order_reviews").select(
        parse_timestamp_text("review_creation_date").alias("created"),
        parse_timestamp_text("review_answer_timestamp").alias("answered"),
    ).where(F.col("created").isNotNull() & F.col("answered").isNotNull())
    days = elapsed_days("created", "answered")
    return (
        rv.select(month_start("created").alias("month"), days.alias("days"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("answered_reviews"),
            half_even(F.avg("days"), 2).alias("avg_answer_days"),
            F.max("days").alias("max_answer_days"),
            half_even(F.avg((F.col("days") > 3).cast("double")), 4).alias("slow_answer_share"),
        )
    )


REVIEW_ANSWER_DELAY_SQL = """
WITH r AS (
  SELECT CASE WHEN regexp_full_match(trim(review_creation_date), '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?')
              THEN try_cast(trim(review_creation_date) AS TIMESTAMP) END AS created,
         CASE WHEN regexp_full_match(trim(review_answer_timestamp), '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?')
              THEN try_cast(trim(review_answer_timestamp) AS TIMESTAMP) END AS answered
  FROM order_reviews
),
d AS (
  SELECT CAST(date_trunc('month', created) AS DATE) AS month, (epoch_us(answered) - epoch_us(created)) / 86400e6 AS days
  FROM r WHERE created IS NOT NULL AND answered IS NOT NULL
)
SELECT month, COUNT(*) AS answered_reviews, round_even(AVG(days), 2) AS avg_answer_days, MAX(days) AS max_answer_days,
       round_even(AVG(CASE WHEN days > 3 THEN 1.0 ELSE 0.0 END), 4) AS slow_answer_share
FROM d GROUP BY month
"""
