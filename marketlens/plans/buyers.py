"""What real buyers do over time and across categories. A buyer is a ``customer_unique_id``:
every order has a customer id of its own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import customers, revenue
from marketlens.plans import inputs
from marketlens.plans.marketplace import CATEGORY_SALES_CTE, ORDER_REVENUE_CTE

BUYER = "customer_unique_id"


@inputs.query
def buyer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers by month of first purchase: how many return, and what they spend, in each later month."""
    orders = customers.with_customer(
        inputs.orders(spark, data_dir), inputs.table(spark, data_dir, "customers"), [BUYER]
    )
    return customers.buyer_retention(revenue.order_revenue(orders, inputs.payments(spark, data_dir), [BUYER]))


BUYER_RETENTION_SQL = f"""
WITH {ORDER_REVENUE_CTE},
rows AS (
  SELECT c.customer_unique_id AS buyer, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
         COALESCE(p.v, 0) AS v
  FROM market_orders o JOIN customers c ON o.customer_id = c.customer_id LEFT JOIN pay p ON p.order_id = o.order_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL
),
firsts AS (SELECT buyer, MIN(month) AS cohort_month FROM rows GROUP BY buyer),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_month),
spine AS (
  SELECT cohort_month, cohort_size,
         CAST(unnest(generate_series(cohort_month, (SELECT MAX(month) FROM rows), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM sizes
),
cells AS (
  SELECT cohort_month, month, COUNT(DISTINCT buyer) AS buyers, SUM(v) AS revenue
  FROM rows JOIN firsts USING (buyer) GROUP BY 1, 2
)
SELECT s.cohort_month, CAST(date_diff('month', s.cohort_month, s.month) AS INTEGER) AS months_since, s.cohort_size,
       COALESCE(c.buyers, 0) AS buyers, COALESCE(c.buyers, 0) / s.cohort_size AS retention,
       CAST(COALESCE(c.revenue, 0) AS DECIMAL(38,2)) AS revenue
FROM spine s LEFT JOIN cells c ON s.cohort_month = c.cohort_month AND s.month = c.month
"""


@inputs.query
def categories_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of categories that the same buyers purchase, with how far that exceeds chance."""
    orders = customers.with_customer(
        inputs.orders(spark, data_dir).select("order_id", "customer_id"), inputs.table(spark, data_dir, "customers"), [BUYER]
    )
    buyers = orders.where(F.col(BUYER).isNotNull()).select("order_id", BUYER).distinct()
    sales = inputs.category_sales(spark, data_dir).select("order_id", "category")
    return customers.bought_together(sales.join(buyers, "order_id"))


CATEGORIES_BOUGHT_TOGETHER_SQL = f"""
WITH {CATEGORY_SALES_CTE},
bought AS (
  SELECT DISTINCT c.customer_unique_id AS buyer, s.category
  FROM sales s JOIN market_orders o ON s.order_id = o.order_id JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL
),
single AS (SELECT category, COUNT(*) AS n FROM bought GROUP BY category),
pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, COUNT(*) AS buyers
  FROM bought a JOIN bought b ON a.buyer = b.buyer AND a.category < b.category GROUP BY 1, 2
)
SELECT category_a, category_b, buyers, a.n AS buyers_a, b.n AS buyers_b,
       buyers * (SELECT COUNT(DISTINCT buyer) FROM bought) / (a.n * b.n) AS lift
FROM pairs JOIN single a ON category_a = a.category JOIN single b ON category_b = b.category
"""
