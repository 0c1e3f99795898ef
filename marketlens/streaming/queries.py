"""Streaming queries over a data folder: each starts its streams on the folder's table
files, runs them until every present file is processed, and returns the result table.

Progress and results live under the folder that ``marketlens.progress.dir`` names: a later
run then reads only files that are new and adds them to the result. Without that setting each
run starts afresh in a new folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import fresh_dir
from marketlens.streaming import jobs


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # The glob matches the table stored as one file or as a folder of part files.
    return jobs.table_stream(spark, f"{data_dir.rstrip('/')}/{name}.parquet*", name)


PROGRESS_CONF = "marketlens.progress.dir"


def _progress_dir(spark: SparkSession, job: str) -> str:
    root = spark.conf.get(PROGRESS_CONF, None)
    return f"{root.rstrip('/')}/{job}" if root else fresh_dir(spark, f"streams/{job}")


def _run(queries) -> None:
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()


def streaming_monthly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per purchase month, kept current as order rows stream in."""
    root = _progress_dir(spark, "monthly_demand")
    _run(jobs.start_monthly_demand(_stream(spark, data_dir, "market_orders"), f"{root}/result", f"{root}/checkpoint"))
    return jobs.monthly_demand_result(spark, f"{root}/result")


STREAMING_MONTHLY_DEMAND_SQL = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, COUNT(DISTINCT order_id) AS order_count
FROM market_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""


def streaming_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment revenue per purchase month, kept current as orders and payments stream in."""
    root = _progress_dir(spark, "revenue_by_month")
    _run(jobs.start_revenue_by_month(
        _stream(spark, data_dir, "market_orders"), _stream(spark, data_dir, "order_payments"),
        f"{root}/result", f"{root}/checkpoint",
    ))
    return jobs.revenue_by_month_result(spark, f"{root}/result")


STREAMING_REVENUE_BY_MONTH_SQL = """
WITH pay AS (
  SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,2))) AS v FROM order_payments GROUP BY order_id
)
SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month,
       CAST(SUM(COALESCE(p.v, 0)) AS DECIMAL(38,2)) AS revenue
FROM market_orders o LEFT JOIN pay p ON o.order_id = p.order_id
WHERE o.order_purchase_timestamp IS NOT NULL GROUP BY 1
"""


def streaming_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid value and distinct orders per payment type, kept current as payments stream in."""
    root = _progress_dir(spark, "payment_mix")
    _run(jobs.start_payment_mix(_stream(spark, data_dir, "order_payments"), f"{root}/result", f"{root}/checkpoint"))
    return jobs.payment_mix_result(spark, f"{root}/result")


STREAMING_PAYMENT_MIX_SQL = """
SELECT payment_type, CAST(SUM(CAST(payment_value AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS payment_value,
       COUNT(DISTINCT order_id) AS orders
FROM order_payments WHERE payment_type IS NOT NULL GROUP BY payment_type
"""


def streaming_delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered and late orders per purchase month, kept current as order rows stream in."""
    root = _progress_dir(spark, "delivery_summary")
    _run(jobs.start_delivery_summary(_stream(spark, data_dir, "market_orders"), f"{root}/result", f"{root}/checkpoint"))
    return jobs.delivery_summary_result(spark, f"{root}/result")


STREAMING_DELIVERY_SUMMARY_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
         (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS days,
         COALESCE(order_delivered_customer_date > order_estimated_delivery_date, false) AS late
  FROM market_orders
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
)
SELECT month, COUNT(*) AS delivered_orders, COUNT(*) FILTER (WHERE late) AS late_orders, SUM(days) AS delivery_days_sum
FROM d GROUP BY month
"""
