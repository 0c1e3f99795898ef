"""Jobs over all tables at once: stored order records and the audit of the data's quality."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from marketlens.functions.columns import month_start
from marketlens.operators import audit, records
from marketlens.plans import inputs
from marketlens.plans.marketplace import CATEGORY_SALES_CTE
from marketlens.plans.release import RELEASE_TABLES
from marketlens.sources import sinks


@inputs.query
def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything known about each order in one record, stored by purchase month, so that later
    analyses read one table, and of it only the months they need."""
    names = ("market_orders", "customers", "order_items", "products", "category_translation", "sellers",
             "order_payments", "order_reviews")
    found = records.order_records(*[inputs.table(spark, data_dir, name) for name in names])
    by_month = found.withColumn("purchase_month", month_start("order_purchase_timestamp"))
    folder = sinks.artifact_dir(spark, "order_records")
    return sinks.materialize_by(by_month, folder, "purchase_month").select(found.columns)


ORDER_RECORDS_SQL = f"""
WITH {CATEGORY_SALES_CTE},
item_lists AS (
  SELECT i.order_id, list_sort(list(DISTINCT {{
    'order_item_id': i.order_item_id, 'product_id': i.product_id, 'category': COALESCE(c.category, 'unknown'),
    'seller_id': i.seller_id, 'seller_state': s.seller_state, 'price': CAST(i.price AS DECIMAL(38,2)),
    'freight_value': CAST(i.freight_value AS DECIMAL(38,2))}})) AS items
  FROM order_items i LEFT JOIN cats c ON i.product_id = c.product_id LEFT JOIN sellers s ON i.seller_id = s.seller_id
  GROUP BY i.order_id
),
payment_lists AS (
  SELECT order_id, list_sort(list(DISTINCT {{
    'payment_sequential': payment_sequential, 'payment_type': payment_type,
    'payment_installments': payment_installments, 'payment_value': CAST(payment_value AS DECIMAL(38,2))}})) AS payments
  FROM order_payments GROUP BY order_id
),
review_lists AS (
  SELECT order_id, list_sort(list(DISTINCT {{
    'review_id': review_id, 'review_score': review_score, 'review_comment_title': review_comment_title,
    'review_comment_message': review_comment_message}})) AS reviews
  FROM order_reviews GROUP BY order_id
)
SELECT o.order_id, o.order_status, o.order_purchase_timestamp, c.customer_unique_id, c.customer_state,
       date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) / 86400000000.0,
       CASE WHEN o.order_purchase_timestamp IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
            THEN COALESCE(o.order_delivered_customer_date > o.order_estimated_delivery_date, FALSE) END,
       COALESCE(items, []), COALESCE(payments, []), COALESCE(reviews, [])
FROM (SELECT DISTINCT * FROM market_orders) o
LEFT JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN item_lists USING (order_id) LEFT JOIN payment_lists USING (order_id) LEFT JOIN review_lists USING (order_id)
"""


@inputs.query
def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each table break each rule. The rows themselves are set aside for repair,
    one Parquet table each, with the rules they break. An absent table counts as empty."""
    folder = sinks.artifact_dir(spark, "broken_rows")
    tables = {name: inputs.table(spark, data_dir, name) for name in RELEASE_TABLES}
    counts = []
    for name, table in tables.items():
        broken = None
        if audit.rules_of(name):
            broken = sinks.materialize(audit.broken_rows(tables, name), f"{folder}/{name}.parquet")
        counts.append(audit.rule_counts(table, name, broken))
    return reduce(DataFrame.unionByName, counts)


def _repeated_sql(name: str) -> str:
    return f"""
SELECT '{name}' AS table_name, 'repeated' AS rule, COUNT(*) AS rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS bad_rows FROM {name}"""


def _link_sql(name: str, rule: str, column: str, other: str, key: str) -> str:
    return f"""
SELECT '{name}', '{rule}', COUNT(*),
       COUNT(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {other} WHERE {key} IS NOT NULL))
FROM {name}"""


_LOST_DATE = """({0} IS NOT NULL AND (NOT regexp_full_match({0}, '\\d{{4}}-\\d{{2}}-\\d{{2}}( \\d{{2}}:\\d{{2}}:\\d{{2}})?')
    OR try_cast({0} AS TIMESTAMP) IS NULL))"""

DATA_QUALITY_AUDIT_SQL = "\nUNION ALL".join([
    *[_repeated_sql(name) for name in RELEASE_TABLES],
    *[_link_sql(name, *link) for name, links in audit.LINKS.items() for link in links],
    """
SELECT 'market_orders', 'early_delivery', COUNT(*),
       COUNT(*) FILTER (WHERE order_delivered_customer_date < order_purchase_timestamp) FROM market_orders""",
    """
SELECT 'market_orders', 'delivery_status', COUNT(*),
       COUNT(*) FILTER (WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
                           OR order_status <> 'delivered' AND order_delivered_customer_date IS NOT NULL)
FROM market_orders""",
    f"""
SELECT 'order_reviews', 'bad_date', COUNT(*),
       COUNT(*) FILTER (WHERE {_LOST_DATE.format("review_creation_date")}
                           OR {_LOST_DATE.format("review_answer_timestamp")}) FROM order_reviews""",
])
