"""What buyers complain about, and what makes them score an order low."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import customers, drivers, reviews
from marketlens.plans import inputs


@inputs.query
def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of the review comments, by how much more typical they are of complaints."""
    return reviews.complaint_words(inputs.table(spark, data_dir, "order_reviews"))


COMPLAINT_WORDS_SQL = """
WITH rv AS (
  SELECT DISTINCT ON (review_id, order_id) review_id, order_id, review_score <= 2 AS low,
         concat_ws('.', review_comment_title, review_comment_message) AS text
  FROM order_reviews WHERE review_score IS NOT NULL
),
totals AS (SELECT COUNT(*) FILTER (WHERE low) AS c, COUNT(*) FILTER (WHERE NOT low) AS o FROM rv),
words AS (
  SELECT DISTINCT review_id, order_id, low,
         unnest(regexp_extract_all(lower(strip_accents(text)), '\\p{L}+')) AS word
  FROM rv
),
counts AS (
  SELECT word, COUNT(*) FILTER (WHERE low) AS complaints, COUNT(*) FILTER (WHERE NOT low) AS others
  FROM words GROUP BY word
)
SELECT word, complaints, others,
       ln((complaints + 0.5) / (c - complaints + 0.5)) - ln((others + 0.5) / (o - others + 0.5)) AS log_odds
FROM counts, totals
"""


@inputs.query
def low_score_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much lateness, delivery time, category and state each multiply the odds of a low score."""
    orders = customers.with_customer(inputs.orders(spark, data_dir), inputs.table(spark, data_dir, "customers"))
    categories = inputs.category_sales(spark, data_dir).select("order_id", "category")
    return drivers.low_score_drivers(
        inputs.table(spark, data_dir, "order_reviews"), orders.dropDuplicates(["order_id"]), categories
    )
