"""Jobs that write artifacts: typed table ingestion, the two monthly CSV files, the nested
summary record, and the end-to-end report run producing all of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import settings
from marketlens.operators import demand, replies, revenue
from marketlens.operators.grouping import combine_single_rows
from marketlens.operators import forecast as fc
from marketlens.plans import advice, inputs
from marketlens.plans.marketplace import MONTHLY_DEMAND_SQL, REVENUE_BY_MONTH_SQL
from marketlens.sources import ingest, sinks


@inputs.query
def ingest_marketplace_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed copies of all marketplace tables, with per-table ingestion counts."""
    return ingest.ingest_tables(spark, data_dir, sinks.artifact_dir(spark, "typed_tables"))


INGEST_MARKETPLACE_TABLES_SQL = """
SELECT 'market_orders' AS table_name, COUNT(*) AS rows, 8 AS columns, CAST(0 AS BIGINT) AS nulled_values
FROM market_orders
UNION ALL SELECT 'order_items', COUNT(*), 7, 0 FROM order_items
UNION ALL SELECT 'order_payments', COUNT(*), 5, 0 FROM order_payments
UNION ALL SELECT 'order_reviews', COUNT(*), 7,
  COUNT(*) FILTER (WHERE review_creation_date IS NOT NULL AND (
      NOT regexp_full_match(trim(review_creation_date), '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?')
      OR try_cast(trim(review_creation_date) AS TIMESTAMP) IS NULL))
  + COUNT(*) FILTER (WHERE review_answer_timestamp IS NOT NULL AND (
      NOT regexp_full_match(trim(review_answer_timestamp), '\\d{4}-\\d{2}-\\d{2}( \\d{2}:\\d{2}:\\d{2})?')
      OR try_cast(trim(review_answer_timestamp) AS TIMESTAMP) IS NULL))
FROM order_reviews
UNION ALL SELECT 'customers', COUNT(*), 5, 0 FROM customers
UNION ALL SELECT 'sellers', COUNT(*), 4, 0 FROM sellers
UNION ALL SELECT 'products', COUNT(*), 9, 0 FROM products
UNION ALL SELECT 'category_translation', COUNT(*), 2, 0 FROM category_translation
UNION ALL SELECT 'geolocation', COUNT(*), 5, 0 FROM geolocation
UNION ALL SELECT 'advice_replies', COUNT(*), 6, 0 FROM advice_replies
"""

REVENUE_CSV_SCHEMA = "month DATE, revenue DECIMAL(38,2)"
DEMAND_CSV_SCHEMA = "month DATE, order_count BIGINT"


def export_revenue_by_month(order_rev: DataFrame, path: str) -> DataFrame:
    """Write monthly revenue as one CSV file (header month,revenue) and read it back."""
    spark = order_rev.sparkSession
    sinks.csv_sink(revenue.revenue_by_month(order_rev), path, "month")
    return sinks.read_csv(spark, path, REVENUE_CSV_SCHEMA).orderBy("month")


def export_monthly_demand(series: DataFrame, path: str) -> DataFrame:
    """Write the gap-filled monthly demand as one CSV file (header month,order_count)."""
    spark = series.sparkSession
    sinks.csv_sink(series, path, "month")
    return sinks.read_csv(spark, path, DEMAND_CSV_SCHEMA).orderBy("month")


@inputs.query
def revenue_by_month_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly payment revenue, written as a CSV file and returned as read back."""
    return export_revenue_by_month(inputs.order_revenue(spark, data_dir), sinks.artifact_dir(spark, "revenue_by_month.csv"))


REVENUE_BY_MONTH_EXPORT_SQL = REVENUE_BY_MONTH_SQL


@inputs.query
def monthly_demand_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled monthly demand, written as a CSV file and returned as read back."""
    series = demand.monthly_series(inputs.order_months(spark, data_dir))
    return export_monthly_demand(series, sinks.artifact_dir(spark, "monthly_demand.csv"))


MONTHLY_DEMAND_EXPORT_SQL = MONTHLY_DEMAND_SQL

def summary_record(order_rev: DataFrame, series: DataFrame, rules: DataFrame) -> DataFrame:
    """The one-row summary: totals, demand span, forecast with scores and the provenance
    and items of the (rule-based) recommendations."""
    overview = revenue.business_overview(order_rev)
    span = series.agg(F.min("month").alias("start_month"), F.max("month").alias("end_month"))
    forecast = fc.forecast_demand(series).agg(
        F.first("model_name").alias("model_name"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("month", "predicted_order_count"))),
            lambda x: F.struct(x["month"].alias("month"), x["predicted_order_count"].alias("predicted_order_count")),
        ).alias("predictions"),
        F.first("rmse").alias("rmse"),
        F.first("mae").alias("mae"),
    )
    recs = rules.agg(replies.item_list().alias("recommendations"))
    joined = combine_single_rows(overview, span, forecast, recs)
    return joined.select(
        "total_revenue", "total_orders", "avg_order_value", "start_month", "end_month", "model_name", "predictions",
        "rmse", "mae", F.lit(settings.NOT_CALLED_TAG).alias("model_used"), "recommendations",
    )


def write_summary(record: DataFrame, path: str) -> str:
    """The summary as one nested JSON document with totals, date_range, forecast and llm."""
    doc = record.select(
        F.struct("total_revenue", "total_orders", "avg_order_value").alias("totals"),
        F.struct("start_month", "end_month").alias("date_range"),
        F.struct("model_name", "predictions", "rmse", "mae").alias("forecast"),
        F.struct("model_used", "recommendations").alias("llm"),
    )
    return sinks.json_sink(doc, path)


def _market_base(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored order facts and the monthly demand series derived from them, shared by
    every artifact of a job."""
    facts = advice.order_facts(spark, data_dir)
    series = sinks.materialize(
        demand.monthly_series(facts.select("order_id", "month")),
        sinks.work_dir(spark, "monthly_series"),
    )
    return facts, series


@inputs.query
def analysis_summary_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested summary record, written as one JSON document and returned as one row."""
    facts, series = _market_base(spark, data_dir)
    rules = advice.order_briefs(spark, data_dir, facts=facts).rules()
    record = sinks.materialize(summary_record(facts, series, rules), sinks.work_dir(spark, "summary_record"))
    write_summary(record, sinks.artifact_dir(spark, "analysis_summary.json"))
    return record


@inputs.query
def marketplace_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-to-end run writing every artifact: summary record, recommendations record,
    brief text and the two monthly CSV files. Returns one row per artifact with its path
    and row count."""
    root = sinks.artifact_dir(spark, "report_run")
    facts, series = _market_base(spark, data_dir)
    parts = advice.order_briefs(spark, data_dir, facts=facts).stored(f"{root}/brief_lines")
    texts = advice.with_prompt(parts.texts())
    sinks.text_sink(texts, "context", f"{root}/analysis_context.txt")
    rules = sinks.materialize(parts.rules(), f"{root}/rules")
    recs = combine_single_rows(
        texts.select("prompt"), rules.agg(replies.item_list().alias("recommendations"))
    ).select(F.lit(settings.NOT_CALLED_TAG).alias("model_used"), "prompt", "recommendations")
    sinks.json_sink(recs, f"{root}/recommendations.json")
    record = summary_record(facts, series, rules)
    write_summary(record, f"{root}/analysis_summary.json")
    rev_csv = export_revenue_by_month(facts, f"{root}/revenue_by_month.csv")
    dem_csv = export_monthly_demand(series, f"{root}/monthly_demand.csv")

    counts = [
        ("analysis_summary.json", f"{root}/analysis_summary.json", spark.read.json(f"{root}/analysis_summary.json")),
        ("recommendations.json", f"{root}/recommendations.json", spark.read.json(f"{root}/recommendations.json")),
        ("analysis_context.txt", f"{root}/analysis_context.txt", spark.read.text(f"{root}/analysis_context.txt")),
        ("revenue_by_month.csv", f"{root}/revenue_by_month.csv", rev_csv),
        ("monthly_demand.csv", f"{root}/monthly_demand.csv", dem_csv),
    ]
    return reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(a).alias("artifact"), F.lit(p).alias("path"), "rows")
         for a, p, df in counts],
    )
