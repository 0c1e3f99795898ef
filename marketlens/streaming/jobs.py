"""Streaming versions of the monthly metrics.

Rows arrive as Parquet files in a folder, read in file order; late and repeated rows are
expected and none is discarded for lateness, so there is no watermark: distinctness
and joins keep their keys in the state store (RocksDB when the session does not name
another provider). Every micro-batch writes its output under
``<result>/batch_id=<n>/run=<attempt>`` and, once that is complete, a record of it under
``<result>-commits``. Readers take one recorded attempt per batch, so a batch that was cut
short or replayed is neither lost nor counted twice, nothing is ever deleted, and a
restarted query resumes from its checkpoint.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.columns import elapsed_days, money, month_start
from marketlens.sources.schemas import MONEY_TOTAL, STORED

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COMMIT = "batch_id long, run string"
_DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def table_stream(
    spark: SparkSession, folder: str, name: str, file_pattern: str | None = None, max_files: int | None = None
) -> DataFrame:
    """A stream of one table's rows from the Parquet files arriving in ``folder`` (a
    folder, or a glob of folders and files).

    ``file_pattern`` restricts the file names read (for a folder shared by several
    tables); ``max_files`` caps files per micro-batch.
    """
    reader = spark.readStream.schema(STORED[name])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def _use_rocksdb(spark: SparkSession) -> None:
    if spark.conf.get(STATE_STORE_CONF, _DEFAULT_STORE) == _DEFAULT_STORE:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB)


def _write_batches(result_path: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        run = f"r{uuid.uuid4().hex}"
        out.write.mode("errorifexists").parquet(f"{result_path}/batch_id={batch_id}/run={run}")
        record = batch.sparkSession.createDataFrame([(batch_id, run)], COMMIT)
        record.coalesce(1).write.mode("append").parquet(f"{result_path}-commits")

    return write


def committed_batches(spark: SparkSession, result_path: str) -> DataFrame:
    """Rows of every complete batch, one attempt each (a batch replayed after a failure
    wrote the same rows again under another run folder)."""
    written = spark.read.parquet(result_path).withColumn("batch_id", F.col("batch_id").cast("long"))
    records = spark.read.schema(COMMIT).parquet(f"{result_path}-commits")
    complete = records.groupBy("batch_id").agg(F.min("run").alias("run"))
    return written.join(complete, ["batch_id", "run"]).drop("run")


def _start(stream: DataFrame, mode: str, result_path: str, checkpoint: str, transform=None,
           available_now: bool = True, name: str | None = None) -> StreamingQuery:
    _use_rocksdb(stream.sparkSession)
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(_write_batches(result_path, transform))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_result(spark: SparkSession, result_path: str) -> DataFrame:
    """The result written by the last completed micro-batch (complete-mode jobs)."""
    written = committed_batches(spark, result_path)
    last = written.agg(F.max("batch_id").alias("batch_id"))
    return written.join(last, "batch_id").drop("batch_id")


# ------------------------------------------------------------------ monthly demand


def monthly_demand_stream(orders: DataFrame) -> DataFrame:
    """Distinct dated orders per purchase month; a repeated row counts once."""
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", month_start("order_purchase_timestamp").alias("month")
    )
    return dated.dropDuplicates(["order_id"]).groupBy("month").agg(F.count(F.lit(1)).alias("order_count"))


def start_monthly_demand(orders: DataFrame, result_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(monthly_demand_stream(orders), "complete", result_path, checkpoint, available_now=available_now)


def monthly_demand_result(spark: SparkSession, result_path: str) -> DataFrame:
    return latest_result(spark, result_path).select("month", F.col("order_count").cast("long")).orderBy("month")


# ------------------------------------------------------------------ delivery summary


def delivery_stream(orders: DataFrame) -> DataFrame:
    """Per purchase month: distinct delivered orders, distinct late ones and the sum of
    their delivery days."""
    delivered = orders.where(
        F.col("order_purchase_timestamp").isNotNull() & F.col("order_delivered_customer_date").isNotNull()
    ).select(
        "order_id",
        month_start("order_purchase_timestamp").alias("month"),
        elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("days"),
        F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False))
        .alias("late"),
    )
    return delivered.dropDuplicates(["order_id"]).groupBy("month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count_if("late").alias("late_orders"),
        F.sum("days").alias("delivery_days_sum"),
    )


def start_delivery_summary(orders: DataFrame, result_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _start(delivery_stream(orders), "complete", result_path, checkpoint, available_now=available_now)


def delivery_summary_result(spark: SparkSession, result_path: str) -> DataFrame:
    return latest_result(spark, result_path).select(
        "month", F.col("delivered_orders").cast("long"), F.col("late_orders").cast("long"),
        F.col("delivery_days_sum").cast("double"),
    ).orderBy("month")


# ------------------------------------------------------------------ payment mix


def payment_value_stream(payments: DataFrame) -> DataFrame:
    """Exact paid value per payment type; every row counts."""
    return payments.where(F.col("payment_type").isNotNull()).groupBy("payment_type").agg(
        F.sum(money("payment_value")).cast(MONEY_TOTAL).alias("payment_value")
    )


def payment_orders_stream(payments: DataFrame) -> DataFrame:
    """Distinct orders per payment type (an order split across types counts under each)."""
    typed = payments.where(F.col("payment_type").isNotNull()).select("payment_type", "order_id")
    return typed.dropDuplicates(["payment_type", "order_id"]).groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("orders")
    )


def start_payment_mix(payments: DataFrame, result_path: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Two queries over the same stream: value sums and distinct-order counts. A single
    query cannot both keep every row for the sum and de-duplicate for the count."""
    return [
        _start(payment_value_stream(payments), "complete", f"{result_path}/value", f"{checkpoint}/value",
               available_now=available_now),
        _start(payment_orders_stream(payments), "complete", f"{result_path}/orders", f"{checkpoint}/orders",
               available_now=available_now),
    ]


def payment_mix_result(spark: SparkSession, result_path: str) -> DataFrame:
    value = latest_result(spark, f"{result_path}/value")
    orders = latest_result(spark, f"{result_path}/orders")
    return value.join(orders, "payment_type", "full").select(
        "payment_type",
        F.coalesce("payment_value", F.lit(0).cast(MONEY_TOTAL)).cast(MONEY_TOTAL).alias("payment_value"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
    )


# ------------------------------------------------------------------ revenue by month


def revenue_contributions(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """``(month, value)`` contributions whose sum per month is the month's revenue.

    Revenue is the sum over order rows of their order's payments, i.e. the sum of
    payment values over matching (order row, payment row) pairs: an inner stream-stream
    join emits each pair once, whichever side arrives first. Every dated order row also
    contributes 0 so a month with only unpaid orders exists.
    """
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        F.col("order_id").alias("o_order_id"), month_start("order_purchase_timestamp").alias("month")
    )
    paid = payments.select(F.col("order_id").alias("p_order_id"), money("payment_value").alias("value"))
    pairs = dated.join(paid, F.expr("o_order_id = p_order_id"), "inner").select("month", "value")
    zeros = dated.select("month", F.lit(0).cast(paid.schema["value"].dataType).alias("value"))
    return pairs.unionByName(zeros)


def _monthly_delta(batch: DataFrame) -> DataFrame:
    return batch.groupBy("month").agg(F.sum("value").cast(MONEY_TOTAL).alias("revenue"))


def start_revenue_by_month(orders: DataFrame, payments: DataFrame, result_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Each micro-batch writes the revenue it adds per month."""
    return _start(revenue_contributions(orders, payments), "append", result_path, checkpoint,
                  transform=_monthly_delta, available_now=available_now)


def revenue_by_month_result(spark: SparkSession, result_path: str) -> DataFrame:
    """Current revenue per month: the sum of every batch's additions."""
    return (
        committed_batches(spark, result_path)
        .groupBy("month")
        .agg(F.sum("revenue").cast(MONEY_TOTAL).alias("revenue"))
        .orderBy("month")
    )
