"""Global ranking of an unbounded number of rows without a single-task sort.

A window without partition keys would send every row to one task. Instead the rows are
range-partitioned and sorted in parallel, the sorted partitions are checkpointed so their
layout is fixed, each partition's size is counted, and every row's rank is its
partition's offset plus its position inside the partition. Only one small row per
partition is ever gathered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import ensure_rdd_checkpoint_dir

_SHIFT = 1 << 33  # monotonically_increasing_id puts the partition index above bit 33


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """``df`` with a 1-based ``rank_col`` by ``order``; ``order`` must be a total order."""
    spark = df.sparkSession
    ensure_rdd_checkpoint_dir(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    fixed = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    sizes = fixed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, cheap to gather and broadcast.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).select("_pid", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    ranked = fixed.join(F.broadcast(offsets), "_pid").withColumn(
        rank_col, F.col("_offset") + (F.col("_row") - F.col("_pid").cast("long") * F.lit(_SHIFT)) + 1
    )
    return ranked.drop("_pid", "_row", "_offset")
