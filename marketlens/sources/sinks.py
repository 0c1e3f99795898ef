"""Writing results: CSV and JSON artifacts, text briefs, and materialised tables.

Small results (one row per month, or one marketplace record) are written as a single
file by moving them to one partition with a shuffle, which leaves the upstream stages at
full parallelism. Per-entity records and materialised tables keep their partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.session import fresh_dir

OUTPUT_CONF = "marketlens.output.dir"


def artifact_dir(spark: SparkSession, job: str) -> str:
    """Where a job writes its artifacts: ``marketlens.output.dir`` if set, else a fresh
    folder under the session's checkpoint root. Each run gets its own subfolder."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return f"{root.rstrip('/')}/{job}/{uuid.uuid4().hex}"
    return fresh_dir(spark, f"artifacts/{job}")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint root for an intermediate table of one run."""
    return fresh_dir(spark, f"work/{label}")


def _iso_dates(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DateType):
            cols.append(F.date_format(f.name, "yyyy-MM-dd").alias(f.name))
        elif isinstance(f.dataType, T.DecimalType):
            cols.append(F.col(f.name).cast("string").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def csv_sink(df: DataFrame, path: str, order: str) -> str:
    """One CSV file with a header row, in ``order``; dates as yyyy-mm-dd, decimals as plain text."""
    _iso_dates(df).repartition(1).sortWithinPartitions(order).write.mode("errorifexists").option("header", True).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)


def json_sink(df: DataFrame, path: str, single_file: bool = True) -> str:
    """JSON lines, one record per row, dates as yyyy-mm-dd. ``single_file`` is for small
    results; per-entity records (one per seller) keep their partitions. Null fields are written."""
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").option("dateFormat", "yyyy-MM-dd").option("ignoreNullFields", False).json(path)
    return path


def text_sink(df: DataFrame, column: str, path: str, partition_by: list[str] | None = None) -> str:
    """One text value per row; with ``partition_by``, one folder per group, written from
    the partitions holding that group."""
    out = df.select(*(partition_by or []), column)
    out = out.repartition(*partition_by) if partition_by else out.repartition(1)
    writer = out.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)
    return path


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: later steps reuse the stored rows and
    their lineage starts at the table, so a lost executor does not recompute the job."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_by(df: DataFrame, path: str, column: str) -> DataFrame:
    """As ``materialize``, with one folder per value of ``column`` (nulls have their own). Rows
    are gathered by that value into files of like size; a value with many rows gets several."""
    df.hint("rebalance", F.col(column)).write.mode("errorifexists").partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # there may be no file
