"""Shared storage for tables and files that a job needs only while it runs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from marketlens.session import ensure_rdd_checkpoint_dir, fresh_dir


class Scratch:
    """A new folder under the session's checkpoint folder."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        ensure_rdd_checkpoint_dir(spark)
        path = spark._jvm.org.apache.hadoop.fs.Path(fresh_dir(spark, label))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)
        self._spark = spark
        self.folder = self._path.toString()

    def stored(self, name: str, table: DataFrame) -> DataFrame:
        """The table written as Parquet and read again: later steps don't compute it anew."""
        table.write.parquet(f"{self.folder}/{name}")
        return self._spark.read.schema(table.schema).parquet(f"{self.folder}/{name}")

    def remove(self) -> None:
        self._files.delete(self._path, True)


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Scratch]:
    """A scratch folder that goes at the end; a result that outlives it must be checkpointed."""
    made = Scratch(spark, label)
    try:
        yield made
    finally:
        made.remove()


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder that Spark names, for use inside tasks."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri.removeprefix("file:").replace("//", "/")
    return pafs.FileSystem.from_uri(uri)
