import os
import tempfile

import pytest
from pyspark import SparkConf
from pyspark.sql import SparkSession

from marketlens.sources.schemas import STORED


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("marketlens-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
    )
    if not SparkConf().get("spark.checkpoint.dir", None):
        builder = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="marketlens-test-ckpt-"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="marketlens-test-")


def write_tables(spark, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows (in declared column order) as ``<root>/<name>.parquet``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, STORED[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def counting(rows, seen):
    """``rows``, adding to the accumulator ``seen`` each row that a job computes."""

    def run(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    return rows.mapInArrow(run, rows.schema)
