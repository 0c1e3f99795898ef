"""Artifacts written by the sinks read back exactly."""

import datetime as dt
import glob
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.sources import sinks


def test_csv_single_file_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(dt.date(2018, 2, 1), Decimal("0.05")), (dt.date(2018, 1, 1), Decimal("1234567.80"))],
        "month date, revenue decimal(38,2)",
    )
    path = sinks.csv_sink(df, f"{scratch}/rev.csv", "month")
    files = glob.glob(f"{path}/*.csv")
    assert len(files) == 1
    with open(files[0]) as f:
        assert f.read().splitlines() == ["month,revenue", "2018-01-01,1234567.80", "2018-02-01,0.05"]
    back = sinks.read_csv(spark, path, "month date, revenue decimal(38,2)").orderBy("month").collect()
    assert [tuple(r) for r in back] == sorted(tuple(r) for r in df.collect())


def test_json_and_partitioned_text(spark, scratch):
    df = spark.createDataFrame([("SP", "line one\nline two"), ("RJ", "other")], "customer_state string, context string")
    sinks.json_sink(df, f"{scratch}/j")
    assert sorted(tuple(r) for r in spark.read.json(f"{scratch}/j").select("customer_state", "context").collect()) == sorted(
        tuple(r) for r in df.collect())
    sinks.text_sink(df, "context", f"{scratch}/t", partition_by=["customer_state"])
    sp = spark.read.text(f"{scratch}/t/customer_state=SP").collect()
    assert [r.value for r in sp] == ["line one", "line two"]


def test_materialize_cuts_lineage(spark, scratch):
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    stored = sinks.materialize(df, f"{scratch}/m")
    assert sorted(r.x for r in stored.collect()) == [i * 2 for i in range(10)]
    assert "Range" not in stored._jdf.queryExecution().analyzed().toString()
