"""Streaming jobs: results equal the batch answers, and a restarted query resumes from
its checkpoint without losing or double counting rows."""

import datetime as dt

from pyspark.sql import functions as F

from marketlens.plans import marketplace
from marketlens.sources.schemas import STORED
from marketlens.streaming import jobs
from tests.conftest import write_tables
from tests.fixtures import tea_shop, ts


def test_monthly_demand_resumes(spark, scratch, data_root):
    orders = spark.read.parquet(f"{data_root}/sf0.01/market_orders.parquet")
    src = f"{scratch}/landing"
    first, second = orders.randomSplit([0.5, 0.5], seed=11)
    first.coalesce(2).write.parquet(f"{src}/part1")

    def stream():
        return jobs.table_stream(spark, src + "/*", "market_orders", max_files=1)

    jobs.start_monthly_demand(stream(), f"{scratch}/result", f"{scratch}/ckpt").awaitTermination()
    partial = {r.month: r.order_count for r in jobs.monthly_demand_result(spark, f"{scratch}/result").collect()}
    second.union(first.limit(50)).coalesce(2).write.parquet(f"{src}/part2")  # late copies included
    jobs.start_monthly_demand(stream(), f"{scratch}/result", f"{scratch}/ckpt").awaitTermination()
    final = {r.month: r.order_count for r in jobs.monthly_demand_result(spark, f"{scratch}/result").collect()}
    expected = (orders.where("order_purchase_timestamp is not null")
                .groupBy(F.trunc(F.col("order_purchase_timestamp").cast("date"), "month").alias("m"))
                .agg(F.count_distinct("order_id").alias("n")))
    assert final == {r.m: r.n for r in expected.collect()}
    assert sum(partial.values()) < sum(final.values())


def test_revenue_stream_matches_batch_with_payments_first(spark, scratch):
    tables = tea_shop()
    tables["market_orders"].append(tables["market_orders"][0])  # a repeated order row
    tables["order_payments"].append(("t-11", 3, "voucher", 1, 5.0))
    tables["order_payments"].append(("gone", 1, "voucher", 1, 7.0))
    tables["market_orders"].append(("t-15", "b-1", "canceled", ts("2018-09-01 09:00"), None, None, None, ts("2018-09-09 00:00")))
    batch_dir = write_tables(spark, f"{scratch}/batch", tables)
    expected = [(r.month, r.revenue) for r in marketplace.revenue_by_month(spark, batch_dir).collect()]
    pays = spark.createDataFrame(tables["order_payments"], STORED["order_payments"])
    orders = spark.createDataFrame(tables["market_orders"], STORED["market_orders"])
    pays.write.parquet(f"{scratch}/pay/w0")  # payments land before their orders
    orders.write.parquet(f"{scratch}/ord/w0")
    q = jobs.start_revenue_by_month(
        jobs.table_stream(spark, f"{scratch}/ord/*", "market_orders"),
        jobs.table_stream(spark, f"{scratch}/pay/*", "order_payments"),
        f"{scratch}/result", f"{scratch}/ckpt")
    q.awaitTermination()
    got = [(r.month, r.revenue) for r in jobs.revenue_by_month_result(spark, f"{scratch}/result").collect()]
    assert got == expected
    assert got[-1][0] == dt.date(2018, 9, 1) and float(got[-1][1]) == 0.0


def test_payment_mix_and_delivery_streams(spark, scratch):
    tables = tea_shop()
    tables["order_payments"].append(("t-12", 1, "boleto", 1, 75.25))  # repeated payment row
    src = write_tables(spark, f"{scratch}/src", tables)
    for q in jobs.start_payment_mix(
        jobs.table_stream(spark, f"{src}/order_payments.parquet", "order_payments"), f"{scratch}/pm", f"{scratch}/pmc"
    ):
        q.awaitTermination()
    mix = {r.payment_type: (float(r.payment_value), r.orders) for r in jobs.payment_mix_result(spark, f"{scratch}/pm").collect()}
    assert mix == {"boleto": (150.5, 1), "debit_card": (48.0, 2), "voucher": (12.5, 1)}
    jobs.start_delivery_summary(
        jobs.table_stream(spark, f"{src}/market_orders.parquet", "market_orders"), f"{scratch}/ds", f"{scratch}/dsc"
    ).awaitTermination()
    rows = [(r.delivered_orders, r.late_orders, r.delivery_days_sum) for r in
            jobs.delivery_summary_result(spark, f"{scratch}/ds").collect()]
    assert rows == [(2, 1, 15.5), (1, 0, 2.0)]


def test_replayed_batch_counts_once(spark, scratch):
    tables = tea_shop()
    src = write_tables(spark, f"{scratch}/src", tables)
    q = jobs.start_revenue_by_month(
        jobs.table_stream(spark, f"{src}/market_orders.parquet", "market_orders"),
        jobs.table_stream(spark, f"{src}/order_payments.parquet", "order_payments"),
        f"{scratch}/result", f"{scratch}/ckpt")
    q.awaitTermination()
    before = jobs.revenue_by_month_result(spark, f"{scratch}/result").collect()
    # Attempts at batch 0 that stopped before they were recorded, whichever name sorts first.
    first = spark.read.parquet(f"{scratch}/result").where("batch_id = 0").drop("batch_id", "run")
    first.limit(1).write.parquet(f"{scratch}/result/batch_id=0/run=r")
    first.limit(1).write.parquet(f"{scratch}/result/batch_id=0/run=rzz")
    assert jobs.revenue_by_month_result(spark, f"{scratch}/result").collect() == before
    assert [float(r.revenue) for r in before] == [117.75, 0.0, 18.0]


def test_queries_go_on_from_saved_progress(spark, scratch):
    from marketlens.streaming import queries

    src = write_tables(spark, f"{scratch}/src", tea_shop())
    spark.conf.set(queries.PROGRESS_CONF, f"{scratch}/progress")
    try:
        before = queries.streaming_revenue_by_month(spark, src).collect()
        late = spark.createDataFrame([("t-13", 1, "boleto", 1, 6.5)], STORED["order_payments"])
        late.write.mode("append").parquet(f"{src}/order_payments.parquet")
        after = queries.streaming_revenue_by_month(spark, src).collect()
    finally:
        spark.conf.unset(queries.PROGRESS_CONF)
    assert [float(r.revenue) for r in before] == [117.75, 0.0, 18.0]
    assert [float(r.revenue) for r in after] == [117.75, 6.5, 18.0]
    assert after == marketplace.revenue_by_month(spark, src).collect()


def test_stream_queries_read_folder_tables(spark, scratch):
    from marketlens.streaming import queries

    src = write_tables(spark, f"{scratch}/src", tea_shop())  # each table a folder of parts
    mix = {r.payment_type: (float(r.payment_value), r.orders) for r in queries.streaming_payment_mix(spark, src).collect()}
    assert mix == {"boleto": (75.25, 1), "debit_card": (48.0, 2), "voucher": (12.5, 1)}
    months = [r.order_count for r in queries.streaming_monthly_demand(spark, src).collect()]
    assert months == [2, 1, 1]


def test_payments_before_orders_across_restarts(spark, scratch):
    tables = tea_shop()
    pays = spark.createDataFrame(tables["order_payments"], STORED["order_payments"])
    orders = spark.createDataFrame(tables["market_orders"], STORED["market_orders"])
    pays.write.parquet(f"{scratch}/pay/w0")
    orders.limit(0).write.parquet(f"{scratch}/ord/w0")  # no order has arrived yet

    def run():
        jobs.start_revenue_by_month(
            jobs.table_stream(spark, f"{scratch}/ord/*", "market_orders"),
            jobs.table_stream(spark, f"{scratch}/pay/*", "order_payments"),
            f"{scratch}/result", f"{scratch}/ckpt").awaitTermination()
        return [(r.month.month, float(r.revenue)) for r in jobs.revenue_by_month_result(spark, f"{scratch}/result").collect()]

    assert run() == []
    orders.where("order_id = 't-11'").write.parquet(f"{scratch}/ord/w1")
    assert run() == [(3, 42.5)]
    orders.where("order_id <> 't-11'").write.parquet(f"{scratch}/ord/w2")
    spark.createDataFrame([("t-11", 3, "voucher", 1, 5.0)], STORED["order_payments"]).write.parquet(f"{scratch}/pay/w1")
    assert run() == [(3, 122.75), (5, 0.0), (7, 18.0)]
