"""Approximate distinct counts stay within their stated bounds of the exact counts."""

from pyspark.sql import functions as F

from marketlens.plans import inputs, marketplace, segments


def within(est: int, exact: int, rel: float, small: int) -> bool:
    return abs(est - exact) <= rel * exact or (exact < small and abs(est - exact) <= 2)


def test_orders_by_state(spark, data_root):
    d = f"{data_root}/sf0.1"
    got = {r.customer_state: (r.orders, r.buyers) for r in marketplace.approx_orders_by_state(spark, d).collect()}
    exact = (
        inputs.orders_with_state(spark, d).join(inputs.table(spark, d, "customers").select("customer_id", "customer_unique_id"),
                                                "customer_id", "left")
        .where(F.col("customer_state").isNotNull())
        .groupBy("customer_state")
        .agg(F.count_distinct("order_id").alias("o"), F.count_distinct("customer_unique_id").alias("b"))
    )
    rows = exact.collect()
    assert set(got) == {r.customer_state for r in rows}
    for r in rows:
        assert within(got[r.customer_state][0], r.o, 0.03, 70)
        assert within(got[r.customer_state][1], r.b, 0.03, 70)


def test_monthly_demand_by_seller(spark, data_root):
    d = f"{data_root}/sf0.1"
    got = {(r.seller_id, r.month): r.order_count for r in segments.approx_monthly_demand_by_seller(spark, d).collect()}
    exact = segments.seller_revenue_by_month(spark, d).collect()
    assert set(got) == {(r.seller_id, r.month) for r in exact}
    assert all(within(got[(r.seller_id, r.month)], r.orders, 0.05, 40) for r in exact)
