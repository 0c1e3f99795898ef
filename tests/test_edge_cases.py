"""Semantics that are easy to get wrong, each on a few made-up rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marketlens.operators import categories, delivery, demand, reviews, revenue
from marketlens.sources.schemas import STORED
from tests.fixtures import ts


def orders_df(spark, rows):
    full = [(o, c, "delivered", t, None, None, d, e) for o, c, t, d, e in rows]
    return spark.createDataFrame(full, STORED["market_orders"])


def pay_df(spark, rows):
    return spark.createDataFrame([(o, i + 1, t, 1, v) for i, (o, t, v) in enumerate(rows)], STORED["order_payments"])


def test_repeated_order_row_and_undated_order(spark):
    orders = orders_df(spark, [
        ("a", "c", ts("2018-01-05 00:00"), None, None),
        ("a", "c", ts("2018-01-05 00:00"), None, None),
        ("b", "c", None, None, None),
    ])
    pays = pay_df(spark, [("a", "boleto", 10.0), ("b", "boleto", 5.0)])
    rev = revenue.order_revenue(orders, pays)
    ov = revenue.business_overview(rev).first()
    assert (float(ov.total_revenue), ov.total_orders) == (25.0, 2)
    assert [(r.month, float(r.revenue)) for r in revenue.revenue_by_month(rev).collect()] == [(dt.date(2018, 1, 1), 20.0)]
    assert [r.order_count for r in demand.monthly_demand(demand.order_months(orders)).collect()] == [1]


def test_demand_is_gap_filled_revenue_is_not(spark):
    orders = orders_df(spark, [("a", "c", ts("2018-01-05 00:00"), None, None), ("b", "c", ts("2018-03-02 00:00"), None, None)])
    rev = revenue.revenue_by_month(revenue.order_revenue(orders, pay_df(spark, [])))
    assert rev.count() == 2
    assert [r.order_count for r in demand.monthly_demand(demand.order_months(orders)).collect()] == [1, 0, 1]


def test_null_category_takes_null_key_translation(spark):
    items = spark.createDataFrame([("a", 1, "p", "s", ts("2018-01-01 00:00"), 1.0, 0.5)], STORED["order_items"])
    prods = spark.createDataFrame([("p", None, None, None, None, None, None, None, None)], STORED["products"])
    tr = spark.createDataFrame([(None, "no_category")], STORED["category_translation"])
    assert categories.category_sales(items, prods, tr).first().category == "no_category"


def test_review_share_counts_null_scores(spark):
    rows = [("r1", "a", 1, None, None, "x", "x"), ("r1", "a", 5, None, None, "x", "x"), ("r2", "b", None, None, None, "x", "x")]
    r = reviews.review_summary(spark.createDataFrame(rows, STORED["order_reviews"])).first()
    assert (r.review_count, r.avg_review_score, r.low_score_share) == (2, 3.0, 0.3333)
    assert reviews.review_summary(spark.createDataFrame([], STORED["order_reviews"])).count() == 0


def test_late_on_promised_day_and_null_estimate(spark):
    orders = orders_df(spark, [
        ("a", "c", ts("2018-01-01 10:00"), ts("2018-01-10 10:00"), ts("2018-01-10 00:00")),
        ("b", "c", ts("2018-01-01 10:00"), ts("2018-01-20 10:00"), None),
        ("c", "c", ts("2018-01-05 10:00"), ts("2018-01-04 22:00"), ts("2018-01-10 00:00")),
    ])
    facts = {r.order_id: (r.delivery_days, r.is_late) for r in delivery.delivery_facts(orders).collect()}
    assert facts["a"] == (9.0, True) and facts["b"][1] is False and facts["c"][0] == -0.5
    s = delivery.delivery_summary(delivery.delivery_facts(orders)).first()
    assert (s.delivered_orders, s.late_delivery_share) == (3, 0.3333)


def test_wall_clock_days_ignore_session_time_zone(spark):
    """Brazil moved its clocks on 2017-10-15 and 2018-02-18; wall-clock days stay whole."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame(
            [(ts("2017-10-14 12:00"), ts("2017-10-16 12:00")), (ts("2018-02-17 12:00"), ts("2018-02-19 12:00"))],
            "a timestamp_ntz, b timestamp_ntz",
        )
        from marketlens.functions.columns import elapsed_days

        assert [r.d for r in df.select(elapsed_days("a", "b").alias("d")).collect()] == [2.0, 2.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_global_rank_matches_a_sort(spark):
    from marketlens.operators.ranking import global_rank

    df = spark.range(0, 5000, numPartitions=13).withColumn("v", (F.col("id") * 7919) % 101)
    ranked = global_rank(df, [F.desc("v"), F.asc("id")]).collect()
    expected = sorted(((r.v, r.id) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert [(r.v, r.id) for r in sorted(ranked, key=lambda r: r["rank"])] == expected
    assert sorted(r["rank"] for r in ranked) == list(range(1, 5001))
    assert global_rank(df.where("id < 0"), [F.asc("id")]).count() == 0
