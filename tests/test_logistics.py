"""Distances, causes of late deliveries and the risk of new ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import drivers, geo
from marketlens.plans import logistics
from tests.conftest import counting, write_tables
from tests.fixtures import tea_shop, ts


def test_known_distances(spark):
    # A quarter and half of the sphere's circumference, a degree of latitude, the same place.
    rows = [(0.0, 0.0, 0.0, 90.0), (10.0, 20.0, -10.0, -160.0), (5.0, 7.0, 6.0, 7.0), (-12.9, -38.5, -12.9, -38.5), (1.0, 1.0, None, 1.0)]
    km = geo.great_circle_km(*(F.col(c) for c in "abcd"))
    found = [r[0] for r in spark.createDataFrame(rows, "a double, b double, c double, d double").select(km).collect()]
    assert found[:4] == pytest.approx([10007.543, 20015.087, 111.195, 0.0], abs=0.001) and found[4] is None


def test_tea_shop_by_distance(spark, tmp_path):
    tables = tea_shop()
    tables["geolocation"] += [("50010", -12.97 + 2.0, -38.51, "recife", "PE")]  # 222 km north of the shop
    tables["market_orders"].append(tables["market_orders"][0])
    found = {r.distance_km: tuple(r)[1:] for r in logistics.delivery_by_distance(spark, write_tables(spark, str(tmp_path), tables)).collect()}
    assert found == {
        0: (2, 6.25, pytest.approx(12.5 / 30), 1, 3.5, 0.0),
        200: (1, None, 0.0, 1, 2.0, 0.0),
        None: (2, 4.25, pytest.approx(8.5 / 60), 1, 12.0, 1.0),
    }


def test_who_was_late(spark, tmp_path):
    tables = tea_shop()
    promised, limit = ts("2018-03-20 00:00"), ts("2018-03-08 00:00")
    # Handover and delivery of orders bought on 1 March, with what caused the delay.
    orders = {
        "seller": ("2018-03-12 00:00", "2018-03-23 00:00"),  # 4 days of delay, 3 days late
        "both": ("2018-03-09 00:00", "2018-03-24 00:00"),  # 1 day of delay, 4 days late
        "transport": ("2018-03-08 00:00", "2018-03-21 00:00"),
        "unknown": ("2018-03-25 00:00", "2018-03-22 00:00"),  # handed over after it arrived
        "in time": ("2018-03-05 00:00", "2018-03-07 00:00"),
    }
    bought = ts("2018-03-01 00:00")
    tables["market_orders"] = [(o, "b-1", "delivered", bought, None, ts(h), ts(d), promised) for o, (h, d) in orders.items()]
    tables["order_items"] = [(o, i, "k-tea", "m-1", limit - dt.timedelta(days=i), 1.0, 1.0) for o in orders for i in (0, 1)]
    found = logistics.late_delivery_causes(spark, write_tables(spark, str(tmp_path), tables)).collect()
    # Handover after 11, 8, 7 and 4 days, transport 11, 15, 13 and 2 days.
    assert [tuple(r) for r in found] == [("m-1", 4, 1, 1, 1, 1, 7.5, 12.0)]


@pytest.fixture(scope="module")
def risks(spark, data_root):
    return {r.order_id: r for r in logistics.late_delivery_risk(spark, f"{data_root}/sf0.1").collect()}


def test_risks_rank_and_are_calibrated(risks):
    known = sorted((r.late_risk, r.is_late) for r in risks.values() if r.is_late is not None)
    late = sum(y for _, y in known)
    assert late >= 500
    earlier = wins = 0
    for _, y in known:
        wins += earlier * y
        earlier += not y
    assert wins / (late * (len(known) - late)) > 0.7
    assert abs(sum(x for x, _ in known) / len(known) - late / len(known)) < 0.02


def test_later_facts_change_no_risk(spark, data_root, risks, tmp_path):
    """All that happened from June on is different, yet every score stays."""
    day = F.lit(dt.datetime(2018, 6, 1)).cast("timestamp_ntz")
    for name in ("order_items", "customers", "sellers", "products", "geolocation"):
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    orders = spark.read.parquet(f"{data_root}/sf0.1/market_orders.parquet")
    for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"):
        moved = F.col(c) + F.expr("INTERVAL 40 DAYS")
        orders = orders.withColumn(c, F.when(F.col(c) >= day, moved).otherwise(F.col(c)))
    orders.withColumn("order_status", F.lit("made up")).write.parquet(f"{tmp_path}/market_orders.parquet")
    again = logistics.late_delivery_risk(spark, str(tmp_path)).collect()
    assert len(again) == len(risks) and sum(bool(r.is_late) for r in again) > 2000
    assert all(abs(r.late_risk - risks[r.order_id].late_risk) < 1e-6 for r in again)


def test_without_known_outcomes_all_risks_are_equal(spark, tmp_path):
    tables = tea_shop()
    tables["market_orders"] = [o for o in tables["market_orders"] if o[0] in ("t-11", "t-14")]
    found = logistics.late_delivery_risk(spark, write_tables(spark, str(tmp_path), tables)).collect()
    assert [tuple(r) for r in found] == [("t-14", pytest.approx(1 / 3), False)]


def test_outcomes_due_later_are_not_learned_from(spark):
    early = ("a", ts("2018-05-01 00:00"), ts("2018-05-05 00:00"), ts("2018-06-10 00:00"))
    due = ("b", ts("2018-05-01 00:00"), ts("2018-05-05 00:00"), ts("2018-05-04 00:00"))
    fields = "order_id string, order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"
    found = drivers.known_outcomes(spark.createDataFrame([early, due], fields), dt.date(2018, 6, 1)).collect()
    assert [(r.order_id, r.late) for r in found] == [("b", 1.0)]


def test_purchase_facts_are_computed_once(spark):
    bought, arrived = ts("2018-05-01 00:00"), ts("2018-05-05 00:00")
    promised = [ts("2018-05-04 00:00"), ts("2018-05-06 00:00")]
    rows = [(f"past {i}", bought, arrived, promised[i % 2], ["SP"], *map(float, range(i, i + 9))) for i in range(6)]
    rows.append(("new", ts("2018-06-02 00:00"), None, ts("2018-06-09 00:00"), ["SP"], *[1.0] * 9))
    times = "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    fields = ["order_id string", *(f"{c} timestamp_ntz" for c in times), "state array<string>", *(f"{c} double" for c in drivers.PURCHASE_FACTS)]
    seen = spark.sparkContext.accumulator(0)
    facts = counting(spark.createDataFrame(rows, ", ".join(fields)), seen)
    found = drivers.late_delivery_risk(facts, dt.date(2018, 6, 1)).collect()
    assert [(r.order_id, r.is_late) for r in found] == [("new", None)] and 0 < found[0].late_risk < 1
    assert seen.value == len(rows)
