"""Keeping a stored order table current, with made-up exports of a few orders."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.sources.order_store import OrderStore, load_exports, load_summary
from marketlens.sources.schemas import STORED
from tests.fixtures import ts

JAN, FEB, MAR = (dt.date(2018, m, 1) for m in (1, 2, 3))
DUE = ts("2018-02-20 00:00")


def order(key, bought=None, delivered=None, status="shipped"):
    return (key, f"b-{key}", status, bought, None, None, delivered, DUE)


@pytest.fixture()
def exports(spark):
    """January knows no purchase time of c yet; February delivers a and b, b late."""
    a, b, d = ts("2018-01-05 10:00"), ts("2018-01-31 23:59:59"), ts("2018-03-02 00:00")
    rows = {
        JAN: [order("a", a), order("a", a), order("b", b), order("c")],
        FEB: [order("a", a, ts("2018-02-03 00:00"), "delivered"), order("b", b, ts("2018-02-21 00:00"), "delivered"),
              order("c", ts("2018-02-01 00:00"))],
        MAR: [order("d", d)],
    }
    return {month: spark.createDataFrame(found, STORED["market_orders"]) for month, found in rows.items()}


def state(store):
    return sorted(tuple(r) for r in store.rows().collect())


def test_only_changed_months_are_rewritten(spark, scratch, exports):
    store = OrderStore(spark, scratch, new=True)
    assert store.apply(exports[JAN], JAN) == {JAN, None}
    assert store.apply(exports[FEB], FEB) == {JAN, FEB, None}
    before = dict(store._months)
    assert None not in before  # c has moved to its purchase month
    assert store.apply(exports[MAR], MAR) == {MAR}
    assert {m: store._months[m] for m in before} == before
    assert [(r[0], r[2], r[-1]) for r in state(store)] == [
        ("a", "delivered", FEB), ("b", "delivered", FEB), ("c", "shipped", FEB), ("d", "shipped", MAR)
    ]


def test_repeated_and_late_exports_change_nothing(spark, scratch, exports):
    store = OrderStore(spark, scratch, new=True)
    for month in exports:
        store.apply(exports[month], month)
    before = state(store)
    assert store.apply(exports[FEB], FEB) == store.apply(exports[JAN], JAN) == set()
    reopened = OrderStore(spark, scratch)
    assert state(reopened) == state(store) == before

    # An old export that arrives late still brings the orders that no other one held.
    more = exports[JAN].union(spark.createDataFrame([order("e", ts("2018-01-09 00:00"))], STORED["market_orders"]))
    assert reopened.apply(more, JAN) == {JAN}
    assert [r for r in state(reopened) if r[0] != "e"] == before and len(state(reopened)) == 5


def test_summary(spark, scratch, exports):
    together = None
    for month, rows in exports.items():
        rows = rows.withColumn("export_month", F.lit(month))
        together = rows if together is None else together.union(rows)
    store = OrderStore(spark, scratch, new=True)
    assert list(load_exports(store, together)) == [JAN, FEB, MAR]
    found = sorted(tuple(r) for r in load_summary(store.rows(), together).collect())
    assert found == [(JAN, 2, 2, 1, 2, FEB), (FEB, 1, 0, 0, 2, FEB), (MAR, 1, 0, 0, 1, MAR)]
