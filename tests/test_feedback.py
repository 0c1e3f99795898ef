"""Words of complaints and drivers of low scores. All review texts are made up."""

import math
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import drivers, reviews
from marketlens.plans import feedback, inputs
from marketlens.sources.schemas import STORED
from tests.conftest import counting
from tests.fixtures import ts


def test_words():
    assert reviews.plain_words("Não CHEGOU, não2gou x² İstanbul") == {"nao", "chegou", "gou", "x", "istanbul"}
    assert reviews.plain_words(None) == reviews.plain_words(" 12 ") == set()


def test_accents_and_copies_make_no_difference(spark):
    late, good = "Atraso! Não chegou; atraso", "chegou antes"
    rows = [("1", "a", 1, "Péssimo", late), ("2", "b", 2, None, None), ("3", "c", 5, None, good), ("4", "d", None, "x", "y")]
    table = lambda rows: spark.createDataFrame([(*r, None, None) for r in rows], STORED["order_reviews"])
    found = {r.word: (r.complaints, r.others, r.log_odds) for r in reviews.complaint_words(table(rows)).collect()}
    odds = lambda c, o: math.log((c + 0.5) / (2.5 - c)) - math.log((o + 0.5) / (1.5 - o))
    assert found == {
        **{w: (1, 0, pytest.approx(odds(1, 0))) for w in ("pessimo", "atraso", "nao")},
        "chegou": (1, 1, pytest.approx(odds(1, 1))), "antes": (0, 1, pytest.approx(odds(0, 1))),
    }
    apart = [(*r[:3], *(t and unicodedata.normalize("NFD", t) for t in r[3:])) for r in rows]
    again = reviews.complaint_words(table([*apart, apart[0]])).collect()
    assert {r.word: (r.complaints, r.others, r.log_odds) for r in again} == found


def test_drivers_minimise_the_penalised_loss(spark, data_root):
    """Newton's method over the same reviews finds the same coefficients."""
    data = f"{data_root}/sf0.01"
    found = {r.factor: (r.odds_ratio, r.reviews) for r in feedback.low_score_drivers(spark, data).collect()}
    read = lambda name: spark.read.parquet(f"{data}/{name}.parquet").toPandas()
    orders = read("market_orders").drop_duplicates("order_id").merge(read("customers"), "left", "customer_id").set_index("order_id")
    sales = inputs.category_sales(spark, data).toPandas().groupby("order_id").category.agg(set).to_dict()
    scored = read("order_reviews").dropna(subset="review_score").drop_duplicates(["review_id", "order_id"])
    names = {name: i for i, name in enumerate(found)}
    rows, low = [], []
    for order, score in zip(scored.order_id, scored.review_score):
        if order not in orders.index or orders.loc[order].isna()[["order_purchase_timestamp", "order_delivered_customer_date"]].any():
            continue
        o = orders.loc[order]
        row = np.zeros(len(names) + 1)
        row[-1] = 1
        row[names["late"]] = o.order_delivered_customer_date > o.order_estimated_delivery_date
        row[names["delivery_days"]] = (o.order_delivered_customer_date - o.order_purchase_timestamp).total_seconds() / 86400
        for name in [f"state:{o.customer_state}", *(f"category:{c}" for c in sales.get(order, ()))]:
            row[names[name]] = 1
        rows.append(row)
        low.append(score <= 2)
    x, y = np.array(rows), np.array(low, float)
    assert {n: int((x[:, i] != 0).sum()) for n, i in names.items()} == {n: r for n, (_, r) in found.items()}
    penalty = np.diag([1.0] * len(names) + [0.0])
    b = np.zeros(len(names) + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        b -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (p - y) + penalty @ b)
    assert {n: r for n, (r, _) in found.items()} == pytest.approx({n: math.exp(b[i]) for n, i in names.items()}, rel=1e-4)


def test_no_drivers_without_low_scores(spark, tmp_path):
    from tests.conftest import write_tables
    from tests.fixtures import tea_shop

    tables = tea_shop()
    tables["order_reviews"] = [r for r in tables["order_reviews"] if r[2] > 2]
    assert feedback.low_score_drivers(spark, write_tables(spark, str(tmp_path), tables)).count() == 0


def test_scored_deliveries_are_joined_once(spark):
    bought, arrived = ts("2018-05-01 00:00"), ts("2018-05-05 00:00")
    orders = [(str(i), "delivered", bought, arrived, arrived, "SP") for i in range(6)]
    times = "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"
    fields = ["order_id string", "order_status string", *(f"{c} timestamp_ntz" for c in times), "customer_state string"]
    scores = [(f"r{i}", str(i), 1 + i % 5, None, None, None, None) for i in range(6)]
    seen = spark.sparkContext.accumulator(0)
    found = drivers.low_score_drivers(
        spark.createDataFrame(scores, STORED["order_reviews"]),
        counting(spark.createDataFrame(orders, ", ".join(fields)), seen),
        spark.createDataFrame([("0", "tea"), ("0", "cups"), ("1", "tea")], "order_id string, category string"),
    ).collect()
    expected = {"late": 0, "delivery_days": 6, "category:tea": 2, "category:cups": 1, "state:SP": 6}
    assert {r.factor: r.reviews for r in found} == expected
    assert seen.value == len(orders)
