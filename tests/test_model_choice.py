"""The choice of a forecasting model per series, against a plain version."""

import datetime as dt
import random
from fractions import Fraction

import pytest

from marketlens.operators import forecast as fc

CUTOFF = 2018 * 12 + 4  # May 2018, in months


def month(number):
    return dt.date(number // 12, number % 12 + 1, 1)


def predictions(y, h):
    """What each model says about step h after the values y, in exact arithmetic."""
    count = lambda v: max(0, round(Fraction(round(v * 10**9), 10**9)))
    n, last = len(y), y[-12:]
    average = Fraction(sum(y[-3:]), min(3, n)) if n else Fraction(0)
    w = len(last)
    if n < 2:
        return {"ensemble": y[0] if y else 0}
    sx, sxx = sum(range(w)), sum(i * i for i in range(w))
    slope = Fraction(w * sum(i * v for i, v in enumerate(last)) - sx * sum(last), w * sxx - sx * sx)
    trend = (sum(last) - slope * sx) / w + slope * (w + h)
    if n < 12:
        return {"ensemble": count(Fraction(6, 10) * average + Fraction(4, 10) * trend)}
    season = y[n - 12 + h]
    blend = Fraction(5, 10) * season + Fraction(3, 10) * trend + Fraction(2, 10) * average
    return {"ensemble": count(blend), "seasonal": season, "trend": count(trend), "moving_average": count(average)}


def plain_choice(counts):
    y = [counts.get(m, 0) for m in range(min(counts), CUTOFF + 1)]
    model = "ensemble"
    if len(y) >= 15:
        errors = dict.fromkeys(fc.MODELS, 0)
        for k in range(12, len(y) - 2):
            for h in range(3):
                for name, value in predictions(y[:k], h).items():
                    errors[name] += (value - y[k + h]) ** 2
        model = min(fc.MODELS, key=errors.get)
    return [(month(CUTOFF + 1 + h), model, predictions(y, h)[model], counts.get(CUTOFF + 1 + h, 0)) for h in range(3)]


@pytest.fixture(scope="module")
def series():
    pick = random.Random(7)
    made = {
        "same": {m: 5 for m in range(CUTOFF - 20, CUTOFF + 3)},  # every model is right: a tie
        "rising": {CUTOFF - i: 40 - i for i in range(30)},
        "yearly": {m: 100 if m % 12 == 5 else 1 for m in range(CUTOFF - 30, CUTOFF + 4)},
        "long gone": {CUTOFF - 25: 3, CUTOFF - 24: 1},
        "later": {CUTOFF + 2: 4},
        "beyond": {CUTOFF + 9: 4},
        None: {CUTOFF - 2: 2, CUTOFF: 1},
    }
    made |= {f"length {n}": {CUTOFF - i: pick.randint(1, 9) for i in range(n)} for n in range(1, 18)}
    for i in range(40):
        months = range(CUTOFF - pick.randint(0, 24), CUTOFF + 5)
        made[f"random {i}"] = {m: pick.randint(1, 30) for m in months if pick.random() < 0.8} or {CUTOFF: 1}
    return made


def test_equals_plain_version(spark, series):
    rows = [(name, month(m), n) for name, counts in series.items() for m, n in counts.items()]
    table = spark.createDataFrame(rows, "name string, month date, order_count long")
    found = {}
    for r in fc.choose_models(table, ["name"]).collect():
        found.setdefault(r.name, []).append(tuple(r)[1:])
    assert {k: sorted(v) for k, v in found.items()} == {k: plain_choice(v) for k, v in series.items()}
    assert {v[0][1] for v in found.values()} == set(fc.MODELS)
