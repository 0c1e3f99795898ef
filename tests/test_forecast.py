"""The forecast blend against the published series and hand-worked branch vectors."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators import forecast as fc


def add_months(d: dt.date, k: int) -> dt.date:
    y, m = divmod(d.month - 1 + k, 12)
    return dt.date(d.year + y, m + 1, 1)


# Monthly orders from 2016-09: 21 training months, 3 holdout months and 2 partial months.
PUBLISHED = [4, 324, 0, 1, 800, 1780, 2682, 2404, 3700, 3245, 4026, 4331, 4285, 4631, 7544, 5673, 7269, 6728,
             7211, 6939, 6873, 6167, 6292, 6512, 16, 4]


def series_df(spark, values, start=dt.date(2016, 9, 1), key=None):
    rows = [((key,) if key is not None else ()) + (add_months(start, i), v) for i, v in enumerate(values)]
    schema = ("g string, " if key is not None else "") + "month date, order_count long"
    return spark.createDataFrame(rows, schema)


def test_published_forecast(spark):
    rows = fc.forecast_demand(series_df(spark, PUBLISHED)).collect()
    assert [r.predicted_order_count for r in rows] == [5456, 5956, 6218]
    assert [r.actual_order_count for r in rows] == [6167, 6292, 6512]
    assert (rows[0].rmse, rows[0].mae) == (484.72, 447.0)


def test_published_components(spark):
    origins = fc.training_origins(series_df(spark, PUBLISHED))
    o = fc.moving_average_forecast(origins).first()
    assert o.n == 21 and o.ma == pytest.approx(7007.6667, abs=1e-4)
    trend = fc.linear_trend_forecast(origins).collect()
    assert trend[0].slope == pytest.approx(365.534965, abs=1e-6)
    assert trend[0].intercept == pytest.approx(3719.141026, abs=1e-6)
    assert [round(t.trend, 4) for t in trend] == [8105.5606, 8471.0956, 8836.6305]
    assert [s.season for s in fc.seasonal_naive_forecast(origins).collect()] == [3245, 4026, 4331]


BRANCHES = {
    "one": ([7], 3, [7, 7, 7]),
    "short": ([10, 20], 3, [21, 25, 29]),
    "clamp": ([30, 20, 10], 5, [12, 8, 4, 0, 0]),
    "tie_up": ([5, 10], 1, [10]),
    "tie_down": ([0, 5], 1, [6]),
    "eleven": (list(range(1, 12)), 3, [11, 11, 12]),
    "seasonal": (list(range(1, 13)), 13, [7, 7, 8, 9, 10, 11, 11, 12, 13, 14, 15, 15, 10]),
}


@pytest.mark.parametrize("name", sorted(BRANCHES))
def test_branch_vectors_alone(spark, name):
    values, horizon, expected = BRANCHES[name]
    s = series_df(spark, values, dt.date(2017, 1, 1))
    got = fc.ensemble_forecast(fc.training_origins(s, cutoff=dt.date(2030, 1, 1)),
                               cutoff=dt.date(2030, 1, 1), horizon=horizon)
    assert [r.predicted_order_count for r in got.orderBy("step").collect()] == expected


def test_branch_vectors_grouped_and_shuffled(spark):
    """All series in one grouped input, rows shuffled: same predictions per series."""
    parts = [series_df(spark, v, dt.date(2017, 1, 1), key=k) for k, (v, _, _) in BRANCHES.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    shuffled = union.repartition(7).orderBy(F.rand(3))
    got = fc.ensemble_forecast(fc.training_origins(shuffled, ["g"], dt.date(2030, 1, 1)), ["g"],
                               dt.date(2030, 1, 1), 13)
    by_group = {}
    for r in got.orderBy("g", "step").collect():
        by_group.setdefault(r.g, []).append(r.predicted_order_count)
    for name, (_, horizon, expected) in BRANCHES.items():
        assert by_group[name][:horizon] == expected


def test_empty_history_dates_from_cutoff(spark):
    s = series_df(spark, [5, 6], dt.date(2018, 7, 1))
    rows = fc.forecast_demand(s).collect()
    assert [r.month for r in rows] == [dt.date(2018, 6, 1), dt.date(2018, 7, 1), dt.date(2018, 8, 1)]
    assert [r.predicted_order_count for r in rows] == [0, 0, 0]
    assert [r.actual_order_count for r in rows] == [None, 5, 6]


def test_whole_marketplace_without_months_still_forecasts(spark):
    empty = spark.createDataFrame([], "month date, order_count long")
    rows = fc.forecast_demand(empty).collect()
    assert [r.predicted_order_count for r in rows] == [0, 0, 0]
    assert rows[0].rmse is None


def test_horizon_guard(spark):
    s = series_df(spark, [1, 2, 3])
    assert fc.ensemble_forecast(fc.training_origins(s), horizon=0).count() == 0


def test_no_actuals_gives_null_scores(spark):
    s = series_df(spark, [3, 4, 5], dt.date(2018, 3, 1))
    rows = fc.forecast_accuracy(fc.forecast_demand(s)).collect()
    assert (rows[0].rmse, rows[0].mae, rows[0].months_scored) == (None, None, 0)


def test_missing_columns_rejected(spark):
    bad = spark.createDataFrame([(dt.date(2018, 1, 1), 1)], "month date, orders long")
    with pytest.raises(ValueError, match="order_count"):
        fc.forecast_demand(bad)


def test_backtest_equals_single_forecasts(spark):
    """Each backtest row equals a forecast trained to that cutoff alone."""
    s = series_df(spark, PUBLISHED)
    bt = {r.cutoff_month: r for r in fc.forecast_backtest(s).collect()}
    for cutoff in (dt.date(2017, 3, 31), dt.date(2017, 9, 30), dt.date(2018, 5, 31)):
        single = fc.forecast_accuracy(fc.forecast_demand(s, cutoff=cutoff)).first()
        row = bt[cutoff.replace(day=1)]
        assert (row.rmse, row.mae, row.months_scored) == (single.rmse, single.mae, single.months_scored)
