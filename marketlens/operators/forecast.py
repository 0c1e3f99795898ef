"""Grouped demand forecasting: a seasonal-naive, linear-trend and moving-average blend.

For a training series ``y[0..n-1]`` (months ascending) and step ``h = 0..horizon-1``::

    ma     = mean of the last min(3, n) values
    w      = min(12, n); a, b = least-squares intercept and slope of the last w values
             on x = 0..w-1
    trend  = a + b * (w + h)
    season = y[n - 12 + (h mod 12)]

    n = 0        0
    n = 1        y[0]
    2 <= n < 12  max(0, R(0.6 ma + 0.4 trend))
    n >= 12      max(0, R(0.5 season + 0.3 trend + 0.2 ma))

``R`` rounds half to even after cutting float noise at 9 decimals.

A series is one group of ``by``, and the calendar bounds its months. A single forecast
gathers them in one array per series, which holds the training values and the actuals to
score on, so the monthly series is read once and joined to nothing. A backtest makes every
month a forecast origin: window frames over the last 12 rows (and the next ``horizon`` rows
for actuals) give each origin its inputs in one pass, with no pairing of months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import bound, half_even, round_count
from marketlens.operators.grouping import Keys, grouped_agg, keys
from marketlens.settings import HORIZON, MODEL_NAME, TRAIN_END

SEASON = 12
TREND_WINDOW = 12
MA_WINDOW = 3

REQUIRED_COLUMNS = ("month", "order_count")


def validate_series(series: DataFrame) -> DataFrame:
    """Reject a training input lacking ``month`` or ``order_count``, naming what is missing."""
    missing = sorted(set(REQUIRED_COLUMNS).difference(series.columns))
    if missing:
        raise ValueError(f"training data is missing required columns: {', '.join(missing)}")
    return series


def _window(by: list[str]) -> Window:
    return (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy("month")


def origin_features(series: DataFrame, by: Keys = (), horizon: int = HORIZON) -> DataFrame:
    """Per series row, the inputs of a forecast made at that month.

    ``n`` rows up to and including the month, ``hist`` the last min(12, n) values oldest
    first, ``ma`` the mean of the last min(3, n), ``future`` the next ``horizon`` values of
    the series (actuals), ``next_month`` the series' following month (null at its end).
    All but ``future`` look only backwards, so they equal features of a series cut there.
    """
    by = keys(by)
    w = _window(by)
    y = F.col("order_count").cast("long")
    return series.select(
        *by,
        "month",
        y.alias("order_count"),
        F.row_number().over(w).cast("long").alias("n"),
        F.collect_list(y).over(w.rowsBetween(-(TREND_WINDOW - 1), 0)).alias("hist"),
        F.avg(y.cast("double")).over(w.rowsBetween(-(MA_WINDOW - 1), 0)).alias("ma"),
        F.collect_list(y).over(w.rowsBetween(1, max(horizon, 1))).alias("future"),
        F.lead("month", 1).over(w).alias("next_month"),
    )


def trend_line(hist: Column) -> Column:
    """Least-squares ``intercept`` and ``slope`` of ``hist`` on x = 0..w-1, null when w < 2, and ``w``."""
    sums = F.struct(
        F.size(hist).cast("double").alias("w"),
        _total(hist).alias("sy"),
        _total(F.transform(hist, lambda v, i: v * i)).alias("sxy"),
    )

    def slope(s: Column) -> Column:
        w = s["w"]
        sx = w * (w - 1) / 2
        sxx = (w - 1) * w * (2 * w - 1) / 6
        return F.when(w >= 2, (w * s["sxy"] - sx * s["sy"]) / (w * sxx - sx * sx))

    def line(s: Column, b: Column) -> Column:
        w = s["w"]
        intercept = F.when(w >= 2, (s["sy"] - b * (w * (w - 1) / 2)) / w)
        return F.struct(intercept.alias("intercept"), b.alias("slope"), w.alias("w"))

    return bound(sums, lambda s: bound(slope(s), lambda b: line(s, b)))


def trend_at(line: Column, h: Column | int) -> Column:
    return line["intercept"] + line["slope"] * (line["w"] + h)


def season_at(hist: Column, h: Column | int) -> Column:
    """Value 12 months before step ``h``; null unless 12 values of history exist."""
    return F.when(F.size(hist) >= SEASON, F.element_at(hist, (F.lit(h) % SEASON) + 1))


def predict(n: Column, hist: Column, ma: Column, line: Column, h: Column | int) -> Column:
    """The blended prediction for step ``h`` (0-based) from an origin's features and its trend line."""
    trend = trend_at(line, h)
    short = F.greatest(F.lit(0.0), round_count(0.6 * ma + 0.4 * trend))
    full = F.greatest(F.lit(0.0), round_count(0.5 * season_at(hist, h) + 0.3 * trend + 0.2 * ma))
    return (
        F.when(n.isNull() | (n == 0), F.lit(0))
        .when(n == 1, F.element_at(hist, 1))
        .when(n < SEASON, short)
        .otherwise(full)
        .cast("long")
    )


def training_origins(series: DataFrame, by: Keys = (), cutoff: dt.date = TRAIN_END) -> DataFrame:
    """One row per series with what a forecast made at the cutoff needs.

    ``train`` and ``later`` hold the ``(month, order_count)`` entries up to the cutoff's month
    and after it, ``n`` counts the training months, ``origin_month`` is the last of them,
    ``hist`` their last min(12, n) values oldest first and ``ma`` the mean of the last
    min(3, n). Without training months ``n`` is 0 and the last three are null. The whole
    marketplace is one series even when it has no months.
    """
    by = keys(by)
    cutoff_month = F.trunc(F.lit(cutoff), "month")
    entry = F.struct("month", F.col("order_count").cast("long").alias("order_count"))
    months = grouped_agg(validate_series(series), by, F.array_sort(F.collect_list(entry)).alias("_months"))
    split = F.struct(
        F.filter("_months", lambda m: m["month"] <= cutoff_month).alias("train"),
        F.filter("_months", lambda m: m["month"] > cutoff_month).alias("later"),
    )

    def features(entries: Column) -> Column:
        train = entries["train"]
        n = F.size(train)
        return F.struct(
            F.when(n > 0, F.element_at(train, -1)["month"]).alias("origin_month"),
            n.cast("long").alias("n"),
            F.when(n > 0, _last_values(train, TREND_WINDOW)).alias("hist"),
            F.when(n > 0, _mean(_last_values(train, MA_WINDOW))).alias("ma"),
            train.alias("train"),
            entries["later"].alias("later"),
        )

    # There is always one entry; Spark would build the array again to look for empty ones.
    return months.select(*by, F.inline_outer(F.transform(F.array(split), features)))


def _last_values(entries: Column, count: int) -> Column:
    """``order_count`` of the last ``count`` entries, or of all when there are fewer."""
    tail = F.slice(entries, F.greatest(F.size(entries) - (count - 1), F.lit(1)), F.lit(count))
    return F.transform(tail, lambda m: m["order_count"])


def _steps(horizon: int) -> Column:
    return F.sequence(F.lit(1), F.lit(horizon)) if horizon > 0 else F.array().cast("array<int>")


def forecast_calendar(origins: DataFrame, by: Keys = (), cutoff: dt.date = TRAIN_END, horizon: int = HORIZON) -> DataFrame:
    """``(by, step, month)``: month starts after each series' last training month, or
    after the cutoff's month when the series has no training month."""
    by = keys(by)
    base = F.coalesce("origin_month", F.trunc(F.lit(cutoff), "month"))
    return origins.select(*by, "origin_month", "n", "hist", "ma", F.explode(_steps(horizon)).alias("step")).withColumn(
        "month", F.add_months(base, F.col("step"))
    )


def ensemble_forecast(origins: DataFrame, by: Keys = (), cutoff: dt.date = TRAIN_END, horizon: int = HORIZON) -> DataFrame:
    """``(by, step, month, predicted_order_count)`` from :func:`training_origins` rows."""
    by = keys(by)
    cal = forecast_calendar(origins, by, cutoff, horizon)
    return cal.select(
        *by,
        F.col("step").cast("int").alias("step"),
        "month",
        bound(
            trend_line(F.col("hist")),
            lambda line: predict(F.col("n"), F.col("hist"), F.col("ma"), line, F.col("step") - 1),
        ).alias("predicted_order_count"),
    )


def _total(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, v: acc + v)


def _mean(arr: Column) -> Column:
    """Mean of an array's values, null for an empty array."""
    return bound(arr, lambda a: F.when(F.size(a) > 0, _total(a) / F.size(a)))


def _scores(errors: Column) -> tuple[Column, Column]:
    """RMSE and MAE of an array of errors, half-even at 2 decimals; null without errors."""
    return (
        half_even(F.sqrt(_mean(F.transform(errors, lambda e: e * e))), 2),
        half_even(_mean(F.transform(errors, lambda e: F.abs(e))), 2),
    )


def _forecast_rows(origins: DataFrame, by: list[str], cutoff: dt.date, horizon: int) -> DataFrame:
    """Origins with ``forecast``: an array of forecast months, their predictions and actuals."""
    base = F.coalesce("origin_month", F.trunc(F.lit(cutoff), "month"))
    inputs = F.struct(
        base.alias("base"), trend_line(F.col("hist")).alias("line"), F.map_from_entries("later").alias("actual")
    )

    def month(x: Column, step: Column) -> Column:
        count = predict(F.col("n"), F.col("hist"), F.col("ma"), x["line"], step - 1)
        return bound(F.add_months(x["base"], step), lambda m: F.struct(
            m.alias("month"), count.alias("predicted_order_count"), x["actual"][m].alias("actual_order_count")
        ))

    return origins.withColumn("forecast", bound(inputs, lambda x: F.transform(_steps(horizon), lambda s: month(x, s))))


def forecast_demand(series: DataFrame, by: Keys = (), cutoff: dt.date = TRAIN_END, horizon: int = HORIZON) -> DataFrame:
    """Whole forecasting step: validate, train to the cutoff, predict, score on actuals.

    One row per series and forecast month with the series' RMSE and MAE (half-even at 2
    decimals, null when no predicted month has an actual) repeated on each row.
    """
    by = keys(by)
    rows = _forecast_rows(training_origins(series, by, cutoff), by, cutoff, horizon)
    scored = F.filter("forecast", lambda f: f["actual_order_count"].isNotNull())
    errors = F.transform(scored, lambda f: (f["predicted_order_count"] - f["actual_order_count"]).cast("double"))
    rmse, mae = _scores(F.col("_errors"))
    spread = F.inline_outer if horizon > 0 else F.inline  # as for the origins
    return (
        rows.select(*by, "forecast", errors.alias("_errors"))
        .select(*by, spread("forecast"), rmse.alias("rmse"), mae.alias("mae"))
        .select(F.lit(MODEL_NAME).alias("model_name"), *by, "month", "predicted_order_count", "actual_order_count", "rmse", "mae")
        .orderBy(*by, "month")
    )


def forecast_errors(forecast: DataFrame, by: Keys = ()) -> DataFrame:
    """Forecast months that have an actual, with error = predicted - actual."""
    by = keys(by)
    return forecast.where(F.col("actual_order_count").isNotNull()).select(
        *by,
        "month",
        "predicted_order_count",
        "actual_order_count",
        (F.col("predicted_order_count") - F.col("actual_order_count")).alias("error"),
    )


def forecast_accuracy(forecast: DataFrame, by: Keys = ()) -> DataFrame:
    """RMSE, MAE and the number of scored months per series."""
    by = keys(by)
    error = (F.col("predicted_order_count") - F.col("actual_order_count")).cast("double")
    sq, ab, n = F.avg(error * error), F.avg(F.abs(error)), F.count(error)
    agg = forecast.groupBy(*by).agg(sq.alias("_sq"), ab.alias("_ab"), n.alias("months_scored")) if by else forecast.agg(
        sq.alias("_sq"), ab.alias("_ab"), n.alias("months_scored")
    )
    return agg.select(
        *by,
        half_even(F.sqrt("_sq"), 2).alias("rmse"),
        half_even("_ab", 2).alias("mae"),
        F.col("months_scored").cast("long"),
    )


def train_holdout_split(series: DataFrame, by: Keys = (), cutoff: dt.date = TRAIN_END, horizon: int = HORIZON) -> DataFrame:
    """Training months up to the cutoff's month and the next ``horizon`` holdout rows."""
    by = keys(by)
    cutoff_month = F.trunc(F.lit(cutoff), "month")
    after = F.col("month") > cutoff_month
    w = Window.partitionBy(*by, after).orderBy("month") if by else Window.partitionBy(after).orderBy("month")
    return (
        series.withColumn("_k", F.row_number().over(w))
        .where(~after | (F.col("_k") <= horizon))
        .select(*by, "month", F.col("order_count").cast("long"), F.when(after, "holdout").otherwise("train").alias("split"))
        .orderBy(*by, "month")
    )


def forecast_timeline(series: DataFrame, by: Keys = (), cutoff: dt.date = TRAIN_END, horizon: int = HORIZON) -> DataFrame:
    """Training series, holdout actuals and forecast stacked as ``(series, month, orders)``."""
    by = keys(by)
    rows = _forecast_rows(training_origins(series, by, cutoff), by, cutoff, horizon)

    def labelled(entries: Column | str, label: str, value: str) -> Column:
        return F.transform(entries, lambda e: F.struct(
            F.lit(label).alias("series"), e["month"].alias("month"), e[value].alias("orders")
        ))

    return rows.select(*by, F.inline(F.concat(
        labelled("train", "Train", "order_count"),
        labelled(F.slice("later", 1, max(horizon, 0)), "Actual holdout", "order_count"),
        labelled("forecast", "Forecast", "predicted_order_count"),
    )))


def moving_average_forecast(origins: DataFrame, by: Keys = ()) -> DataFrame:
    """``n`` and the trailing moving average at each series' training origin."""
    return origins.select(*keys(by), "n", F.col("ma").cast("double").alias("ma"))


def linear_trend_forecast(origins: DataFrame, by: Keys = (), cutoff: dt.date = TRAIN_END, horizon: int = HORIZON) -> DataFrame:
    """Intercept, slope and extrapolated trend per step; series need 2 training months."""
    by = keys(by)
    cal = forecast_calendar(origins.where(F.col("n") >= 2), by, cutoff, horizon)
    return cal.withColumn("_line", trend_line(F.col("hist"))).select(
        *by,
        F.col("step").cast("int"),
        "month",
        "_line.intercept",
        "_line.slope",
        trend_at(F.col("_line"), F.col("step") - 1).alias("trend"),
    )


def seasonal_naive_forecast(origins: DataFrame, by: Keys = (), cutoff: dt.date = TRAIN_END, horizon: int = HORIZON) -> DataFrame:
    """Value twelve months back per step; series need 12 training months."""
    by = keys(by)
    cal = forecast_calendar(origins.where(F.col("n") >= SEASON), by, cutoff, horizon)
    return cal.select(
        *by,
        F.col("step").cast("int"),
        "month",
        season_at(F.col("hist"), F.col("step") - 1).cast("long").alias("season"),
    )


def forecast_backtest(series: DataFrame, by: Keys = (), cutoff: dt.date = TRAIN_END, horizon: int = HORIZON) -> DataFrame:
    """Rolling-origin evaluation: a forecast at every month from each series' 2nd month to
    the cutoff's month, scored on the following ``horizon`` months inside the series.

    Predictions and errors are array expressions on the origin row, so the backtest adds
    no shuffle beyond the window pass.
    """
    by = keys(by)
    cutoff_month = F.trunc(F.lit(cutoff), "month")
    feats = origin_features(validate_series(series), by, horizon).where(
        (F.col("n") >= 2) & (F.col("month") <= cutoff_month)
    )
    steps = F.sequence(F.lit(0), F.lit(horizon - 1)) if horizon > 0 else F.array().cast("array<int>")
    features = F.col("n"), F.col("hist"), F.col("ma")
    preds = bound(
        trend_line(F.col("hist")),
        lambda line: F.transform(steps, lambda h: predict(*features, line, h).cast("double")),
    )
    errors = F.slice(
        F.zip_with(preds, F.col("future"), lambda p, a: p - a), 1, F.least(F.size("future"), F.lit(max(horizon, 0)))
    ) if horizon > 0 else F.array().cast("array<double>")
    rmse, mae = _scores(F.col("_err"))
    return (
        feats.select(*by, "month", "n", errors.alias("_err"))
        .select(
            *by,
            F.col("month").alias("cutoff_month"),
            F.col("n").alias("training_months"),
            F.size("_err").cast("long").alias("months_scored"),
            rmse.alias("rmse"),
            mae.alias("mae"),
        )
        .orderBy(*by, "cutoff_month")
    )


#: The models to choose from; the first of equally good ones is taken.
MODELS = ("ensemble", "seasonal", "trend", "moving_average")
#: Months that a series needs before its past tells the models apart.
CHOICE_MONTHS = SEASON + HORIZON


def model_predictions(n: Column, hist: Column, ma: Column, line: Column, h: Column | int) -> dict[str, Column]:
    """What each of ``MODELS`` predicts for step ``h``: whole counts, none below 0."""
    count = lambda value: F.greatest(F.lit(0.0), round_count(value)).cast("long")
    return {
        "ensemble": predict(n, hist, ma, line, h),
        "seasonal": count(season_at(hist, h)),
        "trend": count(trend_at(line, h)),
        "moving_average": count(ma),
    }


def choose_models(series: DataFrame, by: Keys, cutoff: dt.date = TRAIN_END, horizon: int = HORIZON) -> DataFrame:
    """The model that served each series best in the past, and its forecast after the cutoff.

    ``series`` has the distinct orders of every month with any. A series counts from its first
    month to the cutoff's, with 0 for empty months. Every month from its 12th on that leaves
    ``horizon`` months before the cutoff is an origin from which each model forecasts; the
    lowest sum of squared errors wins. Series of under ``CHOICE_MONTHS`` months take the
    ensemble. All models are tried on one row per origin, so series are never joined.
    """
    by = keys(by)
    cutoff_month = F.trunc(F.lit(cutoff), "month")
    month = F.expr("INTERVAL 1 MONTH")
    end = F.add_months(cutoff_month, horizon)
    found = series.groupBy(*by).agg(
        F.min("month").alias("_first"), F.map_from_entries(F.collect_list(F.struct("month", "order_count"))).alias("_counts")
    )
    # Without training months a series still has the cutoff's month, as a row that counts none.
    spread = found.select(*by, "_counts", "_first", F.explode(F.sequence(F.least("_first", cutoff_month), end, month)).alias("month"))
    trained = F.col("month") <= cutoff_month
    filled = spread.select(
        *by, "month", trained.alias("_trained"), (F.col("_first") <= cutoff_month).alias("_any"),
        F.coalesce(F.col("_counts")[F.col("month")], F.lit(0)).cast("long").alias("order_count"),
    )
    w = _window(by)
    back = lambda size: w.rowsBetween(-(size - 1), 0)
    y = F.col("order_count")
    origins = filled.select(
        *by, "month", "_trained",
        F.when(F.col("_any"), F.row_number().over(w)).otherwise(0).cast("long").alias("n"),
        F.collect_list(y).over(back(TREND_WINDOW)).alias("hist"),
        F.avg(y.cast("double")).over(back(MA_WINDOW)).alias("ma"),
        F.collect_list(y).over(w.rowsBetween(1, horizon)).alias("future"),
    ).where("_trained")
    steps = F.sequence(F.lit(0), F.lit(horizon - 1))
    features = F.col("n"), F.col("hist"), F.col("ma")
    made = bound(trend_line(F.col("hist")), lambda line: F.transform(steps, lambda h: F.struct(
        *(v.alias(k) for k, v in model_predictions(*features, line, h).items())
    )))
    rows = origins.select(*by, "month", "n", "future", made.alias("_made"))
    scored = (F.col("n") >= SEASON) & (F.add_months("month", horizon) <= cutoff_month)

    def squares(model: str) -> Column:
        errors = F.zip_with(F.col("_made")[model], "future", lambda p, a: ((p - a) * (p - a)).cast("long"))
        return F.sum(F.when(scored, F.aggregate(errors, F.lit(0).cast("long"), lambda total, e: total + e)))

    last = F.max_by(F.struct("n", "future", "_made"), "month")
    best = rows.groupBy(*by).agg(last.alias("_last"), *(squares(m).alias(f"_{m}") for m in MODELS))
    least = F.least(*(f"_{m}" for m in MODELS))
    choice = F.when(F.col("_last.n") < CHOICE_MONTHS, MODELS[0])
    for model in MODELS:
        choice = choice.when(F.col(f"_{model}") == least, model)
    chosen = best.select(*by, "_last", choice.alias("model_name"), F.posexplode("_last._made").alias("_step", "_p"))
    predicted = F.coalesce(*(F.when(F.col("model_name") == m, F.col("_p")[m]) for m in MODELS))
    return chosen.select(
        *by,
        F.add_months(cutoff_month, F.col("_step") + 1).alias("month"),
        "model_name",
        predicted.alias("predicted_order_count"),
        F.element_at("_last.future", F.col("_step") + 1).alias("actual_order_count"),
    )
