"""Forecasting queries over monthly order demand: the blend's parts, the whole forecast
with holdout scores, per-segment forecasts and rolling-origin backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import demand
from marketlens.operators import forecast as fc
from marketlens.plans import inputs, segments
from marketlens.plans.marketplace import MONTHLY_COUNTS_CTE
from marketlens.plans.segments import CATEGORY_SERIES_CTE, SELLER_SERIES_CTE, STATE_SERIES_CTE

CUTOFF_MONTH_SQL = "DATE '2018-05-01'"


def forecast_sql(key: str | None) -> str:
    """Reference SQL (CTEs after a ``series`` CTE) of the three-month blended forecast.

    ``origin`` holds each series' features at its last training month, computed with
    window aggregates over row frames; ``preds`` the predictions with actuals and scores.
    """
    part = f"PARTITION BY {key}" if key else ""
    kcol = f"{key}," if key else ""
    keys = f"SELECT DISTINCT {key} FROM series" if key else "SELECT 1 AS one"
    kjoin = f"k.{key} IS NOT DISTINCT FROM o.{key}" if key else "true"
    ajoin = f"p.{key} IS NOT DISTINCT FROM s.{key} AND " if key else ""
    return f"""
feats AS (
  SELECT {kcol} month, order_count AS y,
         row_number() OVER w AS p,
         AVG(order_count) OVER (w ROWS 2 PRECEDING) AS ma,
         regr_intercept(order_count, pos) OVER (w ROWS 11 PRECEDING) AS a,
         regr_slope(order_count, pos) OVER (w ROWS 11 PRECEDING) AS b,
         lag(order_count, 11) OVER w AS s0, lag(order_count, 10) OVER w AS s1, lag(order_count, 9) OVER w AS s2,
         lead(order_count, 1) OVER w AS f0, lead(order_count, 2) OVER w AS f1, lead(order_count, 3) OVER w AS f2
  FROM (SELECT *, row_number() OVER ({part} ORDER BY month) AS pos FROM series WHERE month <= {CUTOFF_MONTH_SQL})
  WINDOW w AS ({part} ORDER BY month)
),
origin AS (SELECT * FROM feats QUALIFY row_number() OVER ({part} ORDER BY month DESC) = 1),
skeys AS ({keys}),
preds AS (
  SELECT {"k." + key + "," if key else ""} h.h + 1 AS step,
         CAST(COALESCE(o.month, {CUTOFF_MONTH_SQL}) + to_months(CAST(h.h + 1 AS INTEGER)) AS DATE) AS month,
         CAST(CASE WHEN o.p IS NULL THEN 0
                   WHEN o.p = 1 THEN o.y
                   WHEN o.p < 12 THEN greatest(0, round_even(round(0.6 * o.ma + 0.4 * (o.a + o.b * (o.p + 1 + h.h)), 9), 0))
                   ELSE greatest(0, round_even(round(
                          0.5 * (CASE h.h WHEN 0 THEN o.s0 WHEN 1 THEN o.s1 ELSE o.s2 END)
                          + 0.3 * (o.a + o.b * (o.p + 1 + h.h)) + 0.2 * o.ma, 9), 0))
              END AS BIGINT) AS predicted_order_count
  FROM skeys k LEFT JOIN origin o ON {kjoin} CROSS JOIN range(0, 3) h(h)
),
scored AS (
  SELECT p.*, s.order_count AS actual_order_count
  FROM preds p LEFT JOIN series s ON {ajoin}p.month = s.month
),
final AS (
  SELECT *, round_even(sqrt(AVG(power(predicted_order_count - actual_order_count, 2)) OVER ({part})), 2) AS rmse,
         round_even(AVG(abs(predicted_order_count - actual_order_count)) OVER ({part}), 2) AS mae
  FROM scored
)"""


def backtest_sql(key: str | None) -> str:
    """Reference SQL of the rolling-origin backtest, from a ``series`` CTE."""
    part = f"PARTITION BY {key}" if key else ""
    kcol = f"{key}," if key else ""
    return f"""
bt AS (
  SELECT {kcol} month, order_count AS y,
         row_number() OVER w AS p,
         AVG(order_count) OVER (w ROWS 2 PRECEDING) AS ma,
         regr_intercept(order_count, pos) OVER (w ROWS 11 PRECEDING) AS a,
         regr_slope(order_count, pos) OVER (w ROWS 11 PRECEDING) AS b,
         lag(order_count, 11) OVER w AS s0, lag(order_count, 10) OVER w AS s1, lag(order_count, 9) OVER w AS s2,
         lead(order_count, 1) OVER w AS f0, lead(order_count, 2) OVER w AS f1, lead(order_count, 3) OVER w AS f2
  FROM (SELECT *, row_number() OVER ({part} ORDER BY month) AS pos FROM series)
  WINDOW w AS ({part} ORDER BY month)
),
btp AS (
  SELECT {kcol} month, p, h.h,
         CASE h.h WHEN 0 THEN f0 WHEN 1 THEN f1 ELSE f2 END AS actual,
         CASE WHEN p < 12 THEN greatest(0, round_even(round(0.6 * ma + 0.4 * (a + b * (p + 1 + h.h)), 9), 0))
              ELSE greatest(0, round_even(round(0.5 * (CASE h.h WHEN 0 THEN s0 WHEN 1 THEN s1 ELSE s2 END)
                                                + 0.3 * (a + b * (p + 1 + h.h)) + 0.2 * ma, 9), 0)) END AS pred
  FROM bt CROSS JOIN range(0, 3) h(h)
  WHERE p >= 2 AND month <= {CUTOFF_MONTH_SQL}
),
bts AS (
  SELECT {kcol} month AS cutoff_month, MAX(p) AS training_months, COUNT(actual) AS months_scored,
         round_even(sqrt(AVG(power(pred - actual, 2))), 2) AS rmse, round_even(AVG(abs(pred - actual)), 2) AS mae
  FROM btp GROUP BY ALL
)"""


# ------------------------------------------------------------------ marketplace series


@inputs.query
def demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marketplace's gap-filled monthly demand series."""
    return demand.monthly_series(inputs.order_months(spark, data_dir))


@inputs.query
def _origins(spark: SparkSession, data_dir: str) -> DataFrame:
    return fc.training_origins(demand_series(spark, data_dir))


@inputs.query
def train_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training months up to the cutoff and the next three holdout months."""
    return fc.train_holdout_split(demand_series(spark, data_dir))


TRAIN_HOLDOUT_SPLIT_SQL = f"""
WITH {MONTHLY_COUNTS_CTE}
SELECT month, order_count, 'train' AS split FROM series WHERE month <= {CUTOFF_MONTH_SQL}
UNION ALL
(SELECT month, order_count, 'holdout' FROM series WHERE month > {CUTOFF_MONTH_SQL} ORDER BY month LIMIT 3)
"""


@inputs.query
def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three forecast months after the last training month."""
    return fc.forecast_calendar(_origins(spark, data_dir)).select(F.col("step").cast("int"), "month")


FORECAST_CALENDAR_SQL = f"""
WITH {MONTHLY_COUNTS_CTE}, {forecast_sql(None)}
SELECT CAST(step AS INTEGER) AS step, month FROM preds
"""


@inputs.query
def moving_average_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training months and their trailing three-month average."""
    return fc.moving_average_forecast(_origins(spark, data_dir))


MOVING_AVERAGE_FORECAST_SQL = f"""
WITH {MONTHLY_COUNTS_CTE},
t AS (SELECT order_count, row_number() OVER (ORDER BY month DESC) AS r FROM series WHERE month <= {CUTOFF_MONTH_SQL})
SELECT COUNT(*) AS n, AVG(order_count) FILTER (WHERE r <= 3) AS ma FROM t
"""


@inputs.query
def linear_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of the last twelve training months, three months ahead."""
    return fc.linear_trend_forecast(_origins(spark, data_dir))


LINEAR_TREND_FORECAST_SQL = f"""
WITH {MONTHLY_COUNTS_CTE},
t AS (
  SELECT month, order_count, row_number() OVER (ORDER BY month DESC) AS r, COUNT(*) OVER () AS n
  FROM series WHERE month <= {CUTOFF_MONTH_SQL}
),
f AS (
  SELECT MAX(month) AS last_month, LEAST(MAX(n), 12) AS w,
         regr_intercept(order_count, LEAST(n, 12) - r) FILTER (WHERE r <= 12) AS a,
         regr_slope(order_count, LEAST(n, 12) - r) FILTER (WHERE r <= 12) AS b
  FROM t HAVING COUNT(*) >= 2
)
SELECT CAST(h.h + 1 AS INTEGER) AS step, CAST(last_month + to_months(CAST(h.h + 1 AS INTEGER)) AS DATE) AS month,
       a AS intercept, b AS slope, a + b * (w + h.h) AS trend
FROM f CROSS JOIN range(0, 3) h(h)
"""


@inputs.query
def seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value twelve months before each forecast month."""
    return fc.seasonal_naive_forecast(_origins(spark, data_dir))


SEASONAL_NAIVE_FORECAST_SQL = f"""
WITH {MONTHLY_COUNTS_CTE}, {forecast_sql(None)}
SELECT CAST(h.h + 1 AS INTEGER) AS step, CAST(o.month + to_months(CAST(h.h + 1 AS INTEGER)) AS DATE) AS month,
       CAST(CASE h.h WHEN 0 THEN o.s0 WHEN 1 THEN o.s1 ELSE o.s2 END AS BIGINT) AS season
FROM origin o CROSS JOIN range(0, 3) h(h) WHERE o.p >= 12
"""


@inputs.query
def ensemble_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blended, rounded and clamped prediction for each forecast month."""
    return fc.ensemble_forecast(_origins(spark, data_dir)).select("month", "predicted_order_count")


ENSEMBLE_FORECAST_SQL = f"""
WITH {MONTHLY_COUNTS_CTE}, {forecast_sql(None)}
SELECT month, predicted_order_count FROM preds
"""


@inputs.query
def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole forecasting job with holdout RMSE and MAE on every row."""
    return fc.forecast_demand(demand_series(spark, data_dir))


DEMAND_FORECAST_SQL = f"""
WITH {MONTHLY_COUNTS_CTE}, {forecast_sql(None)}
SELECT 'seasonal_naive_trend_ensemble' AS model_name, month, predicted_order_count, actual_order_count, rmse, mae
FROM final
"""


@inputs.query
def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast months inside the series with their actuals and errors."""
    return fc.forecast_errors(fc.forecast_demand(demand_series(spark, data_dir)))


FORECAST_ERRORS_SQL = f"""
WITH {MONTHLY_COUNTS_CTE}, {forecast_sql(None)}
SELECT month, predicted_order_count, actual_order_count, predicted_order_count - actual_order_count AS error
FROM final WHERE actual_order_count IS NOT NULL
"""


@inputs.query
def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE and scored months of the three-month forecast."""
    return fc.forecast_accuracy(fc.forecast_demand(demand_series(spark, data_dir)))


FORECAST_ACCURACY_SQL = f"""
WITH {MONTHLY_COUNTS_CTE}, {forecast_sql(None)}
SELECT round_even(sqrt(AVG(power(predicted_order_count - actual_order_count, 2))), 2) AS rmse,
       round_even(AVG(abs(predicted_order_count - actual_order_count)), 2) AS mae,
       COUNT(actual_order_count) AS months_scored
FROM scored
"""


@inputs.query
def forecast_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training series, holdout actuals and forecast in one long table."""
    return fc.forecast_timeline(demand_series(spark, data_dir))


FORECAST_TIMELINE_SQL = f"""
WITH {MONTHLY_COUNTS_CTE}, {forecast_sql(None)}
SELECT 'Train' AS series, month, order_count AS orders FROM series WHERE month <= {CUTOFF_MONTH_SQL}
UNION ALL
(SELECT 'Actual holdout', month, order_count FROM series WHERE month > {CUTOFF_MONTH_SQL} ORDER BY month LIMIT 3)
UNION ALL
SELECT 'Forecast', month, predicted_order_count FROM preds
"""


@inputs.query
def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin evaluation of the blend at every month up to the cutoff."""
    return fc.forecast_backtest(demand_series(spark, data_dir))


FORECAST_BACKTEST_SQL = f"""
WITH {MONTHLY_COUNTS_CTE}, {backtest_sql(None)}
SELECT cutoff_month, training_months, months_scored, rmse, mae FROM bts
"""


# ------------------------------------------------------------------ segmented series


def _segment_forecast(series: DataFrame, key: str) -> DataFrame:
    return fc.forecast_demand(series, [key]).select(
        key, "month", "predicted_order_count", "actual_order_count", "rmse", "mae"
    )


@inputs.query
def demand_forecast_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month forecast and holdout scores for every customer state's own series."""
    series = demand.monthly_series(segments.state_order_months(spark, data_dir), [segments.STATE])
    return _segment_forecast(series, segments.STATE)


DEMAND_FORECAST_BY_STATE_SQL = f"""
WITH {STATE_SERIES_CTE}, {forecast_sql("customer_state")}
SELECT customer_state, month, predicted_order_count, actual_order_count, rmse, mae FROM final
"""


@inputs.query
def demand_forecast_by_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month forecast and holdout scores for every seller's own series."""
    series = demand.monthly_series(segments.seller_order_months(spark, data_dir), ["seller_id"])
    return _segment_forecast(series, "seller_id")


DEMAND_FORECAST_BY_SELLER_SQL = f"""
WITH {SELLER_SERIES_CTE}, {forecast_sql("seller_id")}
SELECT seller_id, month, predicted_order_count, actual_order_count, rmse, mae FROM final
"""


@inputs.query
def demand_forecast_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month forecast and holdout scores for every product category's series."""
    series = demand.monthly_series(segments.category_order_months(spark, data_dir), ["category"])
    return _segment_forecast(series, "category")


DEMAND_FORECAST_BY_CATEGORY_SQL = f"""
WITH {CATEGORY_SERIES_CTE}, {forecast_sql("category")}
SELECT category, month, predicted_order_count, actual_order_count, rmse, mae FROM final
"""


@inputs.query
def forecast_backtest_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling-origin evaluation repeated for every customer state's series."""
    series = demand.monthly_series(segments.state_order_months(spark, data_dir), [segments.STATE])
    return fc.forecast_backtest(series, [segments.STATE]).select(segments.STATE, "cutoff_month", "months_scored", "rmse", "mae")


FORECAST_BACKTEST_BY_STATE_SQL = f"""
WITH {STATE_SERIES_CTE}, {backtest_sql("customer_state")}
SELECT customer_state, cutoff_month, months_scored, rmse, mae FROM bts
"""


@inputs.query
def forecast_model_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next quarter of every customer state and category, forecast by the model that served
    that series best in the past."""
    by = [segments.STATE, "category"]
    dated = demand.order_months(inputs.orders_with_state(spark, data_dir), [segments.STATE]).distinct()
    sales = inputs.category_sales(spark, data_dir).select("order_id", "category")
    return fc.choose_models(demand.monthly_counts(sales.join(dated, "order_id"), by), by)
