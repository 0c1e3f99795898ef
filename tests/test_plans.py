"""Plan shape: no Python in the plans, pruned columns and pushed filters at the scan,
and grouped runs equal separate runs."""

import inspect

import pytest
from pyspark.sql import functions as F

from marketlens.operators import demand
from marketlens.plans import advice, buyers, exports, forecasting, inputs, logistics, marketplace, segments


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    marketplace.business_overview, marketplace.top_categories, segments.top_categories_by_state,
    forecasting.demand_forecast_by_seller, forecasting.forecast_backtest_by_state, advice.resolve_recommendations,
])
def test_no_python_udf(spark, data_root, query):
    text = plan_text(query(spark, f"{data_root}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_scan_reads_only_needed_columns(spark, data_root):
    text = plan_text(marketplace.delivery_summary(spark, f"{data_root}/sf0.01"))
    assert "order_approved_at" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "IsNotNull(order_delivered_customer_date)" in text


def test_grouped_equals_separate(spark, data_root):
    d = f"{data_root}/sf0.01"
    rows = demand.order_months(inputs.orders_with_state(spark, d), ["customer_state"])
    grouped = demand.monthly_demand(rows, ["customer_state"])
    for state in ("SP", "AC"):
        alone = demand.monthly_demand(rows.where(F.col("customer_state") == state))
        assert grouped.where(F.col("customer_state") == state).drop("customer_state").collect() == alone.collect()


def query_functions():
    found = []
    for module in (marketplace, segments, buyers, logistics, forecasting, advice, exports):
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and hasattr(fn, "__wrapped__") and fn.__module__ == module.__name__:
                found.append(pytest.param(fn, id=name))
    return found


@pytest.mark.parametrize("query", query_functions())
def test_no_pairing_joins_or_python(spark, data_root, query):
    """No query plans a cross product (nested-loop or Cartesian join) or Python UDF."""
    text = plan_text(query(spark, f"{data_root}/sf0.001"))
    for node in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in text


def test_command_line_catalogue():
    from marketlens.__main__ import catalogue

    names = catalogue()
    for name in ("business_overview", "demand_forecast_by_state", "seller_recommendations", "streaming_payment_mix"):
        assert name in names
    assert "seller_brief_parts" not in names  # returns line rows and groups, not a table


@pytest.mark.parametrize("query", [
    marketplace.monthly_demand, segments.monthly_demand_by_seller, forecasting.demand_forecast,
    forecasting.demand_forecast_by_state, forecasting.demand_forecast_by_category, forecasting.forecast_timeline,
    forecasting.forecast_backtest,
])
def test_orders_are_read_once(spark, data_root, query):
    text = plan_text(query(spark, f"{data_root}/sf0.001"))
    assert sum("FileScan" in line and "market_orders" in line for line in text.splitlines()) == 1


@pytest.mark.parametrize("query", [forecasting.demand_forecast_by_seller, forecasting.forecast_timeline])
def test_forecast_inputs_are_computed_once(spark, data_root, query):
    """The months are split into training and later ones once, and the trend is fitted once."""
    text = query(spark, f"{data_root}/sf0.01")._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("filter(") <= 3 and text.count("sxy,") == 1
