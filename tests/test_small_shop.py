"""Figures of the tea shop, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from marketlens.plans import advice, forecasting, marketplace, segments
from tests.conftest import write_tables
from tests.fixtures import tea_shop


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("shop")), tea_shop())


def rows(df, *columns):
    return [tuple(float(v) if isinstance(v, Decimal) else v for v in (r[c] for c in columns)) for r in df.collect()]


def test_totals_and_months(spark, shop):
    overview = marketplace.business_overview(spark, shop)
    assert rows(overview, "total_revenue", "total_orders", "avg_order_value") == [(135.75, 4, 33.94)]
    march, may, july = (dt.date(2018, m, 1) for m in (3, 5, 7))
    monthly = [(march, 117.75), (may, 0.0), (july, 18.0)]
    assert rows(marketplace.revenue_by_month(spark, shop), "month", "revenue") == monthly
    assert rows(marketplace.recent_revenue(spark, shop), "month", "revenue") == monthly
    assert [r.order_count for r in marketplace.monthly_demand(spark, shop).collect()] == [2, 0, 1, 0, 1]
    states = segments.business_overview_by_state(spark, shop)
    assert sorted(rows(states, "customer_state", "total_revenue", "total_orders")) == [
        ("BA", 42.5, 2), ("PE", 18.0, 1), ("SC", 75.25, 1)
    ]


def test_rankings(spark, shop):
    top = marketplace.top_categories(spark, shop)
    assert rows(top, "category", "item_revenue", "orders") == [("teas", 94.0, 2), ("xicaras", 26.5, 2)]
    mix = marketplace.payment_mix(spark, shop)
    assert rows(mix, "payment_type", "payment_value", "orders") == [
        ("boleto", 75.25, 1), ("debit_card", 48.0, 2), ("voucher", 12.5, 1)
    ]
    states = marketplace.top_customer_states(spark, shop)
    assert rows(states, "customer_state", "orders") == [("BA", 2), ("PE", 1), ("SC", 1)]
    sellers = segments.seller_item_revenue(spark, shop)
    assert rows(sellers, "seller_id", "item_revenue", "items", "orders", "products") == [("m-1", 120.5, 5, 3, 2)]


def test_reviews_and_deliveries(spark, shop):
    reviews = marketplace.review_summary(spark, shop)
    assert rows(reviews, "review_count", "avg_review_score", "low_score_share") == [(3, 3.0, 0.3333)]
    deliveries = marketplace.delivery_summary(spark, shop)
    assert rows(deliveries, "delivered_orders", "avg_delivery_days", "late_delivery_share") == [(3, 5.83, 0.3333)]
    profile = {r.table_name: r.missing_cells for r in marketplace.table_profile(spark, shop).collect()}
    assert (profile["order_reviews"], profile["market_orders"], profile["order_items"]) == (6, 9, 1)


def test_forecast(spark, shop):
    # Trained on 2, 0, 1: mean 1, trend 0, -0.5, -1, so 0.6, 0.4 and 0.2 before rounding.
    found = forecasting.demand_forecast(spark, shop).collect()
    assert [(r.month.month, r.predicted_order_count, r.actual_order_count) for r in found] == [
        (6, 1, 0), (7, 0, 1), (8, 0, None)
    ]
    assert (found[0].rmse, found[0].mae) == (1.0, 1.0)


def test_rules_quote_the_figures(spark, shop):
    rules = {r.theme: r for r in advice.rule_recommendations(spark, shop).collect()}
    assert {t: r.evidence for t, r in rules.items()} == {
        "capacity": "2018-06: 1 orders; 2018-07: 0 orders; 2018-08: 0 orders",
        "merchandising": "teas: BRL 94.00 across 2 orders; xicaras: BRL 26.50 across 2 orders",
        "logistics": "Delivered orders: 3; Average delivery time: 5.83 days; Late delivery share: 33.3%; "
        "Reviews: 3; Average review score: 3.0; Share of scores 1-2: 33.3%",
        "checkout": "boleto: BRL 75.25 across 1 orders; debit_card: BRL 48.00 across 2 orders",
        "regional": "BA: 2 orders; PE: 1 orders; SC: 1 orders",
    }
    assert all(r.evidence in r.rationale for r in rules.values())


def test_scores_need_actuals(spark, tmp_path):
    tables = tea_shop()
    tables["market_orders"].pop()  # nothing is left after the training months
    shop = write_tables(spark, str(tmp_path), tables)
    assert {(r.actual_order_count, r.rmse) for r in forecasting.demand_forecast(spark, shop).collect()} == {(None, None)}
    assert "RMSE" not in advice.order_briefs(spark, shop).texts().first().context


def test_sellers_without_replies_get_rules(spark, shop):
    found = advice.resolve_recommendations(spark, shop)
    assert rows(found, "seller_id", "outcome", "items") == [("m-1", "not_called", 5)]


def test_average_is_exact_for_many_orders(spark):
    from marketlens.functions.columns import money_average

    df = spark.createDataFrame(
        [(Decimal("30000.01"), 2_000_001), (Decimal("0.05"), 2), (Decimal("0.15"), 2), (Decimal("9.00"), 0)],
        "total decimal(38,2), n long",
    )
    assert [str(r[0]) for r in df.select(money_average("total", "n")).collect()] == ["0.01", "0.02", "0.08", "0.00"]
