"""Queries without reference SQL, checked against brute-force versions, independent
queries and read-back artifacts."""

import json
import re
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from marketlens.plans import advice, exports, forecasting, marketplace, segments


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_resolution_follows_outcomes(spark, data_root, dataset):
    d = f"{data_root}/{dataset}"
    tried, good = {}, {}
    for r in advice.reply_outcomes(spark, d).where("attempt in (1, 2)").orderBy("attempt", "reply_id").collect():
        tried.setdefault(r.seller_id, r)
        if r.qualifies:
            good.setdefault(r.seller_id, r)
    resolved = advice.resolve_recommendations(spark, d).collect()
    assert {r.seller_id for r in resolved} >= set(tried)
    for r in resolved:
        if chosen := good.get(r.seller_id):
            assert (r.outcome, r.reply_id, r.items) == ("reply", chosen.reply_id, chosen.kept_items)
        else:
            outcome = "fallback_failed" if r.seller_id in tried else "not_called"
            assert (r.outcome, r.reply_id, r.items) == (outcome, None, 5)


def test_seller_items_follow_resolution(spark, data_root):
    d = f"{data_root}/sf0.01"
    resolved = {r.seller_id: r for r in advice.resolve_recommendations(spark, d).collect()}
    parsed = {}
    for r in advice.parse_recommendations(spark, d).orderBy("position").collect():
        parsed.setdefault(r.reply_id, []).append((r.action, r.rationale, r.priority))
    items = {}
    for r in advice.seller_recommendations(spark, d).orderBy("seller_id", "position").collect():
        items.setdefault(r.seller_id, []).append(r)
    assert set(items) == set(resolved)
    for seller, rows in items.items():
        res = resolved[seller]
        assert {r.model_used for r in rows} == {res.model_used}
        if res.outcome == "reply":
            assert [(r.action, r.rationale, r.priority) for r in rows] == parsed[res.reply_id]
            assert {r.source for r in rows} == {"reply"}
        else:
            assert [r.priority for r in rows] == ["high", "high", "high", "medium", "medium"]
            assert {r.source for r in rows} == {"rules"}


# ------------------------------------------------------------------ briefs against queries

def brl(v) -> str:
    return f"BRL {Decimal(v):,.2f}"


def percent(share: float) -> str:
    """One decimal; ties of the decimal form go to the even digit, unlike those of the binary one."""
    return f"{(Decimal(str(share)) * 100).quantize(Decimal('0.1'), ROUND_HALF_EVEN)}%"


# ------------------------------------------------------------------ artifacts read back

def test_summary_record_round_trip(spark, data_root):
    d = f"{data_root}/sf0.01"
    record = exports.analysis_summary_export(spark, d).first()
    ov = marketplace.business_overview(spark, d).first()
    assert (record.total_revenue, record.total_orders, record.avg_order_value) == (
        ov.total_revenue, ov.total_orders, ov.avg_order_value)
    fc = forecasting.demand_forecast(spark, d).collect()
    assert [(p.month, p.predicted_order_count) for p in record.predictions] == [
        (r.month, r.predicted_order_count) for r in fc]
    assert (record.rmse, record.mae) == (fc[0].rmse, fc[0].mae)
    assert [r.priority for r in record.recommendations] == ["high", "high", "high", "medium", "medium"]


def test_seller_figures_match_seller_queries(spark, data_root):
    d = f"{data_root}/odd"
    items = {}
    for r in advice.seller_brief_figures(spark, d).orderBy("position").collect():
        items.setdefault((r.seller_id, r.section), []).append(r["item"])
    sellers = segments.seller_item_revenue(spark, d).collect()
    assert {s for s, _ in items} == {r.seller_id for r in sellers}
    for r in sellers:
        assert items[r.seller_id, "overview"][:2] == [f"Total orders: {r.orders:,}", f"Total revenue: BRL {r.item_revenue:,.2f}"]
    months = {}
    for r in segments.monthly_demand_by_seller(spark, d).orderBy("month").collect():
        months.setdefault(r.seller_id, []).append(r.month)
    spans = {s: x[3] for (s, section), x in items.items() if section == "overview" and len(x) > 3}
    assert spans == {s: f"Date range: {m[0]} to {m[-1]}" for s, m in months.items()}
