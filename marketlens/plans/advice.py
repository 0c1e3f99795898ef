"""Briefs, prompts and recommendations for the marketplace, every customer state and
every seller, plus the recommendation records written for them."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import settings
from marketlens.functions.columns import money_average, money_sum, month_start
from marketlens.operators import briefs, categories, customers, delivery, demand, payments, replies, reviews, revenue
from marketlens.operators import forecast as fc
from marketlens.operators.categories import item_revenue_col
from marketlens.operators.grouping import combine_single_rows, top_n
from marketlens.plans import inputs
from marketlens.sources import sinks

STATE = "customer_state"
SELLER = "seller_id"

# Put before a brief when a text model is asked for recommendations.
INSTRUCTIONS = (
    "Read the marketplace figures that follow and answer with a JSON object and no other text. Its key "
    '"recommendations" holds a list of three objects. In each, "action" names one thing to do next, '
    '"rationale" says which of the figures speak for it, copied digit by digit, and "priority" is high, '
    "medium or low. A number that is not among the figures must not appear."
)

SELLER_WORDING = briefs.Wording("Orders with own items", "Item revenue", "Item revenue per order")
FIGURE_WORDING = briefs.Wording(
    "Total orders", "Total revenue", "Average order value", "Date range: %s to %s", "Holdout RMSE: %s; MAE: %s"
)


def holdout_note(cutoff: dt.date = settings.TRAIN_END) -> str:
    """Which months test the forecast: those after the cutoff's month."""
    first = (cutoff.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
    return f"Months that test the forecast: {first:%Y-%m} up to {settings.HOLDOUT_END:%Y-%m}"


@dataclass
class Briefs:
    """The gathered lines of a set of briefs, their grouping keys and title."""

    gathered: DataFrame
    by: list[str]
    title: Column | None = None

    def stored(self, path: str) -> Briefs:
        """The same briefs with their lines computed once and kept at ``path``."""
        return Briefs(sinks.materialize(self.gathered, path), self.by, self.title)

    def texts(self) -> DataFrame:
        return briefs.analysis_context(self.gathered, self.by, [holdout_note()], self.title)

    def rules(self) -> DataFrame:
        return briefs.rule_recommendations(self.gathered, self.by)


FACT_COLUMNS = [STATE, "order_delivered_customer_date", "order_estimated_delivery_date"]


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row with its customer state, payment total, purchase month and delivery
    times, stored once so each brief section reads one pre-joined table instead of
    joining orders, customers and payments again."""
    def build() -> DataFrame:
        facts = revenue.order_revenue(
            inputs.orders_with_state(spark, data_dir), inputs.payments(spark, data_dir), FACT_COLUMNS
        )
        return sinks.materialize(facts, sinks.work_dir(spark, "order_facts"))

    return inputs.shared(spark, data_dir, "order_facts", build)


def order_briefs(
    spark: SparkSession, data_dir: str, by_state: bool = False, facts: DataFrame | None = None
) -> Briefs:
    """Marketplace brief, or one brief per customer state (the null state included).

    ``facts`` may pass an already stored :func:`order_facts` table.
    """
    by = [STATE] if by_state else []
    facts = order_facts(spark, data_dir) if facts is None else facts
    series = demand.monthly_series(facts.select("order_id", "month", *by), by)
    overview = revenue.business_overview(facts, by, with_span=True)
    recent = revenue.recent_revenue(revenue.revenue_by_month(facts, by), settings.HOLDOUT_END,
                                    settings.RECENT_MONTHS, by)
    forecast = fc.forecast_demand(series, by)

    sales = inputs.category_sales(spark, data_dir)
    pay_types = payments.order_type_totals(inputs.payments(spark, data_dir))
    rv = inputs.table(spark, data_dir, "order_reviews")
    if by_state:
        states = facts.select("order_id", STATE).dropDuplicates(["order_id"])
        sales = sales.join(states, "order_id", "left")
        pay_types = pay_types.join(states, "order_id", "left")
        rv = rv.join(states, "order_id", "left")
    top_cats = categories.top_categories(sales, settings.TOP_N, by)
    mix = payments.payment_mix(pay_types, settings.TOP_N, by)
    review = reviews.review_summary(rv, by)
    deliv = delivery.delivery_summary(delivery.delivery_facts(facts, by), by)

    bodies = [
        briefs.overview_lines(overview, by),
        briefs.recent_lines(recent, by),
        briefs.forecast_lines(forecast, by),
        briefs.ranked_lines(top_cats, by, briefs.CATEGORIES, "category", "item_revenue"),
        briefs.ranked_lines(mix, by, briefs.PAYMENTS, "payment_type", "payment_value"),
        briefs.satisfaction_lines(review, by),
        briefs.delivery_lines(deliv, by),
    ]
    if not by_state:
        top_states = customers.top_customer_states(facts, settings.TOP_N)
        bodies.append(briefs.ranked_lines(top_states, by, briefs.STATES, STATE, None))
    title = F.concat(F.lit(briefs.TITLE + ": customer state "), F.coalesce(F.col(STATE), F.lit("unknown"))) if by_state else None
    return Briefs(briefs.gather_lines(bodies, by), by, title)


def seller_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seller named in the seller table or in a stored reply."""
    return (
        inputs.table(spark, data_dir, "sellers").select(SELLER)
        .unionByName(inputs.table(spark, data_dir, "advice_replies").select(SELLER))
        .distinct()
    )


def seller_orders(spark: SparkSession, data_dir: str, items: DataFrame) -> DataFrame:
    """One row per (seller, order) holding the seller's items: its item revenue and the
    order's month, state and delivery facts (null when the order is missing), stored once."""
    per_order = items.groupBy(SELLER, "order_id").agg(money_sum(item_revenue_col()).alias("item_revenue"))
    one_row = inputs.orders_with_state(spark, data_dir).dropDuplicates(["order_id"]).select(
        "order_id", month_start("order_purchase_timestamp").alias("month"), "order_status",
        "order_purchase_timestamp", *FACT_COLUMNS,
    )
    return sinks.materialize(per_order.join(one_row, "order_id", "left"), sinks.work_dir(spark, "seller_orders"))


def seller_lines(
    spark: SparkSession, data_dir: str, wording: briefs.Wording, only: DataFrame | None = None
) -> list[DataFrame]:
    """Brief lines of every seller with items, from those items, the orders holding them,
    their payments, reviews, deliveries and customers' states. ``only`` (a table of seller
    ids) leaves the other sellers' items unread by the steps after the scan."""
    by = [SELLER]
    items, sales = inputs.table(spark, data_dir, "order_items"), inputs.category_sales(spark, data_dir)
    if only is not None:
        items, sales = (x.join(only.select(SELLER), SELLER, "left_semi") for x in (items, sales))
    so = seller_orders(spark, data_dir, items)
    members = so.select(SELLER, "order_id")
    dated = so.where(F.col("month").isNotNull())

    overview = so.groupBy(SELLER).agg(
        money_sum("item_revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    ).withColumn(
        "avg_order_value", money_average("total_revenue", "total_orders")
    )
    series = demand.monthly_series(dated.select(SELLER, "order_id", "month"), by)
    monthly = dated.groupBy(SELLER, "month").agg(money_sum("item_revenue").alias("revenue"))
    recent = revenue.recent_revenue(monthly, settings.HOLDOUT_END, settings.RECENT_MONTHS, by)
    forecast = fc.forecast_demand(series, by)
    top_cats = categories.top_categories(sales, settings.TOP_N, by)
    mix = payments.payment_mix(
        payments.order_type_totals(inputs.payments(spark, data_dir)).join(members, "order_id", "inner"),
        settings.TOP_N, by,
    )
    review = reviews.review_summary(inputs.table(spark, data_dir, "order_reviews").join(members, "order_id", "inner"), by)
    deliv = delivery.delivery_summary(delivery.delivery_facts(so.where(F.col("order_status").isNotNull()), by), by)
    state_orders = so.where(F.col(STATE).isNotNull()).groupBy(SELLER, STATE).agg(F.count(F.lit(1)).alias("orders"))
    top_states = top_n(state_orders, by, [F.desc("orders"), F.asc(STATE)], settings.TOP_N)

    return [
        briefs.overview_lines(overview, by, wording),
        briefs.recent_lines(recent, by),
        briefs.forecast_lines(forecast, by, wording),
        briefs.ranked_lines(top_cats, by, briefs.CATEGORIES, "category", "item_revenue"),
        briefs.ranked_lines(mix, by, briefs.PAYMENTS, "payment_type", "payment_value"),
        briefs.satisfaction_lines(review, by),
        briefs.delivery_lines(deliv, by),
        briefs.ranked_lines(top_states, by, briefs.STATES, STATE, None),
    ]


def seller_brief_parts(spark: SparkSession, data_dir: str, only: DataFrame | None = None) -> Briefs:
    """One brief per seller that has items, is in the seller table or has a stored reply;
    with ``only``, one per seller named there."""
    groups = seller_subjects(spark, data_dir) if only is None else only
    gathered = briefs.gather_lines(seller_lines(spark, data_dir, SELLER_WORDING, only), [SELLER], groups)
    title = F.concat(F.lit(briefs.TITLE + ": seller "), F.col(SELLER))
    return Briefs(gathered.where(F.col(SELLER).isNotNull()), [SELLER], title)


def with_prompt(texts: DataFrame) -> DataFrame:
    return briefs.recommendation_prompts(texts, INSTRUCTIONS)


# ------------------------------------------------------------------ queries


@inputs.query
def analysis_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marketplace brief as one text, also written as a text file."""
    texts = sinks.materialize(order_briefs(spark, data_dir).texts(), sinks.work_dir(spark, "briefs"))
    out = sinks.artifact_dir(spark, "analysis_context")
    sinks.text_sink(texts, "context", out)
    return texts.withColumn("path", F.lit(out))


@inputs.query
def analysis_context_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """One brief per customer state, from that state's orders, payments, items, reviews and
    deliveries, also written as text with one folder per state."""
    texts = sinks.materialize(order_briefs(spark, data_dir, by_state=True).texts(), sinks.work_dir(spark, "briefs"))
    sinks.text_sink(texts, "context", sinks.artifact_dir(spark, "analysis_context_by_state"), partition_by=[STATE])
    return texts


@inputs.query
def context_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bullet items of every titled section, pulled back out of the per-state briefs."""
    texts = sinks.materialize(order_briefs(spark, data_dir, by_state=True).texts(), sinks.work_dir(spark, "briefs"))
    titles = [briefs.SECTION_TITLES[s] for s in sorted(briefs.SECTION_TITLES)]
    return briefs.context_sections(texts, titles, [STATE])


@inputs.query
def recommendation_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instructions plus brief, for the marketplace and for every customer state."""
    market = with_prompt(order_briefs(spark, data_dir).texts()).select(
        F.lit("marketplace").alias("scope"), F.lit(None).cast("string").alias(STATE), "prompt"
    )
    states = with_prompt(order_briefs(spark, data_dir, by_state=True).texts()).select(
        F.lit("state").alias("scope"), STATE, "prompt"
    )
    return market.unionByName(states)


@inputs.query
def parse_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated recommendation items of every stored reply."""
    return replies.parse_recommendations(inputs.table(spark, data_dir, "advice_replies"))


@inputs.query
def reply_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse status, kept items and qualification of every stored reply."""
    return replies.reply_outcomes(inputs.table(spark, data_dir, "advice_replies"))


@inputs.query
def resolve_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: the first qualifying reply or the rule fallback, with provenance."""
    resolved = replies.resolve_recommendations(inputs.table(spark, data_dir, "advice_replies"), seller_subjects(spark, data_dir))
    return resolved.select(
        SELLER, "outcome", "model_used", "reply_id",
        F.coalesce(F.size("chosen_items"), F.lit(len(briefs.RULES))).cast("int").alias("items"),
    )


@inputs.query
def rule_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rule-based recommendations for the marketplace, quoting its figures."""
    return order_briefs(spark, data_dir).rules().orderBy("position")


@inputs.query
def recommendation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole marketplace recommendation job: brief, prompt, rules (no stored reply is
    addressed to the whole marketplace), and one JSON record written."""
    parts = order_briefs(spark, data_dir).stored(sinks.work_dir(spark, "brief_lines"))
    ordered = parts.rules().agg(
        F.array_sort(F.collect_list(F.struct("position", "theme", "priority", "action", "rationale"))).alias("_rules")
    )
    record = combine_single_rows(with_prompt(parts.texts()).select("prompt"), ordered)
    items = record.select("prompt", F.inline("_rules")).select(
        F.col("position").cast("int"), "theme", "priority", "action", "rationale",
        F.lit(settings.NOT_CALLED_TAG).alias("model_used"), "prompt",
    )
    stored = sinks.materialize(items, sinks.work_dir(spark, "recommendation_items"))
    record = stored.agg(
        F.first("model_used").alias("model_used"),
        F.first("prompt").alias("prompt"),
        replies.item_list().alias("recommendations"),
    )
    sinks.json_sink(record, sinks.artifact_dir(spark, "recommendations"))
    return stored.orderBy("position")


@inputs.query
def seller_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One brief and prompt per seller, with its stored replies in attempt order."""
    texts = with_prompt(seller_brief_parts(spark, data_dir).texts())
    stored = inputs.table(spark, data_dir, "advice_replies").groupBy(SELLER).agg(
        F.array_sort(F.collect_list(F.struct("attempt", "reply_id", "model", "received_at", "content"))).alias("replies")
    )
    return texts.join(stored, SELLER, "left").select(
        SELLER, "context", "prompt", F.coalesce(F.size("replies"), F.lit(0)).cast("int").alias("reply_count"), "replies"
    )


@inputs.query
def seller_brief_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every figure of every seller's brief as a row: section, position in it and item."""
    gathered = briefs.gather_lines(seller_lines(spark, data_dir, FIGURE_WORDING), [SELLER])
    return briefs.brief_figures(gathered, [SELLER])


@inputs.query
def seller_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final items per seller (chosen reply or rules) with provenance, and one JSON record
    per seller written."""
    resolved = replies.resolve_recommendations(inputs.table(spark, data_dir, "advice_replies"), seller_subjects(spark, data_dir))
    resolved = sinks.materialize(resolved, sinks.work_dir(spark, "resolved_replies"))
    unanswered = resolved.where(F.col("chosen_items").isNull()).select(SELLER)
    rules = seller_brief_parts(spark, data_dir, unanswered).rules()
    items = replies.final_items(resolved, rules, [SELLER]).select(
        SELLER, "position", "source", "action", "rationale", "priority", "model_used"
    )
    stored = sinks.materialize(items, sinks.work_dir(spark, "seller_recommendation_items"))
    records = stored.groupBy(SELLER).agg(
        F.first("model_used").alias("model_used"), replies.item_list().alias("recommendations")
    )
    sinks.json_sink(records, sinks.artifact_dir(spark, "seller_recommendations"), single_file=False)
    return stored
