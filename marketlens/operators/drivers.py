"""Logistic models over orders: which will arrive late, and what drives low review scores.

Models are fitted with Spark ML, which sums gradients over the partitions, so no rows are
sampled or gathered. Facts are plain columns; categories and states become 0/1 factors.
The joined facts are stored once in the session's checkpoint folder: counting, fitting and
scoring each read them, and would otherwise join all tables again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import elapsed_days
from marketlens.operators.delivery import delivery_facts
from marketlens.operators.geo import great_circle_km
from marketlens.operators.reviews import LOW_SCORE, scored_reviews
from marketlens.sources import sinks

# ------------------------------------------------------------------ late deliveries

#: What is known about an order when it is placed.
PURCHASE_FACTS = ("promise", "short_promise", "distance", "near", "freight", "weight", "parcels", "weekend", "rush")


def purchase_facts(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Facts about every order as known at its purchase: ``PURCHASE_FACTS`` and ``state``.

    ``orders`` has one row per order id with ``customer_state``, ``buyer_lat`` and
    ``buyer_lng``; ``items`` carry ``seller_lat``, ``seller_lng`` and ``product_weight_g``.
    Status, approval, handover and delivery are never read. Unknown facts are 0.
    """
    parcels = items.groupBy("order_id").agg(
        F.max(F.struct("seller_lat", "seller_lng")).alias("_from"),
        F.sum("freight_value").alias("_freight"),
        F.sum("product_weight_g").alias("_weight"),
        F.size(F.collect_set("seller_id")).alias("_sellers"),
    )
    km = great_circle_km(F.col("_from.seller_lat"), F.col("_from.seller_lng"), F.col("buyer_lat"), F.col("buyer_lng"))
    days = F.greatest(elapsed_days("order_purchase_timestamp", "order_estimated_delivery_date"), F.lit(0.5))
    bought = F.col("order_purchase_timestamp")
    facts = {
        "promise": F.log(days),
        "short_promise": 1 / days,
        "distance": F.log1p(km),
        "near": (km < 100).cast("double"),
        "freight": F.log1p("_freight"),
        "weight": F.log1p(F.col("_weight").cast("double")),
        "parcels": F.col("_sellers").cast("double"),
        "weekend": F.dayofweek(bought).isin(1, 6, 7).cast("double"),
        "rush": F.month(bought).isin(11, 12).cast("double"),
    }
    known = {name: F.coalesce(column, F.lit(0.0)) for name, column in facts.items()}
    return orders.join(parcels, "order_id", "left").withColumns(known).withColumn(
        "state", F.array(F.coalesce("customer_state", F.lit("unknown")))
    )


def known_outcomes(orders: DataFrame, day: dt.date) -> DataFrame:
    """Orders whose delivery was due and done before ``day``, with ``late`` as 0 or 1.

    Orders due later are left out even if they have arrived: among those, only early ones
    could be known.
    """
    start = F.lit(day).cast("timestamp_ntz")
    due, done = F.col("order_estimated_delivery_date") < start, F.col("order_delivered_customer_date") < start
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return orders.where((F.col("order_purchase_timestamp") < start) & due & done).withColumn("late", late.cast("double"))


def late_delivery_risk(facts: DataFrame, since: dt.date) -> DataFrame:
    """Probability of a late delivery for every order purchased on or after ``since``.

    The model learns from all orders whose outcome was known by then. Returns order_id,
    late_risk and is_late (null without a delivery time). Without any known outcome, or when
    all were alike, every order gets the same risk: (late + 1) / (known + 2).
    """
    times = ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date")
    facts = _stored(facts.select("order_id", *times, *PURCHASE_FACTS, "state"), "purchase_facts")
    past = known_outcomes(facts, since)
    late, known = past.agg(F.sum("late"), F.count(F.lit(1))).first()
    new = facts.where(F.col("order_purchase_timestamp") >= F.lit(since).cast("timestamp_ntz"))
    is_late = F.when(
        F.col("order_delivered_customer_date").isNotNull(),
        F.coalesce(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), F.lit(False)),
    ).alias("is_late")
    if not late or late == known:
        return new.select("order_id", F.lit(((late or 0) + 1) / (known + 2)).alias("late_risk"), is_late)
    states, model = _fit(past, "state", PURCHASE_FACTS, "late", known, precision=1e-6)
    # As an expression the model needs no vectors: scores are computed where the facts are.
    weights = [float(w) for w in model.coefficients.toArray()]
    by_state = F.create_map(*(F.lit(x) for pair in zip(states.vocabulary, weights[len(PURCHASE_FACTS) :]) for x in pair))
    terms = [F.lit(w) * F.col(fact) for fact, w in zip(PURCHASE_FACTS, weights)]
    log_odds = sum(terms, F.lit(float(model.intercept))) + F.coalesce(F.try_element_at(by_state, F.col("state")[0]), F.lit(0.0))
    return new.select("order_id", (1 / (1 + F.exp(-log_odds))).alias("late_risk"), is_late)


# ------------------------------------------------------------------ low review scores


def low_score_drivers(reviews: DataFrame, orders: DataFrame, categories: DataFrame) -> DataFrame:
    """How much lateness, delivery time, category and state each multiply the odds of a low score.

    ``orders`` has one row per order id with ``customer_state``, ``categories`` one per order
    and category. Counted are scored reviews of delivered orders. The model is a logistic
    regression with half the sum of squared coefficients as penalty. Returns factor,
    odds_ratio and reviews (where the factor isn't 0); no rows if no score or every score is low.
    """
    named = categories.groupBy("order_id").agg(F.collect_set("category").alias("_categories"))
    delivered = delivery_facts(orders, ["customer_state"]).join(named, "order_id", "left")
    state = F.concat(F.lit("state:"), "customer_state")
    labels = F.transform(F.coalesce("_categories", F.array().cast("array<string>")), lambda c: F.concat(F.lit("category:"), c))
    rows = scored_reviews(reviews).join(delivered, "order_id").select(
        (F.col("review_score") <= LOW_SCORE).cast("double").alias("low"),
        F.col("is_late").cast("double").alias("late"),
        "delivery_days",
        F.array_compact(F.concat(labels, F.array(state))).alias("named"),
    )
    rows = _stored(rows, "score_factors")
    measures = ("late", "delivery_days")
    low, known, *used = rows.agg(F.sum("low"), F.count(F.lit(1)), *(F.count_if(F.col(m) != 0) for m in measures)).first()
    if not low or low == known:
        return reviews.sparkSession.createDataFrame([], "factor string, odds_ratio double, reviews long")
    factors, model = _fit(rows, "named", measures, "low", known)
    counts = rows.select(F.explode("named").alias("factor")).groupBy("factor").agg(F.count(F.lit(1)).alias("reviews"))
    # One row per factor: the taxonomy and the country's states bound them.
    ratios = [(name, float(value)) for name, value in zip([*measures, *factors.vocabulary], model.coefficients.toArray())]
    ratios = reviews.sparkSession.createDataFrame(ratios, "factor string, _coefficient double")
    numbers = reviews.sparkSession.createDataFrame(list(zip(measures, used)), "factor string, reviews long")
    return ratios.join(counts.union(numbers), "factor").select("factor", F.exp("_coefficient").alias("odds_ratio"), "reviews")


# ------------------------------------------------------------------ fitting


def _stored(rows: DataFrame, label: str) -> DataFrame:
    return sinks.materialize(rows, sinks.work_dir(rows.sparkSession, label))


def _vectors(rows: DataFrame, names: CountVectorizerModel, measures: tuple[str, ...]) -> DataFrame:
    return VectorAssembler(inputCols=[*measures, "_named"], outputCol="features").transform(names.transform(rows))


def _fit(
    table: DataFrame, named: str, measures: tuple[str, ...], label: str, rows: int, precision: float = 1e-10
) -> tuple[CountVectorizerModel, LogisticRegressionModel]:
    """The names found in the ``named`` arrays, and a model of ``label`` over the measures and a
    0/1 factor per name. It minimises the summed loss plus half the sum of squared coefficients."""
    # Categories and states: their taxonomies bound the list.
    found = sorted(r[0] for r in table.select(F.explode(named)).distinct().collect())
    names = CountVectorizerModel.from_vocabulary(found, inputCol=named, outputCol="_named")
    names.setBinary(True)
    # Spark averages the loss over the rows, so the penalty shrinks with them.
    learner = LogisticRegression(
        labelCol=label, regParam=1 / rows, standardization=False, maxIter=500, tol=precision
    )
    return names, learner.fit(_vectors(table, names, measures).select(label, "features"))
