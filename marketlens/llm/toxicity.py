"""Toxicity scores: boosted trees over dense measures of a text, calibrated to probabilities."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log1p

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import ensure_rdd_checkpoint_dir

#: Most labelled texts that a model is fitted on; scores cover all texts.
SAMPLE_ROWS = 20_000
#: A term enters the lexicon if this share of the toxic texts (and three at least) have it, and
#: nine in ten texts with it are toxic.
LEAST_SHARE, LEAST_PURITY = 0.01, 0.9
#: Letters of a word's beginning that count as a term of their own, for inflected words.
STEM = 5
#: Words within this distance of a word for the reader count as aimed at them.
NEAR = 5

#: How English, German, French and Spanish address the reader.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine deinen deiner ihr euch euer "
    "tu toi te ton ta tes vous votre vos tú ti usted ustedes vosotros tus".split()
)
WORD = re.compile(r"[^\W\d_]+")
SHOUT = re.compile(r"[!?]+")
SYMBOL = re.compile(r"[^\w\s.,;:!?'\"()-]")
#: Letters around digits or symbols, as in id1ot or st*pid.
OBFUSCATED = re.compile(r"[^\W\d_]+[*@$#0-9]+[^\W\d_]+")


def measures(text: str | None, lexicon: frozenset[str]) -> list[float]:
    """Rates of lexicon terms, address, capitals, punctuation and obfuscation in a text."""
    text = text or ""
    words = WORD.findall(text)
    low = [w.lower() for w in words]
    marked = [w in lexicon or w[:STEM] + "*" in lexicon for w in low]
    hits = np.flatnonzero(marked)
    you = np.flatnonzero([w in SECOND_PERSON for w in low])
    aimed = 0
    if len(hits) and len(you):
        after = np.searchsorted(you, hits)
        left = hits - you[np.maximum(after - 1, 0)]
        right = you[np.minimum(after, len(you) - 1)] - hits
        aimed = int((np.minimum(np.abs(left), np.abs(right)) <= NEAR).sum())
    n, chars = max(1, len(words)), max(1, len(text))
    return [
        len(hits) / n,
        log1p(len(hits)),
        float(len({low[i] for i in hits})),
        aimed / n,
        len(you) / n,
        sum(map(str.isupper, words)) / n,
        sum(map(len, SHOUT.findall(text))) / chars,
        len(SYMBOL.findall(text)) / chars,
        len(OBFUSCATED.findall(text)) / n,
        log1p(len(words)),
    ]


def learn_lexicon(texts: DataFrame, text: str = "text", label: str = "toxic") -> frozenset[str]:
    """Words and word beginnings that mark toxic texts. Texts with a term count once.

    A text has few terms and each needs a share of the toxic texts, which bounds the lexicon.
    """
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))
    stems = F.transform(
        F.filter(words, lambda w: F.length(w) > STEM),
        lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")),
    )
    terms = F.explode(F.array_distinct(F.concat(words, stems)))
    toxic = texts.where(F.col(label) == 1).count()
    counts = texts.select(terms.alias("term"), F.col(label).alias("label")).groupBy("term")
    counts = counts.agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    least = max(3, LEAST_SHARE * toxic)
    chosen = (F.col("toxic") >= least) & (F.col("toxic") >= LEAST_PURITY * F.col("all"))
    return frozenset(r.term for r in counts.where(chosen & (F.col("term") != "")).collect())


@dataclass
class ToxicityModel:
    """What a text's toxicity is computed from; without trees every text scores `base`."""

    lexicon: frozenset[str]
    base: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """The same rows and columns with a score from 0 to 1, higher for likelier toxic texts."""
        if self.trees is None:
            return docs.withColumn(score, F.lit(self.base))
        vectors = docs.withColumn("_features", _features(self.lexicon)(F.col(text)))
        scored = self.calibration.transform(_raw(self.trees, vectors))
        bounded = F.least(F.greatest("_score", F.lit(0.0)), F.lit(1.0))
        # Texts on one step of the calibration keep their order.
        tied = 1 / (1 + F.exp(-F.col("_raw")))
        own = ["_features", "_margins", "_shares", "_class", "_raw", "_score"]
        return scored.withColumn(score, 0.998 * bounded + 0.002 * tied).drop(*own)


def _features(lexicon: frozenset[str]) -> Callable[[Column], Column]:
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([measures(t, lexicon) for t in texts], dtype=object)

    return lambda text: array_to_vector(measured(text))


def _raw(trees: GBTClassificationModel, vectors: DataFrame) -> DataFrame:
    return trees.transform(vectors).withColumn("_raw", vector_to_array("_margins")[1])


def fit(labelled: DataFrame, text: str = "text", label: str = "toxic") -> ToxicityModel:
    """A model from labelled texts (0 or 1; others are left out). Three quarters, chosen by hash,
    grow the trees and the rest calibrate them. With one class only there is nothing to learn,
    and every text scores the share of toxic ones (0 without rows)."""
    ensure_rdd_checkpoint_dir(labelled.sparkSession)
    known = labelled.where(F.col(label).isin(0, 1)).select(
        F.coalesce(text, F.lit("")).alias("text"), F.col(label).cast("int").alias("label")
    )
    known = known.withColumn("hash", F.xxhash64("text"))
    # Spread by hash, as a few files may hold most of the labelled texts.
    parts = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample = known.repartition(parts, "hash").checkpoint()
    # Trees see each half of the sample through the other half's lexicon, as new texts are seen.
    halves = [sample.where(F.pmod(F.shiftright("hash", 8), F.lit(2)) == k) for k in (0, 1)]
    lexicons = [learn_lexicon(half, "text", "label") for half in reversed(halves)]
    held = (F.pmod("hash", F.lit(4)) == 0).alias("held")
    vectors = reduce(
        DataFrame.union,
        (
            half.select("label", held, _features(lexicon)("text").alias("_features"))
            for half, lexicon in zip(halves, lexicons, strict=True)
        ),
    ).checkpoint()
    lexicon = learn_lexicon(sample, "text", "label")
    rows = {(r.held, r.label): r["count"] for r in vectors.groupBy("held", "label").count().collect()}
    toxic = sum(n for (_, y), n in rows.items() if y == 1)
    if not all(rows.get((False, y)) for y in (0, 1)):
        return ToxicityModel(lexicon, toxic / max(1, sum(rows.values())))
    # A small sample may hold no toxic text back; then all of it calibrates.
    held = vectors.where("held") if rows.get((True, 1)) and rows.get((True, 0)) else vectors
    boosting = GBTClassifier(
        featuresCol="_features", labelCol="label", predictionCol="_class",
        maxDepth=3, maxIter=15, stepSize=0.3, maxBins=64, seed=1,
    )
    boosting.setRawPredictionCol("_margins").setProbabilityCol("_shares")
    trees = boosting.fit(vectors.where("not held"))
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="_score")
    return ToxicityModel(lexicon, 0.0, trees, calibration.fit(_raw(trees, held)))


def fit_on(docs: DataFrame, labels: DataFrame, text: str = "text") -> ToxicityModel:
    """A model from the documents that `labels` (doc_id, toxic) names. At most SAMPLE_ROWS of
    its rows are joined, chosen by hash, so that side is small enough to broadcast."""
    chosen = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = chosen.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic").limit(SAMPLE_ROWS)
    return fit(docs.select("doc_id", text).join(F.broadcast(chosen), "doc_id"), text)
