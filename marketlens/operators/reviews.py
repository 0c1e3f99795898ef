"""Customer satisfaction from reviews: count, mean score and share of low scores."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import half_even
from marketlens.operators.grouping import Keys, grouped_agg, keys

LOW_SCORE = 2


def review_summary(reviews: DataFrame, by: Keys = (), rounded: bool = True) -> DataFrame:
    """Per group: distinct reviews, mean non-null score, share of rows scored 1-2.

    The share's denominator is every row, so a null score counts there only. Groups with
    no rows are absent; without keys an empty input gives no row.
    """
    by = keys(by)
    agg = grouped_agg(
        reviews,
        by,
        F.count_distinct("review_id").alias("review_count"),
        F.avg(F.col("review_score").cast("double")).alias("_avg"),
        F.count_if(F.col("review_score") <= LOW_SCORE).alias("_low"),
        F.count(F.lit(1)).alias("_rows"),
    ).where(F.col("_rows") > 0)
    avg = half_even("_avg", 2) if rounded else F.col("_avg")
    share = F.col("_low") / F.col("_rows")
    share = half_even(share, 4) if rounded else share.cast("double")
    return agg.select(*by, "review_count", avg.alias("avg_review_score"), share.alias("low_score_share"))


def scored_reviews(reviews: DataFrame) -> DataFrame:
    """One row per review of an order that has a score; repeated rows are copies."""
    return reviews.where(F.col("review_score").isNotNull()).dropDuplicates(["review_id", "order_id"])


# Letters of any script; what \\w has beyond letters is told apart by str.isalpha.
_WORD = re.compile(r"[^\W\d_]+")


def plain_words(text: str | None) -> set[str]:
    """The different words of a text in lower case and without accents, however its letters
    are composed."""
    decomposed = unicodedata.normalize("NFD", (text or "").lower())
    plain = decomposed if decomposed.isascii() else "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    )
    found = set(_WORD.findall(plain))
    odd = {w for w in found if not w.isalpha()}
    return found - odd | {part for w in odd for part in "".join(c if c.isalpha() else " " for c in w).split()}


def review_words(title: pd.Series, message: pd.Series) -> pd.Series:
    """The different words of each review's title and message."""
    return pd.Series([list(plain_words(a) | plain_words(b)) for a, b in zip(title, message)])


def complaint_words(reviews: DataFrame) -> DataFrame:
    """How much more typical every word is of complaints (scores of 1 or 2) than of other reviews.

    ``log_odds`` compares the odds that a complaint and that another review contains the word,
    with half a review added to each count; positive words are typical of complaints. Words
    are compared in lower case and without accents, and count once per review. Reviews
    without text count in the totals.
    """
    low = (F.col("review_score") <= LOW_SCORE).alias("_low")
    texts = scored_reviews(reviews).select("review_comment_title", "review_comment_message", low)
    sizes = texts.agg(F.count_if("_low").alias("_c"), F.count_if(~F.col("_low")).alias("_o"))
    found = F.pandas_udf(review_words, "array<string>")
    written = texts.where("review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL")
    words = (
        written.select(F.explode(found("review_comment_title", "review_comment_message")).alias("word"), "_low")
        .groupBy("word")
        .agg(F.count_if("_low").alias("complaints"), F.count_if(~F.col("_low")).alias("others"))
    )

    def log_odds(count: str, total: str):
        return F.log((F.col(count) + 0.5) / (sizes.select(total).scalar() - F.col(count) + 0.5))

    return words.withColumn("log_odds", log_odds("complaints", "_c") - log_odds("others", "_o"))
