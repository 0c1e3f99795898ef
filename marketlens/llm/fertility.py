"""Quality rules on words and lines, and on how a public vocabulary splits the text."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.pieces import encoder
from marketlens.llm.text import map_texts
from marketlens.session import ensure_rdd_checkpoint_dir

SYMBOLS = re.compile(r"[#*$%&|<>]+")
#: How far outside the quartiles of similar texts a text's measures may lie, in quartile ranges:
#: the usual limit for outliers.
FENCE = 1.5
#: Texts are similar if they share language and the power of two below their number of tokens, as
#: short texts vary more. With fewer than so many, all texts of the language are taken.
FEWEST = 20


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words that lie in a window of `size` words found twice or more, first ones included."""
    if len(words) <= size:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    # Windows get numbers of their own by pairing: equal numbers mean equal words.
    windows = ids
    for k in range(1, size):
        pair = windows[: len(ids) - k] * len(ids) + ids[k:]
        windows = np.unique(pair, return_inverse=True)[1]
    often = np.bincount(windows)[windows] > 1
    if not often.any():
        return 0
    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, np.flatnonzero(often), 1)
    np.add.at(edges, np.flatnonzero(often) + size, -1)
    return int((edges.cumsum() > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word in them that equal an earlier line."""
    lines = Counter(text.encode().split(b"\n"))
    return sum(n - 1 for line, n in lines.items() if n > 1 and line.split())


def entropy(ids: np.ndarray) -> float:
    """Bits per token, as a share of the most that so many tokens can have, 8 at most."""
    if len(ids) < 2:
        return 1.0
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    return float(-(share * np.log2(share)).sum() / min(np.log2(len(ids)), 8))


def text_measures(docs: DataFrame, path: str, text: str = "text", carry=("doc_id",)) -> DataFrame:
    """Counts of words, symbols and repeats, and the fertility of every text's tokens.

    Words are runs without ASCII white space. Null texts have none.
    """

    def run(texts: list[str | None]) -> list[list]:
        own = encoder(path)
        rows = []
        for value in texts:
            value = value or ""
            words = value.encode().split()
            ids = own.encode(value)[0]
            rows.append(
                (
                    len(words),
                    len(b"".join(words).decode()),
                    sum(map(len, SYMBOLS.findall(value))),
                    repeated_lines(value),
                    repeated_words(words),
                    len(ids),
                    len(value) / max(1, len(ids)),
                    float(own.is_byte[ids].mean()) if len(ids) else 0.0,
                    entropy(ids),
                )
            )
        return [list(column) for column in zip(*rows, strict=True)]

    fields = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        "n_tokens long, chars_per_token double, byte_share double, entropy double"
    )
    return map_texts(docs, run, fields, text, carry)


def quality_rules(docs: DataFrame, path: str, text: str = "text", lang: str = "lang") -> DataFrame:
    """Measures of every text, base_failed and kept.

    base_failed: under 10 words, or over a fifth of the words in repeated 5-word windows. The
    rest is kept if, for its language and length, its tokens vary enough, few are single bytes,
    and its characters per token are usual. All limits come from the texts themselves, as a
    vocabulary splits some scripts into words and others into letters or bytes. Texts with equal
    measures count once, so copies don't narrow them. Rows without a language form one group.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    named = docs.select("doc_id", F.col(text).alias("text"), F.coalesce(lang, F.lit("")).alias("language"))
    found = text_measures(named, path, carry=("doc_id", "language"))
    found = found.withColumn(
        "base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    )
    tokens = F.greatest("n_tokens", F.lit(1))
    found = found.withColumn("size", F.floor(F.log2(tokens))).checkpoint()
    measures = ("chars_per_token", "entropy", "byte_share")
    quarters = [F.percentile_approx(m, [0.25, 0.75], 1000).alias(m) for m in measures]
    bands = (
        found.where("not base_failed")
        .select("language", "size", "n_tokens", *measures)
        .distinct()
        .rollup("language", "size")
        .agg(F.count("*").alias("texts"), F.struct(*quarters).alias("own"))
    )
    whole = F.max(F.when(F.col("size").isNull(), F.col("own"))).over(Window.partitionBy("language"))
    chosen = F.when(F.col("texts") >= FEWEST, F.col("own")).otherwise(whole)
    bands = bands.select("language", "size", chosen.alias("quarters")).where("size is not null")
    low, high = ({m: F.col("quarters")[m][i] for m in measures} for i in range(2))
    reach = {m: FENCE * (high[m] - low[m]) for m in measures}
    least = {m: low[m] - reach[m] for m in measures}
    most = {m: high[m] + reach[m] for m in measures}
    kept = (
        ~F.col("base_failed")
        & F.col("chars_per_token").between(least["chars_per_token"], most["chars_per_token"])
        & (F.col("entropy") >= least["entropy"])
        # One token more or less never decides.
        & (F.col("byte_share") <= most["byte_share"] + 1 / tokens)
    )
    return (
        found.join(bands, ["language", "size"], "left")
        .withColumn("kept", kept)
        .drop("language", "size", "quarters")
    )
