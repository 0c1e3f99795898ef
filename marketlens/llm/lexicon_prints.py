"""I-Match fingerprints: hashes of the terms that texts share with subsets of a lexicon."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import slices

#: The lexicon holds terms that this share of all documents has, at least and at most. A document
#: has few distinct terms, so the lower share bounds the lexicon whatever the corpus holds.
RAREST, COMMONEST = 0.002, 0.1
#: Documents counted together before their terms are added up.
BLOCK = 8192
#: Each subset keeps one lexicon term in KEEP[i]; COPIES subsets are drawn for each such share.
KEEP, COPIES = (4, 16, 64, 256, 1024), 16
EMPTY = "...."
#: Hex digits of the part that hashes the whole lexicon.
WHOLE = 16
#: The lexicon doesn't speak for texts with fewer of its terms, or with a smaller share of terms in
#: it, as in languages that are rare in the corpus. Their own terms are compared instead.
FEWEST, LEAST_SHARE = 16, 0.25
_MIX = np.uint64(0x9E3779B97F4A7C15)


def terms(text: str) -> list[bytes]:
    return text.lower().encode().split()


def document_shares(docs: DataFrame, text: str = "text") -> DataFrame:
    """Terms and the share of documents that have them, from RAREST up: term, share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, size = Counter(), 0
        for batch in batches:
            for rows in slices(batch, text):
                for value in rows.column(text).to_pylist():
                    counts.update(set(terms(value or "")))
                    size += 1
                    if size == BLOCK:
                        yield report(counts, size)
                        counts, size = Counter(), 0
        if size:
            yield report(counts, size)

    def report(counts: Counter, size: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([*counts, b""], pa.binary()), pa.array([*counts.values(), size])],
            names=["term", "documents"],
        )

    counted = docs.select(text).mapInArrow(run, "term binary, documents long")
    counted = counted.groupBy("term").agg(F.sum("documents").alias("documents"))
    # The empty term, which no text has, stands for the number of documents.
    total = F.max(F.when(F.length("term") == 0, F.col("documents")))
    counted = counted.checkpoint()
    n = counted.agg(total).first()[0] or 1
    share = (F.col("documents") / n).alias("share")
    return counted.where((F.length("term") > 0) & (F.col("documents") >= RAREST * n)).select("term", share)


class Lexicon:
    """Terms within the band, with a hash and the drawn subsets of each."""

    def __init__(self, words: list[bytes]) -> None:
        self._number = {w: i for i, w in enumerate(sorted(words))}
        self._hash = np.array([xxhash.xxh64_intdigest(w) for w in sorted(words)], np.uint64)
        self._in = _drawn(self._hash)

    # Neighbours are compared in turn, so a text often comes again at once.
    @lru_cache(maxsize=2)
    def print(self, text: str | None) -> str:
        """The fingerprint of a text: WHOLE hex digits for all terms, a mark, and four digits for
        each subset of the lexicon and then for each subset of all terms.

        Each part hashes the distinct terms that text and subset share; EMPTY stands for none.
        The first part hashes the lexicon's terms only, unless the mark is 1: the text has too
        few of them.
        """
        found = set(terms(text or ""))
        numbers = sorted({n for n in map(self._number.get, found) if n is not None})
        others = [xxhash.xxh64_intdigest(w) for w in found if w not in self._number]
        rest = np.array(others, np.uint64)
        few = len(numbers) < max(FEWEST, LEAST_SHARE * len(found))
        hashes = self._hash[numbers]
        whole = hashes.sum(dtype=np.uint64, keepdims=True)
        if few:
            whole += rest.sum(dtype=np.uint64)
        # Sums don't depend on order and tell apart sets as well as a hash of their list.
        sums, some = _sums(hashes, self._in[numbers])
        more, any_more = _sums(rest, _drawn(rest))
        parts = _parts(sums, some) + _parts(sums + more, some | any_more)
        return f"{_mixed(whole)[0]:016x}{few:d}{parts}"


def _drawn(hashes: np.ndarray) -> np.ndarray:
    """Which subsets hold the terms with these hashes."""
    draws = np.repeat(np.array(KEEP, np.uint64), COPIES)
    seeds = np.arange(1, len(draws) + 1, dtype=np.uint64) * _MIX
    # Shares are powers of two.
    return _mixed(hashes[:, None] ^ seeds) & (draws - np.uint64(1)) == 0


def _sums(hashes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the hashes in every subset, and whether it has any."""
    return np.where(chosen, hashes[:, None], np.uint64(0)).sum(0, dtype=np.uint64), chosen.any(0)


def _parts(sums: np.ndarray, some: np.ndarray) -> str:
    parts = (_mixed(sums) >> np.uint64(48)).tolist()
    return "".join([f"{p:04x}" if s else EMPTY for p, s in zip(parts, some.tolist())])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * _MIX
    return x ^ x >> np.uint64(29)


def likeness(a: str, b: str) -> float:
    """How alike two fingerprints are, from 0 to 1.

    1 if the parts for all terms agree. Otherwise, by the lexicon's subsets or, if either text has
    few of its terms, by those of all terms: the share of agreeing subsets among those
    with terms of either text, for the share of kept terms where it is largest; shares that
    leave terms in under a quarter of their subsets don't count.
    """
    if a[:WHOLE] == b[:WHOLE]:
        return 1.0
    best = 0.0
    size = 4 * COPIES * len(KEEP)
    start = WHOLE + 1 + size * ("1" in (a[WHOLE], b[WHOLE]))
    for at in range(start, start + size, 4 * COPIES):
        pairs = [(a[i : i + 4], b[i : i + 4]) for i in range(at, at + 4 * COPIES, 4)]
        some = [x == y for x, y in pairs if x != EMPTY or y != EMPTY]
        if len(some) >= COPIES // 4:
            best = max(best, sum(some) / len(some))
    return best


def build_lexicon(docs: DataFrame, text: str = "text") -> Lexicon:
    """The lexicon of a corpus: at most (distinct terms per document) / RAREST terms."""
    chosen = document_shares(docs, text).where(F.col("share") <= COMMONEST)
    return Lexicon([bytes(r.term) for r in chosen.select("term").collect()])


def with_next(
    docs: DataFrame,
    function: Callable[[str, str], tuple],
    fields: str,
    text: str = "text",
) -> DataFrame:
    """`function(own text, next text)` for every document, in descending doc_id order.

    After the last document comes the first; null texts are empty. Rows without a doc_id come
    last. Each task gets a range of doc_ids and a copy of the first document of the range after
    it, so texts are shuffled once.
    """
    spark = docs.sparkSession
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    keyed = docs.select("doc_id", F.coalesce(text, F.lit("")).alias("text"), key.alias("key"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    quantiles = [i / parts for i in range(1, parts)]
    keys = docs.select(key.alias("key"))
    edges = sorted(set(keys.approxQuantile("key", quantiles, 0.1 / parts))) if parts > 1 else []
    # Doubles round large keys, which moves an edge but never splits equal keys.
    bounds = F.array(*map(F.lit, edges)).cast("array<double>")
    part = F.size(F.filter(bounds, lambda e: e < F.col("key").cast("double")))
    firsts = keys.groupBy(part.alias("part")).agg(F.max("key").alias("key")).orderBy("part").collect()
    # The first document of each range also ends the range above it; the very first ends the last.
    above = {r.key: firsts[(i + 1) % len(firsts)].part for i, r in enumerate(firsts)}
    copies = spark.createDataFrame(list(above.items()), "key long, extra int")
    own = F.struct(part.alias("part"), F.lit(False).alias("copied"))
    copy = F.struct(F.col("extra").alias("part"), F.lit(True).alias("copied"))
    places = F.when(F.col("extra").isNull(), F.array(own)).otherwise(F.array(own, copy))
    placed = keyed.join(F.broadcast(copies), "key", "left").select(
        "doc_id", "text", "key", F.inline(places)
    )
    order = ["part", "copied", F.desc("key"), F.xxhash64("text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for rows in slices(batch, "text"):
                done = []
                for row in rows.to_pylist():
                    if last and not last["copied"]:
                        done.append((last["doc_id"], *function(last["text"], row["text"])))
                    last = row
                if done:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names)

    names = ["doc_id", *(f.split()[0] for f in fields.split(","))]
    placed = placed.repartitionById(max(1, parts), "part").sortWithinPartitions(*order)
    return placed.mapInArrow(run, f"doc_id long, {fields}")
