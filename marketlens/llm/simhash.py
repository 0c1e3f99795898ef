"""Near-duplicate texts by 64-bit SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.text import map_texts
from marketlens.session import ensure_rdd_checkpoint_dir

SEED = 42
#: Fingerprints per tile: a pair of tiles is compared as one matrix.
TILE = 1024


def fingerprint(text: str | None, size: int = 3) -> int:
    """The SimHash of a text: a bit is set if over half of its shingles' hashes have it.

    Shingles are `size` neighbouring words, A-Z in lower case, joined by spaces and counted as
    often as they occur; a shorter text is one shingle. Without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    edges = np.cumsum([0, *map(len, words)]) + np.arange(len(words) + 1)
    starts = edges[: max(1, len(words) - size + 1)].tolist()
    ends = (edges[min(size, len(words)) :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes), bitorder="little"), "little")


def fingerprints(docs: DataFrame, size: int = 3, text: str = "text") -> DataFrame:
    """doc_id and the fingerprint of every text as a signed 64-bit integer."""

    def run(texts: list[str | None]) -> list[list]:
        return [np.array([fingerprint(t, size) for t in texts], np.uint64).view(np.int64)]

    return map_texts(docs, run, "fingerprint long", text)


def block_masks(radius: int, spare: int = 2) -> list[int]:
    """Bit masks of which one at least is free of differences in any pair within `radius`.

    The 64 bits are cut into radius + spare blocks; any `spare` of them form a mask.
    """
    edges = np.linspace(0, 64, radius + spare + 1).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, spare)]


def link_tiles(prints: np.ndarray, radius: int) -> np.ndarray:
    """For every fingerprint the place of a linked one, so that equal roots mean one component.

    Fingerprints are sorted by population count and cut into tiles. Pairs of tiles are compared
    bit by bit, except those whose population counts lie further apart than the radius.
    """
    count = np.bitwise_count(prints).astype(np.int64)
    order = np.argsort(count, kind="stable")
    prints, count = prints[order], count[order]
    root = np.arange(len(prints))
    for i in range(0, len(prints), TILE):
        for j in range(i, len(prints), TILE):
            if count[j] - count[min(i + TILE, len(prints)) - 1] > radius:
                break
            differ = prints[i : i + TILE, None] ^ prints[None, j : j + TILE]
            a, b = np.nonzero(np.bitwise_count(differ) <= radius)
            _unite(root, a + i, b + j)
    linked = np.empty_like(root)
    linked[order] = order[root]
    return linked


def _unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives both ends of all links (a, b), and all that had their roots, the least root."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        x, y = x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (after := root[root]).tobytes() != root.tobytes():
            root[:] = after


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links a, b that connect all distinct fingerprints within `radius` bits of each other.

    Rows meet where they agree on a mask's bits. A group emits at most one link per member, not
    all its pairs.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in block_masks(radius)]
    keys = F.posexplode(F.array([F.col("a").bitwiseAND(F.lit(m).cast("long")) for m in masks]))
    keyed = prints.select("a", keys.alias("mask", "bits"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        columns = ("mask", "bits", "a")
        for batch in batches:
            rows = np.stack([batch.column(c).to_numpy().astype(np.int64) for c in columns])
            changes = (rows[:2, 1:] != rows[:2, :-1]).any(0)
            cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), rows.shape[1]]
            # The last group may go on in the next batch.
            if held and (held[0][:2, 0] != rows[:2, 0]).any():
                yield from linked(held)
                held = []
            for start, end in zip(cuts, cuts[1:]):
                if start:
                    yield from linked(held)
                    held = []
                if end > start:
                    held.append(rows[:, start:end])
        yield from linked(held)

    def linked(group: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if sum(x.shape[1] for x in group) < 2:
            return
        own = np.concatenate([x[2] for x in group])
        to = own[link_tiles(own.view(np.uint64), radius)]
        other = to != own
        if other.any():
            yield pa.RecordBatch.from_arrays([pa.array(own[other]), pa.array(to[other])], ["a", "b"])

    order = ["mask", "bits"]
    return keyed.repartition(*order).sortWithinPartitions(*order).mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, size: int = 3, radius: int = 3, text: str = "text"
) -> DataFrame:
    """Every document's fingerprint and near-duplicate component.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the least doc_id that links of
    `radius` or fewer differing bits reach. Equal texts have one fingerprint and are compared
    once. Null and empty texts have fingerprint 0. Rows without a doc_id are kept and never name
    a component unless all its rows lack one.
    """
    ensure_rdd_checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, size, text).checkpoint()
    distinct = found.groupBy(F.col("fingerprint").alias("a")).agg(F.min("doc_id").alias("least"))
    roots = connected_components(fingerprint_links(distinct.select("a"), radius))
    owned = distinct.join(roots, distinct["a"] == roots["node"], "left").select(
        "a", "least", F.coalesce("root", "a").alias("root")
    )
    named = owned.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = owned.join(named, "root").select(F.col("a").alias("fingerprint"), "component_id")
    return found.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_each(docs: DataFrame, size: int = 3, radius: int = 3, text: str = "text") -> DataFrame:
    """One document of every near-duplicate component: that with the least doc_id.

    Repeated rows count as one document. Rows without a doc_id come last: they stay where all
    of their component lack one, equal texts once.
    """
    found = near_duplicates(docs, size, radius, text)
    first = found.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    key = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    first = first.select(key.alias("_key")).distinct()
    keyed = docs.withColumn("_key", key)
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key", text]).drop("_key")
