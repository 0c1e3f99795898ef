"""Packing of tokenised documents into training sequences of one length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from marketlens.llm.ids import encoder
from marketlens.llm.text import slices

#: Tokens that are packed together: more fill windows better, fewer need less memory.
BLOCK_TOKENS = 4 << 20
#: Most combinations of three lengths tried for one block; what they miss is packed greedily.
TRIPLES = 20_000

Piece = tuple[int, int, int, int, int]


def combinations(counts: np.ndarray, window: int) -> np.ndarray:
    """Pairs and triples of the lengths in a histogram that fill a window exactly.

    One row of three lengths each, 0 for none; the most frequent lengths are combined first.
    """
    lengths = np.flatnonzero(counts)
    pairs = lengths[(lengths * 2 <= window) & (counts[window - lengths] > 0)]
    frequent = lengths[np.argsort(-counts[lengths], kind="stable")][: int((2 * TRIPLES) ** 0.5)]
    a, b = np.triu_indices(len(frequent))
    a, b = frequent[a], frequent[b]
    c = window - a - b
    fits = (c >= np.maximum(a, b)) & (counts[np.maximum(c, 0)] > 0)
    triples = np.stack([a[fits], b[fits], c[fits]], 1)[:TRIPLES]
    return np.concatenate([np.stack([pairs, window - pairs, 0 * pairs], 1), triples])


def solve_counts(combos: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How often to use each combination: non-negative least squares against the histogram.

    Accelerated projected gradient; column 0 of the histogram (no length) never counts.
    """
    used = combos > 0
    # No step may pass the largest eigenvalue of A'A, at most its largest row sum.
    load = np.bincount(combos[used], minlength=len(counts))
    step = 1 / max(1.0, 3.0 * load.max(initial=0))
    x = y = np.zeros(len(combos))
    t = 1.0
    for _ in range(rounds):
        made = np.bincount(combos.ravel(), np.repeat(y, 3), len(counts)) - counts
        made[0] = 0
        new = np.maximum(0, y - step * made[combos].sum(1))
        after = (1 + (1 + 4 * t * t) ** 0.5) / 2
        y = new + (t - 1) / after * (new - x)
        x, t = new, after
    return x


def pack(lengths: list[int], window: int) -> list[Piece]:
    """Pieces (document, start, length, sequence, offset) that fill sequences of `window` tokens.

    Whole windows are cut off long documents. Combinations of the remaining lengths that fill a
    window exactly are used as often as least squares say, rounded. The residue is laid end to
    end, longest first, and cut at window ends. The tokens left over fill sequences of
    descending powers of two, so no sequence needs padding.
    """
    pieces: list[Piece] = []
    rest: list[list[tuple[int, int]]] = [[] for _ in range(window + 1)]
    sequence = 0
    for doc, n in enumerate(lengths):
        for start in range(0, n - n % window, window):
            pieces.append((doc, start, window, sequence, 0))
            sequence += 1
        if n % window:
            rest[n % window].append((doc, n - n % window))
    counts = np.array([len(x) for x in rest])
    combos = combinations(counts, window)
    repeats = np.rint(solve_counts(combos, counts)).astype(int)
    for i in np.argsort(-repeats, kind="stable"):
        combo = [int(n) for n in combos[i] if n]
        for _ in range(repeats[i]):
            if any(len(rest[n]) < combo.count(n) for n in combo):
                break
            offset = 0
            for n in combo:
                pieces.append((*rest[n].pop(), n, sequence, offset))
                offset += n
            sequence += 1
    residue = [(*x, n) for n in range(window, 0, -1) for x in rest[n]]
    left = sum(n for *_, n in residue)
    room, offset = window, 0
    for doc, start, n in residue:
        while n:
            if not offset:
                room = window if left >= window else 1 << left.bit_length() - 1
            size = min(n, room - offset)
            pieces.append((doc, start, size, sequence, offset))
            start, n, left, offset = start + size, n - size, left - size, offset + size
            if offset == room:
                sequence, offset = sequence + 1, 0
    return pieces


def pack_documents(
    docs: DataFrame, path: str, window: int, end: int, text: str = "text"
) -> DataFrame:
    """Packs the ids of all texts, each followed by `end`, into sequences of `window` tokens.

    One row per piece of a document: doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset. `window` must be a power of two. Null texts count as empty; repeated rows are packed
    each. Every task packs what it reads in blocks of BLOCK_TOKENS, so nothing is shuffled.
    """
    if window < 1 or window & window - 1:
        raise ValueError("window must be a power of two")
    names = ["start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = StructType(
        [docs.select("doc_id").schema[0], *[StructField(n, LongType()) for n in names]]
    )

    def packed(numbers: list, block: list[np.ndarray], first: int) -> pa.RecordBatch:
        found = pack([len(x) for x in block], window)
        rows = [
            (start, n, zlib.crc32(block[d][start : start + n]), len(block[d]), first + s, offset)
            for d, start, n, s, offset in found
        ]
        own = pa.concat_arrays(numbers).take(pa.array([p[0] for p in found], pa.int64()))
        columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
        return pa.RecordBatch.from_arrays([own, *columns], names=["doc_id", *names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        numbers, block, size = [], [], 0
        for batch in batches:
            for rows in slices(batch, text):
                numbers.append(rows.column("doc_id"))
                block += [encoder(path).encode(t, end) for t in rows.column(text).to_pylist()]
                size = sum(map(len, block))
                if size >= BLOCK_TOKENS:
                    yield (done := packed(numbers, block, first))
                    first = max(done.column("sequence_id").to_pylist()) + 1
                    numbers, block, size = [], [], 0
        if block:
            yield packed(numbers, block, first)

    return docs.select("doc_id", text).mapInArrow(run, schema)
