"""Removal of long strings that occur more than once in a corpus, byte by byte.

Strings of `window` bytes are compared, WINDOW unless stated. Each holds an anchor: the least of the
hashes of its ANCHOR-byte parts.
Equal strings have equal anchors at the same place, so strings need comparing only where their
anchors agree. Neighbouring strings with one anchor form a segment. One that occurs once and is
alone with its anchor repeats nothing. Of all others one copy, with its count, is laid under
those of the same anchor, and they are sorted column by column, as a Burrows-Wheeler transform of many
documents is built: each round puts one more symbol before every segment and updates the order of
their suffixes and the prefixes that neighbours in this order share.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import scratch
from marketlens.llm.text import slices

WINDOW, ANCHOR = 400, 32
#: Bytes of a text that are searched for anchors at once.
CHUNK = 1 << 20
#: Different segments with one anchor beyond which their strings are counted one by one instead
#: of being sorted in one task.
CROWD = 100_000
#: No byte of UTF-8: fills the columns that a segment lacks.
BLANK = 0xFF
BLOCK = 4096


def places_of(window: int) -> int:
    """Places that the anchor of a window can have."""
    if window < ANCHOR:
        raise ValueError(f"windows need {ANCHOR} bytes or more, not {window}")
    return window - ANCHOR + 1


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every ANCHOR-byte part, by doubling the length that a hash covers."""
    found = data.astype(np.uint64) + np.uint64(1)
    size = 1
    while size < ANCHOR:
        found *= np.uint64(0x9E3779B97F4A7C15)
        found ^= found >> np.uint64(29)
        found = found[:-size] * np.uint64(0xBF58476D1CE4E5B9) + found[size:]
        size *= 2
    found ^= found >> np.uint64(32)
    return found * np.uint64(0x94D049BB133111EB)


def segments(data: bytes, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Runs of windows with one anchor: start, windows, place of the anchor in the first window,
    anchor and digest of all their bytes (both as signed 64-bit integers)."""
    found, room = [], places_of(window)
    for at in range(0, len(data) - window + 1, CHUNK):
        part = np.frombuffer(data[at : at + CHUNK + window - 1], np.uint8)
        hashes = anchor_hashes(part)
        # The low bits hold the place, so that the first of equal hashes is the least.
        low = np.uint64(2 * CHUNK - 1)
        ranked = hashes & ~low | np.arange(len(hashes), dtype=np.uint64)
        blocks = np.full(-(-len(hashes) // room) * room, ~np.uint64(0))
        blocks[: len(hashes)] = ranked
        rows = blocks.reshape(-1, room)
        ahead = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(rows, 1).ravel()
        n = len(part) - window + 1
        places = (np.minimum(ahead[:n], behind[room - 1 : room - 1 + n]) & low).astype(np.int64)
        starts = np.flatnonzero(np.diff(places, prepend=-1))
        sizes = np.diff(starts, append=n)
        anchors = hashes[places[starts]].view(np.int64)
        leads = places[starts] - starts
        for start, size, lead, anchor in zip(
            (starts + at).tolist(), sizes.tolist(), leads.tolist(), anchors.tolist(), strict=True
        ):
            digest = xxhash.xxh3_64_intdigest(data[start : start + size + window - 1])
            found.append((start, size, lead, anchor, digest - (1 << 63)))
    return found


def find_segments(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Different segments of every text, with all places where the text has them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                done: list[tuple] = []
                for doc, own, value in zip(*(c.to_pylist() for c in rows.columns), strict=True):
                    known: dict[tuple, list[int]] = {}
                    for start, *segment in segments(value.encode(), window):
                        known.setdefault(tuple(segment), []).append(start)
                    done += [(doc, own, *s, starts) for s, starts in known.items()]
                if done:
                    columns = [pa.array(c, t) for c, t in zip(zip(*done, strict=True), types)]
                    yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc", "own", "size", "lead", "anchor", "digest", "starts"]
    long, int_ = pa.int64(), pa.int32()
    types = [long, long, int_, int_, long, long, pa.list_(int_)]
    fields = "doc long, own long, size int, lead int, anchor long, digest long, starts array<int>"
    return docs.where(F.octet_length("text") >= window).mapInArrow(run, fields)


class SegmentColumns:
    """Aligned segments in a temporary file, one column of symbols after the other per block."""

    def __init__(self, window: int = WINDOW) -> None:
        self.window, self.width = window, places_of(window) - 1 + window
        self._file = tempfile.TemporaryFile()
        self._blocks: list[tuple[int, int]] = []
        self.count = 0

    def append(self, pieces: list[bytes], places: list[int]) -> None:
        for at in range(0, len(pieces), BLOCK):
            block = pieces[at : at + BLOCK]
            rows = np.full((len(block), self.width), BLANK, np.uint8)
            for row, piece, place in zip(rows, block, places[at : at + BLOCK]):
                row[place : place + len(piece)] = np.frombuffer(piece, np.uint8)
            self._blocks.append((self._file.seek(0, 2), len(block)))
            self._file.write(np.ascontiguousarray(rows.T).tobytes())
            self.count += len(block)

    def column(self, c: int) -> np.ndarray:
        parts = []
        for at, size in self._blocks:
            self._file.seek(at + c * size)
            parts.append(self._file.read(size))
        return np.frombuffer(b"".join(parts), np.uint8)


def repeated_windows(
    columns: SegmentColumns, places: np.ndarray, sizes: np.ndarray, times: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Runs of windows that occur elsewhere too: row, first and last window. A row stands for
    `times` equal segments, whose suffixes would be neighbours that agree to the end.

    From the last column to the first, every segment gets one more symbol in front. A stable
    sort by that symbol keeps `order`, the sorted suffixes. Two neighbours share one byte more
    than the least that their old neighbours in between shared (`common`), if the new symbols
    agree, and else none.
    """
    n = columns.count
    window, room = columns.window, places_of(columns.window)
    order = np.arange(n)
    common = np.zeros(n + 1, np.uint16)
    last = np.full(n, -1)
    for c in range(columns.width - 1, -1, -1):
        symbols = columns.column(c)[order]
        moved = np.argsort(symbols, kind="stable")
        order, symbols = order[moved], symbols[moved]
        shared = np.minimum.reduceat(common, moved + 1) + np.uint16(1)
        common[1:n] = np.where(symbols[1:] == symbols[:-1], shared[: n - 1], 0)
        if c >= room:
            continue
        long = common >= window
        found = times > 1
        found[order[long[:-1] | long[1:]]] = True
        found &= (places <= c) & (c < places + sizes)
        ended = np.flatnonzero((last >= 0) & ~found)
        yield from zip(
            ended.tolist(), (c + 1 - places[ended]).tolist(), (last[ended] - places[ended]).tolist()
        )
        last[ended] = -1
        last[found & (last < 0)] = c
    for row in np.flatnonzero(last >= 0).tolist():
        yield row, int(-places[row]), int(last[row] - places[row])


def sort_segments(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Repeated runs of windows among segments that share their anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, held = SegmentColumns(window), []
        for batch in batches:
            places = places_of(window) - 1 - batch.column("lead").to_numpy()
            columns.append(batch.column("piece").to_pylist(), places.tolist())
            names = ("anchor", "digest", "size", "times")
            held.append([places, *(batch.column(x).to_numpy() for x in names)])
        if not held:
            return
        places, anchors, digests, sizes, times = map(np.concatenate, zip(*held, strict=True))
        found = np.array([*repeated_windows(columns, places, sizes, times)], np.int64).reshape(-1, 3)
        rows = found[:, 0]
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (anchors[rows], digests[rows], found[:, 1], found[:, 2])],
            names=["anchor", "digest", "first", "last"],
        )

    return pieces.repartition("anchor").mapInArrow(run, DECISION)


DECISION = "anchor long, digest long, first long, last long"


def count_windows(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """The same as `sort_segments` by counting every window's digest, however many there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for row in batch.to_pylist():
                windows = range(row["size"])
                piece = row["piece"]
                own = [digest(piece[i : i + window]) - (1 << 63) for i in windows]
                same = [[row[name]] * len(own) for name in ("anchor", "digest", "times")]
                columns = [*same, own, [*windows]]
                names = ["anchor", "digest", "times", "window", "at"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    windows = pieces.mapInArrow(run, "anchor long, digest long, times long, window long, at long")
    often = windows.groupBy("anchor", "window").agg(F.sum("times").alias("n")).where("n > 1").drop("n")
    return windows.join(often, ["anchor", "window"]).select(
        "anchor", "digest", F.col("at").alias("first"), F.col("at").alias("last")
    )


def _cut_pieces(docs: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """The bytes of the wanted segments, each from one document that has it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                done = []
                for value, parts in zip(rows.column("text"), rows.column("parts"), strict=True):
                    data = value.as_py().encode()
                    for p in parts.as_py():
                        piece = data[p["start"] : p["start"] + p["size"] + window - 1]
                        done.append(p | {"piece": piece})
                yield pa.RecordBatch.from_pylist(done, schema)

    names = ["anchor", "digest", "size", "lead", "kinds", "times"]
    long, int_ = pa.int64(), pa.int32()
    schema = pa.schema([*zip(names, [long, long, int_, int_, long, long], strict=True), ("piece", pa.binary())])
    parts = F.collect_list(F.struct(*names, "start")).alias("parts")
    by_doc = wanted.groupBy("doc", "own").agg(parts)
    fields = "anchor long, digest long, size int, lead int, kinds long, times long, piece binary"
    return docs.join(by_doc, ["doc", "own"]).select("text", "parts").mapInArrow(run, fields)


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    """Rows are told apart by doc_id and text; where both agree their repeats agree too."""
    return docs.withColumns(
        {"doc": F.coalesce("doc_id", F.lit(-(1 << 63))), "own": F.xxhash64(text)}
    )


def find_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Where texts have strings of `window` bytes that start anywhere else too, own text included.

    Returns doc (doc_id, or the least integer without one), own (hash of the text) and runs, an
    array of first and last starts of such strings in bytes. Texts without any are left out.
    """
    places_of(window)  # fails here if it is too short, not in a task
    texts = _keyed(docs, text).select("doc", "own", F.coalesce(text, F.lit("")).alias("text"))
    with scratch(docs.sparkSession, "repeats") as work:
        found = work.stored("segments", find_segments(texts.select("doc", "own", "text"), window))
        source = F.struct("doc", "own", F.col("starts")[0].alias("start"))
        kinds = found.groupBy("anchor", "digest", "size", "lead").agg(
            F.sum(F.size("starts")).alias("times"), F.min(source).alias("source")
        )
        kinds = work.stored("kinds", kinds)
        shared = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"))
        wanted = kinds.join(shared, "anchor").where("kinds > 1 or times > 1").select("*", "source.*")
        pieces = work.stored("pieces", _cut_pieces(texts, wanted, window))
        sorted_ = sort_segments(pieces.where(F.col("kinds") <= CROWD), window)
        counted = count_windows(pieces.where(F.col("kinds") > CROWD), window)
        runs = F.transform(
            "starts", lambda s: F.struct((s + F.col("first")).alias("first"), (s + F.col("last")).alias("last"))
        )
        decided = found.join(sorted_.union(counted), ["anchor", "digest"]).select("doc", "own", runs.alias("runs"))
        return decided.groupBy("doc", "own").agg(F.flatten(F.collect_list("runs")).alias("runs")).checkpoint()


def removed_spans(runs: list[dict] | None, window: int = WINDOW) -> list[tuple[int, int]]:
    """Maximal spans of bytes that the strings starting in `runs` cover."""
    spans: list[list[int]] = []
    for first, last in sorted((r["first"], r["last"]) for r in runs or ()):
        if spans and first <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], last + window)
        else:
            spans.append([first, last + window])
    return [(a, b) for a, b in spans]


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    edges = [0, *(x for span in spans for x in span), len(data)]
    return b"".join([data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)])


def repeat_digests(docs: DataFrame, text: str = "text") -> DataFrame:
    """What is left of every text without repeated strings of WINDOW bytes.

    Returns doc_id, n_bytes (of the whole text), n_removed, n_spans (maximal removed runs),
    kept_sha256 (of all bytes left) and kept_text, in which characters that lost a byte are missing.
    Null texts count as empty; of repeated rows every one loses all that another has.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                done = []
                for doc, value, runs in zip(*rows.columns, strict=True):
                    data, spans = value.as_py().encode(), removed_spans(runs.as_py())
                    kept = without(data, spans)
                    digest = hashlib.sha256(kept).hexdigest()
                    counts = len(data), len(data) - len(kept), len(spans)
                    done.append((doc.as_py(), *counts, digest, kept.decode(errors="ignore")))
                if done:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    types = [pa.int64()] * 4 + [pa.string()] * 2
    own = _keyed(docs, text).select("doc", "own", "doc_id", F.coalesce(text, F.lit("")).alias("text"))
    joined = own.join(find_repeats(docs, text), ["doc", "own"], "left").select("doc_id", "text", "runs")
    fields = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    return joined.mapInArrow(run, fields)


def remove_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """The same rows and columns, with repeated strings of `window` bytes cut out of the texts.
    Characters that lose a byte go as a whole. A text may end up empty; null texts stay null."""

    @F.udf("string", useArrow=True)
    def cut(value: str | None, runs: list | None) -> str | None:
        if not value or runs is None:
            return value
        return without(value.encode(), removed_spans(runs, window)).decode(errors="ignore")

    names = {"doc": "_doc", "own": "_own", "runs": "_runs"}
    keys = {"_doc": F.coalesce("doc_id", F.lit(-(1 << 63))), "_own": F.xxhash64(text)}
    found = find_repeats(docs, text, window).withColumnsRenamed(names)
    joined = docs.withColumns(keys).join(found, ["_doc", "_own"], "left")
    return joined.withColumn(text, cut(text, "_runs")).select(docs.columns)
