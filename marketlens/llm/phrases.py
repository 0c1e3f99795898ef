"""Phrases whose words stand together far more often than apart, per language.

A phrase is two or three words in a row. Cut in two, it scores a * a / (l * r): how often the whole
occurs against its two parts; the worst cut counts. Words and pairs are counted first. Pairs then
grow into triples, best first: no triple occurs more often than a pair in it, so its score is at
most that pair's share of the triple's first or last word. Only pairs that this bound puts above a
threshold are grown, and the threshold sinks until every language has all the phrases wanted.

What is to grow is told to the tasks by bit maps of a fixed size, in which a pair's hash is looked
up. A chance hit costs some counting and changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import Scratch, scratch

#: What ends a piece of text; no phrase goes beyond it.
ENDS = b".,;:!?\n\x0b\x0c\r"
#: Stands between pieces; no byte of UTF-8.
BREAK = b"\xff"
TO_BREAK = bytes.maketrans(ENDS, BREAK * len(ENDS))
#: Text bytes counted at once in a task.
BLOCK = 4 << 20
#: Bits of each map, in groups of the size that Spark builds.
MAP_BITS, GROUP_BITS = 25, 15
#: How many pairs above the threshold there are in the first round for each phrase wanted, and
#: how much more of them there are in each later round.
AHEAD, FURTHER = 2, 4
SCALE = 1_000_000
UNKNOWN = "und"


def word_blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, pa.Array, int]]:
    """The texts in blocks: a number for every word or break, the word that each number stands for,
    and how many of a block are the last ones of the block before, which phrases may begin with."""
    spaced = b" " + BREAK + b" "
    data = spaced.join(t.encode().lower().translate(TO_BREAK).replace(BREAK, spaced) for t in texts)
    at, tail = 0, []
    while at < len(data):
        end = data.rfind(b" ", at, at + BLOCK) if at + BLOCK < len(data) else len(data)
        if end <= at:  # one word fills the block
            end = data.find(b" ", at + BLOCK)
            end = len(data) if end < 0 else end
        words = tail + data[at:end].split()
        coded, before = pa.array(words, pa.binary()).dictionary_encode(), len(tail)
        at, tail = end, words[-2:]
        del words
        yield coded.indices.to_numpy(), coded.dictionary, before


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two words from theirs; `_pair_hash` is the same in Spark."""
    return (first << np.uint64(1) | first >> np.uint64(63)) ^ second


def _pair_hash(lang: Column, first: Column, second: Column) -> Column:
    one = F.xxhash64(first)
    turned = F.shiftleft(one, 1).bitwiseOR(F.shiftrightunsigned(one, 63))
    return turned.bitwiseXOR(F.xxhash64(second)).bitwiseXOR(F.xxhash64(lang))


def count_block(
    ids: np.ndarray, known: pa.Array, before: int, size: int, lang: str, maps: dict[str, np.ndarray] | None
) -> tuple[pa.Array, pa.Array]:
    """Phrases of `size` words in a block, with their counts; with `maps`, only triples that matter."""
    n = len(known)
    breaks = pc.index(known, pa.scalar(BREAK, pa.binary())).as_py()
    # What lies wholly in the last words of the block before was counted there.
    start = max(0, before - size + 1)
    starts = np.arange(start, len(ids) - size + 1)
    for i in range(size):
        starts = starts[ids[starts + i] != breaks]
    if maps is not None and len(starts):
        hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) for w in known.to_pylist()), np.uint64, n)
        own = np.uint64(xxhash.xxh64_intdigest(lang.encode(), 42))
        pairs = pair_hashes(hashes[ids[:-1]], hashes[ids[1:]]) ^ own
        at = (pairs & np.uint64((1 << MAP_BITS) - 1)).astype(np.int64)
        often, grows, ends, settled = ((maps[k][at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool) for k in MAPS)
        a, b = starts, starts + 1
        starts = starts[often[a] & often[b] & (grows[a] & ends[b] | settled[a] | settled[b])]
    # Numbers of phrases: one digit per word would overflow for three, so pairs are numbered first.
    codes = ids[starts].astype(np.int64)
    for i in range(1, size):
        if i > 1:
            codes = np.unique(codes, return_inverse=True)[1]
        codes = codes * n + ids[starts + i]
    _, places, counts = np.unique(codes, return_index=True, return_counts=True)
    chosen = starts[places]
    parts = [known.take(pa.array(ids[chosen + i])) for i in range(size)]
    phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.binary())) if size > 1 else parts[0]
    return phrases.cast(pa.string()), pa.array(counts)


def count_phrases(docs: DataFrame, sizes: tuple[int, ...], maps: dict[str, np.ndarray] | None = None) -> DataFrame:
    """How often every phrase of the given numbers of words occurs: lang, size, phrase, f.

    `docs` has lang and text without nulls. Counts are added up per block, per task and then over
    all tasks, so frequent phrases move no more often than others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(maps) if maps is not None else None

    def counted(texts: list[str], lang: str) -> Iterator[pa.RecordBatch]:
        for block in word_blocks(texts):
            for size in sizes:
                phrases, counts = count_block(*block, size, lang, shared and shared.value)
                same = [pa.repeat(lang, len(counts)), pa.repeat(pa.scalar(size, pa.int32()), len(counts))]
                yield pa.RecordBatch.from_arrays([*same, phrases, counts], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[str]] = {}
        sizes_held: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "text")), strict=True):
                held.setdefault(lang, []).append(text)
                sizes_held[lang] = sizes_held.get(lang, 0) + len(text)
                if sum(sizes_held.values()) >= BLOCK:
                    most = max(sizes_held, key=sizes_held.get)
                    del sizes_held[most]
                    yield from counted(held.pop(most), most)
        for lang, texts in held.items():
            yield from counted(texts, lang)

    names = ["lang", "size", "phrase", "f"]
    found = docs.select("lang", "text").mapInArrow(run, "lang string, size int, phrase string, f long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("f").alias("f"))


#: What the maps say of a pair: frequent enough; may begin a good triple; may end one; above the
#: threshold itself, so that it must be known which triples it is part of.
MAPS = ("often", "grows", "ends", "settled")


def growth_maps(pairs: DataFrame, floor: str) -> dict[str, np.ndarray]:
    """Bit maps of what to grow. `pairs` has lang, words, f, first, second, score and the threshold
    `floor` of its language. They have a fixed size whatever the number of pairs."""
    share = lambda whole: F.col("f") * SCALE >= F.col(floor) * F.col(whole)
    flags = [F.lit(True), share("first"), share("second"), F.col("score") >= F.col(floor)]
    place = _pair_hash(F.col("lang"), F.col("words")[0], F.col("words")[1]).bitwiseAND(F.lit((1 << MAP_BITS) - 1))
    bits = pairs.select(place.alias("place"), *(f.alias(m) for f, m in zip(flags, MAPS, strict=True)))
    within, group = F.col("place").bitwiseAND(F.lit((1 << GROUP_BITS) - 1)), F.shiftright("place", GROUP_BITS)
    built = bits.groupBy(group.alias("group")).agg(*(F.bitmap_construct_agg(F.when(F.col(m), within)).alias(m) for m in MAPS))
    maps = {m: np.zeros(1 << MAP_BITS - 3, np.uint8) for m in MAPS}
    size = 1 << GROUP_BITS - 3
    for row in built.toLocalIterator():
        for m in MAPS:
            maps[m][row.group * size : (row.group + 1) * size] = np.frombuffer(row[m], np.uint8)
    return maps


def _score(whole: str, left: str, right: str) -> Column:
    """Exact: products of counts take up to 36 digits."""
    a, l, r = (f"cast({c} AS decimal(15,0))" for c in (whole, left, right))
    return F.expr(f"({SCALE} * {a} * {a}) div ({l} * {r})")


def _with_parts(phrases: DataFrame, parts: DataFrame, lead: Column, rest: Column, names: dict[str, str]) -> DataFrame:
    """`phrases` with counts of their first and last parts, which `parts` lists by phrase."""
    for side, key in (("left", lead), ("right", rest)):
        found = parts.select(
            F.col("lang").alias("_lang"), F.col("phrase").alias("_part"), *(F.col(c).alias(f"{side}_{n}") for c, n in names.items())
        )
        phrases = phrases.join(found, (F.col("lang") == F.col("_lang")) & (key == F.col("_part"))).drop("_lang", "_part")
    return phrases


def collocations(
    docs: DataFrame, limit: int = 2000, least: int = 10, covered: float = 0.5, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The first `limit` phrases of every language by score.

    Returns lang, rank, phrase, a (its occurrences), l and r (those of its parts at the cut that
    scores lowest), n (all words of the language) and score in millionths. Phrases occur `least`
    times or more. A pair goes if a triple with it has at least the share `covered` of its
    occurrences. Ties go by more occurrences, then by phrase. Null texts are empty, a null language
    is `und`, and repeated rows count again.
    """
    own = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    with scratch(docs.sparkSession, "phrases") as work:
        counts = work.stored("counts", count_phrases(own, (1, 2)).where((F.col("f") >= least) | (F.col("size") == 1)))
        words = counts.where("size = 1")
        often = words.where(F.col("f") >= least)
        split = F.split("phrase", " ")
        pairs = counts.where("size = 2").withColumn("words", split)
        pairs = _with_parts(pairs, often, F.col("words")[0], F.col("words")[1], {"f": "f"})
        pairs = pairs.select("lang", "phrase", "words", "f", F.col("left_f").alias("first"), F.col("right_f").alias("second"))
        pairs = work.stored("pairs", pairs.withColumn("score", _score("f", "first", "second")))
        best = _grow(own, pairs, work, limit, least, covered)
        totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
        return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score").checkpoint()


def _grow(own: DataFrame, pairs: DataFrame, work: Scratch, limit: int, least: int, covered: float) -> DataFrame:
    """Lowers the threshold of every language until its first `limit` phrases are settled."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"))
    wanted, done, open_langs = limit * AHEAD, None, None
    for turn in range(64):
        left = pairs if open_langs is None else pairs.join(open_langs, "lang")
        # The score of the last of the best pairs; languages with fewer pairs are grown in full.
        edge = left.select("lang", "score", F.row_number().over(ranked).alias("k")).where(F.col("k") <= wanted)
        floors = edge.groupBy("lang").agg(F.when(F.max("k") == wanted, F.min("score")).otherwise(0).alias("floor"))
        floors = work.stored(f"floors-{turn}", floors)
        left = left.join(floors, "lang")
        texts = own if open_langs is None else own.join(open_langs, "lang")
        found = count_phrases(texts, (3,), growth_maps(left, "floor")).where(F.col("f") >= least)
        triples = work.stored(f"triples-{turn}", found.select("lang", "phrase", "f").withColumn("words", F.split("phrase", " ")))
        lead, rest = (F.array_join(F.slice("words", i, 2), " ") for i in (1, 2))
        parts = _with_parts(triples, left, lead, rest, {"f": "f", "first": "first", "second": "second"})
        cuts = parts.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.array(
            F.struct(_score("f", "left_first", "right_f").alias("score"), F.lit(1).alias("k"), F.col("left_first").alias("l"), F.col("right_f").alias("r")),
            F.struct(_score("f", "left_f", "right_second").alias("score"), F.lit(2).alias("k"), F.col("left_f").alias("l"), F.col("right_second").alias("r")),
        )).alias("cut"))
        whole = cuts.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
        longer = triples.select("lang", F.explode(F.array(lead, rest)).alias("phrase"), "f").groupBy("lang", "phrase").agg(F.max("f").alias("longer"))
        good = left.where("score >= floor").join(longer, ["lang", "phrase"], "left")
        alone = good.where(F.coalesce(F.col("longer") < covered * F.col("f"), F.lit(True)))
        alone = alone.select("lang", "phrase", F.col("f").alias("a"), F.col("first").alias("l"), F.col("second").alias("r"), "score")
        kept = alone.union(whole.join(floors, "lang").where("score >= floor").select(alone.columns))
        first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= limit)
        first = work.stored(f"first-{turn}", first)
        settled = floors.join(first.groupBy("lang").agg(F.max("rank").alias("ranks")), "lang", "left")
        settled = settled.select("lang", ((F.col("floor") == 0) | F.coalesce(F.col("ranks") == limit, F.lit(False))).alias("settled"))
        settled = work.stored(f"settled-{turn}", settled)
        now = first.join(settled.where("settled"), "lang").drop("settled")
        done = now if done is None else done.union(now)
        open_langs = settled.where("NOT settled").select("lang")
        if open_langs.isEmpty():
            return done
        wanted *= FURTHER
    raise RuntimeError("the threshold did not reach the last phrase")
