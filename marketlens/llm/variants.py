"""Spelling variants: rare words that are one letter away from a frequent one.

Every word has a vector that counts its letters by group. One edit adds a letter, takes one away
or swaps two, so vectors of near words have at most one letter more and one less. Words are
arranged in a trie by the counts of one group after the other, and a search goes down all branches
that this allowance of one surplus and one missing letter reaches; only words at the leaves are
compared letter by letter. The upper levels of the trie are dealt over the tasks: a word is stored
in one cell and looked up in every cell within the allowance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.storage import scratch
from marketlens.llm.text import slices

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters by how common they are in European languages, dealt out so that groups are of like weight.
GROUPS = 10
COMMON = "eainrstolducmpgbvfhqyxjkwz"
LETTERS = {c: i % GROUPS for i, c in enumerate(COMMON)}
#: Within a task every common letter has a level of its own; all others share a few.
COLUMNS = len(COMMON) + 6
PLACES = np.array([COMMON.find(chr(c)) if chr(c) in COMMON else len(COMMON) + c % 6 for c in range(256)])
#: Branches with so few words are not split further; asked words compared with them at once.
LEAF_WORDS, BATCH = 128, 4096
#: Letters at each end of a word that are compared for many pairs at once.
WIDTH = 23
#: Words that a cell of the dealt part of the trie holds at most, unless all levels are dealt.
CELL_WORDS = 5000


def letter_counts(word: str) -> tuple[int, ...]:
    counts = [0] * GROUPS
    for c in word:
        counts[LETTERS.get(c, ord(c) % GROUPS)] += 1
    return tuple(counts)


def reachable(counts: tuple[int, ...]) -> Iterator[tuple[int, ...]]:
    """All counts with at most one letter more and one less in these groups."""
    steps = [(i, d) for i in range(len(counts)) for d in (1, -1) if counts[i] + d >= 0]
    yield counts
    for i, d in steps:
        yield (*counts[:i], counts[i] + d, *counts[i + 1 :])
    for i, up in steps:
        for j, down in steps:
            if up == 1 and down == -1 and i != j:
                yield tuple(c + (k == i) - (k == j) for k, c in enumerate(counts))


def letter_matrix(words: list[str]) -> np.ndarray:
    """How often every word has each letter: one row per word, COLUMNS counts."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    cells = np.repeat(np.arange(len(words)) * COLUMNS, sizes) + PLACES[codes]
    return np.bincount(cells, minlength=len(words) * COLUMNS).reshape(-1, COLUMNS).clip(max=127).astype(np.int8)


def letter_bits(counts: np.ndarray) -> np.ndarray:
    """One bit for every letter that a word has, and one for every letter that it has twice: one
    edit changes two at most."""
    return np.packbits(np.hstack([counts > 0, counts > 1]), axis=1).view(np.uint64).ravel()


def word_ends(words: list[str], edge: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first WIDTH letters of every word, the last WIDTH from behind, and its length. `edge`
    closes both, so that two words with different edges differ somewhere."""
    first = "".join(w[:WIDTH].ljust(WIDTH, "\0") + edge for w in words)
    last = "".join(w[: -WIDTH - 1 : -1].ljust(WIDTH, "\0") + edge for w in words)
    rows = (np.frombuffer(x.encode("latin-1"), np.uint8).reshape(-1, WIDTH + 1) for x in (first, last))
    return *rows, np.fromiter(map(len, words), np.int64, len(words))


class LetterTrie:
    """Words arranged by how often they have each letter, one letter per level."""

    def __init__(self, words: list[str]) -> None:
        self.words, self._counts = words, letter_matrix(words)
        self._bits, self._ends = letter_bits(self._counts), word_ends(words, "\1")

    def near(self, asked: list[str]) -> Iterator[tuple[int, int]]:
        """Places of an asked word and of a stored word that one edit makes it.

        The search goes down with all asked words at once and drops, branch by branch, those that
        have spent more than one surplus or one missing letter.
        """
        own = letter_matrix(asked)
        bits, ends = letter_bits(own), word_ends(asked, "\2")
        none = np.zeros(len(asked), np.int8)
        nodes = [(0, np.arange(len(self.words)), np.arange(len(asked)), none, none)]
        while nodes:
            level, stored, live, surplus, missing = nodes.pop()
            if len(stored) <= LEAF_WORDS or level == COLUMNS:
                yield from self._verified(asked, ends, bits, live, stored)
                continue
            counts, wanted = self._counts[stored, level], own[live, level]
            for count in np.unique(counts):
                more = surplus + np.maximum(count - wanted, 0)
                less = missing + np.maximum(wanted - count, 0)
                stay = (more <= 1) & (less <= 1)
                if stay.any():
                    nodes.append((level + 1, stored[counts == count], live[stay], more[stay], less[stay]))

    def _verified(self, asked: list[str], ends: tuple, bits: np.ndarray, live: np.ndarray, stored: np.ndarray) -> Iterator[tuple[int, int]]:
        for at in range(0, len(live), BATCH):
            part = live[at : at + BATCH]
            i, j = np.nonzero(np.bitwise_count(bits[part, None] ^ self._bits[None, stored]) <= 2)
            i, j = part[i], stored[j]
            same = sum((a[i] != b[j]).argmax(1) for a, b in zip(ends[:2], self._ends[:2], strict=True))
            longest = np.maximum(ends[2][i], self._ends[2][j])
            possible = (same >= longest - 1) | (longest > WIDTH)
            for x, y in zip(i[possible].tolist(), j[possible].tolist(), strict=True):
                if one_edit_apart(asked[x], self.words[y]):
                    yield x, y


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced character makes one word the other."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often every run of Latin letters occurs, A-Z in lower case: word, n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, text):
                found: Counter = Counter()
                for value in rows.column(text).to_pylist():
                    found.update(WORD.findall((value or "").encode().lower().decode()))
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _cells(words: DataFrame, levels: int, copies: bool) -> DataFrame:
    """The words with their cell: the counts of the first groups. With `copies`, with all cells in reach."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: tuple[list, list, list] = ([], [], [])
            for word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = letter_counts(word)[:levels]
                for cell in reachable(own) if copies else [own]:
                    for column, value in zip(rows, (bytes(min(c, 255) for c in cell), word, n)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(rows, types)], ["cell", "word", "n"])

    types = [pa.binary(), pa.string(), pa.int64()]
    return words.select("word", "n").mapInArrow(run, "cell binary, word string, n long")


def _dealt_levels(words: DataFrame) -> int:
    """The fewest levels of the trie whose cells hold CELL_WORDS words at most."""
    for levels in range(2, GROUPS):
        largest = _cells(words, levels, False).groupBy("cell").count().agg(F.max("count")).first()[0]
        if (largest or 0) <= CELL_WORDS:
            return levels
    return GROUPS


def near_words(words: DataFrame) -> DataFrame:
    """For every word (word, n) that has any near word: n_near, and form, the most frequent near
    word, with its form_n. Ties go to the first in code-point order."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, own, trie = [], None, None
        for batch in batches:
            waiting: dict[bytes, list[str]] = {}
            rows: list[tuple] = []
            for cell, asked, word, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if asked and cell == own:
                    waiting.setdefault(cell, []).append(word)
                elif not asked:
                    if cell != own:
                        rows += answers(trie, stored, waiting.pop(own, []))
                        stored, own, trie = [], cell, None
                    stored.append((word, n))
            if waiting:
                trie = trie or LetterTrie([w for w, _ in stored])
                rows += answers(trie, stored, waiting[own])
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def answers(trie: LetterTrie | None, stored: list[tuple[str, int]], asked: list[str]) -> Iterator[tuple]:
        if not asked:
            return
        found: dict[int, list[tuple[int, str]]] = {}
        for i, place in (trie or LetterTrie([w for w, _ in stored])).near(asked):
            word, n = stored[place]
            found.setdefault(i, []).append((-n, word))
        yield from ((asked[i], len(near), *min(near)) for i, near in found.items())

    names, types = ["word", "n_near", "less", "form"], [pa.string(), pa.int64(), pa.int64(), pa.string()]
    levels = _dealt_levels(words)
    stored, asked = (_cells(words, levels, copies).withColumn("asked", F.lit(copies)) for copies in (False, True))
    # In every cell the words to search in come first.
    rows = stored.union(asked).select("cell", "asked", "word", "n").repartition("cell").sortWithinPartitions("cell", "asked")
    found = rows.mapInArrow(search, "word string, n_near long, less long, form string")
    # A near word lies in one cell, so counts add up.
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less", "form")).alias("best"))
    return best.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))


def spelling_variants(docs: DataFrame, shortest: int = 6, least: int = 5, times: int = 5, text: str = "text") -> DataFrame:
    """Words of the texts with the frequent word that each is probably a variant of.

    Counted are words of `shortest` letters or more that occur `least` times or more. The form of a
    word is its most frequent near word, if that is `times` as frequent at least. Returns word,
    form, root (where its forms lead; the word itself without a form), n, n_near and form_n. Null
    texts have no words, and repeated rows count again.
    """
    with scratch(docs.sparkSession, "variants") as work:
        counted = count_words(docs, text).where((F.length("word") >= shortest) & (F.col("n") >= least))
        words = work.stored("words", counted)
        joined = words.join(near_words(words), "word", "left")
        frequent = F.col("form_n") >= times * F.col("n")
        formed = work.stored("formed", joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("form")).alias("form"), F.when(frequent, F.col("form_n")).alias("form_n"),
        ))
        # Forms are ever more frequent, so their chains are short; every turn halves them.
        roots, turn = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
        while True:
            ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
            longer = work.stored(f"roots-{turn}", roots.join(ahead, "root", "left"))
            roots, turn = longer.select("word", F.coalesce("next", "root").alias("root")), turn + 1
            if longer.where("next IS NOT NULL").isEmpty():
                break
        return formed.join(roots, "word", "left").select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
        ).checkpoint()
