"""Token counts of texts under a byte-level byte-pair vocabulary, without making ids."""

from __future__ import annotations

import heapq
import json
from functools import lru_cache
from itertools import islice

import regex
from pyspark.sql import DataFrame

from marketlens.llm.text import Memo, byte_symbols, map_texts

#: The published split pattern of byte-level vocabularies: contractions, letters, digits, other, space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces whose counts one Python worker remembers: about 130 MB.
PIECES = 1_000_000


def count_merges(symbols: list[int], ranks: dict[int, int], made: list[int]) -> int:
    """Merges that byte-pair encoding makes in `symbols`, the lowest rank (then leftmost) first.

    `ranks` gives the rank of a pair by `left << 32 | right`, `made` the symbol that each rank
    makes. The symbols form a linked list; the heap holds rank and place of adjacent pairs. A
    popped pair counts only if its place still has that rank. `symbols` is used up.
    """
    last = len(symbols)
    after = list(range(1, last + 1))
    before = list(range(-1, last - 1))
    rank_at = [ranks.get(a << 32 | b, -1) for a, b in zip(symbols, symbols[1:])]
    rank_at.append(-1)
    heap = [rank << 32 | i for i, rank in enumerate(rank_at) if rank >= 0]
    heapq.heapify(heap)
    merges = 0
    while heap:
        entry = heapq.heappop(heap)
        i = entry & 0xFFFFFFFF
        if rank_at[i] != entry >> 32:
            continue
        merges += 1
        symbol = symbols[i] = made[entry >> 32]
        gone = after[i]
        rank_at[gone] = -1
        right = after[i] = after[gone]
        if right < last:
            before[right] = i
            rank = rank_at[i] = ranks.get(symbol << 32 | symbols[right], -1)
            if rank >= 0:
                heapq.heappush(heap, rank << 32 | i)
        else:
            rank_at[i] = -1
        left = before[i]
        if left >= 0:
            rank = rank_at[left] = ranks.get(symbols[left] << 32 | symbol, -1)
            if rank >= 0:
                heapq.heappush(heap, rank << 32 | left)
    return merges


class TokenCounter:
    """Counts tokens as the vocabulary file's own library would, special strings included."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self._ranks = {ids[a] << 32 | ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self._made = [ids[a + b] for a, b in pairs]
        self._symbols = [ids[symbol] for _, symbol in sorted(byte_symbols().items())]
        special = [regex.escape(t["content"]) for t in spec.get("added_tokens", [])]
        self._special = regex.compile("|".join(special)) if special else None
        self._split = regex.compile(SPLIT)
        self._word = regex.compile(r" (?=\S)")
        self._blank_run = regex.compile(r" \s")
        self._pieces = Memo(self._count_pieces, PIECES)
        self._words = Memo(self._count_words)

    def _count_pieces(self, pieces: list[str]) -> list[int]:
        symbols, ranks, made = self._symbols, self._ranks, self._made
        found = ([symbols[b] for b in piece.encode()] for piece in pieces)
        return [len(s) - count_merges(s, ranks, made) for s in found]

    def _count_words(self, words: list[str]) -> list[int]:
        split = [self._split.findall(w) for w in words]
        counts = self._pieces.lookup([piece for pieces in split for piece in pieces])
        return [sum(islice(counts, len(pieces))) for pieces in split]

    def count(self, text: str | None) -> int:
        """Tokens of a text; 0 if it is empty or null."""
        if not text:
            return 0
        if self._special is None or "<" not in text:
            return self._count_ordinary(text)
        parts = self._special.split(text)
        return len(parts) - 1 + sum(map(self._count_ordinary, parts))

    def _count_ordinary(self, text: str) -> int:
        # The pattern never matches across a space that a visible character follows, so the
        # text may be cut before each such space and equal words counted once.
        split = self._word.split(text) if self._blank_run.search(text) else text.split(" ")
        head, *rest = split
        return sum(self._words.lookup([head, *[" " + w for w in rest]]))


@lru_cache(maxsize=4)
def counter(path: str) -> TokenCounter:
    """One per Python worker, so that what it remembers serves all its tasks."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, path: str, limit: int, text: str = "text") -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than `limit` tokens.

    Returns doc_id, n_bytes, n_tokens, over_limit. Null and empty texts count 0; repeated rows
    are counted each; other columns of `docs` are left out.
    """

    def run(texts: list[str | None]) -> list[list]:
        tokens = [counter(path).count(t) for t in texts]
        return [[len((t or "").encode()) for t in texts], tokens, [n > limit for n in tokens]]

    return map_texts(docs, run, "n_bytes long, n_tokens long, over_limit boolean", text)
