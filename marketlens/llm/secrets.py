"""Secrets in texts: known shapes, and values near credential words that are hard to guess."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache
from math import log10
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import map_texts

NAMES = "password|passwd|secret|token|api_?key"
ASSIGN = re.compile(
    rf"""({NAMES})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
#: A credential word, a separator and a value, in more spellings than ASSIGN knows.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|bearer"""
    r"""|(?:api|access|private|secret)[ _-]?key)["']?\s{0,4}(?::=|=>|[:=])\s{0,4}["']?"""
    r"""([^\s"'<>]{6,})""",
    re.ASCII | re.IGNORECASE,
)
#: What words of prose don't have: digits beside letters, capitals after small letters, symbols
#: between letters or five consonants in a row.
MIXED = re.compile(
    r"[^\W\d_][\W_]*\d|\d[\W_]*[^\W\d_]|[a-z][A-Z]|\w[#$%&*+=@^~!?|]+\w|(?i:[b-df-hj-np-tv-xz]{5})"
)
KINDS = ("assign", "access", "hex", "guess")

#: Words that people put into passwords, the most frequent first.
WORDS = (
    "password qwerty love admin welcome monkey dragon master login princess sunshine shadow "
    "football baseball iloveyou letmein superman batman trustno hello freedom whatever ninja "
    "mustang access secret token user root test guest example sample default change changeme "
    "none null true false public private server database mysql postgres oracle docker local "
    "localhost summer winter spring autumn monday friday january march april may june july "
    "august october december michael jordan hunter george charlie andrew daniel thomas jessica "
    "london paris berlin madrid money coffee cookie pepper ginger orange banana purple silver "
    "golden flower angel baby star blue green black white your the and my key pass word"
).split()
KEYBOARD = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
LEET = str.maketrans("430157@$!", "aeoistasi")
DATE = re.compile(
    r"(?:19|20)\d\d(?:[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:0[1-9]|[12]\d|3[01]))?"
    r"|(?:0[1-9]|[12]\d|3[01])[-/._]?(?:0[1-9]|1[0-2])[-/._]?(?:(?:19|20)?\d\d)"
)


class Span(NamedTuple):
    """A secret at text[start:end], in code points."""

    start: int
    kind: int
    end: int


@lru_cache(maxsize=4)
def word_costs(words: tuple[str, ...]) -> dict[str, float]:
    return {w: log10(2 + rank) for rank, w in enumerate(words)}


def steps() -> set[str]:
    """Pairs of keys that lie side by side, in both directions."""
    return {p for row in KEYBOARD for a, b in zip(row, row[1:]) for p in (a + b, b + a)}


STEPS = steps()


def guess_cost(value: str, words: tuple[str, ...] = tuple(WORDS)) -> float:
    """Decimal logarithm of the guesses that the cheapest reading of a value takes.

    The value is cut into words (case and usual digit-for-letter swaps cost extra), dates,
    repeats of up to four characters, keyboard walks and spans tried by brute force at one
    decimal digit a character. best[j] is the least cost of value[:j].
    """
    known = word_costs(words)
    longest = max(map(len, known), default=0)
    low = value.lower()
    plain = low.translate(LEET)
    dates: dict[int, list[int]] = {}
    for start in re.finditer(r"\d", value, re.ASCII):
        if found := DATE.match(value, start.start()):
            dates.setdefault(found.end(), []).append(found.start())
    best = [0.0]
    walk = 1
    runs = [0, 0, 0, 0, 0]
    for j in range(1, len(value) + 1):
        cost = best[j - 1] + 1
        for size in range(2, min(longest, j) + 1):
            i = j - size
            if (word := known.get(plain[i:j])) is not None:
                swaps = (plain[i:j] != low[i:j]) + (low[i:j] != value[i:j])
                cost = min(cost, best[i] + word + 0.5 * swaps)
        for i in dates.get(j, ()):
            cost = min(cost, best[i] + (2.1 if j - i == 4 else 4.6))
        walk = walk + 1 if low[j - 2 : j] in STEPS else 1
        if walk >= 3:
            cost = min(cost, best[j - walk] + 1.7 + log10(walk))
        for unit in range(1, 5):
            runs[unit] = runs[unit] + 1 if j > unit and value[j - 1] == value[j - 1 - unit] else 0
            if runs[unit] >= max(2, unit):
                times = 1 + runs[unit] // unit
                cost = min(cost, best[j - times * unit] + unit + log10(times))
        best.append(cost)
    return best[-1]


def hard_to_guess(value: str, least: float = 10.0) -> bool:
    """Whether guessing takes `least`, or nearly all that a value of its length can take.

    A word that the list lacks costs as much as random letters, so short values must be mixed.
    """
    cost = guess_cost(value)
    return cost >= least or (cost >= 0.8 * len(value) and MIXED.search(value) is not None)


def find_secrets(text: str | None, least: float = 10.0) -> list[Span]:
    """Spans by start, then kind. Values that only their context gives away must be hard to
    guess, see there for `least`; the others count whatever they cost."""
    if not text:
        return []
    found = [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in CONTEXT.finditer(text):
        start, end = m.span(1)
        near = [s for s in found if s.start < end and start < s.end]
        if any(s.start <= start and end <= s.end for s in near):
            continue
        # A known shape may end within the value; what it leaves can be a secret by itself.
        rest = text[max((s.end for s in near), default=start) : end]
        if hard_to_guess(m[1], least) or hard_to_guess(rest, least):
            found.append(Span(start, 3, end))
    return sorted(found)


def write_spans(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans)


def secret_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Secrets of every text: doc_id, n_assign, n_access, n_hex, base_sha256 and spans.

    Spans read kind:start:end, joined by commas; base_sha256 digests them without the kind
    that the guess cost adds. Null and empty texts have none.
    """

    def run(texts: list[str | None]) -> list[list]:
        found = [find_secrets(t) for t in texts]
        base = [[s for s in spans if s.kind < 3] for spans in found]
        counts = [[sum(s.kind == k for s in spans) for spans in base] for k in range(3)]
        digests = [hashlib.sha256(write_spans(b).encode()).hexdigest() for b in base]
        return [*counts, digests, [write_spans(spans) for spans in found]]

    fields = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs, run, fields, text)


def mask(text: str | None, blank: str = "[secret]") -> str | None:
    """The text with `blank` instead of every secret; overlapping secrets become one."""
    at, parts = 0, []
    for start, _, end in find_secrets(text):
        if start >= at:
            parts += [text[at:start], blank]
        at = max(at, end)
    return text if not parts else "".join([*parts, text[at:]])


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with secrets masked in the texts."""

    @F.pandas_udf("string")
    def masked(texts):
        return texts.map(mask, na_action="ignore")

    return docs.withColumn(text, masked(F.col(text)))
