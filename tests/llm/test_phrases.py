"""Phrases against a plain count of everything. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from marketlens.llm import phrases, queries

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_collocations(rows, limit=2000, least=10):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        n = sum(c for w, c in f.items() if len(w) == 1)
        candidates = {w: c for w, c in f.items() if len(w) > 1 and c >= least}
        gone = {p for w, c in candidates.items() if len(w) == 3 for p in (w[:2], w[1:]) if 100 * c >= 50 * f[p]}
        scored = []
        for w, a in candidates.items():
            if w not in gone:
                score, k = min((1_000_000 * a * a // (f[w[:k]] * f[w[k:]]), k) for k in range(1, len(w)))
                scored.append((-score, -a, " ".join(w).encode(), f[w[:k]], f[w[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:limit], 1):
            found.append((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return sorted(found)


def mined(docs, **options):
    found = phrases.collocations(docs, **options)
    assert found.columns == COLUMNS
    return sorted(tuple(r) for r in found.collect())


def made_up(seed, size=400):
    """Texts with fixed phrases among random words, null and empty ones and several languages."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(60)] + ["Élan", "ÉLAN", "日本", "x\x85y", "\xa0", "a-b"]
    fixed = ["in Spite of", "as well", "as well as", "new york city", "\tof  the", "end. Start", "a,b", "one two one two"]
    rows = [(None, None), ("en", ""), (None, " \n . "), ("rare", "just this")]
    for _ in range(size):
        parts = [draw.choice(fixed) if draw.random() < 0.3 else draw.choice(words) for _ in range(draw.randint(1, 40))]
        rows.append((draw.choice(["en", "en", "fr", None]), draw.choice([" ", "  ", "\t"]).join(parts)))
    return rows + rows[:50]


@pytest.mark.parametrize("limit,least", [(2000, 10), (5, 3), (40, 2)])
def test_equals_plain_count(spark, limit, least):
    """Small limits take several rounds, in which languages end at different times."""
    rows = made_up(limit)
    docs = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "lang string, text string, n int, phrase string")
    assert mined(docs.repartition(3), limit=limit, least=least) == plain_collocations(rows, limit, least)


def test_later_rounds_find_the_rest(spark, monkeypatch):
    """All pairs at the top go into triples, so that the threshold must sink."""
    monkeypatch.setattr(phrases, "AHEAD", 1)
    rows = [("en", f"a{i} b{i} c{i}") for i in range(30) for _ in range(12)] + [("en", "p q"), ("en", "p r"), ("en", "q s")] * 15
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert mined(docs, limit=32) == plain_collocations(rows, 32)


def test_blocks_lose_and_repeat_nothing(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCK", 64)
    rows = made_up(1, 60) + [("en", "long" * 100 + " in spite of " * 20)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    found = phrases.count_phrases(docs.fillna({"lang": "und", "text": ""}), (1, 2, 3))
    counted = {(r.lang, r.phrase): r.f for r in found.collect()}
    monkeypatch.undo()
    whole = phrases.count_phrases(docs.fillna({"lang": "und", "text": ""}), (1, 2, 3))
    assert counted == {(r.lang, r.phrase): r.f for r in whole.collect()}


def test_no_documents(spark):
    assert mined(spark.createDataFrame([], "lang string, text string")) == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    docs = queries.documents(spark, f"{data_root}/{folder}")
    rows = [tuple(r) for r in docs.select("lang", "text").collect()]
    found = queries.language_phrases(spark, f"{data_root}/{folder}")
    assert sorted(tuple(r) for r in found.select(*map(F.col, COLUMNS)).collect()) == plain_collocations(rows)
