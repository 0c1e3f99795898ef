"""Spelling variants against a plain version. All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import pytest

from marketlens.llm import variants

COLUMNS = ["word", "form", "root", "n", "n_near", "form_n"]


def patterns(word):
    """The word with a gap in place of each letter, and with one put between any two."""
    swapped = {f"{word[:i]}*{word[i + 1 :]}" for i in range(len(word))}
    return swapped, {f"{word[:i]}*{word[i:]}" for i in range(len(word) + 1)}


def near_by_pattern(words):
    """All near words: both have the same letter swapped, or one swapped where the other gets one more."""
    swapped, longer = defaultdict(set), defaultdict(set)
    for word in words:
        for found, own in zip((swapped, longer), patterns(word)):
            for pattern in own:
                found[pattern].add(word)
    near = {}
    for word in words:
        own, more = patterns(word)
        near[word] = set().union(*(swapped[p] | longer[p] for p in own), *(swapped[p] for p in more)) - {word}
    return near


def plain_variants(texts, shortest=6, least=5, times=5):
    counts = Counter()
    for text in texts:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        counts.update(re.findall("[A-Za-zÀ-ÿ]+", lower))
    n = {w: c for w, c in counts.items() if len(w) >= shortest and c >= least}
    near = near_by_pattern(n)
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    forms = {w: f for w, f in best.items() if n[f] >= times * n[w]}

    def root(word):
        return root(forms[word]) if word in forms else word

    return sorted((w, forms.get(w), root(w), c, len(near[w]), n.get(forms.get(w))) for w, c in n.items())


@pytest.fixture(scope="module")
def texts():
    """Words with misspellings of misspellings, ties, accents and anagrams."""
    draw = random.Random(3)
    letters = "abcdeilnorstuéüÿ"
    words = {"".join(draw.choices(letters, k=draw.randint(5, 11))): draw.choice([5, 30, 160, 900]) for _ in range(150)}
    for _ in range(3):
        for word, n in list(words.items()):
            i, c = draw.randrange(len(word)), draw.choice(letters)
            changed = draw.choice([word[:i] + c + word[i:], word[:i] + word[i + 1 :], word[:i] + c + word[i + 1 :]])
            words.setdefault(changed, max(4, n // draw.choice([1, 5, 6])))
    running = [w if draw.random() < 0.9 else w.upper().lower().capitalize() for w, n in words.items() for _ in range(n)]
    draw.shuffle(running)
    parts = [draw.choice([" ", ", ", "1", "\n", "ß1 "]).join(running[i : i + 500]) for i in range(0, len(running), 500)]
    return [*parts, None, "", "123 --", parts[0]]


@pytest.mark.parametrize("cell", [variants.CELL_WORDS, 3])
def test_equals_all_pairs(spark, texts, monkeypatch, cell):
    monkeypatch.setattr(variants, "CELL_WORDS", cell)
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    found = variants.spelling_variants(docs)
    assert found.columns == COLUMNS
    wanted = plain_variants(texts)
    assert sorted(tuple(r) for r in found.collect()) == wanted
    assert any(form != root for _, form, root, *_ in wanted if form)


def test_no_documents(spark):
    assert variants.spelling_variants(spark.createDataFrame([], "text string")).collect() == []


def test_one_edit():
    near = [("abcd", "abd"), ("abcd", "xbcd"), ("abcd", "abcde"), ("aab", "ab"), ("a", "")]
    far = [("abcd", "abcd"), ("abcd", "bacd"), ("abcd", "ab"), ("abcd", "xbcde"), ("ab", "ba")]
    assert all(variants.one_edit_apart(*p) and variants.one_edit_apart(*p[::-1]) for p in near)
    assert not any(variants.one_edit_apart(*p) or variants.one_edit_apart(*p[::-1]) for p in far)
