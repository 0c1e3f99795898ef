"""Removal of repeated passages, and the corpus pipeline from end to end. Planted texts are made up."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import repeats

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw, n):
    return " ".join("".join(draw.choices("abcdefghilmnoprstuvé", k=draw.randint(2, 8))) for _ in range(n))


def plain_removal(texts, window):
    """Every byte goes that a string of `window` bytes with two or more starts covers."""
    data = [(t or "").encode() for t in texts]
    starts = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    kept = []
    for text, d in zip(texts, data, strict=True):
        gone = {i + k for i in range(len(d) - window + 1) if starts[d[i : i + window]] > 1 for k in range(window)}
        left = bytes(b for i, b in enumerate(d) if i not in gone)
        kept.append(None if text is None else left.decode(errors="ignore"))
    return kept


@pytest.mark.parametrize("window", [32, 45, 200, 400])
def test_removal_equals_plain_version(spark, window):
    draw = random.Random(window)
    shared = [prose(draw, n) for n in (8, 40, 51, 90)]
    texts = [prose(draw, 30) + draw.choice(["", " "]) + draw.choice(shared) + prose(draw, draw.choice([0, 50])) for _ in range(25)]
    texts += [None, "", shared[1], shared[1][3:], "é" * 500, shared[3] * 3]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = repeats.remove_repeats(docs.repartition(3), window=window).orderBy("doc_id").collect()
    assert [r.text for r in found] == plain_removal(texts, window)


def test_window_shorter_than_its_anchor(spark):
    with pytest.raises(ValueError, match="32 bytes"):
        repeats.remove_repeats(spark.createDataFrame([(1, "a")], "doc_id long, text string"), window=31).count()


def test_pipeline_from_end_to_end(spark, data_root, tmp_path, monkeypatch):
    draw = random.Random(9)
    passage, copied = prose(draw, 51), prose(draw, 300)
    own = [prose(draw, 60) for _ in range(8)]
    made = [f"{t} {passage} {t[::-1]}" for t in own] + [copied, copied, copied + " end"] + [prose(draw, 80), "", None]
    first = 10**6
    rows = [(first + i, t, "en", "made up", len(t or "")) for i, t in enumerate(made)]
    stored = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    planted = spark.createDataFrame(rows, DOCS).select([F.col(f.name).cast(f.dataType) for f in stored.schema])
    stored.union(planted).write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    after = {}

    def kept(name, stage):
        def run(spark, docs, data_dir):
            after[name] = stage(spark, docs, data_dir).checkpoint()
            return after[name]

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [kept(*s) for s in corpus_pipeline.STAGES])
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    texts = {name: {r.doc_id: r.text for r in after[name].select("doc_id", "text").collect()} for name, _ in corpus_pipeline.STAGES[:-1]}
    toxic = {r.doc_id for r in labels.where("toxic = 1").collect()}
    clean = {r.doc_id for r in labels.where("toxic = 0").collect()}
    # Few labels are learned from here; the toxicity tests measure the rates on more.
    assert len(toxic & texts["toxicity"].keys()) < 0.5 * len(toxic)
    assert len(clean - texts["toxicity"].keys()) < 0.02 * len(clean)
    assert set(range(first, first + len(made))) <= texts["toxicity"].keys()
    assert len({first + 8, first + 9, first + 10} & texts["near_duplicates"].keys()) == 1
    cut = texts["repeated_strings"]
    assert all(passage not in cut[first + i] and own[i] in cut[first + i] for i in range(8))
    assert cut[first + 11] == made[11]
    assert texts["secrets"].keys() == cut.keys()
    assert {r.doc_id for r in pieces.select("doc_id").distinct().collect()} == cut.keys()
