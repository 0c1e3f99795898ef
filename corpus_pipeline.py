"""Prepares a training corpus: from raw documents to packed sequences.

Toxic documents go, one of each group of near-duplicates stays, long strings that occur more than
once are cut out, secrets are masked, and what is left is packed. Every stage gets what the one
before it kept, from storage, so that a lost executor repeats a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import packing, queries, repeats, secrets, simhash
from marketlens.llm.text import tokenizer_path
from marketlens.session import fresh_dir


#: Passages of over 50 words have more bytes than this in any language with an alphabet.
REPEATED_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model of the labels in `data_dir` takes for harmless."""
    model = queries.toxicity_model(spark, docs, data_dir)
    return model.score(docs, score="_toxicity").where("_toxicity < 0.5").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group whose SimHash fingerprints link."""
    return simhash.keep_one_each(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents without the passages that occur more than once."""
    return _counted(repeats.remove_repeats(docs, window=REPEATED_BYTES))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their secrets masked."""
    return _counted(secrets.mask_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents in training sequences."""
    path = tokenizer_path(queries.WORD_IDS)
    return packing.pack_documents(docs, path, queries.SEQUENCE_TOKENS, queries.END_ID)


def _counted(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeats),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents in `data_dir` and returns the packed pieces."""
    docs = queries.documents(spark, data_dir)
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
