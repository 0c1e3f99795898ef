"""Corpus queries over a folder of tables: each applies one operator to all documents."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (
    archives,
    fertility,
    lexicon_prints,
    packing,
    phrases,
    pieces,
    repeats,
    secrets,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from marketlens.llm.text import tokenizer_path
from marketlens.session import fresh_dir

WORD_IDS, BYTE_IDS, PIECES = "word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"
#: Closes every document in files and packed sequences.
END_ID = 2
SEQUENCE_TOKENS = 4096
CONTEXT_TOKENS = 512
#: One document in so many is never learned from, so that scores can be checked on it.
HOLDOUT = 5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash of every document and the least doc_id of its near-duplicate component."""
    return simhash.near_duplicates(documents(spark, data_dir))


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % HOLDOUT == 0, F.lit(False))


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """A model that learns from the labels of all documents but the held-out ones."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return toxicity.fit_on(docs, labels.where(~held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its label was held out from learning."""
    docs = documents(spark, data_dir)
    scored = toxicity_model(spark, docs, data_dir).score(docs.select("doc_id", "text"))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents, packed into training sequences."""
    docs, path = documents(spark, data_dir), tokenizer_path(WORD_IDS)
    return packing.pack_documents(docs, path, SEQUENCE_TOKENS, END_ID)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps without the long strings that occur more than once."""
    return repeats.repeat_digests(documents(spark, data_dir))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ids of all documents to binary files and describes what the files hold."""
    docs, folder = documents(spark, data_dir), fresh_dir(spark, "token_files")
    return token_files.token_file_digests(docs, folder, tokenizer_path(WORD_IDS), END_ID)


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's pieces and of the text that they decode to."""
    return pieces.encoding_digests(documents(spark, data_dir), tokenizer_path(PIECES))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by kind and place."""
    return secrets.secret_spans(documents(spark, data_dir))


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the fingerprint of every document withstands an edit.

    The edit puts the beginning of the next document (in descending doc_id order) in place of
    the last third. Its likeness to the original and that of the next document show whether
    fingerprints tell edits from other texts.
    """
    docs = documents(spark, data_dir)
    lexicon = lexicon_prints.build_lexicon(docs)

    def compared(text: str, after: str) -> tuple:
        size = len(text) // 3
        edited = text[: len(text) - size] + after[:size]
        own, new, other = map(lexicon.print, (text, edited, after))
        alike = lexicon_prints.likeness(own, new), lexicon_prints.likeness(own, other)
        return len(text), hashlib.sha256(edited.encode()).hexdigest(), own, new, *alike

    fields = (
        "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )
    return lexicon_prints.with_next(docs, compared, fields)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return fertility.quality_rules(documents(spark, data_dir), tokenizer_path(PIECES))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the context."""
    path = tokenizer_path(BYTE_IDS)
    return token_counts.count_tokens(documents(spark, data_dir), path, CONTEXT_TOKENS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to web archives that hold every payload once, and reads these back."""
    pages, folder = spark.read.parquet(f"{data_dir}/pages.parquet"), fresh_dir(spark, "archives")
    index = archives.index_archives(archives.write_archives(pages, folder), folder)
    return archives.resolve_revisits(index)


ARCHIVED_PAGES_SQL = f"""
WITH p AS (
  SELECT page_id, strlen(COALESCE(html, '')) AS payload_bytes, sha1(COALESCE(html, '')) AS payload_digest FROM pages
),
originals AS (
  SELECT payload_digest, MAX(page_id) AS original FROM p WHERE payload_bytes >= {archives.LEAST_BYTES} GROUP BY 1
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN page_id < original THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN page_id < original THEN original END AS refers_to
FROM p LEFT JOIN originals USING (payload_digest)
"""


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words stand together most often against apart."""
    return phrases.collocations(documents(spark, data_dir))
