"""Corpus jobs over a folder of tables: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm import (
    decontamination,
    fingerprints,
    language,
    main_text,
    near_duplicates,
    packing,
    personal_data,
    quality,
    repeated_passages,
    sharding,
    source_divergence,
    url_reputation,
)

#: The tokenizer that packing uses, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The path of the default tokenizer."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's class of near duplicates: doc_id and class_id."""
    return near_duplicates.near_duplicate_classes(_table(spark, source_dir, "documents"))


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    return personal_data.personal_data_summary(_table(spark, source_dir, "documents"))


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that stand elsewhere too."""
    return repeated_passages.remove_repeated_passages(_table(spark, source_dir, "documents"))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, in windows of ten words."""
    return decontamination.contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document: doc_id, held_out, lang_pred, score and accepted.

    The models learn from three quarters of the labelled documents; held_out marks the others.
    Without any labelled document all languages are unknown.
    """
    documents = _table(spark, source_dir, "documents")
    labelled = documents.filter("text is not null and lang is not null").filter(~language.is_held_out(F.col("doc_id")))
    models = None if labelled.isEmpty() else language.learn_languages(labelled)
    found = language.identify_languages(documents, models)
    return found.select("doc_id", language.is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page may stay, by rules for addresses and by how well its host's pages read."""
    pages = _table(spark, source_dir, "pages")
    return url_reputation.judge_urls(pages, url_reputation.page_outcomes(pages))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of each document's text and whether it reads like good prose."""
    return quality.judge_quality(_table(spark, source_dir, "documents"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The article on each page, without the template of its host."""
    return main_text.main_text(_table(spark, source_dir, "pages"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 40 shards of equal counts, along a Hilbert curve over their metadata."""
    placed = sharding.hilbert_shards(_table(spark, source_dir, "documents"), ["source", "lang", "n_chars"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as pieces in training sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer_file())


def linked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's fingerprint and the component of documents whose fingerprints are close."""
    return fingerprints.linked_fingerprints(_table(spark, source_dir, "documents"))


def source_word_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that set each apart."""
    return source_divergence.source_divergence(_table(spark, source_dir, "documents"))
