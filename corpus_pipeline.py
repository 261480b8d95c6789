"""From raw documents to packed training sequences, one stored table after another.

Each stage takes (spark, docs, source_dir), where docs is what the stage before it kept. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm import decontamination, language, near_duplicates, packing, personal_data
from spokes.llm.queries import tokenizer_file


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the labelled languages.

    Without any labelled document there is nothing to judge by, and all with letters stay.
    """
    if docs.filter("text is not null and lang is not null").isEmpty():
        return docs.filter(r"text rlike '\\p{L}'")
    found = language.identify_languages(docs, language.learn_languages(docs))
    return docs.join(found.filter("not accepted").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in which a passage of the benchmark stands."""
    benchmark = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return decontamination.remove_contaminated(docs, benchmark).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Mask personal data in the texts and set n_chars to their new lengths."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in `source_dir` and return the packed pieces.

    Each stage's result is written as Parquet under `spark.checkpoint.dir`, or the warehouse folder
    where that is unset, and read again. A new folder is used for each run, and it stays.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{root}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
