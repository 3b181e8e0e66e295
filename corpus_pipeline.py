"""From raw documents to token ids, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the one
before it kept: documents of unknown language go, one document of each group
of near copies stays, documents that hold benchmark passages go, secrets are
masked, and the texts left are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm import decontamination, language, pieces, secret_scan, simhash
from eventide.session import scratch_path
from eventide.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language the classifier rejects."""
    return language.keep_known(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group within three bits of SimHash."""
    return simhash.keep_one(docs, shingle=3, max_bits=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return decontamination.clean(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def masked_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, access keys and other secrets by a mark."""
    return secret_scan.redact(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text, checked by decoding them."""
    return pieces.encode_documents(docs)


STAGES = [
    ("language", known_language),
    ("near_copies", without_near_copies),
    ("benchmark", without_benchmark),
    ("secrets", masked_secrets),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each result written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
