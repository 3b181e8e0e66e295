"""Jobs over the corpus tables: one function ``(spark, data_dir)`` each.

Each applies its operator to the whole table with production parameters and
derives digest columns where the operator returns texts or lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    bpe,
    decontamination,
    embeddings,
    html,
    language,
    periodic_runs,
    personal_data,
    pieces,
    secret_scan,
    sharding,
    simhash,
    substring_dedup,
)
from eventide.sources.tables import read_table


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the words and benchmark items it shares in runs of ten words."""
    found = decontamination.contamination(
        read_table(spark, data_dir, "documents", ["doc_id", "text"]),
        read_table(spark, data_dir, "benchmark", ["item_id", "text"]),
    )
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"), "contaminated"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, what is left without passages of twenty words seen earlier."""
    return substring_dedup.digest(
        substring_dedup.remove_repeats(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and the group of near copies it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the places of passwords, access keys and other secrets."""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    base = F.filter("secrets", lambda s: s["rank"] < len(secret_scan.BASE_RULES))
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, rule.kind))).cast("long").alias(f"n_{rule.kind}")
        for rule in secret_scan.BASE_RULES
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.as_text(base), 256).alias("base_sha256"),
        secret_scan.as_text(F.col("secrets")).alias("spans"),
    )


def shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place among eight shards, and with a ninth one added."""
    placed = sharding.shard(read_table(spark, data_dir, "documents", ["doc_id", "text"]), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its exact text."""
    return pieces.encode_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, predicted from its text, with a score."""
    found = language.identify(read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"]))
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's links with close ones of its label, and the group they form."""
    return embeddings.near_duplicates(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"]))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = html.extract(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the places of e-mail and IP addresses, card and phone numbers."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS
    ]
    order = F.array(*map(F.lit, personal_data.KINDS))
    ranked = F.transform(
        F.concat("base", "added"), lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind"))
    )
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secret_scan.as_text(F.col("base")), 256).alias("base_sha256"),
        secret_scan.as_text(F.array_sort(ranked)).alias("spans"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """For each document, its longest periodic run, and digests of all runs and of the text without them."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    found = periodic_runs.find_runs(docs).withColumn("longest", longest)
    length, start, period = F.col("longest.length"), -F.col("longest.col2"), -F.col("longest.col3")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.expr("(1000 * longest.length) div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def word_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the number of its byte-pair tokens, and digests of their ids and decoded text."""
    found = bpe.encode_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.select(
        "doc_id", "n_tokens", F.sha2("token_bytes", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
