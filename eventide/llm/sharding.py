"""Stable shards by jump consistent hashing, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows in each piece that is numbered by one task.
PIECE_ROWS = 50_000

#: A key jumps about ln(shards) times; more jumps than this don't occur.
MOST_JUMPS = 128


def jump_hash(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key.

    The key's own random numbers say at which shard counts it moves, always to
    the newest shard; the last such move within ``shards`` is its place.  One
    more shard therefore takes its even share of the keys and moves no other.
    A null key has a place like any other.
    """
    if shards < 1:
        raise ValueError("there must be a shard")

    def jump(state: Column, number: Column) -> Column:
        chance = (F.shiftrightunsigned(F.xxhash64(key, number), 11) + 1) / F.lit(float(1 << 53))
        further = F.struct(state["next"].alias("at"), F.floor((state["next"] + 1) / chance).alias("next"))
        return F.when(state["next"] < shards, further).otherwise(state)

    begin = F.struct(F.lit(-1).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(steps, begin, jump, lambda s: s["at"].cast("int"))


def shard(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Place each row of ``docs(doc_id, text)`` in a shard and number it there.

    Returns ``doc_id, size`` (UTF-8 bytes of the text plus one; a null text has
    none), ``text_crc32`` (of the text's bytes, null as empty), ``shard``,
    ``slot`` (from 0 without gaps within the shard) and ``grown_shard`` (the
    place with one more shard).  Rows with the same id share a shard, and
    slots follow the ids' hash, then size and checksum.

    Each shard is numbered in pieces: a piece holds a range of the ids' hashes,
    and the rows of earlier pieces are added to its numbers.
    """
    key = F.col("doc_id")
    body = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        jump_hash(key, shards).alias("shard"),
        jump_hash(key, shards + 1).alias("grown_shard"),
        F.xxhash64("doc_id").alias("place"),
    )
    pieces = docs.count() // (PIECE_ROWS * shards) + 1
    piece = F.floor(F.shiftrightunsigned("place", 11) / F.lit(float(1 << 53)) * pieces).cast("int")
    placed = placed.withColumn("piece", piece)
    # One row per shard and piece: as many rows as the corpus has times PIECE_ROWS.
    counts = docs.select(jump_hash(key, shards).alias("shard"), F.xxhash64("doc_id").alias("place"))
    counts = counts.withColumn("piece", piece).groupBy("shard", "piece").agg(F.count("*").alias("n"))
    before = counts.selectExpr("shard", "piece", "sum(n) over (partition by shard order by piece) - n as earlier")
    numbered = placed.selectExpr(
        "*", "row_number() over (partition by shard, piece order by place, doc_id, size, text_crc32) - 1 as number"
    )
    return numbered.join(before, ["shard", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("number") + F.col("earlier")).alias("slot"), "grown_shard"
    )
