"""Filtering, side outputs, routing, merging and redistribution.

Side outputs are plain DataFrames derived from one input plan.  To feed
several sinks from one read of a stream, use ``write_outputs`` inside
``foreachBatch``: the micro-batch is cached once and every output is
written from the cache.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.numbers import long_text
from eventide.functions.strings import space_tokens


def side_output(df: DataFrame, predicate: Column) -> dict[str, DataFrame]:
    """``main`` keeps every row; ``side`` holds a copy of the matching rows."""
    return {"main": df, "side": df.filter(F.coalesce(predicate, F.lit(False)))}


def route_column(predicate: Column, when_true: str, otherwise: str) -> Column:
    """Name of the single route each row takes (null predicates take
    ``otherwise``), so every row is on exactly one route."""
    return F.when(F.coalesce(predicate, F.lit(False)), F.lit(when_true)).otherwise(F.lit(otherwise))


def split_route(df: DataFrame, predicate: Column, when_true: str, otherwise: str, route_col: str = "route") -> DataFrame:
    """Tag each row with its route; write with ``partitionBy(route_col)`` to
    give each route its own folder from one pass over the input."""
    return df.withColumn(route_col, route_column(predicate, when_true, otherwise))


def write_outputs(batch: DataFrame, writers: Mapping[str, Callable[[DataFrame], None]], outputs: Callable[[DataFrame], Mapping[str, DataFrame]]) -> None:
    """Write several outputs of one micro-batch from a single cached read."""
    batch.persist()
    try:
        for name, frame in outputs(batch).items():
            if name in writers:
                writers[name](frame)
    finally:
        batch.unpersist()


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge inputs of one schema by column name, duplicates kept."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def co_map(text: DataFrame, numbers: DataFrame, text_col: str = "value", number_col: str = "cnt") -> DataFrame:
    """Map two inputs of different types to one: text upper-cased, numbers
    printed in decimal; ``side`` tells them apart."""
    left = text.select(F.lit("text").alias("side"), F.upper(text_col).alias("out"))
    right = numbers.select(F.lit("number").alias("side"), long_text(number_col).alias("out"))
    return left.unionByName(right)


def co_flat_map(text: DataFrame, numbers: DataFrame, text_col: str = "value", number_col: str = "cnt") -> DataFrame:
    """Flat-map two inputs to one: text lines into their tokens, non-null
    numbers printed in decimal."""
    left = text.select(F.lit("text").alias("side"), F.explode(space_tokens(F.col(text_col))).alias("out"))
    right = numbers.filter(F.col(number_col).isNotNull()).select(
        F.lit("number").alias("side"), long_text(number_col).alias("out")
    )
    return left.unionByName(right)


def redistribute(df: DataFrame, n: int = 5, mode: str = "round_robin", key: str | None = None) -> DataFrame:
    """Spread rows over ``n`` partitions without changing any value.

    Modes: ``round_robin`` (even spread), ``single`` (one partition),
    ``hash`` (by a 64-bit hash of ``key``), ``range`` (by ranges of ``key``).
    """
    if mode == "round_robin":
        return df.repartition(n)
    if mode == "single":
        return df.repartition(1)
    if mode == "hash":
        return df.repartition(n, F.xxhash64(F.col(key)))
    if mode == "range":
        return df.repartitionByRange(n, F.col(key))
    raise ValueError(f"unknown mode {mode!r}")
