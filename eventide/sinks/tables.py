"""Keyed upserts and exactly-once appends as DataFrame plans.

``upsert`` computes the target table after inserting new keys and replacing
existing ones.  Running it twice with the same updates gives the same table.

``append_batch_once`` is the idempotent micro-batch sink used from
``foreachBatch``: each batch is written to its own folder named by the
query id and batch id, with overwrite.  A batch retried after a failure
replaces its own folder, and a batch that was committed before the failure
is skipped, so every row lands exactly once without a transaction manager.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` (nulls kept)."""
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*key).agg(best.alias("_row")).select(*key, *[F.col(f"_row.{v}").alias(v) for v in values])


def upsert(target: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Target rows with keys absent from ``updates``, plus all of ``updates``
    (which must hold one row per key).  Null keys match nothing.

    Both sides meet in one pass, so the updates are computed once."""
    both = target.withColumn("_new", F.lit(False)).unionByName(updates.select(*target.columns).withColumn("_new", F.lit(True)))
    updated = F.max("_new").over(Window.partitionBy(*key))
    for name in key:
        updated = updated & F.col(name).isNotNull()
    return both.withColumn("_updated", updated).filter(F.col("_new") | ~F.col("_updated")).drop("_new", "_updated")


def batch_path(table_path: str, query_id: str, batch_id: int) -> str:
    return f"{table_path.rstrip('/')}/query={query_id}/batch={int(batch_id)}"


def append_batch_once(batch: DataFrame, batch_id: int, table_path: str, query_id: str, fmt: str = "parquet") -> None:
    """Write one micro-batch exactly once (see the module docstring).

    A replayed batch has the same id and, from a replayable source, the
    same rows; overwriting its own folder leaves one copy of them.
    """
    batch.write.mode("overwrite").format(fmt).save(batch_path(table_path, query_id, batch_id))


def read_batches(spark, table_path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """All committed batches of a table written by ``append_batch_once``."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(table_path).drop("query", "batch")
