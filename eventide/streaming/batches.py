"""Folders that the micro-batches of a stream write.

Under a root, each part of a stream's output (rows, state) has one folder per
batch.  A batch reads the state that the batch before it left and overwrites
its own folders, so one that runs again after a failure replaces what it
wrote.  ``CLOCK`` is written last: what a batch wrote counts once its clock is
there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CLOCK = "clock"


def folder(root: str, part: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{part}/batch={int(batch_id)}"


def write(df: DataFrame, root: str, part: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(folder(root, part, batch_id))


def read(spark: SparkSession, root: str, part: str, batch_id: int) -> DataFrame:
    """What one batch wrote."""
    return spark.read.parquet(folder(root, part, batch_id))


def write_clock(spark: SparkSession, root: str, batch_id: int, time: int | None) -> None:
    """Mark a batch as done, with the latest time that the stream has seen."""
    write(spark.range(1).select(F.lit(time).cast("bigint").alias("time")), root, CLOCK, batch_id)


def latest(*times: int | None) -> int | None:
    """The latest of some times, of which any may be missing."""
    return max((t for t in times if t is not None), default=None)


def clock_before(spark: SparkSession, root: str, batch_id: int) -> int | None:
    """The time that the batch before this one left; none for the first batch."""
    return read(spark, root, CLOCK, batch_id - 1).first()["time"] if batch_id else None


def last_done(spark: SparkSession, root: str) -> int:
    """The number of the last batch that is done."""
    return spark.read.parquet(f"{root.rstrip('/')}/{CLOCK}").agg(F.max("batch")).first()[0]


def read_done(spark: SparkSession, root: str, part: str) -> DataFrame:
    """A part's rows from all batches that are done."""
    rows = spark.read.parquet(f"{root.rstrip('/')}/{part}")
    return rows.filter(F.col("batch") <= last_done(spark, root)).drop("batch")
