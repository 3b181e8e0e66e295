"""Windowed counts with late-data handling on a stream, exactly once.

Each micro-batch is classified with the same per-row watermark rule as the
table form (``eventide.operators.lateness``): the watermark before a row
is the largest event time of every earlier row - earlier batches included -
minus the delay.  The batch then writes, to its own folder named by its
batch id:

* ``counts``: its partial counts per key and window (on-time and accepted
  rows), and how many of them were accepted late;
* ``late``: the rows dropped as too late, unchanged;
* ``clock``: the largest event time so far, which the next batch reads.

A batch folder is overwritten when the batch runs again, and the query
checkpoint records which batches are done, so stopping, failing and
restarting neither loses nor double-counts a row.  Because the watermark
rule is per row, the final counts do not depend on how the input was cut
into batches: they equal the table form.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators import lateness
from eventide.streaming import batches


def start_window_counts(
    stream: DataFrame,
    out_root: str,
    checkpoint: str,
    keys: Sequence[str],
    size: str | int,
    slide: str | int | None = None,
    delay_ms: int = 0,
    lateness_ms: int = 0,
    ts_col: str = "ts",
    order_col: str = "seq",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the stream; read results with ``read_window_counts`` and
    ``read_late_rows``.  Micro-batches must arrive in ``order_col`` order."""
    keys = list(keys)

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.filter(F.col(ts_col).isNotNull() & F.col(order_col).isNotNull())
        for k in keys:
            rows = rows.filter(F.col(k).isNotNull())
        rows.persist()
        try:
            prior = batches.clock_before(spark, out_root, batch_id)
            classified = lateness.classify_rows(
                rows, size, slide, delay_ms=delay_ms, lateness_ms=lateness_ms, ts_col=ts_col, order_col=order_col, prior_max=prior
            )
            kept = classified.filter(F.col("lateness_class") != lateness.LATE_DROPPED)
            counts = kept.groupBy(*keys, "window_start", "window_end").agg(
                F.count(F.lit(1)).alias("n_events"),
                F.count(F.when(F.col("lateness_class") == lateness.LATE_ACCEPTED, F.lit(1))).alias("n_late_accepted"),
            )
            batches.write(counts, out_root, "counts", batch_id)
            late = lateness.late_rows(classified).drop("lateness_class")
            batches.write(late, out_root, "late", batch_id)
            newest = batches.latest(prior, rows.agg(F.max(ts_col)).first()[0])
            batches.write_clock(spark, out_root, batch_id, newest)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_window_counts(spark: SparkSession, out_root: str, keys: Sequence[str]) -> DataFrame:
    """Final counts per key and window, summed over committed batches."""
    parts = spark.read.parquet(f"{out_root.rstrip('/')}/counts")
    return parts.groupBy(*keys, "window_start", "window_end").agg(
        F.sum("n_events").alias("n_events"), F.sum("n_late_accepted").alias("n_late_accepted")
    )


def read_late_rows(spark: SparkSession, out_root: str) -> DataFrame:
    """Rows the stream set aside as too late."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/late").drop("batch")


def start_watermarked_counts(
    stream: DataFrame,
    out_root: str,
    checkpoint: str,
    keys: Sequence[str],
    time_col: str,
    size: str | int,
    slide: str | int | None = None,
    delay: str = "0 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Counts per key and window on a timestamp column with Spark's own
    streaming aggregation: a watermark of ``delay`` bounds the state, and
    rows later than the watermark are dropped by Spark.  Update mode writes,
    per micro-batch, every window whose count changed, into a folder named
    by the batch id; ``read_latest_counts`` keeps the last value of each."""
    from eventide.operators.windows import bounds_ms, window_of

    counts = (
        stream.withWatermark(time_col, delay)
        .groupBy(*keys, window_of(F.col(time_col), size, slide).alias("_window"))
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(*keys, *[v.alias(k) for k, v in bounds_ms("_window").items()], "n")
        out.write.mode("overwrite").parquet(f"{out_root.rstrip('/')}/batch={int(batch_id)}")

    writer = counts.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_latest_counts(spark: SparkSession, out_root: str, keys: Sequence[str]) -> DataFrame:
    """The last count written for each key and window."""
    parts = spark.read.parquet(out_root)
    latest = F.max_by(F.col("n"), F.col("batch"))
    return parts.groupBy(*keys, "window_start", "window_end").agg(latest.alias("n"))
