"""The sliding-window analytics job on a stream, exactly once.

Every micro-batch classifies its rows with the per-row watermark rule (as
``eventide.streaming.windows``) and writes mergeable partial results to
folders named by its batch id:

* ``windows``: per user and window, count, sum and count of durations,
  maximum duration and the best (duration, -seq, event_id) row;
* ``pages``: per user, window and page, duration sum and count (the input
  of the top pages by mean duration);
* ``top_rows``: per page and window, the batch's two longest rows.

Each result is a merge of the partials: sums add, maxima take the larger,
and the top two of a union are the top two of the parts' top twos.  A
replayed batch overwrites its own folders, so a restart neither loses nor
double-counts a row, and the results equal the table form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators import lateness, windows
from eventide.streaming import batches


def start(
    stream: DataFrame,
    out_root: str,
    checkpoint: str,
    size: str = "30 seconds",
    slide: str = "10 seconds",
    delay_ms: int = 100,
    trigger: dict | None = None,
) -> StreamingQuery:
    root = out_root.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull() & F.col("seq").isNotNull())
        rows.persist()
        try:
            prior = batches.clock_before(spark, root, batch_id)
            classified = lateness.classify_rows(rows, size, slide, delay_ms=delay_ms, prior_max=prior)
            counted = classified.filter(F.col("lateness_class") == lateness.ON_TIME)
            best = F.max_by(
                F.struct("duration", (-F.col("seq")).alias("neg_seq"), "event_id"),
                F.when(F.col("duration").isNotNull(), F.struct("duration", (-F.col("seq")).alias("neg_seq"))),
            )
            per_window = counted.groupBy("user_id", "window_start", "window_end").agg(
                F.count(F.lit(1)).alias("n_events"),
                F.sum("duration").alias("sum_duration"),
                F.count("duration").alias("n_duration"),
                F.max("duration").alias("max_duration"),
                best.alias("best"),
            )
            per_window.write.mode("overwrite").parquet(f"{root}/windows/batch={int(batch_id)}")
            pages = counted.filter(F.col("page").isNotNull() & F.col("duration").isNotNull())
            pages.groupBy("user_id", "window_start", "window_end", "page").agg(
                F.sum("duration").alias("sum_duration"), F.count(F.lit(1)).alias("n_events"), windows.exact_sum("duration").alias("exact")
            ).write.mode("overwrite").parquet(f"{root}/pages/batch={int(batch_id)}")
            top = windows.top_k(
                counted.filter(F.col("page").isNotNull() & F.col("duration").isNotNull()),
                ["page", "window_start"],
                [F.col("duration").desc(), F.col("seq").asc()],
                2,
            )
            top.select("page", "window_start", "window_end", "duration", "event_id", "seq").write.mode("overwrite").parquet(
                f"{root}/top_rows/batch={int(batch_id)}"
            )
            newest = batches.latest(prior, rows.agg(F.max("ts")).first()[0])
            batches.write_clock(spark, root, batch_id, newest)
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_windows(spark: SparkSession, out_root: str) -> DataFrame:
    """Per user and window: count, duration sum, mean and maximum, and the
    id of the longest event (earliest arrival on ties)."""
    parts = spark.read.parquet(f"{out_root.rstrip('/')}/windows")
    merged = parts.groupBy("user_id", "window_start", "window_end").agg(
        F.sum("n_events").alias("n_events"),
        F.sum("sum_duration").alias("sum_duration"),
        F.sum("n_duration").alias("_n_duration"),
        F.max("max_duration").alias("max_duration"),
        F.max("best").alias("_best"),
    )
    return merged.select(
        "user_id",
        "window_start",
        "window_end",
        "n_events",
        "sum_duration",
        (F.col("sum_duration") / F.col("_n_duration")).alias("avg_duration"),
        "max_duration",
        F.col("_best.event_id").alias("max_event_id"),
    )


def read_top_pages(spark: SparkSession, out_root: str, k: int = 2) -> DataFrame:
    """Per user and window, the ``k`` pages with the highest mean duration."""
    parts = spark.read.parquet(f"{out_root.rstrip('/')}/pages")
    merged = parts.groupBy("user_id", "window_start", "window_end", "page").agg(
        F.sum("sum_duration").alias("sum_duration"),
        F.sum("n_events").alias("n_events"),
        # A part without an exact sum leaves the whole without one.
        F.when(F.count("exact") == F.count("*"), F.try_sum("exact")).alias("exact"),
    ).withColumn("avg_duration", F.col("sum_duration") / F.col("n_events"))
    ranked = windows.top_k(merged, ["user_id", "window_start"], [*windows.by_mean("exact", "n_events", "avg_duration"), F.col("page").asc()], k)
    return ranked.select(
        "user_id", "window_start", "window_end", F.col("rank").cast("int"), "page", "sum_duration", "n_events", "avg_duration"
    )


def read_top_rows(spark: SparkSession, out_root: str, k: int = 2) -> DataFrame:
    """Per page and window, the ``k`` longest events (top of the batches' tops)."""
    parts = spark.read.parquet(f"{out_root.rstrip('/')}/top_rows")
    ranked = windows.top_k(parts, ["page", "window_start"], [F.col("duration").desc(), F.col("seq").asc()], k)
    return ranked.select("page", "window_start", "window_end", F.col("rank").cast("int"), "duration", "event_id", "seq")
