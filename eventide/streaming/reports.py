"""Window reports from raw topic records: early, at window end, and corrected.

A record is on time, late or dropped by the rule of
``eventide.operators.lateness``; within a micro-batch records count in order of
append time, and a later batch counts after an earlier one.  Each batch writes

* ``reports``: ``early`` for each on-time record that the marker picks,
  ``on_time`` for each window that the watermark has passed, and ``late`` for
  each record accepted after that, each with the window's count so far;
* ``late``: the records dropped as too late;
* ``rejected``: the records that don't parse;
* ``open``: counts of the windows that may still change, and ``offsets``: the
  unbroken stretches of offsets read from each partition, by which records read
  again are known.

Only the last ``open`` and ``offsets`` are read again.  Stored files may bring a
partition's records in any order; each gap between them is a row of ``offsets``
until it closes.  A live topic brings them in order but may leave gaps for good;
with ``in_order`` each partition is one stretch, so state doesn't grow with the
stream.  The checkpoint lies under the same root: both belong
together, and a stream started on that root goes on where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators import lateness, records
from eventide.operators.scan import running
from eventide.sources.kafka import distinct_records
from eventide.streaming import batches

_PARTITION = ["topic", "kafka_partition"]
_WINDOW = ["user_id", "window_start", "window_end"]
_REPORT = [*_WINDOW, "kind", "n_events"]
#: Offsets of a partition whose stretches are found in one task.
_SPAN = 1_000_000


def _unseen(batch: DataFrame, stretches: DataFrame | None) -> DataFrame:
    """The batch's distinct records whose offsets weren't read before."""
    unique = distinct_records(batch)
    if stretches is None:
        return unique
    same = [F.col(f"r.{c}") == F.col(f"s.{c}") for c in _PARTITION]
    read = F.col("r.kafka_offset").between(F.col("s.first_offset"), F.col("s.last_offset"))
    return unique.alias("r").join(stretches.alias("s"), [*same, read], "left_anti")


def _joined(stretches: DataFrame, keys: list[str]) -> DataFrame:
    """Stretches of offsets that touch each other become one."""
    order = Window.partitionBy(*keys).orderBy("first_offset")
    gap = F.col("first_offset") > F.lag("last_offset").over(order) + 1
    numbered = stretches.withColumn("gap", gap).withColumn("gaps", F.count_if("gap").over(order))
    return _outer(numbered, [*keys, "gaps"])


def _outer(stretches: DataFrame, keys: list[str]) -> DataFrame:
    """The first and last offset of each group."""
    ends = stretches.groupBy(*keys).agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    return ends.select(*_PARTITION, "first_offset", "last_offset")


def _stretches(records: DataFrame, before: DataFrame | None, in_order: bool) -> DataFrame:
    """The stretches read up to now, from those read before and new records."""
    single = records.select(*_PARTITION, F.col("kafka_offset").alias("first_offset"), F.col("kafka_offset").alias("last_offset"))
    if not in_order:
        single = _joined(single.withColumn("span", F.floor(F.col("first_offset") / _SPAN)), [*_PARTITION, "span"])
    both = single if before is None else single.unionByName(before)
    return _outer(both, _PARTITION) if in_order else _joined(both, _PARTITION)


def start(
    stream: DataFrame,
    root: str,
    marker: Column,
    size: str | int = "10 seconds",
    delay_ms: int = 30_000,
    lateness_ms: int = 2_000,
    trigger: dict | None = None,
    in_order: bool = False,
) -> StreamingQuery:
    """Start reporting on a stream of topic records; ``marker`` picks, among the
    parsed fields, the records that cause an early report.  ``in_order`` states
    that each partition's records arrive by rising offset, as from a live topic."""

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = batches.read(spark, root, "offsets", batch_id - 1) if batch_id else None
        parsed = records.parse_event_records(_unseen(batch, seen), keep_value=True).persist()
        good, bad = records.split_parsed(parsed, parse=False)
        order = [F.col(c) for c in ("kafka_ts", *_PARTITION, "kafka_offset")]
        # One pass numbers the records and finds the newest time up to each.
        placed = running(good, [], order, F.unix_micros("kafka_ts"), {"place": ("count", F.lit(1)), "newest": ("max", "ts")})
        prior = batches.clock_before(spark, root, batch_id)
        classified = lateness.classify_rows(
            placed, size, delay_ms=delay_ms, lateness_ms=lateness_ms, order_col="place", prior_max=prior, newest_col="newest"
        )
        # Numbering leaves few large parts; all that follows goes by user and window.
        classified = classified.repartition("user_id", "window_start").persist()
        try:
            newest = batches.latest(prior, classified.agg(F.max("ts")).first()[0])
            watermark = F.lit(None if newest is None else newest - delay_ms - 1).cast("bigint")
            now = lateness.lateness_class(F.col("window_end"), watermark, lateness_ms)

            on_time = F.col("lateness_class") == lateness.ON_TIME
            counts = (
                classified.filter(F.col("lateness_class") != lateness.LATE_DROPPED)
                .groupBy(*_WINDOW)
                .agg(F.count_if(on_time).alias("n_on_time"), F.count("*").alias("n_all"), F.lit(False).alias("reported"))
            )
            before = batches.read(spark, root, "open", batch_id - 1) if batch_id else counts.limit(0)
            totals = (
                before.unionByName(counts)
                .groupBy(*_WINDOW)
                .agg(F.sum("n_on_time").alias("n_on_time"), F.sum("n_all").alias("n_all"), F.max("reported").alias("reported"))
            )
            earlier = F.coalesce(F.when(F.col("kind") == "early", F.col("n_on_time")).otherwise(F.col("n_all")), F.lit(0))
            by_record = (
                lateness.early_fire_emissions(classified, ["user_id"], marker, "place")
                .filter("kind <> 'on_time'")
                .join(before, _WINDOW, "left")
                .withColumn("n_events", F.col("n_events") + earlier)
            )
            ended = _at_end(totals.filter(now != lateness.ON_TIME))
            batches.write(by_record.select(*_REPORT).unionByName(ended), root, "reports", batch_id)
            still_open = totals.filter(now != lateness.LATE_DROPPED).withColumn("reported", now != lateness.ON_TIME)
            batches.write(still_open, root, "open", batch_id)
            batches.write(lateness.late_rows(classified).drop("place", "lateness_class"), root, "late", batch_id)
            batches.write(bad, root, "rejected", batch_id)
            batches.write(_stretches(parsed, seen, in_order), root, "offsets", batch_id)
            batches.write_clock(spark, root, batch_id, newest)
        finally:
            classified.unpersist()
            parsed.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def _at_end(windows: DataFrame) -> DataFrame:
    """The report that a window gives once, when its last on-time record is in."""
    due = windows.filter((F.col("n_on_time") > 0) & ~F.col("reported"))
    return due.select(*_WINDOW, F.lit("on_time").alias("kind"), F.col("n_on_time").alias("n_events"))


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    """All reports so far.  Windows that the watermark hasn't passed yet report
    what they hold now, as they would if the stream ended here."""
    still_open = batches.read(spark, root, "open", batches.last_done(spark, root))
    return batches.read_done(spark, root, "reports").unionByName(_at_end(still_open))
