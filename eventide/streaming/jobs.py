"""Stream forms of the jobs: the same plans run on ``readStream`` inputs,
with checkpoints so a stopped or failed query resumes without loss or
double counting."""

from __future__ import annotations

import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sinks.tables import append_batch_once
from eventide.sources.files import table_stream

EVENT_LOG_COLS = ["seq", "event_id", "ts", "user_id", "page", "duration"]


def append_events_once(spark: SparkSession, data_dir: str, table: str, checkpoint: str, table_name: str = "page_events") -> None:
    """Append every event to an event-log table exactly once.

    Each micro-batch overwrites its own batch folder and the checkpoint records
    which batches are done, so a retried batch replaces itself.  A new
    checkpoint reads the events from the start again; it gets folders of its
    own and leaves out what the table has from others, by ``seq``.
    """
    query = f"{zlib.crc32(checkpoint.encode()):08x}"
    stored = _stored_elsewhere(spark, table, query)

    def append(batch: DataFrame, batch_id: int) -> None:
        new = batch if stored is None else batch.join(stored, "seq", "left_anti")
        append_batch_once(new, batch_id, table, query)

    writer = table_stream(spark, data_dir, table_name).select(*EVENT_LOG_COLS).writeStream.foreachBatch(append)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _stored_elsewhere(spark: SparkSession, table: str, query: str) -> DataFrame | None:
    """``seq`` of the rows that other queries appended; None for a new table."""
    try:
        rows = spark.read.option("basePath", table).schema("seq bigint, query string, batch int").parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows.filter(F.col("query") != query).select("seq")


def run_available(df: DataFrame, sink_path: str, checkpoint: str, fmt: str = "parquet", output_mode: str = "append") -> None:
    """Process everything available now into a file sink, then stop."""
    query = (
        df.writeStream.format(fmt)
        .outputMode(output_mode)
        .option("path", sink_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def start_record_ingest(stream: DataFrame, out_root: str, checkpoint: str, trigger: dict | None = None):
    """Parse a stream of topic records into events with their event time,
    writing parsed rows and the quarantine of unparsable records to folders
    named by batch id.  Offsets live in the checkpoint and a replayed batch
    replaces its folders, so a restart neither loses nor repeats a record;
    re-read copies of a record are collapsed by ``read_ingested``."""
    from eventide.sources import kafka

    root = out_root.rstrip("/")

    def process(batch: DataFrame, batch_id: int) -> None:
        good, bad = kafka.ingest_events(batch)
        good.write.mode("overwrite").parquet(f"{root}/events/batch={int(batch_id)}")
        bad.write.mode("overwrite").parquet(f"{root}/quarantine/batch={int(batch_id)}")

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """Parsed events, one row per record name (re-read copies collapsed)."""
    from eventide.sources import kafka

    return kafka.distinct_records(spark.read.parquet(f"{out_root.rstrip('/')}/events").drop("batch"))
