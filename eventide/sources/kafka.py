"""Kafka topics as record tables and streams.

A record table has ``topic, kafka_partition, kafka_offset, kafka_ts,
value`` (the value as a UTF-8 string).  ``read_stream`` gives that shape
from a live topic through Spark's Kafka source, whose offsets live in the
query checkpoint; the functions below work the same on a stored table of
records and on such a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import ms_to_timestamp
from eventide.operators import records

NAME_COLS = ["topic", "kafka_partition", "kafka_offset"]


def decode(raw: DataFrame) -> DataFrame:
    """Spark's Kafka rows (binary ``value``, ``partition``, ``offset``,
    ``timestamp``) to a record table."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Stream the topics as a record table.  ``earliest`` starts at the
    beginning of each partition when the query has no checkpoint yet;
    ``latest`` reads only records appended after the start."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return decode(reader.load())


def distinct_records(df: DataFrame, watermark: str | None = None) -> DataFrame:
    """One row per record name; re-read copies collapse.

    On a stream give ``watermark`` (a delay on ``kafka_ts``) so the state
    of seen names is bounded."""
    if df.isStreaming and watermark:
        return df.withWatermark("kafka_ts", watermark).dropDuplicatesWithinWatermark(NAME_COLS)
    return df.dropDuplicates(NAME_COLS)


def with_event_time(df: DataFrame, zero_delay_watermark: bool = True) -> DataFrame:
    """Add ``event_time`` from field 1 (epoch ms) of a parsable value, else
    null.  On a stream a zero-delay watermark is put on it."""
    parsed = records.parse_event_records(df, keep_value=True)
    out = parsed.withColumn("event_time", ms_to_timestamp(F.col("ts"))).drop("ok", *[n for n, _ in records.EVENT_FIELDS])
    if df.isStreaming and zero_delay_watermark:
        out = out.withWatermark("event_time", "0 seconds")
    return out


def ingest_events(df: DataFrame, watermark: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse distinct records into events with their event time.

    Returns ``(events, quarantine)``: events carry the record name, the five
    typed fields and ``event_time``; the quarantine keeps the record name,
    value and a reason for every record that does not parse.
    """
    unique = distinct_records(df, watermark)
    good, bad = records.split_parsed(unique)
    good = good.withColumn("event_time", ms_to_timestamp(F.col("ts")))
    return good, bad


def to_sink_rows(df: DataFrame, value_col: str = "value", topic: str | None = None) -> DataFrame:
    """Rows for Spark's Kafka sink: a string ``value`` and no key (and a
    ``topic`` column when one is given)."""
    out = df.filter(F.col(value_col).isNotNull()).select(F.col(value_col).cast("string").alias("value"))
    return out.withColumn("topic", F.lit(topic)) if topic else out


def write_stream(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, **options: str):
    """Start a stream writing values to one topic.  Delivery is at least
    once: after a failure a batch may be written again."""
    writer = (
        to_sink_rows(df)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
    for key, value in options.items():
        writer = writer.option(key, value)
    return writer.start()
