"""Jobs that write: file exports, archives, Parquet with a declared schema,
upserts and exactly-once appends.  Each takes ``(spark, data_dir)``,
writes under the shared ``spark.checkpoint.dir`` and returns what a reader
of the written output sees.
"""

from __future__ import annotations

import struct

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import records
from eventide.session import scratch_path
from eventide.sinks import files, tables
from eventide.sinks.record_files import record_format
from eventide.sources import kafka
from eventide.sources.tables import read_table

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("page", T.StringType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)
TARGET_COLS = ["event_id", "ts", "user_id", "page", "duration", "updated_at"]


# Text formats write timestamps with microseconds, so nothing is lost.
TEXT_FORMAT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def format_sink(spark: SparkSession, data_dir: str, fmt: str = "json", **options: str) -> DataFrame:
    """Write the event log through a chosen format and read it back with
    the input's schema."""
    write_options = read_options = options
    if fmt == "json":
        write_options = read_options = {**TEXT_FORMAT_OPTIONS, **options}
    elif fmt == "csv":
        write_options = {**files.CSV_OPTIONS, **TEXT_FORMAT_OPTIONS, **options}
        read_options = {**files.CSV_READ_OPTIONS, **TEXT_FORMAT_OPTIONS, **options}
    src = read_table(spark, data_dir, "page_events", EVENT_SCHEMA.names)
    path = scratch_path(spark, f"format-sink-{fmt}")
    files.write_format(src, path, fmt, **write_options)
    return spark.read.format(fmt).options(**read_options).schema(EVENT_SCHEMA).load(path)


def word_count_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Word totals written as ``(word,n)`` lines and as CSV (both folders
    overwritten), and each read back."""
    from eventide.plans.text_jobs import text_word_totals

    totals = text_word_totals(spark, data_dir).checkpoint()  # written once, exported twice
    text_path, csv_path = scratch_path(spark, "word-count-text"), scratch_path(spark, "word-count-csv")
    files.write_text(files.tuple_lines(totals, ["word", "n"]), text_path)
    files.write_csv(totals, csv_path)
    as_text = spark.read.option("lineSep", "\n").text(text_path).select(
        F.regexp_extract("value", r"(?s)^\((.*),(-?[0-9]+)\)\z", 1).alias("word"),
        F.regexp_extract("value", r"(?s)^\((.*),(-?[0-9]+)\)\z", 2).cast("bigint").alias("n"),
    )
    schema = T.StructType([T.StructField("word", T.StringType()), T.StructField("n", T.LongType())])
    as_csv = spark.read.options(**files.CSV_READ_OPTIONS).schema(schema).csv(csv_path)
    return {"text": as_text, "csv": as_csv}


def text_word_count_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-sensitive word totals, as read back from the CSV export."""
    return word_count_exports(spark, data_dir)["csv"]


def kafka_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values handed to the output topic: every non-null record value,
    unchanged (``kafka.write_stream`` sends them with at-least-once delivery)."""
    src = read_table(spark, data_dir, "event_lines", ["value"])
    return kafka.to_sink_rows(src)


def hourly_file_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records archived as lines in hourly folders of arrival
    time, files under 5 MiB, read back with their folder name."""
    src = read_table(spark, data_dir, "event_lines", ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "value"])
    unique = kafka.distinct_records(src.filter(F.col("value").isNotNull()))
    path = scratch_path(spark, "hourly-archive")
    files.archive_hourly(unique, path)
    return files.read_archive(spark, path)


RECORD_COLUMNS = "topic string, kafka_partition int, kafka_offset bigint, micros bigint, value string"
RECORD_HEAD = struct.Struct("<iqqHi")


def encode_record(row: tuple) -> bytes:
    """A topic record as bytes: numbers, lengths of topic and value, then both as
    UTF-8.  A null value has the length -1."""
    topic, partition, offset, micros, value = row
    name, data = topic.encode(), b"" if value is None else value.encode()
    return RECORD_HEAD.pack(partition, offset, micros, len(name), -1 if value is None else len(data)) + name + data


def decode_record(data: bytes) -> tuple:
    partition, offset, micros, name, size = RECORD_HEAD.unpack_from(data)
    start = RECORD_HEAD.size + name
    return data[RECORD_HEAD.size : start].decode(), partition, offset, micros, None if size < 0 else data[start:].decode()


def topic_backup_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct topic record, backed up in a compact format of its own and
    restored from the written files."""
    spark.dataSource.register(record_format("topic_backup", RECORD_COLUMNS, encode_record, decode_record))
    src = read_table(spark, data_dir, "event_lines", [*kafka.NAME_COLS, "kafka_ts", "value"])
    backup = kafka.distinct_records(src).select(*kafka.NAME_COLS, F.unix_micros("kafka_ts").alias("micros"), "value")
    path = scratch_path(spark, "topic-backup")
    backup.write.format("topic_backup").mode("overwrite").save(path)
    restored = spark.read.format("topic_backup").load(path)
    return restored.select(*kafka.NAME_COLS, F.timestamp_micros("micros").alias("kafka_ts"), "value")


TOPIC_BACKUP_RESTORE_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value FROM event_lines
"""


def profile_export_split(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Valid profiles in the required-field form, and the quarantine."""
    src = read_table(spark, data_dir, "profile_records", ["uid", "info"])
    has_null_value = F.exists(F.map_values("info"), lambda v: v.isNull())
    reason = (
        F.when(F.col("uid").isNull(), F.lit("null uid"))
        .when(F.col("info").isNull(), F.lit("null info"))
        .when(has_null_value, F.lit("null map value"))
    )
    tagged = src.withColumn("reason", reason)
    valid = tagged.filter(F.col("reason").isNull())
    # Valid rows have a uid, a map and no null value, so the fallbacks below
    # never apply; they only let Spark declare both fields (and the map's
    # values) required in the written schema.
    required = valid.select(
        F.coalesce(F.col("uid"), F.lit(0).cast("bigint")).alias("uid"),
        F.coalesce(F.transform_values("info", lambda k, v: F.coalesce(v, F.lit(""))), F.create_map(F.lit(""), F.lit(""))).alias("info"),
    )
    return {"valid": required, "quarantine": tagged.filter(F.col("reason").isNotNull())}


def profile_parquet_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid profiles written to Parquet with ``uid`` and ``info`` required,
    read back."""
    split = profile_export_split(spark, data_dir)
    path = scratch_path(spark, "profile-export")
    split["valid"].write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_page_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event id, its last arrival, shaped as a target-table row."""
    src = read_table(spark, data_dir, "page_events", ["event_id", "ts", "user_id", "page", "duration", "ingest_ts", "seq"])
    latest = tables.latest_by_key(src, ["event_id"], ["seq"], ["ts", "user_id", "page", "duration", "ingest_ts"])
    return latest.withColumnRenamed("ingest_ts", "updated_at").select(*TARGET_COLS)


def event_upsert_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table after upserting the latest arrival of each event id
    (``sinks.jdbc.upsert`` writes the same rows to a relational table)."""
    target = read_table(spark, data_dir, "stored_events", TARGET_COLS)
    return tables.upsert(target, latest_page_events(spark, data_dir), ["event_id"])


def record_upserts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The event ``table`` after upserting parsed topic records by event id, the
    latest record (by append time, then offset) winning, and the ``quarantine``:
    distinct records that don't parse, written to a table of their own."""
    src = read_table(spark, data_dir, "event_lines", [*kafka.NAME_COLS, "kafka_ts", "value"])
    parsed, rejected = records.split_parsed(kafka.distinct_records(src))
    path = scratch_path(spark, "record-quarantine")
    rejected.write.parquet(path)
    latest = tables.latest_by_key(
        parsed, ["event_id"], ["kafka_ts", "kafka_offset"], ["ts", "user_id", "page", "duration", "kafka_ts"]
    ).withColumnRenamed("kafka_ts", "updated_at")
    target = read_table(spark, data_dir, "stored_events", TARGET_COLS)
    return {"table": tables.upsert(target, latest.select(*TARGET_COLS), ["event_id"]), "quarantine": spark.read.parquet(path)}


def kafka_lines_to_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event table after upserting the topic records; records that don't
    parse are kept in a quarantine (``record_upserts``)."""
    return record_upserts(spark, data_dir)["table"]


def event_exactly_once_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event appended once to an event log table by a stream whose
    micro-batches are written idempotently (see ``sinks.tables``)."""
    from eventide.streaming.jobs import append_events_once

    table = scratch_path(spark, "event-log")
    checkpoint = scratch_path(spark, "event-log-checkpoint")
    append_events_once(spark, data_dir, table, checkpoint)
    cols = ["seq", "event_id", "ts", "user_id", "page", "duration"]
    return tables.read_batches(spark, table).select(*cols)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements that state what each written output reads back as.

FORMAT_SINK_SQL = "SELECT event_id, ts, user_id, page, duration, ingest_ts, seq FROM page_events"

KAFKA_FORWARD_SQL = "SELECT value FROM event_lines WHERE value IS NOT NULL"

HOURLY_FILE_ARCHIVE_SQL = """
SELECT strftime(kafka_ts, '%Y-%m-%d--%H') AS bucket, value AS line
FROM (SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value FROM event_lines WHERE value IS NOT NULL)
"""

PROFILE_PARQUET_EXPORT_SQL = """
SELECT uid, info FROM profile_records
WHERE uid IS NOT NULL AND info IS NOT NULL AND NOT coalesce(list_bool_or(list_transform(map_values(info), lambda v: v IS NULL)), false)
"""

EVENT_UPSERT_TO_TABLE_SQL = """
WITH latest AS (
  SELECT event_id, arg_max({'ts': ts, 'u': user_id, 'p': page, 'd': duration, 'at': ingest_ts}, seq) AS r
  FROM page_events GROUP BY event_id)
SELECT event_id, r.ts AS ts, r.u AS user_id, r.p AS page, r.d AS duration, r.at AS updated_at FROM latest
UNION ALL
SELECT * FROM stored_events WHERE event_id NOT IN (SELECT event_id FROM page_events)
"""

EVENT_EXACTLY_ONCE_INSERT_SQL = "SELECT seq, event_id, ts, user_id, page, duration FROM page_events"

KAFKA_LINES_TO_UPSERT_SQL = """
WITH f AS (
  SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value,
         CASE WHEN topic = 'page-log-ssv' THEN string_split(value, ' ') ELSE string_split(value, ',') END AS fs
  FROM event_lines WHERE value IS NOT NULL),
p AS (
  SELECT *,
         CASE WHEN regexp_full_match(fs[1], '-?[0-9]+') THEN TRY_CAST(fs[1] AS BIGINT) END AS c0,
         CASE WHEN regexp_full_match(fs[2], '-?[0-9]+') THEN TRY_CAST(fs[2] AS BIGINT) END AS c1,
         CASE WHEN regexp_full_match(fs[3], '-?[0-9]+') THEN TRY_CAST(fs[3] AS BIGINT) END AS c2,
         fs[4] AS c3,
         CASE WHEN regexp_full_match(fs[5], '[\\x00-\\x20]*[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)[\\x00-\\x20]*')
              THEN TRY_CAST(regexp_replace(fs[5], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE) END AS c4
  FROM f),
latest AS (
  SELECT c0 AS event_id, arg_max({'ts': c1, 'u': c2, 'p': c3, 'd': c4, 'at': kafka_ts}, (kafka_ts, kafka_offset)) AS r
  FROM p WHERE len(fs) >= 5 AND c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL AND c4 IS NOT NULL
  GROUP BY c0)
SELECT event_id, r.ts AS ts, r.u AS user_id, r.p AS page, r.d AS duration, r.at AS updated_at FROM latest
UNION ALL
SELECT * FROM stored_events WHERE event_id NOT IN (SELECT event_id FROM latest)
"""
