"""Jobs over raw topic records (``event_lines``): splitting, casting,
parsing, de-duplicating re-reads and replaying from a point in time.

A record is named by ``(topic, kafka_partition, kafka_offset)``; a re-read
copy repeats that name with the same value.  Each job takes
``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_double, parse_long
from eventide.operators import records, routing
from eventide.session import scratch_path
from eventide.sinks.tables import append_batch_once, read_batches
from eventide.sources import kafka
from eventide.sources.files import table_stream
from eventide.sources.tables import read_table
from eventide.streaming import reports

NAME_COLS = ["topic", "kafka_partition", "kafka_offset"]
RECORD_COLS = [*NAME_COLS, "kafka_ts", "value"]
EVENT_FIELDS = ["event_id", "ts", "user_id", "page", "duration"]


def raw_records(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "event_lines", columns or RECORD_COLS)


def string_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's fields on its topic's separator, and field 1."""
    src = raw_records(spark, data_dir, [*NAME_COLS, "value"])
    fields = records.record_fields(F.col("value"), F.col("topic"))
    return src.select(*NAME_COLS, fields.alias("fields")).withColumn("field_1", F.get("fields", 1))


def casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field 0 as a long, field 4 as a double (null when not a number), and
    the long printed back as text."""
    src = raw_records(spark, data_dir, [*NAME_COLS, "value"])
    fields = records.record_fields(F.col("value"), F.col("topic"))
    out = src.select(
        *NAME_COLS,
        parse_long(F.get(fields, 0)).alias("id_long"),
        parse_double(F.get(fields, 4)).alias("duration_double"),
    )
    return out.withColumn("id_text", F.col("id_long").cast("string"))


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its validity flag and typed fields (lenient mode)."""
    src = raw_records(spark, data_dir, [*NAME_COLS, "value"])
    return records.parse_event_records(src).select(*NAME_COLS, "ok", *EVENT_FIELDS)


def kafka_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct parsed records with their event time (unparsable ones are
    the quarantine of ``kafka.ingest_events``)."""
    parsed, _ = kafka.ingest_events(raw_records(spark, data_dir))
    return parsed.select(*NAME_COLS, *EVENT_FIELDS, "event_time")


def kafka_event_time_source(spark: SparkSession, data_dir: str, start=None) -> DataFrame:
    """Records appended after ``start`` (a timestamp), each with its event
    time, or null when the value does not parse.

    Reading "from the latest offset" means only records appended after the
    job starts; on a stored log that is the records after a replay time.
    Without ``start`` the replay begins halfway through the stored log.
    """
    src = raw_records(spark, data_dir)
    if start is None:
        bounds = src.agg(F.min("kafka_ts").alias("lo"), F.max("kafka_ts").alias("hi")).first()
        start = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2 if bounds["lo"] is not None else None
    after = src if start is None else src.filter(F.col("kafka_ts") > F.lit(start))
    return kafka.with_event_time(kafka.distinct_records(after)).select(*NAME_COLS, "value", "event_time")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event log and the parsable raw records as one event stream."""
    typed = read_table(spark, data_dir, "page_events", EVENT_FIELDS).select(F.lit("events").alias("origin"), *EVENT_FIELDS)
    parsed, _ = records.split_parsed(raw_records(spark, data_dir, ["topic", "value"]))
    lines = parsed.select(F.lit("lines").alias("origin"), *EVENT_FIELDS)
    return routing.union_all(typed, lines)


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements that state each job's result over the same tables
# (registered as views under their names); the tests compare against them.


def _fields_sql(value: str = "value") -> str:
    """The record's fields on its topic's separator, trailing empties dropped."""
    return (
        f"CASE WHEN {value} IS NULL THEN NULL WHEN {value} = '' THEN [''] "
        f"WHEN topic = 'page-log-ssv' THEN (CASE WHEN rtrim({value}, ' ') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({value}, ' '), ' ') END) "
        f"ELSE (CASE WHEN rtrim({value}, ',') = '' THEN []::VARCHAR[] ELSE string_split(rtrim({value}, ','), ',') END) END"
    )


def _long_sql(f: str) -> str:
    return f"CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS BIGINT) END"


def _double_sql(f: str) -> str:
    body = f"regexp_replace({f}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    pattern = "[\\x00-\\x20]*[+-]?(NaN|Infinity|([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)[\\x00-\\x20]*"
    return f"CASE WHEN regexp_full_match({f}, '{pattern}') THEN TRY_CAST({body} AS DOUBLE) END"


_PARSED = f"""
WITH f AS (SELECT *, {_fields_sql()} AS fs FROM event_lines),
p AS (SELECT *, {_long_sql('fs[1]')} AS c0, {_long_sql('fs[2]')} AS c1, {_long_sql('fs[3]')} AS c2,
             fs[4] AS c3, {_double_sql('fs[5]')} AS c4 FROM f),
q AS (SELECT *, coalesce(len(fs) >= 5 AND c0 IS NOT NULL AND c1 IS NOT NULL AND c2 IS NOT NULL
                         AND c4 IS NOT NULL, false) AS ok FROM p)
"""

STRING_SPLIT_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, fs AS fields, fs[2] AS field_1
FROM (SELECT *, {_fields_sql()} AS fs FROM event_lines)
"""

CASTS_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, {_long_sql('fs[1]')} AS id_long, {_double_sql('fs[5]')} AS duration_double,
       CAST({_long_sql('fs[1]')} AS VARCHAR) AS id_text
FROM (SELECT *, {_fields_sql()} AS fs FROM event_lines)
"""

PARSE_RECORDS_SQL = _PARSED + """
SELECT topic, kafka_partition, kafka_offset, ok,
       CASE WHEN ok THEN c0 END AS event_id, CASE WHEN ok THEN c1 END AS ts, CASE WHEN ok THEN c2 END AS user_id,
       CASE WHEN ok THEN c3 END AS page, CASE WHEN ok THEN c4 END AS duration
FROM q
"""

KAFKA_EVENT_INGEST_SQL = _PARSED + """
SELECT DISTINCT topic, kafka_partition, kafka_offset, c0 AS event_id, c1 AS ts, c2 AS user_id, c3 AS page,
       c4 AS duration, epoch_ms(c1) AS event_time
FROM q WHERE ok
"""

KAFKA_EVENT_TIME_SOURCE_SQL = _PARSED + """,
b AS (SELECT min(kafka_ts) AS lo, max(kafka_ts) AS hi FROM event_lines)
SELECT DISTINCT topic, kafka_partition, kafka_offset, value,
       CASE WHEN ok THEN epoch_ms(c1) END AS event_time
FROM q, b WHERE kafka_ts > lo + (hi - lo) / 2
"""

UNION_ALL_SQL = _PARSED + """
SELECT 'events' AS origin, event_id, ts, user_id, page, duration FROM page_events
UNION ALL
SELECT 'lines', c0, c1, c2, c3, c4 FROM q WHERE ok
"""


def rejected_records(df: DataFrame) -> DataFrame:
    """Distinct records that can't become events, each with its first fault."""
    unique = kafka.distinct_records(df)
    fields = records.record_fields(F.col("value"), F.col("topic"))
    reason = F.when(F.col("value").isNull(), "no value").when(F.size(fields) < 5, "too few fields")
    for place, name in enumerate(("id", "ts", "user_id")):
        reason = reason.when(parse_long(F.get(fields, place)).isNull(), f"bad {name}")
    reason = reason.when(parse_double(F.get(fields, 4)).isNull(), "bad duration")
    return unique.select(*RECORD_COLS, reason.alias("reason")).filter(F.col("reason").isNotNull())


def topic_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected topic records as read back from the quarantine table.

    The records are one batch of the table; a replay replaces that batch, so
    it adds nothing twice.
    """
    path = scratch_path(spark, "quarantine")
    append_batch_once(rejected_records(raw_records(spark, data_dir)), 0, path, "topic-records")
    return read_batches(spark, path)


_FIELDS_SQL = """
SELECT *, string_split(rtrim(value, sep), sep) AS f FROM (
  SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) *, CASE WHEN topic = 'page-log-ssv' THEN ' ' ELSE ',' END AS sep
  FROM event_lines)
"""
TOPIC_RECORD_QUARANTINE_SQL = f"""
SELECT topic, kafka_partition, kafka_offset, kafka_ts, value, reason FROM (
  SELECT *, CASE WHEN value IS NULL THEN 'no value' WHEN len(f) < 5 THEN 'too few fields'
    WHEN NOT regexp_full_match(f[1], '-?[0-9]+') OR TRY_CAST(f[1] AS BIGINT) IS NULL THEN 'bad id'
    WHEN NOT regexp_full_match(f[2], '-?[0-9]+') OR TRY_CAST(f[2] AS BIGINT) IS NULL THEN 'bad ts'
    WHEN NOT regexp_full_match(f[3], '-?[0-9]+') OR TRY_CAST(f[3] AS BIGINT) IS NULL THEN 'bad user_id'
    WHEN NOT regexp_full_match(trim(f[5]), '[+-]?(NaN|Infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?)')
      THEN 'bad duration' END AS reason
  FROM ({_FIELDS_SQL}))
WHERE reason IS NOT NULL
"""


def raw_record_window_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report of a user's 10 s windows over the raw topic records: early
    on 'fire' pages, at window end, and corrected for each late record."""
    root = scratch_path(spark, "window-reports")
    stream = table_stream(spark, data_dir, "event_lines").select(*RECORD_COLS)
    reports.start(stream, root, F.col("page") == "fire", trigger={"availableNow": True}).awaitTermination()
    return reports.read_reports(spark, root)


RAW_RECORD_WINDOW_REPORTS_SQL = _PARSED + """,
u AS (SELECT DISTINCT ON (topic, kafka_partition, kafka_offset) * FROM q WHERE ok),
w AS (SELECT c2 AS user_id, c1 AS ts, c3 AS page, row_number() OVER arrival AS place,
             max(c1) OVER (arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 30001 AS watermark
      FROM u WINDOW arrival AS (ORDER BY kafka_ts, topic, kafka_partition, kafka_offset)),
c AS (SELECT *, ts - ((ts % 10000) + 10000) % 10000 AS window_start FROM w),
k AS (SELECT *, watermark IS NULL OR watermark < window_start + 9999 AS on_time FROM c
      WHERE watermark IS NULL OR watermark < window_start + 11999),
r AS (SELECT *, count(*) OVER (PARTITION BY user_id, window_start ORDER BY place) AS n FROM k)
SELECT user_id, window_start, window_start + 10000 AS window_end, 'early' AS kind, n AS n_events
FROM r WHERE on_time AND page = 'fire'
UNION ALL
SELECT user_id, window_start, window_start + 10000, 'on_time', count(*) FROM k WHERE on_time GROUP BY user_id, window_start
UNION ALL
SELECT user_id, window_start, window_start + 10000, 'late', n FROM r WHERE NOT on_time
"""
