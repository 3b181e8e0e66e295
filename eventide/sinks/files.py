"""File sinks: text lines, CSV, any Spark format, and hourly archives.

Batch writes go through Spark's commit protocol, so readers never see a
partial job's files; stream writes add the file sink's metadata log, which
makes a restarted query write each batch exactly once.  Archives are written
aside and moved into place batch by batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.time import utc_hour_label
from eventide.operators.scan import running

# RFC 4180 quoting: a quote inside a quoted field is doubled.
# Leading and trailing white space is data, so neither side trims it.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Only a line feed ends a row; a carriage return is data.
    "lineSep": "\n",
}
# Reading back: an unquoted empty field is null and a quoted empty field
# ("") is the empty string.  The parser reports an unquoted empty field as
# the null marker, so the marker must be a value that never occurs.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000"}


def _store(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    store, place = _store(spark, path)
    return store.exists(place)


def publish(spark: SparkSession, staged: str, final: str) -> None:
    """Put a written folder in its place in one step, where nothing is yet."""
    store, place = _store(spark, staged)
    if not store.rename(place, _store(spark, final)[1]):
        raise OSError(f"cannot move {staged} to {final}")


def tuple_lines(df: DataFrame, cols: list[str]) -> DataFrame:
    """One ``value`` line per row rendered as ``(a,b,...)``."""
    from eventide.functions.strings import tuple_text

    return df.select(tuple_text(*cols).alias("value"))


def write_text(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a single string column as UTF-8 lines."""
    df.write.mode(mode).text(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", **options: str) -> None:
    df.write.mode(mode).options(**{**CSV_OPTIONS, **options}).csv(path)


def write_format(df: DataFrame, path: str, fmt: str, mode: str = "overwrite", **options: str) -> None:
    """Write through any format Spark knows (json, orc, csv, parquet, ...)."""
    df.write.mode(mode).format(fmt).options(**options).save(path)


def write_format_stream(df: DataFrame, path: str, fmt: str, checkpoint: str, **options: str):
    """Stream the rows to files of a format; returns the started query."""
    return (
        df.writeStream.format(fmt)
        .options(**options)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .start()
    )


def hour_bucket(ts: str = "kafka_ts") -> F.Column:
    """UTC hour folder name ``yyyy-MM-dd--HH`` of a timestamp column."""
    return utc_hour_label(F.unix_millis(F.col(ts)))


def _file_numbers(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Add ``number``, the file of each line within its hour.

    Lines fill files in order of time; a line of more than an eighth of
    ``max_bytes`` has a file of its own, so no other file grows too large.
    """
    small = F.col("size") <= max_bytes // 8
    sums = {"_bytes": ("sum", F.when(small, F.col("size")).otherwise(0)), "_long": ("count", F.when(~small, F.lit(1)))}
    # Lines that are equal in all of this are interchangeable, so a task that runs again numbers them alike.
    numbered = running(lines, ["bucket"], ["time", "value"], F.col("time"), sums)
    room = max_bytes - max_bytes // 8
    number = F.when(small, 2 * F.floor((F.col("_bytes") - F.col("size")) / room)).otherwise(2 * F.col("_long") - 1)
    return numbered.withColumn("number", number)


def archive_hourly(
    df: DataFrame, path: str, max_bytes: int = 5 * 1024 * 1024, value_col: str = "value", ts_col: str = "kafka_ts", batch: int = 0
) -> None:
    """Write values as UTF-8 lines into ``bucket=<yyyy-MM-dd--HH>`` folders of
    their arrival hour, no file over ``max_bytes`` unless one line is longer.

    All files of a batch appear at once, in ``path/batch=<number>``.  A batch
    that is already there is not written again.
    """
    spark, final = df.sparkSession, f"{path.rstrip('/')}/batch={int(batch)}"
    if exists(spark, final):
        return
    size = F.coalesce(F.octet_length(value_col), F.lit(0)).cast("bigint") + 1
    lines = df.select(
        hour_bucket(ts_col).alias("bucket"), F.unix_micros(ts_col).alias("time"), F.col(value_col).alias("value"), size.alias("size")
    )
    numbered = _file_numbers(lines, max_bytes)
    most = numbered.agg(F.max("number")).first()[0] or 0
    # A task gets at most one file of each hour.
    tasks = max(int(most) + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    task = F.pmod(F.xxhash64("bucket") + F.col("number"), F.lit(tasks)).cast("int")
    staged = f"{path.rstrip('/')}/_writing-{uuid.uuid4().hex}"
    dealt = numbered.withColumn("task", task).repartitionById(tasks, "task").select("bucket", "value")
    dealt.write.option("lineSep", "\n").partitionBy("bucket").text(staged)
    publish(spark, staged, final)


def archive_hourly_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    max_bytes: int = 5 * 1024 * 1024,
    trigger: str = "1 second",
    value_col: str = "value",
    ts_col: str = "kafka_ts",
):
    """Stream form: each micro-batch appears once, so a restart neither loses nor
    repeats lines.  Returns the started query."""

    def write(batch: DataFrame, batch_id: int) -> None:
        archive_hourly(batch, path, max_bytes, value_col, ts_col, batch_id)

    return df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()


def read_archive(spark, path: str) -> DataFrame:
    """Lines of an hourly archive with their folder name."""
    folder = F.regexp_extract(F.input_file_name(), r"/bucket=([^/]+)/[^/]*$", 1)
    return spark.read.option("lineSep", "\n").text(path).select(folder.alias("bucket"), F.col("value").alias("line"))
