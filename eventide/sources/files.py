"""File sources: text folders read once or watched, typed CSV streams,
and stored tables replayed as streams.

Text is read as UTF-8 with ``\\n`` as the only line break, so carriage
returns, tabs and blank lines stay part of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from eventide.sinks.files import CSV_READ_OPTIONS


def text_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file under ``folder`` (recursively), once."""
    return (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .option("wholetext", "false")
        .text(folder)
    )


def text_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of each new file in ``folder`` as it appears.  Files are
    tracked by path in the query checkpoint, so a file is read once even if
    it is touched later, and a restarted query skips finished files."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder)


def csv_stream(spark: SparkSession, folder: str, schema: StructType | str, **options: str) -> DataFrame:
    """Typed rows of CSV files (with a header) as they arrive, with a
    declared schema: nothing is inferred.  An empty unquoted field is null;
    a quoted field keeps commas, tabs, spaces and any Unicode text."""
    return spark.readStream.schema(schema).options(**{**CSV_READ_OPTIONS, **options}).csv(folder)


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replay the named Parquet table(s) of a folder as a stream.

    A table is one file or a folder of files, as ``read_table`` takes it.
    ``name`` may be a glob (``page_events*`` for several tables); the schema is
    taken from the stored files, not inferred from values.
    """
    root = folder.rstrip("/")
    # A stream takes a plain path for a folder; a pattern may match a file too.
    path = f"{root}/{{{name}}}.parquet"
    schema = spark.read.option("basePath", root).parquet(path).schema
    reader = spark.readStream.schema(schema).option("basePath", root)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
