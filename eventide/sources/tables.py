"""Named Parquet tables in a data folder.

Each table lives at ``<folder>/<name>.parquet``.  Readers select the
columns a job needs, so the scan reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one named table, optionally projecting columns at the scan."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df
