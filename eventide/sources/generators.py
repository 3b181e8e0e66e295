"""Generated inputs: integer sequences and a parallel, restartable counter
stream.

``sequence`` is an inclusive range made in parallel by Spark itself.
``CounterSource`` is a Python data source (format ``counter``) that emits
``prefix + n`` lines for ``n`` from ``start`` to ``end``.  Each micro-batch
takes the numbers not read yet, split over ``numPartitions`` partitions so
every partition owns its own range; the offsets live in the query
checkpoint, so a query restarted with a larger ``end`` continues where it
stopped.  Pace it with the query's processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition


def sequence(spark: SparkSession, start: int, end: int, num_partitions: int | None = None) -> DataFrame:
    """The integers ``start`` to ``end`` inclusive as column ``value``."""
    return spark.range(start, end + 1, numPartitions=num_partitions).select(F.col("id").alias("value"))


def counter_lines(spark: SparkSession, start: int, end: int, prefix: str = "data: ", num_partitions: int | None = None) -> DataFrame:
    """Lines ``prefix + n`` for ``n`` from ``start`` to ``end`` (a table form of the counter)."""
    nums = sequence(spark, start, end, num_partitions)
    return nums.select(F.concat(F.lit(prefix), F.col("value").cast("string")).alias("value"), F.col("value").alias("n"))


class RangePartition(InputPartition):
    """Numbers ``[first, last)`` handled by one task."""

    def __init__(self, first: int, last: int):
        super().__init__((first, last))
        self.first = first
        self.last = last


def _split(first: int, last: int, parts: int) -> list[RangePartition]:
    size = max(1, -(-(last - first) // max(1, parts)))
    return [RangePartition(a, min(a + size, last)) for a in range(first, last, size)]


class _Options:
    def __init__(self, options: dict):
        self.start = int(options.get("start", 0))
        self.end = int(options.get("end", 9))
        self.parts = int(options.get("numPartitions", 1))
        self.prefix = options.get("prefix", "data: ")


class CounterBatchReader(DataSourceReader):
    def __init__(self, options: dict):
        self.opts = _Options(options)

    def partitions(self):
        return _split(self.opts.start, self.opts.end + 1, self.opts.parts)

    def read(self, partition: RangePartition) -> Iterator[tuple]:
        for n in range(partition.first, partition.last):
            yield (f"{self.opts.prefix}{n}", n)


class CounterStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.opts = _Options(options)

    def initialOffset(self) -> dict:
        return {"next": self.opts.start}

    def latestOffset(self) -> dict:
        return {"next": self.opts.end + 1}

    def partitions(self, start: dict, end: dict):
        return _split(int(start["next"]), int(end["next"]), self.opts.parts)

    def read(self, partition: RangePartition) -> Iterator[tuple]:
        for n in range(partition.first, partition.last):
            yield (f"{self.opts.prefix}{n}", n)

    def commit(self, end: dict) -> None:
        return None


class CounterSource(DataSource):
    """Format ``counter``: options ``start``, ``end``, ``numPartitions`` and
    ``prefix``."""

    @classmethod
    def name(cls) -> str:
        return "counter"

    def schema(self) -> str:
        return "value string, n long"

    def reader(self, schema) -> DataSourceReader:
        return CounterBatchReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return CounterStreamReader(self.options)


def register(spark: SparkSession) -> None:
    """Make ``spark.read.format("counter")`` and ``readStream`` available."""
    spark.dataSource.register(CounterSource)
