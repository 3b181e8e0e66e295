"""Joins of two live streams.

``window_join`` pairs rows of both streams that share a key and a window.  Both
sides carry a watermark, so Spark drops a window's rows from its state once
both streams have passed it.

``start_cogroup`` calls a function on both streams' rows of each key and window,
once the watermark has closed the window.

``start_unmatched`` finds rows of one stream that no row of the other comes
near.  A row is final once the other stream has gone past its span, whatever the
cut into micro-batches and whichever stream runs ahead.  Each batch writes the
``rows`` that are final, those still ``waiting``, and the ``others`` that later
rows can match.  The checkpoint lies under the same root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.operators.joins import without_near
from eventide.operators.udfs import per_cogroup
from eventide.operators.windows import bounds_ms, window_of
from eventide.streaming import batches


def window_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_time: str,
    right_time: str,
    size: str | int,
    left_cols: Sequence[Column],
    right_cols: Sequence[Column],
    delay: str = "0 seconds",
) -> DataFrame:
    """Pairs of rows with the same key in the same tumbling window, as a stream.

    The times are timestamp columns; rows that come more than ``delay`` after
    the newest one of their stream may be dropped.
    """
    sides = [
        side.withWatermark(time, delay)
        .filter(F.col(key).isNotNull() & F.col(time).isNotNull())
        .select(key, window_of(time, size).alias("_window"), *columns)
        for side, time, columns in ((left, left_time, left_cols), (right, right_time, right_cols))
    ]
    joined = sides[0].join(sides[1], [key, "_window"])
    bounds = [column.alias(name) for name, column in bounds_ms("_window").items()]
    return joined.select(key, *bounds, *[c for c in joined.columns if c not in (key, "_window")])


def start_cogroup(
    left: DataFrame,
    right: DataFrame,
    root: str,
    key: str,
    time_col: str,
    size: str | int,
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    output_schema: str,
    order_cols: Sequence[str] = (),
    delay: str = "0 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start calling ``fn`` on batches of whole co-groups, as ``udfs.per_cogroup`` does.

    The groups are those of ``key, window_start, window_end``; one side of a group
    may be empty.  Each comes once, when both streams have passed its window.
    Read the output with ``read_cogroups``.
    """
    no_rows = [F.lit(None).cast(df.select(F.struct(*df.columns)).schema[0].dataType) for df in (left, right)]
    held = [[F.struct(*left.columns), no_rows[1]], [no_rows[0], F.struct(*right.columns)]]
    sides = [
        side.filter(F.col(key).isNotNull()).withWatermark(time_col, delay).select(key, time_col, a.alias("_left"), b.alias("_right"))
        for side, (a, b) in zip((left, right), held)
    ]
    closed = (
        sides[0].union(sides[1])
        .groupBy(key, window_of(time_col, size).alias("_window"))
        .agg(F.collect_list("_left").alias("_left"), F.collect_list("_right").alias("_right"))
    )
    keys = [key, "window_start", "window_end"]

    def process(batch: DataFrame, batch_id: int) -> None:
        groups = batch.withColumns(bounds_ms("_window")).persist()
        try:
            rows = [
                groups.select(*keys, F.explode(side).alias("_row")).select(*keys, *[f"_row.{c}" for c in df.columns if c != key])
                for side, df in (("_left", left), ("_right", right))
            ]
            batches.write(per_cogroup(*rows, keys, fn, output_schema, order_cols), root, "groups", batch_id)
            batches.write_clock(batch.sparkSession, root, batch_id, None)
        finally:
            groups.unpersist()

    writer = closed.writeStream.outputMode("append").foreachBatch(process)
    writer = writer.option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_cogroups(spark: SparkSession, root: str) -> DataFrame:
    """What the function returned for all windows closed so far."""
    return batches.read_done(spark, root, "groups")


def start_unmatched(
    rows: DataFrame,
    others: DataFrame,
    root: str,
    key: str,
    time_col: str,
    span_ms: int,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start looking for rows without a row of ``others`` within ``span_ms``
    before or after them.  Each stream must bring its rows in order of time."""
    row = F.struct(*rows.columns).alias("row")
    other = F.struct(key, time_col).alias("other")
    no_row, no_other = (
        F.lit(None).cast(df.select(side).schema[0].dataType).alias(name) for df, side, name in ((rows, row, "row"), (others, other, "other"))
    )
    both = rows.select(row, no_other).unionByName(others.filter(F.col(key).isNotNull()).select(no_row, other))
    millis = F.unix_micros(time_col) / 1000

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            waiting = batch.filter("row is not null").select("row.*")
            known = batch.filter("other is not null").select("other.*").distinct()
            times = waiting.agg(F.max(millis)).first()[0], known.agg(F.max(millis)).first()[0]
            if batch_id:
                waiting = waiting.unionByName(batches.read(spark, root, "waiting", batch_id - 1))
                known = known.unionByName(batches.read(spark, root, "others", batch_id - 1))
                times = [batches.latest(*pair) for pair in zip(times, batches.read(spark, root, "times", batch_id - 1).first())]
            newest_row, newest_other = (F.lit(time).cast("double") for time in times)
            alone = without_near(waiting, known, key, time_col, span_ms).persist()
            final = F.col(time_col).isNull() | F.coalesce(millis + span_ms < newest_other, F.lit(False))
            batches.write(alone.filter(final), root, "rows", batch_id)
            batches.write(alone.filter(~final), root, "waiting", batch_id)
            alone.unpersist()
            batches.write(known.filter(F.coalesce(millis >= newest_row - span_ms, F.lit(True))), root, "others", batch_id)
            batches.write(spark.range(1).select(newest_row.alias("row"), newest_other.alias("other")), root, "times", batch_id)
            batches.write_clock(spark, root, batch_id, None)
        finally:
            batch.unpersist()

    writer = both.writeStream.foreachBatch(process).option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def read_unmatched(spark: SparkSession, root: str) -> DataFrame:
    """Every unmatched row once, as if both streams ended now."""
    return batches.read_done(spark, root, "rows").unionByName(batches.read(spark, root, "waiting", batches.last_done(spark, root)))
