"""Sliding-window aggregates put together from panes.

A pane is as long as the slide.  Each row is aggregated once, in its pane, and a
window merges the panes it covers, instead of every row being copied into every
window.  A late row counts only in the windows still open when it came, so rows
of a pane are kept apart by the first window open to them.

Rows are shuffled once, by key and stretch of time; rows whose windows reach
into two stretches go to both.  A busy key's rows so spread over its stretches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.time import duration_ms
from eventide.operators.lateness import with_watermark

#: Panes of a stretch of time.
STRETCH = 256


def sliding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    size: str | int,
    slide: str | int,
    aggregates: Mapping[str, tuple[Callable[[Column], Column], Column]],
    delay_ms: int = 0,
    ts_col: str = "ts",
    order_col: str = "seq",
) -> DataFrame:
    """Aggregates per key and window of the rows that come before its watermark.

    ``aggregates`` maps a column to ``(function, value)``.  The function (such as
    ``F.sum`` or ``F.max``) also merges its own results, so a count is the sum of
    ones.  The size must be a multiple of the slide.  Rows without a time are
    left out; times are epoch milliseconds.
    """
    size, slide = duration_ms(size), duration_ms(slide)
    if size % slide:
        raise ValueError("the window size must be a multiple of the slide")
    stretch = lambda start: F.floor(start / F.lit(slide * STRETCH))
    marked = with_watermark(df.filter(F.col(ts_col).isNotNull()), ts_col, order_col, delay_ms)
    pane = F.col(ts_col) - F.pmod(ts_col, F.lit(slide))
    # A window is open to a row while the watermark is before its last millisecond.
    open_from = F.col("watermark_ms") - size + 2
    open_from = open_from + F.pmod(-open_from, F.lit(slide))
    rows = marked.select(
        *keys,
        pane.alias("_pane"),
        F.greatest(pane - size + slide, open_from).alias("_first"),
        *[value.alias(name) for name, (_, value) in aggregates.items()],
    ).filter("_first <= _pane")
    dealt = rows.withColumn("_stretch", F.explode(F.array_distinct(F.array(stretch(F.col("_first")), stretch(F.col("_pane"))))))
    merge = [how(F.col(name)).alias(name) for name, (how, _) in aggregates.items()]
    panes = dealt.repartition(*keys, "_stretch").groupBy(*keys, "_stretch", "_pane", "_first").agg(*merge)
    start = F.explode(F.sequence("_first", "_pane", F.lit(slide).cast("bigint")))
    covered = panes.withColumn("window_start", start).filter(stretch(F.col("window_start")) == F.col("_stretch"))
    merged = covered.groupBy(*keys, "_stretch", "window_start").agg(*merge)
    return merged.select(*keys, "window_start", (F.col("window_start") + size).alias("window_end"), *aggregates)
