"""Tumbling and sliding event-time windows, their aggregates and top-k.

Windows are half-open ``[start, end)``, aligned to the epoch, and a row
belongs to every window that holds its time; empty windows produce nothing.
Epoch-millisecond columns are assigned with integer arithmetic; timestamp
columns with Spark's ``window`` function, which a stream needs (a watermark on
the time column lets append mode close windows).  Bounds are returned as epoch
milliseconds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import duration_ms


def window_of(time_col: Column | str, size: str | int, slide: str | int | None = None) -> Column:
    """Spark window struct for a timestamp column."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    size_s = f"{duration_ms(size)} milliseconds"
    if slide is None or duration_ms(slide) == duration_ms(size):
        return F.window(t, size_s)
    return F.window(t, size_s, f"{duration_ms(slide)} milliseconds")


def bounds_ms(window_col: str = "window") -> dict[str, Column]:
    """``window_start`` and ``window_end`` in epoch ms from a window struct."""
    return {
        "window_start": F.unix_millis(F.col(f"{window_col}.start")),
        "window_end": F.unix_millis(F.col(f"{window_col}.end")),
    }


def assign_windows(
    df: DataFrame,
    ts_ms: str,
    size: str | int,
    slide: str | int | None = None,
    time_col: Column | None = None,
) -> DataFrame:
    """One row per (row, window holding its time), with ``window_start`` and
    ``window_end`` in ms.  Rows whose time is null belong to no window.

    ``ts_ms`` names an epoch-millisecond column; ``time_col`` may give a
    timestamp expression instead.
    """
    if time_col is None:
        return _assign_by_ms(df, ts_ms, duration_ms(size), duration_ms(slide or size))
    out = df.withColumn("_window", window_of(time_col, size, slide)).filter(F.col("_window").isNotNull())
    return out.withColumns(bounds_ms("_window")).drop("_window")


def _assign_by_ms(df: DataFrame, ts_ms: str, size: int, slide: int) -> DataFrame:
    """``assign_windows`` in whole milliseconds, so any 64-bit time has its windows."""
    t = F.col(ts_ms)
    newest = t - F.pmod(t, F.lit(slide))
    timed = df.filter(t.isNotNull())
    if slide == size:
        out = timed.withColumn("window_start", newest)
    else:
        starts = F.array(*[newest - F.lit(slide * i) for i in range(-(-size // slide))])
        out = timed.withColumn("window_start", F.explode(starts))
        if size % slide:
            out = out.filter(t < F.col("window_start") + size)
    return out.withColumn("window_end", F.col("window_start") + F.lit(size))


def count_per_window(
    df: DataFrame,
    keys: Sequence[str],
    ts_ms: str | None,
    size: str | int,
    slide: str | int | None = None,
    time_col: Column | None = None,
    extra_aggs: Sequence[Column] = (),
    shuffle_by: Sequence[str] = (),
) -> DataFrame:
    """Rows per key and window (``n_events``), plus any extra aggregates.

    Grouping on the window struct keeps a single partial/final aggregate,
    whose partial side combines rows before the shuffle.

    Where most groups have a single row, combining first saves nothing, and each
    task that reads rows holds a group for nearly all of them.  ``shuffle_by``
    (some of the keys and ``window_start``; for ``ts_ms`` windows) shuffles the
    rows before any are combined.  What follows by the same columns then needs
    no other shuffle.
    """
    if time_col is None:
        windowed = assign_windows(df, ts_ms, size, slide)
        if shuffle_by:
            windowed = windowed.repartition(*shuffle_by)
        return windowed.groupBy(*keys, "window_start", "window_end").agg(F.count(F.lit(1)).alias("n_events"), *extra_aggs)
    grouped = df.withColumn("_t", time_col).filter(F.col("_t").isNotNull()).groupBy(*keys, window_of("_t", size, slide).alias("_window"))
    agg = grouped.agg(F.count(F.lit(1)).alias("n_events"), *extra_aggs)
    extra_names = [c for c in agg.columns if c not in (*keys, "_window", "n_events")]
    return agg.select(*keys, *bounds_ms("_window").values(), "n_events", *extra_names).toDF(
        *keys, "window_start", "window_end", "n_events", *extra_names
    )


def first_row_with(
    df: DataFrame,
    keys: Sequence[str],
    ts_ms: str,
    size: str | int,
    slide: str | int | None,
    order_col: str,
    carried: Sequence[str],
    replaced: str,
    how: str,
) -> DataFrame:
    """Per key and window: the window's first row (smallest ``order_col``)
    with ``replaced`` set to the window's sum or max of that column."""
    agg_fn = {"sum": F.sum, "max": F.max, "min": F.min}[how]
    first = F.min_by(F.struct(*[F.col(c) for c in carried]), F.col(order_col))
    grouped = (
        assign_windows(df, ts_ms, size, slide)
        .groupBy(*keys, "window_start", "window_end")
        .agg(first.alias("_first"), agg_fn(replaced).alias("_agg"))
    )
    cols = [F.col(f"_first.{c}").alias(c) if c != replaced else F.col("_agg").alias(c) for c in carried]
    return grouped.select(*keys, "window_start", "window_end", *cols)


def max_by_row(
    df: DataFrame,
    keys: Sequence[str],
    ts_ms: str,
    size: str | int,
    slide: str | int | None,
    value: str,
    order_col: str,
    carried: Sequence[str],
) -> DataFrame:
    """Per key and window, the whole row with the largest ``value``, the
    smallest ``order_col`` winning ties.  Rows with a null value are left out."""
    rank_key = F.struct(F.col(value), (-F.col(order_col)).alias("_neg"))
    grouped = (
        assign_windows(df.filter(F.col(value).isNotNull()), ts_ms, size, slide)
        .groupBy(*keys, "window_start", "window_end")
        .agg(F.max_by(F.struct(*[F.col(c) for c in carried]), rank_key).alias("_best"))
    )
    return grouped.select(
        *keys, "window_start", "window_end", *[F.col(f"_best.{c}").alias(c) for c in carried]
    )


def top_k(
    df: DataFrame,
    partition: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each partition under a total order.

    ``row_number() <= k`` lets Spark place a group limit on both sides of
    the shuffle, so at most ``k`` rows per group and task cross it.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def exact_sum(value: Column | str) -> Column:
    """A sum of doubles that doesn't depend on their order, to a millionth; null
    where a value is too large for it or no number."""
    return F.try_sum(F.expr(f"try_cast({value} as decimal(18, 6))") if isinstance(value, str) else value)


def by_mean(total: str, count: str, mean: str) -> list[Column]:
    """Order by the highest exact mean, from an ``exact_sum``; rows without one come by ``mean``."""
    exact = F.col(total).cast("decimal(22, 6)") / F.col(count).cast("decimal(10, 0)")
    return [F.when(exact.isNull(), F.col(mean)).desc_nulls_last(), exact.desc_nulls_last()]
