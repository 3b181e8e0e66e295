"""Watermarks, lateness classes, late outputs and early firing on tables.

The watermark before a row is the largest event time of all rows that
arrived before it (by the arrival order column), minus the allowed
disorder, minus one millisecond; the first row has none.  For a window that
ends at ``E`` (exclusive), a row is

* ``on_time``        when it has no watermark or ``watermark < E - 1``;
* ``late_accepted``  when ``E - 1 <= watermark < E - 1 + lateness``;
* ``late_dropped``   otherwise.

The table form advances the watermark after every row, which makes the
result repeatable; a stream advances it once per micro-batch.  The prefix
maximum is computed in parallel blocks (see ``eventide.operators.scan``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import tumbling_start
from eventide.operators.scan import prefix_max_before, running
from eventide.operators.windows import assign_windows

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
LATE_DROPPED = "late_dropped"


def with_watermark(
    df: DataFrame,
    ts_col: str = "ts",
    order_col: str = "seq",
    delay_ms: int = 0,
    out_col: str = "watermark_ms",
    per_block: int | None = None,
    prior_max: int | None = None,
    newest_col: str | None = None,
) -> DataFrame:
    """Add the watermark in force before each row (null for the first).

    ``prior_max`` is the largest time seen before this input (a stream's
    earlier micro-batches); rows then also see it.

    ``newest_col`` names a column that already holds the largest time up to and
    including each row, which saves finding it.  Only a row that is the newest
    itself then has another watermark, and it is on time with either."""
    if newest_col is None:
        out = prefix_max_before(df, ts_col, order_col, "_max_before", per_block=per_block)
    else:
        out = df.withColumnRenamed(newest_col, "_max_before")
    before = F.col("_max_before") if prior_max is None else F.greatest(F.col("_max_before"), F.lit(int(prior_max)))
    return out.withColumn(out_col, before - F.lit(int(delay_ms)) - F.lit(1)).drop("_max_before")


def lateness_class(window_end: Column, watermark: Column, lateness_ms: int) -> Column:
    """Class of a (row, window) pair under the rule in the module docstring."""
    last = window_end - F.lit(1)
    return (
        F.when(watermark.isNull() | (watermark < last), F.lit(ON_TIME))
        .when(watermark < last + F.lit(int(lateness_ms)), F.lit(LATE_ACCEPTED))
        .otherwise(F.lit(LATE_DROPPED))
    )


def classify_rows(
    df: DataFrame,
    size: str | int,
    slide: str | int | None = None,
    delay_ms: int = 0,
    lateness_ms: int = 0,
    ts_col: str = "ts",
    order_col: str = "seq",
    per_block: int | None = None,
    prior_max: int | None = None,
    newest_col: str | None = None,
) -> DataFrame:
    """One row per (row, window) with ``watermark_ms`` and ``lateness_class``."""
    marked = with_watermark(df, ts_col, order_col, delay_ms, per_block=per_block, prior_max=prior_max, newest_col=newest_col)
    windowed = assign_windows(marked, ts_col, size, slide)
    return windowed.withColumn("lateness_class", lateness_class(F.col("window_end"), F.col("watermark_ms"), lateness_ms))


def window_report_text(start: Column, end: Column, count: Column) -> Column:
    """The text ``start:S,end:E count:N``."""
    return F.format_string("start:%d,end:%d count:%d", start, end, count)


def late_window_counts(classified: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Final counts per key and window of the on-time and accepted rows."""
    kept = classified.filter(F.col("lateness_class") != LATE_DROPPED)
    agg = kept.groupBy(*keys, "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count(F.when(F.col("lateness_class") == LATE_ACCEPTED, F.lit(1))).alias("n_late_accepted"),
    )
    return agg.withColumn("report", window_report_text(F.col("window_start"), F.col("window_end"), F.col("n_events")))


def late_rows(classified: DataFrame) -> DataFrame:
    """Rows too late for their window (every window, for sliding ones)."""
    return classified.filter(F.col("lateness_class") == LATE_DROPPED)


def _emissions(
    classified: DataFrame,
    keys: Sequence[str],
    marker: Column,
    order_col: str,
    ts_col: str | None = None,
) -> DataFrame:
    """One pass over each ``(key, window)`` partition that turns every
    counted row into the emissions it causes: ``early`` at an on-time
    marker row, ``late`` at an accepted late row, and ``on_time`` at the
    last on-time row (the window-end firing, which counts every on-time
    row).  Columns: key columns, window bounds, ``kind``, ``trigger_seq``,
    ``_upto`` (last row counted), ``n_events`` and, with ``ts_col``,
    ``max_ts`` (largest time counted)."""
    counted = classified.filter(F.col("lateness_class") != LATE_DROPPED)
    part = [*keys, "window_start"]
    order = F.col(order_col)
    w_run = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    is_on_time = F.col("lateness_class") == ON_TIME
    running = counted.withColumns(
        {
            "_n_on_time": F.count(F.when(is_on_time, F.lit(1))).over(w_run),
            "_n_all": F.count(F.lit(1)).over(w_run),
            "_last_on_time": F.max(F.when(is_on_time, order)).over(w_all),
            "_on_time_total": F.count(F.when(is_on_time, F.lit(1))).over(w_all),
        }
    )
    if ts_col is not None:
        running = running.withColumns(
            {
                "_max_on_time": F.max(F.when(is_on_time, F.col(ts_col))).over(w_run),
                "_max_all": F.max(ts_col).over(w_run),
                "_max_on_time_total": F.max(F.when(is_on_time, F.col(ts_col))).over(w_all),
            }
        )

    def emission(kind: str, trigger: Column, n: Column, max_ts: Column | None) -> Column:
        fields = [F.lit(kind).alias("kind"), trigger.cast("bigint").alias("trigger_seq"), order.alias("_upto"), n.alias("n_events")]
        if max_ts is not None:
            fields.append(max_ts.alias("max_ts"))
        return F.struct(*fields)

    with_ts = ts_col is not None
    early = emission("early", order, F.col("_n_on_time"), F.col("_max_on_time") if with_ts else None)
    final = emission("on_time", F.lit(None), F.col("_on_time_total"), F.col("_max_on_time_total") if with_ts else None)
    late = emission("late", order, F.col("_n_all"), F.col("_max_all") if with_ts else None)
    caused = F.filter(
        F.array(
            F.when(is_on_time & F.coalesce(marker, F.lit(False)), early),
            F.when(is_on_time & (order == F.col("_last_on_time")), final),
            F.when(F.col("lateness_class") == LATE_ACCEPTED, late),
        ),
        lambda e: e.isNotNull(),
    )
    return running.select(*part, "window_end", F.inline(caused))


def early_fire_emissions(
    classified: DataFrame,
    keys: Sequence[str],
    marker: Column,
    order_col: str = "seq",
) -> DataFrame:
    """Cumulative counts emitted per key and window: ``early`` at each
    on-time marker row, one ``on_time`` at window end, and ``late`` at each
    accepted late row.  Dropped rows never count and counts never reset.

    A single window pass over ``(key, window)`` yields every emission;
    every on-time row precedes every accepted row of a window, because the
    watermark never moves back.
    """
    out = _emissions(classified, keys, marker, order_col)
    return out.drop("_upto")


def evicted_counts(
    windowed: DataFrame,
    keys: Sequence[str],
    span_ms: int,
    evict: Column,
    ts_col: str = "ts",
) -> DataFrame:
    """Per key and window: all rows, rows left after evicting those with
    ``ts <= max_ts - span`` or matching ``evict``, and ``max_ts`` (which
    counts evicted rows too).

    The window maximum is a window function over ``(key, window)``; the
    count that follows groups by the same columns, so it reuses that
    partitioning instead of shuffling again.
    """
    part = [*keys, "window_start"]
    w = Window.partitionBy(*part)
    with_max = windowed.withColumn("_max_ts", F.max(ts_col).over(w))
    keep = (F.col(ts_col) > F.col("_max_ts") - F.lit(int(span_ms))) & ~F.coalesce(evict, F.lit(False))
    return with_max.groupBy(*part, "window_end").agg(
        F.count(F.lit(1)).alias("n_before"),
        F.count(F.when(keep, F.lit(1))).alias("n_kept"),
        F.max(ts_col).alias("max_ts"),
    )


def early_fire_evicting(
    classified: DataFrame,
    keys: Sequence[str],
    marker: Column,
    evict: Column,
    span_ms: int,
    order_col: str = "seq",
    ts_col: str = "ts",
) -> DataFrame:
    """Early-firing emissions (as ``early_fire_emissions``) where each firing
    first evicts rows: those with ``ts <= max_ts - span`` and those matching
    ``evict``, ``max_ts`` being the largest time buffered so far (evicted
    rows included).  Each emission gives ``n_buffered`` (rows buffered so
    far), ``n_events`` (rows left after eviction) and ``max_ts``.

    Only rows within ``span`` of an emission's ``max_ts`` can survive, so
    emissions are joined to rows on ``(key, window, ts // span)`` over the
    two buckets that interval touches: a bounded band join, not a pairing
    of all rows of a window.
    """
    span = int(span_ms)
    counted = classified.filter(F.col("lateness_class") != LATE_DROPPED)
    part = [*keys, "window_start"]
    emissions = _emissions(classified, keys, marker, order_col, ts_col).withColumnRenamed("n_events", "n_buffered")
    probes = emissions.withColumn(
        "_bucket",
        F.explode(F.sequence(F.floor((F.col("max_ts") - F.lit(span - 1)) / span), F.floor(F.col("max_ts") / span)).cast("array<bigint>")),
    )
    survivors = counted.filter(~F.coalesce(evict, F.lit(False))).select(
        *part, F.floor(F.col(ts_col) / span).cast("bigint").alias("_bucket"), F.col(order_col).alias("_r_seq"), F.col(ts_col).alias("_r_ts")
    )
    matched = probes.join(survivors, [*part, "_bucket"], "left")
    hit = (F.col("_r_seq") <= F.col("_upto")) & (F.col("_r_ts") > F.col("max_ts") - F.lit(span))
    emit_key = [*part, "window_end", "kind", "trigger_seq", "n_buffered", "max_ts"]
    return matched.groupBy(*emit_key).agg(F.count(F.when(hit, F.lit(1))).alias("n_events"))


def delays_for_losses(df: DataFrame, size_ms: int, limits: Sequence[int], ts_col: str = "ts", order_col: str = "seq") -> DataFrame:
    """For each limit of lost rows per thousand, the shortest delay that keeps to it.

    A row is lost if the watermark before it has reached the end of its tumbling
    window of ``size_ms``.  Returns ``max_lost_permille, delay_ms, n_lost,
    n_rows``; all zero for an empty table.
    """
    before = prefix_max_before(df.select(ts_col, order_col), ts_col, order_col, "_before")
    # A row is lost with every delay up to its lag, and with none if that is below zero.
    lag = F.col("_before") - tumbling_start(ts_col, size_ms) - size_ms
    lags = before.groupBy(F.greatest(F.coalesce(lag, F.lit(-1)), F.lit(-1)).alias("lag")).agg(F.count("*").alias("n")).checkpoint()
    n_rows = lags.agg(F.sum("n")).first()[0] or 0
    late = lags.filter("lag >= 0").select(F.lit(0).alias("all"), "lag", "n", (-F.col("lag")).alias("back"))
    lost = running(late, ["all"], ["back"], F.col("back"), {"n_lost": ("sum", "n")})

    def plan(limit: int) -> Column:
        over = F.col("n_lost") * 1000 > limit * n_rows
        return F.struct(
            F.lit(limit).alias("max_lost_permille"),
            F.coalesce(F.max(F.when(over, F.col("lag"))) + 1, F.lit(0)).cast("bigint").alias("delay_ms"),
            F.coalesce(F.max(F.when(~over, F.col("n_lost"))), F.lit(0)).cast("bigint").alias("n_lost"),
            F.lit(n_rows).cast("bigint").alias("n_rows"),
        )

    return lost.agg(F.array(*map(plan, limits)).alias("plans")).select(F.inline("plans"))
