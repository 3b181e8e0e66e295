"""Enrichment from a changing dimension, and windowed joins and co-groups.

* ``latest_per_key`` + ``enrich_latest``: every event gets the dimension's
  current row (the last one by arrival).  The dimension is broadcast only
  when its measured size is under a bound; beyond it the join shuffles.
* ``enrich_as_of``: every event gets the dimension row that arrived last at
  or before it.  Events and updates are merged into one ordered stream per
  key and the latest update is carried forward with a skew-safe running
  maximum, so no pairs of rows are ever formed.
* ``without_near``: rows that no row of another table comes near in time,
  found the same way.
* ``window_cogroup`` / ``window_join``: both sides cut into the same
  tumbling windows, then grouped or joined on key and window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import running
from eventide.operators.windows import assign_windows

# Largest dimension, in bytes of its values after the latest-row
# aggregate, that is shipped whole to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def latest_per_key(dim: DataFrame, key: str, order_col: str, values: Sequence[str]) -> DataFrame:
    """The row with the largest ``order_col`` per key, values as they are."""
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(order_col))
    return dim.groupBy(key).agg(best.alias("_row")).select(key, *[F.col(f"_row.{v}").alias(v) for v in values])


def measured_bytes(df: DataFrame) -> int:
    """Bytes of the rows' values: strings by their UTF-8 length, other
    values at 8 bytes (16 for a null-free row overhead).  One aggregate
    over the (small) dimension gives a proven size, not an estimate."""
    parts = [F.lit(16)]
    for field in df.schema.fields:
        name = F.col(f"`{field.name}`")
        if field.dataType.typeName() == "string":
            parts.append(F.coalesce(F.octet_length(name), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return int(df.agg(F.sum(total.cast("bigint")).alias("b")).first()["b"] or 0)


def enrich_latest(
    events: DataFrame,
    dim_latest: DataFrame,
    key: str,
    limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left join events to the current dimension row of their key.

    The dimension side is broadcast when its measured size is under
    ``limit_bytes``, so the events are never shuffled for the join;
    otherwise the join shuffles both sides (and adaptive execution can
    still switch to a broadcast at run time).
    """
    right = F.broadcast(dim_latest) if measured_bytes(dim_latest) <= limit_bytes else dim_latest
    return events.join(right, key, "left")


def enrich_as_of(
    events: DataFrame,
    updates: DataFrame,
    key: str,
    time_col: str,
    order_col: str,
    values: Sequence[str],
    per_block: int | None = None,
) -> DataFrame:
    """Each event gets the update of its key with the largest ``time_col`` not
    after the event's, an update winning a tie with the event and the larger
    ``order_col`` winning ties among updates.  No match gives nulls.

    Events with a null key or time get nulls; updates with either change
    nothing, nor do those arriving after every event.
    """
    ev_cols = events.columns
    upd = updates.filter(F.col(key).isNotNull() & F.col(time_col).isNotNull()).select(
        F.col(key),
        F.col(time_col).alias("_t"),
        F.lit(0).alias("_tag"),
        F.col(order_col).alias("_o"),
        F.struct(F.col(time_col).alias("t"), F.col(order_col).alias("o"), *[F.col(v) for v in values]).alias("_u"),
    )
    ev_keyed = events.filter(F.col(key).isNotNull())
    ev = ev_keyed.select(
        F.col(key),
        F.col(time_col).alias("_t"),
        F.lit(1).alias("_tag"),
        F.col(order_col).alias("_o"),
        F.lit(None).cast(upd.schema["_u"].dataType).alias("_u"),
        F.struct(*[F.col(c) for c in ev_cols]).alias("_ev"),
    )
    merged = upd.withColumn("_ev", F.lit(None).cast(ev.schema["_ev"].dataType)).unionByName(ev)
    scanned = running(
        merged,
        [key],
        ["_t", "_tag", "_o"],
        F.unix_micros(F.col("_t")) if dict(merged.dtypes)["_t"].startswith("timestamp") else F.col("_t"),
        {"_best": ("max_of", F.col("_u"))},
        per_block=per_block,
    )
    matched = scanned.filter(F.col("_tag") == 1).select(
        *[F.col(f"_ev.{c}").alias(c) for c in ev_cols], *[F.col(f"_best.{v}").alias(v) for v in values]
    )
    schema = updates.schema
    unkeyed = events.filter(F.col(key).isNull()).select(
        *ev_cols, *[F.lit(None).cast(schema[v].dataType).alias(v) for v in values]
    )
    return matched.unionByName(unkeyed)


def without_near(rows: DataFrame, others: DataFrame, key: str, time_col: str, span_ms: int) -> DataFrame:
    """Rows without a row of ``others`` that has their key and lies at most
    ``span_ms`` before or after them.

    The last other row before the end of a row's span decides.  Rows with a null
    key or time are kept, such others are ignored.
    """
    micros = F.unix_micros(time_col)
    seen = others.select(key, micros.alias("_upto"), micros.alias("_seen")).distinct()
    spans = rows.withColumns({"_upto": micros + span_ms * 1000, "_seen": F.lit(0).cast("bigint")})
    last = enrich_as_of(spans, seen.withColumn("_last", F.col("_seen")), key, "_upto", "_seen", ["_last"])
    near = F.coalesce(F.col("_last") >= micros - span_ms * 1000, F.lit(False))
    return last.filter(~near).select(*rows.columns)


def _tag_window(df: DataFrame, key: str, ts_ms: str, size: str | int) -> DataFrame:
    return assign_windows(df.filter(F.col(key).isNotNull()), ts_ms, size)


def window_cogroup(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts_ms: str,
    right_ts_ms: str,
    left_value: str,
    right_value: str,
    order_col: str,
    size: str | int,
) -> DataFrame:
    """Per key and tumbling window with rows on either side: the left values
    in order, then the right values in order, concatenated (nulls add
    nothing), with ``n_left`` and ``n_right``.

    Both sides become one tagged union grouped once; only the values of a
    group are gathered, which is what the output holds.
    """
    lt = _tag_window(left, key, left_ts_ms, size).select(
        key, "window_start", "window_end", F.lit(0).alias("_side"), F.col(order_col).alias("_o"), F.col(left_value).cast("string").alias("_v")
    )
    rt = _tag_window(right, key, right_ts_ms, size).select(
        key, "window_start", "window_end", F.lit(1).alias("_side"), F.col(order_col).alias("_o"), F.col(right_value).cast("string").alias("_v")
    )
    both = lt.unionByName(rt)
    agg = both.groupBy(key, "window_start", "window_end").agg(
        F.array_sort(F.collect_list(F.when(F.col("_v").isNotNull(), F.struct("_side", "_o", "_v")))).alias("_vals"),
        F.count(F.when(F.col("_side") == 0, F.lit(1))).alias("n_left"),
        F.count(F.when(F.col("_side") == 1, F.lit(1))).alias("n_right"),
    )
    return agg.select(
        key,
        "window_start",
        "window_end",
        F.array_join(F.transform("_vals", lambda s: s["_v"]), "").alias("joined"),
        "n_left",
        "n_right",
    )


def window_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_ts_ms: str,
    right_ts_ms: str,
    size: str | int,
    left_cols: Sequence[Column],
    right_cols: Sequence[Column],
) -> DataFrame:
    """Inner join of rows sharing a key and a tumbling window."""
    lt = _tag_window(left, key, left_ts_ms, size).select(key, "window_start", "window_end", *left_cols)
    rt = _tag_window(right, key, right_ts_ms, size).select(key, "window_start", *right_cols)
    return lt.join(rt, [key, "window_start"], "inner")
