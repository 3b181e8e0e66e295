"""Running (prefix) aggregates per key that stay parallel on skewed keys.

A running aggregate over ``Window.partitionBy(key).orderBy(seq)`` puts all
rows of a key in one task.  When one key holds a large share of the rows
(a crawler, a popular word, a busy district) that task holds that share of
the data.  This module computes the same values in three parallel steps:

1. Cut the order into *blocks*: contiguous ranges of a numeric column that
   rises with the order (``seq``, an arrival time in microseconds).  One
   statistics query (min, max, count) gives the number of blocks, and row
   counts of ``CELLS`` equal ranges tell where to cut, so each block holds
   about ``rows_per_block`` rows even when arrivals come in bursts.
2. Aggregate each ``(key, block)`` to one partial row, then take the prefix
   of the partials over the blocks of each key.  The partial table has at
   most one row per key and block, and a hot key is one row per block.
3. Join each row to the prefix of its ``(key, block)`` and finish with a
   window inside the block, so a hot key is spread over all its blocks.

Only keys that may have more rows than a block are cut.  All others stay whole,
so neither partials nor groups grow with the number of keys times blocks.

When the input fits in a single block the plain window is used instead.
Aggregates supported: ``sum``, ``count``, ``min``, ``max``, ``first`` (value
of the key's first row), ``prev`` (value of the previous row), ``min_of`` /
``max_of`` (smallest or largest struct, for arg-min and arg-max).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default block size; a session may override it with the setting below.
DEFAULT_ROWS_PER_BLOCK = 1_000_000
ROWS_PER_BLOCK_CONF = "eventide.scan.rowsPerBlock"
# Upper bound on blocks; keeps the key-less partial table small enough to
# broadcast (at most this many rows of a few longs).
MAX_BLOCKS = 200_000
# Equal ranges of the order column whose rows are counted to place the cuts.
CELLS = 65_536
# Smallest share of all rows by which a hot key is found.
MIN_SHARE = 1e-4
# Rows of the prefix table up to which it is broadcast.
MAX_BROADCAST_ROWS = 100_000

_BLK = "_blk"


@dataclass(frozen=True)
class BlockPlan:
    """Where the order column is cut; null order values count as ``low``.

    ``hot`` holds hashes of the keys to cut; without it every key is cut.
    """

    low: float = 0.0
    cuts: tuple[float, ...] = ()
    hot: tuple[int, ...] | None = None

    @property
    def single(self) -> bool:
        return not self.cuts

    @property
    def small_prefix(self) -> bool:
        """Whether the partials of all hot keys are few enough to broadcast."""
        return self.hot is not None and len(self.hot) * (len(self.cuts) + 1) <= MAX_BROADCAST_ROWS


def rows_per_block(df: DataFrame, override: int | None = None) -> int:
    if override:
        return int(override)
    conf = df.sparkSession.conf.get(ROWS_PER_BLOCK_CONF, None)
    return int(conf) if conf else DEFAULT_ROWS_PER_BLOCK


def plan_blocks(df: DataFrame, block_expr: Column, per_block: int, becomes: Column | None = None, keys: Sequence[str] = ()) -> BlockPlan:
    """Cuts that leave about ``per_block`` rows in each block.

    Cells are joined up to that size; one that holds more is cut evenly.  With
    ``keys`` only those with more rows than a block are cut, and perhaps a few others.
    ``becomes`` plans for rows that ``df`` is yet to be exploded into: how many
    each of its rows gives.
    """
    size = F.coalesce(F.sum(F.lit(1) if becomes is None else becomes), F.lit(0))
    row = df.agg(F.min(block_expr).alias("lo"), F.max(block_expr).alias("hi"), size.alias("n")).first()
    lo, hi, n = row["lo"], row["hi"], row["n"]
    n_blocks = min(MAX_BLOCKS, math.ceil(n / per_block))
    if lo is None or n_blocks <= 1:
        return BlockPlan()
    width = (int(hi) - int(lo)) // CELLS + 1
    cell = F.floor((_order_value(block_expr, float(lo)) - float(lo)) / width)
    room, held, cuts = math.ceil(n / n_blocks), 0.0, set()
    for number, rows in sorted(df.groupBy(cell.alias("cell")).agg(size.alias("rows")).collect()):
        start, pieces = float(lo) + number * width, max(1, math.ceil(rows / room))
        if held + rows > room:
            cuts.add(start)
            held = 0.0
        cuts.update(start + width * i / pieces for i in range(1, pieces))
        held += rows / pieces
    hot = None
    if keys:
        hashed = df.select(F.xxhash64(*keys).alias("key"))
        hot = tuple(hashed.stat.freqItems(["key"], max(MIN_SHARE, 1 / n_blocks)).first()[0])
    return BlockPlan(float(lo), tuple(sorted(c for c in cuts if c > lo)), hot)


def _order_value(block_expr: Column, low: float) -> Column:
    return F.coalesce(block_expr.cast("double"), F.lit(low))


def with_block(df: DataFrame, block_expr: Column, plan: BlockPlan, out_col: str = "_blk") -> DataFrame:
    """Add the block number of each row, which rises with the order column."""
    if plan.single:
        return df.withColumn(out_col, F.lit(0).cast("bigint"))
    staged = df.withColumn("_blk_in", _order_value(block_expr, plan.low))
    cut = Bucketizer(splits=[float("-inf"), *plan.cuts, float("inf")], inputCol="_blk_in", outputCol="_blk_out", handleInvalid="keep")
    return cut.transform(staged).withColumn(out_col, F.col("_blk_out").cast("bigint")).drop("_blk_in", "_blk_out")


def with_key_block(df: DataFrame, keys: Sequence[str], block_expr: Column, plan: BlockPlan, out_col: str = "_blk") -> DataFrame:
    """``with_block`` for the keys that the plan cuts; rows of the others get -1."""
    blocked = with_block(df, block_expr, plan, out_col)
    if plan.single or plan.hot is None:
        return blocked
    return blocked.withColumn(out_col, F.when(F.xxhash64(*keys).isin(*plan.hot), F.col(out_col)).otherwise(F.lit(-1)))


def running(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str | Column],
    block_expr: Column,
    aggs: Mapping[str, tuple[str, Column | str]],
    per_block: int | None = None,
    plan: BlockPlan | None = None,
) -> DataFrame:
    """Add inclusive running aggregates (rows up to and including each row).

    Null keys form one group.
    ``aggs`` maps an output column to ``(kind, expression)``.  Rows with equal
    order values take consecutive values in an unspecified order.
    """
    keys = list(keys)
    plan = plan or plan_blocks(df, block_expr, rows_per_block(df, per_block), keys=keys)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    inner = with_key_block(df, keys, block_expr, plan, _BLK)
    w_run = Window.partitionBy(*keys, _BLK).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys, _BLK).orderBy(*order)

    def in_block(kind: str, e: Column) -> Column:
        if kind == "sum":
            return F.sum(e).over(w_run)
        if kind == "count":
            return F.count(e).over(w_run)
        if kind in ("min", "min_of"):
            return F.min(e).over(w_run)
        if kind in ("max", "max_of"):
            return F.max(e).over(w_run)
        if kind == "first":
            return F.first(e, ignorenulls=False).over(w_run)
        if kind == "prev":
            return F.lag(e, 1).over(w_all)
        raise ValueError(kind)

    exprs = {name: (kind, F.col(e) if isinstance(e, str) else e) for name, (kind, e) in aggs.items()}
    out = inner.withColumns({f"_in_{name}": in_block(kind, e) for name, (kind, e) in exprs.items()})
    if not plan.single:
        out = out.withColumn("_first_in_block", F.row_number().over(w_all) == 1)
    if plan.single:
        out = out.withColumns({name: F.col(f"_in_{name}") for name in exprs})
        return out.drop(_BLK, *[f"_in_{n}" for n in exprs])

    order_struct = F.struct(*order)
    partial_aggs = []
    for name, (kind, e) in exprs.items():
        if kind == "sum":
            partial_aggs.append(F.sum(e).alias(f"_p_{name}"))
        elif kind == "count":
            partial_aggs.append(F.count(e).alias(f"_p_{name}"))
        elif kind in ("min", "min_of"):
            partial_aggs.append(F.min(e).alias(f"_p_{name}"))
        elif kind in ("max", "max_of"):
            partial_aggs.append(F.max(e).alias(f"_p_{name}"))
        elif kind == "first":
            partial_aggs.append(F.min_by(F.struct(e.alias("v")), order_struct).alias(f"_p_{name}"))
        elif kind == "prev":
            partial_aggs.append(F.max_by(F.struct(e.alias("v")), order_struct).alias(f"_p_{name}"))
    parts = inner.filter(F.col(_BLK) >= 0).groupBy(*keys, _BLK).agg(*partial_aggs)
    w_prefix = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    w_prev = Window.partitionBy(*keys).orderBy(_BLK)
    prefix_cols = {}
    for name, (kind, _) in exprs.items():
        p = F.col(f"_p_{name}")
        if kind == "sum":
            prefix_cols[f"_x_{name}"] = F.sum(p).over(w_prefix)
        elif kind == "count":
            prefix_cols[f"_x_{name}"] = F.sum(p).over(w_prefix)
        elif kind in ("min", "min_of"):
            prefix_cols[f"_x_{name}"] = F.min(p).over(w_prefix)
        elif kind in ("max", "max_of"):
            prefix_cols[f"_x_{name}"] = F.max(p).over(w_prefix)
        elif kind == "first":
            prefix_cols[f"_x_{name}"] = F.first(p, ignorenulls=False).over(w_prefix)
        elif kind == "prev":
            prefix_cols[f"_x_{name}"] = F.lag(p, 1).over(w_prev)
    prefix_cols["_has_prev"] = F.count(F.lit(1)).over(w_prefix) > 0
    prefix = parts.withColumns(prefix_cols).select(*keys, _BLK, "_has_prev", *[c for c in prefix_cols if c != "_has_prev"])
    if not keys or plan.small_prefix:
        prefix = F.broadcast(prefix)
    cond = [F.col(f"_o.{k}").eqNullSafe(F.col(f"_p.{k}")) for k in keys] + [F.col(f"_o.{_BLK}") == F.col(f"_p.{_BLK}")]
    joined = out.alias("_o").join(prefix.alias("_p"), cond, "left")
    joined = joined.select("_o.*", *[F.col(f"_p.{c}") for c in prefix_cols])
    final = {}
    for name, (kind, _) in exprs.items():
        a, x = F.col(f"_in_{name}"), F.col(f"_x_{name}")
        if kind in ("sum", "count"):
            final[name] = F.when(x.isNull(), a).when(a.isNull(), x).otherwise(a + x) if kind == "sum" else a + F.coalesce(x, F.lit(0))
        elif kind in ("min", "min_of"):
            final[name] = F.least(a, x)
        elif kind in ("max", "max_of"):
            final[name] = F.greatest(a, x)
        elif kind == "first":
            final[name] = F.when(F.coalesce(F.col("_has_prev"), F.lit(False)), x["v"]).otherwise(a)
        elif kind == "prev":
            final[name] = F.when(F.col("_first_in_block"), x["v"]).otherwise(a)
    drop = [_BLK, "_first_in_block", *[f"_in_{n}" for n in exprs], *prefix_cols]
    return joined.withColumns(final).drop(*drop)


def prefix_max_before(
    df: DataFrame,
    value: str,
    order_col: str,
    out_col: str,
    per_block: int | None = None,
    plan: BlockPlan | None = None,
) -> DataFrame:
    """For each row, the largest ``value`` over rows with a strictly smaller
    ``order_col`` across the whole table (null for the first).

    The table is cut into order ranges; a block's own prefix is a window
    inside it and the maximum of earlier blocks comes from a broadcast table
    of at most ``MAX_BLOCKS`` rows, so no step gathers more than one block
    in one task.  A table that fits one block is one window.
    """
    order = F.col(order_col)
    plan = plan or plan_blocks(df, order, rows_per_block(df, per_block))
    inner = with_block(df, order, plan, _BLK)
    w_in = Window.partitionBy(_BLK).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    out = inner.withColumn("_in_max", F.max(value).over(w_in))
    if plan.single:
        return out.withColumnRenamed("_in_max", out_col).drop(_BLK)
    parts = inner.groupBy(_BLK).agg(F.max(value).alias("_bmax"))
    w_prefix = Window.orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = F.broadcast(parts.withColumn("_xmax", F.max("_bmax").over(w_prefix)).select(_BLK, "_xmax"))
    joined = out.join(prefix, _BLK, "left")
    return joined.withColumn(out_col, F.greatest("_in_max", "_xmax")).drop(_BLK, "_in_max", "_xmax")


def running_last_n(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str | Column],
    block_expr: Column,
    value: str,
    n: int,
    out_col: str,
    skip_nulls: bool = True,
    per_block: int | None = None,
) -> DataFrame:
    """For each row, the last ``n`` values of its key up to and including it,
    oldest first (null values skipped when ``skip_nulls``).

    Each contributing row gets its rank within the key (a running count).
    Ranks are cut into chunks of ``rows_per_block``; the last ``n - 1`` rows
    of a chunk are copied into the next one, so a window over each
    ``(key, chunk)`` sees every row it needs while a hot key spreads over
    many chunks.
    """
    per = rows_per_block(df, per_block)
    contributes = F.col(value).isNotNull() if skip_nulls else F.lit(True)
    ranked = running(
        df,
        keys,
        order_cols,
        block_expr,
        {"_rank": ("count", F.when(contributes, F.lit(1)))},
        per_block=per,
    )
    chunk = max(per, n)
    total = ranked.withColumn("_chunk", F.floor((F.col("_rank") - 1) / chunk).cast("bigint"))
    total = total.withColumn("_halo", F.lit(False))
    halo = (
        total.filter(contributes & (F.pmod(F.col("_rank") - 1, F.lit(chunk)) >= chunk - (n - 1)))
        .withColumn("_chunk", F.col("_chunk") + 1)
        .withColumn("_halo", F.lit(True))
    ) if n > 1 else None
    rows = total.unionByName(halo) if halo is not None else total
    w = Window.partitionBy(*keys, "_chunk").orderBy("_rank").rangeBetween(-(n - 1), 0)
    picked = F.collect_list(F.when(contributes, F.struct(F.col("_rank").alias("r"), F.col(value).alias("v")))).over(w)
    result = rows.withColumn(out_col, F.transform(F.array_sort(picked), lambda s: s["v"]))
    return result.filter(~F.col("_halo")).drop("_rank", "_chunk", "_halo")
