"""Who is on the site now, and who left something unfinished, from a stream of events.

Both follow event time and take late rows however late, so their state keeps
one entry for each user and stretch of time.  It lies in the query's state
store, and what a batch finds in folders of its own (see ``streaming.batches``):
after a stop nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventide.functions.time import tumbling_start
from eventide.streaming import batches

#: Windows are counted in stretches of so many times their size.
STRETCH_SIZES = 12


def _start(df: DataFrame, mode: str, process, root: str, trigger: dict | None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(process).option("checkpointLocation", f"{root.rstrip('/')}/checkpoint")
    return (writer.trigger(**trigger) if trigger else writer).start()


def start_distinct_counts(
    rows: DataFrame, root: str, key: str, ts_col: str, size_ms: int, slide_ms: int, trigger: dict | None = None
) -> StreamingQuery:
    """Start counting the distinct values of ``key`` in each sliding window.

    ``size_ms`` is a multiple of ``slide_ms``.  A value has one entry for each
    stretch of windows, with the slides that saw it, instead of one for each
    window.  A stretch that sees it again is reported again.
    """
    span_ms, reach_ms = STRETCH_SIZES * size_ms, size_ms - slide_ms
    known = rows.filter(F.col(key).isNotNull() & F.col(ts_col).isNotNull()).select(key, tumbling_start(ts_col, slide_ms).alias("pane"))
    # The last windows of a stretch reach into the next one.
    stretches = F.array_distinct(F.array(*(tumbling_start(F.col("pane") - F.lit(back), span_ms) for back in (0, reach_ms))))
    seen = known.select(key, "pane", F.explode(stretches).alias("stretch")).groupBy(key, "stretch").agg(F.collect_set("pane").alias("panes"))

    def process(batch: DataFrame, batch_id: int) -> None:
        starts = F.flatten(F.transform("panes", lambda pane: F.sequence(pane - F.lit(reach_ms), pane, F.lit(slide_ms))))
        own = F.filter(F.array_distinct(starts), lambda start: (start - F.col("stretch")).between(0, span_ms - 1))
        found = batch.select(F.col(key).alias("value"), "stretch", own.alias("starts"), F.lit(batch_id).alias("version"))
        batches.write(found, root, "seen", batch_id)
        batches.write_clock(batch.sparkSession, root, batch_id, None)

    return _start(seen, "update", process, root, trigger)


def read_distinct_counts(spark: SparkSession, root: str, size_ms: int, out_col: str) -> DataFrame:
    """``window_start, window_end`` and the count of every window, as of the last batch."""
    last = batches.read_done(spark, root, "seen").groupBy("value", "stretch").agg(F.max_by("starts", "version").alias("starts"))
    counts = last.select(F.explode("starts").alias("window_start")).groupBy("window_start").agg(F.count("*").alias(out_col))
    return counts.select("window_start", (F.col("window_start") + size_ms).alias("window_end"), out_col)


def start_unfinished(
    rows: DataFrame, root: str, key: str, ts_col: str, finishes: Column, span_ms: int, trigger: dict | None = None
) -> StreamingQuery:
    """Start looking for rows that no row of the same key follows within ``span_ms``.

    A row that ``finishes`` also answers one of the same moment, and needs no
    answer itself.  Each row is held for its own stretch of ``span_ms`` and as an
    answer for the one before, so a busy key is spread over its stretches.  A
    stretch that gets new rows is reported again, which withdraws what a late
    row has answered.
    """
    own = tumbling_start(ts_col, span_ms)
    held = rows.filter(F.col(key).isNotNull() & F.col(ts_col).isNotNull()).select(
        key, F.explode(F.array(own, own - span_ms)).alias("stretch"), F.struct(F.col(ts_col).alias("ts"), finishes.alias("finishes")).alias("moment")
    )
    stretches = held.groupBy(key, "stretch").agg(F.collect_set("moment").alias("moments"))

    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        ordered = batch.withColumn("moments", F.array_sort("moments")).persist()
        try:
            following = F.slice("moments", 2, F.size("moments"))
            pairs = F.arrays_zip(F.col("moments").alias("this"), following.alias("next"))
            late = lambda p: p["next"].isNull() | (p["next"]["ts"] - p["this"]["ts"] > span_ms)
            inside = lambda p: p["this"]["ts"] < F.col("stretch") + span_ms
            left = F.filter(pairs, lambda p: ~p["this"]["finishes"] & inside(p) & late(p))
            found = ordered.select(key, "stretch", F.transform(left, lambda p: p["this"]["ts"]).alias("times"), F.lit(batch_id).alias("version"))
            batches.write(found, root, "unfinished", batch_id)
            newest = ordered.agg(F.max(F.element_at("moments", -1)["ts"])).first()[0]
            batches.write_clock(spark, root, batch_id, batches.latest(newest, batches.clock_before(spark, root, batch_id)))
        finally:
            ordered.unpersist()

    return _start(stretches, "update", process, root, trigger)


def read_unfinished(spark: SparkSession, root: str, key: str, span_ms: int, out_col: str, ended: bool = False) -> DataFrame:
    """``key`` and time of each unfinished row whose span has passed.

    Time goes by the newest row of any key.  With ``ended`` the stream brings no
    more rows, and those of its last span are judged too.
    """
    last = F.max_by("times", "version").alias("times")
    found = batches.read_done(spark, root, "unfinished").groupBy(key, "stretch").agg(last).select(key, F.explode("times").alias(out_col))
    if ended:
        return found
    newest = batches.read(spark, root, batches.CLOCK, batches.last_done(spark, root)).first()["time"]
    return found.filter(F.col(out_col) + span_ms < F.lit(newest).cast("bigint"))
