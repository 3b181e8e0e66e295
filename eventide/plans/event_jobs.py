"""Jobs over the typed event log (``page_events``) and the profile change
log (``profile_updates``): windows, rankings, lateness, enrichment and
per-user state.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

Event time is ``ts`` (epoch ms); arrival order is ``seq``; arrival time is
``ingest_ts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.strings import non_empty, slice_chars
from eventide.functions.time import ms_to_timestamp, tumbling_start, utc_hour_label
from eventide.operators import joins, keyed, lateness, panes, routing, windows
from eventide.session import scratch_path
from eventide.sources.files import table_stream
from eventide.sources.tables import read_table
from eventide.streaming import enrichment
from eventide.streaming import joins as stream_joins
from eventide.streaming.jobs import run_available

EVENT_COLS = ["event_id", "ts", "user_id", "page", "duration", "ingest_ts", "seq"]
ROW_COLS = ["event_id", "ts", "page", "duration", "seq"]

# The stream jobs' settings: 30 s windows every 10 s with 100 ms of disorder;
# 10 s tumbling windows with 30 s of disorder and 2 s of allowed lateness.
SLIDE_SIZE, SLIDE_EVERY, SLIDE_DELAY_MS = "30 seconds", "10 seconds", 100
REPORT_SIZE, REPORT_DELAY_MS, REPORT_LATENESS_MS = "10 seconds", 30_000, 2_000


def events(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "page_events", columns or EVENT_COLS)


def timed_user_events(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Events with an event time and a user: the input of the window jobs."""
    return events(spark, data_dir, columns).filter(F.col("ts").isNotNull() & F.col("user_id").isNotNull())


def profiles(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "profile_updates", columns or ["seq", "ingest_ts", "user_id", "name", "region", "updated_ms"])


# ---------------------------------------------------------------- row functions


def string_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-based, end-exclusive substrings [0, 2) and [2, 8) of page names."""
    src = events(spark, data_dir, ["seq", "page"])
    return src.select("seq", "page", slice_chars("page", 0, 2).alias("head2"), slice_chars("page", 2, 8).alias("mid"))


def string_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equality, inequality, prefix and emptiness tests on page names."""
    p = F.col("page")
    return events(spark, data_dir, ["seq", "page"]).select(
        "seq",
        (p == "fire").alias("is_fire"),
        (p != "test").alias("not_test"),
        p.startswith("product/").alias("is_product"),
        non_empty(p).alias("non_empty"),
    )


def time_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time, UTC hour label and 10 s window bounds of each event."""
    ts = F.col("ts")
    start = tumbling_start(ts, 10_000)
    return events(spark, data_dir, ["seq", "ts"]).select(
        "seq",
        ms_to_timestamp(ts).alias("event_time"),
        utc_hour_label(ts).alias("hour_label"),
        start.alias("window_start"),
        (start + F.lit(10_000)).alias("window_end"),
    )


def redistribute(spark: SparkSession, data_dir: str, n: int = 5, mode: str = "round_robin") -> DataFrame:
    """Every event, unchanged, spread evenly over ``n`` partitions."""
    return routing.redistribute(events(spark, data_dir), n, mode, key="seq")


# ---------------------------------------------------------------- windows


def second_char_key(page: str = "page"):
    return slice_chars(page, 1, 2)


def tumbling_event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per second character of the page in 4 s event-time windows."""
    src = events(spark, data_dir, ["ts", "page"]).filter(F.col("ts").isNotNull() & F.col("page").isNotNull())
    keyed_src = src.withColumn("key", second_char_key())
    return windows.count_per_window(keyed_src, ["key"], "ts", "4 seconds")


def sliding_event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per second character of the page in 5 s windows every 1 s."""
    src = events(spark, data_dir, ["ts", "page"]).filter(F.col("ts").isNotNull() & F.col("page").isNotNull())
    keyed_src = src.withColumn("key", second_char_key())
    return windows.count_per_window(keyed_src, ["key"], "ts", "5 seconds", "1 second")


def tumbling_processing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per second character of the page in 4 s windows of arrival time."""
    src = events(spark, data_dir, ["ingest_ts", "page"]).filter(F.col("page").isNotNull())
    keyed_src = src.withColumn("key", second_char_key())
    return windows.count_per_window(keyed_src, ["key"], None, "4 seconds", time_col=F.col("ingest_ts"))


def sliding_processing_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user in 5 s windows every 1 s of arrival time."""
    src = events(spark, data_dir, ["ingest_ts", "user_id"]).filter(F.col("user_id").isNotNull())
    return windows.count_per_window(src, ["user_id"], None, "5 seconds", "1 second", time_col=F.col("ingest_ts"))


def daily_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, distinct users and total duration per page and UTC day."""
    src = events(spark, data_dir, ["ts", "page", "user_id", "duration"]).filter(
        F.col("ts").isNotNull() & F.col("page").isNotNull()
    )
    return windows.count_per_window(
        src,
        ["page"],
        "ts",
        "1 day",
        extra_aggs=[F.count_distinct("user_id").alias("n_users"), F.sum("duration").alias("sum_duration")],
    )


def window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 30 s/10 s window, the first event with the total duration."""
    src = timed_user_events(spark, data_dir, ["user_id", *ROW_COLS])
    return windows.first_row_with(src, ["user_id"], "ts", SLIDE_SIZE, SLIDE_EVERY, "seq", ROW_COLS, "duration", "sum")


def window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 30 s/10 s window, the first event with the longest duration."""
    src = timed_user_events(spark, data_dir, ["user_id", *ROW_COLS])
    return windows.first_row_with(src, ["user_id"], "ts", SLIDE_SIZE, SLIDE_EVERY, "seq", ROW_COLS, "duration", "max")


def window_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 30 s/10 s window, the whole event with the longest duration."""
    src = timed_user_events(spark, data_dir, ["user_id", *ROW_COLS])
    return windows.max_by_row(src, ["user_id"], "ts", SLIDE_SIZE, SLIDE_EVERY, "duration", "seq", ROW_COLS)


def _top_rows(src: DataFrame, key: str) -> DataFrame:
    windowed = windows.assign_windows(src.filter(F.col("duration").isNotNull()), "ts", SLIDE_SIZE, SLIDE_EVERY)
    ranked = windows.top_k(windowed, [key, "window_start"], [F.col("duration").desc(), F.col("seq").asc()], 2)
    return ranked.select(key, "window_start", "window_end", F.col("rank").cast("int"), "duration", "event_id", "seq")


def window_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page and 30 s/10 s window, the two longest events."""
    src = events(spark, data_dir, ["ts", "page", "duration", "event_id", "seq"]).filter(
        F.col("ts").isNotNull() & F.col("page").isNotNull()
    )
    return _top_rows(src, "page")


def window_top_rows_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 30 s/10 s window, the two longest events."""
    src = timed_user_events(spark, data_dir, ["ts", "user_id", "duration", "event_id", "seq"])
    return _top_rows(src, "user_id")


def window_top_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 30 s/10 s window, the two pages with the highest mean duration."""
    src = timed_user_events(spark, data_dir, ["ts", "user_id", "page", "duration"]).filter(
        F.col("page").isNotNull() & F.col("duration").isNotNull()
    )
    per_page = windows.count_per_window(
        src, ["user_id", "page"], "ts", SLIDE_SIZE, SLIDE_EVERY,
        extra_aggs=[F.sum("duration").alias("sum_duration"), windows.exact_sum("duration").alias("exact")],
        shuffle_by=["user_id", "window_start"],
    ).withColumn("avg_duration", F.col("sum_duration") / F.col("n_events"))
    order = [*windows.by_mean("exact", "n_events", "avg_duration"), F.col("page").asc()]
    ranked = windows.top_k(per_page, ["user_id", "window_start"], order, 2)
    return ranked.select(
        "user_id", "window_start", "window_end", F.col("rank").cast("int"), "page", "sum_duration", "n_events", "avg_duration"
    )


def evicting_window(spark: SparkSession, data_dir: str, span_ms: int = 10) -> DataFrame:
    """Per user and 10 s window, events left after evicting old and 'test' rows."""
    src = timed_user_events(spark, data_dir, ["ts", "user_id", "page"])
    windowed = windows.assign_windows(src, "ts", "10 seconds")
    return lateness.evicted_counts(windowed, ["user_id"], span_ms, F.col("page") == "test").select(
        "user_id", "window_start", "window_end", "n_before", "n_kept", "max_ts"
    )


# ---------------------------------------------------------------- lateness


def _sliding_counted(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    src = timed_user_events(spark, data_dir, columns)
    classified = lateness.classify_rows(src, SLIDE_SIZE, SLIDE_EVERY, delay_ms=SLIDE_DELAY_MS, lateness_ms=0)
    return classified.filter(F.col("lateness_class") == lateness.ON_TIME)


def sliding_window_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, every 10 s over the last 30 s: count, duration sum, mean and
    maximum, and the id of the longest event, counting each row only in the
    windows still open under a 100 ms watermark.  Rows are aggregated once, in
    panes of 10 s, and shuffled once."""
    src = timed_user_events(spark, data_dir, ["event_id", "ts", "user_id", "duration", "seq"])
    duration = F.col("duration")
    longest = F.when(duration.isNotNull(), F.struct(duration.alias("d"), (-F.col("seq")).alias("s"), F.col("event_id").alias("id")))
    parts = {
        "n_events": (F.sum, F.lit(1)),
        "sum_duration": (F.sum, duration),
        "n_duration": (F.sum, duration.isNotNull().cast("int")),
        "longest": (F.max, longest),
    }
    merged = panes.sliding_aggregates(src, ["user_id"], SLIDE_SIZE, SLIDE_EVERY, parts, delay_ms=SLIDE_DELAY_MS)
    return merged.select(
        "user_id", "window_start", "window_end", "n_events", "sum_duration",
        F.try_divide("sum_duration", "n_duration").alias("avg_duration"),
        F.col("longest.d").alias("max_duration"),
        F.col("longest.id").alias("max_event_id"),
    )


def window_top_groups_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """``window_top_groups`` over the rows the 100 ms watermark keeps: the
    table form of the top-pages output of the stream job."""
    counted = _sliding_counted(spark, data_dir, ["ts", "user_id", "page", "duration", "seq"])
    per_page = counted.filter(F.col("page").isNotNull() & F.col("duration").isNotNull()).groupBy(
        "user_id", "window_start", "window_end", "page"
    ).agg(F.sum("duration").alias("sum_duration"), F.count(F.lit(1)).alias("n_events"), windows.exact_sum("duration").alias("exact"))
    per_page = per_page.withColumn("avg_duration", F.col("sum_duration") / F.col("n_events"))
    order = [*windows.by_mean("exact", "n_events", "avg_duration"), F.col("page").asc()]
    ranked = windows.top_k(per_page, ["user_id", "window_start"], order, 2)
    return ranked.select(
        "user_id", "window_start", "window_end", F.col("rank").cast("int"), "page", "sum_duration", "n_events", "avg_duration"
    )


def window_top_rows_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """``window_top_rows`` over the rows the 100 ms watermark keeps: the
    table form of the top-rows output of the stream job."""
    counted = _sliding_counted(spark, data_dir, ["event_id", "ts", "user_id", "page", "duration", "seq"])
    kept = counted.filter(F.col("page").isNotNull() & F.col("duration").isNotNull())
    ranked = windows.top_k(kept, ["page", "window_start"], [F.col("duration").desc(), F.col("seq").asc()], 2)
    return ranked.select("page", "window_start", "window_end", F.col("rank").cast("int"), "duration", "event_id", "seq")


def stream_restart_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user 30 s/10 s window counts under a 100 ms watermark (the table
    form of the restartable stream job in ``eventide.streaming.windows``)."""
    counted = _sliding_counted(spark, data_dir, ["ts", "user_id", "seq"])
    return counted.groupBy("user_id", "window_start", "window_end").agg(F.count(F.lit(1)).alias("n_events"))


def _report_classified(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    src = timed_user_events(spark, data_dir, columns)
    return lateness.classify_rows(src, REPORT_SIZE, None, delay_ms=REPORT_DELAY_MS, lateness_ms=REPORT_LATENESS_MS)


def late_window_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 10 s window, the final count with 30 s disorder and 2 s
    lateness, and its report text."""
    classified = _report_classified(spark, data_dir, ["ts", "user_id", "seq"])
    return lateness.late_window_counts(classified, ["user_id"]).select(
        "user_id", "window_start", "window_end", "n_events", "n_late_accepted", "report"
    )


def late_data_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events dropped as too late for their 10 s window."""
    classified = _report_classified(spark, data_dir, ["seq", "event_id", "user_id", "ts", "page", "duration"])
    return lateness.late_rows(classified).select(
        "seq", "event_id", "user_id", "ts", "page", "duration", "window_start", "watermark_ms"
    )


def lateness_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per 10 s window and lateness class."""
    classified = _report_classified(spark, data_dir, ["ts", "user_id", "seq"])
    return classified.groupBy("window_start", "window_end", "lateness_class").agg(F.count(F.lit(1)).alias("n_rows"))


def early_fire_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative counts per user and 10 s window: early on 'fire' pages, at
    window end, and on each accepted late row."""
    classified = _report_classified(spark, data_dir, ["ts", "user_id", "page", "seq"])
    out = lateness.early_fire_emissions(classified, ["user_id"], F.col("page") == "fire")
    return out.select("user_id", "window_start", "window_end", "kind", "trigger_seq", "n_events")


def late_window_report_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report a 10 s window emits under 30 s disorder and 2 s
    lateness: once when the watermark passes its end (``on_time``), then a
    corrected one for each accepted late row (``late``), each with the
    cumulative count and its report text."""
    classified = _report_classified(spark, data_dir, ["ts", "user_id", "seq"])
    out = lateness.early_fire_emissions(classified, ["user_id"], F.lit(False))
    return out.select(
        "user_id", "window_start", "window_end", "kind", "trigger_seq", "n_events",
        lateness.window_report_text(F.col("window_start"), F.col("window_end"), F.col("n_events")).alias("report"),
    )


def watermark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each timed event: the watermark under 1 s disorder before it, its
    arrival clock in ms and how far the arrival lags the event time."""
    src = events(spark, data_dir, ["seq", "event_id", "ts", "ingest_ts"]).filter(F.col("ts").isNotNull())
    marked = lateness.with_watermark(src, "ts", "seq", 1000)
    processing = F.unix_millis("ingest_ts")
    return marked.select(
        "seq", "event_id", "ts", "watermark_ms", processing.alias("processing_ms"), (processing - F.col("ts")).alias("lag_ms")
    )


# ---------------------------------------------------------------- enrichment


def broadcast_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its user's current name and region."""
    latest = joins.latest_per_key(profiles(spark, data_dir, ["seq", "user_id", "name", "region"]), "user_id", "seq", ["name", "region"])
    ev = events(spark, data_dir, ["seq", "event_id", "user_id", "page"])
    return joins.enrich_latest(ev, latest, "user_id").select("seq", "event_id", "user_id", "page", "name", "region")


def event_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its user's name and region as of its arrival."""
    ev = events(spark, data_dir, ["seq", "event_id", "user_id", "page", "ingest_ts"])
    upd = profiles(spark, data_dir, ["seq", "ingest_ts", "user_id", "name", "region"])
    out = joins.enrich_as_of(ev, upd, "user_id", "ingest_ts", "seq", ["name", "region"])
    return out.select("seq", "event_id", "user_id", "page", "name", "region")


def event_enrichment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``event_enrichment`` from two independent streams, with the update used:
    everything there is now is read, enriched and written, then read back."""
    root = scratch_path(spark, "event-enrichment")
    ev = table_stream(spark, data_dir, "page_events").select("seq", "event_id", "user_id", "page", "ingest_ts")
    upd = table_stream(spark, data_dir, "profile_updates").select("seq", "ingest_ts", "user_id", "name", "region", F.col("seq").alias("profile_seq"))
    how = ("user_id", "ingest_ts", "seq", ["name", "region", "profile_seq"])
    enrichment.start(ev, upd, root, *how, trigger={"availableNow": True}).awaitTermination()
    return enrichment.read_enriched(spark, root, *how).drop("ingest_ts")


def enriched_region_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and users per current profile region and hour of event time."""
    latest = joins.latest_per_key(profiles(spark, data_dir, ["seq", "user_id", "region"]), "user_id", "seq", ["region"])
    ev = events(spark, data_dir, ["ts", "user_id"]).filter(F.col("ts").isNotNull())
    enriched = joins.enrich_latest(ev, latest, "user_id")
    return windows.count_per_window(
        enriched, ["region"], "ts", "1 hour", extra_aggs=[F.count_distinct("user_id").alias("n_users")]
    )


def window_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and 5 s window, event pages then profile names, concatenated."""
    ev = events(spark, data_dir, ["ts", "user_id", "page", "seq"])
    upd = profiles(spark, data_dir, ["updated_ms", "user_id", "name", "seq"])
    return joins.window_cogroup(ev, upd, "user_id", "ts", "updated_ms", "page", "name", "seq", "5 seconds")


def window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event paired with each profile change of its user in the same 5 s window."""
    ev = events(spark, data_dir, ["ts", "user_id", "page", "seq"])
    upd = profiles(spark, data_dir, ["updated_ms", "user_id", "name", "seq"])
    out = joins.window_join(
        ev, upd, "user_id", "ts", "updated_ms", "5 seconds",
        [F.col("seq").alias("event_seq"), F.col("page")],
        [F.col("seq").alias("update_seq"), F.col("name")],
    )
    return out.select("user_id", "window_start", "window_end", "event_seq", "update_seq", "page", "name")


def window_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``window_join`` from two live streams: all there is now is read, paired and
    written, then read back.  Rows more than a day behind their stream are dropped."""
    ev = table_stream(spark, data_dir, "page_events").select("user_id", "page", F.col("seq").alias("event_seq"), ms_to_timestamp("ts").alias("event_time"))
    upd = table_stream(spark, data_dir, "profile_updates").select("user_id", "name", F.col("seq").alias("update_seq"), ms_to_timestamp("updated_ms").alias("update_time"))
    pairs = stream_joins.window_join(
        ev, upd, "user_id", "event_time", "update_time", "5 seconds",
        [F.col("event_seq"), F.col("page")], [F.col("update_seq"), F.col("name")], delay="1 day",
    )
    path = scratch_path(spark, "window-join")
    run_available(pairs, path, f"{path}-checkpoint")
    return spark.read.parquet(path).select("user_id", "window_start", "window_end", "event_seq", "update_seq", "page", "name")


def unexplained_profile_changes(spark: SparkSession, data_dir: str, span_ms: int = 600_000) -> DataFrame:
    """Profile changes of users who weren't on the site within ten minutes: a sign
    of a hijacked account.  Changes and page events are read as two streams."""
    root = scratch_path(spark, "unexplained-changes")
    changes = table_stream(spark, data_dir, "profile_updates").select("seq", "user_id", "ingest_ts", "name", "region")
    seen = table_stream(spark, data_dir, "page_events").select("user_id", "ingest_ts")
    stream_joins.start_unmatched(changes, seen, root, "user_id", "ingest_ts", span_ms, trigger={"availableNow": True}).awaitTermination()
    return stream_joins.read_unmatched(spark, root)


UNEXPLAINED_PROFILE_CHANGES_SQL = """
SELECT seq, user_id, ingest_ts, name, region FROM profile_updates p
WHERE NOT EXISTS (
    SELECT 1 FROM page_events e WHERE e.user_id = p.user_id
    AND e.ingest_ts BETWEEN p.ingest_ts - INTERVAL 10 MINUTE AND p.ingest_ts + INTERVAL 10 MINUTE)
"""


def watermark_delay_plan(spark: SparkSession, data_dir: str, limits: tuple[int, ...] = (100, 10, 1, 0)) -> DataFrame:
    """How long 10 s windows must wait for late events to lose no more than each
    limit of events per thousand, to choose their watermark delay."""
    return lateness.delays_for_losses(timed_user_events(spark, data_dir, ["ts", "user_id", "seq"]), 10_000, limits)


WATERMARK_DELAY_PLAN_SQL = """
WITH e AS (
    SELECT max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest, ts - ts % 10000 + 10000 AS window_end
    FROM page_events WHERE ts IS NOT NULL AND user_id IS NOT NULL
), lags AS (SELECT newest - window_end AS lag FROM e WHERE newest >= window_end),
delays AS (SELECT 0 AS d UNION SELECT lag + 1 FROM lags),
lost AS (SELECT d, count(lag) AS n_lost FROM delays LEFT JOIN lags ON lag >= d GROUP BY d),
total AS (SELECT count(*) AS n_rows FROM e)
SELECT CAST(permille AS INT) AS max_lost_permille, min(d) AS delay_ms, arg_min(n_lost, d) AS n_lost, any_value(n_rows) AS n_rows
FROM lost, total, (SELECT unnest([100, 10, 1, 0]) AS permille) WHERE n_lost * 1000 <= permille * n_rows GROUP BY permille
"""


# ---------------------------------------------------------------- per-user state


def keyed_history(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """For each event of a known user, that user's last ``n`` pages so far."""
    src = events(spark, data_dir, ["seq", "user_id", "page"]).filter(F.col("user_id").isNotNull())
    out = keyed.history(src, "user_id", "seq", "page", n, "pages")
    return out.select("seq", "user_id", "pages")


def keyed_history_unlimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each event of a known user, every page of that user so far."""
    src = read_table(spark, data_dir, "page_events", ["seq", "user_id", "page"]).filter(F.col("user_id").isNotNull())
    return keyed.history(src, "user_id", "seq", "page", None, "pages").select("seq", "user_id", "pages")


KEYED_HISTORY_UNLIMITED_SQL = """
SELECT seq, user_id, coalesce(list(page) FILTER (page IS NOT NULL)
    OVER (PARTITION BY user_id ORDER BY seq ROWS UNBOUNDED PRECEDING), []) AS pages
FROM page_events WHERE user_id IS NOT NULL
"""


def user_page_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, every page visited in arrival order, and how many."""
    src = events(spark, data_dir, ["seq", "user_id", "page"]).filter(
        F.col("user_id").isNotNull() & F.col("page").isNotNull()
    )
    return keyed.ordered_list(src, "user_id", ["seq"], F.col("seq"), "page", "pages", "n_pages")


def early_fire_evicting_report(spark: SparkSession, data_dir: str, span_ms: int = 10) -> DataFrame:
    """Early-firing counts per user and 10 s window (30 s disorder, 2 s
    lateness) where every firing first evicts rows older than ``span_ms``
    before the newest buffered row and rows on page 'test'."""
    classified = _report_classified(spark, data_dir, ["ts", "user_id", "page", "seq"])
    out = lateness.early_fire_evicting(classified, ["user_id"], F.col("page") == "fire", F.col("page") == "test", span_ms)
    return out.select("user_id", "window_start", "window_end", "kind", "trigger_seq", "n_buffered", "n_events", "max_ts")


# ---------------------------------------------------------------- expected-result SQL
# DuckDB statements that state each job's result over the same tables
# (registered as views under their names); the tests compare against them.

_TIMED = "FROM page_events WHERE ts IS NOT NULL AND user_id IS NOT NULL"


def _floor_to(col: str, size: int) -> str:
    return f"({col} - (({col} % {size}) + {size}) % {size})"


STRING_SLICE_SQL = """
SELECT seq, page, substring(page, 1, 2) AS head2, substring(page, 3, 6) AS mid FROM page_events
"""

STRING_PREDICATES_SQL = """
SELECT seq, page = 'fire' AS is_fire, page <> 'test' AS not_test,
       starts_with(page, 'product/') AS is_product, length(page) > 0 AS non_empty
FROM page_events
"""

TIME_FUNCTIONS_SQL = f"""
SELECT seq, epoch_ms(ts) AS event_time,
       strftime(epoch_ms(ts), '%Y-%m-%d--%H') AS hour_label,
       {_floor_to('ts', 10000)} AS window_start, {_floor_to('ts', 10000)} + 10000 AS window_end
FROM page_events
"""

REDISTRIBUTE_SQL = "SELECT event_id, ts, user_id, page, duration, ingest_ts, seq FROM page_events"

TUMBLING_EVENT_WINDOW_SQL = f"""
SELECT substring(page, 2, 1) AS key, {_floor_to('ts', 4000)} AS window_start,
       {_floor_to('ts', 4000)} + 4000 AS window_end, count(*) AS n_events
FROM page_events WHERE ts IS NOT NULL AND page IS NOT NULL GROUP BY ALL
"""

SLIDING_EVENT_WINDOW_SQL = f"""
SELECT substring(page, 2, 1) AS key, {_floor_to('ts', 1000)} - k * 1000 AS window_start,
       {_floor_to('ts', 1000)} - k * 1000 + 5000 AS window_end, count(*) AS n_events
FROM page_events CROSS JOIN range(5) r(k) WHERE ts IS NOT NULL AND page IS NOT NULL GROUP BY ALL
"""

TUMBLING_PROCESSING_WINDOW_SQL = f"""
WITH t AS (SELECT page, epoch_us(ingest_ts) // 1000 AS ms FROM page_events WHERE page IS NOT NULL)
SELECT substring(page, 2, 1) AS key, {_floor_to('ms', 4000)} AS window_start,
       {_floor_to('ms', 4000)} + 4000 AS window_end, count(*) AS n_events
FROM t GROUP BY ALL
"""

SLIDING_PROCESSING_WINDOW_SQL = f"""
WITH t AS (SELECT user_id, epoch_us(ingest_ts) // 1000 AS ms FROM page_events WHERE user_id IS NOT NULL)
SELECT user_id, {_floor_to('ms', 1000)} - k * 1000 AS window_start,
       {_floor_to('ms', 1000)} - k * 1000 + 5000 AS window_end, count(*) AS n_events
FROM t CROSS JOIN range(5) r(k) GROUP BY ALL
"""

DAILY_PAGE_COUNTS_SQL = f"""
SELECT page, {_floor_to('ts', 86400000)} AS window_start, {_floor_to('ts', 86400000)} + 86400000 AS window_end,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users, sum(duration) AS sum_duration
FROM page_events WHERE ts IS NOT NULL AND page IS NOT NULL GROUP BY ALL
"""

_SLIDING_ROWS = f"""
WITH w AS (
  SELECT *, {_floor_to('ts', 10000)} - k * 10000 AS window_start
  FROM page_events CROSS JOIN range(3) r(k) WHERE ts IS NOT NULL AND user_id IS NOT NULL)
"""


def _first_row_sql(agg: str) -> str:
    return _SLIDING_ROWS + f"""
SELECT user_id, window_start, window_start + 30000 AS window_end,
       f.e AS event_id, f.t AS ts, f.p AS page, d AS duration, f.s AS seq
FROM (SELECT user_id, window_start, arg_min({{'e': event_id, 't': ts, 'p': page, 's': seq}}, seq) AS f,
             {agg}(duration) AS d
      FROM w GROUP BY user_id, window_start)
"""


WINDOW_SUM_SQL = _first_row_sql("sum")
WINDOW_MAX_SQL = _first_row_sql("max")

WINDOW_MAX_BY_SQL = _SLIDING_ROWS + """
SELECT user_id, window_start, window_start + 30000 AS window_end,
       b.e AS event_id, b.t AS ts, b.p AS page, b.d AS duration, b.s AS seq
FROM (SELECT user_id, window_start,
             arg_max({'e': event_id, 't': ts, 'p': page, 'd': duration, 's': seq}, (duration, -seq)) AS b
      FROM w WHERE duration IS NOT NULL GROUP BY user_id, window_start)
"""


def _top_rows_sql(key: str, where: str) -> str:
    return f"""
WITH w AS (
  SELECT *, {_floor_to('ts', 10000)} - k * 10000 AS window_start
  FROM page_events CROSS JOIN range(3) r(k) WHERE ts IS NOT NULL AND duration IS NOT NULL AND {where})
SELECT {key}, window_start, window_end, rank, duration, event_id, seq FROM (
  SELECT {key}, window_start, window_start + 30000 AS window_end, duration, event_id, seq,
         CAST(row_number() OVER (PARTITION BY {key}, window_start ORDER BY duration DESC, seq) AS INTEGER) AS rank
  FROM w) WHERE rank <= 2
"""


WINDOW_TOP_ROWS_SQL = _top_rows_sql("page", "page IS NOT NULL")
WINDOW_TOP_ROWS_BY_USER_SQL = _top_rows_sql("user_id", "user_id IS NOT NULL")

WINDOW_TOP_GROUPS_SQL = f"""
WITH w AS (
  SELECT *, {_floor_to('ts', 10000)} - k * 10000 AS window_start
  FROM page_events CROSS JOIN range(3) r(k)
  WHERE ts IS NOT NULL AND user_id IS NOT NULL AND page IS NOT NULL AND duration IS NOT NULL),
g AS (SELECT user_id, window_start, page, sum(duration) AS sum_duration, count(*) AS n_events,
             sum(round(duration * 1000000)::HUGEINT) AS exact
      FROM w GROUP BY ALL)
SELECT user_id, window_start, window_end, rank, page, sum_duration, n_events, avg_duration FROM (
  SELECT *, window_start + 30000 AS window_end, sum_duration / n_events AS avg_duration,
         CAST(row_number() OVER (PARTITION BY user_id, window_start
                                 ORDER BY exact / n_events DESC, page) AS INTEGER) AS rank
  FROM g) WHERE rank <= 2
"""

EVICTING_WINDOW_SQL = f"""
WITH w AS (SELECT user_id, ts, page, {_floor_to('ts', 10000)} AS window_start {_TIMED}),
m AS (SELECT *, max(ts) OVER (PARTITION BY user_id, window_start) AS mx FROM w)
SELECT user_id, window_start, window_start + 10000 AS window_end, count(*) AS n_before,
       count(*) FILTER (WHERE ts > mx - 10 AND page IS DISTINCT FROM 'test') AS n_kept, max(ts) AS max_ts
FROM m GROUP BY user_id, window_start
"""


def _watermarked(delay_ms: int, where: str = "ts IS NOT NULL AND user_id IS NOT NULL") -> str:
    return f"""
SELECT *, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - {delay_ms} - 1 AS wm
FROM page_events WHERE {where}
"""


_SLIDING_COUNTED = f"""
WITH ev AS ({_watermarked(100)}),
w AS (SELECT *, {_floor_to('ts', 10000)} - k * 10000 AS window_start FROM ev CROSS JOIN range(3) r(k)),
c AS (SELECT * FROM w WHERE wm IS NULL OR wm < window_start + 30000 - 1)
"""

SLIDING_WINDOW_ANALYTICS_SQL = _SLIDING_COUNTED + """
SELECT user_id, window_start, window_start + 30000 AS window_end, count(*) AS n_events,
       sum(duration) AS sum_duration, avg(duration) AS avg_duration, max(duration) AS max_duration,
       arg_max(event_id, (duration, -seq)) FILTER (WHERE duration IS NOT NULL) AS max_event_id
FROM c GROUP BY user_id, window_start
"""

STREAM_RESTART_WINDOW_COUNTS_SQL = _SLIDING_COUNTED + """
SELECT user_id, window_start, window_start + 30000 AS window_end, count(*) AS n_events
FROM c GROUP BY user_id, window_start
"""

_REPORT_CLASSIFIED = f"""
WITH ev AS ({_watermarked(30000)}),
w AS (SELECT *, {_floor_to('ts', 10000)} AS window_start FROM ev),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < window_start + 10000 - 1 THEN 'on_time'
                     WHEN wm < window_start + 10000 - 1 + 2000 THEN 'late_accepted'
                     ELSE 'late_dropped' END AS cls FROM w)
"""

LATE_WINDOW_REPORT_SQL = _REPORT_CLASSIFIED + """
SELECT user_id, window_start, window_start + 10000 AS window_end, count(*) AS n_events,
       count(*) FILTER (WHERE cls = 'late_accepted') AS n_late_accepted,
       'start:' || window_start || ',end:' || (window_start + 10000) || ' count:' || count(*) AS report
FROM c WHERE cls <> 'late_dropped' GROUP BY user_id, window_start
"""

LATE_DATA_OUTPUT_SQL = _REPORT_CLASSIFIED + """
SELECT seq, event_id, user_id, ts, page, duration, window_start, wm AS watermark_ms
FROM c WHERE cls = 'late_dropped'
"""

LATENESS_CLASS_SUMMARY_SQL = _REPORT_CLASSIFIED + """
SELECT window_start, window_start + 10000 AS window_end, cls AS lateness_class, count(*) AS n_rows
FROM c GROUP BY ALL
"""

EARLY_FIRE_WINDOW_SQL = _REPORT_CLASSIFIED + """,
k AS (SELECT * FROM c WHERE cls <> 'late_dropped'),
r AS (SELECT *,
        count(*) FILTER (WHERE cls = 'on_time') OVER (PARTITION BY user_id, window_start ORDER BY seq
                                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_on,
        count(*) OVER (PARTITION BY user_id, window_start ORDER BY seq
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_all
      FROM k)
SELECT user_id, window_start, window_start + 10000 AS window_end, 'early' AS kind, seq AS trigger_seq, n_on AS n_events
FROM r WHERE cls = 'on_time' AND page = 'fire'
UNION ALL
SELECT user_id, window_start, window_start + 10000, 'on_time', NULL, count(*)
FROM k WHERE cls = 'on_time' GROUP BY user_id, window_start
UNION ALL
SELECT user_id, window_start, window_start + 10000, 'late', seq, n_all FROM r WHERE cls = 'late_accepted'
"""

LATE_WINDOW_REPORT_UPDATES_SQL = _REPORT_CLASSIFIED + """,
k AS (SELECT * FROM c WHERE cls <> 'late_dropped'),
r AS (SELECT *, count(*) OVER (PARTITION BY user_id, window_start ORDER BY seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_all
      FROM k),
e AS (
  SELECT user_id, window_start, 'on_time' AS kind, NULL::BIGINT AS trigger_seq, count(*) AS n_events
  FROM k WHERE cls = 'on_time' GROUP BY user_id, window_start
  UNION ALL
  SELECT user_id, window_start, 'late', seq, n_all FROM r WHERE cls = 'late_accepted')
SELECT user_id, window_start, window_start + 10000 AS window_end, kind, trigger_seq, n_events,
       'start:' || window_start || ',end:' || (window_start + 10000) || ' count:' || n_events AS report
FROM e
"""

WATERMARK_AUDIT_SQL = f"""
WITH ev AS ({_watermarked(1000, "ts IS NOT NULL")})
SELECT seq, event_id, ts, wm AS watermark_ms, epoch_us(ingest_ts) // 1000 AS processing_ms,
       epoch_us(ingest_ts) // 1000 - ts AS lag_ms
FROM ev
"""

BROADCAST_ENRICH_SQL = """
WITH p AS (SELECT user_id, arg_max({'n': name, 'r': region}, seq) AS s FROM profile_updates GROUP BY user_id)
SELECT e.seq, e.event_id, e.user_id, e.page, p.s.n AS name, p.s.r AS region
FROM page_events e LEFT JOIN p ON e.user_id = p.user_id
"""

EVENT_ENRICHMENT_SQL = """
WITH m AS (
  SELECT e.seq, arg_max({'n': u.name, 'r': u.region}, (u.ingest_ts, u.seq)) AS s
  FROM page_events e JOIN profile_updates u ON u.user_id = e.user_id AND u.ingest_ts <= e.ingest_ts
  GROUP BY e.seq)
SELECT e.seq, e.event_id, e.user_id, e.page, m.s.n AS name, m.s.r AS region
FROM page_events e LEFT JOIN m ON e.seq = m.seq
"""

EVENT_ENRICHMENT_STREAM_SQL = """
WITH m AS (
  SELECT e.seq, arg_max({'n': u.name, 'r': u.region, 's': u.seq}, (u.ingest_ts, u.seq)) AS s
  FROM page_events e JOIN profile_updates u ON u.user_id = e.user_id AND u.ingest_ts <= e.ingest_ts
  GROUP BY e.seq)
SELECT e.seq, e.event_id, e.user_id, e.page, m.s.n AS name, m.s.r AS region, m.s.s AS profile_seq
FROM page_events e LEFT JOIN m ON e.seq = m.seq
"""

ENRICHED_REGION_WINDOW_COUNTS_SQL = f"""
WITH p AS (SELECT user_id, arg_max({{'r': region}}, seq) AS s FROM profile_updates GROUP BY user_id),
e AS (SELECT e.ts, e.user_id, p.s.r AS region FROM page_events e LEFT JOIN p ON e.user_id = p.user_id
      WHERE e.ts IS NOT NULL)
SELECT region, {_floor_to('ts', 3600000)} AS window_start, {_floor_to('ts', 3600000)} + 3600000 AS window_end,
       count(*) AS n_events, count(DISTINCT user_id) AS n_users
FROM e GROUP BY ALL
"""

WINDOW_COGROUP_SQL = f"""
WITH b AS (
  SELECT user_id, {_floor_to('ts', 5000)} AS ws, 0 AS side, seq, page AS v {_TIMED}
  UNION ALL
  SELECT user_id, {_floor_to('updated_ms', 5000)}, 1, seq, name FROM profile_updates
  WHERE user_id IS NOT NULL AND updated_ms IS NOT NULL)
SELECT user_id, ws AS window_start, ws + 5000 AS window_end,
       coalesce(string_agg(v, '' ORDER BY side, seq), '') AS joined,
       count(*) FILTER (WHERE side = 0) AS n_left, count(*) FILTER (WHERE side = 1) AS n_right
FROM b GROUP BY user_id, ws
"""

WINDOW_JOIN_SQL = f"""
WITH l AS (SELECT user_id, {_floor_to('ts', 5000)} AS ws, seq, page {_TIMED}),
r AS (SELECT user_id, {_floor_to('updated_ms', 5000)} AS ws, seq, name FROM profile_updates
      WHERE user_id IS NOT NULL AND updated_ms IS NOT NULL)
SELECT l.user_id, l.ws AS window_start, l.ws + 5000 AS window_end, l.seq AS event_seq, r.seq AS update_seq,
       l.page, r.name
FROM l JOIN r ON l.user_id = r.user_id AND l.ws = r.ws
"""

KEYED_HISTORY_SQL = """
SELECT seq, user_id,
       list_slice(list_filter(list(page) OVER (PARTITION BY user_id ORDER BY seq
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
                              lambda x: x IS NOT NULL), -10, -1) AS pages
FROM page_events WHERE user_id IS NOT NULL
"""

USER_PAGE_HISTORY_SQL = """
SELECT user_id, list(page ORDER BY seq) AS pages, count(*) AS n_pages
FROM page_events WHERE user_id IS NOT NULL AND page IS NOT NULL GROUP BY user_id
"""
