"""Hand-worked small cases for the operators, with odd rows: nulls, ties,
repeated keys, empty strings and late arrivals."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from eventide.functions.numbers import parse_double, parse_long
from eventide.functions.strings import control_trim, split_dropping_trailing
from eventide.operators import joins, lateness, records, routing, scan, windows
from eventide.operators.iterate import iterate, strip_prefix_words
from eventide.plans import user_jobs


def test_split_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([("a  b  ",), (" a",), (" ",), ("",), (None,)], "v string")
    got = [r[0] for r in df.select(split_dropping_trailing("v", " ")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [], [""], None]


def test_number_parsing_rejects_what_is_not_a_number(spark):
    vals = ["12", "-7", " 12", "+3", "1e3", "99999999999999999999", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(parse_long("v")).collect()] == [12, -7, None, None, None, None, None, None]
    dvals = ["1.5", " 2.5 ", "NaN", "-Infinity", "1e3", ".5", "5.", "abc", "1.0d", "", None]
    ddf = spark.createDataFrame([(v,) for v in dvals], "v string")
    got = [r[0] for r in ddf.select(parse_double("v")).collect()]
    assert got[0:2] == [1.5, 2.5] and got[2] != got[2] and got[3] == float("-inf")
    assert got[4:7] == [1000.0, 0.5, 5.0] and got[7:] == [None, None, None, None]


def test_control_trim_removes_tabs_and_controls_only_at_the_ends(spark):
    df = spark.createDataFrame([("\t a b \x01",), ("x",), ("",)], "v string")
    assert [r[0] for r in df.select(control_trim("v")).collect()] == ["a b", "x", ""]


def test_record_parsing_rules(spark):
    rows = [
        ("page-log", "1,1000,1,home,10.0"),
        ("page-log", "1,1000,1,home"),
        ("page-log", "x,1000,1,home,1.0"),
        ("page-log", "1,1000,1,home,1.0,extra"),
        ("page-log", "1,1000,1,,2.5"),
        ("page-log", "1,1000,1,home,,"),
        ("page-log-ssv", "2 2000 2 cart 3.5"),
        ("page-log-ssv", "2 2000 2 cart"),
        ("page-log", None),
    ]
    df = spark.createDataFrame(rows, "topic string, value string")
    got = records.parse_event_records(df).collect()
    assert [r.ok for r in got] == [True, False, False, True, True, False, True, False, False]
    assert got[3].duration == 1.0 and got[4].page == "" and got[6].page == "cart"
    good, bad = records.split_parsed(df)
    assert good.count() == 4 and bad.count() == 5
    with pytest.raises(Exception):
        records.parse_strict(df).collect()


def test_side_output_and_route(spark):
    df = spark.createDataFrame([("hello a",), ("b",), (" hello",), ("helloworld",)], "value string")
    outs = routing.side_output(df, F.col("value").startswith("hello"))
    assert outs["main"].count() == 4
    assert sorted(r[0] for r in outs["side"].collect()) == ["hello a", "helloworld"]
    routed = routing.split_route(df, F.col("value").startswith("hello"), "hello", "other").collect()
    assert [r.route for r in routed] == ["hello", "other", "other", "hello"]


def _users(spark):
    rows = [(1, 1, "ann", "north", 5), (2, 2, "bob", "south", 7), (3, 3, "cy", "north", 2), (4, 4, "di", "north", 2)]
    return spark.createDataFrame(rows, "seq long, id long, name string, address string, cnt long")


def _slide_events(spark):
    rows = [(1, 1000, 1, "home", 10.0), (2, 9999, 1, "cart", 30.0), (3, 10000, 1, "home", 20.0), (4, 25000, 2, "home", 20.0), (5, 30000, 1, "cart", 5.0)]
    return spark.createDataFrame(rows, "event_id long, ts long, user_id long, page string, duration double").withColumn("seq", F.col("event_id"))


def test_sliding_window_counts_means_and_max_rows(spark):
    ev = _slide_events(spark)
    counts = windows.count_per_window(ev, ["user_id"], "ts", "30 seconds", "10 seconds", extra_aggs=[F.avg("duration").alias("avg")])
    got = {(r.user_id, r.window_start): (r.n_events, r.avg) for r in counts.collect()}
    assert got[(1, -20000)] == (2, 20.0) and got[(1, 0)] == (3, 20.0) and got[(1, 10000)] == (2, 12.5)
    assert got[(2, 20000)] == (1, 20.0) and len(got) == 9
    cols = ["event_id", "ts", "page", "duration", "seq"]
    first_max = windows.first_row_with(ev, ["user_id"], "ts", "30 seconds", "10 seconds", "seq", cols, "duration", "max")
    by_max = windows.max_by_row(ev, ["user_id"], "ts", "30 seconds", "10 seconds", "duration", "seq", cols)
    fm = {(r.user_id, r.window_start): r.event_id for r in first_max.collect()}
    bm = {(r.user_id, r.window_start): r.event_id for r in by_max.collect()}
    assert fm[(1, 0)] == 1 and bm[(1, 0)] == 2 and fm[(1, 10000)] == 3 and bm[(1, 30000)] == 5


def test_top_rows_break_ties_by_arrival(spark):
    ev = _slide_events(spark)
    w = windows.assign_windows(ev, "ts", "30 seconds", "10 seconds")
    top = windows.top_k(w, ["page", "window_start"], [F.col("duration").desc(), F.col("seq")], 2)
    got = sorted((r.page, r.rank, r.event_id) for r in top.filter("window_start = 0").collect())
    assert got == [("cart", 1, 2), ("home", 1, 3), ("home", 2, 4)]


def _late_rows(spark):
    rows = [(1, 1000), (2, 9999), (3, 41000), (4, 5000), (5, 43000), (6, 6000), (7, 7000)]
    return spark.createDataFrame([(s, t, 1, "home") for s, t in rows], "seq long, ts long, user_id long, page string")


@pytest.mark.parametrize("per_block", [1, 3, 10**9])
def test_watermark_and_lateness_classes(spark, per_block):
    classified = lateness.classify_rows(_late_rows(spark), "10 seconds", None, delay_ms=30000, lateness_ms=2000, per_block=per_block)
    got = {r.seq: (r.watermark_ms, r.lateness_class) for r in classified.collect()}
    assert got == {
        1: (None, "on_time"),
        2: (-29001, "on_time"),
        3: (-20002, "on_time"),
        4: (10999, "late_accepted"),
        5: (10999, "on_time"),
        6: (12999, "late_dropped"),
        7: (12999, "late_dropped"),
    }
    counts = lateness.late_window_counts(classified, ["user_id"]).collect()
    assert {(r.window_start, r.n_events, r.n_late_accepted) for r in counts} == {(0, 3, 1), (40000, 2, 0)}
    assert sorted(r.seq for r in lateness.late_rows(classified).collect()) == [6, 7]


def test_early_firing_counts(spark):
    rows = [(1, 1000, "home"), (2, 2000, "fire"), (3, 3000, "home"), (4, 41000, "home"), (5, 4000, "home")]
    df = spark.createDataFrame([(s, t, 1, p) for s, t, p in rows], "seq long, ts long, user_id long, page string")
    classified = lateness.classify_rows(df, "10 seconds", None, delay_ms=30000, lateness_ms=2000)
    out = lateness.early_fire_emissions(classified, ["user_id"], F.col("page") == "fire").collect()
    got = sorted((r.window_start, r.kind, r.n_events) for r in out)
    assert got == [(0, "early", 2), (0, "late", 4), (0, "on_time", 3), (40000, "on_time", 1)]


def test_eviction_by_age_and_page(spark):
    rows = [(1, 1000, "home"), (2, 9985, "home"), (3, 9990, "home"), (4, 9995, "test")]
    df = spark.createDataFrame([(s, t, 1, p) for s, t, p in rows], "seq long, ts long, user_id long, page string")
    w = windows.assign_windows(df, "ts", "10 seconds")
    out = lateness.evicted_counts(w, ["user_id"], 10, F.col("page") == "test").collect()
    assert [(r.n_before, r.n_kept, r.max_ts) for r in out] == [(4, 1, 9995)]


def test_early_fire_with_eviction_counts_only_recent_rows(spark):
    rows = [(1, 1000, "home"), (2, 1005, "home"), (3, 1008, "fire"), (4, 1009, "test"), (5, 1500, "fire")]
    df = spark.createDataFrame([(s, t, 1, p) for s, t, p in rows], "seq long, ts long, user_id long, page string")
    classified = lateness.classify_rows(df, "10 seconds", None, delay_ms=30000, lateness_ms=2000)
    out = lateness.early_fire_evicting(classified, ["user_id"], F.col("page") == "fire", F.col("page") == "test", 10).collect()
    got = sorted((r.kind, r.trigger_seq or 0, r.n_buffered, r.n_events) for r in out)
    # fire at seq 3: max 1008, kept ts > 998 and not test: 1000, 1005, 1008
    # fire at seq 5: max 1500, only the row at 1500 survives; on_time likewise
    assert got == [("early", 3, 3, 3), ("early", 5, 5, 1), ("on_time", 0, 5, 1)]


def test_enrichment_as_of_arrival_and_latest(spark):
    events = spark.createDataFrame(
        [(1, "u1", "view"), (3, "u1", "click"), (5, "u1", "buy"), (6, "u2", "view"), (7, None, "view")],
        "seq long, id string, event string",
    )
    updates = spark.createDataFrame([(2, "u1", "ann", "north"), (4, "u1", "ann", "south")], "seq long, id string, name string, region string")
    ev = events.withColumn("t", F.col("seq"))
    up = updates.withColumn("t", F.col("seq"))
    asof = joins.enrich_as_of(ev, up, "id", "t", "seq", ["name", "region"], per_block=2)
    got = {r.seq: (r.name, r.region) for r in asof.collect()}
    assert got == {1: (None, None), 3: ("ann", "north"), 5: ("ann", "south"), 6: (None, None), 7: (None, None)}
    latest = joins.latest_per_key(updates, "id", "seq", ["name", "region"])
    enriched = joins.enrich_latest(events, latest, "id")
    got = {r.seq: (r.name, r.region) for r in enriched.collect()}
    assert got == {1: ("ann", "south"), 3: ("ann", "south"), 5: ("ann", "south"), 6: (None, None), 7: (None, None)}


def test_cogroup_and_window_join(spark):
    left = spark.createDataFrame([(1, 1000, "a", "a"), (2, 2000, "a", " a"), (3, 3000, "b", "b")], "seq long, ts long, k string, v string")
    right = spark.createDataFrame([(4, 4000, "a", "a"), (5, 5000, "a", "a")], "seq long, ts long, k string, v string")
    co = joins.window_cogroup(left, right, "k", "ts", "ts", "v", "v", "seq", "5 seconds").collect()
    got = sorted((r.k, r.window_start, r.joined, r.n_left, r.n_right) for r in co)
    assert got == [("a", 0, "a aa", 2, 1), ("a", 5000, "a", 0, 1), ("b", 0, "b", 1, 0)]
    jn = joins.window_join(left, right, "k", "ts", "ts", "5 seconds", [F.col("seq").alias("ls")], [F.col("seq").alias("rs")]).collect()
    assert sorted((r.ls, r.rs) for r in jn) == [(1, 4), (2, 4)]


def test_running_values_do_not_depend_on_blocks(spark):
    rows = [(i, f"k{i % 3}" if i % 4 else "hot", (i * 37) % 11 - 3) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    aggs = {"s": ("sum", "v"), "m": ("min", "v"), "f": ("first", "v"), "p": ("prev", "v")}
    runs = [
        sorted(tuple(r) for r in scan.running(df, ["k"], ["seq"], F.col("seq"), aggs, per_block=b).collect())
        for b in (1, 7, 10**9)
    ]
    assert runs[0] == runs[1] == runs[2]


def test_prefix_words_removed_round_by_round(spark):
    rows = [("hello hello x",), ("warn  y",), ("helloworld",), ("info",), ("error info hello z",), (None,)]
    df = spark.createDataFrame(rows, "value string")
    out = strip_prefix_words(df, ["hello", "warn", "error", "info"], max_rounds=2).collect()
    got = [(r.value, r.rounds, r.finished) for r in out]
    assert got == [("x", 2, True), (" y", 1, True), ("helloworld", 0, True), ("info", 0, True), ("hello z", 2, False), (None, 0, True)]


def test_general_loop_agrees_with_closed_form(spark):
    rows = [("hello hello x",), ("warn  y",), ("helloworld",), ("error info hello z",), ("info info info info q",)]
    df = spark.createDataFrame(rows, "value string")
    pattern = r"^(hello|warn|error|info) "
    looped = iterate(
        df,
        step=lambda d: d.withColumn("value", F.regexp_replace("value", pattern, "")),
        again=lambda d: F.col("value").rlike(pattern),
        max_rounds=3,
        checkpoint_every=2,
    )
    closed = strip_prefix_words(df, ["hello", "warn", "error", "info"], max_rounds=3)
    assert sorted(map(tuple, looped.collect())) == sorted(map(tuple, closed.collect()))


def test_outputs_written_from_one_cached_batch(spark, tmp_path):
    df = spark.createDataFrame([("hello a",), ("b",), ("hello c",)], "value string")
    written = {}

    def writer(name):
        def write(frame):
            path = str(tmp_path / name)
            frame.write.mode("overwrite").parquet(path)
            written[name] = sorted(r.value for r in spark.read.parquet(path).collect())

        return write

    routing.write_outputs(
        df,
        {"main": writer("main"), "side": writer("side")},
        lambda batch: routing.side_output(batch, F.col("value").startswith("hello")),
    )
    assert written == {"main": ["b", "hello a", "hello c"], "side": ["hello a", "hello c"]}


def test_unfinished_rows_come_apart_and_strict_parsing_stops_on_dirty_records(spark, data_root):
    from eventide.operators.iterate import unfinished

    rows = [("hello hello hello x",), ("warn y",), ("z",)]
    out = strip_prefix_words(spark.createDataFrame(rows, "value string"), ["hello", "warn"], max_rounds=2)
    assert [r.value for r in unfinished(out).collect()] == ["hello x"]
    lines = spark.read.parquet(os.path.join(data_root, "sf0.001", "event_lines.parquet")).select("topic", "value")
    with pytest.raises(Exception):
        records.parse_strict(lines).collect()
    good, bad = records.split_parsed(lines)
    assert good.count() + bad.count() == lines.count() and bad.count() > 0


def test_blocks_follow_bursts_of_arrivals(spark):
    from eventide.operators import scan

    burst = spark.range(900).selectExpr("id + 5000000 as at").union(spark.range(100).selectExpr("id * 1000000 as at")).union(spark.sql("select cast(null as bigint)"))
    plan = scan.plan_blocks(burst, F.col("at"), 100)
    sizes = [r["count"] for r in scan.with_block(burst, F.col("at"), plan).groupBy("_blk").count().collect()]
    assert sum(sizes) == 1001 and 10 <= len(sizes) <= 25 and max(sizes) <= 250


@pytest.mark.parametrize("per_block", ["3", "1000"])
def test_delays_for_losses(spark, per_block):
    rows = [(1, 1), (2, 31), (3, 5), (4, 12), (5, 33), (6, 29), (7, 40), (8, 39), (9, 41), (10, 42)]
    spark.conf.set(scan.ROWS_PER_BLOCK_CONF, per_block)
    try:
        found = lateness.delays_for_losses(spark.createDataFrame(rows, "seq long, ts long"), 10, [1000, 400, 300, 100, 0]).collect()
        none = lateness.delays_for_losses(spark.createDataFrame([], "seq long, ts long"), 10, [10, 0]).collect()
    finally:
        spark.conf.unset(scan.ROWS_PER_BLOCK_CONF)
    newest = [None, 1, 31, 31, 31, 33, 33, 40, 40, 41]
    lags = [n - (ts // 10 * 10 + 10) for n, (_, ts) in zip(newest, rows) if n is not None]
    lost = lambda delay: sum(lag >= delay for lag in lags)
    shortest = lambda limit: next(d for d in range(100) if lost(d) * 1000 <= limit * len(rows))
    assert list(map(tuple, found)) == [(x, shortest(x), lost(shortest(x)), 10) for x in (1000, 400, 300, 100, 0)]
    assert list(map(tuple, none)) == [(10, 0, 0, 0), (0, 0, 0, 0)]


def test_only_hot_keys_are_cut_into_blocks(spark):
    """1000 keys with ten rows each, and one with half of all rows."""
    df = spark.range(20_000).selectExpr("id as seq", "if(id % 2 = 0, -1, id % 2000) as k")
    plan = scan.plan_blocks(df, F.col("seq"), 1000, keys=["k"])
    blocks = scan.with_key_block(df, ["k"], F.col("seq"), plan).groupBy("k").agg(F.count_distinct("_blk").alias("n"))
    assert blocks.filter("k = -1").first()["n"] == 20
    assert blocks.filter("n > 1").count() <= 20


def test_sessions_exchange_events_once_for_each_step(spark, tmp_path, capsys):
    """Rows with the time in minutes; the first user has most of them."""
    events = spark.range(3000).selectExpr(
        "id as event_id", "id * 60000 as ts", "if(id % 3 = 0, id % 50, 100) as user_id", "concat('page ', id % 9) as page", "id as seq"
    )
    events.write.parquet(str(tmp_path / "page_events.parquet"))
    whole = sorted(map(tuple, user_jobs.user_sessions(spark, str(tmp_path)).collect()))
    spark.conf.set(scan.ROWS_PER_BLOCK_CONF, "300")
    try:
        cut = user_jobs.user_sessions(spark, str(tmp_path))
        capsys.readouterr()
        cut.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted(map(tuple, cut.collect())) == whole
    finally:
        spark.conf.unset(scan.ROWS_PER_BLOCK_CONF)


@pytest.mark.parametrize("delay_ms", [0, 3_000])
@pytest.mark.parametrize("prior_max", [None, 12_000])
def test_newest_times_at_hand_give_the_same_lateness(spark, delay_ms, prior_max):
    times = [5_000, 14_000, 9_000, 14_000, 31_000, 12_500, 28_000, 30_500, 45_000, 9_999]
    newest = [max(times[: i + 1]) for i in range(len(times))]
    rows = spark.createDataFrame(list(zip(range(len(times)), times, newest)), "seq bigint, ts bigint, newest bigint")
    how = {"size": "10 seconds", "delay_ms": delay_ms, "lateness_ms": 2_000, "prior_max": prior_max}
    found, known = (
        {r["seq"]: r["lateness_class"] for r in lateness.classify_rows(df, **how, newest_col=column).collect()}
        for df, column in ((rows.drop("newest"), None), (rows, "newest"))
    )
    assert len(set(found.values())) > 1 and found == known
