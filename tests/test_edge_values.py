"""Values that ordinary feeds rarely hold: line breaks inside fields, far
times, NaN, null keys and very long runs.  All rows are made up for the test."""

from __future__ import annotations

import math
from dataclasses import replace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.functions import numbers, strings
from eventide.functions.time import ms_to_timestamp
from eventide.operators import iterate, scan, windows
from eventide.plans import event_jobs
from eventide.sinks import files


def test_line_breaks_are_data(spark, tmp_path):
    df = spark.createDataFrame([("hello \r",), ("12\r",), ("a\rb",), ("x  ",), ("  ",), ("a \u0085",)], "value string")
    rows = df.select(
        "value",
        strings.space_tokens("value").alias("tokens"),
        numbers.parse_long("value").alias("n"),
        numbers.parse_double(F.concat(F.lit("1"), "value")).alias("d"),
        strings.control_trim("value").alias("trimmed"),
    ).collect()
    found = {r.value: r for r in rows}
    assert found["hello \r"].tokens == ["hello", "\r"] and found["x  "].tokens == ["x"]
    assert found["12\r"].n is None
    assert found["a \u0085"].trimmed == "a \u0085" and found["  "].trimmed == " "
    files.write_csv(df, str(tmp_path / "csv"))
    back = spark.read.options(**files.CSV_READ_OPTIONS).schema("value string").csv(str(tmp_path / "csv"))
    assert {r.value for r in back.collect()} == set(found)
    stamped = df.withColumn("kafka_ts", F.lit("2025-06-02 10:00:00").cast("timestamp"))
    files.archive_hourly(stamped, str(tmp_path / "archive"))
    assert {r.line for r in files.read_archive(spark, str(tmp_path / "archive")).collect()} == set(found)


def test_any_time_has_its_windows(spark):
    times = [(1_000,), (300_000_000_000_000,), (1_748_822_400_000_000,), (-1,), (None,)]
    df = spark.createDataFrame(times, "ts long")
    counted = windows.count_per_window(df, [], "ts", "10 seconds").collect()
    assert {(r.window_start, r.window_end, r.n_events) for r in counted} == {
        (t - t % 10_000, t - t % 10_000 + 10_000, 1) for (t,) in times if t is not None
    }
    sliding = windows.count_per_window(df, [], "ts", 25, 10).collect()
    expected = {s for (t,) in times if t is not None for s in range(t - t % 10 - 20, t + 1, 10) if s <= t < s + 25}
    assert {r.window_start for r in sliding} == expected


def test_null_keys_run_on_over_blocks(spark):
    df = spark.createDataFrame([(None if i % 2 else "a", i) for i in range(20)], "k string, i long")
    runs = []
    for per_block in (3, 1000):
        plan = scan.running(df, ["k"], ["i"], F.col("i"), {"s": ("sum", "i")}, per_block=per_block)
        runs.append(sorted((r.i, r.s) for r in plan.collect()))
    assert runs[0] == runs[1] and runs[0][-1] == (19, 100)


def test_long_run_of_prefix_words(spark):
    line = "hello " * 20_000 + "end"
    row = iterate.strip_prefix_words(spark.createDataFrame([(line,)], "value string"), ["hello", "warn"]).first()
    assert (row.rounds, row.finished, len(row.value)) == (100, False, len(line) - 600)


def test_pages_of_equal_mean_rank_by_name(spark, tmp_path):
    # 0.1 + 0.2 + 0.3 depends on the order of adding; both pages have a mean of 0.2.
    durations = [("b", 0.1), ("b", 0.2), ("b", 0.3), ("a", 0.3), ("a", 0.2), ("a", 0.1), ("c", 0.2)]
    rows = [(i, 30_000, 1, page, d) for i, (page, d) in enumerate(durations)]
    spark.createDataFrame(rows, "seq long, ts long, user_id long, page string, duration double").coalesce(1).write.parquet(
        str(tmp_path / "page_events.parquet")
    )
    found = event_jobs.window_top_groups(spark, str(tmp_path)).collect()
    assert {(r["rank"], r.page) for r in found} == {(1, "a"), (2, "b")}


def test_words_hold_digits_but_no_fractions(spark):
    found = spark.createDataFrame([("a1_б ½x² 7",)], "v string").select(strings.word_runs("v")).first()[0]
    assert found == ["a1_б", "x", "7"]


def test_times_after_year_9999_keep_their_timestamp(spark):
    df = spark.createDataFrame([(1_748_822_400_000_000,), (-(2**53),), (2**62,), (None,)], "ms long")
    found = df.select("ms", F.unix_millis(ms_to_timestamp("ms")).alias("back")).collect()
    assert [(r.ms, r.back) for r in found] == [(1_748_822_400_000_000, 1_748_822_400_000_000), (-(2**53), -(2**53)), (2**62, None), (None, None)]


def test_pages_are_ranked_by_exact_means(spark, tmp_path):
    """Two pages whose means differ by less than a billionth, and two with equal ones."""
    rows = [("b", 0.1, 40_000), ("b", 0.11, 1), ("a", 0.1, 40_001), ("a", 0.11, 1), ("d", 0.1, 3), ("d", 0.3, 3), ("c", 0.2, 6)]
    table = spark.createDataFrame(rows, "page string, duration double, n int").selectExpr(
        "page", "duration", "explode(sequence(1, n)) i", "if(page < 'c', 1L, 2L) user_id", "5L ts", "1L event_id", "1L seq", "timestamp'2025-06-02' ingest_ts"
    )
    table.write.parquet(str(tmp_path / "page_events.parquet"))
    for job in (event_jobs.window_top_groups, event_jobs.window_top_groups_on_time):
        found = {(r.user_id, r["rank"]): r.page for r in job(spark, str(tmp_path)).collect()}
        assert found == {(1, 1): "b", (1, 2): "a", (2, 1): "c", (2, 2): "d"}


def test_top_pages_shuffle_rows_once_before_grouping(spark, tmp_path, capsys):
    """Nearly every page of a user's window has one event: no task may group them before the shuffle."""
    rows = [
        ("a", 1.0, 1, 5), ("a", 3.0, 1, 5), ("a", 3.0, 1, 5), ("b", math.nan, 1, 5), ("c", 9e18, 1, 5),
        (None, 9.0, 1, 5), ("d", None, 1, 5), ("e", 9.0, None, 5), ("f", 9.0, 1, None), ("", -1.0, 2, -1),
    ]
    table = spark.createDataFrame(rows, "page string, duration double, user_id long, ts long")
    table.selectExpr("*", "1L event_id", "1L seq", "timestamp'2025-06-02' ingest_ts").write.parquet(str(tmp_path / "page_events.parquet"))
    top = event_jobs.window_top_groups(spark, str(tmp_path))
    top.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.rindex("HashAggregate") < plan.index("Exchange hashpartitioning")  # a plan is printed from its last step
    found = {(r.user_id, r.window_start, r["rank"]): (r.page, r.n_events) for r in top.collect()}
    starts = {1: (-20_000, -10_000, 0), 2: (-30_000, -20_000, -10_000)}
    want = {(1, s, rank): page for s in starts[1] for rank, page in ((1, ("b", 1)), (2, ("c", 1)))}
    assert found == want | {(2, s, 1): ("", 1) for s in starts[2]}
