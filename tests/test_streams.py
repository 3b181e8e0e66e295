"""Stream forms: stopped and restarted (or failed on purpose) part way, they
end equal to an uninterrupted run and to the table form."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from eventide.plans import event_jobs as ev
from eventide.plans import text_jobs as txt
from eventide.streaming import state as st
from eventide.streaming import windows as sw

N_FILES = 5


@pytest.fixture(scope="module")
def feed(spark, data_root):
    """page_events of one scale cut by arrival order into files, written
    oldest first, so a file stream reads them in arrival order."""
    folder = os.path.join(data_root, "sf0.01")
    src = spark.read.parquet(os.path.join(folder, "page_events.parquet"))
    bounds = src.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    width = (hi - lo) // N_FILES + 1
    root = tempfile.mkdtemp(prefix="eventide-feed-")
    for i in range(N_FILES):
        part = src.filter((F.col("seq") >= lo + i * width) & (F.col("seq") < lo + (i + 1) * width))
        part.coalesce(1).write.parquet(os.path.join(root, f"part-{i:03d}"))
    return folder, root, src.schema


def _stream(spark, root, schema, max_files=1):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(f"{root}/*")


def _run_in_two_parts(spark, root, schema, start):
    """Run over the first files, stop, then restart from the checkpoint
    with the rest of the files visible."""
    staged = tempfile.mkdtemp(prefix="eventide-staged-")
    names = sorted(os.listdir(root))
    for name in names[:2]:
        os.symlink(os.path.join(root, name), os.path.join(staged, name))
    checkpoint = tempfile.mkdtemp(prefix="eventide-ckpt-")
    q = start(_stream(spark, staged, schema), checkpoint)
    q.awaitTermination()
    for name in names[2:]:
        os.symlink(os.path.join(root, name), os.path.join(staged, name))
    q = start(_stream(spark, staged, schema), checkpoint)
    q.awaitTermination()


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_window_counts_resume_without_loss_or_double_counting(spark, feed):
    folder, root, schema = feed
    out = tempfile.mkdtemp(prefix="eventide-counts-")

    def start(stream, checkpoint):
        return sw.start_window_counts(
            stream, out, checkpoint, ["user_id"], "30 seconds", "10 seconds", delay_ms=100, trigger={"availableNow": True}
        )

    _run_in_two_parts(spark, root, schema, start)
    cols = ["user_id", "window_start", "window_end", "n_events"]
    got = _rows(sw.read_window_counts(spark, out, ["user_id"]), cols)
    want = _rows(ev.stream_restart_window_counts(spark, folder), cols)
    assert got == want


def test_late_report_stream_matches_table_form(spark, feed):
    folder, root, schema = feed
    out = tempfile.mkdtemp(prefix="eventide-report-")

    def start(stream, checkpoint):
        return sw.start_window_counts(
            stream, out, checkpoint, ["user_id"], "10 seconds", None, delay_ms=30000, lateness_ms=2000,
            trigger={"availableNow": True},
        )

    _run_in_two_parts(spark, root, schema, start)
    cols = ["user_id", "window_start", "n_events", "n_late_accepted"]
    assert _rows(sw.read_window_counts(spark, out, ["user_id"]), cols) == _rows(ev.late_window_report(spark, folder), cols)
    late = sorted(r.seq for r in sw.read_late_rows(spark, out).collect())
    assert late == sorted(r.seq for r in ev.late_data_output(spark, folder).collect())


def test_ordered_history_survives_a_failed_batch(spark, feed):
    folder, root, schema = feed
    out = tempfile.mkdtemp(prefix="eventide-pages-")
    checkpoint = tempfile.mkdtemp(prefix="eventide-ckpt-")
    failed = []

    def fail_once(batch_id):
        # A failure injected on purpose, once, before the third batch is written.
        if batch_id == 2 and not failed:
            failed.append(batch_id)
            raise RuntimeError("injected failure")

    def start():
        rows = _stream(spark, root, schema).filter(F.col("user_id").isNotNull() & F.col("page").isNotNull())
        return st.start_ordered_collect(rows, out, checkpoint, "user_id", ["seq"], "page", fail_once, {"availableNow": True})

    with pytest.raises(Exception):
        start().awaitTermination()
    assert failed
    start().awaitTermination()
    cols = ["user_id", "pages", "n_pages"]
    got = sorted((r.user_id, tuple(r.pages), r.n_pages) for r in st.read_ordered_lists(spark, out, "user_id", "pages", "n_pages").collect())
    want = sorted((r.user_id, tuple(r.pages), r.n_pages) for r in ev.user_page_history(spark, folder).select(*cols).collect())
    assert got == want


def test_text_concat_survives_a_failed_batch(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    src = spark.read.parquet(os.path.join(folder, "text_lines.parquet"))
    root = tempfile.mkdtemp(prefix="eventide-lines-")
    hours = src.withColumn("h", F.date_trunc("hour", "arrival_ts"))
    cuts = [r[0] for r in hours.select("h").distinct().orderBy("h").collect()]
    for i, h in enumerate(cuts[::6]):
        hours.filter((F.col("h") >= h) & (F.col("h") < F.lit(h) + F.expr("INTERVAL 6 HOURS"))).drop("h").coalesce(1).write.parquet(
            os.path.join(root, f"part-{i:03d}")
        )
    out = tempfile.mkdtemp(prefix="eventide-concat-")
    checkpoint = tempfile.mkdtemp(prefix="eventide-ckpt-")
    failed = []

    def fail_once(batch_id):
        # A failure injected on purpose, once, before the second batch is written.
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("injected failure")

    def start():
        stream = spark.readStream.schema(src.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/*")
        return st.start_ordered_collect(stream, out, checkpoint, "source", ["arrival_ts", "line_no"], "value", fail_once, {"availableNow": True})

    with pytest.raises(Exception):
        start().awaitTermination()
    start().awaitTermination()
    got = sorted(tuple(r) for r in st.read_ordered_concat(spark, out, "source", "concat", "n_rows").collect())
    want = sorted(tuple(r) for r in txt.shard_concat_totals(spark, folder).select("source", "concat", "n_rows").collect())
    assert got == want


def _line_files(spark, folder):
    src = spark.read.parquet(os.path.join(folder, "text_lines.parquet"))
    root = tempfile.mkdtemp(prefix="eventide-lines-")
    hours = src.withColumn("h", F.date_trunc("hour", "arrival_ts"))
    cuts = [r[0] for r in hours.select("h").distinct().orderBy("h").collect()]
    for i, h in enumerate(cuts[::6]):
        part = hours.filter((F.col("h") >= h) & (F.col("h") < F.lit(h) + F.expr("INTERVAL 6 HOURS"))).drop("h")
        part.coalesce(1).write.parquet(os.path.join(root, f"part-{i:03d}"))
    return src.schema, root


def test_enrichment_per_batch_sees_dimension_changes(spark, feed):
    folder, root, schema = feed
    profiles = spark.read.parquet(os.path.join(folder, "profile_updates.parquet"))
    latest = ev.joins.latest_per_key(profiles, "user_id", "seq", ["name", "region"])
    dim_root = tempfile.mkdtemp(prefix="eventide-dim-")
    latest.limit(0).write.parquet(f"{dim_root}/v0")
    latest.write.parquet(f"{dim_root}/v1")
    current = ["v0"]
    sink, checkpoint = tempfile.mkdtemp(prefix="eventide-enriched-"), tempfile.mkdtemp(prefix="eventide-ckpt-")
    staged = tempfile.mkdtemp(prefix="eventide-staged-")
    names = sorted(os.listdir(root))

    def load(session):
        return session.read.parquet(f"{dim_root}/{current[-1]}")

    def write(df, batch_id):
        df.select("seq", "user_id", "name", "region").write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{staged}/*")
        st.enrich_each_batch(stream, load, "user_id", write, checkpoint, {"availableNow": True}).awaitTermination()

    for name in names[:2]:
        os.symlink(os.path.join(root, name), os.path.join(staged, name))
    run()
    current.append("v1")
    for name in names[2:]:
        os.symlink(os.path.join(root, name), os.path.join(staged, name))
    run()
    rows = spark.read.parquet(sink)
    early = rows.filter("batch < 2")
    assert early.count() > 0 and early.filter(F.col("name").isNotNull()).count() == 0
    later = rows.filter("batch >= 2").select("seq", "name", "region")
    want = ev.broadcast_enrich(spark, folder).select("seq", "name", "region")
    assert sorted(map(tuple, later.collect()), key=str) == sorted(map(tuple, want.join(later.select("seq"), "seq").collect()), key=str)


def test_sliding_analytics_stream_with_restart(spark, feed):
    from eventide.streaming import analytics

    folder, root, schema = feed
    out = tempfile.mkdtemp(prefix="eventide-analytics-")

    def start(stream, checkpoint):
        return analytics.start(stream, out, checkpoint, trigger={"availableNow": True})

    _run_in_two_parts(spark, root, schema, start)
    from .compare import same_rows, spark_rows

    assert same_rows(spark_rows(analytics.read_windows(spark, out)), spark_rows(ev.sliding_window_analytics(spark, folder)))
    assert same_rows(spark_rows(analytics.read_top_pages(spark, out)), spark_rows(ev.window_top_groups_on_time(spark, folder)))
    assert same_rows(spark_rows(analytics.read_top_rows(spark, out)), spark_rows(ev.window_top_rows_on_time(spark, folder)))


@pytest.mark.parametrize("ahead", ["events", "updates"])
def test_as_of_enrichment_from_two_streams(spark, feed, ahead):
    """One stream brings everything at once, the other a file at a time, with a stop between."""
    from eventide.streaming import enrichment

    from .compare import diff, same_rows, spark_rows

    folder, _, _ = feed
    how = ("user_id", "ingest_ts", "seq", ["name", "region", "profile_seq"])
    staged = {name: tempfile.mkdtemp(prefix="eventide-staged-") for name in ("page_events", "profile_updates")}
    tables = {name: spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in staged}
    root = tempfile.mkdtemp(prefix="eventide-enriched-")

    def run():
        ev_stream, upd_stream = (_stream(spark, staged[name], tables[name].schema) for name in staged)
        updates = upd_stream.select("seq", "ingest_ts", "user_id", "name", "region", F.col("seq").alias("profile_seq"))
        events = ev_stream.select("seq", "event_id", "user_id", "page", "ingest_ts")
        enrichment.start(events, updates, root, *how, trigger={"availableNow": True}).awaitTermination()

    for part in range(3):
        for name, table in tables.items():
            if name.endswith(ahead):
                piece = table if part == 0 else table.limit(0)
            else:
                lo, hi = table.agg(F.min("ingest_ts"), F.max("ingest_ts")).first()
                cuts = [lo, lo + (hi - lo) / 3, lo + (hi - lo) * 2 / 3, None]
                piece = table.filter(F.col("ingest_ts") >= F.lit(cuts[part]))
                piece = piece if cuts[part + 1] is None else piece.filter(F.col("ingest_ts") < F.lit(cuts[part + 1]))
            piece.coalesce(1).write.parquet(os.path.join(staged[name], f"part-{part}"))
        run()
    got = spark_rows(enrichment.read_enriched(spark, root, *how).drop("ingest_ts"))
    want = spark_rows(ev.event_enrichment_stream(spark, folder))
    assert same_rows(got, want), diff(got, want)


@pytest.mark.parametrize("in_order", [False, True])
def test_window_reports_from_records_in_pieces(spark, data_root, in_order):
    """Cut in order of append time, with all records sent again later, nothing is lost or repeated."""
    from eventide.operators import records as parsing
    from eventide.plans import record_jobs
    from eventide.sources import kafka
    from eventide.streaming import batches, reports

    from .compare import diff, same_rows, spark_rows

    folder = os.path.join(data_root, "sf0.01")
    src = kafka.distinct_records(spark.read.parquet(os.path.join(folder, "event_lines.parquet")))
    lo, hi = src.agg(F.min("kafka_ts"), F.max("kafka_ts")).first()
    staged, root = tempfile.mkdtemp(prefix="eventide-records-"), tempfile.mkdtemp(prefix="eventide-reports-")
    for part in range(4):
        piece = src.filter(F.floor((F.unix_micros("kafka_ts") - F.unix_micros(F.lit(lo))) * 3 / (F.unix_micros(F.lit(hi)) - F.unix_micros(F.lit(lo)) + 1)) == part)
        (src if part == 3 else piece).coalesce(1).write.parquet(os.path.join(staged, f"part-{part}"))
        stream = _stream(spark, staged, src.schema)
        reports.start(stream, root, F.col("page") == "fire", trigger={"availableNow": True}, in_order=in_order).awaitTermination()
    got = spark_rows(reports.read_reports(spark, root))
    want = spark_rows(record_jobs.raw_record_window_reports(spark, folder))
    assert same_rows(got, want), diff(got, want)
    good, bad = parsing.split_parsed(src)
    assert batches.read_done(spark, root, "rejected").count() == bad.count()
    if in_order:
        partitions = src.select("topic", "kafka_partition").distinct().count()
        assert batches.read(spark, root, "offsets", batches.last_done(spark, root)).count() == partitions
    corrected = sum(n for row, n in got.items() if row[3] == "late")
    counted = good.count() - batches.read_done(spark, root, "late").count()
    assert corrected + sum(row[4] * n for row, n in got.items() if row[3] == "on_time") == counted


def test_window_reports_take_offsets_in_any_order(spark, data_root):
    """Stored files whose offsets fall, leave gaps and repeat: each record counts once."""
    from eventide.operators import records as parsing
    from eventide.sources import kafka
    from eventide.streaming import batches, reports

    src = kafka.distinct_records(spark.read.parquet(os.path.join(data_root, "sf0.001", "event_lines.parquet"))).where("kafka_offset % 100 <> 7")
    staged, root = tempfile.mkdtemp(prefix="eventide-records-"), tempfile.mkdtemp(prefix="eventide-reports-")
    for part, chosen in enumerate(["kafka_offset % 3 = 2", "kafka_offset % 3 = 0", "kafka_offset % 3 > 0"]):
        src.where(chosen).coalesce(1).write.parquet(f"{staged}/part-{part}")
        stream = _stream(spark, staged, src.schema)
        reports.start(stream, root, F.col("page") == "fire", trigger={"availableNow": True}).awaitTermination()
    good, bad = parsing.split_parsed(src)
    assert batches.read_done(spark, root, "rejected").count() == bad.count()
    kinds = {r.kind: r for r in reports.read_reports(spark, root).groupBy("kind").agg(F.count("*").alias("rows"), F.sum("n_events").alias("events")).collect()}
    corrected = kinds["late"].rows if "late" in kinds else 0
    assert corrected + kinds["on_time"].events + batches.read_done(spark, root, "late").count() == good.count()

    names = {(r.topic, r.kafka_partition, r.kafka_offset) for r in src.collect()}
    firsts = {(t, p, o) for t, p, o in names if (t, p, o - 1) not in names}
    kept = batches.read(spark, root, "offsets", batches.last_done(spark, root)).collect()
    assert {(r.topic, r.kafka_partition, r.first_offset) for r in kept} == firsts and len(kept) == len(firsts)


def test_window_reports_parse_each_record_once(spark, tmp_path, monkeypatch, capsys):
    """Good and rejected records come from one parse.  The records are made up for the test."""
    from eventide.streaming import batches, reports

    values = ["1,5000,7,fire,1.5", "1,5000,7,fire,1.5", "2,6000,7,,2", None, "", "3,x,7,home,1", "4,7000,7", "5,8000,8,home,NaN,more"]
    rows = [("page-log", 0, max(1, i), value) for i, value in enumerate(values)]
    table = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, value string")
    table.withColumn("kafka_ts", F.timestamp_seconds("kafka_offset")).write.parquet(str(tmp_path / "in" / "part-0"))
    write = batches.write

    def explained(df, root, part, batch_id):
        if part == "rejected":
            df.explain()
        write(df, root, part, batch_id)

    monkeypatch.setattr(batches, "write", explained)
    root, schema = str(tmp_path / "out"), spark.read.parquet(str(tmp_path / "in" / "part-0")).schema
    reports.start(_stream(spark, str(tmp_path / "in"), schema), root, F.col("page") == "fire", trigger={"availableNow": True}).awaitTermination()
    after_reading, kept, _ = capsys.readouterr().out.partition("InMemoryTableScan")
    assert kept and "RLIKE" not in after_reading  # a plan is printed from its last step
    found = {(r.user_id, r.kind, r.n_events) for r in reports.read_reports(spark, root).collect()}
    assert found == {(7, "early", 1), (7, "on_time", 2), (8, "on_time", 1)}
    rejected = {(r.value, r.reason) for r in batches.read_done(spark, root, "rejected").collect()}
    assert rejected == {(None, "null value")} | {(value, "does not parse") for value in ("", "3,x,7,home,1", "4,7000,7")}


def test_record_ingest_resumes_without_loss_or_duplicates(spark, data_root):
    from eventide.plans import record_jobs
    from eventide.streaming import jobs

    folder = os.path.join(data_root, "odd")
    src = spark.read.parquet(os.path.join(folder, "event_lines.parquet"))
    root = tempfile.mkdtemp(prefix="eventide-records-")
    for i in range(4):
        src.filter(F.pmod(F.col("kafka_offset"), F.lit(4)) == i).coalesce(1).write.parquet(os.path.join(root, f"part-{i:03d}"))
    out = tempfile.mkdtemp(prefix="eventide-ingest-")

    def start(stream, checkpoint):
        return jobs.start_record_ingest(stream, out, checkpoint, {"availableNow": True})

    _run_in_two_parts(spark, root, src.schema, start)
    cols = ["topic", "kafka_partition", "kafka_offset", "event_id", "ts", "user_id", "page", "duration", "event_time"]
    from .compare import diff, same_rows, spark_rows

    got = spark_rows(jobs.read_ingested(spark, out).select(*cols))
    want = spark_rows(record_jobs.kafka_event_ingest(spark, folder).select(*cols))
    assert same_rows(got, want), diff(got, want)


def test_hourly_archive_stream_writes_each_line_once_across_a_restart(spark, data_root):
    from eventide.sinks import files
    from eventide.sources import kafka

    folder = os.path.join(data_root, "sf0.01")
    records = kafka.distinct_records(spark.read.parquet(os.path.join(folder, "event_lines.parquet"))).filter(F.col("value").isNotNull())
    root = tempfile.mkdtemp(prefix="eventide-records-")
    for i in range(4):
        records.filter(F.pmod(F.col("kafka_offset"), F.lit(4)) == i).coalesce(1).write.parquet(os.path.join(root, f"part-{i:03d}"))
    out = tempfile.mkdtemp(prefix="eventide-archive-")

    def start(stream, checkpoint):
        q = files.archive_hourly_stream(stream, out, checkpoint, max_bytes=20_000)
        q.processAllAvailable()
        q.stop()
        return q

    _run_in_two_parts(spark, root, records.schema, start)
    got = sorted((r.bucket, r.line) for r in files.read_archive(spark, out).collect())
    want = sorted(
        (r.bucket, r.value)
        for r in records.select(files.hour_bucket("kafka_ts").alias("bucket"), "value").collect()
    )
    assert got == want


def test_text_stream_reads_each_file_once_and_resumes(spark):
    from eventide.sources import files as file_sources

    watched = tempfile.mkdtemp(prefix="eventide-watched-")
    sink, checkpoint = tempfile.mkdtemp(prefix="eventide-text-"), tempfile.mkdtemp(prefix="eventide-ckpt-")

    def put(name, lines):
        with open(os.path.join(watched, name), "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))

    def run():
        q = file_sources.text_stream(spark, watched).writeStream.format("parquet").option("path", sink).option(
            "checkpointLocation", checkpoint
        ).trigger(processingTime="2 seconds").start()
        q.processAllAvailable()
        q.stop()

    put("a.txt", ["one", "", " two\t"])
    run()
    put("b.txt", ["three"])
    os.utime(os.path.join(watched, "a.txt"))
    run()
    got = sorted(r.value for r in spark.read.parquet(sink).collect())
    assert got == sorted(["one", "", " two\t", "three"])


# ---------------------------------------------------------------- visitors


def test_active_users_and_abandoned_carts_resume_and_equal_the_tables(spark, feed):
    from eventide.plans import user_jobs
    from eventide.streaming import visitors

    from .compare import duck_connection, duck_rows, same_rows, spark_rows

    folder, root, schema = feed
    users, carts = (tempfile.mkdtemp(prefix="eventide-visitors-") for _ in range(2))
    now = {"trigger": {"availableNow": True}}
    _run_in_two_parts(spark, root, schema, lambda s, _: visitors.start_distinct_counts(s, users, "user_id", "ts", 300_000, 60_000, **now))
    _run_in_two_parts(
        spark, root, schema, lambda s, _: visitors.start_unfinished(user_jobs.cart_moments(s), carts, "user_id", "ts", F.col("done"), 1_800_000, **now)
    )
    tables = duck_connection(folder)
    assert same_rows(spark_rows(visitors.read_distinct_counts(spark, users, 300_000, "n_users")), duck_rows(tables, user_jobs.ACTIVE_USERS_NOW_SQL))
    found = visitors.read_unfinished(spark, carts, "user_id", 1_800_000, "cart_ts", ended=True)
    assert same_rows(spark_rows(found), duck_rows(tables, user_jobs.ABANDONED_CARTS_SQL))


def test_distinct_counts_hold_a_stretch_of_a_user_in_one_entry(spark):
    from eventide.streaming import visitors

    feed, out = (tempfile.mkdtemp(prefix="eventide-visits-") for _ in range(2))
    minute, held = 60_000, []
    for first, last in ((0, 90), (30, 121)):
        spark.range(first, last).selectExpr("id % 2 as user_id", f"id * {minute} as ts").coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema("user_id long, ts long").parquet(feed)
        query = visitors.start_distinct_counts(stream, out, "user_id", "ts", 5 * minute, minute, trigger={"availableNow": True})
        query.awaitTermination()
        held.append(sum(operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]))
    # Two users in the hours from -1 to 2; only the first and last minute have one of them.
    assert held[0] <= 6 and held[1] <= 8
    found = {r["window_start"] // minute: r["n_users"] for r in visitors.read_distinct_counts(spark, out, 5 * minute, "n_users").collect()}
    assert found == {start: 1 if start in (-4, 120) else 2 for start in range(-4, 121)}


def test_late_checkout_withdraws_a_reported_cart(spark):
    from eventide.streaming import visitors

    schema = "user long, at long, done boolean"
    feed, out = (tempfile.mkdtemp(prefix="eventide-carts-") for _ in range(2))

    def after(rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)
        stream = spark.readStream.schema(schema).parquet(feed)
        visitors.start_unfinished(stream, out, "user", "at", F.col("done"), 100, trigger={"availableNow": True}).awaitTermination()
        read = lambda **how: sorted(map(tuple, visitors.read_unfinished(spark, out, "user", 100, "cart", **how).collect()))
        return read(), read(ended=True)

    first = [(1, 50, False), (2, 90, False), (2, 190, False), (3, 0, False), (3, 0, True), (None, 5, False), (4, None, False)]
    assert after(first) == ([(1, 50)], [(1, 50), (2, 190)])
    assert after([(5, 400, True)]) == ([(1, 50), (2, 190)], [(1, 50), (2, 190)])
    assert after([(1, 150, True), (2, 190, False)]) == ([(2, 190)], [(2, 190)])


# ---------------------------------------------------------------- joins of two streams


@pytest.fixture(scope="module")
def two_feeds(spark, data_root):
    """Page events and profile changes, each cut by arrival into five files."""
    folder = os.path.join(data_root, "sf0.01")
    feeds = {}
    for name in ("page_events", "profile_updates"):
        src = spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        root = tempfile.mkdtemp(prefix="eventide-feed-")
        cuts = src.approxQuantile("seq", [i / N_FILES for i in range(1, N_FILES)], 0.0)
        for i, (low, high) in enumerate(zip([-1, *cuts], [*cuts, float("inf")])):
            src.filter((F.col("seq") > low) & (F.col("seq") <= high)).coalesce(1).write.parquet(f"{root}/part-{i:03d}")
        feeds[name] = (root, src)
    return folder, feeds


def _in_two_runs(spark, feeds, start, first):
    """Run over ``first`` files of each feed, then restart with all of them."""
    staged = {name: tempfile.mkdtemp(prefix="eventide-staged-") for name in feeds}
    for upto in (first, {name: N_FILES for name in feeds}):
        for name, (root, _) in feeds.items():
            for i in range(upto[name]):
                if not os.path.exists(f"{staged[name]}/part-{i:03d}"):
                    os.symlink(f"{root}/part-{i:03d}", f"{staged[name]}/part-{i:03d}")
        query = start(*[_stream(spark, staged[name], feeds[name][1].schema) for name in ("page_events", "profile_updates")])
        query.awaitTermination()
    return query


def test_two_streams_joined_by_window_equal_the_table_form_and_forget_old_rows(spark, two_feeds):
    from eventide.operators import joins
    from eventide.streaming import joins as stream_joins

    _, feeds = two_feeds
    out = tempfile.mkdtemp(prefix="eventide-pairs-")
    left, right = [F.col("seq").alias("event_seq")], [F.col("seq").alias("update_seq")]

    def start(events, changes):
        pairs = stream_joins.window_join(events, changes, "user_id", "ingest_ts", "ingest_ts", "5 minutes", left, right)
        writer = pairs.writeStream.format("parquet").option("path", out).option("checkpointLocation", f"{out}-checkpoint")
        return writer.trigger(availableNow=True).start()

    query = _in_two_runs(spark, feeds, start, {"page_events": 2, "profile_updates": 3})
    events, changes = (feeds[name][1].withColumn("ms", F.unix_millis("ingest_ts")) for name in ("page_events", "profile_updates"))
    want = joins.window_join(events, changes, "user_id", "ms", "ms", "5 minutes", left, right)
    cols = ["user_id", "window_start", "window_end", "event_seq", "update_seq"]
    found = _rows(spark.read.parquet(out), cols)
    assert found == _rows(want, cols) and found
    held = query.lastProgress["stateOperators"][0]["numRowsTotal"]
    assert held < (events.count() + changes.count()) / 4


@pytest.mark.parametrize("first", [{"page_events": 1, "profile_updates": 4}, {"page_events": 4, "profile_updates": 1}])
def test_unexplained_changes_do_not_depend_on_which_stream_runs_ahead(spark, two_feeds, first):
    from eventide.plans import event_jobs
    from eventide.streaming import joins as stream_joins

    from .compare import duck_connection, duck_rows, same_rows, spark_rows

    folder, feeds = two_feeds
    root = tempfile.mkdtemp(prefix="eventide-unmatched-")

    def start(events, changes):
        changes = changes.select("seq", "user_id", "ingest_ts", "name", "region")
        return stream_joins.start_unmatched(
            changes, events.select("user_id", "ingest_ts"), root, "user_id", "ingest_ts", 600_000, trigger={"availableNow": True}
        )

    _in_two_runs(spark, feeds, start, first)
    want = duck_rows(duck_connection(folder), event_jobs.UNEXPLAINED_PROFILE_CHANGES_SQL)
    assert same_rows(spark_rows(stream_joins.read_unmatched(spark, root)), want)
