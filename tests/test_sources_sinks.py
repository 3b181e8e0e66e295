"""Sources and sinks: generated inputs, file round trips, archives and
Kafka-shaped rows."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventide.sinks import files, tables
from eventide.sources import files as file_sources
from eventide.sources import generators, kafka


def test_sequence_is_inclusive_and_parallel(spark):
    df = generators.sequence(spark, 1, 100, num_partitions=3)
    assert df.rdd.getNumPartitions() == 3
    assert sorted(r.value for r in df.collect()) == list(range(1, 101))


def test_counter_source_batch_and_restarted_stream(spark):
    generators.register(spark)
    batch = spark.read.format("counter").option("start", 2).option("end", 11).option("numPartitions", 3).load()
    assert sorted(r.value for r in batch.collect()) == sorted(f"data: {n}" for n in range(2, 12))
    sink, checkpoint = tempfile.mkdtemp(prefix="eventide-counter-"), tempfile.mkdtemp(prefix="eventide-ckpt-")

    def run(end):
        stream = (
            spark.readStream.format("counter").option("start", 2).option("end", end)
            .option("numPartitions", 2).load()
        )
        q = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint).start()
        q.processAllAvailable()
        q.stop()

    run(6)
    run(11)
    got = sorted(r.n for r in spark.read.parquet(sink).collect())
    assert got == list(range(2, 12))


def test_text_csv_and_format_round_trips(spark):
    # Made-up rows for the test, with commas, quotes, tabs and empty values.
    rows = [("a,b", 1), ('say "hi"', 2), ("\ttab ", 3), ("", 4), (None, 5), ("ünï", -6)]
    df = spark.createDataFrame(rows, "word string, n long")
    root = tempfile.mkdtemp(prefix="eventide-files-")
    files.write_csv(df, os.path.join(root, "csv"))
    back = spark.read.options(**files.CSV_READ_OPTIONS).schema(df.schema).csv(os.path.join(root, "csv"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    files.write_text(files.tuple_lines(df, ["word", "n"]), os.path.join(root, "text"))
    lines = sorted(r.value for r in spark.read.option("lineSep", "\n").text(os.path.join(root, "text")).collect())
    assert "(null,5)" in lines and "(a,b,1)" in lines
    for fmt in ("json", "orc", "parquet"):
        files.write_format(df, os.path.join(root, fmt), fmt)
        again = spark.read.format(fmt).schema(df.schema).load(os.path.join(root, fmt))
        assert sorted(map(tuple, again.collect()), key=str) == sorted(rows, key=str)


def test_hourly_archive_caps_file_size(spark):
    rows = [("t", 0, i, f"2025-06-02 0{i % 3}:00:0{i % 10}", "x" * (i % 50 + 1)) for i in range(300)]
    df = spark.createDataFrame(rows, "topic string, kafka_partition int, kafka_offset long, kts string, value string")
    df = df.withColumn("kafka_ts", F.to_timestamp("kts")).drop("kts")
    root = tempfile.mkdtemp(prefix="eventide-archive-")
    files.archive_hourly(df, root, max_bytes=400)
    sizes = [
        os.path.getsize(os.path.join(d, f))
        for d, _, fs in os.walk(root)
        for f in fs
        if f.startswith("part-") and not f.endswith(".crc")
    ]
    assert sizes and max(sizes) <= 400
    back = files.read_archive(spark, root)
    assert sorted(r.bucket for r in back.select("bucket").distinct().collect()) == [
        "2025-06-02--00",
        "2025-06-02--01",
        "2025-06-02--02",
    ]
    assert back.count() == 300


def test_kafka_rows_decode_and_encode(spark):
    raw = spark.createDataFrame(
        [(b"k", b"1,1000,1,home,1.0", "page-log", 0, 5, None)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    decoded = kafka.decode(raw)
    assert decoded.columns == ["topic", "kafka_partition", "kafka_offset", "kafka_ts", "value"]
    assert decoded.first().value == "1,1000,1,home,1.0"
    out = kafka.to_sink_rows(decoded, topic="copy")
    assert out.columns == ["value", "topic"] and out.count() == 1


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string")
    once = tables.upsert(target, updates, ["k"])
    twice = tables.upsert(once, updates, ["k"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [(1, "a"), (2, "B"), (3, "c")]


def test_text_scan_reads_every_line(spark):
    root = tempfile.mkdtemp(prefix="eventide-scan-")
    os.makedirs(os.path.join(root, "a"))
    with open(os.path.join(root, "a", "one.txt"), "w", encoding="utf-8") as fh:
        fh.write("x\n\n \tz\r\nü\n")
    got = sorted(r.value for r in file_sources.text_scan(spark, root).collect())
    assert got == sorted(["x", "", " \tz\r", "ü"])


def test_profile_export_declares_required_fields(spark, data_root):
    from eventide.plans import sink_jobs

    folder = os.path.join(data_root, "odd")
    back = sink_jobs.profile_parquet_export(spark, folder)
    written = sink_jobs.profile_export_split(spark, folder)["valid"].schema
    fields = {f.name: f for f in written.fields}
    assert not fields["uid"].nullable and not fields["info"].nullable
    assert not fields["info"].dataType.valueContainsNull
    split = sink_jobs.profile_export_split(spark, folder)
    total = spark.read.parquet(os.path.join(folder, "profile_records.parquet")).count()
    assert back.count() + split["quarantine"].count() == total
    assert split["quarantine"].filter(F.col("reason").isNull()).count() == 0


@pytest.mark.parametrize("fmt", ["csv", "orc", "json", "parquet"])
def test_format_sink_round_trips_every_event(spark, data_root, fmt):
    from eventide.plans import sink_jobs

    from .compare import diff, same_rows, spark_rows

    folder = os.path.join(data_root, "odd")
    got = spark_rows(sink_jobs.format_sink(spark, folder, fmt))
    want = spark_rows(spark.read.parquet(os.path.join(folder, "page_events.parquet")).select(*sink_jobs.EVENT_SCHEMA.names))
    assert same_rows(got, want), diff(got, want)


def test_one_long_line_does_not_shrink_the_other_archive_files(spark, tmp_path):
    from eventide.sinks import files

    times = spark.range(3000).selectExpr("timestamp'2025-06-02 10:00:00' as kafka_ts", "if(id = 7, repeat('x', 5000000), concat('line ', id)) as value")
    files.archive_hourly(times.coalesce(2), str(tmp_path / "archive"))
    written = list((tmp_path / "archive").glob("batch=0/bucket=*/*.txt"))
    assert len(written) <= 10 and max(f.stat().st_size for f in written) <= 5 * 1024 * 1024
    assert files.read_archive(spark, str(tmp_path / "archive")).distinct().count() == 3000


def test_events_are_appended_once_with_a_new_checkpoint(spark, sf_small, tmp_path):
    """The second stream reads the first one's events again, beside new ones."""
    from eventide.sinks.tables import read_batches
    from eventide.streaming.jobs import append_events_once

    events = pq.read_table(f"{sf_small}/page_events.parquet")
    half = len(events) // 2
    table = str(tmp_path / "log")
    for name, files in {"first": [events[:half]], "second": [events[half:], events[:half]]}.items():
        (tmp_path / name).mkdir()
        for i, rows in enumerate(files):
            pq.write_table(rows, tmp_path / name / f"page_events-{i}.parquet")
        append_events_once(spark, str(tmp_path / name), table, str(tmp_path / f"checkpoint-{name}"), "page_events*")
    got = sorted(r.seq for r in read_batches(spark, table).select("seq").collect())
    assert got == sorted(events["seq"].to_pylist())
