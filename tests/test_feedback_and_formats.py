"""Loops over branching rows, formats of a caller's own, whole histories in
pieces and table functions.  Rows are made up for the tests."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from eventide.operators import paths
from eventide.plans import user_jobs
from eventide.sinks.record_files import record_format


def depths(moves, start):
    """Steps to every node in reach, round by round."""
    targets = defaultdict(set)
    for a, b in moves:
        targets[a].add(b)
    found, now, depth = {start: 0}, {start}, 0
    while now:
        depth += 1
        now = {b for a in now for b in targets[a]} - found.keys()
        found |= dict.fromkeys(now, depth)
    return found


@pytest.mark.parametrize("rounds_apart", [2, 20])
def test_steps_end_on_cycles_and_return_unfinished_rows(spark, monkeypatch, rounds_apart):
    monkeypatch.setattr(paths, "ROUNDS_APART", rounds_apart)
    moves = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "e"), ("e", "e"), ("x", "a"), ("a", "c"), (None, "a"), ("b", None)]
    table = spark.createDataFrame(moves, "source string, target string")
    start = spark.createDataFrame([("a",), (None,)], "node string")
    found = paths.steps_from(table, start)
    assert {tuple(r) for r in found.collect()} == {("a", 0, True), ("b", 1, True), ("c", 1, True), ("d", 2, True), ("e", 3, True)}
    cut = paths.steps_from(table, start, max_rounds=2)
    assert {(r.node, r.finished) for r in cut.collect()} == {("a", True), ("b", True), ("c", True), ("d", False)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_click_depth_follows_the_moves_of_users(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = spark.read.parquet(f"{folder}/page_events.parquet").select("event_id", "user_id", "ts", "page", "seq").collect()
    once = {}
    for r in sorted((r for r in rows if None not in (r.user_id, r.ts, r.page)), key=lambda r: r.seq):
        once.setdefault(r.event_id, r)
    users = defaultdict(list)
    for r in sorted(once.values(), key=lambda r: (r.ts, r.seq)):
        users[r.user_id].append(r.page)
    want = depths([m for pages in users.values() for m in zip(pages, pages[1:])], "home")
    found = {r.page: r.depth for r in user_jobs.page_click_depth(spark, folder).collect()}
    assert found == {p: want.get(p) for pages in users.values() for p in pages}


def encode(row):
    if row[1] == "fails":
        raise ValueError("made up to fail")
    return repr(tuple(row)).encode()


def decode(data):
    return eval(data.decode())  # the format of this test: rows as Python prints them


def test_failed_writes_show_nothing_and_others_read_back(spark, tmp_path):
    spark.dataSource.register(record_format("printed", "n int, t string", encode, decode))
    rows = [(1, "a\nb\r"), (2, None), (None, ""), (4, "é😀\x00")]
    path = str(tmp_path / "out")
    broken = spark.createDataFrame([*rows, (5, "fails")], "n int, t string").repartition(3)
    with pytest.raises(Exception, match="made up to fail"):
        broken.write.format("printed").mode("overwrite").save(path)
    with pytest.raises(Exception, match="no finished write"):
        spark.read.format("printed").load(path).collect()
    table = spark.createDataFrame(rows, "n int, t string")
    table.repartition(3).write.format("printed").mode("overwrite").save(path)
    read = lambda: sorted((tuple(r) for r in spark.read.format("printed").load(path).collect()), key=str)
    assert read() == sorted(rows, key=str)
    table.write.format("printed").mode("append").save(path)
    assert read() == sorted(rows * 2, key=str)
    with pytest.raises(Exception, match="made up to fail"):
        broken.write.format("printed").mode("append").save(path)
    assert read() == sorted(rows * 2, key=str)
    table.limit(0).write.format("printed").mode("overwrite").save(path)
    assert read() == []


class Gaps:
    """Differences between neighbouring values, then the number of rows."""

    def __init__(self):
        self.before, self.n = None, 0

    def eval(self, row):
        if self.before is not None:
            yield row["k"], row["v"] - self.before
        self.before, self.n = row["v"], self.n + 1
        self.key = row["k"]

    def terminate(self):
        yield self.key, -self.n
