"""Text jobs against plain-Python versions of the same rules, over the whole
text feed of a scale (case mapping is Unicode full mapping in both)."""

from __future__ import annotations

import os
import re
from collections import Counter

import pandas as pd
import pytest

from eventide.plans import text_jobs as txt

SCALES = ["sf0.01", "odd"]


def tokens(v: str) -> list[str]:
    """Split at single spaces, trailing empty tokens dropped."""
    if v == "":
        return [""]
    parts = v.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@pytest.fixture(scope="module", params=SCALES)
def lines(request, data_root):
    folder = os.path.join(data_root, request.param)
    return folder, pd.read_parquet(os.path.join(folder, "text_lines.parquet"))


def rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_map_project(spark, lines):
    folder, pdf = lines
    want = Counter(zip(pdf.source, pdf.line_no, pdf.value.str.upper()))
    assert rows(txt.map_project(spark, folder)) == want


def test_string_normalize(spark, lines):
    folder, pdf = lines
    trimmed = pdf.value.map(lambda v: v.strip("".join(chr(i) for i in range(0x21))))
    want = Counter(zip(pdf.source, pdf.line_no, pdf.value.str.upper(), pdf.value.str.lower(), trimmed))
    assert rows(txt.string_normalize(spark, folder)) == want


def test_keyed_process(spark, lines):
    folder, pdf = lines
    want = Counter()
    for v in pdf.value:
        for t in tokens(v.upper()):
            low = t.lower()
            want[(low[:2], low + " <>")] += 1
    assert rows(txt.keyed_process(spark, folder)) == want


def test_co_map(spark, lines, data_root):
    folder, pdf = lines
    tallies = pd.read_parquet(os.path.join(folder, "user_tallies.parquet"))
    want = Counter(("text", v.upper()) for v in pdf.value)
    want.update(("number", None if pd.isna(c) else str(int(c))) for c in tallies.cnt)
    assert rows(txt.co_map(spark, folder)) == want


def test_window_word_count(spark, lines):
    folder, pdf = lines
    word = re.compile(r"[^\W]+")
    want = Counter()
    for ts, v in zip(pdf.arrival_ts, pdf.value):
        ms = int(ts.value // 1_000_000)
        start = ms - ms % 5000
        for w in word.findall(v.lower()):
            want[(start, start + 5000, w)] += 1
    got = {(r.window_start, r.window_end, r.word): r.n for r in txt.window_word_count(spark, folder).collect()}
    assert got == dict(want)


def test_iterate_matches_a_plain_loop(spark, lines):
    folder, pdf = lines
    prefixes = ("hello ", "warn ", "error ", "info ")
    want = Counter()
    for s, n, v in zip(pdf.source, pdf.line_no, pdf.value):
        rounds = 0
        while rounds < 100 and v.startswith(prefixes):
            v = v[len(next(p for p in prefixes if v.startswith(p))):]
            rounds += 1
        want[(s, n, v, rounds, not v.startswith(prefixes))] += 1
    assert rows(txt.iterate(spark, folder)) == want
