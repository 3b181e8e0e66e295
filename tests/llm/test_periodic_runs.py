"""Periodic runs against trying every period at every word."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from eventide.llm import periodic_runs, queries


def every_run(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(least, 2 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, period, end) for (start, end), period in found.items())


def loops(r):
    """Words with stretches that repeat, some inside others."""
    words = []
    while len(words) < r.randrange(1, 120):
        root = [r.choice("abc") for _ in range(r.randrange(1, 12))]
        if r.random() < 0.4:
            root = root[:2] * r.randrange(1, 5) + root
        words += (root * 6)[: r.randrange(1, 5 * len(root))]
        if r.random() < 0.2:
            words += words
    return words


@pytest.mark.parametrize("least", [1, 12])
def test_runs_equal_trying_every_period(least):
    r = random.Random(least)
    a, b = ["a"], ["a", "b"]
    while len(b) < 150:
        a, b = b, b + a
    for words in [[], ["a"], ["a"] * 40, b, *(loops(r) for _ in range(1500))]:
        found = periodic_runs.runs_of(np.array([ord(w) for w in words], dtype=np.int64), least)
        assert [(s, p, e) for s, e, p in zip(*(x.tolist() for x in found))] == every_run(words, least), words


@pytest.fixture(scope="module")
def docs():
    r = random.Random(8)
    texts = [" ".join(loops(r)) for _ in range(60)]
    texts += [None, "", "\t \n", "é\x1c " * 30, "a b " * 20000, "one  two\nthree", texts[0], "x y", "x y"]
    return list(enumerate(texts))


def test_documents_keep_one_period_of_each_run(spark, docs):
    rows = [(i, t, 1, "x") for i, t in docs]
    table = spark.createDataFrame(rows, "doc_id long, text string, start int, runs string").repartition(3)
    found = {r.doc_id: r for r in periodic_runs.find_runs(table).collect()}
    assert len(found) == len(docs)
    for i, text in docs:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = every_run(words, 12) if len(words) < 1000 else [(0, 2, len(words))]
        gone = {w for start, period, end in runs for w in range(start + period, end)}
        assert [(r.start, r.period, r.start + r.length) for r in found[i].runs] == runs
        assert found[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in gone)
        assert found[i].n_words == len(words)
    assert periodic_runs.find_runs(table.limit(0)).count() == 0


def test_digests_and_the_longest_run(spark):
    text = "p q " * 6 + "r " + "s t " * 6 + "u " + "v " * 12
    found = {r.doc_id: r for r in queries.run_digests(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert tuple(found[1]) == (1, 3, 0, 12, 2, 6000, sha("0,12,2\n13,12,2\n26,12,1\n"), sha("p q r s t u v"))
    assert tuple(found[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
