"""Hard negatives against scoring every row, on small vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label string, score int, members string"


def scored(rows, is_anchor, n_positives, n_negatives, low, high):
    """All triples, by comparing each anchor with all rows."""
    usable = [
        (i, [math.floor(256 * x) for x in v], label)
        for i, v, label, *_ in {(r[0], None if r[1] is None else tuple(r[1]), *r[2:]) for r in rows}
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    found = []
    for i, v, label in usable:
        if not is_anchor(i):
            continue
        others = [(sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable if j != i and len(w) == len(v)]
        others.sort(key=lambda x: (-x[0], x[1]))
        for score, j, _ in [x for x in others if x[2] == label][:n_positives]:
            near = [x for x in others if x[2] != label and low * score <= 100 * x[0] <= high * score][:n_negatives]
            found += [(i, j, rank, k, score, s) for rank, (s, k, _) in enumerate(near, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(4)
    centres = r.normal(size=(6, 9))
    out = [(i, (centres[i % 6] + r.normal(size=9) * (0.1 if i % 3 else 1)).tolist(), "abcd"[i % 4]) for i in range(500)]
    out += [(1000 + i, out[3][1], "abcd"[i % 2]) for i in range(60)]
    out += [(2000 + i, [float(i), 1.0], "a" if i % 2 else "b") for i in range(12)] + [(2100 + i, [0.5 * i], "ab"[i % 2]) for i in range(9)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [nan] * 9, [inf] * 9, [1.0, None], [0.0] * 9]
    out += [(3000 + i, v, "a") for i, v in enumerate(odd)] + [(3100, [1.0] * 9, None), (None, [1.0] * 9, "a"), out[0]]
    return [(*x, 5, "x") for x in out]


@pytest.mark.parametrize("block", [64, 8192])
def test_negatives_equal_scoring_every_row(spark, rows, monkeypatch, block):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "GROUP_ROWS", 20)
    found = hard_negatives.mine(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0)
    want = scored(rows, lambda i: i % 5 == 0, 5, 3, 50, 95)
    assert sorted(tuple(r) for r in found.collect()) == want and len(want) > 500


def test_without_rows_or_anchors(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") == 1).count() == 0
    assert hard_negatives.mine(table, F.lit(False)).count() == 0


def test_clustered_rows_are_not_all_visited():
    import pyarrow as pa

    r = np.random.default_rng(2)
    vectors = np.floor(np.repeat(r.normal(size=(8, 16)) * 1000, 100, axis=0) + r.normal(size=(800, 16)))
    members = pa.array([{"vec_id": i, "label": i % 2, "vector": v.astype("<f8").tobytes()} for i, v in enumerate(vectors)])
    index = hard_negatives.Index(members)
    seen = []
    visit = index.visit
    index.visit = lambda anchor: (seen.append(cell) or (bound, cell) for bound, cell in visit(anchor))
    hard_negatives._nearest(index, {"vec_id": 0, "label": 0}, vectors[0], 5)
    assert sum(cell.stop - cell.start for cell in seen) < 400


def test_anchors_and_blocks_meet_without_a_broadcast(spark, capsys):
    rows = [(i, [float(i % 7), float(i % 5)], i % 3) for i in range(60)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
