"""Hard negatives for contrastive training, found with an inverted multi-index.

Rows are dealt into blocks of bounded size.  In each block, two codebooks, one
for either half of the vectors, form a grid of cells.  For an anchor, the score
of any row of a cell is at most the sum of two half bounds: the half's product
with the code, plus its length times the code's radius.  A heap visits cells by
that sum, from two sorted lists, and stops once no cell left can change what
was found, so each block's answer is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.graph import stored

#: Rows of a block, about.
BLOCK_ROWS = 8192
#: Anchors that search a block together.
GROUP_ROWS = 512
#: Codes for each half of the vectors.
CODES = 8
ROUNDS = 5


def _codebook(half: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centroids of half vectors, each row's code, and each code's radius."""
    centroids = half[np.linspace(0, len(half) - 1, min(CODES, len(half))).astype(int)]
    for last in [False] * ROUNDS + [True]:
        code = ((centroids**2).sum(axis=1) - 2 * half @ centroids.T).argmin(axis=1)
        if not last:
            sizes = np.bincount(code, minlength=len(centroids))[:, None]
            sums = np.zeros_like(centroids)
            np.add.at(sums, code, half)
            centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    radii = np.zeros(len(centroids))
    np.maximum.at(radii, code, np.linalg.norm(half - centroids[code], axis=1))
    return centroids, code, radii


class Index:
    """The rows of a block, ordered by cell."""

    def __init__(self, members: pa.StructArray):
        vectors = _vectors(members.field("vector"))
        self.cut = vectors.shape[1] // 2
        self.left, a, self.left_radii = _codebook(vectors[:, : self.cut])
        self.right, b, self.right_radii = _codebook(vectors[:, self.cut :])
        cell = a * len(self.right) + b
        order = np.argsort(cell, kind="stable")
        self.vectors, self.ids = vectors[order], members.field("vec_id").to_numpy()[order]
        labels = members.field("label").dictionary_encode()
        self.codes = {label: i for i, label in enumerate(labels.dictionary.to_pylist())}
        self.labels = labels.indices.to_numpy()[order]
        self.first = np.searchsorted(cell[order], np.arange(len(self.left) * len(self.right) + 1)).tolist()

    def visit(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells that hold rows with an upper bound of their scores, highest bound first."""

        def bounds(half: np.ndarray, codes: np.ndarray, radii: np.ndarray) -> tuple[list[float], list[int]]:
            bound = codes @ half + np.linalg.norm(half) * radii
            order = np.argsort(-bound)
            return bound[order].tolist(), order.tolist()

        high, rows = bounds(anchor[: self.cut], self.left, self.left_radii)
        low, columns = bounds(anchor[self.cut :], self.right, self.right_radii)
        heap = [(-high[0] - low[0], 0, 0)]
        while heap:
            bound, i, j = heappop(heap)
            if j + 1 < len(low):
                heappush(heap, (-high[i] - low[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(high):
                heappush(heap, (-high[i + 1] - low[0], i + 1, 0))
            cell = rows[i] * len(low) + columns[j]
            if self.first[cell] < self.first[cell + 1]:
                # Scores are whole numbers: half a unit covers the rounding of the bound.
                yield 0.5 - bound, slice(self.first[cell], self.first[cell + 1])


def _vectors(packed: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype="<f8").reshape(len(packed), -1)


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` highest scores, of equal ones those with the smallest ids."""
    return np.lexsort((ids, -scores))[:n]


def _nearest(index: Index, anchor: dict, vector: np.ndarray, n: int) -> list[tuple]:
    """The first ``n`` rows with the anchor's label: (id, score)."""
    label = index.codes.get(anchor["label"])
    scores, ids = np.empty(0), np.empty(0, dtype=np.int64)
    for bound, cell in index.visit(vector) if label is not None else ():
        if len(ids) == n and bound < scores[-1]:
            break
        own = (index.labels[cell] == label) & (index.ids[cell] != anchor["vec_id"])
        found = index.vectors[cell][own] @ vector
        scores, ids = np.concatenate([scores, found]), np.concatenate([ids, index.ids[cell][own]])
        best = _best(scores, ids, n)
        scores, ids = scores[best], ids[best]
    return [(i, s) for i, s in zip(ids.tolist(), scores.tolist())]


def _in_windows(index: Index, anchor: dict, vector: np.ndarray, n: int, low: int, high: int) -> list[tuple]:
    """For each positive, the first ``n`` rows of other labels in its window: (positive, its score, id, score)."""
    label = index.codes.get(anchor["label"], -1)
    windows = [(p["id"], p["score"], -(-low * p["score"] // 100), high * p["score"] // 100) for p in anchor["positives"]]
    windows = [w for w in windows if w[2] <= w[3]]
    if not windows:
        return []
    found = [(np.empty(0), np.empty(0, dtype=np.int64))] * len(windows)
    top = max(w[3] for w in windows)
    need = min(w[2] for w in windows)  # lower scores can't change any window
    for bound, cell in index.visit(vector):
        if bound < need:
            break
        scores = index.vectors[cell] @ vector
        some = np.flatnonzero((scores >= need) & (scores <= top) & (index.labels[cell] != label))
        if not len(some):
            continue
        scores, ids = scores[some], index.ids[cell][some]
        for at, (_, _, least, most) in enumerate(windows):
            own = (scores >= least) & (scores <= most)
            if own.any():
                s, i = np.concatenate([found[at][0], scores[own]]), np.concatenate([found[at][1], ids[own]])
                best = _best(s, i, n)
                found[at] = s[best], i[best]
        need = min(s[-1] if len(s) == n else w[2] for (s, _), w in zip(found, windows))
    return [(p, ps, i, s) for (p, ps, _, _), (ss, ii) in zip(windows, found) for i, s in zip(ii.tolist(), ss.tolist())]


def _searching(search: Callable, names: list[str]) -> Callable:
    """Run ``search`` for each anchor of a group on the block beside it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, index = None, None
        for batch in batches:
            for block, members, anchors in zip(batch["block"].to_pylist(), batch["members"], batch["anchors"]):
                if block != now:
                    now, index = block, Index(members.values)
                vectors = _vectors(anchors.values.field("vector"))
                rows = [
                    (anchor["vec_id"], *row) for anchor, vector in zip(anchors.as_py(), vectors) for row in search(index, anchor, vector)
                ]
                columns = zip(*rows) if rows else [[]] * len(names)
                yield pa.record_batch([pa.array(map(int, column), pa.int64()) for column in columns], names)

    return run


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: int = 256,
) -> DataFrame:
    """Rows of other labels that score almost as high as an anchor's positives.

    Components of ``vectors(vec_id, embedding, label)`` are cut to whole
    numbers of 1/``scale``, so that scores (inner products) are exact and ties
    are the same on every machine.  Higher scores come first, of equal ones the
    smaller ``vec_id``.  An anchor (a row where ``is_anchor`` holds) has the
    first ``n_positives`` other rows of its label as positives.  For each of
    them, the first ``n_negatives`` rows of other labels whose score is
    ``low`` to ``high`` percent of the positive's are returned: ``anchor_id,
    positive_id, rank`` (from 1), ``negative_id, positive_score,
    negative_score``.  All are returned where there are fewer, and none for a
    positive with a negative score.

    Rows with a null ``vec_id`` or label, and vectors that are null, empty or
    hold a null or a number that isn't finite, take no part.  Vectors only meet
    others of their length.  Exact repeats of a row count once; other columns
    are left out.  Scores must stay below 2^53.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.forall("embedding", finite) & (F.size("embedding") > 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    kind = vectors.schema["label"].dataType.simpleString()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [np.floor(v.values.to_numpy().astype("<f8") * scale).tobytes() for v in batch["embedding"]]
            yield pa.record_batch([*batch.columns[:3], pa.array(whole, pa.binary())], ["vec_id", "label", "anchor", "vector"])

    rows = (
        vectors.where(usable)
        .select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.coalesce(is_anchor, F.lit(False)).alias("anchor"), "embedding")
        .mapInArrow(packed, f"vec_id bigint, label {kind}, anchor boolean, vector binary")
        .distinct()
    )
    rows = stored(rows.withColumn("width", F.length("vector")))
    blocks = rows.groupBy("width").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    rows = rows.join(F.broadcast(blocks) if blocks.count() < 1000 else blocks, "width")
    member = F.struct("vec_id", "label", "vector")
    index = rows.groupBy("width", F.expr("pmod(xxhash64(vec_id), blocks)").alias("block")).agg(F.collect_list(member).alias("members"))
    index = stored(index.withColumn("block", F.struct("width", "block")).drop("width"))

    def search(anchors: DataFrame, columns: list[str], how: Callable, names: list[str]) -> DataFrame:
        """Each group of anchors on each block of its width."""
        groups = max(1, -(-anchors.count() // GROUP_ROWS))
        grouped = (
            anchors.groupBy("width", "blocks", F.expr(f"pmod(xxhash64(vec_id), {groups})"))
            .agg(F.collect_list(F.struct(*columns)).alias("anchors"))
            .withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .select(F.struct("width", "block").alias("block"), "anchors")
        )
        # Anchors times blocks are too many to broadcast, though Spark takes them for few.
        return grouped.join(index.hint("merge"), "block").mapInArrow(_searching(how, names), ", ".join(f"{name} bigint" for name in names))

    def first(found: DataFrame, keys: list[str], id_column: str, score: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(score), id_column)
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    anchors = rows.where("anchor")
    near = search(
        anchors, ["vec_id", "label", "vector"], lambda i, a, v: _nearest(i, a, v, n_positives), ["anchor_id", "id", "score"]
    )
    positives = first(near, ["anchor_id"], "id", "score", n_positives).groupBy(F.col("anchor_id").alias("vec_id"))
    with_positives = stored(anchors.join(positives.agg(F.collect_list(F.struct("id", "score")).alias("positives")), "vec_id"))
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = search(
        with_positives,
        ["vec_id", "label", "vector", "positives"],
        lambda i, a, v: _in_windows(i, a, v, n_negatives, low, high),
        names,
    )
    return first(found, ["anchor_id", "positive_id"], "negative_id", "negative_score", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
