"""Near-duplicate embeddings, compared within cells of spherical k-means.

A vector can only be close to vectors of a cell if it lies near that cell's
border.  For unit vectors x and y at most d apart, with y in the cell of
centroid b and x in that of a, x.a - x.b <= d |a - b|.  So each vector is
compared with the members of its own cell and of every cell that this bound
lets it reach, and no close pair is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.graph import components, forest, stored

#: Vectors that the centroids are fitted on.
SAMPLE_ROWS = 20_000
#: Vectors per centroid, over all labels.
CELL_ROWS = 5_000
#: Centroids at most; the driver compares each with all others.
MOST_CELLS = 2048
#: Vectors of a cell that are compared as one block.
BLOCK = 1024
ROUNDS = 10


def fit_centroids(sample: np.ndarray, k: int, seed: int = 7) -> np.ndarray:
    """``k`` unit centroids of unit vectors, by spherical k-means (fewer for few vectors)."""
    random = np.random.default_rng(seed)
    centroids = sample[random.permutation(len(sample))[:k]]
    for _ in range(ROUNDS):
        home = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, home, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(size > 0, sums / np.where(size > 0, size, 1), centroids)
    return centroids


def _unit(packed: pa.Array, size: int) -> np.ndarray:
    """Packed vectors, scaled to length one in double precision.

    ``size`` is the longest vector's in bytes; shorter ones end in zeros.
    """
    kind = np.dtype(f"f{packed[0].as_py()[0]}")
    data = b"".join(x[8:].ljust(size - 8, b"\0") for x in packed.to_pylist())
    rows = np.frombuffer(data, dtype=kind).reshape(len(packed), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares neither overflow nor vanish
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes: the size of a number, padded to eight bytes, then the numbers."""
    for batch in batches:
        vectors = [value.values.to_numpy() for value in batch["embedding"]]
        packed = pa.array([bytes([v.itemsize]).ljust(8, b"\0") + v.tobytes() for v in vectors], pa.binary())
        yield pa.record_batch([batch["label"], batch["node"], batch["copies"], packed], ["label", "node", "copies", "vector"])


def _cells(centroids: np.ndarray, reach: float, size: int):
    """A row for each cell that a vector is compared in; ``home`` marks its own."""
    # Distances of unit vectors, a little too large rather than too small.
    apart = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0) + 1e-12)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near = _unit(batch["vector"], size) @ centroids.T
            home = near.argmax(axis=1)
            visited = near.max(axis=1)[:, None] - near <= reach * apart[home] + 1e-9
            row, cell = np.nonzero(visited)
            table = batch.take(pa.array(row))
            yield pa.record_batch(
                [*table.columns, pa.array(cell.astype(np.int32)), pa.array(home[row] == cell)], [*table.schema.names, "cell", "home"]
            )

    return run


def _compare(threshold: float, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                guests, members = batch["guests"][i].values, batch["members"][i].values
                a, b = guests.field("node").to_numpy(), members.field("node").to_numpy()
                close = _unit(guests.field("vector"), size) @ _unit(members.field("vector"), size).T >= threshold
                close &= a[:, None] != b[None, :]
                n = close @ members.field("copies").to_numpy()
                some = n > 0
                left, right = forest(close, a, b)
                yield pa.record_batch(
                    {
                        "a": pa.array(np.concatenate([a[some], left])),
                        "b": pa.array(np.concatenate([a[some], right])),
                        "n": pa.array(np.concatenate([n[some], np.zeros(len(left), dtype=np.int64)])),
                    }
                )

    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links and groups among the rows of ``vectors(vec_id, embedding, label)``.

    Two vectors of the same label link if their cosine is at least
    ``threshold``.  Returns for every row ``vec_id, n_links`` (other rows
    linked directly), ``component_id`` (smallest ``vec_id`` within reach) and
    ``kept`` (whether that is its own).  Rows without a label, and vectors that
    are null, empty, zero or hold a null or a non-finite number, link with
    nothing.  Of two vectors the shorter one counts as ending in zeros.  A null ``vec_id``
    links with nothing either.

    Equal vectors are compared once and count by their number.
    """
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = F.forall("embedding", number) & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", "label")
    rows = rows.withColumn("usable", F.coalesce(usable & F.col("vec_id").isNotNull(), F.lit(False)))
    rows = rows.withColumn("same", F.when(F.col("usable"), F.struct("label", "embedding")))
    distinct = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    kind = rows.schema["label"].dataType.simpleString()
    unit = stored(distinct.mapInArrow(_packed, f"label {kind}, node bigint, copies bigint, vector binary"))
    total, size = unit.agg(F.count("*"), F.max(F.length("vector"))).first()
    sample = unit.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks()
    if total:
        centroids = fit_centroids(_unit(sample, size), min(MOST_CELLS, -(-total // CELL_ROWS)))
        reach = float(np.sqrt(2 - 2 * threshold))
        placed = unit.mapInArrow(_cells(centroids, reach, size), f"label {kind}, node bigint, copies bigint, vector binary, cell int, home boolean")
        placed = placed.withColumn("member", F.struct("node", "copies", "vector"))
        # Guests and members of a cell are cut into blocks of their own.
        sizes = placed.groupBy("label", "cell").agg(
            F.ceil(F.count("*") / BLOCK).alias("guest_blocks"), F.ceil(F.count_if("home") / BLOCK).alias("member_blocks")
        )
        placed = placed.join(sizes.where("member_blocks > 0"), ["label", "cell"])
        block = lambda n: F.expr(f"pmod(xxhash64(node), {n})")
        guests = (
            placed.withColumn("guest_block", block("guest_blocks"))
            .groupBy("label", "cell", "guest_block", "member_blocks")
            .agg(F.collect_list("member").alias("guests"))
            .withColumn("block", F.explode(F.expr("sequence(0L, member_blocks - 1)")))
        )
        members = (
            placed.where("home")
            .withColumn("block", block("member_blocks"))
            .groupBy("label", "cell", "block")
            .agg(F.collect_list("member").alias("members"))
        )
        pairs = guests.join(members, ["label", "cell", "block"])
        found = stored(pairs.select("guests", "members").mapInArrow(_compare(threshold, size), "a bigint, b bigint, n bigint"))
    else:
        found = unit.select(F.col("node").alias("a"), F.col("node").alias("b"), F.col("copies").alias("n"))
    counts = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    joined = components(found.where("a <> b").select("a", "b"))
    groups = (
        distinct.join(counts, "node", "left")
        .join(joined, "node", "left")
        .select(
            F.struct("label", "embedding").alias("same"),
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
        .where("n_links > 0")
    )
    component = F.coalesce("component", "vec_id")
    return rows.join(groups, "same", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
