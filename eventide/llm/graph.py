"""Connected components of an edge table, computed in Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import checkpoint_root


#: Parts that the edges of a node are joined in.
PARTS = 8


def stored(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the folder that ``spark.checkpoint.dir`` names."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A few links that connect what all links of a boolean matrix connect.

    ``linked[i, j]`` links ``left[i]`` and ``right[j]``.  Returns fewer links
    than there are rows and columns together, never all pairs.
    """
    rows, columns = np.nonzero(linked)
    if not len(rows):
        return left[:0], right[:0]
    root = np.arange(len(left) + len(right))
    kept: list[int] = []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    def join(links: np.ndarray) -> None:
        for at in links:
            a, b = find(rows[at]), find(len(left) + columns[at])
            if a != b:
                root[b] = a
                kept.append(at)

    join(np.unique(columns, return_index=True)[1])
    apart = np.arange(len(rows))
    while len(apart):  # one link for each part that still has any, at least halving the parts
        top = np.array([find(x) for x in range(len(root))])
        apart = apart[top[rows[apart]] != top[len(left) + columns[apart]]]
        join(apart[np.unique(top[rows[apart]], return_index=True)[1]])
    return left[rows[kept]], right[columns[kept]]


def _follow(edges: DataFrame, least: DataFrame) -> DataFrame:
    """``edges(node, root)`` with the node's value ``m`` from ``least``.

    A third of all edges may start at one node, so each node's edges are joined in parts.
    """
    parts = least.withColumn("part", F.explode(F.expr(f"sequence(0, {PARTS - 1})")))
    return edges.withColumn("part", F.expr(f"cast(pmod(xxhash64(root), {PARTS}) as int)")).join(parts, ["node", "part"])


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges(a, b)`` can reach.

    Returns ``node, component`` for every node with a smaller one in reach; a
    node that is missing is its own component.  Each round points neighbours
    at the smallest neighbour (large star, then small star), so long chains
    shrink by half; the rounds end when no edge changes.
    """

    def pointed(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        kept = stored(pairs.where("node > root").distinct())
        return kept, tuple(kept.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first())

    now, mark = pointed(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")))
    while True:
        both = now.union(now.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("m")).select("node", F.least("m", "node").alias("m"))
        large = _follow(both, least).where("root > node").select(F.col("root").alias("node"), F.col("m").alias("root"))
        lowest = large.groupBy("node").agg(F.min("root").alias("m"))
        small = _follow(large, lowest).select(F.col("root").alias("node"), F.col("m").alias("root"))
        before = mark
        now, mark = pointed(small.union(lowest))
        if mark == before:
            return now.select("node", F.col("root").alias("component"))
