"""Feedback over rows that branch: what can be reached, and in how many steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rounds after which the nodes reached so far are written as one table.
ROUNDS_APART = 20


def steps_from(moves: DataFrame, start: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """The smallest number of ``moves(source, target)`` from ``start(node)`` to each node.

    Returns ``node, depth, finished`` for every node in reach.  In each round
    the nodes found last send their moves on, and nodes seen before leave the
    loop, so cycles end.  With ``max_rounds``, nodes whose moves were still to be
    followed are returned with ``finished`` false.  Null nodes are ignored.
    Each round's new nodes are written to the shared checkpoint folder.
    """
    edges = moves.filter("source <> target").select("source", "target").distinct().checkpoint()
    frontier = start.filter("node is not null").select("node").distinct().withColumn("depth", F.lit(0)).checkpoint()
    reached, depth = frontier, 0
    while not frontier.isEmpty() and depth != max_rounds:
        depth += 1
        found = edges.join(frontier.select(F.col("node").alias("source")), "source").select(F.col("target").alias("node")).distinct()
        frontier = found.join(reached, "node", "left_anti").withColumn("depth", F.lit(depth)).checkpoint()
        reached = reached.unionByName(frontier)
        if depth % ROUNDS_APART == 0:
            reached = reached.checkpoint()
    return reached.withColumn("finished", F.col("depth") < depth if depth == max_rounds else F.lit(True))
