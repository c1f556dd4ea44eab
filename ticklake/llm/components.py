"""Connected components of a graph given as an edge table, by repeated contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.checkpoints import settled

#: Edges that one task can finish by itself, at 16 bytes each.
ONE_TASK = 1 << 20


def spanning_stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each node to its component's root that connect what ``a``-``b`` connect.

    At most one edge per node remains, however dense the graph is.
    """
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        for side in (left, right):
            np.minimum.at(new, root[side], low)
            np.minimum.at(new, side, low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _rooted(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(node, next) of every node of all edges, with the component's root as next."""
    edges = pd.concat(frames, ignore_index=True)
    node, root = spanning_stars(edges["a"].to_numpy(), edges["b"].to_numpy())
    yield pd.DataFrame({"node": node, "next": root})
    own = np.unique(root)
    yield pd.DataFrame({"node": own, "next": own})


def component_roots(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a long, b long), as (node, root).

    Each round sends every node to the neighbour that comes first in an order
    drawn anew for the round, then rewrites the edges between the targets.  The
    random order makes the graph shrink by a constant factor however long its
    paths are, and minima combine before the shuffle, so a hub costs one row per
    task.  When few enough edges are left, one task finishes them.  ``root`` is any
    one node of the component.  An empty table gives an empty table.
    """
    edges = settled(edges.where("a <> b").select("a", "b").distinct())
    steps: list[DataFrame] = []
    while left := edges.count():
        if left <= ONE_TASK:
            steps.append(settled(edges.coalesce(1).mapInPandas(_rooted, "node long, next long")))
            break
        order = lambda c: F.struct(F.xxhash64(F.lit(len(steps)), c), F.col(c).alias("id"))
        ends = edges.select("a", "b").union(edges.select("b", "a"))
        step = settled(
            ends.groupBy(F.col("a").alias("node"))
            .agg(F.min(order("b")).alias("near"))
            .select("node", F.least("near", order("node"))["id"].alias("next"))
        )
        ends_a, ends_b = (step.select(F.col("node").alias(c), F.col("next").alias(f"{c}_next")) for c in "ab")
        edges = settled(
            edges.join(ends_a, "a").join(ends_b, "b").where("a_next <> b_next")
            .select(F.least("a_next", "b_next").alias("a"), F.greatest("a_next", "b_next").alias("b")).distinct()
        )
        steps.append(step)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))

    def follow(so_far: DataFrame, step: DataFrame) -> DataFrame:
        moved = step.select(F.col("node").alias("root"), F.col("next"))
        return so_far.join(moved, "root", "left").select("node", F.coalesce("next", "root").alias("root"))

    return reduce(follow, steps[1:], steps[0].withColumnRenamed("next", "root"))
