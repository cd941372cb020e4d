"""Connected components over a distributed table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.storage import stored


def star_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each other node to the smallest node it is connected with.

    The result has fewer rows than there are nodes, however many links came in.
    """
    if not len(a):
        return a, b
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = at[: len(a)], at[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    other = root != np.arange(len(nodes))
    return nodes[other], nodes[root[other]]


def _thin(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for links in batches:
        a, b = star_links(links["a"].to_numpy(), links["b"].to_numpy())
        yield pd.DataFrame({"a": a, "b": b})


def connected_components(links: DataFrame) -> DataFrame:
    """``links(a, b)``, two longs -> ``(node, component)`` with the smallest node reachable.

    Only nodes with a link to another node are returned; an empty table gives an empty
    one. In every round each node merges into the neighbour with the lowest hash of that
    round, so even long chains shrink by a constant factor a round. The rounds keep their
    state in stored tables, and no component has to fit into one task.
    """
    links = links.where("a <> b").select(F.col("a").cast("long"), F.col("b").cast("long"))
    links = stored(links.mapInPandas(_thin, "a long, b long").distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        rank = lambda node, k=len(steps): F.xxhash64(node, F.lit(k))
        both = links.union(links.select("b", "a"))
        best = both.groupBy("a").agg(F.min(F.struct(rank(F.col("b")).alias("r"), F.col("b"))).alias("m"))
        parent = stored(best.select(F.col("a").alias("node"), F.when(
            F.col("m.r") < rank(F.col("a")), F.col("m.b")).otherwise(F.col("a")).alias("up")), "parents")
        steps.append(parent)
        links = (links.join(parent.withColumnRenamed("up", "x"), F.col("a") == F.col("node")).drop("node")
                 .join(parent.withColumnRenamed("up", "y"), F.col("b") == F.col("node"))
                 .where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")))
        links = stored(links.distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps[0]
    for step in steps[1:]:
        higher = step.select(F.col("node").alias("up"), F.col("up").alias("top"))
        found = found.join(higher, "up", "left").select("node", F.coalesce("top", "up").alias("up"))
    found = stored(found, "roots")
    smallest = found.groupBy("up").agg(F.min("node").alias("component"))
    return found.join(smallest, "up").select("node", "component")
