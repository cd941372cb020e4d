"""Embedding near duplicates by products of int8 tiles with exact error bounds.

Equal vectors are first reduced to one. The rest is dealt into tiles around pivot vectors,
and tiles too far apart to hold a link are never paired. In a pair of tiles, the product of
the int8 vectors plus the largest possible quantisation error rules most pairs out; only
the others have their cosine computed in double precision.

A tile is one row of a stored table, and its pairs are made by joining that table with itself.
Tasks read the tiles they pair from storage, so no vector is copied once for every partner tile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.components import connected_components, star_links
from churnlake.llm.storage import stored

THRESHOLD = 0.9
TILE = 4096
PAIRS_AT_ONCE = 1 << 16
ROWS_AT_ONCE = 256
TILE_PAIRS_AT_ONCE = 4  # handed to a worker together
ROUNDING = 1e-6
PACKED = "pivot int, cut int, reach double, centre array<double>, nodes binary, copies binary, vectors binary"


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 values, the step of each vector, and the length of what rounding took from it."""
    step = np.abs(unit).max(axis=1) / 127
    values = np.rint(unit / step[:, None]).astype(np.int8)
    return values, step, np.linalg.norm(unit - values * step[:, None], axis=1)


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors from ``a`` and ``b`` whose cosine is at least ``threshold``.

    With x = x' + e and y = y' + f, the products x.y and x'.y' differ by at most
    |e| + |f| + |e||f|. Products of int8 values are whole numbers that float32 holds exactly
    up to a thousand dimensions; beyond that `ROUNDING` covers the difference.
    """
    (qa, step_a, err_a), (qb, step_b, err_b) = quantised(a), quantised(b)
    qb, step_b = qb.astype(np.float32).T, step_b.astype(np.float32)
    for top in range(0, len(a), ROWS_AT_ONCE):
        strip = slice(top, top + ROWS_AT_ONCE)
        product = qa[strip].astype(np.float32) @ qb
        product *= step_a[strip].astype(np.float32)[:, None]
        product *= step_b[None, :]
        least = threshold - ROUNDING - err_b - (1 + err_b) * err_a[strip].max()
        left, right = np.nonzero(product >= least.astype(np.float32)[None, :])
        err = err_a[strip][left]
        close = product[left, right] >= threshold - ROUNDING - err - err_b[right] - err * err_b[right]
        left, right = left[close] + top, right[close]
        for at in range(0, len(left), PAIRS_AT_ONCE):
            i, j = left[at:at + PAIRS_AT_ONCE], right[at:at + PAIRS_AT_ONCE]
            linked = np.einsum("nd,nd->n", a[i], b[j]) >= threshold
            yield i[linked], j[linked]


def _tile_links(ids_a: np.ndarray, n_a: np.ndarray, a: np.ndarray, ids_b: np.ndarray, n_b: np.ndarray, b: np.ndarray,
                same: bool, threshold: float) -> pd.DataFrame:
    """The linked nodes of two tiles, with their numbers of links and the smallest node each is connected with."""
    links_a, links_b = np.zeros(len(a)), np.zeros(len(b))
    left, right = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for i, j in linked_pairs(a, b, threshold):
        if same:
            i, j = i[i != j], j[i != j]
        else:
            links_b += np.bincount(j, n_a[i], len(b))
        links_a += np.bincount(i, n_b[j], len(a))
        left, right = star_links(np.concatenate([left, ids_a[i]]), np.concatenate([right, ids_b[j]]))
    found = pd.DataFrame({"node": np.concatenate([ids_a, ids_b]),
                          "links": np.concatenate([links_a, links_b]).astype(np.int64)})
    found = found[found["links"] > 0]
    root = dict(zip(left.tolist(), right.tolist()))
    return found.assign(root=[root.get(node, node) for node in found["node"].tolist()])


def _link_tiles(threshold: float):
    def unpacked(nodes: bytes, copies: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.frombuffer(nodes, np.int64)
        return ids, np.frombuffer(copies, np.int64), _unit(
            np.frombuffer(vectors, np.float32).reshape(len(ids), -1).astype(np.float64))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            for same, *tiles in pairs.itertuples(index=False):
                yield _tile_links(*unpacked(*tiles[:3]), *unpacked(*tiles[3:]), same, threshold)

    return run


def _tiles(classes: DataFrame, rows: int, tile_rows: int) -> DataFrame:
    """All classes packed into tiles, one row each, with the tile's pivot and its greatest angle to it."""
    few = classes.orderBy(F.xxhash64("node"), "node").limit(math.ceil(rows / tile_rows)).select("vec").collect()
    pivots = _unit(np.array([r.vec for r in few], np.float64))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[at:at + ROWS_AT_ONCE]
                cosine = _unit(np.stack(part["vec"].to_numpy()).astype(np.float64)) @ pivots.T
                yield part.assign(pivot=cosine.argmax(axis=1), angle=np.arccos(np.clip(cosine.max(axis=1), -1, 1)))

    def pack(tile: pd.DataFrame) -> pd.DataFrame:
        pivot = tile["pivot"].iloc[0]
        return pd.DataFrame({
            "pivot": [pivot], "cut": tile["cut"].iloc[:1].to_numpy(), "reach": [tile["angle"].max()],
            "centre": [pivots[pivot]], "nodes": [tile["node"].to_numpy(np.int64).tobytes()],
            "copies": [tile["copies"].to_numpy(np.int64).tobytes()],
            "vectors": [np.stack(tile["vec"].to_numpy()).astype(np.float32).tobytes()]})

    dealt = stored(classes.mapInPandas(nearest, "node long, copies long, vec array<float>, pivot int, angle double"),
                   "vector-pivots")
    cuts = dealt.groupBy("pivot").agg(F.ceil(F.count("*") / tile_rows).alias("cuts"))
    dealt = dealt.join(F.broadcast(cuts), "pivot").withColumn(
        "cut", F.pmod(F.xxhash64("node"), "cuts").cast("int")).drop("cuts")
    # As many files as tasks run at once, so that the pairs of tiles spread over all of them.
    files = max(2, classes.sparkSession.sparkContext.defaultParallelism)
    return stored(dealt.repartition(files, "pivot", "cut").groupBy("pivot", "cut").applyInPandas(pack, PACKED),
                  "vector-tiles")


def _tile_pairs(tiles: DataFrame, threshold: float) -> DataFrame:
    """Every two tiles that may hold a link, and every tile with itself, once."""
    a, b = (tiles.select([F.col(c).alias(f"{c}_{side}") for c in tiles.columns]) for side in "ab")
    one, two = F.struct("pivot_a", "cut_a"), F.struct("pivot_b", "cut_b")
    cosine = F.aggregate(F.zip_with("centre_a", "centre_b", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    apart = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine)))
    near = apart - F.col("reach_a") - F.col("reach_b") <= math.acos(threshold) + ROUNDING
    return a.join(b, (one <= two) & near).select(
        (one == two).alias("same"), *[f"{c}_{side}" for side in "ab" for c in ("nodes", "copies", "vectors")])


def _stored_links(pairs: DataFrame, threshold: float) -> DataFrame:
    """The links in all pairs of tiles. Pairs are large rows, so workers get few of them at a time."""
    conf, key = pairs.sparkSession.conf, "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = conf.get(key)
    conf.set(key, TILE_PAIRS_AT_ONCE)
    try:
        return stored(pairs.mapInPandas(_link_tiles(threshold), "node long, links long, root long"), "vector-links")
    finally:
        conf.set(key, before)


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 threshold: float = THRESHOLD, tile_rows: int = TILE) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``table``.

    Two vectors of the same length are linked when their cosine is at least ``threshold``.
    Vectors that are null, empty or zero, or hold null or non-finite components, have no
    links. ``component_id`` is the smallest id reachable; the row that has it is ``kept``.
    The driver holds one pivot for each ``tile_rows`` distinct vectors.
    Other columns are ignored.
    """
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(~F.exists("vec", bad) & F.exists("vec", lambda x: x != 0), F.lit(False))
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("vec"))
    classes = stored(rows.where(usable).groupBy("vec").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
                     .select("node", "copies", "vec"), "vector-classes")
    pairs = None
    for dims, count in classes.groupBy(F.size("vec")).count().collect():
        found = _tile_pairs(_tiles(classes.where(F.size("vec") == dims), count, tile_rows), threshold)
        pairs = found if pairs is None else pairs.union(found)
    if pairs is None:
        return table.select(F.col(id_col), F.lit(0).cast("long").alias("n_links"),
                            F.col(id_col).alias("component_id"), F.lit(True).alias("kept"))
    pairs = _stored_links(pairs, threshold)
    links = pairs.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(pairs.select(F.col("node").alias("a"), F.col("root").alias("b")))
    classes = (classes.join(links, "node", "left").join(groups, "node", "left")
               .select("vec", F.coalesce("component", "node").alias("component_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    return rows.join(classes, "vec", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"))
