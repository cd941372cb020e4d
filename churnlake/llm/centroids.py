"""Centroid clustering of integer vectors by scalar lookup tables.

Vectors are cut into tiles that hold, for each dimension, the integers that occur in it and
each vector's place among them. A round tabulates the squared difference between every
occurring integer and every centroid. A distance is then a sum of table entries, one for
each dimension, and no vector is ever subtracted from a centroid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.storage import stored

SCALE = 1024
LARGEST = 2.0 ** 17  # squared distances of larger components would not fit a long
TILE_ROWS = 4096
TILE = "ids array<long>, sizes array<int>, occurring array<int>, places binary"


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int = SCALE, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``(id, cells)`` of all vectors with ``dimensions`` finite components, as floor(scale * component).

    Other vectors, and those with a component beyond `LARGEST`, are left out.
    """
    x = F.col(vector_col).cast("array<double>")
    usable = F.forall(x, lambda v: F.coalesce(F.abs(v) < LARGEST, F.lit(False)))
    return (vectors.where((F.size(x) == dimensions) & usable)
            .select(F.col(id_col).cast("long").alias("id"),
                    F.transform(x, lambda v: F.floor(v * scale).cast("int")).alias("cells")))


def _tiles(dimensions: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TILE_ROWS):
                part = batch.slice(start, TILE_ROWS)
                cells = part["cells"].flatten().to_numpy().reshape(-1, dimensions)
                found = [np.unique(column, return_inverse=True) for column in cells.T]
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part["id"]),
                    "sizes": pa.array([[len(v) for v, _ in found]], pa.list_(pa.int32())),
                    "occurring": pa.array([np.concatenate([v for v, _ in found])], pa.list_(pa.int32())),
                    "places": pa.array([np.stack([at for _, at in found]).astype("<u2").tobytes()], pa.binary())})

    return run


def squared_distances(sizes: np.ndarray, occurring: np.ndarray, places: bytes, centroids: np.ndarray) -> np.ndarray:
    """(vectors, centroids) of one tile, gathered from a table of squared differences."""
    dimension = np.repeat(np.arange(len(sizes)), sizes)
    table = (occurring[:, None].astype(np.int64) - centroids.T[dimension]) ** 2
    rows = np.frombuffer(places, "<u2").reshape(len(sizes), -1)
    total = np.zeros((rows.shape[1], len(centroids)), np.int64)
    for first, at in zip(np.cumsum(sizes) - sizes, rows):
        total += table[first + at]
    return total


def _distances(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for k in range(len(batch)):
        sizes, occurring = (batch[name][k].values.to_numpy() for name in ("sizes", "occurring"))
        yield k, squared_distances(sizes, occurring, batch["places"][k].as_py(), centroids)


def _cluster_sums(centroids: np.ndarray):
    """Per task: the number of vectors nearest to each centroid and the sum of their components."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for k, far in _distances(batch, centroids):
                near = far.argmin(axis=1)
                counts += np.bincount(near, minlength=len(centroids))
                sizes, occurring = (batch[name][k].values.to_numpy() for name in ("sizes", "occurring"))
                rows = np.frombuffer(batch["places"][k].as_py(), "<u2").reshape(len(sizes), -1)
                for d, (first, at) in enumerate(zip(np.cumsum(sizes) - sizes, rows)):
                    # Sums of one tile stay below 2^53, where doubles are exact.
                    sums[:, d] += np.bincount(near, occurring[first + at], len(centroids)).astype(np.int64)
        cluster, dimension = np.indices(sums.shape)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(cluster.ravel(), pa.int32()), "dimension": pa.array(dimension.ravel(), pa.int32()),
            "total": pa.array(sums.ravel()), "n": pa.array(np.repeat(counts, sums.shape[1]))})

    return run


def moved_centroids(tiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of the mean of the vectors nearest to it; empty ones stay."""
    exact = lambda c: F.sum(F.col(c).cast("decimal(38,0)")).alias(c)
    sums = (tiles.select("sizes", "occurring", "places")
            .mapInArrow(_cluster_sums(centroids), "cluster int, dimension int, total long, n long")
            .groupBy("cluster", "dimension").agg(exact("total"), exact("n")).where("n > 0").collect())
    moved = centroids.copy()
    for r in sums:
        moved[r.cluster, r.dimension] = int(r.total) // int(r.n)
    return moved


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, far in _distances(batch, centroids):
                near = far.argmin(axis=1)
                yield pa.RecordBatch.from_pydict({
                    "id": batch["ids"][k].values, "cluster": pa.array(near, pa.int32()),
                    "distance": pa.array(far[np.arange(len(far)), near])})

    return run


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, seed: int, dimensions: int,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, cluster, distance, cluster_inertia, inertia, centroid)`` for every usable vector.

    The first centroids are the vectors whose ``seed:id`` has the smallest SHA-256. Each round
    moves every centroid to the floor of its vectors' mean. Equal distances go to the smaller
    cluster number. Distances are squared; the inertias sum them over the cluster and over
    all. ``centroid`` is an array of integers. Vectors that `integer_vectors` leaves out have
    no row, repeated rows count as often as they occur, a null id is hashed as ``null``, and
    with fewer vectors than ``clusters`` each starts one. Other columns are ignored.
    """
    cells = integer_vectors(vectors, dimensions, id_col=id_col, vector_col=vector_col)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("null"))), 256)
    first = cells.select(order.alias("hash"), "cells").orderBy("hash", "cells").limit(clusters).collect()
    tiles = stored(cells.mapInArrow(_tiles(dimensions), TILE), "vector-tiles")
    centroids = np.array([r.cells for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(first) else 0):
        centroids = moved_centroids(tiles, centroids)
    near = stored(tiles.mapInArrow(_assign(centroids), "id long, cluster int, distance long"), "nearest-centroids")
    inertias = {r.cluster: r.total for r in near.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    known = near.sparkSession.createDataFrame(
        [(k, t, sum(inertias.values()), centroids[k].tolist()) for k, t in inertias.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return near.join(F.broadcast(known), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
