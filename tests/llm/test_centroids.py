"""Centroid clustering against plain numpy over small vectors made up here."""

import hashlib
import math

import numpy as np
import pytest

from churnlake.llm import centroids

TABLE = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, clusters, rounds, seed):
    """{id: (cluster, distance)} and the final centroids, from full distance matrices."""
    cells = np.array([np.floor(1024 * np.array(v, float)) for _, v in rows]).astype(np.int64)
    ranks = [hashlib.sha256(f"{seed}:{'null' if i is None else i}".encode()).hexdigest() for i, _ in rows]
    middle = cells[sorted(range(len(rows)), key=lambda k: (ranks[k], cells[k].tolist()))[:clusters]].copy()
    for turn in range(rounds + 1):
        far = ((cells[:, None] - middle) ** 2).sum(axis=2)
        near = far.argmin(axis=1)
        for k in range(len(middle)) if turn < rounds else ():
            if (near == k).any():
                middle[k] = cells[near == k].sum(axis=0) // (near == k).sum()
    return [(i, int(k), int(far[j, k])) for j, ((i, _), k) in enumerate(zip(rows, near))], middle


@pytest.mark.parametrize("rounds", [0, 4])
def test_clusters_equal_plain_rounds(spark, monkeypatch, rounds):
    monkeypatch.setattr(centroids, "TILE_ROWS", 7)
    rng = np.random.default_rng(1)
    good = [(i, rng.standard_normal(5).astype(np.float32).tolist()) for i in range(60)]
    good += [good[3], good[3], (90, good[4][1]), (2 ** 60 + 1, [0.0] * 5), (None, [-1.5, 0.0, 2.0, -0.001, 9.0])]
    odd = [(91, None), (92, []), (93, [1.0] * 4), (94, [1.0] * 6), (95, [math.nan] * 5), (96, [math.inf] * 5),
           (97, [None, 1.0, 1.0, 1.0, 1.0]), (98, [1e30] * 5)]
    table = spark.createDataFrame([(i, v, "x") for i, v in good + odd], TABLE)
    found = centroids.cluster_vectors(table, 4, rounds, 3, 5).collect()
    expected, middle = plain_clusters(good, 4, rounds, 3)
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in found), key=key) == sorted(expected, key=key)
    for r in found:
        assert r.centroid == middle[r.cluster].tolist()
        assert r.cluster_inertia == sum(d for _, k, d in expected if k == r.cluster)
        assert r.inertia == sum(d for *_, d in expected)


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], "x"), (2, [0.5, 1.0], "x")], TABLE)
    assert [(r.cluster, r.inertia) for r in centroids.cluster_vectors(table, 8, 3, 3, 2).collect()] == [(0, 0)] * 2
    assert centroids.cluster_vectors(table.limit(0), 8, 3, 3, 2).collect() == []
