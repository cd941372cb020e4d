"""Exact, near and vector duplicates against brute force over small rows made up here."""

import hashlib
import math
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from churnlake.llm import exact_dedup, simhash, vectors
from churnlake.llm.components import connected_components

DOCS = "doc_id long, text string, n string, keep_id string"


def smallest_reachable(nodes, linked):
    """Component of each node by repeated merging over all pairs."""
    group = {n: n for n in nodes}
    pairs = [(a, b) for a in nodes for b in nodes if a < b and linked(a, b)]
    while any(group[a] != group[b] for a, b in pairs):
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return group


def odd_texts():
    """Null, blank, very long, repeated and near texts."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdeÉé", k=4))
    base = [" ".join(word() for _ in range(300)) for _ in range(6)]
    near = [b.replace(b.split()[7], "other", 1) for b in base for _ in range(3)]
    return [None, "", " \n", "One", "ONE", "É", "é", "one two", "x " * 90_000, *base, *base[:2], *near,
            *(b.upper() for b in base[:2])]


def test_components_of_chain_ring_and_pairs(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 102), (102, 100), (7, 7), (300, 200), (200, 300)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    expected = {i: 0 for i in range(61)} | {100: 100, 101: 100, 102: 100, 200: 200, 300: 200}
    assert found == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def test_exact_duplicates(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    lowered = ["".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for t in texts]
    for row in exact_dedup.exact_duplicates(docs).collect():
        same = [i for i, t in enumerate(lowered) if t == lowered[row.doc_id]]
        digest = hashlib.sha256(lowered[row.doc_id].encode()).hexdigest()
        assert tuple(row) == (row.doc_id, max(same), len(same), max(same) == row.doc_id, digest)
    clashing = docs.union(docs).selectExpr("*", *(f"'x' AS {c}" for c in (
        "id", "row", "sha", "_sha", "group_size", "size", "head", "part", "bits", "stays", "text_sha", "text_id")))
    left = exact_dedup.drop_exact_duplicates(clashing).collect()
    assert sorted(r.doc_id for r in left) == sorted({max(i for i, u in enumerate(lowered) if u == t) for t in lowered})
    assert exact_dedup.exact_duplicates(docs.limit(0)).collect() == []
    unnamed = docs.withColumn("doc_id", F.expr("CASE WHEN doc_id > 20 THEN NULL ELSE doc_id END"))
    kept = exact_dedup.drop_exact_duplicates(unnamed).select("text").collect()
    assert len(kept) == len(set(lowered))


def test_unrelated_texts_that_share_a_filter_bit_stay(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILTER_BITS", 1)
    docs = spark.createDataFrame([(1, "one", "", ""), (2, "ONE", "", ""), (3, "longer", "", ""), (4, None, "", "")], DOCS)
    assert sorted(r.doc_id for r in exact_dedup.drop_exact_duplicates(docs).collect()) == [2, 3, 4]


def plain_fingerprint(text, width):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = lowered.replace("\n", " ").replace("\t", " ").split(" ")
    words = [w for w in words if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bits", [2, 12])
def test_near_duplicates(spark, bits):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], DOCS)
    prints = {i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}
    groups = smallest_reachable(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= bits)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs, 3, bits).collect()}
    assert found == {i: (f"{p:016x}", groups[i]) for i, p in prints.items()}
    kept = simhash.drop_near_duplicates(docs.drop("keep_id"), 3, bits).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(groups.values()))
    assert simhash.near_duplicates(docs.limit(0), 3, bits).collect() == []


@pytest.mark.parametrize("cell_rows", [simhash.CELL_ROWS, 30])
def test_all_close_fingerprints_are_found(spark, cell_rows):
    rng = np.random.default_rng(4)
    base = rng.integers(0, 1 << 63, 500)
    flips = [int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 63, (3, 2))]
    prints = sorted({*map(int, base), *flips})
    unique = spark.createDataFrame([(p, k) for k, p in enumerate(prints)], "fp long, node long")
    found = dict(connected_components(simhash.near_fingerprints(unique, 2, cell_rows=cell_rows)).collect())
    groups = smallest_reachable(list(range(len(prints))), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    linked = {n: g for n, g in groups.items() if list(groups.values()).count(g) > 1}
    assert found == linked


def test_near_vectors(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((40, 16))
    rows = [b + rng.standard_normal(16) * s for b in base for s in (0, 0.15, 0.3, 0.45)]
    rows = [[float(np.float32(x)) for x in r] for r in rows] + [[0.0] * 16, [math.nan] * 16, [1.0], [2.0], [], None]
    rows += [rows[0], rows[0], [2 * x for x in rows[5]], [None, *rows[0][1:]], [math.inf, *rows[0][1:]]]
    usable = {i: np.array(r) for i, r in enumerate(rows)
              if r and all(x is not None and math.isfinite(x) for x in r) and any(r)}

    def linked(a, b):
        x, y = usable[a], usable[b]
        return len(x) == len(y) and x @ y / math.sqrt((x @ x) * (y @ y)) >= 0.9

    groups = smallest_reachable(list(usable), linked)
    table = spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)],
                                  "vec_id long, embedding array<float>, n_links string")
    for row in vectors.near_vectors(table, tile_rows=32).collect():
        links = sum(linked(row.vec_id, b) for b in usable if b != row.vec_id) if row.vec_id in usable else 0
        group = groups.get(row.vec_id, row.vec_id)
        assert tuple(row) == (row.vec_id, links, group, group == row.vec_id)
    assert vectors.near_vectors(table.limit(0)).collect() == []


def test_tiles_hold_every_vector_once(spark):
    rng = np.random.default_rng(6)
    classes = spark.createDataFrame([(k, 1, v.tolist()) for k, v in enumerate(rng.normal(size=(200, 3)))],
                                    "node long, copies long, vec array<float>")
    tiles = vectors._tiles(classes, 200, 32).collect()
    assert len(tiles) >= 200 / 32
    assert sorted(n for t in tiles for n in np.frombuffer(t.nodes, np.int64)) == list(range(200))
