"""The Merkle manifest against trees built node by node, over small rows made up here."""

import hashlib

import pytest
from pyspark.sql import functions as F

from churnlake.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root over ``nodes``, and each node's siblings (left, right) at every level."""
    proofs, level = [[] for _ in nodes], [(d, [i]) for i, d in enumerate(nodes)]
    while len(level) > 1:
        runs = [level[i:i + 3] for i in range(0, len(level), 3)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    proofs[i].append(("".join(d for d, _ in run[:k]), "".join(d for d, _ in run[k + 1:])))
        level = [(digest(*(d for d, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return level[0][0], proofs


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 4, "": 2, "é": 9, "z": 28, "A": 1}, {"hot": 5000, "b": 2187, "c": 2188}])
def test_manifest_equals_plain_trees(spark, sizes):
    rows = [(s, i * 7 % n if n != 28 else 5, digest(str(s), str(i)), "x") for s, n in sizes.items() for i in range(n)]
    table = spark.createDataFrame(rows, "source string, id long, leaf string, path string").repartition(5)
    found = {r.leaf: r for r in merkle.manifest(table, "leaf", "source", "id").withColumn(
        "again", merkle.folded(F.col("leaf"), F.col("proof"))).collect()}
    assert len(found) == len(rows)
    sources = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        leaves = [leaf for _, leaf in sorted((i, leaf) for t, i, leaf, _ in rows if t == s)]
        trees[s] = (leaves, *plain_tree(leaves))
    root, tops = plain_tree([trees[s][1] for s in sources])
    for s, top in zip(sources, tops):
        leaves, subroot, proofs = trees[s]
        for leaf, proof in zip(leaves, proofs):
            r = found[leaf]
            assert (r.source, r.subroot, r.root, r.again, r.path) == (s, subroot, root, root, "x")
            assert [tuple(p) for p in r.proof] == proof + top


def test_leaf_digests_tell_null_from_text(spark):
    rows = spark.createDataFrame([(1, None), (1, "-"), (1, ""), (1, "é"), (None, "é")], "a long, b string")
    found = [r[0] for r in rows.select(merkle.leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [digest(t) for t in ("1:1-", "1:11:-", "1:10:", "1:12:é", "-2:é")]


def test_changes_break_the_proof(spark):
    table = spark.createDataFrame([("s", i, digest(str(i))) for i in range(5)], "source string, id long, leaf string")
    rows = merkle.manifest(table, "leaf", "source", "id")
    changed = merkle.folded(F.when(F.col("id") == 3, F.lit("other")).otherwise(F.col("leaf")), F.col("proof"))
    assert {r.id: r.same for r in rows.select("id", (changed == F.col("root")).alias("same")).collect()} == {
        0: True, 1: True, 2: True, 3: False, 4: True}
    assert merkle.manifest(table.limit(0), "leaf", "source", "id").collect() == []
