"""A Merkle manifest of a dataset: one tree for each source, and one over the sources' roots.

Nodes of a tree stand in a row, and every `FANOUT` neighbours have one parent. The first leaf
below a node carries the node's digest. At level k, siblings are therefore a multiple of
``FANOUT ** k`` rows away: `lag` and `lead` with fixed offsets fetch them, masked by a node's
slot among its siblings, and the first child hashes the parent.

A window handles `LEVELS` levels over blocks of ``FANOUT ** LEVELS`` leaves, so the largest
source is spread over many tasks. The blocks' digests are the leaves of the next step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.storage import stored

FANOUT = 3
LEVELS = 7
BLOCK = FANOUT ** LEVELS


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the concatenated texts."""
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row: each value with its UTF-8 byte count, ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts])


def _placed(leaves: DataFrame, *order: str) -> DataFrame:
    """Add ``pos``, each leaf's place in its tree from 0, and ``n``, the leaves of the tree.

    Range partitions are numbered in parallel. Only their sizes are added up tree by tree.
    """
    dealt = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("seq", F.monotonically_increasing_id()), "sorted-leaves")
    part = F.shiftright("seq", 33)  # the high bits number the partition
    sizes = dealt.groupBy("tree", part.alias("part")).agg(F.min("seq").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("tree", "part", F.sum("rows").over(tree).alias("n"),
                         (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return (dealt.withColumn("part", part).join(sizes, ["tree", "part"])
            .withColumn("pos", F.col("seq") + F.col("shift")).drop("seq", "part", "shift"))


def _climb(nodes: DataFrame) -> DataFrame:
    """Add ``block``, ``path`` and ``top`` to nodes ``(tree, pos, n, digest)`` after `LEVELS` levels.

    ``path`` lists, for each level below a tree's root, the digests to the left and to the
    right of the node's ancestor. ``top`` is the digest of the whole block.
    """
    rows = nodes.withColumn("block", F.floor(F.col("pos") / BLOCK)).withColumn("level0", F.col("digest"))
    here = Window.partitionBy("tree", "block").orderBy("pos")
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for level in range(LEVELS):
        step, own = FANOUT ** level, F.col(f"level{level}")
        slot = F.floor(F.col("pos") / step) % FANOUT
        first_leaf, unfinished = F.col("pos") % step == 0, F.col("n") > step

        def siblings(fetch, offsets, exists):
            return F.concat(*[F.coalesce(F.when(exists(k), fetch(own, k * step).over(here)), F.lit("")) for k in offsets])

        left = siblings(F.lag, range(FANOUT - 1, 0, -1), lambda k: slot >= k)
        right = siblings(F.lead, range(1, FANOUT), lambda k: (slot + k < FANOUT) & (F.col("pos") + k * step < F.col("n")))
        rows = rows.withColumn(f"beside{level}", F.when(first_leaf & unfinished, F.struct(left.alias("left"), right.alias("right"))))
        parent = F.when(unfinished, digest(own, F.col(f"beside{level}.right"))).otherwise(own)
        rows = rows.withColumn(f"level{level + 1}", F.when(F.col("pos") % (step * FANOUT) == 0, parent))
    # Rows follow the first leaf of their ancestor, which comes last before them at every level.
    path = [F.last(f"beside{level}", ignorenulls=True).over(so_far) for level in range(LEVELS)]
    return rows.select(*nodes.columns, "block", F.filter(F.array(*path), lambda s: s.isNotNull()).alias("path"),
                       F.last(f"level{LEVELS}", ignorenulls=True).over(so_far).alias("top"))


def _rooted(nodes: DataFrame) -> DataFrame:
    """Add the whole ``path`` to the root of its tree, and the ``root``, to nodes ``(tree, pos, n, digest)``."""
    rows = _climb(nodes)
    if (nodes.agg(F.max("n")).first()[0] or 0) <= BLOCK:
        return rows.withColumnRenamed("top", "root").drop("block")
    blocks = stored(rows.where(F.col("pos") % BLOCK == 0).select(
        "tree", F.col("block").alias("pos"), F.ceil(F.col("n") / BLOCK).alias("n"), F.col("top").alias("digest"),
        F.col("block").alias("upper")), "block-digests")
    above = _rooted(blocks).select("tree", F.col("upper").alias("block"), F.col("path").alias("rest"), "root")
    return (rows.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "rest"))
            .drop("rest", "top", "block"))


def manifest(rows: DataFrame, leaf: str, source: str, order: str) -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``proof``, its path of siblings to the root.

    ``leaf`` names the column of leaf digests. The leaves of each source ascend by ``order``,
    null first, and repeated values by their digests. Sources ascend by UTF-8 bytes; a null
    source comes first and is one of its own. A source with one leaf has it as its subroot.
    An empty table has no root. ``rows`` should be narrow, and its other columns pass through.
    """
    # A leading letter keeps a null source apart from an empty one, and before it.
    tree = F.coalesce(F.concat(F.lit("s"), F.col(source)), F.lit(""))
    leaves = rows.select(F.struct("*").alias("row"), tree.alias("tree"), F.col(order).alias("place"),
                         F.col(leaf).alias("digest"))
    trees = _rooted(_placed(leaves, "place", "digest"))
    subroots = stored(trees.where("pos = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("root").alias("digest")), "subroots")
    top = _rooted(_placed(subroots, "source")).select(
        F.col("source").alias("tree"), F.col("path").alias("rest"), F.col("root").alias("whole"))
    return trees.join(top, "tree").select(
        "row.*", F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("path", "rest").alias("proof"))


def proof_digest(proof: Column) -> Column:
    """One digest over all siblings of a proof, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to: the manifest's if nothing was changed."""
    return F.aggregate(proof, leaf, lambda below, s: digest(s["left"], below, s["right"]))
