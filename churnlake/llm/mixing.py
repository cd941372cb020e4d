"""Mixing of document sources to target weights by weighted fair queueing.

Each source queues its documents in shuffled order, as often as they may repeat. A
document's virtual finish time is the number of words its source has served by then,
divided by the source's target. Sorted by that time, all sources advance together, and the
mix ends where it reaches its total budget. That alone decides how much of each source it
takes. Documents queue in packets of `PACKET_WORDS`, or a long one would hold up its source.
A packet also ends where its source reaches its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.llm.storage import stored

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
SLICE_ROWS = 2_000
PACKET_WORDS = 100


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """Add ``source_no`` and ``target`` to ``(source, source_size, n_docs)``, one row per source.

    Weights repeat over the sources in code-point order, null last. A target stops at
    ``max_repeats`` times its source's size; what that frees is shared by weight among the
    others. With sources sorted by how soon they stop, the level that all others reach is
    the highest one at which everyone before has stopped.
    """
    everyone = Window.partitionBy()
    in_order = everyone.orderBy(F.col("source").asc_nulls_last())
    by_limit = everyone.orderBy(F.col("cap") / F.col("weight"), "source_no")
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    budget = F.sum("source_size").over(everyone) * F.lit(float(share))
    return (sizes.withColumn("source_no", F.row_number().over(in_order))
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               F.pmod(F.col("source_no") - 1, F.lit(len(weights))) + 1))
            .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
            .withColumn("level", (budget - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
                        / F.sum("weight").over(onwards))
            .withColumn("target", F.least("cap", F.max("level").over(everyone) * F.col("weight")))
            .select("source", "source_no", "source_size", "n_docs", "target"))


def _running(rows: DataFrame, keys: list[str], slice_col: str, order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over all earlier rows of the same ``keys``.

    Sums per slice come first, so that only one slice at a time has to be in order.
    """
    sums = rows.groupBy(*keys, slice_col).agg(F.sum(value).alias("_sum"))
    ahead = Window.partitionBy(*keys).orderBy(slice_col).rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select(*keys, slice_col, F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_ahead"))
    inside = Window.partitionBy(*keys, slice_col).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(sums, [*keys, slice_col])
            .withColumn("before", F.col("_ahead") + F.coalesce(F.sum(value).over(inside), F.lit(0)))
            .drop("_ahead"))


def first_words(queue: DataFrame, budget: int, order: list[str]) -> DataFrame:
    """The rows of ``queue`` up to ``budget`` words in all, in ``order``; the last is cut to fit.

    Range partitions are sorted by the order's first column on. Their sums tell in which one
    the budget ends, and only that one is looked at row by row.
    """
    parts = stored(queue.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "queue")
    left, last = budget, None
    for r in parts.groupBy("part").agg(F.sum("words").alias("words")).orderBy("part").collect():
        if r.words >= left:
            last = r.part
            break
        left -= r.words
    if last is None:
        return parts.drop("part")
    before = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    cut = (parts.where(F.col("part") == last)
           .withColumn("left", F.lit(left) - F.coalesce(F.sum("words").over(before), F.lit(0)))
           .withColumn("words", F.least("words", "left")).where("words > 0").drop("left"))
    return parts.where(F.col("part") < last).unionByName(cut).drop("part")


def mixture(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
            weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, max_repeats: int = MAX_REPEATS,
            seed: int = 1) -> DataFrame:
    """``(id, size, source_size, target, taken)`` for every row of ``docs``, sizes in words.

    ``taken`` counts the words that the mix takes, repeats included. Null and empty texts
    have size and ``taken`` 0, and a null source is a source of its own. The order depends on
    ids and ``seed`` alone, so reruns agree.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                              word_count(F.col(text_col)).alias("size"))
                  .withColumn("row", F.monotonically_increasing_id()), "word-counts")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = stored(source_targets(sizes, weights, share, max_repeats), "targets")
    rows = (rows.join(targets, rows["source"].eqNullSafe(targets["source"])).drop("source")
            .withColumn("place", F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 1) / F.lit(2.0 ** 63))
            .withColumn("slice", F.floor(F.col("place") * F.ceil(F.col("n_docs") / SLICE_ROWS))))
    packets = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(PACKET_WORDS).cast("long"))
    queue = (_running(rows.where("size > 0"), ["source_no"], "slice", ["place", "id", "row"], "size")
             .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
             .withColumn("skip", F.explode(packets))
             .withColumn("words", F.least(F.lit(PACKET_WORDS), F.col("size") - F.col("skip")))
             .withColumn("start", F.col("before") + F.col("turn") * F.col("source_size") + F.col("skip"))
             .withColumn("due", F.greatest(F.lit(0), F.least("words", F.ceil("target") - F.col("start"))))
             .withColumn("packet", F.explode(F.array(
                 F.struct(F.col("due").alias("words"), (F.col("start") + F.col("due")).alias("served")),
                 F.struct((F.col("words") - F.col("due")).alias("words"), (F.col("start") + F.col("words")).alias("served")))))
             .where("packet.words > 0")
             .select("row", "source_no", "packet.*", (F.col("packet.served") / F.col("target")).alias("finish")))
    budget = targets.agg(F.round(F.sum("target")).cast("long")).first()[0] or 0
    taken = (first_words(queue, budget, ["finish", "source_no", "served"])
             .groupBy("row").agg(F.sum("words").alias("taken")))
    return rows.join(taken, "row", "left").select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source", **how) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, rounded to whole documents.

    Rows that share an id are all taken equally often; null is an id like any other. Columns
    of any name pass through.
    """
    plan = mixture(docs, id_col, text_col, source_col, **how)
    times = F.round(F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).cast("int")
    copies = plan.groupBy(F.col(id_col).alias("taken_id")).agg(times.alias("copies")).where("copies > 0")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"))
    return (rows.join(copies, F.col("id").eqNullSafe(F.col("taken_id")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
