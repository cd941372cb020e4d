"""Sharding by extendible hashing.

Rows belong to the shard whose bits their hash begins with. A shard that exceeds its byte
limit splits on one more bit; all others stay as they are. Shards therefore differ in
depth, and new data only ever splits the shards that overflow.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.storage import stored

SHARD_BYTES = 64 << 20
HASH_BITS = 63
SPARE_BITS = 4


def _directory(cells: DataFrame, low: int, high: int, limit: int) -> DataFrame:
    """``(cell, depth, shard_bytes)``: where the ``high`` bits of ``cell`` lead; no row if still too large.

    Every depth from ``low`` to ``high`` gets its sums from the cells, not from the rows.
    The shard is at the first depth that fits.
    """
    levels = cells.withColumn("depth", F.explode(F.sequence(F.lit(low), F.lit(high)))).withColumn(
        "prefix", F.expr(f"shiftrightunsigned(cell, {high} - depth)"))
    sums = levels.groupBy("depth", "prefix").agg(F.sum("bytes").alias("shard_bytes"), F.sum("n").alias("rows"))
    fitting = sums.where((F.col("shard_bytes") <= limit) | (F.col("rows") == 1) | (F.col("depth") == HASH_BITS))
    first = levels.join(fitting, ["depth", "prefix"]).groupBy("cell").agg(
        F.min(F.struct("depth", "shard_bytes")).alias("first"))
    return first.select("cell", "first.*")


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  max_bytes: int = SHARD_BYTES) -> DataFrame:
    """``(id, bytes, shard, depth, shard_bytes)`` for every row of ``docs``.

    ``shard`` is the string of leading hash bits, empty if one shard holds everything. No
    shard exceeds ``max_bytes`` of UTF-8 text unless it is a single row that does so by
    itself. Null texts have 0 bytes. Rows that repeat an id are numbered and hashed with
    their number, so even copies of one row can be split.
    """
    items = (docs.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).alias("bytes"))
             .groupBy("id", "bytes").count()
             .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("count"))))
             .select("id", "bytes", F.shiftrightunsigned(F.xxhash64("id", "bytes", "copy"), 1).alias("hash")))
    waiting, placed = stored(items, "shard-items"), []
    total = waiting.agg(F.sum("bytes")).first()[0] or 0
    low, high = 0, min(HASH_BITS, max(1, math.ceil(math.log2(max(1, total / max_bytes)))) + SPARE_BITS)
    while True:
        waiting = waiting.withColumn("cell", F.shiftrightunsigned("hash", HASH_BITS - high))
        cells = waiting.groupBy("cell").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("n"))
        found = stored(waiting.join(_directory(cells, low, high, max_bytes), "cell", "left"), "shards")
        placed.append(found.where("depth is not null").withColumn("shard", F.when(F.col("depth") == 0, "").otherwise(
            F.expr(f"lpad(bin(shiftrightunsigned(cell, {high} - depth)), depth, '0')"))))
        waiting = found.where("depth is null").select("id", "bytes", "hash")
        if waiting.isEmpty():
            break
        low, high = high + 1, min(HASH_BITS, high + 1 + SPARE_BITS)
    result = placed[0]
    for more in placed[1:]:
        result = result.unionByName(more)
    return result.select(F.col("id").alias(id_col), F.col("bytes").cast("long").alias("bytes"),
                         "shard", "depth", "shard_bytes")
