"""Exact duplicates by progressive refinement: length, then a prefix's hash, then the full hash."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.llm.storage import stored

PREFIX_CHARS = 256
FILTER_BITS = 1 << 25


def normalised(text: Column) -> Column:
    """The text with only A-Z lower-cased; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _bit(size: Column, head: Column) -> Column:
    return F.pmod(F.xxhash64(size, head), F.lit(FILTER_BITS))


def recurring_heads(texts: DataFrame) -> DataFrame:
    """A bitmap of the (length, prefix hash) pairs that several rows of ``texts`` share.

    It has `FILTER_BITS` bits in rows of 4 KB, so it never exceeds 4 MB. Pairs that only
    share a bit with a recurring pair pass too, which costs a needless full hash and no more.
    """
    keys = stored(texts.groupBy("size", "head").agg(F.count("*").alias("n")), "text-keys")
    sizes = keys.groupBy("size").agg(F.sum("n").alias("same")).where("same > 1").select("size")
    bit = _bit(F.col("size"), F.col("head"))
    return (keys.join(sizes, "size", "left_semi").where("n > 1")
            .groupBy(F.bitmap_bucket_number(bit).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")))


def refined(rows: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Add ``sha`` to ``rows``: the full hash of ``text`` where its length and prefix hash recur, else null.

    Lengths are compared first, then hashes of the first `prefix_chars` characters. Only
    what survives both is hashed in full. Texts are never shuffled.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    keyed = rows.withColumns({"size": F.octet_length(text),
                              "head": F.xxhash64(normalised(F.substring(text, 1, prefix_chars)))})
    bits = F.broadcast(stored(recurring_heads(keyed.select("size", "head")), "recurring-heads"))
    bit = _bit(F.col("size"), F.col("head"))
    place = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    seen = F.getbit(byte, (place % 8).cast("int")) == 1
    return (keyed.withColumn("part", F.bitmap_bucket_number(bit)).join(bits, "part", "left")
            .select(*rows.columns, F.when(seen, F.sha2(normalised(text), 256)).alias("sha")))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal when they agree after lower-casing A-Z; null counts as the empty
    text. ``keep_id`` is the largest id of the group. Rows that repeat both id and text all
    carry ``kept``; `drop_exact_duplicates` leaves one of them. Other columns of ``docs`` are
    ignored. Groups are counted before they are shuffled, so a text that makes up a third of
    the table is no burden for one task.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    groups = stored(refined(rows).where("sha is not null").groupBy("sha")
                    .agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "repeated-texts")
    return rows.select("id", F.sha2(normalised(F.col("text")), 256).alias("sha")).join(groups, "sha", "left").select(
        F.col("id").alias(id_col), F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep_id") == F.col("id"), F.lit(True)).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without exact copies; of equal texts the row with the largest id stays.

    Decisions are made on ids and hashes alone. Whole rows move once at most, to leave out
    what was decided against. Null ids lose to all others. Of rows that repeat both id and
    text one stays. Columns of any name pass through.
    """
    rows = refined(docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    hashes = stored(rows.where("sha is not null").groupBy("sha", "id").agg(F.count("*").alias("n")), "text-hashes")
    # Stored, so that the join may split a text that a third of all rows share.
    groups = stored(hashes.groupBy("sha").agg(F.max("id").alias("keep_id"), F.sum("n").alias("group_size"))
                    .where("group_size > 1"), "repeated-texts")
    decided = stored(hashes.join(groups, "sha").select(
        F.col("sha").alias("text_sha"), F.col("id").alias("text_id"),
        F.col("id").eqNullSafe(F.col("keep_id")).alias("stays"), "n"), "decided-texts")
    same = (F.col("sha") == F.col("text_sha")) & F.col("id").eqNullSafe(F.col("text_id"))
    left = rows.join(decided.where("not stays or n > 1"), same, "left_anti").select("row.*")
    repeated = decided.where("stays and n > 1")
    if repeated.isEmpty():
        return left
    return left.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(["sha", "id"]).select("row.*"))
