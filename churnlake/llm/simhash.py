"""Near duplicates by SimHash, joined through tables of distances to reference fingerprints.

Each distinct fingerprint is measured against many reference fingerprints (pivots)
drawn from the data. Two fingerprints within ``max_bits`` of each other differ by at most
``max_bits`` in every such distance. So a pair is only looked at in the cell of a pivot
that is nearest to one of them, and only if its distances to that pivot and to the
`COORDINATES` pivots that every fingerprint carries in its table all pass this test. The
exact Hamming distance decides about the pairs that are left.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.components import connected_components, star_links
from churnlake.llm.storage import map_texts, stored

SEED = 42
WORDS_AT_ONCE = 1 << 16
PAIRS_AT_ONCE = 1 << 20
CELL_ROWS = 200_000
COORDINATES = 8
DENSE = 4  # coordinates compared for all pairs at once, before only survivors are looked at


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash: a bit is 1 if more than half of the shingles' XXH64 values have it."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, WORDS_AT_ONCE):
        part = words[start:start + WORDS_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id, fp)`` for every row, the fingerprint as a signed long."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = np.array([fingerprint(t, shingle_words) for t in rows["text"]], np.uint64)
            yield pd.DataFrame({"id": rows["id"], "fp": found.view(np.int64)})

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return map_texts(texts, run, "id long, fp long")


def _deal(pivots: np.ndarray, max_bits: int):
    """Send each fingerprint to its nearest pivot, and as a guest to those almost as near.

    Of two fingerprints within ``max_bits``, take the one nearer to its own nearest pivot:
    that pivot is at most ``max_bits`` farther from the other one than the other's nearest.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        step = max(1, PAIRS_AT_ONCE // len(pivots))
        for rows in batches:
            for start in range(0, len(rows), step):
                part = rows.iloc[start:start + step]
                far = np.bitwise_count(part["fp"].to_numpy().view(np.uint64)[:, None] ^ pivots[None, :])
                home = far.argmin(axis=1)
                row, cell = np.nonzero(far <= far.min(axis=1)[:, None] + np.uint8(max_bits))
                table = np.zeros((len(part), COORDINATES), np.uint8)
                table[:, :len(pivots)] = far[:, :COORDINATES]
                yield pd.DataFrame({
                    "cell": cell.astype(np.int32), "fp": part["fp"].to_numpy()[row],
                    "node": part["node"].to_numpy()[row], "far": far[row, cell].astype(np.int16),
                    "coordinates": table.view(np.int64)[row, 0], "home": home[row] == cell})

    return run


def close_pairs(a: pd.DataFrame, b: pd.DataFrame, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)`` of all pairs from ``a`` and ``b`` within ``max_bits`` of each other.

    Pairs go as soon as one coordinate differs by more; only survivors are compared in full.
    """
    one, two = (np.ascontiguousarray(np.ascontiguousarray(t["coordinates"].to_numpy()).view(np.uint8)
                                     .reshape(-1, COORDINATES).T) for t in (a, b))
    # Differences below -max_bits wrap round to large numbers.
    one, most = one + np.uint8(max_bits), np.uint8(2 * max_bits)
    near = one[0][:, None] - two[0] <= most
    for x, y in zip(one[1:DENSE], two[1:DENSE]):
        near &= x[:, None] - y <= most
    at = np.flatnonzero(near)
    i, j = at // len(b), at % len(b)
    close = (one[DENSE:, i] - two[DENSE:, j] <= most).all(axis=0)
    i, j = i[close], j[close]
    bits = np.bitwise_count(a["fp"].to_numpy()[i].view(np.uint64) ^ b["fp"].to_numpy()[j].view(np.uint64))
    return i[bits <= max_bits], j[bits <= max_bits]


def _link_cell(max_bits: int):
    def run(cell: pd.DataFrame) -> pd.DataFrame:
        own, guests = cell[cell["home"]], cell.sort_values("far")
        distance, node = guests["far"].to_numpy(), guests["node"].to_numpy()
        left, right = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for far, same in own.groupby("far"):
            lo, hi = np.searchsorted(distance, [far - max_bits, far + max_bits + 1])
            step = max(1, PAIRS_AT_ONCE // max(1, hi - lo))
            for start in range(0, len(same), step):
                mine = same.iloc[start:start + step]
                i, j = close_pairs(mine, guests.iloc[lo:hi], max_bits)
                left, right = star_links(np.concatenate([left, mine["node"].to_numpy()[i]]),
                                         np.concatenate([right, node[lo + j]]))
        return pd.DataFrame({"a": left, "b": right})

    return run


def _in_blocks(dealt: DataFrame, cell_rows: int) -> DataFrame:
    """Split every cell of more than ``cell_rows`` into blocks; ``low`` and ``high`` name each pair of blocks.

    A row goes to all pairs that its block takes part in, so any two rows of a cell still meet.
    """
    blocks = dealt.groupBy("cell").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    paired = dealt.join(blocks, "cell").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return paired.select(*dealt.columns, F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"))


def near_fingerprints(unique: DataFrame, max_bits: int, max_pivots: int = 1 << 16,
                      cell_rows: int = CELL_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes whose fingerprints differ in at most ``max_bits``.

    ``unique(fp, node)`` holds each fingerprint once. The number of pivots grows with the
    square root of the table, which keeps both the table of distances and the cells small;
    ``max_pivots`` bounds what is sent to every task and ``cell_rows`` what one task compares;
    neither changes what is found.
    """
    count = min(max_pivots, math.ceil(4 * math.sqrt(unique.count())))
    pivots = np.array([r.fp for r in unique.orderBy(F.xxhash64("fp"), "fp").limit(count).select("fp").collect()],
                      np.int64).view(np.uint64)
    if not len(pivots):
        return unique.select(F.col("node").alias("a"), F.col("node").alias("b"))
    dealt = stored(unique.mapInPandas(
        _deal(pivots, max_bits), "cell int, fp long, node long, far short, coordinates long, home boolean"), "pivot-cells")
    return (_in_blocks(dealt, cell_rows).groupBy("cell", "low", "high")
            .applyInPandas(_link_cell(max_bits), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component_id)`` for every row of ``docs``.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle is one shingle; null and blank texts have fingerprint zero
    and link like any other. ``component_id`` is the smallest id reachable through links.
    Equal fingerprints are compared once, whatever the size of their group. Other columns
    are ignored.
    """
    rows = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    unique = stored(rows.groupBy("fp").agg(F.min("id").alias("node")), "unique-fingerprints")
    groups = connected_components(near_fingerprints(unique, max_bits))
    named = unique.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return rows.join(named, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group of near duplicates."""
    groups = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    stays = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    return docs.join(stays, id_col, "left_semi")
