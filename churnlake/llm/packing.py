"""Packing of tokenised documents into as few fixed-length training sequences as possible.

Documents are dealt at random into groups of a bounded size, and each group is packed by
bin completion: around the largest document left, enumerate the undominated fillings of
the sequence, and follow the one with the least waste first. A branch ends when its waste
already exceeds what a better solution could afford. Best-fit packing gives the first
solution to beat; where it meets the lower bound, the search ends at its root.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.storage import map_texts, stored
from churnlake.llm.tokens import word_tokenizer

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 20_000
SEARCH_EFFORT = 200_000
PIECE_COLUMNS = "doc_id long, piece int, start long, length long, ids_crc32 long"


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest first, each into the fullest sequence that still has room."""
    open_at: list[list[list[int]]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence with r tokens of room exists
    packed = []
    for length in sorted(lengths, reverse=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            bin_ = open_at[room].pop()
            if not open_at[room]:
                rooms &= ~(1 << room)
        else:
            room, bin_ = capacity, []
            packed.append(bin_)
        bin_.append(length)
        open_at[room - length].append(bin_)
        rooms |= 1 << (room - length)
    return packed


def fillings(left: Counter, room: int, most_waste: int, effort: list[int]) -> Iterator[tuple[int, ...]]:
    """Undominated ways to fill ``room``, longest pieces first, that waste at most ``most_waste``.

    A filling is dominated, and left out, if another piece still fits or if one of its
    pieces can be swapped for a longer one that is left. Each piece tried takes one from
    ``effort``; the search ends when none is left.
    """
    sizes = sorted(length for length, n in left.items() if n and length <= room)

    def extend(chosen: tuple[int, ...], space: int, upto: int) -> Iterator[tuple[int, ...]]:
        fits = False
        for k in range(bisect_right(sizes, min(space, upto)) - 1, -1, -1):
            length = sizes[k]
            if chosen.count(length) < left[length]:
                fits = True
                effort[0] -= 1
                if effort[0] < 0:
                    return
                yield from extend((*chosen, length), space - length, length)
        if not fits and space <= most_waste and not any(
                x <= space or any(y < x <= y + space for y in set(chosen))
                for x in sizes if chosen.count(x) < left[x]):
            yield chosen

    yield from extend((), room, room)


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS, effort: int = SEARCH_EFFORT) -> list[list[int]]:
    """Sequences as lists of lengths. ``effort`` bounds the search; then the best one found stays."""
    best = best_fit(lengths, capacity)
    total = sum(lengths)
    fewest = math.ceil(total / capacity)
    left, chosen, waste, effort_left = Counter(lengths), [], 0, [effort]

    def options() -> Iterator[tuple[int, ...]]:
        largest = max(length for length, n in left.items() if n)
        left[largest] -= 1
        most = (len(best) - 1) * capacity - total - waste
        found = [(largest, *f) for f in fillings(left, capacity - largest, most, effort_left)]
        left[largest] += 1
        return iter(sorted(found, key=sum, reverse=True))

    branches = [options()] if len(best) > fewest else []
    while branches:
        filling = next(branches[-1], None)
        if filling is None or waste + capacity - sum(filling) > (len(best) - 1) * capacity - total:
            branches.pop()
            if chosen:
                undone = chosen.pop()
                left.update(undone)
                waste -= capacity - sum(undone)
            continue
        left.subtract(filling)
        chosen.append(filling)
        waste += capacity - sum(filling)
        if any(left.values()):
            branches.append(options())
            continue
        best = [list(f) for f in chosen]
        if len(best) == fewest:
            break
        left.update(chosen.pop())
        waste -= capacity - sum(filling)
    return best


def token_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids and an end id, cut only where they exceed a sequence.

    Gives ``doc_id, piece, start, length, ids_crc32``; a null text is an empty document.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = word_tokenizer(tokenizer_path), END_ID.to_bytes(4, "little")
        for docs_ in batches:
            rows = []
            for doc, text in zip(docs_["doc_id"], docs_["text"]):
                ids = encoder.ids(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(texts, run, PIECE_COLUMNS)


def _pack_group(capacity: int):
    def run(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        starts = {length: int(at) for at, length in reversed(list(enumerate(pieces["length"])))}
        sequence, offset = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        for number, lengths in enumerate(pack(pieces["length"].tolist(), capacity)):
            at = 0
            for length in lengths:
                row = starts[length]
                starts[length] += 1
                sequence[row], offset[row] = number, at
                at += length
        first = int(pieces["part"].iloc[0]) << 32
        return pieces.drop(columns="part").assign(sequence_id=first + sequence, offset=offset)

    return run


def packed_sequences(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """The pieces of all documents with the sequence and the place in it that each gets.

    Adds ``sequence_id`` and ``offset`` to the columns of `token_pieces`. Documents that
    repeat are packed like any others; an empty table gives no rows. Each group of about
    ``group_pieces`` pieces can leave one sequence part-filled.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, id_col, text_col, capacity), "pieces")
    groups = max(1, round(pieces.count() / group_pieces))
    return (pieces.withColumn("part", F.floor(F.rand(7) * groups).cast("int")).groupBy("part")
            .applyInPandas(_pack_group(capacity), PIECE_COLUMNS + ", sequence_id long, offset long"))
