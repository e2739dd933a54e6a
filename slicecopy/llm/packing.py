"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into full pieces and a rest.  Only
piece lengths take part in the search, never texts or ids.  Pieces are dealt at
random into groups of bounded size, and each group is packed by *bin
completion*: open a sequence with the largest piece left, enumerate the fillings
of the space beside it that no other filling dominates, and close it with the
best.  A filling is dominated if a larger piece could replace one of its own.
The best-fit filling is the first incumbent, however many pieces it takes, and the
search for a better one ends when nothing is wasted or after a set number of
branches.  A group leaves at most a few sequences partly filled, so the total stays
within a hair of the tokens divided by the length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slicecopy.functions.ordering import materialize
from slicecopy.llm.bpe import encode_bytes

SEQUENCE_TOKENS = 4096
END_OF_TEXT = 1

#: Pieces packed together in one task.
GROUP_PIECES = 100_000

#: Branches tried for one sequence after its best-fit filling before the incumbent is taken.
BRANCHES = 200

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenise whole texts (NULL: empty), end each with the end-of-text id and cut those over ``capacity``.

    Returns ``doc_id, piece, start, length, ids_crc32``, one row per piece; the
    checksum covers the piece's little-endian unsigned 32-bit ids.
    """
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                rows = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encode_bytes(part.column(1).to_pylist(), path)):
                    ids += end
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        rows.append((doc_id, k, at // 4, len(own) // 4, zlib.crc32(own)))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECE_SCHEMA)


class Stock:
    """How many pieces of each length are left; bit n of ``present`` is set while length n has any."""

    def __init__(self, lengths: np.ndarray):
        self.left = np.bincount(lengths).tolist()
        self.present = sum(1 << n for n, count in enumerate(self.left) if count)

    def take(self, length: int) -> None:
        self.left[length] -= 1
        if not self.left[length]:
            self.present ^= 1 << length

    def put_back(self, length: int) -> None:
        self.left[length] += 1
        self.present |= 1 << length

    def largest(self, size: int) -> int:
        """The largest length of at most ``size`` that is left, or 0."""
        return max(0, (self.present & ((2 << size) - 1)).bit_length() - 1) if size > 0 else 0

    def smallest(self) -> int:
        return (self.present & -self.present).bit_length() - 1


def complete(stock: Stock, space: int, branches: int = BRANCHES) -> list[int]:
    """The lengths found to fill ``space`` with the least waste.

    Depth first from the largest fitting piece down, so the first filling is the
    best-fit one, which is always built to its end.  A smaller piece in place of
    a larger one is dominated unless it leaves room for another piece beside it.
    """
    best, waste, tried = None, space, 0
    chosen: list[int] = []
    room = limit = space
    while True:
        while (size := stock.largest(min(room, limit))) and (best is None or tried < branches):
            tried += best is not None
            stock.take(size)
            chosen.append(size)
            room -= size
            limit = size
        if best is None or room < waste:
            best, waste = chosen.copy(), room
        ended, size = not waste or tried >= branches, 0
        while chosen and (ended or not size):
            last = chosen.pop()
            stock.put_back(last)
            room += last
            limit = min(last - 1, room - stock.smallest())
            size = stock.largest(limit)
        if ended or not size:
            return best


def pack_lengths(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by bin completion."""
    order = np.argsort(lengths, kind="stable")
    counts = np.bincount(lengths, minlength=capacity + 1)
    following = (np.cumsum(counts) - counts).tolist()  # the next unplaced piece of each length, in ``order``
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    stock, number = Stock(lengths), 0
    while size := stock.largest(capacity):
        stock.take(size)
        filling = complete(stock, capacity - size)
        at = 0
        for length in [size, *filling]:
            row = order[following[length]]
            following[length] += 1
            sequence[row], offset[row] = number, at
            at += length
        for length in filling:
            stock.take(length)
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless places in sequences of at most ``capacity`` tokens.

    ``pieces`` needs a column ``length`` from 1 to ``capacity`` and keeps its
    other columns; it is stored first, because its size decides the number of
    groups.  Repeated rows are packed like any others.  An empty table gives an
    empty result.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    groups = max(1, -(-pieces.count() // group_pieces))
    schema = StructType(list(pieces.schema.fields)).add("sequence_id", "long").add("offset", "long")

    def packed(key: tuple[int], rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack_lengths(rows["length"].to_numpy(), capacity)
        return rows.drop(columns="_group").assign(sequence_id=sequence * groups + key[0], offset=offset)

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)).cast("int"))
    return dealt.groupBy("_group").applyInPandas(packed, schema)
