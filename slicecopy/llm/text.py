"""Words, word hashes and byte contexts of whole text columns, as numpy arrays.

Texts arrive in Arrow batches: one buffer of UTF-8 bytes and the offsets of the
texts in it.  The helpers below work on that buffer directly, a bounded slice at
a time, so a task's memory depends neither on the batch nor on the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handled at once.  A longer text is still taken whole.
SLICE_BYTES = 1 << 20

#: Distinct values counted in memory by one task before they are passed on.
HELD_VALUES = 2_000_000

#: Lower-cases A-Z and leaves every other byte.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Class of each byte; a word is a run of bytes of one class, and class 0 stands between words.
#: Here all but blanks and the controls from tab to carriage return make words.
BETWEEN_BLANKS = np.where(np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)]), 0, 1).astype(np.uint8)

#: Here letters and digits (and all beyond ASCII) make words, and so does punctuation.
LETTERS_OR_MARKS = np.array(
    [0 if b <= 0x20 or b == 0x7F else 1 if b >= 0x80 or chr(b).isalnum() else 2 for b in range(256)], np.uint8
)

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


class Texts(NamedTuple):
    """Neighbouring texts: their bytes, and where each begins (one entry more than texts)."""

    first: int
    data: np.ndarray
    starts: np.ndarray


class Words(NamedTuple):
    """Hashes of all words of some texts in order, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray


def slices(column: pa.Array, lower: bool = True) -> Iterator[Texts]:
    """A string column in slices of whole texts; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2] or b""
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        part = memoryview(data)[offsets[first] : offsets[last]].tobytes()
        yield Texts(first, np.frombuffer(part.translate(LOWER) if lower else part, np.uint8), offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that any of their bits can serve as a bucket number."""
    x = x.astype(np.uint64, copy=False)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_known: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    if len(_known.get(base, ())) < n:
        _known[base] = _powers(base, max(n, SLICE_BYTES + 1))
    return _known[base][:n]


def words(texts: Texts, classes: np.ndarray = BETWEEN_BLANKS) -> Words:
    """Hash every word: a run of bytes of one class within one text.

    The hash is a polynomial over the word's bytes modulo 2**64, taken as a
    difference of running sums, then mixed.
    """
    data, n = texts.data, len(texts.data)
    kind = np.zeros(n + 1, np.uint8)
    kind[:n] = classes[data]
    new = np.ones(n + 1, bool)
    new[1:] = kind[1:] != kind[:-1]
    new[texts.starts] = True
    runs = np.flatnonzero(new)
    is_word = kind[runs] > 0
    begins, ends = runs[is_word], runs[1:][is_word[:-1]]
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_ODD, n), out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * powers(_INVERSE, n + 1)[begins] + (ends - begins).astype(np.uint64))
    return Words(hashes, np.searchsorted(begins, texts.starts))


def owners(starts: np.ndarray) -> np.ndarray:
    """For each item, the number of the text it belongs to."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def windows(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and each run's text.

    A text with fewer words gives one run of all it has; one without words gives none.
    """
    lengths = np.diff(found.starts)
    last = np.minimum(lengths, size)  # words in a run
    runs = np.where(lengths > 0, lengths - last + 1, 0)
    text = np.repeat(np.arange(len(runs)), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + found.starts[:-1][text]
    out = np.zeros(len(text), np.uint64)
    for k in range(size):
        short = k >= last[text]
        word = found.hashes[np.where(short, at, at + k)]
        out = np.where(short, out, (out * np.uint64(_ODD)) + word)
    return mix(out + last[text].astype(np.uint64)), text


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum the values of each text; 0 for a text without any."""
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return total[starts[1:]] - total[starts[:-1]]


def with_columns(df: DataFrame, made: Callable[[pa.RecordBatch], list[pa.Array]], types: dict[str, str]) -> DataFrame:
    """``df`` with columns computed from each Arrow batch; a column of the same name is replaced."""
    kept = df.drop(*types)
    names = [*kept.columns, *types]
    added = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in types.items()))
    schema = StructType(kept.schema.fields + added.fields)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [batch.column(i) for i, c in enumerate(batch.schema.names) if c not in types]
            yield pa.RecordBatch.from_arrays([*rest, *made(batch)], names)

    return df.mapInArrow(add, schema)


def tally(docs: DataFrame, values: Callable[[Texts], np.ndarray], name: str, lower: bool = True) -> DataFrame:
    """``name, n``: each distinct value that ``values`` finds in slices of ``text``, and how often."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        found, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return found, np.bincount(at, np.concatenate([p[1] for p in parts]), len(found)).astype(np.int64)

    def rows(found: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(n)], [name, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch.column(0), lower):
                held.append(np.unique(values(part), return_counts=True))
                size += len(held[-1][0])
                if size > HELD_VALUES:
                    held = [merged(held)]
                    size = len(held[0][0])
                    if size > HELD_VALUES // 2:
                        yield rows(*held[0])
                        held, size = [], 0
        if held:
            yield rows(*merged(held))

    return docs.select("text").mapInArrow(count, f"{name} long, n long").groupBy(name).agg(F.sum("n").alias("n"))


def split_remainder(doc_id: Column, parts: int) -> Column:
    """CRC-32 of the id written as text, modulo ``parts``; a NULL id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def bounded_sample(labelled: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` rows, chosen by the hash of ``doc_id``: the same ones on every run."""
    return labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
