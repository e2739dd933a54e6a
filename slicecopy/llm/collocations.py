"""Phrases of two and three words that occur together more often than apart.

A phrase can only be frequent if its parts are, so most phrases of a corpus need
no count at all.  Which ones do is found from a sample (Toivonen's method):

1. Words and pairs that are frequent in a sample are proposed.
2. One pass over all texts counts every word, every pair of proposed words and
   every triple of proposed pairs.  Those that the sample didn't show as frequent
   are the proposal's negative border.
3. If the counts show a frequent word or pair outside the proposal, phrases with
   it may be missing.  A further pass counts just these, until none is left.

Counts are exact: texts themselves are counted, and each phrase in one pass only.
Proposals travel as bitmaps of hashes of a fixed size.  A clash of hashes adds a
phrase to be counted and never loses one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicecopy.functions.joins import join_small
from slicecopy.functions.ordering import number_rows
from slicecopy.llm.graph import stored
from slicecopy.llm.text import Texts, mix, slices, words

#: Bits of a proposal: 8 MB, whatever the corpus.
PROPOSAL_BITS = 1 << 26

#: Share of the texts in the sample, and occurrences there that make a proposal.
SAMPLE_PERCENT = 10
SAMPLE_COUNT = 4

#: Bytes that end a piece (2) or a word (0) of text; all others make words.
_KINDS = np.ones(256, np.uint8)
_KINDS[[0x20, 0x09]] = 0
_KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2

#: Every byte makes words, so that a row of a column of words is one word.
_ANY = np.ones(256, np.uint8)

#: Rows handled at once, and stretches of bytes copied at once.
ROWS = 1000
STRETCHES = 1 << 15

COUNTED = "lang string, size int, phrase string, n long"


class Proposal(NamedTuple):
    """Bitmaps of the hashes of words and of pairs that may be frequent; none: all may be."""

    words: np.ndarray | None
    pairs: np.ndarray | None


class Found(NamedTuple):
    """The words of some texts: where their bytes lie, their codes, and the piece each is in."""

    data: np.ndarray
    begins: np.ndarray
    ends: np.ndarray
    code: np.ndarray
    piece: np.ndarray
    hashes: np.ndarray


def has(bits: np.ndarray | None, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes are in a bitmap."""
    if bits is None:
        return np.ones(len(hashes), bool)
    at = hashes % np.uint64(PROPOSAL_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def word_hashes(column: pa.Array, lang: str) -> np.ndarray:
    """A hash of each word of a language; the column has one word a row."""
    # the language goes first, with a space so that it is not empty
    rows = pa.concat_arrays([pa.array([lang + " "], pa.large_string()), column.cast(pa.large_string())])
    found = np.concatenate([words(part, _ANY).hashes for part in slices(rows, lower=False)])
    return mix(found[1:] ^ mix(found[:1]))


def pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(0x9E3779B97F4A7C15) + second)


def strings(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given stretches of bytes as a string column."""
    lengths = ends - begins
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    out = np.empty(offsets[-1], np.uint8)
    # Some at a time: the places of all bytes would take eight times their room.
    for k in range(0, len(lengths), STRETCHES):
        part = slice(k, k + STRETCHES)
        first = offsets[k]
        last = offsets[min(k + STRETCHES, len(lengths))]
        at = np.repeat(begins[part] - (offsets[:-1][part] - first), lengths[part])
        at += np.arange(last - first)
        out[first:last] = data[at]
    return pa.LargeStringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(out))


def find_words(texts: Texts, lang: str) -> Found:
    """Words between blanks; neighbours within a piece end up with one space between them."""
    kinds = _KINDS[texts.data]
    blank = kinds == 0
    used = np.ones(len(blank), bool)
    used[1:] = ~(blank[1:] & blank[:-1])
    place = np.zeros(len(used) + 1, np.int64)
    np.cumsum(used, out=place[1:])
    data, kinds, starts = texts.data[used], kinds[used], place[texts.starts]
    data = np.where(kinds == 0, np.uint8(0x20), data)

    n = len(data)
    new = np.ones(n + 1, bool)
    new[1:n] = kinds[1:] != kinds[:-1]
    new[starts] = True
    runs = np.flatnonzero(new)
    is_word = kinds[runs[:-1]] == 1
    begins, ends = runs[:-1][is_word], runs[1:][is_word]
    edges = np.zeros(n + 1, np.int64)
    edges[:n] = kinds == 2
    np.add.at(edges, starts, 1)
    coded = strings(data, begins, ends).dictionary_encode()
    code = coded.indices.to_numpy().astype(np.int64)
    hashes = word_hashes(coded.dictionary, lang)[code] if len(code) else np.zeros(0, np.uint64)
    return Found(data, begins, ends, code, np.cumsum(edges)[begins], hashes)


def count_some(texts: Texts, lang: str, now: Proposal, before: list[Proposal], all_words: bool) -> Iterator[pa.RecordBatch]:
    """Occurrences of the phrases that ``now`` asks for and no proposal ``before`` did."""
    found = find_words(texts, lang)
    if not len(found.code):
        return
    if all_words:
        _, first, n = np.unique(found.code, return_index=True, return_counts=True)
        yield _counts(lang, 1, strings(found.data, found.begins[first], found.ends[first]), n)
        yield _counts(lang, 0, pa.array([""], pa.large_string()), np.array([len(found.code)]))

    beside = found.piece[1:] == found.piece[:-1]
    pairs = pair_hashes(found.hashes[:-1], found.hashes[1:])
    code = (found.code[:-1] << 32) | found.code[1:]

    def wanted(proposal: Proposal) -> tuple[np.ndarray, np.ndarray]:
        word, pair = has(proposal.words, found.hashes), has(proposal.pairs, pairs)
        return word[:-1] & word[1:], pair[:-1] & pair[1:]

    asked = wanted(now)
    for proposal in before:
        asked = [a & ~b for a, b in zip(asked, wanted(proposal))]
    two = np.flatnonzero(asked[0] & beside)
    yield _phrases(found, lang, 2, two, code[two])
    if now.pairs is not None:
        three = np.flatnonzero(asked[1] & beside[:-1] & beside[1:])
        _, of_pair = np.unique(code[three], return_inverse=True)
        yield _phrases(found, lang, 3, three, (of_pair << 32) | found.code[three + 2])


def _phrases(found: Found, lang: str, size: int, at: np.ndarray, code: np.ndarray) -> pa.RecordBatch:
    """Counts of the phrases of ``size`` words that begin at the given words; equal codes are equal phrases."""
    _, first, n = np.unique(code, return_index=True, return_counts=True)
    at = at[first]
    return _counts(lang, size, strings(found.data, found.begins[at], found.ends[at + size - 1]), n)


def _counts(lang: str, size: int, phrases: pa.Array, n: np.ndarray) -> pa.RecordBatch:
    rows = len(phrases)
    columns = [pa.array([lang] * rows, pa.string()), pa.array(np.full(rows, size, np.int32)), phrases.cast(pa.string()), pa.array(n.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["lang", "size", "phrase", "n"])


def share(docs: DataFrame, proposal: Proposal) -> Broadcast:
    """A proposal for all tasks, packed: bitmaps of small corpora are nearly empty."""
    return docs.sparkSession.sparkContext.broadcast([None if bits is None else zlib.compress(bits, 1) for bits in proposal])


def unpack(shared: Broadcast) -> Proposal:
    return Proposal(*[None if bits is None else np.frombuffer(zlib.decompress(bits), np.uint8) for bits in shared.value])


def count_phrases(docs: DataFrame, asked: Broadcast, earlier: list[Broadcast], least: int, all_words: bool) -> DataFrame:
    """``lang, size, phrase, n`` of phrases with at least ``least`` occurrences; size 0 has all words' number."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, before = unpack(asked), [unpack(b) for b in earlier]
        for whole in batches:
            for first in range(0, len(whole), ROWS):
                langs, texts = whole.slice(first, ROWS).columns
                for lang in pc.unique(langs).to_pylist():
                    for part in slices(texts.filter(pc.equal(langs, lang))):
                        yield from count_some(part, lang, now, before, all_words)

    counted = docs.mapInArrow(count, COUNTED).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return stored(counted.where((F.col("n") >= least) | (F.col("size") == 0)))


def bitmap(phrases: DataFrame, size: int) -> np.ndarray:
    """The hashes of all ``phrases`` (``lang``, ``phrase``) of ``size`` words as one bitmap."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            for lang in pc.unique(langs).to_pylist():
                parts = pc.split_pattern(batch.column(1).filter(pc.equal(langs, lang)), " ")
                hashes = word_hashes(parts.flatten(), lang).reshape(-1, size)
                of = hashes[:, 0] if size == 1 else pair_hashes(hashes[:, 0], hashes[:, 1])
                yield pa.RecordBatch.from_arrays([pa.array((of % np.uint64(PROPOSAL_BITS)).astype(np.int64) + 1)], ["at"])

    at = phrases.where(F.col("size") == size).select("lang", "phrase").mapInArrow(places, "at long")
    # Spark numbers bits from 1, in blocks of 4 KB: at most 4,096 rows of a fixed size.
    blocks = at.groupBy(F.bitmap_bucket_number("at").alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
    out = np.zeros(PROPOSAL_BITS // 8, np.uint8)
    for block, bits in blocks.collect():
        out[(block - 1) * len(bits) : block * len(bits)] = np.frombuffer(bits, np.uint8)
    return out


def frequent_phrases(docs: DataFrame, least: int = 10) -> DataFrame:
    """``lang, size, phrase, n``: all phrases of one to three words with at least ``least`` occurrences.

    ``size`` 0 has the number of all words of each ``lang``.
    """
    everything = share(docs, Proposal(None, None))
    sample = count_phrases(docs.sample(SAMPLE_PERCENT / 100, seed=1), everything, [], SAMPLE_COUNT, all_words=True)
    now, before, shared, counted = Proposal(bitmap(sample, 1), bitmap(sample, 2)), [], [], []
    while True:
        asked = share(docs, now)
        counted.append(count_phrases(docs, asked, shared, least, all_words=not shared))
        before.append(now)
        shared = [*shared, asked]
        frequent = reduce(DataFrame.unionAll, counted)
        now = Proposal(bitmap(frequent, 1), bitmap(frequent, 2))
        # Closed once a single pass asked for phrases of all that is frequent.
        if all(any(not np.any(new & ~old[k]) for old in before) for k, new in enumerate(now)):
            return frequent


def score_cuts(frequent: DataFrame) -> DataFrame:
    """``lang, phrase, size, a, k, l, r, score`` of each phrase of several words, cut where it holds together least.

    ``score`` is a million times ``a * a / (l * r)``, rounded down, for a phrase
    with ``a`` occurrences whose parts have ``l`` and ``r``.
    """
    first, rest = F.substring_index("phrase", " ", 1), F.substring_index("phrase", " ", -1)
    cuts = F.when(F.col("size") == 2, F.array(F.struct(F.lit(1).alias("k"), first.alias("left"), rest.alias("right")))).otherwise(
        F.array(
            F.struct(F.lit(1).alias("k"), first.alias("left"), F.expr("substring(phrase, length(substring_index(phrase, ' ', 1)) + 2)").alias("right")),
            F.struct(F.lit(2).alias("k"), F.substring_index("phrase", " ", 2).alias("left"), rest.alias("right")),
        )
    )
    cut = frequent.where("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(cuts).alias("cut")).select("*", "cut.*")
    # A part is at least as frequent as the whole, so it has been counted too.
    parts = frequent.where("size between 1 and 2")
    cut = cut.join(parts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cut = cut.join(parts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    # Decimals hold the products exactly for counts of up to 15 digits.
    exact = {c: f"cast({c} as decimal(15,0))" for c in "alr"}
    score = F.expr(f"(cast(1000000 as decimal(7,0)) * ({exact['a']} * {exact['a']})) div ({exact['l']} * {exact['r']})")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("lowest")
    return cut.groupBy("lang", "phrase", "size", "a").agg(lowest).select("lang", "phrase", "size", "a", "lowest.*")


def drop_fragments(scored: DataFrame) -> DataFrame:
    """``scored`` without pairs of which at least half the occurrences lie in one longer phrase."""
    inside = F.array(F.substring_index("phrase", " ", 2), F.substring_index("phrase", " ", -2))
    longer = scored.where("size = 3").select("lang", F.explode(inside).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    return scored.join(longer, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a").drop("longer")


def collocations(docs: DataFrame, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language of ``docs`` (``lang``, ``text``): ``lang, rank, phrase, a, l, r, n, score``.

    Texts count with A-Z lower-cased.  Phrases have two or three words with
    nothing but blanks between them and at least ``least`` occurrences (``a``).
    They rank by ``score``, then by ``a``, then in byte order.  A pair that
    mostly occurs within one longer phrase is left out.  ``n`` is the number of
    the language's words.  A NULL ``lang`` counts as ``und``, a NULL text as
    empty; repeated rows count each time.  A table without phrases gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent = frequent_phrases(texts, least)
    ranked = drop_fragments(score_cuts(frequent)).withColumns({"by_score": -F.col("score"), "by_count": -F.col("a")})
    best = number_rows(ranked, ["by_score", "by_count", "phrase"], group_cols=["lang"], pos_col="rank", pos_type="bigint").where(F.col("rank") <= top)
    words = frequent.where("size = 0").select("lang", "n")
    return join_small(best, words, ["lang"]).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
