"""Quality selection by importance resampling with hashed n-gram models.

Two generative models count hashed single words and word pairs: one over texts
known to be good (the target), one over all texts (the raw data).  A document's
importance is the log-ratio of its probability under the two.  Adding Gumbel
noise and keeping the highest values draws documents without replacement, in
proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicecopy.functions.ordering import materialize
from slicecopy.llm.text import LETTERS_OR_MARKS, Texts, bounded_sample, mix, owners, slices, sums_by_text, with_columns, words

BUCKET_BITS = 14
BUCKETS = 1 << BUCKET_BITS

#: Good documents that the target model counts at most.
TARGET_DOCS = 20_000

#: A document's importance is that of this many of its n-grams, so that length doesn't decide.
TYPICAL_NGRAMS = 20

#: Added to the number of n-grams, so that a few odd ones don't condemn a short text.
FEW_NGRAMS = 20

#: How often the default size of a draw expects a document that is as likely under both models.
EXPECTED_COPIES = 50

#: Ranges in which one pass of the search for the last drawn key counts.
RANGES = 4096


def ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and neighbouring pairs, text by text, and where each text's begin."""
    found = words(texts, LETTERS_OR_MARKS)
    text, h = owners(found.starts), found.hashes
    # A word and the pair it opens stand side by side; the last word of a text is paired with nothing.
    following = np.append(h[1:], np.uint64(0))
    last = np.append(text[1:] != text[:-1], True)[: len(h)]
    following = np.where(last, np.uint64(0), following[: len(h)])
    both = np.stack([h, mix(h * np.uint64(3) + following)], axis=1).ravel()
    return (both >> np.uint64(64 - BUCKET_BITS)).astype(np.int32), 2 * found.starts


def fit(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log-ratio of target to raw probability for each bucket.

    ``docs`` are all documents, ``good`` the ids (``doc_id``) of those that the
    target model counts; ``good`` is broadcast and must be bounded.  Where the
    counts are too few to tell the models apart, the ratio is 0.
    """
    flagged = docs.select("doc_id", "text").join(
        F.broadcast(good.select("doc_id").distinct().withColumn("is_good", F.lit(True))), "doc_id", "left"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            is_good = np.array([x is True for x in batch.column(1).to_pylist()], bool)
            for part in slices(batch.column(0)):
                found, starts = ngrams(part)
                own = is_good[part.first : part.first + len(starts) - 1]
                raw += np.bincount(found, minlength=BUCKETS)
                target += np.bincount(found[np.repeat(own, np.diff(starts))], minlength=BUCKETS)
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, raw[used], target[used])], ["bucket", "raw", "target"])

    counted = flagged.select("text", "is_good").mapInArrow(count, "bucket long, raw long, target long")
    table = counted.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    raw[table["bucket"]], target[table["bucket"]] = table["raw"], table["target"]
    if not target.sum():
        return np.zeros(BUCKETS)
    ratio = np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))
    # Repeated passages make counts vary more than independent draws would; hence the constant.
    noise = np.sqrt(1 / (target + 1) + 1 / (raw + 1)) * 3 + 0.1
    return np.where(np.abs(ratio) > noise, ratio, 0)


def add_importance(docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """``docs`` with ``log_ratio`` and ``rank_key``, the log-ratio with Gumbel noise.

    The noise follows from the row's id and text, so a recomputed task draws the
    same.  NULL and empty texts have a log-ratio of 0.
    """

    def weigh(batch: pa.RecordBatch) -> list[pa.Array]:
        out = [np.zeros(0)]
        for part in slices(batch.column(text)):
            found, starts = ngrams(part)
            out.append(sums_by_text(ratios[found], starts) / (np.diff(starts) + FEW_NGRAMS) * TYPICAL_NGRAMS)
        return [pa.array(np.concatenate(out))]

    uniform = (F.pmod(F.xxhash64("doc_id", text), F.lit(1 << 40)) + 0.5) / float(1 << 40)
    return with_columns(docs, weigh, {"log_ratio": "double"}).withColumn("rank_key", F.col("log_ratio") - F.log(-F.log(uniform)))


def threshold(keys: DataFrame, k: int) -> float:
    """The ``k``-th highest ``rank_key``; minus infinity if there are fewer.

    Each pass counts the keys in equal ranges and goes on inside the one that
    holds the ``k``-th, until that range holds a single value.
    """
    if k <= 0:
        return float("inf")
    key = F.col("rank_key")
    rows, low, high = keys.agg(F.count(key), F.min(key), F.max(key)).first()
    if rows < k:
        return float("-inf")
    while low < high:
        place = F.least(F.floor((key - low) / (high - low) * RANGES), F.lit(RANGES - 1))
        inside = keys.where(key.between(low, high)).groupBy(place.alias("place"))
        counted = inside.agg(F.count("*").alias("rows"), F.min(key).alias("low"), F.max(key).alias("high"))
        for part in sorted(counted.collect(), key=lambda r: -r["place"]):
            if k <= part["rows"]:
                low, high = part["low"], part["high"]
                break
            k -= part["rows"]
    return low


def draw(weighed: DataFrame, k: int | None = None) -> DataFrame:
    """``weighed`` (see :func:`add_importance`) with ``kept``, true for the ``k`` highest keys.

    By default ``k`` is the number of different documents to expect in a draw
    with replacement, in which each comes up in proportion to its importance and
    one with a log-ratio of 0 comes up :data:`EXPECTED_COPIES` times.  Rows that
    tie with the last one are kept too, so equal rows share their fate.
    """
    keys = materialize(weighed.select("log_ratio", "rank_key"))
    if k is None:
        comes_up = 1 - F.exp(-EXPECTED_COPIES * F.exp("log_ratio"))
        k = round(keys.agg(F.sum(comes_up)).first()[0] or 0)
    return weighed.withColumn("kept", F.col("rank_key") >= threshold(keys, k))


def resample(docs: DataFrame, labels: DataFrame, k: int | None = None, target_docs: int = TARGET_DOCS) -> DataFrame:
    """``docs`` with ``log_ratio``, ``rank_key`` and ``kept``, true for the ``k`` documents drawn.

    The target is a bounded number of documents with ``quality`` 1 in
    ``labels``.  :func:`draw` says how many documents are drawn by default.
    Columns of these names are replaced.
    """
    good = bounded_sample(labels.where((F.col("quality") == 1) & F.col("doc_id").isNotNull()).select("doc_id"), target_docs)
    return draw(add_importance(docs, fit(docs, good)), k)
