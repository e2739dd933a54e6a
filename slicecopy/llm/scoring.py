"""Language-model scores of whole texts: smoothed word frequencies and a mixed-context byte model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicecopy.llm import context_mixing
from slicecopy.llm.graph import stored
from slicecopy.llm.text import owners, slices, sums_by_text, tally, words

#: Word that stands for the end of a text.
END = 0

#: Most frequent words, sent to every task (2 MB); the others are joined.
FREQUENT_WORDS = 1 << 17

#: Added to every word's count, known or not.
SMOOTHING = 0.1


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: the hash of each distinct word of ``text`` and how often it occurs; ends count as ``END``."""
    return tally(docs, lambda part: np.append(words(part).hashes, np.full(len(part.starts) - 1, END, np.uint64)), "word")


def score(docs: DataFrame, is_training: Column) -> DataFrame:
    """Score every whole text with models learnt from the rows where ``is_training`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score,
    n_bytes``, one row per row of ``docs``.  Tokens are the words between blanks,
    A-Z lower-cased, and one end.  ``base_score`` sums log10 of each token's
    smoothed share of the training tokens.  ``score`` is the byte model's log10
    probability of the text.  NULL counts as empty: just an end.
    """
    training = docs.where(is_training).select("text")
    vocabulary = stored(count_words(training))
    total = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    train_tokens, distinct = int(total[0]), int(total[1])
    floor = np.log10(train_tokens + SMOOTHING * (distinct + 1))
    top = vocabulary.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toPandas().sort_values("word")
    known, counts = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)

    model = docs.sparkSession.sparkContext.broadcast(context_mixing.fit(training))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = np.append(np.log10(counts + SMOOTHING), np.log10(SMOOTHING))
        end = gain[np.searchsorted(known, END)] if END in known else gain[-1]
        log10_probability = context_mixing.scorer(model.value)
        for batch in batches:
            likely = log10_probability(batch.column(1))
            for part in slices(batch.column(1)):
                found = words(part)
                hashes, n = found.hashes.view(np.int64), len(part.starts) - 1
                at = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
                frequent = known[at] == hashes if len(known) else np.zeros(len(hashes), bool)
                rare = np.flatnonzero(~frequent)
                rare_starts = np.searchsorted(owners(found.starts)[rare], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, n),
                        pa.array(np.diff(found.starts) + 1),
                        pa.array(sums_by_text(frequent, found.starts).astype(np.int64) + (END in known)),
                        pa.array(sums_by_text(np.where(frequent, gain[at], 0), found.starts) + end),
                        pa.array(likely[part.first : part.first + n]),
                        pa.array(np.diff(part.starts)),
                        pa.ListArray.from_arrays(pa.array(rare_starts), pa.array(hashes[rare])),
                    ],
                    ["doc_id", "n_tokens", "known", "gain", "score", "n_bytes", "rare"],
                )

    schema = "doc_id long, n_tokens long, known long, gain double, score double, n_bytes long, rare array<long>"
    texts = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(read, schema)
    texts = stored(texts.withColumn("row", F.monotonically_increasing_id()))
    rare = texts.select("row", F.explode("rare").alias("word")).join(vocabulary, "word", "left")
    gains = rare.groupBy("row").agg(
        F.count("n").alias("more_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("more_gain")
    )
    return texts.drop("rare").join(gains, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("gain") + F.coalesce("more_gain", F.lit(0.0)) - F.col("n_tokens") * float(floor)).alias("base_score"),
        "score",
        "n_bytes",
    )
