"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is trained online by FTRL-proximal: every feature has its own learning
rate, and an L1 penalty leaves most weights at exactly zero, so what is sent to
the tasks stays small.  It is fitted on a bounded sample of labelled documents;
scoring reads every document whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicecopy.llm.text import LETTERS_OR_MARKS, Words, bounded_sample, mix, owners, slices, sums_by_text, with_columns, words

FEATURE_BITS = 20

#: Labelled documents to learn from at most.
TRAINING_DOCS = 20_000
PASSES = 3

#: Learning rate, its smoothing, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 4.0, 0.0


def features(found: Words, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text and where each text's features begin.

    Single words, neighbouring pairs, and pairs with one word between them; only
    those marked in ``wanted``, if given.
    """
    text, h = owners(found.starts), found.hashes
    parts, texts = [h], [text]
    for gap, salt in ((1, 0x9E37), (2, 0x85EB)):
        same = text[gap:] == text[:-gap]
        parts.append(mix(h[:-gap] * np.uint64(3) + h[gap:] + np.uint64(salt))[same])
        texts.append(text[gap:][same])
    buckets, texts = np.concatenate(parts) >> np.uint64(64 - FEATURE_BITS), np.concatenate(texts)
    if wanted is not None:
        used = wanted[buckets]
        buckets, texts = buckets[used], texts[used]
    keys = np.unique((texts.astype(np.uint64) << np.uint64(FEATURE_BITS)) | buckets)
    starts = np.searchsorted(keys, np.arange(len(found.starts), dtype=np.uint64) << np.uint64(FEATURE_BITS))
    return (keys & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), starts


def train(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> tuple[np.ndarray, float]:
    """FTRL-proximal over (distinct features, 0 or 1) in the given order; returns weights and bias."""
    bias = 1 << FEATURE_BITS
    z, n = np.zeros(bias + 1), np.zeros(bias + 1)

    def weights(z: np.ndarray, n: np.ndarray, l1: float | np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(passes):
        for own, label in examples:
            at = np.append(own, bias)
            penalty = np.full(len(at), L1)
            penalty[-1] = 0
            zs, ns = z[at], n[at]
            w = weights(zs, ns, penalty)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            grown = ns + slope * slope
            z[at] = zs + slope - (np.sqrt(grown) - np.sqrt(ns)) / ALPHA * w
            n[at] = grown
    return weights(z[:-1], n[:-1], L1), float(weights(z[-1:], n[-1:], 0)[0])


def fit(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from ``text`` and ``toxic`` (0 or 1) of a bounded number of rows.

    Features are taken in parallel and the online pass runs in one task.
    Returns the features with a weight, their weights, and the bias; without
    rows, nothing and 0.
    """

    def featurize(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for part in slices(batch.column("text")):
            own, starts = features(words(part, LETTERS_OR_MARKS))
            out += np.split(own, starts[1:-1])
        return [pa.array([x.tobytes() for x in out], pa.binary())]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (np.frombuffer(own, np.int32), label)
            for batch in batches
            for own, label in zip(batch.column("own").to_pylist(), batch.column("toxic").to_pylist())
        ]
        w, bias = train(examples)
        used = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays(
            [pa.array([*used.tolist(), -1], pa.int32()), pa.array([*w[used].tolist(), bias], pa.float64())],
            ["feature", "weight"],
        )

    rows = with_columns(labelled.select("doc_id", "toxic", "text"), featurize, {"own": "binary"}).select("doc_id", "toxic", "own")
    model = rows.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "own").mapInArrow(learn, "feature int, weight double").toPandas()
    used = model["feature"] >= 0
    return (
        model["feature"][used].to_numpy(np.int32),
        model["weight"][used].to_numpy(),
        float(model["weight"][~used].sum()),
    )


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that the text is toxic; NULL counts as empty."""
    used, values, bias = model

    def scores(batch: pa.RecordBatch) -> list[pa.Array]:
        weights = np.zeros(1 << FEATURE_BITS, np.float32)
        weights[used] = values
        out = []
        for part in slices(batch.column(text)):
            own, starts = features(words(part, LETTERS_OR_MARKS), weights != 0)
            out.append(sums_by_text(weights[own], starts) + bias)
        total = np.concatenate(out) if out else np.zeros(0)
        return [pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))]

    return with_columns(docs, scores, {"score": "double"})


def learn_and_score(docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> DataFrame:
    """Score all of ``docs`` with a model fitted on the rows of ``labels`` (``doc_id``, ``toxic``).

    Rows without a label or id teach nothing; where an id repeats, each of its
    texts is an example.
    """
    taught = bounded_sample(labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic"), training_docs)
    examples = docs.select("doc_id", "text").join(F.broadcast(taught), "doc_id")
    return score(docs, fit(examples))
