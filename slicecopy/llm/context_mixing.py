"""A byte-level language model that mixes bit predictions of several contexts.

Each text is read as bytes, and each byte as eight yes-or-no questions from its
highest bit down.  For every question, one predictor per context length looks up
how training texts went on after the same last one, two or three bytes.  The
predictions are mixed in the logistic domain with weights that the bits so far
select, and a last table refines the mix by how often such a prediction came true.

All of this depends only on a byte and the three before it.  So training texts are
counted once, in parallel, as runs of four bytes, and counts, weights and refinement
are all learnt from every run; a task that scores texts works out each run once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicecopy.llm.graph import stored
from slicecopy.llm.text import Texts, slices, sums_by_text, tally

#: Hashed contexts of each length from one byte on, as powers of two.
CONTEXT_BITS = (8, 14, 16)

#: Steps between -8 and 8 at which the last table refines a prediction.
STEPS = 33

#: Newton steps towards the best mixing weights.
PASSES = 8

CHUNK = 1 << 15

#: Runs whose probability a task remembers, as a power of two (8 bytes each).
KNOWN_BITS = 22


class Model(NamedTuple):
    """Logits of each predictor by context and bits so far; weights by bits so far; refined logits by bits so far and step."""

    logits: list[np.ndarray]
    weights: np.ndarray
    refined: np.ndarray


def runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of each text and of its closing zero byte, with the three bytes before it, and where each text begins."""
    data = np.insert(texts.data, texts.starts[1:], 0).astype(np.uint32)
    starts = texts.starts + np.arange(len(texts.starts))
    out = data.copy()
    for length in range(1, len(CONTEXT_BITS) + 1):
        earlier = np.zeros(len(data), np.uint32)
        earlier[length:] = data[:-length]
        for k in range(length):  # a text's first bytes see nothing of the text before
            first = starts[:-1] + k
            earlier[first[first < starts[1:]]] = 0
        out |= earlier << np.uint32(8 * length)
    return out, starts


def contexts(found: np.ndarray) -> list[np.ndarray]:
    """The hashed context of each length before the last byte of some runs, times 256."""
    history, out = np.zeros(len(found), np.uint32), []
    for length, bits in enumerate(CONTEXT_BITS, 1):
        history = history * np.uint32(257) + (found >> np.uint32(8 * length) & np.uint32(255))
        out.append(history if bits == 8 else (history * np.uint32(2654435761)) >> np.uint32(32 - bits))
    return [x.astype(np.int64) << 8 for x in out]


def count_runs(docs: DataFrame) -> DataFrame:
    """``run, n``: how often each run of four bytes occurs in all of ``text``."""
    return tally(docs, lambda part: runs(part)[0], "run", lower=False)


def context_logits(counted: DataFrame) -> list[np.ndarray]:
    """The logits of each predictor, worked out in parallel, one row per context."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy().astype(np.uint32)
            for k, context in enumerate(contexts(found)):
                columns = [np.full(len(found), k, np.int32), (context >> 8).astype(np.int32), (found & np.uint32(255)).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), batch.column(1)], ["predictor", "context", "byte", "n"])

    def logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            following = batch.column(2)
            counts = np.zeros((len(batch), 256))
            row = np.repeat(np.arange(len(batch)), following.value_lengths().to_numpy())
            byte, n = following.flatten().flatten()
            counts[row, byte.to_numpy()] = n.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([x.tobytes() for x in bit_logits(counts)], pa.binary())], ["predictor", "context", "logits"]
            )

    each = counted.mapInArrow(cells, "predictor int, context int, byte int, n long").groupBy("predictor", "context", "byte").agg(F.sum("n").alias("n"))
    followed = each.groupBy("predictor", "context").agg(F.collect_list(F.struct("byte", "n")).alias("following"))
    out = [np.zeros((1 << bits, 256), np.float16) for bits in CONTEXT_BITS]
    for r in followed.mapInArrow(logits, "predictor int, context int, logits binary").toPandas().itertuples():
        out[r.predictor][r.context] = np.frombuffer(r.logits, np.float16)
    return [table.ravel() for table in out]


def bit_logits(counts: np.ndarray) -> np.ndarray:
    """From byte counts (contexts x 256) the logit of a 1 after each sequence of higher bits (1 to 255)."""
    out = np.zeros(counts.shape, np.float16)
    for depth in range(8):
        split = counts.reshape(len(counts), 1 << depth, 2, -1).sum(axis=3)
        out[:, 1 << depth : 2 << depth] = np.log((split[:, :, 1] + 0.05) / (split[:, :, 0] + 0.05))
    return out


def bits(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit from the highest: the bits so far with a leading 1, and the bit."""
    for k in range(7, -1, -1):
        yield ((data >> k >> 1) | (1 << (7 - k))).astype(np.int64), (data >> k & 1).astype(bool)


def mixed(model: Model, before: list[np.ndarray], sofar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The predictors' logits and their mix."""
    each = np.stack([table[context | sofar] for table, context in zip(model.logits, before)]).astype(np.float32)
    return each, np.clip(sum(w[sofar] * x for w, x in zip(model.weights, each)), -8, 8)


def step_of(mix: np.ndarray, sofar: np.ndarray) -> np.ndarray:
    return sofar * STEPS + ((mix + 8) * ((STEPS - 1) / 16) + 0.5).astype(np.int64)


def sums(counted: DataFrame, size: int, add: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> np.ndarray:
    """A vector to which ``add(total, runs, n)`` adds what it finds in some counted runs, over all of them."""

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            found, n = batch.column(0).to_numpy().astype(np.uint32), batch.column(1).to_numpy()
            for first in range(0, len(found), CHUNK):
                add(total, found[first : first + CHUNK], n[first : first + CHUNK])
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "value"])

    out = np.zeros(size)
    found = counted.mapInArrow(part, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    out[found["at"].to_numpy(np.int64)] = found["value"]
    return out


def learn_mixing(logits: list[np.ndarray], counted: DataFrame) -> Model:
    """The weights under which all counted runs are likeliest, and their refinement.

    The weights for each sequence of bits so far are a logistic regression of
    their own.  Newton's method needs only sums over all runs; a step that makes
    the runs less likely is halved.
    """
    k = len(logits)
    width = 1 + k + k * k
    shared = counted.sparkSession.sparkContext.broadcast(logits)

    def measure(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By bits so far: the loss, its gradient and its curvature, with a slight pull towards equal weights."""

        def add(total: np.ndarray, found: np.ndarray, n: np.ndarray) -> None:
            total, before = total.reshape(width, 256), contexts(found)
            for sofar, bit in bits(found & np.uint32(255)):
                each, mix = mixed(Model(shared.value, weights, None), before, sofar)
                chance = 1 / (1 + np.exp(-mix.astype(np.float64)))
                total[0] += np.bincount(sofar, n * np.logaddexp(0, np.where(bit, -mix, mix)), 256)
                for i in range(k):
                    total[1 + i] += np.bincount(sofar, n * (chance - bit) * each[i], 256)
                    for j in range(k):
                        total[1 + k + i * k + j] += np.bincount(sofar, n * chance * (1 - chance) * each[i] * each[j], 256)

        total, away = sums(counted, width * 256, add).reshape(width, 256), weights - 1 / k
        return total[0] + (away**2).sum(axis=0) / 2, total[1 : 1 + k] + away, total[1 + k :].reshape(k, k, 256) + np.eye(k)[:, :, None]

    best = weights = np.full((k, 256), 1 / k)
    least, step, scale = np.full(256, np.inf), np.zeros((k, 256)), np.ones(256)
    for _ in range(PASSES):
        loss, gradient, curvature = measure(weights)
        better = loss <= least
        newton = -np.linalg.solve(curvature.transpose(2, 0, 1), gradient.T[:, :, None])[:, :, 0].T
        best, step = np.where(better, weights, best), np.where(better, newton, step)
        least, scale = np.where(better, loss, least), np.where(better, 1, scale / 2)
        weights = best + scale * step
    model = Model(logits, best.astype(np.float32), np.zeros(256 * STEPS, np.float32))

    def outcomes(total: np.ndarray, found: np.ndarray, n: np.ndarray) -> None:
        seen, true = total.reshape(2, -1)
        before = contexts(found)
        for sofar, bit in bits(found & np.uint32(255)):
            step = step_of(mixed(Model(shared.value, model_weights, None), before, sofar)[1], sofar)
            seen += np.bincount(step, n, len(seen))
            true += np.bincount(step, n * bit, len(true))

    model_weights = model.weights
    seen, true = sums(counted, 2 * 256 * STEPS, outcomes).reshape(2, -1)
    centre = np.tile(np.linspace(-8, 8, STEPS), 256)
    # Each step starts as if it had come true as often as it says.
    share = np.clip((true + 20 / (1 + np.exp(-centre))) / (seen + 20), 1e-4, 1 - 1e-4)
    model.refined[:] = (np.log(share / (1 - share)) - centre) / 2
    return model


def log_chance(model: Model, found: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each run's last byte after the others."""
    total = np.zeros(len(found), np.float32)
    for first in range(0, len(found), CHUNK):
        own = found[first : first + CHUNK]
        before = contexts(own)
        for sofar, bit in bits(own & np.uint32(255)):
            mix = mixed(model, before, sofar)[1]
            mix = mix + model.refined[step_of(mix, sofar)]
            total[first : first + CHUNK] -= np.log1p(np.exp(np.where(bit, -mix, mix)))
    return total


def scorer(model: Model) -> Callable[[pa.Array], np.ndarray]:
    """A function that gives log10 of the probability of each text and its end, and remembers runs between calls."""
    known, chances = np.zeros(1 << KNOWN_BITS, np.uint32), np.zeros(1 << KNOWN_BITS, np.float32)
    known[0] = 1  # every other place may hold run 0, which belongs to place 0

    def place(found: np.ndarray) -> np.ndarray:
        return (found * np.uint32(2654435761)) >> np.uint32(32 - KNOWN_BITS)

    def log10_probability(column: pa.Array) -> np.ndarray:
        out = [np.zeros(0)]
        for part in slices(column, lower=False):
            found, starts = runs(part)
            at = place(found)
            total = chances[at]
            missing = np.flatnonzero(known[at] != found)
            if len(missing):
                new, which = np.unique(found[missing], return_inverse=True)
                chance = log_chance(model, new)
                total[missing] = chance[which]
                # Of several new runs with one place, one stays.
                places, first = np.unique(place(new), return_index=True)
                known[places], chances[places] = new[first], chance[first]
            out.append(sums_by_text(total, starts) / np.log(10))
        return np.concatenate(out)

    return log10_probability


def fit(docs: DataFrame, mixing: DataFrame | None = None) -> Model:
    """Count all of ``docs`` and learn to mix from all of ``mixing``, by default the same texts.

    The tables have a fixed size, whatever the number of texts: 42 MB with the
    given contexts.  Only they and sums of fixed size reach the driver.
    """
    counted = stored(count_runs(docs))
    return learn_mixing(context_logits(counted), counted if mixing is None or mixing is docs else stored(count_runs(mixing)))
