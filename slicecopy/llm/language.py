"""Language identification in two steps: the language family, then the language within it.

Texts are described by how often each hashed run of three bytes occurs.  Families
are told apart by linear support vector machines, one for each pair of families;
within a family, one for each pair of its languages decides, by majority and then
by margin.  Each machine is trained in a task of its own on a bounded number of
documents a language; prediction reads every text whole.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slicecopy.llm.text import Texts, slices, sums_by_text, with_columns

BUCKETS = 4096
DOCS_PER_LANGUAGE = 1000
UNDETERMINED = "und"

#: Families of widespread languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": "da de en nl no sv",
    "romance": "ca es fr it pt ro",
    "slavic": "bg cs pl ru sk uk",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

LETTER = regex.compile(r"\p{L}")


class Model(NamedTuple):
    """The family of each language learnt, and the machines by the pair of names they tell apart.

    A machine's weights come with its bias; a positive margin speaks for the first name.
    """

    families: dict[str, str]
    between_families: dict[tuple[str, str], tuple[np.ndarray, float]]
    within_families: dict[tuple[str, str], tuple[np.ndarray, float]]


def trigrams(texts: Texts) -> np.ndarray:
    """Bucket of the three bytes that end at each byte; ``BUCKETS`` for the first two of a text."""
    b = texts.data.astype(np.uint32)
    runs = b.copy()
    runs[1:] |= b[:-1] << np.uint32(8)
    runs[2:] |= b[:-2] << np.uint32(16)
    out = ((runs * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int32)
    for k in (0, 1):
        early = texts.starts[:-1] + k
        out[early[early < texts.starts[1:]]] = BUCKETS
    return out


def train_machine(texts: list[str], first: np.ndarray, steps: int = 200, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """A linear support vector machine by subgradient steps over all examples, both sides weighing the same."""
    rows = []
    for part in slices(pa.array(texts, pa.string())):
        found = trigrams(part)
        rows += [np.bincount(found[a:b], minlength=BUCKETS + 1)[:BUCKETS] / max(1, b - a) for a, b in zip(part.starts, part.starts[1:])]
    x = np.array(rows, np.float32) * 20
    y = np.where(first, 1.0, -1.0)
    share = np.where(first, 0.5 / max(1, first.sum()), 0.5 / max(1, (~first).sum()))
    w, bias = np.zeros(BUCKETS, np.float32), 0.0
    for step in range(steps):
        push = (y * share * (y * (x @ w + bias) < 1)).astype(np.float32)
        rate = np.float32(10 / (1 + step) ** 0.5)
        w += rate * (push @ x - np.float32(penalty) * w)
        bias += 0.1 * float(rate * push.sum())
    return w.astype(float) * 20, bias


def contests(families: dict[str, str]) -> list[tuple[str, str, str, str]]:
    """Each language with the contests it takes part in: (language, level, first, second)."""
    out = []
    for a, b in combinations(sorted(families), 2):
        if families[a] == families[b]:
            out += [(lang, "language", a, b) for lang in (a, b)]
    for f, g in combinations(sorted(set(families.values())), 2):
        out += [(lang, "family", f, g) for lang, family in families.items() if family in (f, g)]
    return out


def fit(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE) -> Model:
    """Train all machines from ``text`` and ``lang``; rows with a NULL in either teach nothing.

    About ``docs_per_language`` documents of each language are used, chosen by
    the hash of id and text, so that rows without an id don't share one fate.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    families = {lang: FAMILY_OF.get(lang, lang) for lang in sorted(counts)}
    plan = [
        (lang, min(1.0, docs_per_language / counts[lang]), level, first, second, (lang if level == "language" else families[lang]) == first)
        for lang, level, first, second in contests(families)
    ]
    if not plan:
        return Model(families, {}, {})

    def learn(key: tuple[str, str, str], rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "text"])
        w, bias = train_machine(rows["text"].tolist(), rows["for_first"].to_numpy(bool))
        return pd.DataFrame({"level": [key[0]], "first": [key[1]], "second": [key[2]], "weights": [w], "bias": [bias]})

    spark = docs.sparkSession
    parts = spark.createDataFrame(plan, "lang string, share double, level string, first string, second string, for_first boolean")
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    examples = known.select("doc_id", "text", "lang").join(F.broadcast(parts), "lang").where(chance < F.col("share"))
    machines = (
        examples.groupBy("level", "first", "second")
        .applyInPandas(learn, "level string, first string, second string, weights array<double>, bias double")
        .collect()
    )
    levels: dict[str, dict] = {"family": {}, "language": {}}
    for m in machines:
        levels[m["level"]][m["first"], m["second"]] = np.array(m["weights"]), m["bias"]
    return Model(families, levels["family"], levels["language"])


def vote(names: list[str], margins: dict[tuple[str, str], np.ndarray], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The winner among ``names`` for each row, and how clearly it won its closest contest (0 to 1).

    Most contests won decides, then the sum of the margins.
    """
    total, closest = np.zeros((len(names), rows)), np.full(rows, 35.0)
    for (a, b), margin in margins.items():
        small = np.tanh(margin) / (2 * len(names))
        total[names.index(a)] += (margin >= 0) + small
        total[names.index(b)] += (margin < 0) - small
    best = total.argmax(0)
    for (a, b), margin in margins.items():
        own = np.where(best == names.index(a), margin, np.where(best == names.index(b), -margin, 35.0))
        closest = np.minimum(closest, own)
    return best, 1 / (1 + np.exp(-2 * np.clip(closest, -15, 15)))


def identify(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1: how clearly the language won).

    A text that is NULL or has no letter is ``und`` with score 0, and so is
    every text if no language was learnt.
    """
    between, within = list(model.between_families), list(model.within_families)
    machines = [*model.between_families.values(), *model.within_families.values()]
    # One row more: the bucket of bytes that end no run of three.
    weights = np.zeros((BUCKETS + 1, len(machines)))
    for k, (w, _) in enumerate(machines):
        weights[:BUCKETS, k] = w
    families = sorted(set(model.families.values()))

    def margins(column: pa.Array) -> np.ndarray:
        out = [np.zeros((0, len(machines)))]
        for part in slices(column):
            found = trigrams(part)
            sums = np.array([sums_by_text(w[found], part.starts) for w in weights.T]).reshape(len(machines), -1).T
            out.append(sums / np.maximum(1, np.diff(part.starts))[:, None])
        return np.concatenate(out) + np.array([bias for _, bias in machines])

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        column = batch.column(text)
        lang, score = np.full(len(column), UNDETERMINED, object), np.zeros(len(column))
        if families and len(column):
            found = margins(column)
            family, sure = vote(families, {pair: found[:, k] for k, pair in enumerate(between)}, len(column))
            for number, name in enumerate(families):
                own = [lang for lang, f in model.families.items() if f == name]
                inner = {p: found[:, len(between) + k] for k, p in enumerate(within) if p[0] in own}
                best, clear = vote(own, inner, len(column))
                here = family == number
                lang[here] = np.array(own, object)[best[here]]
                score[here] = np.minimum(sure, clear)[here]
            blank = np.array([t is None or not LETTER.search(t) for t in column.to_pylist()])
            lang[blank], score[blank] = UNDETERMINED, 0
        return [pa.array(lang, pa.string()), pa.array(score)]

    return with_columns(docs, predict, {"lang_pred": "string", "score": "double"})
