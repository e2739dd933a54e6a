"""Quality rules as a short-circuit cascade of column expressions.

A document is rejected as soon as one rule holds, so the order of the rules
decides the cost and never the result.  :func:`ordered` times every rule on a
sample, counts what it rejects, and puts first the rules that reject most per
second; :func:`passes` chains them so that later rules are not evaluated for a
document that an earlier one rejects.

All measures are taken over the whole text.  NULL counts as a text without words.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicecopy.workspace import checkpoint_root

#: Words are runs of anything but blanks and the controls from tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
BLANK_CHARS = " \t\x0b\x0c\r"
NO_SYMBOLS = r"[^#*$%&|<>]+"

#: Words in a window, when repeated passages are counted.
WINDOW = 5

#: Rows on which rules are timed.
SAMPLE_ROWS = 2_000


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.btrim(x, F.lit(BLANK_CHARS)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def _covered(windows: Column) -> Column:
    """Words covered by the windows whose hash occurs more than once."""

    def starts(s: Column) -> Column:
        def repeated(x: Column, i: Column) -> Column:
            return ((i > 0) & (F.get(s, i - 1)["h"] == x["h"])) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(s, repeated), lambda x: x["at"]))

    def total(p: Column) -> Column:
        new = F.transform(p, lambda x, i: F.when(i == 0, WINDOW).otherwise(F.least(F.lit(WINDOW), x - F.get(p, i - 1))))
        return F.aggregate(new, F.lit(0), lambda a, b: a + b)

    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return let(ranked, lambda s: let(starts(s), total))


def repeated_words(words: Column) -> Column:
    """Words inside windows of five words that the text holds twice or more, the first one included.

    Windows are compared by 64-bit hashes.
    """

    def windows(h: Column) -> Column:
        at = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(at, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))

    def counted(words: Column) -> Column:
        hashes = F.transform(words, lambda w: F.xxhash64(w))
        found = let(
            let(hashes, windows),
            lambda k: F.when(F.size(F.array_distinct(k)) == F.size(k), 0).otherwise(_covered(k)),
        )
        return F.when(F.size(words) < WINDOW, 0).otherwise(found)

    return let(words, counted).cast("long")


def measures(text: Column, words: Column) -> dict[str, Column]:
    """The measures that the rules compare, from a text and its words."""
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.coalesce(F.length(F.regexp_replace(text, NO_SYMBOLS, "")), F.lit(0)).cast("long"),
        "n_dup_lines": duplicate_lines(text),
        "n_repeat_words": repeated_words(words),
    }


def too_few_or_repeated(m: dict[str, Column]) -> Column:
    """Under ten words, or over a fifth of the words in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def text_rules(text: Column, words: Column, m: dict[str, Column]) -> dict[str, Column]:
    """Rules that hold for junk, by name; none of them is NULL.

    ``m`` holds :func:`measures`, as stored columns or as expressions over the text.
    """
    def stutters(w: Column) -> Column:
        return F.size(F.filter(w, lambda x, i: (i > 0) & (F.get(w, i - 1) == x)))

    return {
        "short or repeated passages": too_few_or_repeated(m),
        "symbols": 100 * m["n_symbols"] > 20 * m["n_words"],
        "exclamation marks": 100 * F.length(F.regexp_replace(F.coalesce(text, F.lit("")), "[^!]+", "")) > 20 * m["n_words"],
        "repeated lines": 100 * m["n_dup_lines"] > 10 * m["n_words"],
        "stuttered words": 100 * let(words, stutters) > 30 * m["n_words"],
    }


def ordered(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names, those that reject most of a sample per second of evaluation first.

    The sample is drawn from all of ``docs`` and only settles the order.  On an
    empty table the given order stays.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.count()
    if not rows:
        return list(rules)
    sample = docs.sample(min(1.0, sample_rows / rows), seed=7).checkpoint()

    def rate(rule: Column) -> float:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule)).first()[0]
        return rejected / (time.perf_counter() - began)

    rate(F.lit(True))  # the first read is slower than those that follow
    return sorted(rules, key=lambda name: -rate(rules[name]))


def passes(rules: dict[str, Column], order: list[str]) -> Column:
    """True if no rule holds; a rule is evaluated only if the earlier ones don't hold."""
    verdict = F.lit(True)
    for name in reversed(order):
        verdict = F.when(rules[name], F.lit(False)).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with all measures, ``base_failed`` and ``kept``; columns of these names are replaced."""
    content, words = F.col(text), words_of(F.col(text))
    # Rules are timed on texts, so that only the sample is measured for it.
    order = ordered(docs.select(text), text_rules(content, words, measures(content, words)))
    measured = docs.withColumn("_words", words).withColumns(measures(content, F.col("_words")))
    stored = {name: F.col(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")}
    rules = text_rules(content, F.col("_words"), stored)
    return measured.withColumns({"base_failed": too_few_or_repeated(stored), "kept": passes(rules, order)}).drop("_words")


def keep_clean(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their own columns only."""
    words = words_of(F.col(text))
    rules = text_rules(F.col(text), words, measures(F.col(text), words))
    return docs.where(passes(rules, ordered(docs.select(text), rules)))
