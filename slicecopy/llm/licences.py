"""Licence notices found through a positional index of rare words.

The index holds the rarest words of every known notice with their positions in
it; words are weighted by how few notices hold them.  Each such word in a text
says where the notice would begin.  Where enough words of one notice agree on a
beginning, the notice's mandatory phrase is looked up at its own place from
there, and only that confirms it.  So a notice may differ from the known wording
in part, while a text that merely names a licence has none.

Three short phrases are also counted wherever they occur.

Everything is a column expression over one row, so no rows move.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicecopy.llm.notices import NOTICES, Notice

#: Letters, digits and everything beyond ASCII make words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases whose every occurrence is counted, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Words of each notice in the index, at most.
INDEXED_WORDS = 8


def split_words(text: str) -> list[str]:
    return [w for w in re.split(BETWEEN_WORDS, text.lower()) if w]


def rarest_words(wordings: list[list[str]], most: int) -> list[list[tuple[str, int]]]:
    """For each wording, its words of highest inverse document frequency and their positions.

    Of equally rare words the longest come first.  A word that a wording holds
    twice counts where it stands first.
    """
    held = Counter(word for wording in wordings for word in set(wording))
    idf = {word: math.log(len(wordings) / n) for word, n in held.items()}
    return [
        [(w, wording.index(w)) for w in sorted(dict.fromkeys(wording), key=lambda w: (-idf[w], -len(w)))[:most]]
        for wording in wordings
    ]


def words_of(text: Column) -> Column:
    """Words of the text with A-Z lower-cased; NULL has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BETWEEN_WORDS), "")


def places(words: Column, phrase: str, rare: str, at: int) -> Column:
    """Ascending positions, from 0, at which the phrase begins."""
    others = [(i - at, w) for i, w in enumerate(phrase.split()) if i != at]

    def whole(i: Column) -> Column:
        # A position before the first word gives NULL, which doesn't count as a match.
        found = i >= at
        for step, word in others:
            found = found & F.coalesce(F.get(words, i + step) == word, F.lit(False))
        return found

    hits = F.filter(F.transform(words, lambda w, i: F.when(w == rare, i)), lambda i: i.isNotNull())
    return F.transform(F.filter(hits, whole), lambda i: i - at)


def find_phrases(words: Column, phrases: dict[str, str]) -> Column:
    """Every place of every phrase: an array of phrase, label and starting word."""
    none = F.array().cast("array<struct<phrase:string,label:string,start:bigint>>")

    def of_phrase(phrase: str, word: str, at: int) -> Column:
        starts = F.when(F.array_contains(words, word), places(words, phrase, word, at))
        named = F.lit(phrase).alias("phrase"), F.lit(phrases[phrase]).alias("label")
        return F.coalesce(F.transform(starts, lambda i: F.struct(*named, i.cast("long").alias("start"))), none)

    rare = rarest_words([p.split() for p in phrases], 1)
    return F.flatten(F.array(*[of_phrase(phrase, *first) for phrase, [first] in zip(phrases, rare)]))


def find_notices(words: Column, notices: list[Notice]) -> Column:
    """Every confirmed notice: an array of label, starting word and number of words.

    A beginning counts if at least half of a notice's indexed words agree on it.
    """
    wordings = [split_words(n.wording) for n in notices]
    index: dict[str, list[tuple[int, int]]] = {}
    known = []
    for number, (notice, wording, rare) in enumerate(zip(notices, wordings, rarest_words(wordings, INDEXED_WORDS))):
        for word, at in rare:
            index.setdefault(word, []).append((number, at))
        phrase = split_words(notice.phrase)
        offset = next(i for i in range(len(wording)) if wording[i : i + len(phrase)] == phrase)
        known.append(
            F.struct(
                F.lit(notice.label).alias("label"),
                F.lit(len(wording)).alias("n_words"),
                F.lit((len(rare) - 1) // 2).alias("further"),
                F.lit(offset).alias("offset"),
                F.array(*map(F.lit, phrase)).alias("phrase"),
            )
        )
    postings = F.create_map(
        *[
            x
            for word, entries in index.items()
            for x in (F.lit(word), F.array(*[F.struct(F.lit(n).alias("notice"), F.lit(at).alias("at")) for n, at in entries]))
        ]
    )
    table = F.array(*known)

    def beginnings(w: Column, i: Column) -> Column:
        return F.when(w.isin(*index), F.transform(postings[w], lambda p: F.struct(p["notice"].alias("notice"), (i - p["at"]).alias("start"))))

    # Sorted, equal beginnings stand side by side, so the one that many words further on is the same one again.
    proposed = F.array_sort(F.flatten(F.filter(F.transform(words, beginnings), lambda x: x.isNotNull())))

    def confirmed(x: Column) -> Column:
        notice = F.get(table, x["notice"])
        first = x["start"] + notice["offset"]
        return (first >= 0) & (F.slice(words, F.greatest(first, F.lit(0)) + 1, F.size(notice["phrase"])) == notice["phrase"])

    def agreed(all_: Column) -> Column:
        return F.filter(all_, lambda x, i: F.coalesce(F.get(all_, i + F.get(table, x["notice"])["further"]) == x, F.lit(False)))

    candidates = F.transform(F.array(proposed), lambda p: F.array_distinct(agreed(p)))[0]
    found = F.transform(
        F.filter(candidates, confirmed),
        lambda x: F.struct(
            F.get(table, x["notice"])["label"].alias("label"),
            x["start"].cast("long").alias("start"),
            F.get(table, x["notice"])["n_words"].alias("n_words"),
        ),
    )
    # No notice goes without its phrase, so most texts end here: they hold no phrase's rarest word.
    needed = sorted({word for [(word, _)] in rarest_words([split_words(n.phrase) for n in notices], 1)})
    none = F.array().cast("array<struct<label:string,start:bigint,n_words:int>>")
    return F.when(F.arrays_overlap(words, F.array(*map(F.lit, needed))), found).otherwise(none)


def scan(docs: DataFrame, text: str = "text", phrases: dict[str, str] | None = None, notices: list[Notice] | None = None) -> DataFrame:
    """``docs`` with the licence phrases and notices of each whole text.

    Adds ``n_words``, ``found`` (array of phrase, label and starting word) and
    ``notices`` (array of label, starting word, which is negative if the text
    lacks the notice's first words, and length in words); columns of these names
    are replaced.  NULL and empty texts have no words and nothing found.
    """
    words = F.col("_words")
    return (
        docs.withColumn("_words", words_of(F.col(text)))
        .withColumns(
            {
                "n_words": F.size(words).cast("long"),
                "found": find_phrases(words, phrases or BASE_PHRASES),
                "notices": find_notices(words, notices or NOTICES),
            }
        )
        .drop("_words")
    )


def summarize(scanned: DataFrame) -> DataFrame:
    """Per document the phrases' places and all labels, as plain columns.

    ``score`` is the share of the text's words that belong to phrases and
    notices, at most 1.
    """
    starts = F.transform("found", lambda x: x["start"])

    def labels(*found: str) -> Column:
        every = F.concat(*[F.transform(f, lambda x: x["label"]) for f in found])
        return F.array_join(F.array_sort(F.array_distinct(every)), ",")

    in_phrases = F.aggregate("found", F.lit(0), lambda a, x: a + F.size(F.split(x["phrase"], " ")))
    in_notices = F.aggregate("notices", F.lit(0), lambda a, x: a + x["n_words"])
    return scanned.select(
        F.col("doc_id").cast("long"),
        "n_words",
        F.size("found").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels("found").alias("base_labels"),
        labels("found", "notices").alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.try_divide(in_phrases + in_notices, "n_words"), F.lit(0.0))).cast("double").alias("score"),
    )
