"""Exact copies, the row manifest and phrase mining against plain Python versions.

All texts are made up for the tests.
"""

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from slicecopy.llm import collocations, copies, manifest

TEXTS = [
    (3, "one  two"), (1, "one\ttwo"), (7, "one two"), (2, "One two"), (5, None), (4, ""), (6, " "),
    (7, "one two"), (None, "one two"), (None, "alone"), (8, "né " * 20000), (9, "né  " * 20000),
]


def plain_copies(rows):
    norm = [(i, re.sub("[ \t-\r]+", " ", t or "")) for i, t in rows]
    groups = {}
    for i, t in norm:
        groups.setdefault(t, []).append(i)
    first = {t: min((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    return Counter((i, first[t], len(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in norm), groups


def test_copies_equal_a_plain_version_even_if_digests_clash(spark):
    docs = spark.createDataFrame([(*r, "x", 1) for r in TEXTS], "doc_id long, text string, kept string, `group` int")
    expected, groups = plain_copies(TEXTS)
    for digest in (copies.content_hash, lambda text: F.length(text) % 2):
        for small in (100, 0):
            marked = copies.mark_copies(docs, digest, small).collect()
            assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in marked) == expected
            kept = [r for r in marked if r.kept]
            assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_dropping_copies_leaves_one_row_of_each_text(spark):
    docs = spark.createDataFrame([(*r, "x", 1) for r in TEXTS], "doc_id long, text string, kept string, `group` int")
    left = copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, len(r.text or "")) for r in left.collect()) == [(0, 5), (1, 7), (2, 7), (4, 0), (6, 1), (8, 60000)]
    assert copies.drop_copies(docs.limit(0)).count() == 0


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """The top of a tree of runs of eight, and each leaf's siblings on the way there."""
    paths, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for path, i in zip(paths, at):
            run = i // 8 * 8
            path.append("".join(level[run:i] + level[i + 1 : run + 8]))
        at, level = [i // 8 for i in at], [_hash(*level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0], paths


def test_manifest_equals_a_plain_tree(spark):
    rows = [(i, "a", f"T{i}") for i in range(4500)] + [(i, None, "x") for i in range(9)] + [(1, "", None), (1, "", None), (None, "é", "É" * 50000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(5)
    altered = F.when(F.col("doc_id") == 7, F.lit("other")).otherwise(F.col("text"))
    found = manifest.verify(docs, ["doc_id", "text"], [F.col("doc_id"), altered]).collect()

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups = {}
    for i, lang, text in rows:
        groups.setdefault(lang, []).append((i, _hash(field(i), field(text))))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [_tree([leaf for _, leaf in groups[lang]]) for lang in order]
    root, above = _tree([top for top, _ in trees])
    expected = [
        (i, leaf, top, root, _hash(*path, *over)) for lang, (top, paths), over in zip(order, trees, above) for (i, leaf), path in zip(groups[lang], paths)
    ]
    assert Counter(tuple(r)[:5] for r in found) == Counter(expected)
    assert all(r.verified == (r.doc_id != 7) == (r.folded_root == root) for r in found)


def test_manifest_of_few_rows(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, lang string, text string")
    row = manifest.verify(docs, ["text"], [F.col("text")]).first()
    assert row.leaf == row.subroot == row.root == _hash("1:x") and row.verified and row.proof_sha256 == _hash("")
    assert manifest.verify(docs.limit(0), ["text"], [F.col("text")]).count() == 0


def plain_phrases(rows, least, top):
    counts = {}
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, text in rows:
        by_size = counts.setdefault(lang or "und", [Counter(), Counter(), Counter()])
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            for k, found in enumerate(by_size):
                found.update(" ".join(words[i : i + k + 1]) for i in range(len(words) - k))
    out = []
    for lang, (one, two, three) in counts.items():
        f, ranked = {**one, **two, **three}, []
        for phrase, a in [*two.items(), *three.items()]:
            words = phrase.split(" ")
            around = [n for p, n in three.items() if n >= least and len(words) == 2 and f" {phrase} " in f" {p} "]
            if a < least or any(100 * n >= 50 * a for n in around):
                continue
            parts = [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
            score, k = min((10**6 * a * a // (f[x] * f[y]), k) for k, (x, y) in enumerate(parts))
            ranked.append((-score, -a, phrase.encode(), f[parts[k][0]], f[parts[k][1]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, one.total(), -score))
    return sorted(out)


def test_phrases_equal_a_plain_count(spark):
    import random

    draw = random.Random(5)
    common = ["the", "of", "New", "york", "é", "état", "a"]
    texts = [
        (draw.choice(["en", "en", None]), "".join(draw.choice(common) + draw.choice([" ", " ", "  ", "\t", ". ", "\n", ","]) for _ in range(draw.randrange(60))))
        for _ in range(300)
    ]
    # Words that only a few texts have are unlikely to be in the sample, yet must be found.
    texts += [("en", "rare pair here rare pair here " * 2), ("en", "rare pair here"), ("fr", None), ("fr", ""), ("de", "x " * 30000)]
    docs = spark.createDataFrame([(*t, 1) for t in texts], "lang string, text string, n int").repartition(4)
    found = collocations.collocations(docs, least=5, top=25)
    assert sorted(tuple(r) for r in found.collect()) == plain_phrases(texts, 5, 25)
    assert any(r.phrase == "rare pair here" for r in found.collect())
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    n = 123_456_789_012
    frequent = spark.createDataFrame([("en", 1, "a", n + 5), ("en", 1, "b", n + 7), ("en", 2, "a b", n)], "lang string, size int, phrase string, n long")
    row = collocations.score_cuts(frequent).first()
    assert row.score == 10**6 * n * n // ((n + 5) * (n + 7))
