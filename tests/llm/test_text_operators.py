"""Operators on documents against plain Python versions, on small made-up texts with odd rows."""

import collections
import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from slicecopy.llm import bpe, importance, language, licences, notices, overlap, packing, rules, scoring, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, extra int, score string, kept string"

# Made up for the tests: ordinary sentences, junk, repeats, control characters and a very long text.
TEXTS = [
    "The quick brown fox jumps over the lazy dog near the old stone bridge today",
    "the quick BROWN fox jumps over the lazy dog near the old stone bridge today",
    "Redistribution of this work: CC BY 4.0.\nAll rights reserved. all rights reserved",
    "GNU General Public License, general public license",
    "",
    "   \n\t ",
    "one",
    "Größe ΑΣ Σ İ it's 'LL ½ 日本語 <|endoftext|>x \x85 \x1f a\x0bb",
    "spam *** %%% ### spam *** %%% ### spam *** %%% ### spam *** %%% ###",
    "a b c d e f a b c d e g\na b c d e f a b c d e g\n",
    None,
    " ".join(f"word{i % 997}x{i}" for i in range(30_000)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 1, "s", "k") for i, t in enumerate(TEXTS)]
    # A repeated row, a repeated id with another text, and a NULL id.
    rows += [rows[0], (1, "another text under an id that is taken already", None, None, None), (None, TEXTS[0], 1, "s", "k")]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return WORD.findall((text or "").translate(str.maketrans(licences.UPPER, licences.LOWER)))


def test_encoding_equals_the_tokenizers_library():
    path = bpe.default_tokenizer_path()
    library = Tokenizer.from_file(path)
    for text, ids in zip(TEXTS, bpe.encode(TEXTS, path)):
        expected = library.encode(text or "", add_special_tokens=False).ids
        assert ids.tolist() == expected
        assert bpe.decode(ids, path) == library.decode(expected, skip_special_tokens=False)


def test_encoding_equals_the_library_for_young_letters_and_marks():
    """Letters and marks that Unicode versions disagree about, each within a word, and marks out of order."""
    path = bpe.default_tokenizer_path()
    library = Tokenizer.from_file(path)
    codes = [*range(0x80, 0x2000), *range(0xA700, 0xAC00), *range(0x10D40, 0x10F00), *range(0x1E000, 0x1E900)]
    texts = [f"a{chr(c)}b {chr(c)}" for c in codes] + ["\u0899\u0327 x\u0327\u0899", "ΟΔΟΣ ΟΔΟΣ."]
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids.tolist() for ids in bpe.encode(texts, path)] == expected


def test_ids_and_decoded_text_as_columns(docs):
    path = bpe.default_tokenizer_path()
    out = bpe.add_decoded_text(bpe.add_token_ids(docs, path), path).collect()
    assert len(out) == docs.count()
    assert all(r["decoded"] == bpe.decode(r["token_ids"], path) and r["score"] in ("s", None) for r in out)
    assert {len(r["token_ids"]) for r in out if not (r["text"] or "").strip()} == {0}


def test_packing_places_every_piece_once_without_gaps(docs, empty):
    packed = packing.pack(packing.cut_documents(docs, bpe.default_tokenizer_path())).collect()
    ends = collections.defaultdict(list)
    for r in packed:
        ends[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in ends.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
    assert len(ends) == -(-sum(r["length"] for r in packed) // packing.SEQUENCE_TOKENS)
    assert packing.pack(packing.cut_documents(empty, bpe.default_tokenizer_path())).count() == 0


def test_bin_completion_reaches_the_lower_bound():
    lengths = np.random.default_rng(3).integers(1, 3000, 5000)
    sequence, _ = packing.pack_lengths(lengths)
    assert np.bincount(sequence, lengths).max() <= packing.SEQUENCE_TOKENS
    assert sequence.max() + 1 <= -(-lengths.sum() // packing.SEQUENCE_TOKENS) + 1


@pytest.mark.parametrize("length, count", [(1, 10_000), (10, 5_000)])
def test_short_pieces_fill_whole_sequences(length, count):
    sequence, _ = packing.pack_lengths(np.full(count, length))
    assert np.bincount(sequence).max() == packing.SEQUENCE_TOKENS // length
    assert sequence.max() + 1 == -(-count // (packing.SEQUENCE_TOKENS // length))


def test_rule_measures_by_brute_force(docs, empty):
    for r in rules.judge(docs).collect():
        text, own = r["text"] or "", WORD.findall(r["text"] or "")
        runs = [tuple(own[i : i + 5]) for i in range(len(own) - 4)]
        n = collections.Counter(runs)
        repeated = {k for i, run in enumerate(runs) if n[run] > 1 for k in range(i, i + 5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert r["n_words"] == len(own) and r["word_chars"] == sum(map(len, own))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert r["n_dup_lines"] == len(lines) - len(set(lines)) and r["n_repeat_words"] == len(repeated)
        assert r["base_failed"] == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))
        assert not (r["base_failed"] and r["kept"])
    assert rules.judge(empty).count() == 0 and rules.keep_clean(empty).count() == 0


def test_cascade_order_does_not_change_the_verdict(docs):
    kept = {r["doc_id"] for r in rules.keep_clean(docs).collect()}
    assert kept == {r["doc_id"] for r in rules.judge(docs).where("kept").collect()}
    assert 8 not in kept and 0 in kept


def test_licence_phrases_by_brute_force(docs, empty):
    between = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans(licences.UPPER, licences.LOWER)
    scanned = licences.scan(docs).collect()
    assert len(scanned) == docs.count()
    for r in scanned:
        own = between.findall((r["text"] or "").translate(lower))
        expected = {(p, i) for p in licences.BASE_PHRASES for i in range(len(own)) if own[i : i + len(p.split())] == p.split()}
        assert {(x["phrase"], x["start"]) for x in r["found"]} == expected and r["n_words"] == len(own)
    assert licences.summarize(licences.scan(empty)).count() == 0


def test_licence_summary_by_hand(spark):
    text = "CC BY 4.0, all rights reserved. Again: all rights reserved"
    row = licences.summarize(licences.scan(spark.createDataFrame([(7, text)], "doc_id long, text string"))).first()
    assert row.asDict() == {
        "doc_id": 7, "n_words": 11, "n_base": 3, "first_word": 0, "last_word": 8,
        "base_labels": "cc-by,reserved", "labels": "cc-by,reserved", "score": 8 / 11,
    }


def test_notices_are_found_whole_changed_and_cut_but_not_by_name(spark):
    """The notices' own wordings, and texts made up around them."""
    isc = next(n.wording for n in notices.NOTICES if n.label == "isc")
    rows = [(n.label, f"Widgets 1.0 by A. Nobody.\n/* {n.wording} */ More text.", 27) for n in notices.NOTICES]
    texts = [text for _, text, _ in rows] + [
        isc.replace("the above", "every"),  # one word less towards the end
        isc.split("use, ")[1],  # begins within the notice
        "Over lunch they compared the Apache License, the MIT License, ISC and the Mozilla Public License.",
        "Permission is a word, and so are software, purpose, fee, distribute and granted.",
    ]
    schema = "doc_id long, text string, notices string"
    found = licences.scan(spark.createDataFrame([(i, t, "replaced") for i, t in enumerate(texts)], schema)).orderBy("doc_id").collect()
    labels = [{x["label"] for x in r["notices"]} for r in found]
    assert labels == [{n.label} for n in notices.NOTICES] + [{"isc"}, {"isc"}, set(), set()]
    assert {x["start"] for r in found[: len(rows)] for x in r["notices"]} == {6}


def components_by_brute_force(texts, size, percent):
    sets = []
    for t in texts:
        own = words(t)
        sets.append({tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set())
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and root[i] != root[j]:
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root, [len(s) for s in sets]


def test_similar_documents_by_brute_force(spark, empty):
    rng = np.random.default_rng(5)
    texts = list(TEXTS)
    for _ in range(12):  # families of copies that drift apart, and some exact copies
        own = [f"w{x}" for x in rng.integers(0, 400, 60)]
        for _ in range(8):
            own = list(own)
            own[rng.integers(0, 60)] = "changed"
            texts.append(" ".join(own))
        texts.append(texts[-1])
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for size, percent in ((4, 85), (5, 80)):
        root, sizes = components_by_brute_force(texts, size, percent)
        for r in overlap.join_similar(frame, size, percent).collect():
            assert (r["component_id"], r["n_shingles"]) == (root[r["doc_id"]], sizes[r["doc_id"]])
    assert overlap.join_similar(empty).count() == 0


def test_one_document_of_each_group_stays(docs, empty):
    kept = overlap.keep_one_of_each(docs)
    texts = [r["text"] for r in kept.collect()]
    assert kept.columns == docs.columns
    assert len([t for t in texts if words(t) == words(TEXTS[0])]) == 1
    assert "another text under an id that is taken already" in texts and None in texts and "" in texts
    assert overlap.keep_one_of_each(empty).count() == 0


def test_t_occurrence_equals_counting():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 300, rng.integers(1, 200))).astype(np.uint64) for _ in range(60)]
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(60), [len(s) for s in sets])
    order = np.lexsort((owner, hashes))
    for least in (1, 20, 60):
        needed = np.full(60, least)
        found = overlap.t_occurrence(sets[0], hashes[order], owner[order], needed)
        assert found.tolist() == [i for i, s in enumerate(sets) if len(np.intersect1d(s, sets[0])) >= least]


def test_word_scores_by_brute_force(docs, empty):
    is_training = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))
    rows = docs.select("doc_id", "text").collect()
    counts = collections.Counter(w for r in rows if r["doc_id"] is None or r["doc_id"] % 3 for w in [*words(r["text"]), None])
    total = sum(counts.values())
    expected = sorted(
        (len(own), round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own), 6))
        for own in ([*words(r["text"]), None] for r in rows)
    )
    out = scoring.score(docs, is_training).collect()
    assert sorted((r["n_tokens"], round(r["base_score"], 6)) for r in out) == expected
    assert all(r["score"] <= 0 and r["train_tokens"] == total for r in out)
    assert scoring.score(empty, F.lit(True)).count() == 0


def test_byte_model_gives_probabilities(spark):
    """The chances of all next bytes add up to one."""
    from slicecopy.llm import context_mixing as mixing

    training = spark.createDataFrame([("abc abd abc",), ("abe",)], "text string")
    model = mixing.fit(training, training)
    total = 0.0
    for byte in range(256):
        p = 0.0
        for depth in range(8):
            sofar, bit = np.array([(byte | 256) >> (8 - depth)]), byte >> (7 - depth) & 1
            mix = mixing.mixed(model, [np.zeros(1, np.int64)] * 3, sofar)[1]
            p -= math.log1p(math.exp(float((mix + model.refined[mixing.step_of(mix, sofar)])[0]) * (-1 if bit else 1)))
        total += math.exp(p)
    assert total == pytest.approx(1, abs=1e-4)


def test_byte_model_learns_from_every_training_text(spark):
    """Scores equal those of a model whose mixing was learnt from all training texts, and those read bit by bit."""
    from slicecopy.llm import context_mixing as mixing

    rng = np.random.default_rng(3)
    made_up = [" ".join("abcde"[x] * (1 + i % 7) for x in rng.integers(0, 5, 12)) for i in range(900)]
    frame = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string")
    model = mixing.fit(frame, frame)
    found = {r["doc_id"]: r["score"] for r in scoring.score(frame, F.lit(True)).collect()}
    for i in (0, 5, 899):
        expected, data = 0.0, [0, 0, 0, *made_up[i].encode(), 0]
        for at in range(3, len(data)):
            run = np.array([sum(b << 8 * k for k, b in enumerate(reversed(data[at - 3 : at + 1])))], np.uint32)
            for sofar, bit in mixing.bits(run & np.uint32(255)):
                mix = mixing.mixed(model, mixing.contexts(run), sofar)[1]
                mix = float((mix + model.refined[mixing.step_of(mix, sofar)])[0])
                expected -= math.log10(1 + math.exp(-mix if bit[0] else mix))
        assert found[i] == pytest.approx(expected, rel=1e-4)

    def loss(weights):
        return -mixing.scorer(model._replace(weights=weights, refined=0 * model.refined))(pa.array(made_up)).sum()

    for change in (0.9, 1.1):
        assert loss(model.weights) <= loss((model.weights * change).astype(np.float32))


@pytest.fixture(scope="module")
def real(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


def test_held_out_toxicity(spark, data_root, empty):
    documents, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    scored = toxicity.learn_and_score(documents, labels.where("doc_id % 5 <> 0")).where("doc_id % 5 = 0").join(labels, "doc_id").collect()
    found, toxic = ({r["doc_id"] for r in scored if x(r)} for x in (lambda r: r["score"] >= 0.5, lambda r: r["toxic"] == 1))
    assert len(found & toxic) >= 0.8 * len(toxic) and len(found & toxic) >= 0.95 * len(found)
    assert toxicity.learn_and_score(empty, labels).count() == 0


def test_held_out_language(real, empty):
    documents, _ = real
    model = language.fit(documents.where("doc_id % 4 <> 2"))
    found = language.identify(documents.where("doc_id % 4 = 2"), model).collect()
    assert np.mean([r["lang_pred"] == r["lang"] for r in found]) >= 0.95
    odd = language.identify(empty.sparkSession.createDataFrame([(None,), ("",), ("12 !?",)], "text string"), model).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}
    assert language.identify(empty, language.fit(empty.withColumn("lang", F.lit("en")))).count() == 0


def test_resampling_keeps_good_documents(real, empty):
    documents, labels = real
    drawn = importance.resample(documents, labels).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    share = dict(map(tuple, drawn))
    assert share[1] >= 0.97 and share[0] <= share[1] - 0.3
    assert importance.resample(documents, labels, k=100).where("kept").count() == pytest.approx(100, abs=5)
    assert importance.resample(empty, labels).count() == 0


def test_last_drawn_key_by_sorting(spark):
    """Made-up keys with ties, far apart and close together."""
    keys = [1e9, 3.0, 3.0, 3.0, 3.0 + 1e-12, -5.0, 0.0, *np.random.default_rng(1).normal(size=500)]
    table = spark.createDataFrame([(float(x),) for x in keys], "rank_key double")
    ranked = sorted(keys, reverse=True)
    for k in (1, 2, 3, 5, 250, len(keys)):
        assert importance.threshold(table, k) == ranked[k - 1]
    assert importance.threshold(table, len(keys) + 1) == -math.inf and importance.threshold(table, 0) == math.inf


def test_draw_follows_importance(spark):
    """Sure documents are always drawn, hopeless ones never, and those between in proportion."""
    noise = -F.log(-F.log((F.pmod(F.xxhash64("id"), F.lit(1 << 40)) + 0.5) / float(1 << 40)))
    ratio = F.element_at(F.array(F.lit(0.0), F.lit(-4.0), F.lit(-6.0), F.lit(-40.0)), (F.col("id") % 4 + 1).cast("int"))
    weighed = spark.range(8000).withColumn("log_ratio", ratio).withColumn("rank_key", ratio + noise)
    drawn = importance.draw(weighed).where("kept").groupBy("log_ratio").count().collect()
    share = {r["log_ratio"]: r["count"] / 2000 for r in drawn}
    expected = {x: 1 - math.exp(-importance.EXPECTED_COPIES * math.exp(x)) for x in (0.0, -4.0, -6.0)}
    assert share == pytest.approx(expected, abs=0.04)


def test_resampling_handles_odd_rows(docs, real):
    _, labels = real
    drawn = importance.resample(docs, labels).collect()
    assert len(drawn) == docs.count() and all(r["kept"] in (True, False) for r in drawn)
    assert {r["log_ratio"] for r in drawn if not words(r["text"])} == {0.0}


def test_language_is_learnt_from_rows_without_ids(spark):
    """Made-up rows that all lack an id: a bounded share of them is used, and suffices."""
    said = {"en": "the house is old and the garden is green", "de": "das haus ist alt und der garten ist schön"}
    rows = [(None, f"{text} {i}", lang) for lang, text in said.items() for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(table, language.fit(table, docs_per_language=50)).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found)
