"""Exact set-similarity join of documents on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold, that is, when they share at least T shingles.  Equal sets are handled
once.  The join finds every component of links without listing all pairs:

1. Shingles have one global order with the most frequent last.  Two sets that
   link must share one of the first ``n - ceil(t n) + 1`` shingles of each, so
   only those enter the inverted lists, and passages that many documents share
   stay out of them.
2. In every list, all sets are compared with one *pivot*.  Copies of one text
   join into a component this way, with as many comparisons as copies.
3. What is left are pairs of one list in different components.  Sketches bound
   how much two sets share, first short ones kept in the lists, then ones as long
   as the sets are large; every pair within both bounds is compared.

Comparing is a T-occurrence search over the inverted lists of a batch of
candidates (DivideSkip): short lists are merged by counting, and only candidates
that can still reach T are looked up in the long lists by binary search.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slicecopy.functions.joins import small_side
from slicecopy.functions.ordering import materialize
from slicecopy.llm.graph import components, smallest_ids, stored
from slicecopy.llm.text import mix, slices, windows, with_columns, words

#: Frequent shingles that go to the end of the global order; sent to every task (4 MB).
FREQUENT_SHINGLES = 1 << 19

#: Lists of ids up to this length (16 MB) are sent to every task instead of moving texts.
SMALL_ROWS = 1_000_000

#: Bits of the sketch that rules out most dissimilar pairs of a list.
SKETCH_BITS = 256

#: Bits of the longest sketch; up to this size a sketch has one or two bits a shingle.
LONGEST_SKETCH_BITS = 1 << 24

#: Rounds in which sets are compared with pivots before all remaining pairs are.
PIVOT_ROUNDS = 1


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of neighbouring texts: (first text, hashes, where each text's begin)."""
    for part in slices(column):
        hashes, text = windows(words(part), size)
        order = np.lexsort((hashes, text))
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        hashes, text = hashes[new], text[new]
        yield part.first, hashes, np.searchsorted(text, np.arange(len(part.starts)))


def set_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set, the same for equal sets."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes + np.uint64(1)), out=sums[1:])
    return mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """Parity of the number of shingles in each of at least as many buckets, packed into bytes.

    Sets differ in at least as many shingles as their sketches do in bits.
    """
    size = min(LONGEST_SKETCH_BITS, max(SKETCH_BITS, 1 << len(hashes).bit_length()))
    odd = np.bincount((hashes >> np.uint64(40)).astype(np.int64) % size, minlength=size) & 1
    return np.packbits(odd.astype(bool))


def folded(bits: np.ndarray, size: int) -> np.ndarray:
    """The sketch that the same set has with ``size`` bytes, a power of two."""
    return np.bitwise_xor.reduce(bits.reshape(-1, size), axis=0)


def describe(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, class, sketch, long_sketch``: each document's set size, set key and sketches.

    An empty set has no key.
    """

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, starts in shingle_sets(batch.column(1), size):
                n = np.diff(starts)
                long = [sketch(hashes[a:b]) for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(n)),
                        pa.array(n),
                        pa.array(set_keys(hashes, starts), mask=n == 0),
                        pa.array([folded(x, SKETCH_BITS // 8).view(np.int64) for x in long], pa.list_(pa.int64())),
                        pa.array([x.tobytes() for x in long], pa.binary()),
                    ],
                    ["doc_id", "n_shingles", "class", "sketch", "long_sketch"],
                )

    schema = "doc_id long, n_shingles long, class long, sketch array<long>, long_sketch binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sets, schema)


def frequent_shingles(docs: DataFrame, size: int, most: int = FREQUENT_SHINGLES) -> np.ndarray:
    """The shingles that most documents hold, rarest first.

    Counts, over all documents, shingles that three documents of one batch
    share.  The result only orders the join and never changes what it finds.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [hashes for _, hashes, _ in shingle_sets(batch.column(0), size)]
            if held:
                found, n = np.unique(np.concatenate(held), return_counts=True)
                often = n > 2
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], ["shingle", "n"])

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "shingle").limit(most).toPandas()
    return top["shingle"].to_numpy(np.int64).view(np.uint64)[::-1].copy()


def prefixes(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``shingle, class, n`` for the shingles of each set that enter the inverted lists.

    Equal sets in a batch are listed once; copies across batches repeat rows.
    """

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_value = np.argsort(frequent)
        values = frequent[by_value]
        for batch in batches:
            for _, hashes, starts in shingle_sets(batch.column(0), size):
                n, keys = np.diff(starts), set_keys(hashes, starts)
                rank = np.zeros(len(hashes), np.int64)
                if len(values):
                    at = np.minimum(np.searchsorted(values, hashes), len(values) - 1)
                    rank = np.where(values[at] == hashes, by_value[at] + 1, 0)
                text = np.repeat(np.arange(len(n)), n)
                order = np.lexsort((hashes, rank, text))
                place = np.arange(len(hashes)) - starts[:-1][text]
                first = np.zeros(len(n), bool)
                first[np.unique(keys, return_index=True)[1]] = True
                used = first[text] & (place < (n - (percent * n + 99) // 100 + 1)[text])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[order][used].view(np.int64)), pa.array(keys[text][used]), pa.array(n[text][used])],
                    ["shingle", "class", "n"],
                )

    return docs.select("text").mapInArrow(lists, "shingle long, class long, n long")


def t_occurrence(query: np.ndarray, hashes: np.ndarray, owner: np.ndarray, needed: np.ndarray) -> np.ndarray:
    """Candidates that hold at least ``needed`` of the query's shingles.

    ``hashes`` and ``owner`` list the candidates' shingles, sorted by shingle
    and then by candidate; ``needed`` has one entry per candidate.
    """
    begins, ends = np.searchsorted(hashes, query, "left"), np.searchsorted(hashes, query, "right")
    lengths = ends - begins
    begins, ends, lengths = begins[lengths > 0], ends[lengths > 0], lengths[lengths > 0]
    if not len(lengths):
        return np.flatnonzero(needed <= 0)
    # How many lists to probe instead of merging: more when T is high and lists are long.
    least = int(needed.min())
    n_long = max(0, min(least - 1, len(lengths), int(least / (0.0085 * np.log2(lengths.max() + 1) + 1))))
    order = np.argsort(lengths, kind="stable")
    short, long = order[: len(order) - n_long], order[len(order) - n_long :]
    spans = lengths[short]
    at = np.repeat(begins[short] - (np.cumsum(spans) - spans), spans) + np.arange(spans.sum())
    counts = np.bincount(owner[at], minlength=len(needed))
    alive = np.flatnonzero(counts >= needed - n_long)
    for left, k in zip(range(n_long - 1, -1, -1), long):
        members = owner[begins[k] : ends[k]]
        place = np.minimum(np.searchsorted(members, alive), len(members) - 1)
        counts[alive] += members[place] == alive
        alive = alive[counts[alive] >= needed[alive] - left]
    return alive


def sets_of(docs: DataFrame, described: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``class, shingles`` of the wanted classes, read again from one document of each."""
    wanted = small_side(materialize(wanted), SMALL_ROWS)
    ids = described.join(wanted, "class", "left_semi").groupBy("class").agg(F.min("doc_id").alias("id")).select("id").distinct()
    same = F.col("doc_id").eqNullSafe(F.col("id"))
    chosen = docs.select(F.col("doc_id").cast("long"), "text").join(small_side(materialize(ids), SMALL_ROWS), same, "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, hashes, starts in shingle_sets(batch.column(0), size):
                parts = [hashes[a:b].tobytes() for a, b in zip(starts, starts[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(set_keys(hashes, starts)), pa.array(parts, pa.binary())], ["class", "shingles"])

    found = chosen.select("text").mapInArrow(sets, "class long, shingles binary")
    return stored(found.join(wanted, "class", "left_semi").dropDuplicates(["class"]))


def linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets reach the similarity."""
    a = sets.select(F.col("class").alias("a"), F.col("shingles").alias("query"))
    b = sets.select(F.col("class").alias("b"), F.col("shingles").alias("candidate"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, len(whole), 512):
                batch = whole.slice(first, 512)
                queries, others = batch.column(0).to_numpy(), batch.column(1).to_numpy()
                order = np.argsort(queries, kind="stable")
                found = []
                for rows in np.split(order, np.flatnonzero(np.diff(queries[order])) + 1):
                    query = np.frombuffer(batch.column(2)[int(rows[0])].as_py(), np.uint64)
                    held = [np.frombuffer(batch.column(3)[int(r)].as_py(), np.uint64) for r in rows]
                    sizes = np.array([len(h) for h in held])
                    hashes, owner = np.concatenate(held), np.repeat(np.arange(len(held)), sizes)
                    by_hash = np.lexsort((owner, hashes))
                    # 100 * shared >= percent * (both sizes - shared)
                    needed = -(-percent * (len(query) + sizes) // (100 + percent))
                    found.append(rows[t_occurrence(query, hashes[by_hash], owner[by_hash], needed)])
                hit = np.concatenate(found) if found else np.zeros(0, int)
                yield pa.RecordBatch.from_arrays([pa.array(queries[hit]), pa.array(others[hit])], ["a", "b"])

    # Joined with the query last, so that rows of one query tend to arrive together.
    return pairs.join(b, "b").join(a, "a").select("a", "b", "query", "candidate").mapInArrow(search, "a long, b long")


def compatible(x: str, y: str, percent: int) -> Column:
    """Whether sizes and sketches of two list rows still allow the similarity."""
    n, m = F.col(f"{x}.n"), F.col(f"{y}.n")
    differing = sum((F.bit_count(F.col(f"{x}.sketch")[k].bitwiseXOR(F.col(f"{y}.sketch")[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))
    # A share of percent / 100 leaves (100 - percent) / (100 + percent) of both sizes to differ.
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * differing <= (100 - percent) * (n + m))


def pairs_of(some: DataFrame, others: DataFrame, percent: int) -> DataFrame:
    """Pairs of rows that share a list, lie in different components and may be similar."""
    x, y = some.alias("x"), others.alias("y")
    apart = F.col("x.component") != F.col("y.component")
    met = x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & apart & compatible("x", "y", percent))
    return met.select(F.least("x.class", "y.class").alias("a"), F.greatest("x.class", "y.class").alias("b")).distinct()


def may_be_similar(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose long sketches still allow the similarity."""
    own = described.where("class is not null").groupBy("class").agg(F.first(F.struct("n_shingles", "long_sketch")).alias("own"))
    own = own.select("class", "own.*")
    a, b = own.toDF("a", "n", "x"), own.toDF("b", "m", "y")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = ([np.frombuffer(v.as_buffer(), np.uint8) for v in batch.column(k)] for k in (3, 4))
            sizes = [min(len(p), len(q)) for p, q in zip(x, y)]
            differing = [int(np.bitwise_count(folded(p, s) ^ folded(q, s)).sum()) for p, q, s in zip(x, y, sizes)]
            within = (100 + percent) * np.array(differing, np.int64) <= (100 - percent) * batch.column(2).to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(within))

    met = pairs.join(b, "b").join(a, "a").select("a", "b", F.expr("n + m"), "x", "y")
    return met.mapInArrow(check, "a long, b long")


def pivot_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Each list's sets against its pivot, unless they are in one component already.

    The pivot is the most central set, so that the lists of one group agree on it.
    """
    pivot = lists.groupBy("shingle").agg(F.max(F.struct("central", "class", "n", "component", "sketch")).alias("p"))
    return pairs_of(lists, pivot.select("shingle", "p.*"), percent)


def with_centrality(lists: DataFrame) -> DataFrame:
    """Adds ``central``: how many sets share a set's listed shingles, in proportion to its size.

    Of near copies, the text with the fewest changes of its own comes first.
    """
    members = lists.groupBy("shingle").agg(F.count("*").alias("members"))
    central = lists.join(members, "shingle").groupBy("class").agg((F.sum("members") / F.max("n")).alias("central"))
    return lists.join(central, "class")


def remaining_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """All pairs of a list in different components.

    At least one set of such a pair lies outside the list's largest component,
    so only those sets are paired with the others.
    """
    sizes = lists.groupBy("shingle", "component").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("shingle").agg(F.max_by("component", F.struct("size", "component")).alias("largest"), F.count("*").alias("parts"))
    outside = lists.join(largest.where("parts > 1"), "shingle").where("component <> largest")
    return pairs_of(outside.select(lists.columns), lists, percent)


def join_similar(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, class, component, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Shingles are runs of ``size`` words with A-Z lower-cased; a text with fewer
    words has one, a text without words none, and it links with nothing.
    Documents link from a similarity of ``percent`` / 100 on.  ``component_id``
    is the smallest id that links reach, or the own id.  Repeated rows and
    repeated ids are documents like any others.  ``class`` is equal for equal
    sets and ``component`` for linked ones; both are NULL for a text without words.
    """
    described = stored(describe(docs, size))
    prefix = stored(prefixes(docs, size, percent, frequent_shingles(docs, size)))
    shared = prefix.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    lists = stored(prefix.join(shared, "shingle", "left_semi").distinct())
    sketches = described.where("class is not null").groupBy("class").agg(F.first("sketch").alias("sketch"))
    lists = stored(with_centrality(lists.join(sketches, "class")))

    links, tried = None, None
    for step in range(PIVOT_ROUNDS + 1):
        grouped = lists.withColumn("component", F.col("class"))
        if links is not None:
            grouped = lists.join(components(links), F.col("class") == F.col("node"), "left").select(
                *lists.columns, F.coalesce("component", "class").alias("component")
            )
        grouped = stored(grouped)
        if step < PIVOT_ROUNDS:
            pairs = pivot_pairs(grouped, percent)
        else:
            pairs = remaining_pairs(grouped, percent)
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"))
        tried = pairs if tried is None else tried.union(pairs)
        pairs = stored(may_be_similar(pairs, described, percent))
        sets = sets_of(docs, described, pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct(), size)
        found = stored(linked(pairs, sets, percent))
        links = found if links is None else links.union(found)

    classes = described.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"))
    return described.join(smallest_ids(classes, links), "class", "left").select(
        "doc_id", "n_shingles", "class", "component", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near-duplicates: of each component one row stays, that of the smallest id.

    Texts without words are no one's duplicates and all stay.
    """

    def keys(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = [pa.array(set_keys(hashes, starts), mask=np.diff(starts) == 0) for _, hashes, starts in shingle_sets(batch.column("text"), size)]
        return [pa.concat_arrays(parts) if parts else pa.array([], pa.int64())]

    found = stored(join_similar(docs, size, percent)).where("class is not null")
    rows = found.groupBy("component", "doc_id", "class").agg(F.count("*").alias("copies"))
    first = rows.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "class")).alias("first"))
    same = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("class") == F.col("first.class"))
    # Only rows that go, or that are there more than once, have an entry.
    entries = stored(
        rows.join(first, "component").select(F.col("doc_id").alias("_id"), F.col("class").alias("_key"), "copies", same.alias("stays")).where("copies > 1 or not stays")
    )
    keyed = with_columns(docs, keys, {"_class": "long"})
    match = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_class") == F.col("_key"))
    single = keyed.join(entries, match, "left_anti").drop("_class")
    repeated = entries.where("stays")
    if repeated.isEmpty():
        return single
    return single.union(keyed.join(repeated, match, "left_semi").dropDuplicates(["doc_id", "_class"]).drop("_class"))
