"""Near-duplicate vectors and components against brute force."""

import numpy as np
import pytest

from slicecopy.llm import graph, vectors


def test_links_and_components_by_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = []
    for size in (1, 1, 2, 5, 40, 300):
        centre = rng.standard_normal(16)
        rows += [(centre + 0.05 * rng.standard_normal(16)).tolist() for _ in range(size)]
    rows += [rows[0]] * 50 + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0, 2.0], [2.0, 4.0]]
    frame = spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    valid = [i for i, v in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    links = {i: set() for i in range(len(rows))}
    for i in valid:
        for j in valid:
            a, b = np.array(rows[i]), np.array(rows[j])
            if i != j and len(a) == len(b) and a @ b >= 0.95 * np.linalg.norm(a) * np.linalg.norm(b):
                links[i].add(j)
    for r in vectors.near_duplicates(frame).collect():
        reached, new = {r["vec_id"]}, [r["vec_id"]]
        while new:
            new = [j for i in new for j in links[i] if j not in reached and not reached.add(j)]
        assert (r["n_links"], r["component_id"]) == (len(links[r["vec_id"]]), min(reached))
        assert r["kept"] == (r["vec_id"] == r["component_id"])
    assert vectors.near_duplicates(frame.limit(0)).count() == 0


@pytest.mark.parametrize("block", [vectors.BLOCK, 500])
def test_every_link_of_a_large_cluster_counts(spark, block):
    rng = np.random.default_rng(4)
    x = rng.standard_normal((5000, 16))
    x[:3000] = x[0] + 0.15 * rng.standard_normal((3000, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    expected = (x @ x.T >= 0.95).sum(axis=1) - 1
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    found = np.array([r["n_links"] for r in vectors.near_duplicates(frame, block=block).orderBy("vec_id").collect()])
    assert (found <= expected).all() and found.sum() >= (1 - vectors.MISSED) * expected.sum()


def test_components_of_a_chain_and_a_star(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = graph.components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
