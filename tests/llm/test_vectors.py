"""Vector search and links against brute force over all pairs."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from indicia.llm import vector_links, vector_search
from indicia.llm.vector_links import close_pairs, link_vectors
from indicia.llm.vector_search import search


def clustered(n, size, seed):
    """Made-up vectors: near and exact copies of a third of them, at all distances around the threshold."""
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n, size))
    for i in range(n // 3, n):
        if rng.random() < 0.7:
            base[i] = base[rng.integers(0, n // 9)] + rng.choice([0, 0.05, 0.3, 0.45]) * rng.normal(size=size)
    return base.astype(np.float32)


ODD = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [3e38, 3e38], [1e-30, 1e-30], [1.0]]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(clustered(700, 32, 1))] + [(1000 + i, v, None) for i, v in enumerate(ODD)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string").repartition(5).cache()


def as_double(v):
    return v is not None and len(v) > 0 and all(x is not None and math.isfinite(x) for x in v) and np.array(v, float)


@pytest.mark.parametrize("steps", [(8192, 1024), (100, 9)])
def test_search_equals_brute_force(vectors, monkeypatch, steps):
    monkeypatch.setattr(vector_search, "CANDIDATES_A_BLOCK", steps[0])
    monkeypatch.setattr(vector_search, "QUERIES_A_BLOCK", steps[1])
    whole = {r.vec_id: [math.floor(256 * x) for x in v] for r in vectors.collect() if (v := as_double(r.embedding)) is not False}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        score = lambda i: max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(whole[q], whole[i]))))
        want += [(q, k + 1, i, s) for k, (s, i) in enumerate(sorted(((score(i), i) for i in whole if i != q), key=lambda x: (-x[0], x[1]))[:5])]
    assert sorted(map(tuple, search(vectors, F.col("id") % 10 == 0, 5).collect())) == sorted(want)


def test_search_of_few_rows_and_ties(spark):
    rows = [(0, [1.0]), (0, [1.0]), (3, [2.0]), (2, [2.0]), (None, [9.0])]
    few = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert sorted(map(tuple, search(few, F.col("id") == 0, 5).collect())) == [(0, 1, 2, 131072), (0, 2, 3, 131072)]
    assert search(few.limit(0), F.col("id") == 0, 5).count() == 0


@pytest.mark.parametrize("block", [1024, 40])
def test_links_equal_brute_force(vectors, monkeypatch, block):
    monkeypatch.setattr(vector_links, "VECTORS_A_BLOCK", block)
    monkeypatch.setattr(vector_links, "VECTORS_A_BUCKET", 60)
    rows = {r.vec_id: v for r in vectors.collect() if (v := as_double(r.embedding)) is not False and v.any()}
    unit = {i: v / abs(v).max() / np.linalg.norm(v / abs(v).max()) for i, v in rows.items()}
    near = {i: {j for j in unit if j != i and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9} for i in unit}
    least = {r.vec_id: r.vec_id for r in vectors.collect()}
    for _ in range(50):
        for i, others in near.items():
            least[i] = min([least[i], *(least[j] for j in others)])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(vectors, 0.9).collect()}
    assert got == {i: (len(near.get(i, ())), c, c == i) for i, c in least.items()}


def test_links_of_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(4, [1.0, 1.0]), (4, [1.0, 1.0]), (None, [1.0, 1.1]), (2, None)], "vec_id long, embedding array<double>")
    assert sorted(link_vectors(rows, 0.9).collect(), key=str) == sorted([(2, 0, 2, True), (4, 2, 4, True), (4, 2, 4, True), (None, 2, 4, False)], key=lambda r: f"Row(vec_id={r[0]}")
    assert link_vectors(rows.limit(0), 0.9).count() == 0


def test_estimates_leave_no_pair_out():
    vectors = clustered(900, 64, 3).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    exact = unit @ unit.T
    near_threshold = abs(exact - 0.9) < 1e-12
    assert ((close_pairs(unit, 0.9) == (exact >= 0.9)) | np.eye(900, dtype=bool) | near_threshold).all()
