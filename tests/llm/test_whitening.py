"""Whitened vectors against exact fractions and numpy's own covariance."""

import math
from fractions import Fraction

import numpy as np
import pytest

from indicia.llm.whitening import whiten


def made_up(kind):
    rng = np.random.default_rng(5)
    mixed = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) * {"usual": 1, "huge": 1e7}[kind]
    rows = [(i, v.tolist()) for i, v in enumerate(mixed)]
    return rows + [(i, rows[7][1]) for i in range(1000, 1200)] + [(None, rows[3][1]), (5, rows[5][1]), (2000, [1.5, -2.0])]


ODD = [(3000, None), (3001, []), (3002, [1.0, None]), (3003, [float("nan")] * 6), (3004, [float("inf")] * 6)]


@pytest.mark.parametrize("kind", ["usual", "huge"])
def test_whitened_rows(spark, kind):
    rows = made_up(kind)
    vectors = spark.createDataFrame([(*r, "clash") for r in rows + ODD], "vec_id long, embedding array<double>, x string").repartition(4)
    got = whiten(vectors, 4).collect()
    whole = [tuple(math.floor(64 * c) + 1_000_000 for c in [*v, *[0.0] * (6 - len(v))]) for _, v in rows]
    fit = sorted(set(whole))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = [[Fraction(n * c - s, n) for c, s in zip(x, sums)] for x in fit]
    covariance = np.array([[float(sum(r[i] * r[j] for r in centred) / n) for j in range(6)] for i in range(6)])
    values, directions = np.linalg.eigh(covariance)
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n} and max(r.identity_error for r in got) < 1e-9
    deviation = lambda x: d if (d := sum((n * c - s) ** 2 for c, s in zip(x, sums))) < 2**63 else None
    assert sorted(((r.vec_id, r.deviation) for r in got if r.component == 1), key=str) == sorted(((i, deviation(x)) for (i, _), x in zip(rows, whole)), key=str)
    for k in range(1, 5):
        mine = {r.vec_id: r for r in got if r.component == k}
        assert mine[0].explained == pytest.approx(values[-k] / values.sum(), rel=1e-9)
        want = np.array([[float(Fraction(n * c - s, n)) for c, s in zip(x, sums)] for x in whole]) @ directions[:, -k] / math.sqrt(values[-k])
        sign = np.sign(want[0] * mine[0].whitened)
        assert [mine[i].whitened for i, _ in rows] == pytest.approx(list(sign * want), abs=1e-7)


def test_few_directions_and_empty_tables(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert {r.component for r in whiten(line).collect()} == {1}
    assert whiten(line.limit(1)).count() == 0 and whiten(line.limit(0)).count() == 0
