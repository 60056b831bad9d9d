"""Whitening against numpy, and its exact steps against whole-number arithmetic by hand."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
import pytest

from tunestar.llm import whitening
from tunestar.llm.common import table
from tunestar.llm.queries import whitened_embeddings


def by_numpy(x: np.ndarray, k: int):
    values, axes = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    values, axes = values[::-1][:k], axes[:, ::-1][:, :k]
    return (x - x.mean(0)) @ axes / np.sqrt(values), values / np.trace(np.cov(x.T.astype(float), bias=True))


def check(rows, ids, x, k=8):
    whitened, explained = by_numpy(x, k)
    total = x.sum(0)
    found = {}
    for r in rows:
        found.setdefault(r["vec_id"], {})[r["component"]] = r
    assert found.keys() == set(ids)
    signs = np.sign(np.array([[found[i][c]["whitened"] for c in range(1, k + 1)] for i in ids]) * whitened).sum(0)
    for at, i in enumerate(ids):
        assert len(found[i]) == k
        for c in range(k):
            r = found[i][c + 1]
            assert r["n"] == len(x) and r["explained"] == pytest.approx(explained[c], rel=1e-9)
            assert r["whitened"] == pytest.approx(np.sign(signs[c]) * whitened[at, c], abs=1e-7)
            assert int(r["deviation"]) == sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(x[at], total))
            assert r["identity_error"] < 1e-9


def test_embeddings(spark, sf0001):
    rows = [r for r in table(spark, sf0001, "embeddings").collect()]
    x = np.array([[int(1024 * float(c) // 1) + 100000 for c in r["embedding"]] for r in rows])
    check(whitened_embeddings(spark, sf0001).collect(), [r["vec_id"] for r in rows], x)


def test_odd_rows(spark, tmp_path):
    rng = random.Random(1)
    good = [(i, [rng.gauss(0, 1) * 2.0 ** k for k in range(4)]) for i in range(50)]
    bad = [(90, None), (91, [1.0, None, 1.0, 1.0]), (92, [float("nan")] * 4), (93, [float("-inf"), 0.0, 0.0, 0.0])]
    spark.createDataFrame([(*r, 0) for r in good + bad], "vec_id long, embedding array<float>, component int").repartition(3).write.parquet(
        f"{tmp_path}/embeddings.parquet")
    stored = {r["vec_id"]: r["embedding"] for r in table(spark, str(tmp_path), "embeddings").collect()}
    x = np.array([[int(1024 * c // 1) for c in stored[i]] for i, _ in good])
    check(whitened_embeddings(spark, str(tmp_path)).collect(), [i for i, _ in good], x, 4)


def whitened(spark, vectors):
    return whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, vector array<long>")).collect()


def test_without_variance_there_are_no_components(spark):
    assert whitened(spark, []) == whitened(spark, [[1, 2]]) == whitened(spark, [[3, 4]] * 5) == whitened(spark, [[], None]) == []


def test_repeated_eigenvalues_and_missing_variance(spark):
    rows = whitened(spark, [[1, 0, 0], [-1, 0, 0], [0, 1, 0], [0, -1]])  # a square; the last vector is short
    assert len(rows) == 8 and all(r["explained"] == pytest.approx(0.5) and r["identity_error"] < 1e-12 for r in rows)


def test_large_components_are_exact(spark):
    rng = random.Random(5)
    x = [[rng.randrange(-10 ** 15, 10 ** 15), rng.randrange(1000)] for _ in range(20)]
    rows = whitened(spark, x)
    assert len(rows) == 40 and max(r["identity_error"] for r in rows) < 1e-6
    total = [sum(c) for c in zip(*x)]
    assert {r["vec_id"]: int(r["deviation"]) for r in rows} == {
        i: sum((20 * a - s) ** 2 for a, s in zip(v, total)) for i, v in enumerate(x)}


def test_sums_of_products_are_exact():
    rng = random.Random(2)
    x = [[rng.randrange(-10 ** size, 10 ** size) for size in (1, 6, 12, 18)] for _ in range(5000)]
    assert whitening.products(np.array(x)).tolist() == [[sum(r[i] * r[j] for r in x) for j in range(4)] for i in range(4)]


def test_characteristic_polynomial_and_roots(spark):
    rng = random.Random(6)
    b = np.array([[rng.randrange(-50, 50) for _ in range(6)] for _ in range(4)], object)
    m = b.T @ b  # rank 4, so two eigenvalues are zero
    c = whitening.characteristic_polynomial(spark, m)
    # Newton's sums of powers.
    power, sums = np.eye(6, dtype=int).astype(object), []
    expected = [Fraction(1)]
    for k in range(1, 7):
        power = power @ m
        sums.append(int(np.trace(power)))
        expected.append(-sum(expected[k - i] * sums[i - 1] for i in range(1, k + 1)) / k)
    assert c == expected[::-1]
    values = np.linalg.eigvalsh(m.astype(float))[::-1]
    assert whitening.largest_roots(c, 8) == [int(v) for v in values[:4]]
    assert whitening.largest_roots([-27, 27, -9, 1], 2) == [2, 2]  # (x - 3) ** 3: not above 3, but above 2
