"""Principal components by contour integration, and whitened vectors, against numpy and exact whole numbers."""

import math

import numpy as np
import pytest

from passline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n int"


def _matrix(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return turn * np.array(values) @ turn.T


@pytest.mark.parametrize("values", [
    [9, 7, 5, 3, 2, 1.5, 1, 0.9, 0.8, 0.1], [5, 5, 5, 1, 1, 1, 1, 1, 1, 1], [1] * 12, [1e6, 1, 1e-3, 1e-4], [4, 0, 0], [3],
    np.geomspace(1, 1e-6, 40), [1 + i * 1e-3 for i in range(30)], [2.0, 2.0 - 1e-8, 1, 0.5]])
def test_components_match_the_eigenvectors(values):
    matrix = _matrix(values)
    found, vectors = whitening.leading_components(matrix, 8)
    wanted = sorted((v for v in values if v > 0), reverse=True)[:8]
    assert np.allclose(found, wanted, rtol=1e-9, atol=1e-13 * max(values))
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * max(values)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-8)


def test_inertia_counts_eigenvalues_on_both_sides():
    rng = np.random.default_rng(3)
    for matrix in [*(x + x.T for x in rng.normal(size=(20, 7, 7))), np.array([[0.0, 1], [1, 0]]), np.zeros((3, 3))]:
        values = np.linalg.eigvalsh(matrix)
        for shift in (-1.0, 0.0, 0.5):
            assert whitening.eigenvalues_above(matrix, shift) == (values > shift).sum()


def _write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return whitening.run_whitened_embeddings(spark, folder).collect()


def test_whitened_vectors_match_a_plain_computation(spark, scratch):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12)) * 0.1).astype(np.float32)
    odd = [(900, None, 0), (901, [math.nan] * 12, 0), (902, [None] * 12, 0), (903, [math.inf] + [0.0] * 11, 0), (904, [1e30] * 12, 0)]
    rows = [(i, v.tolist(), 5) for i, v in enumerate(data)] + [(0, data[0].tolist(), 5), (None, data[1].tolist(), 5)]
    found = _write(spark, scratch, rows + odd)
    x = np.array([[math.floor(1024 * float(c)) + 100_000 for c in r[1]] for r in rows])
    n, total = len(x), x.sum(axis=0)
    covariance = (x - total / n).T @ (x - total / n) / n
    values, vectors = np.linalg.eigh(covariance)
    assert len(found) == 8 * n and {r.n for r in found} == {n} and {r.component for r in found} == set(range(1, 9))
    assert len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9
    sign = {}
    for r in found:
        if r.vec_id is None:
            continue
        at, e = r.vec_id, values[-r.component]
        wanted = (x[at] - total / n) @ vectors[:, -r.component] / math.sqrt(e)
        assert sign.setdefault(r.component, np.sign(wanted * r.whitened)) * wanted == pytest.approx(r.whitened, rel=1e-8, abs=1e-9)
        assert r.explained == pytest.approx(e / np.trace(covariance), rel=1e-10)
        assert r.deviation == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[at], total))


def test_lengths_are_whitened_apart_and_large_entries_exactly(spark):
    rows = [(i, [float(i), 2.0 ** 40 * (i % 3)], 0) for i in range(10)] + [(20 + i, [float(i * i)], 0) for i in range(4)] + [(30, [], 0)]
    found = {r.vec_id: r for r in whitening.whitened(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")).collect()}
    assert [found[i].n for i in (0, 20, 30)] == [10, 4, 1]
    assert [len(found[i].whitened) for i in (0, 20, 30)] == [1, 1, 0]
    x = [[1024 * int(c) + 100_000 for c in v] for _, v, _ in rows[:10]]
    assert all(found[i].deviation == sum((10 * a - sum(o)) ** 2 for a, o in zip(x[i], zip(*x))) for i in range(10))
    assert np.std([found[20 + i].whitened[0] for i in range(4)]) == pytest.approx(1)


def test_tables_without_variance_have_no_components(spark, scratch):
    assert _write(spark, f"{scratch}/none", []) == []
    assert _write(spark, f"{scratch}/one", [(1, [1.0, 2.0], 0)]) == []
    assert _write(spark, f"{scratch}/same", [(i, [1.0, 2.0], 0) for i in range(5)]) == []
