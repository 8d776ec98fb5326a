"""Whitened vectors against numpy and Python's whole numbers."""

import numpy as np
import pytest

from railspark.llm import whitening


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_matches_numpy(spark, count_copies):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3
    vectors = np.concatenate([vectors, vectors[:1].repeat(200, axis=0), vectors[5:9]]).astype(np.float32)
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [1.0, float("-inf"), 1.0, 1.0, 1.0, 1.0], [1.0, 2.0]]
    rows = [(i, v, "clash") for i, v in enumerate([*vectors.tolist(), *odd])] + [(None, vectors[3].tolist(), "clash")]
    points = whitening.stepped_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string").repartition(3))
    found = whitening.whiten(points, 3, count_copies).toPandas()

    x = np.floor(256 * np.concatenate([vectors, vectors[3:4]]).astype(float)).astype(np.int64)
    fitted = x if count_copies else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x - sums / n) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert len(found) == 3 * len(x) and set(found.n) == {n} and found.identity_error.max() < 1e-9
    for k in range(3):
        own = found[found.component == k + 1]
        ids = own.vec_id.fillna(len(x) - 1).astype(int).to_numpy()
        assert own.deviation.astype(int).tolist() == ((n * x[ids] - sums) ** 2).sum(axis=1).tolist()
        assert np.allclose(np.abs(own.whitened), np.abs(expected[ids, k]), atol=1e-9) and abs(np.mean(np.sign(own.whitened) * np.sign(expected[ids, k]))) == 1
        assert np.allclose(own.explained, values[::-1][k] / values.sum())


def test_large_numbers_stay_exact(spark):
    x = [[2**52 + 1, -7], [2**52 - 9, 2**45], [5, 5], [2**60, 1]]
    found = whitening.whiten(spark.createDataFrame([*enumerate(x)], "vec_id long, x array<bigint>"), 1).collect()
    sums = [sum(c) for c in zip(*x)]
    assert {r.vec_id: int(r.deviation) for r in found} == {i: sum((4 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]])
def test_nothing_to_whiten(spark, rows):
    points = whitening.stepped_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert whitening.whiten(points).collect() == []
