import math

import numpy as np
import pytest

from orderlake.llm.whitening import component_rows, leading_eigenpairs, polar_factor, whiten


@pytest.mark.parametrize("values", [[3.0], [1, 2, 3], [5, 5, 5], [4, 4, 1, 1, 0, 0], [1e6, 1, 1e-6], range(1, 60)])
def test_eigenpairs(values):
    k = len(values)
    turn = np.linalg.qr(np.random.default_rng(k).normal(size=(k, k)))[0]
    a = turn * np.array(values, float) @ turn.T
    e, v = leading_eigenpairs(a, 16)
    assert np.allclose(e, sorted(values, reverse=True)[:16], rtol=1e-12, atol=1e-12 * max(values))
    assert np.allclose(a @ v, v * e, atol=1e-12 * max(values))
    assert np.allclose(v.T @ v, np.eye(len(e)), atol=1e-12)


def test_polar_factor_has_the_signs():
    assert np.allclose(polar_factor(np.diag([2.0, -1e-9, 5])), np.diag([1, -1, 1]))


def test_equals_plain_whitening(spark, odd_dir):
    rows = spark.read.parquet(f"{odd_dir}/embeddings.parquet")
    kept = [r for r in rows.collect() if r.embedding and all(c is not None and math.isfinite(c) for c in r.embedding)]
    x = np.floor(64 * np.array([r.embedding for r in kept], float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    away = fit - fit.mean(axis=0)
    e, v = np.linalg.eigh(away.T @ away / len(fit))
    e, v = e[::-1], v[:, ::-1][:, :16]
    plain = np.abs((x - fit.mean(axis=0)) @ v / np.sqrt(e[:16]))
    deviation = ((len(fit) * x - fit.sum(axis=0))**2).sum(axis=1)
    want = sorted((r.vec_id, k + 1, int(d)) for r, d in zip(kept, deviation) for k in range(16))
    found = sorted(component_rows(whiten(rows)).collect(), key=lambda r: (r.vec_id, r.component, r.whitened))
    assert [(r.vec_id, r.component, r.deviation) for r in found] == want
    assert np.allclose(sorted(abs(r.whitened) for r in found), sorted(plain.ravel()), atol=1e-8)
    assert all(r.n == len(fit) and r.identity_error < 1e-9 for r in found)
    assert np.allclose([r.explained for r in found], [e[r.component - 1] / e.sum() for r in found], rtol=1e-9)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [None, [], [None, 1.0], [nan, 1.0], [inf, 1.0], [1.0, 2.0, 3.0], [0.5, 1.0], [0.5, 1.0], [-0.5, 1.0]]
    rows = spark.createDataFrame([(i, v, 0, 0.0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n long, whitened double")
    found = {r.vec_id: r for r in whiten(rows).collect()}
    assert sorted(found) == [6, 7, 8]  # the second entry never varies, so one component is left
    assert {i: (r.n, r.deviation, len(r.whitened), r.explained) for i, r in found.items()} == {
        i: (2, 64**2, 1, [1.0]) for i in found}
    assert found[6].whitened == found[7].whitened == [-found[8].whitened[0]]
    same = whiten(rows.filter("vec_id in (6, 7)")).collect()
    assert [r.whitened for r in same] == [[], []] and component_rows(whiten(rows.filter("vec_id = 6"))).collect() == []
    assert whiten(rows.filter("vec_id < 5")).collect() == [] and whiten(rows.limit(0)).collect() == []
