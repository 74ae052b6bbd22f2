"""Whitening against plain numpy. All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from clickworks.llm import whitening

SCHEMA = "vec_id bigint, embedding array<float>, n string, component int"


def frame(spark, vectors):
    return spark.createDataFrame([(i, v, "other", 0) for i, v in vectors], SCHEMA).repartition(3)


@pytest.mark.parametrize("block_rows", [16, whitening.BLOCK_ROWS])
def test_components_equal_plain_numpy(spark, monkeypatch, block_rows):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block_rows)
    draw = np.random.default_rng(5)
    usable = (draw.normal(size=(90, 5)) * [4, 3, 2, 1, 0.5] + 1).astype(np.float32).tolist()
    usable += [usable[0]] * 40
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0], [math.nan] * 5, [math.inf] + [0.0] * 4, [1.0, 2.0]]
    got = whitening.whiten(frame(spark, enumerate(usable + odd)), 3).collect()
    x = np.floor(64 * np.array(usable, np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    want = ((x - sums / n) @ axes / np.sqrt(values))[:, ::-1][:, :3]
    found = np.zeros_like(want)
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == ((n * x[r.vec_id] - sums) ** 2).sum()
        assert r.explained == pytest.approx(values[-r.component] / values.sum()) and r.identity_error < 1e-9
    assert len(got) == 3 * len(usable)
    np.testing.assert_allclose(found * np.sign((found * want).sum(0)), want, atol=1e-9)


def test_vectors_that_do_not_vary(spark):
    got = whitening.whiten(frame(spark, [(1, [1.0, 2.0]), (None, [1.0, 2.0])])).collect()
    assert sorted((r.vec_id or 0, r.component, r.n, r.deviation, r.whitened) for r in got) == [
        (0, 1, 1, 0, None), (0, 2, 1, 0, None), (1, 1, 1, 0, None), (1, 2, 1, 0, None)
    ]
    assert whitening.whiten(frame(spark, [])).count() == whitening.whiten(frame(spark, [(1, None)])).count() == 0
