"""Whitened vectors against numpy's eigenvectors and exact Python sums."""

import math

import numpy as np
import pytest

from tributary.llm.whitening import count_above, leading_axes, whiten

SCHEMA = "vec_id long, vector array<float>, component string, n string"


def table(spark, vectors, slices=3):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x", "y") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(slices)


def spectrum(*values):
    """A symmetric matrix with these eigenvalues."""
    q = np.linalg.qr(np.random.default_rng(3).standard_normal((len(values),) * 2))[0]
    return q @ np.diag(values) @ q.T


@pytest.mark.parametrize("values", [
    (9, 8.999999, 5, 5, 5, 1, 0, 0), (1, 1, 1, 1), (7,), (1e12, 3, 2, 1e-9), (4, 0, 0), tuple(range(60, 0, -1))])
def test_axes_of_hard_spectra(values):
    matrix = spectrum(*values)
    got, axes = leading_axes(matrix, 8)
    wanted = [v for v in values if v > values[0] * 1e-13][:8]
    assert np.allclose(got[: len(wanted)], wanted, rtol=1e-9, atol=1e-14 * values[0] * len(values) ** 2)
    assert np.allclose(axes.T @ axes, np.eye(len(got)), atol=1e-9)
    assert np.allclose(matrix @ axes, axes * got, atol=1e-12 * values[0])


def test_counts_with_zero_pivots():
    assert count_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0) == 1
    assert count_above(np.zeros((3, 3)), 0) == 0
    assert [count_above(spectrum(3, 2, 1, -1), s) for s in (-2, 0, 1.5, 2.5, 4)] == [4, 3, 2, 1, 0]


def test_same_as_numpy_and_exact(spark):
    rng = np.random.default_rng(5)
    good = (rng.standard_normal((200, 12)) * np.arange(1, 13)).astype(np.float32)
    vectors = [*good.tolist(), None, [], [1.0] * 11, [math.nan] * 12, [math.inf] + [0.0] * 11, [None] + [0.0] * 11, good[0].tolist()]
    rows = whiten(table(spark, vectors), 8).collect()
    ids = [*range(200), 206]
    x = np.floor(1024 * np.vstack([good, good[:1]]).astype(float)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert sorted((r.vec_id, r.component) for r in rows) == [(i, c) for i in ids for c in range(1, 9)]
    for r in rows:
        i, k = ids.index(r.vec_id), -r.component
        assert r.n == n and r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums, strict=True))
        assert abs(r.whitened) == pytest.approx(abs((x[i] - sums / n) @ axes[:, k] / values[k] ** 0.5), abs=1e-9)
        assert r.explained == pytest.approx(values[k] / values.sum()) and r.identity_error < 1e-9


def test_same_result_however_rows_are_split(spark):
    vectors = np.random.default_rng(6).standard_normal((50, 4)).tolist()
    one, many = ({(r.vec_id, r.component): r.whitened for r in whiten(table(spark, vectors, k)).collect()} for k in (1, 7))
    assert one == pytest.approx(many, abs=1e-12)


def test_large_entries_few_dimensions_and_empty_tables(spark):
    found = whiten(table(spark, [[3e9, 1.0, 0], [-3e9, 1.0, 0], [0, 1.0, 0]])).collect()
    assert {r.component for r in found} == {1} and all(r.identity_error < 1e-9 for r in found)
    assert {r.deviation for r in found if r.vec_id == 2} == {0} and {r.deviation for r in found if r.vec_id == 0} == {None}
    assert whiten(table(spark, [[1.0, 2.0]] * 3)).collect() == [] == whiten(table(spark, [])).collect() == whiten(table(spark, [None])).collect()
