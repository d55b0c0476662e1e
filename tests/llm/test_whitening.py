"""Whitening against numpy's eigenvectors and exact integer sums."""

import numpy as np
import pytest

from examlens.llm.whitening import one_sided_jacobi, pivoted_cholesky, usable, whitened_vectors


def table(spark, rows):
    return spark.createDataFrame([(i, x, "clash") for i, x in rows], "vec_id long, x array<long>, n string")


def test_factor_and_rotations_give_eigenvectors():
    rng = np.random.default_rng(1)
    for size, rank in [(1, 1), (5, 5), (8, 3), (33, 33)]:
        half = rng.normal(size=(size, rank)) * 10.0 ** rng.integers(-1, 2, size=(size, 1))
        matrix = half @ half.T
        factor = pivoted_cholesky(matrix)
        assert factor.shape == (size, rank)
        assert np.allclose(factor @ factor.T, matrix, rtol=1e-10, atol=1e-12 * matrix.max())
        columns = one_sided_jacobi(factor)
        norms = (columns**2).sum(axis=0)
        assert np.allclose(norms, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9, atol=1e-12 * norms[0])
        units = columns / np.sqrt(norms)
        assert np.allclose(units.T @ units, np.eye(rank), atol=1e-12)
    assert pivoted_cholesky(np.zeros((3, 3))).shape == (3, 0)


@pytest.mark.parametrize("offset", [0, 10**12])
def test_whitened_rows_match_numpy(spark, offset):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(300, 6)) * [90, 70, 50, 30, 20, 10]).astype(int) + offset
    rows = list(enumerate(x.tolist())) + [(1000 + i, x[0].tolist()) for i in range(200)]
    rows += [(None, x[1].tolist()), (5, x[5].tolist()), (7000, None), (7001, []), (7002, [1, 2])]
    frame = table(spark, rows).repartition(7)
    found = whitened_vectors(frame, "vec_id").collect()
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.astype(object).sum(axis=0)
    mean = (total / n).astype(float)
    values, vectors = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert len(found) == 4 * (len(rows) - 3)
    assert {r["n"] for r in found} == {n}
    lookup = dict(rows)
    lookup[None] = x[1].tolist()
    ratios = {}
    for r in found:
        row = np.array(lookup[r["vec_id"]], dtype=object)
        k = r["component"] - 1
        assert int(r["deviation"]) == sum((n * row - total) ** 2)
        expected = (row.astype(float) - mean) @ vectors[:, k] / np.sqrt(values[k])
        ratios.setdefault(k, set()).add(round(r["whitened"] / expected, 2))
        assert abs(r["explained"] / (values[k] / values.sum()) - 1) < 1e-4
        assert r["identity_error"] < 1e-4
    assert sorted(ratios) == [0, 1, 2, 3] and all(signs in ({1.0}, {-1.0}) for signs in ratios.values())


def test_few_directions_and_no_rows(spark):
    line = table(spark, [(i, [i, 2 * i, 5]) for i in range(10)])
    assert {r["component"] for r in whitened_vectors(line, "vec_id").collect()} == {1}
    assert whitened_vectors(table(spark, [(1, [3, 4]), (2, [3, 4])]), "vec_id").count() == 0
    assert whitened_vectors(line.where("false"), "vec_id").count() == 0


def test_usable_vectors(spark):
    vectors = [None, [], [1.0, None], [float("nan")], [float("-inf"), 1.0], [0.5, -0.5]]
    frame = spark.createDataFrame([(v,) for v in vectors], "v array<float>")
    assert [r[0] for r in frame.select(usable("v")).collect()] == [False] * 5 + [True]
