from fractions import Fraction

import numpy as np

from quotaflow.llm import whitening


def test_factor_and_rotations_give_the_eigenvectors():
    rng = np.random.default_rng(4)
    for size, rank in ((1, 1), (5, 5), (12, 7), (30, 30)):
        rows = rng.normal(size=(200, rank)) @ rng.normal(size=(rank, size)) * np.logspace(0, -4, size)
        matrix = rows.T @ rows
        factor = whitening.pivoted_cholesky(matrix)
        assert factor.shape == (size, rank) and np.allclose(factor @ factor.T, matrix, rtol=1e-12, atol=1e-12 * matrix.max())
        values, vectors = whitening.one_sided_jacobi(factor)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-6, atol=1e-13 * values[0])
        assert np.allclose(vectors.T @ vectors, np.eye(rank), atol=1e-10)


def test_whitened_rows_equal_a_direct_computation(spark):
    rng = np.random.default_rng(9)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) / 4).round(3)
    vectors[:, 4] = 0.5
    odd = [None, [], [None, *[0.0] * 5], [float("nan")] * 6, [float("inf")] * 6, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), vectors[0].tolist(), *odd])]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, v array<double>, whitened string")
    lattice = table.select("vec_id", whitening.lattice(table["v"], 64, 1_000_000).alias("vector")).where("vector IS NOT NULL")
    found, model, error = whitening.whiten(lattice, 3)
    got = found.orderBy("vec_id").collect()
    exact = np.floor(np.vstack([vectors, vectors[:1]]) * 64).astype(int)
    assert [r["vec_id"] for r in got] == list(range(301)) and model.centre.n == 301
    sums = exact.sum(axis=0)
    assert [int(r["deviation"]) for r in got] == [sum(int(301 * a - s) ** 2 for a, s in zip(x, sums)) for x in exact]
    centred = np.array([[float(Fraction(int(301 * a - s), 301)) for a, s in zip(x, sums)] for x in exact])
    values, directions = np.linalg.eigh(centred.T @ centred / 301)
    values, directions = values[::-1], directions[:, ::-1]
    assert np.allclose(model.explained, values[:3] / values.sum(), rtol=1e-10)
    white, wanted = np.array([r["whitened"] for r in got]), centred @ directions[:, :3] / np.sqrt(values[:3])
    assert np.allclose(white * np.sign(white[0]), wanted * np.sign(wanted[0]), atol=1e-9) and error < 1e-10
    assert len(whitening.whiten(lattice, 32)[1].eigenvalues) == 5


def test_rows_without_variance_have_no_components(spark):
    table = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, vector array<long>")
    for rows in (table, table.limit(0)):
        found, model, error = whitening.whiten(rows, 32)
        assert [r["whitened"] for r in found.collect()] == [[]] * rows.count() and (len(model.eigenvalues), error) == (0, 0.0)
