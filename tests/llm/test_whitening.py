"""Whitened components against an eigendecomposition of the exact covariance."""

from fractions import Fraction

import numpy as np
import pytest

from barsmith.llm import jobs, whitening


def plain(vectors):
    """Covariance from exact fractions, and its eigenvalues and vectors by falling value."""
    n, sums = len(vectors), vectors.sum(axis=0)
    centred = (vectors * n - sums).astype(object)
    exact = centred.T @ centred
    covariance = np.array([[float(Fraction(int(x), n ** 3)) for x in row] for row in exact])
    values, axes = np.linalg.eigh(covariance)
    return values[::-1], axes[:, ::-1]


def test_digest_of_a_table_with_odd_vectors(spark, tmp_path):
    """Made-up vectors of small spread far from zero, some of them unusable."""
    rng = np.random.default_rng(1)
    good = rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) * [9, 5, 3, 1, 0.5, 0.1]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(good)] + [(7, good[7].tolist(), 1)]
    odd = [(900, None, 0), (901, [float("nan")] * 6, 0), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], 0), (903, [float("-inf")] * 6, 0), (904, [], 0), (905, [1.0] * 4, 0)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, n int").repartition(7).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.whitened_vectors(spark, str(tmp_path)).toPandas()
    steps = np.floor(64 * np.vstack([good, good[7:8]])).astype(np.int64) + 1_000_000
    n, sums = len(steps), steps.sum(axis=0)
    values, axes = plain(steps)
    assert len(got) == n * 6 and set(got.n) == {n} and set(got.vec_id) == set(range(300))
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    for component, part in got.groupby("component"):
        part = part.sort_values("vec_id", kind="stable")
        order = np.argsort(np.r_[np.arange(300), 7], kind="stable")
        expected = ((steps - sums / n) @ axes[:, component - 1] / np.sqrt(values[component - 1]))[order]
        sign = np.sign(expected @ part.whitened.to_numpy())
        assert np.allclose(part.whitened, sign * expected, atol=1e-7)
        assert np.allclose(part.explained, values[component - 1] / values.sum(), rtol=1e-9)
        assert part.deviation.tolist() == ((n * steps - sums) ** 2).sum(axis=1)[order].tolist()


@pytest.mark.parametrize("rank", [1, 3, 5])
def test_dependent_dimensions_have_no_component(spark, rank):
    rng = np.random.default_rng(rank)
    rows = rng.integers(-50, 50, (80, rank)) @ rng.integers(-9, 9, (rank, 5)) + 10 ** 6
    vectors = spark.createDataFrame([(v.tolist(),) for v in rows], "embedding array<long>").repartition(3)
    model = whitening.fit_whitening(vectors)
    values, _ = plain(rows)
    assert len(model.variances) == np.linalg.matrix_rank(rows * 80 - rows.sum(axis=0)) and np.allclose(model.variances, values[:len(model.variances)], rtol=1e-8)
    assert whitening.identity_error(vectors, model) < 1e-8


def test_nearly_dependent_dimensions(spark):
    """The smallest spread is a hundred-millionth of the greatest."""
    rng = np.random.default_rng(3)
    turn, _ = np.linalg.qr(rng.standard_normal((4, 4)))
    rows = rng.standard_normal((500, 4)) * [1, 1e-3, 1e-6, 1e-8] @ turn
    vectors = spark.createDataFrame([(v.tolist(),) for v in rows], "embedding array<double>").repartition(3)
    model = whitening.fit_whitening(vectors)
    scale = np.linalg.svd(rows - rows.mean(axis=0), compute_uv=False)
    assert np.allclose(np.sqrt(model.variances * 500), scale, rtol=1e-6)
    assert whitening.identity_error(vectors, model) < 1e-4


def test_equal_and_missing_rows(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "embedding array<double>")
    model = whitening.fit_whitening(same)
    assert model.count == 3 and not len(model.variances) and whitening.whiten(same, model).first().whitened == []
    assert whitening.fit_whitening(whitening.usable_vectors(same.limit(0))) is None
