"""Whitening against numpy's own eigenvectors, on made-up vectors."""

import numpy as np
import pytest

from emporia.llm import whitening


@pytest.mark.parametrize("kind", ["plain", "repeated", "diagonal", "low rank", "tiny", "scalar", "graded"])
def test_spectrum_takes_any_symmetric_matrix_apart(kind):
    rng = np.random.default_rng(4)
    q, _ = np.linalg.qr(rng.standard_normal((24, 24)))
    values = {
        "plain": rng.standard_normal(24) * 5,
        "repeated": np.repeat([3.0, 2.0, -1.0, 0.0], 6),
        "diagonal": np.arange(24.0),
        "low rank": np.append([5.0, 1.0], np.zeros(22)),
        "tiny": np.append(1.0, rng.uniform(1e-9, 1e-8, 23)),
        "scalar": np.full(24, 7.0),
        "graded": 10.0 ** -np.arange(24),
    }[kind]
    matrix = np.diag(values) if kind == "diagonal" else q * values @ q.T
    found, vectors = whitening.spectrum((matrix + matrix.T) / 2)
    size = max(abs(values))
    assert np.allclose(found, np.sort(values)[::-1], rtol=0, atol=1e-13 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(24), rtol=0, atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, rtol=0, atol=1e-12 * size)


def test_polar_factor_is_orthogonal_even_near_singularity():
    matrix = np.diag([3.0, 1e-9, -1e-12, -2.0])
    assert np.allclose(whitening.polar_factor(matrix), np.diag([1, 1, -1, -1]), atol=1e-12)


def made_up_vectors():
    """Made-up vectors: correlated ones, repeated ones, and rows to leave out."""
    rng = np.random.default_rng(5)
    good = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 3).tolist()
    good += [good[0], good[0]]
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    return good, odd


def test_whitened_vectors_are_uncorrelated(spark):
    good, odd = made_up_vectors()
    rows = [(k if k % 5 else None, v, "clash") for k, v in enumerate(good + odd)]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>, whitened string").repartition(3)
    model = whitening.fit_whitening(table, "v", 4)
    centred = np.array(good) - np.mean(good, 0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(good))
    assert model.count == len(good)
    assert np.allclose(model.shares, values[::-1][:4] / values.sum())
    found = whitening.whiten(table, "v", model).collect()
    by_vector = {tuple(r.v): r.whitened for r in found}
    assert len(found) == len(good)
    expected = centred @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    whitened = np.array([by_vector[tuple(v)] for v in good])
    assert np.allclose(np.abs(whitened), np.abs(expected))
    assert np.allclose(whitened.T @ whitened / len(good), np.eye(4))


def test_tables_without_variance_or_vectors(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, v array<double>")
    assert [r.whitened for r in whitening.whiten(same, "v", whitening.fit_whitening(same, "v", 2)).collect()] == [[], []]
    nothing = same.limit(0)
    assert whitening.fit_whitening(nothing, "v", 2) is None
    assert whitening.whiten(nothing, "v", None).count() == 0


def test_all_embeddings(spark, tmp_dir):
    good, odd = made_up_vectors()
    table = spark.createDataFrame([(k, v) for k, v in enumerate(good + odd[:-1])], "vec_id long, embedding array<float>")
    table.write.parquet(f"{tmp_dir}/embeddings.parquet")
    found = whitening.run_whiten_embeddings(spark, tmp_dir).collect()
    steps = np.floor(np.array(good, np.float32).astype(float) * 64).astype(int) + 1_000_000
    far = ((len(good) * steps - steps.sum(0)) ** 2).sum(1)
    assert {(r.vec_id, r.deviation) for r in found} == set(enumerate(far.tolist()))
    assert len(found) == 6 * len(good) and {r.component for r in found} == set(range(1, 7))
    assert {r.n for r in found} == {len(good)} and max(r.identity_error for r in found) < 1e-9
    table.limit(0).write.parquet(f"{tmp_dir}/none/embeddings.parquet")
    assert whitening.run_whiten_embeddings(spark, f"{tmp_dir}/none").count() == 0
