import numpy as np
import pytest

from salesmart.llm.whitening import fit_whitening, fixed_point_vectors, whiten, whitened_embeddings

SCHEMA = "vec_id long, embedding array<float>, x string, key string, deviation double"


def made(spark, vectors):
    rows = [(k, v, "other", "k", 0.5) for k, v in enumerate(vectors)]
    return fixed_point_vectors(spark.createDataFrame(rows, SCHEMA))


def exact(vectors):
    x = np.floor(np.float32(vectors).astype(float) * 1024).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / len(x))
    return x, values[::-1], centred @ components[:, ::-1]


@pytest.mark.parametrize("falls", ["slowly", "fast", "in_pairs"])
def test_components_equal_a_full_decomposition(spark, falls):
    rng = np.random.default_rng(4)
    spread = {"slowly": np.linspace(1.2, 1, 40), "fast": 0.55 ** np.arange(40.0), "in_pairs": 0.8 ** (np.arange(40) // 2)}
    vectors = rng.standard_normal((700, 40)) * spread[falls] * 3 + 5
    rows = made(spark, vectors.tolist())
    model = fit_whitening(rows)
    x, values, projected = exact(vectors)
    assert np.allclose(model.eigenvalues, values[:8], rtol=1e-12)
    assert model.total_variance == pytest.approx(values.sum()) and model.identity_error < 1e-9
    found = {r.vec_id: r for r in whiten(rows, model).collect()}
    white = np.array([found[k].whitened for k in range(700)])
    for k in range(8):
        expected = projected[:, k] / np.sqrt(values[k])
        assert np.abs(white[:, k] - expected * np.sign(white[:, k] @ expected)).max() < 1e-7
    deviations = [int(d) for d in ((700 * x - x.sum(axis=0)) ** 2).sum(axis=1)]
    assert [found[k].deviation for k in range(700)] == deviations


def test_odd_vectors(spark):
    bad = [None, [1.0, None, 2.0], [float("nan"), 0.0, 0.0], [float("inf"), 0.0, 0.0], [1.0], []]
    good = [[0.0, 0.0, 1.0], [0.0, 2.0, 1.0], [0.0, 2.0, 1.0], [0.0, -5.0, 1.0]]
    rows = made(spark, bad + good)
    model = fit_whitening(rows)
    assert (model.n, len(model.eigenvalues)) == (4, 1)  # only one entry varies
    assert {r.vec_id for r in whiten(rows, model).collect()} == {6, 7, 8, 9}
    for vectors in ([], bad[:1], [[1.0, 2.0]] * 5):
        rows = made(spark, vectors)
        model = fit_whitening(rows)
        assert not len(model.eigenvalues)
        assert all(r.whitened == [] for r in whiten(rows, model).collect())


def test_whole_table(spark, small_root):
    rows = whitened_embeddings(spark, small_root).toPandas()
    assert (rows.groupby("vec_id").size() == 8).all() and rows.identity_error.max() < 1e-9
    white = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(white.T @ white / len(white), np.eye(8), atol=1e-9)
