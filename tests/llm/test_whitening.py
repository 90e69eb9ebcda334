import numpy as np
import pytest

from brasa.llm import whitening


def made_up_vectors():
    """Made-up vectors: correlated dimensions, equal variances, and a third of the rows alike."""
    rng = np.random.default_rng(8)
    data = rng.normal(size=(300, 9)) @ np.diag([9, 5, 5, 3, 2, 1, 1, 0.5, 0.3]) @ np.linalg.qr(rng.normal(size=(9, 9)))[0]
    data[200:] = data[0]
    return data


def frame_of(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string")


def test_components_match_an_eigensolver(spark):
    data = made_up_vectors()
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None], "x"), (903, [float("nan")] * 9, "x"), (904, [float("-inf")] * 9, "x"), (905, [1.0, 2.0], "x")]
    rows = frame_of(spark, [(i, v.tolist(), "x") for i, v in enumerate(data)] + odd)
    model, gap = whitening.fit_whitening(rows.select("embedding"), 6)
    x = np.floor(64 * data).astype(np.int64) + 1_000_000
    values, axes = np.linalg.eigh(np.cov((x - x.mean(axis=0)).T, bias=True))
    assert gap < 1e-9
    assert model.variances == pytest.approx(values[::-1][:6], rel=1e-9)
    assert np.abs(np.sum(model.components * axes[:, ::-1][:, :6], axis=0)) == pytest.approx(np.ones(6), abs=1e-9)
    out = {r.vec_id: r for r in whitening.whiten(rows, model).collect()}
    assert sorted(out) == list(range(300))
    want = (x - x.mean(axis=0)) @ (model.components / np.sqrt(model.variances))
    assert np.array([out[i].whitened for i in range(300)]) == pytest.approx(want, abs=1e-8)
    exact = 300 * x - x.sum(axis=0)
    assert [int(out[i].deviation) for i in range(300)] == (exact * exact).sum(axis=1).tolist()


def test_repeated_and_missing_deviations():
    """Equal singular values are all found, and directions without variance come last."""
    x = np.zeros((40, 6))
    x[:10, 0], x[10:20, 1], x[20:30, 2], x[30:, 3] = 2, 2, 2, 1
    steps = []

    def multiply(p):
        steps.append(p)
        return float((x @ p) @ (x @ p)), x.T @ (x @ p)

    axes, values = whitening.bidiagonalise(multiply, 6, 4, float((x**2).sum()))
    assert values[:4] ** 2 == pytest.approx([40, 40, 40, 10])
    assert np.abs(axes[4:, :4]).max() < 1e-9
    assert len(steps) <= 6


def test_large_numbers_stay_exact(spark):
    rows = frame_of(spark, [(i, [3e9 * i, float(i % 2)], None) for i in range(50)])
    model, _ = whitening.fit_whitening(rows.select("embedding"))
    x = [(192 * 10**9 * i + 10**6, 64 * (i % 2) + 10**6) for i in range(50)]
    sums = [sum(v) for v in zip(*x, strict=True)]
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(rows, model).collect()}
    assert got == {i: sum((50 * a - s) ** 2 for a, s in zip(v, sums, strict=True)) for i, v in enumerate(x)}


def test_tables_without_variance(spark, tmp_path):
    same = frame_of(spark, [(i, [0.5, 0.25], "x") for i in range(5)])
    for name, rows in (("same", same), ("none", same.limit(0))):
        assert whitening.fit_whitening(rows.select("embedding")) == (None, 0.0)
        rows.write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        assert whitening.whitened_embeddings(spark, f"{tmp_path}/{name}").count() == 0


def test_query_returns_a_row_per_component(spark, root_small):
    rows = whitening.whitened_embeddings(spark, root_small).toPandas()
    assert (rows.groupby("vec_id").component.agg(lambda c: sorted(c) == list(range(1, 33)))).all()
    assert rows.identity_error.max() < 1e-6
    assert rows.deviation.notna().all()
    wide = rows.pivot(index="vec_id", columns="component", values="whitened")
    assert np.cov(wide.T, bias=True) == pytest.approx(np.eye(32), abs=1e-6)
