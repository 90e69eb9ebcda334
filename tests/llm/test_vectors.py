import numpy as np
import pytest

from brasa.llm import vectors


@pytest.mark.parametrize("block", [vectors.BLOCK, 50])
def test_nearest_match_all_scores(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    monkeypatch.setattr(vectors, "QUERY_BLOCK", 3)
    rng = np.random.default_rng(4)
    data = rng.normal(0, 0.2, (400, 12))
    data[100:220] = data[7]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(1000, None, "x"), (1100, [0.1, None], "x"), (1200, [float("nan")] * 12, "x"), (1300, [float("inf")] * 12, "x"), (1400, [], "x"), (None, [0.1] * 12, "x"), (1500, [0.5, 0.5], "x")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank string").select("vec_id", "embedding")
    got = {}
    for r in vectors.nearest_vectors(frame.where("vec_id % 50 = 0"), frame).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    whole = np.floor(1024 * data).astype(int)
    for query in range(0, 400, 50):
        scores = whole @ whole[query]
        want = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:10]
        assert got.pop(query) == {k + 1: (i, scores[i]) for k, i in enumerate(want)}
    assert got == {}
    assert vectors.nearest_vectors(frame.limit(0), frame).count() == 0


def test_large_components_give_exact_scores(spark):
    rng = np.random.default_rng(6)
    data = rng.integers(-900_000, 900_000, (90, 5)) + rng.integers(0, 1024, (90, 5)) / 1024
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    whole = [[int(np.floor(1024 * x)) for x in v] for v in data]
    scores = {i: sum(a * b for a, b in zip(whole[0], v, strict=True)) for i, v in enumerate(whole) if i}
    got = vectors.nearest_vectors(frame.where("vec_id = 0"), frame).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in got] == sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:10]


def test_copies_of_queries_are_not_broadcast(spark):
    rows = spark.range(3000).selectExpr("id", "array(rand(1), rand(2), rand(3)) AS v")
    found = vectors.nearest_vectors(rows.where("id % 50 = 0"), rows)
    assert len(found.collect()) == 600
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()
