import numpy as np
import pyarrow as pa

from brasa.llm import toxicity


def made_up_rows(n, seed):
    """Made-up texts; the toxic ones hold one or two words of a small list."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        words, toxic = [f"w{k}" for k in rng.integers(0, 400, rng.integers(20, 200))], int(rng.random() < 0.3)
        if toxic:
            for _ in range(2):
                words[rng.integers(0, len(words))] = f"Badword{rng.integers(0, 6)},"
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    docs = spark.createDataFrame(made_up_rows(900, 1), "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    held = made_up_rows(300, 2)
    out = toxicity.score_toxicity(spark.createDataFrame([*held, (None, None, 0), (None, " ", 0)], "doc_id long, text string, score int"), model).collect()
    scores, label = np.array([r.score for r in out[:300]]), np.array([t for _, _, t in held])
    assert ((scores >= 0.5) == label).mean() > 0.97
    assert all(0 <= r.score < 0.1 for r in out[300:])


def test_gradients_match_differences():
    rng, network = np.random.default_rng(0), toxicity.Network()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x, there, label = rng.normal(size=(3, 6, toxicity.INPUTS)), np.ones((3, 6), bool), np.array([1.0, 0, 1])
    there[1, 4:] = False
    found = network.gradients(x, there, label, np.ones(3))
    for name, values in network.weights.items():
        at, losses = tuple(rng.integers(0, s) for s in values.shape), []
        for change in (1e-3, -2e-3):
            values[at] += change
            logit = network.forward(x, there)[0]
            losses.append((np.log1p(np.exp(logit)) - label * logit).sum())
        values[at] += 1e-3
        assert abs((losses[0] - losses[1]) / 2e-3 - found[name][at]) < 1e-3


def test_without_labels_of_both_kinds_scores_are_zero():
    assert toxicity.fit(pa.array(["a b"] * 30), np.zeros(30)).network is None
