import re
from collections import Counter

import numpy as np
import pyarrow as pa

from brasa.llm import quality

TEXTS = [None, "", " \n ", "a", "\n\na b c\na b c\n\n a b c\na b c\x0b", "é|é # é\té <b>", "x y z " * 30, "one line\n" * 3, "[]#*$%&|<>"]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = Counter(x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x))
    triples = Counter(zip(words, words[1:], words[2:], strict=False))
    covered = {j for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(n - 1 for n in lines.values()), len(covered)


def made_up_rows(n, seed):
    """Made-up labelled rows: bad texts have symbols glued to their words."""
    rng = np.random.default_rng(seed)
    good = rng.integers(0, 2, n)
    return [(int(i), " ".join(f"w{k}" + ("" if g else "%%%") for k in rng.integers(0, 3000, 80)), int(g)) for i, g in enumerate(good)]


def test_statistics_match_plain_python(spark):
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(TEXTS)] + [(None, "a", None)], "doc_id long, text string, kept boolean")
    out = quality.judge_quality(docs, quality.QualityModel(None))
    assert out.columns.count("kept") == 1
    for r in out.collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute(r.text)
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert quality.judge_quality(docs.limit(0), quality.QualityModel(None)).count() == 0


def test_classifier_separates_held_out_rows(spark):
    train, held = made_up_rows(300, 1), made_up_rows(200, 2)
    frame = spark.createDataFrame(train, "doc_id long, text string, quality int")
    model = quality.fit_quality(frame.select("doc_id", "text"), frame.select("doc_id", "quality"))
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(held, "doc_id long, text string, label int"), model).collect()}
    assert np.mean([kept[i] == bool(g) for i, _, g in held]) > 0.97


def test_one_kind_of_label_accepts_all():
    assert quality.fit(pa.array(["a b"] * 20), np.ones(20)).weights is None
