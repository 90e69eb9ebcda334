import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from brasa.llm import repeats


def brute(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    size = repeats.WINDOW
    times = Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    kept = []
    for w in words:
        gone = {j for i in range(len(w) - size + 1) if times[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        kept.append([x for j, x in enumerate(w) if j not in gone])
    return words, kept


def made_up_texts():
    """Made-up texts: unique words, shared passages, copies, periodic and empty texts."""
    rng = np.random.default_rng(5)
    draw = lambda n, size=5000: [f"w{k}é" for k in rng.integers(0, size, n)]
    passage, line = draw(60), draw(20)
    texts = [" ".join(draw(int(n))) for n in rng.integers(0, 400, 60)]
    texts += ["\n".join([" ".join(draw(50)), " ".join(passage), " ".join(draw(30))]) for _ in range(10)]
    texts += [" ".join([*draw(40), *line, *draw(40)]) for _ in range(30)]
    texts += [texts[3], texts[3], "a " * 34, "a " * 35, "a " * 36, "b c " * 300, " ".join(passage[:34]), " ".join(passage[:35])]
    texts += [None, "", " \n\t", "  ".join(passage), " ".join([*draw(10), *passage[:50], *draw(5), *passage[20:], *draw(3)])]
    return texts


@pytest.mark.parametrize("hot", [repeats.HOT, 5])
def test_repeated_windows_match_a_direct_count(spark, tmp_path, monkeypatch, hot):
    monkeypatch.setattr(repeats, "HOT", hot)
    texts = made_up_texts()
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in repeats.repeated_passages(spark, str(tmp_path)).collect()}
    words, kept = brute(texts)
    assert got == {i: (len(w), len(w) - len(k), hashlib.sha256(" ".join(k).encode()).hexdigest()) for i, (w, k) in enumerate(zip(words, kept, strict=True))}


def test_copies_of_a_row_add_no_segments(spark, monkeypatch):
    written, keep = [], repeats.stored
    monkeypatch.setattr(repeats, "stored", lambda frame: written.append(keep(frame)) or written[-1])
    text = " ".join(f"y{k}" for k in range(300))
    for copies in (2, 400):
        docs = spark.createDataFrame([(1, text)] * copies, "doc_id long, text string").repartition(4)
        assert [r.text for r in repeats.cut_repeats(docs).collect()] == [""] * copies
    assert written[0].count() == written[1].count() > 0


def test_cutting_keeps_columns_order_and_gaps(spark):
    words = [f"x{k}" for k in range(40)]
    rows = [(1, "start\nhere " + " ".join(words) + "\n the  end", "k", 1), (None, " ".join(words), "k", 2), (3, None, None, 3), (3, "two\twords", "k", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeats string, row_key int")
    out = repeats.cut_repeats(docs)
    assert out.columns == docs.columns
    assert {r.row_key: r.text for r in out.collect()} == {1: "start\nhere the  end", 2: "", 3: None, 4: "two\twords"}
    assert repeats.cut_repeats(docs.limit(0)).count() == 0
