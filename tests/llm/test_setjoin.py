import re

import numpy as np
import pytest

from brasa.llm import setjoin


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(len(words) - 2)} if len(words) > 2 else {tuple(words)} - {()}


def linked(a, b):
    both = len(a & b)
    return bool(a and b) and 100 * both >= 90 * (len(a) + len(b) - both)


def brute(texts):
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if linked(a, sets[j]):
                root = [root[j] if r == root[i] else r for r in root]
    return {i: (len(s), min(j for j, r in enumerate(root) if r == root[i])) for i, s in enumerate(sets)}


def made_up_texts():
    """Made-up texts: many edited copies of one text, pairs right at the threshold, short and odd ones."""
    rng = np.random.default_rng(12)
    draw = lambda n: [f"w{k}" for k in rng.integers(0, 60, n)]
    base, texts = draw(120), [" ".join(draw(int(n))) for n in rng.integers(1, 90, 60)]
    for edits in [1, 2, 3] * 25:
        copy = list(base)
        for at in rng.integers(0, 120, edits):
            copy[at] = f"new{rng.integers(0, 40)}"
        texts.append(" ".join(copy[: 120 - int(rng.integers(0, 9))]))
    for size in range(9, 45):
        whole = [f"s{size}x{k}" for k in range(size + 2)]
        texts += [" ".join(whole), " ".join(whole[: -(size // 10)]), " ".join(whole[: -(size // 10) - 1]).upper()]
    return [*texts, texts[5], " ".join(base), None, "", " \n", "One two", "one  TWO", "two one", "one two three", "É b", "é b"]


@pytest.mark.parametrize("part", [setjoin.PART, 1500])
def test_groups_match_all_pairs(spark, monkeypatch, part):
    monkeypatch.setattr(setjoin, "PART", part)
    monkeypatch.setattr(setjoin, "SHARED", 2)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in setjoin.similar_documents(docs).collect()}
    assert got == brute(texts)
    assert setjoin.similar_documents(docs.limit(0)).count() == 0


def test_linked_sets_share_an_index_list():
    """Any two sets at the threshold meet, for every size and split of their differences."""
    rng = np.random.default_rng(1)
    codes = lambda n: rng.integers(0, 2**64, n, dtype=np.uint64)
    for size in [*range(1, 60), 200, 999]:
        for _ in range(8):
            differ = 2 * size * 10 // 110
            common = codes(size - int(rng.integers(0, differ + 1)))
            a, b = (np.sort(np.concatenate([common, codes(int(rng.integers(0, differ + 1)))])) for _ in range(2))
            if 100 * len(common) >= 90 * (len(a) + len(b) - len(common)) and len(common):
                assert len(np.intersect1d(setjoin.block_keys(a), setjoin.block_keys(b))) > 0


def test_repeated_rows_and_missing_ids(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(4, long), (2, long + " end"), (2, long + " end"), (None, long), (7, None), (None, "only here now")]
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in setjoin.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [("2", 59, 2), ("2", 59, 2), ("4", 58, 2), ("7", 0, 7), ("None", 1, None), ("None", 58, 2)]
