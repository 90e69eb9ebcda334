import re
import zlib
from collections import Counter
from functools import lru_cache

import numpy as np
import pytest

from brasa.llm import spelling


@lru_cache(maxsize=None)
def edits(a, b):
    """Edit distance of two short words."""
    if not a or not b:
        return len(a) + len(b)
    return min(edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0]))


def near_of(counts):
    return {w: [v for v in counts if abs(len(v) - len(w)) < 2 and edits(w, v) == 1] for w in counts}


def made_up_words():
    """Made-up words over few letters, so that many are near or anagrams, and some very long ones."""
    rng = np.random.default_rng(6)
    words = {"".join(rng.choice(list("abcé"), int(n))) for n in rng.integers(4, 8, 250)}
    return {w: int(n) for w, n in zip(sorted(words), rng.integers(1, 40, len(words)), strict=True)}


@pytest.mark.parametrize("node", [spelling.NODE, 7])
def test_near_words_match_edit_distances(spark, monkeypatch, node):
    monkeypatch.setattr(spelling, "NODE", node)
    monkeypatch.setattr(spelling, "VISITORS", 50)
    counts = made_up_words()
    long = "xy" * 60
    extra = {long: 3, long[:70] + "z" + long[70:]: 9, long[:-1]: 5, long[:40] + "qq" + long[42:]: 4}
    frame = spark.createDataFrame(list({**counts, **extra}.items()), "word string, n long")
    got = {r.word: (r.n_near, r.form_n, r.form) for r in spelling.near_words(frame).collect()}
    assert {w: v for w, v in got.items() if len(w) > 50} == {long: (2, 9, long[:70] + "z" + long[70:]), long[:70] + "z" + long[70:]: (1, 3, long), long[:-1]: (1, 3, long)}
    best = {w: min(near, key=lambda v: (-counts[v], v)) for w, near in near_of(counts).items() if near}
    want = {w: (len(near_of(counts)[w]), counts[v], v) for w, v in list(best.items())[:40]}
    assert {w: got[w] for w in want} == want
    assert {w for w in got if len(w) < 50} == set(best)


def test_forms_match_a_plain_count(spark):
    """Made-up texts: frequent words with rarer misspellings, chains of forms, upper case and odd rows."""
    chain = {"house": 900, "houses": 700, "housés": 90, "hoúsés": 12, "garden": 60, "gardén": 12, "gardin": 11, "ÉTUDES": 40, "Étude": 30, "short": 50}
    words = [w for w, n in chain.items() for _ in range(n)]
    np.random.default_rng(2).shuffle(words)
    rows = [(i, "1".join(words[i * 19 : i * 19 + 19]).title() if i % 3 else " ".join(words[i * 19 : i * 19 + 19]), "x") for i in range(len(words) // 19 + 1)]
    rows += [(None, "gardén", "x"), (7000, None, "x"), (7001, "", "x"), (7002, "12 ñ3", "x")]
    counts = Counter()
    for doc, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            code = zlib.crc32(f"{doc}:{run}".encode())
            counts[run if code % 199 else run[: code % len(run)] + run[code % len(run) + 1 :]] += 1
    counts = {w: n for w, n in counts.items() if len(w) > 5 and n > 4}
    near = near_of(counts)
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 5 * counts[w] else None for w, v in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_forms(docs).collect()}
    assert got == {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[w] and form[form[w]] for w in form)
    assert spelling.spelling_forms(docs.limit(0)).count() == 0


def test_words_without_a_near_word(spark):
    rows = spark.createDataFrame([("alone", 5)], "word string, n long")
    assert spelling.near_words(rows).count() == 0
