import re

import numpy as np
import pyarrow as pa
import pytest

from brasa.llm import neardup
from brasa.llm.graph import components


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}


def brute(texts):
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if a and sets[j] and 100 * both >= 85 * (len(a) + len(sets[j]) - both):
                root = [root[j] if r == root[i] else r for r in root]
    return {i: (len(s), min(j for j, r in enumerate(root) if r == root[i])) for i, s in enumerate(sets)}


def made_up_texts():
    """Made-up texts: a base with many edited copies, chains of edits, short and empty texts."""
    rng = np.random.default_rng(3)
    draw = lambda n: [f"w{k}" for k in rng.integers(0, 900, n)]
    base, texts = draw(150), [" ".join(draw(int(n))) for n in rng.integers(1, 200, 60)]
    for _ in range(80):
        copy = list(base)
        for at in rng.integers(0, 150, 3):
            copy[at] = f"new{rng.integers(0, 10**6)}"
        texts.append(" ".join(copy))
    chain = draw(200)
    for k in range(12):
        chain = list(chain)
        chain[15 * k : 15 * k + 2] = draw(2)
        texts.append("\n".join(chain).upper() if k % 2 else " ".join(chain))
    return [*texts, texts[5], texts[5], " ".join(base), None, "", " \n", "One two", "one  TWO", "two one", "É b", "é b"]


@pytest.mark.parametrize("block", [neardup.BLOCK, 30])
def test_groups_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(neardup, "BLOCK", block)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(docs).collect()}
    assert got == brute(texts)


def random_paths(size):
    """Sorted signature paths of two trees with few different values, so that long prefixes are shared."""
    rng = np.random.default_rng(5)
    values = np.where(rng.random((size, neardup.DEEP)) < 0.9, 7, rng.integers(0, 3, (size, neardup.DEEP))).astype(">u2")
    rows = np.concatenate([rng.integers(0, 2, (size, 1)).astype(np.uint8), values.view(np.uint8)], axis=1)
    return np.array(sorted(rows.tolist()), np.uint8)


def regions(rows, places, depth, dense):
    """Places of the rows that share ``depth`` values, parted further where they are too many."""
    groups = {}
    for at in places:
        groups.setdefault(bytes(rows[at][: 1 + 2 * depth]), []).append(at)
    for group in groups.values():
        yield from regions(rows, group, depth + 1, dense) if len(group) > dense and depth < neardup.DEEP else [group]


@pytest.mark.parametrize("dense", [1, 20, 10**6])
def test_depth_adapts_to_each_region(monkeypatch, dense):
    monkeypatch.setattr(neardup, "DENSE", dense)
    rows = random_paths(600)
    want = {at: group[0] for group in regions(rows, range(600), neardup.DEPTH, dense) for at in group}
    assert dict(enumerate(neardup.region_starts(rows).tolist())) == want
    assert len(neardup.region_starts(rows[:0])) == 0


def test_regions_hold_together_across_partitions(spark, monkeypatch):
    rows = random_paths(900)
    want = {}
    for group in regions(rows, range(900), neardup.DEPTH, 900):
        want |= {at: group[0] for at in group[1:]}
    nodes = spark.createDataFrame([(k, [bytes(r)]) for k, r in enumerate(rows)], "key long, orders array<binary>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        links = neardup.candidates(nodes)
        assert {r.node: r.root for r in components(links).collect()} == want
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    monkeypatch.setattr(neardup, "HELD", 50)
    sorted_rows = pa.table({"path": pa.array([bytes(r) for r in rows], pa.binary()), "key": np.arange(900)})
    found = pa.Table.from_batches(neardup._neighbours(iter(sorted_rows.to_batches(max_chunksize=40))))
    links = spark.createDataFrame([(r["a"], r["b"]) for r in found.to_pylist() if r["path"] is None], "a long, b long")
    assert {r.node: r.root for r in components(links).collect()} == want


def test_one_row_of_each_group_stays(spark):
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(4, long, 1), (2, long + " end", 2), (2, long + " end", 2), (None, long, 3), (7, None, 4), (8, "", 5), (9, " ", 6), (3, "other", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, text_key int")
    out = neardup.keep_one_per_group(docs)
    assert out.columns == docs.columns
    assert sorted(r.text_key for r in out.collect()) == [2, 4, 5, 6, 7]
    assert neardup.keep_one_per_group(docs.limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    pairs = [(i, i + 1) for i in range(30)] + [(100, k) for k in range(101, 140)] + [(200, 200), (55, 50), (50, 60)]
    got = {r.node: r.root for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 31)}, **{k: 100 for k in range(101, 140)}, 55: 50, 60: 50}
