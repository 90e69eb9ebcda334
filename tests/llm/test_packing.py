import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from brasa.llm import packing
from brasa.llm.bpe import tokenizer_source


def check(groups, lengths, counts, size):
    held = defaultdict(int)
    for many, inside in groups:
        assert many > 0 and sum(inside) <= size
        for length in inside:
            held[length] += many
    assert held == dict(zip(lengths.tolist(), counts.tolist(), strict=True))
    return sum(many for many, _ in groups)


def test_histograms_are_packed_close_to_the_bound():
    rng = np.random.default_rng(1)
    for draw, slack in ((rng.lognormal(6, 1, 20000), 1.002), (rng.uniform(1, 2048, 5000), 1.03), (np.full(1000, 512), 1.0), (np.full(7, 1500), 4.0)):
        lengths, counts = np.unique(np.clip(draw, 1, 2048).astype(int), return_counts=True)
        used = check(packing.pack_histogram(lengths, counts), lengths, counts, 2048)
        assert used <= np.ceil(np.ceil(lengths @ counts / 2048) * slack)
    assert packing.pack_histogram(np.zeros(0, int), np.zeros(0, int)) == []


def best_fit_decreasing(lengths, size):
    rooms, used = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        used += at == len(rooms)
        insort(rooms, (rooms.pop(at) if at < len(rooms) else size) - length)
    return used


def test_no_more_sequences_than_best_fit_decreasing():
    rng = np.random.default_rng(3)
    for draw in (rng.uniform(1, 2049, 9000), rng.uniform(600, 1500, 9000), rng.uniform(400, 1200, 9000), rng.lognormal(6, 1, 9000), rng.lognormal(7, 0.5, 9000)):
        pieces = np.clip(draw, 1, 2048).astype(int)
        lengths, counts = np.unique(pieces, return_counts=True)
        assert check(packing.pack_histogram(lengths, counts), lengths, counts, 2048) <= best_fit_decreasing(pieces.tolist(), 2048)


def test_every_token_has_one_place(spark, monkeypatch):
    monkeypatch.setattr(packing, "BUCKET_ROWS", 5)
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{k}" for k in rng.integers(0, 99, n)) for n in [*rng.integers(0, 300, 60), 5000, 1]] + [None, "", "a<|endoftext|>b  é"] + ["same"] * 30
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "x", 1), (3, texts[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece int")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t, _ in rows}
    out, total = packing.pack_texts(docs, tokenizer_source("byte_bpe_50k.json")).collect(), defaultdict(int)
    places = defaultdict(list)
    for r in out:
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes())
        assert r.length == 2048 or r.piece == 0
        total[r.doc_id] += r.length
        places[r.sequence_id].append((r.offset, r.length))
    assert total == {i: len(x) * (2 if i == 3 else 1) for i, x in ids.items()}
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == np.cumsum([0, *(n for _, n in held)])[:-1].tolist() and sum(n for _, n in held) <= 2048
    assert packing.pack_texts(docs.limit(0), tokenizer_source("byte_bpe_50k.json")).count() == 0
