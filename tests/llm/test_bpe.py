import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from brasa.llm import bpe

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ODD = ["", " ", "Hello  WORLD's\n\n 12,5é é ΟΔΟΣ İ ß", "a<|endoftext|> b<|endoftext|>", "\x1c\x85　x​", "😀👍🏽 " * 3, "x" * 3000, "  two  \n  gaps \t", "don't WE'LL ''s"]
MINE = {f: bpe.byte_pairs(bpe.tokenizer_source(f)) for f in FILES}
THEIRS = {f: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f)) for f in FILES}


def same(name, text):
    ids = THEIRS[name].encode(text, add_special_tokens=False).ids
    assert np.frombuffer(MINE[name].encode(text), "<u4").tolist() == ids, text
    assert MINE[name].decode(np.array(ids, "<u4")) == THEIRS[name].decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", FILES)
def test_odd_texts_match_the_tokenizer(name):
    for text in ODD:
        same(name, text)


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(codec="utf-8", exclude_categories=("Cn", "Co", "Cs")), max_size=40))
def test_any_text_matches_the_tokenizer(text):
    for name in FILES:
        same(name, text)


def test_round_trip_of_a_table(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate([None, *ODD])] + [(None, "a b", "y"), (3, "a b", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = THEIRS[FILES[0]]
    want = []
    for i, text, _ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert sorted(map(tuple, bpe.token_round_trip(spark, str(tmp_path)).collect()), key=str) == sorted(want, key=str)
    encoded = bpe.encode_texts(docs, bpe.tokenizer_source(FILES[1]))
    assert encoded.columns == ["doc_id", "text", "ids"]
    assert encoded.where("text = 'a b'").first().ids == THEIRS[FILES[1]].encode("a b").ids
