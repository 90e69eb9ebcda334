"""Byte pair encoding and decoding from a tokenizer's JSON file.

Merges come from a priority queue of ranks over a doubly linked list of symbols; queue
entries whose symbols have changed since are skipped. Words repeat, so each task keeps the
ids of the words it has met, up to ``CACHED_WORDS``.

The files' options in use: optional NFC, white space and lower-case normalisation, a split
pattern, byte-level symbols, an optional word-end suffix, and special tokens that are found
in the raw text. Null texts count as empty.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

CACHED_WORDS = 300_000

#: White space as the tokenizers' pattern engine sees it; Python's own also has U+001C to U+001F.
SPACE = r"\t-\r \x85\xa0  -     　"
#: The split pattern of byte-level tokenizers that name none.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself where printable, else the next from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class BytePairs:
    """Encodes and decodes with the vocabulary of a tokenizer's JSON text."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model, vocab = spec["model"], spec["model"]["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        letters = byte_letters()
        self.inner = [vocab[x] for x in letters]
        self.last = [vocab[x + suffix] for x in letters]
        self.pairs: dict[int, int] = {}
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.pairs.setdefault(vocab[a] << 32 | vocab[b], rank)
            self.merged.append(vocab[a + b])
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | special).items()}
        self.special = {t: (i.to_bytes(4, "little"), t) for t, i in special.items()}
        self.by_special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        steps = json.dumps(spec["normalizer"] or "")
        self.compose, self.lower = '"NFC"' in steps, '"Lowercase"' in steps
        split = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"].get("pretokenizers", ()) if p["type"] == "Split"]
        pattern = (split or [BYTE_LEVEL])[0].replace(r"[^\s", f"[^{SPACE}").replace(r"\S", f"[^{SPACE}]").replace(r"\s", f"[{SPACE}]")
        self.split = regex.compile(pattern).findall
        self.byte_level = spec["decoder"] is not None
        self.known: dict[str, tuple[bytes, str]] = {}

    def merge(self, word: str) -> list[int]:
        """The ids of one word."""
        raw = word.encode()
        ids = [self.inner[b] for b in raw]
        ids[-1] = self.last[raw[-1]]
        pairs, size = self.pairs, len(ids)
        after, before = [*range(1, size), -1], [*range(-1, size - 1)]
        queue = [rank << 32 | k for k in range(size - 1) if (rank := pairs.get(ids[k] << 32 | ids[k + 1])) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            left, rank = entry & 0xFFFFFFFF, entry >> 32
            right = after[left]
            if ids[left] < 0 or right < 0 or pairs.get(ids[left] << 32 | ids[right]) != rank:
                continue
            ids[left], ids[right] = self.merged[rank], -1
            follower = after[left] = after[right]
            if follower >= 0:
                before[follower] = left
                if (new := pairs.get(ids[left] << 32 | ids[follower])) is not None:
                    heappush(queue, new << 32 | left)
            if (previous := before[left]) >= 0 and (new := pairs.get(ids[previous] << 32 | ids[left])) is not None:
                heappush(queue, new << 32 | previous)
        return [i for i in ids if i >= 0]

    def pieces(self, text: str | None) -> list[tuple[bytes, str]]:
        """Per word: its ids as little-endian 32-bit integers, and its decoded text."""
        if not text:
            return []
        if self.by_special and any(s in text for s in self.special):
            out, at = [], 0
            for found in self.by_special.finditer(text):
                out += self._words(text[at : found.start()])
                out.append(self.special[found[0]])
                at = found.end()
            return out + self._words(text[at:])
        return self._words(text)

    def _words(self, text: str) -> list[tuple[bytes, str]]:
        if self.compose and not unicodedata.is_normalized("NFC", text):
            text = unicodedata.normalize("NFC", text)
        if self.lower:
            text = text.replace("Σ", "σ").lower()
        words, known = self.split(text), self.known
        try:
            return [known[w] for w in words]
        except KeyError:
            if len(known) > CACHED_WORDS:
                known.clear()
            for w in words:
                if w not in known:
                    ids = self.merge(w)
                    known[w] = np.array(ids, "<u4").tobytes(), " ".join([self.tokens[i] for i in ids])
            return [known[w] for w in words]

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join([p[0] for p in self.pieces(text)])

    def decode(self, ids: bytes | np.ndarray) -> str:
        """The vocabulary strings of ``ids``: their bytes for byte-level files with a decoder, else joined by spaces."""
        tokens = [self.tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]
        if not self.byte_level:
            return " ".join(tokens)
        codes = {x: b for b, x in enumerate(byte_letters())}
        return b"".join(t.encode() if t in self.special else bytes([codes[x] for x in t]) for t in tokens).decode(errors="replace")


@lru_cache(maxsize=2)
def byte_pairs(source: str) -> BytePairs:
    """One encoder per process and file, so that its known words outlive a task."""
    return BytePairs(source)


def tokenizer_source(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, source: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the token ids of each text in column ``ids``, replacing one of that name."""
    shared = docs.sparkSession.sparkContext.broadcast(source)
    rest = docs.drop(ids) if ids != text else docs
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), f"`{ids}` array<int>"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(shared.value)
        for batch in batches:
            found = [np.frombuffer(pairs.encode(t.as_py()), "<i4") for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], names=[*batch.schema.names, ids])

    return rest.mapInArrow(encode, schema)


def token_round_trip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Per document: the number of tokens and hashes of its ids and of the text decoded from them."""
    shared = spark.sparkContext.broadcast(tokenizer_source("word_bpe_49k.json", folder))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(shared.value)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                pieces = pairs.pieces(text.as_py())
                ids = b"".join([p[0] for p in pieces])
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(" ".join([p[1] for p in pieces]).encode()).hexdigest()))
            columns = zip(*rows, strict=True) if rows else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string(), pa.string()), strict=True))], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
