"""Packing of tokenized documents into training sequences of a fixed size.

The number of pieces of each length is a histogram of at most ``size`` entries, whatever the
corpus. A configuration linear program over it decides which lengths share a sequence: its
variables are the ways to fill one. Multiplicative weights price the lengths by how far they
are still uncovered, and a knapsack by dynamic programming finds the best filling at those
prices. The solution, or the share of it that needs the fewest sequences in the end, is rounded
down, and the pieces left go where they fit best.

Each filling then stands for a range of sequences. The pieces of a length are numbered, in
buckets so that a length that many documents share is spread, and look up their place.

Null texts count as empty: one end token. Repeated rows are packed like any other.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.llm.bpe import BYTE_LEVEL, byte_letters, tokenizer_source
from brasa.llm.store import stored

SIZE = 2048
END_TOKEN = 0
ROUNDS = 400
#: Shares of the program's solution that are tried as the fixed part of a packing.
FIXED_SHARES = (1.0, 0.9, 0.5, 0.0)
#: Pieces of one length and bucket, on average at most.
BUCKET_ROWS = 50_000


@lru_cache(maxsize=1)
def byte_level_encoding(source: str) -> tiktoken.Encoding:
    """A fast encoder for a byte-level tokenizer whose ids are in the order of its merges."""
    spec, codes = json.loads(source), {x: b for b, x in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes([codes[x] for x in token]): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens=special)


def best_filling(prices: np.ndarray, lengths: np.ndarray, size: int) -> np.ndarray:
    """How often each length is in the filling of the greatest total price (unbounded knapsack)."""
    price = np.full(size + 1, -1.0)
    price[lengths] = prices
    best, taken = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        value = price[1 : room + 1] + best[room - 1 :: -1][:room]
        top = int(value.argmax())
        if value[top] > best[room - 1]:
            best[room], taken[room] = value[top], top + 1
        else:
            best[room] = best[room - 1]
    filling, room = np.zeros(size + 1, np.int64), size
    while room > 0:
        filling[taken[room]] += taken[room] > 0
        room -= max(1, taken[room])
    return filling[lengths]


def solve_fillings(lengths: np.ndarray, counts: np.ndarray, size: int, rounds: int = ROUNDS) -> list[tuple[np.ndarray, float]]:
    """Fillings and how often to use each, covering every length about equally far."""
    covered, out = np.zeros(len(lengths)), []
    step = 3.0 * (lengths @ counts) / size / rounds
    for _ in range(rounds):
        share = covered / counts
        prices = lengths * np.exp(-8.0 * (share - share.min()))
        filling = best_filling(prices, lengths, size)
        used = filling > 0
        times = min(step, float((counts[used] / filling[used]).min()))
        covered += times * filling
        out.append((filling, times))
    return [(filling, times / max(1.0, float((covered / counts).max()))) for filling, times in out]


def pack_histogram(lengths: np.ndarray, counts: np.ndarray, size: int = SIZE) -> list[tuple[int, list[int]]]:
    """Groups of equal sequences that hold all pieces: (how many, the lengths in each).

    Fixing all of the program's solution suits histograms with many pieces per length. With few,
    rounding down leaves an uneven rest, so smaller shares are tried too; the fewest sequences win.
    """
    if not len(lengths):
        return []
    fillings = sorted(solve_fillings(lengths, counts.astype(float), size), key=lambda f: -f[1])
    return min((round_fillings(fillings, share, lengths, counts, size) for share in FIXED_SHARES), key=lambda groups: sum(many for many, _ in groups))


def round_fillings(fillings: list[tuple[np.ndarray, float]], share: float, lengths: np.ndarray, counts: np.ndarray, size: int) -> list[tuple[int, list[int]]]:
    """Use each filling ``share`` of its times, rounded down, and put the rest where it fits best, longest first."""
    left = counts.astype(np.int64).copy()
    groups: list[tuple[int, list[int]]] = []
    for filling, times in fillings:
        used = filling > 0
        whole = min(int(share * times), int((left[used] // filling[used]).min()))
        if whole:
            left -= whole * filling
            groups.append((whole, np.repeat(lengths, filling).tolist()))
    rooms: dict[int, list[tuple[int, list[int]]]] = {}
    for many, inside in groups:
        rooms.setdefault(size - sum(inside), []).append((many, inside))
    order = sorted(rooms)
    for length, count in zip(lengths[::-1].tolist(), left[::-1].tolist(), strict=True):
        while count:
            at = bisect_left(order, length)
            if at == len(order):
                each = size // length
                many, each = (count // each, each) if count >= each else (1, count)
                room, old = size, (many, [])
            else:
                room, each = order[at], 1
                old = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room], order[at]
                many = min(count, old[0])
                if many < old[0]:
                    if room not in rooms:
                        insort(order, room)
                    rooms.setdefault(room, []).append((old[0] - many, old[1]))
            count -= many * each
            room -= each * length
            if room not in rooms:
                insort(order, room)
            rooms.setdefault(room, []).append((many, old[1] + [length] * each))
    return [group for own in rooms.values() for group in own]


def place_table(groups: list[tuple[int, list[int]]]) -> np.ndarray:
    """Rows (length, first piece number, first sequence, offset), sorted; each holds until the next."""
    rows, numbered, sequence = [], {}, 0
    for many, inside in groups:
        offset = 0
        for length in inside:
            rows.append((length, numbered.get(length, 0), sequence, offset))
            numbered[length] = numbered.get(length, 0) + many
            offset += length
        sequence += many
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def cut_pieces(docs: DataFrame, source: str, size: int = SIZE) -> DataFrame:
    """The pieces of each text's ids and end token; only the first piece of a long text may be short."""
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_level_encoding(shared.value)
        for batch in batches:
            owner, rows = [], []
            for at, text in enumerate(batch.column("text")):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_TOKEN).astype("<u4")
                begin = 0
                for piece, end in enumerate(range((len(ids) - 1) % size + 1, len(ids) + 1, size)):
                    owner.append(at)
                    rows.append((piece, begin, end - begin, zlib.crc32(ids[begin:end].tobytes())))
                    begin = end
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner, pa.int64())), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_texts(docs: DataFrame, source: str, size: int = SIZE) -> DataFrame:
    """Every piece of ``docs`` with its sequence and its offset in it."""
    spark = docs.sparkSession
    pieces = stored(cut_pieces(docs, source, size))
    histogram = pieces.groupBy("length").count().orderBy("length").toPandas()
    table = spark.sparkContext.broadcast(place_table(pack_histogram(histogram["length"].to_numpy(), histogram["count"].to_numpy(), size)))
    buckets = 1 + int(histogram["count"].max() if len(histogram) else 0) // BUCKET_ROWS
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")
    offsets = dealt.groupBy("length", "bucket").count().select("length", "bucket", before.alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "ids_crc32")) - 1
    numbered = dealt.withColumn("number", number).join(offsets, ["length", "bucket"]).withColumn("number", F.col("number") + F.col("before"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = table.value
        keys = rows[:, 0] << 48 | rows[:, 1]
        for batch in batches:
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            found = rows[np.searchsorted(keys, length << 48 | number, "right") - 1]
            columns = [batch.column(c) for c in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found[:, 2] + number - found[:, 1]), pa.array(found[:, 3])], names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return numbered.mapInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return pack_texts(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_source("byte_bpe_50k.json", folder))
