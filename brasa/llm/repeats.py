"""Removal of passages that repeat anywhere in a corpus, by compressed full-text indexes.

A window is ``WINDOW`` consecutive words of one document. Every word covered by a window
whose words also start anywhere else is marked. The search is exact and every window is
judged on the input:

1. Each window is filed under its anchor, the word run of ``ANCHOR`` words in it with the
   smallest hash. Equal windows have equal anchors, and neighbouring windows mostly share
   one, so a document becomes a short list of segments. Anchors that occur once are dropped.
2. Segments of the other anchors are fetched from the texts and reduced to distinct ones.
   A segment that occurs several times enters its index twice.
3. Segments are dealt out by anchor. Each task builds an FM-index over bounded blocks of
   them and finds, by backward search, which of their windows occur at least twice.
4. The marks go back to the documents.

Anchors with over ``HOT`` occurrences are split: their windows are filed one by one under
their own hash, so no task gets all contexts of a phrase that a third of the corpus holds.

Null texts have no words. Repeated rows count as copies of each other. Rows without an id
are treated like others. Columns other than the text pass through unchanged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.fmindex import FMIndex
from brasa.llm.store import free_name, stored
from brasa.llm.words import Words, blocks, gram_codes, mix

WINDOW = 35
ANCHOR = 12
HOT = 20_000
#: Words in one index.
SHARD_WORDS = 1 << 18
#: Bytes of a word's hash in a segment. Windows that differ in one word only are confused once in 2 ** 40 pairs.
CODE_BYTES = 5

_STEP = 0xC2B2AE3D27D4EB4F


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def anchor_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one anchor: first word of the first window, number of windows, anchor hash."""
    none = np.zeros(0, np.int64)
    if len(words.start) < WINDOW:
        return none, none, none
    grams = gram_codes(words.codes(), ANCHOR)
    place = np.uint64((1 << len(grams).bit_length()) - 1)
    least = sliding_least(grams & ~place | np.arange(len(grams), dtype=np.uint64), WINDOW - ANCHOR + 1)
    anchor = (least & place).astype(np.int64)
    whole = np.flatnonzero(words.row[: len(anchor)] == words.row[WINDOW - 1 :])
    if not len(whole):
        return none, none, none
    anchor = anchor[whole]
    begin = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    return whole[begin], np.diff(np.append(begin, len(whole))), grams[anchor[begin]].view(np.int64)


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, words in blocks(batch.column(0)):
            anchor, times = np.unique(anchor_runs(words)[2], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor, pa.int64()), pa.array(times, pa.int64())], names=["anchor", "times"])


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column(1).to_numpy()
        for at, _, words in blocks(batch.column(0)):
            first, windows, anchor = anchor_runs(words)
            row = words.row[first]
            place = (first - words.first[row]) * 32 + windows
            yield pa.RecordBatch.from_arrays([pa.array(keys[at + row], pa.int64()), pa.array(place, pa.int64()), pa.array(anchor, pa.int64())], names=["key", "place", "anchor"])


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash every listed segment; its words are attached where this task meets it first.

    Equal rows have one key and the same segments, so one row of each key stands for all its copies.
    If they are spread over several tasks, each task counts them all, which leaves them repeated.
    """
    seen: set[int] = set()
    met: set[int] = set()
    up = np.multiply.accumulate(np.full(2 * WINDOW, _STEP, np.uint64))
    for batch in batches:
        new = []
        for key in batch.column("key").to_pylist():
            new.append(key not in met)
            met.add(key)
        batch = batch.filter(pa.array(new, pa.bool_()))
        if len(met) > 1_000_000:
            met.clear()
        keys, copies = batch.column("key").to_numpy(), batch.column("copies").to_numpy()
        runs = batch.column("runs")
        sizes = runs.value_lengths().to_numpy(zero_copy_only=False)
        place, anchor, hot = (runs.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(3))
        ends = np.concatenate([[0], np.cumsum(sizes)])
        for at, to, words in blocks(batch.column("text")):
            codes = words.codes()
            mine = slice(ends[at], ends[to])
            row = np.repeat(np.arange(to - at), sizes[at:to])
            start, windows, name, split = place[mine] >> 5, place[mine] & 31, anchor[mine], hot[mine]
            times = np.where(split, windows, 1)
            inner = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            row, start, windows, name, split = (np.repeat(x, times) for x in (row, start, windows, name, split))
            start, windows = start + inner, np.where(split, 1, windows)
            begin, length = words.first[row] + start, windows + WINDOW - 1
            code = np.zeros(len(begin), np.uint64)
            for k in range(int(length.max(initial=0))):
                code += np.where(k < length, codes[np.minimum(begin + k, len(codes) - 1)] * up[k], np.uint64(0))
            segment = mix(code + length.astype(np.uint64)).view(np.int64)
            content: list[bytes | None] = []
            short = np.ascontiguousarray(codes.view(np.uint8).reshape(-1, 8)[:, :CODE_BYTES]).tobytes()
            for one, b, n in zip(segment.tolist(), begin.tolist(), length.tolist(), strict=True):
                content.append(None if one in seen else short[b * CODE_BYTES : (b + n) * CODE_BYTES])
                seen.add(one)
            if len(seen) > 1_000_000:
                seen.clear()
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[at + row], pa.int64()), pa.array(start, pa.int64()), pa.array(np.where(split, segment, name), pa.int64()), pa.array(segment, pa.int64()), pa.array(copies[at + row], pa.int64()), pa.array(content, pa.binary())],
                names=["key", "start", "anchor", "segment", "copies", "content"],
            )


def repeated_windows(content: list[bytes], times: np.ndarray) -> np.ndarray:
    """For each segment, a bit per window that occurs at least twice among all segments."""
    length = np.array([len(c) // CODE_BYTES for c in content], np.int64)
    twice = np.flatnonzero(times > 1)
    short = np.frombuffer(b"".join([*content, *(content[k] for k in twice)]), np.uint8).reshape(-1, CODE_BYTES)
    wide = np.zeros((len(short), 8), np.uint8)
    wide[:, :CODE_BYTES] = short
    symbols = np.unique(wide.view(np.uint64)[:, 0], return_inverse=True)[1] + 1
    sizes = np.concatenate([length, length[twice]])
    text = np.zeros(len(symbols) + len(sizes), np.int64)
    text[np.arange(len(symbols)) + np.repeat(np.arange(len(sizes)) + 1, sizes)] = symbols
    begin = (np.cumsum(sizes + 1) - sizes)[: len(length)]
    index = FMIndex(text)
    reached = index.longest_left(text, begin + length, begin)
    windows = length - WINDOW + 1
    owner = np.repeat(np.arange(len(length)), windows)
    window = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    start = begin[owner] + window
    found = start >= reached[owner]
    rest = np.flatnonzero(~found)
    found[rest] = index.longest_left(text, start[rest] + WINDOW, start[rest]) == start[rest]
    return np.bincount(owner, found * 2.0**window, len(length)).astype(np.int64)


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by anchor; a block ends between anchors once it has ``SHARD_WORDS`` words."""

    def search(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        marks = repeated_windows(table["content"].to_pylist(), table["times"].to_numpy())
        keep = marks > 0
        return pa.RecordBatch.from_arrays([pa.array(table["segment"].to_numpy()[keep], pa.int64()), pa.array(marks[keep], pa.int64())], names=["segment", "marks"])

    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        while batch.num_rows:
            anchor = batch.column("anchor").to_numpy()
            if held and size >= SHARD_WORDS:
                same = int(np.searchsorted(anchor, held[-1].column("anchor")[-1].as_py(), "right"))
                if same < len(anchor):
                    yield search([*held, batch.slice(0, same)])
                    held, size, batch = [], 0, batch.slice(same)
                    continue
                held.append(batch)
                break
            taken = min(len(anchor), SHARD_WORDS // 64)
            held.append(batch.slice(0, taken))
            size += held[-1].column("content").nbytes // CODE_BYTES
            batch = batch.slice(taken)
    if held:
        yield search(held)


def mark_repeats(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one more column, whose name is returned: its repeated windows.

    The column is a list of (start: a word's place, marks: a bit for each window that starts
    from there on), or null.
    """
    key, name = free_name(docs, "row_key"), free_name(docs, "repeats")
    keyed = docs.withColumn(key, F.xxhash64(*(F.col(f"`{f.name}`") for f in docs.schema if f.dataType.simpleString() in ("string", "bigint", "int"))))
    texts = keyed.select(F.col(text).alias("text"), F.col(key).alias("key"))
    repeated = texts.select("text").mapInArrow(_count_anchors, "anchor long, times long").groupBy("anchor").agg(F.sum("times").alias("times")).where("times > 1")
    runs = (
        texts.mapInArrow(_list_anchors, "key long, place long, anchor long")
        .join(repeated, "anchor")
        .groupBy("key")
        .agg(F.collect_set(F.struct("place", "anchor", (F.col("times") > HOT).alias("hot"))).alias("runs"), F.count("*").alias("listed"))
        .select("key", "runs", F.expr("listed div size(runs)").alias("copies"))
    )
    segments = stored(texts.join(runs, "key").mapInArrow(_cut_segments, "key long, start long, anchor long, segment long, copies long, content binary"))
    distinct = segments.groupBy("segment").agg(F.first("anchor").alias("anchor"), F.sum("copies").alias("times"), F.first("content", ignorenulls=True).alias("content"))
    marks = distinct.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_search_shards, "segment long, marks long")
    found = segments.select("key", "start", "segment").join(marks, "segment").groupBy("key").agg(F.collect_set(F.struct("start", "marks")).alias(name)).withColumnRenamed("key", key)
    return keyed.join(found, key, "left").drop(key), name


def covered_words(words: Words, repeats: pa.Array) -> np.ndarray:
    """Which words lie in a repeated window."""
    sizes = repeats.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    start, marks = (repeats.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(2))
    start = start + np.repeat(words.first[:-1], sizes)
    edge = np.zeros(len(words.start) + WINDOW + 64, np.int64)
    for bit in range(WINDOW - ANCHOR + 1):
        at = start[marks >> bit & 1 > 0] + bit
        np.add.at(edge, at, 1)
        np.add.at(edge, at + WINDOW, -1)
    return np.cumsum(edge)[: len(words.start)] > 0


def kept_text(words: Words, kept: np.ndarray, single_spaces: bool) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the kept words and their bounds per row, with one space or the text's own gaps between them."""
    data = words.data.copy()
    start, end, row = words.start[kept], words.end[kept], words.row[kept]
    more = np.append(row[1:] == row[:-1], False)[: len(row)]
    if single_spaces:
        data[end[more]] = 0x20
        end = end + more
    else:
        following = np.append(words.start[1:], len(words.data))[: len(words.start)][kept]
        end = np.where(more, following, end)
    edge = np.zeros(len(data) + 1, np.int8)
    np.add.at(edge, start, 1)
    np.add.at(edge, end, -1)
    inside = np.cumsum(edge[:-1], dtype=np.int8) > 0
    return data[inside], np.concatenate([[0], np.cumsum(inside)])[words.bounds]


def cut_repeats(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the words of repeated windows; texts that are left empty stay as empty strings, nulls as nulls."""
    marked, name = mark_repeats(docs, text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in blocks(batch.column(text)):
                part = batch.slice(at, to - at)
                repeats = part.column(name)
                if repeats.null_count < len(repeats):
                    raw, bounds = kept_text(words, ~covered_words(words, repeats), False)
                    raw = raw.tobytes()
                    column = part.schema.get_field_index(text)
                    texts = [old if none else raw[a:b].decode() for old, none, a, b in zip(part.column(text).to_pylist(), repeats.is_null().to_pylist(), bounds[:-1], bounds[1:], strict=True)]
                    part = part.set_column(column, part.schema.field(column), pa.array(texts, part.schema.field(column).type))
                yield part.drop_columns([name])

    return marked.mapInArrow(cut, docs.schema)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many lie in repeated windows, and a hash of the kept ones."""
    marked, name = mark_repeats(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in blocks(batch.column("text")):
                covered = covered_words(words, batch.column(name).slice(at, to - at))
                raw, bounds = kept_text(words, ~covered, True)
                removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[words.first])
                hashes = [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, to - at), pa.array(words.counts), pa.array(removed), pa.array(hashes)], names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return marked.mapInArrow(digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
