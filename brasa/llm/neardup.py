"""Near-duplicate documents by an LSH forest over MinHash signatures.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles is at
least ``PERCENT`` percent; groups are the connected components.

1. Each text gets ``HASHES`` minimum hashes. The forest has ``TREES`` orders of them. All texts
   are sorted by each order, so that those with the longest common prefixes stand side by side.
   A run of neighbours that share ``DEPTH`` values is a region. The depth adapts to the region:
   while one holds over ``DENSE`` texts, it is parted by one value more, up to ``DEEP`` values.
   A pair at the threshold shares a region in some tree with a probability over 0.9999.
2. Texts connected through regions form a cluster of candidates. Each cluster's texts are
   fetched once and all its pairs are checked on the full shingle sets, as products of
   incidence matrices inside a task. Clusters of over ``BLOCK`` texts are checked by pairs of
   blocks. Only a spanning tree of the links leaves the task.

Copies of a text are one node throughout. A text without words is linked with nothing, a text
of under five words is one shingle. Null ids: the group takes its smallest id that is not null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.llm.graph import components
from brasa.llm.store import free_name, stored
from brasa.llm.words import Words, blocks, gram_codes, mix, row_bytes

SHINGLE = 5
PERCENT = 85
HASHES = 128
TREES = 32
DEPTH = 6
DEEP = 8
DENSE = 1000
#: Sorted rows of one region that a task holds before it passes them on.
HELD = 1 << 20
BLOCK = 1000
#: Shingles that a cluster's check sorts at a time, and columns of its incidence matrices, to bound a task's memory.
RANGE_CODES = 1 << 19
COLUMNS = 2048

_RANDOM = np.random.default_rng(11)
_FACTORS = _RANDOM.integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes of a text's path in one tree.
PATH = 1 + 2 * DEEP
_ORDERS = np.stack([_RANDOM.permutation(HASHES)[:DEEP] for _ in range(TREES)])


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all rows, repeats included, and their bounds per row."""
    codes, counts = words.codes(lower=True), words.counts
    whole = gram_codes(codes, SHINGLE)
    inside = words.row[: len(whole)] == words.row[SHINGLE - 1 :] if len(whole) else np.zeros(0, bool)
    few = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    short = np.zeros(len(few), np.uint64)
    for k in range(SHINGLE - 1):
        there = k < counts[few]
        short[there] = short[there] * np.uint64(0xD6E8FEB86659FD93) + codes[words.first[few[there]] + k]
    sizes = np.maximum(counts - SHINGLE + 1, 0)
    sizes[few] = 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(bounds[-1], np.uint64)
    places = np.ones(len(out), bool)
    places[bounds[few]] = False
    out[places] = whole[inside]
    out[bounds[few]] = mix(short + counts[few].astype(np.uint64))
    return out, bounds


def signatures(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The minimum hashes of each row with shingles: (rows with any, ``HASHES``)."""
    begin = bounds[:-1][np.diff(bounds) > 0]
    out = np.empty((len(begin), HASHES), np.uint64)
    for k, factor in enumerate(_FACTORS) if len(begin) else ():
        out[:, k] = np.minimum.reduceat(codes * factor, begin)
    return out


def paths(least: np.ndarray) -> np.ndarray:
    """Per row and tree, its number and the first ``DEEP`` minimum hashes of its order, 16 bits of each, as sortable bytes."""
    values = (mix(least) >> np.uint64(48)).astype(">u2")[:, _ORDERS]
    tree = np.broadcast_to(np.arange(TREES, dtype=np.uint8)[:, None], (len(least), TREES, 1))
    return np.concatenate([tree, np.ascontiguousarray(values).view(np.uint8)], axis=2)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, to, words in blocks(batch.column("text")):
            codes, bounds = shingles(words)
            sizes = np.zeros(to - at, np.int64)
            for row in np.flatnonzero(np.diff(bounds)):
                own = np.sort(codes[bounds[row] : bounds[row + 1]])
                sizes[row] = 1 + np.count_nonzero(own[1:] != own[:-1])
            least = signatures(codes, bounds)
            orders = pa.Array.from_buffers(pa.binary(), len(least) * TREES, [None, pa.py_buffer((np.arange(len(least) * TREES + 1) * PATH).astype(np.int32)), pa.py_buffer(paths(least))])
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, TREES, 0))])
            yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(at, to - at) for k in ("doc_id", "key")), pa.array(sizes), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), orders)], names=["doc_id", "key", "n_shingles", "orders"])


def region_starts(sorted_paths: np.ndarray) -> np.ndarray:
    """For each of the sorted paths, the place of the first one in its region."""
    size = len(sorted_paths)
    same = sorted_paths[1:] == sorted_paths[:-1]
    values = np.logical_and.accumulate(same[:, 1:].reshape(-1, DEEP, 2).all(2) & same[:, :1], axis=1)
    shared = np.concatenate([[-1], values.sum(1)])[:size]
    cut = shared < DEPTH
    for depth in range(DEPTH + 1, DEEP + 1):
        length = np.diff(np.append(np.flatnonzero(cut), size))
        cut |= np.repeat(length > DENSE, length) & (shared < depth)
    first = np.flatnonzero(cut)
    return np.repeat(first, np.diff(np.append(first, size)))


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) of sorted texts to the first one of their region, and the two ends of the sorted rows with their path."""
    columns = ["a", "b", "path"]
    held, keys, last = np.zeros((0, PATH), np.uint8), np.zeros(0, np.int64), None

    def links(count: int) -> pa.RecordBatch:
        first = region_starts(held[:count])
        moved = np.flatnonzero(first != np.arange(count))
        return pa.RecordBatch.from_arrays([pa.array(keys[moved]), pa.array(keys[first[moved]]), pa.nulls(len(moved), pa.binary())], names=columns)

    def end(path: np.ndarray, key: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), pa.nulls(1, pa.int64()), pa.array([path.tobytes()], pa.binary())], names=columns)

    for batch in batches:
        if not len(batch):
            continue
        new = row_bytes(batch.column("path"))[0].reshape(-1, PATH)
        if last is None:
            yield end(new[0], batch.column("key")[0].as_py())
        held, keys = np.concatenate([held, new]), np.concatenate([keys, batch.column("key").to_numpy()])
        last = held[-1], keys[-1]
        prefix = held[:, : 1 + 2 * DEPTH]
        open_ = len(held) - int(np.argmin(np.append((prefix[::-1] == prefix[-1]).all(1), False)))
        if len(held) - open_ > HELD:
            # The last row stays as the first of what follows, which keeps a long region connected.
            yield links(len(held))
            open_ = len(held) - 1
        else:
            yield links(open_)
        held, keys = held[open_:], keys[open_:]
    if last is not None:
        yield links(len(held))
        yield end(*last)


def candidates(nodes: DataFrame) -> DataFrame:
    """Links (a, b) that connect the texts of each region, from ``nodes`` (key, orders)."""
    leaves = nodes.select(F.explode("orders").alias("path"), "key")
    found = stored(leaves.repartitionByRange("path", "key").sortWithinPartitions("path", "key").mapInArrow(_neighbours, "a long, b long, path binary"))
    # Two rows per partition: a region that goes on in the next partition is joined there.
    ends = Window.orderBy("path", "a")
    border = found.where("path is not null").select("a", F.lag("a").over(ends).alias("b"), F.substring("path", 1, 1 + 2 * DEPTH).alias("here"), F.lag(F.substring("path", 1, 1 + 2 * DEPTH)).over(ends).alias("before"))
    return found.where("path is null").select("a", "b").unionByName(border.where("here = before").select("a", "b"))


def add_common(common: np.ndarray, parts: list[np.ndarray]) -> None:
    """Add to ``common`` how many codes each two of the sets ``parts`` share, by products of incidence matrices."""
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    _, code, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = times > 1
    column = (np.cumsum(shared) - 1)[code]
    owner, column = owner[shared[code]], column[shared[code]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for low in range(0, int(shared.sum()), COLUMNS):
        mine = slice(*np.searchsorted(column, [low, low + COLUMNS]))
        holds = np.zeros((len(parts), min(COLUMNS, int(shared.sum()) - low)), np.float32)
        holds[owner[mine], column[mine] - low] = 1
        common += holds @ holds.T


def spanning_links(texts: pa.Array) -> np.ndarray:
    """For each text, the first one that it is connected with through links among ``texts``."""
    parts: list[np.ndarray] = []
    for _, _, words in blocks(texts):
        codes, bounds = shingles(words)
        parts += [np.unique(codes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    size = np.array([len(p) for p in parts])
    common = np.zeros((len(parts), len(parts)), np.float32)
    # Hashes spread evenly, so each range of them holds about RANGE_CODES of the texts' shingles.
    edges = np.linspace(0, 2.0**64, int(size.sum()) // RANGE_CODES + 2)[1:-1].astype(np.uint64)
    cuts = np.stack([np.concatenate([[0], np.searchsorted(p, edges), [len(p)]]) for p in parts], 1)
    for begin, end in zip(cuts[:-1], cuts[1:], strict=True):
        add_common(common, [p[a:b] for p, a, b in zip(parts, begin, end, strict=True)])
    linked = np.stack([100 * both >= PERCENT * (own + size - both) for own, both in zip(size, (row.astype(np.int64) for row in common), strict=True)])
    first = np.arange(len(parts))
    while True:
        least = np.array([first[row].min(initial=len(parts)) for row in linked])
        least = np.minimum(first, least)
        least = least[least]
        if (least == first).all():
            return first
        first = least


def _check_cluster(table: pa.Table) -> pa.Table:
    keys = table["key"].to_numpy()
    first = spanning_links(table["text"].combine_chunks())
    moved = np.flatnonzero(first != np.arange(len(first)))
    return pa.table({"a": pa.array(keys[moved], pa.int64()), "b": pa.array(keys[first[moved]], pa.int64())})


def text_groups(texts: DataFrame) -> DataFrame:
    """(doc_id, key, n_shingles, root) for ``texts`` (doc_id, text); ``key`` is the text's hash, ``root`` its group."""
    texts = texts.withColumn("key", F.xxhash64("text"))
    sketches = stored(texts.mapInArrow(_sketch, "doc_id long, key long, n_shingles long, orders array<binary>"))
    clusters = components(candidates(sketches.where("n_shingles > 0").groupBy("key").agg(F.first("orders").alias("orders"))))

    member = clusters.select(F.col("node").alias("key"), F.col("root").alias("cluster")).unionByName(clusters.select(F.col("root").alias("key"), F.col("root").alias("cluster")).distinct())
    # Stored, so that the join can split a cluster that holds much of the corpus.
    sizes = stored(clusters.groupBy(F.col("root").alias("cluster")).agg(F.ceil((F.count("*") + 1) / BLOCK).cast("int").alias("parts")))
    # Copies are put together before the shuffle. The candidates grow with the corpus, so they are never broadcast to the texts.
    fetched = texts.groupBy("key").agg(F.first("text").alias("text")).join(member.join(sizes, "cluster").hint("merge"), "key")
    own = F.pmod(F.xxhash64("key"), F.col("parts")).cast("int")
    other = F.explode(F.expr("if(parts = 1, array(0), filter(sequence(0, parts - 1), x -> x <> own))"))
    dealt = fetched.withColumn("own", own).select("key", "text", "cluster", "own", other.alias("other"))
    links = dealt.groupBy("cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).applyInArrow(_check_cluster, "a long, b long")
    groups = components(links)
    return sketches.select("doc_id", "key", "n_shingles").join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id (the group's smallest id) and kept (it has that id)."""
    groups = text_groups(docs.select("doc_id", "text"))
    first = stored(groups.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first")))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("first"))
    return groups.join(first, "root", "left").select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(False)).alias("kept"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group, that with the smallest id; rows without words all stay."""
    groups = text_groups(docs.select("doc_id", "text"))
    winner = groups.where("n_shingles > 0").groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key")).alias("best")).select("best.doc_id", "best.key")
    key, chosen = free_name(docs, "text_key"), free_name(docs, "winner_id")
    # With the id in the join, the copies of one text spread over all tasks.
    winner = winner.select(F.col("key").alias(key), F.xxhash64("doc_id").alias(chosen))
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    kept = docs.where(has_words).withColumns({key: F.xxhash64("text"), chosen: F.xxhash64("doc_id")}).join(winner, [key, chosen])
    one = kept.groupBy(key, chosen).agg(*(F.first(F.col(f"`{c}`")).alias(c) for c in docs.columns)).drop(key, chosen)
    return one.unionByName(docs.where(~has_words))


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
