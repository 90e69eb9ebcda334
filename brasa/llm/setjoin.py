"""Exact Jaccard join of documents by their word n-grams, with skipping by set relations.

Two texts are linked when the Jaccard similarity of their sets of three-word shingles is at least
``PERCENT`` percent. No link between different texts is missed; the result is the groups they form.

1. Every set lies sorted in one global order of shingle hashes, which is cut at fixed positions into one
   block more than two linked sets of that size can differ in shingles. So linked sets have a
   whole block in common, and the index lists are kept by block: sets that share only
   scattered shingles never meet. Sets with a nearly empty block are also indexed in a second and third order.
2. Sets connected through lists form a cluster of candidates, and its texts are fetched once. Inside a
   task, the lists of single shingles are sorted by the number of shingles that still follow, so all sets
   that are too far on are skipped at once. A set much like an earlier one gets its answers from that
   one's, corrected by the lists of the shingles in which the two differ.
3. Clusters too large for a task are joined by parts, each together with a few sets of the whole cluster.
   These tie the parts' groups together; only sets outside the main group then visit all other parts.

Equal texts are one node throughout. A text of one or two words is one shingle, a text without words is
linked with nothing. Null ids: the group takes its smallest id that is not null. Texts count as equal
by a 64-bit hash; among a billion different texts, two such hashes meet with a chance of 3 percent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brasa.llm.graph import components
from brasa.llm.store import stored
from brasa.llm.words import blocks, gram_codes, mix

SHINGLE = 3
PERCENT = 90
#: Global orders for sets that have a block with fewer than two shingles.
ORDERS = 3
#: Shingles that one task of a cluster's join holds.
PART = 1 << 21
#: Sets of a large cluster that join each of its parts.
SHARED = 16
#: Answers kept to derive others from.
KEPT = 8


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    for _, _, words in blocks(texts):
        codes = words.codes(lower=True)
        grams = gram_codes(codes, SHINGLE)
        for begin, end in zip(words.first[:-1], words.first[1:], strict=True):
            if end - begin >= SHINGLE:
                yield np.unique(grams[begin : end - SHINGLE + 1])
            else:
                # Another start than that of longer texts, so that a short text equals only short ones.
                yield mix(gram_codes(codes[begin:end], end - begin) + np.uint64(end - begin)) if end > begin else codes[:0]


def size_band(size: int) -> tuple[int, int]:
    """Number and largest size of the band with ``size``. Sets link only within a band and with the next ones."""
    band, most = 0, 1
    while most < size:
        band, most = band + 1, (most + 1) * 100 // PERCENT
    return band, most


@lru_cache(maxsize=None)
def band_cuts(most: int) -> np.ndarray:
    """Where the global order is cut for sets of up to ``most`` shingles."""
    count = 2 * most * (100 - PERCENT) // (100 + PERCENT) + 1
    return (np.arange(1, count, dtype=object) * 2**64 // count).astype(np.uint64)


def block_keys(codes: np.ndarray) -> np.ndarray:
    """The index lists that a set belongs to: one for each block of its own band and of the next."""
    band, most = size_band(len(codes))
    found = []
    for number, limit in ((band, most), (band + 1, (most + 1) * 100 // PERCENT)):
        cuts = band_cuts(limit)
        for order in range(ORDERS):
            ranked = codes if not order else np.sort(mix(codes + np.uint64(order)))
            bounds = np.concatenate([[0], np.searchsorted(ranked, cuts), [len(ranked)]])
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(ranked))])
            place = np.arange(len(cuts) + 1, dtype=np.uint64) + np.uint64((number * ORDERS + order) << 32)
            keys = mix(sums[bounds[1:]] - sums[bounds[:-1]] + mix(place))
            full = np.diff(bounds) > 1
            found.append(keys if order == ORDERS - 1 else keys[full])
            if full.all():
                break
    return np.concatenate(found)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(shingle_sets(batch.column("text")))
        keys = [block_keys(codes) if len(codes) else codes for codes in sets]
        ends = pa.array(np.cumsum([0, *map(len, keys)]), pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array([len(s) for s in sets], pa.int64()), lists], names=["doc_id", "key", "n_shingles", "blocks"])


class ShingleIndex:
    """Index lists of a few thousand sets; sets hold shingle numbers, rarest first."""

    def __init__(self, sets: list[np.ndarray]):
        self.size = np.array([len(s) for s in sets])
        _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.empty(len(times), np.int64)
        rank[np.argsort(times, kind="stable")] = np.arange(len(times))
        owner = np.repeat(np.arange(len(sets)), self.size)
        order = np.lexsort((rank[code], owner))
        shingle = rank[code][order]
        self.sets = np.split(shingle, np.cumsum(self.size)[:-1])
        following = np.repeat(np.cumsum(self.size), self.size) - np.arange(len(owner))
        self.far = int(self.size.max()) + 1
        entry = shingle * self.far - following
        order = np.argsort(entry, kind="stable")
        self.entries, self.owner = entry[order], owner[order]
        self.first = np.searchsorted(self.entries, np.arange(len(times) + 1) * self.far - self.far + 1)

    def alone(self, row: int) -> bool:
        """Whether no other set shares an early shingle with enough shingles after it."""
        need = -(-PERCENT * self.size[row] // 100)
        early = self.sets[row][: self.size[row] - need + 1]
        near = np.searchsorted(self.entries, early * self.far - need, "right") - self.first[early]
        return int(near.sum()) == len(early)

    def holders(self, shingles: np.ndarray) -> np.ndarray:
        """How many of ``shingles`` each set holds."""
        begin, size = self.first[shingles], self.first[shingles + 1] - self.first[shingles]
        place = np.arange(size.sum()) + np.repeat(begin - np.cumsum(size) + size, size)
        return np.bincount(self.owner[place], minlength=len(self.size))

    def groups(self) -> np.ndarray:
        """For each set, the first one that it is connected with through links."""
        first = np.arange(len(self.size))
        known: list[tuple[int, np.ndarray]] = []
        for row, own in enumerate(self.sets):
            base, common = max(known, key=lambda k: k[1][row], default=(row, None))
            if common is not None and 4 * (len(own) + self.size[base] - 2 * common[row]) < len(own):
                common = common + self.holders(np.setdiff1d(own, self.sets[base], True)) - self.holders(np.setdiff1d(self.sets[base], own, True))
            elif self.alone(row):
                continue
            else:
                common = self.holders(own)
                known = [*known[1 - KEPT :], (row, common)]
            linked = first[100 * common >= PERCENT * (len(own) + self.size - common)]
            if (linked != first[row]).any():
                first[np.isin(first, linked)] = linked.min()
        return first


def _join_part(table: pa.Table) -> pa.Table:
    keys = table["key"].to_numpy()
    first = ShingleIndex(list(shingle_sets(table["text"].combine_chunks()))).groups()
    moved = np.flatnonzero(first != np.arange(len(first)))
    return pa.table({"a": pa.array(keys[moved], pa.int64()), "b": pa.array(keys[first[moved]], pa.int64())})


def join_parts(parts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all linked texts of each (cluster, part, visit)."""
    return parts.select("cluster", "part", "visit", "key", "text").groupBy("cluster", "part", "visit").applyInArrow(_join_part, "a long, b long")


def rooted(links: DataFrame) -> DataFrame:
    """(key, root) of all nodes in ``links``, the roots included."""
    found = components(links)
    return found.select(F.col("node").alias("key"), "root").unionByName(found.select(F.col("root").alias("key"), "root").distinct())


def candidate_clusters(sets: DataFrame) -> DataFrame:
    """(key, cluster) of the texts that share an index list with another one."""
    listed = sets.select("key", F.explode("blocks").alias("block"))
    shared = listed.groupBy("block").agg(F.min("key").alias("least"), F.max("key").alias("most")).where("least < most")
    return rooted(listed.join(shared.select("block", "least"), "block").select(F.col("key").alias("a"), F.col("least").alias("b"))).withColumnRenamed("root", "cluster")


def similar_texts(texts: DataFrame) -> DataFrame:
    """(doc_id, key, n_shingles, root) for ``texts`` (doc_id, text); ``root`` names the text's group."""
    texts = texts.withColumn("key", F.xxhash64("text"))
    sets = stored(texts.mapInArrow(_index, "doc_id long, key long, n_shingles long, blocks array<long>"))
    member = stored(candidate_clusters(sets).join(sets.groupBy("key").agg(F.first("n_shingles").alias("n")), "key"))
    parts = member.groupBy("cluster").agg(F.ceil(F.sum("n") / PART).cast("int").alias("parts"))
    # The candidates grow with the corpus, so they are never broadcast to the texts.
    fetched = texts.join(member.join(parts, "cluster").hint("merge"), "key").groupBy("key").agg(*(F.first(c).alias(c) for c in ("text", "cluster", "n", "parts")))
    dealt = stored(fetched.withColumn("part", F.pmod(F.xxhash64("key"), "parts").cast("int")))

    large = dealt.where("parts > 1")
    shared = large.withColumn("place", F.row_number().over(Window.partitionBy("cluster").orderBy("key"))).where(F.col("place") <= SHARED)
    shared = shared.withColumn("home", F.col("part")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("part <> home")
    links = stored(join_parts(dealt.withColumn("visit", F.lit(0)).unionByName(shared.withColumn("visit", F.lit(0)), allowMissingColumns=True)))
    if large.isEmpty():
        groups = rooted(links)
    else:
        grouped = large.join(rooted(links), "key", "left").withColumn("root", F.coalesce("root", "key"))
        main = grouped.groupBy("cluster", "root").count().groupBy("cluster").agg(F.max_by("root", F.struct("count", "root")).alias("main"))
        rest = stored(grouped.join(main, "cluster").where("root <> main").drop("root", "main"))
        visits = rest.groupBy("cluster").agg(F.ceil(F.sum("n") / PART).cast("int").alias("visits"))
        hosts = large.join(visits, "cluster").withColumn("visit", F.explode(F.sequence(F.lit(0), F.col("visits") - 1)))
        guests = rest.join(visits, "cluster").withColumn("visit", F.pmod(F.xxhash64("key", F.lit(1)), "visits").cast("int"))
        guests = guests.withColumn("home", F.col("part")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).where("part <> home").drop("home")
        groups = rooted(links.unionByName(join_parts(hosts.unionByName(guests))))
    return sets.select("doc_id", "key", "n_shingles").join(groups, "key", "left").withColumn("root", F.coalesce("root", "key"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id, the smallest id of its group."""
    groups = similar_texts(docs.select("doc_id", "text"))
    first = groups.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("first"))
    own = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("first"))
    return groups.join(first, "root", "left").select("doc_id", "n_shingles", own.alias("component_id"))


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of highly similar texts of every document."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"))
