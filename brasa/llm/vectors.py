"""Exact nearest vectors by inner product, by aggregation of sorted lists without random access.

Vectors are packed into blocks, and every block of queries meets every block of candidates.
A block has one list per component, sorted by value, which is read from both ends towards the
middle, as queries weigh it with either sign. What has been read of a candidate, and the range
of values that the lists have left, bound its score from below and above. Reading stops once
few candidates can still qualify; their scores are then resolved. The best of each block are
merged per query.

Components become ``floor(SCALE * x)`` and scores are exact as long as they fit 64 bits. Vectors that are null, or hold a null or a number that is
not finite, take no part, and vectors of different size do not meet. All rows with a query's
id are its own; if several have it, the smallest vector is the query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
TOP = 10
BLOCK = 4096
QUERY_BLOCK = 512
#: Shares of the lists after which the bounds are compared.
DEPTHS = (0.6, 0.8, 0.9)
#: Reading stops when no more than this share of the candidates can still qualify.
FEW = 0.1
#: Bounds are floating-point sums and allow for this relative error; scores are exact.
ROUNDING = 1e-12


def pack_vectors(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` vectors of one length: (width, ids, data)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(width: int) -> pa.RecordBatch:
            ids, data = zip(*held.pop(width), strict=True)
            return pa.RecordBatch.from_arrays([pa.array([width], pa.int32()), pa.array([np.array(ids, "<i8").tobytes()]), pa.array([np.stack(data).astype("<i8").tobytes()])], names=["width", "ids", "data"])

        for batch in batches:
            for name, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                values = vector.values
                if name is None or values is None or not len(values) or values.null_count:
                    continue
                numbers = np.asarray(values.to_numpy(), np.float64)
                if np.isfinite(numbers).all():
                    own = held.setdefault(len(numbers), [])
                    own.append((name, np.floor(SCALE * numbers)))
                    if len(own) == size:
                        yield block(len(numbers))
        for width in list(held):
            yield block(width)

    return rows.mapInArrow(pack, "width int, ids binary, data binary")


class SortedLists:
    """The candidates of a block in order of each component."""

    def __init__(self, ids: np.ndarray, data: np.ndarray):
        self.ids, self.whole, self.data = ids, data, data.astype(np.float64)
        self.widest = np.abs(self.data).max(0)
        self.order = np.argsort(data, axis=0, kind="stable")

    def open_candidates(self, queries: np.ndarray, own: np.ndarray, count: int) -> np.ndarray:
        """Which candidates (rows) can still be among the ``count`` best of each query (columns)."""
        size = len(self.ids)
        still = ~own
        seen, unread = np.zeros_like(self.data), np.ones_like(self.data)
        read, rounding = 0, ROUNDING * (np.abs(queries) @ self.widest)
        for share in DEPTHS:
            depth = int(size * share / 2)
            if size <= 2 * count or depth <= read:
                break
            new = np.concatenate([self.order[read:depth], self.order[size - depth : size - read]])
            np.put_along_axis(seen, new, np.take_along_axis(self.data, new, 0), 0)
            np.put_along_axis(unread, new, 0, 0)
            read = depth
            low, high = (np.take_along_axis(self.data, self.order[at : at + 1], 0)[0] for at in (read, size - read - 1))
            middle = seen @ queries.T + unread @ (queries * (low + high) / 2).T
            slack = unread @ (np.abs(queries) * (high - low) / 2).T + rounding
            surely = np.where(own, -np.inf, middle - slack)
            still = ~own & (middle + slack >= np.partition(surely, size - count, axis=0)[size - count])
            if still.mean() <= FEW:
                break
        return still

    def top(self, queries: np.ndarray, names: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query, ids and scores of its ``count`` best candidates, ties to smaller ids."""
        still, out = self.open_candidates(queries.astype(np.float64), self.ids[:, None] == names, count), []
        for at, query in enumerate(queries):
            near = np.flatnonzero(still[:, at])
            ids, scores = self.ids[near], self.whole[near] @ query
            if len(ids) > count:
                near = scores >= np.partition(scores, len(scores) - count)[len(scores) - count]
                ids, scores = ids[near], scores[near]
            best = np.lexsort((ids, -scores))[:count]
            out.append((ids[best], scores[best]))
        return out


def nearest_vectors(queries: DataFrame, candidates: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` candidates of each query; both frames hold (id, vector)."""
    one = queries.toDF("id", "vector").where("id is not null and vector is not null").groupBy("id").agg(F.min("vector").alias("vector"))
    asked = pack_vectors(one.repartition(1 + one.count() // QUERY_BLOCK, "id"), QUERY_BLOCK).toDF("width", "query_ids", "query_data")
    # Blocks of candidates are dealt out over all tasks, and each task gets every block of queries. These copies
    # are many times the queries' own size, so they must be shuffled: the merge hint keeps Spark from broadcasting them.
    parts = min(int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + 2 * candidates.count() // BLOCK)
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).hint("merge")
    pairs = pack_vectors(candidates, BLOCK).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")).join(asked, ["width", "part"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, lists = b"", None
        for batch in batches:
            for row in batch.to_pylist():
                if lists is None or row["ids"] != last:
                    last = row["ids"]
                    lists = SortedLists(np.frombuffer(last, "<i8"), np.frombuffer(row["data"], "<i8").reshape(-1, row["width"]))
                names = np.frombuffer(row["query_ids"], "<i8")
                data = np.frombuffer(row["query_data"], "<i8").reshape(-1, row["width"])
                found = lists.top(data, names, top)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(names, [len(i) for i, _ in found])), pa.array(np.concatenate([i for i, _ in found])), pa.array(np.concatenate([s for _, s in found]))], names=["query_id", "vec_id", "score"]
                )

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_vectors(rows.where("vec_id % 100 = 0"), rows)
