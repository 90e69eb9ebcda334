"""Quality rules: simple text statistics and a calibrated hashed n-gram classifier.

The classifier is a logistic regression over hashed words, word pairs and character
triples. A document's score is the mean weight of its features, so scoring is one table
lookup per feature on the raw Arrow buffer. It is fitted on a bounded sample of labelled
rows (``FIT_ROWS``) and calibrated on a part of the sample kept out of the fit.

Null texts count as empty. Rows without an id, repeated rows and repeated ids are scored
like any other; an empty table gives an empty result. Without labels of both kinds only
the fixed rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.words import SEPARATOR, Words, blocks, gram_codes, row_sums, span_codes

#: The most labelled rows that the classifier is fitted and calibrated on.
FIT_ROWS = 6000
BUCKETS = 1 << 18
#: Text that is turned into features at a time while fitting, to bound the driver's memory.
FIT_BYTES = 1 << 20
#: Documents whose calibrated probability of good quality is lower are rejected.
MIN_PROBABILITY = 0.5
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


@dataclass
class QualityModel:
    """Weights per feature bucket and the calibration line on their mean; ``None`` weights accept all."""

    weights: np.ndarray | None
    slope: float = 1.0
    offset: float = 0.0

    def probability(self, words: Words) -> np.ndarray:
        if self.weights is None:
            return np.ones(len(words.bounds) - 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * self.mean_weight(words) + self.offset, -50, 50)))

    def mean_weight(self, words: Words) -> np.ndarray:
        return sum(row_sums(self.weights[bucket], bounds) / np.maximum(np.diff(bounds), 1) for bucket, bounds in features(words))


def features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature buckets in row order with their row bounds: words, word pairs, character triples."""
    codes = words.codes()
    pairs = gram_codes(codes, 2)
    same = words.row[1:] == words.row[:-1]
    pair_bounds = np.concatenate([[0], np.cumsum(same)])[np.minimum(words.first, len(same))] if len(same) else np.zeros(len(words.first), np.int64)
    data = words.data.astype(np.uint32)
    triples = (data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)) * np.uint32(2654435761)
    third = np.uint64(BUCKETS // 4)
    return [
        ((codes % third).astype(np.int64), words.first),
        ((pairs[same] % third + third).astype(np.int64), pair_bounds),
        ((triples >> np.uint32(15)).astype(np.int64) + BUCKETS // 2, np.minimum(words.bounds, len(triples))),
    ]


def statistics(words: Words) -> dict[str, np.ndarray]:
    """Per row: words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    data, bounds, rows = words.data, words.bounds, len(words.bounds) - 1
    breaks = np.flatnonzero(data == 10)
    begin = np.union1d(breaks + 1, bounds[:-1][np.diff(bounds) > 0])
    begin = begin[begin < len(data)]
    stop = np.append(begin, len(data))[1:]
    stop = stop - (data[stop - 1] == 10)
    filled = np.searchsorted(words.start, stop) > np.searchsorted(words.start, begin)
    begin, stop = begin[filled], stop[filled]
    line_row = np.searchsorted(bounds, begin, "right") - 1
    lines = span_codes(data, begin, stop) + line_row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, first = np.unique(lines, return_index=True)
    dup_lines = np.bincount(line_row, minlength=rows) - np.bincount(line_row[first], minlength=rows)

    triples = gram_codes(words.codes(), 3)
    whole = np.flatnonzero(words.row[: len(triples)] == words.row[2:]) if len(triples) else np.zeros(0, np.int64)
    _, which, times = np.unique(triples[whole] + words.row[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    found = whole[times[which] > 1]
    covered = np.zeros(len(words.start), bool)
    for at in range(3):
        covered[found + at] = True
    return {
        "n_words": words.counts,
        "word_chars": row_sums(~SEPARATOR[data] & ((data & 0xC0) != 0x80), bounds),
        "n_symbols": row_sums(_SYMBOL[data], bounds),
        "n_dup_lines": dup_lines,
        "n_repeat_words": row_sums(covered, words.first),
    }


def fit(texts: pa.Array, good: np.ndarray, rounds: int = 150, penalty: float = 1e-6) -> QualityModel:
    """Fit on four fifths of the rows and calibrate on the rest."""
    good = np.asarray(good, np.float64)
    if len(good) < 10 or good.min() == good.max():
        return QualityModel(None)
    parts = []
    for start, _, words in blocks(texts, FIT_BYTES):
        for buckets, bounds in features(words):
            size = np.diff(bounds)
            owner = np.repeat(np.arange(len(size)), size)
            keys, times = np.unique(owner * BUCKETS + buckets[bounds[0] : bounds[-1]], return_counts=True)
            row = keys // BUCKETS
            kinds = np.bincount(row, minlength=len(size))
            parts.append((slice(start, start + len(size)), kinds, (keys % BUCKETS).astype(np.int32), (times / size[row]).astype(np.float32)))

    def margins(weights: np.ndarray) -> np.ndarray:
        total = np.zeros(len(good))
        for rows, kinds, bucket, value in parts:
            total[rows] += row_sums(weights[bucket] * value, np.concatenate([[0], np.cumsum(kinds)]))
        return total

    fitted = np.arange(len(good)) % 5 > 0
    share = np.where(good > 0, 0.5 / max(1, good[fitted].sum()), 0.5 / max(1, (1 - good[fitted]).sum())) * fitted
    weights, bias = np.zeros(BUCKETS), 0.0
    speed = np.full(BUCKETS, 1e-12)
    speed_bias = 1e-12
    for _ in range(rounds):
        margin = margins(weights) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - good) * share
        slope = sum(np.bincount(bucket, np.repeat(error[rows], kinds) * value, BUCKETS) for rows, kinds, bucket, value in parts) + penalty * weights
        speed += slope**2
        speed_bias += error.sum() ** 2
        weights -= slope / np.sqrt(speed)
        bias -= 0.2 * error.sum() / np.sqrt(speed_bias)
    margin = margins(weights)[~fitted]
    a, b = calibrate(margin, good[~fitted], bias)
    return QualityModel(weights.astype(np.float32), a, b)


def calibrate(margin: np.ndarray, good: np.ndarray, bias: float) -> tuple[float, float]:
    """The logistic line that turns a margin into a probability, by Newton steps on smoothed targets."""
    n_good, n_bad = good.sum(), (1 - good).sum()
    target = np.where(good > 0, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    line, x = np.array([1.0, bias]), np.stack([margin, np.ones(len(margin))])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -50, 50)))
        step = np.linalg.solve((x * np.maximum(p * (1 - p), 1e-9)) @ x.T + 1e-6 * np.eye(2), x @ (p - target))
        line = line - np.clip(step, -5, 5)
    return (float(line[0]), float(line[1])) if line[0] > 0 else (1.0, bias)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> tuple[pa.Array, np.ndarray]:
    """At most ``rows`` labelled texts, chosen by a hash of their id."""
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("double").alias("_label")).orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(rows)
    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "text").limit(rows).toArrow()
    return table["text"].combine_chunks(), table["_label"].to_numpy()


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> QualityModel:
    return fit(*labelled_texts(docs, labels, "quality", rows))


def judge_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """``docs`` with the statistics, ``base_failed``, ``probability`` and ``kept``; columns of those names are replaced."""
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "probability", "kept"]
    rest = docs.drop(*(c for c in docs.columns if c.lower() in added))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), STATISTICS, "base_failed boolean, probability double, kept boolean"])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in blocks(batch.column(text)):
                stats = statistics(words)
                failed = (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"])
                probability = shared.value.probability(words)
                columns = [*stats.values(), failed, probability, ~failed & (probability >= MIN_PROBABILITY)]
                yield pa.RecordBatch.from_arrays([*batch.slice(at, to - at).columns, *map(pa.array, columns)], names=[*batch.schema.names, *added])

    return rest.mapInArrow(judge, schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document, with the classifier fitted on the labelled ones."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_quality(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return judge_quality(docs.select("doc_id", "text"), model).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability")
