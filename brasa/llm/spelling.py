"""Spelling variants: words one letter apart, found with a frequency-vector trie.

A word's frequency vector counts its letters by ``GROUPS`` groups of letters. A trie arranges the
words by these counts, one group per level. One inserted, deleted or replaced letter raises at most one
count by one and lowers at most one, so the search for near words goes down the trie depth first with a
budget of one surplus and one deficit. The words in the leaves that it reaches are verified: first
the letters at both ends for many words at once, then the whole words that pass.

The top levels of the trie split the work: a task holds the words under one node, and words come to
each node that their budget reaches. The split goes down until no node holds more than ``NODE``
words. If the last level still has larger nodes (many anagrams), their words are dealt out over several
tasks, each of which the searching words visit.

Texts are read as runs of Latin letters. Null and empty texts have none. Words count with every
occurrence, so repeated rows count repeatedly.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.store import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
GROUPS = 12
NODE = 20_000
#: Words at least this long and this frequent take part.
LENGTH = 6
TIMES = 5
#: A word's form must be at least this many times as frequent.
LEAD = 5
#: One in so many (document, word) pairs loses a letter, as a slip of the pen would.
SLIP = 199
#: Distinct words that a task counts before it passes them on.
HELD = 200_000
#: Words that search a node's trie at a time.
VISITORS = 10_000
#: Letters at either end of a word that are compared for many words at once, and those of them compared first.
END, TIP = 16, 3
#: Counts from here on are not told apart; a node's children need so many numbers.
WIDE = 1 << 16


def slipped(doc_id: int | None, word: str) -> str:
    """``word`` as the document spells it: by a hash of both, some lose one letter."""
    code = zlib.crc32(f"{doc_id}:{word}".encode())
    return word if code % SLIP else word[: code % len(word)] + word[code % len(word) + 1 :]


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of the texts of ``docs`` (doc_id, text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                runs = Counter(LETTERS.findall((text.as_py() or "").translate(LOWER)))
                for word, n in runs.items():
                    total[slipped(doc_id, word)] += n
                if len(total) > HELD:
                    yield pa.RecordBatch.from_pydict({"word": list(total), "n": list(total.values())})
                    total.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(total, pa.string()), "n": pa.array(total.values(), pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def one_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)) :] == b[at + (len(b) >= len(a)) :]


def equal_run(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many leading columns each row of ``a`` shares with that of ``b``."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])


class Letters:
    """Words with their letter counts by group and the letters at both ends."""

    def __init__(self, words: list[str]):
        self.words = words
        self.size = np.array([len(w) for w in words], np.int64)
        letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        owner = np.repeat(np.arange(len(words)), self.size)
        counts = np.bincount(owner * GROUPS + letters % GROUPS, minlength=len(words) * GROUPS)
        self.vectors = np.minimum(counts.reshape(-1, GROUPS), WIDE - 2)
        stop = np.cumsum(self.size)[owner]
        place = np.arange(len(letters)) - stop + self.size[owner]
        self.ends = np.zeros((2, len(words), END), np.uint32)
        for side, at in enumerate((place, self.size[owner] - 1 - place)):
            self.ends[side, owner[at < END], at[at < END]] = letters[at < END]
        self.tips = self.ends[:, :, :TIP].astype(np.int64) @ (1 << 21 * np.arange(TIP))

    def near(self, rows: np.ndarray, other: Letters, places: np.ndarray) -> Iterator[tuple[int, int]]:
        """Those pairs of own words (``rows``) and other ones (``places``) that are one edit apart."""
        # One edit leaves the first or the last letters of a word as they are, if it has twice as many.
        first, last = self.tips[:, rows] == other.tips[:, places]
        alike = first | last | (self.size[rows] < 2 * TIP) | (other.size[places] < 2 * TIP)
        rows, places = rows[alike], places[alike]
        # All letters but the edited one stand before or after the edit.
        shared = sum(equal_run(self.ends[side, rows], other.ends[side, places]) for side in (0, 1))
        alike = shared >= np.minimum(np.maximum(self.size[rows], other.size[places]) - 1, END)
        for row, place in zip(rows[alike].tolist(), places[alike].tolist(), strict=True):
            if one_apart(self.words[row], other.words[place]):
                yield row, place


class FrequencyTrie:
    """Words arranged by their letter-group counts; each level lists its edges as parent * WIDE + count."""

    def __init__(self, vectors: np.ndarray):
        node = np.zeros(len(vectors), np.int64)
        self.levels = []
        for counts in vectors.T:
            edges, node = np.unique(node * WIDE + counts, return_inverse=True)
            self.levels.append(edges)
        self.words = np.argsort(node, kind="stable")
        self.bounds = np.searchsorted(node[self.words], np.arange(len(self.levels[-1]) + 1))

    def search(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (row of ``vectors``, word in a leaf within its budget), as one pair of arrays for each way to spend the budget."""

        def descend(level: int, rows: np.ndarray, nodes: np.ndarray, surplus: int, deficit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            if level == len(self.levels):
                sizes = self.bounds[nodes + 1] - self.bounds[nodes]
                place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes - self.bounds[nodes], sizes)
                yield np.repeat(rows, sizes), self.words[place]
                return
            edges = self.levels[level]
            for step in (0, *[1] * surplus, *[-1] * deficit):
                wanted = nodes * WIDE + vectors[rows, level] + step
                at = np.minimum(np.searchsorted(edges, wanted), len(edges) - 1)
                found = edges[at] == wanted
                if found.any():
                    yield from descend(level + 1, rows[found], at[found], surplus - (step > 0), deficit - (step < 0))

        for at in range(0, len(vectors), VISITORS):
            rows = np.arange(at, min(at + VISITORS, len(vectors)))
            yield from descend(0, rows, np.zeros(len(rows), np.int64), 1, 1)


def _near_in_node(table: pa.Table) -> pa.Table:
    """For each visiting word: how many near words the node holds, and the most frequent of them."""
    own = table.filter(table["own"])
    visitors = table.filter(pa.compute.invert(table["own"]))
    words, times, names = own["word"].to_pylist(), own["n"].to_pylist(), visitors["word"].to_pylist()
    found: dict[int, list[int]] = {}
    if words and names:
        mine, theirs = Letters(words), Letters(names)
        for rows, places in FrequencyTrie(mine.vectors).search(theirs.vectors):
            for row, place in theirs.near(rows, mine, places):
                found.setdefault(row, []).append(place)
    best = [min(near, key=lambda i: (-times[i], words[i])) for near in found.values()]
    columns = [[names[row] for row in found], [len(near) for near in found.values()], [times[i] for i in best], [words[i] for i in best]]
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()), strict=True)], names=["word", "n_near", "form_n", "form"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form_n, form) for each of ``words`` (word, n) with near words; the form is the most frequent one."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Letters(batch.column(0).to_pylist()).vectors
            ends = pa.array(np.arange(len(counts) + 1) * GROUPS, pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(ends, pa.array(counts.ravel(), pa.int32()))], names=["word", "n", "counts"])

    placed = stored(words.select("word", "n").mapInArrow(vectors, "word string, n long, counts array<int>"))
    for depth in range(2, GROUPS + 1):
        sizes = placed.groupBy(F.slice("counts", 1, depth).alias("node")).count()
        if (sizes.agg(F.max("count")).first()[0] or 0) <= NODE:
            break
    sizes = sizes.select("node", F.ceil(F.col("count") / NODE).cast("int").alias("parts"))
    steps = [[up * (k == i) - down * (k == j) for k in range(depth)] for i in range(depth) for j in range(depth) for up in (0, 1) for down in (0, 1)]
    budget = F.array(*(F.array(*map(F.lit, step)) for step in sorted({tuple(s) for s in steps})))
    own = placed.select("word", "n", F.slice("counts", 1, depth).alias("node")).join(sizes, "node")
    own = own.select("node", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"), "word", "n", F.lit(True).alias("own"))
    reached = placed.select("word", "n", "counts", F.explode(budget).alias("step"))
    reached = reached.select("word", "n", F.zip_with(F.slice("counts", 1, depth), "step", lambda c, s: c + s).alias("node")).join(sizes, "node")
    visitors = reached.select("node", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "word", "n", F.lit(False).alias("own"))
    found = own.unionByName(visitors).groupBy("node", "part").applyInArrow(_near_in_node, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", (-F.col("best.less")).alias("form_n"), "best.form")


def follow_forms(words: DataFrame) -> DataFrame:
    """``words`` (word, form, ...) with ``root``, the last word that the forms lead to.

    Each round doubles the steps taken. Forms lead to ever more frequent words, so they end.
    """
    links = stored(words.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")))
        links = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_forms(docs: DataFrame) -> DataFrame:
    """Each frequent word of ``docs`` (doc_id, text) with its near words' number, its form and its root."""
    words = stored(word_counts(docs).where((F.length("word") >= LENGTH) & (F.col("n") >= TIMES)))
    leads = F.col("form_n") >= LEAD * F.col("n")
    near = words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("form")).alias("form"), F.when(leads, F.col("form_n")).alias("form_n")
    )
    return follow_forms(stored(near))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    found = spelling_forms(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    return found.select("word", "form", "root", "n", "n_near", "form_n")
