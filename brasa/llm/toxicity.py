"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of ``WINDOW`` words, ``STRIDE`` apart; its score is that of its
most toxic window. Each word enters as a word vector and a character vector, both built
from the labelled rows: how often the word, or its runs of ``RUN`` bytes, stand in toxic texts.
Letters are folded to lower case and punctuation around a word is ignored.

The vectors come from two thirds of the labelled sample and the network is trained, in
numpy, on the rest, so it learns how far to trust them. As only whole texts are labelled,
training picks each text's most toxic window anew every few rounds. At the end the vectors are
built again from the whole sample.

Null and empty texts get the lowest score. An empty table gives an empty result. Without
labels of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.quality import calibrate, labelled_texts
from brasa.llm.words import LOWER, Words, blocks, span_codes

#: The most labelled rows that the network is fitted on.
FIT_ROWS = 12_000
WINDOW = 40
STRIDE = 30
STATE = 8
INPUTS = 5
RUN = 6
RUNS = 1 << 18
MIN_ROWS = 4
TOXIC_SCORE = 0.7
BLOCK_BYTES = 1 << 18

_LETTER = np.ones(256, bool)
_LETTER[:128] = [chr(c).isalnum() for c in range(128)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def trimmed(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased bytes and the span of each word without the punctuation around it."""
    letters = np.append(np.flatnonzero(_LETTER[words.data] & (words.data > 32)), len(words.data))
    start = np.minimum(letters[np.searchsorted(letters, words.start)], words.end)
    end = np.maximum(letters[np.maximum(np.searchsorted(letters, words.end) - 1, 0)] + 1, start)
    return LOWER[words.data], start, np.minimum(end, words.end)


def run_buckets(data: np.ndarray) -> np.ndarray:
    """A bucket for the ``RUN`` bytes from each place on."""
    wide, code = np.append(data, np.zeros(RUN - 1, np.uint8)).astype(np.uint64), np.zeros(len(data), np.uint64)
    for at in range(RUN):
        code |= wide[at : at + len(data)] << np.uint64(8 * at)
    return (code * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).astype(np.int64)


def excess(toxic: np.ndarray, total: np.ndarray, prior: float) -> np.ndarray:
    """Log-odds of a toxic text given a feature, over the prior's, drawn to 0 for rare features."""
    rate = (toxic + 5 * prior) / (total + 5)
    return np.log(rate / (1 - rate)) - np.log(prior / (1 - prior))


@dataclass
class WordVectors:
    """Known words by the upper 63 bits of their hash, their log-odds, and the log-odds of byte runs."""

    known: np.ndarray
    odds: np.ndarray
    runs: np.ndarray

    def inputs(self, words: Words) -> np.ndarray:
        """One row per word: its log-odds, whether it is known, and the mean and the highest of its runs'."""
        data, start, end = trimmed(words)
        code = span_codes(data, start, end) >> np.uint64(1)
        at = np.minimum(np.searchsorted(self.known, code), len(self.known) - 1)
        there = self.known[at] == code
        odds = self.runs[run_buckets(data)]
        count = np.maximum(end - start - RUN + 1, 1)
        stop = np.minimum(start + count, len(data))
        sums = np.concatenate([[0], np.cumsum(odds, dtype=np.float64)])
        highest = np.maximum.reduceat(np.append(odds, odds[-1:]), np.stack([start, stop], 1).ravel())[::2]
        return np.stack([np.where(there, self.odds[at], 0), there, (sums[stop] - sums[start]) / count, highest, np.ones(len(at))], 1).astype(np.float32)


def windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word places per window (windows, ``WINDOW``), which of them exist, and the row of each window."""
    counts = words.counts
    many = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1, 0)
    row = np.repeat(np.arange(len(counts)), many)
    begin = (np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many)) * STRIDE
    place = begin[:, None] + np.arange(WINDOW)
    there = place < counts[row][:, None]
    return np.where(there, place + words.first[row][:, None], 0), there, row


class Network:
    """Gated recurrent cells in both directions, attention over their states, one output."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.normal(size=shape) * 0.3).astype(np.float32)
        self.weights = {"input": draw(2, INPUTS, 3 * STATE), "state": draw(2, STATE, 3 * STATE), "attend": draw(2 * STATE), "out": draw(2 * STATE), "bias": np.zeros(1, np.float32)}

    def forward(self, x: np.ndarray, there: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Logits of windows from their inputs (windows, words, ``INPUTS``)."""
        w, steps = self.weights, x.shape[1]
        turned = np.ascontiguousarray(x.transpose(1, 0, 2)).reshape(-1, x.shape[2])
        gates = np.stack([turned @ w["input"][d] for d in (0, 1)]).reshape(2, steps, len(x), -1)
        states = np.empty((steps, 2, len(x), STATE), np.float32)
        mask = there.T[:, :, None].astype(np.float32)
        state, trace = np.zeros((2, len(x), STATE), np.float32), []
        for step in range(steps):
            at = [step, steps - 1 - step]
            given = np.stack([gates[0, at[0]], gates[1, at[1]]])
            hidden = state @ w["state"]
            both = 1 / (1 + np.exp(-(given[..., : 2 * STATE] + hidden[..., : 2 * STATE])))
            update, reset = both[..., :STATE], both[..., STATE:]
            new = np.tanh(given[..., 2 * STATE :] + reset * hidden[..., 2 * STATE :])
            open_ = mask[at] * (1 - update)
            if keep:
                trace.append((state, update, reset, new, hidden[..., 2 * STATE :], mask[at]))
            state = state + open_ * (new - state)
            states[at[0], 0], states[at[1], 1] = state[0], state[1]
        joined = np.concatenate([states[:, 0], states[:, 1]], -1)
        attention = np.where(there.T, joined @ w["attend"], -1e9)
        attention = np.exp(attention - attention.max(0))
        attention /= attention.sum(0)
        pooled = np.einsum("tb,tbh->bh", attention, joined)
        return pooled @ w["out"] + w["bias"][0], (trace, joined, attention, pooled)

    def gradients(self, x: np.ndarray, there: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the weighted logistic loss by back-propagation through the window."""
        w, steps = self.weights, x.shape[1]
        logit, (trace, joined, attention, pooled) = self.forward(x, there, keep=True)
        error = ((sigmoid(logit) - label) * weight).astype(np.float32)
        out = {"out": pooled.T @ error, "bias": np.array([error.sum()], np.float32), "input": np.zeros_like(w["input"]), "state": np.zeros_like(w["state"])}
        to_pooled = error[:, None] * w["out"]
        to_attention = attention * (np.einsum("tbh,bh->tb", joined, to_pooled) - (pooled * to_pooled).sum(-1))
        out["attend"] = np.einsum("tb,tbh->h", to_attention, joined)
        to_joined = attention[..., None] * to_pooled + to_attention[..., None] * w["attend"]
        carried = np.zeros((2, len(x), STATE), np.float32)
        for step in reversed(range(steps)):
            at = [step, steps - 1 - step]
            state, update, reset, new, hidden, mask = trace[step]
            carried = carried + np.stack([to_joined[at[0], :, :STATE], to_joined[at[1], :, STATE:]])
            to_new = carried * mask * (1 - update) * (1 - new * new)
            to_update = carried * mask * (state - new) * update * (1 - update)
            to_reset = to_new * hidden * reset * (1 - reset)
            to_given = np.concatenate([to_update, to_reset, to_new], -1)
            to_hidden = np.concatenate([to_update, to_reset, to_new * reset], -1)
            out["input"] += np.stack([x[:, at[0]].T @ to_given[0], x[:, at[1]].T @ to_given[1]])
            out["state"] += state.transpose(0, 2, 1) @ to_hidden
            carried = carried * (1 - mask * (1 - update)) + to_hidden @ w["state"].transpose(0, 2, 1)
        return out


@dataclass
class ToxicityModel:
    vectors: WordVectors | None = None
    network: Network | None = None
    slope: float = 1.0
    offset: float = 0.0

    def highest(self, words: Words) -> np.ndarray:
        """The logit of each row's most toxic window; -30 without words."""
        best = np.full(len(words.bounds) - 1, -30.0)
        if len(words.start):
            inputs = self.vectors.inputs(words)
            place, there, row = windows(words)
            for at in range(0, len(row), 1024):
                mine = slice(at, at + 1024)
                np.maximum.at(best, row[mine], self.network.forward(inputs[place[mine]], there[mine])[0])
        return best

    def score(self, words: Words) -> np.ndarray:
        if self.network is None:
            return np.zeros(len(words.bounds) - 1)
        return sigmoid(self.slope * self.highest(words) + self.offset)


def learn_vectors(texts: pa.Array, toxic: np.ndarray) -> WordVectors:
    prior = float(toxic.mean())
    marked = []
    seen, bad = np.zeros(RUNS), np.zeros(RUNS)
    for at, to, words in blocks(texts, BLOCK_BYTES):
        data, start, end = trimmed(words)
        codes, buckets = span_codes(data, start, end), run_buckets(data)
        for row in range(to - at):
            own = np.unique(codes[words.first[row] : words.first[row + 1]])
            marked.append(own & ~np.uint64(1) | np.uint64(toxic[at + row]))
            runs = np.unique(buckets[words.bounds[row] : words.bounds[row + 1]])
            seen[runs] += 1
            bad[runs] += toxic[at + row]
    # The lowest bit of a word's hash tells whether its text is toxic, so one sort in place counts both.
    marked = np.concatenate([np.zeros(0, np.uint64), *marked])
    marked.sort()
    code = marked >> np.uint64(1)
    begin = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])[: len(code)])
    known, rows = code[begin], np.diff(np.append(begin, len(code)))
    often = rows >= MIN_ROWS
    odds = excess(np.diff(np.concatenate([[0], np.cumsum(marked & np.uint64(1), dtype=np.int64)])[np.append(begin, len(code))]), rows, prior)
    return WordVectors(np.append(known[often], np.uint64(2**64 - 1)), np.append(odds[often], 0), excess(bad, seen, prior).astype(np.float32))


def fit(texts: pa.Array, toxic: np.ndarray, rounds: int = 40) -> ToxicityModel:
    toxic = np.asarray(toxic, np.float64)
    mine = np.arange(len(toxic)) % 3 == 0
    if len(toxic) < 12 or min(toxic[mine].min(), toxic[~mine].min()) == max(toxic[mine].max(), toxic[~mine].max()) or toxic[mine].std() == 0 or toxic[~mine].std() == 0:
        return ToxicityModel()
    vectors, network = learn_vectors(texts.filter(pa.array(~mine)), toxic[~mine]), Network()
    label, inputs, exists, owner = toxic[mine], [], [], []
    for at, _, words in blocks(texts.filter(pa.array(mine)), BLOCK_BYTES):
        if len(words.start):
            place, there, row = windows(words)
            inputs.append(vectors.inputs(words)[place].astype(np.float16))
            exists.append(there)
            owner.append(row + at)
    if not inputs:
        return ToxicityModel()
    inputs, exists, owner = np.concatenate(inputs), np.concatenate(exists), np.concatenate(owner)
    logit = (inputs[..., 0].astype(np.float32) * exists).max(1)
    moment, speed = ({k: np.zeros_like(v) for k, v in network.weights.items()} for _ in range(2))
    rng, step = np.random.default_rng(1), 0
    for turn in range(rounds):
        order = np.lexsort((-logit, owner))
        top = order[np.concatenate([[True], owner[order][1:] != owner[order][:-1]])]
        chosen = rng.permutation(np.concatenate([top, rng.choice(np.flatnonzero(label[owner] == 0), min(len(top), len(owner) // 2))]))
        share = np.where(label[owner[chosen]] > 0, 0.5 / max(1, label[owner[chosen]].sum()), 0.5 / max(1, (1 - label[owner[chosen]]).sum())) * len(chosen)
        for at in range(0, len(chosen), 256):
            part = chosen[at : at + 256]
            found = network.gradients(inputs[part].astype(np.float32), exists[part], label[owner[part]], share[at : at + 256] / len(part))
            step += 1
            for k, slope in found.items():
                moment[k] += 0.1 * (slope - moment[k])
                speed[k] += 0.01 * (slope**2 - speed[k])
                network.weights[k] -= (0.01 * (moment[k] / (1 - 0.9**step)) / (np.sqrt(speed[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
        if turn % 5 == 4 or turn == rounds - 1:
            logit = np.concatenate([network.forward(inputs[at : at + 1024].astype(np.float32), exists[at : at + 1024])[0] for at in range(0, len(owner), 1024)])
    best = np.full(len(label), -30.0)
    np.maximum.at(best, owner, logit)
    full = best > -30
    return ToxicityModel(learn_vectors(texts, toxic), network, *calibrate(best[full], label[full], 0.0))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> ToxicityModel:
    return fit(*labelled_texts(docs, labels, "toxic", rows))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1), replacing a column of that name."""
    rest = docs.drop("score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema), "score double"])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.score(words) for _, _, words in blocks(batch.column(text), BLOCK_BYTES)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([np.zeros(0), *found]))], names=[*batch.schema.names, "score"])

    return rest.mapInArrow(score, schema)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Score of every document, learned from the labels whose id is not held out."""
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
