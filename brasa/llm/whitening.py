"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

A component c becomes the whole number ``floor(SCALE * c) + OFFSET``. The rows, centred on their
exact mean, form a tall matrix X that stays on the cluster as packed blocks. Each step multiplies
by X and by its transpose in one distributed pass, and adds one left and one right vector:

    alpha_j u_j = X v_j - beta_(j-1) u_(j-1)        beta_j v_(j+1) = X' u_j - alpha_j v_j

A left vector is as long as the table, so it is kept as the weights of X's columns that make it
up: u_j = X c_j. Both sides are orthogonalised against all earlier vectors in every step. The
singular values and right vectors of the small bidiagonal matrix give deviations and components.

Rows take no part if their vector is null or empty, holds a null or a number that is not finite,
or has another length than most vectors (ties: the longest). Directions without any variance
are no components, so constant vectors give none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brasa.llm.store import free_name, stored

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 32
BLOCK = 4096
#: Share of the largest deviation under which a direction counts as constant.
FLAT = 1e-7


def whole_numbers(vectors: pa.Array, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows with a usable vector (of length ``width``), and those vectors as whole numbers."""
    rows, found = [], []
    for at, vector in enumerate(vectors):
        values = vector.values
        if values is None or not len(values) or values.null_count or width not in (None, len(values)):
            continue
        numbers = np.asarray(values.to_numpy(), np.float64)
        if np.isfinite(numbers).all():
            rows.append(at)
            found.append(np.floor(SCALE * numbers).astype(np.int64) + OFFSET)
    return np.array(rows, np.int64), np.stack(found) if found else np.zeros((0, width or 0), np.int64)


@dataclass
class Centre:
    """Number of rows and the exact sum of each dimension."""

    rows: int
    sums: np.ndarray

    def scaled_gaps(self, data: np.ndarray) -> np.ndarray:
        """``rows * data - sums``, exactly; as Python integers where 64 bits could overflow when squared and summed."""
        bound = self.rows * float(np.abs(data - self.sums // self.rows).max(initial=0) + 1)
        base = self.sums // self.rows
        kind = np.int64 if bound**2 * len(self.sums) < 2**62 else object
        return self.rows * (data - base).astype(kind) - (self.sums - self.rows * base).astype(kind)

    def centred(self, data: np.ndarray) -> np.ndarray:
        base = self.sums // self.rows
        return (data - base) - (self.sums - self.rows * base) / self.rows


@dataclass
class Whitening:
    """A fitted whitening: components as columns, largest deviation first."""

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def project(self, centred: np.ndarray) -> np.ndarray:
        return centred @ (self.components / np.sqrt(self.variances))


def pack(vectors: DataFrame) -> DataFrame:
    """The usable vectors of a one-column frame as blocks of one length: (width, n, data)."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                column = batch.column(0).slice(at, BLOCK)
                lengths = np.array([len(v) if v.is_valid else 0 for v in column])
                for width in np.unique(lengths[lengths > 0]):
                    _, data = whole_numbers(column, int(width))
                    if len(data):
                        yield pa.RecordBatch.from_pydict({"width": pa.array([width], pa.int32()), "n": pa.array([len(data)], pa.int64()), "data": [data.tobytes()]})

    return vectors.mapInArrow(blocks, "width int, n long, data binary")


def block_sums(blocks: DataFrame, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``measure(block)``, an array of fixed size, over all blocks.

    One task per core adds up its blocks, so the driver gets as many arrays as the cluster has cores.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for data in batch.column(0):
                own = measure(np.frombuffer(data.as_py(), np.int64).reshape(-1, width)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"total": [total]})

    cores = blocks.sparkSession.sparkContext.defaultParallelism
    return np.sum([r.total for r in blocks.select("data").coalesce(cores).mapInArrow(sums, f"total array<{kind}>").collect()], axis=0)


def orthogonal(vector: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``vector`` less its part along the orthonormal ``basis``, taken off twice against rounding."""
    for _ in range(2 if basis else 0):
        known = np.array(basis)
        vector = vector - (known @ vector) @ known
    return vector


def bidiagonalise(multiply: Callable[[np.ndarray], tuple[float, np.ndarray]], width: int, wanted: int, mass: float) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors (columns) and singular values of X, largest first.

    ``multiply(p)`` gives |Xp|^2 and X'Xp; ``mass`` is the sum of X's squared entries. Steps end once
    the ``wanted`` largest values have settled and what lies outside the vectors so far is too
    small to hold another of their size; at the latest after ``width`` steps.
    """
    rng = np.random.default_rng(5)
    right: list[np.ndarray] = []
    weights: list[np.ndarray] = []
    images: list[np.ndarray] = []
    band = np.zeros((width, width))
    tiny = FLAT * np.sqrt(mass)
    start, beta = rng.normal(size=width), 0.0
    for step in range(width):
        v = orthogonal(start, right)
        v /= np.linalg.norm(v)
        p = v - beta * weights[-1] if beta else v
        square, image = multiply(p)
        for c, g in zip(weights, images, strict=True):
            along = c @ image
            p, image, square = p - along * c, image - along * g, square - along**2
        alpha = np.sqrt(max(square, 0.0))
        right.append(v)
        band[step, step] = alpha if alpha > tiny else 0.0
        weights.append(p / alpha if alpha > tiny else np.zeros(width))
        images.append(image / alpha if alpha > tiny else np.zeros(width))
        start = orthogonal(images[-1] - band[step, step] * v, right)
        beta = float(np.linalg.norm(start))
        if beta <= tiny:
            # The vectors so far are closed under X'X: go on in a direction that they do not hold.
            start, beta = rng.normal(size=width), 0.0
        small = band[: step + 1, : step + 1]
        left, values, turned = np.linalg.svd(small)
        outside = mass - float((small**2).sum())
        if step + 1 >= wanted and outside < values[wanted - 1] ** 2 and (beta * np.abs(left[-1, :wanted]) <= 1e-14 * values[0]).all():
            break
        if step + 1 < width:
            band[step, step + 1] = beta
    return np.array(right).T @ turned.T, values


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> tuple[Whitening | None, float]:
    """The whitening of a one-column frame, and the largest gap between the whitened covariance and the identity."""
    blocks = stored(pack(vectors))
    main = blocks.groupBy("width").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if main is None:
        return None, 0.0
    width, rows = main.width, main.n
    blocks = blocks.where(F.col("width") == width)
    sums = block_sums(blocks, width, lambda data: data.sum(axis=0), "long")
    centre = Centre(rows, sums)
    mass = float(block_sums(blocks, width, lambda data: np.array([(centre.centred(data) ** 2).sum()]))[0])
    if not mass:
        return None, 0.0

    def multiply(p: np.ndarray) -> tuple[float, np.ndarray]:
        def both(data: np.ndarray) -> np.ndarray:
            x = centre.centred(data)
            y = x @ p
            return np.concatenate([[y @ y], y @ x])

        square, *image = block_sums(blocks, width, both)
        return square, np.array(image)

    wanted = min(components, width)
    axes, values = bidiagonalise(multiply, width, wanted, mass)
    wanted = int((values[:wanted] > FLAT * values[0]).sum())
    model = Whitening(centre, axes[:, :wanted], values[:wanted] ** 2 / rows, mass / rows)

    def moments(data: np.ndarray) -> np.ndarray:
        y = model.project(centre.centred(data))
        return np.vstack([y.T @ y, y.sum(axis=0)])

    found = block_sums(blocks, width, moments).reshape(wanted + 1, wanted) / rows
    covariance = found[:-1] - np.outer(found[-1], found[-1])
    return model, float(np.abs(covariance - np.eye(wanted)).max())


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """``rows`` with a usable ``vector``, which gives way to ``deviation`` and ``whitened``.

    ``deviation`` is the exact squared distance from the centre, times the squared number of rows
    in the fit. Columns of ``rows`` with these names are replaced.
    """
    others = [c for c in rows.columns if c.lower() not in (vector.lower(), "deviation", "whitened")]
    beside = free_name(rows, "beside")

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                own, data = whole_numbers(part.column(1), len(model.centre.sums))
                if not len(own):
                    continue
                gaps = model.centre.scaled_gaps(data)
                deviation = pa.array([int(d) for d in (gaps * gaps).sum(axis=1)], pa.decimal128(38, 0))
                y = model.project(model.centre.centred(data))
                ends = pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(own)), deviation, pa.ListArray.from_arrays(ends, pa.array(y.ravel()))], names=[beside, "deviation", "whitened"])

    packed = rows.select(F.struct(F.lit(0).alias("_"), *(F.col(f"`{c}`") for c in others)).alias(beside), F.col(f"`{vector}`"))
    schema = packed.select(beside).withColumn("deviation", F.lit(None).cast("decimal(38,0)")).withColumn("whitened", F.lit(None).cast("array<double>")).schema
    out = packed.mapInArrow(transform, schema)
    return out.select(*(F.col(beside).getField(c).alias(c) for c in others), "deviation", "whitened")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding on the 32 main components, one row per component, each with variance 1.

    ``deviation`` is null where the number does not fit a long, which takes very large tables.
    """
    rows = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    model, gap = fit_whitening(rows.select("embedding"))
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    explained = F.array(*(F.lit(float(e)) for e in model.variances / model.total_variance))
    each = whiten(rows, model).select("vec_id", F.expr("try_cast(deviation as bigint)").alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.centre.rows).cast("long").alias("n"), "deviation", "whitened", F.element_at(explained, F.col("place") + 1).alias("explained"), F.lit(gap).alias("identity_error"))
