"""Whiten embeddings: project them on their main components, each with variance one.

The components come from Chebyshev-filtered subspace iteration. A polynomial of the
covariance damps all but the largest eigenvalues, the filtered block is made orthogonal
by QR, and Rayleigh-Ritz turns it towards the eigenvectors, until their residuals prove
them. The covariance itself is never built: each step is one pass over the vectors that
multiplies it by a small block, summed over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import written

COMPONENTS = 8
EXTRA = 8  # more vectors in the block than components, so that the last ones converge too
DEGREE = 8  # of the filter's polynomial, at most
GREATEST_SPREAD = 1e8  # of the filter's factors within the block; beyond it small components drown
RESIDUAL = 1e-13  # of the largest eigenvalue: components with smaller residuals are proven
MOST_ROUNDS = 200
FLAT = 1e-12  # of the largest eigenvalue: components with less variance are left out
STEPS, SHIFT = 1024, 100_000  # fixed-point form of the entries
ROWS_PER_BLOCK = 10_000


@dataclass
class Whitening:
    """``n`` vectors with these ``sums`` per dimension, and their main components as columns."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    @property
    def projection(self) -> np.ndarray:
        return self.components / np.sqrt(self.eigenvalues)


def fixed_point_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows with ``x``: their vector's entries in steps of 1/1024, as whole numbers.

    Sums of whole numbers are exact in any order. Vectors that are null or have null, infinite
    or undefined entries are left out, and so are those whose length is not the most common one.
    """
    whole = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    rows = embeddings.where(F.col(vector).isNotNull() & whole).withColumn("x", F.transform(
        vector, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length = lengths.first()
    return rows.where(F.size("x") == (length[0] if length else 0))


def matrix_of(column: pa.ListArray, first: int, last: int) -> np.ndarray:
    part = column.slice(first, last - first)
    return part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)


def summed(vectors: DataFrame, of_rows: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``of_rows`` (a row of numbers for a block of vectors) over all blocks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for k in range(0, len(batch), ROWS_PER_BLOCK):
                part = of_rows(matrix_of(batch.column(0), k, min(k + ROWS_PER_BLOCK, len(batch))))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["cell", "value"])

    cells = vectors.select("x").mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(
        F.sum("value").alias("value")).toPandas().sort_values("cell")
    return cells["value"].to_numpy()


def chebyshev_filter(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, product: np.ndarray,
                     cut: float, degree: int) -> np.ndarray:
    """A polynomial of the covariance times ``block`` that is small on eigenvalues from 0 to ``cut``.

    ``product`` is the covariance times ``block``. Each further degree takes one pass.
    """
    half = cut / 2
    before, now = block, (product - half * block) / half
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) - half * now) / half - before
    return now


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The main components of the column ``x`` of equally long vectors, as Spark jobs over all rows.

    The driver holds a block of one column for each component and ``EXTRA`` more. Components
    without variance are left out, so equal vectors have none.
    """
    n, sums = vectors.count(), summed(vectors, lambda x: x.sum(axis=0), "long")
    found = Whitening(n, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    if not n or not len(sums):
        return found
    mean, size = found.mean, len(sums)
    found.total_variance = float(summed(vectors, lambda x: np.array([np.square(x - mean).sum()]))[0]) / n
    if not found.total_variance:
        return found

    def times(block: np.ndarray) -> np.ndarray:
        def product(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ block)).ravel()
        return summed(vectors, product).reshape(block.shape) / n

    block = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, components + EXTRA))))[0]
    for _ in range(MOST_ROUNDS):
        product = times(block)
        ritz = block.T @ product
        values, turn = np.linalg.eigh((ritz + ritz.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        residuals = np.linalg.norm(product - block * values, axis=0)[:components]
        if (residuals <= RESIDUAL * values[0]).all():
            break
        cut = max(values[-1], 1e-6 * values[0])
        growth = np.arccosh(np.maximum(2 * values / cut - 1, 1))
        spread = growth[0] - growth[min(components, len(values)) - 1]
        degree = int(np.clip(np.log(GREATEST_SPREAD) / max(spread, 1e-9), 2, DEGREE))
        block = np.linalg.qr(chebyshev_filter(times, block, product, cut, degree))[0]
    else:
        raise RuntimeError(f"components not proven after {MOST_ROUNDS} rounds; residuals {residuals}")
    keep = values[:components] > FLAT * values[0]
    found.components, found.eigenvalues = block[:, :components][:, keep], values[:components][keep]

    def moments(x: np.ndarray) -> np.ndarray:
        white = (x - mean) @ found.projection
        return np.concatenate([white.sum(axis=0), (white.T @ white).ravel()])

    k = len(found.eigenvalues)
    sums_of = summed(vectors, moments) / n
    covariance = sums_of[k:].reshape(k, k) - np.outer(sums_of[:k], sums_of[:k])
    found.identity_error = float(np.abs(covariance - np.eye(k)).max())
    return found


def whiten(vectors: DataFrame, model: Whitening, key: str = "vec_id") -> DataFrame:
    """``key``, ``whitened`` (one number for each component) and ``deviation`` of each vector ``x``.

    ``deviation`` is the exact sum of the squares of n * x - sums; null where it exceeds 64 bits.
    """
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), ROWS_PER_BLOCK):
                last = min(k + ROWS_PER_BLOCK, len(batch))
                x = matrix_of(batch.column(1), k, last)
                white = (x - model.mean) @ model.projection
                too_large = np.square(model.n * (x - model.mean)).sum(axis=1) > 9.2e18
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(k, last - k),
                    pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * white.shape[1], pa.array(white.ravel())),
                    pa.array(np.square(model.n * x - model.sums).sum(axis=1), mask=too_large)],
                    names=["key", "whitened", "deviation"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(F.col(key).alias("key"), "x").mapInArrow(
        project, f"key {kind}, whitened array<double>, deviation long").withColumnRenamed("key", key)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their eight main components, a row for each vector and component."""
    vectors = written(fixed_point_vectors(spark.read.parquet(f"{root}/embeddings.parquet")).select("vec_id", "x"),
                      "vectors")
    model = fit_whitening(vectors)
    shares = F.array(*(F.lit(float(e / model.total_variance)) for e in model.eigenvalues))
    return whiten(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).cast("double").alias("explained"), F.lit(model.identity_error).alias("identity_error"))
