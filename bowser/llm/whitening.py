"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are put on a fixed grid first, so that sums over all vectors are exact and equal
vectors count once.  Tasks add up the covariance; its eigenvectors are found in single
precision and then corrected by matrix products in double and at last extended precision.
Each step about squares the error.  Vectors whose eigenvalues are too close to tell apart
are solved among themselves.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bowser.llm.text import free_name, read
from bowser.session import written_once

STEPS_PER_UNIT = 64
ZERO = 1_000_000
LARGEST = float(2**40)  # entries beyond it have no place on the grid
COMPONENTS = 16
REFINEMENTS = 30  # a few suffice; clusters take one more each


def on_grid(vector: Column) -> Column:
    """``vector`` as whole numbers; NULL if it is NULL or has an entry that is NULL, not finite or beyond ``LARGEST``."""
    usable = F.forall(vector, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < LARGEST))
    grid = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT) + ZERO)
    return F.when(usable, grid)


@dataclass
class Whitening:
    """What was learned from ``n`` distinct vectors."""

    n: int
    sums: np.ndarray  # of each dimension, as Python integers
    eigenvalues: np.ndarray  # falling
    components: np.ndarray  # one unit column for each eigenvalue
    trace: float
    identity_error: float = 0.0

    def numerators(self, vectors: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, exact."""
        reach = self.n * int(np.abs(vectors).max(initial=0)) + max(map(abs, self.sums), default=0)
        kind = np.int64 if reach < 2**63 else object
        return self.n * vectors.astype(kind) - self.sums.astype(kind)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return (self.numerators(vectors) / self.n).astype(float) @ (self.components / np.sqrt(self.eigenvalues))


def _matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _second_moments(vectors: DataFrame, dimensions: int, centred: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of y'y over the rows ``y = centred(x)``; each task sends one matrix of ``size`` columns."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            y = centred(_matrix(batch["x"], dimensions))
            total += y.T @ y
        row, column = np.triu_indices(size)
        yield pa.RecordBatch.from_arrays([pa.array(row * size + column), pa.array(total[row, column])], ["cell", "value"])

    cells = vectors.mapInArrow(add_up, "cell bigint, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size * size)
    total[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    total = total.reshape(size, size)
    return total + np.triu(total, 1).T


def _refined(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Approximate eigenvectors ``x`` of ``a``, corrected in the precision of ``a`` until only rounding is left."""
    size = float(np.linalg.norm(a.astype(float)))
    alike = 16 * np.finfo(float).eps * size  # eigenvalues no double tells apart
    for _ in range(REFINEMENTS):
        skew = np.eye(len(a), dtype=a.dtype) - x.T @ x
        product = x.T @ a @ x
        product = (product + product.T) / 2
        values = np.diag(product) / (1 - np.diag(skew))
        off = np.linalg.norm((product - np.diag(values)).astype(float))
        unclear = max(alike, 2 * (off + size * np.linalg.norm(skew.astype(float))))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > unclear
        step = np.where(apart, (product + values[None, :] * skew) / np.where(apart, gap, 1), skew / 2)
        x = x + x @ step
        if off <= 4 * alike:  # nothing left to solve; the steps settle the rest
            if np.abs(step).max() < 1e-9:
                break
            continue
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        for cluster in np.split(np.arange(len(a)), np.flatnonzero(values[:-1] - values[1:] > unclear) + 1):
            if len(cluster) > 1:
                own = x[:, cluster]
                inner = own.T @ a @ own - values[cluster].mean() * (own.T @ own)
                x[:, cluster] = own @ np.linalg.eigh((inner / (np.abs(inner).max() or 1)).astype(float))[1]
    return x


def eigenvectors(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues of a symmetric matrix, and their unit vectors as columns, to double precision."""
    scale = float(np.abs(a).max(initial=0)) or 1.0
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(float)
    x = _refined(a, x)
    a = a.astype(np.longdouble)
    x = _refined(a, x.astype(np.longdouble))
    values = np.diag(x.T @ a @ x)
    order = np.argsort(-values, kind="stable")
    return (values[order] * scale).astype(float), x[:, order].astype(float)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Learns from the distinct vectors of column ``x`` (see ``on_grid``).

    Vectors of a length other than the most common one are left out, and so are
    components without variance, so there may be fewer than asked for.
    """
    vectors = written_once(vectors.where("x is not null").select("x").distinct(), "whitening")
    lengths = vectors.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).limit(1).collect()
    if not lengths or not lengths[0]["d"]:
        return Whitening(0, np.zeros(0, object), np.zeros(0), np.zeros((0, 0)), 0.0)
    d, n = lengths[0]["d"], lengths[0]["count"]
    vectors = vectors.where(F.size("x") == d)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(range(d)), pa.array(_matrix(batch["x"], d).sum(axis=0))], ["i", "value"])

    sums = np.zeros(d, object)
    exact = F.sum(F.col("value").cast("decimal(38,0)")).alias("value")
    for r in vectors.mapInArrow(add_up, "i bigint, value bigint").groupBy("i").agg(exact).collect():  # a row per dimension
        sums[r["i"]] = int(r["value"])

    model = Whitening(n, sums, np.zeros(0), np.zeros((d, 0)), 0.0)
    covariance = _second_moments(vectors, d, lambda x: (model.numerators(x) / n).astype(float), d) / n
    values, columns = eigenvectors(covariance)
    kept = np.flatnonzero(values > values[0] * d * np.finfo(float).eps)[:components]
    model = Whitening(n, sums, values[kept], columns[:, kept], float(np.trace(covariance)))
    if len(kept):
        identity = _second_moments(vectors, d, model.whiten, len(kept)) / n
        model.identity_error = float(np.abs(identity - np.eye(len(kept))).max())
    return model


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, the components of column ``x``, and ``deviation``.

    ``deviation`` is the squared distance from the mean, times n squared: a whole number, NULL
    if it passes 64 bits.  Rows whose vector is NULL or of another length go.
    """
    d = len(model.sums)
    shared = vectors.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<deviation: bigint, whitened: array<double>>")
    def place(x: pa.Array) -> pa.Array:
        x = _matrix(x, d)
        far = shared.value.numerators(x)
        if d * float(np.abs(far).max(initial=0)) ** 2 >= 2**62:
            far = far.astype(object)
        deviation = [int(v) if v < 2**63 else None for v in (far * far).sum(axis=1)]
        return pa.StructArray.from_arrays(
            [pa.array(deviation, pa.int64()), pa.array(list(shared.value.whiten(x)), pa.list_(pa.float64()))],
            ["deviation", "whitened"],
        )

    name = free_name(vectors, "placed")
    placed = vectors.where(F.col("x").isNotNull() & (F.size("x") == d) & F.lit(d > 0)).withColumn(name, place("x"))
    return placed.withColumns({c: F.col(name)[c] for c in ("deviation", "whitened")}).drop(name)


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored embedding's whitened components, a row for each, and how well the whitening fits."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", on_grid(F.col("embedding")).alias("x"))
    model = fit_whitening(vectors)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.eigenvalues]).cast("array<double>")
    return whitened(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("i", "whitened")
    ).select(
        "vec_id", (F.col("i") + 1).alias("component"), F.lit(model.n).cast("bigint").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("i")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )
