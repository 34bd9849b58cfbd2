"""Whitening of vectors: projected on their principal components, each with variance one.

Entries are rounded down to fixed-point integers, so all sums are exact and
reruns agree, however Spark deals out the rows. The components start as
float32 eigenvectors of the covariance and are corrected in extended precision
by the matrix-multiplication steps of Ogita and Aishima; eigenvalues too close
for such a step are told apart by eigenproblems of their own.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.llm.batches import map_batches

#: Fixed-point steps of 1, and what is added so that usual entries aren't negative.
STEPS, OFFSET = 64, 1_000_000
#: Entries of this size count as damaged; their squares would not fit the sums.
LARGEST = float(1 << 40)
#: Corrections of the components at most; each doubles the number of right digits.
CORRECTIONS = 40
#: Share of all variance below which a component has none.
LEAST_SHARE = 1e-13


def usable(vector: str) -> Column:
    """Whether a vector is there and holds only finite entries below LARGEST."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))


def fixed_point(vectors: pa.ListArray) -> np.ndarray:
    """One row of integers for each of the vectors, which have equal lengths."""
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(STEPS * entries).astype(np.int64).reshape(len(vectors), -1) + OFFSET


def exact_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix product of integers, exact."""
    fits = not left.size or not right.size or float(np.abs(left).max()) * float(np.abs(right).max()) * left.shape[1] < 1 << 53
    kind = np.float64 if fits else object
    return (left.astype(kind) @ right.astype(kind)).astype(np.int64 if fits else object)


def _straightened(vectors: np.ndarray) -> np.ndarray:
    """Nearly orthonormal columns, with what they lack taken off to first order."""
    return vectors + vectors @ (np.eye(vectors.shape[1]) - vectors.T @ vectors) / 2


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors as columns) of a symmetric matrix in extended precision, the largest first."""
    size = float(np.abs(covariance).max()) or 1.0
    matrix = covariance.astype(np.longdouble) / size
    norm = float(np.linalg.norm(matrix.astype(float)))
    # Eigenvalues closer than this are the same.
    same = 8 * len(matrix) * float(np.finfo(np.longdouble).eps) * norm
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(CORRECTIONS):
        vectors = _straightened(vectors)
        skew, turned = np.eye(len(matrix)) - vectors.T @ vectors, vectors.T @ matrix @ vectors
        values = np.diag(turned) / (1 - np.diag(skew))
        gaps, mixed = values - values[:, None], turned - np.diag(np.diag(turned))
        doubt = 2 * (np.linalg.norm((turned - np.diag(values)).astype(float)) + norm * np.linalg.norm(skew.astype(float)))
        close = np.abs(gaps) <= max(doubt, same)
        step = np.where(close, skew / 2, (turned + values * skew) / np.where(close, 1, gaps))
        vectors = vectors + vectors @ step
        order = np.argsort(values)
        clusters = np.split(order, np.flatnonzero(~close[order[1:], order[:-1]]) + 1)
        clusters = [c for c in clusters if np.abs(mixed[np.ix_(c, c)]).max() > same]
        for cluster in clusters:
            # Without their common part, close eigenvalues are far apart again.
            own = _straightened(vectors[:, cluster])
            rest = own.T @ matrix @ own - values[cluster].mean() * (own.T @ own)
            turn = np.linalg.eigh((rest / np.abs(rest).max()).astype(np.float64))[1].astype(np.longdouble)
            vectors[:, cluster] = own @ _straightened(turn)
        if not clusters and np.abs(step).max() < 1e-9:
            break
    order = np.argsort(-values, kind="stable")
    vectors = _straightened(_straightened(vectors[:, order]))
    # Of the two directions, the one whose largest entry is positive.
    return values[order] * size, vectors * np.sign(vectors[np.abs(vectors).argmax(0), np.arange(len(matrix))])


class Whitening:
    """Fitted on all usable vectors of `rows`.

    Not used are vectors that are null or empty, or hold null, non-finite or
    huge entries, and those of another length than most have (of equally
    frequent lengths, the longest counts). `n` is the number of the others,
    `shares` the part of all variance that each component has, and
    `identity_error` the largest difference between the covariance of the
    whitened vectors and the identity. Rows are read once for each of the four
    sums that this takes, and no task keeps more than one matrix.
    """

    def __init__(self, rows: DataFrame, vector: str = "embedding", components: int = 32):
        self.vector = vector
        usual = rows.where(usable(vector)).groupBy(F.size(vector).alias("length")).count().where("length > 0").orderBy(F.desc("count"), F.desc("length")).first()
        self.length, self.n = usual or (0, 0)
        if not self.n:
            self.shares, self.identity_error = [], 0.0
            return
        self.sums = self._total(rows, lambda x: x.sum(0))
        self.middle = np.array([(2 * int(s) + self.n) // (2 * self.n) for s in self.sums], np.int64)
        # Small integers, so that their products lose nothing; what is left of the mean is taken off afterwards.
        products = self._total(rows, lambda x: exact_product((x - self.middle).T, x - self.middle)).reshape(self.length, -1)
        self.rest = rest = self.sums - self.n * self.middle.astype(object)
        exact = [[Fraction(int(self.n * products[i, j] - rest[i] * rest[j]), self.n**2) for j in range(self.length)] for i in range(self.length)]
        high = np.array([[float(x) for x in row] for row in exact])
        low = np.array([[float(x - Fraction(float(x))) for x in row] for row in exact])
        values, vectors = principal_components(high.astype(np.longdouble) + low)
        values, vectors, spread = values[:components], vectors[:, :components], max(float(np.trace(high)), 0.0)
        self.shares = [float(v / spread) if spread else 0.0 for v in values]
        varies = np.array(self.shares) > LEAST_SHARE
        self.offset = np.array([float(Fraction(int(r), self.n)) for r in rest])
        self.turn = np.where(varies, vectors / np.sqrt(np.where(varies, values, 1)), np.nan).astype(np.float64)
        fine = float(1 << 40)
        found = self._total(rows, lambda x: np.rint(fine * (self.project(x)[:, varies].T @ self.project(x)[:, varies])).astype(np.int64)) if varies.any() else np.zeros(0)
        self.identity_error = float(np.abs(found.astype(float) / fine / self.n - np.eye(varies.sum()).ravel()).max(initial=0.0))

    def _usual(self, rows: DataFrame) -> DataFrame:
        return rows.where(usable(self.vector) & (F.size(self.vector) == self.length))

    def _total(self, rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of `measure`, an array of integers, over all vectors; each batch is added up first."""

        def add(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = measure(fixed_point(batch.column(0))).ravel().tolist()
            return pa.record_batch([pa.array(range(len(found)), pa.int32()), pa.array(found, pa.decimal128(38))], ["place", "total"])

        sums = map_batches(self._usual(rows).select(self.vector), add, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
        return np.array([int(row["total"]) for row in sorted(sums.collect())], object)

    def project(self, x: np.ndarray) -> np.ndarray:
        """The whitened vectors of fixed-point ones."""
        return ((x - self.middle) - self.offset) @ self.turn

    def apply(self, rows: DataFrame, key: str = "vec_id") -> DataFrame:
        """(key, deviation bigint, whitened array<double>) for each usable vector of `rows`.

        `deviation` is the exact sum of (n * x - sum of all x)^2 over the
        fixed-point entries x, null if no bigint holds it. Components without
        variance, as all of equal vectors are, have null in `whitened`.
        """
        kind = rows.schema[key].dataType.simpleString()

        def whiten(batch: pa.RecordBatch) -> pa.RecordBatch:
            x = fixed_point(batch.column(1))
            near = x - self.middle
            kind = np.int64 if (self.n * (np.abs(near).max() + 1.0)) ** 2 * self.length < 1 << 63 else object
            away = self.n * near.astype(kind) - self.rest.astype(kind)
            deviation = [int(d) if d < 1 << 63 else None for d in (away * away).sum(1)]
            whitened = self.project(x)
            lists = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * whitened.shape[1], pa.array(whitened.ravel(), from_pandas=True))
            return pa.record_batch([batch.column(0), pa.array(deviation, pa.int64()), lists], [key, "deviation", "whitened"])

        return map_batches(self._usual(rows).select(key, self.vector), whiten, f"{key} {kind}, deviation bigint, whitened array<double>")
