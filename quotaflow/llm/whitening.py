"""Whitening of embeddings: uncorrelated components of variance one.

Each task sums the centred scatter of its vectors, and only these small matrices meet.  The
scatter is factored by Cholesky with pivots, and one-sided Jacobi rotations turn the
columns of the triangular factor until they are orthogonal: their squared lengths are the
eigenvalues, and the columns of length one are the components.  Working on the factor keeps
small eigenvalues accurate, which squaring a matrix again would lose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.checkpoints import checkpoint_root
from quotaflow.runtime import ship_package

#: Partial scatters are added up in so many groups before the last sum.
GROUPS = 32
SWEEPS = 60


def lattice(vector: Column, scale: int, offset: int = 0) -> Column:
    """Whole numbers ``floor(scale * x) + offset``, whose sums do not hang on the order of rows.

    Null for a null or empty vector and for one with a null, NaN or infinite entry.
    """
    sound = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long") + offset)
    return F.when(sound & (F.size(vector) > 0), whole)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``f`` with ``f @ f.T`` equal to the matrix; it has a column for each independent dimension.

    In the order of the pivots the rows of ``f`` are lower triangular.
    """
    rest, size = matrix.astype(float).copy(), len(matrix)
    columns, least = [], size * np.finfo(float).eps * max(matrix.diagonal(), default=0.0)
    open_rows = np.ones(size, dtype=bool)
    for _ in range(size):
        pivot = int(np.argmax(np.where(open_rows, rest.diagonal(), -1.0)))
        if not open_rows[pivot] or rest[pivot, pivot] <= least:
            break
        column = np.where(open_rows, rest[:, pivot], 0.0) / np.sqrt(rest[pivot, pivot])
        rest -= np.outer(column, column)
        open_rows[pivot] = False
        columns.append(column)
    return np.array(columns).reshape(-1, size).T


def one_sided_jacobi(factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``factor @ factor.T``, largest first, and their unit eigenvectors as columns."""
    turned, size = factor.copy(), factor.shape[1]
    for _ in range(SWEEPS):
        rotated = False
        for i in range(size - 1):
            for j in range(i + 1, size):
                a, b = turned[:, i], turned[:, j]
                aa, bb, ab = a @ a, b @ b, a @ b
                if abs(ab) <= 1e-15 * np.sqrt(aa * bb):
                    continue
                rotated = True
                slope = (bb - aa) / (2 * ab)
                tangent = (1.0 if slope >= 0 else -1.0) / (abs(slope) + np.hypot(1.0, slope))
                cosine = 1 / np.hypot(1.0, tangent)
                turned[:, i], turned[:, j] = cosine * (a - tangent * b), cosine * (b + tangent * a)
        if not rotated:
            break
    lengths = np.sqrt((turned**2).sum(axis=0))
    order = np.argsort(-lengths, kind="stable")
    return lengths[order] ** 2, turned[:, order] / lengths[order]


@dataclass(frozen=True)
class Centre:
    """Number and exact sums of whole-numbered vectors."""

    n: int
    sums: tuple[int, ...]

    def centred(self, vectors: pd.Series) -> np.ndarray:
        """The vectors less their mean.  The whole part of the mean goes first, so no digits are lost."""
        whole = np.array([s // self.n for s in self.sums], dtype="i8")
        rest = np.array([s % self.n / self.n for s in self.sums])
        return (np.stack(vectors.to_list()).astype("i8") - whole) - rest

    def deviation(self, vector: Column) -> Column:
        """Exact sum over the dimensions of ``(n * x - sum)`` squared, as a decimal."""
        sums = F.array(*(F.lit(s).cast("decimal(38,0)") for s in self.sums))
        apart = F.zip_with(vector, sums, lambda x, s: (x.cast("decimal(19,0)") * F.lit(self.n).cast("decimal(18,0)") - s).cast("decimal(19,0)"))
        return F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))


def centre_of(vectors: DataFrame) -> Centre:
    """The centre of the column ``vector``, over the vectors of the commonest length (of ties, the longest)."""
    counted = (
        vectors.select(F.size("vector").alias("length"), F.posexplode("vector").alias("at", "x"))
        .groupBy("length", "at").agg(F.count("*").alias("n"), F.sum("x").alias("total"))
    )
    rows = counted.join(counted.where("at = 0").orderBy(F.desc("n"), F.desc("length")).limit(1).select("length"), "length").collect()
    return Centre(rows[0]["n"], tuple(r["total"] for r in sorted(rows, key=lambda r: r["at"]))) if rows else Centre(0, ())


def covariance(vectors: DataFrame, column: str, centre: Centre | np.ndarray) -> np.ndarray:
    """Covariance of a vector column about its centre, with the number of vectors as divisor."""
    ship_package()

    def scatter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = 0.0, 0
        for batch in batches:
            if len(batch):
                apart = centre.centred(batch[column]) if isinstance(centre, Centre) else np.stack(batch[column].to_list()) - centre
                total, n = total + apart.T @ apart, n + len(apart)
        if n:
            yield pd.DataFrame({"n": [n], "scatter": [total.tobytes()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(p) for p in parts["scatter"])
        return pd.DataFrame({"n": [parts["n"].sum()], "scatter": [total.tobytes()]})

    parts = vectors.select(column).mapInPandas(scatter, "n long, scatter binary")
    summed = add(parts.groupBy(F.spark_partition_id() % GROUPS).applyInPandas(add, "n long, scatter binary").toPandas())
    matrix = np.frombuffer(summed["scatter"][0]) / summed["n"][0]
    return matrix.reshape(int(len(matrix) ** 0.5), -1)


@dataclass(frozen=True)
class Whitening:
    """Centre, components as columns, and their eigenvalues with the share of all variance."""

    centre: Centre
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, components: int) -> Whitening:
        """Fit on all rows of the column ``vector``; there are at most as many components as independent dimensions."""
        centre = centre_of(vectors)
        if not centre.n:
            return cls(centre, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
        matrix = covariance(vectors.where(F.size("vector") == len(centre.sums)), "vector", centre)
        eigenvalues, directions = one_sided_jacobi(pivoted_cholesky(matrix))
        return cls(centre, directions[:, :components], eigenvalues[:components], eigenvalues[:components] / matrix.trace())

    def whitened(self, vector: Column) -> Column:
        """The centred vector on each component, divided by the component's standard deviation."""
        ship_package()

        def project(vectors: pd.Series) -> pd.Series:
            return pd.Series(list(self.centre.centred(vectors) @ (self.components / np.sqrt(self.eigenvalues))), dtype=object)

        project.__annotations__ = {"vectors": pd.Series, "return": pd.Series}
        return F.pandas_udf(project, "array<double>")(vector)


def whiten(vectors: DataFrame, components: int) -> tuple[DataFrame, Whitening, float]:
    """``vectors`` with ``deviation`` and ``whitened``, the fitted model, and the largest error of the result.

    ``vector`` holds whole numbers (see ``lattice``).  Rows whose vector is null, or of
    another length than most, are left out; repeated rows count as often as they occur.
    The error is the largest entry by which the covariance of the whitened rows, measured
    on them, departs from the identity.  Without rows or without variance there are no
    components, ``whitened`` is empty and the error is 0.
    """
    checkpoint_root(vectors.sparkSession)
    model = Whitening.fit(vectors, components)
    fitted = vectors.where(F.size("vector") == len(model.centre.sums))
    if not len(model.eigenvalues):
        return fitted.withColumns({"deviation": F.lit(0).cast("decimal(38,0)"), "whitened": F.array().cast("array<double>")}), model, 0.0
    done = fitted.withColumns({"deviation": model.centre.deviation(F.col("vector")), "whitened": model.whitened(F.col("vector"))}).checkpoint()
    means = done.select(F.posexplode("whitened").alias("at", "x")).groupBy("at").agg(F.avg("x").alias("x")).orderBy("at").toPandas()
    error = np.abs(covariance(done, "whitened", means["x"].to_numpy()) - np.eye(len(means))).max()
    return done, model, float(error)
