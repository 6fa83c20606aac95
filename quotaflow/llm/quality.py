"""Document quality by regularised quadratic discriminant analysis.

Each text is described by a few shares and rates, transformed so that they are close
to normal.  Either class gets a mean and a covariance, shrunk towards the diagonal;
the score is the posterior of the good class from the two Mahalanobis log-densities,
computed with the Cholesky factors that the model keeps.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotaflow.llm.slices import in_slices
from quotaflow.runtime import ship_package

#: Labelled rows that a model is fitted on at most, drawn by a hash of the document id.
FIT_ROWS = 30_000
SHRINKAGE = 0.1
THRESHOLD = 0.3
LETTERLESS_END = re.compile(r"[^\w\s.,;:!?'\")\]]$|[!?]{2,}$")
FEATURES = 8
#: Added to the word count below a share, so that one odd word does not decide about a short text.
STEADY = 20


def describe(text: str) -> list[float]:
    """Transformed statistics of a text: shares by the arcsine of their root, counts by their logarithm."""
    words = text.split()
    if not words:
        return [0.0] * FEATURES
    counts, n = Counter(words), len(words)
    letters = sum(map(len, words))
    alone = sum(c for w, c in counts.items() if not w[0].isalnum() and not w[-1].isalnum())
    marked = sum(c for w, c in counts.items() if LETTERLESS_END.search(w))
    upper = sum(c for w, c in counts.items() if len(w) > 1 and w.isupper())
    echoed = sum(map(str.__eq__, words, words[1:]))
    lines = text.split("\n")
    shares = (*(c / (n + STEADY) for c in (alone, marked, upper, echoed)), 1 - len(set(lines)) / len(lines), len(counts) / n)
    return [*(float(np.arcsin(np.sqrt(s))) for s in shares), float(np.log1p(n)), float(np.log(letters / n))]


@dataclass(frozen=True)
class Discriminant:
    """Per class: mean, lower Cholesky factor of the covariance, and log prior less half the log-determinant."""

    means: tuple[np.ndarray, np.ndarray]
    factors: tuple[np.ndarray, np.ndarray]
    offsets: tuple[float, float]

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
        """Needs no row of either class: an absent one takes the statistics of all rows and half a row's prior."""
        rows = rows if len(rows) else np.zeros((1, FEATURES))
        labels = labels if len(labels) else np.array([-1])
        pooled = np.cov(rows.T, bias=True) + 1e-4 * np.eye(rows.shape[1])
        means, factors, offsets = [], [], []
        for kind in (0, 1):
            own = rows[labels == kind]
            mean, covariance = (own.mean(axis=0), np.cov(own.T, bias=True)) if len(own) > 1 else (rows.mean(axis=0), pooled)
            target = 0.5 * np.diag(np.diag(covariance)) + 0.5 * np.diag(np.diag(pooled))
            factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * target + 1e-4 * np.eye(len(mean)))
            means.append(mean)
            factors.append(factor)
            offsets.append(float(np.log((len(own) + 0.5) / (len(rows) + 1)) - np.log(np.diag(factor)).sum()))
        return cls(tuple(means), tuple(factors), tuple(offsets))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = [o - 0.5 * (np.linalg.solve(f, (rows - m).T) ** 2).sum(axis=0)
                   for m, f, o in zip(self.means, self.factors, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def in_held_out_fold(doc_id: Column, folds: int = 5) -> Column:
    """True where the CRC-32 of the id, written as text, is divisible by ``folds``; true for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True))


def _described(text: Column) -> Column:
    ship_package()

    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            yield pa.array([describe(t) for t in texts], pa.list_(pa.float64()))

    features.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(features, "array<double>")(F.coalesce(text, F.lit("")))


def fit_quality(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> Discriminant:
    """A model of ``labels.quality`` from the labelled documents outside the held-out fold.

    At most about ``fit_rows`` labels are used, those with the smallest hashes of their
    ids.  Labels other than 0 and 1, null ids and labels without a document teach nothing.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & ~in_held_out_fold(F.col("doc_id"))).select("doc_id", "quality")
    rows = usable.count()
    share = min(1.0, fit_rows / max(rows, 1))
    drawn = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + (share == 1))
    known = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    table = known.select("quality", _described(F.col("text")).alias("x")).toPandas()
    return Discriminant.fit(np.array(table["x"].tolist(), dtype=float).reshape(-1, FEATURES), table["quality"].to_numpy())


def quality_score(text: Column, model: Discriminant) -> Column:
    """The model's score of each text, from 0 to 1; a null text is scored as an empty one."""
    ship_package()

    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in in_slices(batches):
            yield pa.array(model.score(np.array([describe(t) for t in texts], dtype=float).reshape(-1, FEATURES)), pa.float64())

    scores.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(scores, "double")(F.coalesce(text, F.lit("")))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.3 on)."""
    model = fit_quality(docs, labels)
    result = docs.select("doc_id", in_held_out_fold(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return result.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, all columns unchanged."""
    return docs.where(quality_score(F.col("text"), fit_quality(docs, labels)) >= THRESHOLD)
