"""Quality classifier: regularised quadratic discriminant over text statistics.

Every text becomes a short vector of transformed statistics (lengths, shares
of character classes, repetition).  Each class is one Gaussian whose
covariance is shrunk towards the pooled one; a document's score compares its
log densities, each a Mahalanobis distance solved with a Cholesky factor that
is computed once when the model is fitted.

Fitting needs only the count, sum and outer-product sum of each class.  Tasks
compute these for their own rows, so the driver receives a few matrices
whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from farewatch.llm.tables import small_batches

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))
_UPPER = np.isin(np.arange(256), list(range(65, 91)))
_LOWER = np.isin(np.arange(256), list(range(97, 123)))
_STOP = np.isin(np.arange(256), list(b".,;:!?'\"-()"))
_OTHER = (np.arange(256) < 128) & ~(_SPACE | _DIGIT | _UPPER | _LOWER | _STOP)
_CLASSES = np.stack([_SPACE, _DIGIT, _UPPER, _LOWER, _STOP, _OTHER]).astype(float)

#: Length of the vector that :func:`statistics_of` returns.
N_FEATURES = 15


def statistics_of(text: str | None) -> np.ndarray:
    """Transformed statistics of one text; null and empty texts give the same vector."""
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(raw, minlength=256)
    size = max(len(raw), 1)
    words = text.split()
    n_words = max(len(words), 1)
    distinct = len(set(words))
    lines = [line for line in text.split("\n") if line]
    shares = _CLASSES @ counts / size
    symbols = counts[_OTHER]
    return np.array([
        np.log1p(len(words)),
        np.log1p(len(lines)),
        np.log1p(len(words) / max(len(lines), 1)),
        np.log((len(raw) + 1) / n_words),
        # Distinct words follow a power law of length, so the exponent is
        # comparable between short and long texts.
        np.log1p(distinct) / np.log1p(n_words),
        np.sqrt(1 - distinct / n_words) if words else 0.0,
        # One repeated line says little in a text of three.
        np.sqrt((len(lines) - len(set(lines))) / (len(lines) + 5)),
        *np.sqrt(shares),
        np.sqrt(symbols.max() / size),
        np.sqrt(counts[33] / size),
    ])


def text_statistics(text: Column) -> Column:
    """Column of :func:`statistics_of`."""
    small_batches()

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(statistics_of)
    return features(text)


@dataclass(frozen=True)
class QualityModel:
    """Two Gaussians: inverse Cholesky factors, whitened means and log priors less log volumes."""

    centre: np.ndarray
    scale: np.ndarray
    whiten: np.ndarray
    means: np.ndarray
    offsets: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        z = (rows - self.centre) / self.scale
        logs = [offset - 0.5 * (((z - mean) @ factor.T) ** 2).sum(axis=1)
                for factor, mean, offset in zip(self.whiten, self.means, self.offsets)]
        # Statistics of one text are dependent, so raw densities are far too
        # sure of themselves; dividing by the dimension keeps the sign.
        margin = (logs[1] - logs[0]) / len(self.centre)
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _moments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    width = N_FEATURES + 1
    sums = np.zeros((2, width, width))
    for batch in batches:
        rows = np.c_[np.ones(len(batch)), np.array(batch["x"].tolist()).reshape(-1, N_FEATURES)]
        for label in (0, 1):
            own = rows[batch["y"].to_numpy() == label]
            sums[label] += own.T @ own
    yield pd.DataFrame({"y": [0, 1], "m": [sums[0].ravel(), sums[1].ravel()]})


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", shrinkage: float = 0.1) -> QualityModel:
    """Fit the classifier on every labelled row (labels other than 0 and 1 are ignored).

    ``shrinkage`` is the weight of the pooled covariance in each class.  With
    rows of only one class, or none, the model answers 0.5 or the class at hand.
    """
    marks = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("k"), F.col(label_col).cast("int").alias("y"))
    rows = docs.select(F.col(id_col).alias("k"), text_statistics(F.col(text_col)).alias("x"))
    parts = (rows.join(marks, "k").select("y", "x")
             .mapInPandas(_moments, "y int, m array<double>")
             .select("y", F.posexplode("m").alias("at", "v"))
             .groupBy("y", "at").agg(F.sum("v").alias("v")).collect())
    width = N_FEATURES + 1
    sums = np.zeros((2, width * width))
    for part in parts:
        sums[part["y"], part["at"]] = part["v"]
    return _solve(sums.reshape(2, width, width), shrinkage)


def _solve(sums: np.ndarray, shrinkage: float) -> QualityModel:
    counts = sums[:, 0, 0]
    total = sums.sum(axis=0)
    n = max(counts.sum(), 1.0)
    centre = total[0, 1:] / n
    spread = np.diag(total[1:, 1:]) / n - centre ** 2
    scale = np.sqrt(np.maximum(spread, 1e-6))
    means, scatter = np.zeros((2, N_FEATURES)), np.zeros((2, N_FEATURES, N_FEATURES))
    for label in (0, 1):
        if counts[label]:
            mean = sums[label, 0, 1:] / counts[label]
            means[label] = (mean - centre) / scale
            scatter[label] = (sums[label, 1:, 1:] - counts[label] * np.outer(mean, mean)) / np.outer(scale, scale)
    pooled = scatter.sum(axis=0) / n
    whiten, offsets = [], []
    for label in (0, 1):
        own = scatter[label] / max(counts[label], 1.0)
        mixed = (1 - shrinkage) * own + shrinkage * pooled + 1e-3 * np.eye(N_FEATURES)
        factor = np.linalg.cholesky(mixed)
        whiten.append(np.linalg.inv(factor))
        offsets.append(np.log((counts[label] + 1) / (n + 2)) - np.log(np.diag(factor)).sum())
    return QualityModel(centre, scale, np.array(whiten), means, np.array(offsets))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that a text is of good quality; null and empty texts get a score too."""
    small_batches()

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(model.probability(np.stack([statistics_of(t) for t in texts])))
    return scored(text)
