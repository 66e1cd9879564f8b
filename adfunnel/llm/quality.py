"""Document quality classification with regularised quadratic discriminant analysis.

Each class is modelled as a Gaussian over the statistics in ``kernels.text_statistics``, with its
covariance shrunk towards the pooled covariance and a spherical target (Friedman, 1989).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from adfunnel.llm.batches import map_texts, sum_over_texts
from adfunnel.llm.kernels.text_statistics import STATISTICS, compute_text_statistics

# Variance floor, for statistics that are constant or nearly constant in the training data.
MIN_VARIANCE = 1e-3


@dataclass(frozen=True)
class QualityModel:
    """Log prior, mean and covariance Cholesky factor for each class, low quality first."""

    log_priors: list[float]
    means: list[list[float]]
    factors: list[list[list[float]]]

    def log_odds(self, statistics: np.ndarray) -> np.ndarray:
        """Return the posterior log odds that each row is a high-quality document."""
        return self._log_density(statistics, 1) - self._log_density(statistics, 0)

    def _log_density(self, statistics: np.ndarray, label: int) -> np.ndarray:
        factor = np.array(self.factors[label])
        whitened = statistics - self.means[label]
        for i, row in enumerate(factor):
            whitened[:, i] = (
                whitened[:, i] - (whitened[:, :i] * row[:i]).sum(axis=1)
            ) / row[i]
        mahalanobis = (whitened**2).sum(axis=1)
        return (
            self.log_priors[label] - np.log(factor.diagonal()).sum() - mahalanobis / 2
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of high quality. Null and empty texts score as having no words."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.exp(-np.logaddexp(0, -self.log_odds(compute_text_statistics(texts))))
            )

        return map_texts(predict_proba, text, "double")


def fit_quality_model(
    examples: DataFrame, pooling: float = 0.2, shrinkage: float = 0.05
) -> QualityModel:
    """Fit on ``text`` and ``label`` (1 high quality, 0 low quality; other labels are ignored).

    ``pooling`` is the weight of the pooled covariance in each class covariance, and ``shrinkage``
    is the weight of a spherical target in standardised units. Each task aggregates its rows into
    one small matrix per class, so fitting scales to any number of examples. If either class is
    empty, every text scores the smoothed positive rate, which is 0.5 when both are empty.
    """
    moments = _class_moments(examples)
    counts = moments[:, 0, 0]
    n_statistics = len(STATISTICS)
    log_priors = np.log((counts + 1) / (counts.sum() + 2)).tolist()
    if not counts.all():
        identity = np.eye(n_statistics).tolist()
        return QualityModel(
            log_priors, [[0.0] * n_statistics] * 2, [identity, identity]
        )

    means, covariances = zip(*map(_mean_and_covariance, moments), strict=True)
    pooled = np.average(covariances, axis=0, weights=counts)
    variances = np.maximum(
        _mean_and_covariance(moments.sum(axis=0))[1].diagonal(), MIN_VARIANCE
    )
    blended = (1 - pooling) * np.array(covariances) + pooling * pooled
    shrunk = (1 - shrinkage) * blended + shrinkage * np.diag(variances)
    return QualityModel(
        log_priors, np.array(means).tolist(), np.linalg.cholesky(shrunk).tolist()
    )


def _class_moments(examples: DataFrame) -> np.ndarray:
    """Sum the outer product of (1, statistics) with itself over the rows of each class."""
    dim = len(STATISTICS) + 1

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        rows = np.column_stack(
            [np.ones(len(batch)), compute_text_statistics(batch["text"])]
        )
        rows_by_class = [rows[batch["label"].to_numpy() == label] for label in (0, 1)]
        return np.stack([class_rows.T @ class_rows for class_rows in rows_by_class])

    labelled_df = examples.filter("label IN (0, 1)").select("text", "label")
    return sum_over_texts(labelled_df, compute_moments, (2, dim, dim))


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
