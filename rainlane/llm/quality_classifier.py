"""Score document quality with regularised quadratic discriminant analysis of text statistics.

Good and bad documents are each modelled as a multivariate normal over transformed statistics. Each
class covariance is shrunk towards the pooled covariance and then towards a diagonal, which keeps it
invertible with few rows or constant features (Friedman, "Regularized discriminant analysis", 1989).
Fitting and scoring both take a DataFrame with the ``text_statistics`` columns.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import column
from rainlane.llm.arrays import sigmoid
from rainlane.llm.text_statistics import FEATURE_EXPRESSIONS
from rainlane.llm.workers import prepare_workers
from rainlane.operators.joins import lookup_join

# Sizes are log-transformed. Ratios use the arcsine square root to stabilise their variance.
_SIZE_FEATURES = ("words", "word_length")

_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class Shrinkage:
    """Shrinkage weights towards the pooled covariance, then the overall feature variances."""

    pooled: float = 0.05
    diagonal: float = 0.1

    def __post_init__(self) -> None:
        if not (0 <= self.pooled <= 1 and 0 < self.diagonal <= 1):
            raise ValueError("Need 0 <= pooled <= 1 and 0 < diagonal <= 1")


class ClassDensity(NamedTuple):
    """One class's prior, mean and the lower Cholesky factor of its covariance."""

    prior: float
    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return ``log(prior * density)`` for each row, up to a constant shared by all classes."""
        whitened = (features - self.mean).T.copy()
        for row, coefficients in enumerate(self.cholesky.T):
            whitened[row] /= coefficients[row]
            whitened[row + 1 :] -= coefficients[row + 1 :, None] * whitened[row]
        mahalanobis = sum(values**2 for values in whitened)
        return (
            np.log(self.prior)
            - np.log(self.cholesky.diagonal()).sum()
            - mahalanobis / 2
        )


class DiscriminantModel(NamedTuple):
    """The class densities for label 0 (bad) and label 1 (good)."""

    bad: ClassDensity
    good: ClassDensity


def transformed_features() -> Column:
    """Return the transformed feature vector used as model input."""
    return F.array(
        *(
            (
                F.log1p(F.expr(sql))
                if name in _SIZE_FEATURES
                else F.asin(F.sqrt(F.expr(sql)))
            )
            for name, sql in FEATURE_EXPRESSIONS.items()
        )
    )


def fit_discriminant(
    statistics: DataFrame,
    labels: DataFrame,
    shrinkage: Shrinkage = Shrinkage(),
    id_column: str = "doc_id",
) -> DiscriminantModel:
    """Fit on all ``(doc_id, label)`` rows, collecting only their aggregated moments to the driver.

    If either label is missing, both classes share one density, so every score is the smoothed
    fraction of good documents, or 0.5 when there are no labels.
    """
    n_features = len(FEATURE_EXPRESSIONS)
    upper = np.triu_indices(n_features)
    products_sql = ", ".join(
        f"sum(x[{i}] * x[{j}])" for i, j in zip(*upper, strict=True)
    )
    sums_sql = ", ".join(f"sum(x[{i}])" for i in range(n_features))
    features_df = statistics.select(
        column(id_column).alias("doc_id"), transformed_features().alias("x")
    )
    moments = (
        lookup_join(features_df, labels.select("doc_id", "label").dropna(), ["doc_id"])
        .groupBy("label")
        .agg(
            F.count("*"), F.expr(f"array({sums_sql})"), F.expr(f"array({products_sql})")
        )
    )
    counts, sums, gram = (
        np.zeros(2),
        np.zeros((2, n_features)),
        np.zeros((2, n_features, n_features)),
    )
    for label, count, feature_sums, product_sums in moments.collect():
        counts[label], sums[label] = count, feature_sums
        gram[label][upper] = gram[label].T[upper] = product_sums

    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        counts, sums, gram = (
            np.stack([per_class.sum(axis=0)] * 2) for per_class in (counts, sums, gram)
        )
    counts = np.maximum(counts, 1)
    means = sums / counts[:, None]
    covariances = gram / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.average(covariances, axis=0, weights=counts)
    variances = (
        gram.sum(axis=0).diagonal() / counts.sum()
        - (sums.sum(axis=0) / counts.sum()) ** 2
    )

    covariances += shrinkage.pooled * (pooled - covariances)
    covariances += shrinkage.diagonal * (np.diag(variances) - covariances)
    factors = np.linalg.cholesky(covariances + _MIN_VARIANCE * np.eye(n_features))
    return DiscriminantModel(*map(ClassDensity, priors, means, factors))


def score_quality(statistics: DataFrame, model: DiscriminantModel) -> DataFrame:
    """Add ``score``, the probability of label 1. Null and empty texts use all-zero features."""
    prepare_workers(statistics.sparkSession)

    @F.arrow_udf("double")
    def score_discriminant(features: pa.Array) -> pa.Array:
        values = (
            features.flatten()
            .to_numpy()
            .reshape(len(features), len(FEATURE_EXPRESSIONS))
        )
        return pa.array(
            sigmoid(model.good.log_density(values) - model.bad.log_density(values))
        )

    return statistics.withColumn("score", score_discriminant(transformed_features()))
