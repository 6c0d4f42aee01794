"""Regression, classification and clustering on standardised numeric columns.

MLlib does the iterative fitting. A fitted model is a small set of parameters applied as a
native Spark expression, so scoring needs neither vectors nor a UDF.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Self

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.names import quoted, sql_double, sql_weighted_sum
from rainlane.functions.randomness import DEFAULT_SEED
from rainlane.operators.moments import fit_scaling, z_score_sql
from rainlane.operators.statistics import Statistics
from rainlane.runtime import run_together
from rainlane.sources.filesystem import read_json, write_json

# Predictors are treated as collinear if their correlation matrix has a smaller determinant.
MIN_DETERMINANT = 1e-6

# Iteration limits. A fit that reaches its limit is reported as not ``converged``.
LOGISTIC_STEPS, CLUSTERING_STEPS = 200, 100


def filter_complete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the rows in which all of ``columns`` are finite."""
    return df.where(
        " AND ".join(f"abs({quoted(name)}) < double('inf')" for name in columns)
    )


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression on z-scores, with missing values imputed by the column mean.

    ``weights`` has one row per class: the intercept, then a coefficient per feature. With two
    classes the first row is zero and the second holds the usual log-odds.
    """

    scaling: Statistics
    classes: list
    weights: list[list[float]]
    converged: bool = True

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        classes: Sequence,
        penalty: float = 0.0,
        tolerance: float = 1e-9,
    ) -> Self:
        """Fit on the rows whose label is in ``classes``, keeping only the observed classes."""
        labelled_df = df.where(F.col(label).isin(list(classes)))
        scaling, (observed_classes,) = run_together(
            df.sparkSession,
            lambda: fit_scaling(labelled_df, features),
            labelled_df.select(F.collect_set(label)).first,
        )
        classes = [name for name in classes if name in observed_classes]
        zeros = [0.0] * (len(features) + 1)
        if len(classes) < 2:
            return cls(scaling, classes, [zeros for _ in classes])
        training_df = labelled_df.select(
            (F.array_position(F.lit(classes), F.col(label)) - 1).alias("label"),
            array_to_vector(_z_scores(scaling)).alias("features"),
        )
        estimator = LogisticRegression(
            regParam=penalty, tol=tolerance, maxIter=LOGISTIC_STEPS
        )
        model = estimator.fit(training_df)
        coefficients = np.c_[
            model.interceptVector.toArray(), model.coefficientMatrix.toArray()
        ]
        weights = [zeros] * (len(classes) - len(coefficients)) + coefficients.tolist()
        return cls(
            scaling, classes, weights, model.summary.totalIterations < LOGISTIC_STEPS
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        scaling = Statistics.load(spark, f"{path}/scaling")
        payload = read_json(spark, f"{path}/weights.json")
        return cls(Statistics(scaling.table, payload.pop("features")), **payload)

    def save(self, path: str) -> None:
        """Write the weights and scaling statistics to the directory ``path``."""
        self.scaling.save(f"{path}/scaling")
        payload = {
            "features": self.scaling.columns,
            "classes": self.classes,
            "weights": self.weights,
            "converged": self.converged,
        }
        write_json(self.scaling.table.sparkSession, f"{path}/weights.json", payload)

    def prediction(self) -> Column:
        """Return the most probable class, computed from the unscaled feature columns."""
        if not self.classes:
            return F.lit(None)
        return F.get(
            F.lit(self.classes), _index_of_extreme("array_max", self._scores())
        )

    def probability(self, class_label: object) -> Column:
        """Return the probability of ``class_label``, or 0 if it was not seen in training."""
        if class_label not in self.classes:
            return F.lit(0.0)
        logits = self._scores()
        class_logit = logits.pop(self.classes.index(class_label))
        return 1 / sum(
            (F.expr(f"exp(({logit}) - ({class_logit}))") for logit in logits),
            F.lit(1.0),
        )

    def _scores(self) -> list[str]:
        terms = ["1", *_z_score_terms(self.scaling)]
        return [
            sql_weighted_sum(terms, class_weights) for class_weights in self.weights
        ]


@dataclass(frozen=True)
class KMeansModel:
    """K-means clustering on z-scores.

    Each row is assigned to the nearest centroid in ``seeds``. ``means`` and ``sizes`` describe
    the training rows assigned to each cluster.
    """

    scaling: Statistics
    seeds: list[list[float]]
    means: list[list[float]]
    sizes: list[int]
    converged: bool = True

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], k: int, seed: int = DEFAULT_SEED
    ) -> Self:
        """Fit ``k`` clusters. The input should have no missing feature values.

        A cluster that MLlib leaves empty is reinitialised at the point farthest from the other
        centroids, so all ``k`` clusters are used if there are ``k`` distinct points.
        """
        scaling = fit_scaling(df, features)
        if not scaling.value(features[0], "n_values"):
            return cls(scaling, [], [], [])
        points = df.select(_z_scores(scaling).alias("_z"))
        vectors = points.select(array_to_vector("_z").alias("features"))
        # The block solver fails if there are fewer than k distinct points.
        model = KMeans(
            k=k, seed=seed, tol=0.01, maxIter=CLUSTERING_STEPS, solver="row"
        ).fit(vectors)
        centroids = [centre.tolist() for centre in model.clusterCenters()]
        mean = F.array(*[F.expr(f"avg(_z[{index}])") for index in range(len(features))])
        for _ in range(2 * k):
            summary_df = points.groupBy(_nearest_centroid_index(centroids)).agg(
                mean, F.count("*")
            )
            cluster_ids, means, sizes = zip(*sorted(summary_df.collect()), strict=True)
            used_centroids = [centroids[cluster_id] for cluster_id in cluster_ids]
            new_centroid = (
                _farthest_point(points, used_centroids)
                if len(used_centroids) < k
                else None
            )
            if new_centroid is None:
                break
            centroids = [*used_centroids, new_centroid]
        return cls(
            scaling,
            used_centroids,
            list(means),
            list(sizes),
            model.summary.numIter < CLUSTERING_STEPS,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``cluster`` and its ``distance`` from that cluster's mean."""
        if not self.seeds:
            return df.selectExpr(
                "*", "int(NULL) AS cluster", "double(NULL) AS distance"
            )
        squared_distances = ", ".join(map(_squared_distance_sql, self.means))
        return (
            df.withColumn("_z", _z_scores(self.scaling))
            .withColumn("cluster", _nearest_centroid_index(self.seeds))
            .withColumn(
                "distance", F.expr(f"sqrt(array({squared_distances})[cluster])")
            )
            .drop("_z")
        )

    def centres(self) -> list[list[float]]:
        """Return the cluster means in the original feature units."""
        offset, scale = (
            np.array(
                [self.scaling.value(name, statistic) for name in self.scaling.columns]
            )
            for statistic in ("mean", "deviation")
        )
        return [(offset + scale * mean).tolist() for mean in self.means]


def fit_least_squares_by_group(
    df: DataFrame,
    target: str,
    predictors: Sequence[str],
    by: Sequence[str],
    min_rows: int,
) -> DataFrame:
    """Fit an ordinary least squares regression on the complete rows of each group.

    Returns ``n_rows``, ``intercept``, ``slopes`` and ``r_squared`` for groups with at least
    ``min_rows`` such rows. A single pass aggregates each group's covariances. The estimates are
    null if a variable is constant in the group or its predictors are collinear.
    """
    names = [quoted(name) for name in (*predictors, target)]
    upper_indices = np.triu_indices(len(names))

    def solve_group(means: np.ndarray, upper_triangle: np.ndarray | None) -> tuple:
        if upper_triangle is None:
            return None, None, None
        covariance = np.empty((len(means), len(means)))
        covariance[upper_indices] = covariance.T[upper_indices] = upper_triangle
        scale = np.sqrt(np.diag(covariance))
        correlation = covariance / np.outer(scale, scale)
        if not np.linalg.det(correlation[:-1, :-1]) >= MIN_DETERMINANT:
            return None, None, None
        betas = np.linalg.solve(correlation[:-1, :-1], correlation[:-1, -1])
        slopes = betas * scale[-1] / scale[:-1]
        return means[-1] - slopes @ means[:-1], slopes, betas @ correlation[:-1, -1]

    @F.pandas_udf("intercept double, slopes array<double>, r_squared double")
    def solve_udf(means: pd.Series, upper_triangles: pd.Series) -> pd.DataFrame:
        results = map(solve_group, means, upper_triangles)
        return pd.DataFrame(results, columns=["intercept", "slopes", "r_squared"])

    non_constant_sql = " AND ".join(f"min({name}) < max({name})" for name in names)
    covariances = (
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(names, 2)
    )
    groups = (
        filter_complete_rows(df, [*predictors, target])
        .groupBy(*by)
        .agg(
            F.expr("count(1) AS n_rows"),
            F.expr(f"array({', '.join(f'avg({name})' for name in names)}) AS means"),
            F.expr(
                f"IF({non_constant_sql}, array({', '.join(covariances)}), NULL) AS triangle"
            ),
        )
    )
    fitted = groups.where(f"n_rows >= {min_rows}").withColumn(
        "fit", solve_udf("means", "triangle")
    )
    return fitted.select(*by, "n_rows", "fit.*")


def _z_score_terms(scaling: Statistics) -> list[str]:
    return [f"coalesce({z_score_sql(name, scaling)}, 0D)" for name in scaling.columns]


def _z_scores(scaling: Statistics) -> Column:
    return F.expr(f"array({', '.join(_z_score_terms(scaling))})")


def _index_of_extreme(function_name: str, values: Sequence[str]) -> Column:
    array_sql = f"array({', '.join(values)})"
    return F.expr(f"int(array_position({array_sql}, {function_name}({array_sql})) - 1)")


def _squared_distance_sql(point: Sequence[float]) -> str:
    offsets = [
        f"(_z[{index}] - {sql_double(value)})" for index, value in enumerate(point)
    ]
    return " + ".join(f"{offset} * {offset}" for offset in offsets)


def _nearest_centroid_index(centroids: Sequence[Sequence[float]]) -> Column:
    return _index_of_extreme(
        "array_min", [_squared_distance_sql(centroid) for centroid in centroids]
    )


def _farthest_point(
    points: DataFrame, centroids: Sequence[Sequence[float]]
) -> list[float] | None:
    """Return the point farthest from its nearest centroid, or ``None`` if all lie on centroids."""
    min_sq_dist = (
        f"array_min(array({', '.join(map(_squared_distance_sql, centroids))}))"
    )
    return (
        points.where(f"{min_sq_dist} > 1e-20")
        .selectExpr(f"max(struct({min_sq_dist}, _z))._z")
        .first()[0]
    )
