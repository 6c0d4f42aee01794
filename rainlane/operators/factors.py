"""Exploratory factor analysis of a table's numeric columns.

Missing values are imputed with each variable's exact median. A second pass aggregates the rows
into cross products, and all later steps use matrices sized only by the number of variables.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.names import column, quoted, sql_double, sql_weighted_sum
from rainlane.functions.randomness import DEFAULT_SEED
from rainlane.operators.bootstrap import resample_sums
from rainlane.operators.cleaning import fit_medians
from rainlane.operators.columns import null_non_finite
from rainlane.operators.matrices import (
    DegenerateDataError,
    align_factors,
    compute_correlation_matrix,
    eigenvalues,
    fit_loadings,
    kmo,
    misfit,
)
from rainlane.operators.moments import cross_product_aggregates
from rainlane.operators.profiling import top_k_per_group
from rainlane.operators.statistics import Statistics
from rainlane.runtime import create_local_df
from rainlane.sources.filesystem import read_json, write_json
from rainlane.sources.workspace import checkpoint_reliably


@dataclass(frozen=True)
class Correlations:
    """Correlation matrix of median-imputed variables, with their standardisation parameters."""

    variables: list[str]
    medians: list[float]
    means: list[float]
    deviations: list[float]
    matrix: list[list[float]]

    @classmethod
    def fit(cls, df: DataFrame, variables: Sequence[str]) -> Self:
        """Fit correlations, raising ``DegenerateDataError`` for a constant or empty variable."""
        median_stats = fit_medians(df, variables)
        n_rows, sums, products = (
            _centre_on_median(df, median_stats)
            .select(cross_product_aggregates(variables))
            .first()
        )
        matrix = compute_correlation_matrix(n_rows, sums, products, variables)
        medians = [median_stats.value(name, "median") for name in variables]
        mean_offsets = np.array(sums) / n_rows
        sum_squares = np.array(products)[np.equal(*np.triu_indices(len(variables)))]
        std_devs = np.sqrt(sum_squares / n_rows - mean_offsets**2)
        means = mean_offsets + medians
        return cls(
            list(variables), medians, means.tolist(), std_devs.tolist(), matrix.tolist()
        )

    def kmo(self) -> dict[str, float | None]:
        """Return the Kaiser-Meyer-Olkin sampling adequacy per variable and ``overall``."""
        adequacy = kmo(np.array(self.matrix))
        return dict(zip([*self.variables, "overall"], adequacy, strict=True))

    def eigenvalues(self) -> list[float]:
        """Return the eigenvalues in descending order."""
        return eigenvalues(np.array(self.matrix)).tolist()

    def suggested_factors(self) -> int:
        """Return the number of eigenvalues above 1 (the Kaiser criterion)."""
        return sum(value > 1 for value in self.eigenvalues())


@dataclass(frozen=True)
class FactorModel:
    """Minimum-residual, varimax-rotated loadings: a row per variable, a column per factor."""

    correlations: Correlations
    names: list[str]
    loadings: list[list[float]]
    converged: bool

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        variables: Sequence[str],
        n_factors: int | None = None,
        names: Sequence[str] | None = None,
    ) -> Self:
        """Fit ``n_factors`` factors, defaulting to one per name or else the Kaiser criterion."""
        if names and n_factors not in (None, len(names)):
            raise ValueError(f"{len(names)} names were given for {n_factors} factors")
        correlations = Correlations.fit(df, variables)
        factor_count = (
            len(names) if names else n_factors or correlations.suggested_factors()
        )
        loadings, converged = fit_loadings(np.array(correlations.matrix), factor_count)
        names = names or [f"factor_{number}" for number in range(1, factor_count + 1)]
        return cls(correlations, list(names), loadings.tolist(), converged)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        payload = read_json(spark, path)
        return cls(
            **{**payload, "correlations": Correlations(**payload["correlations"])}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write everything needed to score new rows as one JSON file."""
        write_json(spark, path, asdict(self))

    def labelled_loadings(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``variable``, with a column per factor and its ``communality``."""
        rows = [
            (variable, *loadings, sum(loading**2 for loading in loadings))
            for variable, loadings in zip(
                self.correlations.variables, self.loadings, strict=True
            )
        ]
        numeric_ddl = ", ".join(
            f"{quoted(name)} double" for name in [*self.names, "communality"]
        )
        return create_local_df(spark, rows, f"variable string, {numeric_ddl}")

    def long_loadings(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``variable`` and ``factor`` number, with its ``loading``."""
        rows = [
            (variable, factor, loading)
            for variable, loadings in zip(
                self.correlations.variables, self.loadings, strict=True
            )
            for factor, loading in enumerate(loadings, start=1)
        ]
        return create_local_df(
            spark, rows, "variable string, factor int, loading double"
        )

    def leading_variables(self, k: int = 3) -> dict[str, list[str]]:
        """Return the ``k`` variables with the highest signed loadings for each factor."""
        top_indices = np.argsort(-np.array(self.loadings), axis=0)[:k].T
        return dict(
            zip(self.names, np.array(self.correlations.variables)[top_indices].tolist())
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a column of regression scores for each named factor."""
        stats = self.correlations
        weights = np.linalg.solve(stats.matrix, self.loadings).T / stats.deviations
        centred_terms = [
            f"(coalesce({quoted(name)}, {sql_double(median)}) - {sql_double(mean)})"
            for name, median, mean in zip(
                stats.variables, stats.medians, stats.means, strict=True
            )
        ]
        scores = {
            name: F.expr(sql_weighted_sum(centred_terms, factor_weights))
            for name, factor_weights in zip(self.names, weights, strict=True)
        }
        return null_non_finite(df, stats.variables).withColumns(scores)


def rank_loadings(loadings: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` variables per factor, ranked by ``signed`` and ``absolute`` loading."""
    unpivot = (
        "stack(2, 'signed', loading, 'absolute', abs(loading)) AS (ranking, weight)"
    )
    order = [F.desc("weight"), F.asc("variable")]
    ranked = top_k_per_group(
        loadings.selectExpr("*", unpivot), ["ranking", "factor"], order, k
    )
    return ranked.select("ranking", "factor", "position", "variable", "loading")


def fit_factors_by_group(
    df: DataFrame,
    variables: Sequence[str],
    by: Sequence[str],
    n_factors: int,
    min_rows: int,
) -> DataFrame:
    """Fit a factor model for each group in parallel.

    Returns one row per group with its ``loadings``, ``misfit`` and ``converged``. If a group
    cannot be fitted, ``skipped`` holds the reason.
    """

    def fit_group(n_rows: int, sums: np.ndarray, products: np.ndarray) -> tuple:
        if n_rows < min_rows:
            return None, None, None, f"fewer than {min_rows} rows"
        try:
            matrix = compute_correlation_matrix(n_rows, sums, products, variables)
            loadings, converged = fit_loadings(matrix, n_factors)
        except DegenerateDataError as error:
            return None, None, None, str(error)
        return loadings.tolist(), misfit(matrix, loadings), converged, None

    @F.pandas_udf(
        "loadings array<array<double>>, misfit double, converged boolean, skipped string"
    )
    def fit_udf(
        n_rows: pd.Series, sums: pd.Series, products: pd.Series
    ) -> pd.DataFrame:
        results = map(fit_group, n_rows, sums, products)
        return pd.DataFrame(
            results, columns=["loadings", "misfit", "converged", "skipped"]
        )

    centred = _centre_on_median(df, fit_medians(df, variables, by))
    group_sums = centred.groupBy(*by).agg(*cross_product_aggregates(variables))
    # Each group is one small row but slow to fit, so Spark would pack too many into one task.
    repartitioned = group_sums.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    )
    fitted = repartitioned.withColumn("fit", fit_udf("n_rows", "sums", "products"))
    return fitted.select(*by, "n_rows", "fit.*")


def loading_stability(
    df: DataFrame,
    variables: Sequence[str],
    block_columns: Sequence[str],
    n_factors: int,
    n_resamples: int = 200,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate the stability of each loading and factor with a block bootstrap.

    Rows with the same ``block_columns`` values are sampled together. Resampling uses per-block
    cross products, so the table is aggregated once regardless of the number of resamples. Each
    refit uses the same solver settings as the full-sample model and is aligned with it;
    ``unconverged`` counts the refits that reached the iteration limit.

    A loading is ``stable`` if its 95% confidence interval excludes 0. ``retained_share`` is the
    fraction of resamples in which the Kaiser criterion retained the row's factor, and
    ``more_factors_share`` is the fraction in which it suggested more than ``n_factors``.
    """
    centred = _centre_on_median(df, fit_medians(df, variables))
    blocks = centred.groupBy(*block_columns).agg(*cross_product_aggregates(variables))
    moments = F.concat(F.array(F.col("n_rows").cast("double")), "sums", "products")
    blocks = blocks.select(
        F.xxhash64(*block_columns).alias("code"), moments.alias("figures")
    )
    resampled = checkpoint_reliably(resample_sums(blocks, n_resamples, seed))
    full_sample = resampled.where("iteration = 0").first()
    if full_sample is None:
        raise DegenerateDataError("the table has no rows")

    def to_correlation_matrix(moments: Sequence[float]) -> np.ndarray:
        sums, products = np.split(moments[1:], [len(variables)])
        return compute_correlation_matrix(moments[0], sums, products, variables)

    target, _ = fit_loadings(to_correlation_matrix(full_sample.figures), n_factors)

    def refit_resample(moments: np.ndarray) -> tuple:
        try:
            matrix = to_correlation_matrix(moments)
            loadings, converged = fit_loadings(matrix, n_factors)
        except DegenerateDataError:
            return None, None, None
        return (
            align_factors(loadings, target).ravel(),
            (eigenvalues(matrix) > 1).sum(),
            converged,
        )

    @F.pandas_udf("loadings array<double>, retained double, converged boolean")
    def refit_udf(moments: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(refit_resample, moments), columns=["loadings", "retained", "converged"]
        )

    target_df = create_local_df(
        df.sparkSession,
        [
            (index, variables[index // n_factors], index % n_factors + 1, loading)
            for index, loading in enumerate(target.ravel())
        ],
        "cell int, variable string, factor int, loading double",
    )
    return (
        resampled.where("iteration > 0")
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
        .select(refit_udf("figures").alias("fit"))
        .selectExpr(
            "fit.retained",
            "fit.converged",
            "posexplode(fit.loadings) AS (cell, refitted)",
        )
        .join(F.broadcast(target_df), "cell")
        .groupBy("variable", "factor", "loading")
        .agg(
            F.expr("int(count(1)) AS resamples"),
            F.expr("int(count_if(NOT converged)) AS unconverged"),
            F.expr("avg(refitted) AS mean_loading"),
            F.expr("stddev_samp(refitted) AS std_loading"),
            F.expr("percentile(refitted, 0.025) AS ci_low"),
            F.expr("percentile(refitted, 0.975) AS ci_high"),
            F.expr("avg(int(retained >= factor)) AS retained_share"),
            F.expr(f"avg(int(retained > {n_factors})) AS more_factors_share"),
        )
        .selectExpr("*", "ci_low > 0 OR ci_high < 0 AS stable")
    )


def _centre_on_median(df: DataFrame, medians: Statistics) -> DataFrame:
    """Subtract each column's median. Missing values and constant columns become 0."""
    centred_columns = {
        name: F.coalesce(column(name) - medians.of(name, "median"), F.lit(0.0))
        for name in medians.columns
    }
    return medians.apply(null_non_finite(df, medians.columns), centred_columns)
