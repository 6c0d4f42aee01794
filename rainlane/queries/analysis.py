"""Queries for correlation analysis, factor analysis and predictive models."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession

from rainlane.operators import moments
from rainlane.operators.factors import Correlations, FactorModel, rank_loadings
from rainlane.plans import factors, models
from rainlane.plans.factors import FACTOR_NAMES, FACTOR_VARIABLES
from rainlane.runtime import create_local_df
from rainlane.schemas import MERGED_KEY_COLUMNS
from rainlane.sources.catalog import load_table, table_path
from rainlane.sources.workspace import scratch_folder


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the nine analysis measures of every reading to z-scores."""
    measures_df = _load_readings(spark, data_dir).select(
        *MERGED_KEY_COLUMNS, *FACTOR_VARIABLES
    )
    return moments.standardize(measures_df, FACTOR_VARIABLES)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise Pearson correlations of the nine measures."""
    return moments.correlation_matrix(_load_readings(spark, data_dir), FACTOR_VARIABLES)


def kmo_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaiser-Meyer-Olkin (KMO) sampling adequacy for factor analysis."""
    adequacy = Correlations.fit(_load_readings(spark, data_dir), FACTOR_VARIABLES).kmo()
    return create_local_df(spark, adequacy.items(), "variable string, kmo double")


def correlation_eigenvalues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix's eigenvalues, flagging those above 1 (Kaiser criterion)."""
    eigenvalues = Correlations.fit(
        _load_readings(spark, data_dir), FACTOR_VARIABLES
    ).eigenvalues()
    rows = [
        (position, value, running_total / len(eigenvalues), value > 1)
        for position, (value, running_total) in enumerate(
            zip(eigenvalues, accumulate(eigenvalues)), start=1
        )
    ]
    schema = (
        "position int, eigenvalue double, cumulative_share double, retained boolean"
    )
    return create_local_df(spark, rows, schema)


def factor_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the nine measures on three named factors."""
    output = scratch_folder(spark, "factors")
    return factors.run_factor_analysis(
        spark, _archive_path(data_dir), output, names=FACTOR_NAMES
    )


def top_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three variables for each factor, by signed and by absolute loading."""
    model = FactorModel.fit(
        _load_readings(spark, data_dir), FACTOR_VARIABLES, names=FACTOR_NAMES
    )
    return rank_loadings(model.long_loadings(spark))


def factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reading on the three factors."""
    return factors.run_factor_scoring(
        spark, _archive_path(data_dir), scratch_folder(spark, "scores")
    )


def risk_by_factor_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident and congestion rates by score quintile for each factor."""
    return factors.risk_by_factor_score(_load_readings(spark, data_dir))


def factor_models_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-factor model for every city with enough readings."""
    output = scratch_folder(spark, "factors")
    return factors.run_city_factor_models(spark, _archive_path(data_dir), output)


def factor_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a bootstrap interval for every loading and the retention rate of each factor."""
    return factors.factor_stability(_load_readings(spark, data_dir))


def accident_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each measure's effect on the odds of an accident, controlling for the others."""
    return models.run_accident_model(
        spark, _archive_path(data_dir), scratch_folder(spark, "model")
    )


def accident_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the archive-trained accident model on the joined silver tables, by month."""
    traffic_path, weather_path = (
        table_path(data_dir, name) for name in ("traffic_silver", "weather_silver")
    )
    output = scratch_folder(spark, "backtest")
    return models.run_accident_backtest(
        spark, _archive_path(data_dir), traffic_path, weather_path, output
    )


def speed_models_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of rain, wind, visibility and traffic volume on speed in each city."""
    return models.fit_speed_models_by_city(_load_readings(spark, data_dir))


def fill_congestion_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a congestion level for every traffic reading, including unlabelled ones."""
    source = table_path(data_dir, "traffic_silver")
    output = scratch_folder(spark, "model")
    return models.run_level_model(spark, source, output)


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every complete weather reading to one of five regimes."""
    source = table_path(data_dir, "weather_silver")
    output = scratch_folder(spark, "regimes")
    return models.run_weather_regimes(spark, source, output)


def _archive_path(data_dir: str) -> str:
    return table_path(data_dir, "merged_readings")


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "merged_readings")
