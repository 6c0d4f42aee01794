"""Factor analysis of the weather and traffic measures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.operators.factors import (
    FactorModel,
    fit_factors_by_group,
    loading_stability,
)
from rainlane.operators.quantiles import exact_quantiles
from rainlane.operators.statistics import Statistics
from rainlane.plans import risk
from rainlane.runtime import run_together
from rainlane.schemas import GOLD, MERGED_KEY_COLUMNS, NUMBER, build_schema
from rainlane.sources.csv_tables import read_csv, write_csv
from rainlane.sources.files import read_table, write_parquet
from rainlane.sources.filesystem import write_report
from rainlane.sources.workspace import checkpoint_reliably

# Input variables for the factor analysis.
FACTOR_VARIABLES = (
    "temperature_c",
    "rain_mm",
    "humidity",
    "wind_speed_kmh",
    "air_pressure_hpa",
    "visibility_m_weather",
    "accident_count",
    "avg_speed_kmh",
    "vehicle_count",
)

# Factor names, strongest factor first. They are assigned by position, regardless of loadings.
FACTOR_NAMES = ("accident_risk", "atmospheric_conditions", "weather_severity")

MIN_CITY_ROWS = 50


def run_factor_analysis(
    spark: SparkSession,
    source: str,
    output: str,
    variables: Sequence[str] = FACTOR_VARIABLES,
    factors: int | None = None,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Fit rotated factors, write their ``loadings`` as CSV, and report sampling adequacy and fit.

    If neither ``factors`` nor ``names`` is given, one factor is retained per eigenvalue above 1
    (the Kaiser criterion).
    """
    schema = build_schema(**dict.fromkeys(variables, NUMBER))
    model = FactorModel.fit(
        read_table(spark, source, schema, output), variables, factors, names
    )
    loadings_df = model.labelled_loadings(spark)
    write_csv(loadings_df.coalesce(1), f"{output}/loadings")
    model.save(spark, f"{output}/model.json")
    report = {
        "kmo": model.correlations.kmo(),
        "eigenvalues": model.correlations.eigenvalues(),
        "converged": model.converged,
        "top_variables": model.leading_variables(),
    }
    write_report(spark, output, report)
    return read_csv(spark, f"{output}/loadings", loadings_df.schema)


def run_factor_scoring(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Score every gold row on the three factors, and save the model as ``model.json``."""
    readings = read_table(spark, source, GOLD, output)
    model = FactorModel.fit(readings, FACTOR_VARIABLES, names=FACTOR_NAMES)
    model.save(spark, f"{output}/model.json")
    return model.score(readings).select(*MERGED_KEY_COLUMNS, *FACTOR_NAMES)


def run_city_factor_models(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Fit three factors per city, writing skipped cities and unconverged fits to ``problems``."""
    n_factors = len(FACTOR_NAMES)
    readings = read_table(spark, source, GOLD, output).filter("city IS NOT NULL")
    fits_df = checkpoint_reliably(
        fit_factors_by_group(
            readings, FACTOR_VARIABLES, ["city"], n_factors, MIN_CITY_ROWS
        )
    )
    problems_df = fits_df.filter("converged IS NOT TRUE").selectExpr(
        "city", "n_rows", "coalesce(skipped, 'did not converge') AS problem"
    )
    loadings_df = fits_df.selectExpr(
        "*", "posexplode(loadings) AS (place, row)"
    ).select(
        "city",
        F.get(F.lit(list(FACTOR_VARIABLES)), "place").alias("variable"),
        "n_rows",
        *[
            F.col("row")[index].alias(f"factor_{index + 1}")
            for index in range(n_factors)
        ],
        "misfit",
    )
    written_df, _ = run_together(
        spark,
        lambda: write_parquet(loadings_df, f"{output}/loadings"),
        lambda: write_parquet(problems_df, f"{output}/problems"),
    )
    return written_df


def risk_by_factor_score(readings: DataFrame, bands: int = 5) -> DataFrame:
    """Compute accident and congestion rates per quantile band of each factor's score.

    Band 1 holds the lowest scores. Factors are named by position, so this shows which factor is
    actually associated with which risk.
    """
    model, thresholds = run_together(
        readings.sparkSession,
        lambda: FactorModel.fit(readings, FACTOR_VARIABLES, names=FACTOR_NAMES),
        lambda: risk.fit_thresholds(readings),
    )
    scored_df = model.score(readings)
    quantiles = {f"cut_{band}": band / bands for band in range(1, bands)}
    band_edges = Statistics(
        exact_quantiles(scored_df, FACTOR_NAMES, quantiles), FACTOR_NAMES
    )

    def assign_band(name: str) -> Column:
        return sum(
            ((F.col(name) > band_edges.of(name, q)).cast("int") for q in quantiles),
            F.lit(1),
        )

    stack_args = [
        expr for name in FACTOR_NAMES for expr in (F.lit(name), assign_band(name))
    ]
    outcomes = risk.outcome_conditions(thresholds, readings.columns)
    return (
        scored_df.withColumns(outcomes)
        .select(
            *outcomes,
            F.stack(F.lit(len(FACTOR_NAMES)), *stack_args).alias("factor", "band"),
        )
        .groupBy("factor", "band")
        .agg(
            F.count("*").alias("n_rows"),
            *[
                F.expr(f"count_if({name}) / count(1) AS {name}_rate")
                for name in outcomes
            ],
        )
    )


def factor_stability(readings: DataFrame, resamples: int = 200) -> DataFrame:
    """Estimate loading stability by resampling whole city-days, whose rows share their weather."""
    dated_df = readings.withColumn("day", F.col("date_time").cast("date"))
    return loading_stability(
        dated_df, FACTOR_VARIABLES, ["city", "day"], len(FACTOR_NAMES), resamples
    )
