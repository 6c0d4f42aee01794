"""Training and scoring jobs for the accident, speed, congestion and weather models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.calendar import year_month
from rainlane.functions.text import is_in_ignore_case
from rainlane.operators.columns import with_column_no_pushdown
from rainlane.operators.evaluation import evaluate_risks
from rainlane.operators.models import (
    KMeansModel,
    LogisticModel,
    filter_complete_rows,
    fit_least_squares_by_group,
)
from rainlane.plans.gold import build_gold
from rainlane.runtime import run_together, create_local_df
from rainlane.schemas import (
    GOLD,
    MERGED_KEY_COLUMNS,
    TRAFFIC_SILVER,
    WEATHER_MEASURES,
    WEATHER_SILVER,
)
from rainlane.sources.files import read_table, write_parquet
from rainlane.sources.filesystem import write_report

ACCIDENT_PREDICTORS = (
    "temperature_c",
    "rain_mm",
    "humidity",
    "wind_speed_kmh",
    "air_pressure_hpa",
    "visibility_m_weather",
    "avg_speed_kmh",
    "vehicle_count",
)

# Maps each speed predictor to the output column for its coefficient.
SPEED_COEFFICIENT_NAMES = {
    "rain_mm": "per_rain",
    "wind_speed_kmh": "per_wind",
    "visibility_m_weather": "per_visibility",
    "vehicle_count": "per_vehicle",
}
MIN_CITY_ROWS = 30

CONGESTION_LEVELS = ("Low", "Medium", "High", "Severe")
CONGESTION_FEATURES = (
    "avg_speed_kmh",
    "vehicle_count",
    "accident_count",
    "visibility_m",
)

# Labelled readings on or after this day of each month are held out as the test set.
FIRST_TEST_DAY = 25


def run_accident_model(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Fit a logistic regression for accidents, save it to ``model`` and return its coefficients.

    Coefficients are in log-odds per standard deviation of each predictor.
    """
    labelled_df = _prepare_accident_data(read_table(spark, source, GOLD, output))
    model = LogisticModel.fit(
        labelled_df, ACCIDENT_PREDICTORS, "accident", [False, True]
    )
    model.save(f"{output}/model")
    write_report(spark, output, {"converged": model.converged})

    terms = ["intercept", *ACCIDENT_PREDICTORS]
    coefficients = model.weights[1] if len(model.classes) == 2 else [None] * len(terms)
    n_rows = model.scaling.value(ACCIDENT_PREDICTORS[0], "n_values")
    rows = [
        (term, value, n_rows) for term, value in zip(terms, coefficients, strict=True)
    ]
    return create_local_df(
        spark, rows, "term string, coefficient double, n_rows bigint"
    )


def run_accident_backtest(
    spark: SparkSession, archive: str, traffic: str, weather: str, output: str
) -> DataFrame:
    """Train and save the accident ``model`` on ``archive``, then backtest it on newer readings.

    Writes each reading's predicted risk to ``scores``, and monthly and overall (``All``) metrics
    to ``evaluation``. Readings with a missing predictor or outcome are not scored.
    """
    _, gold_df = run_together(
        spark,
        lambda: run_accident_model(spark, archive, output),
        lambda: build_gold(
            read_table(spark, traffic, TRAFFIC_SILVER, output, "traffic"),
            read_table(spark, weather, WEATHER_SILVER, output, "weather"),
        ),
    )
    risk = LogisticModel.load(spark, f"{output}/model").probability(True).alias("risk")
    scored_df = _prepare_accident_data(gold_df).select(
        *MERGED_KEY_COLUMNS, "accident", risk
    )
    period = F.explode(F.array(year_month("date_time"), F.lit("All")))
    period_scores_df = write_parquet(scored_df, f"{output}/scores").withColumn(
        "period", period
    )
    metrics_df = evaluate_risks(period_scores_df, "risk", "accident", ["period"])
    metrics_df = metrics_df.withColumnRenamed("outcome_rate", "accident_rate")
    return write_parquet(metrics_df, f"{output}/evaluation")


def fit_speed_models_by_city(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of speed on rain, wind, visibility and volume per city."""
    valid_df = readings.filter("city IS NOT NULL")
    predictors = list(SPEED_COEFFICIENT_NAMES)
    fits_df = fit_least_squares_by_group(
        valid_df, "avg_speed_kmh", predictors, ["city"], MIN_CITY_ROWS
    )
    slope_exprs = [
        f"slopes[{index}] AS {name}"
        for index, name in enumerate(SPEED_COEFFICIENT_NAMES.values())
    ]
    return fits_df.selectExpr("city", "n_rows", "intercept", *slope_exprs, "r_squared")


def run_level_model(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Predict every reading's congestion level, report held-out accuracy and save ``model``."""
    label = F.coalesce(
        *[
            F.when(is_in_ignore_case("congestion_level", [level]), level)
            for level in CONGESTION_LEVELS
        ]
    )
    split = (
        F.when(F.isnull("label"), "fill")
        .when(F.dayofmonth("date_time") >= FIRST_TEST_DAY, "test")
        .otherwise("train")
    )
    traffic_df = read_table(spark, source, TRAFFIC_SILVER, output)
    labelled_df = with_column_no_pushdown(traffic_df, "label", label).withColumn(
        "split", split
    )
    train_df = labelled_df.filter("split = 'train'")
    model = LogisticModel.fit(
        train_df,
        CONGESTION_FEATURES,
        "label",
        CONGESTION_LEVELS,
        penalty=1e-3,
        tolerance=1e-3,
    )
    model.save(f"{output}/model")

    scored_df = labelled_df.withColumn("predicted", model.prediction().cast("string"))
    accuracy_df = scored_df.filter("split = 'test'").selectExpr(
        "count(1) AS test_rows", "avg(int(predicted = label)) AS test_accuracy"
    )
    write_report(
        spark, output, {**accuracy_df.first().asDict(), "converged": model.converged}
    )
    return scored_df.select(
        "traffic_id", "date_time", "avg_speed_kmh", "label", "split", "predicted"
    )


def run_weather_regimes(
    spark: SparkSession, source: str, output: str, k: int = 5
) -> DataFrame:
    """Cluster complete weather readings with k-means, and write the centroids to ``centres``."""
    readings = filter_complete_rows(
        read_table(spark, source, WEATHER_SILVER, output), WEATHER_MEASURES
    )
    model = KMeansModel.fit(readings, WEATHER_MEASURES, k)
    centroids_df = create_local_df(
        spark,
        [
            (regime, model.sizes[regime], *centroid)
            for regime, centroid in enumerate(model.centres())
        ],
        "regime int, n_rows bigint, "
        + ", ".join(f"{name} double" for name in WEATHER_MEASURES),
    )
    write_parquet(centroids_df.coalesce(1), f"{output}/centres")
    write_report(spark, output, {"converged": model.converged})
    return model.assign(readings).selectExpr(
        "weather_id", "cluster AS regime", "distance"
    )


def _prepare_accident_data(readings: DataFrame) -> DataFrame:
    complete_df = filter_complete_rows(
        readings, [*ACCIDENT_PREDICTORS, "accident_count"]
    )
    return complete_df.withColumn("accident", F.col("accident_count") > 0)
