"""Queries that run individual pipeline steps in isolation so their output can be inspected."""

from pyspark.sql import DataFrame, SparkSession

from rainlane.functions import timestamps
from rainlane.operators import cleaning, distributions, join_times, profiling
from rainlane.operators.factors import FactorModel
from rainlane.plans import ingest, traffic, weather
from rainlane.plans.factors import FACTOR_VARIABLES
from rainlane.runtime import repartition_small_scan
from rainlane.schemas import CATEGORICAL_COLUMNS, MERGED_MEASURES, TRAFFIC_MEASURES
from rainlane.sources.catalog import load_table, table_path
from rainlane.sources.files import read_parquet
from rainlane.sources.workspace import scratch_folder, stage


def ingest_weather_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all weather uploads into a single schema in one batch."""
    output_dir = scratch_folder(spark, "ingest")
    return ingest.run_ingest(
        spark, table_path(data_dir, "csv_uploads"), output_dir, "weather"
    )


def validate_join_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table is a valid merge input as is, and count its invalid timestamps."""
    table_names = (
        "traffic_raw",
        "weather_raw",
        "traffic_silver",
        "weather_silver",
        "traffic_updates",
    )
    tables = {
        name: read_parquet(spark, table_path(data_dir, name)) for name in table_names
    }
    return join_times.build_join_time_report(tables, "date_time")


def repair_timestamp_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw traffic timestamp with the repaired string passed to the parser."""
    repaired_col = timestamps.repair_timestamp_text("date_time").alias("repaired")
    return load_table(spark, data_dir, "traffic_raw").select(
        "traffic_id", "date_time", repaired_col
    )


def category_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw spelling of congestion level and road condition to its cleaned value."""
    return traffic.category_spellings(load_table(spark, data_dir, "traffic_raw"))


def impute_timestamp_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw traffic timestamps and impute unparseable ones with the median."""
    raw_df = load_table(spark, data_dir, "traffic_raw").select(
        "traffic_id", "date_time"
    )
    parsed_df = stage(cleaning.parse_time_column(raw_df, "date_time", "filled_time"))
    return cleaning.impute_timestamp_median(parsed_df, "filled_time")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the remaining missing values in each silver traffic measure with its median."""
    return cleaning.impute_median(
        load_table(spark, data_dir, "traffic_silver"), TRAFFIC_MEASURES
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing areas in silver traffic with the most frequent area in the same city."""
    return cleaning.impute_mode(
        load_table(spark, data_dir, "traffic_silver"), ["area"], ["city"]
    )


def clip_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip silver traffic outliers to three interquartile ranges beyond the quartiles."""
    silver_df = load_table(spark, data_dir, "traffic_silver")
    return cleaning.clip_iqr(
        silver_df, traffic.CLIPPED_MEASURES, traffic.IQR_MULTIPLIER
    )


def dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver traffic on all columns except ``traffic_id``."""
    return cleaning.dedupe(
        load_table(spark, data_dir, "traffic_silver"), ignoring="traffic_id"
    )


def weather_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the imputation median and the number of clipped values for each weather measure."""
    return weather.summarise_cleaning(
        repartition_small_scan(load_table(spark, data_dir, "weather_raw"))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count and percentage of every merged archive column."""
    return profiling.null_profile(load_table(spark, data_dir, "merged_readings"))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and mode of the merged archive's categorical columns."""
    readings_df = load_table(spark, data_dir, "merged_readings")
    return profiling.describe_categorical(readings_df, CATEGORICAL_COLUMNS)


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers beyond each measure's box plot whiskers, with their counts."""
    readings_df = load_table(spark, data_dir, "merged_readings")
    return distributions.box_plots(readings_df, MERGED_MEASURES)[1]


def factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return factor loadings in long format, retaining one factor per eigenvalue above 1."""
    model = FactorModel.fit(
        load_table(spark, data_dir, "merged_readings"), FACTOR_VARIABLES
    )
    return model.long_loadings(spark)
