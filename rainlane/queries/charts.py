"""Queries that aggregate the merged archive for dashboard charts."""

from pyspark.sql import DataFrame, SparkSession

from rainlane.functions.calendar import calendar_columns
from rainlane.operators import distributions, profiling
from rainlane.plans import dashboard, profiles
from rainlane.schemas import CATEGORICAL_COLUMNS, MERGED_MEASURES
from rainlane.sources.catalog import load_table, table_path
from rainlane.sources.workspace import scratch_folder


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and quartiles of every measure."""
    return distributions.describe_numeric(
        _load_readings(spark, data_dir), MERGED_MEASURES
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of every value in each categorical column."""
    return profiling.value_counts(_load_readings(spark, data_dir), CATEGORICAL_COLUMNS)


def nested_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings by city and area, with city subtotals."""
    return profiling.nested_counts(_load_readings(spark, data_dir), "city", "area")


def time_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, mean and median of every measure by hour, day, month and year."""
    return distributions.time_rollup(
        _load_readings(spark, data_dir), "date_time", MERGED_MEASURES
    )


def weekday_hour_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the mean vehicle count into one row per weekday and one column per hour."""
    return dashboard.weekday_hour_volume(_load_readings(spark, data_dir))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin histogram for every measure."""
    return distributions.histograms(_load_readings(spark, data_dir), MERGED_MEASURES)


def measure_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 200-point kernel density estimate for every measure."""
    return distributions.density_curves(
        _load_readings(spark, data_dir), MERGED_MEASURES
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of every measure."""
    output = scratch_folder(spark, "boxes")
    return profiles.run_box_plots(
        spark, table_path(data_dir, "merged_readings"), output
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed percentiles per city and month, per city, and overall."""
    output = scratch_folder(spark, "speeds")
    return profiles.run_speed_quantiles(
        spark, table_path(data_dir, "merged_readings"), output
    )


def dashboard_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build category pair counts, rollups and the heat map using the archive's calendar columns."""
    readings_df = (
        _load_readings(spark, data_dir)
        .withColumns(calendar_columns("date_time"))
        .drop("date_time")
    )
    return dashboard.union_grouped_charts(
        dashboard.write_charts(readings_df, scratch_folder(spark, "charts"))
    )


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "merged_readings")
