"""Queries that profile, audit and preview the tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.randomness import RowRandomizer
from rainlane.operators import profiling, sampling
from rainlane.operators.columns import null_missing_tokens
from rainlane.plans import profiles
from rainlane.runtime import run_together, repartition_small_scan
from rainlane.schemas import TRAFFIC_MEASURES, TRAFFIC_RAW
from rainlane.sources.catalog import load_table, table_path
from rainlane.sources.workspace import scratch_folder

RAW_FEEDS = ("traffic_raw", "weather_raw")
LAYERS = (*RAW_FEEDS, "traffic_silver", "weather_silver", "merged_readings")
RAW_CATEGORICAL_COLUMNS = ("congestion_level", "road_condition", "area", "city")


def profile_raw_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and mode of every raw traffic column."""
    output_dir = scratch_folder(spark, "profile")
    return profiles.run_raw_profile(
        spark, table_path(data_dir, "traffic_raw"), output_dir, brief=True
    )


def profile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's uploads: top values, spellings, digit-only counts and invalid timestamps."""
    source_path = table_path(data_dir, "csv_uploads")
    output_dir = scratch_folder(spark, "profile")
    jobs = {
        kind: partial(
            profiles.run_delivery_profile,
            spark,
            source_path,
            f"{output_dir}/{kind}",
            kind,
        )
        for kind in ("traffic", "weather")
    }
    return profiles.union_with_label(
        dict(zip(jobs, run_together(spark, *jobs.values()))), "feed"
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, role, null count and distinct count of every merged archive column."""
    output_dir = scratch_folder(spark, "overview")
    return profiles.run_overview(
        spark, table_path(data_dir, "merged_readings"), output_dir
    )


def table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, columns, nulls, duplicate rows and duplicate IDs in every layer."""
    audits = [
        partial(profiling.table_audit, load_table(spark, data_dir, name))
        for name in LAYERS
    ]
    return profiles.union_with_label(
        dict(zip(LAYERS, run_together(spark, *audits), strict=True))
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of every column in both raw feeds."""
    tables = {name: load_table(spark, data_dir, name) for name in RAW_FEEDS}
    return profiles.union_with_label(
        {name: profiling.approximate_distinct_counts(df) for name, df in tables.items()}
    )


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate raw traffic rows, excluding one occurrence of each."""
    return profiling.duplicate_rows(_load_raw_traffic(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate traffic IDs and whether their rows conflict."""
    return profiling.duplicate_keys(_load_raw_traffic(spark, data_dir), "traffic_id")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each raw traffic categorical column."""
    return profiling.distinct_values(
        _load_raw_traffic(spark, data_dir), RAW_CATEGORICAL_COLUMNS
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of every raw traffic column."""
    return profiling.top_values(
        repartition_small_scan(_load_raw_traffic(spark, data_dir)), TRAFFIC_RAW.names
    )


def numeric_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the numeric, non-numeric and missing values of each raw traffic measure."""
    return profiling.numeric_text_audit(
        _load_raw_traffic(spark, data_dir), TRAFFIC_MEASURES
    )


def invalid_timestamp_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw traffic rows without a parseable timestamp and return up to ten examples."""
    raw_df = load_table(spark, data_dir, "traffic_raw")
    return profiling.invalid_timestamp_report(raw_df, "traffic_id", "date_time")


def sensor_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag merged archive measures that are absent or stuck at a constant value, per city."""
    return profiles.sensor_health(load_table(spark, data_dir, "merged_readings"))


def preview_head_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest and five latest weather readings."""
    weather_df = load_table(spark, data_dir, "weather_silver")
    order_by = ["date_time", "weather_id"]
    head_df = sampling.head(weather_df, order_by).select(
        F.lit("head").alias("side"), "*"
    )
    return head_df.union(sampling.tail(weather_df, order_by).select(F.lit("tail"), "*"))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of five weather readings."""
    return sampling.sample_rows(
        load_table(spark, data_dir, "weather_silver"), RowRandomizer(["weather_id"])
    )


def _load_raw_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_missing_tokens(load_table(spark, data_dir, "traffic_raw"))
