"""Queries that parse and clean the raw feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions import timestamps
from rainlane.functions.text import trim_text
from rainlane.operators.cleaning import coerce_to_double
from rainlane.plans import traffic, weather
from rainlane.runtime import repartition_small_scan
from rainlane.schemas import WEATHER_MEASURES
from rainlane.sources.catalog import load_table, table_path
from rainlane.sources.workspace import scratch_folder


def clean_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver traffic table with the default cleaning rules."""
    source = table_path(data_dir, "traffic_raw")
    output = scratch_folder(spark, "traffic")
    return traffic.run_traffic_cleaning(spark, source, output)


def clean_traffic_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver traffic table in the legacy single-city format."""
    source = table_path(data_dir, "traffic_raw")
    output = scratch_folder(spark, "traffic")
    return traffic.run_traffic_cleaning(
        spark, source, output, traffic.LEGACY_RULES, csv=True
    )


def clean_traffic_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver traffic table, imputing and clipping with per-city statistics."""
    source = table_path(data_dir, "traffic_raw")
    output = scratch_folder(spark, "traffic")
    return traffic.run_traffic_cleaning(spark, source, output, by_city=True)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each traffic measure's fitted statistics and how many values each rule changes."""
    source = table_path(data_dir, "traffic_raw")
    output = scratch_folder(spark, "report")
    return traffic.run_cleaning_report(spark, source, output)


def clean_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver weather table."""
    source = table_path(data_dir, "weather_raw")
    output = scratch_folder(spark, "weather")
    return weather.run_weather_cleaning(spark, source, output)


def weather_resent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weather readings that duplicate an earlier one under a new id."""
    return weather.find_resent_readings(
        repartition_small_scan(load_table(spark, data_dir, "weather_raw"))
    )


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw weather measures to double, replacing invalid values with null."""
    raw_df = load_table(spark, data_dir, "weather_raw").select(
        "weather_id", *WEATHER_MEASURES
    )
    return coerce_to_double(raw_df, WEATHER_MEASURES)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw traffic timestamp as both day-first and month-first."""
    raw_df = load_table(spark, data_dir, "traffic_raw").select(
        "traffic_id", "date_time"
    )
    repaired_df = raw_df.withColumn(
        "repaired", timestamps.repair_timestamp_text("date_time")
    )
    return repaired_df.select(
        *raw_df.columns,
        timestamps.parse_timestamp("repaired", day_first=True).alias("day_first"),
        timestamps.parse_timestamp("repaired", day_first=False).alias("month_first"),
    )


def drop_timezone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse strict ISO traffic timestamps into wall-clock time, UTC offset and UTC time."""
    offset = F.when(F.isnotnull("wall_clock"), timestamps.offset_minutes("trimmed"))
    return (
        load_table(spark, data_dir, "traffic_raw")
        .select("traffic_id", "date_time", trim_text("date_time").alias("trimmed"))
        .withColumn("wall_clock", timestamps.wall_clock("trimmed"))
        .withColumn("offset_minutes", offset)
        .withColumn("utc_time", timestamps.to_utc("wall_clock", "offset_minutes"))
        .drop("trimmed")
    )
