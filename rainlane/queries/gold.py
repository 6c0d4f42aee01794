"""Queries that join the silver tables into gold and apply incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.calendar import calendar_columns, round_to_hour, season
from rainlane.functions.timestamps import epoch_seconds
from rainlane.plans import delivered_gold, gold, updates
from rainlane.sources.catalog import load_table, table_path
from rainlane.sources.workspace import scratch_folder

_SILVER_TABLES = ("traffic_silver", "weather_silver")


def build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join traffic and weather on city and nearest hour, and add calendar features."""
    traffic_path, weather_path = (table_path(data_dir, name) for name in _SILVER_TABLES)
    return gold.run_merge(
        spark, traffic_path, weather_path, scratch_folder(spark, "gold")
    )


def merge_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold directly from the uploaded CSV files of both feeds."""
    uploads_path = table_path(data_dir, "csv_uploads")
    output = scratch_folder(spark, "gold")
    return delivered_gold.run_delivered_merge(spark, uploads_path, uploads_path, output)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the hourly join key, weekday, weekend, rush hour and season per traffic reading."""
    traffic_df = load_table(spark, data_dir, "traffic_silver")
    return traffic_df.select("traffic_id", "city", "date_time").withColumns(
        {
            "merge_key": round_to_hour("date_time"),
            **calendar_columns("date_time"),
            "season": season("date_time"),
        }
    )


def merge_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched readings and fan-out of the hourly join for each city."""
    return gold.merge_coverage(
        *(load_table(spark, data_dir, name) for name in _SILVER_TABLES)
    )


def merge_nearest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each traffic reading to the single weather reading nearest in time."""
    return gold.join_nearest_weather(
        *(load_table(spark, data_dir, name) for name in _SILVER_TABLES)
    )


def city_hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and weather metrics by city and hour."""
    traffic_path, weather_path = (table_path(data_dir, name) for name in _SILVER_TABLES)
    return gold.run_city_hours(
        spark, traffic_path, weather_path, scratch_folder(spark, "hours")
    )


def export_gold_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the merged archive partitioned by month and return the manifest."""
    output = scratch_folder(spark, "export")
    return gold.run_monthly_export(
        spark, table_path(data_dir, "merged_readings"), output
    )


def upsert_traffic_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all late and corrected readings into silver traffic and return the table."""
    traffic_path, batch_path = (
        table_path(data_dir, name) for name in ("traffic_silver", "traffic_updates")
    )
    return updates.run_upsert(
        spark, traffic_path, [batch_path], scratch_folder(spark, "upsert")
    )


def refresh_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold after applying updates in two batches, split at the ``received_at`` midpoint."""
    traffic_df, weather_df = (
        load_table(spark, data_dir, name) for name in _SILVER_TABLES
    )
    updates_df = load_table(spark, data_dir, "traffic_updates")
    received_seconds = epoch_seconds("received_at")
    midpoint = updates_df.select(
        (F.min(received_seconds) + F.max(received_seconds)) / 2
    ).first()[0]

    store = updates.GoldStore(spark, scratch_folder(spark, "refresh"))
    store.initialise(traffic_df, weather_df)
    for batch_filter in (received_seconds <= midpoint, received_seconds > midpoint):
        store.refresh(updates_df.filter(batch_filter), weather_df)
    return store.gold.read()
