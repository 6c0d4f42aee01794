"""Queries that backfill a streaming job from stored tables and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from rainlane.runtime import run_together
from rainlane.sources.catalog import TABLE_SCHEMAS, load_table, table_path
from rainlane.sources.workspace import scratch_folder
from rainlane.streaming import ingest, pairing, summaries
from rainlane.streaming.feeds import FileSource, StreamSink
from rainlane.streaming.replay import replay_table, replay_uploads


def stream_ingest_weather_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weather uploads as CSV files and return the ingested raw table."""
    source = replay_uploads(
        load_table(spark, data_dir, "csv_uploads").filter("kind = 'weather'")
    )
    return ingest.stream_csv_ingest(_create_target(spark), source, "weather")


def stream_clean_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the raw traffic stream using statistics from historical silver data."""
    source = _replay_feed(spark, data_dir, "traffic_raw")
    history_path = table_path(data_dir, "traffic_silver")
    return ingest.stream_traffic_cleaning(_create_target(spark), source, history_path)


def stream_build_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table by joining the silver traffic and weather streams."""
    return pairing.stream_merge(
        _create_target(spark), *_replay_silver_feeds(spark, data_dir)
    )


def stream_daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily scenario rates from both silver streams, using thresholds from the archive."""
    archive_path = table_path(data_dir, "merged_readings")
    return pairing.stream_daily_risk(
        _create_target(spark), *_replay_silver_feeds(spark, data_dir), archive_path
    )


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the traffic stream into hourly totals per city and area."""
    return summaries.stream_hourly_traffic(
        _create_target(spark), _replay_feed(spark, data_dir, "traffic_silver")
    )


def stream_weather_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extreme weather episodes per city, with their start time, end time and peak value."""
    source = _replay_feed(spark, data_dir, "weather_silver")
    archive_path = table_path(data_dir, "merged_readings")
    return summaries.stream_weather_episodes(
        _create_target(spark), source, archive_path
    )


def stream_apply_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the traffic update stream and return the latest version of each reading."""
    return summaries.stream_updates(
        _create_target(spark), _replay_feed(spark, data_dir, "traffic_updates")
    )


def _create_target(spark: SparkSession) -> StreamSink:
    """Create a temporary sink, partitioned by month because backfill batches span several months."""
    return StreamSink(spark, scratch_folder(spark, "stream"), daily=False)


def _replay_feed(spark: SparkSession, data_dir: str, table_name: str) -> FileSource:
    return replay_table(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def _replay_silver_feeds(spark: SparkSession, data_dir: str) -> list[FileSource]:
    return run_together(
        spark,
        lambda: _replay_feed(spark, data_dir, "traffic_silver"),
        lambda: _replay_feed(spark, data_dir, "weather_silver"),
    )
