"""Restartable end-to-end pipeline from the raw traffic and weather feeds to risk rates.

Each layer is a directory of tables. Its ``report.json`` is written last, as a commit marker, and
records the layer's inputs: upstream build IDs, or a feed's path and a digest of its files. If the
report is missing or lists different inputs, the layer is rebuilt before anything reads it.
"""

import logging
import uuid
from collections.abc import Callable
from contextlib import suppress
from json import JSONDecodeError

from pyspark.sql import DataFrame, SparkSession

from rainlane.operators.scenarios import scenario_rates
from rainlane.plans.gold import build_gold, write_gold
from rainlane.plans.risk import build_risk_study
from rainlane.plans.traffic import clean_traffic, read_raw_feed
from rainlane.plans.weather import clean_weather
from rainlane.runtime import run_together, repartition_small_scan
from rainlane.schemas import (
    GOLD,
    TRAFFIC_RAW,
    TRAFFIC_SILVER,
    WEATHER_RAW,
    WEATHER_SILVER,
)
from rainlane.sources.files import summarize_files, read_parquet, write_parquet
from rainlane.sources.filesystem import read_report, write_report

log = logging.getLogger(__name__)


def run_raw_to_risk(
    spark: SparkSession, traffic: str, weather: str, output: str
) -> DataFrame:
    """Clean and join the raw feeds and compute risk rates, building only missing or stale layers."""

    def ensure_silver_layer(
        name: str, feed_path: str, build: Callable[[str], None]
    ) -> str:
        return _ensure_layer(
            spark,
            f"{output}/{name}",
            [feed_path, summarize_files(spark, feed_path)],
            build,
        )

    def build_traffic_layer(folder: str) -> None:
        cleaned_df, _ = clean_traffic(
            repartition_small_scan(read_raw_feed(spark, traffic, TRAFFIC_RAW, folder))
        )
        _write_silver(cleaned_df, folder)

    def build_weather_layer(folder: str) -> None:
        cleaned_df, missing_time_df = clean_weather(
            repartition_small_scan(read_raw_feed(spark, weather, WEATHER_RAW, folder))
        )
        write_parquet(missing_time_df, f"{folder}/without_time")
        _write_silver(cleaned_df, folder)

    def build_gold_layer(folder: str) -> dict:
        traffic_df = read_parquet(spark, f"{output}/traffic/silver", TRAFFIC_SILVER)
        weather_df = read_parquet(spark, f"{output}/weather/silver", WEATHER_SILVER)
        merged_df = build_gold(
            traffic_df.filter("city IS NOT NULL"), weather_df.filter("city IS NOT NULL")
        )
        return write_gold(merged_df, f"{folder}/readings")[1]

    def build_risk_layer(folder: str) -> None:
        study = build_risk_study(read_parquet(spark, f"{output}/gold/readings", GOLD))
        write_parquet(scenario_rates(study), f"{folder}/rates")

    silver_build_ids = run_together(
        spark,
        lambda: ensure_silver_layer("traffic", traffic, build_traffic_layer),
        lambda: ensure_silver_layer("weather", weather, build_weather_layer),
    )
    gold_build_id = _ensure_layer(
        spark, f"{output}/gold", silver_build_ids, build_gold_layer
    )
    _ensure_layer(spark, f"{output}/risk", [gold_build_id], build_risk_layer)
    return read_parquet(spark, f"{output}/risk/rates")


def _ensure_layer(
    spark: SparkSession, folder: str, inputs: list, build: Callable[[str], dict | None]
) -> str:
    """Build a layer unless it is already up to date for ``inputs``, and return its build ID."""
    with suppress(FileNotFoundError, JSONDecodeError):
        report = read_report(spark, folder)
        if report["inputs"] == inputs:
            log.info("%s is complete and is kept", folder)
            return report["build"]
        write_report(spark, folder, {"inputs": None})
    build_id = uuid.uuid4().hex
    write_report(
        spark, folder, {**(build(folder) or {}), "inputs": inputs, "build": build_id}
    )
    return build_id


def _write_silver(cleaned_df: DataFrame, folder: str) -> None:
    """Write the silver table, and copy null-city rows to ``without_city`` as gold excludes them."""
    silver_df = write_parquet(cleaned_df, f"{folder}/silver")
    write_parquet(silver_df.filter("city IS NULL"), f"{folder}/without_city")
