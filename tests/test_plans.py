"""Tests that physical plans scale to large inputs."""

import re

import pytest

from rainlane.queries.registry import discover_queries
from rainlane.runtime import session_settings, repartition_small_scan
from tests.support import explain_plan

QUERIES = discover_queries()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", explain_plan(df), re.MULTILINE)


@pytest.mark.parametrize(
    "name",
    [
        "parse_timestamps",
        "coerce_numeric",
        "drop_timezone",
        "calendar_features",
        "scenario_flags",
        "scenario_rows",
        "standardize_measures",
        "factor_scores",
        "clip_iqr",
        "inject_nulls",
        "inject_outliers",
        "inject_duplicates",
        "mix_timestamp_formats",
    ],
)
def test_row_level_queries_scan_once_without_shuffle_or_python_udfs(
    spark, tiny_dir, name
):
    operators = get_plan_operators(QUERIES[name](spark, tiny_dir))
    assert operators.count("Scan") == 1
    assert set(operators) <= {"Scan", "ColumnarToRow", "Project", "Filter", "Generate"}


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("weekday_hour_pivot", {"date_time", "vehicle_count"}),
        ("merge_coverage", {"date_time", "city"}),
        ("distinct_values", {"city", "area", "congestion_level", "road_condition"}),
    ],
)
def test_scans_prune_unused_columns(spark, tiny_dir, name, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", explain_plan(QUERIES[name](spark, tiny_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize("name", ["top_values", "accident_hotspots"])
def test_top_n_queries_apply_partial_limit_before_shuffle(spark, tiny_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", explain_plan(QUERIES[name](spark, tiny_dir))
    )


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_small_scan(df) is df


def test_overlapping_session_settings_restore_original_config(spark):
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    first = session_settings(spark, {config_key: "3"})
    second = session_settings(spark, {config_key: "3"})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(config_key) == "3"
    assert spark.conf.get(config_key) == original_value
