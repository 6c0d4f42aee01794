"""Test queries on small synthetic inputs against hand-calculated results."""

import math

import pytest

from rainlane.queries.registry import discover_queries
from tests.support import assert_same_rows, at, write_tables

NOON = at("2023-01-02 12:00")

# Rain of 0 to 20 mm. The two wettest readings, and three of the other nineteen, have accidents.
RAIN_READINGS = [
    {
        "date_time": NOON,
        "city": "A",
        "area": "NS"[mm % 2],
        "rain_mm": mm,
        "accident_count": accidents,
    }
    for mm in range(21)
    for accidents in [int(mm in (0, 1, 2, 19, 20))]
]


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def test_upload_schema(query):
    upload = {
        "upload_id": 1,
        "content": "weather_id,hour,x,ok,note\n1,8,2,true,a\n2,N/A,.5,FALSE,3",
    }
    expected = [
        (1, 1, "weather_id", 2, "bigint", "id"),
        (1, 2, "hour", 1, "bigint", "time_part"),
        (1, 3, "x", 2, "double", "numeric"),
        (1, 4, "ok", 2, "boolean", "categorical"),
        (1, 5, "note", 2, "string", "categorical"),
    ]
    assert_same_rows(query("infer_upload_schema", csv_uploads=[upload]), expected)


def test_cleaning_report(query):
    speeds = [
        {"avg_speed_kmh": text}
        for text in ["10", "20", "30", "40", "255", "-5", "fast"]
    ]
    report_df = query("cleaning_report", traffic_raw=speeds).filter(
        "column_name = 'avg_speed_kmh'"
    )
    assert_same_rows(report_df, [("avg_speed_kmh", 1, 1, 30.0, -5.0, 65.0, 0, 1)])


def test_drop_timezone(query):
    raw_rows = [
        {"date_time": text} for text in ["2024-01-01T00:30+01:00", "01/01/2024 00:30"]
    ]
    result_df = query("drop_timezone", traffic_raw=raw_rows).drop(
        "traffic_id", "date_time"
    )
    assert_same_rows(
        result_df, [(at("2024-01-01 00:30"), 60, at("2023-12-31 23:30")), (None,) * 3]
    )


def test_join_inputs_with_unparseable_timestamps_fail_validation(query):
    raw_rows = [
        {"date_time": text}
        for text in ["2024-01-01 10:00", "1/2/2024 9PM", "soon", None]
    ]
    result_df = query(
        "validate_join_inputs",
        traffic_raw=raw_rows,
        traffic_silver=[{"date_time": NOON}],
    )
    expected = [
        ("traffic_raw", "string", 4, 2, False),
        ("traffic_silver", "timestamp_ntz", 1, 0, True),
    ]
    assert_same_rows(result_df.filter("n_rows > 0"), expected)


def test_dedupe_keeps_smallest_id_among_duplicates(query):
    rows = [
        {"traffic_id": n, "area": area}
        for n, area in [(5, "a"), (3, "a"), (None, "a"), (4, "b")]
    ]
    result_df = query("dedupe", traffic_silver=rows).select("traffic_id", "area")
    assert_same_rows(result_df, [(3, "a"), (4, "b")])


def test_city_hour_summary_does_not_double_count_readings(query):
    join_keys = {"city": "A", "date_time": NOON}
    traffic = [{**join_keys, "vehicle_count": n, "avg_speed_kmh": n} for n in (10, 30)]
    weather = [
        {**join_keys, "rain_mm": n, "wind_speed_kmh": n, "visibility_m": n}
        for n in (1, 2, 6)
    ]
    result_df = query(
        "city_hour_summary", traffic_silver=traffic, weather_silver=weather
    )
    assert_same_rows(result_df, [("A", NOON, 2, 3, 40.0, None, 20.0, 3.0, 6.0, 1.0)])


def test_duplicate_keys(query):
    rows = [
        {"traffic_id": key, "area": area}
        for key, area in zip("111223", "aaaabc", strict=True)
    ]
    result_df = query("duplicate_keys", traffic_raw=rows)
    assert_same_rows(result_df, [("1", 2, 1, False), ("2", 1, 2, True)])


def test_invalid_timestamp_report(query):
    timestamps = {
        "1": "2024-01-01 10:00",
        "3": "2024-02-30 10:00",
        "2": "soon",
        "4": "2024-00-00",
    }
    rows = [{"traffic_id": key, "date_time": text} for key, text in timestamps.items()]
    result_df = query("invalid_timestamp_report", traffic_raw=rows)
    assert_same_rows(
        result_df, [(1, "2", "soon", 2, 50.0), (2, "3", timestamps["3"], 2, 50.0)]
    )


def test_relative_risk(query):
    result_df = query("scenario_relative_risk", merged_readings=RAIN_READINGS)
    ci_factor = math.exp(1.96 * math.sqrt(1 / 3 - 1 / 19))
    expected = (
        "Heavy rain",
        "accident",
        2,
        2,
        19,
        3,
        19 / 3,
        19 / 3 / ci_factor,
        19 / 3 * ci_factor,
    )
    assert_same_rows(result_df.filter("hits_in > 0"), [expected])


def test_threshold_sensitivity(query):
    result_df = query("threshold_sensitivity", merged_readings=RAIN_READINGS).filter(
        "n_rows > 0"
    )
    expected = [
        (1, 19.8, 1, 1.0),
        (2, 19.6, 1, 1.0),
        (5, 19.0, 1, 1.0),
        (10, 18.0, 2, 1.0),
    ]
    metrics_df = result_df.select("tail_pct", "threshold", "n_rows", "accident_rate")
    assert_same_rows(metrics_df, [*expected, (20, 16.0, 4, 0.5)])


def test_threshold_drift(query):
    weather = [{"date_time": NOON, "rain_mm": mm} for mm in range(15, 26)]
    silver_tables = {"traffic_silver": [{"date_time": NOON}], "weather_silver": weather}
    result_df = query(
        "threshold_drift", merged_readings=RAIN_READINGS, **silver_tables
    ).dropna()
    assert_same_rows(result_df, [("Heavy rain", 18.0, 24.0, 7 / 11)])


def test_accident_hotspots(query):
    expected = [("Heavy rain", "A", 1, "N", 1, 1), ("Heavy rain", "A", 2, "S", 1, 1)]
    assert_same_rows(
        query("accident_hotspots", merged_readings=RAIN_READINGS), expected
    )


def test_speed_change_by_weather(query):
    speeds = [("A", "Rain", 20), ("A", "Clear", 60), ("B", "Clear", 100)]
    rows = [
        {
            "date_time": NOON,
            "city": city,
            "weather_condition": condition,
            "avg_speed_kmh": speed,
        }
        for city, condition, speed in speeds
    ]
    expected = [
        ("Rain", None, 1, 20.0, 40.0, 0.5),
        ("Clear", None, 2, 80.0, 70.0, 8 / 7),
    ]
    assert_same_rows(query("speed_change_by_weather", merged_readings=rows), expected)


def test_sensor_health(query):
    rows = [
        {"city": "A", "wind_speed_kmh": 7, "rain_mm": n, "humidity": math.nan}
        for n in range(30)
    ]
    status_by_column = dict(
        query("sensor_health", merged_readings=rows)
        .select("column_name", "status")
        .collect()
    )
    assert [
        status_by_column[column] for column in ("wind_speed_kmh", "rain_mm", "humidity")
    ] == ["stuck", "ok", "absent"]
