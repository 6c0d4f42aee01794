"""Example-based tests for the cleaning operators and jobs. The dirty rows are synthetic."""

from dataclasses import replace

import pytest

from rainlane.operators import cleaning
from rainlane.operators.statistics import Statistics
from rainlane.operators.validation import InvalidInputError
from rainlane.plans import ingest, traffic, weather
from rainlane.sources.catalog import table_path
from rainlane.sources.csv_tables import read_csv
from tests.support import assert_same_rows, at, collect_rows, write_tables

RAW_CSV = """traffic_id,date_time,city,area,vehicle_count,avg_speed_kmh,accident_count,\
congestion_level,road_condition,visibility_m
1.0,03/04/2024 08AM, Aby ,b,1,10,0,LOW,wET,5
1.0,03/04/2024 08AM, Aby ,b,1,10,0,LOW,wET,5
2,2024-04-05T08:00Z,,a,2,-5,99,Medium,N/A,5
N/A,TBD,Aby,a,3,stopped,0, hi ,dry,5
7,2024-04-07 08:00,Aby,,100,30,0,,dry,5
"""


@pytest.fixture
def raw_csv(tmp_path):
    (tmp_path / "raw.csv").write_text(RAW_CSV)
    return str(tmp_path / "raw.csv")


def test_default_rules(spark, raw_csv, tmp_path):
    silver_df = traffic.run_traffic_cleaning(spark, raw_csv, str(tmp_path / "out"))
    expected = [
        (1, at("2024-04-03 08:00"), "Aby", "b", 1.0, 10.0, 0.0, "Low", "Wet", 5.0),
        (
            2,
            at("2024-04-05 08:00"),
            None,
            "a",
            2.0,
            10.0,
            99.0,
            "Medium",
            "Unknown",
            5.0,
        ),
        (None, at("2024-04-04 08:00"), "Aby", "a", 3.0, 10.0, 0.0, "High", "Dry", 5.0),
        (7, at("2024-04-07 08:00"), "Aby", "a", 9.0, 10.0, 0.0, "Unknown", "Dry", 5.0),
    ]
    assert_same_rows(silver_df, expected)


def test_legacy_rules_preserve_quirks_and_overwrite_previous_output(
    spark, raw_csv, tmp_path
):
    output_dir = str(tmp_path / "out")
    rules = traffic.LEGACY_RULES
    traffic.run_traffic_cleaning(spark, raw_csv, output_dir, csv=True)
    silver_df = traffic.run_traffic_cleaning(
        spark, raw_csv, output_dir, rules, csv=True
    )
    expected = [
        (1.0, at("2024-03-04 08:00"), "London", "Low", "Wet"),
        (2.0, at("2024-04-05 08:00"), "London", "Unknown", "Nan"),
        (1.5, at("2024-03-20 08:00"), "London", "High", "Dry"),
        (7.0, at("2024-04-07 08:00"), "London", "Unknown", "Dry"),
    ]
    columns = ["traffic_id", "date_time", "city", "congestion_level", "road_condition"]
    assert_same_rows(silver_df.select(columns), expected)
    assert_same_rows(
        read_csv(spark, f"{output_dir}/silver_csv", rules.schema),
        collect_rows(silver_df),
    )


def test_drops_rows_without_timestamp_when_fill_times_is_disabled(
    spark, raw_csv, tmp_path
):
    rules = replace(traffic.DEFAULT_RULES, fill_times=False)
    silver_df = traffic.run_traffic_cleaning(
        spark, raw_csv, str(tmp_path / "out"), rules
    )
    assert_same_rows(
        silver_df.select("traffic_id", "area"), [(1, "b"), (2, "a"), (7, "b")]
    )


def test_saved_city_statistics_apply_to_new_rows(spark, frame, raw_csv, tmp_path):
    traffic.run_traffic_cleaning(spark, raw_csv, str(tmp_path / "out"), by_city=True)
    stats = Statistics.load(spark, str(tmp_path / "out/statistics"), ["city"])
    new_df = frame(
        "city string, vehicle_count double",
        [("Aby", None), (None, None), ("New", None)],
    )
    imputed_df = stats.apply(
        new_df, {"vehicle_count": cleaning.fill_with_median("vehicle_count", stats)}
    )
    assert_same_rows(imputed_df, [("Aby", 2.0), (None, 2.0), ("New", None)])


def test_rejects_feed_with_missing_column(spark, tmp_path):
    (tmp_path / "raw.csv").write_text(RAW_CSV.replace("area", "zone"))
    with pytest.raises(InvalidInputError, match="lacks the column area"):
        traffic.run_traffic_cleaning(
            spark, str(tmp_path / "raw.csv"), str(tmp_path / "out")
        )


def test_clipping_and_imputation_operators(frame):
    numeric_df = frame("x double", [1.0, 2.0, 3.0, 4.0, 100.0, None])
    assert [x for (x,) in collect_rows(cleaning.clip_iqr(numeric_df, ["x"]))] == [
        1,
        2,
        3,
        4,
        10,
        None,
    ]
    assert collect_rows(cleaning.impute_median(numeric_df, ["x"]))[-1] == (3,)
    string_df = frame("x string", ["b", "a", "b", "a", None])
    assert collect_rows(cleaning.impute_mode(string_df, ["x"]))[-1] == ("a",)


def test_weather_with_invalid_timestamp_is_quarantined_unmodified(spark, tmp_path):
    reading = {"date_time": "2024-07-01 10:00", "humidity": "150", "rain_mm": " 3"}
    rows = [
        {**reading, "weather_id": 2},
        {**reading, "weather_id": 1, "date_time": "1/7/2024 10AM", "rain_mm": "N/A"},
        {**reading, "weather_id": 3, "date_time": "Invalid Date", "rain_mm": " 90"},
    ]
    source = table_path(write_tables(tmp_path, weather_raw=rows), "weather_raw")
    silver_df = weather.run_weather_cleaning(spark, source, str(tmp_path / "out"))
    actual_df = silver_df.select(
        "weather_id", "season", "humidity", "rain_mm", "temperature_c"
    )
    assert_same_rows(actual_df, [(1, "Summer", 100.0, 3.0, None)])
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
    assert_same_rows(
        quarantine_df.select("date_time", "rain_mm"), [("Invalid Date", " 90")]
    )


def write_uploads_table(folder, content):
    upload = {
        "upload_id": 4,
        "file_name": "monday.csv",
        "kind": "traffic",
        "content": content,
    }
    return table_path(write_tables(folder, csv_uploads=[upload]), "csv_uploads")


def test_ingest_quarantines_records_with_extra_fields_and_is_idempotent(
    spark, tmp_path
):
    source = write_uploads_table(
        tmp_path, ' city ,traffic_id\n"A, ""B""",1\nshort\n"N/A",2\nx,3,extra\n'
    )
    for _ in range(2):
        raw_df = ingest.run_ingest(spark, source, str(tmp_path / "out"))
    expected = [("1", 'A, "B"'), (None, "short"), ("2", None)]
    assert_same_rows(raw_df.select("traffic_id", "city"), expected)
    quarantine_df = spark.read.parquet(str(tmp_path / "out/records/table=quarantine"))
    assert_same_rows(quarantine_df.select("upload_id", "line"), [(4, "x,3,extra")])


def test_ingest_reads_directory_of_files_with_different_headers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/monday.csv").write_text("city,area\nA,North\n")
    (tmp_path / "in/tuesday.csv").write_text("area,note,city\nSouth,,B\n")
    raw_df = ingest.run_ingest(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_same_rows(raw_df.select("city", "area"), [("A", "North"), ("B", "South")])
    assert raw_df.select("upload_id").dropna().distinct().count() == 2


@pytest.mark.parametrize(
    ("content", "fault"),
    [
        ("date_time,City\n", "lacks the column city"),
        ("date_time,city\nTBD,A\n,A\n2024-01-01,\n", "has 2 invalid times"),
    ],
)
def test_strict_upload_check_reports_file_name_and_error(
    spark, tmp_path, content, fault
):
    with pytest.raises(InvalidInputError, match=f"monday.csv .* {fault}"):
        ingest.run_upload_check(
            spark, write_uploads_table(tmp_path, content), str(tmp_path / "out"), True
        )
    assert spark.read.parquet(str(tmp_path / "out/validation")).first().passed is False
