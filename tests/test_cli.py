"""End-to-end CLI tests, from feed generation to analysis. The inline CSV data is synthetic."""

import inspect
import shlex

import pytest

from rainlane.cli import build_parser, main
from rainlane.schemas import TRAFFIC_RAW
from rainlane.sources.filesystem import read_report
from tests.support import assert_same_rows


def test_command_options_match_job_signatures():
    (subparsers,) = [action for action in build_parser()._actions if action.choices]
    for command in subparsers.choices.values():
        options = {
            action.dest: None for action in command._actions if action.dest != "help"
        }
        inspect.signature(command.get_default("job")).bind("spark", **options)
        assert command.format_help()


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``@`` to the temp directory."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in shlex.split(command)]
    )


def test_pipeline_from_generated_csv_feeds_to_risk_and_factors(
    spark, run, tmp_path, capsys
):
    assert (
        run("generate-traffic --rows 2000 @t")
        == run("generate-weather --rows 2000 @w")
        == 0
    )
    assert run("clean-traffic --legacy --csv @t/feed_csv @t") == 0
    assert run("clean-weather @w/feed_csv @w") == 0
    assert run("merge --legacy-ids @t/silver_csv @w/silver @gold") == 0
    assert read_report(spark, f"{tmp_path}/gold")["rows"] > 300
    assert run("factors @gold/gold_csv @factors --factors 2") == 0
    assert (
        run(
            "bootstrap @gold/gold_csv @risk --scenario Drizzle rain_mm<1 --iterations 9"
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert "factor_2" in stdout and "Drizzle" in stdout
    assert run("merge @t/feed @w/silver @refused") == 1

    assert (
        run("bootstrap @gold/gold_csv @rain --standard 'Heavy rain' --iterations 40")
        == 0
    )
    rates_df, histograms_df = (
        spark.read.parquet(f"{tmp_path}/rain/{name}")
        for name in ("rates", "histograms")
    )
    totals_df = (
        histograms_df.groupBy("scenario", "outcome").sum("iterations").drop("outcome")
    )
    assert_same_rows(totals_df, [("Heavy rain", rates_df.count())] * 2)
    assert run("simulate @gold/gold @hail --run Hail 10 0.5") == 1


def test_record_with_extra_fields_is_excluded_from_silver_and_profile(
    spark, run, tmp_path
):
    lines = [
        ",".join(TRAFFIC_RAW.names),
        "1,2024-01-01 10:00,A,North,200,50.5,0,Low,Dry,900",
        "2,2024-01-01 11:00,A,North, East,210,45,0,Low,Dry,800",
        "3,soon,A,N/A,many,40,0,low,Dry,900",
    ]
    (tmp_path / "raw.csv").write_text("\n".join(lines))
    assert run("clean-traffic @raw.csv @clean") == run("profile @raw.csv @profile") == 0
    silver_df = spark.read.parquet(f"{tmp_path}/clean/silver")
    assert_same_rows(
        silver_df.select("traffic_id", "accident_count"), [(1, 0.0), (3, 0.0)]
    )
    for job in ("clean", "profile"):
        assert (
            read_report(spark, f"{tmp_path}/{job}/rejected/source")["rejected_records"]
            == 1
        )

    def read_section(name, column):
        df = spark.read.parquet(f"{tmp_path}/profile/{name}")
        return df.filter(df.column_name == column).drop("column_name")

    assert_same_rows(read_section("top", "city"), [("A", 2, 100.0)])
    assert_same_rows(
        read_section("spelling", "area"), [("North", 1, 50.0), (None, 1, 50.0)]
    )
    assert_same_rows(
        read_section("digits", "avg_speed_kmh"), [("yes", 1, 50.0), ("no", 1, 50.0)]
    )
    assert_same_rows(read_section("bad_time", "date_time"), [("soon", 1, 50.0)])
    (example,) = read_report(spark, f"{tmp_path}/profile")["unreadable_time_examples"]
    assert example["traffic_id"] == "3"


def test_dashboard_uses_existing_time_part_columns(spark, run, tmp_path):
    lines = [
        "day_of_week,hour,road,vehicle_count",
        "Mon,8,a,10",
        "Mon,8,a,40",
        "Tue,9,N/A,N/A",
    ]
    (tmp_path / "parts.csv").write_text("\n".join(lines))
    assert run("dashboard @parts.csv @out") == 0
    busy_stats = (2, 50.0, 25.0, 25.0)
    empty_stats = (0, 0.0, None, None)
    expected = {
        "nested": [("day_of_week", "Mon", "road", "a", 2, None, None, None)],
        "rollup": [
            ("hour", hour, "vehicle_count", None, *stats)
            for hour, stats in [("8", busy_stats), ("9", empty_stats)]
        ],
        "heatmap": [
            ("day_of_week", "Mon", "hour", "8", *busy_stats),
            ("day_of_week", "Tue", "hour", "9", *empty_stats),
        ],
    }
    for name, rows in expected.items():
        assert_same_rows(spark.read.parquet(f"{tmp_path}/out/{name}"), rows)
    assert list(read_report(spark, f"{tmp_path}/out")["skipped"]) == ["time_rollup"]


def test_query_streaming_and_batch_jobs_can_be_chained(spark, tiny_dir, tmp_path):
    feed_dir = str(tmp_path / "feed")
    output_dir = str(tmp_path / "out")
    assert main(["--show", "0", "query", "dedupe", tiny_dir, "--output", feed_dir]) == 0
    assert (
        main(["stream-hourly", feed_dir, output_dir, "--files", "5", "--monthly"]) == 0
    )
    assert main(["overview", f"{output_dir}/hourly", str(tmp_path / "overview")]) == 0
    assert read_report(spark, str(tmp_path / "overview"))["n_rows"] > 500
