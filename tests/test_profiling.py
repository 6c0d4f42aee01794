"""Tests for profiling small synthetic tables with non-standard schemas."""

from decimal import Decimal
from math import inf, nan

import pytest

from rainlane.operators import distributions, profiling
from rainlane.plans import profiles
from rainlane.plans.dashboard import run_dashboard, write_charts
from rainlane.sources.filesystem import read_report
from tests.support import assert_same_rows, counted_rows, collect_rows


def test_overview_infers_types_and_roles_from_arbitrary_csv(spark, tmp_path):
    lines = [
        "a.b,value,year,we`ird name,empty",
        *["1,1.5,2024,TRUE,"] * 2,
        " 2,N/A,2025,false,",
    ]
    (tmp_path / "any.csv").write_text("\n".join(lines))
    output_dir = str(tmp_path / "out")
    overview = profiles.run_overview(spark, str(tmp_path / "any.csv"), output_dir)
    expected = [
        ("a.b", 1, "bigint", "numeric", 3, 0, 2, 1),
        ("value", 2, "double", "numeric", 2, 1, 1, 4),
        ("year", 3, "bigint", "time_part", 3, 0, 2, 3),
        ("we`ird name", 4, "boolean", "categorical", 3, 0, 2, 2),
        ("empty", 5, "string", "categorical", 0, 3, 0, 5),
    ]
    assert_same_rows(overview, expected)
    audit = {
        "n_rows": 3,
        "n_columns": 5,
        "null_cells": 4,
        "duplicate_rows": 1,
        "duplicate_ids": 1,
    }
    assert read_report(spark, output_dir) == audit


def test_dashboard_selects_charts_by_column_role(spark, tmp_path):
    header = "traffic_id,date_time,vehicle_count,road.type,value"
    rows = [f"{n},2024-01-0{n} 08:00,{n * 10},main,{n}.5" for n in (1, 2, 8)]
    (tmp_path / "any.csv").write_text("\n".join([header, *rows]))
    paths = run_dashboard(
        spark, str(tmp_path / "any.csv"), str(tmp_path / "out"), bins=10
    )
    tables = {name: spark.read.parquet(path) for name, path in paths.collect()}
    assert len(tables) == 12
    assert_same_rows(tables["value_counts"], [("road.type", "main", 3, 1.0)])
    bin_counts = tables["histograms"].groupBy("column_name").count()
    assert_same_rows(bin_counts, [("vehicle_count", 10), ("value", 10)])
    morning_means = tables["weekday_hours"].select("day_of_week", "h8")
    assert_same_rows(morning_means, [("Monday", 45.0), ("Tuesday", 20.0)])


def test_dashboard_parses_mixed_timestamp_formats_and_reports_failures(spark, tmp_path):
    times = ["2024-03-01T08:00+02:00", "01/03/2024 08AM", "2024-03-01 99:99", "soon"]
    (tmp_path / "any.csv").write_text(
        "\n".join(["date_time,x", *(f"{time},1" for time in times)])
    )
    run_dashboard(spark, str(tmp_path / "any.csv"), str(tmp_path / "out"))
    hourly_df = spark.read.parquet(str(tmp_path / "out/time_rollup")).filter(
        "time_part = 'hour'"
    )
    assert_same_rows(hourly_df.select("part_value", "n_values"), [(8, 2), (0, 1)])
    assert read_report(spark, str(tmp_path / "out"))["rows_without_time"] == 1


@pytest.mark.parametrize(("x", "scans_of_values"), [("id % 50", 1), ("id", 3)])
def test_dashboard_charts_share_scans(spark, tmp_path, x, scans_of_values):
    n_rows = 5_000
    df = spark.range(n_rows).selectExpr(
        f"{x} AS x", "id % 7 / 2 AS y", "id % 3 = 0 AS flag"
    )
    df.write.parquet(str(tmp_path / "table"))
    with counted_rows(spark) as row_counts:
        write_charts(spark.read.parquet(str(tmp_path / "table")), str(tmp_path / "out"))
    # Six fixed scans: three previews, plus one each for category counts, moments and quartiles.
    assert row_counts["read"] // n_rows == 6 + scans_of_values


EDGE_CASE_MEASURES = [
    *[
        (x, 3, None, None, "a")
        for x in (nan, inf, -inf, None, -0.0, 0.0, 1 / 3, 1 / 3, 90.0, 90.0)
    ],
    *[(1 + n * 1e-9, None, nan, Decimal(n) / 4, None) for n in range(9)],
    (-50.0, 3, inf, Decimal(999), ""),
]


@pytest.mark.parametrize(
    "rows", [10 * EDGE_CASE_MEASURES, EDGE_CASE_MEASURES, []], ids=len
)
def test_dashboard_charts_match_standalone_operators(frame, tmp_path, rows):
    df = frame(
        "`x.y` double, count int, value float, price decimal(6,2), kind string", rows
    )
    numeric_columns = df.columns[:-1]
    charts = write_charts(df, str(tmp_path))
    boxes, outliers = distributions.box_plots(df, numeric_columns)
    expected_charts = {
        "numeric_summary": distributions.describe_numeric(df, numeric_columns),
        "histograms": distributions.histograms(df, numeric_columns),
        "density_curves": distributions.density_curves(df, numeric_columns),
        "boxes": boxes,
        "outliers": outliers,
    }
    for name, expected_df in expected_charts.items():
        assert charts[name].dtypes == expected_df.dtypes
        assert_same_rows(charts[name], collect_rows(expected_df))
    kinds = [row[-1] for row in rows]
    expected_counts = [
        ("kind", k, kinds.count(k), kinds.count(k) / len(kinds)) for k in set(kinds)
    ]
    assert_same_rows(charts["value_counts"], expected_counts)


def test_raw_profile_accepts_csv_and_counts_null_tokens_as_missing(spark, tmp_path):
    (tmp_path / "raw.csv").write_text("id,area\n1,N/A\n1,\n2,b\n3,a\n")
    output_dir = str(tmp_path / "out")
    profile = profiles.run_raw_profile(spark, str(tmp_path / "raw.csv"), output_dir)
    expected = [
        ("area", 4, 2, 2, 50.0, 2, "a", 1, 1),
        ("id", 4, 4, 0, 0.0, 3, "1", 2, 2),
    ]
    assert_same_rows(profile, expected)
    assert read_report(spark, output_dir)["duplicate_rows"] == 1


def test_audit_shuffles_all_keys_but_few_full_rows(spark):
    df = spark.range(20_000).selectExpr("id DIV 2 AS key", "string(id) AS text")
    with counted_rows(spark) as row_counts:
        audit = collect_rows(profiling.table_audit(df.union(df.filter("key < 50"))))
    assert audit == [(20_100, 2, 0, 100, 10_100)]
    assert row_counts["shuffled"] < 12_000


@pytest.mark.parametrize("n_buckets", [1, profiling.AUDIT_BUCKETS])
@pytest.mark.parametrize("key", [0, 1])
def test_audit_is_exact_with_edge_cases_and_hash_collisions(
    frame, monkeypatch, key, n_buckets
):
    monkeypatch.setattr(profiling, "AUDIT_BUCKETS", n_buckets)
    rows = [
        *[("zero", 0.0, "a", "b"), ("zero", -0.0, "a", "b")],
        *[("gap", nan, "", "N/A"), ("gap", None, "", "N/A")],
        *[("moved", inf, None, "a"), ("moved", inf, "a", None)],
        *[(None, None, None, None)] * 3,
        *[
            (name, float(n % 150), "a", "A")
            for n in range(200)
            for name in (None, "hot", str(n))
        ],
    ]
    df = frame("`the.id` string, x double, a string, b string", rows).repartition(5)
    normalized = [tuple(None if cell is nan else cell for cell in row) for row in rows]
    n_rows = len(normalized)
    n_keys = len({row[key] for row in normalized})
    n_nulls = sum(row.count(None) for row in normalized)
    expected = (n_rows, 4, n_nulls, n_rows - len(set(normalized)), n_rows - n_keys)
    assert collect_rows(profiling.table_audit(df, df.columns[key])) == [expected]


@pytest.mark.parametrize(
    "cell", ["map(1, 2)", "collate(IF(id = 0, 'a', 'A'), 'UTF8_LCASE')"]
)
def test_audit_handles_empty_tables_and_map_or_collated_columns(spark, cell):
    df = spark.range(2).selectExpr(f"{cell} AS x")
    assert collect_rows(profiling.table_audit(df)) == [(2, 1, 0, 1, 1)]
    assert collect_rows(profiling.table_audit(df.limit(0))) == [(0, 1, 0, 0, 0)]


@pytest.mark.parametrize("copies", [2, 4, 5, 11])
def test_duplicate_rows_returns_all_duplicates_across_chunks(frame, copies):
    df = frame("x string", [None] * copies + ["once"])
    assert_same_rows(
        profiling.duplicate_rows(df, copies_per_task=3), [(None,)] * (copies - 1)
    )


def test_constant_column_has_padded_histogram_range_and_no_density_curve(frame):
    df = frame("flat int, void double", [(3, None), (3, float("nan"))])
    bins = distributions.histograms(df, df.columns, bins=2)
    assert_same_rows(bins, [("flat", 0, 2.5, 3.0, 0), ("flat", 1, 3.0, 3.5, 2)])
    assert distributions.density_curves(df, df.columns).isEmpty()


def test_histogram_bins_include_lower_edge(frame):
    ratios = [count / total for total in range(1, 40) for count in range(1, total + 1)]
    df = frame("g string, x double", [("g", ratio) for ratio in ratios if ratio >= 0.1])
    bins = distributions.grouped_histograms(df, "x", ["g"], 30).orderBy("bin").collect()
    for row in bins[:-1]:
        assert row.n_values == sum(
            row.bin_low <= ratio < row.bin_high for ratio in ratios
        )


def test_box_plot_job_writes_outliers(spark, tmp_path):
    (tmp_path / "x.csv").write_text("x\n-50\n1\n2\n2\n3\n3\n3\n4\n4\n90\n90\n")
    boxes = profiles.run_box_plots(
        spark, str(tmp_path / "x.csv"), str(tmp_path / "out"), ["x"]
    )
    assert_same_rows(boxes, [("x", 2.0, 3.0, 4.0, 1.0, 4.0, 1, 2)])
    outliers = spark.read.parquet(str(tmp_path / "out/outliers"))
    assert_same_rows(outliers, [("x", -50.0, 1), ("x", 90.0, 2)])
