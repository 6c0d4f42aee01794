"""Test the merge job, incremental updates and pipeline restarts. The invalid rows are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rainlane.operators.validation import InvalidInputError
from rainlane.plans import end_to_end, gold
from rainlane.plans.delivered_gold import run_delivered_merge
from rainlane.plans.updates import GoldStore, SilverStore
from rainlane.queries import gold_sql, risk_sql
from rainlane.runtime import session_settings
from rainlane.schemas import GOLD, TRAFFIC_SILVER, TRAFFIC_UPDATES, WEATHER_SILVER
from rainlane.sources.catalog import load_table, table_path
from rainlane.sources.csv_tables import read_csv
from rainlane.sources.files import write_parquet
from rainlane.sources.filesystem import read_report
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    counted_rows,
    collect_rows,
    run_sql,
    stop,
    write_tables,
)


def test_merge_writes_parquet_csv_and_audit_report(spark, tiny_dir, tmp_path):
    sources = [
        table_path(tiny_dir, name) for name in ("traffic_silver", "weather_silver")
    ]
    rows = collect_rows(gold.run_merge(spark, *sources, str(tmp_path)))
    assert_same_rows(read_csv(spark, str(tmp_path / "gold_csv"), GOLD), rows)
    null_count = sum(cell is None for row in rows for cell in row)
    expected_report = {
        "rows": len(rows),
        "null_cells": null_count,
        "columns": GOLD.names,
    }
    assert read_report(spark, str(tmp_path)) == expected_report


def merge_csv(spark, folder, traffic_csv, weather_csv, **options):
    (folder / "t.csv").write_text(traffic_csv)
    (folder / "w.csv").write_text(weather_csv)
    paths = [str(folder / name) for name in ("t.csv", "w.csv", "out")]
    return gold.run_merge(spark, *paths, **options)


def test_merge_trims_headers_and_preserves_wall_clock_time(spark, tmp_path):
    traffic_csv = " date_time , city \n2024-01-03T19:59+05:00,A\n"
    weather_csv = "city,date_time,rain_mm\nA,2024-01-03 20:10:00.5,2\n"
    merged_df = merge_csv(spark, tmp_path, traffic_csv, weather_csv)
    assert_same_rows(
        merged_df, [(at("2024-01-03 19:59"), "A", 2.0, "Wednesday", False, 19, 1)]
    )


@pytest.mark.parametrize(
    ("weather", "fault"),
    [
        ("date_time\n2024-01-01 10:00\n", "weather lacks the column city"),
        (
            "date_time,city\nsoon,A\n,A\n2024,A\n2024-01-01 10:00,A\n",
            "weather has 3 invalid",
        ),
    ],
)
def test_merge_rejects_invalid_input(spark, tmp_path, weather, fault):
    with pytest.raises(InvalidInputError, match=fault):
        merge_csv(spark, tmp_path, "date_time,city\n2024-01-01 10:00,A\n", weather)
    assert not (tmp_path / "out").exists()


def test_merge_accepts_tz_aware_timestamps_but_rejects_dates(frame):
    naive_df = frame(
        "date_time timestamp_ntz, city string", [(at("2024-01-01 00:00"), "A")]
    )

    def cast_date_time(data_type):
        return naive_df.withColumn("date_time", F.col("date_time").cast(data_type))

    assert (
        gold.build_gold(
            naive_df, cast_date_time("timestamp"), "America/New_York"
        ).count()
        == 1
    )
    with pytest.raises(InvalidInputError, match="types of date_time differ"):
        gold.build_gold(naive_df, cast_date_time("date"))


@pytest.mark.parametrize("session_zone", ["UTC", "America/New_York", "Asia/Kolkata"])
def test_tz_aware_merge_is_independent_of_session_time_zone(spark, frame, session_zone):
    naive_df = frame(
        "date_time timestamp_ntz, city string", [(at("2024-03-10 02:10"), "A")]
    )
    tz_aware_df = spark.sql(
        "SELECT TIMESTAMP '2024-03-10 02:20:00.000001Z' AS date_time, 'A' AS city"
    )
    with session_settings(spark, {"spark.sql.session.timeZone": session_zone}):
        merged_df = gold.build_gold(tz_aware_df, naive_df).select("date_time")
        assert_same_rows(merged_df, [(at("2024-03-10 02:20:00.000001"),)])


def test_merge_parses_mixed_ids_null_tokens_and_custom_time_formats(spark, tmp_path):
    traffic_csv = """traffic_id,date_time,city,vehicle_count
7.0,10/03/2024 02:05,A,N/A
9007199254740993,10.03.2024 02h15,A,3"""
    weather_csv = "date_time,city\n2024-3-10 2:00 UTC,A"
    merged_df = merge_csv(
        spark, tmp_path, traffic_csv, weather_csv, time_formats=["dd.MM.yyyy HH'h'mm"]
    )
    expected = [
        (7, at("2024-03-10 02:05"), None),
        (2**53 + 1, at("2024-03-10 02:15"), 3.0),
    ]
    assert (
        sorted(
            collect_rows(merged_df.select("traffic_id", "date_time", "vehicle_count"))
        )
        == expected
    )


def test_delivered_merge_quarantines_invalid_rows_or_fails_in_strict_mode(
    spark, tmp_path
):
    lines = [
        "70e-1,1/2/2025 9AM,A",
        "7.5,2025-02-01T09:10Z,A",
        "3,soon,A",
        "4,2025-02-01 09:00,NA",
        "5,,,",
    ]
    (tmp_path / "t.csv").write_text("\n".join(["traffic_id,date_time,city", *lines]))
    (tmp_path / "w.csv").write_text("city,date_time,rain_mm\nA,2025-02-01 08:45,2")
    (tmp_path / "placeless.csv").write_text("date_time\n2025-02-01 08:45")
    traffic_path, weather_path, output_dir = (
        str(tmp_path / name) for name in ("t.csv", "w.csv", "out")
    )

    with pytest.raises(InvalidInputError, match="traffic has 1 invalid"):
        run_delivered_merge(spark, traffic_path, weather_path, output_dir, strict=True)
    with pytest.raises(InvalidInputError, match="weather lacks the column city"):
        run_delivered_merge(
            spark,
            weather_path,
            str(tmp_path / "placeless.csv"),
            output_dir,
            strict=True,
        )
    merged_df = run_delivered_merge(spark, traffic_path, weather_path, output_dir)
    assert_same_rows(merged_df.select("traffic_id", "rain_mm"), [(7, 2.0), (None, 2.0)])
    quarantine_df = spark.read.parquet(f"{output_dir}/quarantine").filter(
        "file LIKE '%/t.csv'"
    )
    expected = zip(["no_time", "no_city", "overlong"], lines[2:], strict=True)
    assert_same_rows(quarantine_df.select("reason", "line"), expected)
    report = read_report(spark, output_dir)
    assert (
        report["traffic"]["records"],
        report["traffic"]["set_aside"],
        report["rows"],
    ) == (5, 3, 2)


@pytest.fixture
def tables(spark, awkward_dir):
    names = ("traffic_silver", "weather_silver", "traffic_updates")
    return [load_table(spark, awkward_dir, name) for name in names]


def split_out_of_order(updates_df):
    is_newer = F.month("received_at") > 6
    return [updates_df.filter(is_newer), updates_df.filter(~is_newer)]


def test_upsert_is_idempotent_and_independent_of_batch_order(
    spark, tables, awkward_dir, tmp_path
):
    traffic_df, _, updates_df = tables
    _, expected = run_sql(gold_sql.UPSERT_TRAFFIC_UPDATES, awkward_dir)
    for name, batches in [
        ("a", split_out_of_order(updates_df)),
        ("b", split_out_of_order(updates_df)[::-1]),
    ]:
        for batch_df in batches:
            store = SilverStore(spark, str(tmp_path / name))
            store.initialise(traffic_df)
            store.upsert(batch_df)
        assert_same_rows(store.read(), expected)

    versions = store.silver.version, store.quarantine.version
    store.upsert(updates_df)
    assert (store.silver.version, store.quarantine.version) == versions
    null_id_df = updates_df.filter("traffic_id IS NULL").distinct()
    assert_same_rows(store.quarantine.read(), collect_rows(null_id_df))


@pytest.mark.parametrize("stopped_table", ["gold", "versions"])
def test_refresh_recovers_from_mid_batch_failure(
    spark, tables, awkward_dir, tmp_path, stopped_table
):
    traffic_df, weather_df, updates_df = tables
    newer_df, older_df = split_out_of_order(updates_df)
    store = GoldStore(spark, str(tmp_path))
    store.initialise(traffic_df, weather_df)
    getattr(store, stopped_table).commit = stop
    with pytest.raises(Stopped):
        store.refresh(newer_df, weather_df)

    store = GoldStore(spark, str(tmp_path))
    store.initialise(traffic_df, weather_df)
    for batch_df in (newer_df, older_df):
        store.refresh(batch_df, weather_df)
    version = store.gold.version
    store.refresh(updates_df, weather_df)
    assert store.gold.version == version
    assert_same_rows(store.gold.read(), run_sql(gold_sql.REFRESH_GOLD, awkward_dir)[1])


def test_refresh_rewrites_only_changed_month_partitions(spark, tmp_path):
    monthly_rows = [
        {"city": "A", "date_time": at(f"2023-0{n}-01 10:00")} for n in (1, 2, 3)
    ]
    moved_row = {
        **monthly_rows[2],
        "traffic_id": 1,
        "delivery_id": 1,
        "received_at": at("2023-04-01"),
    }
    data_dir = write_tables(
        tmp_path / "in",
        traffic_silver=[
            {**row, "traffic_id": n} for n, row in enumerate(monthly_rows[:2])
        ],
        weather_silver=[{**row, "weather_id": n} for n, row in enumerate(monthly_rows)],
        traffic_updates=[moved_row],
    )
    weather_df = load_table(spark, data_dir, "weather_silver")
    store = GoldStore(spark, str(tmp_path / "out"))
    store.initialise(load_table(spark, data_dir, "traffic_silver"), weather_df)
    january_partition = store.gold.folders["2023-01"]
    store.refresh(load_table(spark, data_dir, "traffic_updates"), weather_df)
    assert store.gold.folders.keys() == {"2023-01", "2023-03"}
    assert store.gold.folders["2023-01"] == january_partition


def test_small_update_reads_and_rewrites_small_fraction_of_store(spark, tmp_path):
    n_rows = 48_000
    time_expr = (
        "TIMESTAMP_NTZ '2000-01-01 00:00:00' + id * INTERVAL 1 HOUR AS date_time"
    )
    hourly_df = spark.range(n_rows).selectExpr(
        "id AS traffic_id", "id AS weather_id", "'A' AS city", time_expr
    )
    traffic_df = hourly_df.to(TRAFFIC_SILVER)
    weather_df = write_parquet(hourly_df.to(WEATHER_SILVER), f"{tmp_path}/w")
    is_corrected = F.col("traffic_id").between(30_000, 30_004)
    update_columns = {
        "area": F.lit("new"),
        "delivery_id": F.col("traffic_id"),
        "received_at": F.col("date_time"),
    }
    updates_df = write_parquet(
        hourly_df.filter(is_corrected).withColumns(update_columns).to(TRAFFIC_UPDATES),
        f"{tmp_path}/u",
    )
    corrected_df = traffic_df.withColumn("area", F.when(is_corrected, "new"))

    silver_store = SilverStore(spark, str(tmp_path))
    gold_store = GoldStore(spark, str(tmp_path))
    silver_store.initialise(traffic_df)
    gold_store.initialise(traffic_df, weather_df)
    recent_weather_df = write_parquet(
        weather_df.filter("weather_id BETWEEN 29900 AND 30100"), f"{tmp_path}/r"
    )
    for apply_updates in (
        lambda: silver_store.upsert(updates_df),
        lambda: gold_store.refresh(updates_df, recent_weather_df),
    ):
        with counted_rows(spark) as row_counts:
            apply_updates()
        assert (
            0 < row_counts["read"] < n_rows / 3
            and 0 < row_counts["written"] < n_rows / 30
        )
    assert_same_rows(silver_store.read().drop("origin"), collect_rows(corrected_df))
    assert (
        gold_store.gold.read()
        .exceptAll(gold.merge_readings(corrected_df, weather_df))
        .isEmpty()
    )
    assert gold_store.gold.read().count() == n_rows


def test_refresh_scans_weather_once_for_updates_far_apart_in_time(spark, tmp_path):
    n_rows = 5_000
    time_expr = (
        "TIMESTAMP_NTZ '2000-01-01 00:40:00' + id * INTERVAL 1 HOUR AS date_time"
    )
    hourly_df = spark.range(n_rows).selectExpr(
        "id AS traffic_id",
        "id AS weather_id",
        "IF(id = 0, NULL, 'A') AS city",
        time_expr,
    )
    first_and_last_df = hourly_df.filter(
        F.col("traffic_id").isin(0, n_rows - 1)
    ).selectExpr("*", "traffic_id AS delivery_id", "date_time AS received_at")
    weather_df = write_parquet(hourly_df.to(WEATHER_SILVER), f"{tmp_path}/w")
    updates_df = write_parquet(first_and_last_df.to(TRAFFIC_UPDATES), f"{tmp_path}/u")
    store = GoldStore(spark, str(tmp_path))
    with counted_rows(spark) as row_counts:
        store.refresh(updates_df, weather_df)
    id_pairs_df = store.gold.read().select("traffic_id", "weather_id")
    assert_same_rows(id_pairs_df, [(0, 0), (n_rows - 1, n_rows - 1)])
    assert n_rows <= row_counts["read"] < 1.1 * n_rows


def test_rerun_detects_new_file_and_skips_unchanged_feed(spark, tiny_dir, tmp_path):
    raw_table = pq.read_table(table_path(tiny_dir, "traffic_raw"))
    feed_dir = tmp_path / "feed"
    paths = [str(feed_dir), table_path(tiny_dir, "weather_raw"), str(tmp_path)]
    feed_dir.mkdir()
    pq.write_table(raw_table[:900], feed_dir / "1.parquet")
    end_to_end.run_raw_to_risk(spark, *paths)
    weather_files = set((tmp_path / "weather").rglob("*.parquet"))
    pq.write_table(raw_table[900:], feed_dir / "2.parquet")
    rerun_df = end_to_end.run_raw_to_risk(spark, *paths)
    assert_same_rows(rerun_df, run_sql(risk_sql.RAW_TO_RISK, tiny_dir)[1])
    assert set((tmp_path / "weather").rglob("*.parquet")) == weather_files


def test_interrupted_run_resumes_from_last_completed_layer(
    spark, tiny_dir, tmp_path, monkeypatch
):
    def run_pipeline():
        feeds = [table_path(tiny_dir, name) for name in ("traffic_raw", "weather_raw")]
        return collect_rows(end_to_end.run_raw_to_risk(spark, *feeds, str(tmp_path)))

    def list_files(layer) -> set[Path]:
        return set((tmp_path / layer).rglob("*.parquet"))

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(
            end_to_end, "write_gold", lambda *args: stop(gold.write_gold(*args))
        )
        run_pipeline()
    for file in list_files("gold"):
        file.write_bytes(b"half written")
    silver_files = list_files("traffic"), list_files("weather")

    _, expected = run_sql(risk_sql.RAW_TO_RISK, tiny_dir)
    assert_same_rows(run_pipeline(), expected)
    assert (list_files("traffic"), list_files("weather")) == silver_files
    for quarantine_dir in (
        "traffic/without_city",
        "weather/without_city",
        "weather/without_time",
    ):
        assert spark.read.parquet(str(tmp_path / quarantine_dir)).count() > 0

    gold_files = list_files("gold")
    (tmp_path / "weather/report.json").unlink()
    assert_same_rows(run_pipeline(), expected)
    assert list_files("traffic") == silver_files[0]
    assert list_files("gold").isdisjoint(gold_files)
