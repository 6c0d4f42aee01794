"""Test that streaming matches batch despite out-of-order input and restarts, on synthetic rows."""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from itertools import batched, count
from pathlib import Path
from threading import Lock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rainlane.queries import streams_sql
from rainlane.sources import snapshots
from rainlane.sources.catalog import TABLE_SCHEMAS, table_path
from rainlane.sources.workspace import get_checkpoint_dir
from rainlane.streaming import ingest, pairing, replay, summaries
from rainlane.streaming.feeds import FileSource, StreamSink
from rainlane.streaming.replay import replay_table, replay_uploads
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    counted_rows,
    explain_plan,
    run_sql,
    stop,
    write_tables,
)

# Job name -> (job, streamed tables, tables its frozen statistics come from, expected-result SQL).
JOBS = {
    "ingest": (
        ingest.stream_csv_ingest,
        ["csv_uploads"],
        [],
        streams_sql.STREAM_INGEST_WEATHER_CSV,
    ),
    "clean": (
        ingest.stream_traffic_cleaning,
        ["traffic_raw"],
        ["traffic_silver"],
        streams_sql.STREAM_CLEAN_TRAFFIC,
    ),
    "merge": (
        pairing.stream_merge,
        ["traffic_silver", "weather_silver"],
        [],
        streams_sql.STREAM_BUILD_GOLD,
    ),
    "risk": (
        pairing.stream_daily_risk,
        ["traffic_silver", "weather_silver"],
        ["merged_readings"],
        streams_sql.STREAM_DAILY_RISK,
    ),
    "hourly": (
        summaries.stream_hourly_traffic,
        ["traffic_silver"],
        [],
        streams_sql.STREAM_HOURLY_TRAFFIC,
    ),
    "episodes": (
        summaries.stream_weather_episodes,
        ["weather_silver"],
        ["merged_readings"],
        streams_sql.STREAM_WEATHER_EPISODES,
    ),
    "updates": (
        summaries.stream_updates,
        ["traffic_updates"],
        [],
        streams_sql.STREAM_APPLY_UPDATES,
    ),
}


def append_batch(source_dir, table, rows) -> FileSource:
    """Append rows to a file source as a single micro-batch."""
    source_dir.mkdir(exist_ok=True)
    if table == "csv_uploads":
        for row in rows:
            if row["kind"] == "weather":
                (source_dir / f"{row['upload_id']}.csv").write_bytes(
                    (row["content"] or "").encode()
                )
    else:
        file_name = f"{len(list(source_dir.iterdir()))}.parquet"
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[table]), source_dir / file_name
        )
    return FileSource(str(source_dir))


def fail_at_commit(monkeypatch, commit_number, after_publish):
    """Inject a failure at the given commit, just before or just after it is published."""
    original_publish = snapshots.publish_json
    call_counter = count(1)
    lock = Lock()

    def failing_publish(*args):
        with lock:
            should_fail = next(call_counter) == commit_number
        if after_publish or not should_fail:
            original_publish(*args)
        if should_fail:
            stop()

    monkeypatch.setattr(snapshots, "publish_json", failing_publish)


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_with_out_of_order_input_and_restarts(
    spark, awkward_dir, empty_dir, tmp_path, monkeypatch, name
):
    job, source_tables, stats_tables, expected_sql = JOBS[name]
    tables = generate_edge_case_tables()
    rng = random.Random(1)
    shuffled = {
        table: rng.sample(tables[table], len(tables[table])) for table in source_tables
    }

    def run(batch_index, history_dir):
        sources = [
            append_batch(tmp_path / table, table, shuffled[table][batch_index::3])
            for table in source_tables
        ]
        stats_paths = [table_path(history_dir, table) for table in stats_tables]
        return job(
            StreamSink(spark, str(tmp_path / "out"), daily=True), *sources, *stats_paths
        )

    for batch_index, history_dir, after_publish in [
        (0, awkward_dir, False),
        (1, empty_dir, True),
    ]:
        expect_failure = pytest.raises(StreamingQueryException, match="Stopped")
        with monkeypatch.context() as patch, expect_failure:
            fail_at_commit(patch, 2 if after_publish else 1, after_publish)
            run(batch_index, history_dir)
    assert_same_rows(run(2, empty_dir), run_sql(expected_sql, awkward_dir)[1])


def generate_daily_rows(table, day, n_rows=48):
    for row_id in range(day * n_rows, (day + 1) * n_rows):
        timestamp = at("2023-01-01") + timedelta(days=day, hours=row_id % 24)
        row = dict.fromkeys(["traffic_id", "weather_id", "delivery_id"], row_id)
        row |= {
            "date_time": timestamp,
            "received_at": timestamp,
            "city": "AB"[row_id // 24 % 2],
        }
        yield (
            {name: str(value) for name, value in row.items()}
            if table == "traffic_raw"
            else row
        )


@pytest.mark.parametrize(
    ("name", "days_per_batch"),
    [("hourly", 1), ("clean", 20), ("merge", 20), ("updates", 20)],
)
def test_batch_io_does_not_grow_with_history(
    spark, empty_dir, tmp_path, name, days_per_batch
):
    job, source_tables, stats_tables, _ = JOBS[name]
    sink = StreamSink(spark, str(tmp_path / "out"), ids_per_partition=48)

    def measure_io(*batches):
        for days in batches:
            for table in source_tables:
                append_batch(
                    tmp_path / table,
                    table,
                    [row for day in days for row in generate_daily_rows(table, day)],
                )
        sources = [
            FileSource(str(tmp_path / table), files_per_batch=1)
            for table in source_tables
        ]
        with counted_rows(spark) as row_counts:
            result_df = job(
                sink,
                *sources,
                *[table_path(empty_dir, table) for table in stats_tables],
            )
        assert result_df.count() == 48 * (batches[-1][-1] + 1)
        return row_counts

    measure_io([0])
    early_io = measure_io([1])
    measure_io(*batched(range(2, 21), days_per_batch))
    late_io = measure_io([21])
    assert (
        0 < late_io["read"] <= 1.5 * early_io["read"]
        and 0 < late_io["written"] <= early_io["written"]
    )


def run_cleaning_batch(spark, tmp_path, history_dir, rows):
    source = append_batch(tmp_path / "feed", "traffic_raw", rows)
    history_path = table_path(history_dir, "traffic_silver")
    return ingest.stream_traffic_cleaning(
        StreamSink(spark, str(tmp_path / "out")), source, history_path
    )


def test_cleaning_skips_stored_rows_with_unrelated_ids(spark, empty_dir, tmp_path):
    def make_readings(ids):
        return [
            {"traffic_id": str(n), "date_time": f"2024-03-10 {n % 24}:30"} for n in ids
        ]

    n_stored = 20_000
    null_id_rows = [{"date_time": "2024-03-10 02:30"}]
    run_cleaning_batch(
        spark, tmp_path, empty_dir, make_readings(range(n_stored)) + null_id_rows
    )
    late_rows = make_readings([0, *range(n_stored, n_stored + 24)]) + null_id_rows
    with counted_rows(spark) as row_counts:
        silver_df = run_cleaning_batch(spark, tmp_path, empty_dir, late_rows)
    assert silver_df.count() == n_stored + 25
    assert row_counts["read"] < n_stored / 4
    assert spark.conf.get("parquet.page.row.count.limit", None) is None


def test_parsed_batch_is_cached_before_concurrent_writes(
    spark, empty_dir, tmp_path, monkeypatch
):
    def get_fully_cached_rdd_ids():
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {
            rdd.id()
            for rdd in storage_info
            if rdd.numCachedPartitions() == rdd.numPartitions()
        }

    def spy_run_together(*args):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        new_cache_counts.append(len(get_fully_cached_rdd_ids() - cached_before))
        return original_run_together(*args)

    original_run_together = ingest.run_together
    cached_before = get_fully_cached_rdd_ids()
    new_cache_counts = []
    monkeypatch.setattr(ingest, "run_together", spy_run_together)
    run_cleaning_batch(
        spark, tmp_path, empty_dir, generate_daily_rows("traffic_raw", 0)
    )
    assert new_cache_counts == [1]


@pytest.mark.parametrize("most_hashes", [0, ingest.BROADCAST_HASHES])
def test_late_duplicates_are_removed_regardless_of_id(
    spark, tmp_path, monkeypatch, most_hashes
):
    monkeypatch.setattr(ingest, "BROADCAST_HASHES", most_hashes)
    ids = [None, "junk", "-7", "0", "11", "55", "99", "9007199254740991"]
    timestamps = [
        "1678-01-01 00:00",
        "2024-03-10 00:00",
        "2024-03-10 02:30",
        "2024-03-10 23:59:59",
    ]
    first_batch = [
        {"traffic_id": n, "date_time": timestamp}
        for n in ids
        for timestamp in timestamps
    ]
    null_id_rows = [row for row in first_batch if row["traffic_id"] is None]
    reused_id_rows = [{**row, "area": "other"} for row in first_batch]
    batches = [
        first_batch,
        [],
        [{"traffic_id": "55", "date_time": "soon"}],
        null_id_rows,
        2 * first_batch + reused_id_rows,
    ]
    data_dir = write_tables(
        tmp_path / "data", traffic_raw=[row for b in batches for row in b]
    )
    for rows in batches:
        silver_df = run_cleaning_batch(spark, tmp_path, data_dir, rows)
    assert_same_rows(silver_df, run_sql(streams_sql.STREAM_CLEAN_TRAFFIC, data_dir)[1])


@pytest.mark.parametrize("name", ["risk", "merge"])
def test_large_batch_is_joined_without_broadcast(spark, tmp_path, monkeypatch, name):
    job, source_tables, stats_tables, expected_sql = JOBS[name]
    original_commit = snapshots.SnapshotTable.commit
    plans = []

    def spy_commit(table, df, *args, **kwargs):
        plans.append(explain_plan(df))
        original_commit(table, df, *args, **kwargs)

    monkeypatch.setattr(snapshots.SnapshotTable, "commit", spy_commit)
    monkeypatch.setattr(pairing, "SMALL_BATCH_ROWS", 0)
    tables = {
        t: [{**row, "rain_mm": 9.0} for row in generate_daily_rows(t, 0)]
        for t in source_tables
    }
    data_dir = write_tables(
        tmp_path / "data", merged_readings=[{"rain_mm": 1.0}], **tables
    )
    for table, split_index in zip(source_tables, (30, 20), strict=True):
        for rows in (tables[table][:split_index], tables[table][split_index:]):
            append_batch(tmp_path / table, table, rows)
    sources = [
        FileSource(str(tmp_path / table), files_per_batch=1) for table in source_tables
    ]
    stats_paths = [table_path(data_dir, table) for table in stats_tables]
    result_df = job(StreamSink(spark, str(tmp_path / "out")), *sources, *stats_paths)
    assert_same_rows(result_df, expected := run_sql(expected_sql, data_dir)[1])
    assert expected and any("Join" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)


def test_ingestion_does_not_leak_rdd_checkpoints(spark, tmp_path):
    def list_checkpoints():
        return set(
            Path(get_checkpoint_dir(spark).removeprefix("file:")).glob("**/rdd-*")
        )

    checkpoints_before = list_checkpoints()
    uploads = [
        {"kind": "weather", "upload_id": n, "content": "city\nA\nB"} for n in (1, 2)
    ]
    source = append_batch(tmp_path / "feed", "csv_uploads", uploads)
    assert (
        ingest.stream_csv_ingest(
            StreamSink(spark, str(tmp_path / "out")), source
        ).count()
        == 4
    )
    assert list_checkpoints() <= checkpoints_before


def test_small_files_are_packed_into_few_partitions(spark, tmp_path, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    original_file_headers = ingest.file_headers
    partition_counts = []

    def spy_file_headers(lines_df, columns):
        partition_counts.append(lines_df.rdd.getNumPartitions())
        return original_file_headers(lines_df, columns)

    monkeypatch.setattr(ingest, "file_headers", spy_file_headers)
    upload_ids = range(100 * cores)
    uploads = [
        {"kind": "weather", "upload_id": n, "content": "city\nA"} for n in upload_ids
    ]
    source = FileSource(
        append_batch(tmp_path / "feed", "csv_uploads", uploads).folder, len(uploads)
    )
    raw_df = ingest.stream_csv_ingest(StreamSink(spark, str(tmp_path / "out")), source)
    assert_same_rows(raw_df.select("upload_id", "city"), [(n, "A") for n in upload_ids])
    assert max(partition_counts) <= cores + 1


def test_replay_writes_one_file_and_no_directory_per_upload(frame):
    contents = {upload_id: f"\ufeffcity\r\nŠ{upload_id}" for upload_id in range(300)}
    source = replay_uploads(frame("upload_id bigint, content string", contents.items()))
    entries = list(Path(source.folder.removeprefix("file:")).rglob("*"))
    assert len(entries) < 1.5 * len(contents) and source.files_per_batch == 100
    written_files = {path.name: path.read_bytes() for path in entries if path.is_file()}
    assert written_files == {
        f"{upload_id}.csv": text.encode() for upload_id, text in contents.items()
    }


@pytest.mark.parametrize("mounted", [True, False])
def test_replay_preserves_uploads_on_any_file_system(
    spark, frame, tmp_path, monkeypatch, mounted
):
    source_dir = tmp_path / "the feed"
    source_dir.mkdir()
    if not mounted:
        mount_conf_key = "fs.viewfs.mounttable.uploads.link./shared"
        spark._jsc.hadoopConfiguration().set(mount_conf_key, tmp_path.as_uri())
        source_dir = "viewfs://uploads/shared/feed"
        (tmp_path / "feed").mkdir()
    monkeypatch.setattr(replay, "scratch_folder", lambda *_: str(source_dir))
    uploads = [
        (-1, "city\nA"),
        (-1, "city\nA"),
        (-1, "x,city\n,B"),
        (2, None),
        (3, "city\nC"),
    ]
    source = replay_uploads(
        frame("upload_id bigint, content string", uploads), batches=1
    )
    raw_df = ingest.stream_csv_ingest(StreamSink(spark, str(tmp_path / "out")), source)
    assert_same_rows(
        raw_df.select("upload_id", "city"), [(-1, "A"), (-1, "A"), (-1, "B"), (3, "C")]
    )


def test_late_reading_merges_episodes_across_month_partitions(spark, tmp_path):
    history_dir = write_tables(tmp_path / "archive", merged_readings=[{"rain_mm": 1.0}])

    def run(readings):
        rows = [
            {"city": "A", "date_time": at(t), "rain_mm": mm}
            for t, mm in readings.items()
        ]
        source = append_batch(tmp_path / "feed", "weather_silver", rows)
        sink = StreamSink(spark, str(tmp_path / "out"), daily=False)
        history_path = table_path(history_dir, "merged_readings")
        return summaries.stream_weather_episodes(sink, source, history_path)

    assert run({"2023-01-31 22:30": 5.0, "2023-02-01 02:30": 9.0}).count() == 2
    expected = [
        ("A", "Heavy rain", at("2023-01-31 22:30"), at("2023-02-01 02:30"), 3, 9.0)
    ]
    assert_same_rows(run({"2023-02-01 00:30": 2.0, "2023-02-01 01:00": 0.0}), expected)


def test_redeliveries_are_deduplicated_and_null_id_updates_are_quarantined(
    spark, tmp_path
):
    timestamps = {"received_at": at("2023-01-02"), "date_time": at("2023-01-01")}
    newer = {**timestamps, "delivery_id": 2, "traffic_id": 7, "area": "new"}
    older = {**timestamps, "delivery_id": 1, "traffic_id": 7, "area": "old"}
    null_id_update = {**timestamps, "delivery_id": 3}
    sink = StreamSink(spark, str(tmp_path / "out"))
    for batch in ([newer, null_id_update], [older, newer, null_id_update]):
        source = append_batch(tmp_path / "feed", "traffic_updates", batch)
        current_df = summaries.stream_updates(sink, source)
    assert_same_rows(current_df.select("area", "versions"), [("new", 2)])
    quarantine_df = sink.table("quarantine", TABLE_SCHEMAS["traffic_updates"]).read()
    assert_same_rows(quarantine_df.select("delivery_id"), [(3,)])


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    sink = StreamSink(spark, str(tmp_path / "out"))
    rows = [{"date_time": at("2023-01-01")}]
    summaries.stream_hourly_traffic(
        sink, append_batch(tmp_path / "feed", "traffic_silver", rows)
    )
    source = append_batch(tmp_path / "feed", "traffic_silver", rows)
    os.utime(tmp_path / "feed/1.parquet", (1e9, 1e9))
    assert summaries.stream_hourly_traffic(sink, source).first().n_rows == 2


def test_job_with_trigger_interval_processes_new_files_until_stopped(spark, tmp_path):
    sink = StreamSink(spark, str(tmp_path / "out"), every="200 milliseconds")
    source = append_batch(
        tmp_path / "feed", "traffic_silver", [{"date_time": at("2023-01-01")}]
    )

    def wait_for_version(version):
        deadline = time.monotonic() + 300
        while sink.table("hourly", summaries.HOURLY_TRAFFIC).version < version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(summaries.stream_hourly_traffic, sink, source)
        try:
            wait_for_version(1)
            os.link(tmp_path / "feed/0.parquet", tmp_path / "feed/1.parquet")
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().first().n_rows == 2


def test_changing_sink_partitioning_raises(spark, tmp_path):
    source = append_batch(tmp_path / "feed", "traffic_silver", [])
    output_dir = str(tmp_path / "out")
    summaries.stream_hourly_traffic(StreamSink(spark, output_dir), source)
    with pytest.raises(ValueError, match="was created with"):
        summaries.stream_hourly_traffic(
            StreamSink(spark, output_dir, daily=False), source
        )


def test_sink_with_missing_checkpoint_raises(spark, tmp_path):
    source = append_batch(
        tmp_path / "feed", "traffic_silver", [{"date_time": at("2023-01-01")}]
    )
    summaries.stream_hourly_traffic(StreamSink(spark, str(tmp_path / "out")), source)
    shutil.copytree(tmp_path / "out/hourly", tmp_path / "copy/hourly")
    with pytest.raises(ValueError, match="lost its progress"):
        summaries.stream_hourly_traffic(
            StreamSink(spark, str(tmp_path / "copy")), source
        )


def test_backfill_runs_in_multiple_batches_and_copies_only_when_needed(
    spark, tiny_dir, tmp_path
):
    schema = TABLE_SCHEMAS["traffic_silver"]
    source = replay_table(spark, table_path(tiny_dir, "traffic_silver"), schema)
    assert replay_table(spark, source.folder, schema) == source
    sink = StreamSink(spark, str(tmp_path), daily=False)
    summaries.stream_hourly_traffic(sink, source)
    assert sink.table("hourly", summaries.HOURLY_TRAFFIC).version == 3
