"""Tests for file I/O, CSV uploads, snapshot tables and staging. Edge-case strings are synthetic."""

from datetime import datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainlane.operators.validation import InvalidInputError
from rainlane.plans import ingest
from rainlane.runtime import session_settings, create_local_df
from rainlane.sources import csv_tables, deliveries, files, snapshots, workspace
from rainlane.sources.filesystem import read_report
from rainlane.sources.snapshots import SnapshotTable
from tests.support import (
    assert_same_rows,
    at,
    counted_rows,
    few_large_examples,
    collect_rows,
)

EDGE_CASE_TEXTS = [
    "N/A",
    " a ",
    "\t",
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "#x",
    "霧",
    None,
]


@few_large_examples
@given(
    drawn=st.lists(
        st.tuples(
            st.text('ab ,"\\\n\r\t#é\xa0', min_size=1, max_size=8),
            st.integers(-(2**63), 2**63 - 1),
            st.none() | st.floats(),
            st.datetimes(datetime(1678, 1, 1)),
        ),
        min_size=20,
    )
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, drawn):
    rows = drawn + [
        (text, 1, 0.1 + 0.2, at("2024-03-10 02:30:00.000001"))
        for text in EDGE_CASE_TEXTS
    ]
    df = create_local_df(
        spark, rows, "text string, id bigint, x double, t timestamp_ntz"
    )
    csv_dir = str(tmp_path_factory.mktemp("csv"))
    csv_tables.write_csv(df, csv_dir)
    actual = collect_rows(csv_tables.read_csv(spark, csv_dir, df.schema))
    assert sorted(map(repr, actual)) == sorted(map(repr, collect_rows(df)))


def test_csv_columns_are_matched_by_trimmed_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(" b\t,note, a \n1.5,x,2\n")
    df = files.read_table(spark, str(tmp_path), StructType.fromDDL("a int, b double"))
    assert df.first().asDict() == {"b": 1.5, "note": "x", "a": 2}


def test_csv_files_with_mismatched_headers_raise(spark, tmp_path):
    (tmp_path / "1.csv").write_text("a,b\n1,2\n")
    (tmp_path / "2.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        csv_tables.read_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("step", [1, -1])
def test_csv_column_types_are_independent_of_row_order(spark, tmp_path, step):
    lines = ["7.0,N/A,N/A", "9007199254740993, 2.5 ,x", "NULL,,"][::step]
    (tmp_path / "a.csv").write_text("\n".join(["id,x,note", *lines]))
    df = files.read_table(
        spark, str(tmp_path), StructType.fromDDL("id bigint, x double")
    )
    assert df.dtypes == [("id", "bigint"), ("x", "double"), ("note", "string")]
    assert collect_rows(df)[::step] == [
        (7, None, "N/A"),
        (9007199254740993, 2.5, "x"),
        (None,) * 3,
    ]


def test_malformed_csv_records_are_quarantined_and_counted_or_raise(spark, tmp_path):
    lines = ["a,b", '1,"x,y"', "2", "many,z", "3,x,y", "4,x,", '"5']
    source = tmp_path / "a.csv"
    output_dir = str(tmp_path / "out")
    source.write_text("\n".join(lines))
    schema = StructType.fromDDL("a int")
    valid_df = files.read_table(spark, str(source), schema, output_dir)
    assert_same_rows(valid_df, [(1, "x,y"), (2, None), (None, "z")])
    rejected_df = spark.read.parquet(f"{output_dir}/rejected/source/records").select(
        "reason", "line"
    )
    assert_same_rows(
        rejected_df,
        [("overlong", "3,x,y"), ("overlong", "4,x,"), ("half-quoted", '"5')],
    )
    counts = {"kept_records": 3, "rejected_records": 3, "unreadable_cells": 1}
    assert read_report(spark, f"{output_dir}/rejected/source") == {
        "source": str(source),
        **counts,
    }

    with pytest.raises(InvalidInputError, match="3 broken records and 1 unreadable"):
        files.read_table(spark, str(source), schema)
    with pytest.raises(Exception, match="overlong record"):
        csv_tables.read_csv(spark, str(source)).select("a").collect()


def test_large_csv_file_is_split_into_partitions_unless_multiline(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "n,text\n" + "".join(f'{n},"a,b"\n' for n in range(9000))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        df = csv_tables.read_csv(spark, str(tmp_path))
        assert df.rdd.getNumPartitions() > 5 and df.count() == 9000
        assert (
            csv_tables.read_csv(
                spark, str(tmp_path), multiline=True
            ).rdd.getNumPartitions()
            == 1
        )


def test_overwriting_a_month_preserves_other_partitions(frame, tmp_path):
    def write(days, **options):
        df = frame("t timestamp_ntz", [at(day) for day in days])
        return files.write_by_month(df, str(tmp_path), "t", **options).select("month")

    write(["2024-01-31", "2024-02-01"])
    january_files = set((tmp_path / "month=2024-01").iterdir())
    stored_df = write(["2024-02-02", "2024-02-03"], keep_others=True)
    assert_same_rows(stored_df, [("2024-01",), ("2024-02",), ("2024-02",)])
    assert set((tmp_path / "month=2024-01").iterdir()) == january_files
    assert_same_rows(write(["2024-03-01"]), [("2024-03",)])


LONG_CELL = 'say "hi", ' * 5000
LARGE_FILE = "\r\n b ,a\r\n" + "".join(f"{n},x\r\n" for n in range(9000))
LARGE_FILE += 'last,"' + LONG_CELL.replace('"', '""') + '"'
LARGE_ROWS = [(7, "x", str(n)) for n in range(9000)] + [(7, LONG_CELL, "last")]


def test_large_upload_is_parsed_across_partitions(frame):
    uploads_df = frame("upload_id bigint, content string", [(7, LARGE_FILE)])
    records_df = deliveries.parse_upload_records(
        uploads_df, ["a", "b"], large_file_bytes=1000
    )
    assert records_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_same_rows(records_df.select("upload_id", "a", "b"), LARGE_ROWS)


def test_upload_checks_read_headers_and_records_in_the_same_scan(
    spark, frame, tmp_path
):
    contents = [
        None,
        "",
        " \r\n",
        "city",
        "date_time,city\n2024-01-01 10:00,7\nx,8\n1,2,3",
    ]
    uploads_df = frame("upload_id bigint, content string", enumerate(contents))
    uploads_df = files.write_parquet(uploads_df, str(tmp_path / "uploads"))
    expected_checks = [
        *[(upload_id, False, False, 0, 0, None, False) for upload_id in range(3)],
        (3, False, True, 0, 0, None, False),
        (4, True, True, 2, 1, 1, False),
    ]
    expected_types = [
        (3, 1, "city", 0, "string", "categorical"),
        (4, 1, "date_time", 2, "string", "time"),
        (4, 2, "city", 2, "bigint", "numeric"),
    ]
    for job, expected in (
        (ingest.check_uploads, expected_checks),
        (ingest.infer_upload_types, expected_types),
    ):
        with counted_rows(spark) as row_counts:
            assert_same_rows(job(uploads_df), expected)
        assert 0 < row_counts["read"] <= 2 * len(contents)


def test_file_header_applies_to_all_input_splits(spark, tmp_path):
    (tmp_path / "7.csv").write_bytes(LARGE_FILE.encode("utf-8-sig"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        lines_df = deliveries.read_file_lines(spark.read, str(tmp_path))
        assert lines_df.rdd.getNumPartitions() > 5
        records_df = deliveries.parse_file_records(lines_df, ["a", "b"])
        assert_same_rows(records_df.select("upload_id", "a", "b"), LARGE_ROWS)


class TestSnapshotTable:
    SCHEMA = "k string, n bigint"

    @pytest.fixture
    def table(self, spark, tmp_path):
        schema = StructType.fromDDL(self.SCHEMA)
        return lambda: SnapshotTable(spark, str(tmp_path), schema, F.col("k"))

    def test_commit_appends_overwrites_and_clears_partitions(self, table, frame):
        table().commit(frame(self.SCHEMA, [("a", 1), ("b", 1), ("c", 1)]))
        table().commit(frame(self.SCHEMA, [("a", 2), ("b", 2)]), replacing=["b", "c"])
        assert_same_rows(table().read(), [("a", 1), ("a", 2), ("b", 2)])
        latest_df, older_df = table().read_latest()
        assert_same_rows(latest_df, [("a", 2), ("b", 2)])
        assert_same_rows(older_df, [("a", 1)])

    def test_batch_jobs_read_only_the_current_snapshot(
        self, table, frame, spark, tmp_path
    ):
        for version in (1, 2):
            table().commit(frame(self.SCHEMA, [("a", version)]), replacing=["a"])
        assert_same_rows(files.read_table(spark, str(tmp_path)), [("a", 2)])

    def test_failed_commit_preserves_previous_snapshot(self, table, frame, spark):
        table().commit(frame(self.SCHEMA, [("a", 1)]))
        failing_df = spark.range(9).selectExpr(
            "'a' AS k", "IF(id = 8, raise_error('lost'), id) AS n"
        )
        with pytest.raises(Exception, match="lost"):
            table().commit(failing_df, replacing=["a"])
        assert_same_rows(table().read(), [("a", 1)])

    def test_replayed_batch_is_skipped(self, table, frame):
        for batch_id in (0, 0, 1, 1):
            table().commit(frame(self.SCHEMA, [("a", batch_id)]), batch=batch_id)
        assert_same_rows(table().read(), [("a", 0), ("a", 1)])

    def test_concurrent_writer_is_rejected(self, table, frame):
        first_writer, second_writer = table(), table()
        first_writer.commit(frame(self.SCHEMA, [("a", 1)]))
        with pytest.raises(FileExistsError):
            second_writer.commit(frame(self.SCHEMA, [("a", 2)]))

    def test_writer_removes_only_its_own_expired_directories(
        self, table, frame, tmp_path, monkeypatch
    ):
        clock = SimpleNamespace(monotonic=lambda: 1.0)
        monkeypatch.setattr(snapshots, "time", clock)
        table().commit(frame(self.SCHEMA, [("a", 1)]))
        writer = table()
        writer.commit(frame(self.SCHEMA, [("b", 2)]))
        for version, hours in [(3, 1), (4, 2), (5, 20), (6, 27)]:
            clock.monotonic = partial(float, 3600 * hours)
            writer.commit(frame(self.SCHEMA, [("a", version)]), replacing=["a"])
        retained_versions = sorted(
            int(path.name[:8]) for path in (tmp_path / "data").iterdir()
        )
        assert retained_versions == [1, 2, 4, 5, 6]
        assert_same_rows(table().read(), [("a", 6), ("b", 2)])


def test_stage_writes_to_checkpoint_dir(spark):
    (staged_file,) = workspace.stage(spark.range(3).coalesce(1)).inputFiles()
    assert workspace.get_checkpoint_dir(spark).removeprefix("file:") in staged_file


def fake_session(master, checkpoint_dir):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(
        sparkContext=context, conf={workspace.CHECKPOINT_DIR_CONF_KEY: checkpoint_dir}
    )


def test_checkpoint_dir_is_required_unless_session_is_local():
    assert (
        workspace.get_checkpoint_dir(fake_session("yarn", "hdfs:///scratch"))
        == "hdfs:///scratch"
    )
    assert Path(workspace.get_checkpoint_dir(fake_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(fake_session("yarn", None))
