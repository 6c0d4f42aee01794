"""Test helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from io import StringIO
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import Phase, settings
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainlane.sources.catalog import TABLE_SCHEMAS, table_path

# Each Hypothesis example runs a Spark job, so use a few examples with many rows each.
few_large_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def stop(*_arguments, **_options):
    raise Stopped


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_arrow_table(records: Iterable[Mapping], schema: StructType) -> pa.Table:
    """Build an Arrow table from records, filling omitted columns with null."""
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all catalog tables to ``folder`` and return its path; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            table_path(str(folder), name),
        )
    return str(folder)


def read_pandas(data_dir: str, table: str) -> pd.DataFrame:
    """Read a catalog table into pandas, with null and infinite measures as NaN."""
    return pd.read_parquet(table_path(data_dir, table)).replace(
        [math.inf, -math.inf], math.nan
    )


def assert_binomial_count(successes: int, trials: int, probability: float) -> None:
    """Assert that a count is within five binomial standard deviations of its expected value."""
    stddev = math.sqrt(trials * probability * (1 - probability))
    assert (
        abs(successes - trials * probability) <= 5 * stddev
    ), f"{successes} of {trials} at {probability}"


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables in ``data_dir``; return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextmanager
def counted_rows(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield ``read``, ``shuffled`` and ``written`` row counts, populated when the block exits."""
    context = spark.sparkContext._jsc.sc()
    row_counts = {"read": 0, "shuffled": 0, "written": 0}
    first_job_id = context.dagScheduler().numTotalJobs()
    yield row_counts
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    total_jobs = context.dagScheduler().numTotalJobs()
    for stage_id in {
        n
        for job_id in range(first_job_id, total_jobs)
        for n in tracker.getJobInfo(job_id).stageIds
    }:
        # In a long session Spark evicts skipped stages first; they processed no rows.
        if tracker.getStageInfo(stage_id) is None:
            continue
        stage = context.statusStore().lastStageAttempt(stage_id)
        row_counts["read"] += stage.inputRecords()
        row_counts["shuffled"] += stage.shuffleWriteRecords()
        row_counts["written"] += stage.outputRecords()


def assert_same_rows(
    actual: DataFrame | Sequence[tuple], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, comparing doubles to nine significant digits."""
    actual_rows = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual_rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, other in zip(actual_rows, expected_rows, strict=True):
        assert len(row) == len(other) and all(
            map(_cells_equal, row, other)
        ), f"{row} != {other}"


def _sort_key(row: tuple) -> tuple:
    """Build a sort key with floats last and rounded, so floating-point error can't reorder rows."""
    floats = [cell for cell in row if isinstance(cell, float)]
    non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_floats, [
        f"{cell + 0.0:.6e}" if abs(cell) < 1e6 else f"{cell:.1f}" for cell in floats
    ]


def _cells_equal(cell: object, other: object) -> bool:
    if isinstance(cell, float) and isinstance(other, float | int):
        both_nan = math.isnan(cell) and math.isnan(other)
        return both_nan or math.isclose(cell, other, rel_tol=1e-9, abs_tol=1e-12)
    return cell == other
