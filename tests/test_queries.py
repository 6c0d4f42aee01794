"""Tests for every registered query, compared with its DuckDB reference SQL where available."""

import re
from concurrent.futures import Future, ThreadPoolExecutor
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from rainlane.operators.matrices import DegenerateDataError
from rainlane.queries.registry import discover_queries, get_reference_sql
from tests.support import assert_same_rows, explain_plan, collect_rows, run_sql

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]
UNSCALABLE_OPERATORS = re.compile("CartesianProduct|NestedLoopJoin|BatchEvalPython")
CORRELATION_QUERIES = {
    "kmo_adequacy",
    "correlation_eigenvalues",
    "factor_analysis",
    "factor_loadings",
    "factor_scores",
    "factor_stability",
    "top_loadings",
    "risk_by_factor_score",
}


class QueryResult(NamedTuple):
    frame: DataFrame
    rows: list[tuple]


@pytest.fixture(scope="module")
def checked_writes():
    """Check Parquet write plans for unscalable operators, as is done for returned DataFrames."""
    original_parquet = DataFrameWriter.parquet

    def checked_parquet(writer, *args, **kwargs):
        assert not UNSCALABLE_OPERATORS.search(
            writer._df._jdf.queryExecution().sparkPlan().toString()
        )
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_parquet)
        yield


@pytest.fixture(scope="module")
def running(request, spark, checked_writes):
    """Run the selected cases in a thread pool, since one small query leaves most cores idle."""

    def run_query(name, data_dir):
        df = QUERIES[name](spark, data_dir)
        return QueryResult(df, collect_rows(df))

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, case[0], request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def outcome(running, name, tables) -> Future[QueryResult]:
    return running[name, tables]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["tiny_dir", "sample_dir", "awkward_dir"])
def test_query_matches_reference_sql(request, outcome, name, tables):
    columns, expected = run_sql(
        get_reference_sql(QUERIES[name]), request.getfixturevalue(tables)
    )
    df, rows = outcome.result()
    assert expected
    assert df.columns == columns
    assert_same_rows(rows, expected)
    assert not UNSCALABLE_OPERATORS.search(explain_plan(df))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["awkward_dir"])
def test_query_without_reference_sql_handles_edge_case_rows(outcome):
    df, rows = outcome.result()
    assert rows
    assert not UNSCALABLE_OPERATORS.search(explain_plan(df))


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_handles_empty_tables(outcome, name):
    if name in CORRELATION_QUERIES:
        assert isinstance(outcome.exception(), DegenerateDataError)
        return
    df, rows = outcome.result()
    for index, column in enumerate(df.columns):
        if column in ("n_rows", "n_values", "non_null"):
            assert all(row[index] == 0 for row in rows)
