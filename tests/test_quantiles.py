"""Tests for exact and approximate quantiles against NumPy."""

import numpy as np
import pandas as pd
import pytest

from rainlane.operators.quantiles import exact_quantiles
from rainlane.operators.sketches import quantile_sketches, roll_up_sketches
from rainlane.queries import charts, profiling, risk
from rainlane.sources.catalog import table_path

QUANTILE_PROBABILITIES = {
    "p0": 0,
    "p10": 0.1,
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p99": 0.99,
    "p100": 1,
}


def make_edge_case_columns(size=3000):
    rng = np.random.default_rng(1)
    columns = {
        "smooth": rng.normal(0, 1, size),
        "tied": rng.choice([0.0, -0.0, 0.1, 9.64], size),
        "adjacent": 1 + rng.integers(0, 50, size) * 2.0**-52,
        "ids": 5e9 + rng.permutation(size),
        "extreme": rng.choice([-1, 1], size) * 10.0 ** rng.uniform(-25, 35, size),
        "mostly_gaps": np.where(rng.random(size) < 0.9, np.nan, rng.normal(size=size)),
        "infinite": rng.choice([np.inf, -np.inf, 1.5, 2.5], size),
    }
    return pd.DataFrame(columns).assign(group=rng.choice(["a", "a", "b", None], size))


def expected_quantiles(values, median_filled=False):
    finite = values[np.isfinite(values)]
    if median_filled:
        finite = values.where(np.isfinite(values), np.quantile(finite, 0.5))
    return list(np.quantile(finite, list(QUANTILE_PROBABILITIES.values())))


@pytest.mark.parametrize("median_filled", [False, True])
@pytest.mark.parametrize("by", [[], ["group"]])
def test_exact_quantiles_match_numpy_exactly(spark, by, median_filled):
    pdf = make_edge_case_columns()
    columns = list(pdf.columns[:-1])
    df = spark.createDataFrame(pdf).repartition(3)
    rows = exact_quantiles(
        df, columns, QUANTILE_PROBABILITIES, by, median_filled
    ).collect()
    assert len(rows) == len(columns) * (3 if by else 1)
    for row in rows:
        group_pdf = pdf[pdf.group.fillna("") == (row.group or "")] if by else pdf
        values = group_pdf[row.column_name]
        assert [row[name] for name in QUANTILE_PROBABILITIES] == expected_quantiles(
            values, median_filled
        )
        assert row.n_values == np.isfinite(values).sum() == len(values) - row.n_missing


def test_median_imputed_quantiles_match_numpy_for_small_groups(frame):
    cases = [(n_values, n_nulls) for n_values in range(1, 7) for n_nulls in range(7)]
    groups = {
        case: [3.0**i for i in range(case[0])] + [None] * case[1] for case in cases
    }
    df = frame(
        "a int, b int, x double", [(*case, x) for case in cases for x in groups[case]]
    )
    for row in exact_quantiles(
        df, ["x"], QUANTILE_PROBABILITIES, ["a", "b"], median_filled=True
    ).collect():
        values = pd.Series(groups[row.a, row.b], dtype=float)
        assert [row[name] for name in QUANTILE_PROBABILITIES] == expected_quantiles(
            values, median_filled=True
        )


@pytest.mark.parametrize("values", [[], [None, float("nan")]])
def test_empty_or_all_missing_column_has_null_quantiles(frame, values):
    (row,) = exact_quantiles(
        frame("x double", values), ["x"], {"median": 0.5}
    ).collect()
    assert (row.n_values, row.n_missing, row.median) == (0, len(values), None)


def test_rejects_out_of_range_probabilities(frame):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(frame("x double", [1.0]), ["x"], {"p90": 90})


def assert_rank_within(values, estimate, quantile, rank_error):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
class TestEstimates:
    @pytest.fixture
    def data_dir(self, request, tables):
        return request.getfixturevalue(tables)

    def test_thresholds(self, spark, data_dir):
        readings = pd.read_parquet(table_path(data_dir, "merged_readings"))
        rows = risk.approx_thresholds(spark, data_dir).collect()
        assert len(rows) == 7
        for row in rows:
            values = readings[row.column_name].loc[np.isfinite]
            assert row.n_values == len(values)
            assert_rank_within(values, row.threshold, row.quantile, 0.001)

    def test_speed_quantiles_at_every_rollup_level(self, spark, data_dir):
        readings = pd.read_parquet(table_path(data_dir, "merged_readings"))
        groups = {}
        for row in readings[np.isfinite(readings.avg_speed_kmh)].itertuples():
            month = f"{row.date_time:%Y-%m}"
            levels = (
                ("city_month", row.city, month),
                ("city", row.city, None),
                ("all", None, None),
            )
            for key in levels:
                groups.setdefault(key, []).append(row.avg_speed_kmh)
        rows = charts.approx_speed_quantiles(spark, data_dir).collect()
        assert {row[:3]: row.n_values for row in rows} == {
            k: len(v) for k, v in groups.items()
        }
        for row in rows:
            for estimate, quantile in [(row.p10, 0.1), (row.p50, 0.5), (row.p90, 0.9)]:
                assert_rank_within(np.array(groups[row[:3]]), estimate, quantile, 0.02)

    def test_distinct_counts(self, spark, data_dir):
        rows = profiling.approx_distinct_counts(spark, data_dir).collect()
        assert len(rows) == 21
        for row in rows:
            values = pd.read_parquet(table_path(data_dir, row.table_name))[
                row.column_name
            ]
            assert row.non_null == values.count()
            assert (
                abs(row.approx_distinct - values.nunique()) <= 0.05 * values.nunique()
            )


def test_sketch_is_compact_and_accurate_for_large_group(spark):
    sketches = quantile_sketches(
        spark.range(1_000_000).selectExpr("'a' AS g", "id"), "id", ["g"]
    )
    assert len(sketches.first().sketch) < 30_000
    for row in roll_up_sketches(sketches, ["g"], {"median": 0.5}).collect():
        assert row.median == pytest.approx(500_000, abs=10_000)


@pytest.mark.parametrize("median_filled", [False, True])
def test_large_table_path_matches_small_table_path(spark, monkeypatch, median_filled):
    df = spark.range(20_000).selectExpr(
        "tan(id) AS wide",
        "IF(id % 3 = 0, NULL, 1e9 + sin(id)) AS narrow",
        "id % 2 AS tied",
        "double(NULL) AS void",
    )
    probabilities = {"least": 0, "p10": 0.1, "median": 0.5, "p75": 0.75, "most": 1}

    def compute_quantiles():
        return exact_quantiles(
            df, df.columns, probabilities, median_filled=median_filled
        ).collect()

    small_table_result = compute_quantiles()
    monkeypatch.setattr("rainlane.operators.quantiles.SMALL_TABLE_BYTES", 0)
    assert compute_quantiles() == small_table_result
    assert list(small_table_result[0][3:]) == pytest.approx(
        np.quantile(np.tan(range(20_000)), [*probabilities.values()])
    )
