"""Tests for scenarios and bootstraps against analytical results and naive row resampling."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rainlane.operators import bootstrap
from rainlane.operators.scenarios import Percentiles, Study, scenario_rates
from rainlane.plans import risk
from rainlane.queries import risk as queries
from rainlane.queries import risk_sql
from rainlane.sources.catalog import load_table, table_path
from rainlane.sources.csv_tables import read_csv
from rainlane.sources.filesystem import read_report
from tests.support import assert_same_rows, assert_binomial_count, collect_rows, run_sql


def reference_flagged_rows(data_dir, group="'all'") -> pd.DataFrame:
    """Return one row per reading and scenario, with flags computed by DuckDB."""
    sql = f"""WITH {risk_sql.scenario_ctes(group=group)}
        SELECT coalesce(city, '(null)') AS city, date_time::DATE AS day, scenario, met,
            met AND accident AS accident, met AND congestion AS congestion FROM tested"""
    columns, rows = run_sql(sql, data_dir)
    return pd.DataFrame(rows, columns=columns)


@pytest.fixture(scope="module")
def flags(sample_dir):
    return reference_flagged_rows(sample_dir)


@pytest.fixture(scope="module")
def rates(spark, sample_dir):
    return queries.bootstrap_rates(spark, sample_dir).toPandas()


def make_range_study(spark, n_rows, n_partitions=1):
    row_id = F.col("id")
    return Study(
        spark.range(n_rows, numPartitions=n_partitions).withColumn(
            "block", row_id % 50
        ),
        {
            "all": F.lit(True),
            "small": row_id < n_rows / 5,
            "large": row_id >= n_rows / 5,
        },
        {"third": row_id % 3 == 0},
    )


def test_bootstrap_matches_naive_row_resampling(flags, rates):
    rng = np.random.default_rng(0)
    for scenario, rows in flags.groupby("scenario"):
        actual = rates[rates.scenario == scenario]
        sample_size = len(rows) // 10
        assert sorted(actual.iteration) == list(range(1, 2001))
        indices = rng.integers(len(rows), size=(2000, sample_size))
        matched = rows.met.to_numpy()[indices].sum(axis=1)
        assert_binomial_count(actual.matched.sum(), 2000 * sample_size, rows.met.mean())
        assert actual.matched.std() == pytest.approx(matched.std(), rel=0.1)
        for outcome in risk.OUTCOMES:
            rate = actual[f"{outcome}_rate"]
            assert_binomial_count(
                (rate * actual.matched).sum(), 2000 * sample_size, rows[outcome].mean()
            )
            reference_rate = rows[outcome].to_numpy()[indices].sum(axis=1) / matched
            assert rate.std() == pytest.approx(reference_rate.std(), rel=0.1)


def test_summary_and_histogram_use_same_resamples(spark, sample_dir, flags, rates):
    summary = queries.bootstrap_risk(spark, sample_dir).collect()
    assert len(summary) == 14
    for row in summary:
        rate = rates[rates.scenario == row.scenario][f"{row.outcome}_rate"]
        table_rate = flags[(flags.scenario == row.scenario) & flags.met][
            row.outcome
        ].mean()
        assert row[2:] == pytest.approx(
            (table_rate, 2000, rate.mean(), rate.max(), rate.std(ddof=0))
        )

    bins = queries.bootstrap_histogram(spark, sample_dir).toPandas().sort_values("bin")
    for scenario, rate in rates.groupby("scenario").congestion_rate:
        actual = bins[bins.scenario == scenario]
        edges = [*actual.bin_low, actual.bin_high.iloc[-1]]
        assert edges == pytest.approx(np.histogram_bin_edges(rate, 30))
        assert list(actual.iterations) == list(np.histogram(rate, edges)[0])


def test_scenarios_share_resamples_of_exact_size(spark):
    resamples = bootstrap.resample_rows(make_range_study(spark, 100), 300, 0.29).where(
        "iteration > 0"
    )
    counts = resamples.toPandas().pivot(
        index="iteration", columns="scenario", values="n_rows"
    )
    assert len(counts) == 300
    assert (
        set(counts["all"])
        == set(counts.small.fillna(0) + counts.large)
        == {int(0.29 * 100)}
    )


def test_iterations_without_matching_rows_are_skipped(spark):
    resamples = bootstrap.resample_rows(make_range_study(spark, 5), 1000, 0.1)
    n_valid = {
        row.scenario: row.kept
        for row in bootstrap.summarise_rates(resamples, ["third"]).collect()
    }
    assert n_valid["all"] == n_valid["small"] + n_valid["large"] == 1000
    assert_binomial_count(n_valid["small"], 1000, 0.2)


@pytest.mark.parametrize(
    "resample",
    [
        lambda study, seed: bootstrap.resample_rows(study, 20, 0.5, seed, by=["block"]),
        lambda study, seed: bootstrap.resample_blocks(study, ["block"], 20, seed, 8),
    ],
)
def test_resamples_depend_on_seed_but_not_partitioning(spark, resample):
    def collect_resamples(n_partitions, seed):
        return sorted(
            collect_rows(resample(make_range_study(spark, 1000, n_partitions), seed))
        )

    assert (
        collect_resamples(1, 42) == collect_resamples(7, 42) != collect_resamples(7, 43)
    )


def test_sharded_block_bootstrap_preserves_block_count(spark):
    study = make_range_study(spark, 1000)
    resamples = bootstrap.resample_blocks(study, ["block"], 100, blocks_per_shard=8)
    assert_same_rows(
        resamples.where("scenario = 'all'").select("blocks", "n_rows"),
        [(50, 1000)] * 101,
    )


@pytest.mark.parametrize("by", [[], ["half"]])
def test_many_scenarios_share_resamples_across_shards(spark, by):
    row_id = F.col("id")
    scenarios = {str(n): row_id % 70 == n for n in range(70)}
    study = Study(
        spark.range(1400).withColumn("half", row_id < 700),
        scenarios,
        {"odd": row_id % 3 > 0},
    )
    resamples = bootstrap.resample_rows(
        study, 300, 0.5, by=by, patterns_per_shard=30
    ).toPandas()
    observed = resamples[resamples.iteration == 0]
    resamples = resamples[resamples.iteration > 0]
    assert list(observed.groupby("scenario").n_rows.sum()) == [20] * 70
    assert list(resamples.groupby("iteration").n_rows.sum()) == [700] * 300
    for n_matched in resamples.groupby("scenario").n_rows.sum():
        assert_binomial_count(n_matched, 300 * 700, 1 / 70)


def test_bootstraps_all_scenario_pairs_in_one_job(spark, tiny_dir, tmp_path):
    source = table_path(tiny_dir, "merged_readings")
    summary = risk.run_bootstrap(
        spark, source, str(tmp_path), risk.scenario_pairs, 50, 1.0
    )
    unmet = read_report(spark, str(tmp_path))["unmet_scenarios"]
    assert summary.count() == 2 * (20 - len(unmet)) > 30


def test_simulation_runs_are_consistent_and_independent(
    spark, sample_dir, flags, tmp_path
):
    def simulate(*runs):
        source = table_path(sample_dir, "merged_readings")
        return (
            risk.run_simulation(spark, source, str(tmp_path), runs)
            .toPandas()
            .sort_values("bin")
        )

    wind_run = risk.SimulationRun("Strong winds", 700, 0.25)
    rain_run = risk.SimulationRun("Heavy rain", 300, 0.05)
    standalone = simulate(wind_run)
    combined = simulate(rain_run, wind_run)
    rates = pd.read_parquet(tmp_path / "rates")
    assert len(combined) == 2 * 2 * 30
    assert_same_rows(
        combined[combined.scenario == wind_run.scenario].values.tolist(),
        standalone.values.tolist(),
    )
    for (scenario, outcome), bins in combined.groupby(["scenario", "outcome"]):
        run = wind_run if scenario == wind_run.scenario else rain_run
        rate = rates[rates.scenario == scenario]
        observed = flags[(flags.scenario == scenario) & flags.met][outcome]
        rate = rate[f"{outcome}_rate"]
        first_bin = bins.iloc[0]
        edges = [*bins.bin_low, np.inf]
        assert list(bins.iterations) == list(np.histogram(rate, edges)[0])
        assert (first_bin.kept, first_bin.max_rate) == (run.iterations, rate.max())
        assert (first_bin.table_rate, first_bin.mean_rate) == pytest.approx(
            (observed.mean(), rate.mean())
        )
        assert first_bin.std_rate == pytest.approx(
            observed.std() / (run.fraction * len(observed)) ** 0.5, rel=0.2
        )


def test_day_block_confidence_intervals_match_clustered_standard_error(
    spark, sample_dir, flags
):
    intervals = queries.bootstrap_day_intervals(spark, sample_dir).collect()
    assert len(intervals) == 7
    for row in intervals:
        matched = flags[(flags.scenario == row.scenario) & flags.met]
        daily = matched.groupby(["city", "day"]).accident.agg(["sum", "size"])
        rate = matched.accident.mean()
        std_error = np.linalg.norm(daily["sum"] - rate * daily["size"]) / len(matched)
        assert (row.blocks, row.table_rate) == pytest.approx((len(daily), rate))
        expected_ci = (rate - 1.96 * std_error, rate + 1.96 * std_error)
        assert (row.ci_low, row.ci_high) == pytest.approx(
            expected_ci, abs=0.6 * std_error
        )


def test_per_city_bootstrap_mean_matches_observed_rate(spark, sample_dir):
    groups = reference_flagged_rows(sample_dir, "city").groupby(["city", "scenario"])
    summary = (
        queries.bootstrap_risk_by_city(spark, sample_dir).fillna("(null)").collect()
    )
    assert len(summary) == groups.met.any().sum()
    rng = np.random.default_rng(0)
    for row in summary:
        rows = groups.get_group((row.city, row.scenario))
        rate = rows.accident.sum() / rows.met.sum()
        matched = rng.binomial(max(1, len(rows) // 10), rows.met.mean(), 20_000)
        expected_std = np.sqrt(rate * (1 - rate) * np.mean(1 / matched[matched > 0]))
        assert row.table_rate == pytest.approx(rate)
        assert row.mean_rate == pytest.approx(
            rate, abs=5 * expected_std / np.sqrt(row.kept) + 1e-12
        )
        assert row.kept < 400 or row.std_rate == pytest.approx(expected_std, rel=0.4)


def test_bootstrap_job_accepts_custom_scenarios_and_reports_unmet_ones(
    spark, tiny_dir, tmp_path
):
    is_raining = F.pandas_udf(lambda rain: rain > 0, "boolean")("rain_mm")
    conditions = {"It's wet": is_raining, "Never": F.col("rain_mm") < 0}
    source = table_path(tiny_dir, "merged_readings")
    summary = risk.run_bootstrap(
        spark, source, str(tmp_path), conditions, 30, 0.5, seed=1
    )
    assert_same_rows(summary.select("scenario", "kept"), [("It's wet", 30)] * 2)
    assert read_report(spark, str(tmp_path))["unmet_scenarios"] == ["Never"]


def test_congestion_uses_only_speed_when_level_column_is_missing(spark, tiny_dir):
    readings = load_table(spark, tiny_dir, "merged_readings").drop("congestion_level")
    study = risk.build_risk_study(
        readings, lambda percentiles: {"Brisk": ~percentiles.below("avg_speed_kmh", 10)}
    )
    assert scenario_rates(study).first().congestion_rate == 0


def test_saved_thresholds_and_exported_rows_round_trip(spark, tiny_dir, tmp_path):
    source = table_path(tiny_dir, "merged_readings")
    thresholds = collect_rows(risk.run_threshold_fit(spark, source, str(tmp_path)))
    loaded = Percentiles.load(spark, str(tmp_path / "thresholds"))
    assert_same_rows(risk.build_threshold_table(loaded), thresholds)

    df = risk.run_scenario_export(spark, source, str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "scenario_rows"), df.schema), collect_rows(df)
    )
    assert read_report(spark, str(tmp_path))["thresholds"] == {
        t[0]: t[-1] for t in thresholds
    }
