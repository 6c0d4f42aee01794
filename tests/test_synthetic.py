"""Test that synthetic data and injected errors match the specified rates and are reproducible."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest

from rainlane.functions.randomness import RowRandomizer
from rainlane.operators import sampling
from rainlane.operators.corruption import inject_duplicates
from rainlane.plans import synthetic
from rainlane.queries import profiling
from rainlane.queries import synthetic as queries
from rainlane.runtime import session_settings
from rainlane.sources.csv_tables import read_csv
from rainlane.sources.filesystem import read_report
from tests.support import (
    assert_same_rows,
    assert_binomial_count,
    read_pandas,
    collect_rows,
)

ROWS = 30_000
DICE = RowRandomizer(["id"])


def assert_moments(values, mean, stddev):
    assert values.mean() == pytest.approx(mean, abs=5 * stddev / np.sqrt(len(values)))
    assert values.std() == pytest.approx(stddev, rel=0.05)


def assert_uniform(values, categories):
    counts = Counter(values)
    assert counts.keys() == set(categories)
    for count in counts.values():
        assert_binomial_count(count, counts.total(), 1 / len(categories))


@pytest.fixture(scope="module")
def weather(sample_dir):
    return read_pandas(sample_dir, "weather_silver").set_index("weather_id")


def to_pandas_by_id(df, reference_pdf):
    return df.toPandas().set_index("weather_id").loc[reference_pdf.index]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: sampling.sample_rows(df, DICE),
        lambda df: df.where(sampling.exact_sample_conditions(df, DICE, {"x": 77})["x"]),
        lambda df: sampling.assign_random_ids(df, DICE, "number"),
    ],
)
def test_sampling_is_independent_of_partitioning(spark, operator):
    expected = collect_rows(operator(spark.range(2000, numPartitions=1)))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(operator(spark.range(2000).repartition(5)), expected)


def test_exact_sampling_supports_any_sample_size(spark):
    df = spark.range(500).selectExpr("string(id DIV 2) AS a", "id % 2 AS b")
    sample_sizes = {
        "none": 0,
        "one": 1,
        "half": 250,
        "other half": 250,
        "all": 500,
        "too many": 600,
    }
    conditions = sampling.exact_sample_conditions(
        df, RowRandomizer(["a", "b"]), sample_sizes
    )
    result = df.withColumns(conditions).toPandas()
    assert dict(result[list(sample_sizes)].sum()) == {**sample_sizes, "too many": 500}
    assert_binomial_count((result["half"] & result["other half"]).sum(), 500, 0.25)


def test_sample_returns_five_unchanged_rows_and_is_uniform(spark, sample_dir, weather):
    sample = profiling.sample_rows(spark, sample_dir).toPandas().set_index("weather_id")
    pd.testing.assert_frame_equal(sample, weather.loc[sample.index], check_dtype=False)
    assert sample.index.nunique() == 5
    sampled_ids = sampling.sample_rows(spark.range(10_000), DICE, 1000).toPandas().id
    assert_uniform(sampled_ids // 2500, range(4))


def test_renumbering_is_a_random_permutation(spark, sample_dir, weather):
    result = to_pandas_by_id(
        queries.shuffle_and_renumber(spark, sample_dir), weather.sort_index()
    )
    assert sorted(result.new_id) == list(range(5001, 5001 + len(weather)))
    assert abs(np.corrcoef(result.new_id, range(len(result)))[0, 1]) < 5 / np.sqrt(
        len(result)
    )
    assert (result.new_id.diff().abs() == 1).sum() < 12


def test_nulls_are_injected_independently_per_cell(spark, sample_dir, weather):
    result = to_pandas_by_id(queries.inject_nulls(spark, sample_dir), weather)
    injected_nulls = result.isna() & weather.notna()
    assert ((result == weather) | result.isna()).all(axis=None)
    for column in weather:
        assert_binomial_count(
            injected_nulls[column].sum(), weather[column].count(), 0.03
        )
    assert_binomial_count(
        (injected_nulls.sum(axis=1) == 0).sum(), len(weather), 0.97**10
    )


def test_outliers_are_injected_into_an_exact_fraction_of_rows(spark):
    measure_cols = [
        "temperature_c",
        "humidity",
        "rain_mm",
        "wind_speed_kmh",
        "visibility_m",
    ]
    null_df = spark.range(5049).selectExpr(
        "id", *[f"double(NULL) AS {column}" for column in measure_cols]
    )
    result = synthetic.inject_weather_outliers(null_df, 5049, DICE).toPandas()
    assert list(result[measure_cols].count()) == [50, 100, 100, 100, 100]
    assert_uniform(result.temperature_c.dropna(), [-30, -25, 55, 60])
    assert_uniform(result.humidity.dropna(), [-10, 0, 120, 150])
    assert result.rain_mm.dropna().between(120, 200).all()
    assert result.wind_speed_kmh.dropna().between(200, 300).all()


def test_outlier_injection_preserves_other_values(spark, sample_dir, weather):
    result = to_pandas_by_id(queries.inject_outliers(spark, sample_dir), weather)
    changed_counts = ((result != weather) & result.notna()).sum()
    assert (
        changed_counts[["rain_mm", "wind_speed_kmh", "visibility_m"]]
        .eq(len(weather) // 50)
        .all()
    )
    unchanged_cols = [
        "date_time",
        "city",
        "season",
        "weather_condition",
        "air_pressure_hpa",
    ]
    assert not changed_counts[unchanged_cols].any()


def test_duplicates_are_exact_copies_of_distinct_rows(spark, sample_dir, weather):
    result = queries.inject_duplicates(spark, sample_dir).toPandas()
    assert result.duplicated().sum() == len(result) - len(weather) == len(weather) // 50
    assert result.weather_id.value_counts().max() == 2


def test_duplicates_sampled_with_replacement(spark):
    result = inject_duplicates(spark.range(1000), DICE, 1000, replace=True).toPandas()
    id_counts = result.id.value_counts()
    assert len(result) == 2000 and len(id_counts) == 1000
    assert_binomial_count((id_counts == 1).sum(), 1000, np.exp(-1))


def test_tokens_are_injected_at_expected_rates_and_other_values_round_trip(
    spark, sample_dir
):
    result = queries.inject_tokens(spark, sample_dir).toPandas()
    for numeric_values, text_values, token in [
        (result.vehicle_count, result.vehicle_text, "many"),
        (result.avg_speed_kmh, result.speed_text, "stopped"),
    ]:
        is_token = text_values.isin([token, "N/A"])
        assert_binomial_count(is_token.sum(), len(result), 0.005)
        assert text_values[~is_token].astype(float).equals(numeric_values[~is_token])
    non_null = result.dropna(subset="congestion_level")
    corrupted = non_null.level_text[non_null.level_text != non_null.congestion_level]
    assert_binomial_count(len(corrupted), len(non_null), 0.03)
    assert_uniform(corrupted, [None, "", " "])


def test_timestamps_are_truncated_to_three_formats(spark, sample_dir):
    result = queries.mix_timestamp_formats(spark, sample_dir).toPandas()
    for pattern in ("%Y-%m-%d %H:%M", "%d/%m/%Y %I%p", "%Y-%m-%dT%H:%MZ"):
        matches = result.date_text == result.date_time.dt.strftime(pattern)
        assert_binomial_count(matches.sum(), len(result), 0.97 / 3)
    assert_binomial_count(result.date_text.isna().sum(), len(result), 0.01)
    assert_binomial_count(
        result.date_text.isin(synthetic.TRAFFIC_INVALID_TIMESTAMPS).sum(),
        len(result),
        0.02,
    )


def test_generated_traffic(spark, tmp_path):
    feed = synthetic.run_traffic_generation(spark, ROWS, str(tmp_path)).toPandas()
    report = read_report(spark, str(tmp_path))
    assert len(feed) == ROWS + ROWS // 100 + 5
    assert feed.duplicated().sum() == report["duplicate_rows"] == len(feed) - ROWS
    assert report["nulls"] == dict(feed.isna().sum())
    assert read_csv(spark, str(tmp_path / "feed_csv")).count() == len(feed)

    feed = feed.drop_duplicates()
    ids = feed.traffic_id.dropna().astype(int)
    assert ids.is_unique and ids.between(9001, 9000 + ROWS).all()
    assert abs(np.corrcoef(ids, ids.index)[0, 1]) < 0.03
    null_rates = {
        "traffic_id": 0.01,
        "city": 0.01,
        "area": 0.06,
        "road_condition": 0.015,
    }
    for column, rate in null_rates.items():
        assert_binomial_count(feed[column].isna().sum(), ROWS, rate)
    assert_uniform(feed.area.dropna(), synthetic.AREAS)
    assert_binomial_count(
        feed.congestion_level.isin(["Low", "Medium", "High"]).sum(), ROWS, 0.97
    )

    for column, mean, stddev, outliers, outlier_rate, null_rate in [
        ("vehicle_count", 200, 200**0.5, [20000, 50000], 0.005, 0.02),
        ("avg_speed_kmh", 45, 12, [-5, -20, -50], 0.004, 0.01),
        ("accident_count", 0.2, 0.2**0.5, [50, 99], 0.002, 0.01),
        ("visibility_m", 5025, 9951 / 12**0.5, [50000, 999999], 0.003, 0.005),
    ]:
        values = pd.to_numeric(feed[column], errors="coerce").dropna()
        assert_binomial_count(feed[column].isna().sum(), ROWS, null_rate * 0.995)
        assert_binomial_count(feed[column].count() - len(values), ROWS, 0.005)
        assert_binomial_count(values.isin(outliers).sum(), len(values), outlier_rate)
        assert_moments(values[~values.isin(outliers)], mean, stddev)


def test_generated_weather(spark, tmp_path):
    written_df = synthetic.run_weather_generation(spark, ROWS, str(tmp_path))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "feed_csv"), written_df.schema),
        collect_rows(written_df),
    )
    feed = written_df.toPandas()
    assert sorted(feed.weather_id) == list(range(5001, 5001 + ROWS + ROWS // 50))
    for column in feed.columns[1:]:
        assert_binomial_count(feed[column].isna().sum(), len(feed), 0.03)
    assert 7 <= (feed.visibility_m == "unclear").sum() <= 10
    n_intact_duplicates = (
        feed[["rain_mm", "wind_speed_kmh"]].dropna().duplicated().sum()
    )
    assert_binomial_count(n_intact_duplicates, ROWS // 50, 0.97**4)

    timestamps = pd.to_datetime(
        feed.date_time, format="%Y-%m-%d %H:%M", errors="coerce"
    )
    assert_binomial_count(timestamps.count(), len(feed), 0.95 * 0.97)
    assert timestamps.dropna().between("2024-01-01", "2024-12-30 23:59").all()
    assert set(feed.season[timestamps.dt.month.isin([12, 1, 2])]) == {"Winter", None}
    valid_temps_by_season = (
        feed[feed.temperature_c.between(-24, 54)].groupby("season").temperature_c
    )
    for season, moments in {
        "Winter": (5, 5),
        "Spring": (12, 6),
        "Summer": (22, 5),
    }.items():
        assert_moments(valid_temps_by_season.get_group(season), *moments)
    assert_moments(feed.humidity[feed.humidity.between(30, 94)], 62, 65 / 12**0.5)
    assert_moments(feed.rain_mm[feed.rain_mm <= 50], 5, 5)
    assert_moments(feed.wind_speed_kmh[feed.wind_speed_kmh <= 80], 20, 200**0.5)
    assert_moments(feed.air_pressure_hpa.dropna(), 1013, 15)
    assert_binomial_count(
        (feed.weather_condition == "Fog").sum(), feed.weather_condition.count(), 0.15
    )


@pytest.mark.parametrize(
    "generate", [synthetic.generate_traffic, synthetic.generate_weather]
)
def test_generation_is_deterministic_per_seed(spark, generate):
    baseline, same_seed, other_seed = (
        Counter(collect_rows(generate(spark, 200, seed))) for seed in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed


def test_cleaning_approximately_recovers_ground_truth(spark, sample_dir):
    report = queries.cleaner_recovery_test(spark, sample_dir).toPandas()
    assert dict(report.scope.value_counts()) == {"risk": 14, "weather": 6, "traffic": 4}
    measures = report[report.scope != "risk"]
    traffic = report[report.scope == "traffic"]
    assert measures.changed_share.between(0.001, 0.08).all()
    clamped = traffic[traffic.subject != "accident_count"]
    assert (clamped["shift"].abs() < 0.02 * clamped.original).all()
    assert report[report.scope == "risk"]["shift"].abs().max() < 0.15
