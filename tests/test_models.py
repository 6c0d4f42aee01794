"""Tests for the models against NumPy reference implementations and simple baselines."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rainlane.operators.models import (
    KMeansModel,
    LogisticModel,
    fit_least_squares_by_group,
)
from rainlane.plans import models
from rainlane.queries import analysis
from rainlane.queries.gold_sql import FINITE_GOLD
from rainlane.schemas import WEATHER_MEASURES
from rainlane.sources.catalog import load_table, table_path
from rainlane.sources.filesystem import read_report
from tests.support import assert_same_rows, read_pandas, collect_rows, run_sql


def z_scores(pdf):
    return ((pdf - pdf.mean()) / pdf.std(ddof=0)).to_numpy()


@pytest.fixture(params=["tiny_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_accident_model_matches_maximum_likelihood_estimate(spark, data_dir):
    predictors = list(models.ACCIDENT_PREDICTORS)
    rows = read_pandas(data_dir, "merged_readings").dropna(
        subset=[*predictors, "accident_count"]
    )
    x = np.c_[np.ones(len(rows)), z_scores(rows[predictors])]
    y = rows.accident_count > 0
    beta = np.zeros(9)
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (y - p))
    actual = analysis.accident_risk_model(spark, data_dir).toPandas()
    assert list(actual.term) == ["intercept", *predictors] and set(actual.n_rows) == {
        len(rows)
    }
    assert list(actual.coefficient) == pytest.approx(beta, abs=2e-4)


def test_backtest_metrics_match_pandas(spark, tiny_dir):
    predictors, (columns, rows) = list(models.ACCIDENT_PREDICTORS), run_sql(
        FINITE_GOLD, tiny_dir
    )
    train, gold = (
        pdf.dropna(subset=[*predictors, "accident_count"])
        for pdf in (
            read_pandas(tiny_dir, "merged_readings"),
            pd.DataFrame(rows, columns=columns),
        )
    )
    intercept, *weights = (
        analysis.accident_risk_model(spark, tiny_dir).toPandas().coefficient
    )
    z = (gold[predictors] - train[predictors].mean()) / train[predictors].std(ddof=0)
    risks = 1 / (1 + np.exp(-intercept - z @ weights))
    months = gold.date_time.dt.strftime("%Y-%m")

    expected = []
    for period in ["All", *months.unique()]:
        in_period = (months == period) | (period == "All")
        p = risks[in_period].to_numpy()
        y = gold.accident_count[in_period].to_numpy() > 0
        concordance = (1 + np.sign(np.round(p[y, None] - p[~y], 12))) / 2
        auc = float(concordance.mean()) if concordance.size else None
        expected.append(
            (
                period,
                len(p),
                *map(float, [y.mean(), p.mean(), np.mean((p - y) ** 2)]),
                auc,
            )
        )
    assert_same_rows(analysis.accident_risk_backtest(spark, tiny_dir), expected)


@pytest.mark.parametrize(("steps", "converged"), [(1, False), (100, True)])
def test_models_report_convergence(spark, monkeypatch, steps, converged):
    for name in ("LOGISTIC_STEPS", "CLUSTERING_STEPS"):
        monkeypatch.setattr(f"rainlane.operators.models.{name}", steps)
    df = spark.range(200, numPartitions=1).selectExpr(
        "id % 7 AS x", "id % 7 > id % 5 AS y"
    )
    assert LogisticModel.fit(df, ["x"], "y", [False, True]).converged == converged
    assert KMeansModel.fit(df, ["x"], 2).converged == converged


def test_constant_predictor_has_zero_weight(spark):
    df = spark.range(200).selectExpr(
        "0.1D AS flat", "id % 7 AS x", "id % 7 > id % 5 AS y"
    )
    _, (_, constant_weight, x_weight) = LogisticModel.fit(
        df, ["flat", "x"], "y", [False, True]
    ).weights
    assert constant_weight == 0 and x_weight > 0


def test_speed_models_match_least_squares(spark, data_dir):
    predictors = list(models.SPEED_COEFFICIENT_NAMES)
    required_columns = [*predictors, "avg_speed_kmh"]
    readings = read_pandas(data_dir, "merged_readings").dropna(subset=required_columns)
    actual = {
        row.city: row
        for row in analysis.speed_models_by_city(spark, data_dir).collect()
    }
    cities = {city: rows for city, rows in readings.groupby("city") if len(rows) >= 30}
    assert actual.keys() == cities.keys()
    for city, rows in cities.items():
        expected, speed = [None] * 6, rows.avg_speed_kmh
        if (rows[predictors].nunique() > 1).all():
            design_matrix = np.c_[np.ones(len(rows)), rows[predictors]]
            coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, speed)
            expected = [*coefficients, 1 - rss / len(rows) / speed.var(ddof=0)]
        assert list(actual[city][1:]) == pytest.approx([len(rows), *expected])


def test_collinear_predictors_return_null_coefficients(spark):
    df = spark.range(40).selectExpr(
        "'g' AS g", "id AS a", "2 * id + 1 AS b", "id % 3 AS y"
    )
    fits = fit_least_squares_by_group(df, "y", ["a", "b"], ["g"], 30)
    assert_same_rows(fits, [("g", 40, None, None, None)])


def test_level_model_matches_speed_baseline_on_held_out_days(spark, data_dir, tmp_path):
    source = table_path(data_dir, "traffic_silver")
    actual = models.run_level_model(spark, source, str(tmp_path)).toPandas()
    silver = read_pandas(data_dir, "traffic_silver")
    labels = silver.congestion_level.str.strip().str.title()
    assert list(actual.label) == [
        x if x in models.CONGESTION_LEVELS else None for x in labels
    ]
    is_held_out = silver.date_time.dt.day >= 25
    splits = np.select([actual.label.isna(), is_held_out], ["fill", "test"], "train")
    assert list(actual.split) == list(splits)

    train = actual[actual.split == "train"]
    test = actual[actual.split == "test"]
    mean_speeds = train.groupby("label").avg_speed_kmh.mean()
    mode_label = train.label.mode()[0]
    baseline_predictions = [
        (mean_speeds - speed).abs().idxmin() if np.isfinite(speed) else mode_label
        for speed in test.avg_speed_kmh
    ]
    accuracy = (test.predicted == test.label).mean()
    assert set(actual.predicted) <= set(train.label)
    assert accuracy >= (test.label == baseline_predictions).mean() - 0.01
    assert read_report(spark, str(tmp_path))["test_accuracy"] == pytest.approx(accuracy)

    prediction = LogisticModel.load(spark, str(tmp_path / "model")).prediction()
    assert collect_rows(spark.read.parquet(source).select(prediction)) == list(
        zip(actual.predicted)
    )


def test_held_out_labels_do_not_leak_into_level_model(spark, tiny_dir, tmp_path):
    def fit_and_predict(name, level):
        silver = load_table(spark, tiny_dir, "traffic_silver").withColumn(
            "congestion_level", level
        )
        silver.write.parquet(str(tmp_path / name))
        result_df = models.run_level_model(
            spark, str(tmp_path / name), str(tmp_path / "out")
        )
        return collect_rows(result_df.select("predicted"))

    corrupted = F.expr("IF(day(date_time) >= 25, 'Severe', congestion_level)")
    assert fit_and_predict("true", F.col("congestion_level")) == fit_and_predict(
        "false", corrupted
    )


def squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans_cost(points, rng):
    centroids = rng.choice(points, 1)
    for _ in range(4):
        sq_dists = squared_distances(points, centroids).min(axis=1)
        centroids = np.r_[centroids, rng.choice(points, 1, p=sq_dists / sq_dists.sum())]
    for _ in range(40):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array([points[nearest == k].mean(axis=0) for k in set(nearest)])
    return squared_distances(points, centroids).min(axis=1).sum()


def test_weather_regimes_are_comparable_to_reference_kmeans(spark, data_dir, tmp_path):
    weather = read_pandas(data_dir, "weather_silver").set_index("weather_id")
    readings = weather[WEATHER_MEASURES].dropna()
    actual = models.run_weather_regimes(
        spark, table_path(data_dir, "weather_silver"), str(tmp_path)
    )
    actual = actual.toPandas().set_index("weather_id")
    assert sorted(actual.index) == sorted(readings.index)

    points = z_scores(readings)
    regime = actual.regime[readings.index].to_numpy()
    sq_dists = squared_distances(
        points, np.array([points[regime == k].mean(axis=0) for k in range(5)])
    )
    assigned_sq_dists = sq_dists[np.arange(len(points)), regime]
    assert list(actual.distance[readings.index]) == pytest.approx(
        np.sqrt(assigned_sq_dists)
    )
    assert (sq_dists.argmin(axis=1) == regime).mean() >= 0.98
    rng = np.random.default_rng(0)
    assert assigned_sq_dists.sum() <= 1.25 * min(
        reference_kmeans_cost(points, rng) for _ in range(10)
    )

    centroids = (
        spark.read.parquet(str(tmp_path / "centres")).toPandas().sort_values("regime")
    )
    means = readings.groupby(regime).mean()
    assert centroids[WEATHER_MEASURES].to_numpy() == pytest.approx(means.to_numpy())


@pytest.mark.parametrize("distinct", [1, 4, 5])
def test_kmeans_uses_one_cluster_per_distinct_point_up_to_k(spark, distinct):
    powers = [
        f"pow(least(id, {distinct - 1}), {power}) AS x{power}" for power in range(6)
    ]
    df = spark.range(500).selectExpr(*powers)
    assigned = KMeansModel.fit(df, df.columns, 5).assign(df).toPandas()
    assert set(assigned.cluster) == set(range(distinct))
    assert assigned.distance.max() < 1e-9
