"""Test factor analysis against pandas, reference implementations and data with known factors."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rainlane.operators import factors, matrices
from rainlane.operators.factors import FactorModel
from rainlane.plans import factors as jobs
from rainlane.queries import analysis, steps
from rainlane.sources.catalog import table_path
from rainlane.sources.filesystem import read_report
from tests.support import read_pandas, collect_rows

VARIABLES = list(jobs.FACTOR_VARIABLES)
LOADING_MAGNITUDES = np.c_[[0.9, 0.8, -0.7, 0.8, 0.7, 0.6, 0.7, 0.6, 0.5]]
TRUE_LOADINGS = np.kron(np.eye(3), np.ones((3, 1))) * LOADING_MAGNITUDES


def impute_medians(readings):
    return readings[VARIABLES].fillna(readings[VARIABLES].median())


def fit_principal_axes(matrix, initial_uniqueness, iterations=3000):
    """Fit loadings by iterated principal axis factoring, whose fixed points minimise residuals."""
    uniqueness = initial_uniqueness
    for _ in range(iterations):
        eigenvalues, eigenvectors = np.linalg.eigh(matrix - np.diag(uniqueness))
        loadings = eigenvectors[:, -3:] * np.sqrt(eigenvalues[-3:].clip(0))
        uniqueness = (1 - (loadings**2).sum(axis=1)).clip(0.005, 1)
    return loadings


def reference_loadings(matrix):
    loadings = fit_principal_axes(matrix, np.full(len(matrix), 0.5))
    normalised = loadings / np.linalg.norm(loadings, axis=1, keepdims=True)
    rotation = np.eye(3)
    for _ in range(2000):
        rotated = normalised @ rotation
        u, _, v = np.linalg.svd(
            normalised.T @ (rotated**3 - rotated * (rotated**2).mean(axis=0)) + rotation
        )
        rotation = u @ v
    loadings = loadings @ rotation
    loadings *= np.sign(loadings.sum(axis=0))
    return loadings[:, np.argsort(-(loadings**2).sum(axis=0))]


def sample_factor_model(n_rows, seed=0):
    rng = np.random.default_rng(seed)
    noise = rng.normal(size=(n_rows, 9)) * np.sqrt(1 - (TRUE_LOADINGS**2).sum(axis=1))
    return pd.DataFrame(
        rng.normal(size=(n_rows, 3)) @ TRUE_LOADINGS.T + noise, columns=VARIABLES
    )


@pytest.fixture(scope="module")
def readings(sample_dir):
    return read_pandas(sample_dir, "merged_readings")


@pytest.fixture(scope="module")
def matrix(readings):
    return impute_medians(readings).corr().to_numpy()


def test_eigenvalues(spark, sample_dir, matrix):
    actual = analysis.correlation_eigenvalues(spark, sample_dir).toPandas()
    expected = np.linalg.svd(matrix, compute_uv=False)
    assert list(actual.eigenvalue) == pytest.approx(expected)
    assert list(actual.cumulative_share) == pytest.approx(expected.cumsum() / 9)
    assert list(actual.retained) == list(expected > 1)


def test_kmo_against_correlations_of_regression_residuals(
    spark, sample_dir, readings, matrix
):
    centred = (impute_medians(readings) - impute_medians(readings).mean()).to_numpy()
    partial_corr_sq = np.zeros((9, 9))
    for pair in map(list, zip(*np.nonzero(1 - np.eye(9)))):
        covariates = np.delete(centred, pair, axis=1)
        residuals = (
            centred[:, pair]
            - covariates @ np.linalg.lstsq(covariates, centred[:, pair])[0]
        )
        partial_corr_sq[*pair] = np.corrcoef(residuals.T)[0, 1] ** 2
    corr_sq = matrix**2 - np.eye(9)
    expected = [
        *(corr_sq.sum(0) / (corr_sq + partial_corr_sq).sum(0)),
        corr_sq.sum() / (corr_sq + partial_corr_sq).sum(),
    ]
    actual = dict(collect_rows(analysis.kmo_adequacy(spark, sample_dir)))
    assert actual == pytest.approx(dict(zip([*VARIABLES, "overall"], expected)))


def test_job_matches_reference_loadings_and_writes_report(
    spark, sample_dir, matrix, tmp_path
):
    source = table_path(sample_dir, "merged_readings")
    loadings_df = jobs.run_factor_analysis(
        spark, source, str(tmp_path), names=["Wet air", "b", "c"]
    )
    actual = loadings_df.toPandas().set_index("variable").loc[VARIABLES]
    expected = reference_loadings(matrix)
    assert actual.to_numpy() == pytest.approx(
        np.c_[expected, (expected**2).sum(1)], abs=1e-4
    )
    report = read_report(spark, str(tmp_path))
    assert report["converged"]
    assert len(report["eigenvalues"]) == 9 and 0 < report["kmo"]["overall"] < 1
    assert report["top_variables"]["Wet air"] == list(
        actual["Wet air"].nlargest(3).index
    )


def test_ranked_and_long_format_loadings_match_reference(spark, sample_dir, matrix):
    expected = pd.DataFrame(reference_loadings(matrix), VARIABLES, [1, 2, 3])
    ranked = analysis.top_loadings(spark, sample_dir).collect()
    assert len(ranked) == 18
    for row in ranked:
        loadings = (
            expected[row.factor].abs()
            if row.ranking == "absolute"
            else expected[row.factor]
        )
        assert row.variable == loadings.nlargest(3).index[row.position - 1]
    for row in [*ranked, *steps.factor_loadings(spark, sample_dir).collect()]:
        assert row.loading == pytest.approx(
            expected[row.factor][row.variable], abs=1e-4
        )


def test_scores_match_reference_for_training_and_new_rows(
    spark, frame, sample_dir, readings, matrix, tmp_path
):
    source = table_path(sample_dir, "merged_readings")
    factor_names = list(jobs.FACTOR_NAMES)
    scores_df = jobs.run_factor_scoring(spark, source, str(tmp_path)).select(
        factor_names
    )
    imputed = impute_medians(readings)
    weights = np.linalg.inv(matrix) @ reference_loadings(matrix)

    def expected_scores(rows):
        z_scores = (rows - imputed.mean()) / imputed.std(ddof=0)
        return pytest.approx(z_scores.to_numpy() @ weights, abs=1e-3)

    assert np.array(collect_rows(scores_df)) == expected_scores(imputed)
    missing_df = frame(
        ", ".join(f"{name} double" for name in VARIABLES), [(np.inf, *[None] * 8)]
    )
    model = FactorModel.load(spark, str(tmp_path / "model.json"))
    assert np.array(
        model.score(missing_df).select(factor_names).first()
    ) == expected_scores(imputed.median())


def test_risk_by_factor_score_quintile(spark, sample_dir, readings):
    scores = analysis.factor_scores(spark, sample_dir).toPandas()
    speed = readings.avg_speed_kmh
    level = readings.congestion_level.str.strip().str.lower()
    is_congested = (speed < speed.quantile(0.1)) | level.isin(["high", "severe"])
    rows = analysis.risk_by_factor_score(spark, sample_dir).collect()
    assert len(rows) == 15
    for row in rows:
        in_band = pd.qcut(scores[row.factor], 5, labels=False) + 1 == row.band
        has_accident = readings.accident_count[in_band] > 0
        assert row[2:] == pytest.approx(
            (in_band.sum(), has_accident.mean(), is_congested[in_band].mean())
        )


def test_fit_recovers_true_loadings_and_factor_count_at_any_scale(spark):
    rescaled = sample_factor_model(20_000) * np.logspace(-2, 6, 9) + 1e7
    model = FactorModel.fit(spark.createDataFrame(rescaled), VARIABLES)
    assert model.converged
    assert np.array(model.loadings) == pytest.approx(TRUE_LOADINGS, abs=0.025)


@pytest.mark.parametrize(
    ("humidity", "reason"),
    [
        ("0.1D", "constant or empty: humidity"),
        ("double(NULL)", "constant or empty: humidity"),
        ("2 * rain_mm", "singular"),
    ],
)
def test_fit_rejects_degenerate_variables(spark, humidity, reason):
    df = spark.createDataFrame(sample_factor_model(60)).withColumn(
        "humidity", F.expr(humidity)
    )
    with pytest.raises(matrices.DegenerateDataError, match=reason):
        FactorModel.fit(df, VARIABLES, 3)


def test_city_models_fit_as_well_as_multistart_reference(
    spark, sample_dir, readings, tmp_path
):
    source = table_path(sample_dir, "merged_readings")
    models = jobs.run_city_factor_models(spark, source, str(tmp_path)).toPandas()
    problems = dict(
        spark.read.parquet(str(tmp_path / "problems")).drop("n_rows").collect()
    )
    rng = np.random.default_rng(1)
    for city, rows in readings.groupby("city"):
        can_fit = len(rows) >= 50 and (rows[VARIABLES].nunique() > 1).all()
        assert (city in set(models.city)) == can_fit == (city not in problems)
        if can_fit:
            model = models[models.city == city].set_index("variable").loc[VARIABLES]
            loadings = model.filter(like="factor").to_numpy()
            matrix = impute_medians(rows).corr().to_numpy()
            reference_fits = [
                fit_principal_axes(matrix, rng.uniform(size=9), 300) for _ in range(5)
            ]
            errors = [
                (np.tril(matrix - x @ x.T, -1) ** 2).sum()
                for x in (loadings, *reference_fits)
            ]
            assert list(model.misfit) == pytest.approx([errors[0]] * 9)
            assert errors[0] <= min(errors) + 0.003
            assert (loadings**2).sum(axis=1).max() <= 0.995 + 1e-9


def test_loading_stability_matches_stddev_across_independent_samples(spark):
    df = spark.createDataFrame(sample_factor_model(2000).reset_index())
    stability = factors.loading_stability(df, VARIABLES, ["index"], 3).toPandas()
    corr_matrices = (
        sample_factor_model(2000, seed).corr().to_numpy() for seed in range(60)
    )
    sample_loadings = [matrices.fit_loadings(corr, 3)[0] for corr in corr_matrices]

    def pivot(metric):
        pivoted = stability.pivot(index="variable", columns="factor", values=metric)
        return pivoted.loc[VARIABLES].to_numpy()

    assert pivot("std_loading") == pytest.approx(
        np.std(sample_loadings, axis=0), rel=0.4
    )
    assert (
        pivot("stable")[TRUE_LOADINGS != 0].all()
        and pivot("stable")[TRUE_LOADINGS == 0].mean() < 0.25
    )
    assert (pivot("retained_share") == 1).all() and (
        pivot("more_factors_share") == 0
    ).all()
    assert (pivot("resamples") == 200).all() and (pivot("unconverged") == 0).all()


def test_align_factors_undoes_permutations_and_sign_flips():
    assert matrices.align_factors(
        TRUE_LOADINGS[:, [2, 0, 1]] * [1, -1, -1], TRUE_LOADINGS
    ) == pytest.approx(TRUE_LOADINGS)
