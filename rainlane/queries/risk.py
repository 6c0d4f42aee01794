"""Queries on accident and congestion risk in the merged archive."""

from pyspark.sql import DataFrame, SparkSession

from rainlane.operators import bootstrap, scenarios
from rainlane.operators.distributions import grouped_histograms
from rainlane.plans import risk
from rainlane.plans.end_to_end import run_raw_to_risk
from rainlane.plans.gold import merge_readings
from rainlane.sources.catalog import load_table, table_path
from rainlane.sources.workspace import checkpoint_reliably, scratch_folder, stage

GROUPED_ITERATIONS = 500
SIMULATION_RUNS = (
    risk.SimulationRun("Heavy rain", 5000, 0.5),
    risk.SimulationRun("Strong winds", 3500, 0.25),
    risk.SimulationRun("Low visibility", 1000, 0.05),
)


def raw_to_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scenario rates end to end from both raw feeds, via the silver and gold layers."""
    traffic_path = table_path(data_dir, "traffic_raw")
    weather_path = table_path(data_dir, "weather_raw")
    return run_raw_to_risk(
        spark, traffic_path, weather_path, scratch_folder(spark, "layers")
    )


def quantile_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven exact quantile thresholds that define the standard scenarios."""
    return risk.run_threshold_fit(
        spark, _archive_path(data_dir), scratch_folder(spark, "thresholds")
    )


def approx_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the seven scenario thresholds in a single pass."""
    return risk.build_threshold_table(
        risk.estimate_thresholds(_load_readings(spark, data_dir))
    )


def scenario_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scenario and outcome flags for every reading."""
    return risk.flag_readings(_load_readings(spark, data_dir))


def scenario_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reading and matching scenario."""
    return risk.run_scenario_export(
        spark, _archive_path(data_dir), scratch_folder(spark, "scenarios")
    )


def scenario_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident and congestion rates for each standard scenario."""
    return scenarios.scenario_rates(
        risk.build_risk_study(_load_readings(spark, data_dir))
    )


def custom_scenario_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident and congestion rates for compound scenarios such as freezing rain."""
    study = risk.build_risk_study(
        _load_readings(spark, data_dir), risk.compound_scenarios
    )
    return scenarios.scenario_rates(study)


def scenario_pair_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accident and congestion rates for pairs of co-occurring standard scenarios."""
    study = risk.build_risk_study(_load_readings(spark, data_dir), risk.scenario_pairs)
    return scenarios.scenario_rates(study)


def scenario_rates_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scenario rates by city, using per-city thresholds."""
    return scenarios.scenario_rates(
        risk.build_city_risk_study(_load_readings(spark, data_dir)), ["city"]
    )


def scenario_rates_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scenario rates by weekend and rush hour, with subtotals."""
    return risk.rates_by_calendar(_load_readings(spark, data_dir))


def scenario_relative_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk ratio and its 95% confidence interval for each scenario and outcome."""
    return scenarios.relative_risk(
        risk.build_risk_study(_load_readings(spark, data_dir))
    )


def threshold_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scenario rates for tail probabilities from 1% to 20%."""
    return risk.threshold_sensitivity(_load_readings(spark, data_dir))


def threshold_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the archive thresholds, frozen for streaming, and the silver tables."""
    silver_dfs = [
        load_table(spark, data_dir, name)
        for name in ("traffic_silver", "weather_silver")
    ]
    current_df = stage(merge_readings(*silver_dfs).select(*risk.SCENARIO_MEASURES))
    return risk.threshold_drift(_load_readings(spark, data_dir), current_df)


def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three areas with the most accident readings per city and scenario."""
    return risk.accident_hotspots(_load_readings(spark, data_dir))


def speed_change_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean speed with its baseline, by weather and road condition."""
    return risk.speed_change_by_weather(_load_readings(spark, data_dir))


def bootstrap_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, maximum and standard deviation of scenario rates over 2,000 resamples."""
    output_dir = scratch_folder(spark, "bootstrap")
    return risk.run_bootstrap(spark, _archive_path(data_dir), output_dir, brief=True)


def simulate_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rate histograms and summaries for three scenarios, each with its own resampling settings."""
    output_dir = scratch_folder(spark, "simulation")
    return risk.run_simulation(
        spark, _archive_path(data_dir), output_dir, SIMULATION_RUNS
    )


def bootstrap_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scenario rates for each of the 2,000 bootstrap resamples."""
    study = risk.build_risk_study(_load_readings(spark, data_dir))
    resamples = bootstrap.resample_rows(study, risk.ITERATIONS, risk.FRACTION)
    return bootstrap.iteration_rates(resamples, risk.OUTCOMES)


def bootstrap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram of each scenario's bootstrapped congestion rates."""
    rates_df = checkpoint_reliably(bootstrap_rates(spark, data_dir))
    histogram_df = grouped_histograms(
        rates_df, "congestion_rate", ["scenario"], risk.HISTOGRAM_BINS
    )
    return histogram_df.withColumnRenamed("n_values", "iterations")


def bootstrap_risk_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise bootstrapped accident rates by city, using per-city thresholds."""
    study = risk.build_city_risk_study(_load_readings(spark, data_dir)).only("accident")
    resamples = bootstrap.resample_rows(
        study, GROUPED_ITERATIONS, risk.FRACTION, by=["city"]
    )
    return bootstrap.summarise_rates(resamples, ["accident"], ["city"]).drop(
        "outcome", "max_rate"
    )


def bootstrap_day_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute block bootstrap confidence intervals for accident rates.

    Each block is one city and day, because those rows share the same weather.
    """
    readings_df = _load_readings(spark, data_dir).selectExpr(
        "*", "date(date_time) AS day"
    )
    study = risk.build_risk_study(readings_df).only("accident")
    resamples = bootstrap.resample_blocks(study, ["city", "day"], GROUPED_ITERATIONS)
    return bootstrap.percentile_intervals(resamples, ["accident"]).drop("outcome")


def _archive_path(data_dir: str) -> str:
    return table_path(data_dir, "merged_readings")


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "merged_readings")
