"""Accident and congestion risk under extreme weather and slow traffic."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.calendar import (
    calendar_columns,
    hour_of_day,
    is_rush_hour,
    is_weekend,
)
from rainlane.functions.randomness import DEFAULT_SEED
from rainlane.functions.text import is_in_ignore_case
from rainlane.operators import bootstrap, scenarios
from rainlane.operators.columns import null_non_finite
from rainlane.operators.joins import lookup_join
from rainlane.operators.profiling import top_k_per_group
from rainlane.operators.scenarios import Conditions, Percentiles, Study
from rainlane.operators.validation import InvalidInputError
from rainlane.runtime import run_together, create_local_df
from rainlane.schemas import GOLD, MERGED_KEY_COLUMNS
from rainlane.sources.csv_tables import write_csv
from rainlane.sources.files import read_table, write_parquet
from rainlane.sources.filesystem import write_report
from rainlane.sources.workspace import checkpoint_reliably

# Percentage of readings in each tail of a measure's distribution that counts as extreme.
TAIL_PERCENT = 10
CONGESTED_LEVELS = ("High", "Severe")
OUTCOMES = ("accident", "congestion")
ITERATIONS, FRACTION = 2000, 0.1
HISTOGRAM_BINS = 30


class SimulationRun(NamedTuple):
    """Bootstrap settings for a standard scenario: label, iteration count and sampling fraction."""

    scenario: str
    iterations: int = ITERATIONS
    fraction: float = FRACTION


@dataclass(frozen=True)
class TailScenario:
    """A scenario matching rows in the upper or lower tail of one measure."""

    label: str
    flag: str
    threshold_name: str
    measure: str
    upper: bool

    def percentile(self, tail_pct: int = TAIL_PERCENT) -> int:
        """Return the percentile that bounds the tail."""
        return 100 - tail_pct if self.upper else tail_pct

    def test(self, percentiles: Percentiles, tail_pct: int = TAIL_PERCENT) -> Column:
        """Return a predicate matching rows strictly beyond the threshold."""
        compare = percentiles.above if self.upper else percentiles.below
        return compare(self.measure, self.percentile(tail_pct))

    def threshold(
        self, percentiles: Percentiles, tail_pct: int = TAIL_PERCENT
    ) -> float | None:
        """Return the fitted value that bounds the tail."""
        return percentiles.value(self.measure, f"p{self.percentile(tail_pct)}")


# Standard scenarios: report label, flag column, threshold name, measure, is upper tail.
WEATHER_SCENARIOS = (
    TailScenario("Heavy rain", "heavy_rain", "Heavy rain", "rain_mm", True),
    TailScenario(
        "Low visibility",
        "low_visibility",
        "Low visibility",
        "visibility_m_weather",
        False,
    ),
    TailScenario("High humidity", "high_humidity", "High humidity", "humidity", True),
    TailScenario(
        "Strong winds", "strong_winds", "Strong winds", "wind_speed_kmh", True
    ),
    TailScenario(
        "Cold temperature", "cold", "Temperature low extreme", "temperature_c", False
    ),
    TailScenario(
        "Hot temperature", "hot", "Temperature high extreme", "temperature_c", True
    ),
)
LOW_SPEED_SCENARIO = TailScenario(
    "Congestion (low speed)", "low_speed", "Congestion", "avg_speed_kmh", False
)
STANDARD_SCENARIOS = (*WEATHER_SCENARIOS, LOW_SPEED_SCENARIO)
SCENARIO_MEASURES = tuple(
    dict.fromkeys(scenario.measure for scenario in STANDARD_SCENARIOS)
)

# Named row predicates, or a function that builds them from the fitted percentiles.
Scenarios = Conditions | Callable[[Percentiles], Conditions]


def fit_thresholds(
    readings: DataFrame,
    tail_pcts: Sequence[int] = (TAIL_PERCENT,),
    by: Sequence[str] = (),
) -> Percentiles:
    """Compute each scenario measure's exact lower and upper percentiles for ``tail_pcts``."""
    cutoffs = sorted(
        {
            cutoff
            for tail_pct in (TAIL_PERCENT, *tail_pcts)
            for cutoff in (tail_pct, 100 - tail_pct)
        }
    )
    return Percentiles.fit(readings, SCENARIO_MEASURES, cutoffs, by)


def estimate_thresholds(readings: DataFrame) -> Percentiles:
    """Approximate the standard percentiles in one pass, with a rank error below 0.001."""
    return Percentiles.estimate(
        readings, SCENARIO_MEASURES, (TAIL_PERCENT, 100 - TAIL_PERCENT)
    )


def build_threshold_table(percentiles: Percentiles) -> DataFrame:
    """Return one row per standard scenario with its threshold."""
    rows = [
        (
            scenario.threshold_name,
            scenario.measure,
            scenario.percentile() / 100,
            percentiles.value(scenario.measure, "n_values"),
            scenario.threshold(percentiles),
        )
        for scenario in STANDARD_SCENARIOS
    ]
    schema = "name string, column_name string, quantile double, n_values bigint, threshold double"
    return create_local_df(percentiles.table.sparkSession, rows, schema)


def extreme_scenarios(percentiles: Percentiles) -> Conditions:
    """Return the predicates for the seven standard scenarios, keyed by label."""
    return {
        scenario.label: scenario.test(percentiles) for scenario in STANDARD_SCENARIOS
    }


def select_standard_scenarios(
    labels: Sequence[str],
) -> Callable[[Percentiles], Conditions]:
    """Return a function that builds predicates for the standard scenarios in ``labels``."""
    scenarios_by_label = {scenario.label: scenario for scenario in STANDARD_SCENARIOS}
    if unknown_labels := [label for label in labels if label not in scenarios_by_label]:
        raise InvalidInputError(
            f"{unknown_labels} are not among the standard scenarios {list(scenarios_by_label)}"
        )
    return lambda percentiles: {
        label: scenarios_by_label[label].test(percentiles) for label in labels
    }


def compound_scenarios(percentiles: Percentiles) -> Conditions:
    """Return a baseline and scenarios that combine measures, categories and time of day."""
    is_low_visibility = percentiles.below("visibility_m_weather", 10)
    return {
        "All rows": F.lit(True),
        "Freezing rain": F.expr("temperature_c <= 0 AND rain_mm > 0"),
        "Rain and wind": percentiles.above("rain_mm", 90)
        & percentiles.above("wind_speed_kmh", 90),
        "Murky rush hour": is_low_visibility & is_rush_hour("date_time"),
        "Snow": F.expr("weather_condition = 'Snow' OR road_condition = 'Snowy'"),
    }


def scenario_pairs(percentiles: Percentiles) -> Conditions:
    """Return every pair of standard scenarios that can co-occur, to show their combined effect."""
    predicates = extreme_scenarios(percentiles)
    return {
        f"{first.label} + {second.label}": predicates[first.label]
        & predicates[second.label]
        for first, second in combinations(STANDARD_SCENARIOS, 2)
        if first.measure != second.measure
    }


def outcome_conditions(percentiles: Percentiles, columns: Sequence[str]) -> Conditions:
    """Return the accident and congestion predicates, using only speed if ``congestion_level`` is absent."""
    is_congested = LOW_SPEED_SCENARIO.test(percentiles)
    if "congestion_level" in columns:
        is_congested |= is_in_ignore_case("congestion_level", CONGESTED_LEVELS)
    return dict(zip(OUTCOMES, (F.col("accident_count") > 0, is_congested), strict=True))


def build_risk_study(
    readings: DataFrame,
    conditions: Scenarios = extreme_scenarios,
    percentiles: Percentiles | None = None,
) -> Study:
    """Build a study of merged readings, fitting percentiles on them if none are given.

    Non-finite measures are set to null first so that they match no condition.
    """
    percentiles = percentiles or fit_thresholds(readings)
    return Study(
        percentiles.attach(null_non_finite(readings)),
        conditions(percentiles) if callable(conditions) else conditions,
        outcome_conditions(percentiles, readings.columns),
    )


def build_city_risk_study(readings: DataFrame) -> Study:
    """Build a study with weather and speed thresholds fitted separately for each city."""
    return build_risk_study(readings, percentiles=fit_thresholds(readings, by=["city"]))


def flag_readings(readings: DataFrame) -> DataFrame:
    """Return each reading's key columns with a non-null flag for every scenario and outcome."""
    output_cols = [
        *MERGED_KEY_COLUMNS,
        *[scenario.flag for scenario in STANDARD_SCENARIOS],
        *OUTCOMES,
    ]
    return build_risk_study(readings).flags(MERGED_KEY_COLUMNS).toDF(*output_cols)


def rates_by_calendar(readings: DataFrame) -> DataFrame:
    """Compute scenario rates by weekend and rush hour, with ``All`` subtotals."""
    dimensions = {
        "day_type": F.when(is_weekend("date_time"), "Weekend").otherwise("Weekday"),
        "period": F.when(is_rush_hour("date_time"), "Rush").otherwise("Other"),
    }
    study = build_risk_study(readings.withColumns(dimensions))
    return scenarios.scenario_rates_with_subtotals(study, list(dimensions))


def threshold_sensitivity(
    readings: DataFrame, tail_pcts: Sequence[int] = (1, 2, 5, 10, 20)
) -> DataFrame:
    """Compute each scenario's rates at several tail sizes, in the same two passes as a single size."""
    percentiles = fit_thresholds(readings, tail_pcts)
    variants = {
        f"{scenario.flag}/{tail_pct}": (scenario, tail_pct)
        for scenario in STANDARD_SCENARIOS
        for tail_pct in tail_pcts
    }
    predicates = {
        name: scenario.test(percentiles, tail_pct)
        for name, (scenario, tail_pct) in variants.items()
    }
    variants_df = create_local_df(
        readings.sparkSession,
        [
            (name, scenario.label, tail_pct, scenario.threshold(percentiles, tail_pct))
            for name, (scenario, tail_pct) in variants.items()
        ],
        "variant string, scenario string, tail_pct int, threshold double",
    )
    rates_df = scenarios.scenario_rates(
        build_risk_study(readings, predicates, percentiles)
    )
    return variants_df.join(
        rates_df.withColumnRenamed("scenario", "variant"), "variant"
    ).drop("variant")


def threshold_drift(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Measure drift between thresholds fitted on baseline and current merged readings.

    ``share_met`` is the fraction of current rows beyond the baseline (``frozen``) threshold.
    Without drift it is about 0.1, and the ``refitted`` threshold is close to the ``frozen`` one.
    """
    spark = baseline_df.sparkSession
    baseline_percentiles, current_percentiles = run_together(
        spark, lambda: fit_thresholds(baseline_df), lambda: fit_thresholds(current_df)
    )
    match_rate_exprs = [
        F.avg(scenario.test(baseline_percentiles).cast("int"))
        for scenario in STANDARD_SCENARIOS
    ]
    match_rates = null_non_finite(current_df).select(match_rate_exprs).first()
    rows = [
        (
            scenario.label,
            scenario.threshold(baseline_percentiles),
            scenario.threshold(current_percentiles),
            match_rate,
        )
        for scenario, match_rate in zip(STANDARD_SCENARIOS, match_rates, strict=True)
    ]
    schema = "scenario string, frozen double, refitted double, share_met double"
    return create_local_df(spark, rows, schema)


def accident_hotspots(readings: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` areas per city and scenario by number of readings with accidents."""
    location_cols = ["city", "area"]
    counts_df = scenarios.scenario_counts(build_risk_study(readings), location_cols)
    sort_order = [F.desc("accident_rows"), F.asc("n_rows"), F.asc("area")]
    accidents_df = counts_df.dropna(subset=location_cols).filter("accident_rows > 0")
    ranked_df = top_k_per_group(accidents_df, ["scenario", "city"], sort_order, k)
    return ranked_df.select(
        "scenario", "city", "position", "area", "n_rows", "accident_rows"
    )


def speed_change_by_weather(readings: DataFrame) -> DataFrame:
    """Compare mean speed per weather and road condition with the city, hour and day-type baseline."""
    baseline_keys = ["city", "hour", "weekend"]
    condition_cols = ["weather_condition", "road_condition"]
    speed_totals_df = checkpoint_reliably(
        null_non_finite(readings)
        .filter("avg_speed_kmh IS NOT NULL")
        .withColumns(
            {"hour": hour_of_day("date_time"), "weekend": is_weekend("date_time")}
        )
        .groupBy(*baseline_keys, *condition_cols)
        .agg(F.count("*").alias("n"), F.sum("avg_speed_kmh").alias("total"))
    )
    baseline_df = speed_totals_df.groupBy(*baseline_keys).agg(
        F.expr("sum(total) / sum(n) AS usual")
    )
    return (
        lookup_join(speed_totals_df, baseline_df, baseline_keys)
        .groupBy(*condition_cols)
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(total) / sum(n) AS mean_speed_kmh"),
            F.expr("sum(usual * n) / sum(n) AS usual_speed_kmh"),
        )
        .withColumn("speed_ratio", F.try_divide("mean_speed_kmh", "usual_speed_kmh"))
    )


def run_threshold_fit(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Fit the scenario thresholds of a merged table and save them as ``thresholds``."""
    percentiles = fit_thresholds(read_table(spark, source, GOLD, output))
    percentiles.save(f"{output}/thresholds")
    return build_threshold_table(percentiles)


def run_scenario_export(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each merged row once per matching scenario to ``scenario_rows`` as CSV."""
    readings = read_table(spark, source, GOLD, output)
    percentiles = fit_thresholds(readings)
    enriched_df = null_non_finite(readings).withColumns(calendar_columns("date_time"))
    labelled_df = scenarios.label_scenarios(enriched_df, extreme_scenarios(percentiles))
    write_csv(labelled_df, f"{output}/scenario_rows")
    thresholds = {
        scenario.threshold_name: scenario.threshold(percentiles)
        for scenario in STANDARD_SCENARIOS
    }
    write_report(spark, output, {"thresholds": thresholds})
    return labelled_df


def run_bootstrap(
    spark: SparkSession,
    source: str,
    output: str,
    conditions: Scenarios = extreme_scenarios,
    iterations: int = ITERATIONS,
    fraction: float = FRACTION,
    seed: int = DEFAULT_SEED,
    brief: bool = False,
) -> DataFrame:
    """Bootstrap scenarios on shared resamples and write ``summary``, ``rates`` and ``histograms``.

    Scenarios with no match in any resample are reported. If ``brief``, only the summary is written.
    """
    study = build_risk_study(read_table(spark, source, GOLD, output), conditions)
    resamples_df = bootstrap.resample_rows(study, iterations, fraction, seed)
    settings = {"iterations": iterations, "fraction": fraction, "seed": seed}
    return _write_resamples(
        resamples_df, list(study.scenarios), output, settings, brief
    )["summary"]


def run_simulation(
    spark: SparkSession,
    source: str,
    output: str,
    runs: Sequence[SimulationRun],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Bootstrap standard scenarios, each with its own settings, and return their histograms.

    Writes the same tables as ``run_bootstrap``. The readings are aggregated once for all runs,
    and each run's resamples are unaffected by the other runs.
    """
    scenario_names = [run.scenario for run in runs]
    if not scenario_names or len(set(scenario_names)) < len(scenario_names):
        raise InvalidInputError(
            "A simulation needs one run for each scenario, and at least one"
        )
    study = build_risk_study(
        read_table(spark, source, GOLD, output),
        select_standard_scenarios(scenario_names),
    )
    counts_df = checkpoint_reliably(
        study.flags().groupBy(*study.scenario_flags, *study.outcome_flags).count()
    )
    outcomes = dict(zip(OUTCOMES, map(F.col, study.outcome_flags), strict=True))

    def resample(run: SimulationRun, flag_col: str) -> DataFrame:
        scenario_study = Study(counts_df, {run.scenario: F.col(flag_col)}, outcomes)
        return bootstrap.resample_rows(
            scenario_study, run.iterations, run.fraction, seed, weight="count"
        )

    resamples_df = reduce(DataFrame.union, map(resample, runs, study.scenario_flags))
    settings = {"runs": [run._asdict() for run in runs], "seed": seed}
    tables = _write_resamples(resamples_df, scenario_names, output, settings)
    return tables["histograms"].join(tables["summary"], ["scenario", "outcome"])


def _write_resamples(
    resamples_df: DataFrame,
    scenario_names: Sequence[str],
    output: str,
    settings: dict,
    brief: bool = False,
) -> dict[str, DataFrame]:
    spark = resamples_df.sparkSession
    resamples_df = resamples_df if brief else checkpoint_reliably(resamples_df)
    tables = {
        "summary": bootstrap.summarise_rates(resamples_df, OUTCOMES).filter("kept > 0")
    }
    if not brief:
        tables["rates"] = bootstrap.iteration_rates(resamples_df, OUTCOMES)
        tables["histograms"] = bootstrap.rate_histograms(
            resamples_df, OUTCOMES, HISTOGRAM_BINS
        )
    write_tasks = [
        partial(write_parquet, df, f"{output}/{name}") for name, df in tables.items()
    ]
    written_tables = dict(zip(tables, run_together(spark, *write_tasks), strict=True))
    matched_scenarios = {row.scenario for row in written_tables["summary"].collect()}
    unmatched_scenarios = [
        name for name in scenario_names if name not in matched_scenarios
    ]
    write_report(spark, output, {**settings, "unmet_scenarios": unmatched_scenarios})
    return written_tables
