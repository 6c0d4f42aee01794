"""Measure how accurately cleaning recovers the ground truth from corrupted data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.functions.randomness import DEFAULT_SEED, RowRandomizer
from rainlane.operators.columns import null_non_finite, summarise_columns
from rainlane.operators.scenarios import scenario_rates
from rainlane.plans.gold import merge_readings
from rainlane.plans.risk import OUTCOMES, SCENARIO_MEASURES, build_risk_study
from rainlane.plans.synthetic import corrupt_traffic, corrupt_weather
from rainlane.plans.traffic import clean_traffic
from rainlane.plans.weather import clean_weather
from rainlane.runtime import run_together
from rainlane.schemas import TRAFFIC_MEASURES, WEATHER_MEASURES
from rainlane.sources.workspace import checkpoint_reliably, stage


def measure_recovery(
    traffic_df: DataFrame, weather_df: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Corrupt two silver tables, clean and merge them again, and compare with the originals.

    Each row compares one ``metric`` of one ``subject``: the mean of a measure, or an outcome's
    rate in a scenario. ``original`` and ``recovered`` are its values before and after, and
    ``shift`` is their difference. For measures, ``mean_abs_error`` and ``changed_share`` compare
    individual values. The ground truth is carried through cleaning in a struct column, so no
    join or unique key is needed.
    """

    def recover_traffic() -> DataFrame:
        keyed_df = traffic_df.withColumn("_row", F.xxhash64(*traffic_df.columns))
        corrupted_df = corrupt_traffic(
            _with_ground_truth(keyed_df, TRAFFIC_MEASURES),
            RowRandomizer(["_row"], seed),
        )
        return stage(clean_traffic(corrupted_df.drop("_row"))[0])

    def recover_weather() -> DataFrame:
        corrupted_df, _ = corrupt_weather(
            _with_ground_truth(weather_df, WEATHER_MEASURES), weather_df.count(), seed
        )
        string_casts = {name: F.col(name).cast("string") for name in WEATHER_MEASURES}
        return stage(
            clean_weather(corrupted_df.withColumns(string_casts).drop("copy"))[0]
        )

    recovered_traffic_df, recovered_weather_df, original_rates_df = run_together(
        traffic_df.sparkSession,
        recover_traffic,
        recover_weather,
        lambda: _risk_rate_metrics(traffic_df, weather_df, "original"),
    )
    rates_df = original_rates_df.join(
        _risk_rate_metrics(recovered_traffic_df, recovered_weather_df, "recovered"),
        ["scope", "subject", "metric"],
    )
    return (
        _mean_drift_metrics(recovered_traffic_df, "traffic", TRAFFIC_MEASURES)
        .union(_mean_drift_metrics(recovered_weather_df, "weather", WEATHER_MEASURES))
        .unionByName(rates_df, allowMissingColumns=True)
        .withColumn("shift", F.expr("recovered - original"))
    )


def _with_ground_truth(silver_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return null_non_finite(silver_df).withColumn("truth", F.struct(*measures))


def _mean_drift_metrics(
    recovered_df: DataFrame, scope: str, measures: Sequence[str]
) -> DataFrame:
    agg_exprs = {
        "original": "avg(truth.{c})",
        "recovered": "avg({c})",
        "mean_abs_error": "avg(abs({c} - truth.{c}))",
        "changed_share": "avg(int({c} != truth.{c}))",
    }
    return summarise_columns(recovered_df, measures, **agg_exprs).selectExpr(
        f"'{scope}' AS scope", "column_name AS subject", "'mean' AS metric", *agg_exprs
    )


def _risk_rate_metrics(
    traffic_df: DataFrame, weather_df: DataFrame, value_col: str
) -> DataFrame:
    dfs_with_city = (df.filter("city IS NOT NULL") for df in (traffic_df, weather_df))
    merged_df = merge_readings(*dfs_with_city).select(
        *SCENARIO_MEASURES, "accident_count", "congestion_level"
    )
    rates_df = checkpoint_reliably(scenario_rates(build_risk_study(stage(merged_df))))
    unpivoted_df = rates_df.unpivot(
        "scenario", [f"{outcome}_rate" for outcome in OUTCOMES], "metric", value_col
    )
    return unpivoted_df.selectExpr(
        "'risk' AS scope", "scenario AS subject", "metric", value_col
    )
