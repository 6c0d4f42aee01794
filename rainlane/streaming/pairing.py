"""Stream-stream join of traffic and weather that handles out-of-order and arbitrarily late data.

A single query reads both streams and stores their rows partitioned by the day or month of the join
hour. Each batch joins new traffic with all weather so far, and earlier traffic with new weather.
Every pair is therefore emitted exactly once, in the batch where its second row arrives.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from rainlane.functions.calendar import round_to_hour
from rainlane.functions.timestamps import epoch_seconds
from rainlane.operators.columns import null_non_finite
from rainlane.operators.joins import null_safe_join, lookup_join
from rainlane.operators.pruning import build_range_filter
from rainlane.operators.scenarios import (
    Percentiles,
    Study,
    outcome_rate_columns,
    scenario_counts,
)
from rainlane.operators.temporal import MERGE_KEY
from rainlane.plans import risk
from rainlane.plans.gold import merge_readings
from rainlane.runtime import cached, run_together, session_settings
from rainlane.schemas import (
    GOLD,
    LONG,
    NUMBER,
    TEXT,
    TRAFFIC_SILVER,
    WEATHER_SILVER,
    build_schema,
)
from rainlane.sources.files import read_table
from rainlane.sources.snapshots import SnapshotTable
from rainlane.streaming.feeds import FileSource, StreamSink

DAILY_RISK = build_schema(
    day=DateType(),
    scenario=TEXT,
    n_rows=LONG,
    accident_rate=NUMBER,
    congestion_rate=NUMBER,
    accident_rows=LONG,
    congestion_rows=LONG,
)

# Maximum batch size, in rows, for which earlier rows are prefiltered by the batch's join keys.
SMALL_BATCH_ROWS = 500_000

_KEYS = ["city", MERGE_KEY]

# The join hour in epoch seconds. Unlike TIMESTAMP_NTZ, it supports Parquet page skipping.
_SECOND = "merge_second"

# Spark estimates table size from file size. Sorted arrivals compress so well that millions of rows
# would fall under the broadcast threshold and be collected for a broadcast in every batch.
_MEASURED_BROADCASTS_ONLY = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def stream_merge(
    target: StreamSink, traffic: FileSource, weather: FileSource
) -> DataFrame:
    """Join the traffic and weather streams on city and nearest hour, and append to ``gold``."""
    spark = target.spark
    stream_df = _union_streams(
        traffic.parquet(spark, TRAFFIC_SILVER), weather.parquet(spark, WEATHER_SILVER)
    )
    arrivals = target.table(
        "arrivals", stream_df.schema, target.period(MERGE_KEY), _SECOND
    )
    gold_table = target.table("gold", GOLD, target.period("date_time"))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals.commit(batch_df, batch=batch_id)
        with _incremental_join_inputs(arrivals) as join_inputs:
            new_traffic_pairs, late_weather_pairs = run_together(
                spark, *[partial(merge_readings, *dfs) for dfs in join_inputs]
            )
            gold_table.commit(
                new_traffic_pairs.union(late_weather_pairs), batch=batch_id
            )

    target.follow(stream_df, process_batch)
    return gold_table.read()


def stream_daily_risk(
    target: StreamSink, traffic: FileSource, weather: FileSource, archive: str
) -> DataFrame:
    """Update ``daily_risk`` per day and scenario, using thresholds fitted once on an archive.

    Pairs are counted without materializing the row-level join: each stream is pre-aggregated to
    counts by city, hour and flags, and multiplying the two counts gives the number of pairs.
    """
    flagged_df = _union_flagged_streams(
        target.spark, traffic, weather, load_or_fit_thresholds(target, archive)
    )
    arrivals = target.table(
        "arrivals",
        _count_identical_rows(flagged_df).schema,
        target.period(MERGE_KEY),
        _SECOND,
    )
    daily_table = target.table("daily_risk", DAILY_RISK)
    scenarios = {
        scenario.label: F.col(scenario.flag) for scenario in risk.STANDARD_SCENARIOS
    }
    outcomes = {outcome: F.col(outcome) for outcome in risk.OUTCOMES}
    sum_exprs = [
        F.sum(f"{name}_rows").alias(f"{name}_rows") for name in ("n", *outcomes)
    ]

    def aggregate_daily(counts_df: DataFrame) -> DataFrame:
        return (
            counts_df.groupBy("day", "scenario")
            .agg(*sum_exprs)
            .select("*", *outcome_rate_columns(outcomes))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrivals.commit(_count_identical_rows(batch_df), batch=batch_id)
        with _incremental_join_inputs(arrivals) as join_inputs:
            new_traffic_pairs, late_weather_pairs = (
                null_safe_join(*dfs, _KEYS) for dfs in join_inputs
            )
            pairs_df = new_traffic_pairs.union(late_weather_pairs).withColumn(
                "pairs", F.expr("traffic_rows * weather_rows")
            )
            increments_df = scenario_counts(
                Study(pairs_df, scenarios, outcomes), ["day"], weight="pairs"
            )
            with cached(increments_df.filter("n_rows > 0")) as counts_df:
                daily_table.merge(counts_df, aggregate_daily, batch_id)

    target.follow(flagged_df, process_batch)
    return daily_table.read().drop("accident_rows", "congestion_rows")


def load_or_fit_thresholds(target: StreamSink, archive: str) -> Percentiles:
    """Load the saved scenario thresholds, or fit them on the merged archive on the first run."""

    def fit() -> Percentiles:
        return risk.fit_thresholds(read_table(target.spark, archive, GOLD))

    return target.frozen("thresholds", Percentiles, fit)


def read_weather_stream(spark: SparkSession, weather: FileSource) -> DataFrame:
    """Read the weather stream with non-finite values nulled and the merged table's column names."""
    weather_df = null_non_finite(weather.parquet(spark, WEATHER_SILVER))
    return weather_df.withColumnRenamed("visibility_m", "visibility_m_weather")


@contextmanager
def _incremental_join_inputs(
    arrivals: SnapshotTable,
) -> Iterator[list[tuple[DataFrame, DataFrame]]]:
    """Yield the two (traffic, weather) inputs whose joins produce the latest batch's new pairs.

    Auto-broadcast is disabled within the context, so the sides are shuffled. For small batches,
    earlier rows are prefiltered to the batch's cities and hours. For large batches that would
    need an extra shuffle, so unmatched rows are left for the join to drop.
    """
    new_df, existing_df = arrivals.read_latest()
    earlier_df = existing_df.filter(build_range_filter(new_df, _SECOND))

    def select_side(df: DataFrame, side: str) -> DataFrame:
        return df.filter(f"side = '{side}'").select(f"{side}.*")

    with session_settings(
        arrivals.spark, _MEASURED_BROADCASTS_ONLY
    ), ExitStack() as cache_stack:
        if new_df.count() <= SMALL_BATCH_ROWS:
            matched_df = lookup_join(
                earlier_df, new_df.select(_KEYS).distinct(), _KEYS, "semi"
            )
            earlier_df = cache_stack.enter_context(cached(matched_df))
        yield [
            (
                select_side(new_df, "traffic"),
                select_side(new_df.union(earlier_df), "weather"),
            ),
            (select_side(earlier_df, "traffic"), select_side(new_df, "weather")),
        ]


def _union_streams(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Union both streams as join keys plus a ``traffic`` or ``weather`` struct, tagged by ``side``."""

    def wrap_in_struct(df: DataFrame, side: str) -> DataFrame:
        join_hour = (
            F.col(MERGE_KEY) if MERGE_KEY in df.columns else round_to_hour("date_time")
        )
        row_struct = F.struct("*").alias(side)
        return df.select(
            F.lit(side).alias("side"), "city", join_hour.alias(MERGE_KEY), row_struct
        )

    traffic_df = wrap_in_struct(traffic, "traffic")
    weather_df = wrap_in_struct(weather, "weather")
    combined_df = traffic_df.unionByName(weather_df, allowMissingColumns=True)
    return combined_df.withColumn(_SECOND, epoch_seconds(MERGE_KEY).cast("bigint"))


def _union_flagged_streams(
    spark: SparkSession,
    traffic: FileSource,
    weather: FileSource,
    percentiles: Percentiles,
) -> DataFrame:
    """Project each stream to its join keys and scenario or outcome flags, then union them."""
    join_keys = ["city", round_to_hour("date_time").alias(MERGE_KEY)]
    outcomes = risk.outcome_conditions(percentiles, TRAFFIC_SILVER.names)
    traffic_df = null_non_finite(traffic.parquet(spark, TRAFFIC_SILVER)).select(
        *join_keys,
        F.col("date_time").cast("date").alias("day"),
        risk.LOW_SPEED_SCENARIO.test(percentiles).alias(risk.LOW_SPEED_SCENARIO.flag),
        *[condition.alias(outcome) for outcome, condition in outcomes.items()],
    )
    weather_flags = [
        scenario.test(percentiles).alias(scenario.flag)
        for scenario in risk.WEATHER_SCENARIOS
    ]
    return _union_streams(
        traffic_df,
        read_weather_stream(spark, weather).select(*join_keys, *weather_flags),
    )


def _count_identical_rows(flagged_df: DataFrame) -> DataFrame:
    """Group identical rows, adding the count to the struct as ``traffic_rows`` or ``weather_rows``."""
    sides = ("traffic", "weather")
    row_count = F.col("count")
    structs_with_count = {
        side: F.col(side).withField(f"{side}_rows", row_count) for side in sides
    }
    return (
        flagged_df.groupBy("side", *_KEYS, _SECOND, *sides)
        .count()
        .withColumns(structs_with_count)
        .drop("count")
    )
