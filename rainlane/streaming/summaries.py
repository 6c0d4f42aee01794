"""Summary tables maintained incrementally by merging in each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.functions.calendar import floor_to_hour
from rainlane.functions.names import sql_text
from rainlane.operators.columns import null_non_finite
from rainlane.operators.temporal import merge_intervals
from rainlane.plans.risk import WEATHER_SCENARIOS
from rainlane.plans.updates import id_range_partition, get_latest_versions
from rainlane.runtime import cached, run_together
from rainlane.schemas import (
    LONG,
    NUMBER,
    TEXT,
    TIME,
    TRAFFIC_SILVER,
    TRAFFIC_UPDATES,
    build_schema,
)
from rainlane.streaming.feeds import FileSource, StreamSink
from rainlane.streaming.pairing import load_or_fit_thresholds, read_weather_stream

HOURLY_TRAFFIC = build_schema(
    city=TEXT,
    area=TEXT,
    hour_start=TIME,
    n_rows=LONG,
    vehicles=NUMBER,
    accidents=NUMBER,
    mean_speed_kmh=NUMBER,
    speed_total=NUMBER,
    speed_rows=LONG,
)
EPISODES = build_schema(
    city=TEXT,
    scenario=TEXT,
    first_time=TIME,
    last_time=TIME,
    n_readings=LONG,
    peak=NUMBER,
)
CURRENT_READINGS = build_schema(TRAFFIC_UPDATES, versions=LONG)
SEEN_DELIVERIES = build_schema(delivery_id=LONG, received_at=TIME)

EPISODE_GAP_MINUTES = 120


def stream_hourly_traffic(target: StreamSink, source: FileSource) -> DataFrame:
    """Incrementally aggregate silver traffic into ``hourly`` totals per city and area."""
    hourly_table = target.table("hourly", HOURLY_TRAFFIC, target.period("hour_start"))
    group_keys = ["city", "area", "hour_start"]
    additive_measures = {
        "n_rows": F.lit(1),
        "vehicles": F.col("vehicle_count"),
        "accidents": F.col("accident_count"),
        "speed_total": F.col("avg_speed_kmh"),
        "speed_rows": F.isnotnull("avg_speed_kmh").cast("int"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in additive_measures]
    mean_speed = F.try_divide("speed_total", "speed_rows")

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*group_keys)
            .agg(*sum_exprs)
            .withColumn("mean_speed_kmh", mean_speed)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(aggregate_hourly(batch_df)) as increments_df:
            hourly_table.merge(increments_df, aggregate_hourly, batch_id)

    stream_df = (
        null_non_finite(source.parquet(target.spark, TRAFFIC_SILVER))
        .withColumns({"hour_start": floor_to_hour("date_time"), **additive_measures})
        .select(*group_keys, *additive_measures)
    )
    target.follow(stream_df, process_batch)
    return hourly_table.read().drop("speed_total", "speed_rows")


def stream_weather_episodes(
    target: StreamSink, source: FileSource, archive: str
) -> DataFrame:
    """Sessionize extreme weather into ``episodes`` per city; late data may extend or merge them.

    Episodes are partitioned by end time. Those that ended more than ``EPISODE_GAP_MINUTES``
    before a batch's earliest reading cannot change, so earlier partitions are pruned.
    """
    percentiles = load_or_fit_thresholds(target, archive)
    episodes_table = target.table("episodes", EPISODES, target.period("last_time"))
    upper_tail_labels = ", ".join(
        sql_text(scenario.label) for scenario in WEATHER_SCENARIOS if scenario.upper
    )
    min_partition_expr = target.period(
        F.expr(f"min(first_time) - INTERVAL {EPISODE_GAP_MINUTES} MINUTES")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        min_partition = batch_df.select(min_partition_expr).first()[0]
        if min_partition is None:
            return
        partitions = [
            partition
            for partition in episodes_table.folders
            if partition >= min_partition
        ]
        merged_df = merge_intervals(
            episodes_table.read(partitions).unionByName(batch_df),
            ["city", "scenario"],
            "first_time",
            "last_time",
            EPISODE_GAP_MINUTES,
            n_readings="sum(n_readings)",
            peak=f"IF(scenario IN ({upper_tail_labels}), max(peak), min(peak))",
        )
        episodes_table.commit(merged_df, partitions, batch_id)

    stack_args = []
    for scenario in WEATHER_SCENARIOS:
        stack_args += [
            F.lit(scenario.label),
            F.when(scenario.test(percentiles), F.col(scenario.measure)),
        ]
    event_time = F.col("date_time")
    events_df = (
        read_weather_stream(target.spark, source)
        .select(
            "*",
            F.stack(F.lit(len(WEATHER_SCENARIOS)), *stack_args).alias(
                "scenario", "peak"
            ),
        )
        .filter("city IS NOT NULL AND peak IS NOT NULL")
        .withColumns(
            {"first_time": event_time, "last_time": event_time, "n_readings": F.lit(1)}
        )
    )
    target.follow(events_df.select(EPISODES.names), process_batch)
    return episodes_table.read()


def stream_updates(target: StreamSink, source: FileSource) -> DataFrame:
    """Upsert the latest version of each reading into ``current``, along with its version count.

    Redeliveries are deduplicated against the ``seen`` partition for their ``received_at``.
    That table is committed last, so a replayed batch still counts each delivery exactly once.
    """
    current_table = target.table(
        "current", CURRENT_READINGS, id_range_partition(target.ids_per_partition)
    )
    seen_table = target.table("seen", SEEN_DELIVERIES, target.period("received_at"))
    quarantine_table = target.table("quarantine", TRAFFIC_UPDATES)

    def merge_versions(versions_df: DataFrame) -> DataFrame:
        return get_latest_versions(versions_df, F.sum("versions").alias("versions"))

    def process_batch(updates_df: DataFrame, batch_id: int) -> None:
        seen_df = seen_table.read(seen_table.partitions_of(updates_df))
        with cached(
            updates_df.distinct().join(seen_df, "delivery_id", "anti")
        ) as new_df:
            valid_df = new_df.filter("traffic_id IS NOT NULL").withColumn(
                "versions", F.lit(1)
            )
            run_together(
                target.spark,
                lambda: current_table.merge(valid_df, merge_versions, batch_id),
                lambda: quarantine_table.commit(
                    new_df.filter("traffic_id IS NULL"), batch=batch_id
                ),
            )
            seen_table.commit(new_df, batch=batch_id)

    target.follow(source.parquet(target.spark, TRAFFIC_UPDATES), process_batch)
    return current_table.read()
