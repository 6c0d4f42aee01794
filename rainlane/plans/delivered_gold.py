"""Build the gold table directly from delivered CSV files, without imputation or clipping."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.numeric import parse_bigint
from rainlane.operators.cleaning import coerce_to_double
from rainlane.operators.join_times import drop_time_zone
from rainlane.operators.validation import InvalidInputError
from rainlane.plans.gold import merge_readings, write_gold
from rainlane.plans.ingest import read_source_records
from rainlane.runtime import run_together
from rainlane.schemas import TRAFFIC_SILVER, WEATHER_SILVER, measures
from rainlane.sources.csv_tables import write_csv
from rainlane.sources.files import write_parquet
from rainlane.sources.filesystem import write_report
from rainlane.sources.workspace import stage

_SCHEMAS = {"traffic": TRAFFIC_SILVER, "weather": WEATHER_SILVER}
_JOIN_COLUMNS = ("date_time", "city")

# SQL predicate for each rejection reason. The first matching reason is recorded.
_REJECT_CONDITIONS = {
    "overlong": "overlong",
    "no_time": "date_time IS NULL",
    "no_city": "city IS NULL",
}


def run_delivered_merge(
    spark: SparkSession,
    traffic: str,
    weather: str,
    output: str,
    time_formats: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Join the delivered feeds and write ``gold``, ``gold_csv`` and an audit report.

    Timestamps may be ISO strings, day-first with slashes, or in one of ``time_formats``. Overlong
    records and those missing a timestamp or city are written to ``quarantine``. If ``strict``, a
    missing join column or an invalid timestamp fails the job before any output is written.
    """
    sources = {"traffic": traffic, "weather": weather}
    read_tasks = [
        partial(_stage_typed_feed, spark, path, kind, time_formats)
        for kind, path in sources.items()
    ]
    feed_dfs, counts = zip(*run_together(spark, *read_tasks), strict=True)
    counts = dict(zip(sources, counts, strict=True))
    if strict:
        for kind, feed_counts in counts.items():
            _raise_on_invalid_records(kind, feed_counts)

    valid_dfs = (
        df.filter("reason IS NULL").select(schema.names)
        for df, schema in zip(feed_dfs, _SCHEMAS.values(), strict=True)
    )
    gold_df, audit = write_gold(merge_readings(*valid_dfs), f"{output}/gold")
    rejected_dfs = (
        df.filter("reason IS NOT NULL").select(
            "feed", "upload_id", "file", "reason", "line"
        )
        for df in feed_dfs
    )
    run_together(
        spark,
        lambda: write_csv(gold_df, f"{output}/gold_csv"),
        lambda: write_parquet(
            reduce(DataFrame.union, rejected_dfs), f"{output}/quarantine"
        ),
    )
    write_report(spark, output, {**counts, **audit})
    return gold_df


def _stage_typed_feed(
    spark: SparkSession, source: str, kind: str, time_formats: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Cast and stage a feed; return its records with any rejection ``reason``, and error counts."""
    schema = _SCHEMAS[kind]
    records_df = coerce_to_double(
        read_source_records(spark, source, kind), measures(schema)
    )
    reason = F.coalesce(
        *[F.when(F.expr(sql), name) for name, sql in _REJECT_CONDITIONS.items()]
    )
    typed_df = drop_time_zone(
        records_df, "date_time", formats=time_formats, loose=False
    ).withColumns(
        {
            f"{kind}_id": parse_bigint(f"{kind}_id"),
            "reason": reason,
            "feed": F.lit(kind),
        }
    )
    observation = Observation()
    observed_df = typed_df.observe(
        observation,
        F.count("*").alias("records"),
        F.count("reason").alias("set_aside"),
        *[
            F.count_if(F.col("reason") == name).alias(name)
            for name in _REJECT_CONDITIONS
        ],
        *[
            F.count_if(F.col("positions")[schema.names.index(name)] < 0).alias(
                f"no_{name}_column"
            )
            for name in _JOIN_COLUMNS
        ],
    )
    rejected_line = F.when(F.isnotnull("reason"), F.col("line")).alias("line")
    staged_df = stage(
        observed_df.select(
            *schema.names, "feed", "upload_id", "file", "reason", rejected_line
        )
    )
    return staged_df, observation.get


def _raise_on_invalid_records(kind: str, counts: dict[str, int]) -> None:
    for name in _JOIN_COLUMNS:
        if record_count := counts[f"no_{name}_column"]:
            raise InvalidInputError(
                f"{kind} lacks the column {name} in {record_count} records"
            )
    if counts["no_time"]:
        raise InvalidInputError(
            f"{kind} has {counts['no_time']} invalid values in date_time"
        )
