"""Data profiling jobs for inspecting tables before downstream use."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.calendar import year_month
from rainlane.functions.names import column
from rainlane.functions.text import is_digits
from rainlane.operators import profiling
from rainlane.operators.cleaning import parse_time_column
from rainlane.operators.columns import (
    null_missing_tokens,
    null_non_finite,
    summarise_columns,
)
from rainlane.operators.distributions import box_plots
from rainlane.operators.sketches import quantile_sketches, roll_up_sketches
from rainlane.plans.ingest import (
    SOURCE_COLUMNS,
    read_source_records,
    split_malformed_records,
)
from rainlane.runtime import run_together, repartition_small_scan
from rainlane.schemas import (
    CATEGORICAL_COLUMNS,
    GOLD,
    MERGED_MEASURES,
    COLUMN_ROLES,
    TRAFFIC_MEASURES,
    WEATHER_MEASURES,
)
from rainlane.sources.files import is_parquet, read_table, write_parquet
from rainlane.sources.filesystem import write_report
from rainlane.sources.snapshots import SnapshotTable
from rainlane.sources.workspace import checkpoint_reliably, stage

# Minimum number of values, all identical, required to flag a sensor as stuck.
STUCK_SENSOR_THRESHOLD = 30

# Maximum number of most frequent values and example rows listed in a report.
NUM_TOP_VALUES = 10


def read_dataset(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Read a flat Parquet or CSV table. For CSV, null missing-value tokens and infer types."""
    df = read_table(spark, source, output=output)
    if SnapshotTable.is_at(spark, source) or is_parquet(spark, source):
        return df
    return profiling.infer_types(null_missing_tokens(df))


def union_with_label(
    tables: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Union the tables, prepending a ``label_col`` column with each row's table name."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.union, labelled_dfs)


def sensor_health(readings: DataFrame) -> DataFrame:
    """Summarise each measure per city and mark its sensor ``absent``, ``stuck`` or ``ok``.

    The per-city models must skip cities with an absent or stuck sensor.
    """
    stats_df = summarise_columns(
        null_non_finite(readings),
        MERGED_MEASURES,
        ["city"],
        n_rows="count(1)",
        n_values="count({c})",
        min_value="min({c})",
        max_value="max({c})",
    )
    status_expr = f"""CASE WHEN n_values = 0 THEN 'absent'
        WHEN n_values >= {STUCK_SENSOR_THRESHOLD} AND min_value = max_value THEN 'stuck' ELSE 'ok' END"""
    return stats_df.withColumn("status", F.expr(status_expr))


def profile_raw_feed(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Profile a raw feed before cleaning, using a single value-frequency aggregation.

    The sections are ``top`` (ten most frequent values), ``spelling`` (all categorical values),
    ``digits`` (whether measures are digits only) and ``bad_time`` (unparseable timestamps). Each
    has ``column_name``, ``value``, ``n_cells`` and ``pct``, the percentage of rows.
    """
    counts_df = checkpoint_reliably(profiling.value_frequencies(raw_df, raw_df.columns))
    n_cells = counts_df.selectExpr("coalesce(sum(n_rows), 0)").first()[0]

    def get_counts(*names: str) -> DataFrame:
        return counts_df.filter(F.col("column_name").isin(*names))

    frequency_order = [F.desc("n_rows"), F.asc("value")]
    digits_flag = F.when(is_digits("value"), "yes").otherwise("no").alias("value")
    measure_counts_df = get_counts(*TRAFFIC_MEASURES, *WEATHER_MEASURES)
    sections = {
        "top": profiling.top_k_per_group(
            counts_df.dropna(), ["column_name"], frequency_order, NUM_TOP_VALUES
        ),
        "spelling": get_counts(*CATEGORICAL_COLUMNS),
        "digits": measure_counts_df.groupBy("column_name", digits_flag).agg(
            F.sum("n_rows").alias("n_rows")
        ),
        "bad_time": parse_time_column(get_counts("date_time"), "value", "time").filter(
            "time IS NULL"
        ),
    }
    pct_expr = f"try_divide(100 * n_rows, {n_cells // len(raw_df.columns)}) AS pct"
    return {
        name: section.selectExpr("column_name", "value", "n_rows AS n_cells", pct_expr)
        for name, section in sections.items()
    }


def write_raw_report(
    raw_df: DataFrame, output: str, **extra_metrics: int
) -> dict[str, DataFrame]:
    """Write and return the ``profile_raw_feed`` sections, and report rows, nulls and invalid timestamps."""
    spark = raw_df.sparkSession
    sections = profile_raw_feed(raw_df)

    def summarise_invalid_timestamps() -> dict:
        if "date_time" not in raw_df.columns:
            return {}
        parsed_df = parse_time_column(
            raw_df.withColumn("_time", raw_df["date_time"].cast("string")), "_time"
        )
        invalid_df = (
            parsed_df.filter("_time IS NULL")
            .drop("_time")
            .orderBy(*map(column, raw_df.columns))
        )
        count, pct = sections["bad_time"].selectExpr("sum(n_cells)", "sum(pct)").first()
        return {
            "unreadable_times": count or 0,
            "unreadable_time_pct": pct or 0.0,
            "unreadable_time_examples": [
                row.asDict() for row in invalid_df.take(NUM_TOP_VALUES)
            ],
        }

    audit, null_counts, timestamp_metrics, *written_dfs = run_together(
        spark,
        lambda: profiling.table_audit(raw_df).first().asDict(),
        lambda: dict(
            profiling.null_profile(raw_df).select("column_name", "nulls").collect()
        ),
        summarise_invalid_timestamps,
        *[
            partial(write_parquet, df, f"{output}/{name}")
            for name, df in sections.items()
        ],
    )
    write_report(
        spark,
        output,
        {**audit, **extra_metrics, "nulls": null_counts, **timestamp_metrics},
    )
    return dict(zip(sections, written_dfs, strict=True))


def run_raw_profile(
    spark: SparkSession, source: str, output: str, brief: bool = False
) -> DataFrame:
    """Write a raw feed's ``profile`` and, unless ``brief``, the ``profile_raw_feed`` sections."""
    raw_df = null_missing_tokens(
        repartition_small_scan(read_table(spark, source, output=output))
    )
    profile_df = profiling.describe_categorical(raw_df, raw_df.columns)
    if brief:
        return _write_with_audit(raw_df, profile_df, output, "profile")
    write_raw_report(raw_df, output)
    return write_parquet(profile_df, f"{output}/profile")


def run_delivery_profile(
    spark: SparkSession, source: str, output: str, kind: str = "traffic"
) -> DataFrame:
    """Write the ``profile_raw_feed`` sections for source files and ``quarantine`` overlong records."""
    columns = SOURCE_COLUMNS[kind]
    overlong_line = F.when(F.col("overlong"), F.col("line")).alias("line")
    records_df = read_source_records(spark, source, kind)
    staged_df = stage(
        records_df.select("upload_id", "overlong", overlong_line, *columns)
    )
    raw_df, overlong_df = split_malformed_records(staged_df, columns)
    n_overlong = write_parquet(overlong_df, f"{output}/quarantine").count()
    sections = write_raw_report(
        raw_df.drop("upload_id"), output, overlong_records=n_overlong
    )
    return union_with_label(sections, "section")


def run_overview(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write a table's ``overview``: the type, role, null count and cardinality of each column."""
    df = repartition_small_scan(read_dataset(spark, source, output))
    overview_df = profiling.column_summary(df, COLUMN_ROLES)
    return _write_with_audit(df, overview_df, output, "overview")


def run_box_plots(
    spark: SparkSession,
    source: str,
    output: str,
    columns: Sequence[str] = tuple(MERGED_MEASURES),
) -> DataFrame:
    """Compute box plot statistics and write each column's ``outliers`` with their counts."""
    stats_df, outliers_df = box_plots(read_dataset(spark, source, output), columns)
    write_parquet(outliers_df, f"{output}/outliers")
    return stats_df


def run_speed_quantiles(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write speed ``sketches`` per city and month, and estimate percentiles at each rollup level."""
    group_cols = ["city", "month"]
    readings = read_table(spark, source, GOLD).withColumn(
        "month", year_month("date_time")
    )
    sketches_df = write_parquet(
        quantile_sketches(readings, "avg_speed_kmh", group_cols), f"{output}/sketches"
    )
    return roll_up_sketches(
        sketches_df, group_cols, {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    )


def _write_with_audit(
    df: DataFrame, summary_df: DataFrame, output: str, name: str
) -> DataFrame:
    spark = df.sparkSession
    written_df, _ = run_together(
        spark,
        lambda: write_parquet(summary_df, f"{output}/{name}"),
        lambda: write_report(spark, output, profiling.table_audit(df).first().asDict()),
    )
    return written_df
