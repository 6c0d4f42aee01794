"""Dashboard preview and chart tables for a dataset with an arbitrary schema."""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from rainlane.functions.calendar import day_of_week, hour_of_day
from rainlane.functions.names import column
from rainlane.functions.randomness import RowRandomizer
from rainlane.operators import distributions, profiling, sampling
from rainlane.operators.cleaning import parse_time_column
from rainlane.operators.join_times import drop_time_zone
from rainlane.plans.profiles import union_with_label, read_dataset
from rainlane.runtime import run_together, create_local_df
from rainlane.schemas import COLUMN_ROLES
from rainlane.sources.files import write_parquet
from rainlane.sources.filesystem import write_report
from rainlane.sources.workspace import stage

# Common schema for the nested counts, rollups and heat map.
GROUPED_CHART_SCHEMA = """column_a string, value_a string, column_b string, value_b string, n bigint,
    total double, mean double, median double"""
GROUPED_CHART_NAMES = ("nested", "rollup", "heatmap")


def weekday_hour_volume(readings: DataFrame) -> DataFrame:
    """Pivot the mean vehicle count into one row per weekday and one column per hour."""
    return distributions.pivot_mean(
        _with_weekday_and_hour(readings),
        "vehicle_count",
        down=F.col("day_of_week"),
        across=F.col("hour").try_cast("int"),
        headings={hour: f"h{hour}" for hour in range(24)},
    )


def part_rollups(
    table: DataFrame, parts: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Aggregate each measure by each time-part column, never grouping a column by itself."""
    stack_args = [
        expr for part in parts for expr in (F.lit(part), column(part).cast("string"))
    ]
    unpivoted_df = table.select(
        F.stack(F.lit(len(parts)), *stack_args).alias("_a", "_b"),
        *map(column, measures),
    )
    stats_df = distributions.compute_group_stats(
        unpivoted_df.dropna(subset="_b"), measures, ["_a", "_b"]
    )
    renames = {
        "_a": "column_a",
        "_b": "value_a",
        "column_name": "column_b",
        "n_values": "n",
    }
    return _to_grouped_chart_schema(
        stats_df.filter("_a <> column_name").withColumnsRenamed(renames)
    )


def heat_map(table: DataFrame) -> DataFrame:
    """Compute vehicle count statistics by weekday and hour."""
    volume_df = _with_weekday_and_hour(table).selectExpr(
        "string(day_of_week) AS value_a", "string(hour) AS value_b", "vehicle_count"
    )
    keys = ["value_a", "value_b"]
    stats_df = distributions.compute_group_stats(
        volume_df.dropna(subset=keys), ["vehicle_count"], keys
    )
    chart_cols = {
        "column_a": F.lit("day_of_week"),
        "column_b": F.lit("hour"),
        "n": F.col("n_values"),
    }
    return _to_grouped_chart_schema(stats_df.withColumns(chart_cols))


def write_charts(table: DataFrame, output: str, bins: int = 20) -> dict[str, DataFrame]:
    """Write and return the chart tables that the schema supports, and report those skipped."""
    spark, metrics = table.sparkSession, {}
    if "date_time" in table.columns:
        table = _normalize_timestamps(table)
        metrics["rows_without_time"] = table.filter("date_time IS NULL").count()

    def write_chart(
        name: str, build: Callable[[], DataFrame | dict]
    ) -> dict[str, DataFrame]:
        result = build()
        tables = result if isinstance(result, dict) else {name: result}
        return {key: write_parquet(df, f"{output}/{key}") for key, df in tables.items()}

    builders, skipped = _plan_charts(table, bins)
    written_tables = run_together(
        spark, *[partial(write_chart, *chart) for chart in builders.items()]
    )
    write_report(spark, output, {**metrics, "skipped": skipped})
    return reduce(dict.__or__, written_tables)


def union_grouped_charts(charts: dict[str, DataFrame]) -> DataFrame:
    """Union the nested count, rollup and heat map tables present in ``charts``."""
    return union_with_label(
        {name: charts[name] for name in GROUPED_CHART_NAMES if name in charts}, "chart"
    )


def run_dashboard(
    spark: SparkSession, source: str, output: str, bins: int = 20
) -> DataFrame:
    """Write the preview and chart tables for any flat table, and return their names and paths."""
    charts = write_charts(read_dataset(spark, source, output), output, bins)
    paths = [(name, f"{output}/{name}") for name in charts]
    return create_local_df(spark, paths, "table_name string, path string")


def _plan_charts(
    table: DataFrame, bins: int
) -> tuple[dict[str, Callable], dict[str, str]]:
    """Return builders for the charts that the schema supports, and skip reasons for the rest.

    Statistics shared by the univariate charts are computed once here.
    """
    cols_by_role = profiling.group_columns_by_role(table, COLUMN_ROLES)
    numeric_cols, categorical_cols, time_part_cols = (
        cols_by_role.get(r, []) for r in ("numeric", "categorical", "time_part")
    )
    numeric_cols = numeric_cols + [
        c for c in time_part_cols if isinstance(table.schema[c].dataType, NumericType)
    ]
    has_timestamp = "date_time" in table.columns
    has_weekday_hour = has_timestamp or {"day_of_week", "hour"} <= set(table.columns)
    sort_cols = ["date_time", *table.columns] if has_timestamp else table.columns
    column_stats = (
        distributions.precompute_column_stats(table, numeric_cols)
        if numeric_cols
        else None
    )

    def build_box_plots() -> dict[str, DataFrame]:
        tables = distributions.box_plots(table, numeric_cols, measured=column_stats)
        return dict(zip(("boxes", "outliers"), tables, strict=True))

    builders_by_requirement = {
        ("a column", True): {
            "head": partial(sampling.head, table, sort_cols),
            "tail": partial(sampling.tail, table, sort_cols),
            "sample": partial(
                sampling.sample_rows, table, RowRandomizer(table.columns)
            ),
        },
        ("a category", bool(categorical_cols)): {
            "value_counts": partial(profiling.value_counts, table, categorical_cols),
        },
        ("two categories", len(categorical_cols) > 1): {
            "nested": lambda: _to_grouped_chart_schema(
                profiling.pair_counts(table, categorical_cols)
            ),
        },
        ("a measure", bool(numeric_cols)): {
            "numeric_summary": partial(
                distributions.describe_numeric, table, numeric_cols, column_stats
            ),
            "histograms": partial(
                distributions.histograms, table, numeric_cols, bins, column_stats
            ),
            "density_curves": partial(
                distributions.density_curves,
                table,
                numeric_cols,
                bins=bins,
                measured=column_stats,
            ),
            "boxes": build_box_plots,
        },
        ("a measure and date_time", bool(numeric_cols and has_timestamp)): {
            "time_rollup": partial(
                distributions.time_rollup, table, "date_time", numeric_cols
            ),
        },
        (
            "a measure and hour, day, month or year",
            bool(numeric_cols and time_part_cols),
        ): {
            "rollup": partial(part_rollups, table, time_part_cols, numeric_cols),
        },
        (
            "vehicle_count by weekday and hour",
            "vehicle_count" in numeric_cols and has_weekday_hour,
        ): {
            "heatmap": partial(heat_map, table),
            "weekday_hours": partial(weekday_hour_volume, table),
        },
    }
    supported, skipped = {}, {}
    for (requirement, is_met), builders in builders_by_requirement.items():
        if is_met:
            supported |= builders
        else:
            skipped |= dict.fromkeys(builders, f"needs {requirement}")
    return supported, skipped


def _normalize_timestamps(table: DataFrame) -> DataFrame:
    """Convert ``date_time`` to wall-clock time, using the cleaning parser for malformed strings."""
    if dict(table.dtypes)["date_time"] != "string":
        return drop_time_zone(table, "date_time")
    parsed_df = drop_time_zone(
        parse_time_column(table, "date_time", "_mended"), "date_time"
    )
    return stage(
        parsed_df.withColumn("date_time", F.coalesce("date_time", "_mended")).drop(
            "_mended"
        )
    )


def _with_weekday_and_hour(table: DataFrame) -> DataFrame:
    derived = {
        "day_of_week": day_of_week("date_time"),
        "hour": hour_of_day("date_time"),
    }
    return table.withColumns(
        {name: derived[name] for name in derived if name not in table.columns}
    )


def _to_grouped_chart_schema(df: DataFrame) -> DataFrame:
    return df.to(StructType.fromDDL(GROUPED_CHART_SCHEMA))
