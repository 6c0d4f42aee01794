"""Parsing, missing value imputation, outlier clipping and deduplication.

Every statistic has a ``fit_*`` function and a matching expression, so a job can fit many
columns in one pass, apply them in one projection, and reuse them on later data. The
``impute_*`` and ``clip_iqr`` operators do both steps for a single rule.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import column, sql_double
from rainlane.functions.numeric import clip_range, finite_or_null, parse_double
from rainlane.functions.timestamps import (
    VALID_YEARS,
    epoch_seconds,
    from_epoch_seconds,
    parse_timestamp,
    repair_timestamp_text,
)
from rainlane.operators.columns import (
    null_non_finite,
    unpivot_text,
    with_column_no_pushdown,
)
from rainlane.operators.quantiles import exact_quantiles
from rainlane.operators.statistics import Statistics
from rainlane.runtime import create_local_df
from rainlane.sources.workspace import checkpoint_reliably

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def parse_time_column(
    df: DataFrame,
    source_col: str,
    target_col: str | None = None,
    day_first: bool = True,
    years: tuple[int, int] = VALID_YEARS,
) -> DataFrame:
    """Repair and parse mixed-format timestamp strings into ``target_col``, by default in place."""
    repaired_df = with_column_no_pushdown(
        df, "_repaired", repair_timestamp_text(source_col)
    )
    parsed = parse_timestamp("_repaired", day_first, years)
    return repaired_df.withColumn(target_col or source_col, parsed).drop("_repaired")


def coerce_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as finite doubles, once per value. Invalid values become null."""
    parsed_df = df.withColumns({name: parse_double(name) for name in columns})
    return null_non_finite(parsed_df, columns)


def fit_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> Statistics:
    """Compute the exact ``median`` of each column, in epoch seconds for timestamps."""
    medians = exact_quantiles(
        _timestamps_to_seconds(df, columns), columns, {"median": 0.5}, by
    )
    return Statistics(medians, columns, by)


def fit_iqr_fences(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float,
    by: Sequence[str] = (),
    median_filled: bool = False,
) -> Statistics:
    """Compute the quartiles, ``lower_fence`` and ``upper_fence`` of each column.

    The fences lie ``multiplier`` IQRs below Q1 and above Q3.
    """
    numeric_df = _timestamps_to_seconds(df, columns)
    margin_sql = f"{sql_double(multiplier)} * (q3 - q1)"
    fences = exact_quantiles(
        numeric_df, columns, QUARTILES, by, median_filled
    ).selectExpr(
        "*", f"q1 - {margin_sql} AS lower_fence", f"q3 + {margin_sql} AS upper_fence"
    )
    return Statistics(fences, columns, by)


def fit_modes(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> Statistics:
    """Compute the ``mode`` of each string column, breaking ties by the smallest value.

    Uses a distributed aggregation because Spark's ``mode`` counts values in a single task.
    """
    non_null_df = unpivot_text(df, columns, by).filter("value IS NOT NULL")
    counts = non_null_df.groupBy(*by, "column_name", "value").agg(
        F.expr("count(1) AS n")
    )
    modes = counts.groupBy(*by, "column_name").agg(
        F.expr("min(struct(-n, value)).value AS mode")
    )
    if by:
        return Statistics(checkpoint_reliably(modes), columns, by)
    return Statistics(
        create_local_df(df.sparkSession, modes.collect(), modes.schema), columns
    )


def fill_with_median(name: str, stats: Statistics) -> Column:
    """Replace null and non-finite values in a numeric column with its fitted median."""
    return F.coalesce(finite_or_null(name), stats.of(name, "median"))


def fill_with_median_timestamp(name: str, stats: Statistics) -> Column:
    """Replace nulls in a ``timestamp_ntz`` column with its fitted median."""
    return F.coalesce(column(name), from_epoch_seconds(stats.of(name, "median")))


def fill_with_mode(name: str, stats: Statistics) -> Column:
    """Replace nulls in a string column with its fitted mode."""
    return F.coalesce(column(name), stats.of(name, "mode"))


def clip_to_fences(name: str, stats: Statistics) -> Column:
    """Clip a numeric column to its fitted IQR fences."""
    return clip_range(
        name, stats.of(name, "lower_fence"), stats.of(name, "upper_fence")
    )


def impute_median(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values in numeric columns with the exact median."""
    stats = fit_medians(df, columns, by)
    return stats.apply(df, {name: fill_with_median(name, stats) for name in columns})


def impute_timestamp_median(
    df: DataFrame, name: str, by: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values in a ``timestamp_ntz`` column with the exact median."""
    stats = fit_medians(df, [name], by)
    return stats.apply(df, {name: fill_with_median_timestamp(name, stats)})


def impute_mode(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Impute missing values in string columns with the most frequent value."""
    stats = fit_modes(df, columns, by)
    return stats.apply(df, {name: fill_with_mode(name, stats) for name in columns})


def clip_iqr(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = 3.0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Clip columns to ``multiplier`` interquartile ranges below Q1 and above Q3."""
    stats = fit_iqr_fences(df, columns, multiplier, by)
    return stats.apply(df, {name: clip_to_fences(name, stats) for name in columns})


def dedupe(df: DataFrame, ignoring: str | None = None) -> DataFrame:
    """Drop duplicate rows, treating nulls as equal.

    Rows that differ only in the ``ignoring`` column also count as duplicates, and the minimum
    value of that column is kept.
    """
    if ignoring is None:
        return df.distinct()
    key_cols = [column(name) for name in df.columns if name != ignoring]
    deduped_df = df.groupBy(*key_cols).agg(F.min(column(ignoring)).alias(ignoring))
    return deduped_df.select(*map(column, df.columns))


def _timestamps_to_seconds(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    ntz_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz" and name in columns
    ]
    return df.withColumns({name: epoch_seconds(name) for name in ntz_cols})
