"""Distribution statistics for charting numeric columns. Null and non-finite values are excluded.

The DataFrames explicitly broadcast here have only one row per column.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.calendar import TIME_PARTS, floor_to_hour
from rainlane.functions.names import column, sql_array
from rainlane.functions.numeric import finite_or_null
from rainlane.operators.cleaning import fit_iqr_fences
from rainlane.operators.columns import (
    null_non_finite,
    slot_to_column_name,
    unpivot_numeric,
    unpivot_with_stats,
    summarise_columns,
)
from rainlane.operators.joins import lookup_join
from rainlane.operators.quantiles import exact_quantiles
from rainlane.runtime import (
    CODEGEN_LIMIT_CONF,
    run_together,
    session_settings,
    create_local_df,
)
from rainlane.sources.workspace import checkpoint_reliably, stage

# Beyond this many bandwidths the Gaussian kernel is exactly zero in double precision.
_KERNEL_CUTOFF = 39
_MIN_DENSITY = 1e-30

_MOMENT_AGGREGATES = {
    "n": "count({c})",
    "mean": "avg(double({c}))",
    "std": "stddev_samp({c})",
    "lo": "double(min({c}))",
    "hi": "double(max({c}))",
    "variety": "approx_count_distinct({c}, 0.2)",
}


class Measured(NamedTuple):
    """Precomputed column statistics, shared across charts to avoid recomputation.

    Attributes:
        moments: Count, mean, standard deviation, minimum and maximum of each column.
        fences: Quartiles and box plot fences of each column.
        counts: Value counts of each column, or None if cardinality is high.
    """

    moments: DataFrame
    fences: DataFrame
    counts: DataFrame | None


def precompute_column_stats(
    df: DataFrame, columns: Sequence[str], multiplier: float = 1.5
) -> Measured:
    """Compute the statistics shared by the summary, histograms, density curves and box plots.

    Value counts are used in place of the input only if the estimated cardinality is well below
    the row count. Results are exact either way.
    """
    spark = df.sparkSession

    def compute_moments_and_counts() -> tuple[DataFrame, DataFrame | None]:
        moments = _compute_moments(df, columns, list(_MOMENT_AGGREGATES))
        rows = moments.collect()
        is_low_cardinality = 2 * sum(row.variety for row in rows) < max(
            row.n for row in rows
        )
        counts = (
            stage(_count_numeric_values(df, columns)) if is_low_cardinality else None
        )
        return create_local_df(spark, rows, moments.schema), counts

    with session_settings(spark, CODEGEN_LIMIT_CONF):
        (moments, counts), fence_stats = run_together(
            spark,
            compute_moments_and_counts,
            lambda: fit_iqr_fences(df, columns, multiplier),
        )
    return Measured(moments, fence_stats.table, counts)


def describe_numeric(
    df: DataFrame, columns: Sequence[str], measured: Measured | None = None
) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min, max and exact quartiles."""
    quantiles = {
        "min_value": 0,
        "p25": 0.25,
        "median": 0.5,
        "p75": 0.75,
        "max_value": 1,
    }
    if measured:
        renames = {"lo": "min_value", "q1": "p25", "q3": "p75", "hi": "max_value"}
        summary_df = measured.moments.join(
            measured.fences, "column_name"
        ).withColumnsRenamed(renames)
    else:
        moments = _compute_moments(df, columns, ["mean", "std"])
        summary_df = moments.join(
            exact_quantiles(df, columns, quantiles), "column_name"
        )
    std_sql = "IF(min_value = max_value, 0 * std, std) AS std"
    return summary_df.selectExpr("column_name", "n_values", "mean", std_sql, *quantiles)


def histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = 20,
    measured: Measured | None = None,
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    The bin index is ``floor((value - min) / (max - min) * bins)``. The last bin includes its
    upper edge, and the range of a constant column is widened by 0.5 on each side.
    """
    ranges = _compute_moments(df, columns, ["lo", "hi"], measured)
    values_df, count_sql = _values_with_stats(
        df, columns, _widen_ranges(ranges), measured
    )
    return _count_bins(values_df, ["column_name"], bins, _bin_sql(bins), count_sql)


def grouped_histograms(
    df: DataFrame, value_col: str, by: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compute a histogram of ``value_col`` per group, in the same format as ``histograms``.

    Ratios often fall exactly on a bin edge, so the computed bin index is corrected to agree with
    the reported edges.
    """
    values_df = df.select(*by, finite_or_null(value_col).alias("value"))
    ranges = values_df.groupBy(*by).agg(
        F.expr("min(value) AS lo"), F.expr("max(value) AS hi")
    )
    approx_bin = _bin_sql(bins)
    lower_edge = _bin_edge_sql(approx_bin, bins)
    upper_edge = _bin_edge_sql(f"{approx_bin} + 1", bins)
    index_sql = f"{approx_bin} - int(value < {lower_edge}) + int(value >= {upper_edge})"
    return _count_bins(
        lookup_join(values_df, checkpoint_reliably(_widen_ranges(ranges)), by),
        by,
        bins,
        index_sql,
    )


def density_curves(
    df: DataFrame,
    columns: Sequence[str],
    points: int = 200,
    bins: int = 20,
    measured: Measured | None = None,
) -> DataFrame:
    """Compute an exact Gaussian KDE over each column's range, using Scott's bandwidth.

    ``scaled_count`` is the density scaled to overlay a histogram with ``bins`` bins. Equal values
    are pre-aggregated, and each kernel is evaluated only at the grid points where it is nonzero.
    The number of such points shrinks as the row count grows.
    """
    non_constant = _compute_moments(
        df, columns, ["n", "std", "lo", "hi"], measured
    ).filter("lo < hi")
    grids = non_constant.selectExpr(
        "*", "std * power(n, -0.2D) AS bandwidth", f"(hi - lo) / {points - 1} AS step"
    )
    if measured and measured.counts is not None:
        value_counts = measured.counts
    else:
        grids = checkpoint_reliably(grids)
        value_counts = _count_numeric_values(df, columns)

    x_sql = f"IF(point = {points - 1}, hi, lo + point * step)"
    first_point = f"int(greatest(ceil((value - {_KERNEL_CUTOFF} * bandwidth - lo) / step) - 1, 0))"
    last_point = f"int(least(floor((value + {_KERNEL_CUTOFF} * bandwidth - lo) / step), {points - 1}))"
    kernel_sums = (
        value_counts.join(F.broadcast(grids), "column_name")
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point")
        .selectExpr(
            "column_name", "point", "count", f"({x_sql} - value) / bandwidth AS z"
        )
        .groupBy("column_name", "point")
        .agg(F.expr("sum(count * exp(-0.5D * z * z)) AS mass"))
    )
    density_sql = f"mass / (n * bandwidth * {math.sqrt(math.tau)}D)"
    return (
        grids.selectExpr("*", f"explode(sequence(0, {points - 1})) AS point")
        .join(kernel_sums, ["column_name", "point"], "left")
        .selectExpr(
            "*", f"IF({density_sql} >= {_MIN_DENSITY}, {density_sql}, 0D) AS density"
        )
        .selectExpr(
            "column_name",
            "point",
            f"{x_sql} AS x",
            "density",
            f"density * n * (hi - lo) / {bins} AS scaled_count",
        )
    )


def box_plots(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = 1.5,
    measured: Measured | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return per-column quartiles, whiskers and outlier counts, and each outlier's frequency.

    Once the quartiles are known, one pass produces both results: values within the fences are
    aggregated into one row per column. If ``measured`` is given, its precomputed fences are used
    and ``multiplier`` is ignored.
    """
    fences = (
        measured.fences if measured else fit_iqr_fences(df, columns, multiplier).table
    )
    values_df, count_sql = _values_with_stats(df, columns, fences, measured)
    outlier_sql = (
        "IF(value < lower_fence OR value > upper_fence, value, NULL) AS outlier"
    )
    grouped_df = checkpoint_reliably(
        values_df.filter("value IS NOT NULL")
        .groupBy("column_name", F.expr(outlier_sql))
        .agg(
            *map(
                F.expr,
                [f"{count_sql} AS n_rows", "min(value) AS lo", "max(value) AS hi"],
            )
        )
    )
    box_stats = (
        grouped_df.join(F.broadcast(fences), "column_name")
        .groupBy("column_name", "q1", "median", "q3")
        .agg(
            F.expr("least(min(IF(outlier IS NULL, lo, NULL)), q1) AS whisker_low"),
            F.expr("greatest(max(IF(outlier IS NULL, hi, NULL)), q3) AS whisker_high"),
            F.expr("sum(IF(outlier < q1, n_rows, 0)) AS outliers_low"),
            F.expr("sum(IF(outlier > q3, n_rows, 0)) AS outliers_high"),
        )
    )
    outliers = grouped_df.selectExpr(
        "column_name", "outlier AS value", "n_rows"
    ).dropna()
    return box_stats, outliers


def time_rollup(
    df: DataFrame,
    time: str,
    columns: Sequence[str],
    parts: Sequence[str] = tuple(TIME_PARTS),
) -> DataFrame:
    """Compute each column's count, sum, mean and exact median by hour, day, month or year.

    Totals are pre-aggregated by hour, and those partial sums are rolled up to each time part.
    """
    by = ["part", "part_value"]
    timestamped_df = df.dropna(subset=[time])
    part_values = F.posexplode(
        F.array(*[TIME_PARTS[part](column(time)) for part in parts])
    ).alias(*by)
    sum_exprs = [
        F.sum(finite_or_null(name).cast("double")).alias(name) for name in columns
    ]
    hourly_df = timestamped_df.groupBy(floor_to_hour(time).alias(time)).agg(*sum_exprs)
    exploded_df, partial_sums = (
        table.select(part_values, *map(column, columns))
        for table in (timestamped_df, hourly_df)
    )
    stats_df = compute_group_stats(exploded_df, columns, by, partial_sums)
    return stats_df.selectExpr(
        f"{sql_array(parts)}[part] AS time_part", *stats_df.columns[1:]
    )


def compute_group_stats(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str],
    partial_sums: DataFrame | None = None,
) -> DataFrame:
    """Compute ``n_values``, ``total``, ``mean`` and the exact ``median`` per group and column.

    If given, the smaller pre-aggregated ``partial_sums`` table is used to compute the totals.
    """
    totals_input = null_non_finite(df) if partial_sums is None else partial_sums
    totals = summarise_columns(totals_input, columns, by, total="sum(double({c}))")
    medians = exact_quantiles(df, columns, {"median": 0.5}, by)
    return totals.join(medians, [*by, "column_name"]).selectExpr(
        *by,
        "column_name",
        "n_values",
        "coalesce(total, 0D) AS total",
        "try_divide(total, n_values) AS mean",
        "median",
    )


def pivot_mean(
    df: DataFrame,
    value_col: str,
    down: Column,
    across: Column,
    headings: dict[object, str],
) -> DataFrame:
    """Compute the mean of ``value_col``, grouped by ``down`` and pivoted on ``across``.

    ``headings`` maps the pivot values to output column names, which fixes the schema and avoids
    an extra pass to find the distinct values.
    """
    long_df = df.select(
        down, across.alias("_across"), finite_or_null(value_col).alias("_value")
    ).dropna()
    row_key = long_df.columns[0]
    wide_df = (
        long_df.groupBy(column(row_key)).pivot("_across", list(headings)).avg("_value")
    )
    return wide_df.toDF(row_key, *headings.values())


def _compute_moments(
    df: DataFrame,
    columns: Sequence[str],
    stat_names: Sequence[str],
    measured: Measured | None = None,
) -> DataFrame:
    if measured:
        return measured.moments.select("column_name", *stat_names)
    aggregates = {name: _MOMENT_AGGREGATES[name] for name in stat_names}
    return summarise_columns(null_non_finite(df), columns, **aggregates)


def _count_numeric_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = unpivot_numeric(df, columns).dropna().groupBy("slot", "value").count()
    return counts.select(slot_to_column_name(columns), "value", "count")


def _values_with_stats(
    df: DataFrame,
    columns: Sequence[str],
    stats_df: DataFrame,
    measured: Measured | None,
) -> tuple[DataFrame, str]:
    """Return the values joined with their column's statistics, and the SQL to count them."""
    if measured and measured.counts is not None:
        return measured.counts.join(F.broadcast(stats_df), "column_name"), "sum(count)"
    return unpivot_with_stats(df, columns, stats_df), "count(1)"


def _widen_ranges(ranges: DataFrame) -> DataFrame:
    margin = F.expr("IF(lo = hi, 0.5D, 0D)")
    return ranges.withColumns({"lo": F.col("lo") - margin, "hi": F.col("hi") + margin})


def _bin_sql(bins: int) -> str:
    if bins < 1:
        raise ValueError("A histogram needs at least one bin")
    return f"floor(try_divide(value - lo, hi - lo) * {bins})"


def _bin_edge_sql(index_sql: str, bins: int) -> str:
    """Build the SQL for a bin edge. The last edge is pinned to ``hi`` to avoid rounding error."""
    return f"IF({index_sql} = {bins}, hi, lo + ({index_sql}) * (hi - lo) / {bins})"


def _count_bins(
    values_df: DataFrame,
    by: Sequence[str],
    bins: int,
    index_sql: str,
    count_sql: str = "count(1)",
) -> DataFrame:
    bin_counts = (
        values_df.filter("value IS NOT NULL")
        .groupBy(*by, "lo", "hi", F.expr(f"int(least({index_sql}, {bins - 1})) AS bin"))
        .agg(F.expr(f"{count_sql} AS count"))
        .groupBy(*by, "lo", "hi")
        .agg(F.expr("map_from_entries(collect_list(struct(bin, count))) AS counts"))
    )
    return bin_counts.selectExpr(
        "*", f"explode(sequence(0, {bins - 1})) AS bin"
    ).selectExpr(
        *by,
        "bin",
        f"{_bin_edge_sql('bin', bins)} AS bin_low",
        f"{_bin_edge_sql('bin + 1', bins)} AS bin_high",
        "coalesce(try_element_at(counts, bin), 0) AS n_values",
    )
