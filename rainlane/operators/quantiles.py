"""Exact quantiles computed without collecting a column's values in a single task.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. This module
instead builds a histogram over fixed, order-preserving buckets, with map-side aggregation.
Cumulative counts identify the bucket containing each target rank. If that bucket's minimum and
maximum are equal, the rank is resolved; otherwise only that bucket is split in another pass.
Each group is reduced to a bounded number of buckets before any window, regardless of its size.

Ungrouped data starts with fine buckets, which resolve values of up to five significant digits in
one pass. Grouped data starts with coarse buckets, to limit the buckets per task when there are
many groups. Continuous values in a large table would populate too many fine buckets, so these
are first rolled up into coarser bands, and only the bands containing a target rank are sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import sql_double
from rainlane.operators.columns import (
    null_non_finite,
    slot_to_column_name,
    unpivot_numeric,
    unpivot_with_stats,
    summarise_columns,
)
from rainlane.operators.joins import null_safe_join, estimate_size_bytes
from rainlane.runtime import estimated_bytes, create_local_df
from rainlane.sources.workspace import checkpoint_reliably

# Mantissa bits of the initial buckets, and the number of sub-buckets in each refinement pass.
_FINE_BITS, _COARSE_BITS = 17, 5
_NUM_SUB_BUCKETS = 1 << 16

# Tables below this size have too few buckets to justify the extra jobs of the band roll-up.
SMALL_TABLE_BYTES = 16 << 20

_BUCKET_AGGREGATES = ("count(value) AS n", "min(value) AS low", "max(value) AS high")
_BAND_AGGREGATES = ("sum(n) AS n", "sum(cell_rows) AS cell_rows")
_COUNT_COLUMNS = ("n_values", "n_missing")


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    median_filled: bool = False,
) -> DataFrame:
    """Compute linearly interpolated quantiles of each column's finite values, per ``by`` group.

    Returns ``by``, ``column_name``, ``n_values``, ``n_missing`` and one column for each name in
    ``probabilities``, which is null if there are no values. With ``median_filled``, quantiles are
    computed as if missing values were imputed with the median, which avoids imputing and rescanning.
    """
    if not all(0 <= probability <= 1 for probability in probabilities.values()):
        raise ValueError(
            f"Probabilities must lie between 0 and 1: {dict(probabilities)}"
        )
    quantiles = {name: _Quantile(p, median_filled) for name, p in probabilities.items()}
    steps = [{"_median": _Quantile(0.5)}, quantiles] if median_filled else [quantiles]
    ranks = [
        rank for step in steps for quantile in step.values() for rank in quantile.ranks
    ]

    buckets = _build_initial_buckets(df, columns, by, ranks)
    while buckets is not None:
        targets_df = _locate_ranks(buckets, ranks, columns, by)
        buckets = _refine_buckets(df, targets_df, by)

    result = targets_df.selectExpr(
        "*", "map_from_arrays(targets.rank, targets.low) AS ranked"
    )
    for step in steps:
        result = _interpolate(result, step)
    return result.select(*by, "column_name", *_COUNT_COLUMNS, *probabilities)


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate ``exact_quantiles`` in one pass, with relative rank error up to ``rank_error``."""
    probabilities_sql = ", ".join(map(sql_double, probabilities.values()))
    summary = summarise_columns(
        null_non_finite(df),
        columns,
        n_values="count({c})",
        n_missing="count_if({c} IS NULL)",
        found=f"percentile_approx(double({{c}}), array({probabilities_sql}), {round(1 / rank_error)})",
    )
    quantile_exprs = [
        f"found[{index}] AS {name}" for index, name in enumerate(probabilities)
    ]
    return summary.selectExpr("column_name", *_COUNT_COLUMNS, *quantile_exprs)


class _Quantile:
    """SQL expressions that locate a quantile in a column's sorted values.

    Attributes:
        position: The quantile's zero-based fractional index.
        ranks: The ranks of the observed values on either side of ``position``.
        neighbours: The values on either side, looked up in the rank-to-value map ``ranked``.

    With median imputation, the missing values form a run of ``_median`` in the middle, which
    shifts the upper half of the observed values up by ``n_missing`` positions.
    """

    def __init__(self, probability: float, median_filled: bool = False):
        n_imputed = "n_missing" if median_filled else "0"
        midpoint = "((n_values + 1) DIV 2)"
        self.position = f"({sql_double(probability)} * (n_values + {n_imputed} - 1))"
        self.ranks, self.neighbours = [], []
        for index in (f"floor({self.position})", f"ceil({self.position})"):
            rank = (
                f"IF({index} < {midpoint}, {index}, {index} - {n_imputed})"
                if median_filled
                else index
            )
            value = f"try_element_at(ranked, {rank})"
            if median_filled:
                value = f"IF({index} >= {midpoint} AND {index} < {midpoint} + {n_imputed}, _median, {value})"
            self.ranks.append(rank)
            self.neighbours.append(value)


def _interpolate(ranked_df: DataFrame, quantiles: Mapping[str, _Quantile]) -> DataFrame:
    """Add each quantile, interpolating from the nearer neighbour so that ties stay exact."""
    helper_exprs, quantile_exprs = [], []
    for name, quantile in quantiles.items():
        low = f"_low_{name}"
        high = f"_high_{name}"
        fraction = f"_share_{name}"
        helper_exprs += [
            f"{quantile.neighbours[0]} AS {low}",
            f"{quantile.neighbours[1]} AS {high}",
            f"{quantile.position} - floor({quantile.position}) AS {fraction}",
        ]
        low_offset = f"({high} - {low}) * {fraction}"
        high_offset = f"({high} - {low}) * (1 - {fraction})"
        quantile_exprs.append(
            f"IF({fraction} < 0.5D, {low} + {low_offset}, {high} - {high_offset}) AS {name}"
        )
    return ranked_df.selectExpr("*", *helper_exprs).selectExpr("*", *quantile_exprs)


def _truncate_mantissa(value: str, bits: int) -> Column:
    """Reduce the mantissa of ``value`` to ``bits`` by Veltkamp splitting, which preserves order.

    Extreme magnitudes are clamped, which bounds the number of buckets.
    """
    scaled = f"{value} * {sql_double(2 ** (52 - bits) + 1)}"
    min_magnitude = sql_double(2**-32)
    max_magnitude = sql_double(2**64)
    return F.expr(f"""CASE
        WHEN abs({value}) < {min_magnitude} THEN 0D
        WHEN abs({value}) > {max_magnitude} THEN sign({value}) * {max_magnitude}
        ELSE {scaled} - ({scaled} - {value}) END""")


def _build_initial_buckets(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Build the first-pass histogram, with one row per bucket (``cell``).

    Each bucket has ``n`` values from ``low`` to ``high``, and ``below`` counts the values in
    earlier buckets. Buckets far from all ``ranks`` may be pruned.
    """
    buckets = (
        unpivot_numeric(df, columns, by)
        .groupBy(
            *by,
            "slot",
            _truncate_mantissa("value", _COARSE_BITS if by else _FINE_BITS).alias(
                "cell"
            ),
        )
        .agg(
            *map(F.expr, _BUCKET_AGGREGATES),
            F.expr("count(1) AS cell_rows"),
            slot_to_column_name(columns),
        )
    )
    if by or estimated_bytes(df) < SMALL_TABLE_BYTES:
        return _with_cumulative_counts(buckets, [*by, "column_name"], "cell")

    buckets = checkpoint_reliably(buckets).withColumn(
        "band", _truncate_mantissa("cell", _COARSE_BITS)
    )
    band_totals = buckets.groupBy("column_name", "band").agg(
        *map(F.expr, _BAND_AGGREGATES)
    )
    contains_rank = " OR ".join(
        f"({rank}) - below BETWEEN 0 AND n - 1" for rank in ranks
    )
    bands = _with_cumulative_counts(band_totals, ["column_name"], "band").filter(
        f"band IS NULL OR {contains_rank}"
    )
    # At most one band per column and rank is broadcast.
    target_bands = F.broadcast(
        bands.selectExpr("column_name", "band", "below AS start", *_COUNT_COLUMNS)
    )
    running_total = "sum(n) OVER (PARTITION BY column_name, band ORDER BY cell)"
    candidate_buckets = null_safe_join(buckets, target_bands, ["column_name", "band"])
    return candidate_buckets.selectExpr("*", f"start + {running_total} - n AS below")


def _with_cumulative_counts(
    buckets: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {order_by}"
    frame_prefix = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return buckets.selectExpr(
        "*",
        f"sum(n) OVER ({frame_prefix} CURRENT ROW) - n AS below",
        f"sum(n) OVER ({frame_prefix} UNBOUNDED FOLLOWING) AS n_values",
        f"sum(cell_rows - n) OVER ({frame_prefix} UNBOUNDED FOLLOWING) AS n_missing",
    )


def _locate_ranks(
    buckets: DataFrame, ranks: Sequence[str], columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Materialise one pass, returning ``targets`` (each rank and its bucket) per group and column.

    The null bucket is retained so that columns without values stay in the result. Without groups
    the result has one row per column and is collected to the driver.
    """
    target = "IF(low IS NULL, NULL, struct(rank, below, low, high))"
    targets_df = (
        buckets.selectExpr("*", f"explode(array({', '.join(ranks)})) AS rank")
        .filter("low IS NULL OR (below <= rank AND rank < below + n)")
        .groupBy(*by, "column_name", *_COUNT_COLUMNS)
        .agg(F.expr(f"collect_set({target}) AS targets"))
    )
    if by:
        return checkpoint_reliably(targets_df)
    rows_by_column = {row.column_name: row for row in targets_df.collect()}
    all_rows = [rows_by_column.get(name, (name, 0, 0, [])) for name in columns]
    return create_local_df(targets_df.sparkSession, all_rows, targets_df.schema)


def _refine_buckets(
    df: DataFrame, targets_df: DataFrame, by: Sequence[str]
) -> DataFrame | None:
    """Split target buckets that contain multiple distinct values, or return None if none do.

    Resolved ranks are carried forward as single-value buckets.
    """
    unresolved = targets_df.filter("exists(targets, t -> t.low < t.high)")
    if by:
        columns, size_bytes = unresolved.select(
            F.collect_set("column_name"), estimate_size_bytes()
        ).first()
    else:
        columns = [row.column_name for row in unresolved.collect()]
        size_bytes = 0
    if not columns:
        return None

    keys = [*by, "column_name"]
    bounds_sql = "transform(targets, t -> struct(t.below AS start, t.low, t.high))"
    bounds = unresolved.selectExpr(
        *keys, *_COUNT_COLUMNS, f"inline(array_distinct({bounds_sql}))"
    )
    sub_bucket = F.expr(
        f"floor((value - low) / (high - low) * {_NUM_SUB_BUCKETS}) AS cell"
    )
    sub_buckets = (
        unpivot_with_stats(
            df, sorted(columns), bounds.filter("low < high"), by, size_bytes
        )
        .filter("value BETWEEN low AND high")
        .groupBy(*keys, *_COUNT_COLUMNS, "start", sub_bucket)
        .agg(*map(F.expr, _BUCKET_AGGREGATES))
    )
    resolved = (
        targets_df.selectExpr(*keys, *_COUNT_COLUMNS, "inline_outer(targets)")
        .filter("low <=> high")
        .selectExpr(
            *keys,
            *_COUNT_COLUMNS,
            "rank AS start",
            "0 AS cell",
            "1 AS n",
            "low",
            "high",
        )
    )
    running_total = f"sum(n) OVER (PARTITION BY {', '.join(keys)}, start ORDER BY cell)"
    combined = sub_buckets.unionByName(resolved).repartition(*keys)
    return combined.selectExpr("*", f"start + {running_total} - n AS below")
