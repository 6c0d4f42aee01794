"""Time-based joins and interval merging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainlane.functions.calendar import round_to_hour
from rainlane.functions.names import column
from rainlane.functions.timestamps import epoch_seconds
from rainlane.operators.joins import (
    ROWS_PER_TASK,
    SALT,
    find_hot_keys,
    salt_hot_keys,
    salted_join,
)

MERGE_KEY = "merge_key"


def join_on_hour(
    left: DataFrame,
    right: DataFrame,
    time_col: str,
    keys: Sequence[str],
    suffixes: tuple[str, str] = ("_left", "_right"),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run a null-safe, many-to-many inner join on ``keys`` and the time rounded to the hour.

    The left timestamp is kept and the right one dropped. Other overlapping column names are
    disambiguated with ``suffixes``.
    """
    overlapping_cols = (set(left.columns) & set(right.columns)) - {time_col, *keys}

    def prepare_side(df: DataFrame, suffix: str) -> DataFrame:
        renamed_df = df.withColumnsRenamed(
            {name: name + suffix for name in overlapping_cols}
        )
        return renamed_df.withColumn(MERGE_KEY, round_to_hour(time_col))

    left = prepare_side(left, suffixes[0])
    right = prepare_side(right, suffixes[1]).drop(time_col)
    return salted_join(left, right, [MERGE_KEY, *keys], "inner", rows_per_task).drop(
        MERGE_KEY
    )


def join_nearest(
    left: DataFrame,
    right: DataFrame,
    left_time_col: str,
    right_time_col: str,
    keys: Sequence[str],
    tolerance_minutes: int,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Left as-of join on ``keys``, matching the nearest right row within ``tolerance_minutes``.

    Ties are broken by the earlier timestamp, then by the sort order of the other columns. Null
    keys never match. To avoid generating candidate pairs, both sides are unioned and sorted
    within key and day partitions, with right rows near midnight replicated to the adjacent day.
    """
    tolerance = f"INTERVAL {int(tolerance_minutes)} MINUTES"
    value_cols = [name for name in right.columns if name not in keys]
    right_df = (
        right.dropna(subset=[*keys, right_time_col])
        .groupBy(*keys, column(right_time_col).alias("_at"))
        .agg(F.min(F.struct(*value_cols)).alias("_offer"))
        .selectExpr(
            "*",
            f"explode(sequence(date(_at - {tolerance}), date(_at + {tolerance}))) AS _day",
        )
    )
    left_df = left.withColumns(
        {"_at": column(left_time_col), "_day": column(left_time_col).cast("date")}
    )
    day_keys = [*keys, "_day"]
    left_df, right_df = salt_hot_keys(
        left_df,
        right_df,
        day_keys,
        find_hot_keys(left_df, None, day_keys, rows_per_task),
    )
    partition_cols = [*day_keys, SALT]

    def last_match_sql(direction: str) -> str:
        window_spec = f"PARTITION BY {', '.join(partition_cols)} ORDER BY _at {direction}, _offer IS NULL"
        return f"last(_offer, true) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"

    backward_gap = f"_at - _before.{right_time_col}"
    forward_gap = f"_after.{right_time_col} - _at"
    nearest_sql = f"""CASE
        WHEN {backward_gap} <= least({forward_gap}, {tolerance}) THEN _before
        WHEN {forward_gap} <= {tolerance} THEN _after END"""
    return (
        left_df.unionByName(right_df, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"{last_match_sql('ASC')} AS _before",
            f"{last_match_sql('DESC')} AS _after",
        )
        .filter("_offer IS NULL")
        .withColumn("_partner", F.expr(nearest_sql))
        .select(*left.columns, "_partner.*")
    )


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    gap_minutes: int,
    **aggregations: str,
) -> DataFrame:
    """Merge time intervals that share ``keys`` and are at most ``gap_minutes`` apart.

    ``aggregations`` are SQL aggregates that can be reapplied to their partial results, such as
    ``sum`` and ``max``. Intervals starting in the same ``gap_minutes`` bucket always merge, so
    they are pre-aggregated. This bounds the window's input rows per day, even for hot keys.
    """
    agg_sql = {
        start_col: f"min({start_col})",
        end_col: f"max({end_col})",
        **aggregations,
    }
    agg_exprs = [F.expr(sql).alias(name) for name, sql in agg_sql.items()]
    bucket = F.floor(epoch_seconds(start_col) / (60 * gap_minutes))
    bucketed_df = df.groupBy(*keys, bucket.alias("_slot")).agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("_slot")
    previous_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = F.col(start_col) - previous_max_end > F.expr(
        f"INTERVAL {int(gap_minutes)} MINUTES"
    )
    return (
        bucketed_df.withColumn("_opens", is_new_interval)
        .withColumn("_span", F.count_if("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )
