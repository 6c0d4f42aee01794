"""Range predicates that prune a table scan to the rows relevant to a small batch."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import column
from rainlane.functions.timestamps import epoch_seconds


def build_range_filter(
    batch_df: DataFrame,
    column_name: str,
    max_ranges: int = 32,
    until: str | None = None,
) -> Column:
    """Build a predicate covering the batch's non-null values in an integer or timestamp column.

    The predicate is an OR of at most ``max_ranges`` literal ranges. A Parquet scan uses integer
    ranges to skip pages, and timestamp ranges to filter rows as it reads them. Outliers get
    their own narrow ranges instead of widening the main one.

    With ``until``, each row represents the inclusive interval from ``column_name`` to ``until``.
    """
    dtype = dict(batch_df.dtypes)[column_name]
    value = column(column_name)
    numeric_value = (
        epoch_seconds(column_name) if dtype == "timestamp_ntz" else value.cast("double")
    )
    end = column(until or column_name).alias("_end")
    values = batch_df.select(value, end, numeric_value.alias("_number")).dropna()
    low, high = values.selectExpr("min(_number)", "max(_number)").first()
    if low is None:
        return F.lit(False)
    bucket = F.least(
        F.width_bucket("_number", F.lit(low), F.lit(high), F.lit(max_ranges)),
        F.lit(max_ranges),
    )
    bounds = values.groupBy(bucket).agg(
        F.min(value).cast("string"), F.max("_end").cast("string")
    )
    predicates = (
        (value >= F.lit(lower).cast(dtype)) & (value <= F.lit(upper).cast(dtype))
        for _, lower, upper in sorted(bounds.collect())
    )
    return reduce(operator.or_, predicates)
