"""Previews, exact-size samples and random permutations, deterministic under any partitioning.

Rows are randomised by ordering on a hash of their key. The hash is uniform, so its leading bits
split the table into evenly sized buckets. A row's global rank is the number of rows in earlier
buckets plus its rank within its own bucket, which avoids a global sort or window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainlane.functions.names import column
from rainlane.functions.randomness import RowRandomizer
from rainlane.runtime import get_shuffle_partitions, create_local_df

# Bucket offsets are computed in a single task and broadcast, so the bucket count is capped.
_MAX_BUCKET_BITS = 20


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in ascending order, with their ``position``."""
    return _with_position(df.orderBy(*map(column, order_by)).limit(n), order_by)


def tail(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the last ``n`` rows in ascending order, with their ``position`` in the result."""
    return _with_position(
        df.orderBy(*[column(name).desc() for name in order_by]).limit(n), order_by
    )


def sample_rows(df: DataFrame, dice: RowRandomizer, n: int = 5) -> DataFrame:
    """Sample ``n`` rows without replacement. For large samples, use ``exact_sample_conditions``."""
    return df.orderBy(dice.bits("sample"), *map(column, dice.keys)).limit(n)


def exact_sample_conditions(
    df: DataFrame, dice: RowRandomizer, sample_sizes: Mapping[str, int]
) -> dict[str, Column]:
    """Return a filter condition per label that selects a uniform sample of the exact given size.

    Samples for different labels are independent. ``dice.keys`` must uniquely identify each row.
    Each label's cutoff row is found in two passes over the keys. The condition compares against
    that cutoff, so applying it needs no shuffle.
    """
    if not any(sample_sizes.values()):
        return {label: F.lit(False) for label in sample_sizes}
    stack_args = [
        item for label in sample_sizes for item in (F.lit(label), dice.bits(label))
    ]
    hashed_df = df.select(
        *dice.keys,
        F.stack(F.lit(len(sample_sizes)), *stack_args).alias("_label", "_draw")
    )
    hashed_df = hashed_df.withColumn("_bucket", _bucket(df))
    sizes_df = create_local_df(
        df.sparkSession, sample_sizes.items(), "_label string, _wanted bigint"
    )
    cutoff_buckets = (
        _bucket_offsets(hashed_df, ["_label"])
        .join(F.broadcast(sizes_df), "_label")
        .filter("_offset < _wanted AND _wanted <= _offset + _rows")
    )
    window = Window.partitionBy("_label", "_bucket").orderBy("_draw", *dice.keys)
    cutoff_df = (
        hashed_df.join(F.broadcast(cutoff_buckets), ["_label", "_bucket"])
        .withColumn("_place", F.col("_offset") + F.row_number().over(window))
        .filter("_place = _wanted")
        .select("_label", F.struct("_draw", *dice.keys).alias("_ticket"))
    )
    cutoff_type = cutoff_df.schema["_ticket"].dataType
    cutoffs = dict(cutoff_df.collect())

    def build_condition(label: str) -> Column:
        if label not in cutoffs:
            return F.lit(sample_sizes[label] > 0)
        cutoff = F.struct(*map(F.lit, cutoffs[label])).cast(cutoff_type)
        return F.struct(dice.bits(label).alias("_draw"), *dice.keys) <= cutoff

    return {label: build_condition(label) for label in sample_sizes}


def shuffle_rows(
    df: DataFrame, dice: RowRandomizer, num_partitions: int | None = None
) -> DataFrame:
    """Return the rows in a random order that does not depend on ``num_partitions``."""
    sort_key = dice.bits("shuffle")
    partitioned_df = df.repartitionByRange(
        num_partitions or get_shuffle_partitions(df.sparkSession), sort_key
    )
    return partitioned_df.sortWithinPartitions(sort_key)


def assign_random_ids(
    df: DataFrame, dice: RowRandomizer, id_column: str, start: int = 1
) -> DataFrame:
    """Set ``id_column`` to consecutive integers from ``start``, assigned in random order."""
    hashed_df = df.withColumn("_draw", dice.bits("shuffle")).withColumn(
        "_bucket", _bucket(df)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_bucket").orderBy("_draw", *dice.keys)
    )
    return (
        hashed_df.join(F.broadcast(_bucket_offsets(hashed_df, [])), "_bucket")
        .withColumn(id_column, F.col("_offset") + rank_in_bucket + (start - 1))
        .drop("_draw", "_bucket", "_rows", "_offset")
    )


def _with_position(preview_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    position = F.row_number().over(Window.orderBy(*map(column, order_by)))
    return preview_df.select(position.alias("position"), "*")


def _bucket(df: DataFrame) -> Column:
    """Bucket rows by the leading bits of ``_draw``, with a few dozen buckets per shuffle partition."""
    bits = min(
        get_shuffle_partitions(df.sparkSession).bit_length() + 5, _MAX_BUCKET_BITS
    )
    return F.shiftright("_draw", 64 - bits)


def _bucket_offsets(hashed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    bucket_sizes = hashed_df.groupBy(*by, "_bucket").agg(F.expr("count(1) AS _rows"))
    running_total = F.sum("_rows").over(Window.partitionBy(*by).orderBy("_bucket"))
    return bucket_sizes.withColumn("_offset", running_total - F.col("_rows"))
