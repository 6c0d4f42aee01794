"""Equi-joins that handle data skew, where one join key holds a large share of the rows.

Join keys use null-safe equality, so a null key matches a null key. They must have the same
names and types on both sides.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import column
from rainlane.runtime import get_shuffle_partitions, create_local_df
from rainlane.sources.workspace import checkpoint_reliably

SALT = "_salt"

# Maximum size of a lookup table to broadcast.
BROADCAST_BYTES = 32 << 20

# Maximum input plus output rows for one key in a single task before the key is salted.
ROWS_PER_TASK = 25_000

# Maximum number of hot keys kept on the driver (larger sets stay distributed), and the
# estimated size of each hot-key row.
_LOCAL_HOT_KEYS, _HOT_KEY_BYTES = 1_000, 32

# A key has high fan-out if its input plus output rows exceed this multiple of its input rows.
_MULTIPLYING = 10


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        column(key).eqNullSafe(column(alias)) for key, alias in aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*aliases.values())


def estimate_size_bytes() -> Column:
    """Return an aggregate that conservatively estimates a table's size from its JSON encoding."""
    return F.expr("coalesce(sum(octet_length(to_json(struct(*)))), 0)")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Join a lookup table of per-key values onto ``facts``.

    A small lookup is broadcast to avoid shuffling ``facts``; a large one uses ``salted_join``.
    Unless ``lookup_bytes`` is given, the lookup is scanned once to estimate its size.
    """
    if lookup_bytes is None:
        lookup_bytes = lookup.select(estimate_size_bytes()).first()[0]
    if lookup_bytes <= BROADCAST_BYTES:
        return null_safe_join(facts, F.broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, how)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread them across tasks.

    An extra pass over the key columns finds the hot keys, so both sides should be cheap to read.
    Except in an inner join, the right side should have few rows per key.
    """
    hot_keys = find_hot_keys(
        left, right if how == "inner" else None, keys, rows_per_task
    )
    left, right = salt_hot_keys(left, right, keys, hot_keys)
    if not hot_keys.multiply:
        return null_safe_join(left, right, [*keys, SALT], how).drop(SALT)

    # Spark coalesces partitions by input size, which would merge small buckets with huge outputs.
    # Struct equality treats null fields as equal, so the join can reuse this partitioning.
    n_partitions = get_shuffle_partitions(left.sparkSession)
    salted_key = F.struct(*map(column, keys), SALT)
    left, right = (
        df.withColumn(SALT, salted_key).repartition(n_partitions, SALT)
        for df in (left, right)
    )
    return left.join(right.drop(*keys), SALT).drop(SALT)


class HotKeys(NamedTuple):
    """Skewed join keys, identified by hash, with the number of salt buckets for each side."""

    grids: DataFrame
    n_keys: int
    multiply: bool


def find_hot_keys(
    left: DataFrame,
    right: DataFrame | None,
    keys: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> HotKeys:
    """Find the keys whose workload exceeds ``rows_per_task`` and compute their salt bucket counts.

    If ``right`` is given, the output rows of an inner join count towards the workload and both
    sides are bucketed, in the ratio that minimises row replication.
    """
    key_hash = _key_hash(keys).alias("_code")
    key_rows = left.select(key_hash, F.lit(True).alias("is_left"))
    if right is not None:
        key_rows = key_rows.union(right.select(key_hash, F.lit(False)))
    left_buckets_sql = (
        "coalesce(round(sqrt(try_divide(double(tasks) * lefts, rights))), tasks)"
    )
    bucket_counts = (
        key_rows.groupBy("_code")
        .agg(
            F.expr("count_if(is_left) AS lefts"),
            F.expr("count_if(NOT is_left) AS rights"),
        )
        .selectExpr("*", "lefts + rights + double(lefts) * rights AS work")
        .filter(f"work > {rows_per_task}")
        .selectExpr("*", f"ceil(work / {rows_per_task}) AS tasks")
        .selectExpr(
            "*", f"int(least(greatest({left_buckets_sql}, 1), tasks)) AS _lefts"
        )
        .selectExpr(
            "_code",
            "_lefts",
            "int(ceil(tasks / _lefts)) AS _rights",
            f"work > {_MULTIPLYING} * (lefts + rights) AS _multiplies",
        )
    )
    local_rows = bucket_counts.orderBy("_code").take(_LOCAL_HOT_KEYS + 1)
    if len(local_rows) <= _LOCAL_HOT_KEYS:
        bucket_counts = create_local_df(
            left.sparkSession, local_rows, bucket_counts.schema
        )
        n_keys = len(local_rows)
        n_fanout_keys = sum(row["_multiplies"] for row in local_rows)
    else:
        bucket_counts = checkpoint_reliably(bucket_counts)
        n_keys, n_fanout_keys = bucket_counts.selectExpr(
            "count(1)", "count_if(_multiplies)"
        ).first()
    return HotKeys(bucket_counts.drop("_multiplies"), n_keys, n_fanout_keys > 0)


def salt_hot_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column so that each matching left/right row pair shares exactly one salt.

    A hot key's salts form a grid of left by right buckets. Each row is hashed to one bucket on
    its own side and replicated to every bucket on the other. All other keys get salt 0 and are
    not replicated.
    """
    if not hot_keys.n_keys:
        return left.withColumn(SALT, F.lit(0)), right.withColumn(SALT, F.lit(0))
    can_broadcast = hot_keys.n_keys * _HOT_KEY_BYTES <= BROADCAST_BYTES
    bucket_counts = F.broadcast(hot_keys.grids) if can_broadcast else hot_keys.grids
    n_left, n_right = (
        F.coalesce(F.col(name), F.lit(1)) for name in ("_lefts", "_rights")
    )

    def add_salt(
        df: DataFrame, n_buckets: Column, n_replicas: Column, salt: Column
    ) -> DataFrame:
        # Row content and partition id are deterministic across task retries, unlike rand() or
        # row position. The partition id also spreads duplicate rows across buckets.
        hashable_cols = [
            column(name) for name, dtype in df.dtypes if "map<" not in dtype
        ]
        return (
            df.withColumn(
                "_content", F.xxhash64(F.spark_partition_id(), *hashable_cols)
            )
            .join(bucket_counts, _key_hash(keys) == F.col("_code"), "left")
            .withColumn("_own", F.pmod("_content", n_buckets))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
            .select(*map(column, df.columns), salt.alias(SALT))
        )

    bucket_id = F.col("_own")
    replica_id = F.col("_other")
    return (
        add_salt(left, n_left, n_right, bucket_id * n_right + replica_id),
        add_salt(
            right, n_right, n_left, replica_id.cast("bigint") * n_right + bucket_id
        ),
    )


def _key_hash(keys: Sequence[str]) -> Column:
    """Hash the join key columns. Collisions are safe: colliding keys only share bucket counts."""
    return F.xxhash64(*map(column, keys))
