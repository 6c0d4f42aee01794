"""Detection of resent readings: near-duplicates that differ in which measures are null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainlane.functions.names import quoted
from rainlane.operators.joins import lookup_join
from rainlane.sources.workspace import checkpoint_reliably

# A row's null pattern is encoded as a bitmask in a single bigint.
MAX_MEASURES = 63


def find_resends(
    readings: DataFrame,
    id_column: str,
    keys: Sequence[str],
    measures: Sequence[str],
    min_shared: int = 3,
) -> DataFrame:
    """Return rows that match a row with a lower id, with the lowest such id as ``original_id``.

    Two rows match if their ``keys`` are equal, at least ``min_shared`` measures are non-null in
    both, and all of those are equal. To avoid pairwise comparison, each row is emitted once per
    null pattern in its group, keyed by its values for the measures shared with that pattern.
    Matching rows get the same match key, for which only each pattern's min and max ids are kept.
    ``readings`` is scanned several times, so it should be materialised.
    """
    if len(measures) > MAX_MEASURES:
        raise ValueError(f"At most {MAX_MEASURES} measures can be compared")
    measure_bits = {quoted(name): 1 << index for index, name in enumerate(measures)}
    non_null_mask = " + ".join(
        f"IF({name} IS NULL, 0, {bit}L)" for name, bit in measure_bits.items()
    )
    eligible_df = readings.selectExpr(
        id_column, *keys, *measure_bits, f"{non_null_mask} AS own"
    )
    eligible_df = eligible_df.filter(f"bit_count(own) >= {min_shared}")
    group_patterns = checkpoint_reliably(
        eligible_df.groupBy(*keys, "own")
        .count()
        .withColumn("n_rows", F.sum("count").over(Window.partitionBy(*keys)))
        .filter("n_rows > 1")
        .selectExpr(*keys, "own AS other")
    )
    candidates = (
        lookup_join(eligible_df, group_patterns, keys)
        .filter(f"bit_count(own & other) >= {min_shared}")
        .selectExpr(
            id_column,
            *keys,
            *[
                f"IF(other & {bit} = 0, NULL, {name}) AS {name}"
                for name, bit in measure_bits.items()
            ],
            "least(own, other) AS a",
            "greatest(own, other) AS b",
            "own",
        )
    )
    match_keys = [*keys, *measures, "a", "b"]
    id_bounds = [
        F.expr(f"{agg_func}(IF(own = {side}, {id_column}, NULL)) AS {agg_func}_{side}")
        for agg_func in ("min", "max")
        for side in "ab"
    ]
    matches = (
        candidates.groupBy(*match_keys)
        .agg(*id_bounds)
        .filter("min_a < max_b OR min_b < max_a")
    )
    best_match = "min(struct(original_id, bit_count(a & b) AS shared_measures)) AS best"
    return (
        lookup_join(candidates, checkpoint_reliably(matches), match_keys)
        .withColumn("original_id", F.expr("IF(own = a, min_b, min_a)"))
        .filter(F.col("original_id") < F.col(id_column))
        .groupBy(id_column, *keys)
        .agg(F.expr(best_match))
        .select(id_column, "best.original_id", *keys, "best.shared_measures")
    )
