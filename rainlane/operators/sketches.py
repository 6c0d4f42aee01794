"""Mergeable quantile summaries: KLL sketches (Karnin, Lang and Liberty, 2016)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.functions.numeric import finite_or_null

# Gives a rank error of about 0.4% with sketches of up to roughly 20 kB.
SKETCH_SIZE = 800


def quantile_sketches(df: DataFrame, value_column: str, by: Sequence[str]) -> DataFrame:
    """Build a binary ``sketch`` and an exact count ``n_values`` of each group's finite values.

    Groups without finite values are omitted.
    """
    values = df.select(
        *by, finite_or_null(value_column).cast("double").alias("value")
    ).dropna(subset=["value"])
    return values.groupBy(*by).agg(
        F.count("*").alias("n_values"),
        F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch"),
    )


def roll_up_sketches(
    sketches: DataFrame, by: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Merge sketches to estimate quantiles at every rollup level of ``by``.

    ``level`` is the row's grouping columns joined by underscores, or ``all`` for the grand total.
    """
    levels = ["_".join(by[:depth]) or "all" for depth in range(len(by), -1, -1)]
    merged = sketches.rollup(*by).agg(
        F.get(F.lit(levels), F.bit_count(F.grouping_id())).alias("level"),
        F.sum("n_values").alias("n_values"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
    )
    estimates = [
        F.kll_sketch_get_quantile_double("sketch", F.lit(probability)).alias(name)
        for name, probability in probabilities.items()
    ]
    return merged.select("level", *by, "n_values", *estimates)
