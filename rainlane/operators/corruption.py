"""Reproducible injection of data quality errors, for testing how jobs handle dirty data.

Affected rows are selected by a condition: ``RowRandomizer.chance`` selects each row
independently, and ``exact_sample_conditions`` selects an exact number of rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import column
from rainlane.functions.randomness import RowRandomizer
from rainlane.functions.timestamps import format_timestamp
from rainlane.operators.sampling import exact_sample_conditions, assign_random_ids


def overwrite(
    value: Column | str, condition: Column, replacement: Column | str | None
) -> Column:
    """Return ``replacement`` where ``condition`` is true, otherwise ``value``."""
    return F.when(condition, replacement).otherwise(column(value))


def inject_nulls(
    df: DataFrame, rng: RowRandomizer, rates: Mapping[str, float]
) -> DataFrame:
    """Set values to null independently, using the per-column probabilities in ``rates``."""
    return df.withColumns(
        {
            name: overwrite(name, rng.chance(f"null/{name}", p), None)
            for name, p in rates.items()
        }
    )


def inject_values(
    df: DataFrame,
    rng: RowRandomizer,
    specs: Mapping[str, tuple[float, Sequence]],
    label: str = "value",
) -> DataFrame:
    """For each column's ``(probability, values)``, overwrite cells with a random listed value."""
    replacements = {
        name: overwrite(
            name,
            rng.chance(f"{label}/{name}", probability),
            rng.choice(f"{label}/{name}/which", values),
        )
        for name, (probability, values) in specs.items()
    }
    return df.withColumns(replacements)


def inject_tokens(
    df: DataFrame,
    rng: RowRandomizer,
    specs: Mapping[str, tuple[float, Sequence[str | None]]],
) -> DataFrame:
    """Cast the given columns to string and inject invalid tokens using ``inject_values``."""
    string_df = df.withColumns({name: column(name).cast("string") for name in specs})
    return inject_values(string_df, rng, specs, "token")


def inject_outliers(
    df: DataFrame, rng: RowRandomizer, specs: Mapping[str, tuple[int, Column]]
) -> DataFrame:
    """For each column's ``(count, value)``, overwrite exactly ``count`` cells with ``value``."""
    conditions = exact_sample_conditions(
        df, rng, {f"outlier/{name}": n for name, (n, _) in specs.items()}
    )
    return df.withColumns(
        {
            name: overwrite(name, conditions[f"outlier/{name}"], value)
            for name, (_, value) in specs.items()
        }
    )


def inject_duplicates(
    df: DataFrame,
    rng: RowRandomizer,
    count: int,
    marker_col: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Add exactly ``count`` duplicates of uniformly sampled rows.

    A row is duplicated at most once unless ``replace`` is set. If ``marker_col`` is given, that
    column is 0 for original rows and numbers each row's duplicates from 1.
    """
    if replace:
        sampled_ids = df.sparkSession.range(count).select(
            RowRandomizer(["id"], rng.seed)
            .integer("duplicate", 1, max(df.count(), 1))
            .alias("_place")
        )
        sample_counts = sampled_ids.groupBy("_place").agg(F.count("*").alias("_drawn"))
        source_df = assign_random_ids(df, rng, "_place").join(
            sample_counts, "_place", "left"
        )
        num_copies = F.coalesce("_drawn", F.lit(0))
    else:
        source_df = df
        num_copies = exact_sample_conditions(df, rng, {"duplicate": count})["duplicate"]
    copy_index = F.explode(F.sequence(F.lit(0), num_copies.cast("int")))
    return source_df.select(
        *map(column, df.columns), copy_index.alias(marker_col or "_copy")
    ).drop("_copy")


def mixed_time_text(
    timestamp: Column | str,
    rng: RowRandomizer,
    formats: Mapping[tuple[str, str], float],
    garbage_values: Sequence[str],
    garbage_share: float,
    null_share: float = 0.0,
) -> Column:
    """Format a timestamp with a random format, or replace it with a garbage value or null.

    ``formats`` maps the date and time patterns of ``format_timestamp`` to their fraction of rows.
    """
    options = [
        (format_timestamp(timestamp, *patterns), share)
        for patterns, share in formats.items()
    ]
    options += [
        (None, null_share),
        (rng.choice("time/garbage", garbage_values), garbage_share),
    ]
    return rng.weighted("time/form", options)
