"""Bootstrap distributions of scenario rates, without copying or indexing any rows.

Rows with the same scenario and outcome flags are interchangeable. Sampling m rows with
replacement is therefore one multinomial draw over the counts of the flag patterns: the table is
read once, and the cost of an iteration does not depend on the row count.

Resamples have the columns of ``scenario_counts`` plus ``iteration``. Iteration 0 is the original
table. If no sampled row matches a scenario, that iteration has no row for the scenario.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import column, quoted
from rainlane.functions.randomness import DEFAULT_SEED
from rainlane.operators.distributions import grouped_histograms
from rainlane.operators.joins import null_safe_join
from rainlane.operators.scenarios import Study, outcome_rate_columns, unpivot_outcomes
from rainlane.sources.workspace import checkpoint_reliably

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ITERATIONS_PER_BATCH = 250

# Target number of patterns or blocks per task. Once MAX_SHARDS is reached, shards grow instead.
PATTERNS_PER_SHARD = BLOCKS_PER_SHARD = 4_000
MAX_SHARDS = 16_384

_COUNTS_SCHEMA = "scenario int, iteration int, tallies array<bigint>"


def resample_rows(
    study: Study,
    iterations: int,
    fraction: float,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
    weight: str | None = None,
    patterns_per_shard: int = PATTERNS_PER_SHARD,
) -> DataFrame:
    """Resample ``max(1, floor(fraction * n))`` of each group's n rows, ``iterations`` times.

    All scenarios share the same sample within an iteration. Only observed patterns are counted.
    If there are many, they are hashed into shards and the draws are split across the shards as in
    ``resample_sums``. Each chunk of iterations has its own random stream, derived from the seed
    and the group key, so results do not depend on partitioning. ``weight`` names a column of
    frequency weights.
    """
    if iterations < 1 or fraction <= 0:
        raise ValueError("The number of iterations and the fraction must be positive")
    flags = study.flags([*by, weight] if weight else by)
    flag_cols = study.scenario_flags + study.outcome_flags
    patterns = flags.groupBy(*by, *flag_cols).agg(
        F.expr(f"sum({weight or 1}) AS count")
    )
    num_shards = 1
    if 2 ** len(flag_cols) > patterns_per_shard:
        patterns = checkpoint_reliably(patterns)
        max_patterns = patterns.groupBy(*by).count().agg(F.max("count")).first()[0]
        num_shards = _shard_count(max_patterns or 0, patterns_per_shard)

    shard_id = F.pmod(F.xxhash64(*flag_cols), F.lit(num_shards))
    patterns = patterns.select(
        *by, shard_id.alias("shard"), F.array(*flag_cols).alias("pattern"), "count"
    )
    chunk_start_sql = (
        f"explode(sequence(0, {iterations}, {ITERATIONS_PER_BATCH})) AS first"
    )
    chunks = (
        patterns.selectExpr("*", chunk_start_sql)
        .groupBy(*by, "shard", "first")
        .agg(
            F.expr("sort_array(collect_list(struct(pattern, count))) AS cells"),
            F.sum("count"),
        )
    )
    if num_shards == 1:
        chunks = chunks.withColumn(
            "sizes", F.expr("array(struct(shard, `sum(count)` AS n))")
        )
    else:
        sizes = patterns.groupBy(*by, "shard").agg(F.sum("count").alias("n"))
        sizes = sizes.groupBy(*by).agg(
            F.expr("sort_array(collect_list(struct(shard, n))) sizes")
        )
        if by:
            chunks = null_safe_join(chunks, sizes, by)
        else:
            chunks = chunks.withColumn("sizes", sizes.scalar())

    sample_fn = partial(
        _sample_row_counts,
        by=list(by),
        scenarios=len(study.scenarios),
        iterations=iterations,
        fraction=fraction,
    )
    group_seed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *by), 1).alias("stream")
    chunks = chunks.select(
        *by, "shard", "first", "cells.pattern", "cells.count", "sizes", group_seed
    )
    key_fields = [f"{quoted(name)} {dtype}" for name, dtype in flags.dtypes[: len(by)]]
    resamples = _expand_scenario_counts(
        chunks.mapInArrow(sample_fn, ", ".join([*key_fields, _COUNTS_SCHEMA])),
        study,
        by,
    )
    if num_shards == 1:
        return resamples
    sum_exprs = [
        F.sum(column(name)).alias(name) for name in resamples.columns[len(by) + 2 :]
    ]
    return resamples.groupBy(*by, "scenario", "iteration").agg(*sum_exprs)


def resample_sums(
    blocks: DataFrame,
    iterations: int,
    seed: int = DEFAULT_SEED,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
) -> DataFrame:
    """Resample ``blocks`` with replacement and sum their ``figures`` arrays per iteration.

    Each sample has as many blocks as the input. Blocks are sharded by their ``code`` hash. Every
    task derives the same multinomial split of the draws across shards and then samples its own
    shard, which is exactly equivalent to sampling uniformly from all blocks.
    """
    blocks = checkpoint_reliably(blocks.select("code", "figures"))
    num_shards = _shard_count(blocks.count(), blocks_per_shard)
    sharded = blocks.withColumn("shard", F.pmod("code", F.lit(num_shards)))
    shard_sizes = dict(sharded.groupBy("shard").count().collect())
    shard_sizes = np.array(
        [shard_sizes.get(shard_id, 0) for shard_id in range(num_shards)]
    )

    def sample_shard(shard: pa.Table) -> pa.Table:
        return _sample_shard_blocks(shard, shard_sizes, iterations, seed)

    element_type = blocks.schema["figures"].dataType.elementType.simpleString()
    return (
        sharded.groupBy("shard")
        .applyInArrow(sample_shard, f"iteration int, place int, figure {element_type}")
        .groupBy("iteration", "place")
        .agg(F.sum("figure").alias("figure"))
        .groupBy("iteration")
        .agg(
            F.expr("sort_array(collect_list(struct(place, figure))).figure AS figures")
        )
    )


def resample_blocks(
    study: Study,
    block_keys: Sequence[str],
    iterations: int,
    seed: int = DEFAULT_SEED,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
) -> DataFrame:
    """Run a block bootstrap, resampling whole blocks of rows ``iterations`` times.

    Each sample has as many blocks as the input. Adds a ``blocks`` column with the number of
    sampled blocks that contain a row matching the scenario.
    """
    count_exprs = []
    for flag in study.scenario_flags:
        outcome_exprs = [
            f"count_if({flag} AND {outcome})" for outcome in study.outcome_flags
        ]
        count_exprs += [f"count_if({flag})", *outcome_exprs, f"bigint(bool_or({flag}))"]
    blocks = (
        study.flags(block_keys)
        .groupBy(*block_keys)
        .agg(F.expr(f"array({', '.join(count_exprs)}) figures"))
    )
    blocks = blocks.withColumn("code", F.xxhash64(*block_keys))
    stride = len(study.outcomes) + 2
    resamples = (
        resample_sums(blocks, iterations, seed, blocks_per_shard)
        .selectExpr(
            "*", f"explode(sequence(0, {len(study.scenarios) - 1})) AS scenario"
        )
        .selectExpr(
            "*", f"slice(figures, scenario * {stride} + 1, {stride}) AS tallies"
        )
    )
    return _expand_scenario_counts(
        resamples.filter("tallies[0] > 0"), study, by=(), extra=["blocks"]
    )


def iteration_rates(resamples: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Return the ``matched`` row count and the outcome rates per scenario and iteration."""
    return resamples.filter("iteration > 0").select(
        "scenario",
        "iteration",
        F.col("n_rows").alias("matched"),
        *outcome_rate_columns(outcomes),
    )


def summarise_rates(
    resamples: DataFrame, outcomes: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the observed rate and bootstrap summary statistics per scenario and outcome.

    ``kept`` counts the iterations that have a rate. ``std_rate`` is the population standard
    deviation, and is exactly 0 if the rate is constant.
    """
    return (
        _outcome_rates(resamples, outcomes)
        .groupBy(*by, "scenario", "outcome")
        .agg(
            F.expr("max(table_rate) AS table_rate"),
            F.expr("int(count(rate)) AS kept"),
            F.expr("avg(rate) AS mean_rate"),
            F.expr("max(rate) AS max_rate"),
            F.expr("IF(min(rate) = max(rate), 0D, stddev_pop(rate)) AS std_rate"),
        )
    )


def rate_histograms(
    resamples: DataFrame, outcomes: Sequence[str], bins: int
) -> DataFrame:
    """Count the ``iterations`` in each of ``bins`` rate bins, per scenario and outcome."""
    rates = _outcome_rates(resamples, outcomes).filter("iteration > 0")
    bin_counts = grouped_histograms(rates, "rate", ["scenario", "outcome"], bins)
    return bin_counts.withColumnRenamed("n_values", "iterations")


def percentile_intervals(resamples: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    """Compute 95% percentile confidence intervals from the output of ``resample_blocks``.

    Each aggregation group holds only one rate per iteration.
    """
    return (
        _outcome_rates(resamples, outcomes)
        .groupBy("scenario", "outcome")
        .agg(
            F.expr("max(IF(iteration = 0, blocks, NULL)) AS blocks"),
            F.expr("max(table_rate) AS table_rate"),
            F.expr("percentile(rate, 0.025) AS ci_low"),
            F.expr("percentile(rate, 0.975) AS ci_high"),
        )
    )


def _outcome_rates(resamples: DataFrame, outcomes: Sequence[str]) -> DataFrame:
    return unpivot_outcomes(resamples, outcomes).selectExpr(
        "*",
        "IF(iteration = 0, hits / n_rows, NULL) AS table_rate",
        "IF(iteration > 0, hits / n_rows, NULL) AS rate",
    )


def _expand_scenario_counts(
    counts_df: DataFrame, study: Study, by: Sequence[str], extra: Sequence[str] = ()
) -> DataFrame:
    """Map scenario indices to names and expand the ``tallies`` array into named columns."""
    count_cols = ["n_rows", *[f"{outcome}_rows" for outcome in study.outcomes], *extra]
    return counts_df.select(
        *by,
        F.get(F.lit(list(study.scenarios)), "scenario").alias("scenario"),
        "iteration",
        *[
            F.expr(f"tallies[{index}] AS {quoted(name)}")
            for index, name in enumerate(count_cols)
        ],
    )


def _shard_count(num_items: int, items_per_shard: int) -> int:
    return min(max(math.ceil(num_items / items_per_shard), 1), MAX_SHARDS)


def _sample_row_counts(
    batches: Iterator[pa.RecordBatch],
    by: list[str],
    scenarios: int,
    iterations: int,
    fraction: float,
) -> Iterator[pa.RecordBatch]:
    """Sample pattern counts for each chunk of iterations and aggregate them by scenario."""
    for batch in batches:
        for index in range(batch.num_rows):
            (chunk,) = batch.drop_columns(by).slice(index, 1).to_pylist()
            counts = np.array(chunk["count"])
            first_iteration = chunk["first"]
            shard_id = chunk["shard"]
            shard_sizes = {entry["shard"]: entry["n"] for entry in chunk["sizes"]}
            n_rows = sum(shard_sizes.values())
            shard_draws = np.random.default_rng(
                [chunk["stream"], first_iteration, 0]
            ).multinomial(
                max(1, math.floor(fraction * n_rows)),
                np.array(list(shard_sizes.values())) / n_rows,
                min(ITERATIONS_PER_BATCH, iterations + 1 - first_iteration),
            )
            shard_rng = np.random.default_rng(
                [chunk["stream"], first_iteration, 1, shard_id]
            )
            sampled = shard_rng.multinomial(
                shard_draws[:, list(shard_sizes).index(shard_id)], counts / counts.sum()
            )
            if first_iteration == 0:
                sampled[0] = counts
            totals = np.tensordot(
                sampled, _build_indicator_array(chunk["pattern"], scenarios), 1
            )
            columns = _build_count_columns(totals, first_iteration)
            key_indices = np.full(len(columns["iteration"]), index)
            yield pa.record_batch(
                {**{name: batch[name].take(key_indices) for name in by}, **columns}
            )


def _build_indicator_array(patterns: list[list[bool]], scenarios: int) -> np.ndarray:
    """Build a 0/1 array marking the counts that each pattern contributes to.

    The axes are pattern, scenario and count type (all rows, then each outcome).
    """
    flags = np.array(patterns, np.int64)
    scenario_flags = flags[:, :scenarios]
    outcome_flags = np.insert(flags[:, scenarios:], 0, 1, axis=1)
    return scenario_flags[:, :, None] * outcome_flags[:, None, :]


def _sample_shard_blocks(
    shard: pa.Table, shard_sizes: np.ndarray, iterations: int, seed: int
) -> pa.Table:
    """Compute one shard's partial sums for every iteration.

    Blocks are sorted first so that the result does not depend on input order.
    """
    shard_id = shard["shard"][0].as_py()
    num_blocks = shard.num_rows
    blocks = (
        shard["figures"].combine_chunks().flatten().to_numpy().reshape(num_blocks, -1)
    )
    blocks = blocks[np.lexsort([*blocks.T, shard["code"].to_numpy()])]
    split_rng = np.random.default_rng([seed, 0])
    shard_rng = np.random.default_rng([seed, 1, shard_id])
    sums = [blocks.sum(axis=0)]
    for _ in range(iterations):
        num_draws = split_rng.multinomial(
            shard_sizes.sum(), shard_sizes / shard_sizes.sum()
        )[shard_id]
        sums.append(
            np.bincount(
                shard_rng.integers(num_blocks, size=num_draws), minlength=num_blocks
            )
            @ blocks
        )
    iteration, position = np.indices((len(sums), blocks.shape[1]), np.int32).reshape(
        2, -1
    )
    return pa.table(
        {"iteration": iteration, "place": position, "figure": np.ravel(sums)}
    )


def _build_count_columns(
    counts: np.ndarray, first_iteration: int
) -> dict[str, pa.Array]:
    """Build the ``_COUNTS_SCHEMA`` columns from an (iteration, scenario, count type) array."""
    iteration, scenario = np.nonzero(counts[:, :, 0])
    offsets = np.arange(len(iteration) + 1, dtype=np.int32) * counts.shape[2]
    return {
        "scenario": pa.array(scenario, pa.int32()),
        "iteration": pa.array(iteration + first_iteration, pa.int32()),
        "tallies": pa.ListArray.from_arrays(
            offsets, counts[iteration, scenario].ravel()
        ),
    }
