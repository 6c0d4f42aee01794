"""Near-duplicate detection using SimHash and exact, tiled pairwise comparison.

Distinct fingerprints are grouped into tiles by popcount. The Hamming distance between two
fingerprints is at least the difference between their popcounts, so tile pairs whose popcounts
differ by more than the radius are pruned. The rest are compared exactly with XOR and a bit count.

This is still quadratic, so blocking is applied as well. If the 64 bits are split into
``radius + k`` blocks, two fingerprints within the radius match on at least ``k`` blocks, so tiles
only need to be paired within groups that share ``k`` blocks. ``k`` is the smallest non-negative
integer that keeps the average group within the configured size. No match is missed for any ``k``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, count, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rainlane.functions.names import column
from rainlane.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    map_to_components,
    spanning_edges,
)
from rainlane.llm.frames import Measured, document_key, materialize_with_stats
from rainlane.llm.workers import chunked_udf, prepare_workers
from rainlane.runtime import get_shuffle_partitions
from rainlane.sources.workspace import stage

FINGERPRINT_BITS = 64

# Comparisons per NumPy call, sized so that the results fit in the CPU cache.
_STRIP_SIZE = 1 << 16


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    ``shingle_words``, ``seed`` and ``radius`` determine the result. ``tile_size`` and
    ``group_size`` only affect the execution plan.
    """

    shingle_words: int = 4
    seed: int = 42
    radius: int = 4
    tile_size: int = 4_096
    group_size: int = 1 << 18

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.radius + 1, self.tile_size, self.group_size)
            < 1
        ):
            raise ValueError("Sizes must be positive, and the radius not negative")


def fingerprint(text: bytes, config: SimHashConfig = SimHashConfig()) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 ``text``.

    Each bit is a majority vote over the XXH64 hashes of the shingles, with ties resolved to 0.
    Words are split on ASCII whitespace, and A-Z is lowercased. A text shorter than one shingle is
    treated as a single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(config.shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(config.seed)), "<u8"
    )
    # Pack eight one-byte counters per uint64, and sum 255 hashes at a time to avoid overflow.
    counters = (
        np.unpackbits(hashes.view(np.uint8))
        .view(np.uint64)
        .reshape(-1, FINGERPRINT_BITS // 8)
    )
    counters = np.add.reduceat(counters, np.arange(0, len(hashes), 255))
    bit_counts = counters.view(np.uint8).sum(axis=0)
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def simhash_groups(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates and return the id, ``fingerprint`` and ``component_id`` of each row.

    Rows are connected if their fingerprints differ in at most ``radius`` bits. ``component_id`` is
    the smallest id in the row's connected component, including its own, and is null only if all
    of those ids are null. Null texts and texts with no words have fingerprint 0 and are matched
    like any other.
    """
    return _with_representatives(docs, config, id_column, text_column).select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimHashConfig = SimHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` group: the row with the smallest id.

    Null ids sort last, and ties are broken by row content.
    """
    representatives_df = (
        _with_representatives(docs, config, id_column, text_column)
        .filter("key = leader")
        .select("key")
    )
    non_text_columns = [column(name) for name in docs.columns if name != text_column]
    keyed_df = docs.select(
        F.struct(*map(column, docs.columns)).alias("row"),
        document_key(id_column, text_column).alias("key"),
        F.xxhash64(F.to_json(F.struct(*non_text_columns))).alias("rest"),
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("rest"))
    deduplicated_df = keyed_df.withColumn("copy", row_number).filter("copy = 1")
    return deduplicated_df.join(representatives_df, "key", "semi").select("row.*")


def build_fingerprint_edges(
    fingerprints: Measured, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within the radius.

    The ``fingerprint`` values must be distinct and non-null.
    """
    spark = fingerprints.rows.sparkSession
    prepare_workers(spark)
    tiles_df = stage(_build_tiles(fingerprints, config))
    popcount_range = F.sequence("tile.ones", F.col("tile.ones") + config.radius)
    candidates_df = tiles_df.selectExpr("tile AS partner", "tile.group", "tile.ones")
    tile_pairs_df = (
        tiles_df.select("tile", "tile.group", F.explode(popcount_range).alias("ones"))
        .join(candidates_df, ["group", "ones"])
        .filter("tile <= partner")
        .join(tiles_df, "tile")
        .repartition(get_shuffle_partitions(spark), "partner")
        .join(tiles_df.selectExpr("tile AS partner", "members AS others"), "partner")
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edge_batches = [
                edges
                for left, right in zip(*batch.columns, strict=True)
                for edges in _find_edges_within_radius(
                    left.values.to_numpy(), right.values.to_numpy(), config.radius
                )
            ]
            if edge_batches:
                yield spanning_edges(
                    *map(np.asarray, pa.concat_batches(edge_batches).columns)
                )

    return tile_pairs_df.select("members", "others").mapInArrow(
        compare_tiles, EDGE_SCHEMA
    )


def build_blocking_masks(n_fingerprints: int, config: SimHashConfig) -> list[int]:
    """Return signed bit masks such that any pair within the radius is equal under at least one."""
    for n_shared_blocks in count():
        n_blocks = max(config.radius + n_shared_blocks, 1)
        if n_fingerprints <= config.group_size << (
            FINGERPRINT_BITS * n_shared_blocks // n_blocks
        ):
            break
    boundaries = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = np.array(
        [sum(subset) for subset in combinations(block_masks, n_shared_blocks)],
        np.uint64,
    )
    return masks.view(np.int64).tolist()


def _with_representatives(
    docs: DataFrame, config: SimHashConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint``, and its group's minimum key as ``leader``."""

    def simhash(texts: pa.Array) -> list[int]:
        return [
            fingerprint(data, config)
            for data in texts.cast(pa.large_binary()).to_pylist()
        ]

    fingerprint_expr = chunked_udf(docs.sparkSession, simhash, pa.int64())(
        column(text_column)
    )
    key = document_key(id_column, text_column)
    hashed_df = stage(
        docs.select(key.alias("key"), fingerprint_expr.alias("fingerprint"))
    )
    distinct_fingerprints = materialize_with_stats(
        hashed_df.groupBy("fingerprint").agg(F.min("key").alias("key"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, config)
    )

    def with_component(df: DataFrame) -> DataFrame:
        return map_to_components(
            df.withColumn("component", F.col("fingerprint")), "component", components
        )

    representatives_df = (
        with_component(distinct_fingerprints.rows)
        .groupBy("component")
        .agg(F.min("key").alias("leader"))
    )
    return materialize_with_stats(representatives_df).onto(
        with_component(hashed_df), ["component"]
    )


def _build_tiles(fingerprints: Measured, config: SimHashConfig) -> DataFrame:
    """Bucket fingerprints into tiles by blocking group and popcount.

    Large buckets are split by hash, so each ``tile`` has up to roughly ``tile_size`` ``members``.
    """
    masks = [
        F.lit(mask).cast("bigint")
        for mask in build_blocking_masks(fingerprints.n_rows, config)
    ]
    bucketed_df = fingerprints.rows.withColumn(
        "mask", F.explode(F.array(*masks))
    ).selectExpr(
        "fingerprint",
        "struct(mask, fingerprint & mask AS bits) AS group",
        "bit_count(fingerprint) AS ones",
    )
    oversized_buckets_df = (
        bucketed_df.groupBy("group", "ones")
        .agg(F.ceil(F.count("*") / config.tile_size).alias("slices"))
        .filter("slices > 1")
    )
    tile_expr = "struct(group, ones, pmod(xxhash64(fingerprint), coalesce(slices, 1)) AS slice) AS tile"
    return (
        materialize_with_stats(oversized_buckets_df)
        .onto(bucketed_df, ["group", "ones"], "left")
        .groupBy(F.expr(tile_expr))
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def _find_edges_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges for the pairs across two tiles at Hamming distance 1 to ``radius``."""
    chunk_size = max(_STRIP_SIZE // len(right), 1)
    for start in range(0, len(left), chunk_size):
        left_chunk = left[start : start + chunk_size]
        # Distance 0 underflows to 255, which excludes self-matches when a tile is paired with itself.
        distance_minus_one = np.bitwise_count(
            (left_chunk[:, None] ^ right).view(np.uint64)
        ) - np.uint8(1)
        if distance_minus_one.min() < radius:
            left_indices, right_indices = np.divmod(
                np.flatnonzero(distance_minus_one < radius), len(right)
            )
            yield spanning_edges(left_chunk[left_indices], right[right_indices])
