"""Remove exact and near-duplicate lines across a corpus.

MinHash banding assigns similar lines to shared buckets, and every edge is verified by exact Jaccard
similarity. A bucket may hold millions of near-duplicates, so its pairs are never enumerated. Each
member is first compared with one anchor in the bucket, which merges most of them. Only members that
union-find leaves in separate components are then compared with the rest, in tiles. The resulting
components match those of an all-pairs comparison within every bucket. Lines and shingles are
identified by 64-bit hashes.
"""

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import column
from rainlane.llm.arrays import lengths_to_offsets
from rainlane.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    map_to_components,
    spanning_edges,
)
from rainlane.llm.frames import (
    Measured,
    document_key,
    materialize_with_stats,
    with_lookup,
)
from rainlane.llm.minhash import MinHashConfig, find_candidate_buckets, shingle_sets
from rainlane.llm.workers import CHUNK_SIZE, iter_chunk_slices
from rainlane.runtime import get_shuffle_partitions
from rainlane.sources.workspace import stage

# Approximate tile size in characters. A task compares two tiles at a time.
TILE_CHARS = 200_000

_TRIM_CHARS = " \t\r\f\v"


def dedupe_lines(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_chars: int = TILE_CHARS,
) -> DataFrame:
    """Keep one line per connected component of similar lines and remove the rest from their texts.

    The retained line is the earliest one in the document with the smallest id; null ids sort last.
    Lines are split on ``\\n`` and compared without surrounding ASCII whitespace. Blank lines and
    null texts are preserved. Rows with the same id and text count as one document and get the same
    result. Adds ``n_lines``, the number of non-blank lines, and ``removed_lines``, the zero-based
    numbers of the removed lines.
    """
    key = document_key(id_column, text_column)
    # Compute the key before the explode; in the same select it would rehash the text for each line.
    lines = (
        docs.select(key.alias("key"), _split_lines(text_column).alias("lines"))
        .select("key", F.posexplode_outer("lines").alias("number", "line"))
        .withColumn("line", _trim_line(F.col("line")))
        .filter("line <> ''")
        .withColumn("line_id", F.xxhash64("line"))
    )
    occurrences = materialize_with_stats(
        lines.selectExpr("key.*", "number", "line_id AS component")
    )
    mappings = find_line_components(lines, occurrences.n_rows, config, tile_chars)

    occurrences = map_to_components(occurrences.rows, "component", *mappings)
    duplicate_components = materialize_with_stats(
        occurrences.groupBy("component").count().filter("count > 1").drop("count")
    )
    duplicates = duplicate_components.onto(
        occurrences, ["component"], "semi"
    ).selectExpr(
        "component", "struct(struct(unnamed, id, digest) AS key, number) AS place"
    )
    first_occurrences = materialize_with_stats(
        duplicates.groupBy("component").agg(F.min("place").alias("first"))
    )
    lines_to_remove = (
        first_occurrences.onto(duplicates, ["component"])
        .filter("place <> first")
        .groupBy("place.key")
        .agg(F.sort_array(F.collect_set("place.number")).alias("value"))
    )
    return with_lookup(
        docs,
        key,
        materialize_with_stats(lines_to_remove),
        lambda line_numbers: _remove_lines(text_column, line_numbers),
    )


def find_line_components(
    lines: DataFrame, n_lines: int, config: MinHashConfig, tile_chars: int = TILE_CHARS
) -> list[Measured]:
    """Return the mappings ``map_to_components`` applies to resolve a ``line_id``'s component."""
    members = stage(find_candidate_buckets(lines, n_lines, config))
    pairs = materialize_with_stats(
        members.selectExpr("line_id AS a", "anchor AS b").filter("a <> b").distinct()
    )
    candidates = materialize_with_stats(
        pairs.rows.selectExpr("stack(2, a, b) AS line_id").distinct()
    )
    texts = materialize_with_stats(
        candidates.onto(lines.select("line_id", "line"), ["line_id"], "semi").distinct()
    )
    anchor_components = connected_components(
        _build_anchor_edges(pairs.rows, texts, config)
    )

    line_info = texts.rows.selectExpr(
        "line_id", "line_id AS component", "length(line) AS chars"
    )
    line_info = materialize_with_stats(
        map_to_components(line_info, "component", anchor_components)
    )
    tile_pairs = _build_tile_pairs(
        line_info.onto(members.drop("anchor"), ["line_id"]), texts.rows, tile_chars
    )
    return [
        anchor_components,
        connected_components(_build_cross_component_edges(tile_pairs, config)),
    ]


def _build_anchor_edges(
    pairs: DataFrame, texts: Measured, config: MinHashConfig
) -> DataFrame:
    """Return spanning edges for the line-anchor ``pairs`` that meet the similarity threshold."""

    def check_similarity(batch: pa.RecordBatch) -> Iterator[bool]:
        sizes = pc.add(
            pc.binary_length(batch["line"]), pc.binary_length(batch["anchor_line"])
        )
        for chunk in iter_chunk_slices(sizes, CHUNK_SIZE):
            sides = (batch[name][chunk].to_pylist() for name in ("line", "anchor_line"))
            for set_pair in zip(
                *(shingle_sets(lines, config) for lines in sides), strict=True
            ):
                merged = np.sort(np.concatenate(set_pair))
                yield config.alike(
                    np.count_nonzero(merged[1:] == merged[:-1]), len(merged)
                )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = np.fromiter(check_similarity(batch), bool)
            yield spanning_edges(
                batch["a"].to_numpy()[is_match], batch["b"].to_numpy()[is_match]
            )

    # The anchor join is salted because many lines share an anchor. A line has only a few anchors.
    return (
        texts.select("line_id AS b", "line AS anchor_line")
        .onto(pairs, ["b"])
        .repartition(get_shuffle_partitions(pairs.sparkSession), "a")
        .join(texts.rows.selectExpr("line_id AS a", "line"), "a")
        .mapInArrow(verify_pairs, EDGE_SCHEMA)
    )


def _build_tile_pairs(
    members: DataFrame, texts: DataFrame, tile_chars: int
) -> DataFrame:
    """Collect the ``lines`` of each tile pair that may contain an edge between components.

    A bucket's largest component is assigned to non-negative tiles, which are never compared with
    each other. Its other members are assigned to negative tiles, which are compared with every
    tile. Buckets with only one component or two lines are already resolved and are skipped.
    """
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum("chars").alias("chars"), F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(
            *map(
                F.expr,
                ["max(struct(chars, component)) main", "sum(chars) chars", "sum(n) n"],
            )
        )
        .filter("chars > main.chars AND n > 2")
        .selectExpr(
            "bucket",
            "main.component AS main",
            f"ceil(main.chars / {tile_chars}) AS main_tiles",
            f"ceil((chars - main.chars) / {tile_chars}) AS other_tiles",
        )
    )
    tile = "IF(component = main, pmod(line_id, main_tiles), -1 - pmod(line_id, other_tiles))"
    partner_tiles = "sequence(-other_tiles, IF(component = main, -1, main_tiles - 1))"
    entry = "struct(int(sign(tile - partner)) AS side, component, line)"
    return (
        materialize_with_stats(unresolved_buckets)
        .onto(members, ["bucket"])
        .repartition("line_id")
        .distinct()
        .join(texts, "line_id")
        .selectExpr("*", f"{tile} AS tile", f"explode({partner_tiles}) AS partner")
        .selectExpr(
            "*", "struct(bucket, least(tile, partner), greatest(tile, partner)) AS pair"
        )
        .repartition(get_shuffle_partitions(texts.sparkSession), "pair")
        .groupBy("pair")
        .agg(F.expr(f"collect_list({entry}) AS lines"))
        .select("lines")
    )


def _build_cross_component_edges(
    tile_pairs: DataFrame, config: MinHashConfig
) -> DataFrame:
    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [
                edge
                for lines in batch["lines"]
                for edge in _find_merging_edges(lines.values, config)
            ]
            yield spanning_edges(*np.array(edges, np.int64).reshape(-1, 2).T)

    return tile_pairs.mapInArrow(verify_tiles, EDGE_SCHEMA)


def _find_merging_edges(
    lines: pa.StructArray, config: MinHashConfig
) -> Iterator[tuple[int, int]]:
    """Yield edges that merge components with similar lines on sides -1 and 1, or both on side 0.

    Each probe line's shingles are set in a mask, which is used to count its overlap with all later
    lines in one vectorized pass.
    """
    sides = lines.field("side").to_numpy()
    order = np.argsort(sides)
    n_probes = np.count_nonzero(sides <= 0)
    components = lines.field("component").to_numpy()[order]
    sets = shingle_sets(
        lines.field("line").to_numpy(zero_copy_only=False)[order].tolist(), config
    )
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    encoded = pa.array(np.concatenate(sets)).dictionary_encode()
    shingles = encoded.indices.to_numpy().astype(np.intp)
    offsets = lengths_to_offsets(sizes)
    mask = np.zeros(len(encoded.dictionary), np.int32)

    for probe in range(n_probes):
        first = n_probes if sides[0] else probe + 1
        is_other_component = components[first:] != components[probe]
        if not is_other_component.any():
            continue
        probe_shingles = shingles[offsets[probe] : offsets[probe + 1]]
        mask[probe_shingles] = 1
        hits = mask.take(shingles[offsets[first] :])
        mask[probe_shingles] = 0
        n_shared = np.add.reduceat(
            hits, offsets[first:-1] - offsets[first], dtype=np.int32
        )
        is_match = is_other_component & config.alike(
            n_shared, sizes[probe] + sizes[first:]
        )
        for other in set(components[first:][is_match].tolist()):
            yield components[probe], other
            components[components == other] = components[probe]


def _remove_lines(text_column: str, line_numbers: Column) -> Column:
    """Return a struct of the text without the sorted ``line_numbers``, plus line statistics."""
    line_numbers = F.coalesce(line_numbers, F.array().cast("array<int>"))

    def join_remaining_lines(lines: Column) -> Column:
        segments = F.zip_with(
            F.array_prepend(line_numbers, -1),
            F.array_append(line_numbers, F.size(lines)),
            lambda lower, upper: F.slice(lines, lower + 2, upper - lower - 1),
        )
        return F.array_join(F.flatten(segments), "\n")

    # Binding the lines to a lambda argument splits the text once instead of once per segment.
    deduplicated = F.transform(
        F.array(_split_lines(text_column)), join_remaining_lines
    )[0]
    return F.struct(
        F.when(F.size(line_numbers) > 0, deduplicated)
        .otherwise(column(text_column))
        .alias(text_column),
        F.size(
            F.filter(_split_lines(text_column), lambda line: _trim_line(line) != "")
        ).alias("n_lines"),
        line_numbers.alias("removed_lines"),
    )


def _split_lines(text_column: str) -> Column:
    return F.split(F.coalesce(column(text_column), F.lit("")), "\n")


def _trim_line(line: Column) -> Column:
    """Trim whitespace, calling ``btrim`` only when needed because it scans the whole line."""
    checks = (
        check(char)
        for char in _TRIM_CHARS
        for check in (line.startswith, line.endswith)
    )
    return F.when(
        reduce(operator.or_, checks), F.btrim(line, F.lit(_TRIM_CHARS))
    ).otherwise(line)
