"""MinHash over character shingles: signatures, band keys and LSH candidate buckets."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rainlane.llm.arrays import (
    GOLDEN_GAMMA,
    code_points,
    get_string_buffers,
    lengths_to_offsets,
    mix64,
    rolling_hashes,
)
from rainlane.llm.workers import iter_chunk_slices, prepare_workers
from rainlane.runtime import get_shuffle_partitions

# Number of band keys that a task matches at a time, at 16 bytes each.
KEYS_PER_SHARD = 500_000

# Bytes of text per chunk, sized so that its hashes fit in the per-core CPU cache.
_CHUNK_BYTES = 1 << 16

_EMPTY_BIN = np.uint64(2**64 - 1)


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Lines match if their shingles' Jaccard similarity is >= ``threshold``.

    A pair with similarity ``j`` shares a bucket with probability ``1 - (1 - j**rows)**bands``. With
    the defaults, that is 0.9996 at the threshold and 1 in 5,000 at a similarity of 0.1.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 20
    rows: int = 5

    def __post_init__(self) -> None:
        if (
            min(self.shingle_chars, self.bands, self.rows) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1"
            )

    def alike(
        self, n_shared: np.ndarray | int, size_sum: np.ndarray | int
    ) -> np.ndarray | bool:
        """Check exact Jaccard similarity, given the intersection size and the sum of set sizes."""
        return n_shared / (size_sum - n_shared) >= self.threshold


def shingle_sets(lines: list[str], config: MinHashConfig) -> list[np.ndarray]:
    """Return each line's distinct shingles as sorted 64-bit hashes. A short line is one shingle."""
    hashes, lengths = _shingle_codes(lines, config.shingle_chars)
    sets = []
    for start, stop in pairwise(lengths_to_offsets(lengths).tolist()):
        line_hashes = np.sort(hashes[start : stop - config.shingle_chars + 1])
        is_first = np.ones(len(line_hashes), bool)
        np.not_equal(line_hashes[1:], line_hashes[:-1], out=is_first[1:])
        sets.append(line_hashes[is_first])
    return sets


def compute_signatures(lines: list[str], config: MinHashConfig) -> np.ndarray:
    """Return one row of ``bands * rows`` MinHash values per line. Lines must not be empty.

    Each shingle is hashed once and assigned to one bin. An empty bin copies the first non-empty bin
    in its own random probe order (Shrivastava, "Optimal densification for fast and accurate
    minwise hashing", 2017), so each bin's collision probability equals the Jaccard similarity.
    """
    width = config.shingle_chars
    n_bins = config.bands * config.rows
    hashes, lengths = _shingle_codes(lines, width)
    hashes ^= hashes >> 32
    hashes *= GOLDEN_GAMMA
    hashes[(np.cumsum(lengths)[:, None] - np.arange(1, width)).ravel()] = _EMPTY_BIN

    bin_indices = ((hashes >> 32) * np.uint64(n_bins) >> 32).view(np.int64)
    bin_indices += np.repeat(np.arange(len(lines)) * n_bins, lengths)
    min_hashes = np.full(len(lines) * n_bins, _EMPTY_BIN)
    np.minimum.at(min_hashes, bin_indices, hashes)

    dense = min_hashes.copy()
    empty = np.flatnonzero(min_hashes == _EMPTY_BIN)
    bins = empty % n_bins
    for offsets in _probe_offsets(n_bins):
        if not len(empty):
            break
        dense[empty] = probed = min_hashes[empty + offsets[bins]]
        still_empty = np.flatnonzero(probed == _EMPTY_BIN)
        empty = empty[still_empty]
        bins = bins[still_empty]
    return dense.reshape(len(lines), n_bins)


def band_keys(lines: list[str], config: MinHashConfig) -> np.ndarray:
    """Return one row per line with the bucket key for each band of its signature."""
    weights = mix64(np.arange(config.bands * config.rows, dtype=np.uint64)) | 1
    weighted = compute_signatures(lines, config) * weights
    return mix64(weighted.reshape(len(lines), config.bands, -1).sum(axis=2)).view(
        np.int64
    )


def find_candidate_buckets(
    lines: DataFrame, n_lines: int, config: MinHashConfig
) -> DataFrame:
    """Return ``(bucket, line_id, anchor)`` for every bucket with two or more distinct lines.

    Following the anchors from any member of a bucket leads to the same root, which is its own
    anchor. A member may be listed more than once.

    ``lines`` has ``n_lines`` rows of ``(line_id, line)``. Nearly all buckets contain one line, so
    keys are shuffled packed into a few large binary values instead of one row each. Each batch
    sends one member of a bucket to that bucket's shard. The other members use it as their anchor
    and are partitioned by line, so that a skewed bucket cannot overload a task.
    """
    spark = lines.sparkSession
    prepare_workers(spark)
    n_shards = max(
        4 * get_shuffle_partitions(spark),
        math.ceil(n_lines * config.bands / KEYS_PER_SHARD),
    )

    def pack_band_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, first_indices = np.unique(
                batch["line_id"].to_numpy(), return_index=True
            )
            texts = batch["line"].take(first_indices)
            chunks = iter_chunk_slices(pc.binary_length(texts), _CHUNK_BYTES)
            keys = np.concatenate(
                [band_keys(texts[chunk].to_pylist(), config) for chunk in chunks]
            )
            members, _ = _assign_anchors(keys.ravel(), np.repeat(ids, config.bands))
            is_anchor = members[:, 1] == members[:, 2]
            anchors = members.compress(is_anchor, axis=0)[:, :2]
            non_anchors = members[~is_anchor]
            yield _pack_by_shard(anchors, anchors[:, 0] % n_shards)
            yield _pack_by_shard(non_anchors, non_anchors[:, 1] % n_shards)

    def match_band_keys(shard: pa.Table) -> pa.Table:
        def unpack_entries(width: int) -> np.ndarray:
            values = (
                shard["entries"]
                .filter(pc.equal(shard["width"], width))
                .combine_chunks()
            )
            return get_string_buffers(values)[0].view("<i8").reshape(-1, width)

        members, is_shared = _assign_anchors(*unpack_entries(2).T)
        members = np.concatenate([members[is_shared], unpack_entries(3)])
        return pa.table(list(members.T), names=["bucket", "line_id", "anchor"])

    return (
        lines.select("line_id", "line")
        .mapInArrow(pack_band_keys, "shard bigint, width bigint, entries binary")
        .groupBy("shard")
        .applyInArrow(match_band_keys, "bucket bigint, line_id bigint, anchor bigint")
    )


def _shingle_codes(lines: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling hashes of the concatenated lines, and each line's padded length."""
    padded = [line.ljust(width, "\n") for line in lines]
    hashes = rolling_hashes(code_points("".join(padded) + "\n" * (width - 1)), width)
    return hashes, np.fromiter(map(len, padded), np.int64, len(padded))


@cache
def _probe_offsets(n_bins: int) -> np.ndarray:
    """Return a matrix whose row ``t`` holds the offset from each bin to its ``t``-th probe."""
    sort_keys = mix64(np.arange(n_bins * n_bins, dtype=np.uint64)).reshape(
        n_bins, n_bins
    )
    return np.argsort(sort_keys, axis=0) - np.arange(n_bins)


def _assign_anchors(
    buckets: np.ndarray, line_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(bucket, line_id, anchor)`` rows and a mask of those in multi-line buckets.

    The anchor is the smallest line id in the bucket. Only distinct lines count towards the mask.
    """
    order = np.argsort(buckets)
    buckets, line_ids = buckets[order], line_ids[order]
    anchors = line_ids.copy()
    is_shared = np.zeros(len(order), bool)
    repeats = np.flatnonzero(buckets[1:] == buckets[:-1])
    colliding = np.union1d(repeats, repeats + 1)
    _, starts, sizes = np.unique(
        buckets[colliding], return_index=True, return_counts=True
    )
    min_ids, max_ids = (
        op.reduceat(line_ids[colliding], starts) for op in (np.minimum, np.maximum)
    )
    anchors[colliding], is_shared[colliding] = np.repeat(min_ids, sizes), np.repeat(
        min_ids < max_ids, sizes
    )
    return np.column_stack([buckets, line_ids, anchors]), is_shared


def _pack_by_shard(entries: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Return one row per shard, with its ``entries`` packed into a binary value."""
    shards, sizes = np.unique(shard_ids, return_counts=True)
    data = entries.take(np.argsort(shard_ids), axis=0).astype("<i8", copy=False)
    offsets = (8 * entries.shape[1] * lengths_to_offsets(sizes)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())]
    values = pa.Array.from_buffers(pa.binary(), len(shards), buffers)
    columns = [shards, np.full(len(shards), entries.shape[1]), values]
    return pa.record_batch(columns, names=["shard", "width", "entries"])
