"""Storage for a tokenized corpus as compressed blocks, sorted by document id.

A store is a directory. ``blocks`` contains Parquet files with one row per ``rans`` block, holding
its bytes and the ids and lengths of its documents. A document never spans blocks. Spark commits
and splits these files as usual, so blocks are written exactly once despite task retries and are
decoded in parallel. ``manifest.json`` is written last. It contains the frequency table shared by
all blocks and the starting token offset of each partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.names import column
from rainlane.llm.arrays import lengths_to_offsets
from rainlane.llm.frames import document_key
from rainlane.llm.rans import FrequencyTable, decode_block, encode_block
from rainlane.llm.tokenizing import TextEncoder
from rainlane.llm.workers import iter_chunk_slices, prepare_workers
from rainlane.runtime import get_shuffle_partitions
from rainlane.sources.filesystem import (
    ManagedDirectory,
    exists,
    publish_json,
    read_json,
)
from rainlane.sources.workspace import get_checkpoint_dir

# Approximate bytes of input text per block.
BLOCK_BYTES = 4 << 20

_BLOCK_SCHEMA = """part int, offset bigint, n_tokens bigint, first_id bigint, last_id bigint,
    doc_ids array<bigint>, lengths array<bigint>, block binary"""

# Uncompressed blocks also store the count of each token id, packed as 32-bit integers.
_UNCOMPRESSED_BLOCK_SCHEMA = f"{_BLOCK_SCHEMA}, counts binary"

# Each row is megabytes in size, so flush row groups after only a few rows.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
    "parquet.compression.codec.zstd.level": 1,
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Tokenize each document with ``tokenizer_file``, append ``end_id``, and write a new store.

    Null or empty text is encoded as just ``end_id``. Null document ids sort last, rows with the
    same id are ordered by a hash of their text, and duplicate rows are preserved. Each text is
    tokenized once, and the frequency table is built from all tokens. An existing store is never
    overwritten.
    """
    spark = docs.sparkSession
    if exists(spark, f"{path}/blocks"):
        raise FileExistsError(f"{path} already holds tokens")
    prepare_workers(spark)
    encoder = TextEncoder(tokenizer_file)
    vocab_size = max(encoder.n_ids, end_id + 1)
    token_dtype = np.min_scalar_type(vocab_size - 1).newbyteorder("<")
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for batch in batches:
            for chunk in iter_chunk_slices(
                pc.binary_length(batch["text"]), block_bytes
            ):
                token_ids, doc_offsets = broadcast_encoder.value.encode(
                    batch["text"][chunk]
                )
                token_ids = np.insert(
                    token_ids.astype(token_dtype), doc_offsets[1:], end_id
                )
                yield _build_block_row(
                    partition_id,
                    offset,
                    batch["id"][chunk],
                    np.diff(doc_offsets) + 1,
                    token_ids,
                )
                offset += len(token_ids)

    keyed_df = docs.select(
        document_key(id_column, text_column).alias("key"),
        F.nvl(column(text_column), F.lit("")).alias("text"),
    )
    sorted_df = keyed_df.repartitionByRange(
        get_shuffle_partitions(spark), "key"
    ).sortWithinPartitions("key")
    staging_dir = ManagedDirectory(spark, get_checkpoint_dir(spark), "rainlane-tokens")
    try:
        tokens_df = sorted_df.select("key.id", "text").mapInArrow(
            tokenize, _UNCOMPRESSED_BLOCK_SCHEMA
        )
        tokens_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(
            f"{staging_dir.path}/rows", compression="zstd"
        )
        tokens_df = spark.read.schema(_UNCOMPRESSED_BLOCK_SCHEMA).parquet(
            f"{staging_dir.path}/rows"
        )
        table = FrequencyTable.from_counts(_count_ids(tokens_df, vocab_size))
        _compress_blocks(tokens_df, token_dtype, table).write.options(
            **_PARQUET_WRITE_OPTIONS
        ).parquet(f"{path}/blocks", compression="none")
        size_by_partition = dict(tokens_df.groupBy("part").sum("n_tokens").collect())
    finally:
        staging_dir.remove()

    partition_sizes = [
        size_by_partition.get(i, 0)
        for i in range(max(size_by_partition, default=-1) + 1)
    ]
    manifest = {
        "end_id": end_id,
        "part_starts": lengths_to_offsets(partition_sizes).tolist(),
        "frequencies": table.slots.tolist(),
    }
    publish_json(spark, f"{path}/manifest.json", manifest)


def read_tokens(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each document in a store.

    ``start`` is the document's global token offset. ``ids`` is packed as little-endian unsigned
    32-bit integers. ``id_range`` optionally filters to an inclusive range of document ids, in which
    case only the overlapping blocks and segments are decoded. A corrupt block fails the job.
    """
    prepare_workers(spark)
    manifest = read_json(spark, f"{path}/manifest.json")
    broadcast_metadata = spark.sparkContext.broadcast(
        (FrequencyTable(manifest["frequencies"]), manifest["part_starts"])
    )
    blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")
    if id_range:
        blocks_df = blocks_df.filter(
            (F.col("last_id") >= id_range[0]) & (F.col("first_id") <= id_range[1])
        )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, partition_offsets = broadcast_metadata.value
        for row in (row for batch in batches for row in batch.to_struct_array()):
            doc_ids = row["doc_ids"].values
            lengths = row["lengths"].values.to_numpy()
            start, stop = 0, len(doc_ids)
            if id_range:
                non_null_ids = doc_ids.drop_null().to_numpy()
                start = np.searchsorted(non_null_ids, id_range[0])
                stop = max(
                    np.searchsorted(non_null_ids, id_range[1], side="right"), start
                )
            doc_offsets = lengths_to_offsets(lengths)[start : stop + 1]
            token_ids = decode_block(
                row["block"].as_py(), table, doc_offsets[0], doc_offsets[-1]
            )
            byte_offsets = pa.py_buffer(
                (4 * (doc_offsets - doc_offsets[0])).astype(np.int32)
            )
            columns = {
                "doc_id": doc_ids[start:stop],
                "start": partition_offsets[row["part"].as_py()]
                + row["offset"].as_py()
                + doc_offsets[:-1],
                "n_tokens": lengths[start:stop],
                "ids": pa.Array.from_buffers(
                    pa.binary(),
                    stop - start,
                    [None, byte_offsets, pa.py_buffer(token_ids)],
                ),
            }
            yield pa.record_batch(columns)

    return blocks_df.mapInArrow(
        decode_blocks, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _build_block_row(
    partition_id: int,
    offset: int,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    token_ids: np.ndarray,
) -> pa.RecordBatch:
    id_bounds = pc.min_max(doc_ids)
    list_offsets = [0, len(doc_ids)]
    columns = {
        "part": pa.array([partition_id], pa.int32()),
        "offset": [offset],
        "n_tokens": [len(token_ids)],
        "first_id": pa.repeat(id_bounds["min"], 1),
        "last_id": pa.repeat(id_bounds["max"], 1),
        "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
        "lengths": pa.ListArray.from_arrays(list_offsets, lengths.astype(np.int64)),
        "block": [token_ids.tobytes()],
        "counts": [np.bincount(token_ids).astype("<u4").tobytes()],
    }
    return pa.record_batch(columns)


def _count_ids(tokens_df: DataFrame, vocab_size: int) -> np.ndarray:
    def sum_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for packed in (packed for batch in batches for packed in batch["counts"]):
            block_counts = np.frombuffer(packed.as_buffer(), "<u4")
            counts[: len(block_counts)] += block_counts
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts_df = tokens_df.select("counts").mapInArrow(
        sum_partition_counts, "id bigint, n bigint"
    )
    totals = partial_counts_df.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _compress_blocks(
    tokens_df: DataFrame, token_dtype: np.dtype, table: FrequencyTable
) -> DataFrame:
    broadcast_table = tokens_df.sparkSession.sparkContext.broadcast(table)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_arrays = (
                np.frombuffer(block.as_buffer(), token_dtype)
                for block in batch["block"]
            )
            encoded_blocks = pa.array(
                [encode_block(ids, broadcast_table.value) for ids in token_arrays],
                pa.binary(),
            )
            yield batch.drop_columns("block").append_column("block", encoded_blocks)

    blocks_df = tokens_df.drop("counts").mapInArrow(encode_blocks, _BLOCK_SCHEMA)
    return blocks_df.sortWithinPartitions("part", "offset")
