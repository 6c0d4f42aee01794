"""Reproducible SentencePiece segmentation sampling and lossless decoding."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.names import column
from rainlane.llm.frames import with_struct_fields
from rainlane.llm.lattice import PieceModel
from rainlane.llm.workers import iter_chunk_slices, prepare_workers

# Bytes of text per sampling chunk. Forward filtering runs once per distinct word in a chunk.
_BATCH_BYTES = 1 << 20


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    alpha: float = 0.5,
    seed: int = 42,
    key_column: str = "doc_id",
    text_column: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add ``piece_ids``, one sampled segmentation of each text.

    The sample depends only on ``seed`` and the row's key and text, not on partitioning or retries;
    a null key is treated like any other key. With ``alpha`` 0 all segmentations are equally likely,
    and larger values favour the most probable ones. A null or empty text has no pieces.
    Out-of-vocabulary characters are encoded as bytes. With ``verify``, the same task also decodes
    the ids and adds ``round_trip``, which is true if they reproduce the text. No shuffle is needed.
    """
    if alpha < 0:
        raise ValueError("alpha must not be negative")
    model = _broadcast_model(docs.sparkSession, model_path)

    def sample_chunk(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        fields = {"piece_ids": model.value.sample(texts, seeds.to_numpy(), alpha)}
        if verify:
            fields["round_trip"] = pc.equal(
                texts, pa.array(model.value.decode(fields["piece_ids"]))
            )
        return pa.record_batch(fields).to_struct_array()

    @F.arrow_udf("piece_ids array<int>" + ", round_trip boolean" * verify)
    def sample_pieces(texts: pa.Array, seeds: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        chunks = iter_chunk_slices(pc.binary_length(texts), _BATCH_BYTES)
        return pa.concat_arrays(
            [sample_chunk(texts[chunk], seeds[chunk]) for chunk in chunks]
        )

    row_seed = F.xxhash64(F.lit(seed).cast("bigint"), column(key_column).cast("string"))
    return with_struct_fields(docs, sample_pieces(column(text_column), row_seed))


def decode_pieces(
    df: DataFrame,
    model_path: str,
    ids_column: str = "piece_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Decode the ids produced by ``encode_pieces`` and add the text as ``output_column``.

    A null or empty list decodes to an empty string, and null and control ids are skipped. An
    out-of-vocabulary id fails the job.
    """
    model = _broadcast_model(df.sparkSession, model_path)

    @F.arrow_udf("string")
    def join_pieces(id_lists: pa.Array) -> pa.Array:
        chunks = iter_chunk_slices(id_lists.value_lengths().fill_null(0), _BATCH_BYTES)
        return pa.array(
            [text for chunk in chunks for text in model.value.decode(id_lists[chunk])],
            pa.string(),
        )

    return df.withColumn(output_column, join_pieces(column(ids_column)))


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast[PieceModel]:
    """Load the model on the driver and broadcast it, so executors do not need the model file."""
    prepare_workers(spark)
    return spark.sparkContext.broadcast(PieceModel(path))
