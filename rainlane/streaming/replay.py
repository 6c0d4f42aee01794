"""Backfill support: replay historical data through a streaming job as if it had just arrived."""

import math
import uuid
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from rainlane.runtime import repartition_small_scan
from rainlane.sources.files import summarize_files, read_parquet
from rainlane.sources.filesystem import qualify_path
from rainlane.sources.workspace import scratch_folder
from rainlane.streaming.feeds import FileSource

BATCHES = 3

_FILES_PER_TASK = 2_000

# Spark lists up to this many directories on the driver. Above that, it collects listings from tasks.
_FOLDERS = 32


def replay_table(
    spark: SparkSession, path: str, schema: StructType, batches: int = BATCHES
) -> FileSource:
    """Return a source that replays a Parquet table unchanged in about ``batches`` micro-batches.

    A table with enough files is streamed in place; otherwise it is copied into smaller files.
    """
    n_files = summarize_files(spark, path)["files"]
    if n_files < max(batches, 2):
        df = read_parquet(spark, path, schema)
        path = f"{scratch_folder(spark, 'replay')}/feed"
        df.write.option("maxRecordsPerFile", math.ceil(df.count() / batches)).parquet(
            path
        )
        n_files = summarize_files(spark, path)["files"]
    return FileSource(path, math.ceil(n_files / batches))


def replay_uploads(uploads_df: DataFrame, batches: int = BATCHES) -> FileSource:
    """Return a source that replays each stored upload, unchanged, as a separate file.

    On a mounted file system the file is named ``<id>.csv``. Elsewhere it is the only file in an
    ``upload_id=<id>`` directory, because Spark's writer does not support custom file names.
    """
    spark = uploads_df.sparkSession
    n_files = uploads_df.count()
    output_dir = qualify_path(spark, scratch_folder(spark, "replay"))
    contents_df = uploads_df.selectExpr("upload_id", "coalesce(content, '') AS content")
    if output_dir.startswith("file:"):
        _write_uploads_to_mount(contents_df, output_dir.removeprefix("file:"), n_files)
    else:
        writer = (
            repartition_small_scan(contents_df)
            .write.mode("append")
            .partitionBy("upload_id")
        )
        writer.option("maxRecordsPerFile", 1).text(output_dir)
    return FileSource(output_dir, math.ceil(max(n_files, 1) / batches))


def _write_uploads_to_mount(
    contents_df: DataFrame, output_dir: str, n_files: int
) -> None:
    """Write uploads directly from each task to ``output_dir``, which all executors must mount.

    Spark's writer would add a directory and a checksum file per upload and, without Hadoop's native
    library, spawn a ``chmod`` process for each of the three. Paths are deterministic, so task
    retries are idempotent. Uploads with the same ID are written to different directories.
    """

    def write_partition(rows: Iterable[Row]) -> None:
        temp_name = f"_draft-{uuid.uuid4().hex}"
        for shard, copy_number, upload_id, content in rows:
            parent_dir = Path(f"{output_dir}/{shard}/{copy_number}")
            parent_dir.mkdir(parents=True, exist_ok=True)
            temp_path = parent_dir / temp_name
            temp_path.write_bytes(content)
            temp_path.replace(parent_dir / f"{upload_id}.csv")

    parallelism = contents_df.sparkSession.sparkContext.defaultParallelism
    partitioned_df = contents_df.repartition(
        max(parallelism, math.ceil(n_files / _FILES_PER_TASK)), "upload_id"
    )
    partitioned_df.selectExpr(
        f"spark_partition_id() % {_FOLDERS} AS share",
        "row_number() OVER (PARTITION BY upload_id ORDER BY content) AS copy",
        "upload_id",
        "binary(content) AS content",
    ).foreachPartition(write_partition)
