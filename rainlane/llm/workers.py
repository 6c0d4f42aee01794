"""Helpers for running this package's NumPy and Arrow code in Spark tasks with bounded memory."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from rainlane.sources.filesystem import qualify_path, write_bytes
from rainlane.sources.workspace import scratch_folder

# Bytes of text per chunk, small enough that the derived arrays mostly fit in the CPU cache.
CHUNK_SIZE = 1 << 18

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 << 20

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-library.zip"
_upload_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors once, and cap the Arrow batch size for long texts.

    A batch size already configured on the session is left unchanged.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _BATCH_BYTES)
    with _upload_lock:
        if not any(
            file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles
        ):
            path = f"{scratch_folder(spark, 'library')}/{_ARCHIVE_NAME}"
            write_bytes(spark, path, _zip_package())
            spark.sparkContext.addPyFile(qualify_path(spark, path))


def chunked_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | list],
    return_type: pa.DataType,
    chunk_size: int = CHUNK_SIZE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to texts in chunks, treating nulls as empty."""
    prepare_workers(spark)

    def apply(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null("")
        results = (
            func(texts[chunk])
            for chunk in iter_chunk_slices(pc.binary_length(texts), chunk_size)
        )
        return pa.concat_arrays([pa.array(values, return_type) for values in results])

    apply.__name__ = func.__name__.lstrip("_")
    return F.arrow_udf(apply, from_arrow_type(return_type))


def iter_chunk_slices(sizes: pa.Array | np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose ``sizes`` sum to at most ``limit``, excluding each one's last row."""
    sizes = np.asarray(sizes, np.int64)
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(sizes)]))


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()
