"""Small-file I/O and directory listing through the Hadoop FileSystem API that Spark uses."""

import json
import logging
import uuid
from typing import Any

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its file system's scheme and authority."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_write_complete(spark: SparkSession, table_path: str) -> bool:
    """Return whether ``table_path`` contains the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{table_path}/_SUCCESS")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def find_first_file(spark: SparkSession, path: str) -> str:
    """Return the name of the first non-hidden file at or under a path or glob, or ``""`` if none."""
    fs, hadoop_path = _resolve(spark, path)
    for status in fs.globStatus(hadoop_path) or ():
        files = fs.listFiles(status.getPath(), True)
        while files.hasNext():
            if not (name := files.next().getPath().getName()).startswith((".", "_")):
                return name
    return ""


class ManagedDirectory:
    """A newly created, uniquely named directory. The library only ever deletes these directories."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent_dir.rstrip('/')}/{self.name}"
        self._system, self._location = _resolve(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, overwriting any existing file."""
    write_bytes(spark, path, json.dumps(content, indent=2, default=str).encode())


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file by renaming a temporary file. Fails if ``path`` already exists."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_json(spark, temp_path, content)
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} was written by another job")


def write_report(spark: SparkSession, output_dir: str, report: dict[str, Any]) -> None:
    """Log a job's report and save it as ``report.json`` in ``output_dir``."""
    log.info("%s: %s", output_dir, report)
    write_json(spark, f"{output_dir}/report.json", report)


def read_report(spark: SparkSession, output_dir: str) -> dict[str, Any]:
    """Read a job's ``report.json`` from ``output_dir``."""
    return read_json(spark, f"{output_dir}/report.json")


def _resolve(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` via Py4J, as PySpark has no wrapper for them."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
