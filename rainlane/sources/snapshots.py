"""Partitioned Parquet tables with atomic commits.

Overwriting Parquet in place can fail partway through, and cannot read the table it replaces.
Instead, each commit writes a new directory and then publishes a small JSON manifest of the active
directories. Readers use the latest manifest, so they always see a consistent snapshot.
A table supports only one writer at a time.
"""

import time
from bisect import bisect_left
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainlane.runtime import create_local_df
from rainlane.sources.filesystem import (
    ManagedDirectory,
    exists,
    list_names,
    publish_json,
    read_json,
)

# How long a replaced directory is retained, so that in-flight reads can finish.
RETENTION_HOURS = 24.0

# Partition value used for unpartitioned tables.
_WHOLE = "all"


class SnapshotTable:
    """A versioned Parquet table stored at ``path``.

    Writers provide a ``schema`` and a low-cardinality ``partition`` expression, such as the month.
    Neither is needed to read an existing table. Files are sorted by the ``order`` column, so
    filters on it skip most Parquet pages. A writer deletes directories it created once they have
    been unreferenced for ``retention_hours``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        partition: Column | None = None,
        order: str | None = None,
        retention_hours: float = RETENTION_HOURS,
    ):
        self.spark = spark
        self.path = path
        self.partition = (
            F.lit(_WHOLE) if partition is None else partition.cast("string")
        )
        self._clustering = [] if partition is None else [F.col("part")]
        self._order = ["part", order] if order else ["part"]
        self._retention_seconds = 3600 * retention_hours
        version = _find_latest_version(spark, path)
        empty_snapshot = {"version": 0, "batch": -1, "latest": None, "folders": {}}
        self._current = (
            read_json(spark, _commit_file_path(path, version))
            if version
            else empty_snapshot
        )
        self._unused_since: dict[ManagedDirectory, float | None] = {}
        self.schema = schema or StructType.fromJson(self._current["schema"])

    @staticmethod
    def is_at(spark: SparkSession, path: str) -> bool:
        """Return whether a snapshot table exists at ``path``."""
        return exists(spark, _commit_file_path(path, 1))

    @property
    def version(self) -> int:
        """The number of commits so far; 0 if the table has never been written."""
        return self._current["version"]

    @property
    def folders(self) -> dict[str, list[str]]:
        """Mapping from each partition to its active directories under ``data``."""
        return self._current["folders"]

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the existing partitions that ``rows`` map to."""
        if self.folders.keys() <= {_WHOLE}:
            return set(self.folders)
        partition_values = rows.select(self.partition).distinct().collect()
        return {row[0] for row in partition_values} & self.folders.keys()

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to the given partitions."""
        selected = self.folders if partitions is None else partitions
        return self._read(
            {partition: self.folders.get(partition, []) for partition in selected}
        )

    def read_latest(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows added by the latest commit and the older rows in the same partitions."""
        latest_dir = self._current["latest"]
        older_dirs = {
            key: names[:-1]
            for key, names in self.folders.items()
            if names[-1] == latest_dir
        }
        return self._read(dict.fromkeys(older_dirs, [latest_dir])), self._read(
            older_dirs
        )

    def commit(
        self, rows: DataFrame, replacing: Collection[str] = (), batch: int | None = None
    ) -> None:
        """Atomically drop the partitions in ``replacing`` and append ``rows``.

        Streaming writers pass the ``batch`` ID for idempotency: committed batches are skipped.
        Rebalancing writes one file per small partition and splits large ones across tasks.
        """
        if batch is not None and batch <= self._current["batch"]:
            return
        version = self.version + 1
        data_dir = ManagedDirectory(self.spark, f"{self.path}/data", f"{version:08d}")
        (
            rows.select(*self.schema.names, self.partition.alias("part"))
            .hint("rebalance", *self._clustering)
            .sortWithinPartitions(*self._order)
            .write.mode("append")
            .partitionBy("part")
            .parquet(data_dir.path)
        )
        folders = {
            key: names for key, names in self.folders.items() if key not in replacing
        }
        for name in list_names(self.spark, data_dir.path):
            partition = name.removeprefix("part=")
            folders[partition] = [*folders.get(partition, []), data_dir.name]
        snapshot = {
            "version": version,
            "batch": self._current["batch"] if batch is None else batch,
            "latest": data_dir.name,
            "folders": folders,
            "schema": self.schema.jsonValue(),
        }
        publish_json(self.spark, _commit_file_path(self.path, version), snapshot)
        self._current = snapshot
        self._unused_since[data_dir] = None
        self._remove_unused()

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> None:
        """Overwrite affected partitions with ``merge_fn`` applied to existing and new ``rows``."""
        partitions = self.partitions_of(rows)
        combined_df = self.read(partitions).unionByName(rows, allowMissingColumns=True)
        self.commit(merge_fn(combined_df), partitions, batch)

    def _read(self, folders: dict[str, list[str]]) -> DataFrame:
        paths = [
            f"{self.path}/data/{name}/part={partition}"
            for partition, names in folders.items()
            for name in names
        ]
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _remove_unused(self) -> None:
        active_dirs = {name for names in self.folders.values() for name in names}
        now = time.monotonic()
        for data_dir in [
            data_dir
            for data_dir in self._unused_since
            if data_dir.name not in active_dirs
        ]:
            self._unused_since[data_dir] = unused_since = (
                self._unused_since[data_dir] or now
            )
            if now - unused_since >= self._retention_seconds:
                data_dir.remove()
                del self._unused_since[data_dir]


def _commit_file_path(path: str, version: int) -> str:
    return f"{path}/commits/{version:08d}.json"


def _find_latest_version(spark: SparkSession, path: str) -> int:
    """Binary search for the latest version. Versions are contiguous, so no listing is needed."""

    def is_missing(version: int) -> bool:
        return not exists(spark, _commit_file_path(path, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    return bisect_left(range(1, upper_bound), True, key=is_missing)
