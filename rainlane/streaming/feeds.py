"""File source and sink shared by all streaming jobs."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rainlane.functions.calendar import year_month
from rainlane.functions.names import column
from rainlane.operators.statistics import Statistics
from rainlane.runtime import CODEGEN_LIMIT_CONF, JVM_CASE_MAPPING_CONF, session_settings
from rainlane.sources.filesystem import (
    exists,
    is_write_complete,
    publish_json,
    read_json,
)
from rainlane.sources.snapshots import RETENTION_HOURS, SnapshotTable

log = logging.getLogger(__name__)

Fitted = TypeVar("Fitted", bound=Statistics)

_MICRO_BATCH_CONF = {
    **JVM_CASE_MAPPING_CONF,
    **CODEGEN_LIMIT_CONF,
    # Let AQE coalesce the partitions of small cached batches.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # By default Spark launches one task per file in a batch just for file listing.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


@dataclass(frozen=True)
class FileSource:
    """A landing directory and the maximum number of files per micro-batch.

    Each file is read once, so it must appear atomically: write it elsewhere, then move it in.

    Files are never skipped because of their age, so a job tracks the name of every processed
    file, at about 200 bytes each. Spark can move processed files to an ``archive`` directory
    outside the source, which keeps listings short and lets a new sink start without them.
    """

    folder: str
    files_per_batch: int = 1000
    archive: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader configured for this source."""
        reader = spark.readStream.options(
            maxFileAge="36500d", maxFilesPerTrigger=self.files_per_batch
        )
        if self.archive:
            reader = reader.options(
                cleanSource="archive", sourceArchiveDir=self.archive
            )
        return reader

    def parquet(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the directory's Parquet files as a streaming DataFrame."""
        return self.reader(spark).schema(schema).parquet(self.folder)


@dataclass(frozen=True)
class StreamSink:
    """The output directory for a streaming job's tables, fitted statistics and checkpoint.

    Attributes:
        every: Trigger interval, such as ``"5 minutes"``, at which to poll for new files until the
            job is stopped. If unset, the job processes all available files and returns.
        daily: Partition by day, so that a batch reads and rewrites only the affected days. Monthly
            partitions suit backfills whose batches each span many days.
        ids_per_partition: Width of the ID ranges used to partition corrected readings. IDs are
            expected to be dense. Neither this nor ``daily`` can change after the first run.
        retention_hours: How long replaced files are retained for in-flight reads.
    """

    spark: SparkSession
    folder: str
    every: str | None = None
    daily: bool = True
    ids_per_partition: int = 1 << 16
    retention_hours: float = RETENTION_HOURS

    def period(self, time_col: Column | str) -> Column:
        """Return the day or month partition value for a timestamp. Values sort chronologically."""
        return (
            column(time_col).cast("date").cast("string")
            if self.daily
            else year_month(time_col)
        )

    def table(
        self,
        name: str,
        schema: StructType,
        partition: Column | None = None,
        order: str | None = None,
    ) -> SnapshotTable:
        """Open the named snapshot table in the output directory."""
        path = f"{self.folder}/{name}"
        table = SnapshotTable(
            self.spark, path, schema, partition, order, self.retention_hours
        )
        if table.version and not exists(self.spark, f"{self.folder}/progress"):
            raise ValueError(
                f"{self.folder} has lost its progress; new batches would be skipped"
            )
        return table

    def frozen(
        self, name: str, stats_cls: type[Fitted], fit: Callable[[], Fitted]
    ) -> Fitted:
        """Fit and save statistics on the first run; load the saved statistics on later runs."""
        path = f"{self.folder}/{name}"
        if is_write_complete(self.spark, path):
            log.info("Using the statistics frozen in %s", path)
            return stats_cls.load(self.spark, path)
        stats = fit()
        stats.save(path)
        return stats

    def follow(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> None:
        """Run ``process_batch`` on each micro-batch, resuming from the checkpoint."""
        self._check_layout()
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        with session_settings(self.spark, _MICRO_BATCH_CONF):
            query = writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()
            try:
                query.awaitTermination()
            finally:
                query.stop()

    def _check_layout(self) -> None:
        path = f"{self.folder}/layout.json"
        layout = {"daily": self.daily, "ids_per_partition": self.ids_per_partition}
        if not exists(self.spark, path):
            publish_json(self.spark, path, layout)
        elif (stored_layout := read_json(self.spark, path)) != layout:
            raise ValueError(
                f"{self.folder} was created with {stored_layout}, not {layout}"
            )
