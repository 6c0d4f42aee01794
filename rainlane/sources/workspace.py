"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from rainlane.runtime import CODEGEN_LIMIT_CONF, session_settings
from rainlane.sources.filesystem import ManagedDirectory

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF_KEY} to a folder on shared storage"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rainlane-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new scratch directory on shared storage that is deleted on application exit."""
    scratch_dir = ManagedDirectory(
        spark, get_checkpoint_dir(spark), f"rainlane-{label}"
    )
    scratch_dir.remove_at_exit()
    return scratch_dir.path


def stage(df: DataFrame) -> DataFrame:
    """Materialize a large DataFrame as temporary Parquet so that later reads can prune columns."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'stage')}/rows"
    with session_settings(spark, CODEGEN_LIMIT_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialize a summary DataFrame as a reliable checkpoint, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
