"""Read and write Parquet tables, and read tables with automatic format detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rainlane.functions.calendar import year_month
from rainlane.functions.text import WHITE_SPACE
from rainlane.runtime import CODEGEN_LIMIT_CONF, session_settings
from rainlane.sources.csv_tables import load_csv
from rainlane.sources.filesystem import find_first_file
from rainlane.sources.snapshots import SnapshotTable

# By default, each task sorts its rows so that only one partition's output file is open at a time.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every column name."""
    trimmed_names = [name.strip(WHITE_SPACE) for name in df.columns]
    return df if trimmed_names == df.columns else df.toDF(*trimmed_names)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet file or directory. Passing ``schema`` avoids the schema inference job."""
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, or the first file under it, has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet") or find_first_file(
        spark, path
    ).endswith(".parquet")


def read_table(
    spark: SparkSession,
    path: str,
    csv_schema: StructType | None = None,
    output: str | None = None,
    label: str = "source",
) -> DataFrame:
    """Read a Parquet, CSV or snapshot table with all its stored columns and trimmed column names.

    CSV input is parsed only once. If the job's ``output`` directory is given, malformed CSV records
    are quarantined and counted under ``rejected/<label>``; otherwise they raise ``InvalidInputError``.
    """
    if SnapshotTable.is_at(spark, path):
        return SnapshotTable(spark, path).read()
    if is_parquet(spark, path):
        return trim_headers(read_parquet(spark, path))
    return load_csv(spark, path, csv_schema, output and f"{output}/rejected/{label}")


def summarize_files(spark: SparkSession, path: str) -> dict[str, int]:
    """Count the ``files`` under ``path`` and compute a ``digest`` of their paths, sizes and mtimes."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest_sql = (
        "coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0) AS digest"
    )
    return files_df.selectExpr("count(1) AS files", digest_sql).first().asDict()


def write_parquet(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return the written table.

    ``partition_by`` should be a low-cardinality column, as its partitions are written concurrently.
    """
    with session_settings(
        df.sparkSession,
        CODEGEN_LIMIT_CONF | (_CONCURRENT_WRITERS_CONF if partition_by else {}),
    ):
        df.write.mode("overwrite").parquet(path, partitionBy=partition_by)
    return read_parquet(df.sparkSession, path, df.schema)


def write_by_month(
    df: DataFrame, path: str, time_col: str, keep_others: bool = False
) -> DataFrame:
    """Write ``df`` as Parquet partitioned by calendar month, and return the full stored table.

    With ``keep_others``, dynamic partition overwrite replaces only the months present in ``df``.
    Rebalancing writes a small month as a single file and splits a large one across tasks.
    """
    with_month_df = df.withColumn("month", year_month(time_col))
    (
        with_month_df.hint("rebalance", F.col("month"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy("month")
        .parquet(path)
    )
    return read_parquet(df.sparkSession, path, with_month_df.schema)
