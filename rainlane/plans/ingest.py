"""Ingestion, validation and type inference jobs for delivered CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.numeric import compatible_type_mask, narrowest_type
from rainlane.operators.cleaning import parse_time_column
from rainlane.operators.profiling import column_role_expr
from rainlane.operators.validation import InvalidInputError
from rainlane.runtime import repartition_small_scan
from rainlane.schemas import CSV_UPLOADS, COLUMN_ROLES, TRAFFIC_RAW, WEATHER_RAW_STRINGS
from rainlane.sources.deliveries import (
    read_file_lines,
    parse_file_records,
    explode_cells,
    parse_upload_records,
    parse_uploads_with_headers,
)
from rainlane.sources.files import is_parquet, read_parquet, write_parquet

SOURCE_COLUMNS = {"traffic": TRAFFIC_RAW.names, "weather": WEATHER_RAW_STRINGS.names}


def split_malformed_records(
    records_df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split records into raw rows and overlong lines, whose fields cannot be mapped to columns."""
    valid_df = records_df.filter("NOT overlong").select("upload_id", *columns)
    return valid_df, records_df.filter("overlong").select("upload_id", "line")


def read_source_records(spark: SparkSession, source: str, kind: str) -> DataFrame:
    """Read one feed's records from a directory of its CSV files or a Parquet table of uploads."""
    columns = SOURCE_COLUMNS[kind]
    if is_parquet(spark, source):
        uploads = read_parquet(spark, source, CSV_UPLOADS).filter(F.col("kind") == kind)
        return parse_upload_records(repartition_small_scan(uploads), columns)
    return parse_file_records(read_file_lines(spark.read, source), columns)


def run_ingest(
    spark: SparkSession, source: str, output: str, kind: str = "traffic"
) -> DataFrame:
    """Load delivered files into ``records/table=raw``.

    Overlong lines go to the ``table=quarantine`` partition in the same write, so each record is
    parsed only once.
    """
    columns = SOURCE_COLUMNS[kind]
    is_overlong = F.col("overlong")
    records_df = read_source_records(spark, source, kind).select(
        "upload_id",
        *[F.when(~is_overlong, F.col(name)).alias(name) for name in columns],
        F.when(is_overlong, F.col("line")).alias("line"),
        F.when(is_overlong, "quarantine").otherwise("raw").alias("table"),
    )
    written_df = write_parquet(records_df, f"{output}/records", partition_by="table")
    return written_df.filter("table = 'raw'").select("upload_id", *columns)


def check_uploads(uploads: DataFrame) -> DataFrame:
    """Report, per file, whether the join columns are present and how many records are invalid."""
    flags_df = parse_time_column(
        parse_uploads_with_headers(uploads, ["date_time"]), "date_time"
    ).selectExpr(
        "upload_id",
        "array_contains(header, 'date_time') AS has_date_time",
        "array_contains(header, 'city') AS has_city",
        "overlong",
        "NOT overlong AND date_time IS NULL AS invalid",
    )
    counts_df = flags_df.groupBy("upload_id").agg(
        F.expr("bool_or(has_date_time) AS has_date_time"),
        F.expr("bool_or(has_city) AS has_city"),
        F.expr("count_if(NOT overlong) AS n_rows"),
        F.expr("count_if(overlong) AS overlong_rows"),
        F.expr("IF(bool_or(has_date_time), count_if(invalid), NULL) AS invalid_times"),
    )
    pass_condition = (
        "has_date_time AND has_city AND invalid_times = 0 AND overlong_rows = 0"
    )
    return counts_df.withColumn("passed", F.expr(pass_condition))


def run_upload_check(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Write a ``validation`` report for all uploads. If ``strict``, raise for the first failure."""
    uploads = read_parquet(spark, source, CSV_UPLOADS)
    report_df = write_parquet(
        check_uploads(repartition_small_scan(uploads)), f"{output}/validation"
    )
    failure = (
        report_df.filter("NOT passed").orderBy("upload_id").first() if strict else None
    )
    if failure:
        file_name = (
            uploads.filter(F.col("upload_id") == failure.upload_id)
            .select("file_name")
            .first()[0]
        )
        errors = {
            "lacks the column date_time": not failure.has_date_time,
            "lacks the column city": not failure.has_city,
            f"has {failure.invalid_times} invalid times": failure.invalid_times,
            f"has {failure.overlong_rows} overlong records": failure.overlong_rows,
        }
        details = " and ".join(
            message for message, applies in errors.items() if applies
        )
        raise InvalidInputError(f"{file_name} (upload {failure.upload_id}) {details}")
    return report_df


def infer_upload_types(uploads: DataFrame) -> DataFrame:
    """Infer the narrowest compatible data type and the role of each column in each file.

    Cells are pre-aggregated before the column name is attached, because ``max`` on a string
    column requires a sort-based aggregation.
    """
    keys = ["upload_id", "position"]
    common_types = F.bit_and("types").alias("types")
    return (
        explode_cells(
            parse_uploads_with_headers(uploads).filter("overlong IS NOT TRUE")
        )
        .withColumn("types", compatible_type_mask("cell"))
        .groupBy(*keys, "column_name")
        .agg(F.count("cell").alias("n"), common_types)
        .groupBy(*keys)
        .agg(
            F.max("column_name").alias("column_name"),
            F.sum("n").alias("non_null"),
            common_types,
        )
        .withColumn("data_type", narrowest_type("types"))
        .withColumn(
            "role",
            column_role_expr(F.col("column_name"), F.col("data_type"), COLUMN_ROLES),
        )
        .drop("types")
    )
