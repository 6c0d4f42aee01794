"""Queries that ingest and validate uploaded CSV files."""

from pyspark.sql import DataFrame, SparkSession

from rainlane.plans import ingest
from rainlane.runtime import repartition_small_scan
from rainlane.schemas import TRAFFIC_SILVER
from rainlane.sources.catalog import load_table, table_path
from rainlane.sources.csv_tables import read_csv, write_csv
from rainlane.sources.workspace import scratch_folder


def ingest_traffic_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all traffic uploads into a single schema, regardless of their headers."""
    output_dir = scratch_folder(spark, "ingest")
    return ingest.run_ingest(
        spark, table_path(data_dir, "csv_uploads"), output_dir, "traffic"
    )


def validate_merge_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each upload has the join key columns and only parseable timestamps."""
    output_dir = scratch_folder(spark, "validation")
    return ingest.run_upload_check(
        spark, table_path(data_dir, "csv_uploads"), output_dir
    )


def infer_upload_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the data type and dashboard role of every column in each upload."""
    return ingest.infer_upload_types(
        repartition_small_scan(load_table(spark, data_dir, "csv_uploads"))
    )


def silver_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver traffic to CSV and read it back as a downstream job would."""
    csv_dir = f"{scratch_folder(spark, 'handover')}/silver_csv"
    write_csv(load_table(spark, data_dir, "traffic_silver"), csv_dir)
    return read_csv(spark, csv_dir, TRAFFIC_SILVER)
