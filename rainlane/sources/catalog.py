"""Catalog of the standard tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rainlane import schemas
from rainlane.sources.files import read_parquet

TABLE_SCHEMAS = {
    "csv_uploads": schemas.CSV_UPLOADS,
    "traffic_raw": schemas.TRAFFIC_RAW,
    "weather_raw": schemas.WEATHER_RAW,
    "traffic_silver": schemas.TRAFFIC_SILVER,
    "weather_silver": schemas.WEATHER_SILVER,
    "traffic_updates": schemas.TRAFFIC_UPDATES,
    "merged_readings": schemas.MERGED_READINGS,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table with its declared schema."""
    return read_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )
