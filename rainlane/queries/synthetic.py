"""Queries that generate synthetic dirty feeds or corrupt clean tables to test other jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.randomness import RowRandomizer
from rainlane.operators import corruption, sampling
from rainlane.plans import synthetic
from rainlane.plans.recovery import measure_recovery
from rainlane.runtime import repartition_small_scan
from rainlane.sources.catalog import load_table
from rainlane.sources.workspace import scratch_folder

# Maps each traffic column to the name of the string copy that receives invalid tokens.
_TEXT_COLUMN_NAMES = {
    "vehicle_count": "vehicle_text",
    "avg_speed_kmh": "speed_text",
    "congestion_level": "level_text",
}


def generate_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic dirty traffic feed the same size as ``traffic_raw``."""
    row_count = load_table(spark, data_dir, "traffic_raw").count()
    return synthetic.run_traffic_generation(
        spark, row_count, scratch_folder(spark, "feed")
    )


def generate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a synthetic dirty weather feed the same size as ``weather_raw``."""
    row_count = load_table(spark, data_dir, "weather_raw").count()
    return synthetic.run_weather_generation(
        spark, row_count, scratch_folder(spark, "feed")
    )


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set 3% of the values in every silver weather column except the ID to null."""
    weather_df, randomizer = _weather(spark, data_dir)
    return corruption.inject_nulls(weather_df, randomizer, synthetic.WEATHER_NULL_RATES)


def inject_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace an exact fraction of silver weather values with out-of-range values."""
    weather_df, randomizer = _weather(spark, data_dir)
    return synthetic.inject_weather_outliers(weather_df, weather_df.count(), randomizer)


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate one in every 50 silver weather rows."""
    weather_df, randomizer = _weather(spark, data_dir)
    duplicate_count = weather_df.count() // synthetic.WEATHER_CORRUPTION_INTERVAL
    return corruption.inject_duplicates(weather_df, randomizer, duplicate_count)


def shuffle_and_renumber(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new consecutive IDs to silver weather rows in random order."""
    weather_df, randomizer = _weather(spark, data_dir)
    return sampling.assign_random_ids(
        weather_df, randomizer, "new_id", synthetic.FIRST_WEATHER_ID
    )


def inject_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three silver traffic columns alongside string copies containing invalid tokens."""
    traffic_df = load_table(spark, data_dir, "traffic_silver")
    with_copies_df = traffic_df.withColumns(
        {alias: F.col(name) for name, alias in _TEXT_COLUMN_NAMES.items()}
    )
    invalid_tokens = {
        alias: synthetic.TRAFFIC_NON_NUMERIC_VALUES[name]
        for name, alias in _TEXT_COLUMN_NAMES.items()
    }
    corrupted_df = corruption.inject_tokens(
        with_copies_df, RowRandomizer(traffic_df.columns), invalid_tokens
    )
    return corrupted_df.select("traffic_id", *_TEXT_COLUMN_NAMES, *invalid_tokens)


def mix_timestamp_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each silver traffic timestamp alongside a simulated raw sensor timestamp string."""
    traffic_df = load_table(spark, data_dir, "traffic_silver")
    raw_timestamp = synthetic.raw_traffic_timestamp(RowRandomizer(traffic_df.columns))
    return traffic_df.select(
        "traffic_id", "date_time", raw_timestamp.alias("date_text")
    )


def cleaner_recovery_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change in measures and scenario rates after corrupting and recleaning silver data."""
    traffic_df = repartition_small_scan(load_table(spark, data_dir, "traffic_silver"))
    return measure_recovery(traffic_df, load_table(spark, data_dir, "weather_silver"))


def _weather(spark: SparkSession, data_dir: str) -> tuple[DataFrame, RowRandomizer]:
    return load_table(spark, data_dir, "weather_silver"), RowRandomizer(["weather_id"])
