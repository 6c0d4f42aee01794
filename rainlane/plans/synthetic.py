"""Generate synthetic dirty traffic and weather feeds of any size to test the cleaning jobs.

Every value is a deterministic function of the seed and a row number, so feeds can be generated
in parallel and reproduced on any cluster. Duplicates are created by reusing a row number.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.calendar import season
from rainlane.functions.randomness import DEFAULT_SEED, RowRandomizer
from rainlane.operators import corruption, profiling, sampling
from rainlane.operators.columns import null_missing_tokens
from rainlane.runtime import run_together
from rainlane.schemas import TRAFFIC_MEASURES, TRAFFIC_RAW, WEATHER_SILVER
from rainlane.sources.csv_tables import write_csv
from rainlane.sources.files import write_parquet
from rainlane.sources.filesystem import write_report

ROWS_PER_TASK = 2_000_000

# Categorical values, starting IDs and time ranges for the generated feeds.
CITY = "London"
AREAS = (
    "Camden",
    "Chelsea",
    "Islington",
    "Southwark",
    "Kensington",
    "Greenwich",
    "Hackney",
    "Hammersmith",
)
CONGESTION_LEVELS = ("Low", "Medium", "High")
ROAD_CONDITIONS = ("Dry", "Wet", "Snowy", "Damaged")
FIRST_TRAFFIC_ID, FIRST_WEATHER_ID = 9001, 5001
TRAFFIC_PERIOD = (
    datetime(2024, 1, 1),
    datetime(2024, 12, 31, 23, 59, 59),
    timedelta(seconds=1),
)
WEATHER_PERIOD = (
    datetime(2024, 1, 1),
    datetime(2024, 12, 30, 23, 59),
    timedelta(minutes=1),
)

# Timestamp formats as (date pattern, time pattern) pairs.
PLAIN_TIME_FORMAT = ("yyyy-MM-dd", " HH:mm")
ISO_TIME_FORMAT = ("yyyy-MM-dd", "'T'HH:mm'Z'")
DAY_FIRST_TIME_FORMAT = ("dd/MM/yyyy", " HH:mm")
AM_PM_TIME_FORMAT = ("dd/MM/yyyy", " hha")
SHORT_AM_PM_TIME_FORMAT = ("d/M/yyyy", " ha")

# Traffic corruption settings: the fraction of rows affected and the values injected.
TRAFFIC_TIME_FORMAT_WEIGHTS = dict.fromkeys(
    (PLAIN_TIME_FORMAT, AM_PM_TIME_FORMAT, ISO_TIME_FORMAT), 0.97 / 3
)
TRAFFIC_INVALID_TIMESTAMPS = (
    "2099-13-40 25:61",
    "TBD",
    "2099-00-00 99:99",
    "Unknown",
    "??/??/????",
    "2024-02-31 12:00",
)
TRAFFIC_OUTLIERS = {
    "vehicle_count": (0.005, (20000, 50000)),
    "avg_speed_kmh": (0.004, (-5, -20, -50)),
    "accident_count": (0.002, (50, 99)),
    "visibility_m": (0.003, (50000, 999999)),
}
TRAFFIC_NULL_RATES = {
    "traffic_id": 0.01,
    "city": 0.01,
    "area": 0.06,
    "vehicle_count": 0.02,
    "avg_speed_kmh": 0.01,
    "accident_count": 0.01,
    "road_condition": 0.015,
    "visibility_m": 0.005,
}
TRAFFIC_NON_NUMERIC_VALUES = {
    "vehicle_count": (0.005, ("many", "N/A")),
    "avg_speed_kmh": (0.005, ("stopped", "N/A")),
    "accident_count": (0.005, ("unknown", "N/A")),
    "congestion_level": (0.03, (None, "", " ")),
    "visibility_m": (0.005, ("unknown", "clear", "N/A")),
}

# Weather distributions: temperature (mean, stddev) per season and the weight of each condition.
SEASON_TEMPERATURES = {
    "Winter": (5, 5),
    "Spring": (12, 6),
    "Summer": (22, 5),
    "Autumn": (13, 5),
}
WEATHER_CONDITION_WEIGHTS = {
    "Clear": 0.4,
    "Rain": 0.25,
    "Fog": 0.15,
    "Storm": 0.1,
    "Snow": 0.1,
}

# Weather corruption settings. Outliers and duplicates each affect 1 in WEATHER_CORRUPTION_INTERVAL rows.
WEATHER_TIME_FORMAT_WEIGHTS = {
    PLAIN_TIME_FORMAT: 0.95,
    DAY_FIRST_TIME_FORMAT: 0.0125,
    SHORT_AM_PM_TIME_FORMAT: 0.0125,
    ISO_TIME_FORMAT: 0.0125,
}
WEATHER_INVALID_TIMESTAMPS = (
    "2099-13-40 25:61",
    "Unknown",
    "Invalid Date",
    "2024-00-00 99:99",
)
WEATHER_CORRUPTION_INTERVAL = 50
WEATHER_NULL_RATES = dict.fromkeys(WEATHER_SILVER.names[1:], 0.03)
NUM_NON_NUMERIC_VISIBILITY_ROWS = 10


def raw_traffic_timestamp(rng: RowRandomizer) -> Column:
    """Format ``date_time`` like a raw traffic feed: one of three formats, an invalid string or null."""
    return corruption.mixed_time_text(
        "date_time",
        rng,
        TRAFFIC_TIME_FORMAT_WEIGHTS,
        TRAFFIC_INVALID_TIMESTAMPS,
        garbage_share=0.02,
        null_share=0.01,
    )


def corrupt_traffic(traffic_df: DataFrame, rng: RowRandomizer) -> DataFrame:
    """Corrupt typed traffic into a raw feed. ``rng`` must be keyed on dedicated columns."""
    with_outliers_df = corruption.inject_values(traffic_df, rng, TRAFFIC_OUTLIERS)
    with_nulls_df = corruption.inject_nulls(with_outliers_df, rng, TRAFFIC_NULL_RATES)
    return corruption.inject_tokens(
        with_nulls_df, rng, TRAFFIC_NON_NUMERIC_VALUES
    ).withColumns(
        {
            "traffic_id": F.col("traffic_id").cast("string"),
            "date_time": raw_traffic_timestamp(rng),
        }
    )


def inject_weather_outliers(
    weather_df: DataFrame, n_rows: int, rng: RowRandomizer
) -> DataFrame:
    """Inject outliers into 2% of rows for humidity, rain, wind and visibility, and 1% for temperature."""
    n_outliers = n_rows // WEATHER_CORRUPTION_INTERVAL
    outlier_specs = {
        "temperature_c": (
            n_outliers // 2,
            rng.choice("wrong/temperature", (-30, -25, 55, 60)),
        ),
        "humidity": (n_outliers, rng.choice("wrong/humidity", (-10, 0, 120, 150))),
        "rain_mm": (n_outliers, rng.uniform("wrong/rain", 120, 200)),
        "wind_speed_kmh": (n_outliers, rng.uniform("wrong/wind", 200, 300)),
        "visibility_m": (n_outliers, F.lit(50000)),
    }
    return corruption.inject_outliers(weather_df, rng, outlier_specs)


def corrupt_weather(
    weather_df: DataFrame, n_rows: int, seed: int
) -> tuple[DataFrame, RowRandomizer]:
    """Inject outliers, duplicates, mixed timestamp formats and nulls into typed weather.

    Returns the corrupted DataFrame and a randomizer keyed on its rows. Duplicates are added before
    timestamps are corrupted and nulls are injected, so they can differ from their originals.
    """
    reading_rng = RowRandomizer(["weather_id"], seed)
    with_outliers_df = inject_weather_outliers(weather_df, n_rows, reading_rng)
    with_duplicates_df = corruption.inject_duplicates(
        with_outliers_df, reading_rng, n_rows // WEATHER_CORRUPTION_INTERVAL, "copy"
    )
    row_rng = RowRandomizer(["weather_id", "copy"], seed)
    is_sampled = sampling.exact_sample_conditions(
        with_duplicates_df, row_rng, {"unclear": NUM_NON_NUMERIC_VISIBILITY_ROWS}
    )["unclear"]
    visibility = F.col("visibility_m").cast("string")
    corrupted_cols = {
        "date_time": corruption.mixed_time_text(
            "date_time",
            row_rng,
            WEATHER_TIME_FORMAT_WEIGHTS,
            WEATHER_INVALID_TIMESTAMPS,
            garbage_share=0.0125,
        ),
        "visibility_m": corruption.overwrite(visibility, is_sampled, "unclear"),
    }
    return (
        corruption.inject_nulls(
            with_duplicates_df.withColumns(corrupted_cols), row_rng, WEATHER_NULL_RATES
        ),
        row_rng,
    )


def generate_traffic(
    spark: SparkSession, n_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``n_rows`` raw traffic readings for 2024 plus about 1% exact duplicates, in random order."""
    n_duplicates = max(1, n_rows // 100) + 5 if n_rows else 0
    n_partitions = _num_partitions(spark, n_rows)
    row_rng = RowRandomizer(["id"], seed)
    row_id = F.col("id")
    reading_id = F.when(row_id < n_rows, row_id).otherwise(
        row_rng.integer("copy", 0, n_rows - 1)
    )
    ids_df = sampling.shuffle_rows(
        spark.range(n_rows + n_duplicates, numPartitions=n_partitions),
        row_rng,
        n_partitions,
    )

    rng = RowRandomizer(["reading"], seed)
    typed_df = ids_df.select(reading_id.alias("reading")).withColumns(
        {
            "traffic_id": F.col("reading") + FIRST_TRAFFIC_ID,
            "date_time": rng.timestamp("time", *TRAFFIC_PERIOD),
            "city": F.lit(CITY),
            "area": rng.choice("area", AREAS),
            "vehicle_count": rng.poisson("vehicles", 200),
            "avg_speed_kmh": F.rint(_clip(rng.normal("speed", 45, 12), 3, 120) * 10)
            / 10,
            "accident_count": rng.poisson("accidents", 0.2),
            "congestion_level": rng.choice("level", CONGESTION_LEVELS),
            "road_condition": rng.choice("road", ROAD_CONDITIONS),
            "visibility_m": rng.integer("visibility", 50, 10000),
        }
    )
    return corrupt_traffic(typed_df, rng).select(TRAFFIC_RAW.names)


def generate_weather(
    spark: SparkSession, n_rows: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``n_rows`` raw weather readings for 2024 plus 2% duplicates, with shuffled IDs."""
    rng = RowRandomizer(["weather_id"], seed)
    mean, stddev = (
        _lookup_by_season(values) for values in zip(*SEASON_TEMPERATURES.values())
    )
    visibility = _clip(rng.normal("visibility", 5000, 3000), 50, 10000)
    typed_df = (
        spark.range(n_rows, numPartitions=_num_partitions(spark, n_rows))
        .toDF("weather_id")
        .withColumn("date_time", rng.timestamp("time", *WEATHER_PERIOD))
        .withColumns({"city": F.lit(CITY), "season": season("date_time")})
        .withColumns(
            {
                "temperature_c": rng.normal("temperature", mean, stddev),
                "humidity": rng.integer("humidity", 30, 94).cast("double"),
                "rain_mm": _clip(rng.exponential("rain", 5), 0, 50),
                "wind_speed_kmh": _clip(rng.gamma("wind", 2, 10), 0, 80),
                "visibility_m": visibility.cast("int"),
                "weather_condition": rng.weighted(
                    "condition", list(WEATHER_CONDITION_WEIGHTS.items())
                ),
                "air_pressure_hpa": _clip(rng.normal("pressure", 1013, 15), 950, 1050),
            }
        )
    )
    corrupted_df, row_rng = corrupt_weather(typed_df, n_rows, seed)
    renumbered_df = sampling.assign_random_ids(
        corrupted_df, row_rng, "weather_id", FIRST_WEATHER_ID
    )
    return renumbered_df.select(WEATHER_SILVER.names)


def run_traffic_generation(
    spark: SparkSession, rows: int, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a dirty traffic feed as ``feed`` and ``feed_csv``, along with a data quality report."""
    feed_df = write_parquet(generate_traffic(spark, rows, seed), f"{output}/feed")
    _, audit, null_counts, numeric_stats = run_together(
        spark,
        lambda: write_csv(feed_df, f"{output}/feed_csv"),
        profiling.table_audit(feed_df).first,
        profiling.null_profile(feed_df).select("column_name", "nulls").collect,
        profiling.numeric_text_audit(
            null_missing_tokens(feed_df), TRAFFIC_MEASURES
        ).collect,
    )
    value_ranges = {
        row.column_name: [row.min_value, row.max_value] for row in numeric_stats
    }
    write_report(
        spark,
        output,
        {**audit.asDict(), "nulls": dict(null_counts), "ranges": value_ranges},
    )
    return feed_df


def run_weather_generation(
    spark: SparkSession, rows: int, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a dirty weather feed as ``feed`` and ``feed_csv``."""
    feed_df = write_parquet(generate_weather(spark, rows, seed), f"{output}/feed")
    write_csv(feed_df, f"{output}/feed_csv")
    return feed_df


def _num_partitions(spark: SparkSession, n_rows: int) -> int:
    return max(spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_TASK)


def _clip(col: Column, low: float, high: float) -> Column:
    return F.least(F.greatest(col, F.lit(low)), F.lit(high))


def _lookup_by_season(values: Sequence[float]) -> Column:
    lookup = F.map_from_arrays(F.lit(list(SEASON_TEMPERATURES)), F.lit(list(values)))
    return lookup[F.col("season")]
