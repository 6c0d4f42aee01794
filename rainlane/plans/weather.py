"""Clean the weather feed and detect resent readings that exact deduplication misses."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.calendar import season
from rainlane.functions.numeric import clip_range
from rainlane.functions.text import trim_to_null
from rainlane.operators import cleaning
from rainlane.operators.columns import null_missing_tokens, summarise_columns
from rainlane.operators.resends import find_resends
from rainlane.plans.traffic import read_raw_feed
from rainlane.runtime import run_together, repartition_small_scan
from rainlane.schemas import WEATHER_MEASURES, WEATHER_RAW, WEATHER_SILVER
from rainlane.sources.files import write_parquet
from rainlane.sources.workspace import stage

# Valid (min, max) range of each sensor. Measures not listed here are not clipped.
SENSOR_LIMITS = {
    "humidity": (0.0, 100.0),
    "rain_mm": (None, 120.0),
    "wind_speed_kmh": (None, 200.0),
    "visibility_m": (None, 20000.0),
}

_CATEGORICAL_COLUMNS = ("city", "season", "weather_condition")


def parse_weather(raw_df: DataFrame) -> DataFrame:
    """Parse timestamps and measures and trim categorical columns, without clipping or imputing."""
    parsed_df = cleaning.parse_time_column(
        null_missing_tokens(raw_df, _CATEGORICAL_COLUMNS), "date_time"
    )
    typed_df = cleaning.coerce_to_double(parsed_df, WEATHER_MEASURES)
    return typed_df.withColumns(
        {name: trim_to_null(name) for name in _CATEGORICAL_COLUMNS}
    )


def clean_weather(raw_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the silver rows and the raw rows rejected for a missing or unparseable timestamp."""
    rejected_record = F.when(F.isnull("date_time"), F.col("_rejected"))
    typed_df = parse_weather(raw_df.withColumn("_rejected", F.struct("*")))
    staged_df = stage(
        typed_df.withColumns(
            {**_clipped_sensor_columns(), "_rejected": rejected_record}
        )
    )
    valid_df = staged_df.filter("date_time IS NOT NULL").drop("_rejected")

    medians, modes = run_together(
        raw_df.sparkSession,
        lambda: cleaning.fit_medians(valid_df, WEATHER_MEASURES),
        lambda: cleaning.fit_modes(valid_df, ["weather_condition"]),
    )
    imputed_df = valid_df.withColumns(
        {
            **{
                name: cleaning.fill_with_median(name, medians)
                for name in WEATHER_MEASURES
            },
            "weather_condition": cleaning.fill_with_mode("weather_condition", modes),
            "season": F.coalesce("season", season("date_time")),
        }
    )
    rejected_df = staged_df.filter("date_time IS NULL").select("_rejected.*")
    return cleaning.dedupe(imputed_df, ignoring="weather_id"), rejected_df


def run_weather_cleaning(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Clean a raw weather feed into ``silver``; rows with no valid time go to ``quarantine``."""
    cleaned_df, rejected_df = clean_weather(
        repartition_small_scan(read_raw_feed(spark, source, WEATHER_RAW, output))
    )
    silver_df, _ = run_together(
        spark,
        lambda: write_parquet(cleaned_df.to(WEATHER_SILVER), f"{output}/silver"),
        lambda: write_parquet(rejected_df, f"{output}/quarantine"),
    )
    return silver_df


def summarise_cleaning(raw_df: DataFrame) -> DataFrame:
    """Report each measure's median and imputed and clipped counts, over rows with a valid time."""
    typed_df = stage(parse_weather(raw_df).select("date_time", *WEATHER_MEASURES))
    valid_df = typed_df.filter("date_time IS NOT NULL").withColumn(
        "given", F.struct(*WEATHER_MEASURES)
    )
    clipped_df = valid_df.withColumns(_clipped_sensor_columns())
    clip_counts_df = summarise_columns(
        clipped_df,
        WEATHER_MEASURES,
        raised="count_if({c} > given.{c})",
        lowered="count_if({c} < given.{c})",
    )
    medians_df = cleaning.fit_medians(clipped_df, WEATHER_MEASURES).table
    return medians_df.join(clip_counts_df, "column_name").selectExpr(
        "column_name", "n_missing AS not_numbers", "median", "raised", "lowered"
    )


def find_resent_readings(raw_df: DataFrame) -> DataFrame:
    """Find readings that duplicate an earlier one for the same city and time under a new id."""
    keys = ["city", "date_time"]
    readings_df = stage(
        parse_weather(raw_df).select("weather_id", *keys, *WEATHER_MEASURES)
    )
    return find_resends(
        readings_df.dropna(subset=keys), "weather_id", keys, WEATHER_MEASURES
    )


def _clipped_sensor_columns() -> dict[str, Column]:
    return {name: clip_range(name, *limits) for name, limits in SENSOR_LIMITS.items()}
