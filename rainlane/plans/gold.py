"""Join the silver traffic and weather tables and write the gold layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.calendar import calendar_columns, round_to_hour
from rainlane.functions.names import quoted
from rainlane.operators.columns import null_non_finite
from rainlane.operators.join_times import validate_join_inputs
from rainlane.operators.temporal import MERGE_KEY, join_nearest, join_on_hour
from rainlane.schemas import (
    GOLD,
    NUMBER,
    TEXT,
    TRAFFIC_SILVER,
    WEATHER_SILVER,
    override_types,
)
from rainlane.sources.csv_tables import write_csv
from rainlane.sources.files import read_table, write_by_month, write_parquet
from rainlane.sources.filesystem import write_report

NEAREST_WEATHER_TOLERANCE_MINUTES = 60


def merge_readings(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Join traffic and weather on city and nearest hour, and add calendar columns."""
    joined_df = join_on_hour(
        traffic, weather, "date_time", ["city"], ("_traffic", "_weather")
    )
    return joined_df.withColumns(calendar_columns("date_time"))


def build_gold(
    traffic: DataFrame,
    weather: DataFrame,
    zone: str = "UTC",
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Validate external traffic and weather tables, then join them with ``merge_readings``.

    Timezone-aware timestamps are converted to local time in ``zone``. String timestamps may use
    any of ``time_formats``.
    """
    tables = {"traffic": traffic, "weather": weather}
    validated = validate_join_inputs(tables, "date_time", ["city"], zone, time_formats)
    return merge_readings(validated["traffic"], validated["weather"])


def write_gold(merged_df: DataFrame, path: str) -> tuple[DataFrame, dict]:
    """Write a gold table and return it with its audit metrics.

    The audit lists the columns, plus the row and null/NaN cell counts observed during the write.
    """
    null_flags = (
        f"int({quoted(name)} IS NULL"
        + f" OR isnan({quoted(name)})" * (dtype == "double")
        + ")"
        for name, dtype in merged_df.dtypes
    )
    observation = Observation()
    null_count_sql = f"coalesce(sum({' + '.join(null_flags)}), 0) AS null_cells"
    gold_df = write_parquet(
        merged_df.observe(
            observation, F.count("*").alias("rows"), F.expr(null_count_sql)
        ),
        path,
    )
    return gold_df, {**observation.get, "columns": gold_df.columns}


def run_merge(
    spark: SparkSession,
    traffic: str,
    weather: str,
    output: str,
    zone: str = "UTC",
    time_formats: Sequence[str] = (),
    legacy_ids: bool = False,
) -> DataFrame:
    """Join two Parquet or CSV silver tables and write ``gold``, ``gold_csv`` and an audit report.

    CSV timestamps are read as strings so that validation can count the unparseable ones. IDs are
    exact integers; with ``legacy_ids``, traffic IDs are doubles and may be fractional.
    """
    traffic_schema = (
        override_types(TRAFFIC_SILVER, traffic_id=NUMBER)
        if legacy_ids
        else TRAFFIC_SILVER
    )
    merged_df = build_gold(
        read_table(
            spark,
            traffic,
            override_types(traffic_schema, date_time=TEXT),
            output,
            "traffic",
        ),
        read_table(
            spark,
            weather,
            override_types(WEATHER_SILVER, date_time=TEXT),
            output,
            "weather",
        ),
        zone,
        time_formats,
    )
    gold_df, audit = write_gold(merged_df, f"{output}/gold")
    write_csv(gold_df, f"{output}/gold_csv")
    write_report(spark, output, audit)
    return gold_df


def run_monthly_export(
    spark: SparkSession, source: str, output: str, keep_others: bool = False
) -> DataFrame:
    """Write readings as Parquet partitioned by month, and summarize each partition in ``months``."""
    readings = read_table(spark, source, GOLD, output)
    written_df = write_by_month(readings, f"{output}/months", "date_time", keep_others)
    return written_df.groupBy("month").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("city").alias("n_cities"),
        F.min("date_time").alias("first_time"),
        F.max("date_time").alias("last_time"),
    )


def city_hours(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate both feeds by city and nearest hour, using a union to avoid double counting."""
    keys = ["city", round_to_hour("date_time").alias(MERGE_KEY)]
    traffic_df = traffic.select(
        *keys,
        F.lit(True).alias("is_traffic"),
        "vehicle_count",
        "accident_count",
        "avg_speed_kmh",
    )
    weather_df = weather.select(
        *keys,
        F.lit(False).alias("is_traffic"),
        "rain_mm",
        "wind_speed_kmh",
        "visibility_m",
    )
    readings = null_non_finite(
        traffic_df.unionByName(weather_df, allowMissingColumns=True)
    )
    return readings.groupBy("city", MERGE_KEY).agg(
        F.expr("count_if(is_traffic) AS traffic_rows"),
        F.expr("count_if(NOT is_traffic) AS weather_rows"),
        F.sum("vehicle_count").alias("vehicles"),
        F.sum("accident_count").alias("accidents"),
        F.avg("avg_speed_kmh").alias("mean_speed_kmh"),
        F.avg("rain_mm").alias("mean_rain_mm"),
        F.max("wind_speed_kmh").alias("max_wind_kmh"),
        F.min("visibility_m").alias("min_visibility_m"),
    )


def run_city_hours(
    spark: SparkSession, traffic: str, weather: str, output: str
) -> DataFrame:
    """Write the ``city_hours`` summary of two silver tables."""
    summary_df = city_hours(
        read_table(spark, traffic, TRAFFIC_SILVER, output, "traffic"),
        read_table(spark, weather, WEATHER_SILVER, output, "weather"),
    )
    return write_parquet(summary_df, f"{output}/city_hours")


def merge_coverage(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the hourly join's unmatched rows and fan-out per city, without running the join."""
    hourly_df = city_hours(traffic, weather)
    return hourly_df.groupBy("city").agg(
        F.expr("sum(traffic_rows) AS traffic_rows"),
        F.expr("sum(weather_rows) AS weather_rows"),
        F.expr("sum(IF(weather_rows = 0, traffic_rows, 0)) AS traffic_unmatched"),
        F.expr("sum(IF(traffic_rows = 0, weather_rows, 0)) AS weather_unmatched"),
        F.expr("sum(IF(weather_rows > 1, traffic_rows, 0)) AS traffic_multiplied"),
        F.expr("sum(traffic_rows * weather_rows) AS gold_rows"),
        F.expr("max(traffic_rows * weather_rows) AS max_hour_pairs"),
    )


def join_nearest_weather(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Left join each traffic reading to its city's single nearest weather reading within an hour."""
    traffic_df = traffic.select("traffic_id", "date_time", "city", "avg_speed_kmh")
    weather_df = weather.withColumnRenamed("date_time", "weather_time").select(
        "city",
        "weather_id",
        "weather_time",
        "rain_mm",
        "temperature_c",
        "weather_condition",
    )
    return join_nearest(
        traffic_df,
        weather_df,
        "date_time",
        "weather_time",
        ["city"],
        NEAREST_WEATHER_TOLERANCE_MINUTES,
    )
