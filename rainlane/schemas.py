"""Schema definitions for the raw, silver and gold tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
NUMBER = DoubleType()
LONG = LongType()
TIME = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def override_types(schema: StructType, **columns: DataType) -> StructType:
    """Return ``schema`` with the data types of the given columns replaced."""
    return build_schema(**{f.name: columns.get(f.name, f.dataType) for f in schema})


def to_string_schema(schema: StructType) -> StructType:
    """Return ``schema`` with every column typed as a string, matching the raw feed format."""
    return build_schema(**dict.fromkeys(schema.names, TEXT))


def measures(schema: StructType) -> list[str]:
    """Return the names of the ``DoubleType`` columns."""
    return [field.name for field in schema if field.dataType == NUMBER]


TRAFFIC_SILVER = build_schema(
    traffic_id=LONG,
    date_time=TIME,
    city=TEXT,
    area=TEXT,
    vehicle_count=NUMBER,
    avg_speed_kmh=NUMBER,
    accident_count=NUMBER,
    congestion_level=TEXT,
    road_condition=TEXT,
    visibility_m=NUMBER,
)

WEATHER_SILVER = build_schema(
    weather_id=LONG,
    date_time=TIME,
    city=TEXT,
    season=TEXT,
    temperature_c=NUMBER,
    humidity=NUMBER,
    rain_mm=NUMBER,
    wind_speed_kmh=NUMBER,
    visibility_m=NUMBER,
    weather_condition=TEXT,
    air_pressure_hpa=NUMBER,
)

MERGED_READINGS = build_schema(
    traffic_id=LONG,
    date_time=TIME,
    city=TEXT,
    area=TEXT,
    vehicle_count=NUMBER,
    avg_speed_kmh=NUMBER,
    accident_count=NUMBER,
    congestion_level=TEXT,
    road_condition=TEXT,
    visibility_m_traffic=NUMBER,
    weather_id=LONG,
    season=TEXT,
    temperature_c=NUMBER,
    humidity=NUMBER,
    rain_mm=NUMBER,
    wind_speed_kmh=NUMBER,
    visibility_m_weather=NUMBER,
    weather_condition=TEXT,
    air_pressure_hpa=NUMBER,
)

GOLD = build_schema(
    MERGED_READINGS,
    day_of_week=TEXT,
    is_weekend=BooleanType(),
    hour=IntegerType(),
    is_rush_hour=IntegerType(),
)

TRAFFIC_RAW = to_string_schema(TRAFFIC_SILVER)
WEATHER_RAW_STRINGS = to_string_schema(WEATHER_SILVER)
WEATHER_RAW = override_types(WEATHER_RAW_STRINGS, weather_id=LONG)
TRAFFIC_UPDATES = build_schema(
    build_schema(delivery_id=LONG, received_at=TIME), TRAFFIC_SILVER
)
CSV_UPLOADS = build_schema(
    upload_id=LONG, uploaded_at=TIME, file_name=TEXT, kind=TEXT, content=TEXT
)

TRAFFIC_MEASURES = measures(TRAFFIC_SILVER)
WEATHER_MEASURES = measures(WEATHER_SILVER)
MERGED_MEASURES = measures(MERGED_READINGS)
CATEGORICAL_COLUMNS = (
    "city",
    "area",
    "congestion_level",
    "road_condition",
    "season",
    "weather_condition",
)

# Composite key identifying the traffic and weather readings that a merged row came from.
MERGED_KEY_COLUMNS = ["traffic_id", "weather_id", "date_time"]

# Dashboard roles assigned by column name, regardless of data type.
COLUMN_ROLES = {
    "traffic_id": "id",
    "weather_id": "id",
    "date_time": "time",
    "hour": "time_part",
    "day": "time_part",
    "month": "time_part",
    "year": "time_part",
}
