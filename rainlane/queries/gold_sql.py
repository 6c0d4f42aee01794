"""DuckDB reference SQL for the ``gold`` queries."""

from pyspark.sql.types import StructType

from rainlane.queries.ingest_sql import ingest_uploads_sql
from rainlane.queries.shared_sql import (
    calendar_columns,
    select_list,
    finite,
    gold,
    nearest_hour,
    number,
    season,
    trimmed,
    with_parsed_times,
)
from rainlane.schemas import MERGED_MEASURES, TRAFFIC_SILVER, WEATHER_SILVER, measures

_STRICT_ISO_PATTERN = (
    r"^(\d{4}-\d\d-\d\d[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?)"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?$"
)


def _typed_upload_ctes(feed: str, schema: StructType) -> str:
    """Return CTEs ending in one named ``feed``: typed records with a valid timestamp and a city."""
    id_column = f"{feed}_id"
    iso_timestamp = (
        f"regexp_extract({trimmed('date_time')}, '{_STRICT_ISO_PATTERN}', 1)"
    )
    decimal_id = f"TRY_CAST({trimmed(id_column)} AS DECIMAL(38, 18))"
    return f"""
        {feed}_text AS MATERIALIZED ({ingest_uploads_sql(feed, schema.names)}),
        {feed}_typed AS MATERIALIZED (
            SELECT * REPLACE ({select_list(measures(schema), number)},
                CASE WHEN {number(id_column)} IS NOT NULL AND {decimal_id} = trunc({decimal_id})
                    THEN TRY_CAST({decimal_id} AS BIGINT) END AS {id_column},
                if(date_time LIKE '%/%', day_first, TRY_CAST({iso_timestamp} AS TIMESTAMP)) AS date_time)
            FROM {with_parsed_times(f"{feed}_text")}),
        {feed} AS (
            SELECT {", ".join(schema.names)} FROM {feed}_typed
            WHERE city IS NOT NULL AND year(date_time) BETWEEN 1678 AND 2261)"""


MERGE_CSV_UPLOADS = f"""
    WITH {_typed_upload_ctes("traffic", TRAFFIC_SILVER)}, {_typed_upload_ctes("weather", WEATHER_SILVER)}
    {gold("traffic", "weather")}"""

BUILD_GOLD = gold("traffic_silver", "weather_silver")
FINITE_GOLD = (
    f"(SELECT * REPLACE ({select_list(MERGED_MEASURES, finite)}) FROM ({BUILD_GOLD}))"
)

CALENDAR_FEATURES = f"""
    SELECT traffic_id, city, date_time, {nearest_hour("date_time")} AS merge_key,
        {calendar_columns("date_time")}, {season("date_time")} AS season
    FROM traffic_silver"""

CITY_HOUR_SUMMARY = f"""
    WITH t AS (
        SELECT city, {nearest_hour("date_time")} AS merge_key, count(*) AS n,
            sum({finite("vehicle_count")}) AS vehicles,
            sum({finite("accident_count")}) AS accidents,
            avg({finite("avg_speed_kmh")}) AS mean_speed_kmh
        FROM traffic_silver GROUP BY ALL),
    w AS (
        SELECT city, {nearest_hour("date_time")} AS merge_key, count(*) AS n,
            avg({finite("rain_mm")}) AS mean_rain_mm,
            max({finite("wind_speed_kmh")}) AS max_wind_kmh,
            min({finite("visibility_m")}) AS min_visibility_m
        FROM weather_silver GROUP BY ALL)
    SELECT coalesce(t.city, w.city) AS city, coalesce(t.merge_key, w.merge_key) AS merge_key,
        coalesce(t.n, 0) AS traffic_rows, coalesce(w.n, 0) AS weather_rows,
        vehicles, accidents, mean_speed_kmh, mean_rain_mm, max_wind_kmh, min_visibility_m
    FROM t FULL JOIN w ON t.city IS NOT DISTINCT FROM w.city AND t.merge_key = w.merge_key"""

MERGE_COVERAGE = f"""
    SELECT city, sum(t)::BIGINT AS traffic_rows, sum(w)::BIGINT AS weather_rows,
        sum(t * (w = 0)::INT)::BIGINT AS traffic_unmatched,
        sum(w * (t = 0)::INT)::BIGINT AS weather_unmatched,
        sum(t * (w >= 2)::INT)::BIGINT AS traffic_multiplied,
        sum(t * w)::BIGINT AS gold_rows, max(t * w) AS max_hour_pairs
    FROM (SELECT city, traffic_rows AS t, weather_rows AS w FROM ({CITY_HOUR_SUMMARY}))
    GROUP BY city"""

MERGE_NEAREST_WEATHER = """
    SELECT t.traffic_id, t.date_time, t.city, t.avg_speed_kmh, w.weather_id,
        w.date_time AS weather_time, w.rain_mm, w.temperature_c, w.weather_condition
    FROM (SELECT *, row_number() OVER () AS reading FROM traffic_silver) t
    LEFT JOIN weather_silver w ON t.city = w.city
        AND w.date_time BETWEEN t.date_time - INTERVAL 1 HOUR AND t.date_time + INTERVAL 1 HOUR
    QUALIFY row_number() OVER (PARTITION BY reading
        ORDER BY abs(epoch_us(w.date_time) - epoch_us(t.date_time)), w.date_time,
            w.weather_id) = 1"""

EXPORT_GOLD_BY_MONTH = """
    SELECT strftime(date_time, '%Y-%m') AS month, count(*) AS n_rows,
        count(DISTINCT city) AS n_cities, min(date_time) AS first_time, max(date_time) AS last_time
    FROM merged_readings GROUP BY ALL"""

UPSERT_TRAFFIC_UPDATES = """
    WITH winners AS (
        SELECT * EXCLUDE (delivery_id, received_at) FROM traffic_updates
        WHERE traffic_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY traffic_id
            ORDER BY received_at DESC, delivery_id DESC) = 1)
    SELECT *, 'kept' AS origin FROM traffic_silver ANTI JOIN winners USING (traffic_id)
    UNION ALL SELECT *, 'replaced' FROM winners SEMI JOIN traffic_silver USING (traffic_id)
    UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN traffic_silver USING (traffic_id)"""

_UPDATED_TRAFFIC = f"(SELECT * EXCLUDE (origin) FROM ({UPSERT_TRAFFIC_UPDATES}))"

REFRESH_GOLD = gold(_UPDATED_TRAFFIC, "weather_silver")
