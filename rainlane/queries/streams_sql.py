"""DuckDB SQL equivalents of the final tables produced by the jobs in ``streams``."""

from rainlane.queries.cleaning_sql import (
    CLIPPED_TRAFFIC_COLUMNS,
    IQR_BOUNDS,
    parse_traffic_sql,
)
from rainlane.queries.gold_sql import BUILD_GOLD, FINITE_GOLD
from rainlane.queries.ingest_sql import ingest_uploads_sql
from rainlane.queries.risk_sql import RATE_AGGREGATES, scenario_ctes
from rainlane.queries.shared_sql import (
    FINITE_READINGS,
    FINITE_TRAFFIC,
    select_list,
    finite,
    quantile,
)
from rainlane.schemas import TRAFFIC_MEASURES, WEATHER_RAW_STRINGS, WEATHER_MEASURES

_WEATHER_WITHOUT_TRAFFIC = f"""(
    SELECT * REPLACE ({select_list(WEATHER_MEASURES, finite)}),
        {finite("visibility_m")} AS visibility_m_weather, NULL::DOUBLE AS avg_speed_kmh,
        NULL::DOUBLE AS accident_count, NULL::VARCHAR AS congestion_level
    FROM weather_silver WHERE city IS NOT NULL)"""

STREAM_INGEST_WEATHER_CSV = ingest_uploads_sql("weather", WEATHER_RAW_STRINGS.names)

STREAM_CLEAN_TRAFFIC = f"""
    WITH history AS (
        SELECT {select_list(TRAFFIC_MEASURES, lambda name: quantile(name, 0.5))}, {IQR_BOUNDS}
        FROM {FINITE_TRAFFIC}),
    filled AS (
        SELECT p.* REPLACE ({select_list(TRAFFIC_MEASURES, lambda name: f"coalesce(p.{name}, h.{name})")}),
            COLUMNS('_(lower|upper)$')
        FROM {parse_traffic_sql()} p JOIN history h ON p.date_time IS NOT NULL)
    SELECT DISTINCT {CLIPPED_TRAFFIC_COLUMNS} FROM filled"""

STREAM_BUILD_GOLD = BUILD_GOLD

STREAM_DAILY_RISK = f"""
    WITH {scenario_ctes(FINITE_GOLD, fitted_on=FINITE_READINGS)}
    SELECT date_time::DATE AS day, scenario, {RATE_AGGREGATES} FROM tested WHERE met GROUP BY ALL"""

STREAM_HOURLY_TRAFFIC = f"""
    SELECT city, area, date_trunc('hour', date_time) AS hour_start, count(*) AS n_rows,
        sum(vehicle_count) AS vehicles, sum(accident_count) AS accidents,
        avg(avg_speed_kmh) AS mean_speed_kmh
    FROM {FINITE_TRAFFIC} GROUP BY ALL"""

STREAM_WEATHER_EPISODES = f"""
    WITH {scenario_ctes(_WEATHER_WITHOUT_TRAFFIC, fitted_on=FINITE_READINGS)},
    gaps AS (
        SELECT *, date_time - lag(date_time)
            OVER (PARTITION BY city, scenario ORDER BY date_time) AS gap
        FROM tested WHERE met),
    numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 2 HOUR)
            OVER (PARTITION BY city, scenario ORDER BY date_time) AS episode
        FROM gaps)
    SELECT city, scenario, min(date_time) AS first_time, max(date_time) AS last_time,
        count(*) AS n_readings, if(comparison = '>', max(tested_value), min(tested_value)) AS peak
    FROM numbered GROUP BY city, scenario, comparison, episode"""

STREAM_APPLY_UPDATES = """
    SELECT *, count(DISTINCT delivery_id) OVER (PARTITION BY traffic_id) AS versions
    FROM traffic_updates WHERE traffic_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY traffic_id
        ORDER BY received_at DESC, delivery_id DESC) = 1"""
