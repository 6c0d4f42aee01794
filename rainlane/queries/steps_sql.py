"""DuckDB reference SQL for the queries in ``steps``."""

from rainlane.functions.timestamps import LENIENT_ISO_PATTERN
from rainlane.queries.charts_sql import BOX_PLOT_CTES, CATEGORICAL_COLUMNS
from rainlane.queries.cleaning_sql import (
    CLIPPED_TRAFFIC_COLUMNS,
    IQR_BOUNDS,
    PARSED_WEATHER,
    level,
    road,
)
from rainlane.queries.ingest_sql import ingest_uploads_sql
from rainlane.queries.profiling_sql import DATASET_OVERVIEW, text_profile_sql
from rainlane.queries.shared_sql import (
    FINITE_TRAFFIC,
    select_list,
    present,
    quantile,
    unpivot_sql,
    trimmed,
    with_parsed_times,
    with_repaired_times,
)
from rainlane.schemas import TRAFFIC_MEASURES, WEATHER_RAW_STRINGS, WEATHER_MEASURES

INGEST_WEATHER_CSV = ingest_uploads_sql("weather", WEATHER_RAW_STRINGS.names)

_LOCAL_ISO_TIMESTAMP = f"TRY_CAST(regexp_extract({trimmed('date_time')}, '^{LENIENT_ISO_PATTERN}$', 1) AS TIMESTAMP)"
_JOIN_TIME_EXPRS = {
    "string": f"""CASE WHEN date_time LIKE '%/%' THEN day_first
        WHEN year({_LOCAL_ISO_TIMESTAMP}) BETWEEN 1678 AND 2261 THEN {_LOCAL_ISO_TIMESTAMP} END""",
    "timestamp_ntz": "date_time",
}
VALIDATE_JOIN_INPUTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{time_type}' AS time_type, count(*) AS n_rows,
        count(*) - count({_JOIN_TIME_EXPRS[time_type]}) AS invalid_times, invalid_times = 0 AS passed
    FROM {with_parsed_times(table) if time_type == "string" else table}"""
    for time_type, tables in [
        ("string", ("traffic_raw", "weather_raw")),
        ("timestamp_ntz", ("traffic_silver", "weather_silver", "traffic_updates")),
    ]
    for table in tables
)

DEDUPE = """
    SELECT min(traffic_id) AS traffic_id, * EXCLUDE (traffic_id) FROM traffic_silver GROUP BY ALL"""

REPAIR_TIMESTAMP_TEXT = f"""
    SELECT traffic_id, date_time, repaired FROM {with_repaired_times("traffic_raw")}"""

CATEGORY_SPELLINGS = f"""
    SELECT *, if(column_name = 'road_condition', {road("value")}, {level("value")}) AS cleaned
    FROM (SELECT column_name, {present("cells.value")} AS value, count(*) AS n_rows
        FROM ({unpivot_sql("traffic_raw", ["congestion_level", "road_condition"])}) cells
        GROUP BY ALL)"""

IMPUTE_TIMESTAMP_MEDIAN = f"""
    SELECT traffic_id, date_time, coalesce(day_first,
        make_timestamp((median(epoch(day_first)) OVER () * 1e6)::BIGINT)) AS filled_time
    FROM {with_parsed_times("traffic_raw")}"""

IMPUTE_MEDIAN = f"""
    SELECT * REPLACE ({select_list(TRAFFIC_MEASURES, lambda c: f"coalesce({c}, median({c}) OVER ())")})
    FROM {FINITE_TRAFFIC}"""

IMPUTE_MODE = """
    WITH modes AS (
        SELECT city, area FROM traffic_silver WHERE area IS NOT NULL GROUP BY city, area
        QUALIFY row_number() OVER (PARTITION BY city ORDER BY count(*) DESC, area) = 1)
    SELECT t.* REPLACE (coalesce(t.area, modes.area) AS area)
    FROM traffic_silver t LEFT JOIN modes ON t.city IS NOT DISTINCT FROM modes.city"""

CLIP_IQR = f"""
    SELECT {CLIPPED_TRAFFIC_COLUMNS} FROM (SELECT *, 'all' AS scope FROM traffic_silver)
    JOIN (SELECT 'all' AS scope, {IQR_BOUNDS} FROM {FINITE_TRAFFIC}) USING (scope)"""

WEATHER_CLEANING_REPORT = f"""
    WITH readings AS (FROM {PARSED_WEATHER}),
    cells AS (
        SELECT *, MAP {{'humidity': 100, 'rain_mm': 120, 'wind_speed_kmh': 200,
            'visibility_m': 20000}}[column_name] AS cap,
            CASE WHEN column_name = 'humidity' AND value < 0 THEN 0
                WHEN value > cap THEN cap ELSE value END AS capped
        FROM ({unpivot_sql("readings", WEATHER_MEASURES)}))
    SELECT column_name, count(*) - count(value) AS not_numbers, {quantile("capped", 0.5)} AS median,
        count(*) FILTER (capped > value) AS raised, count(*) FILTER (capped < value) AS lowered
    FROM cells GROUP BY column_name"""

NULL_PROFILE = f"""
    SELECT column_name, non_null + o.nulls AS n_rows, non_null, o.nulls,
        100 * o.nulls / nullif(n_rows, 0) AS null_pct,
        row_number() OVER (ORDER BY o.nulls DESC, column_name)::INT AS null_rank
    FROM ({DATASET_OVERVIEW}) o"""

DESCRIBE_CATEGORICAL = text_profile_sql("merged_readings", CATEGORICAL_COLUMNS)

BOX_OUTLIERS = f"""
    WITH {BOX_PLOT_CTES}
    SELECT column_name, value, count(*) AS n_rows FROM cells JOIN boxes USING (column_name)
    WHERE value NOT BETWEEN lo AND hi GROUP BY ALL"""
