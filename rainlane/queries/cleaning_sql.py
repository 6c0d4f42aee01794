"""DuckDB reference SQL for the ``cleaning`` queries."""

from rainlane.queries.shared_sql import (
    select_list,
    number,
    present,
    quantile,
    season,
    unpivot_sql,
    trimmed,
    with_parsed_times,
)
from rainlane.schemas import TRAFFIC_MEASURES, TRAFFIC_SILVER, WEATHER_MEASURES

_CLIPPED_MEASURES = ("vehicle_count", "avg_speed_kmh", "visibility_m")


def _clean_category(name: str) -> str:
    return f"nullif({trimmed(present(name))}, '')"


def _iqr_bounds(value: str, prefix: str) -> str:
    q1 = quantile(value, 0.25)
    q3 = quantile(value, 0.75)
    return f"{q1} - 3 * ({q3} - {q1}) AS {prefix}lower, {q3} + 3 * ({q3} - {q1}) AS {prefix}upper"


def _clip(name: str) -> str:
    return f"""CASE WHEN {name} < {name}_lower THEN {name}_lower
        WHEN {name} > {name}_upper THEN {name}_upper ELSE {name} END"""


IQR_BOUNDS = ", ".join(_iqr_bounds(name, f"{name}_") for name in _CLIPPED_MEASURES)
CLIPPED_TRAFFIC_COLUMNS = select_list(
    TRAFFIC_SILVER.names, lambda c: _clip(c) if c in _CLIPPED_MEASURES else c
)


def level(column: str, legacy: bool = False) -> str:
    """Return SQL that maps a raw congestion level to its canonical label."""
    label = trimmed(column)
    return f"""CASE WHEN {label} IN ('low', 'Low', 'LOW') THEN 'Low'
        WHEN {label} IN ('medium', 'med', 'MID') THEN 'Medium'
        WHEN {label} IN ('high', 'HIGH', 'hi') THEN 'High'
        WHEN {label} IN ('Medium', 'High') AND {not legacy} THEN {label} ELSE 'Unknown' END"""


def road(column: str, legacy: bool = False) -> str:
    """Return SQL that title-cases a raw road condition, with a default for missing values."""
    tokens = rf"regexp_extract_all({present(column)}, '\pL+|\PL+')"
    title_cased = (
        f"list_transform({tokens}, lambda run: upper(run[1]) || lower(run[2:]))"
    )
    return f"coalesce(array_to_string({title_cased}, ''), '{'Nan' if legacy else 'Unknown'}')"


def parse_traffic_sql(legacy: bool = False) -> str:
    """Return a subquery that casts and normalises raw traffic, before imputation or clipping."""
    integer_id = "CASE WHEN id = floor(id) AND abs(id) < 2 ** 53 THEN id::BIGINT END"
    return f"""(
        SELECT {"id" if legacy else integer_id} AS traffic_id,
            {"month_first" if legacy else "day_first"} AS date_time,
            {"'London'" if legacy else _clean_category("city")} AS city,
            {present("area")} AS area,
            {number("vehicle_count")} AS vehicle_count,
            CASE WHEN speed >= 0 THEN speed END AS avg_speed_kmh,
            {number("accident_count")} AS accident_count,
            {level("congestion_level", legacy)} AS congestion_level,
            {road("road_condition", legacy)} AS road_condition,
            {number("visibility_m")} AS visibility_m
        FROM (SELECT *, {number("traffic_id")} AS id, {number("avg_speed_kmh")} AS speed
            FROM {with_parsed_times("traffic_raw")}))"""


def _clean_traffic_sql(legacy: bool = False, group: str = "'all'") -> str:
    imputed_columns = [*TRAFFIC_MEASURES, "traffic_id"] if legacy else TRAFFIC_MEASURES
    return f"""
        WITH parsed AS (SELECT *, [{group}] AS scope FROM {parse_traffic_sql(legacy)}),
        medians AS (
            SELECT scope, make_timestamp((median(epoch(date_time)) * 1e6)::BIGINT) AS date_time,
                {select_list(imputed_columns, lambda name: quantile(name, 0.5))}
            FROM parsed GROUP BY scope),
        modes AS (
            SELECT scope, area FROM parsed WHERE area IS NOT NULL GROUP BY scope, area
            QUALIFY row_number() OVER (PARTITION BY scope ORDER BY count(*) DESC, area) = 1),
        filled AS (
            SELECT p.* REPLACE (coalesce(p.area, modes.area) AS area,
                {select_list([*imputed_columns, "date_time"], lambda name: f"coalesce(p.{name}, medians.{name})")})
            FROM parsed p JOIN medians USING (scope) LEFT JOIN modes USING (scope)),
        fences AS (SELECT scope, {IQR_BOUNDS} FROM filled GROUP BY scope)
        SELECT DISTINCT {CLIPPED_TRAFFIC_COLUMNS} FROM filled JOIN fences USING (scope)"""


CLEAN_TRAFFIC = _clean_traffic_sql()
CLEAN_TRAFFIC_COMPAT = _clean_traffic_sql(legacy=True)
CLEAN_TRAFFIC_BY_CITY = _clean_traffic_sql(group="city")

CLEANING_REPORT = f"""
    WITH numbers AS (
        SELECT column_name, {number("value")} AS given,
            CASE WHEN column_name != 'avg_speed_kmh' OR given >= 0 THEN given END AS usable
        FROM ({unpivot_sql("traffic_raw", TRAFFIC_MEASURES)})),
    medians AS (SELECT column_name, {quantile("usable", 0.5)} AS median FROM numbers GROUP BY ALL),
    filled AS (SELECT *, coalesce(usable, median) AS x
        FROM numbers JOIN medians USING (column_name)),
    fences AS (
        SELECT column_name, {_iqr_bounds("x", "fence_")} FROM filled
        WHERE column_name != 'accident_count' GROUP BY column_name)
    SELECT column_name, count(*) - count(given) AS not_numbers,
        count(given) - count(usable) AS negatives_nulled, median,
        fence_lower AS lower_fence, fence_upper AS upper_fence,
        count(*) FILTER (x < fence_lower) AS raised, count(*) FILTER (x > fence_upper) AS lowered
    FROM filled LEFT JOIN fences USING (column_name) GROUP BY ALL"""

PARSED_WEATHER = f"""(
    SELECT * EXCLUDE (day_first, month_first) REPLACE (day_first AS date_time,
        {select_list(["city", "season", "weather_condition"], _clean_category)},
        {select_list(WEATHER_MEASURES, number)})
    FROM {with_parsed_times("weather_raw")} WHERE day_first IS NOT NULL)"""

CLEAN_WEATHER = f"""
    WITH capped AS (
        SELECT * REPLACE (
            CASE WHEN humidity < 0 THEN 0 WHEN humidity > 100 THEN 100
                ELSE humidity END AS humidity,
            if(rain_mm > 120, 120, rain_mm) AS rain_mm,
            if(wind_speed_kmh > 200, 200, wind_speed_kmh) AS wind_speed_kmh,
            if(visibility_m > 20000, 20000, visibility_m) AS visibility_m)
        FROM {PARSED_WEATHER}),
    medians AS (SELECT {select_list(WEATHER_MEASURES, lambda name: quantile(name, 0.5))} FROM capped),
    commonest AS (
        SELECT weather_condition FROM capped WHERE weather_condition IS NOT NULL
        GROUP BY ALL ORDER BY count(*) DESC, weather_condition LIMIT 1),
    filled AS (
        SELECT * REPLACE (coalesce(season, {season("date_time")}) AS season,
            coalesce(weather_condition, (FROM commonest)) AS weather_condition,
            {select_list(WEATHER_MEASURES, lambda c: f"coalesce({c}, (SELECT {c} FROM medians))")})
        FROM capped)
    SELECT min(weather_id) AS weather_id, * EXCLUDE (weather_id) FROM filled GROUP BY ALL"""

WEATHER_RESENT_READINGS = f"""
    WITH readings AS (FROM {PARSED_WEATHER}),
    pairs AS (
        SELECT a.weather_id, b.weather_id AS original_id, a.city, a.date_time,
            [{", ".join(f"a.{name} = b.{name}" for name in WEATHER_MEASURES)}] AS equal
        FROM readings a JOIN readings b
            ON a.city = b.city AND a.date_time = b.date_time AND b.weather_id < a.weather_id)
    SELECT * EXCLUDE (equal), list_count(equal)::INT AS shared_measures FROM pairs
    WHERE list_count(equal) >= 3 AND list_bool_and(equal)
    QUALIFY row_number() OVER (PARTITION BY weather_id ORDER BY original_id) = 1"""

COERCE_NUMERIC = (
    f"SELECT weather_id, {select_list(WEATHER_MEASURES, number)} FROM weather_raw"
)

PARSE_TIMESTAMPS = f"""
    SELECT traffic_id, date_time, day_first, month_first FROM {with_parsed_times("traffic_raw")}"""

DROP_TIMEZONE = rf"""
    WITH split AS (
        SELECT traffic_id, date_time, regexp_extract({trimmed("date_time")},
            '^(\d{{4}}-\d\d-\d\d)[ T](\d\d:\d\d(?::\d\d)?)(Z|[+-]\d\d:[0-5]\d)?$',
            ['day', 'clock', 'zone']) AS parts FROM traffic_raw),
    typed AS (
        SELECT *, TRY_CAST(parts.day || ' ' || parts.clock AS TIMESTAMP) AS written,
            CASE WHEN parts.zone = 'Z' THEN 0 WHEN parts.zone != '' THEN (parts.zone[1] || '1')::INT
                * (parts.zone[2:3]::INT * 60 + parts.zone[5:6]::INT) END AS minutes,
            year(written) BETWEEN 1678 AND 2261 AND parts.clock < '24'
                AND coalesce(abs(minutes), 0) <= 18 * 60 AS valid
        FROM split)
    SELECT traffic_id, date_time, CASE WHEN valid THEN written END AS wall_clock,
        CASE WHEN valid THEN minutes END AS offset_minutes,
        wall_clock - to_minutes(coalesce(offset_minutes, 0)) AS utc_time
    FROM typed"""
