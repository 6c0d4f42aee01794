"""DuckDB reference SQL for the queries in ``risk``."""

from itertools import combinations

from rainlane.queries.cleaning_sql import CLEAN_TRAFFIC, CLEAN_WEATHER
from rainlane.queries.gold_sql import FINITE_GOLD
from rainlane.queries.shared_sql import (
    FINITE_READINGS,
    calendar_columns,
    gold,
    quantile,
    trimmed,
)

# Standard scenarios as (label, flag column, threshold name, measure column, comparison operator).
SCENARIOS = (
    ("Heavy rain", "heavy_rain", "Heavy rain", "rain_mm", ">"),
    ("Low visibility", "low_visibility", "Low visibility", "visibility_m_weather", "<"),
    ("High humidity", "high_humidity", "High humidity", "humidity", ">"),
    ("Strong winds", "strong_winds", "Strong winds", "wind_speed_kmh", ">"),
    ("Cold temperature", "cold", "Temperature low extreme", "temperature_c", "<"),
    ("Hot temperature", "hot", "Temperature high extreme", "temperature_c", ">"),
    ("Congestion (low speed)", "low_speed", "Congestion", "avg_speed_kmh", "<"),
)

RATE_AGGREGATES = """count(*) FILTER (met) AS n_rows, avg(accident::INT) FILTER (met) AS accident_rate,
    avg(congestion::INT) FILTER (met) AS congestion_rate"""


def _tail_probability(comparison: str, tail: int = 10) -> float:
    return (100 - tail if comparison == ">" else tail) / 100


def scenario_ctes(
    table: str = FINITE_READINGS,
    fitted_on: str = "readings",
    group: str = "'all'",
    tail: int = 10,
) -> str:
    """Build the CTEs that evaluate the standard scenarios on ``table``.

    ``flagged`` adds scenario and outcome flags; ``tested`` has one row per reading and scenario.
    """
    threshold_exprs = ", ".join(
        f"{quantile(measure, _tail_probability(comparison, tail))} AS {flag}_limit"
        for _, flag, _, measure, comparison in SCENARIOS
    )
    flag_exprs = ", ".join(
        f"coalesce({measure} {comparison} {flag}_limit, false) AS {flag}"
        for _, flag, _, measure, comparison in SCENARIOS
    )
    per_scenario_sql = " UNION ALL ".join(
        f"""SELECT *, '{label}' AS scenario, {flag} AS met, {flag}_limit AS threshold,
            {measure} AS tested_value, '{comparison}' AS comparison FROM flagged"""
        for label, flag, _, measure, comparison in SCENARIOS
    )
    return f"""
        readings AS (FROM {table}),
        limits AS (
            SELECT [{group}] AS scope, {threshold_exprs}, {quantile("avg_speed_kmh", 0.1)} AS slow
            FROM {fitted_on} GROUP BY scope),
        flagged AS (
            SELECT *, {flag_exprs}, coalesce(accident_count > 0, false) AS accident,
                coalesce(avg_speed_kmh < slow
                    OR lower({trimmed("congestion_level")}) IN ('high', 'severe'), false)
                        AS congestion
            FROM readings JOIN limits ON scope = [{group}]),
        tested AS ({per_scenario_sql})"""


_GOLD_FROM_RAW = gold(
    f"(FROM ({CLEAN_TRAFFIC}) WHERE city IS NOT NULL)", f"({CLEAN_WEATHER})"
)

RAW_TO_RISK = f"WITH {scenario_ctes(f'({_GOLD_FROM_RAW})')} SELECT scenario, {RATE_AGGREGATES} FROM tested GROUP BY ALL"

QUANTILE_THRESHOLDS = " UNION ALL ".join(
    f"""SELECT '{name}' AS name, '{measure}' AS column_name,
        {_tail_probability(comparison)}::DOUBLE AS quantile, count({measure}) AS n_values,
        quantile_cont({measure}, {_tail_probability(comparison)}) AS threshold FROM {FINITE_READINGS}"""
    for _, _, name, measure, comparison in SCENARIOS
)

SCENARIO_FLAGS = f"""
    WITH {scenario_ctes()}
    SELECT traffic_id, weather_id, date_time, {", ".join(flag for _, flag, *_ in SCENARIOS)},
        accident, congestion
    FROM flagged"""

SCENARIO_ROWS = f"""
    WITH {scenario_ctes(f"(SELECT *, r AS reading FROM {FINITE_READINGS} r)")}
    SELECT unnest(reading), {calendar_columns("date_time")}, scenario FROM tested WHERE met"""

SCENARIO_RATES = f"WITH {scenario_ctes()} SELECT scenario, {RATE_AGGREGATES} FROM tested GROUP BY ALL"

CUSTOM_SCENARIO_RATES = f"""
    WITH {scenario_ctes()}
    SELECT scenario, {RATE_AGGREGATES} FROM (
        SELECT accident, congestion,
            unnest(['All rows', 'Freezing rain', 'Rain and wind', 'Murky rush hour', 'Snow'])
                AS scenario,
            unnest([true, temperature_c <= 0 AND rain_mm > 0, heavy_rain AND strong_winds,
                low_visibility AND hour(date_time) IN (7, 8, 9, 16, 17, 18, 19),
                weather_condition = 'Snow' OR road_condition = 'Snowy']) AS met
        FROM flagged)
    GROUP BY ALL"""

SCENARIO_PAIR_RATES = f"WITH {scenario_ctes()} " + " UNION ALL ".join(
    f"""SELECT '{first[0]} + {second[0]}' AS scenario, {RATE_AGGREGATES}
        FROM (SELECT *, {first[1]} AND {second[1]} AS met FROM flagged)"""
    for first, second in combinations(SCENARIOS, 2)
    if (first[1], second[1]) != ("cold", "hot")
)

SCENARIO_RATES_BY_CITY = f"""
    WITH {scenario_ctes(group="city")} SELECT city, scenario, {RATE_AGGREGATES} FROM tested GROUP BY ALL"""

SCENARIO_RATES_BY_CALENDAR = f"""
    WITH {scenario_ctes()}
    SELECT scenario, coalesce(days, 'All') AS day_type, coalesce(hours, 'All') AS period, {RATE_AGGREGATES}
    FROM (SELECT *, {calendar_columns("date_time")}, if(is_weekend, 'Weekend', 'Weekday') AS days,
        if(is_rush_hour = 1, 'Rush', 'Other') AS hours FROM tested WHERE met)
    GROUP BY scenario, CUBE (days, hours)"""

SCENARIO_RELATIVE_RISK = f"""
    WITH {scenario_ctes()},
    counts AS (
        SELECT scenario, outcome,
            count(*) FILTER (met) AS n_in, count(*) FILTER (met AND hit) AS hits_in,
            count(*) FILTER (NOT met) AS n_out, count(*) FILTER (NOT met AND hit) AS hits_out
        FROM (SELECT scenario, met, unnest(['accident', 'congestion']) AS outcome,
            unnest([accident, congestion]) AS hit FROM tested)
        GROUP BY ALL)
    SELECT * EXCLUDE (s), risk_ratio * exp(-1.96 * s) AS ci_low,
        risk_ratio * exp(1.96 * s) AS ci_high
    FROM (SELECT *,
        CASE WHEN n_in > 0 AND hits_out > 0
            THEN hits_in / n_in / (hits_out / n_out) END AS risk_ratio,
        CASE WHEN hits_in > 0 AND hits_out > 0
            THEN sqrt(1 / hits_in - 1 / n_in + 1 / hits_out - 1 / n_out) END AS s
        FROM counts)"""

THRESHOLD_SENSITIVITY = " UNION ALL ".join(
    f"""(WITH {scenario_ctes(tail=tail)}
        SELECT scenario, {tail} AS tail_pct, threshold, {RATE_AGGREGATES} FROM tested GROUP BY ALL)"""
    for tail in (1, 2, 5, 10, 20)
)

THRESHOLD_DRIFT = f"""
    WITH {scenario_ctes(FINITE_GOLD, fitted_on=FINITE_READINGS)}
    SELECT scenario, threshold AS frozen, if(comparison = '>',
            quantile_cont(tested_value, 0.9), quantile_cont(tested_value, 0.1)) AS refitted,
        count(*) FILTER (met) / count(tested_value) AS share_met
    FROM tested GROUP BY scenario, threshold, comparison"""

ACCIDENT_HOTSPOTS = f"""
    WITH {scenario_ctes()}
    SELECT scenario, city, row_number() OVER (
            PARTITION BY scenario, city ORDER BY accident_rows DESC, n_rows, area)::INT AS position,
        area, n_rows, accident_rows
    FROM (SELECT scenario, city, area, count(*) AS n_rows,
        count(*) FILTER (accident) AS accident_rows
        FROM tested WHERE met AND city IS NOT NULL AND area IS NOT NULL GROUP BY ALL)
    WHERE accident_rows > 0 QUALIFY position <= 3"""

SPEED_CHANGE_BY_WEATHER = """
    SELECT weather_condition, road_condition, count(*) AS n_rows,
        avg(avg_speed_kmh) AS mean_speed_kmh, avg(usual) AS usual_speed_kmh,
        avg(avg_speed_kmh) / nullif(avg(usual), 0) AS speed_ratio
    FROM (SELECT *,
            avg(avg_speed_kmh) OVER (PARTITION BY city, hour(date_time), isodow(date_time) >= 6)
                AS usual
        FROM merged_readings WHERE isfinite(avg_speed_kmh))
    GROUP BY ALL"""
