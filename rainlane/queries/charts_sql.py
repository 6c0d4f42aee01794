"""DuckDB reference SQL for the ``charts`` queries."""

from itertools import combinations

from rainlane.queries.shared_sql import (
    FINITE_READINGS,
    calendar_columns,
    quantile,
    unpivot_sql,
)
from rainlane.schemas import MERGED_MEASURES

CATEGORICAL_COLUMNS = [
    "city",
    "area",
    "congestion_level",
    "road_condition",
    "season",
    "weather_condition",
]
_UNPIVOTED_MEASURES_CTES = f"""readings AS (FROM {FINITE_READINGS}),
    cells AS ({unpivot_sql("readings", MERGED_MEASURES, keep="date_time,")})"""

DESCRIBE_NUMERIC = f"""
    WITH {_UNPIVOTED_MEASURES_CTES}
    SELECT column_name, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std,
        min(value) AS min_value, quantile_cont(value, 0.25) AS p25, median(value) AS median,
        quantile_cont(value, 0.75) AS p75, max(value) AS max_value
    FROM cells GROUP BY ALL"""

VALUE_COUNTS = f"""
    SELECT column_name, value, count(*) AS n_rows,
        count(*) / (SELECT count(*) FROM merged_readings) AS share
    FROM ({unpivot_sql("merged_readings", CATEGORICAL_COLUMNS)}) GROUP BY column_name, value"""

NESTED_COUNTS = """
    WITH placed AS (FROM merged_readings WHERE city IS NOT NULL AND area IS NOT NULL)
    SELECT 'area' AS level, city, area, count(*) AS n_rows,
        count(*) / sum(count(*)) OVER (PARTITION BY city) AS share_of_parent
    FROM placed GROUP BY city, area
    UNION ALL
    SELECT 'city', city, NULL, count(*), count(*) / sum(count(*)) OVER () FROM placed
    GROUP BY city"""

TIME_ROLLUP = f"""
    WITH {_UNPIVOTED_MEASURES_CTES}
    SELECT time_part, date_part(time_part, date_time)::INT AS part_value, column_name,
        count(value) AS n_values, coalesce(sum(value), 0) AS total, avg(value) AS mean,
        median(value) AS median
    FROM (SELECT *, unnest(['hour', 'day', 'month', 'year']) AS time_part FROM cells)
    GROUP BY ALL"""

WEEKDAY_HOUR_PIVOT = f"""
    SELECT dayname(date_time) AS day_of_week,
        {", ".join(f"avg(vehicle_count) FILTER (hour(date_time) = {h}) AS h{h}" for h in range(24))}
    FROM merged_readings WHERE isfinite(vehicle_count) GROUP BY ALL"""

MEASURE_HISTOGRAMS = f"""
    WITH {_UNPIVOTED_MEASURES_CTES},
    ranges AS (
        SELECT column_name, if(min(value) = max(value), 0.5, 0) AS margin,
            min(value) - margin AS lo, max(value) + margin AS hi
        FROM cells WHERE value IS NOT NULL GROUP BY column_name),
    counts AS (
        SELECT column_name, least(floor((value - lo) / (hi - lo) * 20), 19) AS bin, count(*) AS n
        FROM cells JOIN ranges USING (column_name) WHERE value IS NOT NULL GROUP BY ALL)
    SELECT column_name, bins.bin, lo + bins.bin * (hi - lo) / 20 AS bin_low,
        lo + (bins.bin + 1) * (hi - lo) / 20 AS bin_high, coalesce(n, 0) AS n_values
    FROM (SELECT *, unnest(range(20))::INT AS bin FROM ranges) bins
    LEFT JOIN counts USING (column_name, bin)"""

MEASURE_DENSITY_CURVES = f"""
    WITH {_UNPIVOTED_MEASURES_CTES},
    ranges AS (
        SELECT column_name, count(value) AS n, min(value) AS lo, max(value) AS hi,
            stddev_samp(value) * pow(count(value), -0.2) AS width
        FROM cells GROUP BY column_name HAVING min(value) < max(value)),
    points AS (
        SELECT *, lo + point * (hi - lo) / 199 AS x
        FROM (SELECT *, unnest(range(200))::INT AS point FROM ranges)),
    curves AS (
        SELECT column_name, point, x, n * (hi - lo) / 20 AS scale,
            avg(exp(-pow((x - value) / width, 2) / 2) / (width * sqrt(2 * pi()))) AS height
        FROM points JOIN cells USING (column_name) GROUP BY ALL)
    SELECT column_name, point, x, if(height < 1e-30, 0, height) AS density,
        density * scale AS scaled_count
    FROM curves"""

BOX_PLOT_CTES = f"""{_UNPIVOTED_MEASURES_CTES},
    boxes AS (
        SELECT column_name, {quantile("value", 0.25)} AS q1, median(value) AS median,
            {quantile("value", 0.75)} AS q3, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi
        FROM cells WHERE value IS NOT NULL GROUP BY column_name)"""

BOX_STATS = f"""
    WITH {BOX_PLOT_CTES}
    SELECT column_name, q1, median, q3,
        least(min(value) FILTER (value >= lo), q1) AS whisker_low,
        greatest(max(value) FILTER (value <= hi), q3) AS whisker_high,
        count(*) FILTER (value < lo) AS outliers_low, count(*) FILTER (value > hi) AS outliers_high
    FROM cells JOIN boxes USING (column_name) GROUP BY column_name, q1, median, q3"""

_CHART_CATEGORIES = sorted([*CATEGORICAL_COLUMNS, "day_of_week", "is_weekend"])
_CATEGORY_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS a, {a}::VARCHAR AS x, '{b}' AS b, {b}::VARCHAR AS y FROM charted"
    for a, b in combinations(_CHART_CATEGORIES, 2)
)
_ROLLUP_AGGREGATES = (
    f"count(value), coalesce(sum(value), 0), avg(value), {quantile('value', 0.5)}"
)
DASHBOARD_TABLES = f"""
    WITH charted AS (SELECT *, {calendar_columns("date_time")} FROM {FINITE_READINGS})
    SELECT 'nested' AS chart, a AS column_a, x AS value_a, b AS column_b, y AS value_b,
        count(*) AS n, NULL::DOUBLE AS total, NULL::DOUBLE AS mean, NULL::DOUBLE AS median
    FROM ({_CATEGORY_PAIRS}) WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY a, x, b, y
    UNION ALL
    SELECT 'rollup', 'hour', hour::VARCHAR, column_name, NULL, {_ROLLUP_AGGREGATES}
    FROM ({unpivot_sql("charted", [*MERGED_MEASURES, "is_rush_hour"], "hour,")})
    WHERE hour IS NOT NULL GROUP BY hour, column_name
    UNION ALL
    SELECT 'heatmap', 'day_of_week', day_of_week, 'hour', hour::VARCHAR, {_ROLLUP_AGGREGATES}
    FROM (SELECT *, vehicle_count AS value FROM charted)
    WHERE hour IS NOT NULL GROUP BY day_of_week, hour"""
