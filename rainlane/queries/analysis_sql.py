"""DuckDB reference SQL for the ``analysis`` queries that need no matrix algebra."""

from rainlane.plans.factors import FACTOR_VARIABLES
from rainlane.queries.shared_sql import FINITE_READINGS, select_list, unpivot_sql


def _z_score(name: str) -> str:
    return f"""if(min({name}) OVER () = max({name}) OVER (), {name} * 0,
        ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER ())"""


STANDARDIZE_MEASURES = f"""
    SELECT traffic_id, weather_id, date_time, {select_list(FACTOR_VARIABLES, _z_score)} FROM {FINITE_READINGS}"""

CORRELATION_MATRIX = f"""
    WITH readings AS MATERIALIZED (SELECT *, row_number() OVER () AS reading
        FROM {FINITE_READINGS}),
    cells AS ({unpivot_sql("readings", FACTOR_VARIABLES, keep="reading,")})
    SELECT a.column_name AS variable_a, b.column_name AS variable_b,
        count(a.value + b.value) AS n_rows,
        nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS correlation
    FROM cells a JOIN cells b USING (reading) GROUP BY ALL"""
