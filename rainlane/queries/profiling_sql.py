"""DuckDB reference SQL for the queries in ``profiling``."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

from rainlane.queries.ingest_sql import ingest_uploads_sql
from rainlane.queries.shared_sql import (
    FINITE_READINGS,
    select_list,
    number,
    present,
    unpivot_sql,
    with_parsed_times,
)
from rainlane.schemas import (
    CATEGORICAL_COLUMNS,
    MERGED_MEASURES,
    MERGED_READINGS,
    TRAFFIC_MEASURES,
    TRAFFIC_RAW,
    TRAFFIC_SILVER,
    WEATHER_SILVER,
    measures,
)
from rainlane.sources.catalog import TABLE_SCHEMAS

_RAW_TABLE = f"(SELECT {select_list(TRAFFIC_RAW.names, present)} FROM traffic_raw)"
_RAW_CTE = f"raw AS {_RAW_TABLE}"


def _ranked_values_ctes(table: str, columns: Sequence[str]) -> str:
    return f"""
        texts AS (FROM {table}),
        cells AS ({unpivot_sql("texts", columns)}),
        ranked AS (
            SELECT column_name, row_number() OVER (
                    PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS position,
                value, count(*) AS n_rows
            FROM cells WHERE value IS NOT NULL GROUP BY column_name, value)"""


def text_profile_sql(table: str, columns: Sequence[str]) -> str:
    """Build SQL for the null count, distinct count and mode of each string column."""
    return f"""
        WITH {_ranked_values_ctes(table, columns)},
        counts AS (
            SELECT column_name, count(*) AS n_rows, count(value) AS non_null,
                n_rows - non_null AS nulls, 100 * (n_rows - non_null) / n_rows AS null_pct,
                count(DISTINCT value) AS n_distinct
            FROM cells GROUP BY column_name)
        SELECT counts.*, top.value AS top_value, coalesce(top.n_rows, 0) AS top_count,
            row_number() OVER (ORDER BY counts.nulls DESC, column_name)::INT AS null_rank
        FROM counts LEFT JOIN (FROM ranked WHERE position = 1) top USING (column_name)"""


def _nan_to_null_sql(table: str) -> str:
    """Build SQL that replaces NaN with null in the table's measure columns.

    NaN is matched as a string because Parquet statistics exclude it, so DuckDB may skip ``isnan``.
    """
    replacements = select_list(
        measures(TABLE_SCHEMAS[table]),
        lambda name: f"if({name}::VARCHAR = 'nan', NULL, {name})",
    )
    return (
        f"(SELECT * REPLACE ({replacements}) FROM {table})" if replacements else table
    )


def _table_audit_sql(table: str) -> str:
    columns = TABLE_SCHEMAS[table].names
    return f"""
        SELECT '{table}' AS table_name, count(*) AS n_rows, {len(columns)} AS n_columns,
            {" + ".join(f"count(*) - count({name})" for name in columns)} AS null_cells,
            count(*) - count(DISTINCT t) AS duplicate_rows,
            count(*) - count(DISTINCT [{columns[0]}]) AS duplicate_ids
        FROM {_nan_to_null_sql(table)} t"""


def _column_counts_sql(position: int, name: str, data_type: str) -> str:
    return f"""
        SELECT '{name}' AS column_name, {position} AS position, '{data_type}' AS data_type,
            count({name}) AS non_null, count(*) - count({name}) AS nulls,
            count(DISTINCT {name}) AS n_distinct FROM readings"""


_COLUMN_COUNTS = " UNION ALL ".join(
    _column_counts_sql(position, field.name, field.dataType.simpleString())
    for position, field in enumerate(MERGED_READINGS, start=1)
)

PROFILE_RAW_TRAFFIC = text_profile_sql(_RAW_TABLE, TRAFFIC_RAW.names)

DATASET_OVERVIEW = f"""
    WITH readings AS (FROM {_nan_to_null_sql("merged_readings")})
    SELECT column_name, position, data_type, CASE
            WHEN column_name IN ('traffic_id', 'weather_id') THEN 'id'
            WHEN column_name = 'date_time' THEN 'time'
            WHEN data_type = 'string' THEN 'categorical' ELSE 'numeric' END AS role,
        non_null, counts.nulls, n_distinct,
        row_number() OVER (ORDER BY n_distinct DESC, column_name)::INT AS distinct_rank
    FROM ({_COLUMN_COUNTS}) counts"""

_LAYERS = (
    "traffic_raw",
    "weather_raw",
    "traffic_silver",
    "weather_silver",
    "merged_readings",
)

TABLE_AUDIT = " UNION ALL ".join(map(_table_audit_sql, _LAYERS))

DUPLICATE_ROWS = f"WITH {_RAW_CTE} FROM raw EXCEPT ALL SELECT DISTINCT * FROM raw"

DUPLICATE_KEYS = f"""
    WITH {_RAW_CTE}
    SELECT traffic_id, count(*) - 1 AS surplus, count(DISTINCT raw) AS versions,
        count(DISTINCT raw) > 1 AS conflicting
    FROM raw GROUP BY traffic_id HAVING count(*) > 1"""

DISTINCT_VALUES = f"""
    WITH {_RAW_CTE}
    SELECT DISTINCT *
    FROM ({unpivot_sql("raw", ["congestion_level", "road_condition", "area", "city"])})"""

TOP_VALUES = f"""
    WITH {_ranked_values_ctes(_RAW_TABLE, TRAFFIC_RAW.names)} FROM ranked WHERE position <= 10"""

NUMERIC_TEXT_AUDIT = f"""
    WITH {_RAW_CTE}
    SELECT column_name, count(*) - count(value) AS missing_cells, count(x) AS number_cells,
        count(value) - count(x) AS junk_cells, min(x) AS min_value, max(x) AS max_value,
        count(*) FILTER (digits) AS digit_cells,
        count(*) FILTER (digits IS NOT TRUE) AS non_digit_cells
    FROM (SELECT *, {number("value")} AS x, regexp_full_match(value, '[0-9]+') AS digits
        FROM ({unpivot_sql("raw", TRAFFIC_MEASURES)}))
    GROUP BY column_name"""

INVALID_TIMESTAMP_REPORT = f"""
    SELECT row_number() OVER (ORDER BY traffic_id NULLS LAST, date_time NULLS LAST)::INT
        AS position,
        traffic_id, date_time, count(*) OVER () AS invalid_rows,
        100 * count(*) OVER () / (SELECT count(*) FROM traffic_raw) AS invalid_pct
    FROM {with_parsed_times("traffic_raw")} WHERE day_first IS NULL QUALIFY position <= 10"""

SENSOR_HEALTH = f"""
    WITH readings AS (FROM {FINITE_READINGS})
    SELECT city, column_name, count(*) AS n_rows, count(value) AS n_values,
        min(value) AS min_value, max(value) AS max_value,
        CASE WHEN n_values = 0 THEN 'absent'
            WHEN n_values >= 30 AND count(DISTINCT value) = 1 THEN 'stuck' ELSE 'ok' END AS status
    FROM ({unpivot_sql("readings", MERGED_MEASURES, keep="city,")}) GROUP BY city, column_name"""

PREVIEW_HEAD_TAIL = """
    SELECT side, row_number() OVER (PARTITION BY side ORDER BY date_time, weather_id)::INT
        AS position,
        * EXCLUDE (side)
    FROM ((SELECT 'head' AS side, * FROM weather_silver ORDER BY date_time, weather_id LIMIT 5)
        UNION ALL
        (SELECT 'tail', * FROM weather_silver ORDER BY date_time DESC, weather_id DESC LIMIT 5))"""


def _upload_profile_sql(kind: str, schema: StructType) -> str:
    return f"""(
        WITH feed AS MATERIALIZED ({ingest_uploads_sql(kind, schema.names)}),
        cells AS ({unpivot_sql("feed", schema.names)}),
        counts AS (SELECT column_name, value, count(*) AS n_cells FROM cells GROUP BY ALL),
        sections AS (
            SELECT 'top' AS section, * FROM counts WHERE value IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY n_cells DESC, value) <= 10
            UNION ALL SELECT 'spelling', * FROM counts WHERE column_name IN {CATEGORICAL_COLUMNS}
            UNION ALL SELECT 'digits', column_name,
                if(regexp_full_match(value, '[0-9]+'), 'yes', 'no'), count(*)
            FROM cells WHERE column_name IN {tuple(measures(schema))} GROUP BY ALL
            UNION ALL SELECT 'bad_time', 'date_time', date_time, count(*)
            FROM {with_parsed_times("feed")} GROUP BY date_time HAVING count(day_first) = 0)
        SELECT '{kind}' AS feed, *, 100 * n_cells / (SELECT count(*) FROM feed) AS pct
        FROM sections)"""


PROFILE_UPLOADS = f"""
    {_upload_profile_sql("traffic", TRAFFIC_SILVER)} UNION ALL
    {_upload_profile_sql("weather", WEATHER_SILVER)}"""
