"""DuckDB reference SQL for the queries in ``ingest``."""

from collections.abc import Sequence

from rainlane.queries.shared_sql import (
    select_list,
    number,
    present,
    trimmed,
    with_parsed_times,
)
from rainlane.schemas import TRAFFIC_RAW

_RECORDS_CTES = rf"""
    lines AS (
        SELECT upload_id, kind, unnest(kept) AS line, generate_subscripts(kept, 1) AS number
        FROM (SELECT *, list_filter(
            string_split_regex(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n'),
            lambda line: regexp_matches(line, '[^ \t\r]')) AS kept FROM csv_uploads)),
    split AS (
        SELECT *, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)) AS fields
        FROM lines),
    headers AS (
        SELECT upload_id, list_transform(fields, lambda name: {trimmed("name")}) AS header
        FROM split WHERE number = 1),
    records AS (
        SELECT upload_id, kind, header, len(fields) > len(header) AS overlong,
            list_transform(fields, lambda field: {present("field")}) AS cells
        FROM split JOIN headers USING (upload_id) WHERE number > 1)"""


def _field_by_name(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def ingest_uploads_sql(kind: str, columns: Sequence[str]) -> str:
    """Build SQL that parses all uploads of the given kind into a raw table."""
    return f"""WITH {_RECORDS_CTES}
        SELECT upload_id, {select_list(columns, _field_by_name)} FROM records
        WHERE kind = '{kind}' AND NOT overlong"""


INGEST_TRAFFIC_CSV = ingest_uploads_sql("traffic", TRAFFIC_RAW.names)

VALIDATE_MERGE_INPUTS = f"""
    WITH {_RECORDS_CTES},
    times AS MATERIALIZED (
        SELECT upload_id, overlong, {_field_by_name("date_time")} AS date_time FROM records),
    counts AS (
        SELECT upload_id, count(*) FILTER (NOT overlong) AS good,
            count(*) FILTER (overlong) AS long,
            count(*) FILTER (NOT overlong AND day_first IS NULL) AS bad
        FROM {with_parsed_times("times")} GROUP BY ALL)
    SELECT upload_id, coalesce(list_contains(header, 'date_time'), false) AS has_date_time,
        coalesce(list_contains(header, 'city'), false) AS has_city,
        coalesce(good, 0) AS n_rows, coalesce(long, 0) AS overlong_rows,
        CASE WHEN has_date_time THEN coalesce(bad, 0) END AS invalid_times,
        has_date_time AND has_city AND invalid_times = 0 AND overlong_rows = 0 AS passed
    FROM csv_uploads LEFT JOIN headers USING (upload_id) LEFT JOIN counts USING (upload_id)"""

INFER_UPLOAD_SCHEMA = f"""
    WITH {_RECORDS_CTES},
    names AS (
        SELECT upload_id, generate_subscripts(header, 1)::INT AS position,
            unnest(header) AS column_name FROM headers),
    placed AS (
        SELECT names.*, cells[position] AS cell
        FROM names LEFT JOIN (FROM records WHERE NOT overlong) USING (upload_id)),
    typed AS (
        SELECT upload_id, position, column_name, count(cell) AS non_null, CASE
            WHEN count(cell) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match({trimmed("cell")}, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN count({number("cell")}) = count(cell) THEN 'double'
            WHEN bool_and(lower({trimmed("cell")}) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS data_type
        FROM placed GROUP BY upload_id, position, column_name)
    SELECT *, CASE
        WHEN column_name IN ('traffic_id', 'weather_id') THEN 'id'
        WHEN column_name = 'date_time' THEN 'time'
        WHEN column_name IN ('hour', 'day', 'month', 'year') THEN 'time_part'
        WHEN data_type IN ('bigint', 'double') THEN 'numeric' ELSE 'categorical' END AS role
    FROM typed"""

SILVER_CSV_ROUND_TRIP = """
    SELECT * REPLACE (nullif(city, '') AS city, nullif(area, '') AS area,
        nullif(congestion_level, '') AS congestion_level,
        nullif(road_condition, '') AS road_condition)
    FROM traffic_silver"""
