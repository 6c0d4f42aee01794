"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from collections.abc import Callable, Iterable, Sequence

from rainlane.functions.text import MISSING_TOKENS
from rainlane.schemas import MERGED_MEASURES, TRAFFIC_MEASURES

_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"


def select_list(columns: Iterable[str], transform: Callable[[str], str]) -> str:
    """Build a select list that applies ``transform`` to each column, preserving its name."""
    return ", ".join(f"{transform(name)} AS {name}" for name in columns)


def present(text: str) -> str:
    """Build SQL that replaces missing-value tokens with null."""
    return f"CASE WHEN {text} NOT IN {MISSING_TOKENS} THEN {text} END"


def trimmed(text: str) -> str:
    """Build SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def finite(value: str) -> str:
    """Build SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def number(text: str) -> str:
    """Build SQL that parses a string as a finite double, yielding null if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = finite(f"TRY_CAST({trimmed(text)} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({trimmed(text)}, '{pattern}') THEN {value} END"


def quantile(value: str, probability: float | str) -> str:
    """Build SQL for an exact quantile.

    DuckDB's interpolation can be off by one bit on tied values, so a result within rounding
    error of the discrete quantile is snapped to it.
    """
    continuous, discrete = (
        f"quantile_{kind}({value}, {probability})" for kind in ("cont", "disc")
    )
    return f"if(abs({continuous} - {discrete}) <= 4e-16 * abs({discrete}), {discrete}, {continuous})"


def unpivot_sql(table: str, columns: Sequence[str], keep: str = "") -> str:
    """Build SQL that unpivots ``columns`` into ``column_name`` and ``value`` rows."""
    return " UNION ALL ".join(
        f"SELECT {keep} '{name}' AS column_name, {name} AS value FROM {table}"
        for name in columns
    )


def nearest_hour(timestamp: str) -> str:
    """Build SQL that rounds a timestamp to the nearest hour, with ties going to the even hour."""
    hour_start = f"date_trunc('hour', {timestamp})"
    midpoint = f"{hour_start} + INTERVAL 30 MINUTE"
    round_up = f"{timestamp} > {midpoint} OR ({timestamp} = {midpoint} AND hour({timestamp}) % 2 = 1)"
    return f"({hour_start} + to_hours(({round_up})::INT))"


def calendar_columns(timestamp: str) -> str:
    """Build the select list for the gold table's four calendar columns."""
    return f"""dayname({timestamp}) AS day_of_week, isodow({timestamp}) >= 6 AS is_weekend,
        hour({timestamp})::INT AS hour, (hour({timestamp}) IN (7, 8, 9, 16, 17, 18, 19))::INT
            AS is_rush_hour"""


def season(timestamp: str) -> str:
    """Build SQL that maps a timestamp's month to its season."""
    return f"""CASE WHEN month({timestamp}) IN (12, 1, 2) THEN 'Winter' WHEN month({timestamp}) <= 5
        THEN 'Spring' WHEN month({timestamp}) <= 8 THEN 'Summer' ELSE 'Autumn' END"""


def with_repaired_times(table: str) -> str:
    """Build a subquery that adds the normalised ``date_time`` string to ``table`` as ``repaired``."""
    without_placeholders = (
        f"replace(replace({trimmed('date_time')}, '99:99', '00:00'), '99:61', '00:01')"
    )
    without_iso_markers = f"replace(replace({without_placeholders}, 'T', ' '), 'Z', '')"
    return f"""(
        SELECT * EXCLUDE (tokens, parts), CASE WHEN len(parts) = 3 THEN
            parts[1] || '-' || if(parts[2] = '00', '01', parts[2]) || '-'
            || if(parts[3] = '00', '01', parts[3]) || ' ' || coalesce(tokens[2], '00:00')
            ELSE array_to_string(tokens, ' ') END AS repaired
        FROM (SELECT *, string_split_regex({trimmed(without_iso_markers)}, ' +') AS tokens,
            string_split(tokens[1], '-') AS parts FROM {table}))"""


def with_parsed_times(table: str) -> str:
    """Build a subquery that parses ``date_time`` into ``day_first`` and ``month_first`` columns."""
    iso_pattern = (
        r"^(\d{4})-(\d\d?)-(\d\d?) (\d\d?):(\d\d)(?::(\d\d))?(?:[+-](\d\d):(\d\d))?$"
    )
    slash_pattern = r"(?i)^(\d\d?)/(\d\d?)/(\d{4}) (?:(\d\d?):(\d\d)|(\d\d?)[AP]M)$"

    def extract_int_groups(pattern: str, group_names: str) -> str:
        groups = enumerate(group_names.split(), start=1)
        return ", ".join(
            f"TRY_CAST(regexp_extract(repaired, '{pattern}', {group_index}) AS INT) AS _{name}"
            for group_index, name in groups
        )

    def try_make_timestamp(
        year: str, month: str, day: str, hour: str, minute: str, second: str = "0"
    ) -> str:
        is_valid = f"{year} BETWEEN 1678 AND 2261 AND {hour} < 24 AND {minute} < 60 AND {second} < 60"
        timestamp = (
            f"try(make_timestamp({year}, {month}, {day}, {hour}, {minute}, {second}))"
        )
        return f"CASE WHEN {is_valid} THEN {timestamp} END"

    return f"""(
        SELECT COLUMNS('^[^_]'), coalesce(_iso, _ab, _ba) AS day_first,
            coalesce(_iso, _ba, _ab) AS month_first
        FROM (
            SELECT * EXCLUDE (repaired),
                CASE WHEN _oh IS NULL THEN 0 WHEN _oh < 24 AND _om < 60
                    THEN (_oh * 60 + _om) * if(repaired[-6] = '-', -1, 1) END AS _offset,
                {try_make_timestamp("_y", "_mo", "_d", "_h", "_mi", "coalesce(_s, 0)")}
                    - to_minutes(_offset) AS _iso,
                CASE WHEN _dial BETWEEN 1 AND 12
                    THEN _dial % 12 + if(repaired ILIKE '%pm', 12, 0) ELSE _sh END AS _hour,
                {try_make_timestamp("_sy", "_b", "_a", "_hour", "coalesce(_sm, 0)")} AS _ab,
                {try_make_timestamp("_sy", "_a", "_b", "_hour", "coalesce(_sm, 0)")} AS _ba
            FROM (SELECT *, {extract_int_groups(iso_pattern, "y mo d h mi s oh om")},
                {extract_int_groups(slash_pattern, "a b sy sh sm dial")} FROM {with_repaired_times(table)})))"""


def gold(traffic_table: str, weather_table: str) -> str:
    """Build SQL for the gold table by joining the silver tables on city and nearest hour."""
    return f"""
        SELECT t.* RENAME (visibility_m AS visibility_m_traffic),
            w.* EXCLUDE (date_time, city) RENAME (visibility_m AS visibility_m_weather),
            {calendar_columns("t.date_time")}
        FROM {traffic_table} t JOIN {weather_table} w ON t.city IS NOT DISTINCT FROM w.city
            AND {nearest_hour("t.date_time")} = {nearest_hour("w.date_time")}"""


FINITE_READINGS = (
    f"(SELECT * REPLACE ({select_list(MERGED_MEASURES, finite)}) FROM merged_readings)"
)
FINITE_TRAFFIC = (
    f"(SELECT * REPLACE ({select_list(TRAFFIC_MEASURES, finite)}) FROM traffic_silver)"
)
