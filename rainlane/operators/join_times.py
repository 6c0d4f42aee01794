"""Normalise and validate the time columns of external tables before a join."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import quoted, sql_text
from rainlane.functions.text import trim_text
from rainlane.functions.timestamps import (
    to_local_time,
    parse_local_time_with_format,
    parse_lenient_local_time,
    wall_clock,
)
from rainlane.operators.cleaning import parse_time_column
from rainlane.operators.validation import InvalidInputError, require_columns


def drop_time_zone(
    df: DataFrame,
    time_col: str,
    zone: str = "UTC",
    formats: Sequence[str] = (),
    loose: bool = True,
) -> DataFrame:
    """Convert a time column to ``timestamp_ntz``, independently of the session time zone.

    Zoned timestamps become local time in ``zone``. Strings keep their wall-clock time and are
    parsed with the first match among the Spark datetime ``formats``, ISO format (strict unless
    ``loose``), and a day-first, slash-separated date. Other types are left unchanged.
    """
    dtype = dict(df.dtypes)[time_col]
    if dtype == "timestamp":
        return df.withColumn(time_col, to_local_time(time_col, zone))
    if dtype != "string":
        return df
    text = trim_text(time_col)
    with_slash_dates = df.withColumn("_slashed", F.when(text.contains("/"), text))
    with_slash_dates = parse_time_column(with_slash_dates, "_slashed")
    candidates = [parse_local_time_with_format(text, pattern) for pattern in formats]
    candidates += [
        parse_lenient_local_time(text) if loose else wall_clock(text),
        F.col("_slashed"),
    ]
    return with_slash_dates.withColumn(time_col, F.coalesce(*candidates)).drop(
        "_slashed"
    )


def build_join_time_report(
    tables: Mapping[str, DataFrame],
    time_col: str,
    zone: str = "UTC",
    formats: Sequence[str] = (),
) -> DataFrame:
    """Report each table's time column type, row count, invalid time count and ``passed`` flag."""

    def summarise_table(name: str, df: DataFrame) -> DataFrame:
        normalised = drop_time_zone(
            df.select(quoted(time_col)), time_col, zone, formats
        )
        is_timestamp = normalised.dtypes[0][1] == "timestamp_ntz"
        return normalised.selectExpr(
            f"{sql_text(name)} AS table_name",
            f"{sql_text(dict(df.dtypes)[time_col])} AS time_type",
            "count(1) AS n_rows",
            f"count_if({quoted(time_col)} IS NULL) AS invalid_times",
        ).selectExpr("*", f"invalid_times = 0 AND {is_timestamp} AS passed")

    return reduce(
        DataFrame.union, (summarise_table(name, df) for name, df in tables.items())
    )


def validate_join_inputs(
    tables: Mapping[str, DataFrame],
    time_col: str,
    keys: Sequence[str],
    zone: str = "UTC",
    formats: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Validate the tables for a join and return them with ``timestamp_ntz`` time columns.

    Raises ``InvalidInputError`` if a join column is missing, if a time is null or unparseable,
    or if the time columns are not all timestamps after their time zones are dropped.
    """
    for name, df in tables.items():
        require_columns(df, name, [time_col, *keys])
    report = build_join_time_report(tables, time_col, zone, formats).collect()
    for row in report:
        if row.invalid_times:
            raise InvalidInputError(
                f"{row.table_name} has {row.invalid_times} invalid values in {time_col}"
            )
    if not all(row.passed for row in report):
        types = {row.table_name: row.time_type for row in report}
        raise InvalidInputError(
            f"The types of {time_col} differ or are not timestamps: {types}"
        )
    return {
        name: drop_time_zone(df, time_col, zone, formats) for name, df in tables.items()
    }
