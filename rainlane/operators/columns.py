"""Column transformations and reshaping helpers shared by the other operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainlane.functions.names import quoted, sql_array, sql_text
from rainlane.functions.text import MISSING_TOKENS
from rainlane.operators.joins import lookup_join

_FLOAT_TYPES = ("double", "float")
_FINITE_SQL_TEMPLATE = "IF(abs({c}) < double('inf'), {c}, NULL)"


def null_missing_tokens(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Replace tokens such as ``N/A`` with null, by default in every string column."""
    tokens = ", ".join(map(sql_text, MISSING_TOKENS))
    return _apply_sql_template(
        df, ("string",), "IF({c} IN (" + tokens + "), NULL, {c})", columns
    )


def null_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return _apply_sql_template(df, _FLOAT_TYPES, "IF(isnan({c}), NULL, {c})")


def null_non_finite(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace NaN and infinite values with null, by default in every floating-point column."""
    return _apply_sql_template(df, _FLOAT_TYPES, _FINITE_SQL_TEMPLATE, columns)


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, evaluating it once per row even if a filter follows.

    Catalyst inlines a column's expression into pushed-down predicates, but cannot push them
    through the generator that produces the column.
    """
    return df.withColumn(name, F.explode_outer(F.array(value)))


def unpivot_text(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_cols``, ``column_name`` and a string ``value``."""
    ids = [quoted(name) for name in id_cols]
    value_cols = [quoted(name) for name in columns]
    string_df = df.selectExpr(
        *ids, *[f"string({name}) AS {name}" for name in value_cols]
    )
    return string_df.unpivot(ids, value_cols, "column_name", "value")


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``id_cols``, ``slot`` and a finite or null ``value``.

    ``slot`` is the index into ``columns``. Grouping by it is faster than grouping by name; use
    ``slot_to_column_name`` to recover the name afterwards.
    """
    long_df = df.selectExpr(
        *id_cols, f"posexplode({_double_array_sql(columns)}) AS (slot, value)"
    )
    return long_df.withColumn("value", F.expr(_FINITE_SQL_TEMPLATE.format(c="value")))


def slot_to_column_name(columns: Sequence[str]) -> Column:
    """Map a ``slot`` index to its ``column_name``."""
    return F.expr(f"{sql_array(columns)}[slot] AS column_name")


def unpivot_with_stats(
    df: DataFrame,
    columns: Sequence[str],
    stats_df: DataFrame,
    by: Sequence[str] = (),
    stats_bytes: int | None = None,
) -> DataFrame:
    """Unpivot as in ``unpivot_numeric`` and join each value with its rows in ``stats_df``.

    ``stats_df`` has a few rows per ``by`` and ``column_name``. Each group's statistics are
    collected into one array that is exploded for each input row, which is an order of magnitude
    cheaper than a lookup per value.
    """
    slot = F.expr(f"int(array_position({sql_array(columns)}, column_name)) - 1")
    indexed_stats = stats_df.withColumn("slot", slot)
    stats_array = F.collect_list(F.struct(*indexed_stats.drop(*by).columns)).alias(
        "_figures"
    )
    values_df = df.selectExpr(*by, f"{_double_array_sql(columns)} AS _values")
    if by:
        values_df = lookup_join(
            values_df,
            indexed_stats.groupBy(*by).agg(stats_array),
            by,
            lookup_bytes=stats_bytes,
        )
    else:
        values_df = values_df.withColumn(
            "_figures", indexed_stats.coalesce(1).select(stats_array).scalar()
        )
    long_df = values_df.selectExpr(*by, "_values", "inline_outer(_figures)")
    return long_df.withColumn(
        "value", F.expr(_FINITE_SQL_TEMPLATE.format(c="_values[slot]"))
    ).drop("_values")


def summarise_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **aggregates: str
) -> DataFrame:
    """Compute ``aggregates`` in one pass, returning one row per group and ``column_name``.

    Each aggregate is a SQL template with ``{c}`` as the column placeholder. Without grouping
    keys, an empty input still yields one row per column.
    """
    structs = []
    for name in columns:
        fields = [
            f"{sql.format(c=quoted(name))} AS {alias}"
            for alias, sql in aggregates.items()
        ]
        structs.append(f"struct({sql_text(name)} AS column_name, {', '.join(fields)})")
    wide_df = df.groupBy(*by).agg(F.expr(f"array({', '.join(structs)}) AS _figures"))
    return wide_df.selectExpr(*by, "inline_outer(_figures)")


def _apply_sql_template(
    df: DataFrame,
    dtypes: Sequence[str],
    template: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    target_cols = df.columns if columns is None else columns
    fields = [
        (quoted(name), dtype in dtypes and name in target_cols)
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(
        *[
            f"{template.format(c=c)} AS {c}" if is_target else c
            for c, is_target in fields
        ]
    )


def _double_array_sql(columns: Sequence[str]) -> str:
    return f"array({', '.join(f'double({quoted(name)})' for name in columns)})"
