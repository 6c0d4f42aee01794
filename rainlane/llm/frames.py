"""DataFrame helpers to materialize with size statistics and add columns without name collisions."""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from rainlane.functions.names import column
from rainlane.operators.joins import lookup_join
from rainlane.sources.workspace import stage


class Measured(NamedTuple):
    """A materialized DataFrame and its size, used to pick a join strategy without an extra job."""

    rows: DataFrame
    n_rows: int
    n_bytes: int

    def select(self, *exprs: str) -> "Measured":
        """Select or rename columns with SQL expressions, keeping the size statistics."""
        return self._replace(rows=self.rows.selectExpr(*exprs))

    def onto(
        self, facts: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join this table to ``facts``, broadcasting it if small and salting hot keys otherwise."""
        return lookup_join(facts, self.rows, keys, how, self.n_bytes)


def materialize_with_stats(df: DataFrame) -> Measured:
    """Materialize ``df`` to shared storage, counting its rows and bytes in the same pass."""
    stats = Observation()
    row_bytes = _size_in_bytes(F.struct("*"), df.schema)
    staged_df = stage(
        df.observe(stats, F.count("*").alias("rows"), F.sum(row_bytes).alias("bytes"))
    )
    return Measured(staged_df, stats.get["rows"], stats.get["bytes"] or 0)


def unique_column_name() -> str:
    """Generate a random column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same names."""
    temp_col = unique_column_name()
    struct_df = df.withColumn(temp_col, struct_col)
    new_cols = {
        field: F.col(temp_col)[field]
        for field in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(new_cols).drop(temp_col)


def with_lookup(
    df: DataFrame,
    key: Column,
    lookup: Measured,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``lookup`` on ``key`` and add the fields of ``build_fields(value)`` as columns.

    ``lookup`` has a unique ``key`` column and a ``value`` column; unmatched rows get a null value.
    Input rows are packed into a struct so that their column names cannot collide in the join.
    """
    packed_df = df.select(
        F.struct(*map(column, df.columns)).alias("row"), key.alias("key")
    )
    value_col = unique_column_name()
    joined_df = lookup.onto(packed_df, ["key"], "left").select(
        "row.*", F.col("value").alias(value_col)
    )
    return with_struct_fields(joined_df, build_fields(F.col(value_col))).drop(value_col)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a key that distinguishes documents with duplicate ids and sorts by id, nulls last."""
    doc_id = column(id_column).cast("bigint")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        F.xxhash64(column(text_column)).alias("digest"),
    )


def probability(log_odds: Column) -> Column:
    """Convert log odds to a probability with the logistic function."""
    return 1 / (1 + F.exp(-log_odds))


def _size_in_bytes(value: Column, dtype: DataType) -> Column:
    """Estimate the in-memory size of a value. An array's elements must all have the same size."""
    if isinstance(dtype, StructType):
        return sum(
            (_size_in_bytes(value[field.name], field.dataType) for field in dtype),
            F.lit(8),
        )
    if isinstance(dtype, ArrayType):
        return F.coalesce(
            F.array_size(value) * _size_in_bytes(F.get(value, 0), dtype.elementType),
            F.lit(8),
        )
    if isinstance(dtype, StringType | BinaryType):
        return F.coalesce(F.octet_length(value).cast("bigint"), F.lit(0)) + 8
    return F.lit(8).cast("bigint")
