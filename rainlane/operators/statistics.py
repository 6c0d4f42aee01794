"""Fitted per-column statistics for use in row-level expressions."""

from collections.abc import Sequence
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.names import column, quoted, sql_text
from rainlane.operators.joins import lookup_join
from rainlane.sources.files import read_parquet, write_parquet
from rainlane.sources.workspace import checkpoint_reliably


class Statistics:
    """A table with one row per ``by`` group and ``column_name``, and one column per statistic.

    Expressions are written the same way with and without groups::

        fitted.attach(df).select(F.coalesce("speed", fitted.of("speed", "median")))

    Ungrouped statistics are inlined as literals. Grouped statistics are joined onto the rows.
    """

    def __init__(
        self, table: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ):
        self.table = table
        self.columns = list(columns)
        self.by = list(by)

    @classmethod
    def load(cls, spark: SparkSession, path: str, by: Sequence[str] = ()) -> Self:
        """Load statistics written by ``save`` so they can be applied to new data."""
        table = read_parquet(spark, path)
        name_rows = table.select("column_name").distinct().collect()
        return cls(table, sorted(row.column_name for row in name_rows), by)

    def save(self, path: str) -> None:
        """Write the statistics as Parquet. Ungrouped statistics are small, so they go in one file."""
        write_parquet(self.table if self.by else self.table.coalesce(1), path)

    def combined_with(self, other: "Statistics") -> "Statistics":
        """Union these statistics with those of other columns fitted on the same groups."""
        table = self.table.unionByName(other.table, allowMissingColumns=True)
        return Statistics(table, self.columns + other.columns, self.by)

    def attach(self, df: DataFrame) -> DataFrame:
        """Join any grouped statistics onto ``df`` for use by ``of``. Unseen groups get nulls."""
        if not self.by:
            return df
        pivot_exprs = [
            F.expr(
                f"max(IF(column_name = {sql_text(name)}, {statistic}, NULL)) AS {quoted(alias)}"
            )
            for (name, statistic), alias in self._aliases.items()
        ]
        pivoted_df = checkpoint_reliably(self.table.groupBy(*self.by).agg(*pivot_exprs))
        return lookup_join(df, pivoted_df, self.by, "left")

    def apply(self, df: DataFrame, *steps: dict[str, Column]) -> DataFrame:
        """Apply each step in order, replacing columns with expressions that use these statistics."""
        result = self.attach(df)
        for step in steps:
            result = result.withColumns(step)
        return result.select(*map(quoted, df.columns))

    def of(self, column_name: str, statistic: str) -> Column:
        """Return an expression for a column's statistic in the current row's group."""
        if self.by:
            return column(self._aliases[column_name, statistic])
        return F.lit(self.value(column_name, statistic)).cast(self._types[statistic])

    def value(self, column_name: str, statistic: str) -> float | str | None:
        """Return an ungrouped statistic as a Python value."""
        if column_name not in self.columns:
            raise KeyError(f"No statistics were fitted for {column_name}")
        row = self._rows.get(column_name)
        return None if row is None else row[statistic]

    @cached_property
    def _rows(self) -> dict[str, Row]:
        if self.by:
            raise ValueError(
                "Statistics per group are not collected; use attach() and of()"
            )
        return {row.column_name: row for row in self.table.collect()}

    @cached_property
    def _aliases(self) -> dict[tuple[str, str], str]:
        """The column alias that ``attach`` uses for each (column, statistic) pair."""
        statistics = [
            name for name in self._types if name not in (*self.by, "column_name")
        ]
        return {
            (c, statistic): f"_{statistic}_of_{c}"
            for c in self.columns
            for statistic in statistics
        }

    @cached_property
    def _types(self) -> dict[str, str]:
        return dict(self.table.dtypes)
