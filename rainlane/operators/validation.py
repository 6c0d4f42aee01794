"""Validation of job inputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


class InvalidInputError(ValueError):
    """Raised when an input fails validation. The message identifies the input and the problem."""


def require_columns(df: DataFrame, table_name: str, columns: Sequence[str]) -> None:
    """Raise ``InvalidInputError`` if ``df`` is missing any of ``columns``."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise InvalidInputError(
            f"{table_name} lacks the column {', '.join(missing_cols)}"
        )
