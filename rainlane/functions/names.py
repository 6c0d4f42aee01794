"""Quoting and escaping of column names, strings and numbers in SQL expressions.

Operators build wide, repetitive expressions as SQL strings. Spark parses each in a single call,
whereas the equivalent ``Column`` tree would take hundreds of calls into the JVM.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(text: str) -> str:
    """Escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_array(values: Iterable[str]) -> str:
    """Format ``values`` as a SQL array of string literals."""
    return f"array({', '.join(map(sql_text, values))})"


def sql_double(number: float) -> str:
    """Format ``number`` as an exact SQL double; a bare literal would be parsed as a decimal."""
    return f"double('{float(number)!r}')"


def sql_weighted_sum(terms: Iterable[str], weights: Iterable[float]) -> str:
    """Build the SQL expression for the weighted sum of ``terms``."""
    pairs = zip(terms, weights, strict=True)
    return " + ".join(f"{term} * {sql_double(weight)}" for term, weight in pairs)


def column(source: Column | str) -> Column:
    """Return the top-level column with exactly this name; a ``Column`` is passed through."""
    return F.col(quoted(source)) if isinstance(source, str) else source
