"""Registry of the built-in queries and their DuckDB reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "ingest",
    "cleaning",
    "gold",
    "profiling",
    "charts",
    "risk",
    "analysis",
    "synthetic",
    "streams",
    "steps",
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    modules = [
        import_module(f"{__package__}.{module_name}") for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has no SQL equivalent."""
    sql_module_name = f"{query.__module__}_sql"
    if find_spec(sql_module_name) is None:
        return None
    return getattr(import_module(sql_module_name), query.__name__.upper(), None)
