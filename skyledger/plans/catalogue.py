"""Registry of named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import (
    audits,
    dashboard,
    estimates,
    ingestion,
    live,
    network,
    refresh,
    tracks,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingestion,
    refresh,
    dashboard,
    audits,
    tracks,
    network,
    live,
    estimates,
)


def get_named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL over views named after the datasets, or None if it has none.

    The SQL favours readability over scalability. Tests compare each query's output against it.
    """
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    return (
        with_shared_relations(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def with_shared_relations(statement: str) -> str:
    """Wrap a statement in a self-contained query with the CTEs from ``shared_relations.sql`` in scope."""
    shared_ctes = (resources.files(__package__) / "shared_relations.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared_ctes}SELECT * FROM (\n{statement}\n)"
