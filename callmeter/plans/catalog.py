"""Look up the built-in queries and their SQL statements by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from callmeter.plans import (
    analytics,
    health,
    history,
    models,
    rollups,
    streams,
    topic,
    traces,
    usage,
)

QUERY_MODULES = (
    analytics,
    rollups,
    history,
    topic,
    streams,
    health,
    usage,
    traces,
    models,
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions, excluding imported ones, keyed by name."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all built-in queries, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in get_public_functions(module).items()
    }


def get_sql_statements() -> dict[str, str]:
    """Return the DuckDB statement for each query that has one, keyed by query name."""
    statements = {
        name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
        for name, query in get_queries().items()
    }
    return {name: statement for name, statement in statements.items() if statement}
