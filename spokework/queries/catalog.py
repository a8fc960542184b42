"""Discover the predefined queries and look them up by name."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from spokework import queries

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module that take (spark, folder), keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _count_required_parameters(function) == 2
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    module_infos = iter_modules(queries.__path__, f"{queries.__name__}.")
    modules = [import_module(module_info.name) for module_info in module_infos]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }


def accepts_study(query: Query) -> bool:
    """Return whether a query accepts a `study` parameter to configure its dates and hours."""
    return "study" in inspect.signature(query).parameters


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def _count_required_parameters(function: Callable) -> int:
    parameters = inspect.signature(function).parameters.values()
    return sum(parameter.default is parameter.empty for parameter in parameters)
