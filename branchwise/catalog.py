"""Query discovery and lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_PACKAGES = (
    "branchwise.plans",
    "branchwise.models",
    "branchwise.jobs",
    "branchwise.streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions that require exactly ``(spark, data_dir)``, keyed by name."""
    queries = {}
    for package in _QUERY_PACKAGES:
        for info in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        ):
            for name, function in inspect.getmembers(
                import_module(info.name), inspect.isfunction
            ):
                if function.__module__ == info.name and _is_query(function):
                    queries[name] = function
    return queries


def describe_query(query: Callable[..., DataFrame]) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"] and not function.__name__.startswith("_")
