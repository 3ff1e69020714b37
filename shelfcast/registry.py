"""Discovery of named queries: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "silver",
    "gold",
    "quality",
    "plans",
    "reports",
    "series",
    "shoppers",
    "forecasting",
    "inventory",
    "streaming",
)


def get_named_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a session and a directory of raw feed tables."""
    modules = [import_module(f"shelfcast.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
