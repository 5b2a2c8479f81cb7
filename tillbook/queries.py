"""Find the ready-made queries, each of which takes a session and a folder of source tables."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("jobs", "streaming", "plans", "audits", "analytics", "models")


def discover_queries(*packages: str) -> dict[str, Query]:
    """The public functions of these packages' `queries` modules, by name."""
    modules = [
        importlib.import_module(f"tillbook.{package}.queries") for package in packages
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
