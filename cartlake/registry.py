"""All queries by name, as the `queries` modules of the packages define them."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "sources",
    "operators",
    "plans",
    "streaming",
    "audits",
    "analytics",
    "mining",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of a session and a data folder."""
    modules = (import_module(f"cartlake.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
