"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write data also accept an `output` path, which defaults to a new directory
under the session's checkpoint directory.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every query function in this package, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(__path__)
        if not module.name.endswith("_sql")
    ]
    modules = [importlib.import_module(f"{__name__}.{name}") for name in module_names]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
