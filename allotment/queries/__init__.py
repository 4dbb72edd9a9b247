"""Predefined queries over a directory of input tables.

Every query takes ``(spark, folder)`` and returns a DataFrame. The input directory is never modified: a query whose
job writes or updates tables runs it in scratch space and returns the stored output. The ``*_SQL`` constants are
equivalent DuckDB queries, which the tests use as the reference for expected results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every query function in this package, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
