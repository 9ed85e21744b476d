"""Predefined queries and job runs over a folder of Parquet tables.

Each function takes a SparkSession and the folder and returns a DataFrame. Those that run a job use a new
work folder under ``spark.checkpoint.dir``, leave the input tables unchanged and return the job's output.
Each module has a ``*_sql`` counterpart with equivalent DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "raw",
    "features",
    "quality",
    "loads",
    "reports",
    "trends",
    "lake",
    "health",
    "market",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined query functions, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{area}") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
