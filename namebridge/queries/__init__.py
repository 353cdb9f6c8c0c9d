"""Predefined queries over a directory of the standard tables, each a function of ``(spark, data_dir)``.

A query that runs a job writes to a new work directory under ``spark.checkpoint.dir`` and returns the job's output.
Each query module has a companion ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "knowledge_base",
    "lookups",
    "files",
    "pages",
    "mentions",
    "graph",
    "annotations",
    "models",
    "streams",
    "stores",
)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
