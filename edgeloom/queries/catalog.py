"""Registry of built-in queries for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from edgeloom.queries import (
    estimates,
    files,
    graph,
    models,
    paths,
    ranking,
    streams,
    structure,
    triangles,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    graph,
    paths,
    triangles,
    ranking,
    files,
    updates,
    streams,
    structure,
    estimates,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
