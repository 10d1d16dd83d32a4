"""Predefined queries that run operators and jobs on a data directory with the default settings.

Each query takes a Spark session and the directory containing the input tables. Queries that write
output use a new subdirectory of the shared directory, so running one never modifies a real table;
call the job in ``feedgauge.jobs`` or ``feedgauge.streaming`` to choose the target and the dates.

A ``*_SQL`` constant next to a query is its reference implementation in plain DuckDB SQL,
independent of the Spark code. The tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, member in vars(importlib.import_module(module_info.name)).items():
            is_module_function = (
                inspect.isfunction(member) and member.__module__ == module_info.name
            )
            if (
                is_module_function
                and name[0] != "_"
                and "data_dir" in inspect.signature(member).parameters
            ):
                queries[name] = member
    return queries
