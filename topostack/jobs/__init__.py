"""Built-in jobs: each takes a session and a folder of input tables and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = (
    "deliveries",
    "records",
    "imports",
    "workbook",
    "views",
    "layout",
    "lookups",
    "changes",
    "quality",
    "analysis",
    "cartography",
    "predictions",
)


def get_jobs_by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in JOB_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }
