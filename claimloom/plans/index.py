"""Registry of named queries for the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from claimloom.plans import (
    audits,
    bronze,
    dashboards,
    diagnoses,
    feed,
    gold,
    model,
    readmissions,
    silver,
)


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all named queries in pipeline order."""
    return discover_queries(
        feed, bronze, silver, gold, audits, diagnoses, dashboards, readmissions, model
    )
