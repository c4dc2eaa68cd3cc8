"""Registry of built-in queries. Each takes a Spark session and a directory of input tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_MODULES = (
    "audit.queries",
    "history.queries",
    "workload.queries",
    "joblog.queries",
    "controls.queries",
    "analytics.queries",
    "lookups.payments",
    "lookups.cases",
    "lookups.people",
    "lookups.audits",
    "lookups.feeds",
    "lookups.extracts",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in module order."""
    modules = [import_module(f"auditframe.{name}") for name in _MODULES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
