"""Registry of named queries: functions that take a SparkSession and a data directory and return a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from touchtally.models import queries as models
from touchtally.operators import queries as reports
from touchtally.plans import queries as jobs
from touchtally.sketches import queries as sketches

Query = Callable[..., DataFrame]


def discover_queries(*modules: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_named_queries() -> dict[str, Query]:
    """Return all named queries in the library."""
    return discover_queries(reports, jobs, sketches, models)
