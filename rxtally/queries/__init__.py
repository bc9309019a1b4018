"""Named queries. Each takes a SparkSession and a ``Warehouse`` directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rxtally.queries import (
    billing,
    estimates,
    files,
    maintenance,
    metrics,
    prices,
    quality,
    recommendations,
    streams,
)

QUERY_MODULES = (
    files,
    quality,
    metrics,
    recommendations,
    prices,
    billing,
    maintenance,
    streams,
    estimates,
)


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
