"""Registry of all predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

from orderhouse.plans import (
    auditing,
    cleaning,
    diagnostics,
    etl,
    extraction,
    loading,
    predictions,
    profiling,
    reporting,
    shops,
    streams,
)

MODULES = (
    extraction,
    profiling,
    cleaning,
    diagnostics,
    etl,
    shops,
    loading,
    streams,
    auditing,
    reporting,
    predictions,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in MODULES
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
