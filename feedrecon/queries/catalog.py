"""Registry of the predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedrecon.queries import (
    clerks,
    estimates,
    history,
    identity,
    intake,
    ledger,
    master,
    monitoring,
    reconciliation,
)

QUERY_MODULES = (
    reconciliation,
    intake,
    ledger,
    history,
    master,
    clerks,
    monitoring,
    identity,
    estimates,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
