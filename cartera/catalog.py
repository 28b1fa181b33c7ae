"""Registry of named queries, each a function of a SparkSession and an input directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "cartera.rentals.queries",
    "cartera.clinic.queries",
    "cartera.cards.queries",
    "cartera.quality.queries",
    "cartera.plans.queries",
    "cartera.streaming.queries",
    "cartera.extracts.publishing",
    "cartera.extracts.selections",
    "cartera.extracts.matches",
    "cartera.extracts.totals",
    "cartera.extracts.listings",
    "cartera.extracts.labels",
    "cartera.extracts.measures",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(
            import_module(module), inspect.isfunction
        )
        if function.__module__ == module and not name.startswith("_")
    }
