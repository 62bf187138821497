"""Registry for looking up the ready-to-run queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from hearthline.plans import (
    affordability,
    dashboard,
    ingestion,
    models,
    panel,
    prices,
    series,
    streams,
)

_QUERY_MODULES = (
    ingestion,
    panel,
    dashboard,
    series,
    affordability,
    prices,
    models,
    streams,
)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in a query module, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
