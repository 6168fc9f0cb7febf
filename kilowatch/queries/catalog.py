"""Lookup of predefined queries by name."""

import inspect

from kilowatch.queries import analysis, cleaning, intake, modelling, serving
from kilowatch.queries.folder import Query


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (intake, cleaning, analysis, modelling, serving)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
