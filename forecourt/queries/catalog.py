"""Discovery of the built-in queries by name, for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from forecourt.queries import (
    control,
    entities,
    estimates,
    history,
    intake,
    market,
    marts,
    quality,
    staging,
    warehouse,
)

_QUERY_MODULES = (
    intake,
    staging,
    warehouse,
    marts,
    quality,
    control,
    market,
    history,
    entities,
    estimates,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the query modules' public functions whose first parameters are ``spark`` and ``folder``, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
