"""Registry for looking up reports by name."""

import inspect

from starlane.queries import (
    audit,
    catalogue,
    changes,
    customers,
    estimates,
    ingest,
    logistics,
    models,
    refresh,
    sales,
    segments,
    star,
    streams,
)
from starlane.queries.shop import Query

REPORT_MODULES = (
    refresh,
    ingest,
    audit,
    star,
    changes,
    sales,
    catalogue,
    logistics,
    customers,
    segments,
    models,
    streams,
    estimates,
)


def get_all_reports() -> dict[str, Query]:
    """Return the public functions defined in the report modules, keyed by name."""
    return {
        name: function
        for module in REPORT_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_equivalent_sql(query: Query) -> str | None:
    """Return the reference SQL for a deterministic report, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
