"""Registry of built-in queries, discovered from the public functions of the `queries` modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from showloom.analytics import queries as analytics
from showloom.changes import queries as changes
from showloom.model import queries as model
from showloom.plans import queries as plans
from showloom.quality import queries as quality
from showloom.reports.star import queries as star_reports
from showloom.reports.studies import queries as studies
from showloom.reports.view import queries as view_reports
from showloom.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    plans,
    model,
    quality,
    star_reports,
    view_reports,
    studies,
    changes,
    streaming,
    analytics,
)


def get_all_queries() -> dict[str, Query]:
    """Return all queries keyed by name. Each takes a SparkSession and the input data directory."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
