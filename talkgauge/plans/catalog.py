"""Registry of named queries for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from talkgauge.plans import (
    annotation,
    dashboard,
    events,
    learning,
    mood,
    requests,
    store,
    streams,
    summaries,
    tags,
    text,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    requests,
    text,
    events,
    annotation,
    summaries,
    dashboard,
    mood,
    tags,
    store,
    streams,
    learning,
)


def named_queries() -> dict[str, Query]:
    """Return the public DataFrame-returning functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(member).return_annotation is DataFrame
    }
