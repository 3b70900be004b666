"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postsift.plans import (
    analytics,
    classification,
    extraction,
    files,
    learning,
    pages,
    reports,
    streams,
    topic,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        pages,
        files,
        topic,
        classification,
        extraction,
        reports,
        analytics,
        streams,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
