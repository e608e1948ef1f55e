"""Registry of built-in queries by name. Each takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from voltmart.incremental import queries as incremental
from voltmart.ingest import queries as ingest
from voltmart.insights import queries as insights
from voltmart.matching import queries as matching
from voltmart.models import queries as models
from voltmart.quality import queries as quality
from voltmart.reports import queries as reports
from voltmart.streaming import queries as streaming
from voltmart.warehouse import queries as warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest,
        warehouse,
        reports,
        quality,
        insights,
        matching,
        incremental,
        streaming,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
