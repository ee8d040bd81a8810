"""Registry of built-in queries by name. Each takes a SparkSession and an export directory."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from lapstrata.analytics import queries as analytics
from lapstrata.models import queries as models
from lapstrata.plans.queries import bronze, gold, medallion, silver, versions
from lapstrata.quality import queries as quality
from lapstrata.sources import queries as sources
from lapstrata.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    sources,
    bronze,
    silver,
    gold,
    versions,
    medallion,
    quality,
    analytics,
    streaming,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
