"""Denormalized race results with dimension attributes, for ad hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lapstrata.functions.values import driver_name
from lapstrata.operators.joins import lookup_join

_RACE_COLUMNS = (
    "season",
    "round_no",
    "race_name",
    "race_date",
    "circuit_name",
    "country",
)
_NAME_COLUMNS = ("driver_name", "constructor_name", "status_text")


def race_results_wide(
    results: DataFrame,
    races: DataFrame,
    circuits: DataFrame,
    drivers: DataFrame,
    constructors: DataFrame,
    statuses: DataFrame,
) -> DataFrame:
    """Return one row per result. Null or unmatched join keys leave the dimension columns null."""
    circuit_dim = circuits.select("circuit_id", "circuit_name", "country")
    dimensions = {
        "race_id": lookup_join(races, circuit_dim, ["circuit_id"], "left").select(
            "race_id", *_RACE_COLUMNS
        ),
        "driver_id": drivers.select("driver_id", driver_name()),
        "constructor_id": constructors.select("constructor_id", "constructor_name"),
        "status_id": statuses.select("status_id", "status_text"),
    }
    wide = results
    for join_key, dimension in dimensions.items():
        wide = lookup_join(wide, dimension, [join_key], "left")
    return wide.select(
        "result_id",
        "race_id",
        "driver_id",
        *_RACE_COLUMNS,
        *_NAME_COLUMNS,
        "place",
        "points",
    )
