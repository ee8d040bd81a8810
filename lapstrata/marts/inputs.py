"""Conform silver tables to the schemas that the gold layer expects, regardless of source.

A table loaded without a declared schema has CSV headers as column names and inferred types.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from lapstrata.functions.csv_cells import CELL_TYPES, strict_cast
from lapstrata.functions.sql_text import quoted
from lapstrata.functions.stamps import DELIVERED_AT, INGESTED_AT
from lapstrata.functions.values import with_numeric_place
from lapstrata.sources.control import club_control, series_control

TABLE_NAME_ALIASES = {"statuses": "status"}
# For feeds without a club layout: standard CSV headers that aren't just camelCase column names.
_HEADER_ALIASES = {
    "constructors": {"name": "constructor_name"},
    "statuses": {"status": "status_text"},
    "races": {
        "year": "season",
        "round": "round_no",
        "name": "race_name",
        "date": "race_date",
        "time": "start_time",
    },
    "lap_times": {"position": "track_place", "milliseconds": "lap_ms"},
    "pit_stops": {
        "stop": "stop_no",
        "time": "clock_time",
        "milliseconds": "duration_ms",
    },
}
# If the source has no series column, all of its races default to the same series.
_COLUMN_DEFAULTS = {"series_id": "1"}


def header_to_column_map(feed: str) -> dict[str, str]:
    """Map a feed's standard CSV headers to column names where case conversion isn't enough."""
    layout = club_control().get(feed)
    return (
        dict(zip(layout.headers, layout.column_names))
        if layout
        else _HEADER_ALIASES[feed]
    )


def conform_to_feed_schema(feed: str, df: DataFrame) -> DataFrame:
    """Rename and cast columns to the feed's current-row schema, nulling missing or invalid values."""
    aliases = header_to_column_map(feed) | {INGESTED_AT: DELIVERED_AT}
    source_cols = {
        aliases.get(name) or _snake_case(name): (name, dtype)
        for name, dtype in df.dtypes
    }
    target_types = {
        column.name: column.type for column in series_control()[feed].columns
    }
    target_types[DELIVERED_AT] = "timestamp_ntz"

    def build_cast_expr(name: str, target_type: str) -> str:
        if name not in source_cols:
            return f"CAST({_COLUMN_DEFAULTS.get(name, 'NULL')} AS {target_type})"
        column = quoted(source_cols[name][0])
        source_type = source_cols[name][1]
        # with_numeric_place handles place. Doubles are kept because some series award half points.
        if (
            source_type == target_type
            or name == "place"
            or (source_type, target_type) == ("double", "int")
        ):
            return column
        if source_type == "double" and target_type == "bigint":
            return f"if({column} % 1 = 0, try_cast({column} AS bigint), NULL)"
        if source_type == "string" and target_type in CELL_TYPES:
            return strict_cast(column, target_type)
        cast_via_string = (
            "date" in (source_type, target_type) or target_type not in CELL_TYPES
        )
        return f"try_cast({f'string({column})' if cast_via_string else column} AS {target_type})"

    columns = (
        f"{build_cast_expr(name, dtype)} AS {name}"
        for name, dtype in target_types.items()
    )
    return with_numeric_place(df.selectExpr(*columns))


def _snake_case(name: str) -> str:
    return re.sub("(?<=[a-z0-9])(?=[A-Z])", "_", name).lower()
