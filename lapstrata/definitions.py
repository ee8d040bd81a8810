"""Reference DuckDB SQL definitions for the built-in queries.

Each definition lives in the ``sql`` directory next to its query and reads the exports as views
named after their tables. Definitions favor obvious correctness over scalability, and the tests
compare each query against its definition. Columns derived from wall-clock time are omitted.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable

from lapstrata.sources.control import TableSpec, series_control

# Shared CTEs, stored in this package's ``sql`` directory. Each may depend on earlier entries.
_SHARED_TABLES = (
    "csv_layouts",
    "csv_lines",
    "csv_findings",
    "csv_usable_files",
    "csv_data_lines",
    "csv_silver_rows",
    "csv_leaderboards",
    "delivered_rows",
    "merged_rows",
    "championship_scores",
    "wins_after_each_delivery",
    "settled_stops",
    "teammate_links",
)

_PLACE_NO_SQL = (
    "CASE WHEN regexp_full_match(place, ' *[0-9]+ *') THEN TRY_CAST(place AS INT) END"
)


def has_sql_definition(query: Callable) -> bool:
    """Return whether a query has a SQL definition. Approximate and model-based queries do not."""
    return _query_sql_file(query).is_file()


def build_sql_definition(query: Callable) -> str:
    """Build the reference SQL for a query function, prepending the shared CTEs it depends on.

    Available CTEs include ``current_<table>`` for each feed: the latest row per key, with
    ``place_no`` added if the feed has a ``place`` column.
    """
    sql = _query_sql_file(query).read_text("utf-8")
    shared_ctes = {
        f"current_{name}": _current_rows_sql(spec)
        for name, spec in series_control().items()
    }
    shared_ctes |= {
        name: _file(__package__, name).read_text("utf-8") for name in _SHARED_TABLES
    }
    required_ctes: list[str] = []
    for name, body in reversed(shared_ctes.items()):
        if re.search(rf"\b{name}\b", "\n".join([sql, *required_ctes])):
            required_ctes.insert(0, f"{name} AS (\n{body})")
    return (
        "WITH " + ",\n".join(required_ctes) + f"\nSELECT * FROM (\n{sql})"
        if required_ctes
        else sql
    )


def _query_sql_file(query: Callable) -> Traversable:
    return _file(query.__module__.rpartition(".")[0], query.__name__)


def _file(package: str, name: str) -> Traversable:
    return files(package) / "sql" / f"{name}.sql"


def _current_rows_sql(spec: TableSpec) -> str:
    place_projection = (
        f", {_PLACE_NO_SQL} AS place_no" if "place" in spec.column_names else ""
    )
    window_spec = (
        f"PARTITION BY {', '.join(spec.primary_key)} ORDER BY delivered_at DESC"
    )
    is_latest = f"row_number() OVER ({window_spec}) = 1"
    return f"SELECT *{place_projection} FROM {spec.table_name} QUALIFY {is_latest}\n"
