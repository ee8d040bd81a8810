"""Spark SQL string builders. Identifiers can come from CSV headers, so they are always quoted."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def column_list(columns: Iterable[str]) -> str:
    return ", ".join(map(quoted, columns))


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that requires all the given columns to be non-null."""
    return (
        "(" + " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns) + ")"
    )


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_in(column: str, values: Iterable[str]) -> str:
    return f"{column} IN ({', '.join(map(string_literal, values))})"


def string_array(values: Iterable[str]) -> str:
    return f"CAST(array({', '.join(map(string_literal, values))}) AS array<string>)"


def evaluate_once(expression: str, name: str) -> str:
    """Wrap an expensive expression in a single-row generator so it is evaluated once per row.

    Otherwise Spark would inline it into every filter and lambda that references the column.
    """
    return f"explode(array({expression})) AS {name}"
