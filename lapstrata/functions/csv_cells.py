"""Strict CSV parsing as Spark SQL expressions. Each function takes and returns SQL strings.

Spark's CSV reader repairs unescaped quotes, accepts ``+1`` as a number and maps cells by position,
so it cannot report why a line is malformed or handle headers that vary between files. These
expressions do both and run entirely in the JVM. The patterns use possessive quantifiers, so they
run in linear time and constant stack space on cells of any length.
"""

from __future__ import annotations

from lapstrata.functions.sql_text import string_literal
from lapstrata.functions.values import MISSING_MARKER

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_VALID_CELL = rf'(?:"{_INSIDE_QUOTES}"|[^",]*+)'
_PLAIN_CELL = r'(?:"[^",]*+"|[^",]*+)'
_CONTENT_AND_COMMA = rf'"?+((?<="){_INSIDE_QUOTES}|[^,]*+)"?+,'
_UP_TO_SEPARATOR = r"(?:[^,\r\n]++|\r(?!\n))*+"
_LOOSE_CELL = rf'(?:"{_INSIDE_QUOTES}"?+)?+{_UP_TO_SEPARATOR}'
_RECORD = rf"({_LOOSE_CELL}(?:,{_LOOSE_CELL})*+)(?:\r?\n|\z)"

# Accepted format for each type, narrowest first. Strings accept any text and need no pattern.
_TYPE_PATTERNS = {
    "int": r"-?[0-9]++",
    "bigint": r"-?[0-9]++",
    "double": r"-?[0-9]++(?:\.[0-9]++)?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}
CELL_TYPES = (*_TYPE_PATTERNS, "string")


def lines_of(text: str) -> str:
    """Split file contents on LF or CRLF, dropping the line terminators."""
    return rf"split(replace({text}, '\r\n', '\n'), '\n')"


def records_of(text: str) -> str:
    """Like ``lines_of``, but a line break inside a quoted cell doesn't end the record."""
    return f"regexp_extract_all({text}, r'{_RECORD}')"


def first_line_of(text: str) -> str:
    return rf"regexp_extract({text}, r'\A((?:[^\r\n]++|\r(?!\n))*+)')"


def first_record_of(text: str) -> str:
    return f"regexp_extract({text}, r'{_RECORD}')"


def split_csv_line(line: str) -> str:
    """Split a line into cells without their enclosing quotes; null if the quoting is invalid.

    Most lines have no embedded commas or quotes, so they take a fast path using ``split``.
    """
    return rf"""
        CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE r'\A{_PLAIN_CELL}(?:,{_PLAIN_CELL})*+\z'
             THEN split(replace({line}, '"'), ',')
             WHEN {line} RLIKE r'\A{_VALID_CELL}(?:,{_VALID_CELL})*+\z'
             THEN regexp_extract_all(concat({line}, ','), r'{_CONTENT_AND_COMMA}')
        END
    """


def text_of(cell: str) -> str:
    """Unescape doubled quotes in a cell."""
    return f"""replace({cell}, '""', '"')"""


def parse_cell(cell: str, cell_type: str, null_marker: str = MISSING_MARKER) -> str:
    """Parse a cell as ``cell_type``; null if it is empty, invalid or equal to ``null_marker``."""
    return f"if({has_value(cell, null_marker)}, {strict_cast(cell, cell_type)}, NULL)"


def strict_cast(cell: str, cell_type: str) -> str:
    """Cast a cell to ``cell_type``; null unless it exactly matches that type's format."""
    if cell_type == "string":
        return text_of(cell)
    matches_format = rf"{cell} RLIKE r'\A{_TYPE_PATTERNS[cell_type]}\z'"
    return f"if({matches_format}, try_cast({cell} AS {cell_type}), NULL)"


def normalize_integer_text(text: str) -> str:
    """Strip leading zeros from integer strings, leaving other text unchanged."""
    return f"coalesce(CAST({strict_cast(text, 'bigint')} AS string), {text})"


def has_value(cell: str, null_marker: str = MISSING_MARKER) -> str:
    return f"({cell} != '' AND {cell} != {string_literal(null_marker)})"
