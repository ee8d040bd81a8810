"""Tests for parsing exported strings into typed values."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from lapstrata.frames import create_report_df
from lapstrata.functions import values
from lapstrata.functions.sql_text import quoted, string_literal
from lapstrata.functions.stamps import parse_stamp, stamp_literal

INVALID_NUMBERS = [
    None,
    "",
    "\\N",
    "1.0",
    "+1",
    "-1",
    "1 1",
    "\t1",
    "1\n",
    "١",
    "2147483648",
]
INVALID_DURATIONS = [
    None,
    "",
    "\\N",
    "90",
    "1:30.01",
    "1:5.000",
    " 1:30.013",
    "1000.000",
    "1.000\n",
]
EXPECTED = {
    values.whole_number: {"1": 1, "01": 1, " 1 ": 1, "2147483647": 2**31 - 1}
    | dict.fromkeys(INVALID_NUMBERS),
    values.duration_ms: {
        "9.001": 9_001,
        "1:30.013": 90_013,
        "999:02:03.004": 3_596_523_004,
    }
    | dict.fromkeys(INVALID_DURATIONS),
    values.gap_ms: {"+1.430": 1_430, "+1:02.500": 62_500, "25:38.000": 0}
    | dict.fromkeys([*INVALID_DURATIONS, "+", "+ 1.430", "++1.430", "+1 Lap"]),
    values.folded_label: {" Érsian ": "érsian"}
    | dict.fromkeys([None, " ", "\\N", " \\n "]),
}


@pytest.mark.parametrize("parse", EXPECTED)
def test_parser_returns_typed_value_or_null(spark, parse):
    input_df = create_report_df(spark, zip(EXPECTED[parse]), "text string")
    assert (
        dict(input_df.select("text", parse(col("text"))).collect()) == EXPECTED[parse]
    )


def test_driver_name_is_null_when_forename_or_surname_is_null(spark):
    name_parts = [("Ana ", "Rey"), (None, "Rey"), ("Ana", None), ("", "")]
    drivers_df = create_report_df(spark, name_parts, "forename string, surname string")
    names = [
        row.driver_name for row in drivers_df.select(values.driver_name()).collect()
    ]
    assert names == ["Ana  Rey", None, None, " "]


@pytest.mark.parametrize(
    "text", ["2024-03-01 06:00", "20240301T060000", "2024-03-01T07:00+01:00"]
)
def test_timestamps_are_parsed_as_utc(text):
    assert parse_stamp(text) == datetime(2024, 3, 1, 6)


def test_identifiers_and_literals_round_trip_through_sql(spark):
    column_name = "a `b`.c"
    text = "it's \\N; --"
    timestamp = datetime(2019, 10, 6, 2, 15, 0, 7)
    statement = f"SELECT {string_literal(text)} AS {quoted(column_name)}, {stamp_literal(timestamp)} AS at"
    assert spark.sql(statement).first().asDict() == {column_name: text, "at": timestamp}
