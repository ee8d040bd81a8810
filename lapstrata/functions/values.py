"""Parse exported strings into typed values. Invalid input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    replace,
    substr,
    substring_index,
    trim,
    when,
)

# Null marker used in the source exports.
MISSING_MARKER = "\\N"

_WHOLE_NUMBER_PATTERN = r"\A *[0-9]+ *\z"
_DURATION_PATTERN = r"\A[0-9]{1,3}(:[0-9]{2}){0,2}\.[0-9]{3}\z"


def whole_number(text: Column) -> Column:
    """Parse ASCII digits as an int, allowing leading zeros and surrounding spaces."""
    return when(text.rlike(_WHOLE_NUMBER_PATTERN), text.try_cast("int"))


def duration_ms(text: Column) -> Column:
    """Parse ``s.fff``, ``m:ss.fff`` or ``h:mm:ss.fff`` into milliseconds."""
    padded = concat(lit("0:0:"), replace(text, lit(".")))
    ms, minutes, hours = (
        substring_index(substring_index(padded, ":", -index), ":", 1).cast("bigint")
        for index in (1, 2, 3)
    )
    return when(text.rlike(_DURATION_PATTERN), ms + 60_000 * (minutes + 60 * hours))


def gap_ms(text: Column) -> Column:
    """Parse a ``+duration`` gap into milliseconds. The winner's unprefixed time returns 0."""
    gap = duration_ms(substr(text, lit(2)))
    return when(text.startswith("+"), gap).when(text.rlike(_DURATION_PATTERN), 0)


def folded_label(text: Column) -> Column:
    """Trim and lowercase a label; null if the result is empty or the null marker."""
    normalized = lower(trim(text))
    return when(~normalized.isin("", MISSING_MARKER.lower()), normalized)


def driver_name() -> Column:
    """Concatenate the unmodified forename and surname with a space; null if either is null."""
    return concat("forename", lit(" "), "surname").alias("driver_name")


def with_numeric_place(df: DataFrame) -> DataFrame:
    """Cast a string ``place`` column to int. Other types are left as is for predicate pushdown."""
    if dict(df.dtypes).get("place") != "string":
        return df
    return df.withColumn("place", whole_number(col("place")))
