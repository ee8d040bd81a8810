"""Deduplication of redelivered rows to the latest or earliest row per key.

Both functions aggregate each column separately, so duplicates of a hot key are combined before the
shuffle and unused columns are pruned. Rows with the same key and timestamp must be identical.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapstrata.functions.sql_text import quoted


def latest_rows(
    df: DataFrame, key_cols: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return the latest row for each key, preserving its null values."""
    return _pick_row_per_key(df, key_cols, timestamp_col, "max")


def earliest_rows(
    df: DataFrame, key_cols: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Return the earliest row for each key, preserving its null values."""
    return _pick_row_per_key(df, key_cols, timestamp_col, "min")


def _pick_row_per_key(
    df: DataFrame, key_cols: Sequence[str], timestamp_col: str, agg_func: str
) -> DataFrame:
    value_cols = [
        quoted(name) for name in df.columns if name not in (*key_cols, timestamp_col)
    ]
    agg_exprs = [
        f"{agg_func}_by({col}, {timestamp_col}) AS {col}" for col in value_cols
    ]
    agg_exprs.append(f"{agg_func}({timestamp_col}) AS {timestamp_col}")
    return df.groupBy(*map(quoted, key_cols)).agg(*map(expr, agg_exprs))
