"""Snapshot diffs and SCD Type 2 change history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lead, row_number, struct

from lapstrata.functions.sql_text import (
    all_not_null,
    column_list,
    quoted,
    string_literal,
)


def diff(
    before_df: DataFrame,
    after_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the ``keyed_diff`` of two snapshots whose key columns may contain nulls.

    A row with a null key column can't be matched by key, so it counts as unchanged only if the
    other snapshot has an identical row.
    """
    columns = list(map(quoted, [*key_cols, *compare_cols]))
    key_not_null = all_not_null(key_cols)

    def drop_unchanged_null_key_rows(df: DataFrame, other_df: DataFrame) -> DataFrame:
        df = df.select(*columns)
        other_df = other_df.select(*columns)
        null_key_df = df.filter(f"NOT {key_not_null}").exceptAll(
            other_df.filter(f"NOT {key_not_null}")
        )
        return df.filter(key_not_null).union(null_key_df)

    return keyed_diff(
        drop_unchanged_null_key_rows(before_df, after_df),
        drop_unchanged_null_key_rows(after_df, before_df),
        key_cols,
        compare_cols,
    )


def keyed_diff(
    before_df: DataFrame,
    after_df: DataFrame,
    key_cols: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return one row per key that was inserted, updated or deleted between two snapshots.

    The result has the key, ``change_type``, ``before`` and ``after`` structs of the compared
    columns and, for updates, ``changed_columns``. Values are compared with null-safe equality.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            *map(quoted, key_cols), f"struct({column_list(compare_cols)}) AS {alias}"
        )

    changed_cols_sql = ", ".join(
        f"if(before.{quoted(name)} <=> after.{quoted(name)}, NULL, {string_literal(name)})"
        for name in compare_cols
    )
    change_type = "if(before IS NULL, 'insert', if(after IS NULL, 'delete', 'update'))"
    return (
        pack_values(before_df, "before")
        .join(pack_values(after_df, "after"), list(key_cols), "full")
        .filter("before IS DISTINCT FROM after")
        .withColumn("change_type", expr(change_type))
        .selectExpr(
            "*",
            f"if(change_type = 'update', concat_ws(',', {changed_cols_sql}), NULL) AS changed_columns",
        )
    )


def build_scd2_history(
    df: DataFrame, key_cols: Sequence[str], timestamp_col: str
) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and period of unchanged values.

    ``period_no`` numbers each key's periods from 1. ``valid_from`` is inclusive; ``valid_to`` is
    exclusive, and null for the current period.
    """
    value_cols = [
        quoted(name) for name in df.columns if name not in (*key_cols, timestamp_col)
    ]
    value_struct = struct(*value_cols)
    # After deduplication, a key has at most one row per batch.
    key_window = Window.partitionBy(*key_cols).orderBy(timestamp_col)
    return (
        df.distinct()
        .withColumn(
            "_opens", ~value_struct.eqNullSafe(lag(value_struct).over(key_window))
        )
        .filter("_opens")
        .select(
            *key_cols,
            row_number().over(key_window).alias("period_no"),
            *value_cols,
            col(timestamp_col).alias("valid_from"),
            lead(timestamp_col).over(key_window).alias("valid_to"),
        )
    )
