"""Join helpers that handle data skew from hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lapstrata.functions.sql_text import quoted, string_literal

PAIR_BLOCK_ROWS = 512
MAX_FILTER_VALUES = 256


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with unique keys, keeping the plan eligible for AQE skew handling.

    Spark broadcasts the lookup table if it is small enough. Otherwise adaptive query execution
    splits skewed partitions, but only if no other operator shares the join's partitioning. With
    an adjacent aggregate or window on the same key, a hot key would end up in a single task.
    """
    joined_df = df.join(_forget_partitioning(lookup_df, on), list(on), how)
    return _forget_partitioning(joined_df, on)


def build_key_filter(df: DataFrame, key_cols: Sequence[str]) -> str:
    """Build a predicate on the leading key columns that keeps every row that could join to ``df``.

    It can be pushed down to a scan to prune the large side of a join. It covers at most two
    columns, stopping at the first with too many distinct values or an unsupported type.
    """
    dtypes, conditions = dict(df.dtypes), ["true"]
    for name in key_cols[:2]:
        if dtypes[name] not in ("int", "bigint", "string", "date"):
            break
        distinct_rows = (
            df.select(quoted(name)).dropna().distinct().take(MAX_FILTER_VALUES + 1)
        )
        values = [str(value) for (value,) in distinct_rows]
        # Invalid UTF-8 is collected with replacement characters and wouldn't match the original.
        if len(values) > MAX_FILTER_VALUES or any(
            "\ufffd" in value for value in values
        ):
            break
        # Use OR because Parquet pushdown reduces a long IN list to a single min/max range.
        equalities = (
            f"{quoted(name)} = {dtypes[name]}({string_literal(value)})"
            for value in values
        )
        conditions.append(f"({' OR '.join(equalities) or 'false'})")
    return " AND ".join(conditions)


def member_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    block_rows: int = PAIR_BLOCK_ROWS,
) -> DataFrame:
    """Return all row pairs per group as structs ``a`` and ``b``, with the smaller member in ``a``.

    Use this only for reports that need one row per pair. The self-join is salted: large groups are
    hashed into blocks of about ``block_rows`` rows, and each pair of blocks gets its own join key,
    which spreads the work across tasks.
    """
    value_struct = struct(*(name for name in df.columns if name not in group_cols))
    block_counts = df.groupBy(*group_cols).agg(
        ceil(count("*") / block_rows).alias("blocks")
    )
    sized_df = lookup_join(df, block_counts, group_cols)
    block_id = pmod(xxhash64(member_col), col("blocks"))
    all_block_ids = explode(sequence(lit(0), col("blocks") - 1))
    left = sized_df.select(
        *group_cols,
        value_struct.alias("a"),
        block_id.alias("i"),
        all_block_ids.alias("j"),
    )
    right = sized_df.select(
        *group_cols,
        value_struct.alias("b"),
        all_block_ids.alias("i"),
        block_id.alias("j"),
    )
    return (
        left.join(right.hint("merge"), [*group_cols, "i", "j"])
        .filter(col("a")[member_col] < col("b")[member_col])
        .select("a", "b")
    )


def _forget_partitioning(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Wrap the key columns in an identity expression that hides their partitioning from Spark."""
    identity_exprs = {
        name: expr(f"greatest({quoted(name)}, {quoted(name)})") for name in key_cols
    }
    return df.withColumns(identity_exprs)
