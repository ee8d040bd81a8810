"""Inversion counts between two orderings of a group, computed without a pairwise self-join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lapstrata.frames import Scratch
from lapstrata.functions.sql_text import column_list
from lapstrata.operators.joins import lookup_join

# Small groups use a bitmask with one bit per row, which must fit in a positive bigint.
MAX_SMALL_GROUP_ROWS = 63

_DIGIT_BITS = 5
_BRANCHING_FACTOR = 1 << _DIGIT_BITS


def with_inversion_counts(
    df: DataFrame, group_cols: Sequence[str], before_col: str, after_col: str
) -> DataFrame:
    """Add how many rows in its group each row overtook (``gained``) or fell behind (``lost``).

    ``before_col`` and ``after_col`` are non-null int positions, where lower is ahead. Ties are not
    inversions. An input row may appear zero or more times in the result, so sum the two counts.
    """
    checkpoints = Scratch(df.sparkSession, "order-changes")
    df = checkpoints.keep(df)
    group_sizes = df.groupBy(*group_cols).count()
    large_groups, metrics = checkpoints.keep_counted(
        group_sizes.filter(f"count > {MAX_SMALL_GROUP_ROWS}")
    )
    if not metrics["rows"]:
        return _count_small_group_inversions(df, group_cols, before_col, after_col)
    small_df = _count_small_group_inversions(
        lookup_join(df, large_groups, group_cols, "left_anti"),
        group_cols,
        before_col,
        after_col,
    )
    large_df = _count_large_group_inversions(
        lookup_join(df, large_groups, group_cols, "left_semi"),
        group_cols,
        before_col,
        after_col,
    )
    return small_df.unionByName(large_df)


def _count_small_group_inversions(
    df: DataFrame, group_cols: Sequence[str], before_col: str, after_col: str
) -> DataFrame:
    """Count inversions in groups of at most ``MAX_SMALL_GROUP_ROWS`` rows, with one shuffle.

    Each row is assigned the bit at its new rank. A running sum in the old order gives a bitmask of
    the rows that were ahead of it, and the set bits above its own are the rows it overtook.
    """
    partition_clause = f"PARTITION BY {column_list(group_cols)}"
    new_rank = (
        f"row_number() OVER ({partition_clause} ORDER BY {after_col}, {before_col}) - 1"
    )
    preceding_mask = f"""
        sum(shiftleft(1L, _rank)) OVER (
            {partition_clause} ORDER BY {before_col}, _rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    """
    return (
        df.selectExpr("*", f"{new_rank} AS _rank")
        .selectExpr("*", f"coalesce({preceding_mask}, 0) AS _ahead")
        .selectExpr(
            "*", "CAST(bit_count(shiftright(_ahead, _rank)) AS bigint) AS gained"
        )
        .selectExpr(
            "* EXCEPT (_rank, _ahead)", "_rank - bit_count(_ahead) + gained AS lost"
        )
        .filter("gained + lost > 0")
    )


def _count_large_group_inversions(
    df: DataFrame, group_cols: Sequence[str], before_col: str, after_col: str
) -> DataFrame:
    """Count inversions in groups of any size, distributing each group across tasks.

    Each position is encoded as a path in a trie with bounded fan-out: small positions are leaves
    of the root, and larger ones descend one level per digit. Two positions are ordered by the
    branches where their paths diverge. Each pair of rows is therefore compared in exactly one
    small grid, identified by the nodes where their old and new paths diverge, and each grid needs
    only a row count per cell.
    """
    grid_cols = [*group_cols, "old_node", "new_node"]
    cell_cols = [*grid_cols, "old", "new"]
    exploded_df = df.selectExpr(
        "*", f"inline({_path(before_col)}) AS (old_node, old)"
    ).selectExpr("*", f"inline({_path(after_col)}) AS (new_node, new)")

    def sum_counts_sql(condition: str) -> str:
        return f"aggregate(cells, 0L, (total, other) -> total + if({condition}, other.count, 0))"

    inversions_sql = f"""
        transform(cells, own -> struct(
            own.old, own.new,
            {sum_counts_sql("other.old < own.old AND other.new > own.new")} AS gained,
            {sum_counts_sql("other.old > own.old AND other.new < own.new")} AS lost))
    """
    cell_inversions = (
        exploded_df.groupBy(*cell_cols)
        .count()
        .groupBy(*grid_cols)
        .agg(expr("collect_list(struct(old, new, count)) AS cells"))
        .filter("size(cells) > 1")
        .selectExpr(*grid_cols, f"inline({inversions_sql})")
        .filter("gained + lost > 0")
    )
    return lookup_join(exploded_df, cell_inversions, cell_cols).select(
        *df.columns, "gained", "lost"
    )


def _path(position: str) -> str:
    """Build SQL for a position's (node, branch) steps in the trie.

    At the root, large positions branch by sign and digit count.
    """
    magnitude = f"abs(CAST({position} AS bigint))"
    num_digits = f"length(conv({magnitude}, 10, {_BRANCHING_FACTOR}))"
    prefix = f"shiftright(CAST({position} AS bigint), {_DIGIT_BITS} * (place + 1))"
    # A node ID packs the prefix with three bits each for the digit count and the digit index.
    inner_node = f"{prefix} * 64 + {num_digits} * 8 + place"
    digit = f"shiftright({position}, {_DIGIT_BITS} * place) & {_BRANCHING_FACTOR - 1}"
    root_branch = f"if({position} < 0, -1, 1) * ({_BRANCHING_FACTOR} + {num_digits})"

    def step_sql(node: str, branch: str) -> str:
        return f"named_struct('node', {node}, 'branch', {branch})"

    return f"""
        if({magnitude} < {_BRANCHING_FACTOR},
           array({step_sql("0L", position)}),
           array_append(transform(sequence(0, {num_digits} - 1), place -> {step_sql(inner_node, digit)}),
                        {step_sql("0L", root_branch)}))
    """
