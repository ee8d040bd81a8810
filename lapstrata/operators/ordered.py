"""Running aggregates and ranks within groups that may be too large for one task.

A plain window sends a whole group to one task. Here each group is split into ordered slices. Each
slice is its own window partition, and only one summary row per slice goes through the group-level
window. Values, conditions and slices are passed as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from lapstrata.functions.sql_text import column_list
from lapstrata.operators.joins import lookup_join

# An ID with at least this many rows is hot. If there are too many hot IDs to list in a predicate,
# all IDs are treated as hot.
CROWDED_ROWS = 100_000
MAX_CROWDED_IDS = 1_000
POSITIONS_PER_SLICE = 4_096

# SQL that combines an aggregate within a slice with the one over earlier slices. Either can be null.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def hot_id_condition(rows: DataFrame, id_expr: str) -> str | None:
    """Return a predicate matching rows with a hot ID, or None if there are none.

    The predicate only affects how work is distributed, never the results. ``id_expr`` can be any
    integer SQL expression.
    """
    ids = rows.selectExpr(f"{id_expr} AS id")
    hot_id_counts = (
        ids.groupBy("id").count().dropna().filter(f"count >= {CROWDED_ROWS}")
    )
    hot_ids = hot_id_counts.orderBy(desc("count")).take(MAX_CROWDED_IDS + 1)
    if len(hot_ids) > MAX_CROWDED_IDS:
        return "true"
    return (
        f"{id_expr} IN ({', '.join(str(row.id) for row in hot_ids)})"
        if hot_ids
        else None
    )


def with_preceding_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    slice_by: str | None,
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Each aggregate is ("sum", "min" or "max", value). With no preceding rows, a sum is 0 and the
    others are null. ``group_cols`` must be non-null, and ``order_cols`` must leave no ties.

    ``slice_by`` must be non-decreasing in the sort order. It may be null for a whole group that is
    known to be small. Pass None if all groups are small; otherwise ``rows`` is computed twice.
    """
    if slice_by is None:
        partition_cols = group_cols
        with_offsets = rows.selectExpr("*", *(f"NULL AS {name}" for name in aggregates))
    else:
        partition_cols = [*group_cols, "_slice"]
        sliced_df = rows.selectExpr("*", f"{slice_by} AS _slice")
        offset_exprs = (
            expr(
                f"{agg_func}({agg_func}({value})) {_preceding_window_sql(group_cols, ['_slice'])} AS {name}"
            )
            for name, (agg_func, value) in aggregates.items()
        )
        slice_offsets = (
            sliced_df.filter("_slice IS NOT NULL")
            .groupBy(*partition_cols)
            .agg(*offset_exprs)
        )
        with_offsets = sliced_df.join(slice_offsets, partition_cols, "left")
    slice_window = _preceding_window_sql(partition_cols, order_cols)
    agg_exprs = (
        _COMBINE_TEMPLATES[agg_func].format(f"{agg_func}({value}) {slice_window}", name)
        + f" AS {name}"
        for name, (agg_func, value) in aggregates.items()
    )
    return with_offsets.selectExpr(*rows.columns, *agg_exprs)


def with_following_sum(
    rows: DataFrame,
    group_col: str,
    position: str,
    value: str,
    name: str,
    crowded: str | None,
) -> DataFrame:
    """Add the sum of ``value`` over the rows of the group with a strictly greater ``position``.

    This avoids a pairwise self-join. ``crowded`` is a predicate from ``hot_id_condition``; matching
    groups are pre-aggregated by position, so tied positions don't cause skew either.
    """
    window_spec = f"PARTITION BY {group_col} ORDER BY {position} DESC"
    frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    sum_sql = f"coalesce(sum({value}) OVER ({window_spec} {frame}), 0) AS {name}"
    if crowded is None:
        return rows.selectExpr("*", sum_sql)

    key_cols = [group_col, "_from_last"]
    large_df = rows.filter(crowded).selectExpr("*", f"-({position}) AS _from_last")
    position_totals = large_df.groupBy(*key_cols).agg(expr(f"sum({value}) AS _total"))
    slice_by = f"_from_last DIV {POSITIONS_PER_SLICE}"
    aggregates = {name: ("sum", "_total")}
    running_totals = with_preceding_aggregates(
        position_totals, [group_col], ["_from_last"], slice_by, **aggregates
    )
    small_df = rows.filter(f"NOT ({crowded})").selectExpr("*", sum_sql)
    return small_df.unionByName(
        lookup_join(large_df, running_totals, key_cols).select(*small_df.columns)
    )


def with_standing(
    rows: DataFrame, group_cols: Sequence[str], scores: Sequence[str]
) -> DataFrame:
    """Add ``standing``, the row's ``rank()`` within its group by ``scores`` in descending order.

    The window runs over each group's distinct scores, so it stays small however many rows tie.
    """
    key_cols = [*group_cols, *scores]
    order_by = ", ".join(f"{score} DESC" for score in scores)
    running_count = f"sum(count(*)) OVER (PARTITION BY {column_list(group_cols)} ORDER BY {order_by})"
    standings = rows.groupBy(*key_cols).agg(
        expr(f"1 + {running_count} - count(*) AS standing")
    )
    return lookup_join(rows, standings, key_cols)


def _preceding_window_sql(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"OVER (PARTITION BY {column_list(partition_cols)} ORDER BY {column_list(order_cols)} {frame})"
