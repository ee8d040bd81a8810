"""DataFrame logic for merges: deduplicate timestamped source rows and match them to target keys.

Keys match with plain ``=``, so a row with a null key column never matches and is always inserted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from lapstrata.functions.sql_text import all_not_null, column_list, quoted
from lapstrata.functions.stamps import INGESTED_AT
from lapstrata.operators import ordered

ACTION_COLUMN = "_action"

DedupStrategy = Literal["each", "latest", "earliest"]
WhenMatched = Literal["replace", "replace_older", "keep"]

# The action for a source row whose key already exists.
_MATCHED_ACTIONS: dict[WhenMatched, str] = {
    "replace": "'update'",
    "replace_older": f"if({INGESTED_AT} <= _stored, NULL, 'update')",
    "keep": "NULL",
}
_FIXED_WIDTH_TYPES = (
    NumericType,
    BooleanType,
    DateType,
    TimestampType,
    TimestampNTZType,
)
# Rows are counted per key hash slot. An average slot is below the hot key threshold by this factor.
_SLOT_HEADROOM = 4


@dataclass(frozen=True)
class MergeSource:
    """Deduplicated source rows for a merge.

    ``keyed`` has at most one row per key and batch, with two flags: ``_conflict`` if the batch had
    conflicting rows for the key, and ``_first`` on the first row to apply for the key.
    ``keyless`` has the rows with a null key column. They bypass the join to avoid skewing it.
    """

    keyed: DataFrame
    keyless: DataFrame | None = None

    @classmethod
    def of_unique(cls, df: DataFrame) -> MergeSource:
        """Create a source from rows whose keys are known to be unique."""
        return cls(df.selectExpr("*", "false AS _conflict", "true AS _first"))

    def bucketed(self, key_cols: Sequence[str], buckets: int | None) -> MergeSource:
        """Repartition by bucket, if ``buckets`` is set, to limit the number of files per bucket."""
        null_key_df = self.keyless
        if buckets and null_key_df is not None:
            # Many rows can share a key containing nulls. Rebalancing splits their skewed bucket.
            bucketed_df = null_key_df.selectExpr(
                "*", f"pmod(hash({column_list(key_cols)}), {buckets}) AS _bucket"
            )
            null_key_df = bucketed_df.hint("rebalance", "_bucket").drop("_bucket")
        return MergeSource(
            repartition_by_key(self.keyed, key_cols, buckets), null_key_df
        )

    def actions(
        self, target_df: DataFrame, key_cols: Sequence[str], when_matched: WhenMatched
    ) -> DataFrame:
        """Add ``ACTION_COLUMN`` to each row: "insert", "update", "conflict", or null for no change.

        "replace_older" updates a target row only if the source row is from a later batch.
        """
        match_marker = INGESTED_AT if when_matched == "replace_older" else "true"
        target_keys = target_df.selectExpr(
            *map(quoted, key_cols), f"{match_marker} AS _stored"
        )
        action_sql = f"""
            CASE WHEN _conflict THEN 'conflict'
                 WHEN _first AND _stored IS NULL THEN 'insert'
                 ELSE {_MATCHED_ACTIONS[when_matched]}
            END AS {ACTION_COLUMN}
        """
        actions_df = self.keyed.join(target_keys, list(key_cols), "left").selectExpr(
            "* EXCEPT (_conflict, _first, _stored)", action_sql
        )
        if self.keyless is None:
            return actions_df
        return actions_df.unionByName(
            self.keyless.selectExpr("*", f"'insert' AS {ACTION_COLUMN}")
        )


def repartition_by_key(
    df: DataFrame, key_cols: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Hash-partition by key to align with ``num_partitions`` buckets; a no-op if it isn't set."""
    return (
        df.repartition(num_partitions, *map(quoted, key_cols)) if num_partitions else df
    )


def hot_key_condition(
    df: DataFrame, key_cols: Sequence[str], row_count: int
) -> str | None:
    """Return a predicate matching all hot keys, with few false positives, or None if none are hot.

    This reads only the key columns and shuffles one count per hash slot and task, not the keys.
    """
    if row_count < ordered.CROWDED_ROWS:
        return None
    num_slots = _SLOT_HEADROOM * row_count // ordered.CROWDED_ROWS
    slot_sql = f"pmod(xxhash64({column_list(key_cols)}), {num_slots})"
    return ordered.hot_id_condition(df.filter(all_not_null(key_cols)), slot_sql)


def prepare_merge_source(
    df: DataFrame,
    key_cols: Sequence[str],
    strategy: DedupStrategy | None = None,
    num_partitions: int | None = None,
    hot_key_filter: str | None = "true",
) -> MergeSource:
    """Deduplicate timestamped rows and flag conflicts ahead of a merge.

    Exact duplicates within a batch count once. If a key has conflicting rows in a batch, none of
    them is applied. Multi-batch input requires ``strategy``, which sets whether a key takes the row
    from "each" batch in order, or only its "latest" or "earliest" row.

    This takes one shuffle by key, which a join with the same ``num_partitions`` can reuse. Only
    keys matching ``hot_key_filter`` (see ``hot_key_condition``) are pre-aggregated in an extra
    shuffle.
    """
    key_not_null = all_not_null(key_cols)
    null_key_df = df.filter(f"NOT {key_not_null}").distinct()
    keyed_df = df.filter(key_not_null)
    group_cols = key_cols if strategy is None else [*key_cols, INGESTED_AT]
    if hot_key_filter:
        preaggregated_df = _min_max_rows(keyed_df.filter(hot_key_filter), group_cols)
        keyed_df = keyed_df.filter(f"NOT ({hot_key_filter})").union(preaggregated_df)
    quoted_keys = list(map(quoted, key_cols))
    partitioned_df = (
        keyed_df.repartition(num_partitions, *quoted_keys)
        if num_partitions
        else keyed_df.repartition(*quoted_keys)
    )
    deduped_df = _deduplicate_with_conflict_flag(partitioned_df, group_cols)
    if strategy is None:
        return MergeSource(deduped_df.selectExpr("*", "true AS _first"), null_key_df)

    # This window sees at most one row per key and batch. It has no ORDER BY, so rows already
    # sorted for deduplication aren't sorted and spilled again.
    agg_func, conflict_order = (
        ("max", "NOT _conflict") if strategy == "latest" else ("min", "_conflict")
    )
    priority = f"struct({conflict_order}, {INGESTED_AT})"
    is_first_sql = f"{priority} = {agg_func}({priority}) OVER (PARTITION BY {column_list(key_cols)}) AS _first"
    keyed_df = deduped_df.selectExpr("*", is_first_sql)
    return MergeSource(
        keyed_df if strategy == "each" else keyed_df.filter("_first OR _conflict"),
        null_key_df,
    )


def repeated_keys(
    df: DataFrame, key_cols: Sequence[str], timestamp_col: str = INGESTED_AT
) -> DataFrame:
    """Return non-null keys duplicated within a batch, with their total and distinct row counts."""
    return (
        df.filter(all_not_null(key_cols))
        .groupBy(*map(quoted, df.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(timestamp_col, *map(quoted, key_cols))
        .agg(F.sum("_copies").alias("source_rows"), count("*").alias("distinct_rows"))
        .filter("source_rows > 1")
    )


def _min_max_rows(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the min and max row of each group, which differ if the group has conflicting rows.

    Partial aggregation reduces a hot group to one row per task before the shuffle.
    """
    row_struct = f"struct({column_list(df.columns)})"
    min_max_df = df.groupBy(*map(quoted, group_cols)).agg(
        expr(f"array(min({row_struct}), max({row_struct})) AS _ends")
    )
    return min_max_df.selectExpr("inline(_ends)")


def _deduplicate_with_conflict_flag(
    df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return one row per group, with ``_conflict`` set if the group's rows differ.

    Conflicts are detected by comparing the min and max values.
    """
    value_fields = [field for field in df.schema if field.name not in group_cols]
    value_cols = [quoted(field.name) for field in value_fields]
    if all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields):
        # Spark hash-aggregates fixed-width types, but needs a sort for strings and structs.
        row_struct = (
            f"struct({', '.join(f'min({col}) AS {col}' for col in value_cols)})"
        )
        checks = [
            f"min({col}) <=> max({col}) AND count({col}) IN (0, count(*))"
            for col in value_cols
        ]
    else:
        value_struct = f"struct({', '.join(value_cols)})"
        row_struct = f"min({value_struct})"
        checks = [f"min({value_struct}) = max({value_struct})"]
    all_equal = " AND ".join(checks) or "true"
    return (
        df.groupBy(*map(quoted, group_cols))
        .agg(expr(f"{row_struct} AS _row"), expr(f"NOT ({all_equal}) AS _conflict"))
        .selectExpr(*map(quoted, group_cols), "_row.*", "_conflict")
    )
