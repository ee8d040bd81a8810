"""Audits of raw rows, including duplicates and superseded rows, run before or alongside loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    dense_rank,
    expr,
    lead,
    lit,
    row_number,
)

from lapstrata.frames import create_report_df, union_all
from lapstrata.functions.csv_cells import has_value
from lapstrata.functions.sql_text import (
    all_not_null,
    column_list,
    quoted,
    string_literal,
)
from lapstrata.functions.stamps import DELIVERED_AT
from lapstrata.functions.values import MISSING_MARKER
from lapstrata.operators import ordered
from lapstrata.operators.joins import lookup_join
from lapstrata.operators.merge import repeated_keys

# Maps each foreign key column to its parent table and the child tables that reference it.
FOREIGN_KEYS = {
    "race_id": (
        "races",
        ("results", "sprint_results", "qualifying", "lap_times", "pit_stops"),
    ),
    "driver_id": (
        "drivers",
        ("results", "sprint_results", "qualifying", "lap_times", "pit_stops"),
    ),
    "constructor_id": ("constructors", ("results", "sprint_results", "qualifying")),
    "status_id": ("statuses", ("results", "sprint_results")),
    "circuit_id": ("circuits", ("races",)),
}
# The average hash bucket is smaller than the average shuffle partition by this factor.
_BUCKETS_PER_TASK = 4


def audit_batches(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count rows, duplicates, null keys, and distinct, conflicting and new keys per delivery.

    Rows are shuffled once, by key. Only skewed keys need extra stages to redistribute their rows.
    """
    if skew_predicate := _build_skew_predicate(rows, key):
        non_skewed_df = rows.filter(f"NOT ({skew_predicate})")
        count_dfs = [
            _count_by_sorting(non_skewed_df, key),
            _count_skewed_keys(rows.filter(skew_predicate), key),
        ]
    else:
        count_dfs = [_count_by_sorting(rows, key)]
    first_seen = F.min(DELIVERED_AT).over(Window.partitionBy(*map(quoted, key)))
    key_counts_df = union_all(
        df.withColumn("_first_seen", first_seen) for df in count_dfs
    )
    key_not_null = all_not_null(key)
    return key_counts_df.groupBy(DELIVERED_AT).agg(
        expr("sum(_copies) AS row_count"),
        expr("sum(_copies - _variants) AS repeated_rows"),
        expr(f"sum(if({key_not_null}, 0, _copies)) AS null_key_rows"),
        expr(f"count_if({key_not_null}) AS distinct_keys"),
        expr(f"count_if({key_not_null} AND _variants > 1) AS conflicting_keys"),
        expr(f"count_if({key_not_null} AND {DELIVERED_AT} = _first_seen) AS new_keys"),
    )


def find_ambiguous_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Find duplicate keys a strict merge would reject, flagging those seen in earlier deliveries."""
    first_seen_df = rows.groupBy(*key).agg(F.min(DELIVERED_AT).alias("first_seen"))
    duplicates_df = repeated_keys(rows, key, DELIVERED_AT)
    return duplicates_df.join(first_seen_df, list(key)).selectExpr(
        *duplicates_df.columns, f"first_seen < {DELIVERED_AT} AS matches_existing"
    )


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return null, missing-marker, empty and distinct counts and max string length per column."""
    string_flags = [(name, dtype == "string") for name, dtype in rows.dtypes]
    columns_df = create_report_df(
        rows.sparkSession, string_flags, "column_name string, is_text boolean"
    )
    stack_args = ", ".join(
        f"{string_literal(name)}, CAST({quoted(name)} AS string)"
        for name in rows.columns
    )
    is_populated = has_value("value")
    count_exprs = {
        "row_count": "sum(count)",
        "null_count": "sum(if(value IS NULL, count, 0))",
        "marker_count": f"sum(if(value = {string_literal(MISSING_MARKER)}, count, 0))",
        "empty_count": "sum(if(value = '', count, 0))",
        "distinct_values": f"count_if({is_populated})",
    }
    profiles_df = (
        rows.selectExpr(
            f"stack({len(string_flags)}, {stack_args}) AS (column_name, value)"
        )
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            expr(f"max(if({is_populated}, length(value), NULL)) AS longest"),
            *(
                expr(f"{aggregate} AS {name}")
                for name, aggregate in count_exprs.items()
            ),
        )
    )
    return (
        columns_df.join(profiles_df, "column_name", "left")
        .fillna(0, list(count_exprs))
        .selectExpr(
            "column_name", *count_exprs, "if(is_text, longest, NULL) AS max_length"
        )
    )


def find_missing_keys(rows: DataFrame, key_column: str) -> DataFrame:
    """Find keys absent from the latest full export, with last-seen time and deliveries missed."""
    return (
        rows.groupBy(col(key_column).alias("key_value"))
        .agg(F.max(DELIVERED_AT).alias("last_delivered_at"))
        .withColumn("deliveries", collect_delivery_timestamps(rows))
        .selectExpr(
            "key_value",
            "last_delivered_at",
            "size(filter(deliveries, stamp -> stamp > last_delivered_at)) AS deliveries_missed",
        )
        .filter("deliveries_missed > 0")
    )


def count_orphans(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, tuple[str, Sequence[str]]] = FOREIGN_KEYS,
) -> DataFrame:
    """For each foreign key, count rows whose ID is null, orphaned, or arrived before its parent.

    Each table is scanned once, and IDs are pre-aggregated before the lookup join.
    """
    checks = [
        (child, column)
        for column, (_, children) in foreign_keys.items()
        for child in children
    ]

    def unpivot_foreign_keys(child: str) -> DataFrame:
        stack_args = [
            f"'{column}', {column}" for table, column in checks if table == child
        ]
        return tables[child].selectExpr(
            f"'{child}' AS table_name",
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (column_name, id)",
            DELIVERED_AT,
        )

    child_ids_df = union_all(map(unpivot_foreign_keys, dict(checks)))
    parent_ids_df = union_all(
        tables[parent].selectExpr(
            f"'{column}' AS column_name", f"{column} AS id", DELIVERED_AT
        )
        for column, (parent, _) in foreign_keys.items()
    )
    first_seen_df = parent_ids_df.groupBy("column_name", "id").agg(
        F.min(DELIVERED_AT).alias("known_since")
    )
    is_orphan = "id IS NOT NULL AND known_since IS NULL"
    counts_df = (
        lookup_join(
            child_ids_df.groupBy(*child_ids_df.columns).count(),
            first_seen_df,
            ["column_name", "id"],
            "left",
        )
        .groupBy("table_name", "column_name")
        .agg(
            expr("sum(count) AS checked_rows"),
            expr("sum(if(id IS NULL, count, 0)) AS null_rows"),
            expr(f"sum(if({is_orphan}, count, 0)) AS orphan_rows"),
            expr(f"count(DISTINCT if({is_orphan}, id, NULL)) AS orphan_ids"),
            expr(f"sum(if(known_since > {DELIVERED_AT}, count, 0)) AS early_rows"),
        )
    )
    checks_df = create_report_df(
        child_ids_df.sparkSession, checks, "table_name string, column_name string"
    )
    return checks_df.join(counts_df, checks_df.columns, "left").fillna(0)


def collect_delivery_timestamps(rows: DataFrame) -> Column:
    """Return a scalar subquery that collects the distinct delivery timestamps into an array."""
    return rows.select(DELIVERED_AT).distinct().agg(collect_list(DELIVERED_AT)).scalar()


def _build_skew_predicate(rows: DataFrame, key: Sequence[str]) -> str | None:
    """Build a predicate matching every key large enough to fill a partition, or None if no skew.

    Reads only the key columns, including nulls, and counts rows in a few hash buckets per task.
    The predicate only affects how work is distributed; results don't depend on the keys it matches.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_expr = (
        f"pmod(xxhash64({column_list(key)}), {_BUCKETS_PER_TASK * num_partitions})"
    )
    bucket_sizes = dict(rows.groupBy(expr(bucket_expr)).count().collect())
    threshold = max(ordered.CROWDED_ROWS, sum(bucket_sizes.values()) / num_partitions)
    skewed_buckets = ", ".join(
        str(bucket)
        for bucket, size in sorted(bucket_sizes.items())
        if size >= threshold
    )
    return f"{bucket_expr} IN ({skewed_buckets})" if skewed_buckets else None


def _count_by_sorting(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count total rows (``_copies``) and distinct rows (``_variants``) per key and delivery.

    Sorting makes duplicates adjacent, so the last row's row number and dense rank give both counts.
    """
    group_columns = [*key, DELIVERED_AT]
    sort_columns = [name for name in rows.columns if name not in group_columns] or [
        DELIVERED_AT
    ]
    window = Window.partitionBy(*map(quoted, group_columns)).orderBy(
        *map(quoted, sort_columns)
    )
    ranked_df = rows.repartition(*map(quoted, key)).select(
        *map(quoted, group_columns),
        row_number().over(window).alias("_copies"),
        dense_rank().over(window).alias("_variants"),
        lead(lit(False), default=True).over(window).alias("_last"),
    )
    return ranked_df.filter("_last").drop("_last")


def _count_skewed_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count total and distinct rows for skewed keys, aggregating in two stages to spread load."""
    return (
        rows.groupBy(*map(quoted, rows.columns))
        .agg(count("*").alias("_copies"))
        .groupBy(*map(quoted, key), DELIVERED_AT)
        .agg(F.sum("_copies").alias("_copies"), count("*").alias("_variants"))
    )
