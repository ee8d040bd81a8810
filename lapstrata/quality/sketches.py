"""Fixed-size cardinality and frequency sketches for planning merges without shuffling keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, hll_sketch_estimate, hll_union_agg

from lapstrata.functions.sql_text import column_list, quoted, string_literal
from lapstrata.functions.stamps import DELIVERED_AT, INGESTED_AT
from lapstrata.sources.feeds import Feed
from lapstrata.tables.lake import Lake
from lapstrata.tables.table import Table
from lapstrata.tables.writes import append

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# Keeps the error in top-k frequency estimates below 0.1% of the total row count.
TRACKED_VALUES = 4_096


def summarise_deliveries(lake: Lake, feed: Feed) -> Table:
    """Store a row count and HLL sketches of keys and drivers for each unsummarised delivery."""
    table = lake.table(f"audit.{feed.spec.table_name}_sketches")
    table.create(
        f"{DELIVERED_AT} timestamp_ntz, row_count bigint, keys binary, drivers binary"
    )
    if pending_batches := sorted(feed.batch_sizes().keys() - table.batches()):
        key_hash = f"xxhash64({column_list(feed.spec.primary_key)})"
        summaries_df = (
            feed.read_batches(pending_batches)
            .groupBy(col(INGESTED_AT).alias(DELIVERED_AT))
            .agg(
                expr("count(*) AS row_count"),
                expr(f"hll_sketch_agg({key_hash}, {HLL_REGISTER_BITS}) AS keys"),
                expr(f"hll_sketch_agg(driver_id, {HLL_REGISTER_BITS}) AS drivers"),
            )
        )
        append(table, summaries_df, batches=pending_batches)
    return table


def estimate_cardinality_growth(summaries_df: DataFrame) -> DataFrame:
    """Estimate distinct keys per delivery, and cumulative distinct keys and drivers.

    The window is unpartitioned but contains only one row per delivery.
    """
    cumulative_window = Window.orderBy(DELIVERED_AT)
    return summaries_df.select(
        DELIVERED_AT,
        "row_count",
        hll_sketch_estimate("keys").alias("batch_keys"),
        hll_sketch_estimate(hll_union_agg("keys").over(cumulative_window)).alias(
            "keys_so_far"
        ),
        hll_sketch_estimate(hll_union_agg("drivers").over(cumulative_window)).alias(
            "drivers_so_far"
        ),
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Find each column's values that occur in at least ``min_fraction`` of rows, with their counts.

    Counts are approximate, and values slightly below ``min_fraction`` may be included. All columns
    must have the same type.
    """
    threshold = 0.75 * min_fraction
    top_k = int(2 / min_fraction)
    max_items_tracked = max(TRACKED_VALUES, 20 * top_k)
    sketch_exprs = ", ".join(
        f"{string_literal(name)}, approx_top_k({quoted(name)}, {top_k}, {max_items_tracked})"
        for name in columns
    )
    return (
        df.selectExpr("count(*) AS total_rows", f"map({sketch_exprs}) AS frequent")
        .selectExpr("total_rows", "explode(frequent) AS (column_name, items)")
        .selectExpr(
            "column_name", "inline(items) AS (key_value, estimated_rows)", "total_rows"
        )
        .filter(col("estimated_rows") >= threshold * col("total_rows"))
    )
