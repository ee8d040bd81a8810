"""Two-sided key salting that splits skewed many-to-many joins into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from lapstrata.operators.joins import lookup_join

TILE_COLUMNS = ("left_block", "right_block")


def assign_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    rows_per_block: int,
    weight: Column | int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Add TILE_COLUMNS to both sides, for use with ``join_keys`` in a join or cogroup.

    Each key's rows are hashed into blocks of about ``rows_per_block``, weighted by ``weight``, and
    replicated so that each pair of left and right blocks forms one tile. Matching rows are paired
    exactly once, and a hot key is spread across many tasks. Keys present on only one side are
    dropped.
    """

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        n_blocks = least(ceil(F.sum(lit(weight)) / rows_per_block), count("*"))
        return df.groupBy(*join_keys).agg(n_blocks.alias(f"{block_col}s"))

    block_counts_df = count_blocks(left_df, TILE_COLUMNS[0]).join(
        count_blocks(right_df, TILE_COLUMNS[1]), list(join_keys)
    )

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return lookup_join(df, block_counts_df, join_keys).select(
            *df.columns,
            pmod(xxhash64(*df.columns), col(f"{salt_col}s")).alias(salt_col),
            explode(sequence(lit(0), col(f"{replica_col}s") - 1)).alias(replica_col),
        )

    return salt_and_replicate(left_df, *TILE_COLUMNS), salt_and_replicate(
        right_df, *reversed(TILE_COLUMNS)
    )
