"""SQL queries for the two leaderboard dashboards. They read the gold tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# RANK() would shuffle the whole table into a single partition. This window runs over distinct
# totals only, and n wins can produce at most sqrt(2n) distinct totals.
_LEADERBOARD_SQL = """
    WITH standings AS (
        SELECT {total} AS total,
               1 + sum(count(*)) OVER (ORDER BY {total} DESC) - count(*) AS standing
        FROM {table}
        GROUP BY {total}
    )
    SELECT board.*, standings.standing
    FROM {table} AS board JOIN standings ON board.{total} = standings.total
    ORDER BY {total} DESC, {tie_break}
"""


def wins_dashboard(spark: SparkSession) -> DataFrame:
    """``gold.most_awarded_drivers`` with each driver's standing, most wins first."""
    table = "gold.most_awarded_drivers"
    return spark.sql(
        _LEADERBOARD_SQL.format(table=table, total="total_wins", tie_break="driver_id")
    )


def poles_dashboard(spark: SparkSession) -> DataFrame:
    """Return ``gold.most_pole_position_drivers`` with each driver's rank, most poles first."""
    table = "gold.most_pole_position_drivers"
    total_col = "total_pole_positions"
    return spark.sql(
        _LEADERBOARD_SQL.format(table=table, total=total_col, tie_break="driver_name")
    )
