"""Career summary with one row per driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, try_divide

from lapstrata.frames import union_all
from lapstrata.functions.values import driver_name

_CAREER_AGGREGATES = {
    "entries": "count_if(session = 'race')",
    "wins": "count_if(session = 'race' AND place = 1)",
    "podiums": "count_if(session = 'race' AND place BETWEEN 1 AND 3)",
    "sprint_wins": "count_if(session = 'sprint' AND place = 1)",
    "poles": "count_if(session = 'pole')",
    "points": "sum(points)",
}


def driver_career_summary(
    drivers: DataFrame,
    results: DataFrame,
    sprint_results: DataFrame,
    qualifying: DataFrame,
) -> DataFrame:
    """Return entries, wins, podiums, poles and points per known driver, even if they never raced."""
    poles = qualifying.filter("place = 1").withColumn("points", lit(0))
    sessions = union_all(
        df.selectExpr("driver_id", f"'{session}' AS session", "place", "points")
        for session, df in (
            ("race", results),
            ("sprint", sprint_results),
            ("pole", poles),
        )
    )
    totals = sessions.groupBy("driver_id").agg(
        *(
            expr(f"{aggregate} AS {name}")
            for name, aggregate in _CAREER_AGGREGATES.items()
        )
    )
    return (
        drivers.select("driver_id", driver_name())
        .join(totals, "driver_id", "left")
        .fillna(0, list(_CAREER_AGGREGATES))
        .withColumn("win_rate", try_divide("wins", "entries"))
    )
