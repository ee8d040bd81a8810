"""Lap feed checks: late-arriving data and reconciliation against the official results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, zeroifnull

from lapstrata.analytics.laps import LAP_KEY, DRIVER_RACE_KEY
from lapstrata.frames import Scratch
from lapstrata.functions.stamps import DELIVERED_AT
from lapstrata.functions.values import whole_number
from lapstrata.operators.joins import lookup_join
from lapstrata.operators.latest import earliest_rows
from lapstrata.quality.audits import collect_delivery_timestamps


def count_late_laps(lap_times_df: DataFrame) -> DataFrame:
    """Count laps by their first delivery and the number of deliveries missed before arrival."""
    missed_count_expr = f"size(filter(deliveries, stamp -> stamp >= crossed_at AND stamp < {DELIVERED_AT}))"
    return (
        earliest_rows(lap_times_df, LAP_KEY, DELIVERED_AT)
        .withColumn("deliveries", collect_delivery_timestamps(lap_times_df))
        .withColumn(
            "deliveries_late",
            expr(f"if(crossed_at IS NULL, NULL, {missed_count_expr})"),
        )
        .groupBy(DELIVERED_AT, "deliveries_late")
        .agg(
            count("*").alias("laps"),
            count_distinct("race_id").alias("races"),
            F.min("crossed_at").alias("oldest_crossed_at"),
        )
    )


def reconcile_results_with_laps(
    results_df: DataFrame, lap_times_df: DataFrame
) -> DataFrame:
    """Find drivers whose current results and lap times don't match, for races in both datasets."""
    official_df = results_df.dropna(subset=DRIVER_RACE_KEY).select(
        *DRIVER_RACE_KEY,
        zeroifnull("laps").alias("result_laps"),
        whole_number(col("total_ms")).alias("result_ms"),
    )
    timing_df = lap_times_df.selectExpr(
        *LAP_KEY, "if(lap_ms > 0, lap_ms, NULL) AS timed_ms"
    )
    totals_df = Scratch(results_df.sparkSession, "runs").keep(
        official_df.unionByName(timing_df, allowMissingColumns=True)
        .groupBy(*DRIVER_RACE_KEY)
        .agg(
            F.sum("result_laps").alias("result_laps"),
            count("lap").alias("timed_laps"),
            F.sum("result_ms").alias("result_ms"),
            F.sum("timed_ms").alias("timed_ms"),
        )
    )
    common_races_df = (
        totals_df.groupBy("race_id")
        .agg(expr("count(result_laps) > 0 AND max(timed_laps) > 0 AS in_both"))
        .filter("in_both")
    )
    finding_expr = """
        CASE WHEN result_laps IS NULL THEN 'no_result'
             WHEN result_laps > 0 AND timed_laps = 0 THEN 'no_laps'
             WHEN result_laps != timed_laps THEN 'lap_count'
             WHEN result_ms != timed_ms THEN 'total_time'
        END AS finding
    """
    findings_df = totals_df.selectExpr(
        *DRIVER_RACE_KEY,
        finding_expr,
        "result_laps",
        "timed_laps",
        "result_ms",
        "timed_ms",
    )
    return lookup_join(
        findings_df.filter("finding IS NOT NULL"),
        common_races_df,
        ["race_id"],
        "left_semi",
    )
