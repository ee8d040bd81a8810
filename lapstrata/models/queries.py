"""Entry points that run the models on a directory of exports and log holdout metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapstrata.models.holdout import with_metrics_logging
from lapstrata.models.pace import predicted_lap_times
from lapstrata.models.podium import podium_chances
from lapstrata.models.segments import career_segments
from lapstrata.sources.feeds import read_current_rows


def podium_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier seasons and predict the podium probability of each latest-season entry."""
    return with_metrics_logging(podium_chances)(
        *read_current_rows(spark, data_dir, "results", "races")
    )


def lap_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier seasons and predict each lap time in the latest season."""
    tables = read_current_rows(spark, data_dir, "lap_times", "qualifying", "races")
    return with_metrics_logging(predicted_lap_times)(*tables)


def driver_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster drivers into four performance segments."""
    return career_segments(*read_current_rows(spark, data_dir, "results"))
