"""Predict race pace from qualifying time and lap number. Large positive residuals mark slow laps."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from lapstrata.analytics.laps import LAP_KEY, QUANTILE_ACCURACY, DRIVER_RACE_KEY
from lapstrata.frames import Scratch
from lapstrata.functions.values import duration_ms
from lapstrata.models.holdout import ScoredSeason, split_at_latest_season
from lapstrata.operators.joins import lookup_join

# Matches m:ss.fff or mm:ss.fff, excluding all-zero times.
_QUALIFYING_TIME_PATTERN = r"\A(?=.*[1-9])[0-9]{1,2}:[0-9]{2}\.[0-9]{3}\z"


def predicted_lap_times(
    lap_times: DataFrame, qualifying: DataFrame, races: DataFrame
) -> ScoredSeason:
    """Fit the lap-to-qualifying time ratio on past seasons and predict the latest season's laps.

    Pit stops and race stoppages produce outliers, so the regression is fitted to the median ratio
    per lap number, weighted by lap count. The features are a standing-start indicator and a trend.
    """
    laps = lookup_join(
        lap_times.filter("lap_ms > 0"),
        _best_qualifying_times(qualifying, races),
        DRIVER_RACE_KEY,
    )
    train_df, test_df = split_at_latest_season(
        laps.select(*LAP_KEY, "season", "qualifying_ms", "lap_ms")
    )

    checkpoints = Scratch(lap_times.sparkSession, "pace")
    median_ratios, stats = checkpoints.keep_counted(
        train_df.groupBy("lap").agg(
            F.expr(f"{_approx_median('lap_ms / qualifying_ms')} AS label"),
            count("*").alias("laps"),
        ),
        last_lap="max(lap)",
    )
    if stats["rows"]:
        trend = f"least(lap, {stats['last_lap']})"
        features = array_to_vector(F.expr(f"array(if(lap = 1, 1D, 0D), {trend})"))
        regression = LinearRegression(
            weightCol="laps", regParam=1e-6, predictionCol="ratio"
        )
        model = regression.fit(median_ratios.withColumn("features", features))
        scored = model.transform(test_df.withColumn("features", features))
    else:
        scored = test_df.withColumn("ratio", lit(1.0))

    predictions, metrics = checkpoints.keep_counted(
        scored.selectExpr(
            *LAP_KEY, "qualifying_ms", "lap_ms", "ratio * qualifying_ms AS predicted_ms"
        ),
        median_error_ms=_approx_median("abs(lap_ms - predicted_ms)"),
        median_error_ms_of_qualifying=_approx_median("abs(lap_ms - qualifying_ms)"),
    )
    return ScoredSeason(predictions, metrics)


def _best_qualifying_times(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """Return each driver's best qualifying time per race, with the race's season."""
    best_times = (
        qualifying.selectExpr(*DRIVER_RACE_KEY, "explode(array(q1, q2, q3)) AS time")
        .filter(col("time").rlike(_QUALIFYING_TIME_PATTERN))
        .groupBy(*DRIVER_RACE_KEY)
        .agg(F.min(duration_ms(col("time"))).cast("int").alias("qualifying_ms"))
    )
    return lookup_join(
        best_times, races.select("race_id", "season"), ["race_id"]
    ).dropna()


def _approx_median(expr: str) -> str:
    return f"percentile_approx({expr}, 0.5, {QUANTILE_ACCURACY})"
