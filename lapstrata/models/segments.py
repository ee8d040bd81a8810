"""Cluster drivers by their win, podium and unclassified rates."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from lapstrata.frames import Scratch, run_concurrently

_SHARE_CONDITIONS = {
    "win_share": "place = 1",
    "podium_share": "place BETWEEN 1 AND 3",
    "unclassified_share": "place IS NULL",
}
# K-means only finds a local optimum, so it is run with several seeds.
_SEEDS = (1, 2, 3)


def career_segments(
    results: DataFrame, segments: int = 4, min_results: int = 5
) -> DataFrame:
    """Return the three shares and a segment for each driver with at least ``min_results`` results.

    Segments are k-means clusters of the standardized shares.
    """
    spark = results.sparkSession
    shares = (
        expr(f"count_if({condition}) / count(*) AS {name}")
        for name, condition in _SHARE_CONDITIONS.items()
    )
    drivers, stats = Scratch(spark, "segments").keep_counted(
        results.filter("driver_id IS NOT NULL")
        .groupBy("driver_id")
        .agg(count("*").alias("results"), *shares)
        .filter(col("results") >= min_results)
        .drop("results"),
        **{f"mean_{name}": f"avg({name})" for name in _SHARE_CONDITIONS},
        **{f"deviation_{name}": f"stddev_pop({name})" for name in _SHARE_CONDITIONS},
    )
    if not stats["rows"]:
        return drivers.withColumn("segment", lit(0))

    standardized = (
        (col(name) - stats[f"mean_{name}"]) / (stats[f"deviation_{name}"] or 1.0)
        for name in _SHARE_CONDITIONS
    )
    features_df = drivers.withColumn("features", array_to_vector(array(*standardized)))

    def fit_kmeans(seed: int) -> KMeansModel:
        # The block solver fails if there are fewer distinct points than clusters.
        kmeans = KMeans(k=segments, seed=seed, maxIter=40, tol=0.01, solver="row")
        return kmeans.setPredictionCol("segment").fit(features_df)

    best_model = min(
        run_concurrently(spark, fit_kmeans, _SEEDS),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
