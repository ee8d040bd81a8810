"""Predict each entry's podium probability from grid position and form in earlier seasons."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, exp, expr, lit, log1p, zeroifnull

from lapstrata.frames import Scratch
from lapstrata.models.holdout import ScoredSeason, split_at_latest_season
from lapstrata.operators.joins import lookup_join

# Smooth historical odds with a prior of one podium in five entries, so newcomers get sensible odds.
_PRIOR_PODIUMS, _PRIOR_MISSES = 1, 4

_FEATURES = (
    "if(grid < 1, 1D, 0D)",
    "greatest(grid, 1)",
    "ln(greatest(grid, 1))",
    "driver_id_form",
    "constructor_id_form",
)


def podium_chances(results: DataFrame, races: DataFrame) -> ScoredSeason:
    """Fit a logistic regression on past seasons and predict latest-season podium probabilities."""
    checkpoints = Scratch(results.sparkSession, "podium")
    seasons = races.select("race_id", "season").dropna()
    entries = checkpoints.keep(
        lookup_join(
            results.filter("grid IS NOT NULL"), seasons, ["race_id"]
        ).selectExpr(
            "result_id",
            "season",
            "driver_id",
            "constructor_id",
            "grid",
            "if(place BETWEEN 1 AND 3, 1D, 0D) AS label",
        )
    )
    examples = entries
    for entrant_col in ("driver_id", "constructor_id"):
        examples = lookup_join(
            examples,
            _prior_season_form(entries, entrant_col),
            [entrant_col, "season"],
            "left",
        )
    train_df, test_df = split_at_latest_season(examples.fillna(0))

    podium_rate = train_df.agg(avg("label")).first()[0]
    if podium_rate is None:
        podium_rate = _PRIOR_PODIUMS / (_PRIOR_PODIUMS + _PRIOR_MISSES)
        probability = lit(podium_rate)
    else:
        probability = (
            _fit_probability_expr(train_df) if 0 < podium_rate < 1 else lit(podium_rate)
        )

    scored, metrics = checkpoints.keep_counted(
        test_df.select("result_id", "label", probability.alias("probability")),
        squared_error="avg(pow(label - probability, 2))",
        squared_error_of_podium_rate=f"avg(pow(label - {podium_rate!r}D, 2))",
    )
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    metrics["area_under_roc"] = evaluator.evaluate(scored) if metrics["rows"] else None
    predictions = scored.selectExpr("result_id", "label = 1 AS podium", "probability")
    return ScoredSeason(predictions, metrics)


def _fit_probability_expr(train_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so executors need no model to score."""
    features = [expr(feature) for feature in _FEATURES]
    regression = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-5)
    model = regression.fit(
        train_df.withColumn("features", array_to_vector(array(*features)))
    )
    terms = (
        weight * feature
        for weight, feature in zip(model.coefficients.tolist(), features)
    )
    return 1 / (1 + exp(-sum(terms, model.intercept)))


def _prior_season_form(entries: DataFrame, entrant_col: str) -> DataFrame:
    """Compute podium log-odds relative to the prior per entrant and season, from earlier seasons."""
    season_window = Window.partitionBy(entrant_col).orderBy("season")
    preceding_window = season_window.rowsBetween(Window.unboundedPreceding, -1)
    podiums = zeroifnull(F.sum(F.sum("label")).over(preceding_window))
    misses = zeroifnull(F.sum(F.sum(1 - col("label"))).over(preceding_window))
    form = log1p(podiums / _PRIOR_PODIUMS) - log1p(misses / _PRIOR_MISSES)
    return entries.groupBy(entrant_col, "season").agg(form.alias(f"{entrant_col}_form"))
