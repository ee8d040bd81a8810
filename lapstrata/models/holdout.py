"""Holdout evaluation: train on earlier seasons and score the held-out latest season."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from lapstrata.frames import Scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScoredSeason:
    """Predictions and evaluation metrics for the latest season.

    A metric is None if the season has too few examples to compute it.
    """

    predictions: DataFrame
    quality: dict[str, float | None]


def with_metrics_logging(
    model_fn: Callable[..., ScoredSeason],
) -> Callable[..., DataFrame]:
    """Wrap a model function to log its metrics and return only the predictions."""

    def predict(*inputs: DataFrame) -> DataFrame:
        scored = model_fn(*inputs)
        log.info("%s on the latest season: %s", model_fn.__name__, scored.quality)
        return scored.predictions

    return predict


def split_at_latest_season(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Checkpoint examples and split them into train (earlier seasons) and test (latest season)."""
    checkpoints = Scratch(examples.sparkSession, "examples")
    checkpointed, stats = checkpoints.keep_counted(examples, latest="max(season)")
    season = col("season")
    latest_season = lit(stats["latest"])
    return checkpointed.filter(season < latest_season), checkpointed.filter(
        season == latest_season
    )
