"""PageRank and Elo driver ratings based on head-to-head finishes.

Both are defined over all driver pairs in a race but computed from per-race sums, so the cost per
driver does not grow with the size of the field.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lapstrata.frames import Scratch, create_report_df, union_all
from lapstrata.operators.joins import lookup_join
from lapstrata.operators.ordered import hot_id_condition, with_following_sum

START_RATING = 1500.0
# The Elo expected score 1 / (1 + 10^(-diff / 400)) equals (1 + tanh(diff * _SLOPE)) / 2.
_SLOPE = math.log(10) / 800


def pagerank(
    results: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank, with edges from each driver to all who finished ahead in a race.

    A driver contributes equally to each outgoing edge, so a driver's inflow from a race is the sum
    of the contributions of those who finished behind. Teleport and dangling-node mass is
    redistributed uniformly.
    """

    def aggregate_scores(entries: DataFrame) -> tuple[DataFrame, str]:
        driver_totals, metrics = checkpoints.keep_counted(
            entries.groupBy("driver_id").agg(
                expr("sum(links) AS all_links"),
                expr(f"{damping}D * sum(flow) AS inflow"),
            ),
            linked="coalesce(sum(inflow), 0)",
        )
        return (
            driver_totals,
            f"(inflow + {(1 - metrics['linked']) / max(metrics['rows'], 1)!r}D)",
        )

    with Scratch(results.sparkSession, "pagerank") as checkpoints:
        finishes = checkpoints.keep(_best_finishes(results))
        skew_condition = hot_id_condition(finishes, "race_id")
        out_degrees = with_following_sum(
            finishes, "race_id", "-place_order", "1", "links", skew_condition
        )
        out_degrees = checkpoints.keep(
            out_degrees.select("race_id", "driver_id", "place_order", "links")
        )
        checkpoints.release(finishes)

        driver_totals, score_expr = aggregate_scores(
            out_degrees.selectExpr("*", "0D AS flow")
        )
        for _ in range(iterations):
            contributions = driver_totals.selectExpr(
                "driver_id", f"try_divide({score_expr}, all_links) AS share"
            )
            entries, previous_totals = (
                out_degrees.join(contributions, "driver_id"),
                driver_totals,
            )
            driver_totals, score_expr = aggregate_scores(
                with_following_sum(
                    entries, "race_id", "place_order", "share", "flow", skew_condition
                )
            )
            checkpoints.release(previous_totals)
        return checkpoints.hand_over(driver_totals).selectExpr(
            "driver_id", f"{score_expr} AS score"
        )


def elo(results: DataFrame, races: DataFrame, k_factor: float = 200.0) -> DataFrame:
    """Compute each driver's Elo rating after every season in which they had an opponent.

    Each pair of drivers in a race counts as one matchup. At the end of a season, a rating changes
    by ``k_factor`` times the driver's mean of actual minus expected score. Expected scores use the
    ratings from the start of the season.
    """
    with Scratch(results.sparkSession, "elo") as checkpoints:
        race_seasons = races.select("race_id", "season").dropna()
        entries = checkpoints.keep(
            lookup_join(_best_finishes(results), race_seasons, ["race_id"])
        )
        skew_condition = hot_id_condition(entries, "race_id")
        for order_expr, output_col in (
            ("place_order", "beaten"),
            ("-place_order", "beaten_by"),
        ):
            entries_with_counts, metrics = checkpoints.keep_counted(
                with_following_sum(
                    entries, "race_id", order_expr, "1", output_col, skew_condition
                ),
                seasons="array_sort(collect_set(season))",
            )
            checkpoints.release(entries)
            entries = entries_with_counts

        schema = "season int, driver_id bigint, duels bigint, rating double"
        ratings = create_report_df(results.sparkSession, [], schema)
        season_ratings = [ratings]
        rating_bounds = {"low": START_RATING, "high": START_RATING}
        for season in metrics["seasons"]:
            updated_ratings = _update_season_ratings(
                entries.filter(f"season = {season}"), ratings, k_factor, **rating_bounds
            )
            ratings, rating_bounds = checkpoints.keep_counted(
                updated_ratings.selectExpr(f"{season} AS season", "*"),
                low=f"least(min(rating), {START_RATING}D)",
                high=f"greatest(max(rating), {START_RATING}D)",
            )
            del rating_bounds["rows"]
            season_ratings.append(checkpoints.hand_over(ratings))
    return union_all(season_ratings).filter("duels > 0")


def _best_finishes(results: DataFrame) -> DataFrame:
    """Return each driver's best finishing position in each race."""
    return (
        results.select("race_id", "driver_id", "place_order")
        .dropna()
        .groupBy("race_id", "driver_id")
        .agg(F.min("place_order").cast("bigint").alias("place_order"))
    )


def _update_season_ratings(
    entries: DataFrame, ratings: DataFrame, step: float, low: float, high: float
) -> DataFrame:
    """Return each driver's matchup count and updated rating for one season.

    Input ratings must lie between ``low`` and ``high``. Expected wins minus losses in a race is a
    smooth function of the driver's own rating, so it is evaluated at a few fixed nodes per race
    and interpolated for each driver.
    """
    rated_entries = entries.join(
        ratings.select("driver_id", "rating"), "driver_id", "left"
    ).fillna(START_RATING, "rating")
    node_values = (
        rated_entries.selectExpr(
            "race_id", "rating", f"inline({_interpolation_nodes(low, high)})"
        )
        .groupBy("race_id", "node_no", "node", "weight")
        .agg(
            expr(f"sum(tanh((node - rating) * {_SLOPE!r}D)) AS expected"),
            expr("count(*) - 1 AS opponents"),
        )
    )
    # Barycentric interpolation. A rating exactly equal to a node takes that node's value.
    weight_expr = "weight / if(rating = node, 1E-200, rating - node)"
    season_totals = (
        lookup_join(rated_entries, node_values, ["race_id"])
        .groupBy("driver_id")
        .agg(
            expr("sum(if(node_no = 0, opponents, 0)) AS new_duels"),
            expr("sum(if(node_no = 0, beaten - beaten_by, 0)) AS actual"),
            expr(
                f"count_if(node_no = 0) * sum({weight_expr} * expected) / sum({weight_expr}) AS expected"
            ),
        )
    )
    rating_delta_expr = f"{step}D * try_divide(actual - expected, 2 * new_duels)"
    return season_totals.join(ratings, "driver_id", "full").selectExpr(
        "driver_id",
        "coalesce(new_duels, 0) AS duels",
        f"coalesce(rating, {START_RATING}D) + coalesce({rating_delta_expr}, 0) AS rating",
    )


def _interpolation_nodes(low: float, high: float) -> str:
    """Build a SQL array of Chebyshev nodes and weights for interpolating the expected score.

    Uses enough nodes to reach double precision. The error decays geometrically with the node
    count, at a rate set by the distance from the interval to the nearest pole of tanh (Berrut and
    Trefethen, SIAM Review 46, 2004).
    """
    centre = (low + high) / 2
    radius = max((high - low) / 2, 1.0)
    convergence_rate = math.asinh(math.pi / (2 * _SLOPE * radius))
    degree = math.ceil(math.log(1e16) / convergence_rate)
    nodes = (
        f"named_struct('node_no', {i}, "
        f"'node', {centre + radius * math.cos(math.pi * i / degree)!r}D, "
        f"'weight', {(-1) ** i * (0.5 if i in (0, degree) else 1.0)}D)"
        for i in range(degree + 1)
    )
    return f"array({', '.join(nodes)})"
