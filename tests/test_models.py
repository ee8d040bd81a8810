"""Tests for the ML models, with predictions evaluated on a held-out season."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from lapstrata.frames import create_report_df
from lapstrata.models.pace import predicted_lap_times
from lapstrata.models.podium import podium_chances
from lapstrata.models.queries import driver_segments, lap_time_model, podium_model
from lapstrata.models.segments import career_segments
from lapstrata.sources.feeds import read_current_rows
from tests.support import collect_sorted, write_exports

SHARE_COLUMNS = ["win_share", "podium_share", "unclassified_share"]


def area_under_roc(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def with_latest_season_altered(df, races_df, column, value):
    latest_season = races_df.agg(F.max("season")).first()[0]
    altered_col = when(col("season") == latest_season, value).otherwise(col(column))
    joined_df = df.join(races_df.select("race_id", "season"), "race_id", "left")
    return joined_df.withColumn(column, altered_col).drop("season")


def test_podium_model_meets_baselines_without_target_leakage(spark, sample_exports):
    results_df, races_df = read_current_rows(spark, sample_exports, "results", "races")
    scored = podium_chances(results_df, races_df)
    pdf = (
        scored.predictions.join(results_df, "result_id").orderBy("result_id").toPandas()
    )
    auc = area_under_roc(pdf.podium, pdf.probability)
    assert len(pdf) >= 500
    assert auc >= area_under_roc(pdf.podium, -pdf.grid.replace(0, 999)) - 0.02
    assert scored.quality["area_under_roc"] == pytest.approx(auc, abs=0.005)
    mse = ((pdf.podium - pdf.probability) ** 2).mean()
    assert scored.quality["squared_error"] == pytest.approx(mse)
    assert mse < scored.quality["squared_error_of_podium_rate"]

    masked = podium_chances(
        with_latest_season_altered(results_df, races_df, "place", 9), races_df
    )
    masked_probabilities = (
        masked.predictions.orderBy("result_id").toPandas().probability
    )
    assert list(masked_probabilities) == pytest.approx(list(pdf.probability), abs=1e-6)


def test_lap_time_model_halves_baseline_error_without_target_leakage(
    spark, sample_exports
):
    table_names = "lap_times", "qualifying", "races"
    laps_df, qualifying_df, races_df = read_current_rows(
        spark, sample_exports, *table_names
    )
    scored = predicted_lap_times(laps_df, qualifying_df, races_df)
    pdf = scored.predictions.toPandas()
    median_error = (pdf.lap_ms - pdf.predicted_ms).abs().median()
    assert len(pdf) >= 500
    assert median_error <= (pdf.lap_ms - pdf.qualifying_ms).abs().median() / 2
    assert scored.quality["median_error_ms"] == pytest.approx(median_error, rel=0.02)

    masked_df = with_latest_season_altered(
        laps_df.where("lap_ms > 0"), races_df, "lap_ms", 1
    )
    masked_pdf = predicted_lap_times(
        masked_df, qualifying_df, races_df
    ).predictions.toPandas()
    assert sorted(masked_pdf.predicted_ms) == pytest.approx(sorted(pdf.predicted_ms))


def test_segments_are_compact_clusters(spark, sample_exports):
    pdf = driver_segments(spark, sample_exports).toPandas()
    features = (pdf[SHARE_COLUMNS] - pdf[SHARE_COLUMNS].mean()) / pdf[
        SHARE_COLUMNS
    ].std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.segment].sum() <= (features**2).sum().sum() / 2
    )
    assert pdf.groupby(SHARE_COLUMNS).segment.nunique().max() == 1


def test_shares_include_all_results_and_identical_careers_get_same_segment(spark):
    places = [1, 3, 4, 0, None]
    rows = [(driver, place) for driver in (1, 2, None) for place in places] + [
        (3, 1)
    ] * 4
    segments_df = career_segments(
        create_report_df(spark, rows, "driver_id bigint, place int")
    )
    assert collect_sorted(segments_df) == [(1, 0.2, 0.4, 0.2, 0), (2, 0.2, 0.4, 0.2, 0)]


def test_edge_case_rows_get_finite_predictions(spark, odd_exports):
    podium_pdf = podium_model(spark, odd_exports).toPandas()
    assert (
        len(podium_pdf)
        and podium_pdf.result_id.is_unique
        and podium_pdf.probability.between(0, 1).all()
    )
    laps_pdf = lap_time_model(spark, odd_exports).toPandas()
    assert len(laps_pdf) and np.isfinite(laps_pdf.predicted_ms).all()


@pytest.mark.parametrize("seasons", [1, 2])
def test_models_handle_minimal_or_empty_training_data(spark, tmp_path, seasons):
    entries = [
        {"race_id": n, "driver_id": n, "constructor_id": 1} for n in range(seasons)
    ]
    exports = write_exports(
        tmp_path,
        races=[{**entry, "season": 2020 + entry["race_id"]} for entry in entries],
        results=[
            {**entry, "result_id": entry["race_id"], "grid": 0, "place": " 3"}
            for entry in entries
        ],
        qualifying=[
            {**entry, "qualify_id": 1, "q1": "1:30.000", "q2": "59.000"}
            for entry in entries
        ],
        lap_times=[{**entry, "lap": 1, "lap_ms": 99_000} for entry in entries],
    )
    ((result_id, podium, probability),) = podium_model(spark, exports).collect()
    assert (result_id, podium) == (seasons - 1, True) and 0 <= probability <= 1
    (lap,) = lap_time_model(spark, exports).collect()
    assert lap.qualifying_ms == 90_000
    assert lap.predicted_ms == pytest.approx(90_000 if seasons == 1 else 99_000)
