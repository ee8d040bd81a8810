"""Tests comparing sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter

from lapstrata.analytics.queries import approx_lap_quantiles
from lapstrata.quality.queries import approx_batch_cardinality, approx_hot_keys
from lapstrata.quality.sketches import (
    estimate_cardinality_growth,
    find_hot_keys,
    summarise_deliveries,
)
from lapstrata.sources.feeds import series_feeds
from tests.support import connect, day, collect_sorted, write_exports


def test_distinct_keys_are_estimated_within_five_percent(spark, exports):
    exact = connect(exports).sql("""
        SELECT stamp, count(*) FILTER (delivered_at = stamp),
               count(DISTINCT (race_id, driver_id, lap)) FILTER (delivered_at = stamp),
               count(DISTINCT (race_id, driver_id, lap)), count(DISTINCT driver_id)
        FROM (SELECT DISTINCT delivered_at AS stamp FROM lap_times)
        JOIN lap_times ON delivered_at <= stamp
        GROUP BY stamp ORDER BY stamp
    """)
    estimated = collect_sorted(approx_batch_cardinality(spark, exports))
    for estimates, counts in zip(estimated, exact.fetchall(), strict=True):
        assert estimates[:2] == counts[:2]
        for estimate, count in zip(estimates[2:], counts[2:], strict=True):
            assert abs(estimate - count) <= max(2, 0.05 * count)


def test_cumulative_estimates_do_not_rescan_earlier_batches(spark, lake, tmp_path):
    for batch, laps in ((1, [1, 2, 2]), (2, [2, 3])):
        rows = [
            {"race_id": 1, "driver_id": 1, "lap": n, "delivered_at": day(batch)}
            for n in laps
        ]
        single_batch_exports = write_exports(tmp_path / str(batch), lap_times=rows)
        table = summarise_deliveries(
            lake, series_feeds(spark, single_batch_exports)["lap_times"]
        )
    assert collect_sorted(estimate_cardinality_growth(table.read())) == [
        (day(1), 3, 2, 2, 1),
        (day(2), 2, 2, 3, 1),
    ]


def assert_reports_frequent_values(report, column, counts):
    total = counts.total()
    rows = [row for row in report if row.column_name == column]
    assert {row.key_value for row in rows} >= {
        v for v, n in counts.items() if n >= 0.01 * total
    }
    for row in rows:
        assert row.total_rows == total
        assert counts[row.key_value] >= 0.005 * total
        assert abs(row.estimated_rows - counts[row.key_value]) <= 0.005 * total


def test_every_frequent_race_and_driver_is_reported(spark, exports):
    report = approx_hot_keys(spark, exports).collect()
    for column in ("race_id", "driver_id"):
        counts = connect(exports).sql(
            f"SELECT {column}, count(*) FROM lap_times GROUP BY ALL"
        )
        assert_reports_frequent_values(report, column, Counter(dict(counts.fetchall())))


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = (
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS value"
    )
    df = spark.range(200_000).selectExpr("id", value_expr)
    counts = Counter(row.value for row in df.collect())
    report = find_hot_keys(df, ["id", "value"]).collect()
    assert [row[:2] for row in report] == [("value", -1)]
    assert_reports_frequent_values(report, "value", counts)


def test_quantiles_are_observed_lap_times_within_rank_tolerance(spark, exports):
    by_circuit = connect(exports).sql("""
        SELECT circuit_id, list(lap_ms ORDER BY lap_ms)
        FROM (SELECT race_id, first(lap_ms ORDER BY delivered_at DESC) AS lap_ms
              FROM lap_times GROUP BY race_id, driver_id, lap)
        JOIN (SELECT race_id, first(circuit_id ORDER BY delivered_at DESC) AS circuit_id
              FROM races GROUP BY race_id) USING (race_id)
        WHERE lap_ms > 0 AND circuit_id IS NOT NULL
        GROUP BY circuit_id ORDER BY circuit_id
    """)
    estimated = collect_sorted(approx_lap_quantiles(spark, exports))
    for row, (circuit_id, lap_times) in zip(
        estimated, by_circuit.fetchall(), strict=True
    ):
        assert row[:2] == (circuit_id, len(lap_times))
        for quantile, value in zip((0.5, 0.9, 0.99), row[2:], strict=True):
            min_rank = bisect_left(lap_times, value) + 1
            max_rank = bisect_right(lap_times, value)
            tolerance = 0.005 * len(lap_times) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= quantile * len(lap_times)
                <= max_rank + tolerance
            )
