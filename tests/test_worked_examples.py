"""Test reports and audits against hand-calculated results for a small synthetic season.

Drivers 1 and 2 race for constructor 1, and driver 3 for constructor 2. Race 1 ends in a tie for
first, driver 3 misses race 2, and after an appeal in race 3 two drivers are tied on points.
"""

from datetime import date, timedelta

import pytest

from lapstrata.registry import QUERIES
from tests.support import day, collect_sorted, write_exports


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def may(day_of_month):
    return date(2020, 5, day_of_month)


RESULT_COLUMNS = (
    "result_id race_id driver_id constructor_id place place_order points laps status_id"
)
BEFORE = day(1) - timedelta(hours=1)
BETWEEN = day(1) + timedelta(hours=1)
SEASON = {
    "circuits": table("circuit_id circuit_name country", (1, "Ring", "Utopia")),
    "constructors": table("constructor_id constructor_name", (1, "Red"), (2, "Blue")),
    "statuses": table(
        "status_id status_text", (1, "Finished"), (2, "Finished"), (3, "Engine")
    ),
    "drivers": table(
        "driver_id forename surname nationality code delivered_at",
        (1, "Ana", "Rey", "Utopian", "REY"),
        (2, "Jo", None, " UTOPIAN ", "\\N"),
        (3, "Li", "Wu", "\\N", ""),
        (4, "Never", "Raced", None, None),
        (1, "Ana", "Rey", "Utopian", "RÉY🏁", day(2)),
        (3, "Li", "Wu", "\\N", "REY", day(3)),
    ),
    "races": table(
        "race_id series_id season round_no circuit_id race_name race_date",
        *(
            (round_no, 1, 2020, round_no, 1, f"GP {round_no}", may(round_no))
            for round_no in (1, 2, 3)
        ),
    ),
    "results": table(
        f"{RESULT_COLUMNS} total_ms delivered_at",
        (1, 1, 1, 1, "1", 1, 10, 3, 1, "300"),
        (2, 1, 3, 2, "01", 1, 10, 3, 2),
        (3, 1, 2, 1, "\\N", 3, 0, 2, 3, "999"),
        (4, 2, 1, 1, " 1", 1, 10, 1, 1),
        (5, 2, 2, 1, "2", 2, 6, 4, 1),
        (6, 3, 1, 1, "1", 1, 10, None, 1),
        (6, 3, 1, 1, "\\N", 2, 0, None, 9, None, day(2)),
        (7, 3, 2, 1, "1", 1, 10, 4, 1, None, day(2)),
    ),
    "sprint_results": table(RESULT_COLUMNS, (1, 2, 2, 1, "1", 1, 4)),
    "qualifying": table(
        "qualify_id race_id driver_id constructor_id place delivered_at",
        (1, 1, 1, 2, "1"),
        (1, 1, 1, 1, "1", day(2)),
        (2, 2, 2, 1, "1"),
        (3, 3, 1, 1, "1"),
    ),
    "lap_times": table(
        "race_id driver_id lap lap_ms crossed_at delivered_at",
        *((1, 1, lap, lap_ms, BEFORE) for lap, lap_ms in ((1, 100), (2, 110), (3, 90))),
        (1, 2, 1, 95, BEFORE),
        (1, 2, 2, 120, BEFORE, day(3)),
        (1, 3, 1, 100, BEFORE),
        (1, 3, 3, 90, None),
        (2, 1, 1, 90, BETWEEN, day(2)),
        (2, 1, 1, 90, BETWEEN, day(3)),
        (3, 4, 1, 85, BETWEEN, day(3)),
    ),
    "pit_stops": table(
        "race_id driver_id stop_no lap duration_ms",
        *[(1, 1, 1, 2, 20)] * 2,
        (1, 1, 1, 2, 50),
        (1, 2, 1, 1, 23),
        (2, 1, 1, 1, 30),
        (2, 2, 1, 1, 600),
        (1, None, 1, 1, 1),
    ),
}

EXPECTED = {
    "driver_standings": [
        *[(1, 1, 10, 1, 1), (1, 2, 0, 0, 3), (1, 3, 10, 1, 1)],
        *[(2, 1, 20, 2, 1), (2, 2, 10, 0, 3), (2, 3, 10, 1, 2)],
        *[(3, 1, 20, 2, 1), (3, 2, 20, 1, 2), (3, 3, 10, 1, 3)],
    ],
    "constructor_standings": [
        *[(1, 1, 10, 10, 1, 1), (1, 2, 10, 10, 1, 1)],
        *[(2, 1, 20, 30, 2, 1), (2, 2, 0, 10, 1, 2)],
        *[(3, 1, 10, 40, 3, 1), (3, 2, 0, 10, 1, 2)],
    ],
    "season_champions": [(1, 2020, 1, 20, 0)],
    "season_summary": [(1, 2020, 3, 1, may(1), may(3), 3, 2, 3)],
    "win_streaks": [(1, 1, 1, 2, 2)],
    "most_awarded_constructors": [(1, "Red", 3, 4, 1, 2), (2, "Blue", 1, 1, 0, 1)],
    "driver_career_summary": [
        (1, "Ana Rey", 3, 2, 2, 0, 3, 20, 2 / 3),
        (2, None, 3, 1, 2, 1, 1, 20, 1 / 3),
        (3, "Li Wu", 1, 1, 1, 0, 0, 10, 1.0),
        (4, "Never Raced", 0, 0, 0, 0, 0, 0, None),
    ],
    "pole_conversion": [(1, 2, 2, 1, 0.5), (2, 1, 1, 0, 0.0), (3, 0, 1, 0, None)],
    "replay_after_key_change": [(1, "Ana Rey", 3, 2), (2, None, 1, 1)],
    "wins_by_nationality": [
        ("both", None, 2020, 1, 1),
        ("both", "utopian", 2020, 3, 2),
        ("nationality", None, None, 1, 1),
        ("nationality", "utopian", None, 3, 2),
        ("season", None, 2020, 4, 3),
        ("total", None, None, 4, 3),
    ],
    "circuit_top_winners": [
        (1, 1, "Ring", 1, 2, may(2)),
        (1, 2, "Ring", 2, 1, may(3)),
        (1, 3, "Ring", 3, 1, may(1)),
    ],
    "finish_status_shares": [
        (2020, None, 1, 1 / 7, None),
        (2020, "Engine", 1, 1 / 7, 2.0),
        (2020, "Finished", 5, 5 / 7, 3.0),
    ],
    "lap_gap_to_leader": [
        *[(1, 1, 1, 100, 5, 5), (1, 1, 2, 210, 0, None), (1, 1, 3, 300, 0, None)],
        *[(1, 2, 1, 95, 0, None), (1, 2, 2, 215, 5, 5), (1, 3, 1, 100, 5, 0)],
        *[(2, 1, 1, 90, 0, None), (3, 4, 1, 85, 0, None)],
    ],
    "race_stints": [
        *[(1, 1, 1, 1, 2, 2, 100, 105.0), (1, 1, 2, 3, 3, 1, 90, 90.0)],
        *[(1, 2, 1, 1, 1, 1, 95, 95.0), (1, 2, 2, 2, 2, 1, 120, 120.0)],
        (1, 3, 1, 1, 3, 2, 90, 95.0),
        *[(2, 1, 1, 1, 1, 1, 90, 90.0), (3, 4, 1, 1, 1, 1, 85, 85.0)],
    ],
    "pit_stop_summary": [(2020, 1, 4, 20, 26.5)],
    "circuit_lap_records": [
        (1, 1, may(1), 1, 3, 90, None),
        (1, 3, may(3), 4, 1, 85, 5),
    ],
    "late_rows_report": [
        (day(1), None, 1, 1, None),
        (day(1), 0, 5, 1, BEFORE),
        (day(2), 0, 1, 1, BETWEEN),
        (day(3), 1, 1, 1, BETWEEN),
        (day(3), 2, 1, 1, BEFORE),
    ],
    "results_laps_reconcile": [
        (1, 2, "total_time", 2, 2, 999, 215),
        (1, 3, "lap_count", 3, 2, None, 190),
        (2, 2, "no_laps", 4, 0, None, None),
        (3, 2, "no_laps", 4, 0, None, None),
        (3, 4, "no_result", None, 1, None, 85),
    ],
    "silver_absent_keys": [
        ("drivers", 1, day(2), 1),
        ("drivers", 2, day(1), 2),
        ("drivers", 4, day(1), 2),
    ],
}
EXPECTED_FILTERED = {
    ("race_results_wide", "result_id > 5"): [
        (
            6,
            3,
            1,
            2020,
            3,
            "GP 3",
            may(3),
            "Ring",
            "Utopia",
            "Ana Rey",
            "Red",
            None,
            None,
            0,
        ),
        (
            7,
            3,
            2,
            2020,
            3,
            "GP 3",
            may(3),
            "Ring",
            "Utopia",
            None,
            "Red",
            "Finished",
            1,
            10,
        ),
    ],
    ("orphan_check", "null_rows + orphan_rows + early_rows > 0"): [
        ("pit_stops", "driver_id", 7, 1, 0, 0, 0),
        ("results", "status_id", 8, 0, 1, 1, 0),
        ("sprint_results", "status_id", 1, 1, 0, 0, 0),
    ],
    ("bronze_batch_audit", "table_name IN ('pit_stops', 'results')"): [
        ("pit_stops", day(1), 7, 1, 1, 4, 1, 4),
        ("results", day(1), 6, 0, 0, 6, 0, 6),
        ("results", day(2), 2, 0, 0, 2, 0, 1),
    ],
    ("bronze_column_profile", "column_name IN ('code', 'laps')"): [
        ("drivers", "code", 6, 1, 1, 1, 2, 4),
        ("results", "laps", 8, 2, 0, 0, 4, None),
    ],
}


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    return write_exports(tmp_path_factory.mktemp("season"), **SEASON)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, season, name):
    assert collect_sorted(QUERIES[name](spark, season)) == EXPECTED[name]


@pytest.mark.parametrize(("name", "part"), list(EXPECTED_FILTERED))
def test_filtered_report_matches_expected_rows(spark, season, name, part):
    assert (
        collect_sorted(QUERIES[name](spark, season).filter(part))
        == EXPECTED_FILTERED[name, part]
    )


def test_elo_ratings_for_single_season(spark, season):
    # The expected score is 0.5 in every head-to-head matchup. Actual scores are 2.5 of 4 for
    # driver 1, 1 of 4 for driver 2 and 1.5 of 2 for driver 3.
    expected = [(2020, 1, 4, 1525), (2020, 2, 4, 1450), (2020, 3, 2, 1550)]
    assert collect_sorted(QUERIES["driver_elo"](spark, season)) == [
        *map(pytest.approx, expected)
    ]


def test_pagerank_scores_for_winner_and_isolated_driver(spark, tmp_path):
    # All three drivers get the same base score. The winner also receives the loser's score
    # multiplied by the 0.85 damping factor.
    result_rows = [(1, 1, 1, 1), (2, 1, 2, 2), (3, 2, 3, 1)]
    results = table("result_id race_id driver_id place_order", *result_rows)
    scores = collect_sorted(
        QUERIES["driver_pagerank"](spark, write_exports(tmp_path, results=results))
    )
    assert dict(scores) == pytest.approx({1: 1.85 / 3.85, 2: 1 / 3.85, 3: 1 / 3.85})
