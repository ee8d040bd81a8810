"""Tests for gold leaderboards, dashboards, refreshes and batch rollback. Names are fictional."""

import pytest
from lapstrata.errors import SchemaMismatchError, VersionNotFoundError
from lapstrata.frames import create_report_df
from lapstrata.marts.dashboards import poles_dashboard, wins_dashboard
from lapstrata.plans import gold
from lapstrata.plans.marts import WINS
from lapstrata.plans.queries.replay import FeedReplay, replay_feed
from lapstrata.plans.queries.versions import circuits_rollback
from lapstrata.plans.rollback import preview_restore, roll_back_delivery
from lapstrata.plans.silver import SilverLoad
from lapstrata.tables.writes import overwrite
from tests.odd_exports import DELIVERIES, generate_edge_case_tables
from tests.support import day, collect_sorted, write_exports

DRIVERS = [
    {"driver_id": 1, "forename": "Ana", "surname": "Rey", "code": "\\N"},
    {"driver_id": 2, "forename": "Ana", "surname": "Rey"},
    {"driver_id": 3, "forename": "Jo"},
    {"driver_id": 4, "forename": "Never", "surname": "First"},
]
PLACES = [(1, "1"), (2, " 1"), (3, "01"), (3, "1"), (4, "\\N"), (4, "1.0"), (9, "1")]


@pytest.fixture(scope="module")
def small_lake(spark, tmp_path_factory):
    rows = [
        {
            "result_id": n,
            "qualify_id": n,
            "race_id": n,
            "driver_id": driver_id,
            "place": place,
        }
        for n, (driver_id, place) in enumerate(PLACES)
    ]
    qualifying = [{**row, "constructor_id": 1} for row in rows]
    folder = tmp_path_factory.mktemp("gold")
    exports = write_exports(
        folder, drivers=DRIVERS, results=rows, qualifying=qualifying
    )
    replay = FeedReplay(spark, exports, "drivers", "results", "qualifying")
    replay.for_each(SilverLoad.load_each)
    return replay.lake


def test_build_gold_is_idempotent_and_keeps_same_name_drivers_separate(small_lake):
    for _ in range(2):
        wins, poles = gold.build_gold(small_lake)
        assert collect_sorted(wins.read()) == [
            (1, None, "\\N", "Ana Rey", 1),
            (2, None, None, "Ana Rey", 1),
            (3, None, None, None, 2),
        ]
        assert collect_sorted(poles.read()) == [
            (None, 2),
            ("Ana Rey", 1),
            ("Ana Rey", 1),
        ]
    assert wins.head.inputs == {"drivers": 1, "results": 1}


def test_dashboards_are_ordered_by_rank(spark, small_lake):
    gold.build_gold(small_lake)
    wins = [(row.driver_id, row.standing) for row in wins_dashboard(spark).collect()]
    assert wins == [(3, 1), (1, 2), (2, 2)]
    assert poles_dashboard(spark).collect() == [
        (None, 2, 1),
        ("Ana Rey", 1, 2),
        ("Ana Rey", 1, 2),
    ]


def test_gold_supports_source_column_names_and_string_ids(spark, lake):
    schema = (
        "driverId int, driverRef string, code string, forename string, surname string"
    )
    overwrite(
        lake.table("silver.drivers"),
        create_report_df(spark, [(1, "r", "R", "A", "B")], schema),
    )
    results = [("1", "1"), ("1", "\\N"), ("n/a", "1")]
    schema = "driverId string, position string"
    overwrite(lake.table("silver.results"), create_report_df(spark, results, schema))
    assert collect_sorted(gold.rebuild_mart(lake, WINS).read()) == [
        (1, "r", "R", "A B", 1)
    ]


def test_incremental_refresh_matches_full_rebuild_after_each_batch(spark, odd_exports):
    replay = FeedReplay(spark, odd_exports, "drivers", "results")
    rows_by_batch = {}
    for batch_ts in DELIVERIES:
        replay.for_each(
            lambda load, ts=batch_ts: load.merge(sorted({ts} & set(load.pending())))
        )
        table = gold.refresh_wins(replay.lake)
        rows_by_batch[batch_ts] = collect_sorted(table.read())
        assert table.head.row_count == len(rows_by_batch[batch_ts])
    assert [commit.operation for commit in table.commits[1:]] == [
        "OVERWRITE",
        *["REFRESH"] * 5,
    ]
    assert gold.refresh_wins(replay.lake).head.version == len(DELIVERIES)

    for batch_ts, rows in rows_by_batch.items():
        assert (
            collect_sorted(gold.rebuild_mart(replay.lake, WINS, as_of=batch_ts).read())
            == rows
        )

    replay.lake.table("silver.results").restore(0)
    assert collect_sorted(gold.refresh_wins(replay.lake).read()) == []


def test_rolling_back_earlier_batch_matches_load_without_it(
    spark, odd_exports, tmp_path
):
    def load_exports(exports):
        replay = FeedReplay(spark, exports, "drivers", "results", "pit_stops")
        replay.for_each(SilverLoad.load_each)
        gold.build_gold(replay.lake, [WINS])
        return replay

    def collect_tables(lake):
        tables = lake.tables("silver") + lake.tables("gold")
        return {
            table.name: collect_sorted(table.read().drop("processed_timestamp"))
            for table in tables
        }

    bad_batch_ts = DELIVERIES[2]
    filtered_tables = {
        name: [row for row in rows if row["delivered_at"] != bad_batch_ts]
        for name, rows in generate_edge_case_tables(seed=1).items()
    }
    replay = load_exports(odd_exports)
    roll_back_delivery(replay.lake, replay.loads, bad_batch_ts)
    for load in replay.loads:
        assert load.table.head.version == len(DELIVERIES) + 1
        assert load.table.version_at(DELIVERIES[-1]) == len(DELIVERIES)
    assert collect_tables(replay.lake) == collect_tables(
        load_exports(write_exports(tmp_path, **filtered_tables)).lake
    )
    assert replay.for_each(SilverLoad.pending) == [[], [], []]
    assert roll_back_delivery(replay.lake, replay.loads, bad_batch_ts) == []


def write_circuit_exports(folder, num_batches):
    """Write exports in which batch n renames circuit 0 and inserts circuit n."""
    circuits = [
        {
            "circuit_id": circuit_id,
            "circuit_name": f"v{batch}",
            "delivered_at": day(batch),
        }
        for batch in range(1, num_batches + 1)
        for circuit_id in (0, batch)
    ]
    return write_exports(folder, circuits=circuits)


def test_preview_restore_diffs_both_directions_without_committing(spark, tmp_path):
    table = replay_feed(spark, write_circuit_exports(tmp_path, 2), "circuits").table
    columns = ("circuit_id", "change_type", "changed_columns", "after.circuit_name")
    rollback_diff = collect_sorted(preview_restore(table, 1), *columns)
    assert rollback_diff == [
        (0, "update", "circuit_name", "v1"),
        (2, "delete", None, None),
    ]
    table.restore(1)
    roll_forward_diff = collect_sorted(preview_restore(table, 2), *columns)
    assert roll_forward_diff == [
        (0, "update", "circuit_name", "v2"),
        (2, "insert", None, "v2"),
    ]
    assert table.head.version == 3


def test_preview_restore_requires_primary_key(lake):
    with pytest.raises(SchemaMismatchError, match="no primary key"):
        preview_restore(lake.table("gold.teams").create("name string"), 0)


def test_roll_forward_can_target_preceding_restore_commit(spark, tmp_path):
    restored_df = circuits_rollback(spark, write_circuit_exports(tmp_path / "three", 3))
    assert collect_sorted(restored_df, "circuit_id", "circuit_name") == [
        (0, "v1"),
        (1, "v1"),
    ]
    with pytest.raises(VersionNotFoundError, match="no version 4"):
        circuits_rollback(spark, write_circuit_exports(tmp_path / "two", 2))
