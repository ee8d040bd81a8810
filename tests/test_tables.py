"""Tests for versioned tables: writes, history, restores and publishing to the SQL catalog."""

from datetime import timedelta

import pytest

from lapstrata.errors import (
    ConcurrentWriteError,
    TableNotFoundError,
    SchemaMismatchError,
    VersionNotFoundError,
)
from lapstrata.frames import create_report_df
from lapstrata.operators.merge import MergeSource
from lapstrata.tables import merges
from lapstrata.tables.lake import Lake
from lapstrata.tables.merges import match_with_table, merge, stage_merge
from lapstrata.tables.writes import append, apply_changes, overwrite
from tests.support import day, collect_sorted

SCHEMA = "id int, name string"


@pytest.fixture
def teams(lake):
    return lake.table("silver.teams").create(SCHEMA, ["id"])


@pytest.fixture
def rows(spark):
    return lambda *values, schema=SCHEMA: create_report_df(spark, values, schema)


def reopen_table(lake, table):
    """Reopen the table without cached state, as a separate job would."""
    return Lake(lake.spark, lake.root).table(table.full_name)


def stage_upsert(table, source_df):
    return stage_merge(
        table, match_with_table(table, MergeSource.of_unique(source_df), "replace")
    )


def test_creating_existing_table_is_a_noop(lake, teams):
    table = reopen_table(lake, teams).create("id int, other date", ["id"])
    assert collect_sorted(table.history(), "version", "operation", "row_count") == [
        (0, "CREATE TABLE", 0)
    ]
    assert table.read().dtypes == [("id", "int"), ("name", "string")]
    with pytest.raises(SchemaMismatchError, match="keyed by"):
        table.create(SCHEMA, ["name"])


@pytest.mark.parametrize(
    "name", ["silver.absent", "platinum.teams", "silver.../teams", "teams"]
)
def test_unknown_table_raises(lake, name):
    with pytest.raises(TableNotFoundError):
        lake.table(name).read()


def test_restore_creates_new_version_and_preserves_history(lake, teams, rows):
    merge(teams, rows((1, "a"), (2, "b")))
    merge(teams, rows((2, None), (3, "c")))
    teams.restore(1)
    merge(teams, rows((3, "again")))
    teams.restore(2)
    teams.restore(3)

    table = reopen_table(lake, teams)
    v1_rows = [(1, "a"), (2, "b")]
    v2_rows = [(1, "a"), (2, None), (3, "c")]
    expected = [
        [],
        v1_rows,
        v2_rows,
        v1_rows,
        [*v1_rows, (3, "again")],
        v2_rows,
        v1_rows,
    ]
    assert [collect_sorted(table.read(version)) for version in range(7)] == expected
    assert collect_sorted(table.history().drop("committed_at")) == [
        (0, "CREATE TABLE", 0, None, None, None),
        (1, "MERGE", 2, 2, 0, None),
        (2, "MERGE", 3, 1, 1, None),
        (3, "RESTORE", 2, None, None, 1),
        (4, "MERGE", 3, 1, 0, None),
        (5, "RESTORE", 3, None, None, 2),
        (6, "RESTORE", 2, None, None, 3),
    ]
    commit_times = [commit.committed_at for commit in table.commits]
    assert commit_times == sorted(commit_times)


@pytest.mark.parametrize("version", [-1, 1])
def test_unknown_version_raises_without_committing(teams, version):
    for operation in (teams.read, teams.restore):
        with pytest.raises(
            VersionNotFoundError, match=f"silver.teams has no version {version}"
        ):
            operation(version)
    assert teams.head.version == 0


def test_uncommitted_write_is_not_visible_to_readers(lake, teams, rows):
    stage_upsert(teams, rows((1, "lost")))
    table = reopen_table(lake, teams)
    assert collect_sorted(table.read()) == []
    merge(table, rows((2, "kept")))
    assert collect_sorted(table.read()) == [(2, "kept")]


def test_commit_fails_after_concurrent_write(lake, teams, rows):
    staged_write = stage_upsert(teams, rows((1, "slow")))
    merge(reopen_table(lake, teams), rows((1, "quick")))
    with pytest.raises(ConcurrentWriteError):
        staged_write.commit()
    assert collect_sorted(teams.read()) == [(1, "quick")]


def test_merge_resolves_columns_by_name(teams, rows, caplog):
    merge(teams, rows(("a", True, 1), schema="name string, extra boolean, id int"))
    assert collect_sorted(teams.read()) == [(1, "a")]
    assert "no columns ['extra']" in caplog.text
    with pytest.raises(SchemaMismatchError, match=r"lack the columns \['name'\]"):
        merge(teams, rows((2,), schema="id int"))
    assert teams.head.version == 1


def test_table_can_be_overwritten_from_itself(lake, rows):
    table = lake.table("gold.teams")
    overwrite(table, rows((1, "a"), (2, "b")))
    overwrite(table, table.read().filter("id = 2").selectExpr("upper(name) AS code"))
    assert collect_sorted(table.read()) == [("B",)]
    table.restore(1)
    assert collect_sorted(table.read()) == [(1, "a"), (2, "b")]


def test_changes_are_applied_as_one_commit(lake, rows):
    table = lake.table("gold.teams")
    overwrite(table, rows((1, "a"), (2, "b"), (3, "c")))
    changes = (2, "B", "update"), (3, None, "delete"), (4, "d", "insert")
    commit = apply_changes(
        table, rows(*changes, schema=f"{SCHEMA}, change_type string"), ["id"]
    )
    assert collect_sorted(table.read()) == [(1, "a"), (2, "B"), (4, "d")]
    assert (commit.version, commit.row_count, commit.rows_deleted) == (2, 3, 1)


def test_sql_query_returns_published_version(spark, teams, rows):
    for batch in ([], [(1, "a"), (2, "b")], [(1, "c"), (3, "d")], [(1, None)]):
        merge(teams, rows(*batch))
        teams.publish()
        assert spark.table("silver.teams").dtypes == teams.read().dtypes
        assert collect_sorted(
            spark.sql("SELECT * FROM silver.teams")
        ) == collect_sorted(teams.read())


def test_repeated_merges_are_compacted_into_snapshot(teams, rows):
    for n in range(merges.SNAPSHOT_AFTER_MERGES + 1):
        merge(teams, rows((0, str(n)), (n + 1, "new")))
    assert all(teams.head.snapshot in path for path in teams.read().inputFiles())
    merge(teams, rows((1, "later")))
    assert collect_sorted(teams.read())[:3] == [(0, "10"), (1, "later"), (2, "new")]
    assert teams.read().count() == teams.head.row_count == 12
    assert collect_sorted(teams.changed_since(10)) == [
        (0, "10"),
        (1, "later"),
        (11, "new"),
    ]
    assert collect_sorted(teams.read(1)) == [(0, "0"), (1, "new")]


def test_null_key_rows_are_kept_by_snapshot_but_not_overwrite(
    spark, teams, rows, monkeypatch
):
    monkeypatch.setattr(merges, "SNAPSHOT_AFTER_MERGES", 1)
    merge(teams, rows((None, "a"), (1, "a")))
    merge(teams, rows((None, "b"), (1, "b")))
    teams.publish()
    assert teams.head.snapshot
    for current_df in (teams.read(), spark.table("silver.teams")):
        assert collect_sorted(current_df) == [(None, "a"), (None, "b"), (1, "b")]
    assert collect_sorted(teams.changed_since(1), "id", "name") == [
        (None, "b"),
        (1, "b"),
    ]
    overwrite(teams, rows((2, "c")))
    assert collect_sorted(teams.read()) == [(2, "c")]


def test_version_is_effective_from_batch_timestamp(lake, rows):
    table = lake.table("bronze.teams").create(SCHEMA)
    for n in (1, 3):
        append(table, rows((n, "a")), batches=[day(n)])
    table.restore(1)
    timestamps = [
        day(1) - timedelta(microseconds=1),
        day(1),
        day(2),
        day(3),
        table.head.committed_at,
    ]
    assert [table.version_at(timestamp) for timestamp in timestamps] == [0, 1, 1, 2, 3]
