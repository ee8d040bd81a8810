"""Tests for bronze ingestion. All CSV data is synthetic, including the malformed records."""

import gzip
import os
from datetime import timedelta, timezone

import pytest

from lapstrata.errors import SchemaMismatchError
from lapstrata.frames import MAX_BATCHES_PER_PASS, create_report_df
from lapstrata.plans import bronze, quarantine
from lapstrata.plans.bronze import (
    DeliveryOutcome,
    ingest_csv,
    ingest_feed,
    ingest_report,
)
from lapstrata.plans.queries.bronze import bronze_ingest_inferred_types
from lapstrata.sources.control import ColumnSpec, TableSpec
from lapstrata.sources.csv_files import UPLOAD_COLUMNS, FolderSource, Uploads
from lapstrata.sources.feeds import series_feeds
from lapstrata.tables.lake import Lake
from tests.support import day, collect_sorted, write_exports

COLUMNS = (ColumnSpec("id", "int", "id"), ColumnSpec("points", "int", "points"))
TEAMS = TableSpec("teams", "teams.csv", ("id",), COLUMNS)
UNDECLARED_SPEC = TEAMS.without_columns()
FILES = [
    (1, "teams.csv", "id,points\n1,5\n1,5\n,\\N\n2", day(1)),
    (2, "teams.csv", "points,id,note\n7,1,x\n7.5,2,y", day(2)),
    (3, "teams.csv", "id\n3", day(3)),
    (4, "unlisted.csv", "id,points\n4,4", day(4)),
]
EXPECTED_ROWS = [
    (None, None, 1, day(1)),
    (1, 5, 1, day(1)),
    (1, 5, 1, day(1)),
    (1, 7, 2, day(2)),
]
EXPECTED_REPORT = [
    ("teams", day(1), 1, 0, 1, 3),
    ("teams", day(2), 1, 0, 1, 1),
    ("teams", day(3), 1, 1, 0, 0),
]


def ingest(lake, files, spec=TEAMS):
    """Ingest files through a new Lake instance so the load relies only on persisted state."""
    uploads = Uploads(create_report_df(lake.spark, files, UPLOAD_COLUMNS))
    ingest_csv(Lake(lake.spark, lake.root), [spec], uploads)


def test_every_line_is_stored_or_quarantined(spark, lake):
    ingest(lake, FILES)
    assert collect_sorted(spark.table("bronze.teams")) == EXPECTED_ROWS
    assert collect_sorted(ingest_report(lake)) == EXPECTED_REPORT
    bad_lines_df = spark.table(quarantine.BAD_LINES)
    assert collect_sorted(bad_lines_df, "file_id", "line_no", "reason", "raw_line") == [
        (1, 5, "cell_count", "2"),
        (2, 3, "cell_type", "7.5,2,y"),
    ]
    assert collect_sorted(
        spark.table(quarantine.REJECTED_FILES), "file_id", "header"
    ) == [(3, "id")]
    assert collect_sorted(spark.table(quarantine.FILE_LOG), "file_id", "findings") == [
        (1, []),
        (2, [("extra_column", "note"), ("reordered", None)]),
        (3, [("missing_column", "points")]),
    ]


def test_rerun_ingests_only_new_delivery_timestamps(lake):
    ingest(lake, FILES[1:2])
    ingest(lake, [*FILES, (5, "teams.csv", "id,points\n9,9", day(2))])
    ingest(lake, FILES)
    table = lake.table("bronze.teams")
    assert collect_sorted(table.read()) == EXPECTED_ROWS
    assert table.head.version == 3
    assert table.batch_sizes() == {day(1): 3, day(2): 1, day(3): 0}


def test_landing_file_creates_new_batch_only_when_modified(spark, lake, tmp_path):
    file = tmp_path / "landing" / TEAMS.file_name
    file.parent.mkdir()
    for day_number in (1, 1, 2):
        file.write_text(f"id,points\n1,{day_number}")
        mtime = day(day_number).replace(tzinfo=timezone.utc).timestamp()
        os.utime(file, (mtime, mtime))
        ingest_csv(lake, [TEAMS], FolderSource(spark, str(file.parent)))
    stored_rows = collect_sorted(
        lake.table("bronze.teams").read(), "points", "ingestion_timestamp"
    )
    assert stored_rows == [(1, day(1)), (2, day(2))]


def test_unrelated_landing_files_do_not_reload_table(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    cars_spec = TableSpec("cars", "cars.csv", ("id",))
    landing_dir.mkdir()
    for mtime, name in enumerate(["teams.csv", "notes.txt", "cars.csv"]):
        (landing_dir / name).write_text("id,points\n1,1")
        os.utime(landing_dir / name, (mtime, mtime))
        ingest_csv(lake, [TEAMS, cars_spec], FolderSource(spark, str(landing_dir)))
    assert [table.head.row_count for table in lake.tables("bronze")] == [1, 1]


def test_single_empty_compressed_file_is_rejected(spark, lake, tmp_path):
    folder = tmp_path / "landing" / "teams.csv"
    folder.mkdir(parents=True)
    (folder / "empty.gz").write_bytes(gzip.compress(b""))
    ingest_csv(lake, [TEAMS], FolderSource(spark, str(folder.parent), day(1)))
    assert collect_sorted(ingest_report(lake)) == [("teams", day(1), 1, 1, 0, 0)]


def test_table_loads_after_invalid_deliveries_exceed_max_batches_per_pass(lake):
    timestamps = [day(1) + timedelta(hours=n) for n in range(MAX_BATCHES_PER_PASS + 1)]
    invalid_files = [
        (n, "teams.csv", None, delivered_at)
        for n, delivered_at in enumerate(timestamps)
    ]
    ingest(lake, [*invalid_files, (99, "teams.csv", "id\n1", day(9))], UNDECLARED_SPEC)
    assert collect_sorted(lake.table("bronze.teams").read()) == [(1, 99, day(9))]


def test_table_without_valid_file_is_deferred_without_blocking_others(spark, lake):
    files = [
        (1, "teams.csv", None, day(1)),
        (2, "cars.csv", "id,Points\nx,1.5", day(1)),
    ]
    specs = [UNDECLARED_SPEC, TableSpec("cars", "cars.csv", ("id",))]
    ingest(lake, files, UNDECLARED_SPEC)
    ingest_csv(lake, specs, Uploads(create_report_df(spark, files, UPLOAD_COLUMNS)))
    assert [table.name for table in lake.tables("bronze")] == ["cars"]
    assert collect_sorted(spark.table(quarantine.REJECTED_FILES), "file_id") == [(1,)]

    files += [
        (3, "teams.csv", "id,points\n1,2", day(2)),
        (4, "cars.csv", "id\ny", day(2)),
    ]
    ingest_csv(lake, specs, Uploads(create_report_df(spark, files, UPLOAD_COLUMNS)))
    assert collect_sorted(spark.table("bronze.teams")) == [(1, 2, 3, day(2))]
    assert collect_sorted(spark.table("bronze.cars")) == [
        ("x", 1.5, 2, day(1)),
        ("y", None, 4, day(2)),
    ]


def test_inferred_column_may_be_missing_from_later_batches(spark, lake):
    texts = ["id,points", "id,points,note\n1,5,x", "id,points\n2,6"]
    ingest(
        lake,
        [(n, "teams.csv", text, day(n)) for n, text in enumerate(texts, 1)],
        UNDECLARED_SPEC,
    )
    assert collect_sorted(spark.table("bronze.teams")) == [
        (1, 5, "x", 2, day(2)),
        (2, 6, None, 3, day(3)),
    ]
    assert collect_sorted(spark.table(quarantine.FILE_LOG), "file_id", "findings")[
        1:
    ] == [
        (2, []),
        (3, [("missing_column", "note")]),
    ]


def test_load_resumes_after_failure_between_commits(lake, monkeypatch):
    append_folder = bronze.append_folder

    def fail_on_second_batch(table, folder, count, batches, step):
        if batches == [day(2)]:
            raise OSError("storage went away")
        return append_folder(table, folder, count, batches=batches, step=step)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(bronze, "append_folder", fail_on_second_batch)
        ingest(lake, FILES)
    assert collect_sorted(lake.table("bronze.teams").read()) == EXPECTED_ROWS[:3]

    ingest(lake, FILES)
    assert collect_sorted(lake.table("bronze.teams").read()) == EXPECTED_ROWS
    assert collect_sorted(ingest_report(lake)) == EXPECTED_REPORT
    assert lake.table(quarantine.BAD_LINES).read().count() == 2


def test_first_batch_determines_inferred_schema(lake):
    undeclared_spec = TableSpec("teams", "teams.csv", ("id",))
    ingest(lake, FILES[:1], undeclared_spec)
    ingest(lake, FILES, undeclared_spec)
    stored_df = lake.table("bronze.teams").read()
    assert stored_df.dtypes[:2] == [("id", "int"), ("points", "int")]
    assert collect_sorted(stored_df) == [*EXPECTED_ROWS, (3, None, 3, day(3))]
    assert collect_sorted(ingest_report(lake)) == [
        *EXPECTED_REPORT[:2],
        ("teams", day(3), 1, 0, 0, 1),
    ]


def test_changed_table_spec_cannot_alter_stored_schema(lake):
    ingest(lake, FILES[:1])
    with pytest.raises(SchemaMismatchError, match=r"lack the columns \['points'\]"):
        ingest(lake, FILES, TEAMS.with_types({"id": "int"}))
    ingest(lake, FILES, TEAMS.with_types({"id": "bigint", "points": "bigint"}))
    assert collect_sorted(lake.table("bronze.teams").read()) == EXPECTED_ROWS


def test_inferred_types_report_shows_schema_drift(spark, tmp_path):
    texts = {1: "driverId,number\n1,\\N\n2,44", 2: "driverId,number\n3,5\n4,n/a"}
    files = [
        {
            "file_id": n,
            "file_name": "drivers.csv",
            "csv_text": text,
            "delivered_at": day(n),
        }
        for n, text in texts.items()
    ]
    report_df = bronze_ingest_inferred_types(
        spark, write_exports(tmp_path, source_files=files)
    )
    assert collect_sorted(report_df.filter("column_name = 'number'")) == [
        ("drivers", day(1), "number", "int", "int", 2, 0, 0),
        ("drivers", day(2), "number", "int", "string", 1, 1, 0),
    ]


def test_backlog_exceeding_max_batches_per_pass_is_fully_loaded(lake):
    timestamps = [day(1) + timedelta(hours=n) for n in range(MAX_BATCHES_PER_PASS + 2)]
    ingest(
        lake,
        [
            (n, "teams.csv", f"id,points\n{n},0", delivered_at)
            for n, delivered_at in enumerate(timestamps)
        ],
    )
    stored_df = lake.table("bronze.teams").read()
    assert collect_sorted(stored_df, "id", "ingestion_timestamp") == list(
        enumerate(timestamps)
    )


def test_feed_batches_are_appended_unchanged_exactly_once(spark, lake, tmp_path):
    def ingest_statuses(folder, days):
        statuses = [
            {"status_id": 1, "delivered_at": day(day_number)} for day_number in days
        ]
        exports_dir = write_exports(tmp_path / folder, statuses=statuses)
        return ingest_feed(
            Lake(spark, lake.root), series_feeds(spark, exports_dir)["statuses"]
        )

    assert ingest_statuses("first", [2, 2]) == [DeliveryOutcome(day(2), 2, 2, 2)]
    assert ingest_statuses("second", [1, 2, 2, 2, 3]) == [
        DeliveryOutcome(day(1), rows_offered=1, rows_inserted=1, table_rows=3),
        DeliveryOutcome(day(2), rows_offered=3, rows_inserted=0, table_rows=3),
        DeliveryOutcome(day(3), rows_offered=1, rows_inserted=1, table_rows=4),
    ]
    assert collect_sorted(spark.table("bronze.statuses")) == [
        (1, None, day(n)) for n in (1, 2, 2, 3)
    ]
    assert len(lake.table("bronze.statuses").read_batches([day(3)]).inputFiles()) == 1
