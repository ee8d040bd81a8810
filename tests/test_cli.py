"""End-to-end CLI tests covering CSV ingestion, dashboards and rollback, using synthetic data."""

import itertools
from datetime import datetime

import pytest

from lapstrata.cli import main
from tests.support import collect_sorted

CONTROL = """
tables:
  - {table_name: drivers, file_name: drivers.csv, primary_key: [driverId]}
  - {table_name: seasons, file_name: seasons.csv, primary_key: [year]}
  - table_name: results
    file_name: results.csv
    primary_key: [result_id]
    columns:
      - {name: result_id, type: bigint, header: resultId}
      - {name: driver_id, type: bigint, header: driverId}
      - {name: place, type: int, header: position}
"""
FILES = {
    "20240301T060000/drivers.csv": (
        'driverId,driverRef,code,forename,surname\n1,"rey",\\N,Ana,Rey\n2,kim,KIM,Jo,Kim\n'
    ),
    "20240301T060000/results.csv": "resultId,driverId,position\n1,1,1\n2,2,\\N\n3,2,x\n",
    "20240308T060000/results.csv/north.csv": "position,resultId,driverId\r\n2,1,1\r\n1,2,2\r\n",
}
BEFORE_APPEAL = [(1, 1), (2, None)]
AFTER_APPEAL = [(1, 2), (2, 1)]


@pytest.fixture
def options(tmp_path):
    """Write the control file and source folder, and return the CLI options pointing to them."""
    (tmp_path / "tables.yaml").write_text(CONTROL)
    for name, text in FILES.items():
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    paths = {"control": "tables.yaml", "source": "landing", "lake": "lake"}
    return {option: f"--{option}={tmp_path / name}" for option, name in paths.items()}


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a command, asserts success and returns its output DataFrame."""
    output_ids = itertools.count()

    def run_command(*argv):
        output_path = str(tmp_path / f"output{next(output_ids)}")
        assert main([*argv, "--output", output_path]) == 0
        return spark.read.parquet(output_path)

    return run_command


def test_load_time_travel_undo_and_restore(run, options):
    lake = options["lake"]
    control = options["control"]

    def get_places(*time_travel_args):
        return collect_sorted(
            run("show", "silver.results", lake, *time_travel_args), "result_id", "place"
        )

    def get_winners():
        return collect_sorted(
            run("dashboard", "wins", lake), "driver_name", "total_wins"
        )

    expected_counts = [
        ("bronze", "drivers", 2),
        ("bronze", "results", 4),
        ("gold", "most_awarded_drivers", 1),
        ("silver", "drivers", 2),
        ("silver", "results", 2),
    ]
    for _ in range(2):
        assert collect_sorted(run("load", *options.values())) == expected_counts
    assert (get_places(), get_winners()) == (AFTER_APPEAL, [("Jo Kim", 1)])
    assert (
        get_places("--version=1") == get_places("--as-of=2024-03-05") == BEFORE_APPEAL
    )
    assert collect_sorted(
        run("sql", "SELECT raw_line FROM quarantine.bad_lines", lake)
    ) == [("3,2,x",)]
    assert (
        run("restore", "silver.results", lake, "--version=1", "--preview").count() == 2
    )

    run("undo", lake, control, "--delivery=20240308T060000")
    assert (get_places(), get_winners()) == (BEFORE_APPEAL, [("Ana Rey", 1)])

    run("restore", "silver.results", lake, "--version=2")
    run("load", lake, control, "--layer=gold")
    assert get_winners() == [("Jo Kim", 1)]
    history = collect_sorted(
        run("history", "silver.results", lake), "version", "operation"
    )
    assert history == list(
        enumerate(["CREATE TABLE", "MERGE", "MERGE", "RESTORE", "RESTORE"])
    )


def test_layers_load_independently_with_separate_roots(run, options, tmp_path):
    (tmp_path / "landing" / "seasons.csv").write_text("year,home {page}\n2024,a\n")
    root_args = options["lake"], f"--bronze-root={tmp_path / 'raw'}"
    for timestamp in ("2024-04-01", "2024-04-02"):
        run(
            "load",
            *options.values(),
            *root_args,
            "--layer=bronze",
            f"--stamp={timestamp}",
        )
        run(
            "load", options["control"], *root_args, "--layer=silver", "--batches=newest"
        )

    seasons_df = run(
        "sql", "SELECT * EXCEPT (processed_timestamp) FROM silver.seasons", *root_args
    )
    assert seasons_df.first().asDict() == {
        "year": 2024,
        "home {page}": "a",
        "ingestion_timestamp": datetime(2024, 4, 2),
    }
    assert run("show", "silver.seasons", *root_args).count() == 1
    assert not (tmp_path / "lake" / "bronze").exists()


def test_check_reports_validation_errors_without_loading(run, options, tmp_path):
    (tmp_path / "landing" / "Results.csv").write_text("resultId\n1")
    (tmp_path / "landing" / "seasons.csv").write_text("season\n2024")
    report_df = run("check", options["control"], options["source"])
    metric_columns = ("sound_lines", "cell_type_faults", "first_bad_line")
    assert collect_sorted(report_df, "file_name", "reason", *metric_columns) == [
        ("Results.csv", "unlisted_file", 0, 0, None),
        ("drivers.csv", None, 2, 0, None),
        ("results.csv", None, 2, 0, None),
        ("results.csv", None, 2, 1, 4),
        ("seasons.csv", "missing_key", 0, 0, None),
    ]
    assert not (tmp_path / "lake").exists()


def test_load_rejects_changed_primary_key_and_rekey_is_idempotent(
    run, options, tmp_path
):
    lake = options["lake"]
    control = options["control"]
    run("load", *options.values())
    (tmp_path / "tables.yaml").write_text(
        CONTROL.replace("[result_id]", "[result_id, place]")
    )
    assert main(["load", *options.values()]) == 1
    expected_changes = [("gold.most_awarded_drivers", 2, 2), ("silver.results", 3, 4)]
    assert collect_sorted(run("rekey", lake, control)) == expected_changes
    assert collect_sorted(run("rekey", lake, control)) == []
    assert run("show", "silver.results", lake, "--version=2").count() == 2
    history_df = run(
        "sql", "SELECT row_count, source_version FROM history.silver_results", lake
    )
    assert collect_sorted(history_df) == [(0, None), (2, None), (2, None), (4, 0)]
    run("undo", lake, control, "--delivery=20240301T060000")
    assert (
        collect_sorted(run("show", "silver.results", lake), "result_id", "place")
        == AFTER_APPEAL
    )


def test_stream_row_count_matches_batch_query(run, options, odd_exports):
    exports = f"--exports={odd_exports}"
    expected_count = run("query", "upsert_results", exports).count()
    summary_df = run("stream", "silver_upsert", exports, options["lake"])
    assert collect_sorted(summary_df) == [("silver.results", 1, expected_count)]


def test_prints_result_when_no_output_path_is_given(spark, options, capsys):
    assert main(["sql", "SELECT 6 * 7 AS answer", options["lake"]]) == 0
    assert "|42" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("argv", "complaint"),
    [
        (["load", "{control}"], "needs a source"),
        (["load", "{control}", "{source}-typo"], "no source folder"),
        (["load", "{control}-typo"], "no control file"),
        (["history", "silver.absent"], "no table silver.absent"),
        (["sql", "SELECT * FROM gold.absent"], "TABLE_OR_VIEW_NOT_FOUND"),
    ],
)
def test_invalid_arguments_fail_with_error_message(
    spark, options, capsys, argv, complaint
):
    assert main([*(arg.format(**options) for arg in argv), options["lake"]]) == 1
    assert complaint in capsys.readouterr().err
