"""Tests for reading and validating control files."""

import pytest

from lapstrata.errors import ControlFileError
from lapstrata.sources.control import (
    ColumnSpec,
    TableSpec,
    club_control,
    parse_control,
    read_control,
    series_control,
)

LAPS = "table_name: laps, file_name: laps.csv, primary_key: [lap]"
LAP_COLUMN = "{name: lap, type: int}"


def make_control_yaml(*entries: str) -> str:
    return "tables:\n" + "".join(f"  - {{{entry}}}\n" for entry in entries)


def test_requires_only_table_name_file_name_and_primary_key():
    assert parse_control(make_control_yaml(LAPS)) == {
        "laps": TableSpec("laps", "laps.csv", ("lap",))
    }


def test_header_defaults_to_column_name():
    columns = f"[{LAP_COLUMN}, {{name: lap_ms, type: BIGINT, header: milliseconds}}]"
    spec = parse_control(make_control_yaml(f"{LAPS}, columns: {columns}"))["laps"]
    assert spec.columns == (
        ColumnSpec("lap", "int", "lap"),
        ColumnSpec("lap_ms", "bigint", "milliseconds"),
    )


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("tables: [", "not valid YAML"),
        ("", "must be a mapping"),
        ("tables: []", "at least one entry"),
        (
            make_control_yaml("table_name: laps, file_name: laps.csv"),
            r"lacks the keys \['primary_key'\]",
        ),
        (make_control_yaml(f"{LAPS}, key: lap"), r"unknown keys \['key'\]"),
        (
            make_control_yaml(LAPS.replace("[lap]", "lap")),
            "primary_key of laps must be a list",
        ),
        (
            make_control_yaml(LAPS.replace("[lap]", "[lap, lap]")),
            "'lap' is listed more than once",
        ),
        (make_control_yaml(LAPS.replace("[lap]", "[1]")), "expected text"),
        (
            make_control_yaml(LAPS.replace("laps,", "../laps,")),
            "only letters, digits and underscores",
        ),
        (
            make_control_yaml(LAPS, LAPS.replace("laps", "LAPS")),
            "table 'laps' is listed more than once",
        ),
        (
            make_control_yaml(LAPS, LAPS.replace("laps,", "other,")),
            "file 'laps.csv' is listed more",
        ),
        (
            make_control_yaml(f"{LAPS}, missing_marker: null"),
            "missing_marker must be text",
        ),
        (
            make_control_yaml(f"{LAPS}, when_matched: delete"),
            "when_matched must be one of",
        ),
        (
            make_control_yaml(f"{LAPS}, columns: [{{name: ms, type: int}}]"),
            "not among its columns",
        ),
        (
            make_control_yaml(f"{LAPS}, columns: [{{name: lap, type: time}}]"),
            "type of lap must be in",
        ),
        (
            make_control_yaml(
                f"{LAPS}, columns: [{LAP_COLUMN}, {{name: file_id, type: int}}]"
            ),
            "reserved",
        ),
    ],
)
def test_invalid_control_file_raises_descriptive_error(text, complaint):
    with pytest.raises(ControlFileError, match=complaint):
        parse_control(text)


def test_packaged_control_files_are_valid():
    assert len(club_control()) == 5
    assert len(series_control()) == 10
    assert series_control()["pit_stops"].primary_key == (
        "race_id",
        "driver_id",
        "stop_no",
        "lap",
    )


def test_reads_entire_large_control_file_from_uri(spark, tmp_path):
    path = tmp_path / "control.yaml"
    path.write_text(
        make_control_yaml(*(LAPS.replace("laps", f"laps{n}") for n in range(1_200)))
    )
    assert list(read_control(spark, path.as_uri())) == [
        f"laps{n}" for n in range(1_200)
    ]


def test_missing_control_file_error_includes_file_name(spark, tmp_path):
    with pytest.raises(ControlFileError, match="no control file .*nowhere.yaml"):
        read_control(spark, str(tmp_path / "nowhere.yaml"))
