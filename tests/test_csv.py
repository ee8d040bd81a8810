"""Tests for CSV parsing. All input is synthetic, and many lines are deliberately malformed."""

import csv
import gzip
import io
import itertools
import random
from dataclasses import replace
from datetime import date

import pytest

from lapstrata.frames import create_report_df
from lapstrata.functions.csv_cells import split_csv_line, text_of, parse_cell
from lapstrata.sources.control import ColumnSpec, TableSpec
from lapstrata.sources.csv_files import UPLOAD_COLUMNS, FolderSource, Uploads
from lapstrata.sources.csv_headers import with_header_findings
from lapstrata.sources.csv_records import validate_lines, parse_lines, read_csv
from lapstrata.sources.csv_types import infer_initial_schemas
from tests.support import day, collect_sorted, settings, sorted_rows

COLUMNS = (ColumnSpec("team_id", "int", "teamId"), ColumnSpec("name", "string", "name"))
TEAMS = TableSpec("teams", "teams.csv", ("team_id",), COLUMNS)
UNDECLARED_SPEC = TableSpec("teams", "teams.csv", ("id",))


def uploads(spark, *texts, multiline=False):
    files = [(file_id, "teams.csv", text, day(1)) for file_id, text in enumerate(texts)]
    return Uploads(create_report_df(spark, files, UPLOAD_COLUMNS), multiline)


def reference_split_cells(line):
    """Split on unquoted commas and return the unescaped cells, or None if quoting is invalid."""
    raw_cells = [""]
    for character in line:
        if character == "," and raw_cells[-1].count('"') % 2 == 0:
            raw_cells.append("")
        else:
            raw_cells[-1] += character
    cells = [raw[1:-1].replace('""', '"') if '"' in raw else raw for raw in raw_cells]
    quoted_cells = ('"' + cell.replace('"', '""') + '"' for cell in cells)
    valid = all(
        '"' not in raw or raw == quoted for raw, quoted in zip(raw_cells, quoted_cells)
    )
    return cells if valid else None


def test_split_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(line)
        for length in range(8)
        for line in itertools.product('a,"\\', repeat=length)
    ]
    cells_expr = f"transform({split_csv_line('line')}, cell -> {text_of('cell')})"
    split_df = create_report_df(spark, zip(lines), "line string").selectExpr(
        "line", cells_expr
    )
    assert dict(split_df.collect()) == {
        line: reference_split_cells(line) for line in lines
    }


@pytest.mark.parametrize(
    ("cell_type", "fitting", "misfits"),
    [
        (
            "int",
            {"01": 1, "-2147483648": -(2**31)},
            ["2147483648", "+1", " 1", "1.0", "1\n", "١"],
        ),
        ("bigint", {"2147483648": 2**31}, ["9223372036854775808", "1e3", "-"]),
        ("double", {"-37.5": -37.5, "3": 3.0}, [".5", "5.", "1e3", "NaN", "1d"]),
        (
            "date",
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2020-2-9", "2020-02-09T"],
        ),
        ("string", {" \\N": " \\N", "\\n": "\\n"}, []),
    ],
)
def test_parse_cell_requires_strict_format(spark, cell_type, fitting, misfits):
    expected = fitting | dict.fromkeys([*misfits, "", "\\N"])
    cells_df = create_report_df(spark, zip(expected), "cell string")
    assert (
        dict(cells_df.selectExpr("cell", parse_cell("cell", cell_type)).collect())
        == expected
    )


def test_each_line_gets_first_matching_validation_status(spark):
    text = 'name,extra,teamId\r\n"Rosé, ""B""",x,1\r\n\r\nx"y,1\r\nshort,oops\r\nz,,oops\n\\N,,'
    parsed_df = parse_lines(uploads(spark, text), TEAMS)
    assert collect_sorted(parsed_df, "_line_no", "_verdict") == [
        (1, "usable_header"),
        (2, "sound"),
        (4, "quoting"),
        (5, "cell_count"),
        (6, "cell_type"),
        (7, "sound"),
    ]
    assert collect_sorted(read_csv(uploads(spark, text), TEAMS)) == [
        (0, None, None),
        (0, 1, 'Rosé, "B"'),
    ]
    validated_df = validate_lines(uploads(spark, text), [TEAMS])
    assert collect_sorted(validated_df) == collect_sorted(
        parsed_df, *validated_df.columns
    )


@pytest.mark.parametrize(
    ("marker", "expected"),
    [("", [(1, "\\N")]), ("-1", [(None, None), (1, "\\N")])],
)
def test_null_marker_can_be_overridden_or_disabled(spark, marker, expected):
    source = uploads(
        spark, "teamId,name\n1,\\N\n\\N,a\n" + f"{marker},{marker}" * bool(marker)
    )
    df = read_csv(source, replace(TEAMS, missing_marker=marker))
    assert collect_sorted(df, "team_id", "name") == expected


def test_file_with_invalid_header_yields_only_header_row(spark):
    texts = [
        None,
        "",
        "teamId\n1",
        "teamId,name,name\n1,a,b",
        "teamid,name\n1,a",
        "\nteamId,name",
    ]
    statuses = collect_sorted(
        parse_lines(uploads(spark, *texts), TEAMS), "file_id", "_verdict"
    )
    assert statuses == [(file_id, "unusable_header") for file_id in range(len(texts))]


@pytest.mark.parametrize("multiline", [False, True])
def test_round_trips_stdlib_csv_writer_output(spark, multiline):
    rng = random.Random(3)
    tokens = [
        "a",
        "é",
        "🏁",
        " ",
        ",",
        '"',
        "\\",
        *(["\n", "\r\n"] if multiline else []),
    ]
    rows = [(n, "".join(rng.choices(tokens, k=rng.randint(1, 9)))) for n in range(300)]
    rows.append((300, "".join(rng.choices(tokens, k=400_000))))
    buffer = io.StringIO()
    csv.writer(buffer).writerows([TEAMS.headers, *rows])
    source = uploads(spark, buffer.getvalue(), multiline=multiline)
    assert collect_sorted(read_csv(source, TEAMS), "team_id", "name") == rows


def test_unclosed_quote_invalidates_only_rest_of_same_file(spark):
    malformed_csv = 'teamId,name\n1,a"b\n2,kept\n3,"open\n4,lost\n'
    source = uploads(spark, malformed_csv, "teamId,name\n5,next", multiline=True)
    assert collect_sorted(read_csv(source, TEAMS), "name") == [("kept",), ("next",)]


def test_header_findings(spark):
    expected = {
        ("teams.csv", '"teamId",name'): [],
        ("Teams.csv", "teamId,name"): [("unlisted_file", None)],
        ("teams.csv", 'team"Id'): [("no_header", None)],
        ("teams.csv", "teamId, name"): [
            ("missing_column", "name"),
            ("extra_column", " name"),
        ],
        ("teams.csv", "name,teamId,name"): [
            ("repeated_column", "name"),
            ("reordered", None),
        ],
    }
    files_df = create_report_df(spark, expected, "file_name string, header string")
    rows = with_header_findings(files_df, [TEAMS]).collect()
    assert {(row.file_name, row.header): row.findings for row in rows} == expected


def test_inference_ignores_null_marker_and_keeps_times_as_strings(spark):
    header = "id,alt,big,lat,dob,clock,none\n"
    lines = "1,\\N,1,2,2000-01-31,17:05:23,\n", "2,-7,3000000000,2.5,,1:30.013,\\N"
    source = uploads(spark, "id,rare\n3,4", *(header + line for line in lines))
    spec = infer_initial_schemas(source, [UNDECLARED_SPEC])[
        "teams.csv"
    ].layout_to_store(UNDECLARED_SPEC)
    assert spec.ddl.replace("`", "") == (
        "id int, alt int, big bigint, lat double, dob date, clock string, none string"
    )


def test_inference_requires_valid_header_with_primary_key(spark):
    assert (
        infer_initial_schemas(
            uploads(spark, "a,b\n1,2", "id,a,a", "id,"), [UNDECLARED_SPEC]
        )
        == {}
    )


def test_inference_excludes_invalid_column_names(spark):
    (initial_schema,) = infer_initial_schemas(
        uploads(spark, "ID,id,file_id,_x,a,A"), [UNDECLARED_SPEC]
    ).values()
    assert initial_schema.layout_to_store(UNDECLARED_SPEC).column_names == ["id", "a"]


def test_folder_source_derives_batch_timestamp_from_path(spark, tmp_path):
    folder = tmp_path / "land ing+50%"
    contents = {
        "teams.csv": "\ufeffteamId,name\n1,loose".encode(),
        "20210101T060000/teams.csv": b"name,teamId\r\ndated,2\r\n",
        "20210102T060000/teams.csv/north/a.gz": gzip.compress(
            "\ufeffteamId,name\n3,zip".encode()
        ),
        "20210102T060000/teams.csv/empty": b"",
        "20210102T060000/teams.csv.old": b"teamId,name\n4,unlisted",
    }
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)

    source = FolderSource(spark, str(folder), stamp=day(9))
    assert source.batches(["teams.csv", "x"]) == {
        "teams.csv": [day(1), day(2), day(9)],
        "x": [],
    }
    parsed_df = parse_lines(source, TEAMS).filter("_verdict != 'usable_header'")
    assert collect_sorted(parsed_df, "delivered_at", "_verdict", "name") == [
        (day(1), "sound", "dated"),
        (day(2), "sound", "zip"),
        (day(2), "unusable_header", None),
        (day(9), "sound", "loose"),
    ]


def test_folder_source_reads_plain_and_compressed_multiline_files_unsplit(
    spark, tmp_path
):
    content = b'teamId,name\r\n1,"two\r\nlines"\r\n'
    (tmp_path / "teams.csv").mkdir()
    (tmp_path / "teams.csv" / "plain").write_bytes(content)
    (tmp_path / "teams.csv" / "packed.gz").write_bytes(gzip.compress(content))
    source = FolderSource(spark, str(tmp_path), multiline=True, whole_file_bytes=0)
    assert collect_sorted(read_csv(source, TEAMS), "name") == [("two\r\nlines",)] * 2


@pytest.mark.parametrize("whole_file_bytes", [0, 1_000])
def test_invalid_utf8_does_not_drop_rows(spark, tmp_path, whole_file_bytes):
    (tmp_path / "teams.csv").write_bytes(
        "name,teamId\nZoé,1\né,2\nAna,3\n".encode("latin-1")
    )
    source = FolderSource(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    assert collect_sorted(read_csv(source, TEAMS), "team_id") == [(1,), (2,), (3,)]


def test_partitioned_read_matches_whole_file_read(spark, tmp_path):
    rng = random.Random(5)
    lines = (
        rng.choice([f"Zoé,{n}", f"a\rb,{n}\r", "", "short", f'x",{n}'])
        for n in range(3_000)
    )
    (tmp_path / "teams.csv").write_bytes("\n".join(["name,teamId", *lines]).encode())
    whole_file_rows = parse_lines(
        FolderSource(spark, str(tmp_path), day(1)), TEAMS
    ).collect()

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 2_000}):
        partitioned_df = parse_lines(
            FolderSource(spark, str(tmp_path), day(1), whole_file_bytes=0), TEAMS
        )
        assert partitioned_df.rdd.getNumPartitions() > 5
        assert sorted_rows(partitioned_df.collect()) == sorted_rows(whole_file_rows)


@pytest.mark.parametrize(
    ("suffix", "whole_file_bytes"), [("", 1_000), ("", 0), (".gz", 1_000)]
)
def test_line_endings_and_empty_files_parse_consistently(
    spark, tmp_path, suffix, whole_file_bytes
):
    line_endings = ["", "\r", "\n", "\r\n", "\r\r\n", "\r\n\r", "\r\n\r\n", "\n\r"]
    texts = [
        "",
        *(
            body + ending
            for body in ("name,teamId", "name,teamId\r\na,1")
            for ending in line_endings
        ),
    ]
    (tmp_path / "teams.csv").mkdir()
    for file_id, text in enumerate(texts):
        content = gzip.compress(text.encode()) if suffix else text.encode()
        (tmp_path / "teams.csv" / f"{file_id}{suffix}").write_bytes(content)
    source = FolderSource(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    columns = ("_line_no", "_line", "_verdict")
    file_id = "bigint(replace(substring_index(_path, '/', -1), '.gz'))"
    expected = collect_sorted(
        parse_lines(uploads(spark, *texts), TEAMS), "file_id", *columns
    )
    assert (
        collect_sorted(parse_lines(source, TEAMS).selectExpr(file_id, *columns))
        == expected
    )
    assert (10, 2, "a,1\r", "cell_type") in expected
