"""Test helpers for building small exports and comparing results with DuckDB or expected rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lapstrata.definitions import build_sql_definition
from lapstrata.sources.control import series_control

CLOCK_COLUMNS = ("processed_timestamp", "committed_at")

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_COLUMNS_BY_TABLE = {
    **{
        name: [(column.name, column.type) for column in spec.columns]
        for name, spec in series_control().items()
    },
    "source_files": [
        ("file_id", "bigint"),
        ("file_name", "string"),
        ("csv_text", "string"),
    ],
}


def day(number: int) -> datetime:
    """Return the delivery timestamp for the given day number."""
    return datetime(2021, 1, number, 6)


def make_export_table(name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow export table. `delivered_at` defaults to day 1 and other columns to null."""
    columns = [*_COLUMNS_BY_TABLE[name], ("delivered_at", "timestamp_ntz")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [{"delivered_at": day(1), **row} for row in rows], schema
    )


def write_exports(output_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write one Parquet file per export table. Omitted tables are written with no rows."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in _COLUMNS_BY_TABLE:
        pq.write_table(
            make_export_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each export in `data_dir`."""
    connection = duckdb.connect()
    for name in _COLUMNS_BY_TABLE:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, optionally selecting only `columns`."""
    return sorted_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sorted_rows(rows: Iterable[Sequence]) -> list:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual_rows, expected_rows = (
        sorted_rows(zip(*table.to_pydict().values())) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def assert_matches_definition(df: DataFrame, query: Callable, data_dir: str) -> int:
    """Assert that `df` matches the query's SQL definition run in DuckDB. Return the row count."""
    expected = connect(data_dir).sql(build_sql_definition(query)).to_arrow_table()
    assert_same_rows(df.drop(*CLOCK_COLUMNS).toArrow(), expected)
    return expected.num_rows


def check_query(spark: SparkSession, query: Callable, data_dir: str) -> int:
    return assert_matches_definition(query(spark, data_dir), query, data_dir)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override config values on the shared Spark session."""
    original_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of rows its Spark jobs read from files."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = range(first_job_id, context.dagScheduler().numTotalJobs())
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11)
    return actual == expected
