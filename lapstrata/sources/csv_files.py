"""CSV sources: a table of uploaded file contents, or a source folder.

Both return numbered lines with the same schema, so all downstream processing is shared:

- ``file_id``, ``_file_name``, ``_path`` (null for uploads) and ``delivered_at`` identify the file;
- ``_line_no`` is 1-based and ``_line`` is the text; even an empty file has a line 1;
- ``_width`` and ``_positions`` describe the file's header, see ``locate_columns``.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import cached_property
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_set,
    count,
    expr,
    first,
    lit,
    struct,
)

from lapstrata.errors import MissingSourceError
from lapstrata.frames import Scratch, create_report_df
from lapstrata.functions.csv_cells import (
    first_line_of,
    first_record_of,
    lines_of,
    records_of,
)
from lapstrata.functions.sql_text import string_in, string_literal
from lapstrata.functions.stamps import (
    DELIVERED_AT,
    parse_stamp,
    timestamp_in,
    stamp_literal,
)
from lapstrata.operators.joins import lookup_join
from lapstrata.sources.control import TableSpec
from lapstrata.sources.csv_headers import locate_columns
from lapstrata.storage import Location, estimated_bytes, list_input_files

UPLOADS_FILE = "source_files.parquet"
UPLOAD_COLUMNS = (
    f"file_id bigint, file_name string, csv_text string, {DELIVERED_AT} timestamp_ntz"
)
WHOLE_FILE_BYTES = 16 * 1024 * 1024
# Minimum size at which a table's files justify the fixed cost of a separate scan.
BULKY_BYTES = 128 * 1024 * 1024

_MIN_TASK_BYTES = 512 * 1024
_MAX_TASK_BYTES = 128 * 1024 * 1024
# Spark's default minimum shuffle partition size, which leaves cores idle on a small table.
_MIN_SHUFFLE_BYTES = 1024 * 1024
_LINES_PER_BLOCK = 1_024
_FILE_COLUMNS = ("file_id", "_file_name", "_path", DELIVERED_AT, "_width", "_positions")
_COMPRESSED = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"
_LINE_NUMBER_EXPR = "serial + offset"
# Makes the text reader skip records over this length instead of buffering them in memory.
_LINE_LENGTH_OPTIONS = {
    "mapreduce.input.linerecordreader.line.maxlength": WHOLE_FILE_BYTES
}

# Delivery timestamps by file name, oldest first.
Deliveries = Mapping[str, Sequence[datetime]]


class CsvSource(Protocol):
    def batches(self, file_names: Sequence[str]) -> Deliveries:
        """Return the delivery timestamps for each file name."""

    def is_bulky(self, file_name: str, timestamps: Sequence[datetime]) -> bool:
        """Return whether these deliveries of a file are large and can be scanned separately."""

    def lines(
        self,
        specs: Sequence[TableSpec],
        deliveries: Deliveries | None = None,
        unlisted: bool = False,
    ) -> DataFrame:
        """Read the tables' lines in a single scan, from the given deliveries or all by default.

        With ``unlisted``, files that match no table are included and marked as unusable.
        """

    def release(self) -> None:
        """Release intermediate storage. Previously returned DataFrames must not be read again."""


class Uploads:
    """CSV files stored in a table, with one row holding the full text of each file.

    With ``multiline``, a line break inside a quoted cell is part of the cell, and the source
    numbers and returns records instead of lines.
    """

    def __init__(self, files_df: DataFrame, multiline: bool = False):
        self.files = files_df
        self._multiline = multiline

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, multiline: bool = False
    ) -> Uploads:
        return cls(
            spark.read.schema(UPLOAD_COLUMNS).parquet(f"{folder}/{UPLOADS_FILE}"),
            multiline,
        )

    def batches(self, file_names: Sequence[str]) -> Deliveries:
        matched_df = self.files.filter(col("file_name").isin(list(file_names)))
        timestamps_df = matched_df.groupBy("file_name").agg(
            array_sort(collect_set(DELIVERED_AT))
        )
        return {name: [] for name in file_names} | dict(timestamps_df.collect())

    def is_bulky(self, file_name: str, timestamps: Sequence[datetime]) -> bool:
        """Always return False: scanning for one file name also reads the other files' text."""
        return False

    def lines(
        self,
        specs: Sequence[TableSpec],
        deliveries: Deliveries | None = None,
        unlisted: bool = False,
    ) -> DataFrame:
        files_df = self.files.selectExpr("*", "CAST(NULL AS string) AS _path")
        file_names = [spec.file_name for spec in specs]
        if deliveries is not None:
            predicates = (
                f"file_name = {string_literal(name)} AND {timestamp_in(DELIVERED_AT, deliveries[name])}"
                for name in file_names
            )
            files_df = files_df.filter(" OR ".join(predicates))
        elif not unlisted:
            files_df = files_df.filter(string_in("file_name", file_names))
        # Parsing costs far more than shuffling text. Repartition to spread a long file over many
        # tasks and co-locate a batch's short files, so that few tasks write to the batch's folder.
        lines_df = _explode_lines(files_df, specs, self._multiline)
        blocks_df = lines_df.selectExpr(
            "*", f"_line_no DIV {_LINES_PER_BLOCK} AS _block"
        )
        partition_key = ("_file_name", DELIVERED_AT, "_block")
        cores = files_df.sparkSession.sparkContext.defaultParallelism
        if estimated_bytes(self.files) < min(
            cores * _MIN_SHUFFLE_BYTES, WHOLE_FILE_BYTES
        ):
            return blocks_df.repartition(cores, *partition_key).drop("_block")
        return blocks_df.hint("rebalance", *partition_key).drop("_block")

    def release(self) -> None:
        """No-op: this source has no intermediate storage."""


class _DeliveredPath(NamedTuple):
    """A delivered file or folder of files, with its logical file name and delivery timestamp."""

    path: str
    file_name: str
    stamp: datetime


class FolderSource:
    """CSV files on a file system.

    A subfolder named with an ISO 8601 timestamp, such as ``20240301T060000``, holds the delivery
    for that time. Top-level files form an additional delivery with the timestamp ``stamp``.
    If it is omitted, each uses its modification time, so it only counts as new when it changes.
    Within a delivery, ``results.csv`` can be a file or a folder of files.

    Small files are read whole, in one pass. Large and compressed files are read line by line, with
    the same result, so that a huge file is spread over many tasks. ``multiline`` files can only
    be read whole.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stamp: datetime | None = None,
        multiline: bool = False,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ):
        if not (folder := Location(spark, path)).exists():
            raise MissingSourceError(f"there is no source folder {path}")
        self.spark = spark
        self.path = folder.absolute()
        self._stamp = stamp
        self._multiline = multiline
        self._scratch = Scratch(spark, "lines")
        self._by_lines = (
            f"(_metadata.file_size > {whole_file_bytes} "
            f"OR _metadata.file_name RLIKE r'{_COMPRESSED}')"
        )

    def batches(self, file_names: Sequence[str]) -> Deliveries:
        return {
            name: sorted({entry.stamp for entry in self._places(name)})
            for name in file_names
        }

    def is_bulky(self, file_name: str, timestamps: Sequence[datetime]) -> bool:
        input_paths = [
            entry for entry in self._places(file_name) if entry.stamp in timestamps
        ]
        return estimated_bytes(self._read(input_paths, "binaryFile")) >= BULKY_BYTES

    def lines(
        self,
        specs: Sequence[TableSpec],
        deliveries: Deliveries | None = None,
        unlisted: bool = False,
    ) -> DataFrame:
        file_names = {spec.file_name for spec in specs}
        if unlisted:
            file_names |= {
                name for name in self._entries if not name.endswith(".parquet")
            }
        input_paths = [
            entry
            for name in sorted(file_names)
            for entry in self._places(name)
            if deliveries is None or entry.stamp in deliveries[name]
        ]
        if not input_paths:
            return Uploads(create_report_df(self.spark, [], UPLOAD_COLUMNS)).lines(
                specs
            )
        listing_df = self._read(input_paths, "binaryFile")
        nonempty_count, large_file_count, total_bytes = listing_df.selectExpr(
            "count(*)", f"count_if({self._by_lines})", "coalesce(sum(length), 0)"
        ).first()

        if self._multiline:
            whole_files_df = self._read(input_paths, "text", wholetext=True)
        else:
            whole_files_df = listing_df.filter(
                f"NOT {self._by_lines}"
            ).withColumnRenamed("content", "value")
        text_df = whole_files_df.selectExpr(
            f"{_decode_uri('_metadata.file_path')} AS _path",
            f"{_strip_bom('CAST(value AS string)')} AS csv_text",
        )
        scanned_paths_df = text_df.select("_path")
        large_file_lines_df = None
        if large_file_count and not self._multiline:
            splits_df, large_file_lines_df = self._lines_of_large_files(
                specs, input_paths
            )
            scanned_paths_df = scanned_paths_df.union(splits_df.select("_path"))
        # Empty files produce no rows when scanned, but must still be reported.
        all_files_df, file_count = list_input_files(listing_df)
        if file_count > nonempty_count or large_file_count:
            placeholders_df = all_files_df.selectExpr(
                f"{_decode_uri('uri')} AS _path", "'' AS csv_text"
            )
            text_df = text_df.unionByName(
                placeholders_df.join(scanned_paths_df, "_path", "left_anti")
            )
        num_partitions = self._tasks_for(total_bytes)
        files_df = _with_file_metadata(text_df.coalesce(num_partitions), input_paths)
        if total_bytes <= WHOLE_FILE_BYTES:
            # For small inputs, a shuffle is cheaper than every task writing to every batch. For
            # larger inputs, skew would make the task with the largest batch a straggler.
            files_df = files_df.repartition(num_partitions, "file_name", DELIVERED_AT)
        lines_df = _explode_lines(files_df, specs, self._multiline)
        return (
            lines_df
            if large_file_lines_df is None
            else lines_df.unionByName(large_file_lines_df)
        )

    def release(self) -> None:
        self._scratch.clear()

    @cached_property
    def _entries(self) -> dict[str, dict[str, datetime | None]]:
        """Map each file name to its paths and their delivery timestamps (None if not yet known)."""
        paths_by_name = defaultdict(dict)
        for entry in Location(self.spark, self.path).children():
            try:
                timestamp = parse_stamp(entry)
            except ValueError:
                paths_by_name[entry][f"{self.path}/{entry}"] = self._stamp
                continue
            for file_name in Location(self.spark, f"{self.path}/{entry}").children():
                paths_by_name[file_name][f"{self.path}/{entry}/{file_name}"] = timestamp
        return dict(paths_by_name)

    def _places(self, file_name: str) -> list[_DeliveredPath]:
        timestamps = self._entries.get(file_name, {})
        timestamps |= {
            path: self._written_at(path)
            for path, ts in timestamps.items()
            if ts is None
        }
        return [_DeliveredPath(path, file_name, ts) for path, ts in timestamps.items()]

    def _written_at(self, path: str) -> datetime:
        """Return the modification time of a file, or of the latest file in a folder."""
        location = Location(self.spark, path)
        millis = None
        if not location.is_file():
            files_df = self.spark.read.load(
                path, "binaryFile", recursiveFileLookup=True
            )
            (millis,) = files_df.selectExpr(
                "unix_millis(max(modificationTime))"
            ).first()
        if millis is None:
            return location.modified_at()
        return datetime(1970, 1, 1) + timedelta(milliseconds=millis)

    def _read(
        self, input_paths: Iterable[_DeliveredPath], kind: str, **options: object
    ) -> DataFrame:
        paths = [entry.path for entry in input_paths]
        return self.spark.read.load(paths, kind, recursiveFileLookup=True, **options)

    def _tasks_for(self, total_bytes: int) -> int:
        """Choose a task count from the input size to avoid writing many small files.

        By default, Spark gives each task only a few dozen small files, and each task writes files.
        """
        cores = self.spark.sparkContext.defaultParallelism
        task_bytes = min(max(total_bytes / cores, _MIN_TASK_BYTES), _MAX_TASK_BYTES)
        return max(math.ceil(total_bytes / task_bytes), 1)

    def _lines_of_large_files(
        self, specs: Sequence[TableSpec], input_paths: Sequence[_DeliveredPath]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the files' input splits and their lines, numbered without shuffling the lines.

        A line's number is its position in its split plus the line count of the preceding splits.
        The lines are checkpointed first because split boundaries can differ between scans.
        """
        lines_df, metrics = self._scratch.keep_counted(
            self._records(input_paths, "\n"), any_cr=r"bool_or(endswith(record, '\r'))"
        )
        cumulative_window = Window.partitionBy("uri").orderBy("split")
        splits_df = (
            lines_df.groupBy("uri", "split")
            .agg(
                count("*").alias("lines"),
                F.min(struct("serial", "record")).alias("first"),
            )
            .withColumn(
                "offset",
                F.sum("lines").over(cumulative_window)
                - expr("lines + first.serial - 1"),
            )
            .withColumn("header", first("first.record").over(cumulative_window))
            .withColumn("last_no", F.sum("lines").over(Window.partitionBy("uri")))
            .withColumn("_path", expr(_decode_uri("uri")))
        )
        splits_df = splits_df.withColumn("crlf", lit(False))
        if metrics["any_cr"]:
            numbered_df = lookup_join(lines_df, splits_df, ["uri", "split"]).withColumn(
                "number", expr(_LINE_NUMBER_EXPR)
            )
            splits_df = splits_df.drop("crlf").join(
                self._ending_in_crlf(numbered_df, input_paths), "uri", "left"
            )

        def strip_line_ending(record: str, line_number: str) -> str:
            ends_in_crlf = (
                rf"endswith({record}, '\r') AND ({line_number} < last_no OR crlf)"
            )
            stripped = f"CAST(substr(binary({record}), 1, octet_length({record}) - 1) AS string)"
            return f"if({ends_in_crlf}, {stripped}, {record})"

        splits_df = splits_df.withColumn(
            "header", expr(strip_line_ending("header", "1"))
        )
        splits_df = self._scratch.keep(
            _with_header_metadata(_with_file_metadata(splits_df, input_paths), specs)
        )
        return splits_df, lookup_join(lines_df, splits_df, ["uri", "split"]).selectExpr(
            *_FILE_COLUMNS,
            f"{_LINE_NUMBER_EXPR} AS _line_no",
            f"{strip_line_ending('record', _LINE_NUMBER_EXPR)} AS _line",
        )

    def _ending_in_crlf(
        self, lines_df: DataFrame, input_paths: Sequence[_DeliveredPath]
    ) -> DataFrame:
        """Find files that end in CRLF, which looks the same as a trailing CR when split on LF.

        When split on CR, such a file has one more LF-only record than its lines account for.
        """
        leading_cr_df = lines_df.filter(r"startswith(record, '\r')")
        before_cr_df = leading_cr_df.selectExpr("uri", "number - 1 AS number")
        after_cr_df = lines_df.filter(
            r"endswith(record, '\r') OR (number = 1 AND record = '')"
        )
        expected_lf_df = after_cr_df.join(
            before_cr_df, ["uri", "number"], "left_semi"
        ).select("uri")
        actual_lf_df = self._records(input_paths, "\r", **_LINE_LENGTH_OPTIONS).filter(
            r"record = '\n'"
        )
        return (
            actual_lf_df.select("uri")
            .exceptAll(expected_lf_df)
            .withColumn("crlf", lit(True))
        )

    def _records(
        self, input_paths: Sequence[_DeliveredPath], separator: str, **options: object
    ) -> DataFrame:
        text_df = self._read(input_paths, "text", lineSep=separator, **options)
        return text_df.filter(self._by_lines).selectExpr(
            "_metadata.file_path AS uri",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS serial",
            "value AS record",
        )


def _explode_lines(
    files_df: DataFrame, specs: Sequence[TableSpec], multiline: bool
) -> DataFrame:
    get_header, split_text = (
        (first_record_of, records_of) if multiline else (first_line_of, lines_of)
    )
    return (
        _with_header_metadata(
            files_df.selectExpr("*", f"{get_header('csv_text')} AS header"), specs
        )
        .selectExpr(
            *_FILE_COLUMNS,
            f"posexplode_outer({split_text('csv_text')}) AS (index, _line)",
        )
        .selectExpr(*_FILE_COLUMNS, "coalesce(index, 0) + 1L AS _line_no", "_line")
    )


def _with_header_metadata(files_df: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    # The underscore prefix avoids name collisions with table columns.
    return locate_columns(files_df, specs).withColumnRenamed("file_name", "_file_name")


def _with_file_metadata(
    files_df: DataFrame, input_paths: Iterable[_DeliveredPath]
) -> DataFrame:
    """Add each file's logical name, delivery timestamp and a deterministic ``file_id``."""
    cases = " ".join(
        f"WHEN startswith(_path || '/', {string_literal(f'{path}/')}) THEN "
        f"({string_literal(name)} AS file_name, {stamp_literal(timestamp)} AS {DELIVERED_AT})"
        for path, name, timestamp in input_paths
    )
    enriched_df = files_df.selectExpr("*", f"CASE {cases} END AS _place").selectExpr(
        "*", "_place.*"
    )
    return enriched_df.selectExpr(
        "* EXCEPT (_place)", f"xxhash64(_path, {DELIVERED_AT}) AS file_id"
    )


def _strip_bom(text: str) -> str:
    return rf"if(startswith({text}, '\uFEFF'), substr({text}, 2), {text})"


def _decode_uri(uri: str) -> str:
    """Build SQL that normalizes a file URI to the path format of ``Location.absolute``."""
    return f"url_decode(replace(regexp_replace({uri}, '^([^:/]+):///', '$1:/'), '+', '%2B'))"
