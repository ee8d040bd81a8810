"""DataFrame helpers for writing with metrics, checkpointing and running concurrent jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapstrata.storage import ScratchFolder

Item = TypeVar("Item")
Result = TypeVar("Result")
# Callback that saves a configured DataFrameWriter to a path.
SaveFn = Callable[[DataFrameWriter, str], None]

MAX_CONCURRENT_JOBS = 10
# Every task writes files for each batch in a pass, so large backlogs are split into several passes.
MAX_BATCHES_PER_PASS = 32

PART_COLUMN = "_part"

# A directory is only read after its writer publishes the path, so no _SUCCESS file is needed.
_NO_SUCCESS_FILE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
# Batches are retained indefinitely, so size matters. Parquet v2 delta-encodes ids and timestamps.
_COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def write_with_metrics(
    rows: DataFrame,
    path: str,
    save: SaveFn = DataFrameWriter.parquet,
    keep: str | None = None,
    **aggregates: str,
) -> dict[str, Any]:
    """Write Parquet to a new directory and evaluate SQL aggregates in the same pass.

    Returns the value of each of ``aggregates``, plus the row count as ``rows``. Metrics cover all
    input rows, including those that the ``keep`` predicate excludes from the write. They are
    collected in the write stage, where Spark counts a retried task only once.
    """
    aggregates = {"rows": "count(1)", **aggregates}
    observation = Observation()
    metrics = (
        expr(f"{aggregate} AS `{name}`") for name, aggregate in aggregates.items()
    )
    observed_df = rows.observe(observation, *metrics)
    output_df = observed_df.where(keep) if keep else observed_df
    save(output_df.write.options(**_NO_SUCCESS_FILE_OPTIONS), path)
    return observation.get


def write_parts(
    rows: DataFrame, path: str, parts: int, save: SaveFn = DataFrameWriter.parquet
) -> list[int]:
    """Write rows partitioned by the 0-based PART_COLUMN and return each partition's row count.

    Rows with a null PART_COLUMN are not written.
    """

    def save_partitioned(writer: DataFrameWriter, output_path: str) -> None:
        save(
            writer.options(**_COMPACT_PARQUET_OPTIONS).partitionBy(PART_COLUMN),
            output_path,
        )

    aggregates = {
        f"part_{part}": f"count_if({PART_COLUMN} = {part})" for part in range(parts)
    }
    counts = write_with_metrics(
        rows, path, save_partitioned, keep=f"{PART_COLUMN} IS NOT NULL", **aggregates
    )
    return [counts[name] for name in aggregates]


def part_folder(base_path: str, part: int) -> str:
    """Return the directory of a ``write_parts`` partition. Empty partitions have no directory."""
    return f"{base_path}/{PART_COLUMN}={part}"


class Scratch:
    """Materializes intermediate results as Parquet in the shared checkpoint directory.

    A checkpoint truncates lineage, survives executor loss and gives Spark accurate size statistics
    for choosing broadcast joins. It is retained until it is released, the ``with`` block exits or
    the application ends.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._purpose = purpose
        self._folders: dict[DataFrame, ScratchFolder] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.clear()

    def keep(self, rows: DataFrame) -> DataFrame:
        return self.keep_counted(rows)[0]

    def keep_counted(
        self, rows: DataFrame, **aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        folder = ScratchFolder(self._spark, self._purpose)
        path = f"{folder.absolute()}/rows"
        metrics = write_with_metrics(rows, path, **aggregates)
        checkpoint_df = self._spark.read.schema(rows.schema).parquet(path)
        self._folders[checkpoint_df] = folder
        return checkpoint_df, metrics

    def result(self, rows: DataFrame) -> DataFrame:
        """Create a checkpoint that the caller can still read after the ``with`` block exits."""
        return self.hand_over(self.keep(rows))

    def hand_over(self, checkpoint_df: DataFrame) -> DataFrame:
        """Exclude an existing checkpoint from cleanup when the ``with`` block exits."""
        del self._folders[checkpoint_df]
        return checkpoint_df

    def release(self, *checkpoint_dfs: DataFrame) -> None:
        """Delete the files of checkpoints that will not be read again."""
        for df in checkpoint_dfs:
            self._folders.pop(df).remove()

    def clear(self) -> None:
        self.release(*self._folders)


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently, so small tables are not blocked by large ones.

    All jobs run to completion before the first failure, in ``items`` order, is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from a job's summary rows and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
