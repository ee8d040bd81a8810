"""Helpers to run NumPy code in Spark tasks with bounded memory and checkpoint multi-step jobs."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lapstrata.frames import Scratch
from lapstrata.llm.arrays import lengths_to_offsets, batch_ranges
from lapstrata.storage import Location, ScratchFolder

# Column values by name, in any form that Arrow can convert.
Columns = Mapping[str, Any]

# Spark sizes Arrow batches mainly by row count, so text batches are sliced again by byte size.
SLICE_BYTES = 1 << 20

_STEP_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_contexts_with_package: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Run ``func`` with ``mapInArrow``, converting the columns it yields to the given schema."""
    ship_package_to_workers(df.sparkSession)
    schema = arrow_schema(schema_ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema)

    return df.mapInArrow(process_partition, schema_ddl)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices with about ``slice_bytes`` in their ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, text_slices(batches, slice_bytes)), schema_ddl
    )


def text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in batch_ranges(lengths_to_offsets(sizes), slice_bytes):
            yield batch.slice(start, end - start)


def arrow_schema(schema_ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def workspace(spark: SparkSession, job_name: str) -> Iterator[Scratch]:
    """Yield a checkpoint store for a job that materializes the output of each step.

    Temporarily enables eager shuffle file cleanup, since no step reads an earlier step's shuffle
    files, and limits Arrow batch size, since each batch has several copies in off-heap memory.
    """
    original_conf = {key: spark.conf.get(key) for key in _STEP_SPARK_CONF}
    for key, value in _STEP_SPARK_CONF.items():
        spark.conf.set(key, value)
    try:
        with Scratch(spark, job_name) as checkpoints:
            yield checkpoints
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def ship_package_to_workers(spark: SparkSession) -> None:
    """Make this package importable in Python workers, unless it was loaded from an archive."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{ScratchFolder(spark, 'code').absolute()}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    Location(spark, zip_path).write_once(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path)
    _contexts_with_package.add(spark.sparkContext)
