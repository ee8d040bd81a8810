"""Small-file I/O and folder listings on any file system that Spark is configured to access.

This module handles only metadata (control files, commit records and folder names), never row data.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def modified_at(self) -> datetime:
        """Return the last modification time in UTC."""
        epoch_millis = self._files.getFileStatus(self._path).getModificationTime()
        return datetime(1970, 1, 1) + timedelta(milliseconds=epoch_millis)

    def children(self) -> list[str]:
        """Return the sorted names in this folder, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, content: str | bytes) -> None:
        """Create this file atomically, raising ``FileExistsError`` instead of overwriting it."""
        temp_file = Location(
            self._spark, f"{self._path.getParent().toString()}/_{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self.absolute()} was written by someone else")


class ScratchFolder(Location):
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach.

    It has a name of its own and is removed when the application ends, if not before.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(
            spark, f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def list_input_files(df: DataFrame) -> tuple[DataFrame, int]:
    """Return a DataFrame with the ``uri`` of each input file of ``df``, and the file count.

    Unlike a scan, this includes zero-byte files. The URIs stay in the JVM that listed them.
    """
    spark = df.sparkSession
    uris = df._jdf.inputFiles()
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uri_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(uris)
    uri_dataset = spark._jsparkSession.createDataset(uri_seq, string_encoder)
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri"), len(uris)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without reading the data; very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lapstrata-"))
    return sc.getCheckpointDir()
