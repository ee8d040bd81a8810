"""Split large texts across tasks to parallelize work that is normally sequential.

Each text is split into overlapping chunks, which are scanned independently for stable boundaries.
Adjacent chunks are aligned at their first common boundary. If any pair has none, the text is split
again with a larger overlap. In the worst case it becomes a single chunk, so the result never
depends on the chunk configuration.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    bool_or,
    col,
    expr,
    isnull,
    lag,
    lead,
    map_keys,
    octet_length,
    sha2,
    unhex,
    when,
)

from lapstrata.frames import Scratch, union_all
from lapstrata.llm.documents import document_id, sanitized_text
from lapstrata.llm.tasks import Columns, map_batches, map_texts

CHUNK_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class ChunkConfig:
    """Chunks start every ``step`` characters and overlap by ``overlap`` characters."""

    step: int = 1 << 15
    overlap: int = 1 << 7

    def __post_init__(self) -> None:
        if not 0 < self.overlap <= self.step:
            raise ValueError(f"unusable settings: {self}")

    def widened(self) -> ChunkConfig:
        return ChunkConfig(
            max(self.step, CHUNK_GROWTH_FACTOR * self.overlap),
            CHUNK_GROWTH_FACTOR * self.overlap,
        )

    def divide(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Separate documents that fit in one chunk from longer ones, as ``doc_id`` and ``text``.

        Long documents also get a content hash, ``digest``, so duplicate texts are processed once.
        """
        texts_df = docs.select(document_id(docs), sanitized_text(docs))
        is_long = octet_length("text") > self.step + self.overlap
        digest = unhex(sha2("text", 256))
        return texts_df.filter(~is_long), texts_df.filter(is_long).withColumn(
            "digest", digest
        )


class ChunkScan(NamedTuple):
    """A chunk's stable boundaries (character offsets), unit count before each, and total units."""

    boundaries: np.ndarray
    units_before: np.ndarray
    units: int


def build_aligned_chunks(
    texts_df: DataFrame,
    scan: Callable[[str], ChunkScan],
    config: ChunkConfig,
    checkpoints: Scratch,
) -> DataFrame:
    """Return each distinct ``digest``'s chunks as ``number``, ``text``, ``begin`` and ``units``.

    Each chunk is assigned ``units`` units (such as pre-tokens) from character offset ``begin``.
    Ordered by ``number``, the chunks cover every unit of the text exactly once.
    """
    aligned_dfs = []
    while True:
        chunks_df = _split_into_chunks(texts_df, config).dropDuplicates(
            ["digest", "number"]
        )
        scanned_df = checkpoints.keep(_scan_chunks(chunks_df, scan, config))
        alignment_df, metrics = checkpoints.keep_counted(
            _align_chunk_boundaries(scanned_df), failed="count_if(failed)"
        )
        chunks_df = scanned_df.select("digest", "number", "text")
        aligned_dfs.append(
            chunks_df.join(
                alignment_df.filter("NOT failed").drop("failed"), ["digest", "number"]
            )
        )
        if not metrics["failed"]:
            return union_all(aligned_dfs)
        texts_df = checkpoints.keep(
            texts_df.join(alignment_df.filter("failed"), "digest", "left_semi")
        )
        config = config.widened()


def _split_into_chunks(texts_df: DataFrame, config: ChunkConfig) -> DataFrame:
    step, overlap = config.step, config.overlap

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for digest, text_scalar in zip(batch["digest"], batch["text"]):
                text = text_scalar.as_py()
                chunk_indices = range(max(1, math.ceil((len(text) - overlap) / step)))
                yield {
                    "digest": pa.repeat(digest, len(chunk_indices)),
                    "number": chunk_indices,
                    "text": [
                        text[n * step : (n + 1) * step + overlap] for n in chunk_indices
                    ],
                }

    schema = "digest binary, number int, text string"
    return map_batches(texts_df.select("digest", "text"), split_texts, schema)


def _scan_chunks(
    chunks_df: DataFrame, scan: Callable[[str], ChunkScan], config: ChunkConfig
) -> DataFrame:
    """Scan chunks, mapping each boundary in their two overlaps to the preceding unit count."""

    def get_overlap_boundaries(result: ChunkScan, start: int) -> list[tuple[int, int]]:
        overlap_slice = slice(
            *np.searchsorted(result.boundaries, [start, start + config.overlap])
        )
        offsets = result.boundaries[overlap_slice] - start
        return list(zip(offsets.tolist(), result.units_before[overlap_slice].tolist()))

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        results = [scan(text) for text in batch["text"].to_pylist()]
        return {
            **dict(zip(batch.column_names, batch.columns)),
            "head": [get_overlap_boundaries(result, 0) for result in results],
            "tail": [get_overlap_boundaries(result, config.step) for result in results],
            "total": [result.units for result in results],
        }

    scan_schema = "head map<int, int>, tail map<int, int>, total int"
    return map_texts(
        chunks_df, scan_batch, f"digest binary, number int, text string, {scan_schema}"
    )


def _align_chunk_boundaries(scanned_df: DataFrame) -> DataFrame:
    """Assign each chunk its units, setting ``failed`` if any chunks of its text do not align."""
    text_window = Window.partitionBy("digest")
    ordered_window = text_window.orderBy("number")
    common_boundaries = array_intersect(
        map_keys(lag("tail").over(ordered_window)), map_keys("head")
    )
    return (
        scanned_df.drop("text")
        .withColumn(
            "begin", when(col("number") == 0, 0).otherwise(array_min(common_boundaries))
        )
        .withColumn("end", lead("begin").over(ordered_window))
        .select(
            "digest",
            "number",
            "begin",
            expr(
                "coalesce(tail[end], total) - if(number = 0, 0, head[begin]) AS units"
            ),
            bool_or(isnull("begin")).over(text_window).alias("failed"),
        )
    )
