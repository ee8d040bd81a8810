"""Exact substring deduplication: remove all repeated passages of a minimum length.

The suffix array is built over phrases of about a sixth of that length rather than over bytes,
which shrinks it by a factor of the phrase length without missing any duplicates; see ``phrases``.

1. Filter out unique phrases, which cannot be part of a duplicate, leaving candidate ranges of text.
2. Sort the suffixes of all candidate ranges with the difference-cover algorithm.
3. Compare adjacent suffixes. A window inside their longest common prefix (LCP) is a duplicate,
   and a window whose core is shared with neither neighbour is unique.
4. Resolve the remaining windows, which lie at the ends of a duplicate and extend into a
   mismatched phrase, at byte precision by comparing fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, length, monotonically_increasing_id

from lapstrata.frames import Scratch, union_all
from lapstrata.llm.arrays import (
    binary_array,
    extract_byte_ranges,
    flatten_bytes,
    list_array,
    find_true_runs,
)
from lapstrata.llm.documents import KEY_TYPE, document_key, text_bytes
from lapstrata.llm.hashing import range_hashes
from lapstrata.llm.packets import repeated_places
from lapstrata.llm.phrases import MIN_WINDOW_BYTES, PhraseBatch, anchor_window_size
from lapstrata.llm.suffix_array import adjacent_prefixes
from lapstrata.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_batches,
    map_texts,
    text_slices,
    workspace,
)
from lapstrata.operators.joins import lookup_join

# Maximum windows per segment. Longer texts are split into segments whose bytes overlap.
SEGMENT_WINDOWS = 1 << 18
# Number of leading phrases used to sort suffixes. Windows spanning more are matched by fingerprint.
SORT_DEPTH = 12


def remove_repeated_passages(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes for each row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    elsewhere in any row, including self-overlaps. All copies are removed, and matches never cross
    rows. Spans are the maximal removed ranges, as ``start`` and exclusive ``end``, and may split a
    multi-byte character. Phrases and windows are compared by hashes of at least 64 bits.

    Null text is treated as empty. Each row is a separate document regardless of its id, so any
    number of duplicate rows all match each other. Long texts are searched in full. Other columns
    are ignored.
    """
    if min_bytes < MIN_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be at least {MIN_WINDOW_BYTES}")
    texts_df = docs.select(document_key(docs), text_bytes(docs))
    with workspace(docs.sparkSession, "passages") as checkpoints:
        blocks_df, stats = _build_candidate_blocks(
            *_cap_duplicate_rows(texts_df, checkpoints), min_bytes, checkpoints
        )
        lcp_df = adjacent_prefixes(
            blocks_df, stats["symbols"] or 0, SORT_DEPTH, checkpoints
        )
        blocks_with_lcp_df = checkpoints.keep(
            blocks_df.drop("values").join(lcp_df.toDF("block", "shared"), "block")
        )
        checkpoints.release(blocks_df, lcp_df)
        spans = _repeated_spans(
            blocks_with_lcp_df, stats["bytes"] or 0, min_bytes
        ).groupBy("doc")
        spans = checkpoints.result(
            spans.agg(expr("sort_array(collect_set((start, end))) AS spans"))
        )
    schema = (
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>"
    )
    return map_texts(
        lookup_join(texts_df, spans, ["doc"], "left"),
        _remove_spans,
        f"{schema}, kept binary",
    )


def _cap_duplicate_rows(
    texts_df: DataFrame, checkpoints: Scratch
) -> tuple[DataFrame, int]:
    """Return at most two copies of each row, and the total byte size of the result.

    Duplicate rows share a key, so all their matches are shuffled to one task. Two copies are
    enough to detect the same repeated passages.
    """
    counts_df, stats = checkpoints.keep_counted(
        texts_df.groupBy("doc", length("text").alias("size")).count(),
        crowded="count_if(count > 2)",
        bytes="coalesce(sum(size * least(count, 2)), 0)",
    )
    if stats["crowded"]:
        hot_keys_df = checkpoints.keep(counts_df.filter("count > 2").select("doc"))
        deduped_df = checkpoints.keep(
            lookup_join(texts_df, hot_keys_df, ["doc"], "left_semi").dropDuplicates(
                ["doc"]
            )
        )
        texts_df = union_all(
            [
                lookup_join(texts_df, hot_keys_df, ["doc"], "left_anti"),
                deduped_df,
                deduped_df,
            ]
        )
    checkpoints.release(counts_df)
    return texts_df, stats["bytes"]


def _build_candidate_blocks(
    texts_df: DataFrame, total_bytes: int, window_size: int, checkpoints: Scratch
) -> tuple[DataFrame, dict]:
    """Pack candidate ranges into blocks and return them with total symbol and byte counts.

    A candidate range is a run of windows whose cores contain no unique phrase. Each block holds
    the concatenated ``text`` of its ranges, their ``bounds`` in that text, their source ``docs``
    and ``starts``, and their phrase symbols as ``values``.
    """
    segment_starts = expr(
        f"explode(sequence(0, length(text) - {window_size}, {SEGMENT_WINDOWS})) AS start"
    )
    segments_df = texts_df.filter(length("text") >= window_size).select(
        "*", segment_starts
    )
    segments_df = segments_df.selectExpr(
        "xxhash64(doc, start) AS owner",
        "doc",
        "start",
        f"substr(text, start + 1, {SEGMENT_WINDOWS + window_size - 1}) AS text",
    )

    def extract_phrase_occurrences(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        phrases = PhraseBatch.of(batch["text"], window_size)
        symbols = phrases.symbols()
        phrase_idx = np.flatnonzero(symbols)
        segment_idx = np.searchsorted(phrases.anchor_bounds, phrase_idx, "right") - 1
        positions = phrase_idx - phrases.anchor_bounds[segment_idx]
        return (
            symbols[phrase_idx],
            symbols[phrase_idx],
            batch["owner"].to_numpy()[segment_idx],
            positions,
        )

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_slices(batches, SLICE_BYTES):
            phrases = PhraseBatch.of(batch["text"], window_size)
            starts, ends = find_true_runs(
                phrases.cores_within(_repeated_run_lengths(phrases, batch["places"]))
            )
            if len(starts):
                candidates = extract_byte_ranges(
                    phrases.data, starts, ends + window_size - 1
                )
                data, bounds = flatten_bytes(candidates)
                segment_idx = np.searchsorted(phrases.bounds, starts, "right") - 1
                offsets = (
                    batch["start"].to_numpy()[segment_idx]
                    + starts
                    - phrases.bounds[segment_idx]
                )
                yield {
                    "text": [data.tobytes()],
                    "bounds": [bounds],
                    "docs": list_array(
                        batch["doc"].take(segment_idx), [0, len(segment_idx)]
                    ),
                    "starts": [offsets],
                    "values": [
                        PhraseBatch.of(candidates, window_size).symbols().tobytes()
                    ],
                }

    estimated_phrases = 2 * total_bytes // anchor_window_size(window_size)
    sorted_df = segments_df.select("owner", "text").sortWithinPartitions("owner")
    duplicates_df = checkpoints.keep(
        repeated_places(sorted_df, extract_phrase_occurrences, estimated_phrases)
    )
    source_schema = f"docs array<{KEY_TYPE}>, starts array<bigint>"
    blocks_df = map_batches(
        lookup_join(segments_df, duplicates_df, ["owner"]),
        pack_blocks,
        f"text binary, bounds array<bigint>, {source_schema}, values binary",
    )
    blocks_and_stats = checkpoints.keep_counted(
        blocks_df.withColumn("block", monotonically_increasing_id()),
        symbols="sum(length(values) DIV 8)",
        bytes="sum(length(text))",
    )
    checkpoints.release(duplicates_df)
    return blocks_and_stats


def _repeated_run_lengths(
    phrases: PhraseBatch, repeated_positions: pa.Array
) -> np.ndarray:
    """Count the consecutive repeated phrases from each anchor, given their positions per text."""
    data, bounds = flatten_bytes(repeated_positions)
    repeated_idx = np.repeat(
        phrases.anchor_bounds[:-1], np.diff(bounds) // 4
    ) + data.view(np.int32)
    anchor_idx = np.arange(len(phrases.anchors))
    next_unique = anchor_idx.copy()
    # An owner hash collision mixes the positions of two segments, which only adds candidate text.
    next_unique[repeated_idx[repeated_idx < len(anchor_idx)]] = len(anchor_idx)
    return np.minimum.accumulate(next_unique[::-1])[::-1] - anchor_idx


class _WindowMatches(NamedTuple):
    """Match status of each window in a block, derived from the suffix array."""

    phrases: PhraseBatch
    repeated: np.ndarray
    fingerprinted: np.ndarray
    """Mask of unresolved windows, plus the first copy of each duplicate to match them against."""

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, row_idx: int, window_size: int
    ) -> _WindowMatches:
        data = np.frombuffer(batch["text"][row_idx].as_buffer(), np.uint8)
        phrases = PhraseBatch.of(
            binary_array(data, batch["bounds"][row_idx].values.to_numpy()), window_size
        )
        lcp = np.frombuffer(batch["shared"][row_idx].as_buffer(), np.int64).reshape(
            -1, 2
        )
        max_lcp = lcp.max(axis=1)
        is_candidate = phrases.cores_within(
            np.where(max_lcp < SORT_DEPTH, max_lcp, window_size)
        )
        matches_previous = phrases.windows_within(lcp[:, 0])
        return cls(
            phrases, phrases.windows_within(max_lcp), is_candidate & ~matches_previous
        )


def _repeated_spans(
    blocks_df: DataFrame, total_bytes: int, window_size: int
) -> DataFrame:
    """Return the byte range (``doc``, ``start``, ``end``) of each run of repeated windows."""

    def fingerprint_windows(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        occurrences = []
        for row_idx, block_id in enumerate(batch["block"].to_numpy()):
            phrases, _, needs_fingerprint = _WindowMatches.of(
                batch, row_idx, window_size
            )
            positions = np.flatnonzero(needs_fingerprint)
            hashes = [
                range_hashes(phrases.data, positions, positions + window_size, variant)
                for variant in (0, 1)
            ]
            occurrences.append((*hashes, np.full(len(positions), block_id), positions))
        return tuple(map(np.concatenate, zip(*occurrences)))

    def locate_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_idx in range(len(batch)):
                phrases, is_repeated, _ = _WindowMatches.of(batch, row_idx, window_size)
                is_repeated[
                    np.frombuffer(batch["places"][row_idx].as_py() or b"", np.int32)
                ] = True
                starts, ends = find_true_runs(is_repeated)
                range_idx = np.searchsorted(phrases.bounds, starts, "right") - 1
                offsets = (
                    batch["starts"][row_idx].values.to_numpy()[range_idx]
                    - phrases.bounds[range_idx]
                )
                yield {
                    "doc": batch["docs"][row_idx].values.take(range_idx),
                    "start": starts + offsets,
                    "end": ends + window_size - 1 + offsets,
                }

    matches_df = repeated_places(
        blocks_df.drop("docs", "starts"), fingerprint_windows, total_bytes
    )
    blocks_df = blocks_df.join(
        matches_df.withColumnRenamed("owner", "block"), "block", "left"
    )
    return map_batches(
        blocks_df, locate_spans, f"doc {KEY_TYPE}, start bigint, end bigint"
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    """Merge overlapping or adjacent spans and remove them from each text. Spans must be sorted."""
    texts = batch["text"].to_pylist()
    all_spans = []
    cleaned_texts = []
    for text, spans in zip(texts, batch["spans"].to_pylist()):
        merged_spans = []
        for span in spans or ():
            if merged_spans and span["start"] <= merged_spans[-1]["end"]:
                merged_spans[-1]["end"] = max(merged_spans[-1]["end"], span["end"])
            else:
                merged_spans.append(span)
        bounds = [
            0,
            *(offset for span in merged_spans for offset in span.values()),
            len(text),
        ]
        all_spans.append(merged_spans)
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    sizes = [len(text) for text in texts]
    return {
        "doc_id": batch["doc"].field(0),
        "n_bytes": sizes,
        "spans": all_spans,
        "kept": cleaned_texts,
    }
