"""Benchmark decontamination using a set similarity join with prefix filtering.

Each benchmark item is split into word windows, represented as sets of positional shingles. A
document span can only reach the containment threshold if it has one of the window's rarest
shingles. Shingle frequencies are therefore computed over the whole corpus, and only each window's
prefix of rare shingles is joined to the documents. Length and position filters prune candidates
where the window cannot fit, and the remaining candidates are verified against the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    expr,
    posexplode,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
)

from lapstrata.frames import Scratch
from lapstrata.llm.arrays import (
    lengths_to_offsets,
    extract_byte_ranges,
    list_array,
    parent_indices,
    concat_ranges,
)
from lapstrata.llm.documents import (
    KEY_TYPE,
    document_key,
    sanitized_text,
    drop_flagged_documents,
)
from lapstrata.llm.hashing import NOT_ALPHANUMERIC, WordBatch
from lapstrata.llm.tasks import (
    SLICE_BYTES,
    Columns,
    map_batches,
    map_texts,
    text_slices,
    workspace,
)
from lapstrata.operators.joins import lookup_join

FILTER_BITS_PER_SHINGLE = 1024
MAX_FILTER_BITS = 1 << 28
PROBES_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching benchmark text in a document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or the entire item if it is shorter. It
    matches a document span of equal length that has at least ``min_percent`` percent of its
    shingles at the same positions. 100 requires an exact match; lower values allow substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100

    def __post_init__(self) -> None:
        if (
            not 0 < self.shingle_words <= self.window_words
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(f"unusable settings: {self}")


def find_contamination(
    docs: DataFrame, benchmark_df: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matched ``spans`` and ``item_ids`` for each row.

    The benchmark must have ``item_id`` and ``text`` columns. ``n_hit`` counts the words covered by
    a matching window. Spans are maximal runs of those words, with a 0-based ``start`` and an
    exclusive ``end``. Item ids are returned as sorted strings.

    Null text has no words, and items without words produce no windows. Items with a null id still
    match but are omitted from ``item_ids``. Duplicate items count once, duplicate documents are
    each reported, and an empty benchmark matches nothing. Long texts are searched in full. Other
    columns are ignored.
    """
    report_df = _compute_contamination(docs, benchmark_df, overlap)
    return report_df.select("doc.doc_id", "n_words", "n_hit", "spans", "item_ids")


def drop_contaminated(
    docs: DataFrame, benchmark_df: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows in which ``find_contamination`` finds a match, preserving all columns."""
    return drop_flagged_documents(
        docs, _compute_contamination(docs, benchmark_df, overlap).filter("n_hit > 0")
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """Single-hash Bloom filter that discards most non-matching shingles before the shuffle.

    Its size is capped at MAX_FILTER_BITS, so it can be broadcast regardless of benchmark size.
    False positives are removed by the join.
    """

    bits: np.ndarray
    lengths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame, count: int, lengths: list[int]) -> _ShingleFilter:
        num_bits = min(MAX_FILTER_BITS, FILTER_BITS_PER_SHINGLE << count.bit_length())
        blocks = (
            shingles.groupBy(expr(f"(shingle & {num_bits - 1}) DIV 64 AS cell"))
            .agg(expr("bit_or(shiftleft(1L, int(shingle & 63))) AS bits"))
            .toArrow()
        )
        bits = np.zeros(num_bits // 64, np.int64)
        bits[blocks["cell"].to_numpy()] = blocks["bits"].to_numpy()
        return cls(bits, lengths)

    def passing(self, words: WordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of start word indices and hashes for shingles that pass the filter."""
        for length in self.lengths:
            hashes = words.run_hashes(length)
            blocks = self.bits[(hashes >> 6) & (len(self.bits) - 1)]
            candidates = np.flatnonzero((blocks >> (hashes & 63)) & 1)
            for start in range(0, len(candidates), PROBES_PER_BATCH):
                positions = candidates[start : start + PROBES_PER_BATCH]
                yield positions, hashes[positions]


def _compute_contamination(
    docs: DataFrame, benchmark_df: DataFrame, overlap: OverlapConfig
) -> DataFrame:
    texts_df = docs.select(document_key(docs), sanitized_text(docs))
    with workspace(docs.sparkSession, "decontamination") as checkpoints:
        windows_df, window_metrics = checkpoints.keep_counted(
            _windows(benchmark_df, overlap), lengths="collect_set(shingle_words)"
        )
        prefixes_df, prefix_filter = _build_prefix_index(
            texts_df, windows_df, window_metrics, overlap, checkpoints
        )
        probes_df = checkpoints.keep(_build_probes(texts_df, prefix_filter, overlap))
        matches_df = checkpoints.keep(
            _find_occurrences(probes_df.filter("shingle IS NOT NULL"), prefixes_df)
        )

        item_windows_df = windows_df.select("phrase", "item_id").distinct()
        items_df = (
            matches_df.select("doc", "phrase")
            .distinct()
            .join(item_windows_df, "phrase")
        )
        items_df = items_df.groupBy("doc").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        word_counts_df = probes_df.filter("shingle IS NULL").select("doc", "n_words")
        report_df = lookup_join(
            word_counts_df,
            _merge_spans(matches_df).join(items_df, "doc"),
            ["doc"],
            "left",
        )
        array_defaults = {
            name: coalesce(name, array()) for name in ("spans", "item_ids")
        }
        return checkpoints.result(
            report_df.withColumns(array_defaults).fillna({"n_hit": 0})
        )


def _windows(benchmark_df: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Split benchmark items into sliding windows, each with a ``phrase`` and hashed ``shingles``."""

    def extract_windows(batch: pa.RecordBatch) -> Columns:
        words = WordBatch.of(batch["text"], NOT_ALPHANUMERIC)
        starts, offsets = words.run_starts(overlap.window_words)
        item_indices = parent_indices(offsets)
        lengths = np.minimum(words.counts[item_indices], overlap.window_words)
        shingle_words = np.minimum(lengths, overlap.shingle_words)
        shingle_counts = lengths - shingle_words + 1
        shingles = words.run_hashes(overlap.shingle_words)[
            concat_ranges(starts, shingle_counts)
        ]
        return {
            "item_id": batch["item_id"].take(item_indices),
            "phrase": extract_byte_ranges(
                words.data, words.starts[starts], words.ends[starts + lengths - 1]
            ),
            "shingle_words": shingle_words,
            "shingles": list_array(shingles, lengths_to_offsets(shingle_counts)),
        }

    items_df = benchmark_df.select(
        col("item_id").cast("string"), sanitized_text(benchmark_df)
    )
    schema = "item_id string, phrase string, shingle_words int, shingles array<bigint>"
    windows_df = map_texts(
        items_df, extract_windows, schema, SLICE_BYTES // overlap.window_words
    )
    return windows_df.withColumn("phrase", regexp_replace("phrase", " +", " "))


def _build_prefix_index(
    texts_df: DataFrame,
    windows_df: DataFrame,
    window_metrics: dict,
    overlap: OverlapConfig,
    checkpoints: Scratch,
) -> tuple[DataFrame, _ShingleFilter]:
    """Index each distinct window's rarest shingles, one more than the allowed mismatch count."""
    shingles_df = windows_df.dropDuplicates(["phrase"]).select(
        "phrase",
        "shingle_words",
        size("shingles").alias("size"),
        ceil(size("shingles") * overlap.min_percent / 100).alias("required"),
        posexplode("shingles").alias("offset", "shingle"),
    )
    benchmark_filter = texts_df.sparkSession.sparkContext.broadcast(
        _ShingleFilter.of(
            shingles_df, window_metrics["rows"], window_metrics["lengths"]
        )
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_slices(batches, SLICE_BYTES):
            for _, hashes in benchmark_filter.value.passing(
                WordBatch.of(batch["text"], NOT_ALPHANUMERIC)
            ):
                yield dict(
                    zip(("shingle", "count"), np.unique(hashes, return_counts=True))
                )

    counts_df = map_batches(
        texts_df.select("text"), count_shingles, "shingle bigint, count bigint"
    )
    frequencies_df = counts_df.groupBy("shingle").agg(F.sum("count").alias("frequency"))
    frequency_window = Window.partitionBy("phrase").orderBy(
        "frequency", "shingle", "offset"
    )
    prefixes_df, prefix_metrics = checkpoints.keep_counted(
        lookup_join(shingles_df, frequencies_df, ["shingle"], "left")
        .withColumn("rarity", row_number().over(frequency_window))
        .filter("rarity <= size - required + 1 AND frequency IS NOT NULL")
    )
    benchmark_filter.unpersist()
    return prefixes_df, _ShingleFilter.of(
        prefixes_df, prefix_metrics["rows"], window_metrics["lengths"]
    )


def _build_probes(
    texts_df: DataFrame, prefix_filter: _ShingleFilter, overlap: OverlapConfig
) -> DataFrame:
    """Emit each candidate shingle with its context, plus one row with a null shingle per text."""
    broadcast_filter = texts_df.sparkSession.sparkContext.broadcast(prefix_filter)

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in text_slices(batches, SLICE_BYTES):
            words = WordBatch.of(batch["text"], NOT_ALPHANUMERIC)
            null_columns = dict.fromkeys(
                ("shingle", "position", "lead", "context"), pa.nulls(len(batch))
            )
            yield {"doc": batch["doc"], "n_words": words.counts, **null_columns}
            for positions, hashes in broadcast_filter.value.passing(words):
                doc_indices = words.text_of(positions)
                first_word = np.maximum(
                    positions - overlap.window_words + 1, words.bounds[doc_indices]
                )
                last_word = (
                    np.minimum(
                        positions + overlap.window_words, words.bounds[doc_indices + 1]
                    )
                    - 1
                )
                yield {
                    "doc": batch["doc"].take(doc_indices),
                    "n_words": words.counts[doc_indices],
                    "shingle": hashes,
                    "position": positions - words.bounds[doc_indices],
                    "lead": positions - first_word,
                    "context": extract_byte_ranges(
                        words.data, words.starts[first_word], words.ends[last_word]
                    ),
                }

    probe_schema = "shingle bigint, position bigint, lead int, context string"
    return map_batches(
        texts_df, generate_probes, f"doc {KEY_TYPE}, n_words bigint, {probe_schema}"
    )


def _find_occurrences(probes_df: DataFrame, prefixes_df: DataFrame) -> DataFrame:
    """Return the document and word span of each verified window match."""
    matching_shingle_count = """
        size(filter(sequence(1, size),
                    at -> slice(seen, at, shingle_words) = slice(words, at, shingle_words)))
    """
    return (
        probes_df.withColumn("context", split("context", " +"))
        .join(prefixes_df.withColumn("words", split("phrase", " ")), "shingle")
        .withColumn("start", expr("position - offset"))
        .filter("size(words) <= n_words AND start BETWEEN 0 AND n_words - size(words)")
        .withColumn(
            "seen", expr("slice(context, greatest(lead - offset, 0) + 1, size(words))")
        )
        .filter(
            f"seen = words OR (required < size AND {matching_shingle_count} >= required)"
        )
        .selectExpr("doc", "phrase", "start", "start + size(words) AS end")
    )


def _merge_spans(matches_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent match spans within each document."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches_df.select("doc", "start", "end")
        .distinct()
        .withColumn("after_gap", col("start") > max_previous_end)
        .withColumn("span", count_if("after_gap").over(doc_window))
        .groupBy("doc", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
