"""Store a corpus as a single stream of token ids, in shards compressed with Re-Pair.

A store is a directory with two Parquet tables:

``shards`` has one row per shard of consecutive documents: their ``doc_ids`` and ``doc_tokens``, the
shard's ``n_tokens``, and its grammar as ``terminals``, ``rules``, ``lengths`` and ``sequence``.
Each grammar column holds a one-byte bit width, a little-endian 32-bit count, and the bit-packed
values, least significant bit first. ``offset`` is the shard's token offset within its ``part``,
the partition written by one task.

``parts`` has each partition's offset in the stream as ``part_start``. It is written last, so it
also serves as the store's completion marker.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, spark_partition_id, xxhash64

from lapstrata.frames import create_report_df
from lapstrata.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_lists,
    batch_ranges,
)
from lapstrata.llm.documents import document_id, sanitized_text
from lapstrata.llm.grammar import Grammar
from lapstrata.llm.tasks import Columns, map_batches, text_slices
from lapstrata.llm.vocabularies import ENCODE_BATCH_BYTES, broadcast_tokenizer

SHARD_TOKENS = 1 << 18

_GRAMMAR_FIELDS = [field.name for field in fields(Grammar)]
_SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    + ", ".join(f"{name} binary" for name in _GRAMMAR_FIELDS)
)
_PART_SCHEMA = "part int, part_start bigint"
_HEADER = struct.Struct("<BI")
# Rows are large and already compressed. Small row groups let a reader skip most of a file.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def write_token_shards(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each full text, append ``end_id``, and write to a new store in ``doc_id`` order.

    Null or empty text produces only ``end_id``. Null ids sort first, and rows with duplicate ids
    are all stored, ordered by text hash. A shard holds at most ``shard_tokens`` tokens or a single
    longer document. Empty input produces an empty store. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for batch in text_slices(batches, ENCODE_BATCH_BYTES):
            token_ids, bounds = flatten_lists(tokenizer.value.encode(batch["text"]))
            token_ids = np.insert(token_ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            for start, end in batch_ranges(bounds, shard_tokens):
                grammar = Grammar.of(token_ids[bounds[start] : bounds[end]])
                yield {
                    "part": batch["part"][:1],
                    "offset": [offset + bounds[start]],
                    "n_tokens": [bounds[end] - bounds[start]],
                    "doc_ids": [batch["doc_id"][start:end].to_pylist()],
                    "doc_tokens": [np.diff(bounds[start : end + 1])],
                    **{
                        name: [_bit_pack(getattr(grammar, name))]
                        for name in _GRAMMAR_FIELDS
                    },
                }
            offset += len(token_ids)

    # Duplicate rows can go in any order. The source partition id spreads them across partitions
    # and is stable across task retries.
    sort_keys = ["doc_id", xxhash64("text"), "origin"]
    texts_df = docs.select(
        document_id(docs), sanitized_text(docs), spark_partition_id().alias("origin")
    )
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    shards_df = map_batches(
        sorted_df.withColumn("part", spark_partition_id()), encode_shards, _SHARD_SCHEMA
    )
    shards_df.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")

    written_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    part_sizes = dict(sorted(written_df.groupBy("part").sum("n_tokens").collect()))
    part_starts = zip(
        part_sizes,
        lengths_to_offsets(np.fromiter(part_sizes.values(), np.int64)).tolist(),
    )
    create_report_df(spark, part_starts, _PART_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id``, the stream offset ``start``, ``n_tokens`` and ``ids`` for each document.

    ``ids`` holds little-endian unsigned 32-bit token ids, including the end-of-document token.
    """

    def decompress_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, grammar in _iter_shard_grammars(batches):
            bounds = lengths_to_offsets(shard["doc_tokens"])
            yield {
                "doc_id": shard["doc_ids"],
                "start": shard["start"] + bounds[:-1],
                "n_tokens": shard["doc_tokens"],
                "ids": binary_array(grammar.expand(0, shard["n_tokens"]), bounds),
            }

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(_read_shards(spark, path), decompress_documents, schema)


def read_token_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Return the tokens in ``[start, end)`` as one row of ``start`` and ``ids`` per shard.

    Only grammar rules that overlap the range are expanded. The range is clipped to the stream.
    """

    def decompress_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard, grammar in _iter_shard_grammars(batches):
            local_start, local_end = np.clip(
                np.array([start, end]) - shard["start"], 0, shard["n_tokens"]
            )
            token_ids = grammar.expand(local_start, local_end)
            yield {
                "start": [shard["start"] + local_start],
                "ids": [token_ids.tobytes()],
            }

    parts_df = (
        spark.read.schema(_PART_SCHEMA)
        .parquet(f"{path}/parts")
        .filter(col("part_start") < end)
    )
    first_part, last_part = parts_df.selectExpr(
        f"max(if(part_start <= {start}, part, 0))", "max(part)"
    ).first()
    overlapping_df = _read_shards(spark, path).filter(
        col("part").between(lit(first_part), lit(last_part))
    )
    overlapping_df = overlapping_df.filter(
        f"greatest(start, {start}) < least(start + n_tokens, {end})"
    )
    return map_batches(overlapping_df, decompress_range, "start bigint, ids binary")


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    parts_df = spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")
    return shards_df.join(parts_df, "part").withColumn(
        "start", expr("part_start + offset")
    )


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (shard,) = batch.slice(row_idx, 1).to_pylist()
            terminals, rules, lengths, sequence = (
                _bit_unpack(shard[name]) for name in _GRAMMAR_FIELDS
            )
            yield shard, Grammar(terminals, rules.reshape(-1, 2), lengths, sequence)


def _bit_pack(values: np.ndarray) -> bytes:
    bit_width = int(values.max(initial=1)).bit_length()
    bits = np.unpackbits(
        values.astype("<u4").view(np.uint8), bitorder="little"
    ).reshape(-1, 32)
    payload = np.packbits(bits[:, :bit_width], bitorder="little")
    return _HEADER.pack(bit_width, values.size) + payload.tobytes()


def _bit_unpack(data: bytes) -> np.ndarray:
    bit_width, count = _HEADER.unpack_from(data)
    payload = data[_HEADER.size :]
    int64_windows = np.ndarray(len(payload), "<i8", payload + bytes(8), strides=(1,))
    bit_offsets = np.arange(count) * bit_width
    return (
        (int64_windows[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << bit_width) - 1)
    ).astype("<u4")
