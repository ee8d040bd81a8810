"""Distributed suffix sorting with the difference cover {1, 2} modulo 3.

Implements DC3 (Kärkkäinen, Sanders and Burkhardt, JACM 2006), using sample sort for every sort:

1. Sort the symbol triples at positions 1 and 2 modulo 3 and replace each with its rank.
2. The ranks form a text two thirds as long. Rank its suffixes recursively.
3. Merge in the remaining suffixes. Any two suffixes reach sampled positions within two steps,
   so a comparison needs at most two symbols and a rank.

A text is a DataFrame of ``block`` ids and their ``values``, a buffer of unsigned 64-bit symbols.
Strings within a block are delimited by the symbol 0. Suffixes are ordered by their first
``depth`` symbols or up to the end of their string, so the recursion ends after log3(depth) levels
regardless of repeat length. Tie-breaking is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lapstrata.frames import Scratch
from lapstrata.llm.arrays import binary_array, find_sorted
from lapstrata.llm.packets import (
    PACKET_SCHEMA,
    bucket_count,
    map_by_address,
    pack,
    unpack,
)
from lapstrata.llm.tasks import Columns, map_batches

SAMPLES_PER_BUCKET = 64
MAX_SAMPLES = 1 << 21
RECORDS_PER_BATCH = 1 << 17

_TRIPLE_DTYPE = np.dtype([("block", "i8"), ("slot", "i4"), ("key", "S24")])
_RESULT_DTYPE = np.dtype([("slot", "i4"), ("value", "u8")])

# Builds records from a block id, the requested slots and the block's arrays.
_RecordFactory = Callable[..., np.ndarray]


def suffix_ranks(
    text: DataFrame, size: int, depth: int, checkpoints: Scratch
) -> DataFrame:
    """Return the global suffix ranks of each ``block`` as ``values``. Ranks are not consecutive.

    ``size`` is the approximate number of symbols across all blocks.
    """

    def assign_ranks(bucket: int, suffixes: np.ndarray) -> Columns:
        ranks = (bucket << 32) + 1 + np.arange(len(suffixes))
        return _pack_results(suffixes["block"], suffixes["slot"], ranks)

    return _visit_in_suffix_order(text, size, depth, checkpoints, 2, assign_ranks)


def adjacent_prefixes(
    text: DataFrame, size: int, depth: int, checkpoints: Scratch
) -> DataFrame:
    """Return the longest common prefix (LCP) lengths of each ``block`` as ``values``.

    Each suffix has two lengths, in symbols and capped at ``depth``: one for its predecessor in the
    suffix array and one for its successor. The larger is its maximum LCP with any other suffix.
    """

    def compute_lcp(_: int, suffixes: np.ndarray) -> Columns:
        prefixes = suffixes["prefix"][:, :depth]
        matches = (prefixes[1:] == prefixes[:-1]) & (prefixes[1:] != 0)
        lcp = np.pad(np.logical_and.accumulate(matches, axis=1).sum(axis=1), 1)
        slots = 2 * suffixes["slot"][:, None] + np.arange(2)
        lengths = np.column_stack([lcp[:-1], lcp[1:]])
        return _pack_results(
            np.repeat(suffixes["block"], 2), slots.ravel(), lengths.ravel()
        )

    return _visit_in_suffix_order(
        text, size, depth, checkpoints, max(2, depth), compute_lcp
    )


@dataclass(frozen=True)
class _RecordSource:
    """Lazily generates one record for each slot of each block."""

    blocks: DataFrame
    slots: Callable[[int], np.ndarray]
    """Maps a block's symbol count to its slot indices."""
    records: _RecordFactory
    dtype: np.dtype

    def sample(self, estimated_records: int, buckets: int) -> np.ndarray:
        """Collect about SAMPLES_PER_BUCKET records per bucket, up to about MAX_SAMPLES in total."""
        fraction = min(MAX_SAMPLES, SAMPLES_PER_BUCKET * buckets) / max(
            estimated_records, 1
        )
        packets_df = self.send(
            lambda records: pack(np.zeros(len(records), int), records), fraction
        )
        return unpack(packets_df.toArrow()["records"].combine_chunks(), self.dtype)

    def send(
        self, partitioner: Callable[[np.ndarray], Columns], fraction: float = 1
    ) -> DataFrame:
        get_slots = self.slots
        build_records = self.records

        def generate_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for block_scalar, *binary_scalars in zip(*batch.columns):
                    block_id = block_scalar.as_py()
                    arrays = [
                        np.frombuffer(scalar.as_buffer(), np.uint64)
                        for scalar in binary_scalars
                    ]
                    slots = get_slots(len(arrays[0]))
                    if fraction < 1:
                        slots = slots[
                            np.random.default_rng(block_id).random(len(slots))
                            < fraction
                        ]
                    for start in range(0, len(slots), RECORDS_PER_BATCH):
                        yield partitioner(
                            build_records(
                                block_id,
                                slots[start : start + RECORDS_PER_BATCH],
                                *arrays,
                            )
                        )

        return map_batches(self.blocks, generate_packets, PACKET_SCHEMA)


def _visit_in_suffix_order(
    text: DataFrame,
    size: int,
    depth: int,
    checkpoints: Scratch,
    prefix_length: int,
    visitor: Callable[[int, np.ndarray], Columns],
) -> DataFrame:
    """Apply ``visitor`` to each bucket of the suffix array and group the results by block."""
    ranks_df = _rank_triples(text, size, checkpoints)
    if depth > 3:
        triple_ranks_df = ranks_df
        ranks_df = suffix_ranks(
            triple_ranks_df, math.ceil(size * 2 / 3), math.ceil(depth / 3), checkpoints
        )
        checkpoints.release(triple_ranks_df)
    ranked_blocks_df = text.select("block", "values").join(
        ranks_df.toDF("block", "ranks"), "block"
    )
    results_df = checkpoints.keep(
        _gather_results(_sort_suffixes(ranked_blocks_df, size, prefix_length, visitor))
    )
    checkpoints.release(ranks_df)
    return results_df


def _sampled_positions(length: int) -> np.ndarray:
    """Return positions 1 mod 3, then 2 mod 3. The last triple of each extends past the block."""
    return (np.array([[1], [2]]) + 3 * np.arange(length // 3 + 1)).ravel()


def _rank_triples(text: DataFrame, size: int, checkpoints: Scratch) -> DataFrame:
    """Rank the sampled triples lexicographically to form the text for the next recursion level."""

    def build_triples(
        block_id: int, slots: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        records = np.empty(len(slots), _TRIPLE_DTYPE)
        records["block"], records["slot"] = block_id, slots
        records["key"] = _encode_sort_key(
            _padded_windows(symbols, _sampled_positions(len(symbols))[slots], 3)
        )
        return records

    def get_slots(length: int) -> np.ndarray:
        return np.arange(len(_sampled_positions(length)))

    source = _RecordSource(
        text.select("block", "values"), get_slots, build_triples, _TRIPLE_DTYPE
    )
    buckets = bucket_count(text.sparkSession, size * 2 // 3, _TRIPLE_DTYPE)
    sample = source.sample(size * 2 // 3, buckets)
    splitters = text.sparkSession.sparkContext.broadcast(
        _choose_splitters(sample["key"], buckets)
    )

    # A triple frequent enough to fill a bucket is a splitter, so any task can compute its rank.
    # Partition these hot keys by block to avoid skew.
    def partition_records(records: np.ndarray) -> Columns:
        is_splitter, _ = find_sorted(splitters.value, records["key"])
        bucket_ids = np.searchsorted(splitters.value, records["key"])
        return pack(np.where(is_splitter, ~records["block"], bucket_ids), records)

    def assign_ranks(bucket: int, records: np.ndarray) -> Columns:
        if bucket < 0:
            ranks = np.searchsorted(splitters.value, records["key"], "right") << 32
        else:
            ranks = (
                (bucket << 32) + 1 + np.unique(records["key"], return_inverse=True)[1]
            )
        return _pack_results(records["block"], records["slot"], ranks)

    return checkpoints.keep(
        _gather_results(
            map_by_address(
                source.send(partition_records),
                _TRIPLE_DTYPE,
                assign_ranks,
                buckets=buckets,
            )
        )
    )


def _sort_suffixes(
    ranked_blocks_df: DataFrame,
    size: int,
    prefix_length: int,
    visitor: Callable[[int, np.ndarray], Columns],
) -> DataFrame:
    """Sort all suffixes using the sampled ranks, keeping ``prefix_length`` symbols of each."""
    dtype = np.dtype(
        [
            ("block", "i8"),
            ("slot", "i4"),
            ("ranks", "u8", 3),
            ("prefix", "u8", prefix_length),
        ]
    )

    def build_suffixes(
        block_id: int, slots: np.ndarray, symbols: np.ndarray, ranks: np.ndarray
    ):
        ranks_by_position = np.zeros(len(symbols) + 3, np.uint64)
        ranks_by_position[_sampled_positions(len(symbols))] = ranks
        records = np.empty(len(slots), dtype)
        records["block"], records["slot"] = block_id, slots
        records["ranks"] = _padded_windows(ranks_by_position, slots, 3)
        records["prefix"] = _padded_windows(symbols, slots, prefix_length)
        return records

    # Splitters are suffixes at positions 0 modulo 3, which are comparable with both other residues.
    buckets = bucket_count(ranked_blocks_df.sparkSession, size, dtype)
    mod0_source = _RecordSource(
        ranked_blocks_df, lambda length: np.arange(0, length, 3), build_suffixes, dtype
    )
    sample = mod0_source.sample(size // 3, buckets)
    splitters = ranked_blocks_df.sparkSession.sparkContext.broadcast(
        {
            offset: _choose_splitters(_suffix_sort_key(sample, offset), buckets)
            for offset in (1, 2)
        }
    )

    def partition_records(records: np.ndarray) -> Columns:
        is_mod2 = records["slot"] % 3 == 2
        mod01_idx = np.flatnonzero(~is_mod2)
        mod01_keys = _suffix_sort_key(records, 1)[~is_mod2]
        bucket_ids = np.empty(len(records), np.int64)
        bucket_ids[mod01_idx] = np.searchsorted(splitters.value[1], mod01_keys)
        bucket_ids[is_mod2] = np.searchsorted(
            splitters.value[2], _suffix_sort_key(records, 2)[is_mod2]
        )
        # Replicate each splitter to the next bucket so every adjacent suffix pair shares a bucket.
        splitter_idx = mod01_idx[find_sorted(splitters.value[1], mod01_keys)[0]]
        return pack(
            np.append(bucket_ids, bucket_ids[splitter_idx] + 1),
            np.append(records, records[splitter_idx]),
        )

    def sort_and_visit(bucket: int, records: np.ndarray) -> Columns:
        return visitor(bucket, _merge_bucket(records))

    packets_df = _RecordSource(ranked_blocks_df, np.arange, build_suffixes, dtype).send(
        partition_records
    )
    return map_by_address(packets_df, dtype, sort_and_visit, buckets=buckets)


def _merge_bucket(suffixes: np.ndarray) -> np.ndarray:
    """Sort a bucket by ordering its sampled suffixes by rank and merging in the unsampled ones."""
    residues = suffixes["slot"] % 3
    rank_keys, offset1_keys, offset2_keys = (
        _suffix_sort_key(suffixes, offset) for offset in range(3)
    )
    sampled, unsampled = np.flatnonzero(residues != 0), np.flatnonzero(residues == 0)
    sampled, unsampled = (
        sampled[np.argsort(rank_keys[sampled])],
        unsampled[np.argsort(offset1_keys[unsampled])],
    )
    insert_positions = sum(
        np.searchsorted(
            np.sort(keys[sampled[residues[sampled] == offset]], kind="stable"),
            keys[unsampled],
        )
        for offset, keys in ((1, offset1_keys), (2, offset2_keys))
    )
    return suffixes.take(np.insert(sampled, insert_positions, unsampled))


def _suffix_sort_key(suffixes: np.ndarray, offset: int) -> np.ndarray:
    """Build sort keys for suffixes that have a sampled position ``offset`` symbols ahead."""
    tiebreakers = (suffixes["block"], suffixes["slot"])
    return _encode_sort_key(
        suffixes["prefix"][:, :offset], suffixes["ranks"][:, offset], *tiebreakers
    )


def _encode_sort_key(*columns: np.ndarray) -> np.ndarray:
    """Encode rows of unsigned integers as order-preserving byte strings."""
    matrix = np.column_stack([column.astype(np.uint64) for column in columns])
    return np.ascontiguousarray(matrix, ">u8").view(f"S{8 * matrix.shape[1]}").ravel()


def _padded_windows(
    values: np.ndarray, positions: np.ndarray, window_size: int
) -> np.ndarray:
    """Return ``window_size`` values starting at each position, zero-padded past the end."""
    return np.pad(values, (0, window_size + 2))[
        positions[:, None] + np.arange(window_size)
    ]


def _choose_splitters(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Select bucket boundaries at distinct, evenly spaced indices of the sorted sample."""
    indices = np.unique(np.arange(1, buckets) * len(keys) // buckets)
    return np.sort(keys)[indices[indices < len(keys)]]


def _pack_results(
    block_ids: np.ndarray, slots: np.ndarray, values: np.ndarray
) -> Columns:
    results = np.empty(len(slots), _RESULT_DTYPE)
    results["slot"], results["value"] = slots, values
    return pack(np.ascontiguousarray(block_ids), results)


def _gather_results(results_df: DataFrame) -> DataFrame:
    """Group results by block in slot order, keeping the larger value for replicated splitters."""

    def assemble_block(block_id: int, records: np.ndarray) -> Columns:
        values = np.zeros(records["slot"].max() + 1, np.uint64)
        np.maximum.at(values, records["slot"].astype(np.intp), records["value"].copy())
        return {"block": [block_id], "values": binary_array(values, [0, len(values)])}

    return map_by_address(
        results_df, _RESULT_DTYPE, assemble_block, "block bigint, values binary"
    )
