"""Rank-based byte-pair encoding (BPE): merge the lowest-ranked pair first, leftmost on ties."""

from __future__ import annotations

import base64
import heapq
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from lapstrata.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    flatten_lists,
    list_array,
    concat_ranges,
)
from lapstrata.llm.piece_cache import PieceCache

# Pieces up to this length use the vectorized merge, which is fast but quadratic in piece length.
MAX_VECTORIZED_BYTES = 48

_NO_RANK = np.iinfo(np.int32).max


class MergeRanks:
    """A byte-level vocabulary parsed from ``<base64 token> <rank>`` lines. Ranks are token ids."""

    def __init__(self, content: bytes):
        entries = (line.split() for line in content.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        if not all(bytes([byte]) in self._ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a rank for every byte")

    def encode(self, pieces: pa.Array, offsets: np.ndarray) -> pa.ListArray:
        """Return each text's token ids, given flattened pre-tokens and per-text offsets."""
        return self._cache.encode(pieces, offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to its concatenated raw bytes."""
        flat_ids, offsets = flatten_lists(ids)
        tokens = self._tokens.take(flat_ids)
        if tokens.null_count:
            raise IndexError("an id is not in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        return binary_array(data, token_offsets[offsets])

    def _encode_new(self, pieces: pa.Array) -> pa.ListArray:
        """Encode uncached pieces in a buffer with one slot per byte; unused slots hold _NO_RANK."""
        data, offsets = flatten_bytes(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), _NO_RANK, np.int32)
        ids[starts] = pc.index_in(pieces, self._tokens).fill_null(_NO_RANK).to_numpy()
        needs_merge = ids[starts] == _NO_RANK
        for length in np.unique(lengths[needs_merge]):
            mask = needs_merge & (lengths == length)
            positions = concat_ranges(starts[mask], lengths[mask]).reshape(-1, length)
            if length <= MAX_VECTORIZED_BYTES:
                ids[positions] = self._merge_in_lockstep(
                    self._byte_ids[data[positions]]
                )
            else:
                for row in positions:
                    merged = self._merge_by_heap(data[row].tobytes())
                    ids[row[: len(merged)]] = merged
        is_token = ids != _NO_RANK
        return list_array(ids[is_token], lengths_to_offsets(is_token)[offsets])

    def _merge_in_lockstep(self, ids: np.ndarray) -> np.ndarray:
        """Run vectorized BPE on equal-length rows, merging one pair per active row at each step."""
        result = np.full(ids.shape, _NO_RANK, np.int32)
        rows = np.arange(len(ids))
        ranks = np.full(ids.shape, _NO_RANK, np.int32)
        ranks[:, :-1] = self._joined(ids[:, :-1], ids[:, 1:])
        while len(rows):
            best_pos = ranks.argmin(axis=1)
            active = ranks[np.arange(len(rows)), best_pos] != _NO_RANK
            result[rows[~active], : ids.shape[1]] = ids[~active]
            rows, ids, ranks, best_pos = (
                rows[active],
                ids[active],
                ranks[active],
                best_pos[active],
            )
            idx, width = np.arange(len(rows)), ids.shape[1] - 1
            ids[idx, best_pos] = ranks[idx, best_pos]
            keep_mask = np.arange(width + 1) != best_pos[:, None] + 1
            ids, ranks = (
                matrix[keep_mask].reshape(len(rows), width) for matrix in (ids, ranks)
            )
            for left in (np.maximum(best_pos - 1, 0), best_pos):
                ranks[idx, left] = self._joined(
                    ids[idx, left], ids[idx, (left + 1) % width]
                )
            ranks[:, -1:] = _NO_RANK
        return result

    def _merge_by_heap(self, piece: bytes) -> list[int]:
        """Merge a piece of any length in O(n log n)."""
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if boundary in start_by_end and boundary in end_by_start:
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if (rank := self._ranks.get(piece[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, boundary, end))

        for boundary in range(1, len(piece)):
            push_candidate(boundary)
        while heap:
            _, start, boundary, end = heapq.heappop(heap)
            if (start_by_end.get(boundary), end_by_start.get(boundary)) == (start, end):
                del start_by_end[boundary], end_by_start[boundary]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start)
                push_candidate(end)
        return [self._ranks[piece[start:end]] for start, end in end_by_start.items()]

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merged token's rank for each pair of ids, or _NO_RANK if there is none."""
        pairs, ranks = self._pairs
        indices = pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return ranks[indices].reshape(left.shape)

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """All mergeable id pairs and their ranks, with a trailing _NO_RANK for lookup misses."""
        merges = {
            self._ranks[token[:split]] << 32 | self._ranks[token[split:]]: rank
            for token, rank in self._ranks.items()
            for split in range(1, len(token))
            if token[:split] in self._ranks and token[split:] in self._ranks
        }
        return pd.Index(list(merges), np.int64), np.array(
            [*merges.values(), _NO_RANK], np.int32
        )

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self._ranks[bytes([byte])] for byte in range(256)], np.int32)

    @cached_property
    def _tokens(self) -> pa.Array:
        by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.large_binary()
        )

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_new)
