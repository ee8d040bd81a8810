"""Token id cache that avoids re-encoding repeated pieces of text."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lapstrata.llm.arrays import flatten_bytes
from lapstrata.llm.hashing import range_hashes

MAX_PIECES = 1 << 20
MAX_BYTES = 32 << 20
SLOT_BITS = 23


class PieceCache:
    """Bounded cache of token ids per piece, backed by Arrow arrays.

    Entries are looked up by hash and compared byte for byte to rule out collisions. When full, the
    cache evicts the newer half. Frequent pieces tend to appear early, so they stay cached.
    """

    def __init__(self, encode_fn: Callable[[pa.Array], pa.ListArray]):
        self._encode_new = encode_fn
        self._pieces = pa.array([b""], pa.large_binary())
        self._ids = pa.array([[]], pa.list_(pa.int32()))
        self._entry_of_slot = np.zeros(1 << SLOT_BITS, np.int32)

    def encode(self, pieces: pa.Array, bounds: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, where ``bounds`` delimits the texts in ``pieces``."""
        while len(self._pieces) > MAX_PIECES or self._pieces.nbytes > MAX_BYTES:
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
            self._entry_of_slot[self._entry_of_slot >= half] = 0
        data, offsets = flatten_bytes(pieces)
        slots = (
            range_hashes(data, offsets[:-1], offsets[1:]) >> (64 - SLOT_BITS)
        ).view(np.int64)
        entries = self._entry_of_slot[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._pieces.take(entries), pieces)
        ).to_numpy()
        if len(misses):
            new_pieces = pieces.take(misses).dictionary_encode()
            new_ids = self._encode_new(new_pieces.dictionary)
            entries[misses] = len(self._pieces) + new_pieces.indices.to_numpy()
            self._ids = pa.concat_arrays([self._ids, new_ids])
            self._pieces = pa.concat_arrays([self._pieces, new_pieces.dictionary])
            self._entry_of_slot[slots[misses]] = entries[misses]
        ids_by_piece = self._ids.take(entries)
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(bounds), ids_by_piece.values
        )
