"""Vectorized 64-bit hashing of byte ranges, words and word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa

from lapstrata.llm.arrays import lengths_to_offsets, flatten_bytes, concat_ranges

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_MODULUS = 1 << 64
_SLAB_BYTES = 1 << 16


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_MULTIPLIERS[1])
    values = (values ^ (values >> 27)) * np.uint64(_MULTIPLIERS[2])
    return values ^ (values >> 31)


def range_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, variant: int = 0
) -> np.ndarray:
    """Compute polynomial hashes of byte ranges. ``starts`` and ``ends`` must both be ascending.

    Runtime is linear in the data size regardless of range overlap. Data is processed in chunks,
    so memory use depends only on the number of ranges. ``variant`` (0 to 2) selects the base.
    """
    base = _MULTIPLIERS[variant]
    powers, inverses = _powers(base)
    start_sums, end_sums, shifts = (np.empty(len(starts), np.uint64) for _ in range(3))
    carry = 0
    for offset in range(0, len(data) + 1, _SLAB_BYTES):
        chunk = data[offset : offset + _SLAB_BYTES]
        prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
        np.cumsum(
            np.add(chunk, 1, dtype=np.uint64) * powers[: len(chunk)],
            out=prefix_sums[1:],
        )
        scale = pow(base, offset, _MODULUS)
        bounds = [offset, offset + _SLAB_BYTES]
        start_slice, end_slice = (
            slice(*np.searchsorted(pos, bounds)) for pos in (starts, ends)
        )
        start_sums[start_slice] = (
            prefix_sums[starts[start_slice] - offset] * scale + carry
        )
        end_sums[end_slice] = prefix_sums[ends[end_slice] - offset] * scale + carry
        shifts[start_slice] = inverses[starts[start_slice] - offset] * pow(
            scale, -1, _MODULUS
        )
        carry = (carry + int(prefix_sums[-1]) * scale) % _MODULUS
    return mix64((end_sums - start_sums) * shifts)


@dataclass(frozen=True)
class WordBatch:
    """A batch of texts split into words on separator bytes, with ASCII letters lowercased."""

    data: np.ndarray
    """Concatenated bytes, lowercased and with each separator replaced by a space."""
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    """Offsets of each text into the word arrays."""

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes) -> WordBatch:
        raw, text_offsets = flatten_bytes(texts)
        table = bytes.maketrans(separators, b" " * len(separators)).lower()
        data = np.frombuffer(raw.tobytes().translate(table), np.uint8)
        in_word = data != ord(" ")
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        hashes = range_hashes(data, starts, ends)
        return cls(data, starts, ends, hashes, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def run_hashes(self, shingle_size: int) -> np.ndarray:
        """Hash the shingle starting at each word, truncated at the end of its text."""
        hashes = self.hashes.copy()
        for shift in range(1, shingle_size):
            shifted_hashes = np.roll(self.hashes, -shift)
            tail_lengths = np.minimum(self.counts, shift)
            shifted_hashes[
                concat_ranges(self.bounds[1:] - tail_lengths, tail_lengths)
            ] = 0
            hashes += shifted_hashes * pow(_MULTIPLIERS[0], shift, _MODULUS)
        return mix64(hashes).view(np.int64)

    def run_starts(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each shingle's first word, and per-text offsets into that array.

        A text with at least one word but fewer than ``shingle_size`` produces a single shingle.
        """
        counts = np.maximum(self.counts - shingle_size + 1, self.counts > 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)


@cache
def _powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``_SLAB_BYTES`` powers of ``base`` and of its modular inverse."""
    factors = np.full(
        (2, _SLAB_BYTES), np.array([[base], [pow(base, -1, _MODULUS)]], np.uint64)
    )
    factors[:, 0] = 1
    return tuple(np.cumprod(factors, axis=1))
