"""Content-defined chunking of bytes into phrases.

In each sliding window of consecutive 8-byte strings, the one with the smallest hash is an anchor
(winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). A phrase spans from one anchor through the
next. All copies of a text window have the same anchors between its first and last anchor, and
therefore the same phrases in that range, which is called the window's core.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lapstrata.llm.arrays import flatten_bytes, first_occurrence_mask, concat_ranges
from lapstrata.llm.hashing import range_hashes

ANCHOR_BYTES = 8
MIN_WINDOW_BYTES = 2 * ANCHOR_BYTES

_HASH_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)
_LOW_32_MASK = np.uint64(0xFFFFFFFF)


def anchor_window_size(window_bytes: int) -> int:
    """Return a winnowing window size small enough that every text window has a core."""
    return (window_bytes - ANCHOR_BYTES) // 3


@dataclass(frozen=True)
class PhraseBatch:
    """Phrases for a batch of texts. Each text must be at least ``window_bytes`` long."""

    data: np.ndarray
    bounds: np.ndarray
    window_bytes: int
    anchors: np.ndarray
    chosen_from: np.ndarray
    """Start position of the first winnowing window that selects each anchor."""
    anchor_bounds: np.ndarray
    """Offsets into ``anchors`` that delimit each text."""

    @classmethod
    def of(cls, texts: pa.Array, window_bytes: int) -> PhraseBatch:
        data, bounds = flatten_bytes(texts)
        anchor_window = anchor_window_size(window_bytes)
        ngrams = np.ndarray(len(data) - ANCHOR_BYTES + 1, "<u8", data, strides=(1,))
        min_hashes = ngrams * _HASH_MULTIPLIER
        min_hashes &= ~_LOW_32_MASK
        min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
        width = 1
        while step := min(width, anchor_window - width):
            min_hashes = np.minimum(
                min_hashes[:-step], min_hashes[step:], out=min_hashes[:-step]
            )
            width += step
        is_new_anchor = first_occurrence_mask(min_hashes)
        is_new_anchor[bounds[:-1]] = True
        is_new_anchor &= _valid_start_mask(bounds, anchor_window + ANCHOR_BYTES - 1)[
            : len(is_new_anchor)
        ]
        chosen_from = np.flatnonzero(is_new_anchor)
        anchors = (min_hashes[chosen_from] & _LOW_32_MASK).astype(np.int64)
        return cls(
            data,
            bounds,
            window_bytes,
            anchors,
            chosen_from,
            anchors.searchsorted(bounds),
        )

    def symbols(self) -> np.ndarray:
        """Return the phrase hash for each anchor, or the separator 0 for a text's last anchor."""
        hashes = range_hashes(
            self.data, self.anchors[:-1], self.anchors[1:] + ANCHOR_BYTES
        )
        symbols = np.append(np.maximum(hashes, 1), np.uint64(0))
        symbols[self.anchor_bounds[1:] - 1] = 0
        return symbols

    def cores_within(self, match_lengths: np.ndarray) -> np.ndarray:
        """Flag the starts of windows whose core is matched, given phrase match lengths per anchor.

        A window's core spans from the anchor of its first winnowing window to the anchor of its
        last complete winnowing window.
        """
        end_indices = np.minimum(
            np.arange(len(match_lengths)) + match_lengths + 1, len(match_lengths)
        )
        starts = np.append(self.chosen_from, len(self.data))
        last_window_offset = (
            self.window_bytes - anchor_window_size(self.window_bytes) - ANCHOR_BYTES + 1
        )
        return self._windows(starts, starts[end_indices] - last_window_offset)

    def windows_within(self, match_lengths: np.ndarray) -> np.ndarray:
        """Flag the starts of windows fully contained in the phrases matched from an anchor."""
        match_ends = (
            self.anchors[np.arange(len(match_lengths)) + match_lengths] + ANCHOR_BYTES
        )
        return self._windows(
            np.append(self.anchors, len(self.data)), match_ends - self.window_bytes + 1
        )

    def _windows(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Flag valid window starts in each ``[start, end)`` range, clipped to the next start."""
        flagged_lengths = np.clip(ends - starts[:-1], 0, np.diff(starts))
        run_lengths = np.column_stack(
            [flagged_lengths, np.diff(starts) - flagged_lengths]
        ).ravel()
        mask = np.repeat(np.tile([True, False], len(ends)), run_lengths)
        return np.pad(mask, (starts[0], 0)) & _valid_start_mask(
            self.bounds, self.window_bytes
        )


def _valid_start_mask(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the positions from which ``length`` bytes fit within a single text."""
    mask = np.ones(bounds[-1], bool)
    mask[
        concat_ranges(bounds[1:] - length + 1, np.full(len(bounds) - 1, length - 1))
    ] = False
    return mask
