"""Re-Pair compression of a sequence of token ids (Larsson and Moffat, 1999).

Frequent symbol pairs are iteratively replaced with new symbols. Each pass replaces many pairs at
once. When occurrences overlap, the more frequent pair takes priority, as in sequential Re-Pair.
Compression stops when no remaining pair is frequent enough to justify a rule.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lapstrata.llm.arrays import (
    lengths_to_offsets,
    first_occurrence_mask,
    concat_ranges,
)

# A rule stores two symbols and a length, so it must save more than three values.
MIN_PAIR_FREQUENCY = 4

# The multiplier is odd, so multiplication permutes the 32-bit integers.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed sequence. The lowest symbols index ``terminals``; the rest are rules."""

    terminals: np.ndarray
    rules: np.ndarray
    """The left and right symbol of each rule."""
    lengths: np.ndarray
    """The number of token ids each rule expands to."""
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Grammar:
        is_used = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_used)
        sequence = (np.cumsum(is_used, dtype=np.int32) - 1)[ids]
        rules = np.empty((0, 2), np.int32)
        lengths = np.ones(len(terminals), np.int32)
        is_candidate = np.ones(len(sequence), bool)
        while len(sequence) > MIN_PAIR_FREQUENCY:
            sequence, is_candidate, new_rules = _replace_pairs(
                sequence, is_candidate, len(lengths)
            )
            if not len(new_rules):
                break
            rules = np.concatenate([rules, new_rules])
            lengths = np.append(lengths, lengths[new_rules].sum(axis=1, dtype=np.int32))
        return cls(terminals, rules, lengths[len(terminals) :], sequence)

    def expand(self, start: int, end: int) -> np.ndarray:
        """Decompress the ids in ``[start, end)``, expanding only rules that overlap the range."""
        first_rule = len(self.terminals)
        lengths = np.append(np.ones(first_rule, np.int64), self.lengths)
        offsets = lengths_to_offsets(lengths[self.sequence])
        ids = np.empty(max(0, min(end, offsets[-1]) - start), self.terminals.dtype)
        symbols = self.sequence
        positions = offsets[:-1] - start
        while len(symbols):
            in_range = (positions < len(ids)) & (positions + lengths.take(symbols) > 0)
            terminal_indices = np.flatnonzero(in_range & (symbols < first_rule))
            ids[positions[terminal_indices]] = self.terminals.take(
                symbols[terminal_indices]
            )
            nonterminal_indices = np.flatnonzero(in_range & (symbols >= first_rule))
            left, right = self.rules.take(
                symbols[nonterminal_indices] - first_rule, axis=0
            ).T
            symbols = np.append(left, right)
            positions = positions[nonterminal_indices]
            positions = np.append(positions, positions + lengths.take(left))
        return ids


def _replace_pairs(
    sequence: np.ndarray, is_candidate: np.ndarray, num_symbols: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run one replacement pass and return the shortened sequence, candidate mask and new rules.

    New rules are numbered from ``num_symbols``. A pair of existing symbols never becomes more
    frequent, so once it falls below the threshold its positions are cleared in ``is_candidate``.
    They are only counted again when a new symbol forms a different pair there.
    """
    candidate_positions = np.flatnonzero(
        is_candidate[:-1] & ~_overlapping_pair_mask(sequence)
    )
    pairs = np.multiply(sequence[candidate_positions], num_symbols, dtype=np.int64)
    pairs += sequence[1:][candidate_positions]
    pairs, order = _sort_with_indices(pairs, num_symbols**2)
    group_starts = np.flatnonzero(first_occurrence_mask(pairs))
    counts = np.diff(group_starts, append=len(pairs))
    frequent_groups = np.flatnonzero(counts >= MIN_PAIR_FREQUENCY)
    group_starts = group_starts[frequent_groups]
    counts = counts[frequent_groups]
    positions = candidate_positions[order[concat_ranges(group_starts, counts)]]
    is_candidate[candidate_positions] = False
    is_candidate[positions] = True

    # Break ties by pair, so duplicate passages compress identically and the top pair always wins.
    ranks = counts << 32 | np.arange(len(counts), dtype=np.uint32) * _HASH_MULTIPLIER
    priority = np.zeros(len(sequence), np.int64)
    priority[positions] = np.repeat(ranks, counts)
    is_selected = _select_non_overlapping_pairs(priority)[positions]
    selected_counts = np.add.reduceat(
        is_selected, lengths_to_offsets(counts)[:-1], dtype=np.int32
    )
    meets_threshold = selected_counts >= MIN_PAIR_FREQUENCY
    replace_positions = np.compress(
        is_selected & np.repeat(meets_threshold, counts), positions
    )
    rules = np.column_stack(
        np.divmod(pairs[group_starts[meets_threshold]], num_symbols)
    ).astype(np.int32)
    new_symbols = np.arange(num_symbols, num_symbols + len(rules), dtype=np.int32)
    sequence[replace_positions] = np.repeat(
        new_symbols, selected_counts[meets_threshold]
    )
    sequence[1:][replace_positions] = -1
    is_candidate[:-1] |= sequence[1:] >= num_symbols
    remaining = np.flatnonzero(sequence >= 0)
    return sequence.take(remaining), is_candidate.take(remaining), rules


def _overlapping_pair_mask(sequence: np.ndarray) -> np.ndarray:
    """Mark every second pair in a run of identical symbols, as it overlaps the previous pair."""
    mask = sequence[:-1] == sequence[1:]
    positions = np.flatnonzero(mask)
    run_starts = np.maximum.accumulate(
        positions * first_occurrence_mask(positions - np.arange(len(positions)))
    )
    mask[positions] = (positions - run_starts) % 2
    return mask


def _select_non_overlapping_pairs(priority: np.ndarray) -> np.ndarray:
    """Return a mask of non-overlapping pairs, selecting local priority maxima in two rounds."""
    priority = np.pad(priority, 1)
    is_selected = np.zeros(len(priority), bool)
    for _ in range(2):
        inner = priority[1:-1]
        is_selected[1:-1] |= (inner > priority[:-2]) & (inner > priority[2:])
        inner *= ~(is_selected[:-2] | is_selected[2:])
    return is_selected[1:-1]


def _sort_with_indices(
    values: np.ndarray, upper_bound: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted values and their original indices. Values must be below ``upper_bound``.

    If a value and its index fit in 63 bits, they are packed together and sorted in place.
    """
    index_bits = len(values).bit_length()
    if upper_bound.bit_length() + index_bits > 63:
        indices = np.argsort(values, kind="stable")
        return values[indices], indices
    values <<= index_bits
    values |= np.arange(len(values))
    values.sort()
    return values >> index_bits, values & ((1 << index_bits) - 1)
