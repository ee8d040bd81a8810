"""Find all maximal-scoring segments of a sequence and estimate their statistical significance."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lapstrata.llm.arrays import find_true_runs


class Segment(NamedTuple):
    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    start: int
    end: int
    before: float
    after: float
    lower: int
    """Stack index of the nearest earlier candidate that starts at a lower prefix sum, or -1."""


def find_maximal_segments(scores: np.ndarray) -> list[Segment]:
    """Return the highest-scoring segment and, recursively, the highest on either side of it.

    Uses the linear scan of Ruzzo and Tompa, ISMB 1999. Ties go to the shorter segment.
    """
    prefix_sums = np.append(0, np.cumsum(scores))
    starts, ends = find_true_runs(scores > 0)
    stack: list[_Candidate] = []
    for start, end, start_sum, end_sum in zip(
        starts.tolist(),
        ends.tolist(),
        prefix_sums[starts].tolist(),
        prefix_sums[ends].tolist(),
    ):
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].before >= start_sum:
                lower_idx = stack[lower_idx].lower
            if lower_idx < 0 or stack[lower_idx].after >= end_sum:
                break
            previous = stack[lower_idx]
            del stack[lower_idx:]
            start = previous.start
            start_sum = previous.before
            lower_idx = previous.lower
        stack.append(_Candidate(start, end, start_sum, end_sum, lower_idx))
    return [
        Segment(candidate.start, candidate.end, candidate.after - candidate.before)
        for candidate in stack
    ]


@dataclass(frozen=True)
class SegmentNullDistribution:
    """Extreme-value distribution of segment scores in background text.

    A text of n words is expected to have n * exp(log_rate - decay * s) segments above a score s
    (Karlin and Altschul, PNAS 1990, 1993).
    """

    decay: float
    log_rate: float

    @classmethod
    def fitted(
        cls, scores: np.ndarray, counts: np.ndarray, n_words: int, peaks: int
    ) -> SegmentNullDistribution:
        """Fit an exponential tail to roughly the top ``peaks`` observations of a score histogram.

        ``scores`` must be ascending. The fit is smoothed with one pseudo-observation that exceeds
        the threshold by 1, the theoretical mean excess for log-odds scores.
        """
        tail_counts = np.cumsum(counts[::-1])[::-1]
        threshold = scores[tail_counts > peaks].max(initial=0)
        in_tail = scores > threshold
        n_exceedances = counts[in_tail].sum() + 1
        decay = n_exceedances / (counts[in_tail] @ (scores[in_tail] - threshold) + 1)
        return cls(
            float(decay), math.log(n_exceedances / (n_words + 1)) + decay * threshold
        )

    def surprise(self, score: float, n_words: int) -> float:
        """Return the negative log E-value (expected count by chance) for this score and length."""
        return self.decay * score - self.log_rate - math.log(n_words)

    def evidence(self, scores: Sequence[float], n_words: int) -> float:
        """Return the negative log of the combined p-value of the top segments, or 0 if none."""
        max_evidence, total = 0.0, 0.0
        for count, score in enumerate(sorted(scores, reverse=True), 1):
            total += self.surprise(score, n_words)
            if total > count - 1:
                log_factorials = math.lgamma(count + 1) + math.lgamma(count)
                max_evidence = max(
                    max_evidence, total - (count - 1) * math.log(total) + log_factorials
                )
            if self.surprise(score, n_words) <= 0:
                break
        return max_evidence
