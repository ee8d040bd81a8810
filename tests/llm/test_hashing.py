"""Test that byte range and word hashes depend only on their content."""

import numpy as np
import pyarrow as pa

from lapstrata.llm.hashing import WHITE_SPACE, WordBatch, range_hashes


def test_range_hashes_match_iff_bytes_match_across_chunks():
    data = np.random.default_rng(0).integers(0, 2, 1 << 18, np.uint8)
    starts = np.arange(0, len(data) - 11)
    hashes = range_hashes(data, starts, starts + 12)
    strings = [data[start : start + 12].tobytes() for start in starts]
    assert (
        len(set(zip(strings, hashes.tolist())))
        == len(set(strings))
        == len(set(hashes.tolist()))
    )


def test_words_and_ngrams_do_not_cross_document_boundaries():
    words = WordBatch.of(
        pa.array(["skipped", "ab Cd", "", "ab", "cd\tAB  cd"])[1:], WHITE_SPACE
    )
    assert words.counts.tolist() == [2, 0, 1, 3]
    starts, bounds = words.run_starts(2)
    assert bounds.tolist() == [0, 1, 1, 2, 4]
    ab_cd, ab, cd_ab, ab_cd_repeat = words.run_hashes(2)[starts]
    assert ab_cd == ab_cd_repeat and len({ab_cd, ab, cd_ab}) == 3
