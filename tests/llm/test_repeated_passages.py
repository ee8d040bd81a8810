"""Tests for the suffix array and repeated passage removal against brute-force references."""

import random
from collections import Counter
from hashlib import sha256
from itertools import pairwise, takewhile
from os.path import commonprefix

import numpy as np
import pytest

from lapstrata.frames import Scratch, create_report_df
from lapstrata.llm import packets, queries, repeated_passages
from lapstrata.llm.repeated_passages import remove_repeated_passages
from lapstrata.llm.suffix_array import adjacent_prefixes, suffix_ranks
from tests.llm.support import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import collect_sorted, sorted_rows

DEPTH = 30


@pytest.fixture(scope="module")
def blocks():
    rng = random.Random(0)
    lengths = [1, 2, 3, 4, 299, 300, 301]
    random_blocks = [
        rng.choices([0, 1, 256, 2**64 - 1], [1, 40, 9, 2], k=length)
        for length in lengths
    ]
    return [*random_blocks, random_blocks[-1], [1] * 500, [1, 256] * 100]


def run_on_blocks(spark, function, blocks):
    rows = [
        (block_id, np.array(block, np.uint64).tobytes())
        for block_id, block in enumerate(blocks)
    ]
    blocks_df = create_report_df(spark, rows, "block bigint, values binary")
    with Scratch(spark, "test") as checkpoints:
        result_rows = collect_sorted(
            function(blocks_df, sum(map(len, blocks)), DEPTH, checkpoints)
        )
    return np.frombuffer(b"".join(values for _, values in result_rows), np.uint64)


def get_suffix_prefixes(blocks):
    return [
        tuple(takewhile(bool, block[start : start + DEPTH]))
        for block in blocks
        for start in range(len(block))
    ]


def test_suffix_ranks_match_sorted_order(spark, blocks):
    ranks = run_on_blocks(spark, suffix_ranks, blocks)
    prefixes = get_suffix_prefixes(blocks)
    assert len(set(ranks)) == len(prefixes)
    assert [prefixes[position] for position in np.argsort(ranks)] == sorted(prefixes)
    assert max(Counter(ranks >> 32).values()) < len(ranks) / 4


def test_adjacent_suffixes_have_longest_common_prefix(spark, blocks):
    lcp_lengths = run_on_blocks(spark, adjacent_prefixes, blocks)
    prefixes = get_suffix_prefixes(blocks)
    max_lcp = Counter()
    for pair in pairwise(sorted(prefixes)):
        max_lcp |= Counter(dict.fromkeys(pair, len(commonprefix(pair))))
    assert lcp_lengths.reshape(-1, 2).max(axis=1).tolist() == [
        max_lcp[prefix] for prefix in prefixes
    ]


def brute_force_repeated_passages(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[offset : offset + window])
        for text in texts
        for offset in range(len(text) - window + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts):
        removed = np.zeros(len(text), bool)
        for offset in range(len(text) - window + 1):
            if counts[hash(text[offset : offset + window])] > 1:
                removed[offset : offset + window] = True
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(text, np.uint8)[~removed].tobytes()
        expected.append(
            (
                doc_id,
                len(text),
                list(zip(boundaries[::2], boundaries[1::2])),
                retained_bytes,
            )
        )
    return sorted_rows(expected)


@pytest.mark.parametrize("window", [16, 50, 200])
def test_matches_brute_force_near_min_length_and_on_edge_cases(
    spark, monkeypatch, window
):
    monkeypatch.setattr(repeated_passages, "SEGMENT_WINDOWS", 700)
    monkeypatch.setattr(packets, "HOT_KEY_SAMPLE", 0.3)
    rng = random.Random(window)
    source = generate_text(3 * window, 0)

    def sample_passage():
        start = rng.randrange(len(source) - 2 * window)
        return source[start : start + window + rng.randint(-window // 8, 3)]

    texts = [
        generate_text(80, n)
        + sample_passage()
        + generate_text(n % 4, -n)
        + sample_passage()
        for n in range(60)
    ]
    texts += ["a" * window, "b" * (window + 1), "xy" * window]
    texts += ["".join(rng.choices("01", k=3000))]
    texts += ["".join(rng.choices(["c" * 30, "d"], k=150)) for _ in range(5)]
    rows = with_edge_case_rows(texts)
    result_df = remove_repeated_passages(make_documents_df(spark, rows), window)
    assert collect_sorted(result_df) == brute_force_repeated_passages(rows, window)


def test_removes_passage_repeated_at_both_ends_of_large_document(spark):
    passage = generate_text(80, 1).upper()
    middle = random.Random(0).randbytes(1_500_000).hex()
    result_df = remove_repeated_passages(
        make_documents_df(spark, [(1, passage + middle + passage)])
    )
    assert collect_sorted(result_df, "kept") == [(middle.encode(),)]


def test_duplicate_rows_do_not_cause_task_skew(spark, monkeypatch):
    max_position_counts = []

    def spy_repeated_places(*args):
        positions_df = packets.repeated_places(*args)
        max_position_counts.append(
            positions_df.selectExpr("max(length(places)) DIV 4").first()[0]
        )
        return positions_df

    monkeypatch.setattr(repeated_passages, "repeated_places", spy_repeated_places)
    text = generate_text(300, 1)
    rows = (
        [(None, text)] * 500
        + [(7, generate_text(90, 2))] * 3
        + [(8, text[100:500] + generate_text(90, 3))]
    )
    result_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert collect_sorted(result_df) == brute_force_repeated_passages(rows, 200)
    assert max_position_counts[0] < len(text) / 4


def test_sample_corpus_matches_brute_force(spark, sample_exports):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force_repeated_passages(
            read_sample_rows(sample_exports), 200
        )
    ]
    assert collect_sorted(queries.repeated_passages(spark, sample_exports)) == expected


def test_empty_input(spark):
    assert collect_sorted(remove_repeated_passages(make_documents_df(spark, []))) == []
