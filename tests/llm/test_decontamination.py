"""Test benchmark overlap detection against a brute-force n-gram search."""

import re

import pytest

from lapstrata.frames import create_report_df
from lapstrata.llm import decontamination
from lapstrata.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import make_documents_df, generate_text, with_edge_case_rows
from tests.support import collect_sorted, sorted_rows


def make_benchmark_df(spark, items):
    return create_report_df(spark, items, "item_id bigint, text string")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlap(text, items):
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        length = min(10, len(item))
        ngrams = {
            tuple(item[start : start + length])
            for start in range(len(item) - length + 1)
        }
        for start in range(len(words) if item else 0):
            if tuple(words[start : start + length]) in ngrams:
                matched_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("filter_bits", [64, decontamination.MAX_FILTER_BITS])
def test_matches_brute_force_with_short_items_and_edge_cases(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    long_item = generate_text(30, 1).split()
    null_id_text = generate_text(12, 2)
    items = [
        (9, " ".join(long_item)),
        (10, " ".join(long_item[5:20])),
        (None, null_id_text),
        (3, "Größe"),
    ]
    items += [
        (4, "two spaces"),
        (4, "two spaces"),
        (5, None),
        (6, "?!"),
        (7, "la " * 11),
    ]
    items += [
        (20 + seed, generate_text(3 + seed, seed, vocabulary=3)) for seed in range(12)
    ]
    texts = [
        ", ".join(long_item[:10]).title(),
        "\n".join(long_item[8:]),
        " ".join(long_item[:9]),
        null_id_text,
    ]
    texts += [" ".join(long_item[9:]), "la " * 9, "la " * 25, "two", "spaces"]
    rows = with_edge_case_rows(
        [*texts, *(generate_text(60, seed, vocabulary=4) for seed in range(20))]
    )
    result = find_contamination(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    ).drop("spans")
    assert collect_sorted(result) == sorted_rows(
        (doc_id, *brute_force_overlap(text, items)) for doc_id, text in rows
    )


def test_finds_spans_in_large_document(spark):
    text = "x y z " + "filler " * 500_000 + "x y z x y z"
    result = find_contamination(
        make_documents_df(spark, [(1, text)]), make_benchmark_df(spark, [(1, "x y z")])
    )
    assert collect_sorted(result) == [
        (1, 500_009, 9, [(0, 3), (500_003, 500_009)], ["1"])
    ]


def test_lower_containment_threshold_matches_despite_one_replaced_word(spark):
    texts = ["a b c d X f g h i j", "a b c X e f X h i j", "b c d e f g h i j"]
    docs = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, [(1, "a b c d e f g h i j")])
    clean_df = drop_contaminated(docs, benchmark_df, OverlapConfig(min_percent=60))
    assert clean_df.columns == docs.columns
    assert collect_sorted(clean_df, "doc_id") == [(1,), (2,)]


def test_empty_tables(spark):
    assert (
        collect_sorted(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
            )
        )
        == []
    )
    result = find_contamination(
        make_documents_df(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert collect_sorted(result) == [(1, 2, 0, [], [])]
