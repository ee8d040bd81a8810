"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations
from math import comb

import pytest

from lapstrata.llm import near_duplicates
from lapstrata.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    required_overlap,
)
from tests.llm.support import make_documents_df, generate_text, with_edge_case_rows
from tests.support import collect_sorted, sorted_rows


def brute_force_duplicate_groups(rows, shingle_size):
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    expected = []
    for (doc_id, _), doc_label, shingles in zip(rows, labels, shingle_sets):
        ids = [
            row[0]
            for row, label in zip(rows, labels)
            if label == doc_label and row[0] is not None
        ]
        min_id = min(ids, default=None)
        expected.append((doc_id, len(shingles), min_id, doc_id == min_id))
    return sorted_rows(expected)


def mutate_text(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(3)}"
    return " ".join(words)


@pytest.mark.parametrize("length, broadcast_keys", [(2, 0), (5, 1000)])
def test_mutated_clusters_and_edge_cases_match_brute_force(
    spark, monkeypatch, length, broadcast_keys
):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 8)
    monkeypatch.setattr(near_duplicates, "MAX_BROADCAST_KEYS", broadcast_keys)
    rng, texts = random.Random(length), []
    for seed, num_words in enumerate([8, 20, 37, 60, 150, 900]):
        cluster = [generate_text(num_words, seed)]
        for _ in range(50):
            num_edits = rng.randint(0, 1 + num_words // (6 * length))
            cluster.append(mutate_text(rng.choice(cluster), num_edits, rng))
        texts += cluster
    rng.shuffle(texts)
    rows = with_edge_case_rows(
        [*texts, texts[0].upper(), "A", "a b", "a a a a a a", "a a a a a a a"]
    )
    result = near_duplicate_groups(
        make_documents_df(spark, rows), SimilarityConfig(length)
    )
    assert collect_sorted(result) == brute_force_duplicate_groups(rows, length)


def test_pages_sharing_only_a_template_skip_pairwise_comparison(spark, monkeypatch):
    node_counts = []
    original_bridges = near_duplicates._bridges

    def bridges_spy(unresolved_df, *args):
        node_counts.append(unresolved_df.select("node").distinct().count())
        return original_bridges(unresolved_df, *args)

    def make_page(name, num_unique):
        return " ".join(
            [
                *(f"t{n}" for n in range(201)),
                *(f"{name}-{n}" for n in range(num_unique)),
            ]
        )

    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 8)
    monkeypatch.setattr(near_duplicates, "_bridges", bridges_spy)
    texts = [make_page(page_id, 30 + page_id % 9) for page_id in range(300)]
    rows = list(
        enumerate(
            [
                *texts,
                make_page(0, 31),
                make_page("a", 25),
                make_page("b", 25),
                make_page("c", 26),
            ]
        )
    )
    result = near_duplicate_groups(make_documents_df(spark, rows), SimilarityConfig(2))
    assert collect_sorted(result) == brute_force_duplicate_groups(rows, 2)
    assert node_counts[0] < 30


def test_page_in_large_bucket_links_to_near_duplicate_outside_bucket(spark):
    # Synthetic case: the excerpts make page 1 the pivot of the large bucket, and the extended page
    # the only pivot shared by page 0 and its trimmed copy. That pivot matches neither of them.
    template = [f"t{n}" for n in range(74)]
    pages = [[*template, *(f"{page}-{n}" for n in range(30))] for page in range(600)]
    trimmed = pages[0][18:]
    extended = [*pages[0][8:], *(f"e{n}" for n in range(35))]
    excerpts = [
        [*suffix, f"q{n}"]
        for suffix in (pages[1][-34:], extended[-39:])
        for n in range(5)
    ]
    rows = list(enumerate(map(" ".join, [*pages, trimmed, extended, *excerpts])))
    expected = brute_force_duplicate_groups(rows, 5)
    assert (600, 82, 0, False) in expected
    assert (
        collect_sorted(near_duplicate_groups(make_documents_df(spark, rows)))
        == expected
    )


def test_similarity_threshold_is_exact_for_large_documents(spark):
    words = [f"w{i}" for i in range(200_004)]
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:160_004])),
        (3, " ".join(words[-160_003:])),
    ]
    assert collect_sorted(near_duplicate_groups(make_documents_df(spark, rows))) == [
        (1, 200_000, 1, True),
        (2, 160_000, 1, False),
        (3, 159_999, 3, True),
    ]


def test_sketch_false_negative_rate_is_negligible_at_threshold(spark):
    k = SimilarityConfig().sketch_size
    union_sizes = spark.range(5, 1500, 5).union(spark.range(10**6, 10**6 + 1))
    for union_size, required in union_sizes.selectExpr(
        "id", required_overlap("id", SimilarityConfig())
    ).collect():
        sample_size, overlap = min(k, union_size), union_size * 4 // 5
        false_negatives = sum(
            comb(overlap, n) * comb(union_size - overlap, sample_size - n)
            for n in range(required)
        )
        assert false_negatives / comb(union_size, sample_size) < 1e-7


def test_keeps_exactly_one_row_per_duplicate_group(spark):
    text = generate_text(100, 1)
    rows = [(2, text), (2, text), (2, text + " x"), (None, text), (7, None), (8, "")]
    docs = make_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted(deduplicated_df, "doc_id") == [(2,), (7,), (8,)]


def test_empty_input(spark):
    assert collect_sorted(near_duplicate_groups(make_documents_df(spark, []))) == []
