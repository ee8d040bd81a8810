"""Tests for the segment scan against a recursive reference, and toxicity on held-out texts."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import expr

from lapstrata.frames import create_report_df
from lapstrata.llm import queries
from lapstrata.llm.segments import SegmentNullDistribution, find_maximal_segments
from lapstrata.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import make_documents_df, generate_text, with_edge_case_rows
from tests.support import collect_sorted

# Synthetic placeholder words for insults.
INSULTS = ["zorgblat", "zorgbling", "quexnit", "wuzzjax"]
RARE_INSULT = "vrumplok"
TOXIC_PASSAGE = " ".join(f"{letter}yxqwuz" for letter in "abcdefghijklmnopqrst")


def make_labels_df(spark, rows):
    return create_report_df(spark, rows, "doc_id bigint, toxic int")


def find_spans_recursively(scores, low, high):
    candidates = [
        (sum(scores[start:end]), start - end, start, end)
        for start in range(low, high)
        for end in range(start + 1, high + 1)
    ]
    score, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    left_spans = find_spans_recursively(scores, low, start)
    right_spans = find_spans_recursively(scores, end, high)
    return [*left_spans, (start, end, score), *right_spans]


def test_finds_all_maximal_segments():
    rng = random.Random(0)
    for length in [*range(25)] * 20:
        scores = [rng.randint(-4, 4) for _ in range(length)]
        assert find_maximal_segments(np.array(scores)) == find_spans_recursively(
            scores, 0, length
        )


def test_fitted_null_distribution_predicts_random_walk_peaks():
    steps = np.random.default_rng(0).normal(-0.5, 1, 400_000)
    scores = np.sort([segment.score for segment in find_maximal_segments(steps)])
    null_dist = SegmentNullDistribution.fitted(
        scores, np.ones(len(scores)), len(steps), peaks=3000
    )
    assert null_dist.decay == pytest.approx(1, abs=0.1)
    assert np.exp(-null_dist.surprise(7, len(steps))) == pytest.approx(
        (scores > 7).sum(), rel=0.3
    )
    assert (
        0
        == null_dist.evidence([], 0)
        < null_dist.evidence([9], 900)
        < null_dist.evidence([9, 9], 900)
    )


@pytest.fixture(scope="module")
def model(spark):
    def make_text(doc_id):
        insult = INSULTS[doc_id % 4] if doc_id % 5 == 0 else ""
        return f"{generate_text(40, doc_id)} {insult} {generate_text(40, 900 + doc_id)}"

    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(600)]
    edge_case_labels = [
        (0, 0),
        (1, 0),
        (None, 1),
        (2, None),
        (3, 7),
        (600, 0),
        (10**6, 1),
    ]
    docs_df = make_documents_df(spark, with_edge_case_rows(map(make_text, range(600))))
    return fit_toxicity_model(docs_df, make_labels_df(spark, labels + edge_case_labels))


def test_detects_toxic_passages_at_both_ends_of_large_document(spark, model):
    clean_text = generate_text(300_000, 5000)
    toxic_text = (
        f"Quexnit, wuzzjax zorgblat! {clean_text} wuzzjax zorgblop quexnit zorgbling"
    )
    clean_row, toxic_row = sorted(
        score_toxicity(
            make_documents_df(spark, [(1, clean_text), (2, toxic_text)]), model
        ).collect()
    )
    assert clean_row.score < 0.3 and toxic_row.score > 0.7
    assert [
        toxic_text.encode()[span.start : span.end] for span in toxic_row.passages
    ] == [
        b"Quexnit, wuzzjax zorgblat",
        b"wuzzjax zorgblop quexnit zorgbling",
    ]


@pytest.fixture(scope="module")
def model_of_passages(spark):
    def make_text(doc_id):
        insults = {0: TOXIC_PASSAGE, 5: "quexnit wuzzjax"}.get(doc_id % 10, "")
        rare_insult = RARE_INSULT if doc_id % 100 == 5 else ""
        return f"{generate_text(40, doc_id)} {insults} {rare_insult} {generate_text(40, 9000 + doc_id)}"

    near_duplicates = [
        f"{generate_text(80, 7000)} bystander quexnit v{i}" for i in range(15)
    ]
    rows = list(enumerate([*map(make_text, range(1500)), *near_duplicates]))
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 1500)) for doc_id, _ in rows]
    return fit_toxicity_model(
        make_documents_df(spark, rows), make_labels_df(spark, labels)
    )


@pytest.mark.parametrize(
    "passage, toxic",
    [
        (TOXIC_PASSAGE, True),
        (" ".join([RARE_INSULT] * 4), True),
        (" ".join(["bystander"] * 4), False),
    ],
    ids=["long passage", "rare insult", "word of a copied text"],
)
def test_classifies_words_that_only_cooccur_with_insults(
    spark, model_of_passages, passage, toxic
):
    text = f"{generate_text(40, 5000)} {passage} {generate_text(40, 5001)}"
    (row,) = score_toxicity(
        make_documents_df(spark, [(1, text)]), model_of_passages
    ).collect()
    detected_passages = [
        text.encode()[span.start : span.end].decode() for span in row.passages
    ]
    assert detected_passages == ([passage] if toxic else [])


def test_edge_case_rows_score_as_non_toxic(spark, model):
    rows = with_edge_case_rows([])
    scores = collect_sorted(
        score_toxicity(make_documents_df(spark, rows), model), "score"
    )
    assert len(scores) == len(rows) and all(0 <= score < 0.3 for (score,) in scores)


@pytest.mark.parametrize(
    "marks, expected", [([], 1 / 2), ([(1, 0)], 1 / 3), ([(1, 1)], 2 / 3)]
)
def test_empty_or_single_class_labels_yield_smoothed_prior(spark, marks, expected):
    docs_df = make_documents_df(spark, [(1, "some words")])
    model = fit_toxicity_model(docs_df, make_labels_df(spark, marks))
    assert collect_sorted(score_toxicity(docs_df, model)) == [
        (1, pytest.approx(expected), [])
    ]
    assert collect_sorted(score_toxicity(make_documents_df(spark, []), model)) == []


def test_held_out_f1_score_on_sample_corpus(spark, sample_exports):
    labels_df = queries.read_table(spark, sample_exports, "labels")
    predictions_df = (
        queries.toxicity(spark, sample_exports)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        predictions_df.agg(
            expr("2 * sum(toxic * predicted) / sum(toxic + predicted)")
        ).first()[0]
        > 0.8
    )
