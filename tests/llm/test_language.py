"""Test language identification on held-out texts."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from lapstrata.frames import create_report_df
from lapstrata.llm import queries
from lapstrata.llm.language import (
    drop_unidentified,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import make_documents_df, generate_text
from tests.support import collect_sorted

# Synthetic languages. Languages in one family use the same letters in a different order.
LETTERS_BY_LANGUAGE = {
    "da": "abdegkø",
    "sv": "gkabøde",
    "no": "økbgead",
    "es": "aeionlñ",
    "xx": "жзилмно",
}


def make_labelled_df(spark, rows):
    return create_report_df(spark, rows, "lang string, text string")


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (code, generate_text(60, n, letters=LETTERS_BY_LANGUAGE[code]))
        for code in LETTERS_BY_LANGUAGE
        for n in range(40)
    ]
    return make_labelled_df(
        spark, [*rows, *[rows[0]] * 100, (None, "abc"), ("fi", None), ("fi", "123")]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training, max_rows=150)


def test_distinguishes_similar_languages_within_family(spark, model):
    assert {
        family: classifier.classes for family, classifier in model.within.items()
    } == {
        "germanic": ("da", "no", "sv"),
        "romance": ("es",),
        "other": ("xx",),
    }
    codes = [*LETTERS_BY_LANGUAGE] * 20
    texts = [
        generate_text(20, 1000 + n, letters=LETTERS_BY_LANGUAGE[code])
        for n, code in enumerate(codes)
    ]
    predictions = collect_sorted(
        identify_languages(make_documents_df(spark, enumerate(texts)), model)
    )
    assert [language for _, language, _, _ in predictions] == codes
    assert all(0.5 < score <= 1 for _, _, score, _ in predictions)


def test_model_is_independent_of_partitioning(training, model):
    refitted = fit_language_model(training.repartition(7), max_rows=150)
    assert np.array_equal(
        refitted.within["germanic"].weights, model.within["germanic"].weights
    )


def test_edge_cases_and_large_document_with_foreign_language_prefix(spark, model):
    large_text = (
        generate_text(2000, 1, letters=LETTERS_BY_LANGUAGE["xx"])
        + " "
        + generate_text(300_000, 2, letters=LETTERS_BY_LANGUAGE["es"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 🙂"),
        (4, large_text),
        (None, "жзил"),
        (None, "жзил"),
    ]
    docs = make_documents_df(spark, rows)
    predictions = collect_sorted(identify_languages(docs, model), "doc_id", "lang_pred")
    assert predictions == [
        (None, "xx"),
        (None, "xx"),
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "es"),
    ]
    identified_df = drop_unidentified(docs, model)
    assert identified_df.columns == docs.columns
    assert collect_sorted(identified_df, "doc_id") == [(None,), (None,), (4,)]


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("en", "a")], ("en", 1.0))]
)
def test_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(make_labelled_df(spark, rows))
    predictions = identify_languages(make_documents_df(spark, [(1, "word")]), model)
    assert collect_sorted(predictions, "lang_pred", "score") == [expected]
    assert collect_sorted(identify_languages(make_documents_df(spark, []), model)) == []


def test_held_out_accuracy_on_sample_corpus(spark, sample_exports):
    docs = queries.read_table(spark, sample_exports, "documents")
    predictions = (
        queries.language_id(spark, sample_exports)
        .filter("held_out")
        .join(docs, "doc_id")
    )
    assert predictions.agg(expr("avg(int(lang = lang_pred))")).first()[0] > 0.95
