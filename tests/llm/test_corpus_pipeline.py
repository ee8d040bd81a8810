"""Test the effect of every pipeline stage on a small corpus seeded with known defects."""

from hashlib import sha256

import pytest

import corpus_pipeline
from lapstrata.frames import create_report_df
from tests.llm.support import generate_text
from tests.support import collect_sorted

SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint, doc string"
)
FOOTER = "all rights reserved by nobody"
BENCHMARK_ITEM = generate_text(15, 99)
CLEAN_TEXTS = {seed: generate_text(200, seed) for seed in range(1, 8)}


def corpus(spark, folder, texts):
    rows = [(n, text, "en" if n != 6 else None, None, None, "x") for n, text in texts]
    create_report_df(spark, rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    benchmark_df = create_report_df(
        spark, [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    texts = [(doc_id, f"{CLEAN_TEXTS[doc_id]}\n{FOOTER}") for doc_id in (1, 2, 3)] + [
        (0, FOOTER)
    ]
    texts += [
        (4, CLEAN_TEXTS[4]),
        (4, CLEAN_TEXTS[4]),
        (14, CLEAN_TEXTS[4] + " more"),
        (5, f"{CLEAN_TEXTS[5]} {BENCHMARK_ITEM}"),
    ]
    texts += [
        (6, CLEAN_TEXTS[6] * 2000),
        (None, CLEAN_TEXTS[7]),
        (20, None),
        (21, ""),
        (22, "12 34"),
    ]
    return corpus(spark, tmp_path_factory.mktemp("corpus"), texts)


def test_only_clean_text_is_tokenized(spark, planted):
    expected = {
        None: CLEAN_TEXTS[7],
        1: CLEAN_TEXTS[1],
        2: CLEAN_TEXTS[2],
        3: f"{CLEAN_TEXTS[3]}\n{FOOTER}",
        4: CLEAN_TEXTS[4],
    }
    expected[6] = CLEAN_TEXTS[6] * 2000
    result = collect_sorted(
        corpus_pipeline.run(spark, planted), "doc_id", "decoded_sha256"
    )
    assert result == [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in expected.items()
    ]


@pytest.mark.parametrize(
    "stage, rows", [*zip(corpus_pipeline.STAGES, [10, 10, 11, 12])]
)
def test_stage_accepts_raw_rows_and_preserves_schema(spark, planted, stage, rows):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    result = stage[1](spark, docs, planted)
    assert result.dtypes == docs.dtypes
    assert len(result.collect()) == rows


def test_job_logs_each_stage_and_never_overwrites_output(
    spark, planted, tmp_path, caplog
):
    output = str(tmp_path / "ids")
    with caplog.at_level("INFO", corpus_pipeline.log.name):
        corpus_pipeline.main(["--corpus", planted, "--output", output])
    stage_counts = zip(corpus_pipeline.STAGES, [10, 9, 7, 6, 6])
    assert caplog.messages == [
        f"{name} kept {count} rows" for (name, _), count in stage_counts
    ]
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["--corpus", planted, "--output", output])
    assert spark.read.parquet(output).count() == 6


def test_empty_input(spark, tmp_path):
    assert collect_sorted(corpus_pipeline.run(spark, corpus(spark, tmp_path, []))) == []
