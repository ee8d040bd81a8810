"""Pipeline that cleans raw documents and tokenizes them for language model training.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2, size

from lapstrata.frames import Scratch
from lapstrata.llm.bpe import BytePairCodec
from lapstrata.llm.decontamination import drop_contaminated
from lapstrata.llm.language import drop_unidentified, fit_language_model
from lapstrata.llm.near_duplicates import drop_near_duplicates
from lapstrata.llm.queries import RANKS_FILENAME, read_table
from lapstrata.llm.repeated_lines import drop_repeated_lines
from lapstrata.llm.vocabularies import resolve_tokenizer_path
from lapstrata.storage import Location

log = logging.getLogger(__name__)


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    The language model is trained on the ``lang`` labels. Unlabeled rows are classified like any
    other row, but if every label is null, no languages are learned and all rows are dropped.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def remove_boilerplate(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate lines that appear in three or more documents and recompute ``n_chars``.

    Each such line is kept in one document. A row is dropped only if its text is null or only
    whitespace remains.
    """
    cleaned_df = drop_repeated_lines(docs, keep_blank=False)
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping one row with the lowest id per cluster.

    Documents are clustered at 80% similarity of their five-word shingles. Documents without
    words never match, so they are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's BPE token ``ids``, token count and a SHA-256 of the decoded text.

    Null or empty text produces no tokens.
    """
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANKS_FILENAME))
    return codec.encode(docs, round_trip=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("bpe", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents`` and log each stage's output row count.

    Each stage's output is checkpointed to Parquet and read back for the next stage.
    """
    docs = read_table(spark, data_dir, "documents")
    with Scratch(spark, "corpus") as checkpoints:
        for stage_index, (name, stage) in enumerate(STAGES):
            stage_df, metrics = checkpoints.keep_counted(stage(spark, docs, data_dir))
            log.info("%s kept %d rows", name, metrics["rows"])
            if stage_index:
                checkpoints.release(docs)
            docs = stage_df
        return checkpoints.hand_over(docs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, failing fast if the output directory exists."""
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument(
        "--corpus", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the ids, as Parquet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    if Location(spark, args.output).exists():
        parser.error(f"{args.output} exists already")
    run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    main()
