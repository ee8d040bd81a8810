"""Queries that run each operator on a full corpus table, reporting texts and id lists as digests.

The data directory contains the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` Parquet
tables. Vocabularies are loaded from the directory set by TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, crc32, lit, sha2, size

from lapstrata.llm.bpe import BytePairCodec
from lapstrata.llm.decontamination import find_contamination
from lapstrata.llm.hamming import find_nearest_codes, sign_code
from lapstrata.llm.language import fit_language_model, identify_languages
from lapstrata.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from lapstrata.llm.repeated_lines import find_repeated_lines
from lapstrata.llm.repeated_passages import remove_repeated_passages
from lapstrata.llm.token_counts import count_tokens
from lapstrata.llm.token_shards import read_token_documents, write_token_shards
from lapstrata.llm.toxicity import fit_toxicity_model, score_toxicity
from lapstrata.llm.vocabularies import resolve_tokenizer_path
from lapstrata.storage import ScratchFolder

TOKENIZER_FILENAME = "byte_bpe_50k.json"
RANKS_FILENAME = "byte_bpe_50k.tiktoken"
TOKEN_LIMIT = 512
TOXICITY_THRESHOLD = 0.7
QUERY_SAMPLE_INTERVAL = 50


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, then read them back and summarize each one."""
    path = ScratchFolder(spark, "token-shards").absolute()
    docs = read_table(spark, data_dir, "documents")
    write_token_shards(docs, path, resolve_tokenizer_path(TOKENIZER_FILENAME), end_id=0)
    stored_docs = read_token_documents(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% Jaccard threshold on word bigrams."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(3) == 1
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 512-token context limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER_FILENAME),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 50th embedding by Hamming distance on sign bits."""
    embeddings = read_table(spark, data_dir, "embeddings")
    codes = embeddings.select("vec_id", sign_code(col("embedding")).alias("code"))
    queries = codes.filter(col("vec_id") % QUERY_SAMPLE_INTERVAL == 0).toDF(
        "query_id", "code"
    )
    return find_nearest_codes(queries, codes, k=10)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded bytes."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(RANKS_FILENAME))
    return codec.encode(
        read_table(spark, data_dir, "documents"), round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing all repeated 200-byte substrings."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after keeping lines found in 3+ documents only in the last."""
    return find_repeated_lines(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_lines",
        "bigint(size(dropped)) AS n_dropped",
        "sha2(coalesce(text, ''), 256) AS kept_sha256",
    )


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. A null id is treated as an empty string."""
    return crc32(coalesce(col("doc_id").cast("string"), lit(""))) % num_folds
