"""Compute exact token counts, encoding very large documents as overlapping chunks in parallel.

Each chunk is encoded with offsets. A boundary is a valid splice point only if the tokenizer's rules
guarantee it is stable (see ``vocabularies``) and the offsets show that no token spans it. If two
chunks have no such boundary in common, ``chunks`` widens the overlap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from lapstrata.llm.chunks import ChunkConfig, ChunkScan, build_aligned_chunks
from lapstrata.llm.tasks import Columns, map_texts, workspace
from lapstrata.llm.vocabularies import ENCODE_BATCH_BYTES, broadcast_tokenizer
from lapstrata.operators.joins import lookup_join


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_config: ChunkConfig = ChunkConfig()
) -> DataFrame:
    """Return ``doc_id``, the UTF-8 size ``n_bytes`` and ``n_tokens`` for each row.

    The tokenizer is a ``.json`` or ``.model`` file, and counts match those of its library. No
    special tokens are added, and special token strings in the text get the library's default
    handling. If the tokenizer has no provably stable boundaries, texts are not chunked.

    Null text is treated as empty and has no tokens. Every row is returned, including those with
    null or duplicate ids. Other columns are ignored.
    """
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    n_bytes = octet_length("text").cast("bigint").alias("n_bytes")

    def count_batch(batch: pa.RecordBatch) -> Columns:
        n_tokens = tokenizer.value.encode(batch["text"]).value_lengths()
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": batch["n_bytes"],
            "n_tokens": n_tokens,
        }

    def count_unchunked(texts_df: DataFrame) -> DataFrame:
        schema = "doc_id bigint, n_bytes bigint, n_tokens bigint"
        return map_texts(
            texts_df.select("doc_id", "text", n_bytes),
            count_batch,
            schema,
            ENCODE_BATCH_BYTES,
        )

    def scan_chunk(text: str) -> ChunkScan:
        starts, ends = (
            np.array(tokenizer.value.offsets(text), np.int64).reshape(-1, 2).T
        )
        stable_offsets = np.array(
            [match.start() for match in tokenizer.value.stable_cut.finditer(text)], int
        )
        tokens_before = np.searchsorted(starts, stable_offsets)
        is_token_boundary = np.append(0, ends)[tokens_before] <= stable_offsets
        return ChunkScan(
            stable_offsets[is_token_boundary],
            tokens_before[is_token_boundary],
            len(starts),
        )

    short_df, long_df = chunk_config.divide(docs)
    if not tokenizer.value.stable_cut:
        return count_unchunked(short_df).unionByName(count_unchunked(long_df))
    with workspace(docs.sparkSession, "token-counts") as checkpoints:
        chunks_df = build_aligned_chunks(long_df, scan_chunk, chunk_config, checkpoints)
        totals_df = checkpoints.result(
            chunks_df.groupBy("digest").agg(F.sum("units").alias("n_tokens"))
        )
    long_counts_df = lookup_join(
        long_df.select("doc_id", n_bytes, "digest"), totals_df, ["digest"]
    )
    return count_unchunked(short_df).unionByName(long_counts_df.drop("digest"))
