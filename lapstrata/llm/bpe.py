"""Byte-level BPE encoding and decoding, with parallel pre-tokenization of large documents.

Each chunk is pre-tokenized independently, so its first pre-tokens may be wrong. The split pattern
has no lookbehind, so the result is correct from any boundary shared with the previous chunk.
Chunks are aligned at that boundary, and each encodes only the pre-tokens assigned to it.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, coalesce, col, expr

from lapstrata.llm.arrays import lengths_to_offsets, batch_ranges
from lapstrata.llm.chunks import ChunkConfig, ChunkScan, build_aligned_chunks
from lapstrata.llm.merges import MergeRanks
from lapstrata.llm.tasks import Columns, map_texts, ship_package_to_workers, workspace
from lapstrata.operators.joins import lookup_join

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Number of trailing pre-tokens in a chunk that may change depending on the text that follows.
UNSTABLE_PIECES = 2

ENCODE_BATCH_BYTES = 1 << 20
DECODE_BATCH_TOKENS = 1 << 18


class BytePairCodec:
    """BPE encoder and decoder backed by a ``.tiktoken`` ranks file, without special tokens.

    A custom split pattern must cover every character, with no empty matches and no lookbehind.
    """

    def __init__(
        self, spark: SparkSession, ranks_path: str, pattern: str = SPLIT_PATTERN
    ):
        ship_package_to_workers(spark)
        self._ranks = spark.sparkContext.broadcast(
            MergeRanks(Path(ranks_path).read_bytes())
        )
        self._pattern = regex.compile(pattern)

    def encode(
        self,
        docs: DataFrame,
        chunk_config: ChunkConfig = ChunkConfig(),
        round_trip: bool = False,
    ) -> DataFrame:
        """Tokenize each row's full text and return its ``doc_id`` and token ``ids``.

        With ``round_trip``, also add a ``decoded`` column. This is equivalent to calling
        ``decode``, but avoids a second Python worker per task.

        Null or empty text produces no tokens. Rows with null or duplicate document ids are
        retained. Other columns are ignored.
        """

        def encode_documents(batch: pa.RecordBatch) -> Columns:
            ids = self._ids(
                self._pattern.findall(text.as_py()) for text in batch["text"]
            )
            decoded = {"decoded": self._ranks.value.decode(ids)} if round_trip else {}
            return {"doc_id": batch["doc_id"], "ids": ids, **decoded}

        short_df, long_df = chunk_config.divide(docs)
        with workspace(docs.sparkSession, "bpe") as checkpoints:
            chunks_df = build_aligned_chunks(
                long_df, self._scan, chunk_config, checkpoints
            )
            schema = "digest binary, number int, ids array<int>"
            encoded_df = map_texts(
                chunks_df, self._encode_chunks, schema, ENCODE_BATCH_BYTES
            )
            ordered_ids = expr(
                "flatten(sort_array(collect_list((number, ids))).ids) AS ids"
            )
            merged_df = checkpoints.result(
                encoded_df.groupBy("digest").agg(ordered_ids)
            )
        long_encoded_df = lookup_join(
            long_df.select("doc_id", "digest"), merged_df, ["digest"]
        ).drop("digest")
        schema = "doc_id bigint, ids array<int>"
        if round_trip:
            schema += ", decoded binary"
            long_encoded_df = long_encoded_df.withColumn(
                "decoded", self.decode(col("ids"))
            )
        return map_texts(
            short_df, encode_documents, schema, ENCODE_BATCH_BYTES
        ).unionByName(long_encoded_df)

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes. A partial sequence may not be valid UTF-8.

        Null decodes to empty bytes, and an out-of-vocabulary id fails the job.
        """
        ranks = self._ranks

        @arrow_udf("binary")
        def decoded(id_lists: pa.Array) -> pa.Array:
            offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
            batches = (
                id_lists[start:end]
                for start, end in batch_ranges(offsets, DECODE_BATCH_TOKENS)
            )
            return pa.concat_arrays(
                [ranks.value.decode(batch) for batch in batches]
            ).cast(pa.binary())

        return decoded(coalesce(ids, array()))

    def _scan(self, text: str) -> ChunkScan:
        lengths = np.fromiter(map(len, self._pattern.findall(text)), np.int64)
        num_stable = max(0, len(lengths) - UNSTABLE_PIECES)
        return ChunkScan(
            lengths_to_offsets(lengths)[:num_stable],
            np.arange(num_stable),
            len(lengths),
        )

    def _encode_chunks(self, batch: pa.RecordBatch) -> Columns:
        chunks = zip(*batch.select(["text", "begin", "units"]).to_pydict().values())
        pretokens = (
            self._pattern.findall(text, begin)[:units] for text, begin, units in chunks
        )
        return {
            "digest": batch["digest"],
            "number": batch["number"],
            "ids": self._ids(pretokens),
        }

    def _ids(self, pretokenized_texts: Iterable[list[str]]) -> pa.ListArray:
        arrays = [
            pa.array(pretokens, pa.large_binary()) for pretokens in pretokenized_texts
        ]
        return self._ranks.value.encode(
            pa.concat_arrays(arrays), lengths_to_offsets([*map(len, arrays)])
        )
