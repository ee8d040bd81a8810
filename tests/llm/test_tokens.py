"""Tests for token counting, encoding and storage against reference tokenizers on unchunked text."""

import base64
import random
import zlib
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lapstrata.llm import piece_cache, queries
from lapstrata.llm.bpe import SPLIT_PATTERN, BytePairCodec
from lapstrata.llm.chunks import ChunkConfig
from lapstrata.llm.grammar import MIN_PAIR_FREQUENCY, Grammar
from lapstrata.llm.token_counts import count_tokens
from lapstrata.llm.token_shards import (
    read_token_documents,
    read_token_range,
    write_token_shards,
)
from lapstrata.llm.vocabularies import JsonTokenizer, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from tests.support import collect_sorted, settings, sorted_rows

TINY_CHUNKS = ChunkConfig(step=23, overlap=9)


def generate_edge_case_texts(count, piece_limit):
    """Generate synthetic texts from characters that affect pre-tokenizer split boundaries."""
    rng = random.Random(count)
    pieces = [*" \n\t  　'lsé日1.", "  ", " the", "'ll", "<|endoftext|>", "🙂"]
    return [
        "".join(rng.choices(pieces, k=rng.randrange(piece_limit))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def rows():
    long_runs = ["x" * 700, " " * 300 + "a", "'" * 99 + "s", "日本語" * 90]
    return with_edge_case_rows(
        [
            generate_text(300, 1),
            " ".join(EDGE_CASE_TEXTS[1:]),
            *long_runs,
            *generate_edge_case_texts(150, 90),
        ]
    )


def make_reference_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    entries = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_encoding_with_small_piece_cache_matches_reference(monkeypatch):
    monkeypatch.setattr(piece_cache, "MAX_PIECES", 50)
    monkeypatch.setattr(piece_cache, "SLOT_BITS", 6)
    tokenizer = JsonTokenizer(
        Path(resolve_tokenizer_path(queries.TOKENIZER_FILENAME)).read_bytes()
    )
    encode = make_reference_encoder(queries.TOKENIZER_FILENAME)
    for texts in (
        generate_edge_case_texts(3000, 40),
        [""],
        generate_edge_case_texts(2000, 10),
    ):
        assert tokenizer.encode(pa.array(texts)).to_pylist() == [
            encode(text) for text in texts
        ]


@pytest.mark.parametrize(
    "name", [queries.TOKENIZER_FILENAME, "piece_bpe_32k.model", "word_bpe_49k.json"]
)
def test_chunked_token_counts_match_reference(spark, rows, name):
    encode = make_reference_encoder(name)
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in rows
    ]
    counts_df = count_tokens(
        make_documents_df(spark, rows), resolve_tokenizer_path(name), TINY_CHUNKS
    )
    assert collect_sorted(counts_df) == sorted_rows(expected)


@pytest.mark.parametrize(
    "name", [queries.RANKS_FILENAME, "byte_bpe_multi_50k.tiktoken"]
)
def test_chunked_encoding_matches_reference_and_round_trips(spark, rows, name):
    codec = BytePairCodec(spark, resolve_tokenizer_path(name))
    encode = make_reference_encoder(name)
    encoded_df = codec.encode(make_documents_df(spark, rows), TINY_CHUNKS)
    expected = [
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    ]
    assert collect_sorted(
        encoded_df.withColumn("bytes", codec.decode(col("ids")))
    ) == sorted_rows(expected)


def test_large_document_with_very_long_word(spark, tmp_path):
    text = f"{generate_text(200_000, 1)} {'abc' * 20_000} {generate_text(9000, 2)}"
    docs_df = make_documents_df(spark, [(1, text)])
    ids = make_reference_encoder(queries.RANKS_FILENAME)(text)
    codec = BytePairCodec(spark, resolve_tokenizer_path(queries.RANKS_FILENAME))
    assert collect_sorted(codec.encode(docs_df, round_trip=True)) == [
        (1, ids, text.encode())
    ]
    assert count_tokens(
        docs_df, resolve_tokenizer_path(queries.TOKENIZER_FILENAME)
    ).first().n_tokens == len(ids)
    assert collect_stored_tokens(spark, docs_df, tmp_path) == [(1, 0, [*ids, 0])]


@pytest.mark.parametrize(
    "pattern", [[], [7], [7] * 1001, [1, 2, 3] * 400, [*range(90, 0, -1)] * 9]
)
def test_grammar_expands_arbitrary_ranges(pattern):
    rng = np.random.default_rng(0)
    ids = np.array(
        [*pattern, *rng.integers(0, 4, len(pattern) // 9), *pattern], np.int32
    )
    grammar = Grammar.of(ids)
    assert len(grammar.sequence) <= max(2, len(ids) // 6)
    for start, end in [(0, len(ids)), *np.sort(rng.integers(0, len(ids) + 1, (60, 2)))]:
        assert grammar.expand(start, end).tolist() == ids[start:end].tolist()


def test_grammar_compresses_sparse_repeated_passage_to_one_symbol():
    passage = np.arange(500)
    fillers = np.arange(500, 200_504).reshape(4, -1)
    ids = np.concatenate([part for filler in fillers for part in (passage, filler)])
    grammar = Grammar.of(ids)
    assert len(grammar.sequence) == fillers.size + 4
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()


@pytest.mark.parametrize("alphabet", [2, 5, 40, 150])
def test_grammar_replaces_all_frequent_pairs(alphabet):
    rng = np.random.default_rng(alphabet)
    ids = np.repeat(rng.integers(0, alphabet, 9000), rng.geometric(0.7, 9000))
    grammar, pair_positions = Grammar.of(ids), {}
    for position, pair in enumerate(pairwise(grammar.sequence.tolist())):
        if position - 1 not in pair_positions.setdefault(pair, set()):
            pair_positions[pair].add(position)
    assert max(map(len, pair_positions.values())) < MIN_PAIR_FREQUENCY
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()


def collect_stored_tokens(spark, docs_df, output_dir, **options):
    write_token_shards(
        docs_df,
        str(output_dir),
        resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
        0,
        **options,
    )
    stored_rows = (
        read_token_documents(spark, str(output_dir)).orderBy("start").collect()
    )
    return [
        (row.doc_id, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in stored_rows
    ]


def test_shards_store_token_stream_in_doc_id_order(spark, rows, tmp_path):
    docs_df = make_documents_df(spark, rows)
    encode = make_reference_encoder(queries.TOKENIZER_FILENAME)
    stored_rows = collect_stored_tokens(spark, docs_df, tmp_path, shard_tokens=500)
    expected = sorted_rows((doc_id, [*encode(text or ""), 0]) for doc_id, text in rows)
    assert sorted_rows((doc_id, ids) for doc_id, _, ids in stored_rows) == expected
    assert [doc_id for doc_id, _, _ in stored_rows] == [
        doc_id for doc_id, _ in expected
    ]
    stream = []
    for _, start, ids in stored_rows:
        assert start == len(stream)
        stream += ids
    for start, end in [(0, 1), (777, 5000), (9, 9), (len(stream) - 3, len(stream) + 9)]:
        parts = collect_sorted(read_token_range(spark, str(tmp_path), start, end))
        assert (
            b"".join(ids for _, ids in parts)
            == np.array(stream[start:end], "<u4").tobytes()
        )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        collect_stored_tokens(spark, docs_df, tmp_path)


def test_duplicate_rows_are_written_by_multiple_tasks(spark, tmp_path):
    duplicates_df = spark.range(800, numPartitions=8).selectExpr(
        "bigint(NULL) AS doc_id", "'a b' AS text"
    )
    path = str(tmp_path / "store")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        write_token_shards(
            duplicates_df,
            path,
            resolve_tokenizer_path(queries.TOKENIZER_FILENAME),
            end_id=0,
        )
    stored_rows = collect_sorted(read_token_documents(spark, path), "start", "n_tokens")
    assert stored_rows == [(3 * i, 3) for i in range(800)]
    sizes = collect_sorted(
        spark.read.parquet(f"{path}/shards").groupBy("part").sum("n_tokens")
    )
    assert max(size for _, size in sizes) <= 3 * 200


def test_empty_input(spark, tmp_path):
    docs_df = make_documents_df(spark, [])
    assert (
        collect_sorted(
            count_tokens(docs_df, resolve_tokenizer_path(queries.TOKENIZER_FILENAME))
        )
        == []
    )
    assert (
        collect_sorted(
            BytePairCodec(spark, resolve_tokenizer_path(queries.RANKS_FILENAME)).encode(
                docs_df
            )
        )
        == []
    )
    assert collect_stored_tokens(spark, docs_df, tmp_path) == []
    assert collect_sorted(read_token_range(spark, str(tmp_path), 0, 5)) == []


def test_sample_corpus_matches_reference(spark, sample_exports):
    ranks_encoder = make_reference_encoder(queries.RANKS_FILENAME)
    json_encoder = make_reference_encoder(queries.TOKENIZER_FILENAME)
    shards, counts, round_trips, start = [], [], [], 0
    for doc_id, text in sorted(read_sample_rows(sample_exports)):
        ids = np.array([*json_encoder(text), 0], "<u4")
        shards.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
        counts.append((doc_id, len(text.encode()), len(ids) - 1, len(ids) - 1 > 512))
        serialized_ids = " ".join(map(str, ranks_encoder(text)))
        digests = (
            sha256(value.encode()).hexdigest() for value in (serialized_ids, text)
        )
        round_trips.append((doc_id, len(serialized_ids.split()), *digests))
    assert collect_sorted(queries.token_shards(spark, sample_exports)) == shards
    assert collect_sorted(queries.token_counts(spark, sample_exports)) == counts
    assert collect_sorted(queries.bpe_round_trip(spark, sample_exports)) == round_trips
