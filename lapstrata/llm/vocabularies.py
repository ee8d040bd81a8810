"""Wrappers for public tokenizer libraries, with rules for where text can be split safely.

Each tokenizer file is read once on the driver and broadcast, so executors need no local copy. Texts
are encoded without added special tokens, truncation or padding.
"""

from __future__ import annotations

import json
import os
import re
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from lapstrata.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    list_array,
)
from lapstrata.llm.piece_cache import PieceCache

# Bytes of text to encode per batch; each call scans the word cache.
ENCODE_BATCH_BYTES = 8 << 20
WORDS_PER_CALL = 1 << 12


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``.json`` or ``.model`` tokenizer. Each worker loads it once and reuses its cache."""
    tokenizer_classes = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}
    if Path(path).suffix not in tokenizer_classes:
        raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
    return spark.sparkContext.broadcast(
        tokenizer_classes[Path(path).suffix](Path(path).read_bytes())
    )


class JsonTokenizer:
    """A tokenizer backed by the ``tokenizers`` library.

    The byte-level pre-tokenizer's regex never matches whitespace after non-whitespace and has no
    lookbehind, and merges never cross pre-token boundaries. Text can therefore be split between a
    word and a following space or line feed without changing its tokenization.
    """

    def __init__(self, content: bytes):
        self._content = content
        self.stable_cut = (
            re.compile(r"(?<=\S)[ \n]") if _is_plain_byte_level(content) else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return token ids for each text. If splitting is safe, encode each distinct word once."""
        if not self.stable_cut:
            return pa.array(self._ids(texts), pa.list_(pa.int32()))
        data, bounds = flatten_bytes(texts)
        split_mask = _safe_split_points(data)
        split_mask[bounds] = True
        word_bounds = np.flatnonzero(split_mask)
        return self._cache.encode(
            binary_array(data, word_bounds), word_bounds.searchsorted(bounds)
        )

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end character offsets of each token."""
        return self._library.encode(text, add_special_tokens=False).offsets

    def _ids(self, texts: pa.Array) -> list[list[int]]:
        encodings = self._library.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words concatenated at safe split points, then regroup the ids using token lengths."""
        data, bounds = flatten_bytes(words)
        is_string_boundary = ~_safe_split_points(data)[bounds]
        is_string_boundary[::WORDS_PER_CALL] = True
        id_chunks = []
        for start in range(0, len(words), WORDS_PER_CALL):
            chunk = slice(start, start + WORDS_PER_CALL + 1)
            strings = binary_array(data, bounds[chunk][is_string_boundary[chunk]]).view(
                pa.large_string()
            )
            id_chunks.append(
                np.fromiter(chain.from_iterable(self._ids(strings)), np.int32)
            )
        ids = np.concatenate(id_chunks)
        return list_array(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(bounds)
        )

    @cached_property
    def _library(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_words)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token. The vocabulary represents each byte as one character."""
        vocabulary = self._library.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return lengths


class SentencePieceTokenizer:
    """A tokenizer backed by the ``sentencepiece`` library.

    If spaces occur only at the start of pieces, no piece can cross a word boundary, so text can be
    split at the end of a word without changing its tokenization.
    """

    def __init__(self, content: bytes):
        self._library = SentencePieceProcessor(model_proto=content)
        pieces = map(self._library.id_to_piece, range(self._library.get_piece_size()))
        spans_words = any("▁" in piece.lstrip("▁") for piece in pieces)
        self.stable_cut = None if spans_words else re.compile(r"(?<=\w) (?=\w)")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        ids = self._library.encode(texts.to_pylist(), num_threads=1)
        return pa.array(ids, pa.list_(pa.int32()))

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end character offsets of each token."""
        return self._library.encode_as_offset_mapping(text)["offsets"]


def _is_plain_byte_level(content: bytes) -> bool:
    """Return whether the tokenizer is a byte-level BPE that never adds, changes or drops bytes."""
    config = json.loads(content)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )


def _safe_split_points(data: np.ndarray) -> np.ndarray:
    """Mark the UTF-8 byte offsets where a space or line feed follows non-whitespace.

    The returned mask has one extra entry for the end of the data.
    """
    positions = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[positions + 2] = ~_white_space_endings()[
        data[positions], data[positions + 1]
    ]
    return split_mask


@cache
def _white_space_endings() -> np.ndarray:
    """Build a lookup table of the possible last two bytes of UTF-8 text ending in whitespace."""
    endings = np.zeros((256, 256), bool)
    for character in filter(str.isspace, map(chr, range(1 << 16))):
        *leading, last = character.encode()
        endings[leading[-1] if leading else slice(None), last] = True
    return endings
