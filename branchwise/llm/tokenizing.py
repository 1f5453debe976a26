"""Batched byte-level BPE tokenization.

A byte-level BPE tokenizer first splits a text into pre-tokens and never merges across them. This
module splits texts at guaranteed pre-token boundaries and encodes each distinct chunk only once.
The resulting ids are identical to those from tokenizing the whole text.
"""

from __future__ import annotations

import json
import os
import struct
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from branchwise.llm.batches import build_binary_array, get_string_buffers

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
# A chunk boundary depends on at most this many characters on either side of it.
CUT_CONTEXT = 2

_CACHE_SCHEMA = pa.schema({"chunk": pa.binary(), "ids": pa.large_binary()})
_CACHE_BYTES = 20 * 1024 * 1024
# Scanning this many cache entries is faster than encoding one chunk.
_LOOKS_PER_CHUNK = 200

_BYTES = np.arange(256)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_OTHER_ASCII = (_BYTES < 0x80) & ~_IS_LETTER
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_BEGINS_NON_SPACE = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
# A byte-level vocabulary maps unprintable bytes to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a tokenizer file to the executors, defaulting to the one in ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass a tokenizer file or set TOKENIZER_DIR")
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_json = file.read_text(encoding="utf-8")
    if not _is_plain_byte_level(json.loads(tokenizer_json)):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
    return spark.sparkContext.broadcast(tokenizer_json)


@dataclass(frozen=True)
class EncodedBatch:
    """A batch of encoded texts, stored as one flat sequence of chunks.

    Attributes:
        ids: The concatenated token ids of all texts.
        text_chunks: Text boundaries, as chunk offsets.
        chunk_bytes: Chunk boundaries, as UTF-8 byte offsets.
        chunk_tokens: Chunk boundaries, as token offsets.
    """

    ids: np.ndarray
    text_chunks: np.ndarray
    chunk_bytes: np.ndarray
    chunk_tokens: np.ndarray


class Encoder:
    """Encodes texts without adding special tokens, and treats any in the input as ordinary text."""

    def __init__(self, tokenizer_json: str) -> None:
        self._chunk_ids = _ChunkTokenCache(tokenizer_json)

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode non-null texts."""
        data, text_offsets = get_string_buffers(texts)
        chunk_offsets = _cuts(data, text_offsets)
        chunks = build_binary_array(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = get_string_buffers(
            self._chunk_ids.of(chunks.dictionary).take(chunks.indices)
        )
        text_chunks = np.searchsorted(chunk_offsets, text_offsets)
        return EncodedBatch(
            ids.view(ID_TYPE),
            text_chunks,
            chunk_offsets,
            id_offsets // ID_TYPE.itemsize,
        )


class _ChunkTokenCache:
    """Caches packed token ids by UTF-8 chunk, in Arrow columns that use less memory than a dict."""

    def __init__(self, tokenizer_json: str) -> None:
        self._cache = pa.record_batch([[], []], _CACHE_SCHEMA)
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize

    def of(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of distinct chunks, encoding any cache misses.

        Small lookups scan only the oldest cache entries, which tend to be the most common chunks.
        """
        cached = self._cache[: _LOOKS_PER_CHUNK * len(chunks)]
        match_indices = pc.index_in(cached["chunk"], chunks)
        row_indices = np.full(len(chunks), -1)
        row_indices[match_indices.drop_null().to_numpy()] = np.flatnonzero(
            match_indices.is_valid()
        )

        miss_indices = np.flatnonzero(row_indices < 0)
        row_indices[miss_indices] = len(cached) + np.arange(len(miss_indices))
        misses = chunks.take(miss_indices)
        encoded = pa.record_batch(
            [misses, [self._encode(chunk.as_py()) for chunk in misses]], _CACHE_SCHEMA
        )
        extended = pa.concat_batches([cached, encoded])
        if len(cached) == len(self._cache):
            self._cache = extended if extended.nbytes <= _CACHE_BYTES else encoded[:0]
        return extended["ids"].take(row_indices)

    def _encode(self, chunk: bytes) -> bytes:
        text = chunk.decode(errors="replace")
        if text.removeprefix(" ").isalpha():
            # A single word is one pre-token, so skip pre-tokenization and apply the BPE merges.
            symbols = chunk.decode("latin-1").translate(_BYTE_SYMBOLS)
            ids = [token.id for token in self._merge(symbols)]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)


def _cuts(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which texts can be split without changing their tokens.

    A pre-token ends after a run of letters, and one starts at the last space or newline before a
    non-whitespace character.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary[1:-1] = _IS_LETTER.take(prev_bytes) & _IS_OTHER_ASCII.take(next_bytes)
    whitespace_offsets = np.flatnonzero(
        (prev_bytes == ord(" ")) | (prev_bytes == ord("\n"))
    )
    is_boundary[
        whitespace_offsets[_BEGINS_NON_SPACE[next_bytes[whitespace_offsets]]]
    ] = True
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config.get("normalizer") is None
        and all(token["special"] for token in config.get("added_tokens", []))
    )
