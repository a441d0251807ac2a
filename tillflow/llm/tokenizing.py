"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import functools
import itertools
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillflow.llm.arrays import (
    WordCache,
    from_bytes,
    lengths_to_offsets,
    chunk_slices,
    to_bytes,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Storage format of token ids in binary columns.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Leaves room for one batch's new words below 2**19 entries, where Arrow's hash table grows fourfold.
_WORD_CACHE_SIZE = 400_000

_BYTES_PER_CALL = 1 << 15
_PROBE_TEXT = "It's  a probe: of the 12 345 ways,\n\n to (mis)place   spaces ¿ émue . "

# The leading bytes of ASCII and accented Latin letters. A space before one always starts a token.
_IS_LETTER_START_BYTE = np.isin(np.arange(256), [*string.ascii_letters.encode(), 0xC3])


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast an ``Encoder`` so executors don't need the file. Only its definition, a few megabytes, is sent.

    A Python worker reuses the encoder and its cache across tasks, and releases it when it runs other work.
    """
    return spark.sparkContext.broadcast(Encoder(Path(path).read_text(encoding="utf-8")))


class Encoder:
    """A tokenizer wrapper that runs several times faster by caching the encoding of each distinct word.

    This is exact for tokenizers that never merge a word with the whitespace or punctuation after it.
    If a tokenizer fails that check on a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = _WORD_CACHE_SIZE):
        self._arguments = tokenizer_json, cached_words
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode_each = functools.partial(_encode_each, tokenizer)
        self._cache = WordCache(self._encode_each, cached_words)
        added_tokens = " ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        self._cuts = _build_token_boundary_table(
            set(string.punctuation) - set(added_tokens)
        )
        probe = pa.array([_PROBE_TEXT + " a".join(string.punctuation) + added_tokens])
        self._cuts_words = self._encode_by_words(probe).equals(self._encode_each(probe))

    def __reduce__(self):
        return Encoder, self._arguments

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
        data, offsets = to_bytes(
            self._encode_by_words(texts)
            if self._cuts_words
            else self._encode_each(texts)
        )
        offsets = offsets // TOKEN_ID_DTYPE.itemsize
        return np.insert(
            data.view(TOKEN_ID_DTYPE), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _encode_by_words(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = to_bytes(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = self._cuts[data[:-1], data[1:]]
        is_word_start[:-2] |= (data[:-1] == ord(" ")) & _IS_LETTER_START_BYTE[data[1:]]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        ids, id_offsets = to_bytes(self._cache(from_bytes(data, word_offsets)))
        return from_bytes(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    parts = [pa.array([], pa.large_binary())]
    for batch_slice in chunk_slices(to_bytes(texts)[1], _BYTES_PER_CALL):
        strings = (
            texts[batch_slice]
            .cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]
        flat_ids = np.fromiter(itertools.chain.from_iterable(ids), TOKEN_ID_DTYPE)
        parts.append(
            from_bytes(
                flat_ids, lengths_to_offsets(np.fromiter(map(len, ids), np.int64))
            )
        )
    return pa.concat_arrays(parts)


def _build_token_boundary_table(punctuation: set[str]) -> np.ndarray:
    """Build a lookup table of the adjacent UTF-8 byte pairs that always have a token boundary between them."""
    is_boundary = np.zeros((256, 256), bool)
    # A whitespace run may be a single token, so never split after a byte that can end any whitespace character.
    whitespace_end_bytes = {
        character.encode()[-1]
        for character in map(chr, range(0x3001))
        if character.isspace()
    }
    is_boundary[
        np.ix_(sorted(set(range(256)) - whitespace_end_bytes), list(b" \n"))
    ] = True
    is_boundary[
        np.ix_(list(string.ascii_letters.encode()), list("".join(punctuation).encode()))
    ] = True
    return is_boundary
