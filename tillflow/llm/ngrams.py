"""Encode words and n-grams as 64-bit integers, most of which can be stored compactly.

A word's symbol is its hash. Frequent words also get a short code based on their rank; all other words use their
symbol as their code. Up to three short codes are bit-packed into one key, and any other n-gram is keyed by a
negative hash. Every word stays distinguishable, so results do not depend on which words have short codes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillflow.llm.arrays import KeyHashIndex, from_bytes, to_bytes
from tillflow.llm.blocks import KEY_FIELD_BITS

# The low bits of a symbol store the word shape. A word that repeats the previous one uses a separate shape range.
_NUM_WORD_SHAPES = 4 * 5 * 2
END = 2 * _NUM_WORD_SHAPES
BEGIN = 2 * _NUM_WORD_SHAPES + 1
SHAPES = END + 1
SHAPE_MASK = (1 << BEGIN.bit_length()) - 1

# Sentinel for a missing word code, and the key of the empty n-gram.
NOTHING = 0

_XXH64_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)

# Words up to this size use vectorized hashing, eight bytes at a time. Longer words are hashed individually.
_SHORT_WORD_BYTES = 32

# A columnar batch of n-grams, with one array of codes per word position.
NGrams = Sequence[np.ndarray]


@dataclass(frozen=True, eq=False)
class WordCodes:
    """Maps the ``ranked`` symbols to short codes, starting at ``BEGIN + 1``."""

    ranked: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the short code for each word hash, or ``NOTHING`` if it has none."""
        matched, ranks = self._index.find(hashes & ~SHAPE_MASK)
        codes = np.full(len(hashes), NOTHING, np.int64)
        codes[matched] = ranks + (BEGIN + 1)
        return codes

    def shapes(self, codes: np.ndarray) -> np.ndarray:
        is_short = codes.view(np.uint64) < len(self._shapes)
        return np.where(
            is_short, self._shapes.take(codes, mode="clip"), codes & SHAPE_MASK
        )

    @functools.cached_property
    def _index(self) -> KeyHashIndex:
        return KeyHashIndex(self.ranked & ~SHAPE_MASK)

    @functools.cached_property
    def _shapes(self) -> np.ndarray:
        return np.append(np.arange(BEGIN + 1), self.ranked & SHAPE_MASK).astype(
            np.uint8
        )


class HashedWords:
    """Word hashes and per-text word offsets for texts split on ASCII whitespace.

    Words are referenced by position in the byte buffer, since most never need to be materialized as strings.
    """

    def __init__(self, texts: pa.Array):
        empty, padding = pa.array([b"", b" " * 8], pa.large_binary())
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()), empty, padding
        )
        self._data, text_starts = to_bytes(padded)
        is_word = (self._data != 32) & ((self._data < 9) | (self._data > 13))
        self._edges = np.flatnonzero(np.diff(is_word, prepend=False))
        starts = self._edges[::2].copy()
        self.offsets = np.searchsorted(starts, text_starts)
        self.hashes = self._hash(starts, self._edges[1::2] - starts)

    def symbols(self, indices: np.ndarray) -> np.ndarray:
        return self.hashes[indices] & ~SHAPE_MASK | _shapes(
            self._spelled(indices).view(pa.large_string())
        )

    def _spelled(self, indices: np.ndarray) -> pa.Array:
        words_and_separators = from_bytes(
            self._data, self._edges if len(indices) else np.zeros(1, np.int64)
        )
        return words_and_separators.take(2 * indices)

    def _hash(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        lanes = np.ndarray(max(len(self._data) - 7, 0), "<u8", self._data, strides=1)

        def update_hash(
            state: np.ndarray, positions: np.ndarray, remaining_bytes: np.ndarray
        ) -> np.ndarray:
            # The shift discards bytes past the end of the word.
            state ^= lanes[positions] << np.maximum(64 - 8 * remaining_bytes, 0).view(
                np.uint64
            )
            for shift, prime in zip((33, 29), _XXH64_PRIMES[1:3]):
                state ^= state >> shift
                state *= prime
            state ^= state >> 32
            return state

        hashes = update_hash(
            lengths.view(np.uint64) * _XXH64_PRIMES[0], starts, lengths
        )
        pending = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - byte_offset
            hashes[pending] = update_hash(
                hashes[pending], starts[pending] + byte_offset, remaining_bytes
            )
            pending = pending[remaining_bytes > 8]
        hashes[pending] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self._spelled(pending).to_pylist()), np.uint64
        )
        return hashes.view(np.int64)


def encode(
    texts: pa.Array, codes: WordCodes | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as word symbols, using short ``codes`` where available.

    Return a flat array with each text wrapped in ``BEGIN`` and ``END``, and the offsets of the texts.
    """
    words = HashedWords(texts)
    offsets = words.offsets
    is_repeat = np.zeros(len(words.hashes) + 1, bool)
    is_repeat[1:-1] = words.hashes[1:] == words.hashes[:-1]
    is_repeat[offsets] = False
    encoded = (codes or WordCodes()).of(words.hashes)
    fallback_indices = np.flatnonzero((encoded == NOTHING) | is_repeat[:-1])
    encoded[fallback_indices] = (
        words.symbols(fallback_indices) + _NUM_WORD_SHAPES * is_repeat[fallback_indices]
    )
    boundaries = np.column_stack([offsets[:-1], offsets[1:]]).ravel()
    return np.insert(
        encoded, boundaries, np.tile([BEGIN, END], len(texts))
    ), offsets + 2 * np.arange(len(offsets))


def sliding_ngrams(codes: np.ndarray, offsets: np.ndarray, length: int) -> NGrams:
    """Return the n-gram of ``length`` words ending at each code, left-padded with ``BEGIN`` at the start of a text."""
    ngrams = [codes]
    while len(ngrams) < length:
        ngrams.insert(0, np.roll(ngrams[0], 1))
        ngrams[0][offsets[:-1]] = BEGIN
    return ngrams


def suffix_keys(ngrams: NGrams) -> Iterator[np.ndarray]:
    """Yield the keys of each n-gram's suffixes, shortest first. A bit-packed key sorts next to its suffix's key."""
    keys = np.full_like(ngrams[0], NOTHING)
    for length, codes in enumerate(reversed(ngrams), 1):
        shift = 63 - length * KEY_FIELD_BITS
        code_limit = 1 << KEY_FIELD_BITS if shift >= 0 else 0
        hashed_indices = np.flatnonzero(
            (keys < 0) | (codes.view(np.uint64) >= code_limit)
        )
        previous_keys, keys = keys, codes << max(shift, 0)
        keys |= previous_keys
        keys[hashed_indices] = (
            _extend_hashes(
                previous_keys.take(hashed_indices), codes.take(hashed_indices)
            )
            | -1 << 63
        )
        yield keys


def compute_ngram_keys(ngrams: NGrams) -> np.ndarray:
    *_, keys = suffix_keys(ngrams)
    return keys


def compute_shard_ids(ngrams: NGrams, num_shards: int) -> np.ndarray:
    """Hash-partition by the last two words, co-locating each n-gram with all its suffixes except the unigram."""
    hashes = ngrams[-1].view(np.uint64) * _XXH64_PRIMES[0]
    if len(ngrams) > 1:
        hashes += ngrams[-2].view(np.uint64) * _XXH64_PRIMES[1]
    hashes ^= hashes >> 32
    hashes *= _XXH64_PRIMES[2]
    hashes >>= 32
    hashes *= num_shards
    hashes >>= 32
    return hashes.astype(np.min_scalar_type(num_shards))


def _extend_hashes(keys: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Compute XXH64 of each code seeded with its key, as Spark's ``xxhash64`` does for each additional column."""
    p1, p2, p3, p4, p5 = _XXH64_PRIMES
    lane = codes.view(np.uint64) * p2
    state = (keys.view(np.uint64) + (p5 + 8)) ^ ((lane << 31 | lane >> 33) * p1)
    state = (state << 27 | state >> 37) * p1 + p4
    state = (state ^ state >> 33) * p2
    state = (state ^ state >> 29) * p3
    return (state ^ state >> 32).view(np.int64)


def _shapes(words: pa.Array) -> np.ndarray:
    """Classify each word by its first character, its last character and whether it is all uppercase."""
    data, offsets = to_bytes(words)
    first_bytes = data.take(offsets[:-1])
    last_bytes = data.take(offsets[1:] - 1)
    first_classes, last_classes = (
        lookup.take(values, mode="clip")
        for lookup, values in zip(_ascii_edges(), (first_bytes, last_bytes))
    )
    non_ascii = np.flatnonzero((first_bytes | last_bytes) >= 128)
    first_classes[non_ascii], last_classes[non_ascii] = _edges(words.take(non_ascii))
    return (first_classes * 5 + last_classes) * 2 + ~pc.utf8_is_upper(words).to_numpy(
        zero_copy_only=False
    )


def _edges(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the character classes of each word's first and last character."""

    def find_first_match(*masks: pa.Array) -> np.ndarray:
        return np.select(
            [mask.to_numpy(zero_copy_only=False) for mask in masks],
            range(len(masks)),
            len(masks),
        )

    first = pc.utf8_slice_codeunits(words, 0, 1)
    last = pc.utf8_slice_codeunits(words, -1)
    first_classes = find_first_match(
        pc.utf8_is_upper(first), pc.utf8_is_alpha(first), pc.utf8_is_numeric(first)
    )
    last_classes = find_first_match(
        pc.utf8_is_alpha(last),
        pc.utf8_is_numeric(last),
        pc.equal(last, "."),
        pc.equal(last, ","),
    )
    return first_classes, last_classes


@functools.cache
def _ascii_edges() -> tuple[np.ndarray, np.ndarray]:
    return _edges(pa.array([chr(code) for code in range(128)]))
