"""Word encoding preserves identity and shape, and supports fast lookups. All words are synthetic."""

import itertools
import string

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tillflow.llm import arrays
from tillflow.llm.ngrams import BEGIN, END, SHAPE_MASK, WordCodes, encode

TEXT_FRAGMENTS = [
    *"aB7.,é中\x00\x08\x0e\x1f\x85\xa0",
    *" \t\n\x0b\x0c\r",
    " ",
    " a ",
    "abcdefg",
    "x" * 31,
]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_words_map_one_to_one_to_symbols(texts):
    expected = []
    for text in texts:
        words = (text or "").encode().split()
        expected.append(
            [
                BEGIN,
                *(
                    (word, word == previous)
                    for word, previous in zip(words, [None, *words])
                ),
                END,
            ]
        )
    symbols, offsets = encode(pa.array(["cut off", *texts], pa.string())[1:])
    assert np.diff(offsets).tolist() == [len(words) for words in expected]
    pairs = set(zip(itertools.chain(*expected), symbols.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({symbol for _, symbol in pairs})
    )


def test_word_hash_depends_on_every_byte_at_any_length():
    cases = itertools.product(range(70), range(70), "ab\x00")
    words = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len, suffix_len, char in cases
    }
    symbols, _ = encode(pa.array([" ".join(words)]))
    assert len(set(symbols[1:-1] & ~SHAPE_MASK)) == len(words)


def test_word_shapes_match_for_ascii_and_non_ascii_text():
    ascii_text = "Ab AB ab 1a a1 ab. Ab, (a) 12"
    non_ascii_text = "Éé ÉÉ éé ٣é é٣ éé. Éé, «é» ٣٤"
    ascii_shapes, non_ascii_shapes = (
        encode(pa.array([text]))[0][1:-1] & SHAPE_MASK
        for text in (ascii_text, non_ascii_text)
    )
    assert (
        ascii_shapes.tolist()
        == non_ascii_shapes.tolist()
        == [1, 0, 11, 21, 13, 15, 7, 39, 23]
    )


def test_ranked_words_are_encoded_by_rank_except_consecutive_repeats():
    text = pa.array(["one two two three"])
    _, one, two, repeated_two, three, _ = encode(text)[0]
    encoded, _ = encode(text, WordCodes(np.array([two, one])))
    assert encoded.tolist() == [BEGIN, BEGIN + 2, BEGIN + 1, repeated_two, three, END]


def test_short_ascii_words_are_hashed_without_per_word_python_calls(monkeypatch):
    calls = []
    original_digest = xxhash.xxh3_64_intdigest
    monkeypatch.setattr(
        xxhash,
        "xxh3_64_intdigest",
        lambda word: calls.append(word) or original_digest(word),
    )
    words = list(map("".join, itertools.product(string.ascii_lowercase, repeat=3)))
    symbols, _ = encode(pa.array([" ".join(words)]))
    assert (len(set(symbols[1:-1])), len(calls)) == (len(words), 0)


@pytest.mark.parametrize("shift", [0, 21, 42])
@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_hash_index_finds_exactly_the_indexed_keys(size, shift):
    rng = np.random.default_rng(0)
    keys = rng.permutation(np.arange(-50_000, 50_000))[:size] << shift
    query_keys = np.append(rng.integers(-50_000, 50_000, 100_000) << shift, keys)
    query_indices, key_indices = arrays.KeyHashIndex(keys).find(query_keys)
    assert np.array_equal(
        np.sort(query_indices), np.flatnonzero(np.isin(query_keys, keys))
    )
    assert np.array_equal(keys[key_indices], query_keys[query_indices])
