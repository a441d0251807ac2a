"""Tests the memory usage of the encoder's word cache in a Python worker. All words are synthetic."""

import itertools
import multiprocessing
import string
from concurrent.futures import ProcessPoolExecutor

import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tillflow.llm.tokenizing import Encoder


def peak_bytes(n_words: int) -> int:
    tokenizer = Tokenizer(models.WordLevel({"unknown": 0}, unk_token="unknown"))
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encoder = Encoder(tokenizer.to_str())
    words = map("".join, itertools.product(string.ascii_lowercase, repeat=5))
    for _ in range(n_words // 50_000):
        token_ids, _ = encoder.encode(
            pa.array([" ".join(itertools.islice(words, 50_000))]), end_id=1
        )
        assert len(token_ids) == 50_001
    return pa.default_memory_pool().max_memory()


def test_peak_memory_is_under_80_mb_for_one_million_distinct_words():
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        assert pool.submit(peak_bytes, 1_000_000).result() < 80e6
