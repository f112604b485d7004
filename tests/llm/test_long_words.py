"""Tests for chunked BPE encoding of long words: parity with tiktoken, and bounded memory usage."""

import itertools
import os
import random
import tracemalloc
from unittest import mock

import pytest
import tiktoken

from ridelake.llm import byte_pairs
from ridelake.llm.queries import RANKS_FILE

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def build_ranks(tokens):
    return {token: rank for rank, token in enumerate([*SINGLE_BYTES, *tokens])}


def assert_encoded_as_one_word(words, ranks, step_bytes):
    reference_encoding = tiktoken.Encoding(
        "whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={}
    )
    with mock.patch.object(byte_pairs, "_STEP_BYTES", step_bytes):
        for word in words:
            assert byte_pairs.bpe_encode_word(
                word.encode(), ranks
            ) == reference_encoding.encode_ordinary(word)


@pytest.mark.parametrize("step_bytes", [1, 7, 500])
def test_chunked_encoding_matches_tiktoken(ranks, step_bytes):
    rng = random.Random(step_bytes)
    alphabets = ["x", " ", "-", "-=", "ACGT", "etaoinshr", "漢字の", "é😀"]
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(600, 900)))
        for alphabet in alphabets
    ]
    assert_encoded_as_one_word(words, ranks, step_bytes)


def test_chunked_encoding_matches_tiktoken_for_random_merge_ranks():
    rng = random.Random(0)
    tokens = [
        bytes(letters)
        for size in range(2, 6)
        for letters in itertools.product(b"ab", repeat=size)
    ]
    for _ in range(60):
        words = ["".join(rng.choices("ab", k=80)) for _ in range(10)]
        assert_encoded_as_one_word(
            words, build_ranks(rng.sample(tokens, 30)), rng.randint(1, 9)
        )


def test_last_byte_can_change_all_preceding_tokens():
    word = bytes(range(33, 126))
    right_to_left_ranks = build_ranks(
        word[start : start + 2] for start in reversed(range(len(word) - 1))
    )
    assert_encoded_as_one_word(
        [word.decode(), word[:-1].decode()], right_to_left_ranks, 5
    )


def test_encoding_long_word_uses_bounded_memory(ranks):
    word = bytes(random.Random(0).choices(b"ACGT", k=150_000))
    tracemalloc.start()
    try:
        byte_pairs.bpe_encode_word(word, ranks)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 30 * len(word)
