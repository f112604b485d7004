"""Tests for byte-level BPE: parity with tiktoken and the pretokenizer regex, and lossless round trips."""

import hashlib
import os
import random
import tracemalloc
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.llm import pretokens, queries
from ridelake.llm.byte_pairs import (
    count_words,
    decode_ids,
    encode_texts,
    bpe_encode_word,
    read_ranks,
)
from ridelake.llm.pretokens import PATTERN, character_classes, pretokenize
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words
from tests.support import (
    create_dataframe,
    sort_rows,
    physical_plan,
    collect_sorted_rows,
)

EDGE_CASE_TEXT = st.text(
    "'strevmldS é漢٣7²_.<|😀 \n\t\r\x1c\x85\xa0́ ​\x00", max_size=24
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.none() | EDGE_CASE_TEXT, max_size=5))
def test_pretokenize_matches_regex(texts):
    words, offsets = pretokenize(pa.array(texts, pa.string()), character_classes())
    actual = [
        [word.decode() for word in words[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(PATTERN, text or "") for text in texts]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(EDGE_CASE_TEXT, max_size=8).map("'ll".join), max_size=4),
    st.integers(1, 50),
)
def test_pretokenize_is_independent_of_chunk_size(texts, step_bytes):
    with mock.patch.object(pretokens, "_STEP_BYTES", step_bytes):
        words, offsets = pretokenize(pa.array(texts, pa.string()), character_classes())
    actual = [
        [word.decode() for word in words[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


def test_pretokenize_long_text_uses_bounded_memory():
    texts = pa.array(["traveller's délai 漢字 " * 1_000_000])
    char_classes = character_classes()
    tracemalloc.start()
    words, _ = pretokenize(texts, char_classes)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(words) == 4_000_001 and peak_bytes < 3 * texts.nbytes


@settings(max_examples=500, deadline=None)
@given(st.text() | st.text("abcehint", max_size=80))
def test_token_ids_match_tiktoken_for_arbitrary_text(ranks, library, text):
    words, _ = pretokenize(pa.array([text]), character_classes())
    assert [
        token_id
        for word in words.to_pylist()
        for token_id in bpe_encode_word(word, ranks)
    ] == library.encode_ordinary(text)


def test_leftmost_pair_merges_first_on_tie():
    assert bpe_encode_word(b"aaaaa", {b"a": 0, b"aa": 1}) == [1, 1, 0]


@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, 20_000, 1 << 30],
    ids=["all shuffled", "mixed", "repeats broadcast"],
)
def test_edge_case_rows_round_trip(spark, ranks, library, broadcast_bytes):
    rng = random.Random(1)
    rows = [(i, " ".join(random_words(rng, 60, 1 + 9 * i))) for i in range(100)]
    rows += [
        *EDGE_CASE_ROWS,
        (7, "the same id, another text"),
        (None, "it's <|endoftext|>  \n\n"),
    ] + [(8, "copy ű")] * 60
    decoded_df = decode_ids(
        encode_texts(documents(spark, rows), ranks, broadcast_bytes), ranks
    )
    expected = [
        (
            doc_id,
            len(ids := library.encode_ordinary(text or "")),
            ids,
            (text or "").encode(),
        )
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(decoded_df) == sort_rows(expected)


def test_count_words_returns_one_row_per_distinct_word(spark):
    counts_df = count_words(
        documents(spark, [(doc_id, "to be or not to be") for doc_id in range(9)])
    )
    assert dict(collect_sorted_rows(counts_df)) == {
        b"to": 9,
        b" be": 18,
        b" or": 9,
        b" not": 9,
        b" to": 9,
    }


def test_empty_input_returns_no_rows(spark, ranks):
    assert decode_ids(encode_texts(documents(spark, []), ranks), ranks).collect() == []


def test_decode_returns_null_for_unknown_ids_and_raw_bytes_for_partial_utf8(
    spark, ranks
):
    id_lists = [
        None,
        [],
        [None],
        [-1],
        [len(ranks)],
        [2**31 - 1],
        [ranks[b"a"], ranks[b"\xc3"]],
    ]
    decoded_df = decode_ids(
        create_dataframe(
            spark, "ids array<int>, decoded int", [(ids, 1) for ids in id_lists]
        ),
        ranks,
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        None,
        b"",
        None,
        None,
        None,
        None,
        b"a\xc3",
    ]
    assert "Exchange" not in physical_plan(decoded_df)


def test_ids_wider_than_16_bits_round_trip(spark):
    large_ranks = {bytes([byte]): 100_000 + byte for byte in range(256)}
    encoded_df = encode_texts(
        documents(spark, [(1, "a b b")]), large_ranks, round_trip=True
    )
    assert collect_sorted_rows(encoded_df, "ids", "decoded") == [
        ([100_000 + byte for byte in b"a b b"], b"a b b")
    ]


def test_rejects_ranks_with_missing_byte(spark):
    with pytest.raises(ValueError, match="byte 0"):
        encode_texts(documents(spark, []), {b"a": 0})


def test_round_trip_query_digests_match_tiktoken(spark, generated, library):
    def build_expected_row(doc_id, text):
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        build_expected_row(row.doc_id, row.text or "")
        for row in queries.read_documents(spark, generated).collect()
    ]
    assert collect_sorted_rows(
        queries.byte_pair_round_trip(spark, generated)
    ) == sort_rows(expected)
