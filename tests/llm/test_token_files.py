"""Test the token file binary format, lossless round trips and parity with the reference tokenizer."""

import itertools
import os
import random
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from ridelake.llm import stream_vbyte
from ridelake.llm.token_files import read_token_files, write_token_files
from ridelake.llm.tokenizing import Encoder
from tests import support
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_words
from tests.support import sort_rows

EDGE_CASE_FRAGMENTS = [
    *"aZé9漢😀.,'!\x00 \n\t\r\x1c\x85   　—",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return Encoder(path, 2), Tokenizer.from_file(path)


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    ids_per_text = np.split(ids, offsets[1:-1])
    assert [
        text
        for text, text_ids in zip(texts, ids_per_text, strict=True)
        if text_ids.tolist() != reference_token_ids(tokenizer, text)
    ] == []


def test_control_bytes_store_lengths_separately_from_data():
    control, data = stream_vbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807]))
    assert (control.tolist(), data.tolist()) == ([0b11_10_01_00], list(range(1, 11)))


@settings(deadline=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24])
    )
)
def test_stream_vbyte_round_trip(values):
    values = values + [0] * (-len(values) % 4)
    assert (
        stream_vbyte.decode(*stream_vbyte.encode(np.array(values))).tolist() == values
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_chunked_encoding_matches_reference_tokenizer(both_encoders, texts):
    assert_same_ids(*both_encoders, texts)


@pytest.mark.parametrize(
    "texts", [["\n\n", "a"], ["a\n\n", None, "", "b"], ["a\n\n<|endoftext|>b"]]
)
def test_whitespace_is_not_split_at_end_of_text_or_before_special_token(
    both_encoders, texts
):
    assert_same_ids(*both_encoders, texts)


def test_all_short_texts_match_reference_tokenizer(both_encoders):
    fragments = [*"as9.' \n\té\xa0", "<|endoftext|>"]
    texts = [
        "".join(sequence)
        for length in range(5)
        for sequence in itertools.product(fragments, repeat=length)
    ]
    assert_same_ids(*both_encoders, texts)


def test_unseen_words_are_batched_into_few_tokenizer_inputs(tokenizer_file):
    encoder = Encoder(tokenizer_file, 2)
    text = " ".join(f"wörd{i}" for i in range(2000))
    with mock.patch.object(
        encoder, "_library_ids", wraps=encoder._library_ids
    ) as tokenizer_spy:
        assert_same_ids(encoder, Tokenizer.from_file(tokenizer_file), [text])
    assert sum(len(call.args[0]) for call in tokenizer_spy.call_args_list) < 10


def test_matches_reference_tokenizer_when_vocabulary_drops_unknown_bytes(tmp_path):
    # Synthetic test vocabulary.
    tokenizer = Tokenizer(models.BPE({"a": 0, "Ġ": 1, "b": 3, "Ġa": 4}, [("Ġ", "a")]))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(path := str(tmp_path / "small.json"))
    assert_same_ids(Encoder(path, 2), tokenizer, ["b xyz a éb ab", " ab xyz a"])


def test_token_files_store_all_rows_sorted_by_doc_id(spark, tmp_path, tokenizer_file):
    rng = random.Random(0)
    path = str(tmp_path / "a corpus é")
    rows = [
        *((rng.randint(-99, 999), " ".join(random_words(rng, 30))) for _ in range(200)),
        *EDGE_CASE_ROWS,
    ]
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(documents(spark, rows), path, tokenizer_file, end_id=2)

    tokenizer = Tokenizer.from_file(tokenizer_file)
    stored = read_token_files(spark, path).orderBy("start").collect()
    assert sort_rows((row.doc_id, row.ids) for row in stored) == sort_rows(
        (i, reference_token_ids(tokenizer, t)) for i, t in rows
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        *sorted(i for i, _ in rows if i is not None),
    ]
    assert [row.start for row in stored] == [
        0,
        *itertools.accumulate(row.n_tokens for row in stored[:-1]),
    ]
    assert len(os.listdir(f"{path}/shards")) > 1

    counts = Counter(itertools.chain.from_iterable(row.ids for row in stored))
    vocabulary = (
        spark.read.parquet(f"{path}/vocabulary")
        .filter("count > 0")
        .orderBy("rank")
        .collect()
    )
    assert [row.token_id for row in vocabulary] == sorted(
        counts, key=lambda token: (-counts[token], token)
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), path, tokenizer_file, end_id=2)


def test_reading_corrupt_shard_raises(spark, tmp_path, tokenizer_file):
    write_token_files(
        documents(spark, [(1, "some words")]),
        str(tmp_path / "corpus"),
        tokenizer_file,
        end_id=2,
    )
    (shard,) = (tmp_path / "corpus" / "shards").iterdir()
    # Simulate corruption: first a modified byte, then a missing block.
    for corrupt_bytes in (shard.read_bytes()[:-1] + b"\xff", b""):
        shard.write_bytes(corrupt_bytes)
        with pytest.raises(Exception, match="damaged"):
            read_token_files(spark, str(tmp_path / "corpus")).collect()


def test_empty_input_writes_empty_corpus(spark, tmp_path, tokenizer_file):
    write_token_files(
        documents(spark, []), str(tmp_path / "corpus"), tokenizer_file, end_id=2
    )
    assert read_token_files(spark, str(tmp_path / "corpus")).collect() == []
