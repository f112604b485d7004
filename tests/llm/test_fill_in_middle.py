"""Tests for fill-in-the-middle (FIM): parity with a string-slicing reference, and lossless round trips."""

import hashlib
import random
import re
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ridelake.llm import fill_in_middle as module
from ridelake.llm.fill_in_middle import (
    Sentinels,
    fill_in_middle,
    apply_fim_in_place,
    undo_fim_in_place,
    restore_texts,
    rotate,
)
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import (
    create_dataframe,
    sort_rows,
    physical_plan,
    collect_sorted_rows,
)


def reference_fill_in_middle(doc_id, text, seed, fim_percent, spm_percent):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0d]*[^\x20\x09-\x0d]+|[\x20\x09-\x0d]+", text)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if (
        doc_id is None
        or not text
        or re.search("<[PSM]>", text)
        or draws[2] % 100 >= fim_percent
    ):
        return doc_id, len(units), "plain", None, None, text, text
    middle_start, middle_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    output_by_form = {
        "spm": f"<S>{suffix}<P>{prefix}<M>{middle}",
        "psm": f"<P>{prefix}<S>{suffix}<M>{middle}",
    }
    form = "spm" if draws[3] % 100 < spm_percent else "psm"
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        output_by_form[form],
        text,
    )


@pytest.mark.parametrize("draw", [(42, 50, 80), (7, 100, 50)])
def test_fim_examples_match_reference(spark, draw):
    rng = random.Random(2)
    fragments = [
        "a",
        "é",
        "漢😀",
        " ",
        "  ",
        "\n",
        "\x0b",
        "\xa0",
        "<",
        "<P",
        "M>",
        "S",
        ">",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(14))))
        for doc_id in range(1500)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (-3, "a negative id"),
        (2**62, "has <M> inside"),
        *((doc_id, LONG_TEXT * 2) for doc_id in range(3)),
    ]
    examples_df = restore_texts(fill_in_middle(documents(spark, rows), *draw))
    assert collect_sorted_rows(examples_df) == sort_rows(
        reference_fill_in_middle(*row, *draw) for row in rows
    )


@given(st.binary(), st.binary(), st.binary())
def test_rotate_swaps_blocks_with_small_chunk_size(prefix, first, second):
    buffer = bytearray(prefix + first + second)
    with mock.patch.object(module, "_STEP_BYTES", 3):
        rotate(buffer, len(prefix), len(prefix + first))
    assert buffer == prefix + second + first


@given(
    st.lists(st.text("<>|fim_", max_size=8), min_size=3, max_size=3),
    st.sampled_from(["psm", "spm"]),
)
def test_custom_sentinels_round_trip_when_text_contains_partial_sentinels(parts, form):
    sentinels = Sentinels(b"<|fim_prefix|>", b"<|fim_mid|>", b"<s>")
    text = "".join(parts).encode()
    example = apply_fim_in_place(
        bytearray(text), len(parts[0]), len(parts[0] + parts[1]), form, sentinels
    )
    assert example.endswith(sentinels.middle + parts[1].encode())
    assert undo_fim_in_place(example, form, sentinels) == text


@pytest.mark.parametrize(
    "marks", [(b"<P>", b"<P>", b"<S>"), (b"", b"<M>", b"<S>"), (b"|P|", b"|M|", b"|S|")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="sentinels"):
        Sentinels(*marks)


def test_restore_returns_null_for_malformed_examples(spark):
    rows = [
        (None, "psm"),
        ("a", None),
        ("a", "other"),
        ("<P>a<M>b", "psm"),
        ("<P>a<S>b<M>c", "spm"),
    ]
    assert {
        row.restored
        for row in restore_texts(
            create_dataframe(spark, "output string, form string", rows)
        ).collect()
    } == {None}


def test_handles_empty_input_and_avoids_shuffle(spark, generated):
    assert restore_texts(fill_in_middle(documents(spark, []), 1)).collect() == []
    examples_df = restore_texts(
        fill_in_middle(spark.read.parquet(f"{generated}/documents.parquet"), 1)
    )
    assert "Exchange" not in physical_plan(examples_df)
