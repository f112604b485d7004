"""Tests for source divergence against a dense pure-Python reference implementation."""

import random
import re
from collections import Counter, defaultdict
from unittest import mock

import pytest
from pyspark.ml.feature import CountVectorizer

from ridelake.llm import divergence, term_counts
from ridelake.llm.divergence import source_divergence
from ridelake.sources.folders import Location
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import create_dataframe, sort_rows, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def dense_divergences(rows, min_documents, smoothing=2, top_terms=10):
    counts_by_lang = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(
            r"[^\x00-\x40\x5b-\x60\x7b-\x7f]+", (text or "").encode().lower().decode()
        )
        counts_by_lang[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_probabilities(counts, vocab):
        total = sum(counts[term] + smoothing for term in vocab)
        return {term: 1 + 10**9 * (counts[term] + smoothing) // total for term in vocab}

    def compute_term_divergence(p, q):
        return (p - q) ** 2 // (p + q)

    for lang, source_counts in counts_by_lang.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        q = compute_probabilities(sum(source_counts.values(), Counter()), vocab)
        source_probs = {
            source: compute_probabilities(counts, vocab)
            for source, counts in source_counts.items()
        }
        for source, p in source_probs.items():
            pairs = {
                other: sum(
                    compute_term_divergence(p[term], source_probs[other][term])
                    for term in vocab
                )
                for other in source_probs
                if other != source
            }
            terms = {
                term: compute_term_divergence(p[term], q[term])
                for term in vocab
                if source_counts[source][term] and p[term] > q[term]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                yield from (
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, start=1)
                )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = ["".join(rng.choices("abcXYÉé～😀K", k=3)) for _ in range(600)]

    def generate_text(offset):
        sampled_words = (
            words[(offset + int(rng.paretovariate(0.4))) % len(words)]
            for _ in range(40)
        )
        return "".join(
            word + rng.choice([" ", "7", "_", ", ", "\n"]) for word in sampled_words
        )

    labels = [
        (lang, source)
        for lang in ("en", "a/b=%", None, "")
        for source in ("hot", "hot", "b", "é", "😀", None)
    ]
    base_rows = [
        (doc_id, generate_text(len(label[1] or "")), *label)
        for doc_id, label in enumerate(labels * 8)
    ]
    duplicate_rows = [
        (1, "Same same text", "en", source)
        for source in ("twin", "～", "𐐀")
        for _ in range(2)
    ]
    sparse_rows = [
        (2, None, "en", "silent"),
        (3, "lonely", "few", "x"),
        (4, "alone", "few", "y"),
        (5, "a", "one", "x"),
    ]
    empty_vocab_rows = [
        (6, text, "none kept", source)
        for text, source in (("a", "x"), ("b", "y"), ("12", "y"), ("", "z"))
    ]
    return [
        *base_rows,
        *duplicate_rows,
        *sparse_rows,
        *empty_vocab_rows,
        *((*row, "en", "odd") for row in EDGE_CASE_ROWS),
    ]


def test_sparse_divergence_matches_dense_reference(spark, rows):
    result_df = source_divergence(
        documents(spark, rows, DOCUMENT_SCHEMA), min_documents=3
    )
    assert collect_sorted_rows(result_df) == sort_rows(dense_divergences(rows, 3))


def test_splitting_vocabulary_and_sources_into_blocks_preserves_results(spark, rows):
    english_rows = [row for row in rows if row[2] == "en"]
    original_fit = CountVectorizer.fit
    with (
        mock.patch.object(divergence, "_SOURCES_PER_BLOCK", 2),
        mock.patch.object(term_counts, "_TERMS_PER_BLOCK", 16),
        mock.patch.object(term_counts, "_TALLY_BYTES", 500),
        mock.patch.object(
            CountVectorizer, "fit", autospec=True, side_effect=original_fit
        ) as mock_fit,
    ):
        result_df = source_divergence(
            documents(spark, english_rows, DOCUMENT_SCHEMA),
            1,
            1,
            top_terms=3,
            terms_per_vectorizer=90,
        )
    assert mock_fit.call_count > 2
    assert collect_sorted_rows(result_df) == sort_rows(
        dense_divergences(english_rows, 1, 1, top_terms=3)
    )


def test_terms_are_filtered_by_document_frequency_and_counted_by_occurrence(
    spark, tmp_path
):
    input_rows = [
        (1, "Often often OFTEN both", "en", "a"),
        (2, "both both", "en", "b"),
        (3, "often", "fr", "a"),
    ]
    counts_df = term_counts.write_term_counts(
        documents(spark, input_rows, DOCUMENT_SCHEMA),
        Location(spark, tmp_path),
        2,
        1000,
    )
    assert collect_sorted_rows(counts_df.drop("term_no")) == [
        ("en", "a", "both", 1),
        ("en", "b", "both", 2),
    ]


def test_document_frequency_accumulates_across_batch_slices(spark, tmp_path):
    padding = "1" * 600_000
    input_rows = [
        (1, f"{words} {padding}", lang, "a")
        for lang in ("en", "fr")
        for words in ("all two two", "", "two all")
    ]
    docs_df = documents(
        spark, [*input_rows, (2, "all one", "en", "b")], DOCUMENT_SCHEMA
    ).coalesce(1)
    counts_df = term_counts.write_term_counts(
        docs_df, Location(spark, tmp_path), 3, 1000
    )
    assert collect_sorted_rows(counts_df.drop("term_no")) == [
        ("en", "a", "all", 2),
        ("en", "b", "all", 1),
    ]


def test_smoothed_probability_is_exact_for_large_counts(spark):
    count = 3 * 10**12 + 1
    total = 7 * 10**13 + 3
    vocab_size = 10**9
    counts_df = create_dataframe(
        spark, "count long, total long, vocabulary long", [(count, total, vocab_size)]
    )
    expected = 1 + 10**9 * (count + 2) // (total + 2 * vocab_size)
    assert collect_sorted_rows(
        counts_df.select(divergence._smoothed_probability("count", "total", 2))
    ) == [(expected,)]


def test_handles_empty_input_and_empty_vocabulary(spark):
    assert source_divergence(documents(spark, [], DOCUMENT_SCHEMA)).collect() == []
    no_terms_df = documents(
        spark, [(1, None, "en", "a"), (2, "1 2", "en", "b")], DOCUMENT_SCHEMA
    )
    assert collect_sorted_rows(source_divergence(no_terms_df, 1)) == [
        ("en", "a", "pair", "b", 0, 1),
        ("en", "b", "pair", "a", 0, 1),
    ]
