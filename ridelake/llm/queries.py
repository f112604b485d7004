"""Queries that run the corpus operators on full tables. ``tables`` is a directory of ``<name>.parquet`` tables."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.byte_pairs import encode_texts, read_ranks
from ridelake.llm.divergence import source_divergence
from ridelake.llm.fill_in_middle import fill_in_middle, restore_texts
from ridelake.llm.jaccard import jaccard_components
from ridelake.llm.language import identify_languages, train_language_filters
from ridelake.llm.mixing import MIXTURE_COLUMNS, MixTarget, mix_sources
from ridelake.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from ridelake.llm.substrings import remove_repeated_passages
from ridelake.llm.surrogates import replace_with_surrogates
from ridelake.llm.tiling import contamination_report
from ridelake.llm.token_files import read_token_files, write_token_files
from ridelake.llm.top_k import quantize, top_k_search
from ridelake.llm.toxicity import grade_toxicity, train_severity_model
from ridelake.operators.bounded import collect_small
from ridelake.scratch import scratch_path
from ridelake.sources.tables import repartition_if_small, table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 2

SURROGATE_KEY_SETTING = "spark.ridelake.surrogate.secret"
# For demos only: this key is public, so anyone can recompute the surrogates generated with it.
DEMO_KEY = "public trial key"
# Path to a Parquet table of additional given names to detect, with columns ``name`` and ``gender``.
GIVEN_NAMES_SETTING = "spark.ridelake.surrogate.givenNames"


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_if_small(spark.read.parquet(table_path(tables, "documents")))


def temperature_mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Sample a near-uniform mixture of the sources at 1.5 times the corpus size, capped at four epochs."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    mixture = mix_sources(docs, MixTarget(budget=1.5, entropy=0.98, max_epochs=4))
    return mixture.select("doc_id", "source", *MIXTURE_COLUMNS)


def surrogate_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Replace PII and secrets in each text with surrogates, using the key in :data:`SURROGATE_KEY_SETTING`."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_KEY)
    if key == DEMO_KEY:
        warnings.warn(
            f"anyone can undo these surrogates; set {SURROGATE_KEY_SETTING} to a secret",
            stacklevel=2,
        )
    names_path = spark.conf.get(GIVEN_NAMES_SETTING, None)
    given_names = (
        collect_small(spark.read.parquet(names_path).select("name", "gender"))
        if names_path
        else ()
    )
    return replace_with_surrogates(
        read_documents(spark, tables), key.encode(), given_names
    )


def pseudo_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Score each document's pseudo-log-likelihood under a masked language model trained on the whole corpus."""
    docs = read_documents(spark, tables)
    return score_pseudo_likelihood(docs, train_masked_model(docs))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    return contamination_report(
        read_documents(spark, tables),
        spark.read.parquet(table_path(tables, "benchmark")),
    )


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, token count and checksum."""
    return write_and_index(read_documents(spark, tables), scratch_path(spark, "tokens"))


def write_and_index(
    docs: DataFrame, path: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files to ``path`` and return their index. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, path, tokenizer_file, END_OF_DOCUMENT)
    tokenized_docs = read_token_files(docs.sparkSession, path, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_grades(spark: SparkSession, tables: str) -> DataFrame:
    """Grade each document's toxicity from 0 (clean) to 3. Labels are binary, so weight of evidence sets severity."""
    docs = read_documents(spark, tables)
    labels = spark.read.parquet(table_path(tables, "labels")).select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return grade_toxicity(docs, train_severity_model(docs, labels, split_top_grade=3))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding a quarter of the ids out of training for evaluation."""
    docs = read_documents(spark, tables)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, train_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster documents whose three-word shingle sets have a Jaccard similarity of at least 0.9."""
    return jaccard_components(read_documents(spark, tables), n=3, threshold=0.9)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top 10 inner-product neighbours of every 100th embedding, in fixed point with 10 fractional bits."""
    embeddings = spark.read.parquet(table_path(tables, "embeddings"))
    vectors = embeddings.select("vec_id", quantize("embedding", 1024).alias("vector"))
    return top_k_search(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Remove spans of 13+ words found in an earlier document; return word counts and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(read_documents(spark, tables), min_words=13)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def byte_pair_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Return each text's BPE token count, with hashes of its token ids and of the decoded bytes."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = encode_texts(
        read_documents(spark, tables), ranks, packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id", "n_tokens", *map(_sha256_column, ("ids", "decoded"))
    )


def infilling_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Apply fill-in-the-middle to half of the texts, mostly suffix first, and hash the output and restored texts."""
    examples = restore_texts(
        fill_in_middle(
            read_documents(spark, tables), seed=42, percent=50, spm_percent=80
        )
    )
    return examples.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        *map(_sha256_column, ("output", "restored")),
    )


def source_divergences(spark: SparkSession, tables: str) -> DataFrame:
    """Return each source's divergence from the others in its language, and its ten most overrepresented terms."""
    return source_divergence(
        read_documents(spark, tables), min_documents=10, smoothing=2, top_terms=10
    )


def _sha256_column(name: str) -> Column:
    return F.sha2(name, 256).alias(f"{name}_sha256")
