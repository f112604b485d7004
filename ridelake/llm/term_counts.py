"""Exact term counts per language and source, using one ``CountVectorizer`` per language.

Each vectorizer transforms full documents into sparse vectors. Fitting only needs to see a term in up to ``minDF``
rows, so document frequencies are pre-aggregated and capped before the vectorizer's own expensive shuffle.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import inheritable_thread_target
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.arrays import (
    bytes_array,
    flatten_bytes,
    list_array,
    owners,
    run_start_mask,
)
from ridelake.llm.summaries import Batches
from ridelake.llm.text import Words, sliced
from ridelake.operators.bounded import collect_small
from ridelake.schemas import INT, LONG, STRING, record
from ridelake.sources.folders import Location
from ridelake.sources.stores import empty_frame

MAX_LANGUAGES = 100_000

# term_no identifies a (language, term) pair.
TERM_COUNTS = record(lang=STRING, source=STRING, term=STRING, count=LONG, term_no=LONG)

_UNLIMITED_VOCABULARY = 2**31 - 1
_VECTORIZERS_AT_ONCE = 3
_TALLY_BYTES = 32 << 20
# Merge each source's partial sums in blocks of this many terms to avoid skewing a whole source onto one task.
_TERMS_PER_BLOCK = 1 << 14

# Byte translation table for tokenizing: lowercase A-Z and map all non-letter ASCII to a space.
_BLANK = 0x20
_FOLDED = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else _BLANK for byte in range(256)
).lower()


class _PartitionedTerms(NamedTuple):
    """Staged tables partitioned by ``vectorizer``.

    ``documents`` holds each document's ``source`` and tokenized ``text``. ``terms`` holds each ``term`` and its
    capped document frequency (``holders``).
    """

    documents: DataFrame
    terms: DataFrame

    def of(self, vectorizer: str) -> _PartitionedTerms:
        return _PartitionedTerms(
            *(table.filter(F.col("vectorizer") == vectorizer) for table in self)
        )


def write_term_counts(
    labelled_docs: DataFrame,
    folder: Location,
    min_documents: int,
    terms_per_vectorizer: int,
) -> DataFrame:
    """Count the terms in ``text`` per ``lang`` and ``source``, write the counts to a new ``folder`` and read them back.

    All three columns must be non-null. Only terms that occur in at least ``min_documents`` of a language's rows are
    kept, and zero counts are omitted. A vectorizer holds its vocabulary in one process and broadcasts it, so a
    language with more than about ``terms_per_vectorizer`` retained terms is sharded by term across several
    vectorizers. Sharding does not affect the counts.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    spark = labelled_docs.sparkSession
    documents = labelled_docs.withColumn("vectorizer", F.md5("lang"))
    doc_counts = collect_small(
        documents.groupBy("lang", "vectorizer").count(), MAX_LANGUAGES
    )
    if not (
        languages := [
            (lang, name) for lang, name, n_docs in doc_counts if n_docs >= min_documents
        ]
    ):
        return empty_frame(spark, TERM_COUNTS)

    def write_shard(shard_id: int, lang: str, shard: _PartitionedTerms) -> None:
        id_columns = {
            "lang": F.lit(lang),
            "term_no": F.col("index").cast("long") + shard_id * _UNLIMITED_VOCABULARY,
        }
        counts = _count_terms_by_source(shard, min_documents).withColumns(id_columns)
        counts.select(*TERM_COUNTS.names).write.parquet((folder / str(shard_id)).path)

    with folder.staging() as staging, ThreadPoolExecutor(_VECTORIZERS_AT_ONCE) as pool:
        staged = _write_term_partitions(documents, staging / "all", min_documents)
        retained_counts = (
            staged.terms.filter(F.col("holders") >= min_documents)
            .groupBy("vectorizer")
            .count()
        )
        vocabulary_sizes = dict(collect_small(retained_counts, MAX_LANGUAGES))
        futures = []
        for lang, name in sorted(
            languages, key=lambda language: -vocabulary_sizes.get(language[1], 0)
        ):
            shards = [staged.of(name)]
            if (
                n_shards := math.ceil(
                    vocabulary_sizes.get(name, 0) / terms_per_vectorizer
                )
            ) > 1:
                sharded = _write_term_partitions(
                    _hash_partition_terms(shards[0].documents, n_shards),
                    staging / name,
                    min_documents,
                )
                shards = [sharded.of(str(bucket)) for bucket in range(n_shards)]
            for shard in shards:
                futures.append(
                    pool.submit(
                        inheritable_thread_target(spark)(write_shard),
                        len(futures),
                        lang,
                        shard,
                    )
                )
        for future in futures:
            future.result()
    return spark.read.schema(TERM_COUNTS).parquet(folder.path, recursiveFileLookup=True)


def _count_terms_by_source(shard: _PartitionedTerms, min_documents: int) -> DataFrame:
    """Fit a vectorizer, transform each document into a sparse vector, and sum the vectors per source."""
    vectorizer = CountVectorizer(
        inputCol="terms",
        outputCol="vector",
        minDF=float(min_documents),
        vocabSize=_UNLIMITED_VOCABULARY,
    ).fit(
        shard.terms.select("term", "holders").mapInArrow(
            _generate_fit_rows, "terms array<string>"
        )
    )
    terms = pa.array(vectorizer.vocabulary, pa.string())
    vocabulary = shard.terms.sparkSession.createDataFrame(
        pa.table({"index": np.arange(len(terms), dtype=np.int32), "term": terms}),
        record(index=INT, term=STRING),
    )
    return (
        vectorizer.transform(shard.documents.select("source", _split_terms("text")))
        .select("source", F.unwrap_udt("vector").alias("vector"))
        .mapInArrow(
            _sum_sparse_vectors,
            "source string, block int, indices array<int>, counts array<long>",
        )
        .groupBy("source", "block")
        .applyInArrow(_merge_partial_sums, "source string, index int, count long")
        .join(F.broadcast(vocabulary), "index")
    )


def _generate_fit_rows(batches: Batches) -> Batches:
    """Generate synthetic documents for fitting, such that each term occurs in exactly ``holders`` of them."""
    for batch in batches:
        doc_freqs = batch["holders"].to_numpy()
        for row_idx in range(doc_freqs.max(initial=0)):
            terms = batch["term"].filter(doc_freqs > row_idx)
            yield pa.record_batch(
                {"terms": list_array(terms, np.array([0, len(terms)]))}
            )


def _sum_sparse_vectors(batches: Batches) -> Batches:
    """Compute partial sums per source. Unlike ``Summarizer.sum``, these are sparse integers not derived from a mean."""
    for batch in batches:
        sources = batch["source"].dictionary_encode()
        vectors = batch["vector"]
        order = np.argsort(codes := sources.indices.to_numpy(), kind="stable")
        for source, rows in zip(
            sources.dictionary,
            np.split(order, np.flatnonzero(run_start_mask(codes[order]))[1:]),
        ):
            source_vectors = vectors.take(rows)
            # Per-batch counts are integers far below 2^53, so summing them as doubles is exact.
            sums = np.bincount(
                *(
                    source_vectors.field(name).flatten().to_numpy()
                    for name in ("indices", "values")
                )
            )
            indices = np.flatnonzero(sums).astype(np.int32)
            block_starts = np.flatnonzero(
                run_start_mask(blocks := indices // _TERMS_PER_BLOCK)
            )
            offsets = np.append(block_starts, len(indices))
            yield pa.record_batch(
                {
                    "source": pa.repeat(source, len(block_starts)),
                    "block": blocks[block_starts],
                    "indices": list_array(indices, offsets),
                    "counts": list_array(sums[indices].astype(np.int64), offsets),
                }
            )


def _merge_partial_sums(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
    """Merge the partial sums for one ``(source, block)`` group from any number of tasks."""
    source = key[0]
    offset = key[1].as_py() * _TERMS_PER_BLOCK
    sums = np.zeros(_TERMS_PER_BLOCK, np.int64)
    for batch in batches:
        np.add.at(
            sums,
            batch["indices"].flatten().to_numpy() - offset,
            batch["counts"].flatten().to_numpy(),
        )
    nonzero = np.flatnonzero(sums).astype(np.int32)
    yield pa.record_batch(
        {
            "source": pa.repeat(source, len(nonzero)),
            "index": offset + nonzero,
            "count": sums[nonzero],
        }
    )


def _write_term_partitions(
    documents: DataFrame, folder: Location, min_documents: int
) -> _PartitionedTerms:
    """Write documents and terms partitioned by ``vectorizer``, so each vectorizer reads only its own partition.

    ``holders`` is a term's document frequency, capped at ``min_documents`` since higher values do not affect
    whether the term is kept.
    """
    spark = documents.sparkSession
    schema = record(vectorizer=STRING, source=STRING, text=STRING, holders=INT)

    def tokenize_and_count(batches: Batches) -> Batches:
        for batch in sliced(batches, max_bytes=_TALLY_BYTES):
            extracted = []
            for part in sliced([batch]):
                extracted.append(_extract_terms(part["text"]))
                columns = [
                    part["vectorizer"],
                    part["source"],
                    _concat_terms(*extracted[-1]),
                    pa.nulls(len(part), pa.int32()),
                ]
                yield pa.record_batch(columns, schema.names)
            yield _count_document_frequencies(
                batch["vectorizer"], extracted, min_documents
            )

    def stage_table(df: DataFrame, name: str, *partition_cols: str) -> DataFrame:
        df.write.partitionBy(*partition_cols).parquet((folder / name).path)
        return spark.read.schema(df.schema).parquet((folder / name).path)

    tokenized = documents.select("vectorizer", "source", "text").mapInArrow(
        tokenize_and_count, schema
    )
    rows = stage_table(
        tokenized.withColumn("is_tally", F.col("holders").isNotNull()),
        "rows",
        "is_tally",
        "vectorizer",
    )
    terms = (
        rows.filter("is_tally")
        .select("vectorizer", "holders", F.explode(_split_terms("text")).alias("term"))
        .groupBy("vectorizer", "term")
        .agg(F.least(F.sum("holders"), F.lit(min_documents)).alias("holders"))
    )
    return _PartitionedTerms(
        rows.filter(~F.col("is_tally")), stage_table(terms, "terms", "vectorizer")
    )


def _count_document_frequencies(
    vectorizers: pa.Array, found: list[tuple[pa.Array, np.ndarray]], freq_cap: int
) -> pa.RecordBatch:
    """Return one row per vectorizer and capped document frequency (``holders``), with its terms joined in ``text``."""
    names = vectorizers.dictionary_encode()
    n_rows = len(vectorizers)
    encoded = (
        pa.chunked_array([terms for terms, _ in found])
        .dictionary_encode()
        .combine_chunks()
    )
    name_ids = names.indices.to_numpy().astype(np.int64)
    term_ids = encoded.indices.to_numpy()
    n_terms = len(encoded.dictionary)
    doc_term_keys, row_bits = [], n_rows.bit_length()
    for terms, offsets in found:
        row_ids = owners(offsets)
        occurrences = np.sort(
            (name_ids[row_ids] * n_terms + term_ids[: len(terms)]) << row_bits | row_ids
        )
        doc_term_keys.append(occurrences[run_start_mask(occurrences)] >> row_bits)
        name_ids = name_ids[len(offsets) - 1 :]
        term_ids = term_ids[len(terms) :]
    unique_keys, doc_freqs = np.unique(
        np.concatenate(doc_term_keys), return_counts=True
    )
    order = np.argsort(
        doc_freqs := np.minimum(doc_freqs, freq_cap).astype(np.int32), kind="stable"
    )
    sorted_name_ids, sorted_term_ids = np.divmod(unique_keys[order], n_terms)
    group_starts = np.flatnonzero(run_start_mask(sorted_name_ids, doc_freqs[order]))
    return pa.record_batch(
        {
            "vectorizer": names.dictionary.take(sorted_name_ids[group_starts]),
            "source": pa.nulls(len(group_starts), pa.string()),
            "text": _concat_terms(
                encoded.dictionary.take(sorted_term_ids),
                np.append(group_starts, len(sorted_term_ids)),
            ),
            "holders": doc_freqs[order[group_starts]],
        }
    )


def _hash_partition_terms(staged_docs: DataFrame, ways: int) -> DataFrame:
    """Hash each document's terms into ``ways`` buckets and emit one row per non-empty bucket (``vectorizer``)."""

    def bucket_terms(batches: Batches) -> Batches:
        for batch in sliced(batches):
            terms, offsets = _extract_terms(batch["text"])
            row_ids = owners(offsets)
            buckets = Words(batch["text"]).hashes().view(np.int64) % ways
            order = np.argsort(row_ids * ways + buckets)
            group_starts = np.flatnonzero(run_start_mask(row_ids, buckets[order]))
            yield pa.record_batch(
                {
                    "vectorizer": pa.array(buckets[order[group_starts]]).cast(
                        pa.string()
                    ),
                    "source": batch["source"].take(row_ids[group_starts]),
                    "text": _concat_terms(
                        terms.take(order), np.append(group_starts, len(row_ids))
                    ),
                }
            )

    return staged_docs.select("source", "text").mapInArrow(
        bucket_terms, "vectorizer string, source string, text string"
    )


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts into a flat array of terms, each with one trailing space, and per-text offsets into it."""
    data, text_offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    normalized = np.frombuffer(data.tobytes().translate(_FOLDED), np.uint8)
    is_space = normalized == _BLANK
    follows_term = ~np.roll(is_space, 1)
    term_bytes = normalized[~is_space | follows_term]
    terms = bytes_array(
        term_bytes, np.append(0, np.flatnonzero(term_bytes == _BLANK) + 1)
    )
    return terms, np.searchsorted(np.flatnonzero(is_space & follows_term), text_offsets)


def _concat_terms(terms: pa.Array, offsets: np.ndarray) -> pa.Array:
    data, byte_offsets = flatten_bytes(terms)
    return bytes_array(data, byte_offsets[offsets], pa.string())


def _split_terms(column: str) -> Column:
    return F.split(F.rtrim(column), " ").alias("terms")
