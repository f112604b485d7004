"""Read and write a tokenised corpus in a compact binary format.

Token ids are remapped to their frequency rank in the corpus, most frequent first, so that most encode to a single
byte with :mod:`~ridelake.llm.stream_vbyte`. A corpus directory contains:

* ``shards/<number>.svb``: blocks of documents, globally sorted by ascending document id;
* ``vocabulary``: a Parquet table of ``rank``, ``token_id`` and ``count``;
* ``manifest``: a Parquet table listing each shard and its starting token offset. It is written last and acts as
  the commit marker: a directory without it is incomplete.

Block layout: the magic bytes ``SVB1``; the document count, control byte count, data byte count and CRC-32 of the
body (uint32 each); the document ids (int64), token counts (uint32) and null-id flags (uint8); all control bytes;
all data bytes. Numbers are little-endian. Each document is zero-padded to a multiple of four tokens, so that it
can be decoded independently.
"""

from __future__ import annotations

import itertools
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm import stream_vbyte
from ridelake.llm.arrays import (
    bytes_array,
    flatten_bytes,
    list_array,
    list_sums,
    lengths_to_offsets,
    ranges,
)
from ridelake.llm.summaries import Batches, sum_arrays
from ridelake.llm.text import sliced
from ridelake.llm.tokenizing import Encoder, tokenize
from ridelake.scratch import scratch_tables
from ridelake.sources.folders import Location

_SHARD_SCHEMA = "file string, n_docs long, n_tokens long"
_MAGIC_BYTES = b"SVB1"
_HEADER_FORMAT = "<4s4I"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_FIELD_DTYPES = (np.dtype("<i8"), np.dtype("<u4"), np.dtype(bool))


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenise the ``text`` column and write the corpus to ``path``, which must not exist yet.

    Texts are encoded without truncation or added special tokens, and ``end_id`` is appended to each. A null or
    empty text yields only ``end_id``. Rows are not deduplicated. Rows with the same id are ordered by a hash of
    their tokens, and null ids sort first. Ties in token frequency are broken by token id. Other columns are
    ignored, and empty input produces a corpus with no shards.
    """
    spark = docs.sparkSession
    root = Location(spark, path)
    if root.exists():
        raise FileExistsError(path)
    encoder = Encoder(tokenizer_file, end_id)
    dtype = encoder.dtype
    vocab_size = encoder.id_count
    shard_dir_uri = (root / "shards").uri

    def count_token_ids(batches: Batches) -> np.ndarray:
        counts = np.zeros(vocab_size, np.int64)
        for batch in sliced(batches, "ids"):
            counts += np.bincount(
                flatten_bytes(batch["ids"], dtype)[0], minlength=vocab_size
            )
        return counts

    with scratch_tables(spark, compression="zstd") as materialize:
        # The row number is a sort tiebreaker that spreads heavily duplicated rows across partitions to avoid skew.
        tokenized_df = materialize(
            tokenize(docs, encoder).withColumn(
                "row_no", F.monotonically_increasing_id()
            )
        )
        counts = sum_arrays(
            tokenized_df.select("ids"), count_token_ids, vocab_size, np.int64
        )
        rank_to_id = np.argsort(-counts, kind="stable")
        id_to_rank = np.argsort(rank_to_id).astype(np.uint32)
        (root / "shards").make_folder()
        shard_stats_df = (
            tokenized_df.withColumn("ids_hash", F.xxhash64("ids"))
            .mapInArrow(
                lambda batches: (
                    _compress_batch(batch, dtype, id_to_rank)
                    for batch in sliced(batches, "ids")
                ),
                "doc_id long, n_tokens long, row_no long, ids_hash long, control binary, data binary",
            )
            .orderBy("doc_id", "ids_hash", "row_no")
            .mapInArrow(
                lambda batches: _write_shard(batches, shard_dir_uri), _SHARD_SCHEMA
            )
        )
        # Safe to collect: each task returns at most one row.
        shards = sorted(shard_stats_df.collect())

    vocabulary = pa.table(
        {
            "rank": np.arange(vocab_size),
            "token_id": rank_to_id,
            "count": counts[rank_to_id],
        }
    )
    spark.createDataFrame(vocabulary).coalesce(1).write.parquet(
        (root / "vocabulary").path
    )
    start_offsets = itertools.accumulate(
        (shard["n_tokens"] for shard in shards), initial=0
    )
    entries = [(*shard, start) for shard, start in zip(shards, start_offsets)]
    spark.createDataFrame(entries, f"{_SHARD_SCHEMA}, start long").coalesce(
        1
    ).write.parquet((root / "manifest").path)


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read a corpus as one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array column or, if ``packed``, a binary column of little-endian uint32 values. Reading a corrupt
    shard raises an error.
    """
    root = Location(spark, path)
    shard_dir_uri = (root / "shards").uri
    vocabulary = (
        spark.read.parquet((root / "vocabulary").path).toArrow().sort_by("rank")
    )
    rank_to_id = vocabulary["token_id"].to_numpy().astype("<u4")

    def read_shards(batches: Batches) -> Batches:
        fs, shard_dir = FileSystem.from_uri(shard_dir_uri)
        for shard in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            start = shard["start"]
            with fs.open_input_stream(f"{shard_dir}/{shard['file']}") as stream:
                for doc_ids, ranks, offsets in _read_blocks(stream):
                    ids = rank_to_id.take(ranks)
                    ids_column = (
                        bytes_array(ids, offsets)
                        if packed
                        else list_array(ids.astype(np.int32), offsets)
                    )
                    span_columns = {
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    yield pa.record_batch(
                        {"doc_id": doc_ids, **span_columns, "ids": ids_column}
                    )
                    start += len(ids)
            if start != shard["start"] + shard["n_tokens"]:
                raise ValueError(
                    f"{shard['file']} is damaged: it does not hold the tokens that the manifest lists"
                )

    manifest_df = spark.read.parquet((root / "manifest").path)
    return manifest_df.repartition(max(1, manifest_df.count())).mapInArrow(
        read_shards,
        f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
    )


def _compute_group_layout(n_tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the document offsets, in groups of four, and a mask that is true for tokens and false for padding."""
    offsets = lengths_to_offsets(-(-n_tokens // stream_vbyte.GROUP))
    is_token = np.ones(offsets[-1] * stream_vbyte.GROUP, bool)
    is_token[
        ranges(
            offsets[:-1] * stream_vbyte.GROUP + n_tokens, -n_tokens % stream_vbyte.GROUP
        )
    ] = False
    return offsets, is_token


def _compress_batch(
    batch: pa.RecordBatch, dtype: np.dtype, id_to_rank: np.ndarray
) -> pa.RecordBatch:
    group_offsets, is_token = _compute_group_layout(batch["n_tokens"].to_numpy())
    padded_ranks = np.zeros(len(is_token), np.uint32)
    padded_ranks[is_token] = id_to_rank.take(flatten_bytes(batch["ids"], dtype)[0])
    control, data = stream_vbyte.encode(padded_ranks)
    data_offsets = lengths_to_offsets(
        list_sums(stream_vbyte.GROUP_BYTES.take(control), group_offsets)
    )
    with_control = batch.drop_columns("ids").append_column(
        "control", bytes_array(control, group_offsets)
    )
    return with_control.append_column("data", bytes_array(data, data_offsets))


def _write_shard(batches: Batches, shard_dir_uri: str) -> Batches:
    """Write a partition to a per-attempt temporary file, then rename it. Task retries produce identical bytes."""
    blocks = sliced(batches, "data")
    if (first_block := next(blocks, None)) is None:
        return
    task_context = TaskContext.get()
    fs, shard_dir = FileSystem.from_uri(shard_dir_uri)
    file_name = f"{task_context.partitionId():07}.svb"
    temp_path = f"{shard_dir}/_{file_name}.{task_context.taskAttemptId()}"
    n_docs = 0
    n_tokens = 0
    with fs.open_output_stream(temp_path) as stream:
        for block in itertools.chain([first_block], blocks):
            stream.write(_serialize_block(block))
            n_docs, n_tokens = n_docs + len(block), n_tokens + int(
                block["n_tokens"].to_numpy().sum()
            )
    fs.move(temp_path, f"{shard_dir}/{file_name}")
    yield pa.record_batch(
        {"file": [file_name], "n_docs": [n_docs], "n_tokens": [n_tokens]}
    )


def _serialize_block(block: pa.RecordBatch) -> bytes:
    columns = (
        block["doc_id"].fill_null(0),
        block["n_tokens"],
        block["doc_id"].is_null(),
    )
    fields = [
        np.asarray(column).astype(dtype)
        for column, dtype in zip(columns, _DOCUMENT_FIELD_DTYPES)
    ]
    control, data = (flatten_bytes(block[name])[0] for name in ("control", "data"))
    body = b"".join(part.tobytes() for part in (*fields, control, data))
    return (
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC_BYTES,
            len(block),
            len(control),
            len(data),
            zlib.crc32(body),
        )
        + body
    )


def _read_blocks(
    stream: pa.NativeFile,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, flattened token ranks and document offsets of each block."""
    while header := stream.read(_HEADER_BYTES):
        magic, n_docs, control_size, data_size, crc = struct.unpack(
            _HEADER_FORMAT, header.ljust(_HEADER_BYTES)
        )
        offsets = np.cumsum(
            [
                *(n_docs * dtype.itemsize for dtype in _DOCUMENT_FIELD_DTYPES),
                control_size,
                data_size,
            ]
        )
        if (
            len(header) < _HEADER_BYTES
            or magic != _MAGIC_BYTES
            or zlib.crc32(body := stream.read(offsets[-1])) != crc
        ):
            raise ValueError("a block of token ids is damaged")
        *fields, control, data = np.split(np.frombuffer(body, np.uint8), offsets[:-1])
        doc_ids, n_tokens, is_null = (
            field.view(dtype) for field, dtype in zip(fields, _DOCUMENT_FIELD_DTYPES)
        )
        is_token = _compute_group_layout(n_tokens.astype(np.int64))[1]
        yield pa.array(doc_ids, mask=is_null), stream_vbyte.decode(control, data)[
            is_token
        ], lengths_to_offsets(n_tokens)
