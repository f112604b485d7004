"""Pseudonymize PII and secrets with synthetic values of the same kind, consistently across a corpus.

Entities are deduplicated across the corpus, and a candidate surrogate is generated for each from a secret key.
Candidates that collide with a real entity or an assigned surrogate are rejected and regenerated, so the mapping
from entities to surrogates is one-to-one. Only documents that contain a mention are shuffled.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.entities import (
    PERMUTED_KINDS,
    Lexicon,
    find_mentions,
    propose,
    apply_original_format,
)
from ridelake.llm.summaries import Batches, share
from ridelake.llm.text import sliced
from ridelake.operators.keyed import lookup_join
from ridelake.scratch import Materialize, materialize, scratch_tables

_MAX_ATTEMPTS = 64
_ENTITY_KEY = ["kind", "value"]
_SPAN_FIELDS = [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]
_SPAN_DDL = "start: int, end: int, kind: string"
_MENTIONS_SCHEMA = (
    f"doc_id long, text string, mentions array<struct<{_SPAN_DDL}, value: string>>"
)
_RESULT_SCHEMA = f"doc_id long, text string, entities array<struct<{_SPAN_DDL}>>"


def replace_with_surrogates(
    docs: DataFrame, key: bytes, given_names: Iterable[tuple[str, str | None]] = ()
) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text``, ``n_entities`` and the ``entities`` in that text for each row.

    Detects email and IP addresses; phone, card, bank account and national ID numbers; keys and passwords; and full
    names that start with a known given name, follow a title, or appear next to a cue such as "said". Surrogates
    preserve the script, case, punctuation and length of the original and have valid check digits. They only get
    longer when a format runs out of unused values. Known given names are permuted within their script and gender;
    the accompanying family name is never a real one, so neither is the full name. The result depends only on the
    key and the corpus. When entities collide on a surrogate, it is assigned to the first in alphabetical order.

    Only a few common given names are built in. ``given_names`` adds any number of ``(name, gender)`` pairs, which
    are broadcast. Only the first letter of the gender is used, so ``F`` and ``female`` are equivalent.

    Texts without entities, including null and empty ones, are returned unchanged. Texts are never truncated.
    Null IDs and duplicate rows pass through. Other columns are ignored, and empty input gives an empty result.
    """
    if not key:
        raise ValueError("the key must not be empty")
    rows = docs.select(F.col("doc_id").cast("long"), "text")
    lexicon = share(docs.sparkSession, Lexicon(given_names))
    with scratch_tables(docs.sparkSession) as checkpoint:
        detected = rows.mapInArrow(
            lambda batches: _filter_with_mentions(batches, lexicon.value),
            _MENTIONS_SCHEMA,
        )
        flagged = checkpoint(
            detected.withColumn("row_no", F.monotonically_increasing_id())
        )
        distinct_entities = F.array_distinct(
            F.transform("mentions", lambda x: x.dropFields("start", "end"))
        )
        row_entities = flagged.select("row_no", F.inline(distinct_entities))
        assignments = _assign_surrogates(
            row_entities.select(*_ENTITY_KEY).distinct(), key, lexicon, checkpoint
        )
        assignments_agg = F.collect_list(F.struct(*assignments.columns)).alias(
            "assigned"
        )
        row_assignments = (
            lookup_join(row_entities, assignments, _ENTITY_KEY)
            .groupBy("row_no")
            .agg(assignments_agg)
        )
        rewritten = materialize(
            flagged.join(row_assignments, "row_no").mapInArrow(
                _rewrite_batches, _RESULT_SCHEMA
            )
        )
    clean = rows.mapInArrow(
        lambda batches: _filter_without_mentions(batches, lexicon.value),
        "doc_id long, text string",
    )
    unchanged = clean.withColumn("entities", F.array())
    return unchanged.union(rewritten).select(
        "doc_id", "text", F.size("entities").alias("n_entities"), "entities"
    )


def _assign_surrogates(
    entities: DataFrame, key: bytes, lexicon: Broadcast, checkpoint: Materialize
) -> DataFrame:
    """Assign each ``(kind, value)`` entity a unique ``surrogate``, retrying on collisions.

    A surrogate never equals a real entity of the same kind, except for ``PERMUTED_KINDS``.
    """

    def propose_batch(
        kinds: pa.Array, values: pa.Array, attempts: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (kinds, values, attempts))
        return pa.array(
            map(functools.partial(propose, key, lexicon=lexicon.value), *columns),
            pa.string(),
        )

    pending = checkpoint(entities)
    reserved = pending.filter(~F.col("kind").isin(*PERMUTED_KINDS)).toDF(
        "kind", "surrogate"
    )
    accepted = []
    for attempt in range(_MAX_ATTEMPTS):
        candidates = pending.withColumn(
            "surrogate",
            F.arrow_udf(propose_batch, "string")(*_ENTITY_KEY, F.lit(attempt)),
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        accepted.append(
            checkpoint(
                available.groupBy("kind", "surrogate").agg(
                    F.min("value").alias("value")
                )
            )
        )
        pending = checkpoint(pending.join(accepted[-1], _ENTITY_KEY, "left_anti"))
        if pending.isEmpty():
            return functools.reduce(DataFrame.union, accepted)
        reserved = reserved.union(accepted[-1].drop("value"))
    raise RuntimeError(
        f"some entities found no free surrogate in {_MAX_ATTEMPTS} attempts"
    )


def _detect_mentions(texts: pa.Array, lexicon: Lexicon) -> pa.Array:
    mentions: list[list | None] = [None] * len(texts)
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, lexicon.hint)
    ).to_pylist():
        mentions[row_idx] = find_mentions(texts[row_idx].as_py(), lexicon) or None
    return pa.array(
        mentions, pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.string())]))
    )


def _filter_with_mentions(batches: Batches, lexicon: Lexicon) -> Batches:
    for batch in sliced(batches):
        mentions = _detect_mentions(batch["text"], lexicon)
        yield batch.append_column("mentions", mentions).filter(mentions.is_valid())


def _filter_without_mentions(batches: Batches, lexicon: Lexicon) -> Batches:
    return (
        batch.filter(_detect_mentions(batch["text"], lexicon).is_null())
        for batch in sliced(batches)
    )


def _rewrite_batches(batches: Batches) -> Batches:
    for batch in sliced(batches):
        texts, spans = zip(*map(_rewrite_row, batch.to_pylist()))
        entities = pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS)))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": pa.array(texts), "entities": entities}
        )


def _rewrite_row(row: dict) -> tuple[str, list[tuple]]:
    surrogates = {
        (entry["kind"], entry["value"]): entry["surrogate"] for entry in row["assigned"]
    }
    text = row["text"]
    parts = []
    spans = []
    cursor = 0
    shift = 0
    for start, end, kind, value in map(dict.values, row["mentions"]):
        replacement = apply_original_format(
            text[start:end], kind, surrogates[kind, value]
        )
        parts += [text[cursor:start], replacement]
        spans.append((start + shift, start + shift + len(replacement), kind))
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return "".join(parts) + text[cursor:], spans
