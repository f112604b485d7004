"""Measure vocabulary divergence between the sources of each language and find the terms that drive it.

A ``CountVectorizer`` per language converts documents to exact sparse count vectors, which are summed per source.
Sources are then compared by triangular discrimination, the sum of ``(p - q)^2 / (p + q)``, in integer arithmetic.
Only terms shared by two sources are joined; the contribution of the rest is computed from count histograms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.term_counts import write_term_counts
from ridelake.operators.keyed import lookup_join
from ridelake.scratch import materialize, scratch_folder, scratch_tables

# Probabilities are fixed-point integers in parts per billion.
SCALE = 1_000_000_000

GROUP = ("lang", "source")

_SOURCES_PER_BLOCK = 64


def source_divergence(
    docs: DataFrame,
    min_documents: int = 10,
    smoothing: int = 2,
    top_terms: int = 10,
    terms_per_vectorizer: int = 250_000,
) -> DataFrame:
    """Compare each source with the other sources of its language, and with the language as a whole.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. When ``part`` is ``pair``, the item is
    another source and the value is their divergence. When it is ``term``, the item is one of the source's
    ``top_terms`` most overrepresented terms and the value is its contribution to the divergence from the language.

    A term is a run of lowercased ASCII letters and non-ASCII characters. A language's vocabulary is the ``V`` terms
    found in at least ``min_documents`` of its rows. Given ``N`` in-vocabulary occurrences, a term's probability is
    ``1 + floor(SCALE * (count + smoothing) / (N + smoothing * V))``. ``terms_per_vectorizer`` only affects batching.

    A null text, language or source is treated as an empty string. Texts are not truncated and rows are not
    deduplicated. Sources with no terms are still compared, and all values are 0 if the vocabulary is empty. Ties
    are broken by item in UTF-8 order. Other columns, including the id, are ignored. Empty input produces empty output.
    """
    labelled_docs = docs.select(
        *(F.coalesce(name, F.lit("")).alias(name) for name in (*GROUP, "text"))
    )
    with scratch_tables(docs.sparkSession) as save, scratch_folder(
        docs.sparkSession
    ) as scratch_dir:
        counts = write_term_counts(
            labelled_docs, scratch_dir, min_documents, terms_per_vectorizer
        )
        lang_counts = save(
            counts.groupBy("lang", "term_no").agg(F.sum("count").alias("lang_count"))
        )
        group_stats = save(
            _build_group_stats(
                labelled_docs.select(*GROUP).distinct(), counts, lang_counts, smoothing
            )
        )
        term_probs = lookup_join(counts, group_stats, GROUP).withColumn(
            "p", _smoothed_probability("count", "total", smoothing)
        )

        overrepresented_terms = (
            lookup_join(term_probs, lang_counts.drop("lang"), ["term_no"])
            .withColumn(
                "q", _smoothed_probability("lang_count", "lang_total", smoothing)
            )
            .filter(F.col("p") > F.col("q"))
            .select(
                *GROUP,
                F.col("term").alias("item"),
                _triangular_discrimination("p", "q").alias("value"),
            )
        )
        ranked_terms = _rank_values(overrepresented_terms, "term").filter(
            F.col("rank") <= top_terms
        )
        return materialize(
            _rank_values(
                _compute_pairwise_divergence(group_stats, term_probs), "pair"
            ).unionByName(ranked_terms)
        )


def _build_group_stats(
    groups: DataFrame, counts: DataFrame, lang_counts: DataFrame, smoothing: int
) -> DataFrame:
    """Return each group's id (``number``), ``total`` count, language stats and unseen-term probability (``absent``)."""
    totals = counts.groupBy(*GROUP).agg(F.sum("count").alias("total"))
    lang_stats = lang_counts.groupBy("lang").agg(
        F.count("*").alias("vocabulary"), F.sum("lang_count").alias("lang_total")
    )
    block_counts = groups.groupBy("lang").agg(
        F.ceil(F.count("*") / _SOURCES_PER_BLOCK).alias("blocks")
    )
    group_stats = lookup_join(
        groups.join(totals, list(GROUP), "left"),
        block_counts.join(lang_stats, "lang", "left"),
        ["lang"],
    ).fillna(0)
    absent_prob = _smoothed_probability("0", "total", smoothing)
    return group_stats.withColumns(
        {"number": F.monotonically_increasing_id(), "absent": absent_prob}
    )


def _compute_pairwise_divergence(
    group_stats: DataFrame, term_probs: DataFrame
) -> DataFrame:
    """Compute each group's divergence from every other source (``item``) in its language, over the full vocabulary.

    The baseline assumes every term is absent from both sources. Each source then adds a correction for its own
    terms, computed once per distinct probability, assuming the other source lacks them. Only shared terms need a
    further correction.
    """

    def compute_correction(other_col: str) -> Column:
        return _triangular_discrimination("p", other_col) - _triangular_discrimination(
            "absent", other_col
        )

    def key_by_pair(pairs: DataFrame, value: Column) -> DataFrame:
        id_cols = ("number", "other_number")
        return pairs.select(
            F.least(*id_cols).alias("low"),
            F.greatest(*id_cols).alias("high"),
            value.alias("value"),
        )

    sources = group_stats.select("lang", "blocks", "number", "absent")
    histogram = term_probs.groupBy(*sources.columns, "p").agg(
        F.count("*").alias("terms")
    )
    postings = term_probs.select("term_no", "blocks", "number", "absent", "p")
    is_canonical_pair = F.col("number") < F.col("other_number")
    baseline = F.col("vocabulary") * _triangular_discrimination(
        "absent", "other_absent"
    )
    divergences = (
        key_by_pair(
            _join_other_groups(group_stats, sources, "lang").filter(is_canonical_pair),
            baseline,
        )
        .union(
            key_by_pair(
                _join_other_groups(histogram, sources, "lang"),
                F.col("terms") * compute_correction("other_absent"),
            )
        )
        .union(
            key_by_pair(
                _join_other_groups(postings, postings, "term_no").filter(
                    is_canonical_pair
                ),
                compute_correction("other_p") - compute_correction("other_absent"),
            )
        )
        .groupBy("low", "high")
        .agg(F.sum("value").alias("value"))
    )
    symmetric_pairs = divergences.select(
        F.stack(F.lit(2), "low", "high", "high", "low").alias("number", "other"),
        "value",
    )
    source_names = group_stats.select(
        F.col("number").alias("other"), F.col("source").alias("item")
    )
    return symmetric_pairs.join(source_names, "other").join(group_stats, "number")


def _join_other_groups(rows: DataFrame, other_rows: DataFrame, key: str) -> DataFrame:
    """Join each row to rows from other groups on ``key``, prefixing the right side's value columns with ``other_``.

    The join key is salted with a block number so that a language with many sources is spread across tasks.
    """
    other_cols = (
        F.col(name).alias(f"other_{name}")
        for name in other_rows.columns
        if name not in (key, "blocks")
    )
    salted = other_rows.select(
        key, F.pmod(F.xxhash64("number"), "blocks").alias("block"), *other_cols
    )
    replicated = rows.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return replicated.join(salted.hint("merge"), [key, "block"]).filter(
        F.col("number") != F.col("other_number")
    )


def _smoothed_probability(count: str, total: str, smoothing: int) -> Column:
    # Counts above about nine billion overflow 64 bits when scaled, so they fall back to slower decimal arithmetic.
    numerators = (
        f"try_multiply(cast({count} + {smoothing:d} AS {sql_type}), {SCALE})"
        for sql_type in ("bigint", "decimal(20)")
    )
    return 1 + F.coalesce(
        *(
            F.expr(f"{numerator} div greatest({total} + {smoothing:d} * vocabulary, 1)")
            for numerator in numerators
        )
    )


def _triangular_discrimination(p: str, q: str) -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div ({p} + {q})")


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    )
    return df.select(
        *GROUP, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
