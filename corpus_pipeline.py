"""Convert raw documents to token files: language filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Its result is written to
the shared scratch directory and read back by the next stage, so losing an executor never recomputes a whole stage.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///tables hdfs:///tokens
"""

from __future__ import annotations

import argparse
import warnings

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm.jaccard import drop_near_duplicates
from ridelake.llm.language import (
    LanguageFilters,
    filter_by_language,
    train_language_filters,
)
from ridelake.llm.mixing import MixTarget, resample_sources
from ridelake.llm.queries import read_documents, write_and_index
from ridelake.llm.tiling import drop_contaminated
from ridelake.scratch import materialize, scratch_path, scratch_tables
from ridelake.session import build_session
from ridelake.sources.tables import table_path


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    filters: LanguageFilters | None = None,
) -> DataFrame:
    """Keep documents matching a language in ``filters``, which by default are trained on the corpus's labels.

    Null texts and texts without letters are dropped; a null ``lang`` or id has no effect. Long texts are not truncated,
    and duplicate rows get the same result. If there are no known languages to match against, warn and keep every text
    that contains a letter.
    """
    filters = filters or train_language_filters(docs)
    if not filters.languages:
        warnings.warn(
            "no document has a language label, so none is rejected for its language",
            stacklevel=2,
        )
        return docs.filter(docs["text"].rlike(r"\p{L}"))
    return filter_by_language(docs, filters)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity over five-word shingles, keeping one row per cluster (the smallest id).

    Long texts are not truncated. Rows without words or without an id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs, n=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item anywhere in their text.

    Null and empty texts never match. Duplicate rows get the same result, and a null id has no effect.
    """
    return drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    budget: float = 0.8,
    order: str | None = None,
) -> DataFrame:
    """Sample a ``budget`` fraction of the tokens, balancing sources as evenly as possible without upsampling.

    Null is treated as its own source. Rows without words are excluded; long texts and duplicate rows count in full.
    Each ``doc_id`` is written to the ``order`` path with its ``block_order``, used to interleave sources in training.
    """
    return resample_sources(
        docs, MixTarget(budget=budget, entropy=1.0, max_epochs=1), order_path=order
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row as token ids and return the index read back. A null text yields only the end token."""
    return write_and_index(docs, output or scratch_path(spark, "tokens"))


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, budget: float = 0.8
) -> DataFrame:
    """Run all stages on ``documents`` and write token files to ``output`` (default: the scratch directory).

    If ``output`` is set, the document read order is also written to ``<output>_order``. Every stage except the last
    preserves all input columns, and all stages accept an empty table.
    """
    *filter_stages, (_, last_stage) = STAGES
    options = {
        mix: {"budget": budget, "order": output and f"{output.rstrip('/')}_order"}
    }
    docs = read_documents(spark, sf_dir)
    with scratch_tables(spark) as stage_table:
        for _, stage in filter_stages:
            docs = stage_table(stage(spark, docs, sf_dir, **options.get(stage, {})))
        return materialize(last_stage(spark, docs, sf_dir, output))


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into token files for training."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    parser.add_argument(
        "--budget",
        type=float,
        default=0.8,
        help="share of the tokens to take; default %(default)s",
    )
    args = parser.parse_args()
    print(
        f"{run(build_session(), args.tables, args.output, args.budget).count()} documents written"
    )


if __name__ == "__main__":
    main()
