"""Per-stage and end-to-end tests for the corpus pipeline."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from ridelake.llm.token_files import read_token_files
from ridelake.scratch import materialize
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import create_arrow_table, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def generate_prose(seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(["ta", "ri", "mon", "el", "su", "ka"], k=3))
        for _ in range(80)
    )


def write_tables(directory, rows):
    tables = {
        "documents": (DOCUMENT_SCHEMA, rows),
        "benchmark": ("item_id long, text string", [(1, generate_prose(-1))]),
    }
    for name, (schema, table_rows) in tables.items():
        pq.write_table(
            create_arrow_table(StructType.fromDDL(schema), table_rows),
            directory / f"{name}.parquet",
        )
    return str(directory)


def make_clean_rows():
    return [
        (doc_id, generate_prose(doc_id + 100), "xx", "large" if doc_id % 4 else "small")
        for doc_id in range(100)
    ]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_rows = make_clean_rows()
    bad_rows = [
        (200, "12345 !!!"),
        (201, clean_rows[0][1]),
        (202, f"{clean_rows[1][1]} tari"),
        (203, f"{generate_prose(500)} {generate_prose(-1)}"),
    ]
    rows = [
        *clean_rows,
        clean_rows[2],
        *((*row, "xx", None) for row in [*bad_rows, *EDGE_CASE_ROWS]),
        (204, "чужой язык", None, "small"),
    ]
    input_dir = write_tables(tmp_path, [])
    docs_df = documents(spark, rows, DOCUMENT_SCHEMA)
    removed_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df, output_df = docs_df, materialize(stage(spark, docs_df, input_dir))
        assert name == "token_files" or output_df.columns == input_df.columns
        removed_ids = {row[0] for row in collect_sorted_rows(input_df, "doc_id")} - {
            row[0] for row in collect_sorted_rows(output_df, "doc_id")
        }
        removed_by_stage[name], docs_df = {
            doc_id for doc_id in removed_ids if doc_id is not None and doc_id < 9004
        }, output_df

    assert removed_by_stage.pop("mixing") <= set(range(100))
    assert removed_by_stage == {
        "language_id": {200, 204, 9001, 9002, 9003},
        "near_duplicates": {201, 202},
        "decontamination": {203},
        "token_files": set(),
    }
    assert docs_df.filter("doc_id = 2").count() <= 1


def test_run_rebalances_sources_and_writes_token_files(spark, tmp_path):
    index_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, make_clean_rows()), str(tmp_path / "tokens")
    )
    assert (
        index_df.filter("doc_id % 4 = 0").count(),
        index_df.filter("doc_id % 4 > 0").count(),
    ) == (25, 55)
    tokens_df = read_token_files(spark, str(tmp_path / "tokens"))
    assert collect_sorted_rows(tokens_df, "doc_id", "start") == collect_sorted_rows(
        index_df, "doc_id", "start"
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "tokens_order")), "doc_id"
    ) == collect_sorted_rows(index_df, "doc_id")


def test_language_stage_warns_and_keeps_valid_text_when_labels_are_missing(spark):
    docs_df = documents(
        spark,
        [(1, generate_prose(1), None, "web"), (2, "123", None, "web")],
        DOCUMENT_SCHEMA,
    )
    with pytest.warns(UserWarning, match="language label"):
        assert collect_sorted_rows(
            corpus_pipeline.identify_language(spark, docs_df, ""), "doc_id"
        ) == [(1,)]


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_corpus_without_text_produces_no_tokens(spark, tmp_path, rows):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, rows)).collect() == []
