"""Tests for keyed, ordering, size-bounded and flattening operators against plain Python results."""

import json
import random
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ridelake.functions.json_text import read_json
from ridelake.operators.bounded import broadcast_if_small, collect_small
from ridelake.operators.discovery import infer_json_schema
from ridelake.operators.keyed import (
    drop_exact_duplicates,
    keep_first,
    keep_last,
    lookup_join,
    salted_lookup_join,
    union_by_name,
    summarise_values,
)
from ridelake.operators.nearest import with_nearest
from ridelake.operators.nested import field_name, flatten_struct, select_by_prefix
from ridelake.operators.ordering import number_rows, with_position, with_previous
from ridelake.schemas import MONEY, SchemaError, record
from tests.support import create_dataframe, physical_plan, collect_sorted_rows, settings


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small shuffles span all tasks, as large ones do."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def skewed_rows():
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", "a", "b", None]), value)
        for value in range(600)
    ]
    return rng.sample(rows, len(rows))


def group_rows(rows) -> dict:
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return groups


def test_deduplication_keeps_one_full_row_per_key(spark):
    df = create_dataframe(
        spark,
        "key int, seq int, `a.b` string",
        [(1, 1, "x"), (1, 2, None), (None, 3, "y"), (None, 4, "z")],
    )
    assert collect_sorted_rows(keep_last(df, ["key"], ["seq"], rows=F.count("*"))) == [
        (1, 2, None, 2),
        (None, 4, "z", 2),
    ]
    assert collect_sorted_rows(keep_first(df, ["key"], ["seq"], seq=F.max("seq"))) == [
        (1, 2, "x"),
        (None, 4, "y"),
    ]
    assert collect_sorted_rows(
        drop_exact_duplicates(df.union(df), ["seq"])
    ) == collect_sorted_rows(df)


def test_lookup_join_matches_null_keys(spark):
    df = create_dataframe(spark, "key int, seq int", [(1, 1), (None, 2), (2, 3)])
    lookup_df = create_dataframe(
        spark, "key int, name string", [(1, "one"), (None, "none")]
    )
    assert collect_sorted_rows(lookup_join(df, lookup_df, ["key"], "left")) == [
        (1, 1, "one"),
        (2, 3, None),
        (None, 2, "none"),
    ]


def test_salted_lookup_join_matches_unsalted_join(spark, skewed_rows):
    df = create_dataframe(spark, "key string, v int", skewed_rows).repartition(5)
    lookup_df = create_dataframe(
        spark, "key string, name string", [("hot", "x"), (None, "y")]
    )
    assert collect_sorted_rows(
        salted_lookup_join(df, lookup_df, ["key"], ways=3)
    ) == collect_sorted_rows(lookup_join(df, lookup_df, ["key"]))


def test_union_by_name_aligns_nested_fields(spark):
    first_df = create_dataframe(
        spark, "id int, car struct<make: string>", [(1, {"make": "a"})]
    )
    second_df = create_dataframe(
        spark,
        "car struct<color: string, make: string>, id int",
        [({"color": "red", "make": "b"}, 2)],
    )
    assert collect_sorted_rows(
        union_by_name([first_df, second_df]), "id", "car.make", "car.color"
    ) == [(1, "a", None), (2, "b", "red")]


def test_medians_are_exact(spark):
    rng = random.Random(2)
    rows = [
        (key, rng.choice([None, 1, 1, 2, 5, 9]))
        for key in range(80)
        for _ in range(1 + key % 7)
    ]
    stats_by_key = {
        row.key: row
        for row in summarise_values(
            create_dataframe(spark, "key int, v int", rows), ["key"], "v"
        ).collect()
    }
    for key, values in group_rows(rows).items():
        non_null = [value for value in values if value is not None]
        expected_stats = (
            (min(non_null), statistics.median(non_null), max(non_null))
            if non_null
            else (None, None, None)
        )
        assert tuple(stats_by_key[key]) == (
            key,
            len(values),
            len(non_null),
            *expected_stats,
        )


def test_rows_are_numbered_across_partitions(spark, many_slices, skewed_rows):
    numbered_df = number_rows(
        create_dataframe(spark, "key string, v int", skewed_rows),
        ["key"],
        [F.desc("v")],
    )
    expected = {
        (key, value, row_number)
        for key, values in group_rows(skewed_rows).items()
        for row_number, value in enumerate(sorted(values, reverse=True), start=1)
    }
    assert set(collect_sorted_rows(numbered_df)) == expected
    assert numbered_df.count() == len(expected)


def test_previous_rows_are_found_across_partitions(spark, many_slices, skewed_rows):
    lagged_df = with_previous(
        create_dataframe(spark, "key string, v int", skewed_rows), ["key"], ["v"]
    )
    expected = [
        pair
        for values in group_rows(skewed_rows).values()
        for pair in zip(sorted(values), sorted(values)[1:])
    ]
    assert sorted(collect_sorted_rows(lagged_df, "previous.v", "v")) == sorted(expected)


def test_with_position_handles_empty_dataframe(spark):
    assert with_position(create_dataframe(spark, "v int", []), ["v"]).collect() == []


def test_dataframe_over_row_limit_is_never_truncated(spark):
    df = spark.range(5)
    with pytest.raises(ValueError, match="at most 4 rows"):
        collect_small(df, 4)
    assert broadcast_if_small(df, 4) is df
    assert "LocalTableScan" in physical_plan(broadcast_if_small(df, 5))


def test_with_nearest_breaks_ties_by_lowest_index(spark):
    points_df = create_dataframe(spark, "x double, y double", [(0.0, 0.0), (4.0, 1.0)])
    nearest_df = with_nearest(
        with_nearest(points_df, "xy", [(5, 0), (-2, 0), (2, 0)], "some"),
        "xy",
        [],
        "none",
    )
    assert collect_sorted_rows(nearest_df, "x", "some", "none") == [
        (0.0, 1, None),
        (4.0, 0, None),
    ]


def flatten_json(spark, json_strings, declared_schema=None):
    df = create_dataframe(spark, "text string", [(text,) for text in json_strings])
    return flatten_struct(
        df.select(
            read_json("text", infer_json_schema(df, "text", declared_schema)).alias("v")
        ),
        "v",
    )


def test_every_inferred_field_becomes_a_column(spark):
    json_strings = [
        '{"a": {"B.c": 1.5, "OBJECT<": [1]}, "mixed": 5}',
        '{"mixed": {"x`y": true}, "none": null}',
        "7",
    ]
    flat_df = flatten_json(spark, json_strings, record(price=MONEY))
    assert dict(flat_df.dtypes) == {
        "price": "decimal(12,2)",
        "a_B.c": "double",
        "a_OBJECT<": "array<bigint>",
        "mixed": "string",
        "mixed_x`y": "boolean",
        "none": "string",
    }
    non_null_fields = [
        {name: value for name, value in row.asDict().items() if value is not None}
        for row in flat_df.collect()
    ]
    assert non_null_fields == [
        {"a_B.c": 1.5, "a_OBJECT<": [1], "mixed": "5"},
        {"mixed_x`y": True},
        {},
    ]


def test_flattened_name_collision_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="one name"):
        flatten_json(spark, ['{"a_b": 1}', '{"a": {"b": 2}}'])


def test_special_characters_in_field_names_are_preserved_on_sibling_type_mismatch(
    spark,
):
    names = ["it's", "a\\b", '"', "${x}", "é"]
    flat_df = flatten_json(
        spark,
        [json.dumps({**dict.fromkeys(names, 1), "list": [5]})],
        record(list=ArrayType(record(n=MONEY))),
    )
    assert flat_df.first().asDict() == {"list": [None], **dict.fromkeys(names, 1)}


def test_nested_fields_are_inferred_despite_type_mismatch(spark):
    json_strings = ['{"price": 5}', '{"price": {"amount": 1, "fee": 2}}']
    flat_df = flatten_json(spark, json_strings, record(price=record(amount=MONEY)))
    assert collect_sorted_rows(flat_df, "price_amount", "price_fee") == [
        (1, 2),
        (None, None),
    ]


def test_schema_inference_merges_thousands_of_field_combinations(spark):
    json_strings = [
        json.dumps({f"f{bit:02}": 1 for bit in range(11) if mask >> bit & 1})
        for mask in range(2**11)
    ]
    assert flatten_json(spark, json_strings).dtypes == [
        (f"f{bit:02}", "bigint") for bit in range(11)
    ]


def test_field_names_differing_only_in_case_are_disambiguated_reversibly(
    spark, tmp_path
):
    flat_df = flatten_json(
        spark,
        [
            '{"note": 1, "Note": 2, "note~1": 3, "list": [{"a": 1, "A": 2}]}',
            '{"note": 4, "note": 5}',
        ],
    )
    assert list(map(field_name, flat_df.columns)) == ["Note", "list", "note", "note~1"]
    flat_df.write.parquet(str(tmp_path / "flat"))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "flat"))) == [
        (2, [(2, 1)], 1, 3),
        (None, None, 5, None),
    ]


def test_flatten_struct_supports_custom_prefix_and_separator(spark):
    nested_df = create_dataframe(
        spark, "id int, stop struct<id: int, place: struct<city: string>>", [(1, None)]
    )
    flat_df = flatten_struct(nested_df, "stop", prefix="start.", sep=".")
    assert flat_df.columns == ["id", "start.id", "start.place.city"]
    assert select_by_prefix(
        flat_df, ["id"], ["start.p"], {"id": "trip_id"}
    ).columns == ["trip_id", "start.place.city"]
    assert flatten_struct(nested_df, "stop").columns == ["id", "id~1", "place_city"]
