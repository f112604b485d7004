"""Tests for schema inference against a pure-Python reference, and for string values that resemble JSON."""

import datetime as dt
import json
import random
import re
from collections import Counter
from unittest import mock

from pyspark.sql.types import ArrayType, StructType

from ridelake.operators import discovery
from ridelake.operators.bounded import collect_small
from ridelake.operators.discovery import (
    count_value_kinds,
    infer_json_schema,
    get_object_schema,
)
from ridelake.operators.drift import detect_schema_drift
from ridelake.operators.places import clean_places
from ridelake.operators.rides import parse_dump_records
from ridelake.operators.trips import (
    build_snapshots,
    infer_trip_schema,
    summarise_field_usage,
    flatten_page_trips,
)
from ridelake.sources.tables import read_table
from tests.rows import (
    DAY,
    body,
    make_dump_entry,
    page,
    place,
    make_text_file,
    trip,
    make_waypoint,
)
from tests.support import create_dataframe, physical_plan, collect_sorted_rows

SCALARS = [
    None,
    True,
    "",
    '{"a": 1}',
    'q"\\: 7',
    "12",
    0,
    -5,
    2**63 - 1,
    2**63,
    1.5,
    -2e-30,
]
FIELD_NAMES = ["a", "A", "", "b 7", '"x":', "\\", "é"]


def random_json_value(rng, depth):
    container_type = rng.choice([dict, dict, list, None] if depth else [None])
    if container_type is dict:
        return {
            name: random_json_value(rng, depth - 1)
            for name in rng.sample(FIELD_NAMES, rng.randrange(4))
        }
    return (
        [random_json_value(rng, depth - 1) for _ in range(rng.randrange(3))]
        if container_type
        else rng.choice(SCALARS)
    )


def expected_fields(objects):
    field_types = {}
    for name in {name for obj in objects for name in obj}:
        values = [obj[name] for obj in objects if name in obj]
        nested_objects = [value for value in values if isinstance(value, dict)]
        if (field_type := expected_type(values)) != {}:
            field_types[name] = (
                ("mixed", expected_fields(nested_objects))
                if field_type == "string" and nested_objects
                else field_type
            )
    return field_types


def expected_type(values):
    values = [value for value in values if value is not None]
    value_types = {
        float if type(value) is int and value >= 2**63 else type(value)
        for value in values
    }
    if value_types == {dict}:
        return expected_fields(values)
    if value_types == {list}:
        return [
            expected_type([entry for value in values for entry in value]) or "string"
        ]
    spark_type_names = {
        (bool,): "boolean",
        (int,): "bigint",
        (float,): "double",
        (float, int): "double",
    }
    return spark_type_names.get(tuple(sorted(value_types, key=str)), "string")


def describe_type(data_type):
    if isinstance(data_type, StructType):
        object_schemas = {field.name: get_object_schema(field) for field in data_type}
        return {
            name: (
                describe_type(data_type[name].dataType)
                if schema is None
                else ("mixed", describe_type(schema))
            )
            for name, schema in object_schemas.items()
        }
    return (
        [describe_type(data_type.elementType)]
        if isinstance(data_type, ArrayType)
        else data_type.simpleString()
    )


def discover_schema(spark, json_strings):
    return describe_type(
        infer_json_schema(
            create_dataframe(
                spark, "text string", [(text,) for text in json_strings]
            ).repartition(3),
            "text",
        )
    )


def test_inferred_schema_matches_python_reference_for_random_nested_records(spark):
    rng = random.Random(4)
    records = [
        {f"field{rng.randrange(60)}": random_json_value(rng, 9)} for _ in range(150)
    ]
    json_strings = [
        f"\n {json.dumps(record, indent=rng.choice([None, 1]), ensure_ascii=False)} "
        for record in records
    ]
    assert discover_schema(spark, json_strings) == expected_fields(records)


def iter_leaf_values(value, path=()):
    if isinstance(value, (dict, list)) and value:
        for segment, child in (
            value.items()
            if isinstance(value, dict)
            else ((None, entry) for entry in value)
        ):
            yield from iter_leaf_values(child, (*path, segment))
    else:
        kind_by_type = {
            dict: "object",
            list: "list",
            str: "text",
            bool: "flag",
            int: "whole",
            float: "fraction",
        }
        yield path, (
            "fraction" if value == 2**63 else kind_by_type.get(type(value), "null")
        )


def test_value_kind_counts_match_python_reference_at_any_depth(spark):
    rng = random.Random(5)
    records = [
        (i, i % 2, {"field": random_json_value(rng, 7), "same": [1, 2]})
        for i in range(100)
    ]
    rows = [
        (*keys, json.dumps(payload, indent=rng.choice([None, 1])))
        for *keys, payload in records
    ]
    json_df = create_dataframe(
        spark,
        "id int, half int, text string",
        [*rows, *rows[:9], (100, 0, None), (101, 0, "{ }")],
    )
    actual = count_value_kinds(json_df, "text", by=["half"], key=["id"]).collect()
    expected = Counter(
        (group_key, *leaf)
        for _, group_key, payload in records
        for leaf in iter_leaf_values(payload)
    )
    assert {
        (row.half, tuple(row.path), row.kind): row.occurrences for row in actual
    } == expected


def test_schema_drift_reports_date_field_was_added_retyped_or_removed(spark):
    days = [DAY + dt.timedelta(days=offset) for offset in range(4)]
    response_bodies = [
        body({"price": 1, "stops": [{"at": "a"}, {"at": "b"}]}, {"price": 1.5}),
        body(),
        body({"price": "2", "pets": True}, "no trip"),
        body({"price": "3", "stops": [{"at": "c"}]}),
    ]
    pages = [
        page(search_id, 1, text, poll_date=day)
        for search_id, (day, text) in enumerate(zip(days, response_bodies))
    ]
    assert set(
        collect_sorted_rows(
            detect_schema_drift(
                create_dataframe(spark, "search_pages", [*pages, pages[0]])
            )
        )
    ) == {
        (days[0], "price", "number", 2, "baseline"),
        (days[0], "stops[].at", "text", 2, "baseline"),
        (days[2], "pets", "flag", 1, "new"),
        (days[2], "price", "number", 0, "gone"),
        (days[2], "price", "text", 1, "retyped"),
        (days[3], "pets", "flag", 0, "gone"),
        (days[3], "price", "text", 1, "known"),
        (days[3], "stops[].at", "text", 1, "known"),
    }
    assert (
        detect_schema_drift(create_dataframe(spark, "search_pages", [])).collect() == []
    )


def test_schema_inference_ignores_malformed_json_and_overridden_keys(spark):
    # The malformed records are synthetic test data.
    malformed = [
        '{"cut": 1',
        '{"a": 1} {"b": 2}',
        '{"zero": 007}',
        '{"nan": NaN}',
        '{"bad": "\\x"}',
        '[{"c": 1}]',
        None,
    ]
    long_string = json.dumps({"long": '\\"' * 200_000})
    json_strings = [
        *malformed,
        long_string,
        '{"n": {"gone": 1}, "n": 2, "in": {"m": "x", "m": 1.5}}',
    ]
    assert discover_schema(spark, json_strings) == {
        "in": {"m": "double"},
        "long": "string",
        "n": "bigint",
    }


def test_schema_inference_avoids_python_udfs_and_deduplicates_before_shuffle(
    spark, generated
):
    with mock.patch.object(
        discovery, "collect_small", side_effect=collect_small
    ) as collect_spy:
        infer_trip_schema(read_table(spark, generated, "search_pages"))
    (plan,) = (physical_plan(call.args[0]) for call in collect_spy.call_args_list)
    assert not re.search("Python|Arrow|Pandas", plan)
    assert re.findall(r"Exchange.*\n\W*(\w+)", plan) == ["HashAggregate"] * 2


def test_json_encoded_string_is_not_parsed_as_trip_or_waypoint(spark):
    encoded_trip = json.dumps({"link": "x?id=7-a", "only_spelled": 1})
    json_fragment = '1,"value":{"link":"x?id=9-a"}'
    response_body = body(
        encoded_trip,
        trip("8-a", waypoints=[json.dumps(make_waypoint())]),
        json_fragment,
    )
    pages_df = create_dataframe(spark, "search_pages", [page(1, 1, response_body)])
    usage_df = summarise_field_usage(
        flatten_page_trips(pages_df, infer_trip_schema(pages_df))
    )
    assert (
        set(collect_sorted_rows(usage_df, "filled_trips", "day_trips")) == {(1, 1)}
        and usage_df.count() == 5
    )
    snapshots_df = build_snapshots(
        clean_places(create_dataframe(spark, "places", [place("75", "Paris")])),
        pages_df,
    )
    actual = collect_sorted_rows(snapshots_df, "trip_no", "trip_id", "start_city")
    assert actual == [(1, None, None), (2, "8-a", None), (3, None, None)]


def test_json_encoded_string_is_not_parsed_as_fetch_attempt(spark):
    encoded_record = json.dumps(make_dump_entry("2-a")["2-a"])
    dump_entries = [
        json.dumps(make_dump_entry("1-a")),
        {"2-a": encoded_record, **make_dump_entry("3-a"), "4-a": None},
    ]
    records_df = parse_dump_records(
        create_dataframe(spark, "detail_dumps", [make_text_file("f", dump_entries)])
    )
    assert collect_sorted_rows(records_df, "trip_key", "status") == [
        ("2-a", "retry"),
        ("3-a", "ok"),
        ("4-a", "retry"),
    ]
