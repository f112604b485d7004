"""Edge-case tests for column expressions."""

import datetime as dt
import re
import sys
import unicodedata

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ridelake.functions import geo, ids, lists, paths, text, times
from ridelake.functions.json_text import read_json
from ridelake.schemas import DOUBLE, BOOLEAN, INT, LONG, MONEY, STRING, record
from tests.rows import NEXT_DAY, NOON, at
from tests.support import create_dataframe


def apply_column_function(spark, function, types: str, inputs: list) -> list:
    """Apply a column function to each input, or tuple of inputs, in order."""
    column_types = {f"c{index}": dtype for index, dtype in enumerate(types.split(", "))}
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = create_dataframe(
        spark,
        ", ".join(f"{column} {dtype}" for column, dtype in column_types.items()),
        rows,
    )
    return [row[0] for row in df.select(function(*map(F.col, column_types))).collect()]


@pytest.mark.parametrize(
    ("function", "types", "cases"),
    [
        (
            text.ascii_fold,
            "string",
            {
                "Nîmes": "Nimes",
                "Cœur": "Cur",
                "ﬁn": "fin",
                "L’Isle ": "LIsle ",
                "": "",
                None: None,
            },
        ),
        (
            text.coerce_code,
            "string",
            {"01": 1, "971": 971, "2A": None, "2D": None, "-3": None, "7\n": None},
        ),
        (
            text.stated_gender,
            "string",
            {" f ": "F", "M": "M", "": "unknown", None: "unknown"},
        ),
        (
            geo.coord_key,
            "double, double",
            {
                (45.0, -0.57918): "45.0,-0.5792",
                (2.03125, 0.0005): "2.0312,0.0005",
                (-0.00001, -0.0): "0.0,0.0",
                (1234.5, 0.09375): "1234.5,0.0938",
                (None, 1.0): None,
            },
        ),
        (
            ids.trip_id_from_link,
            "string",
            {"t?id=12-a&id=2": "12-a&id=2", "t?id=": "", "t?ID=1": None},
        ),
        (
            ids.num_id_first_digits,
            "string",
            {"3000000001-a": 3000000001, "v2x77-a": 2, "a-b": None, "9" * 19: None},
        ),
        (
            ids.num_id_before_dash,
            "string",
            {"v2x77-a": 77, "123": None, "a-5-b": None, "0" * 30 + "7-a": 7},
        ),
        (
            paths.file_date,
            "string",
            {"/d/2020-01-01/2021-06-01_trips": "2020-01-01", "copy": None},
        ),
        (
            paths.dates_in_name,
            "string",
            {"2019-01-01/2020-01-2021-06-01": ["2020-01-20", "2021-06-01"]},
        ),
        (
            paths.asset_owner,
            "string",
            {"a.jpeg": "a", "a.jpeg.tmp": "a.jpe", "jpeg": "", "🚗.jpeg": "🚗"},
        ),
        (times.whole_seconds, "double", {0.5: 0, 1.5: 2, 2.51: 3}),
        (
            times.parse_trip_time,
            "string",
            {"2023-10-28T18:00:00": at("18:00"), "soon": None, "": None},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_known_values(spark, function, types, cases):
    assert apply_column_function(spark, function, types, list(cases)) == list(
        cases.values()
    )


def test_ascii_fold_matches_nfkd_normalisation_for_all_assigned_characters(spark):
    assigned_chars = [
        c
        for c in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    ]
    texts = [
        "|".join(assigned_chars[start : start + 500])
        for start in range(0, len(assigned_chars), 500)
    ]
    expected = [
        unicodedata.normalize("NFKD", value).encode("ascii", "ignore").decode()
        for value in texts
    ]
    indexed_df = create_dataframe(
        spark, "n int, text string", list(enumerate(texts))
    ).repartition(8)
    assert [
        folded
        for _, folded in sorted(
            indexed_df.select("n", text.ascii_fold("text")).collect()
        )
    ] == expected


@settings(max_examples=10, deadline=None, database=None)
@given(
    strategies.lists(strategies.text("019-av\n", max_size=8), min_size=30, max_size=60)
)
def test_num_id_before_dash_matches_python_reference(spark, trip_ids):
    def parse_num_id(trip_id):
        prefix, dash, _ = trip_id.partition("-")
        digits = re.split("[^0-9]", prefix)[-1]
        return int(digits) if dash and digits else None

    assert apply_column_function(
        spark, ids.num_id_before_dash, "string", trip_ids
    ) == list(map(parse_num_id, trip_ids))


def test_local_time_repeats_at_end_of_dst(spark):
    epoch_seconds = [NOON + 14.5 * 3600 + 0.9, NOON + 15.5 * 3600]
    assert (
        apply_column_function(spark, times.local_time, "double", epoch_seconds)
        == [at("02:30", NEXT_DAY)] * 2
    )


def test_run_stamps_handle_year_boundary(spark):
    (stamps,) = apply_column_function(
        spark, times.run_stamps, "timestamp_ntz", [dt.datetime(2023, 12, 31, 7, 59)]
    )
    assert tuple(stamps) == (dt.date(2023, 12, 31), dt.date(2024, 1, 1), "20231231_07")


def test_hours_are_rounded_down(spark):
    pairs = [
        (at(start_time), at("12:00"))
        for start_time in (
            "12:00",
            "12:00:00.000001",
            "13:00",
            "11:00:00.000001",
            "10:00",
        )
    ]
    assert apply_column_function(
        spark, times.hours_between, "timestamp_ntz, timestamp_ntz", pairs
    ) == [0, -1, -1, 0, 2]


def test_great_circle_distances(spark):
    def compute_distance_km(lat1, lon1, lat2, lon2):
        return geo.great_circle_km(
            geo.unit_vector(lat1, lon1), geo.unit_vector(lat2, lon2)
        )

    pairs = [
        (10.0, 20.0, 10.0, 20.0),
        (0.0, 179.5, 0.0, -179.5),
        (45.0, 0.0, -45.0, 180.0),
    ]
    actual = apply_column_function(
        spark, compute_distance_km, "double, double, double, double", pairs
    )
    assert actual == pytest.approx([0, 111.195, 20015.087], abs=1e-3)


def test_list_helpers_distinguish_null_arrays_from_null_elements(spark):
    arrays = [[3, None, 6], [None], [], None]
    assert apply_column_function(spark, lists.length, "array<int>", arrays) == [
        3,
        1,
        0,
        0,
    ]
    assert apply_column_function(spark, lists.filled_length, "array<int>", arrays) == [
        2,
        0,
        0,
        0,
    ]
    assert apply_column_function(spark, lists.mean, "array<int>", arrays) == [
        4.5,
        None,
        None,
        None,
    ]


def test_read_json_rejects_malformed_input_but_tolerates_type_mismatches(spark):
    schema = record(items=ArrayType(record(n=INT)), name=STRING)
    # The malformed inputs are synthetic.
    cases = {
        ' {"name": "a"} ': '{"name":"a"}',
        '{"items": [1, {"n": "x"}, {"n": 2}], "name": "a"}': '{"items":[null,{},{"n":2}],"name":"a"}',
        '{"items": 5, "name": "a"}': '{"name":"a"}',
        '{"name": "x", "items": [5, {"n": 1, "n": 2.0}], "name": "a"}': '{"items":[null,{"n":2}],"name":"a"}',
        **dict.fromkeys(
            [
                '{"items":[]},"name":"a"',
                '{}},"x":{"y":1',
                '{"other": NaN}',
                '{"items": [1], "x": NaN}',
            ]
        ),
        **dict.fromkeys(
            [
                '{"name": "a"',
                "{} {}",
                "{}}",
                "[{}]",
                "5",
                "null",
                "{'name': 'a'}",
                "",
                None,
            ]
        ),
    }
    actual = apply_column_function(
        spark, lambda value: F.to_json(read_json(value, schema)), "string", list(cases)
    )
    assert actual == list(cases.values())


def test_json_value_parsing_is_independent_of_sibling_elements(spark):
    amounts = {
        '"12,50"': None,
        "true": None,
        '"12.5"': "12.50",
        "12.5": "12.50",
        "1e2": "100.00",
        "1e20": None,
        "{}": None,
    }
    json_strings = [
        f'[{{"amount": {amount}}}, {sibling}]'
        for sibling in ("{}", "5")
        for amount in amounts
    ]
    schema = ArrayType(record(amount=MONEY))
    actual = apply_column_function(
        spark,
        lambda value: read_json(value, schema)[0]["amount"].cast("string"),
        "string",
        json_strings,
    )
    assert actual == [*amounts.values()] * 2


@pytest.mark.parametrize(
    "scalar, cases",
    [
        (
            LONG,
            {
                "69": 69,
                "69.0": 69,
                '"69"': 69,
                "1e2": 100,
                "9" * 19: None,
                '""': None,
                "true": None,
                "[1]": None,
            },
        ),
        (
            DOUBLE,
            {
                "2": 2.0,
                "48.85": 48.85,
                '"48.85"': 48.85,
                '"48,85"': None,
                "1e400": float("inf"),
                "true": None,
            },
        ),
        (
            BOOLEAN,
            {
                "true": True,
                "false": False,
                '"true"': True,
                '"maybe"': None,
                "2": None,
                "null": None,
            },
        ),
    ],
)
def test_single_pass_and_per_element_parsing_agree_on_numbers_and_booleans(
    spark, scalar, cases
):
    json_strings = [
        f'[{{"x": {literal}}}, {sibling}]'
        for sibling in ("{}", "5", '{"x": "?"}')
        for literal in cases
    ]
    actual = apply_column_function(
        spark,
        lambda value: read_json(value, ArrayType(record(x=scalar)))[0]["x"],
        "string",
        json_strings,
    )
    assert actual == [*cases.values()] * 3
