"""Tests for plain file imports and ride table schema evolution."""

import pytest
from pyspark.sql import functions as F

from ridelake.plans.archive import import_archive
from ridelake.plans.ride_table import RideTable, summarise_column_usage
from ridelake.schemas import SchemaError
from ridelake.sources.plain_files import list_files
from ridelake.sources.tables import check_tables, read_table
from tests.rows import DAY, JPEG, NEXT_DAY, make_response, ride
from tests.support import (
    get_file_mtimes,
    create_dataframe,
    collect_sorted_rows,
    stop_before_publishing,
    collect_column_values,
)


def test_flat_directory_is_fully_listed_in_bounded_batches(
    spark, tmp_path, monkeypatch
):
    names = sorted(f"p{number}.jpeg" for number in range(10_000))
    for name in names:
        (tmp_path / name).touch()
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if len(batch) > 4096:
            raise ValueError(f"a batch of {len(batch)} entries")
        return batch

    def map_with_size_check(df, func, schema):
        return map_in_arrow(
            df, lambda batches: map(check_batch_size, func(batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_size_check)
    assert (
        sorted(collect_column_values(list_files(spark, str(tmp_path)), "name")) == names
    )


def test_path_table_replaces_directory_listing(spark, tmp_path):
    for folder in ("empty", "pictures"):
        (tmp_path / folder).mkdir()
    (tmp_path / "places.csv").write_text("DeptNum;Commune\n06;Nice\n")
    for name in ("a.jpeg", "b%2Fc.jpeg", "other.jpeg"):
        (tmp_path / "pictures" / name).write_bytes(JPEG)
    sources = [
        str(tmp_path / name) for name in ("places.csv", "empty", "empty", "pictures")
    ]
    paths_df = create_dataframe(
        spark, "stored string", [("a.jpeg",), ("a.jpeg",), ("b%2Fc.jpeg",)]
    )
    import_archive(spark, *sources, str(tmp_path), paths={"asset_files": paths_df})
    imported_df = read_table(spark, str(tmp_path), "asset_files")
    assert collect_sorted_rows(imported_df, "file_name", "content") == [
        ("a.jpeg", JPEG),
        ("b%2Fc.jpeg", JPEG),
    ]
    with pytest.raises(Exception, match="is not a file under"):
        list_files(spark, sources[1], paths_df)


def test_every_file_is_imported_once_and_a_stopped_import_changes_nothing(
    spark, tmp_path
):
    def write_archive_files(files):
        for name, content in files.items():
            (tmp_path / "archive" / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / "archive" / name).write_bytes(content)

    write_archive_files(
        {
            "places.csv": b'DeptNum;Commune\n"06";"Nice"\n"2A";""\n',
            "logs/m1/a é.txt": "é{".encode(),
            "logs/_empty": b"",
        }
    )
    write_archive_files({"dumps/.hidden/d.txt": b"[]", "pictures/p1.jpeg": JPEG})
    sources = [
        str(tmp_path / "archive" / name)
        for name in ("places.csv", "logs", "dumps", "pictures")
    ]
    landing = str(tmp_path)
    import_archive(spark, *sources, landing)

    write_archive_files({"pictures/p2.jpeg": JPEG})
    archive_mtimes = get_file_mtimes(tmp_path / "archive")
    with stop_before_publishing("asset_files"):
        import_archive(spark, *sources, landing)
    assert collect_column_values(
        read_table(spark, landing, "asset_files"), "file_name"
    ) == ["p1.jpeg"]
    import_archive(spark, *sources, landing)

    check_tables(spark, landing, "places", "search_logs", "detail_dumps", "asset_files")
    assert collect_sorted_rows(
        read_table(spark, landing, "places"), "dept_num", "commune"
    ) == [("06", "Nice"), ("2A", "")]
    assert collect_sorted_rows(read_table(spark, landing, "search_logs")) == [
        ("_empty", ""),
        ("m1/a é.txt", "é{"),
    ]
    assert collect_sorted_rows(read_table(spark, landing, "detail_dumps")) == [
        (".hidden/d.txt", "[]")
    ]
    assert collect_column_values(
        read_table(spark, landing, "asset_files"), "file_name"
    ) == ["p1.jpeg", "p2.jpeg"]
    assert get_file_mtimes(tmp_path / "archive") == archive_mtimes


def landed(spark, path, rows, **vehicle_fields):
    responses_df = create_dataframe(spark, "detail_responses", rows)
    for name, value in vehicle_fields.items():
        responses_df = responses_df.withColumn(
            "ride", F.col("ride").withField(f"vehicle.{name}", F.lit(value))
        )
    responses_df.write.parquet(str(path))
    return str(path)


def test_ride_table_schema_evolves_without_rewriting_earlier_days(spark, tmp_path):
    table = RideTable(spark, str(tmp_path / "rides"))
    assert summarise_column_usage(table.read()).collect() == []
    first_day_rows = [
        make_response(1, "1-a"),
        make_response(1, "1-a"),
        make_response(2, "1-a"),
        make_response(3, "2-a", ride=ride("2-a", seats=None)),
    ]
    table.append(landed(spark, tmp_path / "first", first_day_rows, doors=4))
    mtimes_before = get_file_mtimes(tmp_path / "rides")
    table.append(
        landed(
            spark,
            tmp_path / "second",
            [make_response(4, "3-a", run_date=NEXT_DAY)],
            doors="two",
            color="",
        )
    )
    table.append(str(tmp_path / "first"))

    assert mtimes_before.items() < get_file_mtimes(tmp_path / "rides").items()
    assert collect_sorted_rows(
        table.read(), "fetch_id", "vehicle_doors", "vehicle_color"
    ) == [
        (1, "4", None),
        (2, "4", None),
        (4, "two", ""),
    ]
    assert collect_sorted_rows(
        summarise_column_usage(table.read()).filter(
            "column_name IN ('vehicle_color', 'seats_free')"
        )
    ) == [
        (DAY, "seats_free", 2, 2, 1),
        (DAY, "vehicle_color", 2, 0, 0),
        (NEXT_DAY, "seats_free", 1, 1, 1),
        (NEXT_DAY, "vehicle_color", 1, 1, 1),
    ]


def test_flattened_column_name_collision_raises_schema_error(spark, tmp_path):
    input_path = landed(
        spark,
        tmp_path / "day",
        [make_response(1, "1-a")],
        a_b=1,
        a=F.struct(F.lit(2).alias("b")),
    )
    with pytest.raises(SchemaError, match="vehicle_a_b"):
        RideTable(spark, str(tmp_path / "rides")).append(input_path)
