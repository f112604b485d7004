"""Tests for picture store compaction and for reading and writing picture directories."""

import os
import random

from pyspark.sql import functions as F

from ridelake.sources import scans
from ridelake.sources.pictures import PictureStore, export_pictures
from ridelake.sources.plain_files import list_files, write_files
from tests.rows import JPEG, make_download, make_picture_file
from tests.support import (
    get_file_mtimes,
    create_dataframe,
    physical_plan,
    collect_sorted_rows,
    stop_before_publishing,
    collect_column_values,
)


def downloads(spark, *rows):
    return create_dataframe(spark, "asset_responses", list(rows))


def test_storage_stays_bounded_after_repeated_overwrites(spark, tmp_path):
    store = PictureStore(spark, str(tmp_path))
    rng = random.Random(8)
    size = 100_000
    contents = [rng.randbytes(size) for _ in range(20)]
    for start in range(0, 20, 5):
        store.add_versions(
            downloads(
                spark,
                *(
                    make_download(n, "a", content=contents[n])
                    for n in range(start, start + 5)
                ),
            )
        )
        assert store.compact(buckets=4) == []
        assert sum(map(os.path.getsize, get_file_mtimes(tmp_path))) < 1.2 * size
    assert collect_sorted_rows(
        store.compacted(), "content", "dropped_versions", "dropped_bytes"
    ) == [(contents[-1], 19, 19 * size)]

    for write_method in (store.upsert, store.add_versions):
        write_method(downloads(spark, make_download(3, "a", content=b"late and older")))
    assert collect_sorted_rows(store.read("content"), "content", "versions") == [
        (contents[-1], 20)
    ]
    assert "content" not in physical_plan(store.inventory())


def test_a_compaction_that_stops_half_way_loses_and_doubles_no_picture(spark, tmp_path):
    person_ids = [f"p{number}" for number in range(40)]
    store = PictureStore(spark, str(tmp_path))
    store.adopt(
        create_dataframe(
            spark,
            "asset_files",
            [make_picture_file(f"{person_id}.jpeg") for person_id in person_ids],
        )
    )
    store.upsert(
        downloads(
            spark,
            *(
                make_download(seq, person_id, content=b"new")
                for seq, person_id in enumerate(person_ids)
            ),
        )
    )
    expected_rows = collect_sorted_rows(store.read("content"))
    with stop_before_publishing("bucket=2"):
        store.compact(buckets=4)

    restarted_store = PictureStore(spark, str(tmp_path))
    assert 0 < restarted_store.compacted().count() < 40
    assert collect_sorted_rows(restarted_store.read("content")) == expected_rows
    assert [folder.name for folder in restarted_store.compact(buckets=99)] == [
        "part=0",
        "part=1",
    ]
    assert collect_sorted_rows(restarted_store.read("content")) == expected_rows
    assert (tmp_path / "part=0").exists()

    mtimes_before = get_file_mtimes(tmp_path)
    restarted_store.compact()
    assert get_file_mtimes(tmp_path) == mtimes_before
    restarted_store.upsert(downloads(spark, make_download(99, "p1", content=b"newest")))
    restarted_store.compact()
    assert len(list(tmp_path.glob("compacted/*/version=2"))) == 1
    assert collect_sorted_rows(
        restarted_store.read("content").filter("seq = 99"), "content", "versions"
    ) == [(b"newest", 3)]


def test_file_names_in_external_directory_are_not_unescaped(spark, tmp_path):
    names = [
        "%-",
        "%25.jpeg",
        "%unfinished-1.jpeg",
        "50%-off.jpeg",
        "50off.jpeg",
        "a%2Fb.jpeg",
    ]
    (tmp_path / "foreign").mkdir()
    for name in names:
        (tmp_path / "foreign" / name).write_bytes(JPEG)
    files_df = scans.scan_asset_files(spark, str(tmp_path / "foreign"))
    assert sorted(collect_column_values(files_df, "file_name")) == names
    export_pictures(files_df, str(tmp_path / "export"))
    assert (
        sorted(path.name for path in (tmp_path / "export").iterdir() if path.is_file())
        == names
    )


def test_sharded_directory_is_listed_by_multiple_tasks(spark, tmp_path):
    person_ids = sorted(
        [
            *(f"p{number}" for number in range(300)),
            "50%-off",
            "a/b",
            "a%2Fb",
            "長" * 200,
        ]
    )
    export_pictures(
        create_dataframe(
            spark,
            "asset_files",
            [make_picture_file(f"{person_id}.jpeg") for person_id in person_ids],
        ),
        str(tmp_path),
        16,
    )
    inventory_df = scans.scan_asset_inventory(spark, str(tmp_path))
    assert sorted(collect_column_values(inventory_df, "person_id")) == person_ids
    num_listing_tasks = inventory_df.select(F.input_file_name()).distinct().count()
    assert num_listing_tasks >= min(spark.sparkContext.defaultParallelism, 4)


def test_write_files_handles_file_and_directory_name_collisions(spark, tmp_path):
    paths = ["_escaped_names/0/a", "a", "a//b", "a/b", "a/b/c", "d/e", "d"]
    files_df = create_dataframe(
        spark, "search_logs", [(path, "") for path in paths]
    ).coalesce(1)
    for _ in range(2):
        write_files(files_df, str(tmp_path), "file_path", make_folders=True)
    assert sorted(
        collect_column_values(list_files(spark, str(tmp_path)), "name")
    ) == sorted(paths)
