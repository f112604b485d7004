"""Hash each search's ordered links to detect identical search results."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.lists import collect_sorted_list, filled_length
from ridelake.operators.keyed import split_by_group_size
from ridelake.operators.searches import (
    MAX_PAGES_IN_ROW,
    PAGE_METADATA_COLUMNS,
    PAGE_KEY,
    decode_pages,
    summarise_searches,
)
from ridelake.schemas import STRING, record
from ridelake.scratch import materialize


def assemble_searches_with_digests(
    pages: DataFrame, max_pages_in_row: int = MAX_PAGES_IN_ROW
) -> DataFrame:
    """Assemble searches and add ``links_md5``, the MD5 of an ``ok`` search's space-separated links.

    Partial MD5 digests cannot be merged. Very long searches are therefore hashed incrementally in page order,
    so that their links never have to fit in memory at once.
    """
    links = F.when(
        filled_length("trips.link") > 0, F.array_join("trips.link", " ")
    ).alias("links")
    page_links = materialize(
        decode_pages(pages, record(link=STRING))
        .select(*PAGE_METADATA_COLUMNS, links)
        .distinct()
    )
    small_groups, large_groups = split_by_group_size(
        page_links, "search_id", max_pages_in_row
    )

    searches = summarise_searches(
        small_groups,
        links=F.md5(F.array_join(collect_sorted_list("links", "page_no"), " ")),
    )
    if large_groups is not None:
        sorted_pages = (
            large_groups.select(*PAGE_KEY, "links")
            .repartition("search_id")
            .sortWithinPartitions(*PAGE_KEY)
        )
        digests = sorted_pages.mapInArrow(
            _stream_digests, "search_id long, links string"
        )
        large_searches = summarise_searches(large_groups.drop("links")).join(
            digests, "search_id"
        )
        searches = searches.unionByName(
            large_searches.withColumn(
                "links", F.when(F.col("outcome") == "ok", F.col("links"))
            )
        )
    return searches.withColumnRenamed("links", "links_md5")


def _stream_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for search_id, chunks in itertools.groupby(
        _iter_links_by_search(batches), key=lambda chunk: chunk[0]
    ):
        digest = hashlib.md5(usedforsecurity=False)
        separator = b""
        for _, links in chunks:
            if len(links):
                digest.update(separator)
                digest.update(
                    pc.binary_join(
                        pa.ListArray.from_arrays([0, len(links)], links), " "
                    )[0].as_buffer()
                )
                separator = b" "
        yield pa.record_batch({"search_id": [search_id], "links": [digest.hexdigest()]})


def _iter_links_by_search(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.Array]]:
    """Yield the search id and non-null links for each run of consecutive rows with the same id in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["search_id"])
        ends = runs.run_ends.to_pylist()
        for search_id, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield search_id, batch["links"][start:end].drop_null()
