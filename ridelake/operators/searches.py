"""Aggregate landed search pages into searches and reconcile them against the planned routes.

A search consists of the pages sharing a ``search_id``; its last page determines its run and route. The outcome is
``broken`` if any body is not a JSON object, otherwise ``refused`` if any lacks a trips array, otherwise ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from ridelake.functions.json_text import read_json
from ridelake.functions.lists import collect_sorted_list, length
from ridelake.operators.keyed import keep_first, keep_last, lookup_join
from ridelake.operators.nested import with_column_evaluated_once
from ridelake.operators.places import ROUTE_KEY, with_route_pairs, with_origins
from ridelake.schemas import STRING, record
from ridelake.scratch import materialize

RUN_KEY = ("poll_date", "day_counter")
PAGE_KEY = ("search_id", "page_no")

# An empty schema allows trips to be counted without parsing their fields.
EMPTY_TRIP_SCHEMA = record()

# Columns of a decoded page needed to summarise its search, excluding the trip payloads.
PAGE_METADATA_COLUMNS = (
    *PAGE_KEY,
    *RUN_KEY,
    *ROUTE_KEY,
    "fetched_at",
    "trip_count",
    "is_broken",
    "has_trips",
)

# Maximum pages per search to collect into one row. Longer searches use a fallback that is also exact.
MAX_PAGES_IN_ROW = 256


def decode_pages(
    pages: DataFrame, trip_schema: DataType = EMPTY_TRIP_SCHEMA
) -> DataFrame:
    """Parse each body and add ``trips``, ``trip_count``, ``next_cursor``, ``is_broken`` and ``has_trips``."""
    page_schema = record(trips=ArrayType(trip_schema), next_cursor=STRING)
    return with_column_evaluated_once(
        pages, "page", read_json("body", page_schema)
    ).select(
        *pages.columns,
        "page.trips",
        length("page.trips").alias("trip_count"),
        "page.next_cursor",
        F.col("page").isNull().alias("is_broken"),
        F.col("page.trips").isNotNull().alias("has_trips"),
    )


def search_outcome(any_broken: Column, all_have_trips: Column) -> Column:
    """Classify a search as ``broken``, ``ok`` or ``refused``."""
    return F.when(any_broken, "broken").when(all_have_trips, "ok").otherwise("refused")


def assemble_search_pages(pages: DataFrame) -> DataFrame:
    """Return one row per search with its run, route, ``api_scrape_time``, ``outcome`` and counts."""
    return summarise_searches(
        decode_pages(pages).select(*PAGE_METADATA_COLUMNS).distinct()
    )


def summarise_searches(page_metadata: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate deduplicated :data:`PAGE_METADATA_COLUMNS` rows into one row per search.

    If a search is not ``ok``, even its valid pages are discarded: ``trip_count`` and any aggregates passed in
    ``extra_aggs`` are null.
    """
    is_ok = F.bool_and("has_trips")
    searches = keep_last(
        page_metadata,
        ["search_id"],
        ["page_no"],
        page_count=F.count("*"),
        outcome=search_outcome(F.bool_or("is_broken"), is_ok),
        **{
            name: F.when(is_ok, agg)
            for name, agg in {"trip_count": F.sum("trip_count"), **extra_aggs}.items()
        },
    )
    scrape_time = F.col("fetched_at").alias("api_scrape_time")
    return searches.select(
        "search_id",
        *RUN_KEY,
        *ROUTE_KEY,
        scrape_time,
        "outcome",
        "page_count",
        "trip_count",
        *extra_aggs,
    )


def filter_route_results(searches: DataFrame) -> DataFrame:
    """Filter out refused searches. Broken searches are retained with a null ``trip_count``."""
    return searches.filter(F.col("outcome") != "refused").drop("outcome", "page_count")


def nest_route_results(results: DataFrame) -> DataFrame:
    """Collect a ``results`` array per run and origin, sorted by destination and search ID."""
    group_keys = [*RUN_KEY, "dept_num"]
    result = F.struct(*(name for name in results.columns if name not in group_keys))
    return results.groupBy(*group_keys).agg(
        collect_sorted_list(result, "destination", "search_id").alias("results")
    )


def explode_route_results(nested_results: DataFrame) -> DataFrame:
    """Invert :func:`nest_route_results`. An origin without results produces one row with null result columns."""
    return nested_results.select("*", F.inline_outer("results")).drop("results")


def get_distinct_runs(df: DataFrame) -> DataFrame:
    """Return the distinct run keys from pages or snapshots."""
    return df.select(*RUN_KEY).distinct()


def attach_route_results(
    runs: DataFrame, cleaned_places: DataFrame, results: DataFrame
) -> DataFrame:
    """Return one row per run, origin and result. An origin with no results in a run gets one null-padded row.

    An outer join could not split a skewed origin's partition, so matched and unmatched origins are joined separately.
    """
    join_keys = [*RUN_KEY, "dept_num"]
    origins = with_origins(runs, cleaned_places)
    results = materialize(results)
    unmatched_origins = lookup_join(
        origins, results.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    return unmatched_origins.unionByName(
        lookup_join(results, origins, join_keys), allowMissingColumns=True
    )


def _with_search_counts(
    planned: DataFrame, searches: DataFrame, keys: list[str]
) -> DataFrame:
    """Add an ``is_done`` flag and a ``failed_searches`` count to each planned origin or route."""
    is_ok = F.col("outcome") == "ok"
    search_stats = searches.groupBy(*keys).agg(
        F.bool_or(is_ok).alias("is_done"), F.count_if(~is_ok).alias("failed_searches")
    )
    return planned.join(search_stats, keys, "left").fillna(
        {"is_done": False, "failed_searches": 0}
    )


def pending_origins(
    runs: DataFrame, cleaned_places: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return origins with no successful search in a run, along with that run's count of completed origins."""
    origins = _with_search_counts(
        with_origins(runs, cleaned_places), searches, [*RUN_KEY, "dept_num"]
    )
    done_count = F.count_if("is_done").over(Window.partitionBy(*RUN_KEY))
    return (
        origins.withColumn("origins_done", done_count)
        .filter(~F.col("is_done"))
        .drop("is_done")
    )


def lost_routes(
    runs: DataFrame, cleaned_places: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return planned routes with no successful search in a run; ``reason`` is ``unsearched`` or ``failed``."""
    routes = _with_search_counts(
        with_route_pairs(runs, cleaned_places), searches, [*RUN_KEY, *ROUTE_KEY]
    )
    reason = F.when(F.col("failed_searches") == 0, "unsearched").otherwise("failed")
    return routes.filter(~F.col("is_done")).drop("is_done").withColumn("reason", reason)


def summarise_request_usage(pages: DataFrame) -> DataFrame:
    """Count total ``requests``, requests wasted on failed searches and trips returned for each run."""
    wasted_requests = F.when(F.col("outcome") == "ok", 0).otherwise(F.col("page_count"))
    return (
        assemble_search_pages(pages)
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("searches"),
            F.sum("page_count").alias("requests"),
            F.sum(wasted_requests).alias("wasted_requests"),
            F.coalesce(F.sum("trip_count"), F.lit(0)).alias("trips"),
            F.max("api_scrape_time").alias("finished_at"),
        )
        .withColumn(
            "day_requests",
            F.sum("requests").over(
                Window.partitionBy("poll_date").orderBy("day_counter")
            ),
        )
    )


def summarise_completed_searches(decoded_pages: DataFrame) -> DataFrame:
    """Summarise the searches whose pages have all landed. Expects deduplicated, decoded pages.

    A search ends at the first page missing a trips array or a cursor. It is complete once that page and
    all preceding pages have landed.
    """
    numbered_pages = decoded_pages.filter(F.col("page_no") >= 1)
    terminal_pages = numbered_pages.filter(
        ~F.col("has_trips") | F.col("next_cursor").isNull()
    ).select(
        "search_id",
        F.col("page_no").alias("page_count"),
        search_outcome(F.col("is_broken"), F.col("has_trips")).alias("outcome"),
    )
    first_terminal_pages = keep_first(terminal_pages, ["search_id"], ["page_count"])
    return (
        lookup_join(numbered_pages, first_terminal_pages, ["search_id"])
        .filter(F.col("page_no") <= F.col("page_count"))
        .groupBy(*first_terminal_pages.columns)
        .agg(
            F.count("*").alias("landed"),
            F.when(F.col("outcome") == "ok", F.sum("trip_count")).alias("trip_count"),
        )
        .filter(F.col("landed") == F.col("page_count"))
        .drop("landed")
    )
