"""Assemble the paginated driver ratings fetched with each ride."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.lists import collect_sorted_list, length, or_empty
from ridelake.operators.attempts import MIN_HTTP_ERROR_CODE
from ridelake.operators.keyed import drop_exact_duplicates

RATING_SET_KEY = ("fetch_id", "driver_id")
RATING_PAGE_KEY = ("fetch_id", "page_no")


def is_valid_page() -> Column:
    """Check that a page has a non-error HTTP status and non-null ``ratings`` and ``pager``."""
    return (
        (F.col("status_code") < MIN_HTTP_ERROR_CODE)
        & F.col("ratings").isNotNull()
        & F.col("pager").isNotNull()
    )


def assemble_rating_sets(pages: DataFrame) -> DataFrame:
    """Aggregate the valid pages for each fetch and driver into ``rating``, an array sorted by page number.

    Failed pages are skipped, and sets without a valid first page are dropped. ``is_complete`` is true if a set
    has every page up to ``expected_pages``, the maximum page count in its pagination metadata.
    """
    valid_pages = pages.filter(is_valid_page()).select(
        *RATING_SET_KEY, "page_no", "ratings", "pager.pages"
    )
    rating_sets = valid_pages.groupBy(*RATING_SET_KEY).agg(
        collect_sorted_list("ratings", "page_no").alias("rating"),
        F.collect_set("page_no").alias("page_nos"),
        F.coalesce(F.max("pages"), F.lit(1)).alias("expected_pages"),
    )
    pages_in_range = F.filter(
        "page_nos", lambda page_no: page_no.between(1, F.col("expected_pages"))
    )
    return (
        rating_sets.filter(F.array_contains("page_nos", 1))
        .withColumn("is_complete", length(pages_in_range) >= F.col("expected_pages"))
        .drop("page_nos")
    )


def assemble_rating_pages(pages: DataFrame) -> DataFrame:
    """Like :func:`assemble_rating_sets`, but keep fetches whose first page failed as empty, incomplete sets."""
    failed_sets = (
        pages.groupBy(*RATING_SET_KEY)
        .agg(F.bool_or(is_valid_page() & (F.col("page_no") == 1)).alias("is_complete"))
        .filter(~F.col("is_complete"))
        .withColumns({"rating": F.array(), "expected_pages": F.lit(1)})
    )
    return assemble_rating_sets(pages).unionByName(failed_sets)


def attach_driver_ratings(attempts: DataFrame, pages: DataFrame) -> DataFrame:
    """Deduplicate attempts and add ``rating``, the pages each fetched for its ride's driver (empty if none)."""
    rating_sets = assemble_rating_sets(pages).select(*RATING_SET_KEY, "rating")
    # Deduplicating on the join keys leaves both sides co-partitioned for a sort-merge join, with no broadcast.
    deduplicated = drop_exact_duplicates(
        attempts.withColumn("driver_id", F.col("ride.driver.id")), RATING_SET_KEY
    )
    joined = deduplicated.join(rating_sets.hint("merge"), list(RATING_SET_KEY), "left")
    return joined.select(*attempts.columns, or_empty("rating").alias("rating"))


def flatten_rating_pages(rating_pages: Column | str) -> Column:
    """Flatten an array of pages into a single array of ratings, skipping null pages."""
    return or_empty(F.flatten(F.array_compact(rating_pages)))
