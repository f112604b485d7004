"""Transform ride detail fetch attempts, landed as rows or dump files, into the flattened ride table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from ridelake.functions.json_text import extract_single_value, read_json
from ridelake.functions.lists import length, or_empty
from ridelake.functions.times import whole_seconds
from ridelake.operators.attempts import (
    RUN_TRIP_KEY,
    classify_detail_status,
    is_settled,
    get_latest_settled_attempts,
)
from ridelake.operators.discovery import infer_json_schema
from ridelake.operators.keyed import lookup_join
from ridelake.operators.nested import (
    flatten_struct,
    select_by_prefix,
    get_struct_field,
    with_column_evaluated_once,
)
from ridelake.operators.ratings import attach_driver_ratings, flatten_rating_pages
from ridelake.schemas import VARIANT, LONG, RATING, RIDE, STRING, record

# Fields that must be non-null for a ride to be flattened.
REQUIRED_RIDE_FIELDS = ("driver", "multimodal_id", "vehicle", "seats")

# Prefixes of the columns retained in the ride table, in addition to the trip ID, comment and flags.
RIDE_PREFIXES = ("passengers", "driver_", "vehicle_", "seats_", "ratings", "web_scrape")

_NAMED_RIDE_FIELDS = ("multimodal_id_id", "comment", "flags")

# Schema of a dump record, with the ride and rating pages left as JSON strings.
_DUMP_RECORD_SCHEMA = record(
    ride=STRING, rating=ArrayType(STRING), status=VARIANT, web_scrape_time=LONG
)


def build_detail_attempts(
    responses: DataFrame, rating_pages: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each distinct attempt in dump format, with its status, full ride and ordered rating pages."""
    return attach_driver_ratings(
        with_status_and_scrape_time(responses, carry), rating_pages
    )


def with_status_and_scrape_time(
    responses: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Return the responses with ``status`` and ``web_scrape_time``, which is null unless the status is ``ok``."""
    return classify_detail_status(responses).select(
        "fetch_id",
        *RUN_TRIP_KEY,
        "round_no",
        "status",
        F.when(F.col("status") == "ok", whole_seconds("fetched_epoch")).alias(
            "web_scrape_time"
        ),
        "ride",
        *carry,
    )


def parse_dump_records(
    dumps: DataFrame,
    last_settled: bool = False,
    with_json: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Parse dump files, each a JSON array of ``{trip id: record}`` objects, into one row per record.

    Within a file, ``record_no`` is the 1-based element index and ``row_no`` is the 0-based row index. ``ride`` and
    the pages of ``rating`` remain JSON strings until parsed by :func:`parse_record_payloads`. A file that is not a
    complete JSON array produces a single row with ``record_no`` 0 and status ``unreadable``.

    ``last_settled`` keeps only the latest settled record for each trip in a file, without a shuffle. ``with_json``
    adds each record's raw JSON as ``record_json``.
    """
    files = with_column_evaluated_once(
        dumps, "records", _parse_file_records("content", _DUMP_RECORD_SCHEMA)
    )
    files = files.withColumn("is_unreadable", F.col("records").isNull())
    if with_json:
        files = with_column_evaluated_once(
            files, "raw", _parse_file_records("content", STRING)
        )

    def build_record_struct(entry: Column, row_no: Column) -> Column:
        status_json = F.to_json(entry["value"]["status"])
        return F.struct(
            entry["key"].alias("trip_key"),
            row_no.alias("row_no"),
            entry["record_no"].alias("record_no"),
            F.when(status_json == "true", "ok")
            .when(status_json == '"Deleted"', "deleted")
            .otherwise("retry")
            .alias("status"),
            *(
                entry["value"][name].alias(name)
                for name in ("web_scrape_time", "ride", "rating")
            ),
            *(
                [F.get("raw", row_no)["value"].alias("record_json")]
                if with_json
                else []
            ),
        )

    def is_latest_for_trip(entry: Column, index: Column) -> Column:
        return ~entry["trip_key"].eqNullSafe(F.get("by_trip", index + 1)["trip_key"])

    output_records = F.transform("records", build_record_struct)
    if last_settled:
        settled = F.filter(output_records, lambda entry: entry["status"] != "retry")
        files = with_column_evaluated_once(files, "by_trip", F.sort_array(settled))
        output_records = F.filter("by_trip", is_latest_for_trip)
    return (
        files.select(
            "file_path", *carry, "is_unreadable", F.inline_outer(output_records)
        )
        .filter(F.col("is_unreadable") | F.col("trip_key").isNotNull())
        .fillna({"record_no": 0, "status": "unreadable"})
        .drop("is_unreadable")
    )


def parse_dump_elements(
    elements: DataFrame, with_json: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`parse_dump_records` to dumps already split into elements, preserving their byte ranges."""
    json_array = F.concat(F.lit("["), "body", F.lit("]"))
    element_dumps = elements.withColumn("content", json_array).withColumnRenamed(
        "record_no", "element_no"
    )
    temp_cols = ["element_no", "keys_before", "verbatim"]
    # Spark's parser re-serialises values, so extract the original text in the common case of a single-record element.
    element_dumps = element_dumps.withColumn(
        "verbatim", F.when(F.col("key_count") == 1, extract_single_value("body"))
    )
    records = parse_dump_records(
        element_dumps,
        with_json=with_json,
        carry=[*temp_cols, "byte_offset", "byte_length", *carry],
    )
    if with_json:
        records = records.withColumn(
            "record_json", F.coalesce("verbatim", "record_json")
        )
    index_cols = {
        "record_no": F.col("element_no").cast("int"),
        "row_no": F.col("keys_before") + F.col("row_no"),
    }
    return records.withColumns(index_cols).drop(*temp_cols)


def _parse_file_records(content_col: str, record_schema: DataType) -> Column:
    """Parse a file into an array of (``key``, ``value``, ``record_no``) structs, or null if it is unreadable."""

    def to_numbered_entries(element: Column, index: Column) -> Column:
        return F.transform(
            or_empty(F.map_entries(element)),
            lambda entry: entry.withField("record_no", index + 1),
        )

    return F.flatten(
        F.transform(
            read_json(content_col, ArrayType(MapType(STRING, record_schema))),
            to_numbered_entries,
        )
    )


def parse_record_payloads(
    records: DataFrame, ride_schema: DataType = RIDE
) -> DataFrame:
    """Parse the ``ride`` and ``rating`` JSON from :func:`parse_dump_records`. Invalid rating pages become null."""
    pages = F.transform(
        "rating",
        lambda page: read_json(F.when(page.startswith("["), page), ArrayType(RATING)),
    )
    return with_column_evaluated_once(
        records, "ride", read_json("ride", ride_schema)
    ).withColumn("rating", pages)


def unnest_keyed_records(dumps: DataFrame, ride_schema: DataType = RIDE) -> DataFrame:
    """Return all rows from :func:`parse_dump_records` with their payloads parsed."""
    return parse_record_payloads(parse_dump_records(dumps), ride_schema)


def union_rides(
    dumps: DataFrame, declared_schema: StructType | None = None
) -> DataFrame:
    """Combine all fetched rides into one wide table with a column for every declared or inferred field."""
    ok_records = parse_dump_records(dumps).filter(F.col("status") == "ok")
    parsed_records = parse_record_payloads(
        ok_records, infer_json_schema(ok_records, "ride", declared_schema)
    )
    return flatten_struct(
        parsed_records.select("file_path", "record_no", "trip_key", "ride"), "ride"
    )


def get_missing_fields(
    attempts: DataFrame, required_fields: Sequence[str] = REQUIRED_RIDE_FIELDS
) -> Column:
    """Return the names of the required fields missing from ``ride``, in the order given."""
    ride_schema = attempts.schema["ride"].dataType
    missing = (
        F.when(get_struct_field(F.col("ride"), ride_schema, field).isNull(), field)
        for field in required_fields
    )
    return F.array_compact(F.array(*missing).cast("array<string>"))


def filter_complete_rides(
    settled: DataFrame, required_fields: Sequence[str] = REQUIRED_RIDE_FIELDS
) -> tuple[DataFrame, DataFrame]:
    """Split settled attempts into complete rides, which can be flattened, and rejected rows.

    Rejected rows include a ``reason`` (``deleted`` or ``incomplete``) and their ``missing_fields``.
    """
    missing = get_missing_fields(settled, required_fields)
    reason = F.when(F.col("status") == "deleted", "deleted").otherwise("incomplete")
    rejected = settled.filter(length(missing) > 0).withColumns(
        {"reason": reason, "missing_fields": F.array_join(missing, ",")}
    )
    return settled.filter(length(missing) == 0), rejected


def flatten_ride(attempts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build the ride table: ``keys`` followed by the flattened ride fields, with passengers and ratings as arrays."""

    def is_output_column(name: str) -> bool:
        return name in _NAMED_RIDE_FIELDS or name.startswith(RIDE_PREFIXES)

    ratings = (
        [flatten_rating_pages("rating").alias("ratings")]
        if "rating" in attempts.columns
        else []
    )
    return select_by_prefix(
        flatten_struct(
            attempts.select(*keys, "ride", *ratings, "web_scrape_time"),
            "ride",
            wanted=is_output_column,
        ),
        keep=[*keys, *_NAMED_RIDE_FIELDS],
        prefixes=RIDE_PREFIXES,
        rename={"multimodal_id_id": "trip_id"},
    )


def parse_details(attempts: DataFrame) -> DataFrame:
    """Build the ride table from the latest settled attempt per ``run_date`` and trip; ``seq`` is its fetch ID."""
    return parse_final_attempts(get_latest_settled_attempts(attempts))


def parse_final_attempts(attempts: DataFrame) -> DataFrame:
    """Like :func:`parse_details`, for input already deduplicated to each trip's latest settled attempt."""
    complete_rides, _ = filter_complete_rides(attempts.filter(F.col("status") == "ok"))
    return flatten_ride(
        complete_rides.withColumnRenamed("fetch_id", "seq"), ["run_date", "seq"]
    )


def with_attempt_counts(worklist: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each worklist trip's ``attempts`` count and the ``fetch_id`` of its latest settled attempt."""
    latest_settled_id = F.max(F.when(is_settled(), F.col("fetch_id")))
    attempt_stats = (
        classify_detail_status(responses)
        .groupBy(F.col("run_date").alias("poll_date"), "trip_id")
        .agg(
            F.count_distinct("fetch_id").alias("attempts"),
            latest_settled_id.alias("fetch_id"),
        )
    )
    return lookup_join(
        worklist, attempt_stats, ["poll_date", "trip_id"], "left"
    ).fillna({"attempts": 0})


def filter_worklist_responses(
    responses: DataFrame, worklist_with_counts: DataFrame
) -> DataFrame:
    """Filter responses to trips on that day's worklist and flag the latest settled attempt with ``is_final``."""
    final_ids = worklist_with_counts.select(
        F.col("poll_date").alias("run_date"),
        "trip_id",
        F.col("fetch_id").alias("final"),
    )
    matched_responses = lookup_join(responses, final_ids, RUN_TRIP_KEY)
    return matched_responses.withColumn(
        "is_final", F.col("fetch_id").eqNullSafe(F.col("final"))
    ).drop("final")


def unsettled_outcome() -> Column:
    """Return the outcome for a trip with no settled attempt: ``unfetched`` or ``pending``."""
    return F.when(F.col("attempts") == 0, "unfetched").otherwise("pending")


def get_settled_outcomes(settled: DataFrame, *keys: Column | str) -> DataFrame:
    """Return ``keys`` and ``outcome`` for settled attempts, plus the driver ID and rating count for parsed rides."""
    is_incomplete = length(get_missing_fields(settled)) > 0
    outcome = (
        F.when(F.col("status") == "deleted", "deleted")
        .when(is_incomplete, "incomplete")
        .otherwise("parsed")
    )
    is_parsed = F.col("outcome") == "parsed"
    return settled.withColumn("outcome", outcome).select(
        *keys,
        "outcome",
        F.when(is_parsed, F.col("ride.driver.id")).alias("driver_id"),
        F.when(is_parsed, length(flatten_rating_pages("rating")))
        .cast("long")
        .alias("rating_count"),
    )


def build_worklist_outcomes(
    worklist_with_counts: DataFrame, final_attempts: DataFrame
) -> DataFrame:
    """Determine the fetch outcome of each worklist trip.

    ``outcome`` is ``unfetched`` if there are no attempts and ``pending`` if all attempts failed. Otherwise it is
    ``deleted``, ``incomplete`` or ``parsed``, based on the latest settled attempt.
    """
    settled_outcomes = get_settled_outcomes(
        final_attempts, F.col("run_date").alias("poll_date"), "trip_id"
    )
    outcomes = lookup_join(
        worklist_with_counts, settled_outcomes, ["poll_date", "trip_id"], "left"
    )
    return outcomes.withColumn("outcome", F.coalesce("outcome", unsettled_outcome()))
