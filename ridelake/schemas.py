"""Schemas for the landing tables and their JSON payloads."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(12, 2)
VARIANT = VariantType()


def record(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PERSON = record(id=STRING, display_name=STRING, gender=STRING, thumbnail=STRING)
RATING = record(
    sender_uuid=STRING,
    sender_display_name=STRING,
    sender_profil_picture=STRING,
    stars=INT,
)
RIDE = record(
    multimodal_id=record(id=STRING),
    comment=STRING,
    flags=ArrayType(STRING),
    driver=PERSON,
    passengers=ArrayType(PERSON),
    vehicle=record(make=STRING, model=STRING),
    seats=record(total=INT, free=INT),
)
WAYPOINT = record(
    date_time=STRING, place=record(city=STRING, latitude=DOUBLE, longitude=DOUBLE)
)
TRIP = record(
    link=STRING,
    waypoints=ArrayType(WAYPOINT),
    price=record(amount=MONEY, currency=STRING),
    distance_in_meters=INT,
)

PLACES = record(
    dept_num=STRING,
    dept_nom=STRING,
    nom=STRING,
    commune=STRING,
    lat_dd=DOUBLE,
    lon_dd=DOUBLE,
)
SEARCH_PAGES = record(
    search_id=LONG,
    page_no=INT,
    poll_date=DATE,
    day_counter=INT,
    dept_num=INT,
    destination=INT,
    attempt=INT,
    from_cursor=STRING,
    fetched_at=TIMESTAMP_NTZ,
    body=STRING,
)
TEXT_FILES = record(file_path=STRING, content=STRING)
LEGACY_TRIPS = record(
    seq=LONG,
    links=record(_front=STRING),
    departure_place=record(latitude=DOUBLE, longitude=DOUBLE),
    arrival_place=record(latitude=DOUBLE, longitude=DOUBLE),
    car=record(comfort_nb_star=INT, make=STRING),
    departure_date=STRING,
    distance=record(value=LONG),
    duration=record(value=LONG),
    price_with_commission=record(value=MONEY),
    seats=INT,
)
TRIP_SNAPSHOTS = record(
    seq=LONG,
    poll_date=DATE,
    day_counter=INT,
    dept_num=INT,
    commune=STRING,
    coord=STRING,
    destination=INT,
    api_scrape_time=TIMESTAMP_NTZ,
    link=STRING,
    trip_id=STRING,
    num_id=LONG,
    price_amount=MONEY,
    price_currency=STRING,
    distance_in_meters=INT,
    start_date_time=TIMESTAMP_NTZ,
    start_city=STRING,
    start_latitude=DOUBLE,
    start_longitude=DOUBLE,
    end_date_time=TIMESTAMP_NTZ,
    end_city=STRING,
    end_latitude=DOUBLE,
    end_longitude=DOUBLE,
)
DETAIL_RESPONSES = record(
    fetch_id=LONG,
    run_date=DATE,
    round_no=INT,
    trip_id=STRING,
    session_ok=BOOLEAN,
    landing_code=INT,
    ride_code=INT,
    raised=BOOLEAN,
    fetched_epoch=DOUBLE,
    ride=RIDE,
)
RATING_PAGES = record(
    fetch_id=LONG,
    page_no=INT,
    driver_id=STRING,
    status_code=INT,
    ratings=ArrayType(RATING),
    pager=record(pages=INT),
)
PARSED_TRIPS = record(
    seq=LONG,
    file_path=STRING,
    trip_id=STRING,
    comment=STRING,
    flags=ArrayType(STRING),
    passengers=ArrayType(PERSON),
    ratings=ArrayType(RATING),
    web_scrape_time=LONG,
    driver_id=STRING,
    driver_display_name=STRING,
    driver_gender=STRING,
    driver_thumbnail=STRING,
    vehicle_make=STRING,
    vehicle_model=STRING,
    seats_total=INT,
    seats_free=INT,
)
ASSET_RESPONSES = record(
    seq=LONG,
    person_id=STRING,
    thumbnail=STRING,
    fetched_at=TIMESTAMP_NTZ,
    status_code=INT,
    content=BINARY,
)
ASSET_FILES = record(file_name=STRING, modified_at=TIMESTAMP_NTZ, content=BINARY)
BLACKLIST = record(person_id=STRING)

# Completion marker that a collector writes after each run, with the run's distinct page count.
FINISH_MARKS = record(poll_date=DATE, day_counter=INT, page_count=LONG)

TABLES = {
    "places": PLACES,
    "search_pages": SEARCH_PAGES,
    "search_logs": TEXT_FILES,
    "legacy_trips": LEGACY_TRIPS,
    "trip_snapshots": TRIP_SNAPSHOTS,
    "detail_responses": DETAIL_RESPONSES,
    "rating_pages": RATING_PAGES,
    "detail_dumps": TEXT_FILES,
    "parsed_trips": PARSED_TRIPS,
    "asset_responses": ASSET_RESPONSES,
    "asset_files": ASSET_FILES,
    "blacklist": BLACKLIST,
}

# Types that differ only in width or time zone; the Parquet reader decides whether it can convert them.
_COMPATIBLE_TYPES = (IntegralType, DecimalType, (TimestampType, TimestampNTZType))


class SchemaError(ValueError):
    """Raised when data does not match the schema a job requires."""


def require_columns(df: DataFrame, columns: Iterable[str], dataset_name: str) -> None:
    """Raise :class:`SchemaError` if ``df`` lacks any of ``columns``. ``dataset_name`` prefixes the message."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SchemaError(f"{dataset_name}: missing {', '.join(missing)}")


def require_schema(df: DataFrame, expected: StructType, dataset_name: str) -> None:
    """Validate that all expected fields, including nested ones, exist with compatible types. Allow extra fields."""
    mismatches = list(_find_schema_mismatches(df.schema, expected, ()))
    if mismatches:
        raise SchemaError(f"{dataset_name}: {'; '.join(mismatches)}")


def widen_schema(expected: DataType, actual: DataType) -> DataType:
    """Return ``expected`` with any extra fields from ``actual`` appended at each nesting level."""
    if isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        return ArrayType(widen_schema(expected.elementType, actual.elementType))
    if not (isinstance(expected, StructType) and isinstance(actual, StructType)):
        return expected
    extra = {field.name: field for field in actual}
    widened = {
        field.name: widen_schema(field.dataType, extra.pop(field.name, field).dataType)
        for field in expected
    }
    return StructType([*record(**widened), *extra.values()])


def _find_schema_mismatches(
    actual: DataType, expected: DataType, path: tuple[str, ...]
) -> Iterator[str]:
    def both_are(type_class) -> bool:
        return isinstance(actual, type_class) and isinstance(expected, type_class)

    if both_are(StructType):
        for field in expected:
            if field.name in actual.names:
                yield from _find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, (*path, field.name)
                )
            else:
                yield f"missing {'.'.join((*path, field.name))}"
    elif both_are(ArrayType):
        yield from _find_schema_mismatches(
            actual.elementType, expected.elementType, path
        )
    elif actual != expected and not any(map(both_are, _COMPATIBLE_TYPES)):
        yield f"{'.'.join(path)} is {actual.simpleString()}, not {expected.simpleString()}"
