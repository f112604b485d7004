"""Column expressions for extracting metadata from file paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
UNDATED = "undated"
ASSET_EXTENSION = ".jpeg"


def base_name(path: Column | str) -> Column:
    """Return the part of a path after its last slash."""
    return F.substring_index(path, "/", -1)


def file_date(path: Column | str) -> Column:
    """Extract the first ``YYYY-MM-DD`` match anywhere in a path; null if there is none."""
    return F.regexp_substr(path, F.lit(DATE_PATTERN))


def file_day(path: Column | str) -> Column:
    """Return a file's output partition value: the date string in its path, or ``undated``."""
    return F.coalesce(file_date(path), F.lit(UNDATED))


def file_sort_keys(path: str) -> list[Column]:
    """Return sort keys that put files in write order: by day, then by the numeric ``_<n>`` suffix."""
    suffix = F.regexp_extract(path, r"_0*([0-9]*)(?:\.[^/.]*)?\z", 1)
    return [file_day(path), F.length(suffix), suffix, F.col(path)]


def dates_in_name(path: Column | str) -> Column:
    """Extract all ``YYYY-MM-DD`` matches from the base name, including overlapping ones."""
    return F.regexp_extract_all(base_name(path), F.lit(f"(?=({DATE_PATTERN}))"), 1)


def asset_name(person_id: Column | str) -> Column:
    """Build the file name for a person's picture."""
    return F.concat(person_id, F.lit(ASSET_EXTENSION))


def asset_owner(file_name: Column | str) -> Column:
    """Extract the person ID, inverting :func:`asset_name`. Strips the extension by length without validating it."""
    return F.left(file_name, F.length(file_name) - len(ASSET_EXTENSION))
