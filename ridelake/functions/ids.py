"""Column expressions for parsing trip identifiers.

A ``trip_id`` usually has the format ``<digits>-<from>-<to>``. The same trip is listed under several IDs that
share the numeric part, so that number (``num_id``) is the trip's key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_PARAMETER = "id="


def trip_id_from_link(link: Column | str) -> Column:
    """Extract everything after the first ``id=``, including later URL parameters; null if ``id=`` is absent."""
    position = F.instr(link, ID_PARAMETER)
    return F.when(position > 0, F.substr(link, position + len(ID_PARAMETER)))


def num_id_first_digits(trip_id: Column | str) -> Column:
    """Extract the first digit sequence, used as the snapshot key; null if it is absent or overflows 64 bits."""
    return F.regexp_substr(trip_id, F.lit("[0-9]+")).try_cast("long")


def num_id_before_dash(trip_id: Column | str) -> Column:
    """Extract the digits just before the first dash (77 for ``v2x77-a``), used as the key in the people tables."""
    digits = F.regexp_extract(trip_id, r"\A(?:[^-]*[^-0-9])?([0-9]+)-", 1)
    return F.nullif(digits, F.lit("")).try_cast("long")
