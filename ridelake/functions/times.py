"""Column expressions for timestamps and epochs, independent of the system clock and session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LISTING_ZONE = "Europe/Paris"
SECONDS_PER_DAY = 86_400


def parse_trip_time(text: Column) -> Column:
    """Parse an ISO string as ``timestamp_ntz``; null if it is invalid."""
    return text.try_cast("timestamp_ntz")


def whole_seconds(epoch: Column | str) -> Column:
    """Round an epoch timestamp half-even to whole seconds."""
    return F.rint(epoch).try_cast("long")


def day_start(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC, since watermarks require a timestamp."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def local_time(epoch: Column | str, zone: str = LISTING_ZONE) -> Column:
    """Convert an epoch timestamp to local time in ``zone``, rounded down to whole seconds."""
    utc = F.timestamp_add(
        "SECOND", F.floor(epoch), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def fetch_times(epoch: Column | str, zone: str = LISTING_ZONE) -> Column:
    """Build a struct of the fetch timestamps ``web_scrape_time`` and ``local_time``."""
    return F.struct(
        whole_seconds(epoch).alias("web_scrape_time"),
        local_time(epoch, zone).alias("local_time"),
    )


def hour_label(day: Column | str, hour: Column) -> Column:
    """Format the ``YYYYMMDD_HH`` label used to name hourly outputs."""
    return F.concat(
        F.date_format(day, "yyyyMMdd_"), F.lpad(hour.cast("string"), 2, "0")
    )


def run_stamps(clock_time: Column | str) -> Column:
    """Build a struct of output labels for a run at ``clock_time``: ``local_date, next_date, run_hour``."""
    run_date = F.to_date(clock_time)
    return F.struct(
        run_date.alias("local_date"),
        F.date_add(run_date, 1).alias("next_date"),
        hour_label(run_date, F.hour(clock_time)).alias("run_hour"),
    )


def hours_between(earlier: Column, later: Column) -> Column:
    """Return ``later - earlier`` in hours, rounded down, so a difference of -10 minutes gives -1."""
    interval = later - earlier
    truncated_hours = interval.cast("interval hour")
    return truncated_hours.cast("long") - (interval < truncated_hours).cast("long")
