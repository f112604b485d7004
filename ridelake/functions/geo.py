"""Column expressions for coordinates and distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def coord_key(latitude: Column | str, longitude: Column | str) -> Column:
    """``lat,lon`` rounded half-even to four decimals, as in ``45.0,-0.5792``; null if either is null."""

    def format_degrees(value: Column | str) -> Column:
        return F.call_function("format_number", F.bround(value, 4), F.lit("0.0###"))

    return F.concat(format_degrees(latitude), F.lit(","), format_degrees(longitude))


def unit_vector(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert coordinates to a 3D unit vector. Euclidean distance between vectors preserves great-circle ordering."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    return F.struct(
        (F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        F.sin(lat_rad).alias("z"),
    )


def great_circle_km(vector_a: Column, vector_b: Column) -> Column:
    """Return the great-circle distance in kilometres between two unit vectors."""
    dx, dy, dz = (vector_a[axis] - vector_b[axis] for axis in "xyz")
    half_chord = F.sqrt(dx * dx + dy * dy + dz * dz) / 2
    return (
        2 * EARTH_RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))
    )
