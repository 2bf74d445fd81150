"""Measures derived from a ride's meter readings and coordinates."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors used by the ride table. Changing them makes new rides inconsistent with existing data.
KM_PER_MILE = 1.60934
EARTH_RADIUS_KM = 6378.137


def miles_to_km(miles: Column) -> Column:
    return miles * KM_PER_MILE


def speed_kmh(km: Column, seconds: Column) -> Column:
    """Compute average speed. A zero duration gives infinity with the distance's sign, or NaN for zero distance."""
    return F.when(seconds == 0, km * math.inf).otherwise(km / seconds * 3600)


def haversine_km(start: tuple[str, str], end: tuple[str, str]) -> Column:
    """Compute the haversine distance between two points, each given as (longitude, latitude) column names."""
    lon1, lat1, lon2, lat2 = (f"radians({degrees})" for degrees in (*start, *end))
    haversine = f"pow(sin(({lat2} - {lat1}) / 2), 2) + cos({lat1}) * cos({lat2}) * pow(sin(({lon2} - {lon1}) / 2), 2)"
    # Rounding can push the haversine just outside [0, 1] for antipodal or out-of-range coordinates.
    return F.expr(
        f"2 * {EARTH_RADIUS_KM} * atan2(sqrt(abs({haversine})), sqrt(abs(1 - ({haversine}))))"
    )


def bin_index(column: str, width: float) -> Column:
    """Return the index, not the lower bound, of a fixed-width bin. Boundary values fall in the higher bin."""
    return F.floor(F.col(column) / width)


def grid_index(column: str, cells_per_degree: float) -> Column:
    """Return the column or row index of the square grid cell containing a longitude or latitude."""
    return F.floor(F.col(column) * float(cells_per_degree))


def key_label(*keys: str) -> Column:
    """Format a report key as a string, such as ``Bronx => Queens`` for a composite key."""
    return F.concat_ws(" => ", *(F.col(key).cast("string") for key in keys))


def uniform_hash(columns: list[str], seed: str) -> Column:
    """Hash the column values and seed to a uniform pseudorandom number in [0, 1).

    Unlike ``rand``, the result is deterministic across partitionings and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)
