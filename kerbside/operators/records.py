"""Build rides from raw trip and fare records: parse types, look up boroughs and join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from kerbside.cluster.copies import estimate_skewed_keys, salted_join
from kerbside.cluster.scratch import Checkpoint
from kerbside.functions.measures import haversine_km, miles_to_km, speed_kmh
from kerbside.functions.parsing import parse_column
from kerbside.schemas import (
    DROPOFF_COORDS,
    FARE_FIELDS,
    PICKUP_COORDS,
    RIDE_COLUMNS,
    RIDE_KEY,
    TRIP_FIELDS,
)
from kerbside.spatial.index import ZoneIndex
from kerbside.spatial.points import with_first_zone

NO_BOROUGH = "NA"

# The ride key with the timestamp first: Spark's sort resolves most comparisons on the key's eight-byte prefix.
TRIP_FARE_JOIN_KEY = ["pickup_datetime", "medallion", "hack_license"]

FARE_COLUMNS = [
    name for name in RIDE_COLUMNS if name in FARE_FIELDS or name == "taxi_revenue"
]
TRIP_COLUMNS = [
    name for name in RIDE_COLUMNS if name in RIDE_KEY or name not in FARE_COLUMNS
]


def parse_columns(
    field_types: dict[str, DataType], names: Sequence[str]
) -> list[Column]:
    """Return expressions that parse the named columns to their types, skipping names not in ``field_types``."""
    return [
        parse_column(name, field_types[name]).alias(name)
        for name in names
        if name in field_types
    ]


def parse_trips(raw_trips: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse trip fields and derive kilometres, speed and great-circle distance. The vendor comes from the fare."""
    distance_km = miles_to_km(F.col("trip_distance"))
    return raw_trips.select(
        *carry, *parse_columns(TRIP_FIELDS, TRIP_COLUMNS)
    ).withColumns(
        {
            "trip_distance_km": distance_km,
            "average_speed_kmh": speed_kmh(distance_km, F.col("trip_time_in_secs")),
            "great_circle_distance_km": haversine_km(PICKUP_COORDS, DROPOFF_COORDS),
        }
    )


def parse_fares(raw_fares: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Parse fare fields and derive ``taxi_revenue``: fare plus tip, excluding tolls, tax and surcharge."""
    parsed = raw_fares.select(*carry, *parse_columns(FARE_FIELDS, FARE_COLUMNS))
    return parsed.withColumn("taxi_revenue", F.col("tip_amount") + F.col("fare_amount"))


def with_boroughs(trips: DataFrame, boroughs: ZoneIndex) -> DataFrame:
    """Add the pickup and dropoff boroughs: ``NA`` if outside every borough, null if a coordinate is null."""
    trips = with_first_zone(
        trips, boroughs, PICKUP_COORDS, "pickup_borough", NO_BOROUGH
    )
    return with_first_zone(
        trips, boroughs, DROPOFF_COORDS, "dropoff_borough", NO_BOROUGH
    )


def join_trips_and_fares(
    trips: DataFrame, fares: DataFrame, skewed_keys: Checkpoint | None = None
) -> DataFrame:
    """Inner join trips and fares on the ride key. Null keys never match; duplicate keys fan out.

    A shared licence does not skew this join, as the key also includes vehicle and time. The fares'
    ``skewed_keys`` are salted across tasks, and adaptive query execution handles skew on the trip side.
    """
    return salted_join(trips, fares, TRIP_FARE_JOIN_KEY, skewed_keys).selectExpr(
        *RIDE_COLUMNS
    )


def find_skewed_ride_keys(raw_fares: DataFrame, is_sample: bool = False) -> Checkpoint:
    """Estimate which ride keys have enough fares to need salting in the trip-fare join."""
    return estimate_skewed_keys(parse_fares(raw_fares), TRIP_FARE_JOIN_KEY, is_sample)


def build_rides(
    raw_trips: DataFrame,
    raw_fares: DataFrame,
    boroughs: ZoneIndex,
    skewed_keys: Checkpoint | None = None,
) -> DataFrame:
    """Build uncleaned rides from raw trips and fares. ``skewed_keys``, if given, is from ``find_skewed_ride_keys``."""
    return join_trips_and_fares(
        with_boroughs(parse_trips(raw_trips), boroughs),
        parse_fares(raw_fares),
        skewed_keys,
    )


def extract_trip_endpoints(raw_trips: DataFrame) -> DataFrame:
    """Explode each raw trip into a pickup row and a dropoff row of ``longitude, latitude, is_pickup``."""
    endpoints = (
        F.struct(
            F.col(lon).alias("longitude"),
            F.col(lat).alias("latitude"),
            F.lit(is_pickup).alias("is_pickup"),
        )
        for (lon, lat), is_pickup in ((PICKUP_COORDS, True), (DROPOFF_COORDS, False))
    )
    return raw_trips.select(
        parse_columns(TRIP_FIELDS, PICKUP_COORDS + DROPOFF_COORDS)
    ).select(F.inline(F.array(*endpoints)))
