"""Ride analyses by district. Districts may overlap, but those of kind ``quarter`` tile the city."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.planar import SEGMENT_COLUMNS
from kerbside.operators.rankings import top_n
from kerbside.operators.sequences import share_of, with_waits
from kerbside.operators.statistics import grouping
from kerbside.schemas import DROPOFF_COORDS, PICKUP_COORDS, RIDE_KEY
from kerbside.spatial.index import ZoneIndex
from kerbside.spatial.points import join_first_zone, join_within
from kerbside.spatial.segments import count_crossings, join_crossing


def index_quarters(districts: DataFrame, rides: DataFrame) -> ZoneIndex:
    return ZoneIndex.build(districts.where(F.col("kind") == "quarter"), rides)


def origin_destination_flows(rides: DataFrame, quarters: ZoneIndex) -> DataFrame:
    """Build the origin-destination matrix between quarters, excluding rides that start or end outside them."""
    zoned_rides = join_first_zone(rides, quarters, PICKUP_COORDS, "pickup_district")
    zoned_rides = join_first_zone(
        zoned_rides, quarters, DROPOFF_COORDS, "dropoff_district"
    )
    return (
        zoned_rides.groupBy("pickup_district", "dropoff_district")
        .agg(
            F.count("*").alias("rides"),
            F.avg("trip_time_in_secs").alias("avg_trip_time_in_secs"),
            F.sum("taxi_revenue").alias("sum_taxi_revenue"),
        )
        .withColumn("origin_share", share_of("rides", within="pickup_district"))
    )


def weekly_speeds(rides: DataFrame, districts: ZoneIndex) -> DataFrame:
    """Compute mean speed by pickup district, weekday and hour, and its ratio to the district's overall mean."""
    district_window = Window.partitionBy("district_id")
    mean_speed = F.col("speeds") / F.col("rides")
    district_mean = F.sum("speeds").over(district_window) / F.sum("rides").over(
        district_window
    )
    return (
        join_within(rides, districts, PICKUP_COORDS)
        .groupBy(
            F.col("zone_id").alias("district_id"),
            grouping("day_week"),
            grouping("hour"),
        )
        .agg(F.count("*").alias("rides"), F.sum("average_speed_kmh").alias("speeds"))
        .withColumns(
            {
                "avg_speed_kmh": mean_speed,
                "relative_speed": F.try_divide(mean_speed, district_mean),
            }
        )
        .drop("speeds")
    )


def rank_quarters_by_wait_time(
    rides: DataFrame,
    quarters: ZoneIndex,
    limit: int = 5,
    min_waits: int = 10,
    period_hours: int = 6,
) -> DataFrame:
    """Return the quarters with the shortest mean wait from dropoff to next pickup, for each period of the day."""
    waits = with_waits(rides, *DROPOFF_COORDS).where("plausible")
    day_period = (
        F.floor(F.hour("dropoff_datetime") / period_hours)
        .cast("int")
        .alias("day_period")
    )
    mean_waits = (
        join_first_zone(waits, quarters, DROPOFF_COORDS, "district_id")
        .groupBy(day_period, "district_id")
        .agg(F.count("*").alias("waits"), F.avg("wait_seconds").alias("average_wait"))
        .where(F.col("waits") >= min_waits)
    )
    return top_n(
        mean_waits,
        [F.col("average_wait"), F.col("district_id")],
        limit,
        per=["day_period"],
    )


def crossing_counts(rides: DataFrame, districts: DataFrame) -> DataFrame:
    """Per district, count the rides whose straight-line path crosses its boundary, and those with neither end inside."""
    segments = rides.select(*PICKUP_COORDS, *DROPOFF_COORDS).toDF(*SEGMENT_COLUMNS)
    # A segment is checked against every cell it traverses, so the coarsest index performs best.
    counts = count_crossings(segments, ZoneIndex.build(districts))
    district_counts = (
        districts.select("zone_id").join(counts, "zone_id", "left").fillna(0)
    )
    return district_counts.toDF("district_id", "crossing_rides", "through_rides")


def crossing_pairs(rides: DataFrame, districts: DataFrame) -> DataFrame:
    """Pair each ride key with every district whose boundary its straight-line path crosses, flagging endpoints inside."""
    segments = rides.select(*RIDE_KEY, *PICKUP_COORDS, *DROPOFF_COORDS).toDF(
        *RIDE_KEY, *SEGMENT_COLUMNS
    )
    pairs = join_crossing(segments, ZoneIndex.build(districts))
    return pairs.toDF(*RIDE_KEY, "district_id", "pickup_inside", "dropoff_inside")
