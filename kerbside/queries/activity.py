"""Queries on driver and vehicle activity and the spatial distribution of rides."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import fleets, grid, intervals, sequences, shifts
from kerbside.sources.tables import read_table


def driver_ride_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each driver's rides chronologically and add the wait time until the next ride."""
    return sequences.with_waits(read_table(spark, data_dir, "rides")).select(
        "hack_license",
        "seq",
        "medallion",
        "pickup_datetime",
        "dropoff_datetime",
        "dropoff_borough",
        "wait_seconds",
        "plausible",
    )


def wait_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate drivers' wait times between rides by dropoff borough."""
    return sequences.waits_by_borough(read_table(spark, data_dir, "rides"))


def empty_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate distance and time without a passenger by dropoff borough and next pickup borough."""
    return sequences.empty_moves(read_table(spark, data_dir, "rides"))


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each driver's rides into shifts using a four-hour inactivity gap, with revenue per shift."""
    return shifts.driver_shifts(read_table(spark, data_dir, "rides"))


def overlapping_vehicle_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid records where two rides of the same vehicle overlap in time."""
    return intervals.find_vehicle_overlaps(read_table(spark, data_dir, "rides"))


def vehicle_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invalid records where a vehicle's next pickup is too far from its dropoff to reach in time."""
    return sequences.vehicle_jumps(read_table(spark, data_dir, "rides"))


def peak_concurrent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent rides per borough and day."""
    return intervals.compute_daily_peak_concurrency(
        read_table(spark, data_dir, "rides")
    )


def fleet_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify fleets as connected components of vehicles linked by shared drivers."""
    return fleets.discover_fleets(read_table(spark, data_dir, "rides"))


def pickup_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pickups, dropoffs and revenue on a 0.001-degree grid."""
    return grid.build_heatmap(read_table(spark, data_dir, "rides"))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high pickup density into hotspots."""
    return grid.find_hotspots(read_table(spark, data_dir, "rides"))


def flow_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid cell's PageRank in the pickup-to-dropoff flow graph."""
    return grid.compute_flow_centrality(read_table(spark, data_dir, "rides"))
