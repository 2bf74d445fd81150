"""Fleet detection: groups of vehicles that are connected, directly or transitively, by shared drivers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import pin
from kerbside.cluster.skew import join_lookup
from kerbside.operators.graphs import connected_components


def discover_fleets(rides: DataFrame) -> DataFrame:
    """Return each vehicle's ``fleet`` (the fleet's lowest medallion) with its vehicle, driver and ride counts.

    A driver's vehicles are linked to that driver's lowest medallion, not pairwise, so the edge count stays linear.
    """
    driver_vehicles = pin(
        rides.groupBy("hack_license", "medallion").count(), "driven"
    ).frame
    min_medallions = pin(
        driver_vehicles.groupBy("hack_license").agg(F.min("medallion").alias("home")),
        "home-vehicles",
    )
    driver_vehicles = join_lookup(
        driver_vehicles,
        min_medallions.frame,
        ["hack_license"],
        min_medallions.size_bytes,
    )
    components = connected_components(
        driver_vehicles.selectExpr("medallion AS a", "home AS b")
    )
    # Attribute each driver to a single vehicle so that a fleet's distinct driver count is a simple sum.
    vehicles = pin(
        driver_vehicles.groupBy("medallion")
        .agg(
            F.sum("count").alias("rides"),
            F.count_if(F.col("medallion") == F.col("home")).alias("drivers"),
        )
        .join(components.withColumnRenamed("node", "medallion"), "medallion", "left")
        .withColumn("component", F.coalesce("component", "medallion")),
        "vehicles",
    )
    fleets = vehicles.frame.groupBy("component").agg(
        F.min("medallion").alias("fleet"),
        F.count("*").alias("fleet_vehicles"),
        F.sum("drivers").alias("fleet_drivers"),
        F.sum("rides").alias("fleet_rides"),
    )
    members = vehicles.frame.select("medallion", "component")
    return join_lookup(members, fleets, ["component"], 2 * vehicles.size_bytes).drop(
        "component"
    )
