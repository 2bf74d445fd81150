"""Impact analysis of how an uploaded boundary file would reassign stored pickups between boroughs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.planar import polygon_area
from kerbside.schemas import PICKUP_COORDS
from kerbside.sources import geojson
from kerbside.spatial.totals import aggregate_by_first_zone
from kerbside.spatial.zones import BOROUGH_PRECEDENCE


def get_valid_zones(features: DataFrame) -> DataFrame:
    """Return the borough zones of each file, identified by ``file_id``, whose features all pass validation."""
    valid_features = features.join(
        geojson.find_boundary_errors(features).select("file_id").distinct(),
        "file_id",
        "anti",
    )
    return geojson.explode_shapes(valid_features).select(
        *("file_id", "feature_no", "member_no", "polygons"),
        F.expr("feature_no + shiftleft(bigint(member_no), 32) AS zone_id"),
        geojson.integer_property("boroughCode").alias("code"),
        geojson.text_property("borough").alias("borough"),
        F.expr(f"{polygon_area('polygons')} AS area"),
    )


def compute_upload_impact(features: DataFrame, rides: DataFrame) -> DataFrame:
    """Aggregate rides and revenue by valid file, stored ``pickup_borough`` and the ``new_borough`` the file assigns.

    Testing every covered pickup against every file would cost O(files * rides), and both grow. Instead, each file
    is treated as a layer of zones that accumulate pre-aggregated totals for whole runs of pickups.
    """
    zones = get_valid_zones(features)
    totals = aggregate_by_first_zone(
        rides,
        PICKUP_COORDS,
        "pickup_borough",
        "taxi_revenue",
        zones,
        "file_id",
        "borough",
        BOROUGH_PRECEDENCE,
    )
    return totals.toDF(
        "file_id", "pickup_borough", "new_borough", "rides", "sum_taxi_revenue"
    )
