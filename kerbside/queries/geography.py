"""Queries on boundary files and zones, including spatial joins with trips and rides."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.cluster.concurrency import run_concurrently
from kerbside.cluster.storage import join_path
from kerbside.operators import boundary_trials, districts, records
from kerbside.schemas import DROPOFF_COORDS, PICKUP_COORDS, RIDE_KEY
from kerbside.sources import geojson
from kerbside.sources.geojson_export import (
    write_feature_collection,
    write_feature_lines,
    write_geometry_collection,
)
from kerbside.sources.tables import Store, read_table
from kerbside.spatial import points, relations
from kerbside.spatial.index import ZoneIndex
from kerbside.spatial.zones import (
    to_districts,
    read_boroughs,
    read_districts,
    with_priority,
)

_POINT = ("longitude", "latitude")

# Maps each GeoJSON format to its (writer, reader) pair.
_EXPORT_FORMS = {
    "features": (write_feature_lines, geojson.read_feature_lines),
    "feature_collection": (write_feature_collection, geojson.read_collection_lines),
    "geometry_collection": (write_geometry_collection, geojson.read_collection_lines),
}


def _build_borough_index(
    spark: SparkSession, data_dir: str, reach: float = 0.0
) -> ZoneIndex:
    return ZoneIndex.of_boroughs(
        read_boroughs(spark, data_dir), read_table(spark, data_dir, "trip_data"), reach
    )


def _read_raw_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        records.parse_trips(read_table(spark, data_dir, "trip_data"))
        .select(*PICKUP_COORDS)
        .toDF(*_POINT)
    )


def _read_uploaded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return geojson.explode_features(
        read_table(spark, data_dir, "geo_files").drop("file_name"), "content"
    )


def _count_endpoints(endpoints: DataFrame) -> DataFrame:
    is_pickup = F.col("is_pickup")
    by_location = endpoints.groupBy(*endpoints.drop(is_pickup).columns)
    return by_location.agg(
        F.count_if(is_pickup).alias("pickups"), F.count_if(~is_pickup).alias("dropoffs")
    )


def geojson_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded boundary files into a table of polygons with their IDs and properties."""
    return geojson.explode_shapes(_read_uploaded_features(spark, data_dir)).select(
        "file_id",
        "feature_no",
        "member_no",
        F.col("id").cast("string").alias("feature_id"),
        geojson.integer_property("boroughCode").alias("code"),
        geojson.text_property("borough").alias("borough"),
        geojson.text_property("name").alias("name"),
        "polygons",
    )


def geojson_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploaded files and features that would fail ingestion, with the failure reason."""
    return geojson.find_boundary_errors(_read_uploaded_features(spark, data_dir))


def boundary_upload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid boundary upload, count the stored pickups that would keep their borough or be reassigned."""
    return boundary_trials.compute_upload_impact(
        _read_uploaded_features(spark, data_dir), read_table(spark, data_dir, "rides")
    )


def geojson_export(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Export the districts in all three GeoJSON formats and read them back."""
    zones = read_districts(spark, data_dir)
    store = Store.at(spark, root)

    def round_trip(fmt: str) -> DataFrame:
        write, read = _EXPORT_FORMS[fmt]
        path = join_path(store.root, f"districts_{fmt}.geojson")
        write(zones, "zone_id", path)
        return read(spark, path).select(
            F.lit(fmt).alias("form"), "feature_no", "id", "properties", "geometry"
        )

    exported_dfs = run_concurrently(
        spark, (partial(round_trip, fmt) for fmt in _EXPORT_FORMS)
    )
    # Each format has either many features or, for a GeometryCollection, one feature with many members.
    return to_districts(reduce(DataFrame.unionByName, exported_dfs)).selectExpr(
        "form",
        "int(feature_no + member_no) AS position",
        "feature_id",
        "kind",
        "name",
        "polygons",
    )


def borough_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area, bounding box and match priority of each borough feature."""
    return with_priority(read_boroughs(spark, data_dir)).select(
        "feature_no",
        "feature_id",
        "code",
        "borough",
        "name",
        "area",
        "xmin",
        "ymin",
        "xmax",
        "ymax",
        "priority",
    )


def district_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of overlapping districts where neither contains the other."""
    relations_df = relations.self_relate(
        ZoneIndex.build(read_districts(spark, data_dir))
    )
    return relations_df.where("relation = 'overlaps'").selectExpr(
        "left_id AS district_a", "right_id AS district_b"
    )


def district_borough_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify district and borough feature pairs as within, contains, equals, overlaps or touches."""
    zone_dfs = read_districts(spark, data_dir), read_boroughs(spark, data_dir)
    indexes = run_concurrently(
        spark, (partial(ZoneIndex.build, zones) for zones in zone_dfs)
    )
    return relations.relate(*indexes).toDF("district_id", "feature_no", "relation")


def trip_borough_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the pickup and dropoff borough of each raw trip."""
    trips = records.parse_trips(read_table(spark, data_dir, "trip_data")).select(
        *RIDE_KEY, *PICKUP_COORDS, *DROPOFF_COORDS
    )
    return records.with_boroughs(trips, _build_borough_index(spark, data_dir))


def points_outside_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip endpoints disjoint from all boroughs, such as failed GPS fixes and out-of-town trips."""
    endpoints = records.extract_trip_endpoints(read_table(spark, data_dir, "trip_data"))
    return _count_endpoints(
        points.filter_disjoint(endpoints, _build_borough_index(spark, data_dir), _POINT)
    )


def points_on_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trip endpoints exactly on a borough boundary. The lookup does not assign these to that borough."""
    endpoints = records.extract_trip_endpoints(read_table(spark, data_dir, "trip_data"))
    boundary_points = points.join_touching(
        endpoints, _build_borough_index(spark, data_dir), _POINT
    )
    return _count_endpoints(
        boundary_points.withColumnsRenamed(
            {"zone_id": "feature_no", "label": "borough"}
        )
    )


def pickups_near_boroughs(
    spark: SparkSession, data_dir: str, radius_deg: float = 0.005
) -> DataFrame:
    """Return the borough features within ``radius_deg`` of each pickup point, with their distances."""
    return (
        points.join_near(
            _read_raw_pickups(spark, data_dir),
            _build_borough_index(spark, data_dir, reach=radius_deg),
            _POINT,
        )
        .groupBy(
            *_POINT,
            F.col("zone_id").alias("feature_no"),
            F.col("label").alias("borough"),
            "distance",
        )
        .agg(F.count("*").alias("pickups"))
    )


def offshore_pickups(
    spark: SparkSession, data_dir: str, radius_deg: float = 0.005
) -> DataFrame:
    """Find the nearest borough within ``radius_deg`` of each unmatched pickup point, to identify recoverable rides."""
    index = _build_borough_index(spark, data_dir, reach=radius_deg)
    unmatched_df = points.with_zone_ids(
        _read_raw_pickups(spark, data_dir), index, _POINT, "inside"
    ).where("size(inside) = 0")
    pickup_counts = unmatched_df.groupBy(*_POINT).agg(F.count("*").alias("pickups"))
    nearest = F.expr(
        "min(struct(round(distance, 12), zone_id AS feature_no, label AS borough, distance)) AS nearest"
    )
    nearest_df = (
        points.join_near(pickup_counts, index, _POINT)
        .groupBy(*pickup_counts.columns)
        .agg(nearest)
    )
    return nearest_df.select(
        *_POINT, "nearest.feature_no", "nearest.borough", "nearest.distance", "pickups"
    )


def pickups_within_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ride to all districts that contain its pickup point."""
    rides = read_table(spark, data_dir, "rides")
    matches = points.join_within(
        rides,
        ZoneIndex.build(read_districts(spark, data_dir), rides, "kind"),
        PICKUP_COORDS,
    )
    return matches.selectExpr(*RIDE_KEY, "zone_id AS district_id", "label AS kind")


def rides_crossing_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides whose straight-line path crosses each district's boundary, and those that only pass through."""
    return districts.crossing_counts(
        read_table(spark, data_dir, "rides"), read_districts(spark, data_dir)
    )


def ride_district_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ride to all districts whose boundary its straight-line path crosses."""
    return districts.crossing_pairs(
        read_table(spark, data_dir, "rides"), read_districts(spark, data_dir)
    )


def weekly_speed_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average speed by pickup district, day of week and hour."""
    rides = read_table(spark, data_dir, "rides")
    return districts.weekly_speeds(
        rides, ZoneIndex.build(read_districts(spark, data_dir), rides)
    )


def district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the origin-destination matrix between city quarters."""
    rides = read_table(spark, data_dir, "rides")
    quarter_index = districts.index_quarters(read_districts(spark, data_dir), rides)
    return districts.origin_destination_flows(rides, quarter_index)


def best_districts_to_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five city quarters with the shortest average wait between rides for each period of the day."""
    rides = read_table(spark, data_dir, "rides")
    quarter_index = districts.index_quarters(read_districts(spark, data_dir), rides)
    return districts.rank_quarters_by_wait_time(rides, quarter_index)
