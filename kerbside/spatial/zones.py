"""Zone tables: one row per polygonal feature, with a unique ``zone_id`` and its ``polygons``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.cluster.ordering import with_global_row_number
from kerbside.functions.planar import (
    polygon_area,
    polygon_bounds,
    ring_edges,
    signed_ring_area,
)
from kerbside.sources import geojson
from kerbside.sources.tables import read_table

# Where borough features overlap, a point is assigned to the one that sorts first. Areas are rounded
# so that identical shapes tie regardless of how their rings are written.
BOROUGH_PRECEDENCE = ["code", "-round(area, 13)", "feature_no", "member_no"]


def require_not_null(value: Column, description: str) -> Column:
    """Return ``value``, failing the job with an error that identifies the feature if it is null."""
    return F.coalesce(
        value,
        F.raise_error(
            F.format_string(f"Boundary feature %s has no {description}", "feature_no")
        ),
    )


def to_zones(features: DataFrame) -> DataFrame:
    """Convert features with a unique ``feature_no`` to zones, failing on any that is not a well-formed polygon.

    The zone ID is the feature number. Additional members of a GeometryCollection become separate zones,
    with the member index in the upper 32 bits of the ID.
    """
    shapes = geojson.explode_shapes(features, keep_unusable=True)
    return shapes.withColumns(
        {
            "zone_id": F.expr("feature_no + shiftleft(bigint(member_no), 32)"),
            "polygons": require_not_null(
                F.col("polygons"), "Polygon or MultiPolygon with closed rings"
            ),
            "feature_id": F.expr("string(id)"),
            "name": geojson.text_property("name"),
        }
    )


def to_boroughs(features: DataFrame) -> DataFrame:
    """Convert features to zones with the required ``code`` and ``borough``, plus their ``area`` and bounding box."""
    return to_zones(features).withColumns(
        {
            "code": require_not_null(
                geojson.integer_property("boroughCode"), "integer property boroughCode"
            ),
            "borough": require_not_null(
                geojson.text_property("borough"), "text property borough"
            ),
            "area": F.expr(polygon_area("polygons")),
            **{
                name: F.expr(bound)
                for name, bound in polygon_bounds("polygons").items()
            },
        }
    )


def to_districts(features: DataFrame) -> DataFrame:
    """Convert features to zones with a ``kind`` column, such as quarter or airport."""
    return to_zones(features).withColumn("kind", geojson.text_property("kind"))


def parse_feature_table(table: DataFrame, id_column: str) -> DataFrame:
    """Parse a table with one GeoJSON ``feature`` per row, keyed by the unique numeric ``id_column``."""
    documents = table.select(F.col(id_column).alias("feature_no"), "feature")
    return geojson.explode_features(documents, "feature", position="in_row").drop(
        "in_row"
    )


def read_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_boroughs(
        parse_feature_table(read_table(spark, data_dir, "boroughs"), "feature_no")
    )


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_districts(
        parse_feature_table(read_table(spark, data_dir, "districts"), "district_id")
    )


def with_priority(boroughs: DataFrame) -> DataFrame:
    """Add a 1-based ``priority`` column that ranks the borough features by precedence."""
    ranked = with_global_row_number(
        boroughs, ["code"], [F.expr(term) for term in BOROUGH_PRECEDENCE], "priority"
    )
    return ranked.withColumn("priority", F.col("priority").cast("int"))


def extract_zone_edges(zones: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return ``zone_id, x1, y1, x2, y2`` for each edge, oriented so that the zone's interior lies on its left."""
    columns = ["zone_id", *passthrough_columns]
    return (
        zones.selectExpr(*columns, "explode_outer(polygons) AS rings")
        .selectExpr(*columns, "posexplode(rings) AS (ring_no, ring)")
        .selectExpr(
            *columns,
            f"IF(({signed_ring_area('ring')} > 0) = (ring_no = 0), ring, reverse(ring)) AS ring",
        )
        .selectExpr(*columns, f"inline({ring_edges('ring')})")
        .where("x1 <> x2 OR y1 <> y2")
    )
