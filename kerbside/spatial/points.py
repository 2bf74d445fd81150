"""Spatial joins between points and indexed zones. Points are not shuffled as long as the index can be broadcast.

Geometry is planar. Points in a hole or on a zone's boundary are not inside the zone. Points are specified by
their longitude and latitude column names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.planar import Point, Segment, double
from kerbside.spatial.index import CELL_COLUMNS, ZoneIndex

CoordinateColumns = tuple[str, str]


def _with_zone_lookup(
    df: DataFrame,
    index: ZoneIndex,
    coord_cols: CoordinateColumns,
    how: str,
    output_col: str,
    value_expr: str,
) -> DataFrame:
    return (
        index.join_points(df, coord_cols, how)
        .withColumn(output_col, F.expr(value_expr))
        .drop(*CELL_COLUMNS, "zones")
    )


def with_first_zone(
    df: DataFrame,
    index: ZoneIndex,
    coord_cols: CoordinateColumns,
    output_col: str,
    otherwise: str | None = None,
) -> DataFrame:
    """Add the label of the first zone that contains the point, returning exactly one row per input row.

    Unmatched points get ``otherwise``, and points with a null coordinate get null.
    """
    has_coords = F.expr(" AND ".join(f"{column} IS NOT NULL" for column in coord_cols))
    label = F.when(
        has_coords,
        F.coalesce(
            F.expr(f"get({index.containing(coord_cols)}, 0).label"), F.lit(otherwise)
        ),
    )
    return (
        index.join_points(df, coord_cols, "left")
        .withColumn(output_col, label)
        .drop(*CELL_COLUMNS, "zones")
    )


def join_first_zone(
    df: DataFrame, index: ZoneIndex, coord_cols: CoordinateColumns, output_col: str
) -> DataFrame:
    """Add the label of the first zone that contains the point, dropping unmatched rows."""
    return _with_zone_lookup(
        df,
        index,
        coord_cols,
        "inner",
        output_col,
        f"explode(slice({index.containing(coord_cols)}.label, 1, 1))",
    )


def with_zone_ids(
    df: DataFrame, index: ZoneIndex, coord_cols: CoordinateColumns, output_col: str
) -> DataFrame:
    """Add an array column with the IDs of all zones that contain the point."""
    return _with_zone_lookup(
        df,
        index,
        coord_cols,
        "left",
        output_col,
        f"coalesce({index.containing(coord_cols)}.zone_id, array())",
    )


def _join_point_zone_pairs(
    df: DataFrame,
    index: ZoneIndex,
    coord_cols: CoordinateColumns,
    zones_expr: str,
    *extra_exprs: str,
) -> DataFrame:
    pairs_df = index.join_points(df, coord_cols).withColumn(
        "zone", F.expr(f"explode({zones_expr})")
    )
    return pairs_df.selectExpr("*", "zone.zone_id", "zone.label", *extra_exprs).drop(
        *CELL_COLUMNS, "zones", "zone"
    )


def join_within(
    df: DataFrame, index: ZoneIndex, coord_cols: CoordinateColumns
) -> DataFrame:
    """Join each point to every zone that contains it, adding ``zone_id`` and ``label``."""
    return _join_point_zone_pairs(df, index, coord_cols, index.containing(coord_cols))


def join_touching(
    df: DataFrame, index: ZoneIndex, coord_cols: CoordinateColumns
) -> DataFrame:
    """Join each point to every zone whose boundary it lies on, adding ``zone_id`` and ``label``."""
    return _join_point_zone_pairs(
        df, index, coord_cols, f"filter(zones, zone -> {index.on_boundary(coord_cols)})"
    )


def join_near(
    df: DataFrame, index: ZoneIndex, coord_cols: CoordinateColumns
) -> DataFrame:
    """Join each point to every zone within ``index.reach``, adding ``zone_id``, ``label`` and ``distance``.

    The distance is in degrees, and is 0 for points inside the zone or on its boundary.
    """
    boundary_distance = f"array_min(transform(zone.edges, e -> {Segment.of('e.').distance(Point(*coord_cols))}))"
    # Use explode(array(...)) instead of a plain projection so the filter does not recompute the distance.
    distance = f"explode(array(IF({index.encloses(coord_cols)}, 0D, {boundary_distance}))) AS distance"
    return (
        _join_point_zone_pairs(df, index, coord_cols, "zones", distance)
        .where(f"distance <= {double(index.reach + index.tolerance)}")
        .withColumn(
            "distance",
            F.expr(f"IF(distance <= {double(index.tolerance)}, 0D, distance)"),
        )
    )


def filter_disjoint(
    df: DataFrame, index: ZoneIndex, coord_cols: CoordinateColumns
) -> DataFrame:
    """Return rows with non-null coordinates that are neither inside nor on the boundary of any zone."""
    is_covered = f"exists(zones, zone -> {index.encloses(coord_cols)} OR {index.on_boundary(coord_cols)})"
    joined_df = index.join_points(
        df.dropna(subset=list(coord_cols)), coord_cols, "left"
    )
    return joined_df.where(f"{is_covered} IS NOT TRUE").drop(*CELL_COLUMNS, "zones")
