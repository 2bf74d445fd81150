"""Topological relations between zones, derived from the location of each zone's boundary relative to the other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.spatial.index import ZoneIndex
from kerbside.spatial.points import join_within
from kerbside.spatial.segments import trace_segments

# A zone's interior is to the left of its edges, so two interiors are on the same side of a shared edge only if
# both edges have the same direction.
_INTERIORS_INTERSECT_SQL = "bool_or(goes_inside OR runs_with)"
_LEFT_NOT_COVERED_SQL = (
    "bool_or(IF(is_left, goes_outside, goes_inside) OR runs_against)"
)
_RIGHT_NOT_COVERED_SQL = (
    "bool_or(IF(is_left, goes_inside, goes_outside) OR runs_against)"
)
_RELATION_SQL = f"""CASE
    WHEN NOT {_INTERIORS_INTERSECT_SQL} THEN 'touches'
    WHEN NOT {_LEFT_NOT_COVERED_SQL} AND NOT {_RIGHT_NOT_COVERED_SQL} THEN 'equals'
    WHEN NOT {_LEFT_NOT_COVERED_SQL} THEN 'within'
    WHEN NOT {_RIGHT_NOT_COVERED_SQL} THEN 'contains'
    ELSE 'overlaps' END"""


def _locate_boundaries(
    subject_index: ZoneIndex, other_index: ZoneIndex, zone_filter: str = "true"
) -> DataFrame:
    """Locate each ``subject`` zone's boundary relative to every ``other`` zone that the boundary intersects."""
    edges = subject_index.edges.withColumnRenamed("zone_id", "subject").distinct()
    flags = ["goes_inside", "goes_outside", "runs_with", "runs_against"]
    flag_aggs = [F.expr(f"bool_or({flag} IS TRUE) AS {flag}") for flag in flags]
    starts_inside = join_within(edges, other_index, ("x1", "y1")).selectExpr(
        "* EXCEPT (label)", "true AS goes_inside"
    )
    intersections = (
        trace_segments(edges, other_index, zone_filter)
        .unionByName(starts_inside, allowMissingColumns=True)
        .groupBy(*edges.columns, "zone_id")
        .agg(*flag_aggs)
        .groupBy("subject", F.expr("zone_id AS other"))
        .agg(F.expr("count(*) AS edges_involved"), *flag_aggs)
    )
    # An edge that neither starts inside the other zone nor intersects its boundary is entirely outside it.
    return (
        intersections.join(edges.groupBy("subject").count(), "subject")
        .withColumn("goes_outside", F.expr("goes_outside OR edges_involved < count"))
        .select("subject", "other", *flags)
    )


def _classify_relations(boundary_locations: DataFrame) -> DataFrame:
    pair_cols = F.expr("IF(is_left, subject, other) AS left_id"), F.expr(
        "IF(is_left, other, subject) AS right_id"
    )
    return boundary_locations.groupBy(*pair_cols).agg(
        F.expr(f"{_RELATION_SQL} AS relation")
    )


def relate(left: ZoneIndex, right: ZoneIndex) -> DataFrame:
    """Return ``left_id, right_id, relation`` for every pair of intersecting zones.

    ``relation`` describes the left zone relative to the right: ``touches``, ``equals``, ``within``, ``contains``
    or ``overlaps``.
    """
    left_in_right = _locate_boundaries(left, right).selectExpr("*", "true AS is_left")
    right_in_left = _locate_boundaries(right, left).selectExpr("*", "false AS is_left")
    return _classify_relations(left_in_right.unionByName(right_in_left))


def self_relate(index: ZoneIndex) -> DataFrame:
    """Compute ``relate`` as a self-join, returning each pair once with the lower ID on the left."""
    boundary_locations = _locate_boundaries(index, index, "zone.zone_id <> subject")
    return _classify_relations(
        boundary_locations.selectExpr("*", "subject < other AS is_left")
    )
