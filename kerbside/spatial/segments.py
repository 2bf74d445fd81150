"""Spatial joins between line segments (``x1, y1, x2, y2``) and indexed zones."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.copies import replicate_rows
from kerbside.cluster.scratch import pin
from kerbside.functions.planar import (
    SEGMENT_COLUMNS,
    Point,
    Segment,
    clamp_fraction,
    double,
)
from kerbside.spatial.index import ZoneIndex
from kerbside.spatial.points import with_zone_ids

# A crossing is unambiguous when every endpoint is at least this many tolerances from the other line.
_CLEARANCE = 1000

# Limits task memory: a task holds one entry per intersecting (segment, zone) pair.
SEGMENTS_PER_TASK = 40_000

_SEGMENT = Segment.of()
_EDGE = Segment.of("edge_")


def _straddles_sql(margin: float) -> str:
    """Build a SQL predicate: the segment and edge each extend at least ``margin`` to both sides of the other's line."""

    def straddles(line: Segment, other: Segment) -> str:
        sides = f"{line.side(other.start)}, {line.side(other.end)}"
        limit = f"{line.extent} * {double(margin)}"
        return f"least({sides}) <= -{limit} AND greatest({sides}) >= {limit}"

    return f"({straddles(_SEGMENT, _EDGE)} AND {straddles(_EDGE, _SEGMENT)})"


def _touch_fractions_sql(tolerance: float) -> str:
    """Build SQL for the fractions along the segment where an endpoint of the segment or edge lies on the other."""
    touches = [
        (_EDGE.touches(end, tolerance), fraction)
        for end, fraction in zip(_SEGMENT, ("0D", "1D"))
    ]
    touches += [
        (_SEGMENT.touches(end, tolerance), _SEGMENT.nearest_fraction(end))
        for end in _EDGE
    ]
    return f"array_compact(array({', '.join(f'IF({condition}, {fraction}, NULL)' for condition, fraction in touches)}))"


def _classify_subsegments_sql(index: ZoneIndex) -> str:
    """Build SQL that clips the segment to the row's cell, splits it at the zone's edges and tests each midpoint.

    Each subsegment evaluates to true if inside the zone, false if outside and null if on the boundary.
    """
    edge = Segment.of("e.")
    midpoint = Point("middle.x", "middle.y")
    start_side, end_side = (edge.side(end) for end in _SEGMENT)
    # An extra split point only divides a subsegment in two, so these need not be true intersections.
    edge_splits = [
        clamp_fraction(f"try_divide({start_side}, {start_side} - {end_side})")
    ]
    edge_splits += [_SEGMENT.nearest_fraction(end) for end in edge]
    splits = f"array_union(array(enter, leave), flatten(transform(zone.edges, e -> array({', '.join(edge_splits)}))))"
    ordered = f"sort_array(filter({splits}, cut -> enter <= cut AND cut <= leave))"
    x, y = _SEGMENT.at("(cut + coalesce(get(cuts, i + 1), cut)) / 2")
    midpoints = f"transform(array({ordered}), cuts -> transform(cuts, (cut, i) -> struct({x} AS x, {y} AS y)))[0]"
    sides = f"transform({midpoints}, middle -> IF({index.on_boundary(midpoint)}, NULL, {index.encloses(midpoint)}))"
    on_one_edge = " AND ".join(edge.touches(end, index.tolerance) for end in _SEGMENT)
    return f"IF(exists(zone.edges, e -> {on_one_edge}), array(), {sides})"


def trace_segments(
    segments: DataFrame, index: ZoneIndex, zone_filter: str = "true"
) -> DataFrame:
    """Return one row per distinct row of ``segments`` and ``zone_id`` whose boundary the segment intersects.

    ``goes_inside`` and ``goes_outside`` indicate whether the segment has points on that side. ``runs_with`` and
    ``runs_against`` indicate whether it overlaps an edge in the same or the opposite direction. Only zones that
    satisfy ``zone_filter``, a SQL predicate on ``zone.zone_id``, are considered.

    A segment that touches a vertex, ends on an edge or overlaps one is split into subsegments for classification.
    """
    grid, tolerance = index.grid, index.tolerance
    column_span = grid.stretch("x1", _SEGMENT.step.x, "cell_x", 0.0)
    row_span = grid.stretch("y1", _SEGMENT.step.y, "cell_y", 0.0)
    candidates = (
        index.join_cells(
            grid.cells_along(segments.where(f"{_SEGMENT.extent} > 0"), tolerance)
        )
        .selectExpr("*", "explode(zones) AS zone")
        .where(zone_filter)
        .selectExpr("*", "inline(zone.edges) AS (edge_x1, edge_y1, edge_x2, edge_y2)")
        .where(_straddles_sql(-tolerance))
        .selectExpr(
            "*",
            f"{_straddles_sql(_CLEARANCE * tolerance)} AS plain",
            f"greatest({column_span[0]}, {row_span[0]}) AS enter",
            f"least({column_span[1]}, {row_span[1]}) AS leave",
        )
        .selectExpr(
            "*",
            f"IF(plain, NULL, {_touch_fractions_sql(tolerance)}) AS touches",
            f"IF(plain, array(true, false), {_classify_subsegments_sql(index)}) AS sides",
        )
    )
    overlap_length = f"(array_max(touches) - array_min(touches)) * {_SEGMENT.extent}"
    overlaps_edge = f"{overlap_length} > {double(_CLEARANCE * tolerance)}"
    flags = {
        "meets": f"{_straddles_sql(tolerance / 2)} OR size(touches) > 0",
        "goes_inside": "array_contains(sides, true)",
        "goes_outside": "array_contains(sides, false)",
        "runs_with": f"{overlaps_edge} AND {_SEGMENT.dot(_EDGE.step)} > 0",
        "runs_against": f"{overlaps_edge} AND {_SEGMENT.dot(_EDGE.step)} < 0",
    }
    return (
        candidates.groupBy(*segments.columns, "zone.zone_id")
        .agg(
            *(
                F.expr(f"bool_or(({flag}) IS TRUE) AS {name}")
                for name, flag in flags.items()
            )
        )
        .where("meets")
        .drop("meets")
    )


def _repartition_and_sum_counts(segment_counts: DataFrame, rows: int) -> DataFrame:
    """Sum the ``count`` of duplicate segments, choosing the number of partitions from the row count ``rows``.

    Each segment's many edge intersections are then aggregated in the same task, with codegen and no further shuffle.
    The rows fan out only after this shuffle, so Spark cannot infer the required parallelism from the shuffle size.
    """
    keys = segment_counts.drop("count").columns
    partitions = max(
        math.ceil(rows / SEGMENTS_PER_TASK),
        segment_counts.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        segment_counts.repartition(partitions, *keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"))
    )


def _meetings(segments: DataFrame, index: ZoneIndex) -> DataFrame:
    """Pair each segment with every ``zone_id`` whose boundary it may intersect, counting duplicates per partition.

    Nearly all pairs are ``plain``: every intersection is proper, well clear of any endpoint. The segment then crosses
    the zone, and its first and last intersections determine ``starts_inside`` and ``ends_inside``. Only the remaining,
    ambiguous pairs keep their coordinates.
    """
    start_side, end_side = (_EDGE.side(end) for end in _SEGMENT)
    # Encode the intersection's position along the segment as an integer whose lowest bit marks entry into the zone.
    position = f"2 * bigint({clamp_fraction(f'try_divide({start_side}, {start_side} - {end_side})')} * 1e18)"
    nonzero_segments = segments.where(f"{_SEGMENT.extent} > 0")
    # Salt with the source partition ID so that all duplicates of a hot segment do not land in one task.
    salted = nonzero_segments.selectExpr(
        "*", "spark_partition_id() AS from_partition", "1L AS count"
    )
    deduplicated = _repartition_and_sum_counts(salted, segments.count())
    columns = (
        f"IF(plain, NULL, {name}) AS {name}" if name in SEGMENT_COLUMNS else name
        for name in segments.columns
    )
    return (
        index.join_edges(index.grid.cells_along(deduplicated, index.tolerance))
        .where(_straddles_sql(-index.tolerance))
        .withColumn("cut", F.expr(f"{position} + int({start_side} < 0)"))
        .groupBy(*deduplicated.columns, "zone_id")
        .agg(
            F.expr(
                f"bool_and({_straddles_sql(_CLEARANCE * index.tolerance)}) AS plain"
            ),
            F.expr("min(cut) % 2 = 0 AS starts_inside"),
            F.expr("max(cut) % 2 = 1 AS ends_inside"),
        )
        .selectExpr(
            *columns, "count", "zone_id", "plain", "starts_inside", "ends_inside"
        )
    )


def join_crossing(segments: DataFrame, index: ZoneIndex) -> DataFrame:
    """Join each segment to the zones it crosses, meaning it lies partly inside and partly outside the zone.

    The coordinate columns are replaced by ``zone_id`` and the ``starts_inside`` and ``ends_inside`` flags.
    """
    return replicate_rows(
        _resolve_crossings(_meetings(segments, index), index), "count"
    ).drop("copy")


def count_crossings(segments: DataFrame, index: ZoneIndex) -> DataFrame:
    """Count ``crossing`` and ``through`` (no endpoint inside) segments by ``zone_id`` and non-coordinate columns."""
    candidates = _meetings(segments, index)
    candidate_counts = candidates.groupBy(*candidates.drop("count").columns).agg(
        F.sum("count").alias("count")
    )
    crossings = _resolve_crossings(candidate_counts, index).groupBy(
        *segments.drop(*SEGMENT_COLUMNS).columns, "zone_id"
    )
    return crossings.agg(
        F.expr("sum(count) AS crossing"),
        F.expr("sum(IF(starts_inside OR ends_inside, 0, count)) AS through"),
    )


def _resolve_crossings(candidates: DataFrame, index: ZoneIndex) -> DataFrame:
    """Filter counted candidate pairs to true crossings and drop their coordinates, tracing those not ``plain``."""
    candidates = pin(candidates, "crossings", open="count_if(NOT plain)")
    crossings = candidates.frame.where("plain").drop("plain", *SEGMENT_COLUMNS)
    if not candidates.measures["open"]:
        return crossings
    ambiguous = candidates.frame.where("NOT plain").drop(
        "plain", "starts_inside", "ends_inside"
    )
    ambiguous = _repartition_and_sum_counts(ambiguous, candidates.measures["open"])
    traced = trace_segments(
        ambiguous.withColumnRenamed("zone_id", "wanted"), index, "zone.zone_id = wanted"
    )
    traced = traced.where("goes_inside AND goes_outside")
    for end, name in zip(_SEGMENT, ("starts_inside", "ends_inside")):
        traced = with_zone_ids(traced, index, end, name).withColumn(
            name, F.array_contains(name, F.col("zone_id"))
        )
    return crossings.unionByName(traced.select(crossings.columns))
