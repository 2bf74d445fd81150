"""Per-zone point aggregation for zone sets so large that a point-to-zone join is infeasible.

Spark partitions the points into tiles and cogroups each tile with the edges of the zones that overlap it. Within a
tile, points are bucketed into strips and sorted by x. Each zone then covers contiguous runs of points, which are summed
in bulk, and only the few points near an edge are tested. Geometry semantics match those of ``points``.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import Checkpoint, pin
from kerbside.cluster.shipping import ship_package
from kerbside.cluster.skew import join_lookup
from kerbside.functions.planar import SEGMENT_COLUMNS, double, polygon_bounds
from kerbside.spatial.strips import MARGIN, StripIndex
from kerbside.spatial.zones import extract_zone_edges

# Approximate limits on what one task holds in memory at a time.
POINTS_PER_TILE = 250_000
EDGES_PER_TILE = 250_000

_GROUP = ["tile_id", "part", "batch"]


def aggregate_by_first_zone(
    rows: DataFrame,
    coords: tuple[str, str],
    group_key: str,
    value: str,
    zones: DataFrame,
    layer: str,
    label: str,
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Compute the count (``rows``) and non-null ``value`` sum (``total``) per ``layer``, ``group_key`` and ``label``.

    Within each layer, a row takes the label of the first zone that contains its point, in ascending order of
    ``precedence`` and then ``zone_id``. The layer must be a non-null number. The total is null if all values are null.
    """
    ship_package(rows.sparkSession)
    aggs = (
        F.count("*").alias("rows"),
        F.count(value).alias("known"),
        F.sum(value).cast("double").alias("total"),
    )
    locations = (
        rows.dropna(subset=list(coords))
        .groupBy(F.col(coords[0]).alias("x"), F.col(coords[1]).alias("y"), group_key)
        .agg(*aggs)
    )
    locations = pin(locations, "places")
    x_splits, y_splits = _compute_tile_boundaries(locations)
    tile = f"struct({_bisect_sql(x_splits, 'x')} AS tile_x, {_bisect_sql(y_splits, 'y')} AS tile_y, {group_key}) AS tile"
    points = locations.frame.selectExpr("*", tile)
    tiles = points.groupBy("tile").agg(
        F.ceil(F.count("*") / POINTS_PER_TILE).alias("parts")
    )
    tiles = pin(tiles.withColumn("tile_id", F.monotonically_increasing_id()), "tiles")

    rank = f"row_number() OVER (PARTITION BY {layer} ORDER BY {', '.join([*precedence, 'zone_id'])}) AS rank"
    ranked = zones.selectExpr(
        "zone_id", "polygons", f"{layer} AS layer", f"{label} AS label", rank
    )
    tile_lookup = tiles.frame.select("tile.*", "tile_id", "parts")
    edges = join_lookup(
        _assign_edges_to_tiles(ranked, x_splits, y_splits),
        tile_lookup.drop(group_key),
        ["tile_x", "tile_y"],
        tiles.size_bytes,
    )
    batch_counts = edges.groupBy("tile_id").agg(
        F.ceil(F.count("*") / EDGES_PER_TILE).alias("batches")
    )
    matched = pin(tiles.frame.join(batch_counts, "tile_id"), "met-tiles")

    # Salt skewed tiles, replicating rows so that every bucket of points is cogrouped with every batch of layers.
    points = join_lookup(
        points, matched.frame, ["tile"], matched.size_bytes
    ).selectExpr(
        *(
            "tile_id",
            "pmod(xxhash64(x, y), parts) AS part",
            "explode(sequence(0L, batches - 1)) AS batch",
        ),
        *("x", "y", "rows", "known", "coalesce(total, 0D) AS total"),
    )
    edges = join_lookup(
        edges,
        matched.frame.select("tile_id", "batches"),
        ["tile_id"],
        matched.size_bytes,
    ).selectExpr(
        *(
            "tile_id",
            "explode(sequence(0L, parts - 1)) AS part",
            "pmod(xxhash64(layer), batches) AS batch",
        ),
        *("layer", "label", "rank", *SEGMENT_COLUMNS),
    )
    key_ddl = edges.select("tile_id", "layer", "label").schema.toNullable().toDDL()
    cogrouped = points.groupBy(*_GROUP).cogroup(
        edges.toDF(*edges.columns).groupBy(*_GROUP)
    )
    totals = cogrouped.applyInArrow(
        _aggregate_tile, f"{key_ddl}, rows long, known long, total double"
    )
    return (
        join_lookup(
            totals,
            tile_lookup.select("tile_id", group_key),
            ["tile_id"],
            tiles.size_bytes,
        )
        .groupBy(F.col("layer").alias(layer), group_key, F.col("label").alias(label))
        .agg(
            F.sum("rows").alias("rows"),
            F.expr("IF(sum(known) > 0, sum(total), NULL) AS total"),
        )
    )


def _compute_tile_boundaries(locations: Checkpoint) -> list[list[float]]:
    """Return x and y quantiles as split points, so dense areas get smaller tiles. These only affect performance."""
    tiles_per_axis = math.ceil(math.sqrt(2 * locations.rows / POINTS_PER_TILE))
    if tiles_per_axis < 2:
        return [[], []]
    probs = [i / tiles_per_axis for i in range(1, tiles_per_axis)]
    quantiles = locations.frame.agg(
        *(F.percentile_approx(axis, probs, 20 * tiles_per_axis) for axis in "xy")
    ).first()
    return [sorted(set(splits)) for splits in quantiles]


def _bisect_sql(splits: Sequence[float], coordinate: str, first: int = 0) -> str:
    """Build a SQL binary search that counts the split points at or below ``coordinate``."""
    if not splits:
        return str(first)
    mid = len(splits) // 2
    below = _bisect_sql(splits[:mid], coordinate, first)
    above = _bisect_sql(splits[mid + 1 :], coordinate, first + mid + 1)
    return f"IF({coordinate} < {double(splits[mid])}, {below}, {above})"


def _assign_edges_to_tiles(
    zones: DataFrame, x_splits: Sequence[float], y_splits: Sequence[float]
) -> DataFrame:
    """Replicate each edge to all tiles in its own y range and its zone's x range, where containment tests need it."""

    def explode_tiles(splits: Sequence[float], low: str, high: str) -> str:
        first = _bisect_sql(splits, f"{low} - {double(MARGIN)}")
        last = _bisect_sql(splits, f"{high} + {double(MARGIN)}")
        return f"explode(sequence({first}, {last}))"

    bounds = polygon_bounds("polygons")
    zones_with_bounds = zones.withColumns(
        {name: F.expr(bounds[name]) for name in ("xmin", "xmax")}
    )
    edges = pin(
        extract_zone_edges(zones_with_bounds, "layer", "label", "rank", "xmin", "xmax"),
        "zone-edges",
    ).frame
    edges_with_tile_y = edges.selectExpr(
        "*", f"{explode_tiles(y_splits, 'least(y1, y2)', 'greatest(y1, y2)')} AS tile_y"
    )
    return edges_with_tile_y.selectExpr(
        "*", f"{explode_tiles(x_splits, 'xmin', 'xmax')} AS tile_x"
    )


def _aggregate_tile(points: pa.Table, edges: pa.Table) -> pa.Table:
    """Sum a tile's points by the first containing zone in each layer, omitting zones with no assigned points."""
    edges = edges.sort_by([("layer", "ascending"), ("rank", "ascending")])
    layers = edges["layer"].to_numpy()
    ranks = edges["rank"].to_numpy()
    is_zone_start = np.ones(len(edges), bool)
    is_zone_start[1:] = (layers[1:] != layers[:-1]) | (ranks[1:] != ranks[:-1])
    zones = edges.select(["tile_id", "layer", "label"]).filter(is_zone_start)
    sums = np.zeros((3, len(zones)))
    if len(points) and len(edges):
        x, y, *values = (
            points[name].to_numpy() for name in ("x", "y", "rows", "known", "total")
        )
        endpoints = np.array([edges[name].to_numpy() for name in SEGMENT_COLUMNS])
        sums = StripIndex(x, y, values).zone_sums(
            endpoints, is_zone_start.cumsum() - 1, layers[is_zone_start]
        )
    aggregates = {
        "rows": sums[0].astype(np.int64),
        "known": sums[1].astype(np.int64),
        "total": sums[2],
    }
    return pa.table(
        {**dict(zip(zones.column_names, zones.columns)), **aggregates}
    ).filter(sums[0] > 0)
