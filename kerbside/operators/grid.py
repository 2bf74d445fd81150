"""Ride aggregations on a square grid: heatmap, hotspots and flow centrality."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.cluster.scratch import pin
from kerbside.functions.measures import grid_index
from kerbside.operators.graphs import connected_components, page_rank
from kerbside.schemas import DROPOFF_COORDS, PICKUP_COORDS

# Edges are undirected, so only four of a cell's eight neighbours need to be checked.
_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]


def _cell_struct(x: Column, y: Column) -> Column:
    return F.struct(x.alias("cell_x"), y.alias("cell_y"))


def cell_of(point: tuple[str, str], cells_per_degree: int) -> Column:
    return _cell_struct(*(grid_index(coord, cells_per_degree) for coord in point))


def build_heatmap(rides: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Return the pickup count, dropoff count and pickup revenue for each non-empty cell."""
    endpoints = F.array(
        cell_of(PICKUP_COORDS, cells_per_degree),
        cell_of(DROPOFF_COORDS, cells_per_degree),
    )
    is_pickup = F.col("end") == 0
    return (
        rides.select("taxi_revenue", F.posexplode(endpoints).alias("end", "cell"))
        .groupBy("cell.cell_x", "cell.cell_y")
        .agg(
            F.count_if(is_pickup).alias("pickups"),
            F.count_if(~is_pickup).alias("dropoffs"),
            F.sum(F.when(is_pickup, F.col("taxi_revenue"))).alias("pickup_revenue"),
        )
    )


def find_hotspots(
    rides: DataFrame,
    cells_per_degree: int = 500,
    density_divisor: int = 2000,
    min_pickups: int = 2,
) -> DataFrame:
    """Cluster adjacent dense cells into hotspots; return each cell with its hotspot's lowest cell and totals.

    A cell is dense if it has at least ``min_pickups`` pickups and at least ``1 / density_divisor`` of all
    pickups, so there are at most ``density_divisor`` dense cells.
    """
    cell, pickups = F.col("cell"), F.col("pickups")
    by_cell = rides.select(
        cell_of(PICKUP_COORDS, cells_per_degree).alias("cell")
    ).groupBy("cell.cell_x", "cell.cell_y")
    total = rides.select(F.count("*")).scalar()
    dense_cells = pin(
        by_cell.agg(F.count("*").alias("pickups"))
        .where((pickups >= min_pickups) & (pickups * density_divisor >= total))
        .select(F.struct("cell_x", "cell_y").alias("cell"), pickups),
        "dense-cells",
    ).frame
    neighbours = F.array(
        *(
            _cell_struct(cell.cell_x + dx, cell.cell_y + dy)
            for dx, dy in _NEIGHBOUR_OFFSETS
        )
    )
    candidate_edges = dense_cells.select(
        cell.alias("a"), F.explode(neighbours).alias("b")
    )
    components = connected_components(
        candidate_edges.join(dense_cells.select(cell.alias("b")), "b", "semi")
    )
    hotspot_window = Window.partitionBy(F.coalesce("component", cell))
    return dense_cells.join(
        components.withColumnRenamed("node", "cell"), "cell", "left"
    ).select(
        "cell.*",
        pickups,
        F.min(cell).over(hotspot_window).cell_x.alias("hotspot_x"),
        F.min(cell).over(hotspot_window).cell_y.alias("hotspot_y"),
        F.count("*").over(hotspot_window).alias("hotspot_cells"),
        F.sum(pickups).over(hotspot_window).alias("hotspot_pickups"),
    )


def compute_flow_centrality(
    rides: DataFrame, cells_per_degree: int = 100, damping: float = 0.85
) -> DataFrame:
    """Return each cell's departure count and its PageRank score in the graph of pickup-to-dropoff flows."""
    flows = rides.groupBy(
        cell_of(PICKUP_COORDS, cells_per_degree).alias("source"),
        cell_of(DROPOFF_COORDS, cells_per_degree).alias("target"),
    ).agg(F.count("*").alias("weight"))
    return page_rank(flows, damping).select(
        "node.*", F.col("out_weight").alias("departures"), "score"
    )
