"""A grid index that turns spatial joins into equi-joins on the grid cell.

Each index row holds a cell and the zones that intersect it. For each zone, it stores only the edges near the
cell plus a parity bit that summarizes the rest. A point-in-polygon test therefore checks only a few edges
regardless of boundary complexity, and none in a zone's interior.

By the even-odd rule, a point is inside a zone if a path from it to infinity crosses an odd number of edges. The
path used here runs east to the cell's right side and then north. An edge that does not intersect the cell can
only cross the northward leg above the cell. That leg is the same for every point in the cell, so its crossings
are precomputed as the parity bit.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.cluster.scratch import Checkpoint, pin
from kerbside.cluster.skew import fits_broadcast, join_lookup
from kerbside.cluster.storage import estimate_size_bytes
from kerbside.functions.planar import (
    SEGMENT_COLUMNS,
    Point,
    Segment,
    clamp_fraction,
    double,
)
from kerbside.spatial.zones import BOROUGH_PRECEDENCE, extract_zone_edges

# Points within this distance of an edge, in degrees, count as on the boundary rather than inside.
BOUNDARY_TOLERANCE = 1e-12

CELL_COLUMNS = ["cell_x", "cell_y"]

# Well above floating-point error, so an edge on the border between two cells is indexed in both.
_MARGIN = 1e-9
# Finer cells leave fewer points near an edge but take longer to index, so the cell count scales with the
# input size, as long as the index can still be broadcast.
_INPUT_BYTES_PER_CELL = 2000
_FEWEST_CELLS, _MOST_CELLS = 5_000, 250_000
# Even for small inputs, cap the cell width at this many average edge lengths, unless that would require more
# cells than edges.
_EDGES_PER_CELL = 8
# Keeps cell indices within 32 bits at the finest resolution.
_MIN_CELL_WIDTH = 2.0**-20

_CELLS_PER_TASK = 20_000

_EDGE_STATISTICS = {
    "length": f"coalesce(sum({Segment.of().extent}), 0)",
    "area": "coalesce(abs(sum((x1 - x2) * (y1 + y2) / 2)), 0)",
    "box": "array(min(x1), min(y1), max(x1), max(y1))",
}


@dataclass(frozen=True)
class Grid:
    """Square cells over the bounding box ``xmin, ymin, xmax, ymax``. A power-of-two width avoids rounding error."""

    width: float
    box: Sequence[float]

    @classmethod
    def fitted_to(
        cls, edges: Checkpoint, reach: float, input_bytes: int, width: float | None
    ) -> "Grid":
        """Create a grid with roughly the given cell width, or derive one from the zones and the input size."""
        if not edges.rows:
            return cls(1.0, [0.0] * 4)
        length, area, bbox = (edges.measures[name] for name in _EDGE_STATISTICS)

        def estimate_width(num_cells: float) -> float:
            return max(math.sqrt(area / num_cells), length / num_cells)

        width_for_input = estimate_width(
            min(max(input_bytes / _INPUT_BYTES_PER_CELL, _FEWEST_CELLS), _MOST_CELLS)
        )
        width_for_edges = max(
            _EDGES_PER_CELL * length / edges.rows, estimate_width(edges.rows)
        )
        width = width or max(
            min(width_for_input, width_for_edges), reach / 4, _MIN_CELL_WIDTH
        )
        return cls(2.0 ** round(math.log2(width)), list(bbox))

    def number(self, coord: str) -> str:
        """Build SQL for a coordinate's grid column or row index, which is null on integer overflow."""
        return f"try_cast(floor({coord} / {double(self.width)}) AS INT)"

    @property
    def right_side(self) -> str:
        return f"(cell_x + 1D) * {double(self.width)}"

    def stretch(
        self, start: str, delta: str, cell_index: str, padding: float
    ) -> tuple[str, str]:
        """Clip a segment to a padded grid column or row, returning SQL for the entry and exit fractions.

        The segment must intersect that column or row.
        """
        fractions = ", ".join(
            f"try_divide({cell_index} * {double(self.width)} - {start} + {double(offset)}, {delta})"
            for offset in (-padding, self.width + padding)
        )
        return clamp_fraction(f"least({fractions})"), clamp_fraction(
            f"coalesce(greatest({fractions}), 1D)"
        )

    def cells_along(self, segments: DataFrame, reach: float) -> DataFrame:
        """Explode each segment into one row per grid cell within distance ``reach``.

        Adds ``cell_x``, ``cell_y`` and ``height``, the offset from the segment's lowest cell in each grid column.
        """
        padding = reach + _MARGIN
        xmin, ymin, xmax, ymax = map(double, self.box)

        def cell_range_sql(
            start: str, end: str, lower_bound: str, upper_bound: str
        ) -> str:
            first = self.number(
                f"(greatest(least({start}, {end}), {lower_bound}) - {double(padding)})"
            )
            last = self.number(
                f"(least(greatest({start}, {end}), {upper_bound}) + {double(padding)})"
            )
            return f"CASE WHEN {first} <= {last} THEN sequence({first}, {last}) END"

        segment = Segment.of()
        entry_y, exit_y = (
            segment.at(fraction).y
            for fraction in self.stretch("x1", segment.step.x, "cell_x", padding)
        )
        return (
            segments.selectExpr(
                "*", f"explode({cell_range_sql('x1', 'x2', xmin, xmax)}) AS cell_x"
            )
            .selectExpr("*", f"{entry_y} AS enter_y", f"{exit_y} AS leave_y")
            .selectExpr(
                "*",
                f"posexplode({cell_range_sql('enter_y', 'leave_y', ymin, ymax)}) AS (height, cell_y)",
            )
            .drop("enter_y", "leave_y")
        )


@dataclass(frozen=True)
class ZoneIndex:
    """A spatial grid index over a table of zones.

    ``cells`` has the columns ``cell_x, cell_y, zones``, and ``edges`` holds the edges of all indexed zones.
    ``zones`` is an array of ``zone_id, label, odd_above, edges`` structs sorted by precedence. The SQL predicates
    below test a point in the row's cell against one such struct, named ``zone``.
    """

    grid: Grid
    cells: Checkpoint
    edges: DataFrame
    reach: float
    tolerance: float

    @classmethod
    def build(
        cls,
        zones: DataFrame,
        probe_df: DataFrame | None = None,
        label_col: str = "zone_id",
        precedence: Sequence[str] = (),
        reach: float = 0.0,
        tolerance: float = BOUNDARY_TOLERANCE,
        cell_width: float | None = None,
        layer_cols: Sequence[str] = (),
    ) -> "ZoneIndex":
        """Index a zone table and checkpoint the index to shared scratch space.

        ``label_col`` is the column that lookups return. Overlapping zones are sorted ascending by ``precedence``,
        then ``zone_id``. ``reach`` is the search radius for distance joins.
        ``probe_df``, the DataFrame whose points will be looked up, and ``cell_width`` affect only performance.
        ``layer_cols`` split the zones into independent layers: each cell has one row per layer, with those columns.
        """
        rank_expr = f"struct({', '.join([*precedence, 'zone_id'])}) AS rank"
        ranked_zones = zones.selectExpr(
            *layer_cols, "zone_id", "polygons", f"{label_col} AS label", rank_expr
        )
        edges = pin(
            extract_zone_edges(ranked_zones, *layer_cols, "label", "rank"),
            "zone-edges",
            **_EDGE_STATISTICS,
        )
        grid = Grid.fitted_to(
            edges,
            reach,
            0 if probe_df is None else estimate_size_bytes(probe_df),
            cell_width,
        )
        while True:
            cells = pin(
                _index_cells(grid, edges, reach + tolerance, layer_cols), "zone-index"
            )
            # Prefer a coarser index to shuffling the points, but it cannot shrink much below the size of its edges.
            if (
                cell_width
                or fits_broadcast(zones, cells.size_bytes)
                or cells.size_bytes <= 4 * edges.size_bytes
            ):
                break
            grid = replace(grid, width=2 * grid.width)
        return cls(
            grid,
            cells,
            edges.frame.select("zone_id", *SEGMENT_COLUMNS),
            reach,
            tolerance,
        )

    @classmethod
    def of_boroughs(
        cls, boroughs: DataFrame, probe_df: DataFrame | None = None, reach: float = 0.0
    ) -> "ZoneIndex":
        return cls.build(boroughs, probe_df, "borough", BOROUGH_PRECEDENCE, reach)

    def where(self, condition: str) -> "ZoneIndex":
        """Return a copy of the index with its cells filtered by a SQL condition."""
        return replace(
            self, cells=self.cells._replace(frame=self.cells.frame.where(condition))
        )

    def cell_of(self, point: tuple[str, str]) -> list[str]:
        return [
            f"{self.grid.number(coord)} AS {name}"
            for coord, name in zip(point, CELL_COLUMNS)
        ]

    def join_cells(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join to the index on ``cell_x`` and ``cell_y``, adding the ``zones`` column."""
        return join_lookup(
            df, self.cells.frame, CELL_COLUMNS, self.cells.size_bytes, how
        )

    def join_edges(self, df: DataFrame) -> DataFrame:
        """Join each row to every edge near its cell, adding ``zone_id`` and ``edge_x1`` through ``edge_y2``."""
        edge_aliases = ", ".join(f"edge_{name}" for name in SEGMENT_COLUMNS)
        entries = self.cells.frame.selectExpr(*CELL_COLUMNS, "inline(zones)")
        edges = entries.selectExpr(
            *CELL_COLUMNS, "zone_id", f"inline(edges) AS ({edge_aliases})"
        )
        # Repeating the cell and zone on every edge at most doubles the size.
        return join_lookup(df, edges, CELL_COLUMNS, 2 * self.cells.size_bytes)

    def join_points(
        self, df: DataFrame, point: tuple[str, str], how: str = "inner"
    ) -> DataFrame:
        """Join each point to its grid cell, adding ``cell_x``, ``cell_y`` and ``zones``."""
        return self.join_cells(df.selectExpr("*", *self.cell_of(point)), how)

    def on_boundary(self, point: tuple[str, str]) -> str:
        return f"exists(zone.edges, e -> {Segment.of('e.').touches(Point(*point), self.tolerance)})"

    def encloses(self, point: tuple[str, str]) -> str:
        """Build the point-in-polygon predicate. The result is undefined for points on the boundary."""
        point = Point(*point)
        starts_above = f"(e.y1 > {point.y})"
        ends_above = f"(e.y2 > {point.y})"
        crosses_east = f"({starts_above} <> {ends_above} AND ({Segment.of('e.').side(point)} > 0) = {ends_above})"
        # The east-then-north path and an eastward ray bound a quadrant. Their crossing parity differs for edges
        # with exactly one endpoint in it.
        starts_in_quadrant = f"({starts_above} AND e.x1 > {self.grid.right_side})"
        ends_in_quadrant = f"({ends_above} AND e.x2 > {self.grid.right_side})"
        next_parity = (
            f"(odd <> {crosses_east}) <> ({starts_in_quadrant} <> {ends_in_quadrant})"
        )
        return f"aggregate(zone.edges, zone.odd_above, (odd, e) -> {next_parity})"

    def containing(self, point: tuple[str, str]) -> str:
        """Build SQL that filters the cell's ``zones`` to those containing the point, boundaries excluded."""
        matching_zones = f"filter(zones, zone -> {self.encloses(point)} AND NOT {self.on_boundary(point)})"
        # Higher-order functions are interpreted, so skip them in the most common case: the interior of a single zone.
        return (
            f"IF(size(zones) = 1 AND size(zones[0].edges) = 0, zones, {matching_zones})"
        )


def _index_cells(
    grid: Grid, edges: Checkpoint, reach: float, layer_cols: Sequence[str]
) -> DataFrame:
    """Scan each zone's boundary cells from north to south, one grid column at a time, and fill the interior."""
    zone_cols = [*layer_cols, "zone_id", "label", "rank"]
    scan_window = f"OVER (PARTITION BY {', '.join([*layer_cols, 'zone_id'])}, cell_x ORDER BY cell_y DESC)"
    # An edge crossing the grid column's right side passes above every cell below the edge's lowest cell.
    crossings = (
        f"count_if(height = 0 AND (x1 > {grid.right_side}) <> (x2 > {grid.right_side}))"
    )
    fill_end_y = f"IF(sum(crossings) {scan_window} % 2 = 1, lead(cell_y) {scan_window} + 1, cell_y)"
    entry = "struct(zone_id, label, odd_above OR depth > 0 AS odd_above, IF(depth = 0, edges, array()) AS edges)"
    # The fill multiplies rows after the shuffle, so Spark cannot estimate the partition count itself.
    estimated_cells = (
        edges.measures["area"] / grid.width**2 + edges.measures["length"] / grid.width
    )
    return (
        grid.cells_along(edges.frame, reach)
        .repartition(
            1 + int(estimated_cells + edges.rows) // _CELLS_PER_TASK,
            *layer_cols,
            "cell_x",
        )
        .groupBy(*zone_cols, *CELL_COLUMNS)
        .agg(
            F.expr("collect_list(struct(x1, y1, x2, y2)) AS edges"),
            F.expr(f"{crossings} AS crossings"),
        )
        .selectExpr(
            "* EXCEPT (cell_y)",
            f"(sum(crossings) {scan_window} - crossings) % 2 = 1 AS odd_above",
            f"sequence(cell_y, {fill_end_y}, -1) AS own_and_interior",
        )
        .selectExpr("*", "posexplode_outer(own_and_interior) AS (depth, cell_y)")
        .groupBy(*CELL_COLUMNS, *layer_cols)
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(rank, {entry} AS entry))).entry AS zones"
            )
        )
    )
