"""Planar geometry as Spark SQL expressions. Units are degrees; x is longitude.

Geometries are nested arrays: polygon, ring, vertex, [x, y]. A polygon's first ring is its shell, the others are
holes, and every ring is closed.
"""

from typing import NamedTuple

POLYGONS_TYPE = "array<array<array<array<double>>>>"
SEGMENT_COLUMNS = ("x1", "y1", "x2", "y2")


def double(value: float) -> str:
    """Format a value as a DOUBLE literal so that Spark SQL does not parse it as a DECIMAL."""
    return f"({float(value)!r}D)"


def clamp_fraction(fraction: str) -> str:
    """Clamp the fraction to [0, 1]; null becomes 0."""
    return f"least(greatest({fraction}, 0D), 1D)"


class Point(NamedTuple):
    """A 2D position or displacement vector."""

    x: str
    y: str

    @property
    def length(self) -> str:
        return f"sqrt(pow({self.x}, 2) + pow({self.y}, 2))"


class Segment(NamedTuple):
    """A directed line segment. Positions along it are fractions, 0 at the start and 1 at the end."""

    start: Point
    end: Point

    @classmethod
    def of(cls, prefix: str = "") -> "Segment":
        """Build a segment from the columns or struct fields ``<prefix>x1`` to ``<prefix>y2``."""
        x1, y1, x2, y2 = (prefix + name for name in SEGMENT_COLUMNS)
        return cls(Point(x1, y1), Point(x2, y2))

    def offset(self, point: Point) -> Point:
        """Return the point relative to the start. Subtracting first preserves precision for nearby coordinates."""
        return Point(f"({point.x} - {self.start.x})", f"({point.y} - {self.start.y})")

    @property
    def step(self) -> Point:
        return self.offset(self.end)

    @property
    def extent(self) -> str:
        """Manhattan length: an upper bound on the Euclidean length that avoids a square root."""
        return f"(abs{self.step.x} + abs{self.step.y})"

    def at(self, fraction: str) -> Point:
        return Point(
            *(
                f"({start} + {fraction} * {delta})"
                for start, delta in zip(self.start, self.step)
            )
        )

    def side(self, point: Point) -> str:
        """Return the cross product: the point's distance from the line times segment length, positive on the left."""
        x, y = self.offset(point)
        return f"({self.step.x} * {y} - {self.step.y} * {x})"

    def dot(self, direction: Point) -> str:
        return f"({self.step.x} * {direction.x} + {self.step.y} * {direction.y})"

    def nearest_fraction(self, point: Point) -> str:
        return clamp_fraction(
            f"try_divide({self.dot(self.offset(point))}, {self.dot(self.step)})"
        )

    def distance(self, point: Point) -> str:
        """Return the distance from the point to the segment, which must have non-zero length."""
        from_start = self.offset(point)
        from_end = Segment(self.end, point).step
        return f"""CASE WHEN {self.dot(from_start)} <= 0 THEN {from_start.length}
            WHEN {self.dot(from_end)} >= 0 THEN {from_end.length}
            ELSE abs{self.side(point)} / {self.step.length} END"""

    def touches(self, point: Point, tolerance: float) -> str:
        """Test whether the point is within the tolerance. A cheap line-distance check rejects most points first."""
        limit = double(tolerance)
        return f"(abs{self.side(point)} <= {self.extent} * {limit} AND {self.distance(point)} <= {limit})"


def _array_sum(values: str) -> str:
    return f"aggregate({values}, 0D, (total, term) -> total + term)"


def _map_edges(ring: str, edge_expr: str) -> str:
    """Apply an expression to each pair ``a``, ``b`` of consecutive vertices."""
    return f"zip_with(slice({ring}, 1, size({ring}) - 1), slice({ring}, 2, size({ring})), (a, b) -> {edge_expr})"


def ring_edges(ring: str) -> str:
    return _map_edges(ring, "struct(a[0] AS x1, a[1] AS y1, b[0] AS x2, b[1] AS y2)")


def signed_ring_area(ring: str) -> str:
    """Return the ring's area, positive if counter-clockwise. Uses y relative to the first vertex for precision."""
    return _array_sum(
        _map_edges(
            ring, f"(a[0] - b[0]) * ((a[1] - {ring}[0][1]) + (b[1] - {ring}[0][1])) / 2"
        )
    )


def polygon_area(polygons: str) -> str:
    """Return the area of the shells minus the holes, in square degrees, regardless of winding order."""
    ring_area_lambda = (
        f"(ring, ring_no) -> abs({signed_ring_area('ring')}) * IF(ring_no = 0, 1, -1)"
    )
    return _array_sum(
        f"flatten(transform({polygons}, rings -> transform(rings, {ring_area_lambda})))"
    )


def polygon_bounds(polygons: str) -> dict[str, str]:
    """Return the bounding box of all vertices as ``xmin, ymin, xmax, ymax``."""
    return {
        f"{axis}{bound}": f"array_{bound}(transform(flatten(flatten({polygons})), vertex -> vertex[{axis_index}]))"
        for bound in ("min", "max")
        for axis_index, axis in enumerate("xy")
    }
