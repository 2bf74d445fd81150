"""Compare spatial joins with exact arithmetic on a lattice where points and lines often fall on edges and vertices."""

import math
import random
from collections import Counter
from fractions import Fraction
from functools import cache
from itertools import combinations, product

import pytest

from kerbside.cluster.skew import BROADCAST_LIMIT, HEAVY_KEY_ROWS
from kerbside.sources.tables import create_small_df
from kerbside.spatial import points, relations, segments
from kerbside.spatial.index import ZoneIndex
from tests import exact_geometry as exact
from tests.builders import (
    make_boroughs_df,
    box,
    feature,
    multi_polygon,
    polygon,
    make_zones_df,
)
from tests.comparison import assert_same_rows

SHAPES = [
    [[box(0, 0, 8, 8), box(2, 2, 4, 4)]],
    [[box(2, 2, 4, 4)]],
    [[box(0, 0, 8, 8)[::-1]]],
    [[[[8, 8], [4, 8], [0, 8], [0, 0], [0, 0], [8, 0], [8, 8]]]],
    [[box(8, 2, 12, 6)]],
    [[[[8, 8], [12, 9], [9, 12], [8, 8]]]],
    [[[[1, 5], [11, 5], [11, 11], [8, 11], [6, 7], [4, 11], [1, 11], [1, 5]]]],
    [[box(5, 1, 6, 2)], [box(10, 0, 11, 1)[::-1]]],
    [[[[4, 0], [8, 4], [4, 8], [0, 4], [4, 0]]]],
    [[box(1, 1, 5, 5)]],
    [[box(0, 0, 12, 12), box(1, 1, 11, 11)[::-1]], [box(5, 5, 7, 7)]],
]
POINTS = [(Fraction(x, 2), Fraction(y, 2)) for x, y in product(range(-2, 27), repeat=2)]
XY = ("x", "y")

# (lattice step in degrees, cell width). A power-of-two step aligns edges exactly with cell boundaries.
GRID_LAYOUTS = {
    "decimal": (0.003, None),
    "aligned": (2**-8, 2**-8),
    "one-cell": (0.003, 4.0),
}


class Lattice:
    def __init__(self, spark, step, cell_width):
        self.spark = spark
        self.step = step
        self.cell_width = cell_width
        self.index = self.build()
        rows = [(i, *self.place(p)) for i, p in enumerate(POINTS)]
        self.points = create_small_df(spark, rows, "n int, x double, y double")

    def place(self, point):
        return [-74 + float(point[0]) * self.step, 40.5 + float(point[1]) * self.step]

    def build(self, reach=0.0):
        lon_lat_shapes = (
            [[[self.place(p) for p in ring] for ring in rings] for rings in shape]
            for shape in SHAPES
        )
        zones_df = make_zones_df(
            self.spark, [multi_polygon(*shape) for shape in lon_lat_shapes]
        )
        return ZoneIndex.build(zones_df, reach=reach, cell_width=self.cell_width)


@pytest.fixture(scope="module", params=GRID_LAYOUTS)
def lattice(request, spark):
    return Lattice(spark, *GRID_LAYOUTS[request.param])


@cache
def pairs_that_are(location):
    return [
        (i, z)
        for i, p in enumerate(POINTS)
        for z, shape in enumerate(SHAPES)
        if exact.locate(p, shape) == location
    ]


def test_within_touching_and_disjoint(lattice):
    interior_pairs = pairs_that_are(exact.INSIDE)
    boundary_pairs = pairs_that_are(exact.ON)
    assert_same_rows(
        points.join_within(lattice.points, lattice.index, XY).select("n", "zone_id"),
        interior_pairs,
    )
    assert_same_rows(
        points.join_touching(lattice.points, lattice.index, XY).select("n", "zone_id"),
        boundary_pairs,
    )
    disjoint_ids = set(range(len(POINTS))) - {
        i for i, _ in interior_pairs + boundary_pairs
    }
    assert_same_rows(
        points.filter_disjoint(lattice.points, lattice.index, XY).select("n"),
        [(i,) for i in disjoint_ids],
    )


@pytest.mark.parametrize("broadcast_limit", [2**27, 0])
def test_first_zone_preserves_all_rows_with_or_without_broadcast(
    spark, configure, lattice, broadcast_limit
):
    configure(BROADCAST_LIMIT, broadcast_limit)
    configure(HEAVY_KEY_ROWS, 3)
    edge_case_rows = [(-1, None, 40.5), (-2, 1e300, -math.inf), *[(-3, 0.0, 0.0)] * 5]
    points_df = lattice.points.union(
        create_small_df(spark, edge_case_rows, lattice.points.schema)
    )
    first_zone_by_point = dict(reversed(pairs_that_are(exact.INSIDE)))
    assert_same_rows(
        points.with_first_zone(
            points_df, lattice.index, XY, "zone", otherwise=-1
        ).select("n", "zone"),
        [(i, first_zone_by_point.get(i, -1)) for i in range(len(POINTS))]
        + [(-1, None), (-2, -1), *[(-3, -1)] * 5],
    )


@cache
def distances():
    interior_pairs = set(pairs_that_are(exact.INSIDE))
    return [
        (
            i,
            z,
            (
                0
                if (i, z) in interior_pairs
                else min(
                    exact.squared_distance(p, *edge) for edge in exact.get_edges(shape)
                )
            ),
        )
        for (i, p), (z, shape) in product(enumerate(POINTS), enumerate(SHAPES))
    ]


def test_join_near_includes_points_exactly_at_max_distance(lattice):
    nearby_df = points.join_near(
        lattice.points, lattice.build(reach=1.5 * lattice.step), XY
    )
    expected = [
        (i, z, math.sqrt(dist_sq) * lattice.step)
        for i, z, dist_sq in distances()
        if dist_sq <= 2.25
    ]
    assert_same_rows(nearby_df.select("n", "zone_id", "distance"), expected)


@cache
def lines_and_crossings():
    rng = random.Random(1)
    lines = [
        [(rng.randint(-1, 13), rng.randint(-1, 13)) for _ in "pq"] for _ in range(300)
    ]
    lines += [rng.sample(POINTS, 2) for _ in range(150)]
    lines += [
        [(3, 3), (3, 3)],
        [(0, 0), (8, 0)],
        [(-20, -20), (40, 40)],
        [(1, 2), (5, 2)],
        lines[0],
    ]
    crossings = [
        (
            n,
            z,
            1,
            int(exact.INSIDE not in (exact.locate(p, shape), exact.locate(q, shape))),
        )
        for (n, (p, q)), (z, shape) in product(enumerate(lines), enumerate(SHAPES))
        if exact.crosses(p, q, shape)
    ]
    return lines, crossings


def test_counts_crossings_per_line_and_in_total(spark, lattice):
    lines, expected = lines_and_crossings()
    rows = [(n, *lattice.place(p), *lattice.place(q)) for n, (p, q) in enumerate(lines)]
    lines_df = create_small_df(
        spark, rows, "n int, x1 double, y1 double, x2 double, y2 double"
    )
    assert_same_rows(segments.count_crossings(lines_df, lattice.index), expected)

    reversed_lines_df = lines_df.drop("n").toDF("x2", "y2", "x1", "y1")
    crossing_counts = Counter(z for _, z, _, _ in expected)
    pass_through_counts = Counter(
        z for _, z, _, passes_through in expected if passes_through
    )
    expected_totals = [
        (z, crossing_counts[z], pass_through_counts[z]) for z in crossing_counts
    ]
    assert_same_rows(
        segments.count_crossings(reversed_lines_df, lattice.index), expected_totals
    )


@cache
def related_pairs():
    pairs = (
        (a, b, exact.relation(SHAPES[a], SHAPES[b]))
        for a, b in combinations(range(len(SHAPES)), 2)
    )
    return [pair for pair in pairs if pair[2]]


def test_zone_relations_match_exact_geometry(lattice):
    assert {name for _, _, name in related_pairs()} == {
        "touches",
        "equals",
        "within",
        "contains",
        "overlaps",
    }
    assert_same_rows(relations.self_relate(lattice.index), related_pairs())


def test_zone_priority_and_boundary_tolerance(spark):
    features = [
        feature(polygon(box(0, 0, 2, 2)), boroughCode=2, borough="high code"),
        feature(polygon(box(1, 1, 2, 2)), boroughCode=1, borough="small"),
        feature(polygon(box(1.5, 0, 3, 3)), boroughCode=1, borough="large"),
    ]
    cases = [
        (1.2, 1.5, "small"),
        (1.7, 1.5, "large"),
        (1.5, 1.5, "small"),
        (5e-13, 1.0, "NA"),
        (2e-12, 1.0, "high code"),
    ]
    points_df = create_small_df(spark, cases, "x double, y double")
    index = ZoneIndex.of_boroughs(make_boroughs_df(spark, features))
    assert_same_rows(
        points.with_first_zone(points_df, index, XY, "borough", "NA"),
        cases,
        tolerance=0,
    )


def test_points_are_disjoint_when_index_is_empty(spark):
    points_df = create_small_df(spark, [(0.0, 0.0)], "x double, y double")
    assert (
        points.filter_disjoint(
            points_df, ZoneIndex.build(make_zones_df(spark, [])), XY
        ).count()
        == 1
    )
