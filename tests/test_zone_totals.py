"""Test point-in-polygon aggregation over zone layers against an exact-arithmetic reference."""

from collections import defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from kerbside.functions.planar import POLYGONS_TYPE
from kerbside.sources.tables import create_small_df
from kerbside.spatial import strips, totals
from tests import exact_geometry as exact
from tests.comparison import assert_same_rows
from tests.test_spatial import SHAPES


@pytest.mark.parametrize("tile_size", [40, 250_000])
def test_aggregates_points_by_first_containing_zone_per_layer(
    spark, monkeypatch, tile_size
):
    monkeypatch.setattr(totals, "POINTS_PER_TILE", tile_size)
    monkeypatch.setattr(totals, "EDGES_PER_TILE", tile_size)
    coordinates = list(product([Fraction(step, 2) for step in range(-1, 26)], repeat=2))
    coordinates += [
        (Fraction(step, 128), Fraction(step, 128)) for step in range(12 * 128)
    ]
    points = [
        (x, y, None if n % 7 else "a", None if x > 8 else float(n))
        for n, (x, y) in enumerate(coordinates)
    ]
    layers = [SHAPES, SHAPES[::-1], *([shape] for shape in SHAPES)]
    values_by_key = defaultdict(list)
    for (layer, shapes), (x, y, kind, value) in product(enumerate(layers), points):
        containing_zones = (
            zone_id
            for zone_id, shape in enumerate(shapes)
            if exact.locate((x, y), shape) == exact.INSIDE
        )
        if (first_zone := next(containing_zones, None)) is not None:
            values_by_key[layer, kind, first_zone].append(value)
    non_null_by_key = {
        key: [value for value in values if value is not None]
        for key, values in values_by_key.items()
    }
    expected = [
        (*key, len(values_by_key[key]), sum(values) if values else None)
        for key, values in non_null_by_key.items()
    ]

    rows = [(float(x), float(y), *rest) for x, y, *rest in points] + [
        (None, 1.0, "a", 1.0),
        (-0.25, 0.25, "a", 1e300),
    ]
    rows = create_small_df(
        spark, rows, "east double, north double, kind string, fare double"
    )
    zones = [
        (layer, n, n, shape)
        for layer, shapes in enumerate(layers)
        for n, shape in enumerate(shapes)
    ]
    zones = create_small_df(
        spark, zones, f"plan long, zone_id long, name long, polygons {POLYGONS_TYPE}"
    )
    assert_same_rows(
        totals.aggregate_by_first_zone(
            rows, ("east", "north"), "kind", "fare", zones, "plan", "name"
        ),
        expected,
    )


def test_strip_index_limits_point_test_count_and_batch_size(monkeypatch):
    batch_sizes, original_test = [], strips._test
    monkeypatch.setattr(
        strips,
        "_test",
        lambda x, *args: batch_sizes.append(len(x)) or original_test(x, *args),
    )
    x, y = np.random.default_rng(1).uniform(-1, 1, (2, 100_000))
    diamond_edges = np.array(
        [[1, 0, 0, 1], [0, 1, -1, 0], [-1, 0, 0, -1], [0, -1, 1, 0]], float
    ).T
    sums = strips.StripIndex(x, y, [np.ones(len(x))]).zone_sums(
        np.tile(diamond_edges, 500), np.arange(2000) // 4, np.arange(500)
    )
    assert (sums == np.count_nonzero(abs(x) + abs(y) < 1)).all()
    assert sum(batch_sizes) < 0.03 * sums.sum() and max(batch_sizes) <= 200_000
