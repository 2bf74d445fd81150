"""A spatial index that sorts one tile's points so that each zone covers only a few contiguous runs of them."""

import math
from collections.abc import Iterator, Sequence

import numpy as np

from kerbside.spatial.index import BOUNDARY_TOLERANCE

# Well above rounding error and the boundary tolerance: points further than this from an edge need no exact test.
MARGIN = 1e-9

_TESTS_AT_ONCE = 200_000


def _expand_ranges(
    first: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges ``[first, stop)`` into parallel arrays of range indices and values."""
    sizes = stop - first
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (stop - sizes.cumsum())[range_idx]


class StripIndex:
    """Points bucketed into equal-count horizontal strips, each sorted by x. Point indices refer to this order.

    Containment uses the even-odd rule along a path south to the strip's floor (minimum y) and then west. Paths from
    points west of an edge never cross it, and those from points east of it either all do or all do not, so only points
    within the edge's x range are tested.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, values: Sequence[np.ndarray]):
        num_points = len(x)
        strip_size = 2 * math.isqrt(len(x))
        y_order = np.argsort(y)
        strip_starts = np.arange(0, num_points, strip_size)
        self._floors = y[y_order[strip_starts]]
        self._ceilings = np.maximum.reduceat(y[y_order], strip_starts)
        self._stride = num_points + 1
        self._eastward = np.sort(x)
        keys = np.arange(
            num_points
        ) // strip_size * self._stride + self._eastward.searchsorted(x[y_order])
        order = y_order[np.argsort(keys)]
        self._keys = np.sort(keys)
        self._x = x[order]
        self._y = y[order]
        self._values = [np.append(column[order], 0.0) for column in values]

    def zone_sums(
        self, edges: np.ndarray, zones: np.ndarray, layers: np.ndarray
    ) -> np.ndarray:
        """Sum each value column by zone, assigning every point to the first zone in each layer that contains it.

        ``edges`` has the rows x1, y1, x2 and y2. ``zones`` holds each edge's zone index and ``layers`` each zone's
        layer. Both must be sorted in ascending order.
        """
        sums, layers = (
            np.zeros((len(self._values), len(layers))),
            np.unique(layers, return_inverse=True)[1],
        )
        for runs in self._runs(edges, zones, layers[zones]):
            # Descending order lets reduceat skip the gaps between a layer's runs.
            zone, first, stop = (column[::-1] for column in self._claim(*runs, layers))
            for total, values in zip(sums, self._values):
                np.add.at(
                    total,
                    zone,
                    np.add.reduceat(values, np.column_stack([first, stop]).ravel())[
                        ::2
                    ],
                )
        return sums

    def _runs(
        self, edges: np.ndarray, zones: np.ndarray, layers: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield ``(zone, first, stop)`` for the runs inside each zone, in size-limited batches of whole layers."""
        first_strip = self._ceilings.searchsorted(
            np.minimum(edges[1], edges[3]) - MARGIN
        )
        stop_strip = self._floors.searchsorted(
            np.maximum(edges[1], edges[3]) + MARGIN, "right"
        )
        is_single_layer = layers[0] == layers[-1]
        if is_single_layer or (stop_strip - first_strip).sum() <= _TESTS_AT_ONCE / 8:
            edge, strip = _expand_ranges(first_strip, stop_strip)
            first, stop = self._beside(edges[:, edge], strip)
            if is_single_layer or (stop - first).sum() <= _TESTS_AT_ONCE:
                yield self._inside(
                    edges[:, edge],
                    zones[edge] * self._stride,
                    self._floors[strip],
                    first,
                    stop,
                )
                return
        mid = layers.searchsorted((layers[0] + layers[-1]) // 2, "right")
        for half in (slice(mid), slice(mid, None)):
            yield from self._runs(edges[:, half], zones[half], layers[half])

    def _beside(self, edges: np.ndarray, strip: np.ndarray) -> list[np.ndarray]:
        """Clip each edge to its strip and return the index range ``[first, stop)`` of the points in its x range."""
        x1, y1, x2, y2 = edges
        y_bounds = np.array(
            [self._floors[strip] - MARGIN, self._ceilings[strip] + MARGIN]
        )
        with np.errstate(divide="ignore", invalid="ignore"):
            clipped_x = x1 + np.where(
                y1 == y2, [[0], [1]], (y_bounds - y1) / (y2 - y1)
            ).clip(0, 1) * (x2 - x1)
        first_rank = self._eastward.searchsorted(clipped_x.min(axis=0) - MARGIN)
        stop_rank = self._eastward.searchsorted(clipped_x.max(axis=0) + MARGIN, "right")
        return [
            self._keys.searchsorted(strip * self._stride + rank)
            for rank in (first_rank, stop_rank)
        ]

    def _inside(
        self,
        edges: np.ndarray,
        offset: np.ndarray,
        floor: np.ndarray,
        first: np.ndarray,
        stop: np.ndarray,
    ) -> tuple[np.ndarray, ...]:
        """Compute the runs inside each zone from (edge, strip) pairs. ``offset`` gives each zone its own key range."""
        pair_idx, point_idx = _expand_ranges(first, stop)
        crossed, on_edge = _test(
            self._x[point_idx],
            self._y[point_idx],
            floor[pair_idx],
            *edges.take(pair_idx, axis=1),
        )
        flips = crossed != (np.roll(crossed, 1) & (point_idx > first[pair_idx]))
        flips_at_stop = (edges[1] > floor) != (edges[3] > floor)
        flips_at_stop[stop > first] ^= crossed[point_idx + 1 == stop[pair_idx]]
        keys = offset[pair_idx] + point_idx
        transitions = np.sort(
            np.concatenate([keys[flips], (offset + stop)[flips_at_stop]])
        )
        # Exclude boundary points that were classified as inside by splitting their runs.
        boundary_keys = np.unique(keys[on_edge])
        boundary_keys = boundary_keys[
            transitions.searchsorted(boundary_keys, "right") % 2 == 1
        ]
        runs = np.sort(
            np.concatenate([transitions, boundary_keys, boundary_keys + 1])
        ).reshape(-1, 2)
        runs = runs[runs[:, 0] < runs[:, 1]]
        return runs[:, 0] // self._stride, *(runs % self._stride).T

    def _claim(
        self, zone: np.ndarray, first: np.ndarray, stop: np.ndarray, layers: np.ndarray
    ) -> list[np.ndarray]:
        """Split each layer's overlapping runs into disjoint intervals and assign each to the first zone covering it."""
        run_bounds = layers[zone] * self._stride + np.array([first, stop])
        splits, split_idx = np.unique(run_bounds.ravel(), return_inverse=True)
        run, interval = _expand_ranges(*split_idx.reshape(run_bounds.shape))
        interval, first_match = np.unique(interval, return_index=True)
        return [
            zone[run[first_match]],
            splits[interval] % self._stride,
            splits[interval + 1] % self._stride,
        ]


def _test(
    x: np.ndarray, y: np.ndarray, floor: np.ndarray, *edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the points whose path crosses their paired edge, and the indices of those that lie on it."""
    x1, y1, x2, y2 = edges
    dx, dy, starts_above, ends_above = x2 - x1, y2 - y1, y1 > y, y2 > y
    side = dx * (y - y1) - dy * (x - x1)
    crossed = (starts_above != ends_above) & ((side > 0) != ends_above)
    # The L-shaped path differs from a ray cast due west only for edges with exactly one endpoint between the two.
    crossed ^= ((x1 < x) & ((y1 > floor) != starts_above)) ^ (
        (x2 < x) & ((y2 > floor) != ends_above)
    )

    collinear_idx = np.flatnonzero(
        abs(side) <= (abs(dx) + abs(dy)) * BOUNDARY_TOLERANCE
    )
    x, y, x1, y1, x2, y2, dx, dy, side = (
        column[collinear_idx] for column in (x, y, *edges, dx, dy, side)
    )
    distance = np.select(
        [dx * (x - x1) + dy * (y - y1) <= 0, dx * (x - x2) + dy * (y - y2) >= 0],
        [np.hypot(x - x1, y - y1), np.hypot(x - x2, y - y2)],
        abs(side) / np.hypot(dx, dy),
    )
    return crossed, collinear_idx[distance <= BOUNDARY_TOLERANCE]
