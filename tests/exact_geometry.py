"""Brute-force reference geometry in exact rational arithmetic, used to verify the spatial joins."""

from fractions import Fraction
from itertools import pairwise

INSIDE, ON, OUTSIDE = "inside", "on", "outside"


def get_edges(shape):
    return [
        edge
        for rings in shape
        for ring in rings
        for edge in pairwise(ring)
        if edge[0] != edge[1]
    ]


def cross_product(a, b, p):
    return (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])


def interpolate(a, b, fraction):
    return a[0] + fraction * (b[0] - a[0]), a[1] + fraction * (b[1] - a[1])


def squared_distance(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    x, y = interpolate(
        a,
        b,
        min(
            max(
                Fraction((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / (dx * dx + dy * dy),
                0,
            ),
            1,
        ),
    )
    return (p[0] - x) ** 2 + (p[1] - y) ** 2


def locate(p, shape):
    crossings = 0
    for a, b in get_edges(shape):
        if cross_product(a, b, p) == 0 and squared_distance(p, a, b) == 0:
            return ON
        if (a[0] > p[0]) != (b[0] > p[0]):
            crossings += (
                interpolate(a, b, Fraction(p[0] - a[0]) / (b[0] - a[0]))[1] < p[1]
            )
    return INSIDE if crossings % 2 else OUTSIDE


def intersection_fractions(p, q, shape):
    """Return the sorted fractions along segment pq where it intersects the shape's extended edges, plus 0 and 1."""
    cross_products = (
        (cross_product(a, b, p), cross_product(a, b, q)) for a, b in get_edges(shape)
    )
    intersections = {
        Fraction(start) / (start - end) for start, end in cross_products if start != end
    }
    return sorted({Fraction(0), Fraction(1)} | {t for t in intersections if 0 < t < 1})


def crosses(p, q, shape):
    locations = {
        locate(interpolate(p, q, (a + b) / 2), shape)
        for a, b in pairwise(intersection_fractions(p, q, shape))
    }
    return {INSIDE, OUTSIDE} <= locations


def relation(left, right):
    """Return the spatial relation of two shapes, or None if disjoint, by testing one point per face of their overlay."""
    edges = get_edges(left) + get_edges(right)
    vertices = {
        interpolate(a, b, t)
        for a, b in get_edges(left)
        for t in intersection_fractions(a, b, right)
    } | {tuple(a) for a, _ in edges}
    faces = set()
    for x_min, x_max in pairwise(sorted({x for x, _ in vertices})):
        x = Fraction(x_min + x_max) / 2
        y_crossings = {
            interpolate(a, b, (x - a[0]) / (b[0] - a[0]))[1]
            for a, b in edges
            if (a[0] > x) != (b[0] > x)
        }
        for y_min, y_max in pairwise(sorted(y_crossings)):
            faces.add(
                tuple(
                    locate((x, (y_min + y_max) / 2), shape) == INSIDE
                    for shape in (left, right)
                )
            )
    if (True, True) not in faces:
        return (
            "touches"
            if any(locate(p, left) == locate(p, right) == ON for p in vertices)
            else None
        )
    has_exclusive_area = (True, False) in faces, (False, True) in faces
    return {(0, 0): "equals", (0, 1): "within", (1, 0): "contains", (1, 1): "overlaps"}[
        has_exclusive_area
    ]
