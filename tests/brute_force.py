"""Brute-force reference implementations for verifying the geometry operators."""

import math
from fractions import Fraction
from itertools import pairwise


def sides(rings):
    return [
        (a["x"], a["y"], b["x"], b["y"]) for ring in rings for a, b in pairwise(ring)
    ]


def contains_point(rings, x, y):
    """Test whether a point is strictly inside the rings, using the even-odd rule and exact arithmetic."""
    x, y, inside = Fraction(x), Fraction(y), False
    for x1, y1, x2, y2 in (map(Fraction, edge) for edge in sides(rings)):
        if (
            (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1)
            and (x - x1) * (x - x2) <= 0
            and (y - y1) * (y - y2) <= 0
        ):
            return False
        inside ^= (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)
    return inside


def distance_to_boundary(rings, x, y):
    def distance_to_edge(x1, y1, x2, y2):
        dx, dy = x2 - x1, y2 - y1
        t = min(max(((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy or 1), 0), 1)
        return math.hypot(x - x1 - t * dx, y - y1 - t * dy)

    return min(distance_to_edge(*edge) for edge in sides(rings))


def simplify(line, tolerance):
    distances = [
        distance_to_boundary([[line[0], line[-1]]], p["x"], p["y"]) for p in line[1:-1]
    ]
    if not distances or max(distances) <= tolerance:
        return [line[0], line[-1]]
    split_index = distances.index(max(distances)) + 1
    return simplify(line[: split_index + 1], tolerance)[:-1] + simplify(
        line[split_index:], tolerance
    )


def signed_area(ring):
    return sum(x1 * y2 - x2 * y1 for x1, y1, x2, y2 in sides([ring])) / 2


def random_ring(rng, x, y, radius, num_vertices, roughness=0.2):
    """Generate a closed ring around ``(x, y)`` with a randomly jittered radius."""
    polar_coords = (
        (2 * math.pi * i / num_vertices, radius * (1 + roughness * rng.uniform(-1, 1)))
        for i in range(num_vertices)
    )
    vertices = [
        {"x": x + r * math.cos(angle), "y": y + r * math.sin(angle)}
        for angle, r in polar_coords
    ]
    return [*vertices, vertices[0]]
