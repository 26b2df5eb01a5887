"""Planar geometry on nested arrays.

A shape is an array of polygons, a polygon is an array of rings with the shell first, and a ring is an
array of ``struct<x, y>`` vertices. Coordinates do not wrap at the antimeridian. Functions that end in
``_sql`` return SQL expression strings, for use inside higher-order functions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

BBOX_COLUMNS = ("min_lon", "min_lat", "max_lon", "max_lat")

# True if ``lon`` and ``lat`` are within their valid ranges; false if either is null.
HAS_VALID_COORDINATES = "coalesce(abs(lat) <= 90 AND abs(lon) <= 180, false)"


def filter_valid_polygons(shape: str) -> Column:
    """Keep non-empty polygons whose rings are all closed, with at least four vertices and no null coordinates."""
    return expr(f"""
        filter(coalesce({shape}, array()), polygon -> size(polygon) > 0 AND forall(polygon, ring ->
            size(ring) >= 4
            AND get(ring, 0) = try_element_at(ring, -1)
            AND forall(ring, p -> p.x IS NOT NULL AND p.y IS NOT NULL)))""")


def vertex_count(shape: str) -> Column:
    """Count the vertices in a shape, including each ring's closing vertex."""
    return expr(
        f"""
        aggregate({shape}, 0, (total, polygon) -> aggregate(polygon, total, (n, ring) -> n + size(ring)))"""
    )


def envelope(shape: str) -> dict[str, Column]:
    """Return a shape's bounding box, keyed by ``BBOX_COLUMNS``. The values are null for an empty shape."""
    vertices = f"flatten(flatten({shape}))"
    return {
        "min_lon": expr(f"array_min({vertices}.x)"),
        "min_lat": expr(f"array_min({vertices}.y)"),
        "max_lon": expr(f"array_max({vertices}.x)"),
        "max_lat": expr(f"array_max({vertices}.y)"),
    }


def bbox_aggregates() -> list[Column]:
    """Return aggregate expressions that merge a group's ``BBOX_COLUMNS`` into one bounding box."""
    return [
        (F.min if name.startswith("min") else F.max)(name).alias(name)
        for name in BBOX_COLUMNS
    ]


def transform_vertices(shape: str, expression: str) -> Column:
    """Replace each vertex ``p`` of a shape with ``expression``."""
    return expr(
        f"transform({shape}, polygon -> transform(polygon, ring -> transform(ring, p -> {expression})))"
    )


def transform_edges_sql(expression: str) -> str:
    """Return SQL that maps each edge of ``ring``, from vertex ``a`` to vertex ``b``, to ``expression``."""
    edge_count = "greatest(size(ring) - 1, 0)"
    return f"zip_with(slice(ring, 1, {edge_count}), slice(ring, 2, {edge_count}), (a, b) -> {expression})"


def segment() -> Column:
    """Represent the edge from ``(x1, y1)`` to ``(x2, y2)`` by its midpoint, unit direction and half length.

    In this form the distance to a point needs no division and no repeated subexpression.
    """
    length = "sqrt((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1))"
    return expr(f"""named_struct(
        'x', (x1 + x2) / 2, 'y', (y1 + y2) / 2,
        'ux', coalesce(try_divide(x2 - x1, {length}), 1), 'uy', coalesce(try_divide(y2 - y1, {length}), 0),
        'half', {length} / 2)""")


def distance_sql(x: str, y: str, edge: str) -> str:
    """Return SQL for the distance from a point to a :func:`segment`."""
    parallel = f"greatest(abs(({x} - {edge}.x) * {edge}.ux + ({y} - {edge}.y) * {edge}.uy) - {edge}.half, 0D)"
    perpendicular = f"({x} - {edge}.x) * {edge}.uy - ({y} - {edge}.y) * {edge}.ux"
    return f"sqrt(pow({parallel}, 2) + pow({perpendicular}, 2))"


def orientation_sql(x1: str, y1: str, x2: str, y2: str, x: str, y: str) -> str:
    """Return SQL that is positive if ``(x, y)`` is left of the line from ``(x1, y1)`` to ``(x2, y2)``, zero if on it."""
    return f"(({x2} - {x1}) * ({y} - {y1}) - ({y2} - {y1}) * ({x} - {x1}))"


def intersects_bbox(shape: str) -> Column:
    """Check whether a shape intersects the bounding box in the row's ``BBOX_COLUMNS``, boundaries included.

    Either an edge intersects the box (their envelopes overlap and the box's corners are not all on one
    side of the edge), or the box lies entirely inside a polygon, which is tested by ray casting from a corner.
    """
    endpoints = ("a.x", "a.y", "b.x", "b.y")
    orientations = ", ".join(
        orientation_sql(*endpoints, x, y)
        for x in ("min_lon", "max_lon")
        for y in ("min_lat", "max_lat")
    )
    edge_intersects_bbox = f"""
        greatest(a.x, b.x) >= min_lon AND least(a.x, b.x) <= max_lon
        AND greatest(a.y, b.y) >= min_lat AND least(a.y, b.y) <= max_lat
        AND least({orientations}) <= 0 AND greatest({orientations}) >= 0"""
    edge_crosses_ray = f"""
        (a.y > min_lat) != (b.y > min_lat) AND ({orientation_sql(*endpoints, "min_lon", "min_lat")} > 0) = (b.y > a.y)"""

    def map_edges_sql(predicate: str) -> str:
        return f"flatten(transform(polygon, ring -> {transform_edges_sql(predicate)}))"

    return expr(
        f"""
        exists({shape}, polygon ->
            array_contains({map_edges_sql(edge_intersects_bbox)}, true)
            OR aggregate({map_edges_sql(edge_crosses_ray)}, false, (odd, passes) -> odd != passes))"""
    )
