"""Polygon clipping at tile boundaries. Coordinates are in tile widths; columns ``x`` and ``y`` identify the tile."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tidemark.functions.geometry import transform_edges_sql

_SIGNED_AREA_SQL = f"aggregate({transform_edges_sql('bigint(a.x) * b.y - bigint(b.x) * a.y')}, 0L, (area, part) -> area + part)"


def _transform_rings(shape: str, *ring_exprs: str) -> Column:
    """Apply SQL expressions over ``ring`` to every ring, in order."""
    rings_sql = "polygon"
    for ring_expr in ring_exprs:
        rings_sql = f"transform({rings_sql}, ring -> {ring_expr})"
    return expr(f"transform({shape}, polygon -> {rings_sql})")


def clip_to_strip(shape: str, axis: str) -> Column:
    """Clip closed rings to the tile's column (axis 'x') or row ('y') using Sutherland-Hodgman (1974)."""
    other_axis = "y" if axis == "x" else "x"

    def clip_half_plane_sql(comparison: str, boundary: str) -> str:
        coords = {
            axis: f"double({boundary})",
            other_axis: f"a.{other_axis} + (b.{other_axis} - a.{other_axis}) * ({boundary} - a.{axis}) / (b.{axis} - a.{axis})",
        }
        intersection = f"named_struct('x', {coords['x']}, 'y', {coords['y']})"
        a_inside, b_inside = (
            f"{endpoint}.{axis} {comparison} {boundary}" for endpoint in "ab"
        )
        output_vertices = f"""
            CASE WHEN {b_inside} THEN if({a_inside}, array(b), array({intersection}, b))
                 WHEN {a_inside} THEN array({intersection}) ELSE array() END"""
        return f"flatten({transform_edges_sql(output_vertices)})"

    close_ring = "concat(ring, slice(ring, 1, 1))"
    return _transform_rings(
        shape,
        clip_half_plane_sql(">=", axis),
        close_ring,
        clip_half_plane_sql("<=", f"({axis} + 1)"),
        close_ring,
    )


def snap_to_tile(shape: str, extent: int) -> Column:
    """Round vertices to integer tile coordinates and drop consecutive duplicates."""
    snapped = f"named_struct('x', int(rint((p.x - x) * {extent})), 'y', int(rint((p.y - y) * {extent})))"
    deduplicated = "filter(ring, (p, i) -> i = 0 OR p != get(ring, i - 1))"
    return _transform_rings(shape, f"transform(ring, p -> {snapped})", deduplicated)


def normalize_polygons(shape: str) -> Column:
    """Drop rings and polygons with no area, and give shells and holes opposite winding orders."""
    ring_with_area = f"named_struct('ring', ring, 'area', {_SIGNED_AREA_SQL})"
    shape_with_areas = (
        f"transform({shape}, polygon -> transform(polygon, ring -> {ring_with_area}))"
    )
    shell_exceeds_holes = "2 * abs(polygon[0].area) > aggregate(polygon.area, 0L, (total, area) -> total + abs(area))"
    oriented_ring = "if((r.area > 0) = (i = 0), r.ring, reverse(r.ring))"
    return expr(
        f"""
        transform(filter({shape_with_areas}, polygon -> {shell_exceeds_holes}),
                  polygon -> transform(filter(polygon, r -> r.area != 0), (r, i) -> {oriented_ring}))"""
    )
