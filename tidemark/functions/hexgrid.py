"""An equal-area grid of pointy-top hexagons.

Each region has its own grid, on a cylindrical equal-area projection whose standard parallel is the
centre latitude of the region's bounding box. The expressions read the grid parameters from two columns:
``stretch``, the cosine of that latitude, and ``side_km``. Cells use axial coordinates ``q`` and ``r``.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import array, expr

from tidemark.functions import curve

EARTH_RADIUS_KM = 6371

# Cell area at the default resolution. Each finer resolution divides the area by seven.
DEFAULT_RESOLUTION = 6
DEFAULT_CELL_KM2 = 36.1

# Vertex offsets from the centre, counter-clockwise from due north, as (cell widths east, side lengths north).
VERTEX_OFFSETS = ((0, 1), (-0.5, 0.5), (-0.5, -0.5), (0, -1), (0.5, -0.5), (0.5, 0.5))

# Axial offsets to three of the six neighbours, one from each opposite pair.
NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, -1))

_Q, _R = (f"bigint(substring_index(cell_id, ':', {end}))" for end in (1, -1))

# Z-order index of ``cell_id``, computed from its offset (column, row) coordinates.
Z_ORDER_SQL = curve.z_order_sql(f"{_Q} + shiftright({_R}, 1)", _R)

_CELL_WIDTH_KM_SQL = f"(side_km * {math.sqrt(3)}D)"


def side_km(resolution: str) -> Column:
    """Return the side length of a cell at the given resolution."""
    return expr(
        f"sqrt(2 * {DEFAULT_CELL_KM2}D * pow(7, {DEFAULT_RESOLUTION} - {resolution}) / (3 * sqrt(3)))"
    )


def grid_position() -> dict[str, Column]:
    """Project ``lon`` and ``lat`` to grid coordinates: ``across`` in cell widths and ``up`` in rows."""
    return {
        "across": expr(
            f"{EARTH_RADIUS_KM} * radians(lon) * stretch / {_CELL_WIDTH_KM_SQL}"
        ),
        "up": expr(
            f"{EARTH_RADIUS_KM} * sin(radians(lat)) / stretch / (1.5D * side_km)"
        ),
    }


def nearest_cell() -> dict[str, Column]:
    """Return ``q`` and ``r`` of the cell at a :func:`grid_position`, the nearest centre in the rows below and above."""

    def nearest_column_sql(row: str) -> str:
        return f"floor(across - {row} / 2 + 0.5D)"

    def squared_distance_sql(row: str) -> str:
        return f"3 * pow(across - {row} / 2 - {nearest_column_sql(row)}, 2) + 2.25D * pow(up - {row}, 2)"

    row_below = "floor(up)"
    row_above = "(floor(up) + 1)"
    row = f"if({squared_distance_sql(row_below)} <= {squared_distance_sql(row_above)}, {row_below}, {row_above})"
    return {"q": expr(nearest_column_sql(row)), "r": expr(row)}


def cell_id(q: str = "q", r: str = "r") -> Column:
    """Build a cell id such as '-12:40'. Ids are unique only within a region and resolution."""
    return expr(f"concat(string({q}), ':', string({r}))")


def decode_cell_id() -> dict[str, Column]:
    """Parse ``q`` and ``r`` from the ``cell_id`` column."""
    return {"q": expr(_Q), "r": expr(_R)}


def centre(rounded: bool = True) -> dict[str, Column]:
    """Return ``centre_lon`` and ``centre_lat`` of the cell ``q``, ``r``."""
    lon, lat = (
        expr(_round_coordinate_sql(coord) if rounded else coord)
        for coord in _to_lon_lat_sql(0, 0)
    )
    return {"centre_lon": lon, "centre_lat": lat}


def outline() -> Column:
    """Return the boundary of the cell ``q``, ``r`` as a closed ring of seven ``[lon, lat]`` vertices."""
    vertices = (
        ", ".join(map(_round_coordinate_sql, _to_lon_lat_sql(*offset)))
        for offset in (*VERTEX_OFFSETS, VERTEX_OFFSETS[0])
    )
    return array(*(expr(f"array({vertex})") for vertex in vertices))


def _to_lon_lat_sql(east_offset: float, north_offset: float) -> tuple[str, str]:
    x = f"{_CELL_WIDTH_KM_SQL} * (q + r / 2 + {east_offset}D)"
    y = f"side_km * (1.5D * r + {north_offset}D)"
    return (
        f"degrees({x} / ({EARTH_RADIUS_KM} * stretch))",
        f"degrees(asin(least(greatest({y} * stretch / {EARTH_RADIUS_KM}, -1), 1)))",
    )


def _round_coordinate_sql(value: str) -> str:
    return f"rint({value} * 1e7) / 1e7"
