"""Helpers for indexing polygon edges in a grid of square cells.

An index *entry* describes one polygon within one cell. Point-in-polygon tests use the even-odd rule, counting the edges
crossed by a ray cast east from the point. Edges that intersect the cell (``outline``) are tested individually. For all
edges further east, the entry stores the crossing parity along the cell's southern boundary (``odd``) and the latitudes
at which that parity changes (``flips``), which are where the outline exits the cell to the east.

Either the whole cell is within the polygon's buffer radius (``in_reach``), or ``fringe`` lists the edges whose buffer
covers part of it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tidemark.functions.geometry import HAS_VALID_COORDINATES, distance_sql

CELL_KEY = ["cell_x", "cell_y", "region"]
ENTRY_KEY = [*CELL_KEY, "polygon_id", "label"]

# Padding applied when assigning edges to cells, to absorb floating-point rounding errors.
EPSILON = 1e-9

# No valid point exceeds this bound, even after projection. Clamping to it stops outliers from generating extra cells.
MAX_ABS_COORDINATE = 360


def cell_index_sql(coordinate: str, size: float | str) -> str:
    """Return SQL for the index of the grid row or column that contains a coordinate."""
    return f"int(floor(least(greatest({coordinate}, -{MAX_ABS_COORDINATE}D), {MAX_ABS_COORDINATE}D) / double({size})))"


def with_cell(points_df: DataFrame, size: float, y_col: str = "lat") -> DataFrame:
    """Add ``cell_x`` and ``cell_y``. Points without valid coordinates get a null ``cell_x`` and match no cell."""
    return points_df.selectExpr(
        "*",
        f"if({HAS_VALID_COORDINATES}, {cell_index_sql('lon', size)}, NULL) AS cell_x",
        f"{cell_index_sql(y_col, size)} AS cell_y",
    )


def explode_polygon_edges(polygons_df: DataFrame) -> DataFrame:
    """Explode ``rings`` into one row per edge, from ``(x1, y1)`` to ``(x2, y2)`` with ``y1 <= y2``."""
    passthrough_cols = [name for name in polygons_df.columns if name != "rings"]
    vertex_pairs = (
        "arrays_zip(slice(ring, 1, size(ring) - 1), slice(ring, 2, size(ring) - 1))"
    )
    return (
        polygons_df.selectExpr(*passthrough_cols, "explode_outer(rings) AS ring")
        .selectExpr(*passthrough_cols, f"inline({vertex_pairs}) AS (a, b)")
        .selectExpr(
            *passthrough_cols,
            "if(a.y <= b.y, a.x, b.x) AS x1",
            "least(a.y, b.y) AS y1",
            "if(a.y <= b.y, b.x, a.x) AS x2",
            "greatest(a.y, b.y) AS y2",
        )
    )


class CellSql:
    """SQL expressions for a grid cell (``cell_x``, ``cell_y``) of the given ``size`` and an edge in the same row."""

    def __init__(self, size: float):
        self.size = size
        self.west = f"(cell_x * {size}D)"
        self.east = f"((cell_x + 1) * {size}D)"
        self.south = f"(cell_y * {size}D)"
        self.north = f"((cell_y + 1) * {size}D)"
        self.centre = f"((cell_x + 0.5D) * {size}D)", f"((cell_y + 0.5D) * {size}D)"
        self.to_corner = f"{size / math.sqrt(2) + EPSILON}D"

        self.gap = distance_sql(*self.centre, "side")
        self.meets_row = f"y2 >= {self.south} AND y1 <= {self.north}"
        self.crosses_south = f"y1 <= {self.south} AND y2 > {self.south}"

    def columns_within(self, margin: str = f"{EPSILON}D") -> tuple[str, str]:
        """Return SQL for the first and last cell in the grid row that lie within ``margin`` of the edge."""
        y_bounds = {0: f"{self.south} - {margin}", 1: f"{self.north} + {margin}"}
        fractions = (
            f"if(y1 = y2, {endpoint}, ({y} - y1) / (y2 - y1))"
            for endpoint, y in y_bounds.items()
        )
        clipped_xs = ", ".join(
            f"x1 + (x2 - x1) * least(greatest({fraction}, 0D), 1D)"
            for fraction in fractions
        )
        return cell_index_sql(
            f"least({clipped_xs}) - {margin}", self.size
        ), cell_index_sql(f"greatest({clipped_xs}) + {margin}", self.size)

    def entry(self) -> str:
        """Return SQL for the entry struct, built from same-named columns. Fully interior cells need no ``fringe``."""
        exit_latitudes = (
            f"filter(outline, s -> s.x{endpoint} >= {self.east} AND s.y{endpoint} > {self.south}).y{endpoint}"
            for endpoint in "12"
        )
        fringe = "if(odd AND size(outline) = 0, array(), fringe) AS fringe"
        return f"struct(label, odd, concat({', '.join(exit_latitudes)}) AS flips, outline, in_reach, radius, {fringe})"
