"""Douglas-Peucker (1973) ring simplification as an Arrow UDF.

The algorithm is recursive, so it cannot be written with built-in expressions. It is vectorized across
all rings in a batch, with one NumPy pass per recursion level.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tidemark.schemas import SHAPE

MIN_RING_POSITIONS = 4


def simplify_shape(
    shape: Column, tolerance: Column, restore_collapsed: bool = True
) -> Column:
    """Simplify each ring of a shape independently. The shape must contain only valid polygons.

    A ring that would collapse to fewer than four vertices is left unchanged, unless ``restore_collapsed`` is false.
    """

    @arrow_udf(SHAPE)
    def simplify_rings(shapes: pa.Array, tolerances: pa.Array) -> pa.Array:
        polygons = shapes.flatten()
        rings = polygons.flatten()
        vertices = rings.flatten()
        x, y = (axis.to_numpy() for axis in vertices.flatten())
        polygon_counts, ring_counts, vertex_counts = (
            level.value_lengths().to_numpy() for level in (shapes, polygons, rings)
        )
        ring_offsets = _offsets(vertex_counts)

        keep_mask = _douglas_peucker_mask(
            x,
            y,
            ring_offsets,
            tolerances.to_numpy().repeat(polygon_counts).repeat(ring_counts),
        )
        if restore_collapsed:
            keep_mask |= (
                np.diff(_offsets(keep_mask)[ring_offsets]) < MIN_RING_POSITIONS
            ).repeat(vertex_counts)

        result = vertices.filter(pa.array(keep_mask))
        for offsets in (
            _offsets(keep_mask)[ring_offsets],
            _offsets(ring_counts),
            _offsets(polygon_counts),
        ):
            result = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), result)
        return result

    return simplify_rings(shape, tolerance)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def _douglas_peucker_mask(
    x: np.ndarray, y: np.ndarray, ring_offsets: np.ndarray, tolerance: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the vertices to keep, for concatenated rings delimited by ``ring_offsets``."""
    first, last = ring_offsets[:-1], ring_offsets[1:] - 1
    keep_mask = np.zeros(len(x), dtype=bool)
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first, last, tolerance = (
            first[has_interior],
            last[has_interior],
            tolerance[has_interior],
        )
        sizes = last - first - 1
        starts = _offsets(sizes)[:-1]
        interior_idx = np.arange(sizes.sum()) + (first + 1 - starts).repeat(sizes)
        endpoints = (
            axis[idx].repeat(sizes) for idx in (first, last) for axis in (x, y)
        )
        distance = _distance_to_segment(x[interior_idx], y[interior_idx], *endpoints)

        max_distance = np.maximum.reduceat(distance, starts)
        farthest_idx = np.minimum.reduceat(
            np.where(distance == max_distance.repeat(sizes), interior_idx, len(x)),
            starts,
        )
        split_mask = max_distance > tolerance
        keep_mask[farthest_idx[split_mask]] = True
        first, last = np.append(first[split_mask], farthest_idx[split_mask]), np.append(
            farthest_idx[split_mask], last[split_mask]
        )
        tolerance = np.tile(tolerance[split_mask], 2)
    return keep_mask


def _distance_to_segment(x, y, x1, y1, x2, y2) -> np.ndarray:
    dx, dy = x2 - x1, y2 - y1
    squared_length = dx * dx + dy * dy
    t = np.clip(
        ((x - x1) * dx + (y - y1) * dy)
        / np.where(squared_length > 0, squared_length, 1),
        0,
        1,
    )
    return np.sqrt((x - (x1 + t * dx)) ** 2 + (y - (y1 + t * dy)) ** 2)
