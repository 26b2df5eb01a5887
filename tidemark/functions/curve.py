"""Z-order (Morton) encoding of grid cells, which lets a few contiguous index ranges cover a rectangle."""

from __future__ import annotations

# Columns and rows from -ORIGIN to ORIGIN - 1 can be encoded.
COORDINATE_BITS = 31
ORIGIN = 2 ** (COORDINATE_BITS - 1)


def z_order_sql(column: str, row: str) -> str:
    """Return SQL for a cell's Z-order index, interleaving column and row bits by parsing binary digits as base 4."""
    even_bits, odd_bits = (
        f"bigint(conv(bin({axis} + {ORIGIN}L), 4, 10))" for axis in (column, row)
    )
    return f"({even_bits} + 2 * {odd_bits})"


def get_covering_ranges(
    columns: range, rows: range, max_ranges: int = 16
) -> list[tuple[int, int]]:
    """Return at most ``max_ranges`` inclusive Z-order ranges covering a rectangle, possibly with a few extra cells.

    Partially overlapping quadrants are subdivided until there are too many, then the closest ranges are merged.
    """

    def overlap_area(west: int, south: int, side: int) -> int:
        overlaps = (
            min(span.stop, low + side) - max(span.start, low)
            for span, low in ((columns, west), (rows, south))
        )
        return max(next(overlaps), 0) * max(next(overlaps), 0)

    ranges, partial_quadrants, side = [], [(-ORIGIN, -ORIGIN, 0)], 2**COORDINATE_BITS
    while 0 < len(partial_quadrants) <= 16 * max_ranges:
        side //= 2
        quadrants = [
            (x + n % 2 * side, y + n // 2 * side, z + n * side**2)
            for x, y, z in partial_quadrants
            for n in range(4)
        ]
        ranges += [
            (z, z + side**2 - 1)
            for x, y, z in quadrants
            if overlap_area(x, y, side) == side**2
        ]
        partial_quadrants = [
            (x, y, z) for x, y, z in quadrants if 0 < overlap_area(x, y, side) < side**2
        ]
    ranges = sorted(ranges + [(z, z + side**2 - 1) for _, _, z in partial_quadrants])
    gaps = sorted(
        ((ranges[n][0] - ranges[n - 1][1], n) for n in range(1, len(ranges))),
        reverse=True,
    )
    starts = (
        [0, *sorted(n for width, n in gaps[: max_ranges - 1] if width > 1)]
        if ranges
        else []
    )
    return [
        (ranges[start][0], ranges[end - 1][1])
        for start, end in zip(starts, [*starts[1:], len(ranges)])
    ]
