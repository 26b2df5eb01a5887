"""An exact nearest-area join with no limit on distance.

Polygon edges are propagated through successively finer grids, only into cells that contain points. At each
level, edges that cannot be the nearest anywhere in a cell are pruned from it, so each point is compared with
only a few edges, regardless of how many its region has.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tidemark.functions.geometry import HAS_VALID_COORDINATES, distance_sql, segment
from tidemark.operators.cells import CELL_KEY, explode_polygon_edges, with_cell
from tidemark.operators.skew import JoinLookup, repartition_by_keys
from tidemark.operators.zones import ZoneClassifier
from tidemark.runtime import checkpoint_dataframe, run_concurrently

FINEST_CELL_DEGREES = 1 / 16

# Each level's cell size is FINEST_CELL_DEGREES * 2 ** n. The coarsest covers the globe in fewer than 300 cells.
LEVELS = (8, 6, 4, 2, 0)

DISTANCE_DECIMALS = 7

# Edges within this tolerance of the minimum distance may tie with the nearest edge after rounding.
_TIE_TOLERANCE = 2 * 10**-DISTANCE_DECIMALS


def nearest_area(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Add the ``mpa_id`` of the nearest area in each point's region, and ``distance_deg``.

    The distance is 0 inside an area. Ties at seven decimals go to the lexicographically smallest id. Points
    without valid coordinates, or in regions without areas, are dropped.
    """
    spark = points.sparkSession
    valid_points = points.filter(HAS_VALID_COORDINATES)
    unbuffered = polygons.withColumn("radius", lit(0.0))
    points, polygons = run_concurrently(
        spark,
        lambda: checkpoint_dataframe(valid_points),
        lambda: checkpoint_dataframe(unbuffered),
    )
    zones, candidates = run_concurrently(
        spark,
        lambda: ZoneClassifier(polygons),
        lambda: _build_candidate_lookup(points, polygons),
    )
    scale = 10**DISTANCE_DECIMALS
    distance = f"floor({distance_sql('lon', 'lat', 's')} * {scale} + 0.5D) / {scale}"
    nearest_sql = f"""array_min(concat(
        transform(holders, id -> named_struct('distance_deg', 0D, 'mpa_id', id)),
        transform(sides, s -> named_struct('distance_deg', {distance}, 'mpa_id', s.mpa_id))))"""
    return (
        candidates.join(with_cell(zones.holders(points), FINEST_CELL_DEGREES))
        .withColumn("best", expr(nearest_sql))
        .select(*points.columns, "best.mpa_id", "best.distance_deg")
    )


def _build_candidate_lookup(points: DataFrame, polygons: DataFrame) -> JoinLookup:
    """Build a lookup of the candidate nearest edges for each finest-level cell that contains a point."""
    child_cells = JoinLookup(_occupied_cells(points), ["level", *CELL_KEY])
    edges = repartition_by_keys(
        explode_polygon_edges(polygons).withColumn("side", segment()), "side"
    )
    edges = edges.selectExpr(
        "region", "mpa_id", "side", "0 AS level", "0 AS cell_x", "0 AS cell_y"
    )
    for _ in LEVELS:
        edges = _prune_candidate_edges(checkpoint_dataframe(edges), child_cells)
    edges_by_cell = edges.groupBy(*CELL_KEY).agg(
        expr("collect_list(struct(mpa_id, side.*)) AS sides")
    )
    return JoinLookup(edges_by_cell, CELL_KEY)


def _occupied_cells(points: DataFrame) -> DataFrame:
    """Return each level's non-empty cells (``x``, ``y``), keyed by their parent cell (``cell_x``, ``cell_y``)."""
    level_rows, parent = [], "0, 0"
    for level, shift in enumerate(LEVELS):
        child = f"shiftright(cell_x, {shift}), shiftright(cell_y, {shift})"
        level_rows.append(
            f"{level}, {parent}, {child}, {FINEST_CELL_DEGREES * 2**shift}D"
        )
        parent = child
    hierarchy_sql = f"stack({len(level_rows)}, {', '.join(level_rows)}) AS (level, cell_x, cell_y, x, y, size)"
    return (
        with_cell(points, FINEST_CELL_DEGREES)
        .select(*CELL_KEY)
        .distinct()
        .selectExpr("region", hierarchy_sql)
        .distinct()
    )


def _prune_candidate_edges(edges: DataFrame, child_cells: JoinLookup) -> DataFrame:
    """Join each cell's edges to its children, dropping those farther than the witness point from all four corners.

    The witness is the boundary point nearest to the child's centre. The locations closer to a point than to an
    edge form a convex set, so if the witness is closer at the corners, it is closer throughout the cell. The
    joined rows are only aggregated and filtered within their partitions; they are never shuffled or materialized.
    """
    candidates = child_cells.join(edges)
    x, y = "(x + 0.5D) * size", "(y + 0.5D) * size"
    projection = f"least(greatest(({x} - side.x) * side.ux + ({y} - side.y) * side.uy, -side.half), side.half)"
    child_key = ["x", "y", "region"]
    witnesses = (
        candidates.selectExpr(
            "*", f"{distance_sql(x, y, 'side')} AS gap", f"{projection} AS along"
        )
        .groupBy(*child_key)
        .agg(
            *(
                expr(
                    f"min_by(side.{axis} + along * side.u{axis}, gap) AS witness_{axis}"
                )
                for axis in "xy"
            )
        )
    )
    corners = [
        (f"(x + {dx}) * size", f"(y + {dy}) * size") for dx in (0, 1) for dy in (0, 1)
    ]
    is_closer_at_any_corner = " OR ".join(
        f"{distance_sql(cx, cy, 'side')} <= sqrt(pow({cx} - witness_x, 2) + pow({cy} - witness_y, 2)) + {_TIE_TOLERANCE}D"
        for cx, cy in corners
    )
    return (
        JoinLookup(witnesses, child_key)
        .join(candidates)
        .filter(is_closer_at_any_corner)
        .selectExpr(
            "region",
            "mpa_id",
            "side",
            "level + 1 AS level",
            "x AS cell_x",
            "y AS cell_y",
        )
    )
