"""Count events per hexagonal cell and cluster high-activity cells into fishing grounds."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    stack,
)

from tidemark.functions import curve, hexgrid
from tidemark.functions.geometry import HAS_VALID_COORDINATES
from tidemark.operators.graph import connected_components
from tidemark.operators.skew import JoinLookup
from tidemark.regions import RegionCatalog
from tidemark.runtime import checkpoint_dataframe

PYRAMID_RESOLUTIONS = (3, 4, 5, 6, 7)
HOT_FACTOR = 2


def build_region_grids(
    catalog: RegionCatalog, resolutions: Sequence[int] | None = None
) -> DataFrame:
    """Return each region's grid parameters at its configured resolution, or at each of ``resolutions``."""
    resolution = (
        col("resolution") if resolutions is None else explode(lit(list(resolutions)))
    )
    grids = catalog.frame.select(
        "region",
        expr("cos(radians((min_lat + max_lat) / 2)) AS stretch"),
        resolution.alias("resolution"),
    )
    return broadcast(grids.withColumn("side_km", hexgrid.side_km("resolution")))


def assign_cells(points: DataFrame, grids: DataFrame) -> DataFrame:
    """Add ``resolution`` and ``cell_id``, returning one row per point and grid.

    Points without valid coordinates or a configured region are dropped.
    """
    return (
        points.filter(HAS_VALID_COORDINATES)
        .join(grids, "region")
        .withColumns(hexgrid.grid_position())
        .withColumns(hexgrid.nearest_cell())
        .select(*points.columns, "resolution", hexgrid.cell_id().alias("cell_id"))
    )


def count_hotspots(points: DataFrame, cell_col: str = "cell_id") -> DataFrame:
    """Count points per region and cell as ``intensity``. ``cell_col`` can come from any grid system."""
    return points.groupBy("region", cell_col).agg(expr("count(*) AS intensity"))


def build_hotspot_pyramid(events: DataFrame, grids: DataFrame) -> DataFrame:
    """Count hotspots at every resolution in ``grids``. The grids don't nest, so each is aggregated from the events."""
    return (
        assign_cells(events, grids)
        .groupBy("region", "resolution", "cell_id")
        .agg(
            expr("count(*) AS intensity"),
            expr("count_if(event_type = 'fishing') AS fishing_events"),
            expr("count_if(event_type = 'gap') AS gap_events"),
        )
    )


def with_geometry(
    cells: DataFrame, grids: DataFrame, rounded_centre: bool = True
) -> DataFrame:
    """Add each cell's ``centre_lon``, ``centre_lat`` and closed ``ring``, in degrees to seven decimals."""
    return (
        cells.join(
            grids, [key for key in ("region", "resolution") if key in cells.columns]
        )
        .withColumns(hexgrid.decode_cell_id())
        .withColumns({**hexgrid.centre(rounded_centre), "ring": hexgrid.outline()})
        .select(*cells.columns, "centre_lon", "centre_lat", "ring")
    )


def compute_curve_ranges(
    grid: DataFrame, bbox: Sequence[float]
) -> list[tuple[int, int]]:
    """Return ``hexgrid.Z_ORDER_SQL`` ranges covering every cell of one region's grid whose centre is in ``bbox``."""
    corners = grid.select(
        "*", stack(lit(2), *(lit(float(bound)) for bound in bbox)).alias("lon", "lat")
    )
    south_west, north_east = sorted(
        corners.select(*hexgrid.grid_position().values()).collect()
    )
    columns, rows = (
        range(math.floor(low) - 1, math.ceil(high) + 2)
        for low, high in zip(south_west, north_east)
    )
    return curve.get_covering_ranges(columns, rows)


def cluster_hotspots(hotspots: DataFrame, hot_factor: float = HOT_FACTOR) -> DataFrame:
    """Cluster adjacent cells whose intensity is at least ``hot_factor`` times their region's mean.

    Returns one row per hot cell. ``cluster_id`` is the id of the cluster's highest-intensity cell.
    """
    hotspots = checkpoint_dataframe(hotspots)
    totals = hotspots.groupBy("region").agg(
        expr("count(*) AS cells"), expr("sum(intensity) AS events")
    )
    hot_cells = (
        JoinLookup(totals, ["region"])
        .join(hotspots)
        .filter(f"intensity * cells >= {hot_factor} * events")
        .selectExpr(
            "region", "cell_id", "intensity", "concat(cell_id, ' ', region) AS node"
        )
    )
    neighbour_ids = array(
        *(
            hexgrid.cell_id(f"q + {dq}", f"r + {dr}")
            for dq, dr in hexgrid.NEIGHBOUR_OFFSETS
        )
    )
    edges = (
        hot_cells.withColumns(hexgrid.decode_cell_id())
        .withColumn("beside", explode(neighbour_ids))
        .selectExpr("node", "concat(beside, ' ', region) AS other")
        .join(hot_cells.selectExpr("node AS other"), "other", "left_semi")
    )
    members = checkpoint_dataframe(
        hot_cells.join(connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    clusters = members.groupBy("component").agg(
        expr("min(struct(-intensity, cell_id)).cell_id AS cluster_id"),
        expr("count(*) AS cluster_cells"),
        expr("sum(intensity) AS cluster_intensity"),
    )
    return JoinLookup(clusters, ["component"]).join(members).drop("component", "node")
