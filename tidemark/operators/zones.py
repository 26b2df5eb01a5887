"""Classify points as inside, on the edge of, or outside protected areas."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tidemark.functions import mercator
from tidemark.functions.barrier import pushdown_barrier
from tidemark.operators.areas import AREA_KEY, get_area_names, explode_area_polygons
from tidemark.operators.grid import (
    HOLDS,
    REACHES,
    GridIndex,
    PolygonGridIndex,
    labels_sql,
)
from tidemark.operators.skew import JoinLookup
from tidemark.regions import DEFAULT_EDGE_BUFFER_KM
from tidemark.runtime import checkpoint_dataframe, run_concurrently


class ZoneClassifier:
    """Classifies points against indexed buffered polygons. Reusable across batches and streams.

    Points must have ``region``, ``lon`` and ``lat`` columns, and are only matched to areas in their own region.
    """

    def __init__(self, areas: DataFrame | GridIndex):
        """``areas`` is either a DataFrame of buffered polygons or a prebuilt grid index of them."""
        self._grid = areas if isinstance(areas, GridIndex) else PolygonGridIndex(areas)

    def classify(self, points: DataFrame, like: DataFrame | None = None) -> DataFrame:
        """Add each point's ``proximity_zone`` and ``mpa_id``.

        Inside takes precedence over edge, and ties go to the lexicographically smallest area id.
        A point on a polygon boundary is classified as edge. A point without a valid location is outside.

        If the areas are too large to broadcast, skewed join keys are detected from ``points``, or from ``like``,
        a similarly distributed DataFrame, if given.
        """
        zone_sql = f"CASE best.relation WHEN {HOLDS} THEN 'inside' WHEN {REACHES} THEN 'edge' ELSE 'outside' END"
        closest = self._grid.closest(points, "best", like)
        return closest.selectExpr(
            *points.columns, "best.label AS mpa_id", f"{zone_sql} AS proximity_zone"
        )

    def holders(self, points: DataFrame) -> DataFrame:
        """Add a ``holders`` column with the ids of all areas that contain each point."""
        with_relations = self._grid.relate(points, "around")
        return with_relations.selectExpr(
            *points.columns, f"{labels_sql('around', HOLDS)} AS holders"
        )

    def matches(self, points: DataFrame) -> DataFrame:
        """Return one row per point and matching area (inside or edge), with ``is_inside`` and ``match_count``.

        ``match_count`` is the total number of areas that the point matches.
        """
        return (
            self._grid.relate(points, "around")
            .withColumn(
                "matched", pushdown_barrier(expr(labels_sql("around", REACHES)))
            )
            .selectExpr("*", "explode(matched) AS mpa_id")
            .selectExpr(
                *points.columns,
                "mpa_id",
                f"array_contains(around, named_struct('relation', {HOLDS}, 'label', mpa_id)) AS is_inside",
                "size(matched) AS match_count",
            )
        )


class MercatorZoneClassifier:
    """Like :class:`ZoneClassifier`, but uses unsimplified areas and measures the edge buffer in Web Mercator metres.

    A segment that is straight in lon/lat is not straight after projection, so each coordinate system has its own index.
    """

    def __init__(
        self, staged_areas: DataFrame, edge_buffer_km: float = DEFAULT_EDGE_BUFFER_KM
    ):
        polygons = checkpoint_dataframe(explode_area_polygons(staged_areas))
        exclusive_radius = lit(math.nextafter(mercator.from_km(edge_buffer_km), 0))
        projected = polygons.withColumns(
            {"rings": mercator.project_polygon("rings"), "radius": exclusive_radius}
        )
        self._in_degrees, self._projected = run_concurrently(
            polygons.sparkSession,
            lambda: PolygonGridIndex(polygons.withColumn("radius", lit(0.0))),
            lambda: PolygonGridIndex(projected, filled=False),
        )

    def classify(
        self, points: DataFrame, output_col: str = "proximity_zone"
    ) -> DataFrame:
        """Add each point's zone as ``output_col``. No area id is added."""
        zone_sql = f"""
            CASE WHEN array_min(plain.relation) = {HOLDS} THEN 'inside'
                 WHEN array_min(projected.relation) <= {REACHES} THEN 'edge' ELSE 'outside' END"""
        with_lonlat_relations = self._in_degrees.relate(points, "plain").withColumn(
            "northing", expr(mercator.northing_sql("lat"))
        )
        with_relations = self._projected.relate(
            with_lonlat_relations, "projected", y="northing"
        )
        return with_relations.selectExpr(*points.columns, f"{zone_sql} AS {output_col}")


def with_area_names(classified: DataFrame, areas: DataFrame) -> DataFrame:
    """Add ``mpa_name`` by left-joining to the staged or buffered ``areas``."""
    return JoinLookup(get_area_names(areas), AREA_KEY).join(classified, "left")
