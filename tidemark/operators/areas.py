"""Represent protected areas as simplified polygons with an edge buffer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, count, explode, expr, lit

from tidemark.functions.geometry import envelope, vertex_count
from tidemark.functions.simplify import simplify_shape
from tidemark.functions.text import normalize_code
from tidemark.regions import DEFAULT_EDGE_BUFFER_KM, RegionCatalog

AREA_KEY = ["region", "mpa_id"]

KM_PER_DEGREE = 111.0
SIMPLIFY_TOLERANCE = 0.001

# IUCN categories that prohibit all fishing.
NO_TAKE_CATEGORIES = ("IA", "IB", "II")


def explode_area_polygons(staged_areas_df: DataFrame) -> DataFrame:
    """Explode areas into one row per distinct polygon (``rings``), with its occurrence count in ``copies``.

    ``polygon_id`` is computed before simplification, which can make distinct polygons identical.
    """
    return (
        staged_areas_df.select(*AREA_KEY, explode("geom").alias("rings"))
        .groupBy(*AREA_KEY, "rings")
        .agg(count("*").alias("copies"))
        .withColumn(
            "polygon_id",
            expr("xxhash64(mpa_id, transform(rings, ring -> size(ring)), rings)"),
        )
    )


def get_area_names(areas_df: DataFrame) -> DataFrame:
    """Return one row per area with its lexicographically smallest name."""
    return areas_df.groupBy(*AREA_KEY).agg(F.min("mpa_name").alias("mpa_name"))


def buffer_polygons(
    staged_areas_df: DataFrame,
    edge_buffer_km: float = DEFAULT_EDGE_BUFFER_KM,
    tolerance: float = SIMPLIFY_TOLERANCE,
) -> DataFrame:
    """Simplify each polygon and add its edge buffer ``radius``, in planar degrees.

    The buffer is never materialized as a geometry: it is defined as all points within ``radius`` of the polygon.
    Areas keep one row per polygon, so row size does not grow with an area's number of features.
    """
    return explode_area_polygons(staged_areas_df).withColumns(
        {
            "rings": simplify_shape(array("rings"), lit(float(tolerance)))[0],
            "radius": lit(edge_buffer_km / KM_PER_DEGREE),
        }
    )


def buffered_areas(
    staged_areas_df: DataFrame, edge_buffer_km: float = DEFAULT_EDGE_BUFFER_KM
) -> DataFrame:
    """Join area names to the output of :func:`buffer_polygons`. Areas are stored in this form."""
    return buffer_polygons(staged_areas_df, edge_buffer_km).join(
        get_area_names(staged_areas_df), AREA_KEY
    )


def with_configured_radius(buffered_df: DataFrame, catalog: RegionCatalog) -> DataFrame:
    """Filter polygons to the configured regions and set ``radius`` from each region's edge buffer."""
    radii_df = catalog.frame.selectExpr(
        "region", f"edge_buffer_km / {KM_PER_DEGREE}D AS radius"
    )
    return buffered_df.drop("radius").join(broadcast(radii_df), "region")


def describe_buffers(buffered_df: DataFrame) -> DataFrame:
    """Summarize each buffered area with its polygon and vertex counts and the bounding box of its buffer."""
    return (
        buffered_df.withColumns(
            {"positions": vertex_count("array(rings)"), **envelope("array(rings)")}
        )
        .groupBy(*AREA_KEY, "mpa_name")
        .agg(
            expr("int(sum(copies)) AS polygon_count"),
            expr("int(sum(copies * positions)) AS vertex_count"),
            expr("max(radius) AS radius"),
            expr("min(min_lon - radius) AS min_lon"),
            expr("min(min_lat - radius) AS min_lat"),
            expr("max(max_lon + radius) AS max_lon"),
            expr("max(max_lat + radius) AS max_lat"),
        )
    )


def filter_no_take_areas(staged_areas_df: DataFrame) -> DataFrame:
    """Keep all features of the areas that have at least one feature in a no-take category."""
    no_take_keys_df = (
        staged_areas_df.filter(
            normalize_code("iucn_category").isin(*NO_TAKE_CATEGORIES)
        )
        .select(*AREA_KEY)
        .distinct()
    )
    return staged_areas_df.join(no_take_keys_df, AREA_KEY, "left_semi")
