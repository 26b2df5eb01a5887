"""Conversion between shapes and GeoJSON."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    get_json_object,
    lit,
    struct,
    when,
)

from tidemark.functions.geometry import transform_vertices
from tidemark.functions.text import parse_strict_json

_RINGS_SCHEMA = "array<array<array<double>>>"


def parse_polygon_coordinates(geometry: str) -> Column:
    """Parse GeoJSON Polygon or MultiPolygon coordinates into an array of polygons; null for any other input."""
    geometry_type = get_json_object(geometry, "$.type")
    polygon = parse_strict_json(geometry, f"struct<coordinates:{_RINGS_SCHEMA}>")[
        "coordinates"
    ]
    multipolygon = parse_strict_json(
        geometry, f"struct<coordinates:array<{_RINGS_SCHEMA}>>"
    )["coordinates"]
    return when(geometry_type == "Polygon", array_compact(array(polygon))).when(
        geometry_type == "MultiPolygon", multipolygon
    )


def coordinates_to_shape(coordinates: str) -> Column:
    """Convert the output of :func:`parse_polygon_coordinates` to a shape, dropping any Z coordinate."""
    return transform_vertices(
        coordinates, "named_struct('x', get(p, 0), 'y', get(p, 1))"
    )


def shape_to_coordinates(shape: str) -> Column:
    """Convert a shape to MultiPolygon coordinates."""
    return transform_vertices(shape, "array(p.x, p.y)")


def feature(
    feature_id: str, properties: dict[str, str], geometry_type: str, coordinates: Column
) -> Column:
    """Build a struct that serializes to a GeoJSON Feature. ``properties`` maps keys to column names."""
    return struct(
        lit("Feature").alias("type"),
        col(feature_id).alias("id"),
        struct(*(col(column).alias(key) for key, column in properties.items())).alias(
            "properties"
        ),
        struct(
            lit(geometry_type).alias("type"), coordinates.alias("coordinates")
        ).alias("geometry"),
    )
