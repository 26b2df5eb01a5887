"""Queries that build hotspots and map layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import estimates, extracts, hotspots, staging, tiles
from tidemark.plans import mapping
from tidemark.plans.serving import ResultViews
from tidemark.plans.warehouse import Warehouse
from tidemark.queries import DEFAULT_REGION, inputs
from tidemark.regions import RegionCatalog
from tidemark.runtime import checkpoint_dataframe
from tidemark.sources.layers import read_hotspot_features, read_site_table
from tidemark.sources.tables import read_catalog

# Default map viewport as (west, south, east, north).
DEFAULT_BBOX = (-35, 48, -26, 54)


def _catalog(spark: SparkSession, data_dir: str) -> RegionCatalog:
    return read_catalog(spark, data_dir).standardised()


def _load_event_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.current_places(inputs.stage_events(spark, data_dir))


def _load_events_with_cells(
    spark: SparkSession, data_dir: str, catalog: RegionCatalog
) -> DataFrame:
    return hotspots.assign_cells(
        _load_event_locations(spark, data_dir), hotspots.build_region_grids(catalog)
    )


def _compute_hotspots(
    spark: SparkSession, data_dir: str, catalog: RegionCatalog
) -> DataFrame:
    return hotspots.count_hotspots(_load_events_with_cells(spark, data_dir, catalog))


def _load_region_sites(
    spark: SparkSession, data_dir: str, catalog: RegionCatalog
) -> DataFrame:
    return extracts.region_areas(read_site_table(spark, data_dir), catalog)


def assign_hex_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event with coordinates to a cell in its region's equal-area hexagonal grid."""
    return _load_events_with_cells(spark, data_dir, _catalog(spark, data_dir)).select(
        *staging.EVENT_KEY, "cell_id"
    )


def build_hotspots(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Count the events per grid cell and write the result."""
    warehouse = Warehouse(spark, store)
    mapping.store_hotspots(
        warehouse, _catalog(spark, data_dir), _load_event_locations(spark, data_dir)
    )
    return warehouse.hotspots.read()


def hex_cell_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the center and boundary of each hotspot cell."""
    catalog = _catalog(spark, data_dir)
    return hotspots.with_geometry(
        _compute_hotspots(spark, data_dir, catalog).drop("intensity"),
        hotspots.build_region_grids(catalog),
    )


def hotspots_in_bbox(
    spark: SparkSession,
    data_dir: str,
    region: str = DEFAULT_REGION,
    box: Sequence[float] | None = DEFAULT_BBOX,
) -> DataFrame:
    """Return a region's hotspot cells within a bounding box, served from a Z-ordered scratch table."""
    catalog = _catalog(spark, data_dir).only([region])
    warehouse = Warehouse(spark)
    mapping.store_hotspots(warehouse, catalog, _load_event_locations(spark, data_dir))
    return ResultViews(warehouse, catalog).hotspots(region, box)


def hotspot_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hotspots at five grid resolutions for a zoomable map."""
    grids = hotspots.build_region_grids(
        _catalog(spark, data_dir), hotspots.PYRAMID_RESOLUTIONS
    )
    return hotspots.build_hotspot_pyramid(_load_event_locations(spark, data_dir), grids)


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent high-intensity cells into fishing grounds that patrols can target."""
    return hotspots.cluster_hotspots(
        _compute_hotspots(spark, data_dir, _catalog(spark, data_dir))
    )


def approx_cell_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vessel count per hotspot cell, to distinguish a fleet from one highly active vessel."""
    events = staging.current_events(inputs.stage_events(spark, data_dir))
    return estimates.estimate_vessels_per_cell(
        hotspots.assign_cells(
            events, hotspots.build_region_grids(_catalog(spark, data_dir))
        )
    )


def export_hotspot_geojson(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write each region's hotspots as GeoJSON FeatureCollections and return the features written."""
    catalog = _catalog(spark, data_dir)
    warehouse = Warehouse(spark, store)
    mapping.export_hotspot_geojson(
        warehouse,
        catalog,
        checkpoint_dataframe(_compute_hotspots(spark, data_dir, catalog)),
    )
    return read_hotspot_features(spark, warehouse.hotspot_geojson.current_folders())


def export_hotspot_tiles(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the hotspot cells per map tile at every zoom level, downsampling tiles with too many cells."""
    catalog = _catalog(spark, data_dir)
    warehouse = Warehouse(spark, store)
    mapping.export_hotspot_tiles(
        warehouse,
        catalog,
        checkpoint_dataframe(_compute_hotspots(spark, data_dir, catalog)),
    )
    return warehouse.hotspot_tiles.read().drop("ring")


def export_area_tiles(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write each region's site geometries, simplified per zoom level, and return the sites in each map tile."""
    catalog = _catalog(spark, data_dir)
    warehouse = Warehouse(spark, store)
    mapping.export_area_tiles(
        warehouse, catalog, _load_region_sites(spark, data_dir, catalog)
    )
    tile_shapes = tiles.shapes_per_tile(warehouse.area_tiles.read())
    return tile_shapes.select(
        *tiles.TILE_KEY, "feature_id", "site_id", "polygon_count", "vertex_count"
    )


def clip_display_tiles(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    max_zoom: int | None = None,
) -> DataFrame:
    """Write render-ready tiles of each region's sites, clipped to tile boundaries and snapped to the tile grid."""
    catalog = _catalog(spark, data_dir)
    warehouse = Warehouse(spark, store)
    mapping.export_clipped_tiles(
        warehouse, catalog, _load_region_sites(spark, data_dir, catalog), max_zoom
    )
    return warehouse.clipped_tiles.read()
