"""Geometry queries for protected areas and sites."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import areas, extracts, sites
from tidemark.plans.analysis import AnalysisPipeline
from tidemark.plans.warehouse import Warehouse
from tidemark.queries import inputs
from tidemark.sources.layers import read_site_table
from tidemark.sources.tables import read_catalog


def build_buffered_areas(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Simplify each area, write it with its edge zone buffer, and return a summary of the result."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    table = Warehouse(spark, store).buffered_areas
    table.rebuild(
        areas.buffered_areas(pipeline.staged_areas), [pipeline.raw_areas], regions
    )
    return areas.describe_buffers(table.read())


def simplify_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify every polygon in the worldwide site layer with a tolerance of about 100 m."""
    return sites.simplify_sites(read_site_table(spark, data_dir))


def buffer_sites_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's extent in degrees after buffering it by 10 km in Web Mercator."""
    return sites.mercator_reach(read_site_table(spark, data_dir))


def areas_in_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return allowlist candidates: the sites intersecting each region's bounding box, with no allowlist applied."""
    matched_sites = extracts.sites_in_boxes(
        read_site_table(spark, data_dir), read_catalog(spark, data_dir)
    )
    return matched_sites.select("region", "feature_id", "site_id", "name", "iucn_cat")


def map_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounding boxes of all regions combined, of each region's areas and of each site layer file."""
    catalog = read_catalog(spark, data_dir)
    return sites.map_extents(
        catalog, inputs.stage_areas(spark, data_dir), read_site_table(spark, data_dir)
    )
