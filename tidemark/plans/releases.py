"""Apply a new release of the protected-area layer.

A release is fingerprinted by its file names, sizes and timestamps, so a new release at the same path is detected.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from tidemark.functions.geometry import BBOX_COLUMNS
from tidemark.operators import rules
from tidemark.operators.areas import AREA_KEY
from tidemark.operators.features import VESSEL_KEY, VISIT_KEY
from tidemark.operators.staging import EVENT_KEY
from tidemark.own_files import JobScope
from tidemark.plans import extracting, loading
from tidemark.plans.stages import PipelineStages
from tidemark.plans.warehouse import WORLD_REGION, Warehouse
from tidemark.regions import RegionCatalog
from tidemark.sources import layers
from tidemark.sources.tables import get_path_fingerprint


class _AreaStateSnapshot(NamedTuple):
    """Snapshot of the tables that depend on the areas. Later writes do not affect these DataFrames."""

    areas: DataFrame
    events: DataFrame
    flagged: DataFrame

    @staticmethod
    def of(warehouse: Warehouse) -> _AreaStateSnapshot:
        matched_events = warehouse.classified_events.read().filter("mpa_id IS NOT NULL")
        return _AreaStateSnapshot(
            warehouse.buffered_areas.read(),
            matched_events,
            rules.flagged(warehouse.vessel_flags.read()),
        )


def load_release(
    warehouse: Warehouse,
    catalog: RegionCatalog,
    folder: str,
    plain_export: bool = False,
) -> list[str]:
    """Overwrite each region's raw areas from the release in ``folder`` and return the region names.

    A region with no areas in the release is cleared. Features with a non-integer site id are recorded in
    ``warehouse.worldwide().misnumbered_areas``.
    """
    with JobScope():
        site_layer = layers.read_site_layer(warehouse.spark, folder, plain_export)
        warehouse.worldwide().misnumbered_areas.replace(
            layers.misnumbered(site_layer).withColumn("region", lit(WORLD_REGION))
        )
        extracting.extract_areas(
            warehouse,
            catalog,
            site_layer,
            _build_release_label(warehouse, folder, plain_export),
        )
    loading.load_area_extracts(warehouse, catalog)
    return catalog.names


def apply_release(
    warehouse: Warehouse,
    catalog: RegionCatalog,
    folder: str,
    plain_export: bool = False,
) -> DataFrame:
    """Load a release, rebuild buffered areas, classified events and flags, and return a per-area impact report.

    Regions already on this release with the same settings are skipped. The version stamp is committed with the
    last table written, so an interrupted update is redone on the next run.
    """
    before = _AreaStateSnapshot.of(warehouse)
    release_label = _build_release_label(warehouse, folder, plain_export)
    settings_stamps = catalog.stamps(*BBOX_COLUMNS, "site_ids", "edge_buffer_km")
    stamps = {
        region: f"{settings_stamp} {release_label}"
        for region, settings_stamp in settings_stamps.items()
    }
    if stale_regions := warehouse.vessel_flags.outdated(stamps):
        load_release(warehouse, catalog.only(stale_regions), folder, plain_export)
        stages = PipelineStages(warehouse, catalog.only(stale_regions))
        stages.buffer_areas()
        stages.classify_events()
        warehouse.vessel_flags.replace(
            rules.apply_rules(stages.vessel_features()), stale_regions, stamps
        )
    return _build_impact_report(before, _AreaStateSnapshot.of(warehouse))


def _build_release_label(warehouse: Warehouse, folder: str, plain_export: bool) -> str:
    return f"{get_path_fingerprint(warehouse.spark, folder)}, {'all files' if plain_export else 'polygon layer'}"


def _build_impact_report(
    before: _AreaStateSnapshot, after: _AreaStateSnapshot
) -> DataFrame:
    """Return one row per area in either snapshot, with its ``status`` and the changes in events and flagged vessels."""
    inside_before, inside_after = (
        snapshot.events.filter("proximity_zone = 'inside'")
        for snapshot in (before, after)
    )
    newly_flagged = after.flagged.join(before.flagged, VESSEL_KEY, "left_anti")
    dfs_by_metric = {
        "areas_before": before.areas,
        "areas_after": after.areas,
        "events_before": before.events,
        "events_after": after.events,
        "newly_inside": inside_after.join(inside_before, EVENT_KEY, "left_anti"),
        "no_longer_inside": inside_before.join(inside_after, EVENT_KEY, "left_anti"),
        "newly_flagged": after.events.select(VISIT_KEY)
        .distinct()
        .join(newly_flagged, VESSEL_KEY, "left_semi"),
    }
    tagged_dfs = (
        df.select(*AREA_KEY, lit(metric).alias("kind"))
        for metric, df in dfs_by_metric.items()
    )
    status_expr = "CASE WHEN areas_before = 0 THEN 'added' WHEN areas_after = 0 THEN 'removed' ELSE 'kept' END AS status"
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(AREA_KEY)
        .agg(
            *(count_if(col("kind") == metric).alias(metric) for metric in dfs_by_metric)
        )
        .selectExpr(*AREA_KEY, status_expr, *list(dfs_by_metric)[2:])
    )
