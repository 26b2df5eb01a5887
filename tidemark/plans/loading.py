"""Load landed files into warehouse tables. Loads are idempotent: reloading the same files changes no rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tidemark.operators import extracts, sites, staging
from tidemark.operators.skew import repartition_small_scan
from tidemark.own_files import JobScope
from tidemark.plans.warehouse import WORLD_REGION, Warehouse
from tidemark.regions import RegionCatalog
from tidemark.runtime import checkpoint_dataframe, run_concurrently
from tidemark.sinks.region_table import RegionTable
from tidemark.sources import landing, layers
from tidemark.sources.site_collections import SiteCollections, UnsoundCollection
from tidemark.sources.tables import read_table, get_path_fingerprint

# Batch id and run id assigned to log rows imported from an external source.
IMPORTED = "imported"


def _list_configured_regions(df: DataFrame, catalog: RegionCatalog) -> list[str]:
    configured = df.filter(col("region").isin(catalog.names))
    return sorted(
        row.region for row in configured.select("region").distinct().collect()
    )


def _rebalance_for_write(df: DataFrame) -> DataFrame:
    """Rebalance by region so that many small input files don't produce as many small output files."""
    return df.hint("rebalance", "region")


def load_events(
    warehouse: Warehouse,
    catalog: RegionCatalog,
    files: DataFrame,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the raw events of each region that has at least one landed row. Return the unreadable files.

    Rows parsed from ``lines`` are unioned with those from ``files``. Malformed lines are quarantined separately.
    """
    parsed = _rebalance_for_write(
        landing.event_rows(landing.parse_event_files(files, catalog))
    )
    if lines is not None:
        parsed = parsed.unionByName(
            landing.event_rows(landing.parse_event_lines(lines, catalog)), True
        )
    _, non_records = warehouse.raw_events.sift(parsed, "is_record")
    return _quarantine_files_and_lines(
        warehouse.unreadable_event_files,
        warehouse.unreadable_event_lines,
        non_records,
        catalog,
    )


def load_event_lines(
    warehouse: Warehouse, catalog: RegionCatalog, lines: DataFrame
) -> DataFrame:
    """Overwrite the raw events of each region that has at least one readable line. Return the unreadable lines."""
    parsed = landing.event_rows(landing.parse_event_lines(lines, catalog))
    _, non_records = warehouse.raw_events.sift(parsed, "is_record")
    return _quarantine_records(warehouse.unreadable_event_lines, non_records, catalog)


def load_effort(
    warehouse: Warehouse,
    catalog: RegionCatalog,
    files: DataFrame,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the effort of each region with a readable line or report, even if empty; see :func:`load_events`."""
    parsed = _rebalance_for_write(
        landing.effort_rows(landing.parse_effort_files(files, catalog))
    )
    if lines is not None:
        parsed = parsed.unionByName(
            landing.effort_rows(landing.parse_effort_lines(lines, catalog)), True
        )
    loaded_regions, non_records = warehouse.raw_effort.sift(parsed, "is_record")
    warehouse.raw_effort.clear(
        set(_list_configured_regions(non_records.filter("is_readable"), catalog))
        - set(loaded_regions)
    )
    non_records = non_records.withColumn("event_type", lit(None))
    return _quarantine_files_and_lines(
        warehouse.unreadable_effort_files,
        warehouse.unreadable_effort_lines,
        non_records,
        catalog,
    )


def _quarantine_files_and_lines(
    files_table: RegionTable,
    lines_table: RegionTable,
    non_records: DataFrame,
    catalog: RegionCatalog,
) -> DataFrame:
    if "bad_line" in non_records.columns:
        _quarantine_records(
            lines_table, non_records.filter("bad_line IS NOT NULL"), catalog
        )
        non_records = non_records.filter("bad_line IS NULL")
    return _quarantine_records(files_table, non_records, catalog)


def _quarantine_records(
    table: RegionTable, non_records: DataFrame, catalog: RegionCatalog
) -> DataFrame:
    table.replace(non_records.filter("NOT is_readable"), catalog.names)
    return table.read(catalog.names)


def load_areas(
    warehouse: Warehouse,
    catalog: RegionCatalog,
    folders: Sequence[str],
    fingerprints: Mapping[str, str] | None = None,
) -> list[str]:
    """Overwrite the raw areas of each region that has GeoJSON collections under ``folders``. Return those regions.

    Files may be of any size. If one is truncated or otherwise malformed, its region is left unchanged and the file is
    recorded in ``unsound_area_files``. Features with a non-integer site id are loaded with a null id and recorded in
    ``misnumbered_areas``.
    """
    with JobScope():
        files, features = layers.read_region_collections(
            warehouse.spark, folders, catalog.names
        )
        error_counts = dict(files.groupBy("region").agg(F.count("problem")).collect())
        valid_regions = sorted(
            region for region, count in error_counts.items() if not count
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.unsound_area_files.replace(
                files.dropna(subset="problem"), list(error_counts)
            ),
            lambda: warehouse.misnumbered_areas.replace(
                layers.misnumbered(features), valid_regions
            ),
        )
        warehouse.raw_areas.replace(features, valid_regions, fingerprints)
    return valid_regions


def load_site_collection(warehouse: Warehouse, path: str) -> DataFrame:
    """Overwrite the worldwide site layer from a single FeatureCollection file of any size, and return the layer.

    If any part of the file is malformed, this raises ``UnsoundCollection`` with its path and changes nothing.
    Reloading an already loaded file is a no-op. Every feature is kept, with its valid polygons.
    """
    table = warehouse.worldwide().site_layer
    fingerprints = {WORLD_REGION: get_path_fingerprint(warehouse.spark, path)}
    if table.outdated(fingerprints):
        with JobScope():
            site_collections = SiteCollections(
                warehouse.spark, [path], strict=True
            ).require_sound()
            if site_collections.files.count() != 1:
                raise UnsoundCollection(path, "is not one visible file")
            features = layers.site_features(
                site_collections.features.withColumn("region", lit(WORLD_REGION)),
                "region",
            )
            table.replace(
                sites.decode_shapes(repartition_small_scan(features, "feature_id")),
                [WORLD_REGION],
                fingerprints,
            )
    return table.read().drop("region")


def load_extracts(warehouse: Warehouse, catalog: RegionCatalog) -> None:
    """Load both the event and effort extracts."""
    load_event_extracts(warehouse, catalog)
    load_effort_extracts(warehouse, catalog)


def load_event_extracts(warehouse: Warehouse, catalog: RegionCatalog) -> None:
    """Overwrite each region's raw events from its complete extract, even if empty, unless they already came from it."""
    pending_versions = _find_pending_extracts(
        warehouse.event_extracts, warehouse.raw_events, catalog
    )
    warehouse.raw_events.replace(
        extracts.as_raw_events(warehouse.event_extracts.read(pending_versions)),
        list(pending_versions),
        pending_versions,
    )


def load_effort_extracts(warehouse: Warehouse, catalog: RegionCatalog) -> None:
    """Like :func:`load_event_extracts`, for the raw effort."""
    pending_versions = _find_pending_extracts(
        warehouse.effort_extracts, warehouse.raw_effort, catalog
    )
    warehouse.raw_effort.replace(
        extracts.as_raw_effort(warehouse.effort_extracts.read(pending_versions)),
        list(pending_versions),
        pending_versions,
    )


def load_area_extracts(warehouse: Warehouse, catalog: RegionCatalog) -> None:
    """Like :func:`load_event_extracts`, for the raw areas. Raises ``ValueError`` if an extract is corrupt."""
    if pending_versions := _find_pending_extracts(
        warehouse.area_extracts, warehouse.raw_areas, catalog
    ):
        loaded_regions = load_areas(
            warehouse,
            catalog,
            warehouse.area_extracts.current_folders(pending_versions),
            pending_versions,
        )
        if corrupt_regions := sorted(pending_versions.keys() - loaded_regions):
            raise ValueError(
                f"The area extracts of {', '.join(corrupt_regions)} are damaged."
            )


def _find_pending_extracts(
    extract_table: RegionTable, raw_table: RegionTable, catalog: RegionCatalog
) -> dict[str, str]:
    """Return the extract version for each configured region whose raw rows did not come from its complete extract."""
    versions = {
        region: str(version)
        for region, version in extract_table.versions().items()
        if region in catalog.names
    }
    return {region: versions[region] for region in raw_table.outdated(versions)}


def upsert_events(
    warehouse: Warehouse, catalog: RegionCatalog, files: DataFrame
) -> DataFrame:
    """Upsert landed events into the current events table by key, rewriting only the affected regions.

    Returns the full table after the merge, with each row's merge ``outcome``.
    """
    landed = landing.event_rows(landing.parse_event_files(files, catalog)).filter(
        "is_record"
    )
    source = checkpoint_dataframe(staging.current_events(staging.stage_events(landed)))
    affected_regions = _list_configured_regions(source, catalog)
    merged = staging.merge_events(
        warehouse.current_events.read(affected_regions), source
    )
    warehouse.current_events.replace(
        merged.withColumnRenamed("outcome", "last_merge"), affected_regions
    )
    outcome = when(col("region").isin(affected_regions), col("last_merge")).otherwise(
        "kept"
    )
    return (
        warehouse.current_events.read()
        .withColumn("outcome", outcome)
        .drop("last_merge")
    )


def rebuild_current_events(warehouse: Warehouse, raw_events: DataFrame) -> None:
    """Rebuild the current events table from a full raw table, as the initial load for :func:`upsert_events`."""
    current = staging.current_events(staging.stage_events(raw_events))
    warehouse.current_events.replace(current.withColumn("last_merge", lit("inserted")))


def import_tables(
    warehouse: Warehouse, data_dir: str, table_names: Sequence[str] | None = None
) -> None:
    """Bootstrap a warehouse from some or all of the raw tables and logs in ``data_dir``.

    Tables that the warehouse has already written are skipped.
    """
    tables = {
        "raw_events": warehouse.raw_events,
        "raw_fishing_effort": warehouse.raw_effort,
        "raw_mpas": warehouse.raw_areas,
    }
    logs = {"anomaly_log": warehouse.anomaly_log, "run_log": warehouse.run_history}

    def import_table(name: str) -> None:
        df = read_table(warehouse.spark, data_dir, name)
        if name in tables and not tables[name].exists():
            tables[name].replace(df)
        elif name in logs and not logs[name].batches():
            logs[name].append(df.withColumn("run_id", lit(IMPORTED)), IMPORTED)

    run_concurrently(
        warehouse.spark,
        *(partial(import_table, name) for name in table_names or [*tables, *logs]),
    )
