"""Queries that stage, validate and extract input data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tidemark.operators import quality, staging
from tidemark.plans import extracting, loading
from tidemark.plans.analysis import AnalysisPipeline
from tidemark.plans.warehouse import Warehouse
from tidemark.sources import landing
from tidemark.sources.tables import (
    read_catalog,
    read_landed_files,
    read_table,
    get_path_fingerprint,
)


def region_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the configured regions and their job parameters."""
    return read_catalog(spark, data_dir).frame


def month_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each region's date range into calendar months, for reports and backfills."""
    return read_catalog(spark, data_dir).month_windows()


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw events and normalize their timestamps to UTC."""
    return staging.stage_events(read_table(spark, data_dir, "raw_events"))


def stage_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fishing effort records that have a vessel id."""
    return staging.stage_effort(read_table(spark, data_dir, "raw_fishing_effort"))


def stage_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area features with the polygons that are usable in geometry operations."""
    return staging.stage_areas(read_table(spark, data_dir, "raw_mpas"))


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events within each region, returning the current version and its number of copies."""
    return staging.current_events_with_copies(stage_events(spark, data_dir))


def run_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nine not-null and uniqueness checks. Use ``quality.all_passed`` for an overall pass/fail result."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    return quality.run_data_checks(
        pipeline.staged_events,
        pipeline.staged_effort,
        pipeline.staged_areas,
        pipeline.mart,
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate event and area ids, distinguishing exact duplicates from conflicting versions."""
    return quality.duplicate_key_report(
        stage_events(spark, data_dir), stage_areas(spark, data_dir)
    )


def unreadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed event and effort files that a load would quarantine, so they can be downloaded again."""
    files = read_landed_files(spark, data_dir)
    catalog = read_catalog(spark, data_dir)
    events = landing.parse_event_files(files, catalog)
    effort = landing.parse_effort_files(files, catalog)
    return landing.unreadable(events).unionByName(landing.unreadable(effort))


def extract_region_events(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the events as JSON partitioned by region and event type, and return the distinct events written."""
    warehouse = Warehouse(spark, store)
    source_fingerprint = get_path_fingerprint(spark, f"{data_dir}/raw_events.parquet")
    extracting.extract_events(
        warehouse,
        read_catalog(spark, data_dir),
        stage_events(spark, data_dir),
        source_fingerprint,
    )
    extracted_events = warehouse.event_extracts.read()
    return extracted_events.groupBy(
        *staging.EVENT_KEY, *quality.EVENT_CONTENT_COLUMNS
    ).agg(expr("count(*) AS copies"))


def extract_monthly_effort(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Aggregate the worldwide daily effort feed into a monthly report per region."""
    warehouse = Warehouse(spark, store)
    source_fingerprint = get_path_fingerprint(spark, f"{data_dir}/daily_effort.parquet")
    daily_effort = read_table(spark, data_dir, "daily_effort")
    extracting.extract_effort(
        warehouse, read_catalog(spark, data_dir), daily_effort, source_fingerprint
    )
    return warehouse.effort_extracts.read()


def fetch_vessel_identity(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Write the registry identity records for every vessel that appears in the events."""
    registry = read_table(spark, data_dir, "vessel_registry")
    return extracting.extract_identities(
        Warehouse(spark, store), registry, stage_events(spark, data_dir)
    )


def upsert_landed_events(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert the landed files into the current events table, bootstrapping it from the raw events if it is missing."""
    warehouse = Warehouse(spark, store)
    if not warehouse.current_events.exists():
        loading.rebuild_current_events(
            warehouse, read_table(spark, data_dir, "raw_events")
        )
    catalog = read_catalog(spark, data_dir)
    files = read_landed_files(spark, data_dir)
    return loading.upsert_events(warehouse, catalog, files).drop(
        "vessel_flag", "met_vessel_id"
    )
