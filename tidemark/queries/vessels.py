"""Queries for vessel activity and the flags derived from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tidemark.operators import (
    anomalies,
    custody,
    encounters,
    estimates,
    features,
    identity,
    profiles,
    rules,
    sequences,
)
from tidemark.plans.analysis import AnalysisPipeline
from tidemark.plans.refresh import refresh_flags
from tidemark.plans.warehouse import Warehouse
from tidemark.sources.tables import read_table


def effort_by_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported fishing hours per region and vessel."""
    return features.effort_by_vessel(
        AnalysisPipeline.of_folder(spark, data_dir).staged_effort
    )


def events_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vessel's events by zone and event type."""
    return features.events_by_zone(
        AnalysisPipeline.of_folder(spark, data_dir).classified
    )


def build_vessel_mart(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Rebuild and return the vessel mart: one row of fishing hours and zone counts per region and vessel."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    table = Warehouse(spark, store).vessel_mart
    table.rebuild(pipeline.mart, [pipeline.raw_events, pipeline.raw_effort], regions)
    return table.read()


def dark_then_reappear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each vessel had a transponder gap at an area and later reappeared at the same area."""
    return features.dark_then_reappear(
        AnalysisPipeline.of_folder(spark, data_dir).activity
    )


def dark_gap_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gap and the first subsequent event for each dark-then-reappear occurrence."""
    return sequences.dark_gap_evidence(
        AnalysisPipeline.of_folder(spark, data_dir).classified
    )


def area_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vessel's consecutive events at the same area into visits."""
    return sequences.area_visits(AnalysisPipeline.of_folder(spark, data_dir).classified)


def latest_near_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's latest event in or near a protected area."""
    latest_df = anomalies.latest_near_event(
        AnalysisPipeline.of_folder(spark, data_dir).classified
    )
    return latest_df.select(
        *features.VESSEL_KEY,
        "event_id",
        "start_ts",
        "lon",
        "lat",
        "mpa_id",
        "proximity_zone",
    )


def vessel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight behaviour features per region and vessel."""
    return AnalysisPipeline.of_folder(spark, data_dir).features


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate feature quantiles per region, as a baseline for identifying outliers."""
    return estimates.estimate_feature_quantiles(vessel_features(spark, data_dir))


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's rule-based flags with a human-readable reason for each."""
    return AnalysisPipeline.of_folder(spark, data_dir).flags


def flagged_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vessels with at least one flag, along with the underlying features."""
    return rules.flagged(rules.apply_rules(vessel_features(spark, data_dir)))


def late_event_refresh(
    spark: SparkSession,
    data_dir: str,
    since: str = "2024-03-25 00:00:00",
    store: str | None = None,
) -> DataFrame:
    """Store the flags as of ``since``, apply late-arriving events, and return the vessels whose flags changed."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    warehouse = Warehouse(spark, store)
    initial_events_df = pipeline.raw_events.filter(
        col("landed_at") < lit(since).cast("timestamp_ntz")
    )
    refresh_flags(
        warehouse, pipeline.with_activity(initial_events_df, pipeline.raw_effort)
    )
    return refresh_flags(warehouse, pipeline)


def cross_region_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vessels flagged in multiple regions, a pattern that per-region results don't show."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir, detailed=True)
    return profiles.cross_region_vessels(pipeline.flags, pipeline.activity)


def identity_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vessels whose reported flag state has no matching registry record at event time."""
    events_df = AnalysisPipeline.of_folder(spark, data_dir).current_events
    return identity.count_identity_mismatches(
        events_df, read_table(spark, data_dir, "vessel_registry")
    )


def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the vessel encounter graph."""
    return encounters.encounter_groups(
        AnalysisPipeline.of_folder(spark, data_dir).current_events
    )


def encounter_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of hops in the encounter graph from each vessel to a dark-then-reappear vessel."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir, detailed=True)
    return encounters.encounter_hops(
        pipeline.activity, features.dark_then_reappear(pipeline.activity)
    )


def trace_catch_to_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return port visits where catch from a protected area may be landed, directly or via encounters at sea."""
    return custody.trace_catch_to_port(
        AnalysisPipeline.of_folder(spark, data_dir).classified
    )
