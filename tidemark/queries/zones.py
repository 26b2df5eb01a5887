"""Spatial queries that relate events and fishing effort to protected areas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators import areas, estimates, nearest, profiles
from tidemark.operators.screen import ZoneBitmapFilter
from tidemark.operators.staging import EVENT_KEY
from tidemark.operators.zones import (
    MercatorZoneClassifier,
    ZoneClassifier,
    with_area_names,
)
from tidemark.plans.analysis import AnalysisPipeline
from tidemark.plans.warehouse import Warehouse
from tidemark.runtime import run_concurrently
from tidemark.sources.tables import read_catalog


def classify_events(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Classify every current event as inside, on the edge of, or outside a protected area, and store the result."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    table = Warehouse(spark, store).classified_events
    table.rebuild(
        with_area_names(pipeline.classified, pipeline.staged_areas),
        [pipeline.raw_events],
        regions,
    )
    return table.read()


def event_area_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event-area pair where the event is inside the area or within 10 km of it."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    return pipeline.zones.matches(pipeline.current_places).select(
        *EVENT_KEY, "mpa_id", "is_inside"
    )


def unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that match no area or edge zone, including those without a valid position."""
    unmatched_df = AnalysisPipeline.of_folder(spark, data_dir).classified.filter(
        "mpa_id IS NULL"
    )
    return unmatched_df.select(*EVENT_KEY, "event_type", "lat", "lon", "vessel_id")


def classify_events_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify events against unsimplified areas, measuring the edge zone in Web Mercator metres."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    events_df = pipeline.current_events.select(
        *EVENT_KEY, "event_type", "lat", "lon", "vessel_id"
    )
    return MercatorZoneClassifier(pipeline.staged_areas).classify(events_df)


def approx_zone_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each event's zone using a bitmap with no false negatives and about 1 km of boundary error."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    return (
        ZoneBitmapFilter(pipeline.polygons)
        .classify(pipeline.current_places)
        .select(*EVENT_KEY, "proximity_zone")
    )


def nearest_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's nearest protected area and the distance to it, with no limit on the search radius."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    positions_df = pipeline.current_places.select(*EVENT_KEY, "lon", "lat")
    return nearest.nearest_area(positions_df, pipeline.polygons).drop("lon", "lat")


def zone_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the degree-based and Mercator-based classifiers disagree in each region."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    classifiers = run_concurrently(
        spark,
        lambda: pipeline.zones,
        lambda: MercatorZoneClassifier(pipeline.staged_areas),
    )
    return profiles.zone_method_comparison(pipeline.current_events, *classifiers)


def buffer_width_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the edge buffer width affects the number of events and vessels near an area."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    return profiles.buffer_width_sweep(pipeline.current_events, pipeline.polygons)


def area_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise activity in and around every area, counting an event once per matching area."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    return profiles.area_activity_profile(
        pipeline.zones.matches(pipeline.current_events), pipeline.staged_areas
    )


def area_top_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five vessels seen most often at each area."""
    return profiles.area_top_visitors(
        AnalysisPipeline.of_folder(spark, data_dir).classified
    )


def approx_area_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct vessel count near each area by month, with totals across months and areas."""
    return estimates.estimate_area_reach(
        AnalysisPipeline.of_folder(spark, data_dir).classified
    )


def effort_near_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reported fishing hours inside each area and in its edge zone."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    return profiles.effort_near_areas(pipeline.raw_effort, pipeline.zones)


def no_take_fishing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vessels that fished inside no-take (strictly protected) areas."""
    pipeline = AnalysisPipeline.of_folder(spark, data_dir)
    no_take_classifier = ZoneClassifier(
        areas.buffer_polygons(areas.filter_no_take_areas(pipeline.staged_areas))
    )
    return profiles.fishing_inside(pipeline.current_events, no_take_classifier)


def flag_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how much of each flag state's activity is in or near protected areas."""
    return profiles.flag_state_summary(
        AnalysisPipeline.of_folder(spark, data_dir).classified
    )


def monthly_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month trend in activity inside protected areas for each region."""
    return profiles.monthly_zone_trend(
        AnalysisPipeline.of_folder(spark, data_dir).classified,
        read_catalog(spark, data_dir),
    )
