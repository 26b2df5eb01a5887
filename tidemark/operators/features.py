"""Behaviour features per region and vessel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidemark.operators.skew import JoinLookup

VESSEL_KEY = ["region", "vessel_id"]
VISIT_KEY = [*VESSEL_KEY, "mpa_id"]
ACTIVITY_KEY = [*VISIT_KEY, "proximity_zone", "event_type"]

GAP_END = "if(event_type = 'gap' AND mpa_id IS NOT NULL, end_ts, NULL)"

# Event count features and their predicates. Zone counts include all event types, and the gap count includes all zones.
EVENT_COUNTS = {
    "events_inside": "proximity_zone = 'inside'",
    "events_edge": "proximity_zone = 'edge'",
    "events_outside": "proximity_zone = 'outside'",
    "gap_event_count": "event_type = 'gap'",
    "encounter_count_inside": "event_type = 'encounter' AND proximity_zone = 'inside'",
    "loitering_count_inside": "event_type = 'loitering' AND proximity_zone = 'inside'",
}

FEATURES = ("total_fishing_hours", *EVENT_COUNTS, "dark_then_reappear_count")


def aggregate_vessel_activity(
    classified_df: DataFrame, detailed: bool = False
) -> DataFrame:
    """Pre-aggregate classified events in a single pass, as the input to features and area scores.

    Returns one row per vessel, area, zone and event type, with the ``events`` count and ``last_start``.
    Gaps at an area are also grouped by ``gap_end``. If ``detailed`` is set, events at an area also keep
    their id and position, and encounters keep ``met_vessel_id``.
    """
    area_event_cols = [
        f"nvl2(mpa_id, {name}, NULL) AS {name}" for name in ("event_id", "lon", "lat")
    ]
    detail_cols = (
        [
            *area_event_cols,
            "if(event_type = 'encounter', met_vessel_id, NULL) AS met_vessel_id",
        ]
        if detailed
        else []
    )
    return (
        classified_df.filter("vessel_id IS NOT NULL")
        .groupBy(*ACTIVITY_KEY, expr(f"{GAP_END} AS gap_end"), *map(expr, detail_cols))
        .agg(expr("count(*) AS events"), expr("max(start_ts) AS last_start"))
    )


def events_by_zone(classified_df: DataFrame) -> DataFrame:
    """Count each vessel's events by zone and event type."""
    return (
        classified_df.filter("vessel_id IS NOT NULL")
        .groupBy(*VESSEL_KEY, "proximity_zone", "event_type")
        .agg(expr("count(*) AS event_count"))
    )


def sum_feature_contributions(*contribution_dfs: DataFrame) -> DataFrame:
    """Union partial feature DataFrames and sum them per vessel in a single shuffle. Missing values default to 0."""
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), contribution_dfs
    )
    sum_cols = (
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in FEATURES
        if name in unioned_df.columns
    )
    return unioned_df.groupBy(*VESSEL_KEY).agg(*sum_cols)


def _select_fishing_hours(staged_effort_df: DataFrame) -> DataFrame:
    return staged_effort_df.selectExpr(
        *VESSEL_KEY, "fishing_hours AS total_fishing_hours"
    )


def event_counts(activity_df: DataFrame) -> DataFrame:
    """Compute each activity row's contribution to the ``EVENT_COUNTS`` features."""
    count_cols = (
        f"if({condition}, events, 0) AS {name}"
        for name, condition in EVENT_COUNTS.items()
    )
    return activity_df.selectExpr(*VESSEL_KEY, *count_cols)


def effort_by_vessel(staged_effort_df: DataFrame) -> DataFrame:
    """Sum reported fishing hours per region and vessel."""
    return sum_feature_contributions(_select_fishing_hours(staged_effort_df))


def vessel_mart(activity_df: DataFrame, staged_effort_df: DataFrame) -> DataFrame:
    """Compute fishing hours and ``EVENT_COUNTS`` for every vessel present in either input."""
    return sum_feature_contributions(
        _select_fishing_hours(staged_effort_df), event_counts(activity_df)
    )


def dark_then_reappear(activity_df: DataFrame) -> DataFrame:
    """Count each vessel's gaps at an area that were followed by a non-gap event at the same area.

    A gap is followed by some event if and only if it is followed by the latest one, so gaps are compared
    with a single timestamp per vessel and area instead of being joined to every event.
    """
    area_activity_df = activity_df.filter("mpa_id IS NOT NULL")
    last_seen_df = (
        area_activity_df.filter("event_type != 'gap'")
        .groupBy(*VISIT_KEY)
        .agg(expr("max(last_start) AS seen_at"))
    )
    return (
        JoinLookup(last_seen_df, VISIT_KEY)
        .join(area_activity_df.filter("gap_end IS NOT NULL"))
        .filter("seen_at >= gap_end")
        .groupBy(*VESSEL_KEY)
        .agg(expr("sum(events) AS dark_then_reappear_count"))
    )


def vessel_features(activity_df: DataFrame, staged_effort_df: DataFrame) -> DataFrame:
    """Compute all eight ``FEATURES``: the mart's seven measures plus the dark-then-reappear count, all non-null."""
    return sum_feature_contributions(
        _select_fishing_hours(staged_effort_df),
        event_counts(activity_df),
        dark_then_reappear(activity_df),
    )
