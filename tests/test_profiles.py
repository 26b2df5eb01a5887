from datetime import date

import pytest

from tests.builders import (
    box,
    make_catalog,
    classified_event,
    frame,
    raw_area,
    raw_event,
)
from tests.compare import collect_tuples
from tidemark import schemas
from tidemark.operators import areas, profiles
from tidemark.operators.zones import ZoneClassifier
from tidemark.plans.analysis import AnalysisPipeline

IN_BOTH = (1.5, 0.5)
IN_FIRST = (0.5, 0.5)
SEVEN_KM_WEST = (-7 / 111, 0.5)


@pytest.fixture(scope="module")
def analysis(spark):
    raw_areas = [
        raw_area(1, [box(0, 0, 2, 1)], iucn_cat="VI"),
        raw_area(1, iucn_cat=" ia "),
        raw_area(2, [box(1, 0, 3, 1)], iucn_cat="II"),
        raw_area(3, [box(8, 8, 9, 9)], iucn_cat="III"),
        raw_area(4),
    ]
    events = [
        raw_event("shared", at=IN_BOTH, start=1, end=1.5),
        raw_event("ends before it starts", at=IN_FIRST, start=3, end=2),
        raw_event("near", "v2", "gap", SEVEN_KM_WEST, start=None),
        raw_event("nobody", None, at=IN_FIRST),
        raw_event("nowhere", "v3", at=None),
    ]
    effort_samples = [
        ("v1", IN_BOTH, 2.0),
        ("v1", IN_BOTH, 2.0),
        ("v2", SEVEN_KM_WEST, None),
        (None, IN_BOTH, 9.0),
    ]
    effort = [
        ("north", vessel_id, "2024-01", lat, lon, None, None, hours)
        for vessel_id, (lon, lat), hours in effort_samples
    ]
    tables = zip(
        (events, effort, raw_areas),
        (schemas.RAW_EVENTS, schemas.RAW_EFFORT, schemas.RAW_AREAS),
    )
    return AnalysisPipeline(*(frame(spark, rows, schema) for rows, schema in tables))


def test_events_count_for_every_matching_area_but_effort_hours_for_only_one(analysis):
    profile_df = profiles.area_activity_profile(
        analysis.zones.matches(analysis.current_events), analysis.staged_areas
    )
    assert collect_tuples(
        profile_df,
        "mpa_id",
        "inside_events",
        "edge_events",
        "gap_events",
        "shared_events",
        "vessels",
    ) == [
        ("1", 3, 1, 1, 1, 2),
        ("2", 1, 0, 0, 1, 1),
        ("3", 0, 0, 0, 0, 0),
    ]
    assert collect_tuples(
        profiles.effort_near_areas(analysis.raw_effort, analysis.zones)
    ) == [("north", "1", 4, 0, 3, 2)]


def test_fishing_in_overlapping_no_take_areas_counts_once(analysis):
    no_take_zones = ZoneClassifier(
        areas.buffer_polygons(areas.filter_no_take_areas(analysis.staged_areas))
    )
    assert collect_tuples(
        profiles.fishing_inside(analysis.current_events, no_take_zones)
    ) == [("north", "v1", 2, 12, ["1", "2"])]


def test_wider_edge_buffer_only_reclassifies_outside_events(analysis):
    sweep_df = profiles.buffer_width_sweep(analysis.current_events, analysis.polygons)
    assert collect_tuples(sweep_df.drop("region")) == [
        (2, 3, 0, 2, 1),
        (5, 3, 0, 2, 1),
        (10, 3, 1, 1, 2),
        (20, 3, 1, 1, 2),
    ]


def test_flag_state_normalization_is_ascii_only(spark):
    flags = [" xal", "XAL ", "é", "", "  ", None]
    events = [
        classified_event(str(i), vessel_flag=flag) for i, flag in enumerate(flags)
    ]
    summary_df = profiles.flag_state_summary(
        frame(spark, events, schemas.CLASSIFIED_EVENTS)
    )
    assert collect_tuples(summary_df, "flag_state", "event_count", "vessels") == [
        ("UNKNOWN", 3, 1),
        ("XAL", 2, 1),
        ("é", 1, 1),
    ]


def test_monthly_trend_includes_empty_months_and_excludes_events_outside_date_range(
    spark,
):
    events = [
        classified_event(str(start), start=start) for start in (14.9, 15, 16, 61, None)
    ]
    catalog = make_catalog(spark, north={"start_date": date(2024, 1, 15)})
    trend_df = profiles.monthly_zone_trend(
        frame(spark, events, schemas.CLASSIFIED_EVENTS), catalog
    )
    assert collect_tuples(
        trend_df, "window_start", "events_inside", "inside_change"
    ) == [
        (date(2024, 1, 15), 2, None),
        (date(2024, 2, 1), 0, -2),
        (date(2024, 3, 1), 1, 1),
    ]
