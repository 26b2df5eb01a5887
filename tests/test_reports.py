"""Test reports against hand-computed results on small inputs that include ties and nulls."""

from tests.builders import (
    box,
    make_catalog,
    classified_event,
    day,
    frame,
    logged_alert,
    raw_area,
)
from tests.compare import collect_tuples
from tidemark import schemas
from tidemark.operators import anomalies, areas, features, hotspots, profiles, staging
from tidemark.operators.zones import MercatorZoneClassifier, ZoneClassifier


def classified(spark, *events):
    rows = [
        classified_event(**{"event_id": str(i), **event})
        for i, event in enumerate(events)
    ]
    return frame(spark, rows, schemas.CLASSIFIED_EVENTS)


def test_diff_alerts_marks_new_repeat_and_cleared_using_highest_id_as_latest(spark):
    log = [
        logged_alert(1, vessel_id="again", ts=day(9)),
        logged_alert(2, vessel_id="again", ts=None),
        logged_alert(3),
    ]
    alerts = [
        logged_alert(0, vessel_id="again", ts=day(5)),
        logged_alert(0, "south", vessel_id="v3", ts=None),
    ]
    log, alerts = (frame(spark, rows, schemas.ANOMALY_LOG) for rows in (log, alerts))
    assert collect_tuples(
        anomalies.diff_alerts(anomalies.decode_reasons(alerts).drop("id"), log)
    ) == [
        ("north", "again", "repeat", 2, 2, None, day(5), ["Seen."]),
        ("north", "v3", "cleared", 1, 3, day(1), None, None),
        ("south", "v3", "new", 0, None, None, None, ["Seen."]),
    ]


def test_cross_region_vessels_deduplicates_shared_events(spark):
    inside, gap = "effort_inside_mpa", "gap_near_mpa"
    flags = [("south", "v1", [gap]), ("north", "v1", [inside, gap]), ("west", "v1", [])]
    flags += [
        ("north", "v2", [gap]),
        ("south", "v2", [gap]),
        ("north", "v3", [gap]),
        ("south", "v3", []),
    ]
    events_df = classified(
        spark,
        {},
        {"event_id": "0", "region": "south"},
        {"vessel_id": None},
        {"mpa_id": None},
    )
    assert collect_tuples(
        profiles.cross_region_vessels(
            frame(spark, flags, schemas.VESSEL_FLAGS), events_df
        )
    ) == [
        ("v1", ["north", "south"], 3, [inside, gap], 1),
        ("v2", ["north", "south"], 2, [gap], 0),
    ]


def test_top_visitors_breaks_ties_by_inside_events_then_vessel_id(spark):
    visits = [
        ("z", "edge"),
        ("z", "edge"),
        ("a", "edge"),
        ("c", "inside"),
        ("b", "inside"),
        (None, "inside"),
    ]
    events_df = classified(
        spark,
        *(
            {"vessel_id": vessel_id, "proximity_zone": zone}
            for vessel_id, zone in visits
        )
    )
    assert collect_tuples(
        profiles.area_top_visitors(events_df, 3),
        "place",
        "vessel_id",
        "inside_events",
        "event_share",
    ) == [
        (1, "z", 0, 0.4),
        (2, "b", 1, 0.2),
        (3, "c", 1, 0.2),
    ]


def test_zone_classifiers_disagree_at_high_latitudes(spark):
    staged_df = staging.stage_areas(
        frame(spark, [raw_area(1, [box(0, 70, 1, 71)])], schemas.RAW_AREAS)
    )
    rows = [
        ("north", 0.5, lat, vessel_id)
        for lat, vessel_id in [(70.5, None), (69.95, "a"), (69.95, "a"), (None, "b")]
    ]
    events_df = frame(
        spark, rows, "region string, lon double, lat double, vessel_id string"
    )
    classifiers = ZoneClassifier(
        areas.buffer_polygons(staged_df)
    ), MercatorZoneClassifier(staged_df)
    assert collect_tuples(profiles.zone_method_comparison(events_df, *classifiers)) == [
        ("north", "edge", "outside", 2, 1, 0.5),
        ("north", "inside", "inside", 1, 0, 0.25),
        ("north", "outside", "outside", 1, 1, 0.25),
    ]


def test_events_by_zone_excludes_null_vessel_ids(spark):
    events_df = classified(
        spark,
        {},
        {"mpa_id": "2"},
        {"kind": "gap"},
        {"mpa_id": None},
        {"vessel_id": None},
    )
    assert collect_tuples(features.events_by_zone(events_df).drop("region")) == [
        ("v1", "inside", "fishing", 2),
        ("v1", "inside", "gap", 1),
        ("v1", "outside", "fishing", 1),
    ]


def test_hotspot_pyramid_groups_events_at_coarse_resolution_and_splits_them_at_fine(
    spark,
):
    event_specs = [("fishing", 0.0), ("encounter", 0.0), ("gap", 0.1), ("gap", None)]
    events_df = classified(
        spark, *({"kind": kind, "lon": lon, "lat": 0.0} for kind, lon in event_specs)
    )
    pyramid_df = hotspots.build_hotspot_pyramid(
        events_df, hotspots.build_region_grids(make_catalog(spark, "north"), [3, 7])
    )
    assert collect_tuples(pyramid_df.drop("region", "cell_id")) == [
        (3, 3, 1, 1),
        (7, 1, 0, 1),
        (7, 2, 1, 0),
    ]
