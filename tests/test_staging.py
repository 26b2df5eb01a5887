import random
from datetime import datetime

from tests.builders import box, day, frame, raw_area, raw_event
from tests.compare import collect_mapping, collect_records, collect_tuples
from tidemark import schemas
from tidemark.operators import quality, staging

TIMESTAMP_CASES = {
    "2024-01-02T03:04:05Z": datetime(2024, 1, 2, 3, 4, 5),
    "2024-01-02 03:04:05": datetime(2024, 1, 2, 3, 4, 5),
    "2024-01-02T03:04:05.12345": datetime(2024, 1, 2, 3, 4, 5, 123450),
    "2024-01-02T03:04:05.000001+05:30": datetime(2024, 1, 1, 21, 34, 5, 1),
    "2024-01-02T23:45:00-00:30": datetime(2024, 1, 3, 0, 15),
    "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    "2024-02-29T00:00:00Z": datetime(2024, 2, 29),
    # Synthetic malformed timestamps.
    "2023-02-29T00:00:00Z": None,
    "2024-01-02T24:00:00Z": None,
    "2024-01-02T23:59:60Z": None,
    "2024-01-02T03:04:05.1234567Z": None,
    "2024-01-02T03:04:05+0530": None,
    "2024-01-02T03:04:05+05:60": None,
    "2024-01-02T03:04:05Z\n": None,
    " 2024-01-02T03:04:05Z": None,
    "2024-01-02": None,
    "0000-01-01T00:00:00Z": None,
    "": None,
}


def stage(spark, events):
    return staging.stage_events(frame(spark, events, schemas.RAW_EVENTS))


def test_timestamps_are_parsed_strictly_and_converted_to_utc(spark):
    staged_df = stage(
        spark, [raw_event(text, start_time=text) for text in TIMESTAMP_CASES]
    )
    assert collect_mapping(staged_df, "event_id", "start_ts") == TIMESTAMP_CASES


def test_only_events_with_null_id_are_dropped(spark):
    staged_df = stage(
        spark,
        [
            raw_event(None),
            {**raw_event("", at=None), "vessel": None},
            raw_event("a"),
            raw_event("a"),
        ],
    )
    assert collect_tuples(staged_df, "event_id", "lat", "vessel_id") == [
        ("", None, None),
        ("a", 0.5, "v1"),
        ("a", 0.5, "v1"),
    ]


def test_invalid_polygons_are_counted_and_area_rows_are_retained(spark):
    square = box(0, 0, 1, 1)
    invalid_polygons = [
        [],
        None,
        [square[:-1]],
        [square, square[:3]],
        [square, None],
        [[*square[:2], {"x": 1.0}, square[0]]],
    ]
    areas = [
        raw_area(1, [square], *invalid_polygons),
        raw_area(2, geom=None),
        raw_area(3),
        raw_area(None, [square]),
    ]
    staged_df = staging.stage_areas(frame(spark, areas, schemas.RAW_AREAS))
    assert collect_tuples(
        staged_df, "mpa_id", "geom", "dropped_polygons", "vertex_count"
    ) == [
        ("1", [[square]], 6, 5),
        ("2", [], 0, 0),
        ("3", [], 0, 0),
    ]


def test_deduplication_keeps_entire_latest_row_and_breaks_ties_by_smallest_values(
    spark,
):
    staged_df = stage(
        spark,
        [
            raw_event("revised", landed=1),
            raw_event("revised", vessel=None, at=(181.0, 0.0), landed=2),
            raw_event("revised", landed=1, region="south"),
            raw_event("tied", vessel="a", start=None),
            raw_event("tied", vessel="c", start=3),
            raw_event("tied", vessel="b", start=3),
        ],
    )
    current_df = staging.current_events_with_copies(staged_df)
    assert collect_tuples(
        current_df, "event_id", "region", "vessel_id", "copies", "located"
    ) == [
        ("revised", "north", None, 2, False),
        ("revised", "south", "v1", 1, True),
        ("tied", "north", "b", 3, True),
    ]


def test_deduplication_with_and_without_copy_counts_selects_same_rows(spark):
    choice = random.Random(1).choice
    events = [
        raw_event(
            choice("abcdefgh"),
            choice([None, "é", "z"]),
            choice(["gap", "fishing"]),
            choice([None, (1.0, -1.0)]),
            choice([None, 2]),
        )
        for _ in range(60)
    ]
    expected_df = staging.current_events_with_copies(stage(spark, events)).drop(
        "copies", "located"
    )
    assert collect_records(
        staging.current_events(stage(spark, events[::-1]))
    ) == collect_records(expected_df)


def test_merge_updates_rows_only_when_source_landed_later(spark):
    target = [
        raw_event(event_id, vessel="old", landed=5)
        for event_id in ("later", "same", "earlier", "absent")
    ]
    source = [
        raw_event(event_id, vessel=None, landed=landed)
        for event_id, landed in [("later", 6), ("same", 5), ("earlier", 4), ("new", 1)]
    ]
    merged_df = staging.merge_events(
        *(staging.current_events(stage(spark, rows)) for rows in (target, source))
    )
    assert collect_tuples(
        merged_df, "event_id", "outcome", "vessel_id", "landed_at"
    ) == [
        ("absent", "kept", "old", day(5)),
        ("earlier", "kept", "old", day(5)),
        ("later", "updated", None, day(6)),
        ("new", "inserted", None, day(1)),
        ("same", "kept", "old", day(5)),
    ]


def test_quality_checks_count_failures_and_pass_on_empty_table(spark):
    events_df = stage(
        spark,
        [
            raw_event("a"),
            raw_event("a"),
            raw_event("a", at=None),
            raw_event("a", region="south"),
        ],
    )
    report_df = quality.check_table(
        events_df, "events", ["event_id", "lat"], unique="event_id"
    )
    assert collect_tuples(
        report_df, "column_name", "check_name", "rows_checked", "failures", "passed"
    ) == [
        ("event_id", "not_null", 4, 0, True),
        ("event_id", "unique", 4, 1, False),
        ("lat", "not_null", 4, 1, False),
    ]
    assert not quality.all_passed(report_df)
    duplicates_df = quality.find_duplicate_keys(
        events_df, "events", "event_id", quality.EVENT_CONTENT_COLUMNS
    )
    assert collect_tuples(duplicates_df, "copies", "versions") == [(3, 2)]

    empty_table_report_df = quality.check_table(
        events_df.limit(0), "events", ["lat"], unique="event_id"
    )
    assert collect_tuples(empty_table_report_df, "rows_checked", "failures") == [
        (0, 0),
        (0, 0),
    ]
    assert quality.all_passed(empty_table_report_df)
