import json

import pytest

from tests.builders import box, frame, raw_area, raw_event
from tests.compare import collect_records, collect_tuples
from tidemark import schemas
from tidemark.operators.scoring import baseline_scores
from tidemark.plans.analysis import AnalysisPipeline
from tidemark.plans.refresh import refresh_flags
from tidemark.sinks.region_table import RegionTable

AREAS = [raw_area(1, [box(0, 0, 1, 1)], region=region) for region in ("north", "south")]


def get_current_folders(warehouse, regions):
    tables = {
        name: table
        for name, table in vars(warehouse).items()
        if isinstance(table, RegionTable)
    }
    return {name: table.current_folders(regions) for name, table in tables.items()}


def test_refresh_rebuilds_only_regions_with_new_rows(spark, warehouse):
    initial_events = [
        raw_event("a"),
        raw_event("b", "v2"),
        raw_event("a", region="south"),
    ]
    new_events = [
        raw_event("a", at=(5.0, 5.0), landed=200),
        raw_event("c", "v3", "gap", landed=200),
    ]
    effort_df = frame(spark, [("west", "v9")], schemas.RAW_EFFORT)
    initial_pipeline = AnalysisPipeline(
        frame(spark, initial_events, schemas.RAW_EVENTS),
        effort_df,
        frame(spark, AREAS, schemas.RAW_AREAS),
    )
    updated_pipeline = initial_pipeline.with_activity(
        frame(spark, initial_events + new_events, schemas.RAW_EVENTS), effort_df
    )

    assert refresh_flags(warehouse, initial_pipeline).count() == 3
    unaffected_folders = get_current_folders(warehouse, ["south", "west"])
    assert collect_tuples(
        refresh_flags(warehouse, updated_pipeline),
        "vessel_id",
        "flags_before",
        "flags_after",
    ) == [
        ("v1", ["effort_inside_mpa"], []),
        ("v3", [], ["effort_inside_mpa", "gap_near_mpa"]),
    ]
    assert get_current_folders(warehouse, ["south", "west"]) == unaffected_folders
    assert collect_records(warehouse.vessel_flags.read()) == collect_records(
        updated_pipeline.flags
    )

    all_folders = get_current_folders(warehouse, None)
    assert refresh_flags(warehouse, updated_pipeline).isEmpty()
    assert get_current_folders(warehouse, None) == all_folders
