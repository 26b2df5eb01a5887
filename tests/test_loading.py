import json
import os
from datetime import date

import pytest

from tests.builders import (
    box,
    make_catalog,
    day,
    frame,
    raw_area,
    raw_event,
    write_files,
)
from tests.compare import collect_records, collect_tuples
from tidemark import schemas
from tidemark.plans import loading
from tidemark.sources.region_file import read_region_file

SQUARE = [[0.1, 0], [1, 0], [1, 1 / 3], [0.1, 1e-9], [0.1, 0]]


@pytest.fixture(scope="module")
def catalog(spark):
    return make_catalog(spark, "north", "south", "west")


def make_feature_collection(*features):
    return {"type": "FeatureCollection", "features": list(features)}


def site(site_id, kind="Polygon", coordinates=(SQUARE,), **other):
    properties = {"SITE_ID": site_id, "NAME": 'Île "A"\n', "IUCN_CAT": None}
    return {
        "type": "Feature",
        "properties": properties,
        "geometry": {"type": kind, "coordinates": coordinates},
        **other,
    }


def test_upsert_is_idempotent_and_rewrites_only_regions_with_source_rows(
    spark, warehouse, catalog
):
    existing_events = [raw_event("a"), raw_event("b"), raw_event("a", region="south")]
    loading.rebuild_current_events(
        warehouse, frame(spark, existing_events, schemas.RAW_EVENTS)
    )
    south_folders = warehouse.current_events.current_folders(["south"])
    files_df = frame(
        spark,
        [("d/north/events_gap.json", day(200), '[{"id": "a"}, {"id": "c"}]')],
        schemas.LANDED_FILES,
    )

    first_df, second_df = (
        loading.upsert_events(warehouse, catalog, files_df) for _ in range(2)
    )
    assert [row["outcome"] for row in collect_records(first_df)] == [
        "updated",
        "kept",
        "inserted",
        "kept",
    ]
    assert collect_records(second_df) == [
        {**row, "outcome": "kept"} for row in collect_records(first_df)
    ]
    assert warehouse.current_events.current_folders(["south"]) == south_folders


def test_load_areas_overwrites_only_regions_with_a_feature_collection(
    spark, warehouse, catalog, tmp_path
):
    features = make_feature_collection(
        site(1),
        site(None, "MultiPolygon", [[SQUARE], [SQUARE]]),
        site(3.0, "Point", [0, 0]),
    )
    folder = write_files(
        tmp_path / "areas",
        {
            "north.geojson": features,
            "south.json": make_feature_collection(),
            "other.geojson": features,
        },
    )
    existing_areas = [
        raw_area(9, [box(0, 0, 1, 1)[:2]], region=region) for region in catalog.names
    ]
    warehouse.raw_areas.replace(frame(spark, existing_areas, schemas.RAW_AREAS))

    assert loading.load_areas(warehouse, catalog, [folder]) == ["north", "south"]
    polygon = [[{"x": x, "y": y} for x, y in SQUARE]]
    assert collect_tuples(
        warehouse.raw_areas.read(), "region", "site_id", "name", "geom"
    ) == [
        ("north", None, 'Île "A"\n', [polygon, polygon]),
        ("north", 1, 'Île "A"\n', [polygon]),
        ("north", 3, 'Île "A"\n', []),
        ("west", 9, "Site 9", existing_areas[0]["geom"]),
    ]


def test_non_integer_site_id_is_reported_and_not_rounded(
    spark, warehouse, catalog, tmp_path
):
    folder = write_files(
        tmp_path / "areas",
        {
            "north.geojson": make_feature_collection(
                *map(site, ["555_A", 12.5, "7", 5e8, None])
            )
        },
    )
    loading.load_areas(warehouse, catalog, [folder])
    assert collect_tuples(
        warehouse.raw_areas.read().dropna(subset="site_id"), "site_id"
    ) == [(7,), (500_000_000,)]
    assert collect_tuples(
        warehouse.misnumbered_areas.read(["north"]), "bad_site_id"
    ) == [("12.5",), ("555_A",)]


def test_region_file_applies_defaults_and_builds_month_windows(spark, tmp_path):
    regions_yaml = """
        long: {bbox: [0, 1, 2, 3], start_date: 2023-12-30, end_date: "2024-03-01", site_ids: [7], edge_buffer_km: 5}
        one_day: {bbox: [0, 1, 2, 3], start_date: 2024-01-31, end_date: 2024-01-31}
        reversed: {bbox: [0, 1, 2, 3], start_date: 2024-01-20, end_date: 2024-01-10}"""
    write_files(
        tmp_path,
        {
            "regions.yml": regions_yaml,
            "typo.yml": regions_yaml.replace("site_ids", "sites"),
        },
    )
    catalog = read_region_file(spark, str(tmp_path / "regions.yml"))
    assert collect_tuples(
        catalog.frame, "site_ids", "edge_buffer_km", "resolution"
    ) == [
        ([], 10, 6),
        ([], 10, 6),
        (["7"], 5, 6),
    ]
    assert collect_tuples(catalog.month_windows()) == [
        ("long", date(2023, 12, 30), date(2023, 12, 31)),
        ("long", date(2024, 1, 1), date(2024, 1, 31)),
        ("long", date(2024, 2, 1), date(2024, 2, 29)),
        ("long", date(2024, 3, 1), date(2024, 3, 1)),
        ("one_day", date(2024, 1, 31), date(2024, 1, 31)),
    ]
    with pytest.raises(ValueError, match="sites"):
        read_region_file(spark, str(tmp_path / "typo.yml"))
