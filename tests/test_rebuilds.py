"""Tests for jobs that overwrite part of the warehouse and leave the rest unchanged."""

import pytest

from tests.builders import box, make_catalog, frame, raw_area, raw_event, write_files
from tests.compare import collect_mapping, collect_records, collect_tuples
from tests.test_risk_run import get_current_folders
from tidemark import schemas
from tidemark.operators.rules import apply_rules
from tidemark.plans import releases
from tidemark.plans.stages import PipelineStages
from tidemark.queries import alerts, scores, shapes, vessels, zones

UNIT_SQUARE = [box(0, 0, 1, 1)]


def make_square_site(site_id, west):
    ring = [[p["x"], p["y"]] for p in box(west, 0, west + 1, 1)]
    return {
        "properties": {"SITE_ID": site_id},
        "geometry": {"type": "Polygon", "coordinates": [ring]},
    }


@pytest.fixture(scope="module")
def deliveries(spark, tmp_path_factory):
    """Return three folders of raw tables: north, south, and north with only invalid rows."""
    folders = []
    for region, event_id, site_id in [
        ("north", "a", 1),
        ("south", "a", 1),
        ("north", None, None),
    ]:
        folder = tmp_path_factory.mktemp("delivery")
        for table_name, schema, row in [
            ("raw_events", schemas.RAW_EVENTS, raw_event(event_id, region=region)),
            (
                "raw_mpas",
                schemas.RAW_AREAS,
                raw_area(site_id, UNIT_SQUARE, region=region),
            ),
            ("raw_fishing_effort", schemas.RAW_EFFORT, {"region": region}),
        ]:
            frame(spark, [row], schema).write.parquet(f"{folder}/{table_name}.parquet")
        folders.append(str(folder))
    return folders


@pytest.mark.parametrize(
    "query",
    [
        shapes.build_buffered_areas,
        zones.classify_events,
        vessels.build_vessel_mart,
        scores.score_vessels,
        scores.score_areas,
    ],
)
def test_materializing_query_overwrites_only_input_regions(
    spark, warehouse, deliveries, query
):
    stored_regions = [
        collect_tuples(query(spark, folder, str(warehouse.root)), "region")
        for folder in deliveries
    ]
    assert stored_regions == [[("north",)], [("north",), ("south",)], [("south",)]]
    assert query(spark, deliveries[0], str(warehouse.root), regions=["south"]).isEmpty()


def test_flags_and_reasons_round_trip_through_json(spark, warehouse, deliveries):
    exported_df = scores.score_vessels(
        spark, deliveries[0], str(warehouse.root), as_json=True
    )
    assert (
        collect_records(exported_df)
        == collect_records(warehouse.vessel_results.read())
        != []
    )


def test_publishing_anomalies_is_idempotent(spark, warehouse, data_root):
    data_dir = f"{data_root}/sf0.001"
    first, second = (
        collect_records(alerts.publish_anomalies(spark, data_dir, str(warehouse.root)))
        for _ in range(2)
    )
    assert first == second != []


@pytest.fixture
def catalog(spark, warehouse):
    """Load two regions with one area and two events each, run the transform stage and return their catalog."""
    catalog = make_catalog(spark, "north", south={"bbox": [-10.0, -10.0, -5.0, -5.0]})
    positions = {"a": (0.5, 0.5), "b": (3.5, 0.5)}
    events = [
        raw_event(name, name, at=pos, region=region)
        for name, pos in positions.items()
        for region in catalog.names
    ]
    warehouse.raw_events.replace(frame(spark, events, schemas.RAW_EVENTS))
    areas = [raw_area(1, UNIT_SQUARE, region=region) for region in catalog.names]
    warehouse.raw_areas.replace(frame(spark, areas, schemas.RAW_AREAS))
    PipelineStages(warehouse, catalog).transform()
    return catalog


def test_stage_reads_stored_inputs_and_writes_only_its_own_region_and_tables(
    spark, warehouse, catalog
):
    north_stages = PipelineStages(warehouse, catalog.only(["north"]))
    warehouse.raw_events.clear(["north"])
    PipelineStages(warehouse, catalog).score()
    north_stages.score()
    north_stages.export()
    assert collect_tuples(warehouse.anomaly_log.read(), "id", "region") == [
        (1, "north"),
        (2, "south"),
        (3, "north"),
    ]
    assert set(collect_tuples(warehouse.hotspot_tiles.read(), "region")) == {("north",)}

    south_before = get_current_folders(warehouse, ["south"])
    north_before = get_current_folders(warehouse, ["north"])
    north_stages.transform()
    changed = {
        name: folders
        for name, folders in get_current_folders(warehouse, ["north"]).items()
        if folders != north_before[name]
    }
    assert all(map(changed.pop, ["buffered_areas", "area_cells", "area_strips"]))
    assert changed == {"classified_events": [], "vessel_mart": []}
    assert get_current_folders(warehouse, ["south"]) == south_before


def test_apply_release_is_idempotent_and_detects_new_release_at_same_path(
    spark, warehouse, catalog, tmp_path
):
    warehouse.vessel_flags.replace(
        apply_rules(PipelineStages(warehouse, catalog).vessel_features())
    )
    sites = [make_square_site(2, 3), make_square_site("1.5", 0)]
    folder = write_files(tmp_path / "sites", {"sites.geojson": {"features": sites}})
    with pytest.raises(FileNotFoundError):
        releases.apply_release(warehouse, catalog, folder)
    assert collect_tuples(
        releases.apply_release(warehouse, catalog, folder, plain_export=True)
    ) == [
        ("north", "1", "removed", 1, 0, 0, 1, 0),
        ("north", "2", "added", 0, 1, 1, 0, 1),
        ("south", "1", "removed", 1, 0, 0, 1, 0),
    ]
    assert collect_tuples(
        warehouse.worldwide().misnumbered_areas.read(), "bad_site_id"
    ) == [("1.5",)]

    folders_before = get_current_folders(warehouse, None)
    assert collect_tuples(releases.apply_release(warehouse, catalog, folder, True)) == [
        ("north", "2", "kept", 1, 1, 0, 0, 0)
    ]
    assert get_current_folders(warehouse, None) == folders_before
    write_files(
        tmp_path / "sites", {"sites.geojson": {"features": [make_square_site(3, 3)]}}
    )
    assert collect_mapping(
        releases.apply_release(warehouse, catalog, folder, True), "mpa_id", "status"
    ) == {
        "2": "removed",
        "3": "added",
    }
