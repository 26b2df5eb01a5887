"""Tests for the persisted spatial index: reuse, per-region rebuilds, staleness detection and shuffle avoidance."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import box, make_catalog, frame, raw_area, raw_event
from tests.compare import collect_tuples
from tests.test_risk_run import get_current_folders
from tests.test_zones import POINTS_SCHEMA, LatticeScenario
from tidemark import schemas
from tidemark.operators.grid import PolygonGridIndex
from tidemark.plans.area_index import AreaIndex, StaleIndexError
from tidemark.plans.stages import PipelineStages
from tidemark.plans.warehouse import Warehouse
from tidemark.queries import zones as zone_queries
from tidemark.runtime import checkpoint_dataframe
from tidemark.settings import (
    BROADCAST_BYTES,
    CELLS_PER_DEGREE,
    HOT_KEY_ROWS,
    INDEX_FOLDER,
)

REGIONS = ["north", "south", "50% o'west"]


@pytest.fixture
def catalog(spark, warehouse):
    """Index the same square area in three regions and return their catalog."""
    catalog = make_catalog(spark, *REGIONS)
    squares = [raw_area(1, [box(0, 0, 1, 1)], region=region) for region in REGIONS]
    warehouse.raw_areas.replace(frame(spark, squares, schemas.RAW_AREAS))
    assert AreaIndex(warehouse).follow_raw_areas(catalog) == sorted(REGIONS)
    return catalog


def matched(spark, warehouse, regions=None):
    points_df = frame(
        spark,
        [
            (str(lon), region, lon, 0.5)
            for region in REGIONS
            for lon in (0.5, 1.05, 3.5)
        ],
        POINTS_SCHEMA,
    )
    zones = AreaIndex(Warehouse(spark, str(warehouse.root))).zones(regions)
    return set(collect_tuples(zones.matches(points_df), "region", "lon", "mpa_id"))


def expected_square_matches(*regions):
    return {(region, lon, "1") for region in regions for lon in (0.5, 1.05)}


def move_north_area(spark, warehouse, *regions_to_clear):
    warehouse.raw_areas.replace(
        frame(spark, [raw_area(2, [box(3, 0, 4, 1)])], schemas.RAW_AREAS),
        ["north", *regions_to_clear],
    )


def test_rerun_and_new_session_reuse_persisted_index(
    spark, warehouse, catalog, monkeypatch, tmp_path
):
    monkeypatch.setattr(PolygonGridIndex, "__init__", None)
    files_before = sorted(tmp_path.rglob("*"))
    other_session = spark.newSession()
    other_session.conf.set(CELLS_PER_DEGREE.key, "2")
    assert matched(other_session, warehouse) == expected_square_matches(*REGIONS)
    PipelineStages(warehouse, catalog).buffer_areas()
    assert sorted(tmp_path.rglob("*")) == files_before
    warehouse.raw_events.replace(frame(spark, [raw_event("a")], schemas.RAW_EVENTS))
    PipelineStages(warehouse, catalog).classify_events()
    assert collect_tuples(
        warehouse.classified_events.read(), "proximity_zone", "mpa_name"
    ) == [("inside", "Site 1")]


def test_rebuilds_only_replaced_and_cleared_regions(
    spark, warehouse, catalog, configure
):
    folders_before = get_current_folders(warehouse, REGIONS[2:])
    configure({CELLS_PER_DEGREE.key: "2"})
    move_north_area(spark, warehouse, "south")
    assert AreaIndex(warehouse).follow_raw_areas(catalog) == ["north", "south"]
    assert matched(spark, warehouse) == {
        ("north", 3.5, "2"),
        *expected_square_matches(REGIONS[2]),
    }
    assert get_current_folders(warehouse, REGIONS[2:]) == folders_before and not any(
        get_current_folders(warehouse, ["south"]).values()
    )
    assert AreaIndex(warehouse).follow_raw_areas(
        make_catalog(spark, "south", north={"edge_buffer_km": 1.0})
    ) == ["north"]


def test_stale_index_raises_until_refreshed(spark, warehouse, catalog, monkeypatch):
    move_north_area(spark, warehouse)
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(warehouse.area_strips, "store", None)
        AreaIndex(warehouse).follow_raw_areas(catalog)
    warehouse.buffered_areas.clear(["south"])
    with pytest.raises(StaleIndexError, match="north, south"):
        matched(spark, warehouse)
    assert matched(spark, warehouse, REGIONS[2:]) == expected_square_matches(REGIONS[2])
    assert AreaIndex(warehouse).refresh() == ["north", "south"]
    assert matched(spark, warehouse) == {
        ("north", 3.5, "2"),
        *expected_square_matches(REGIONS[2]),
    }


def test_index_above_broadcast_threshold_is_bucketed_and_not_shuffled_by_micro_batches(
    spark, warehouse, catalog, configure, tmp_path
):
    configure({BROADCAST_BYTES.key: "0"})
    move_north_area(spark, warehouse)
    AreaIndex(warehouse).follow_raw_areas(catalog)
    assert matched(spark, warehouse) == {
        ("north", 3.5, "2"),
        *expected_square_matches(*REGIONS[1:]),
    }

    frame(
        spark, [("a", "north", 3.5, 0.5), ("b", "south", 1.05, 0.5)], POINTS_SCHEMA
    ).write.parquet(f"{tmp_path}/points")
    classified_df = (
        AreaIndex(warehouse)
        .zones()
        .classify(spark.readStream.schema(POINTS_SCHEMA).parquet(f"{tmp_path}/points"))
    )
    writer = classified_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", f"{tmp_path}/checkpoint"
    )
    query = writer.start(f"{tmp_path}/zoned", "parquet")
    query.awaitTermination()
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/zoned"), "id", "proximity_zone"
    ) == [("a", "inside"), ("b", "edge")]
    plan = query._jsq.explainInternal(False).partition("== Initial Plan ==")[0]
    assert (
        plan.count("Bucketed: true")
        == plan.count("SortMergeJoin")
        == plan.count("Exchange")
        == 2
    )


def test_constant_region_column_does_not_shuffle_bucketed_index(
    spark, as_if_large, warehouse, catalog, capsys
):
    points_df = spark.range(2).selectExpr(
        "string(id) AS id", "'north' AS region", "id + 0.05D AS lon", "0.5D AS lat"
    )
    classified_df = AreaIndex(warehouse).zones().classify(points_df)
    classified_df.explain()
    assert capsys.readouterr().out.count("Bucketed: true") == 2
    assert collect_tuples(classified_df, "id", "region", "proximity_zone") == [
        ("0", "north", "inside"),
        ("1", "north", "edge"),
    ]


def test_hot_key_is_spread_across_buckets_and_matches_equal_brute_force(
    spark, warehouse, configure
):
    configure({BROADCAST_BYTES.key: "20000", HOT_KEY_ROWS.key: "30"})
    scenario = LatticeScenario(spark)
    index = AreaIndex(warehouse)
    index.replace_areas(
        scenario.polygons.selectExpr("*", "NULL AS mpa_name", "1 AS copies")
    )
    assert (
        collect_tuples(
            index.zones().matches(scenario.points), "id", "mpa_id", "is_inside"
        )
        == scenario.matches()
    )

    skewed_df = spark.range(4000).selectExpr(
        "string(id) AS id", "'north' AS region", "0.5D AS lon", "0D AS lat"
    )
    partition_counts = (
        index.zones()
        .classify(checkpoint_dataframe(skewed_df))
        .groupBy("proximity_zone", spark_partition_id())
        .count()
    )
    assert max(collect_tuples(partition_counts, "count")) < (1500,) and (
        "outside",
    ) not in collect_tuples(partition_counts, "proximity_zone")


def test_hot_keys_for_both_lookups_are_detected_in_one_scan(
    spark, warehouse, catalog, as_if_large
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    skewed_df = frame(
        spark, [(str(i), "north", 0.5, 0.5) for i in range(50)], POINTS_SCHEMA
    )
    classified_df = (
        AreaIndex(warehouse)
        .zones()
        .classify(skewed_df, like=skewed_df.mapInArrow(count_rows, POINTS_SCHEMA))
    )
    assert (
        collect_tuples(classified_df, "proximity_zone") == [("inside",)] * 50
        and rows_read.value == 50
    )


def test_detects_changes_in_unversioned_table_by_content(spark, warehouse):
    def sync_index(*rows):
        return AreaIndex(warehouse).follow_table(
            frame(spark, list(rows), schemas.RAW_AREAS)
        )

    shell = box(0, 0, 1, 1)
    hole = box(0.2, 0.2, 0.8, 0.8)
    north = raw_area(1, [shell], [hole])
    south = raw_area(1, [shell], region="south")
    assert sync_index() == [] and matched(spark, warehouse) == set()
    assert sync_index(north, north, south, raw_area(1, [shell], region=None)) == [
        "north",
        "south",
    ]
    assert sync_index(south, north, north) == []
    assert matched(spark, warehouse) == expected_square_matches("north", "south")

    # Same coordinates in the same order, but the inner square is now a hole.
    north_with_hole = raw_area(1, [shell, hole])
    assert sync_index(north_with_hole, north_with_hole, south) == ["north"]
    assert sync_index(north_with_hole, north_with_hole) == ["south"]
    assert sync_index(north_with_hole, north_with_hole) == []
    assert matched(spark, warehouse) == {("north", 1.05, "1")}


def test_zone_queries_share_index_in_configured_folder(
    spark, data_root, configure, monkeypatch, tmp_path
):
    def run_query(query):
        return collect_tuples(
            query(spark, f"{data_root}/sf0.001").fillna(""),
            "region",
            "event_id",
            "mpa_id",
        )

    classified = run_query(zone_queries.classify_events)
    matches = run_query(zone_queries.event_area_matches)
    configure({INDEX_FOLDER: str(tmp_path)})
    assert run_query(zone_queries.event_area_matches) == matches

    monkeypatch.setattr(PolygonGridIndex, "__init__", None)
    files_before = sorted(tmp_path.rglob("*"))
    assert run_query(zone_queries.classify_events) == classified
    assert sorted(tmp_path.rglob("*")) == files_before
