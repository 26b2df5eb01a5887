import json
import math
import random
from collections import Counter
from pathlib import Path

import pytest

from tests import brute_force
from tests.builders import make_catalog, frame
from tests.compare import collect_records, collect_tuples
from tidemark import schemas
from tidemark.operators import hotspots

POINTS_SCHEMA = "region string, lon double, lat double"
FEATURES_SCHEMA = f"region string, feature_id bigint, site_id bigint, name string, geom {schemas.SHAPE}"


@pytest.fixture(scope="module")
def catalog(spark):
    return make_catalog(spark, "south", north={"bbox": [-10.0, 50.0, 10.0, 70.0]})


@pytest.fixture(scope="module")
def grids(catalog):
    return hotspots.build_region_grids(catalog)


def make_hotspots_df(spark, intensities, region="north"):
    return frame(
        spark,
        [(region, cell_id, intensity) for cell_id, intensity in intensities.items()],
        schemas.HOTSPOTS,
    )


def test_every_valid_point_lies_inside_its_assigned_cell(spark, grids):
    rng = random.Random(9)
    valid_points = [
        ("north", rng.uniform(-12, 12), rng.uniform(-5, 70)) for _ in range(200)
    ]
    invalid_points = [
        ("north", None, 1.0),
        ("north", 181.0, 1.0),
        ("unknown", 1.0, 1.0),
    ]
    rows = collect_records(
        hotspots.with_geometry(
            hotspots.assign_cells(
                frame(spark, valid_points + invalid_points, POINTS_SCHEMA), grids
            ),
            grids,
        )
    )
    assert len(rows) == len(valid_points)
    for row in rows:
        hexagon = [
            {"x": 6371 * math.radians(lon), "y": 6371 * math.sin(math.radians(lat))}
            for lon, lat in row["ring"]
        ]
        assert brute_force.contains_point(
            [hexagon],
            6371 * math.radians(row["lon"]),
            6371 * math.sin(math.radians(row["lat"])),
        )
        assert brute_force.signed_area(hexagon) == pytest.approx(36.1, rel=1e-4)
        assert (
            row["ring"][0]
            == row["ring"][6]
            == [row["centre_lon"], max(lat for _, lat in row["ring"])]
        )


def test_cell_latitude_is_clamped_at_the_pole(spark, grids):
    assert collect_tuples(
        hotspots.with_geometry(make_hotspots_df(spark, {"0:99999": 1}), grids),
        "centre_lat",
    ) == [(90,)]


def test_only_adjacent_high_intensity_cells_form_clusters(spark):
    chain = {f"{q}:0": 50 for q in range(-15, 15)}
    high_intensity = {**chain, "15:-1": 60, "-15:1": 60, "15:1": 70}
    low_intensity = {"15:0": 1, **{f"{q}:40": 1 for q in range(100)}}
    cells_df = make_hotspots_df(spark, {**high_intensity, **low_intensity}).union(
        make_hotspots_df(spark, {"0:1": 4, "5:5": 1, "7:7": 1}, "south")
    )
    clusters_df = hotspots.cluster_hotspots(cells_df)
    assert Counter(
        collect_tuples(
            clusters_df, "region", "cluster_id", "cluster_cells", "cluster_intensity"
        )
    ) == {
        ("north", "-15:1", 32, 1620): 32,
        ("north", "15:1", 1, 70): 1,
        ("south", "0:1", 1, 4): 1,
    }


def read_feature_collections(table, region):
    (folder,) = table.current_folders([region])
    return [json.loads(file.read_text()) for file in Path(folder).glob("part-*.json")]
