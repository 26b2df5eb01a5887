"""Test that a GeoJSON file split across multiple tasks is loaded atomically."""

import json
import random

import pytest

from tests.builders import make_catalog, frame, raw_area, write_files
from tests.compare import collect_mapping, collect_tuples
from tests.test_loading import make_feature_collection, site
from tidemark import schemas
from tidemark.plans import loading
from tidemark.sources import split_json

# Fragments for synthetic names that resemble JSON syntax, end in backslashes or contain multibyte characters.
NAME_PARTS = [
    "}",
    "{",
    "]",
    "[",
    '"',
    "\\",
    '\\"',
    ",",
    '"},{"',
    '{"run":0}',
    "é",
    "🐟",
    "\n",
    " ",
    '"features":[',
]


@pytest.fixture(autouse=True)
def tiny_splits_and_blocks(configure, monkeypatch):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "6000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    monkeypatch.setattr(split_json, "BLOCK_BYTES", 257)


def generate_edge_case_sites(count):
    rng, sites = random.Random(count), []
    for site_id in range(count):
        vertices = [
            [rng.uniform(-180, 180), rng.random() * 1e-7]
            for _ in range(600 if site_id == 7 else 3)
        ]
        feature = site(site_id, coordinates=[[*vertices, vertices[0]]], id=site_id)
        feature["properties"]["NAME"] = "".join(
            rng.choices(NAME_PARTS, k=rng.choice([0, 5, 200]))
        )
        sites.append(dict(rng.sample(list(feature.items()), len(feature))))
    return sites


def test_region_with_truncated_file_keeps_existing_areas(spark, warehouse, tmp_path):
    geojson = json.dumps(make_feature_collection(*generate_edge_case_sites(12)))
    files = {
        "north.geojson": geojson,
        "region=south/a.json": geojson,
        "region=south/b.json": geojson[:-9],
        "other.json": "[",
    }
    warehouse.raw_areas.replace(
        frame(spark, [raw_area(77), raw_area(77, region="south")], schemas.RAW_AREAS)
    )
    folder = write_files(tmp_path / "areas", files)
    assert loading.load_areas(
        warehouse, make_catalog(spark, "north", "south"), [folder]
    ) == ["north"]
    assert collect_mapping(
        warehouse.raw_areas.read().groupBy("region").count(), "region", "count"
    ) == {"north": 12, "south": 1}
    assert collect_tuples(warehouse.unsound_area_files.read(), "path") == [
        (f"file:{folder}/region=south/b.json",)
    ]
