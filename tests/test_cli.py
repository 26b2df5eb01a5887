import json

import pytest

from tests.builders import write_files
from tests.compare import collect_tuples
from tidemark.cli import main
from tidemark.plans.warehouse import Warehouse


def test_end_to_end_from_site_export_and_download_to_checked_results(
    spark, tmp_path, capsys
):
    square = {
        "type": "Polygon",
        "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]],
    }
    events = [
        {"id": "e1", "position": {"lon": 0.5, "lat": 0.5}, "vessel": {"id": "v1"}},
        {"id": "no position"},
    ]
    files = {
        "regions.yml": {
            "bay": {
                "bbox": [-5, -5, 5, 5],
                "start_date": "2024-01-01",
                "end_date": "2024-01-31",
            }
        },
        "sites/all-polygons.geojson": {
            "features": [{"properties": {"SITE_ID": 7}, "geometry": square}]
        },
        "landing/first/bay/events_fishing.json": events,
    }
    for path, content in files.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(json.dumps(content))
    store_arg = f"--store={tmp_path}/store"
    regions_arg = f"--regions={tmp_path}/regions.yml"

    assert (
        main(["load-areas", store_arg, regions_arg, f"--sites={tmp_path}/sites"], spark)
        == 0
    )
    assert (
        main(
            [
                "run",
                store_arg,
                regions_arg,
                f"--landing={tmp_path}/landing",
                "--run-id=night-1",
            ],
            spark,
        )
        == 0
    )
    assert "Run night-1 is complete" in capsys.readouterr().out
    assert collect_tuples(
        Warehouse(spark, f"{tmp_path}/store").area_scores.read(), "mpa_id", "score"
    ) == [("7", 10)]
    assert (
        main(["show", store_arg, regions_arg, "vessel", "--vessel-id=v1"], spark) == 0
    )
    assert "1 event(s) recorded inside" in capsys.readouterr().out
    assert main(["check", store_arg], spark) == 1

    (tmp_path / "landing/first/bay/events_gap.jsonl").write_text(
        json.dumps({**events[0], "id": "e2"}) + "\ncut off"
    )
    assert (
        main(
            ["load-lines", store_arg, regions_arg, f"--landing={tmp_path}/landing"],
            spark,
        )
        == 0
    )
    assert (
        main(["rebuild", store_arg, regions_arg, "transform", "--region=bay"], spark)
        == 0
    )
    assert collect_tuples(
        Warehouse(spark, f"{tmp_path}/store").classified_events.read(), "event_id"
    ) == [("e2",)]
    sites = {"features": [{"properties": {"SITE_ID": "7b"}, "geometry": square}]}
    (tmp_path / "sites/all-polygons.geojson").write_text(json.dumps(sites))
    assert (
        main(
            ["adopt-areas", store_arg, regions_arg, f"--sites={tmp_path}/sites"], spark
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert (
        "1 line(s) were set aside" in stdout and "removed" in stdout and "7b" in stdout
    )


def test_query_applies_options_and_rejects_unknown_ones(spark, data_root, tmp_path):
    args = [
        "query",
        "latest_anomalies",
        f"--data={data_root}/sf0.001",
        f"--output={tmp_path}/out",
    ]
    assert main([*args, "--set=limit=2", "--set=region=drift_isles"], spark) == 0
    assert (
        collect_tuples(spark.read.parquet(f"{tmp_path}/out"), "region")
        == [("drift_isles",)] * 2
    )
    with pytest.raises(SystemExit, match="2"):
        main([*args, "--set=colour=red"], spark)


def test_query_writes_parquet_output(spark, data_root, tmp_path):
    assert (
        main(
            [
                "query",
                "region_catalog",
                f"--data={data_root}/sf0.001",
                f"--output={tmp_path}/out",
            ],
            spark,
        )
        == 0
    )
    assert not spark.read.parquet(f"{tmp_path}/out").isEmpty()


def test_user_error_is_reported_in_one_line(spark, data_root, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "resume",
                f"--store={tmp_path}",
                f"--regions={data_root}/sf0.001",
                f"--landing={tmp_path}",
            ],
            spark,
        )
    assert capsys.readouterr().err == "tidemark: There is no run to resume.\n"


def test_ingest_and_index_succeed_and_load_sites_rejects_truncated_file(
    spark, data_root, tmp_path, capsys
):
    write_files(
        tmp_path,
        {
            "landing/d/amber_bank/events_gap.json": [{"id": "a"}],
            "sites.geojson": '{"type":',
        },
    )
    store_arg = f"--store={tmp_path}/store"
    regions_arg = f"--regions={data_root}/sf0.001"
    assert (
        main(
            [
                "ingest",
                store_arg,
                regions_arg,
                f"--landing={tmp_path}/landing",
                "--download=d",
            ],
            spark,
        )
        == 0
    )
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/store/streams/ingest/events"), "id"
    ) == [("a",)]
    assert main(["index", store_arg, regions_arg], spark) == 0
    with pytest.raises(SystemExit, match="2"):
        main(["load-sites", store_arg, f"--file={tmp_path}/sites.geojson"], spark)
    assert (
        "sites.geojson was rejected, because it is cut off" in capsys.readouterr().err
    )
