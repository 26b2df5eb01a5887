"""Tests for storage cleanup, which removes only files that this process wrote and that are no longer in use."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException

from tests.builders import frame, logged_alert, write_files
from tests.compare import collect_tuples
from tests.test_graph import EDGES_SCHEMA, make_test_graph
from tidemark import own_files, schemas
from tidemark.operators.graph import connected_components, compute_hop_distances
from tidemark.own_files import JobScope, ManagedFolder
from tidemark.paths import SharedPath
from tidemark.runtime import (
    checkpoint_dataframe,
    run_concurrently,
    kept,
    get_shared_folder,
    unless_set,
    written,
)


def flags(spark, **vessel_by_region):
    return frame(
        spark,
        [(region, vessel_id, [], []) for region, vessel_id in vessel_by_region.items()],
        schemas.VESSEL_FLAGS,
    )


def read_rows_on_disk(spark, table):
    return collect_tuples(spark.read.parquet(str(table.folder)), "region", "vessel_id")


@pytest.fixture
def new_scratch(spark):
    scratch_dir = Path(urlparse(get_shared_folder(spark)).path)
    paths_before = set(scratch_dir.iterdir())
    return lambda: set(scratch_dir.iterdir()) - paths_before


def test_clean_removes_only_superseded_rows_and_failed_writes(
    spark, warehouse, monkeypatch
):
    table = warehouse.vessel_flags
    log = warehouse.anomaly_log
    table.replace(flags(spark, north="old", south="stays", west="cleared"))
    table.replace(flags(spark, north="new"), ["north", "west"])
    log.append(frame(spark, [logged_alert(1)], schemas.ANOMALY_LOG))
    with pytest.raises(SparkRuntimeException):
        table.replace(table.read().filter("assert_true(vessel_id = 'new') IS NULL"))
    with monkeypatch.context() as patch:
        patch.setattr(SharedPath, "publish_as", None)
        for failing_write in (
            lambda: table.replace(flags(spark, north="stopped")),
            lambda: log.append(log.read()),
        ):
            pytest.raises(TypeError, failing_write)

    assert warehouse.clean() and not warehouse.clean() and not warehouse.superseded()
    live_rows = collect_tuples(table.read(), "region", "vessel_id")
    assert (
        read_rows_on_disk(spark, table)
        == live_rows
        == [("north", "new"), ("south", "stays")]
    )
    assert collect_tuples(log.read(), "id") == [(1,)] and not list(
        Path(str(log.folder)).glob("_draft*")
    )


def test_files_from_other_processes_are_listed_but_not_removed(
    spark, warehouse, monkeypatch
):
    table = warehouse.vessel_flags
    with monkeypatch.context() as other_process:
        other_process.setattr(
            own_files, "_ended_writes", own_files._ended_writes.copy()
        )
        table.replace(flags(spark, north="theirs"))
    write_files(
        Path(str(table.folder)), {"version=v0/region=north/_notes.txt": "kept by hand"}
    )
    table.replace(flags(spark, north="ours"))
    assert warehouse.clean() == [] and len(warehouse.superseded()) == 2


def test_clean_skips_files_read_or_written_by_running_job(
    spark, warehouse, monkeypatch
):
    table = warehouse.vessel_flags
    table.replace(flags(spark, north="old"))
    original_point_to, removed = table._point_to, []
    monkeypatch.setattr(
        table,
        "_point_to",
        lambda *args: removed.extend(warehouse.clean()) or original_point_to(*args),
    )
    with JobScope():
        snapshot_df = table.read()
        table.replace(flags(spark, north="new"))
        assert removed + warehouse.clean() == [] and collect_tuples(
            snapshot_df, "vessel_id"
        ) == [("old",)]
    assert warehouse.clean() and read_rows_on_disk(spark, table) == [("north", "new")]


def test_interrupted_cleanup_can_be_retried(spark, warehouse, monkeypatch):
    table = warehouse.vessel_flags
    original_remove = ManagedFolder.remove
    for vessel_id in "abc":
        table.replace(flags(spark, north=vessel_id))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            ManagedFolder, "remove", lambda *args: original_remove(*args) and 1 / 0
        )
        warehouse.clean()
    assert len(warehouse.clean()) == 1 and read_rows_on_disk(spark, table) == [
        ("north", "c")
    ]


def test_job_scope_removes_scratch_data_on_exit_unless_retained(spark, new_scratch):
    df = spark.range(3)
    with pytest.raises(ZeroDivisionError), JobScope():
        with JobScope():
            run_concurrently(
                spark, lambda: checkpoint_dataframe(df), lambda: written(df)
            )
            retained_df = kept(checkpoint_dataframe(df))
            assert len(new_scratch()) == 3
        assert len(new_scratch()) == 1 and retained_df.count() == 3
        raise ZeroDivisionError
    assert not new_scratch()


def test_graph_algorithms_remove_intermediate_data(spark, new_scratch):
    edges_df = frame(spark, make_test_graph(20), EDGES_SCHEMA)
    components_df = connected_components(edges_df)
    assert len(new_scratch()) == 1 and not components_df.isEmpty()
    distances_df = compute_hop_distances(
        edges_df, frame(spark, [("s1",)], "node string")
    )
    assert len(new_scratch()) == 2 and distances_df.count() == 31


def test_temporary_conf_stays_set_until_last_context_exits(spark):
    first_ctx, second_ctx = (
        unless_set(spark, "spark.tidemark.madeUp", "on") for _ in range(2)
    )
    first_ctx.__enter__()
    with second_ctx:
        first_ctx.__exit__(None, None, None)
        assert spark.conf.get("spark.tidemark.madeUp") == "on"
    assert spark.conf.get("spark.tidemark.madeUp", None) is None
