"""Tests for manifest-based ingestion, whose cost is independent of the size of the landing folder."""

import json
import os

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import make_catalog, day, frame, write_files
from tests.compare import collect_tuples
from tidemark.sources import manifest
from tidemark.streaming.ingest import EventIngest, JsonLinesEventIngest


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing [1]"


@pytest.fixture
def job(spark, tmp_path, folder):
    return EventIngest(
        spark, str(tmp_path / "job"), make_catalog(spark, "north"), str(folder)
    )


def test_ingests_externally_written_manifest_and_tolerates_invalid_entries(
    spark, job, folder
):
    paths = [
        f"{download}/north/events_gap.json"
        for download in ("timed", "untimed", "unannounced", "missing", "..")
    ]
    write_files(folder, dict.fromkeys([*paths[:3], paths[4]], [{"id": "a"}]))
    os.utime(folder / paths[1], (0, 1704153600))
    # Synthetic manifest entries, some deliberately malformed.
    entries = [
        {"path": paths[0], "landed_at": "2024-01-03T00:00:00"},
        {},
        {"path": "x/north/fishing_effort.json"},
    ]
    entries += [{"path": path} for path in (paths[1], paths[1], *paths[3:])]
    write_files(
        folder,
        {
            "_manifest/entries/first.json": "\n".join(
                [*map(json.dumps, entries), '{"path": "cut']
            )
        },
    )
    job.catch_up(job.manifest.stream())
    assert collect_tuples(job.read(), "path", "landed_at") == [
        (paths[0], day(3)),
        (paths[1], day(2)),
    ]
    assert collect_tuples(job.unreadable_files.read(), "path") == [(paths[3],)]


def test_large_manifest_is_ingested_in_bounded_micro_batches(
    spark, job, folder, monkeypatch
):
    monkeypatch.setattr(manifest, "ENTRIES_PER_FILE", 2)
    monkeypatch.setattr(manifest, "BYTES_PER_BATCH", 1)
    paths = [f"d{i}/north/events_gap.json" for i in range(5)]
    write_files(folder, dict.fromkeys(paths, [{"id": "a"}]))
    job.manifest.add(
        frame(spark, [(path, day(1)) for path in paths], manifest.ENTRY_SCHEMA)
    )
    job.catch_up(job.manifest.stream())
    assert collect_tuples(job.read(), "path") == [(path,) for path in paths]
    assert max(collect_tuples(job.events.read().groupBy("batch").count(), "count")) <= (
        2,
    )


def test_jsonl_file_is_split_across_partitions_and_ingested_exactly_once_after_crash(
    spark, tmp_path, folder, configure, monkeypatch
):
    def create_job():
        return JsonLinesEventIngest(
            spark, str(tmp_path / "lines"), make_catalog(spark, "north"), str(folder)
        )

    configure({"spark.sql.files.maxPartitionBytes": "8000"})
    large, empty, blank, missing, late = (
        f"{download}/north/events_gap.jsonl" for download in "abcde"
    )
    # The first line is deliberately malformed.
    lines = ['{"id": "cut', *(json.dumps({"id": str(i)}) for i in range(2000))]
    write_files(
        folder,
        {
            large: "\r\n".join(lines),
            empty: "",
            blank: " \n",
            "a/north/events_gap.json": [{"id": "x"}],
        },
    )
    job = create_job()
    entries_df = frame(
        spark,
        [(path, day(1)) for path in (large, empty, blank, missing)],
        manifest.ENTRY_SCHEMA,
    )
    assert (
        job.manifest.open_lines(entries_df)
        .select(spark_partition_id())
        .distinct()
        .count()
        > 3
    )

    job.manifest.add(entries_df)
    monkeypatch.setattr(job.unreadable_lines, "append", None)
    with pytest.raises(Exception, match="not callable"):
        job.catch_up(job.manifest.stream())

    job = create_job()
    write_files(folder, {late: '{"id": "late"}\n{"id": "late"}\n'})
    job.manifest.add_downloads()
    job.catch_up(job.manifest.stream())
    assert collect_tuples(job.read(), "id") == sorted(
        [*((str(i),) for i in range(2000)), ("late",), ("late",)]
    )
    assert collect_tuples(
        job.unreadable_lines.read(), "path", "landed_at", "bad_line"
    ) == [(large, day(1), lines[0])]
    assert collect_tuples(job.unreadable_files.read(), "path") == [
        (empty,),
        (blank,),
        (missing,),
    ]
