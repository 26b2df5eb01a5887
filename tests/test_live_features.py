"""Tests for the keyed state behind live vessel features: retractions, crash recovery and growing history."""

import random

import pytest

from tests.builders import box, frame, raw_area, raw_event
from tests.compare import collect_mapping, collect_records
from tidemark import schemas
from tidemark.operators.rules import apply_rules
from tidemark.plans.analysis import AnalysisPipeline
from tidemark.sinks.logs import BatchLog
from tidemark.sources.tables import stream_table
from tidemark.streaming.live_features import (
    LiveVesselFeatures,
    RunningAggregates,
    VesselTotals,
)

LOCATIONS = (0.5, 0.5), (0.5, 0.5), (3.5, 0.5), (9.0, 9.0)


@pytest.fixture(scope="module")
def analysis(spark):
    areas_df = frame(
        spark,
        [raw_area(1, [box(0, 0, 1, 1)]), raw_area(2, [box(3, 0, 4, 1)])],
        schemas.RAW_AREAS,
    )
    return AnalysisPipeline(
        frame(spark, [], schemas.RAW_EVENTS),
        frame(spark, [], schemas.RAW_EFFORT),
        areas_df,
    )


@pytest.fixture
def job(spark, analysis, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "4"})
    return LiveVesselFeatures(
        spark, str(tmp_path / "job"), analysis.zones, analysis.raw_effort
    )


@pytest.fixture
def source(spark, tmp_path):
    (tmp_path / "events").mkdir()
    return stream_table(spark, str(tmp_path / "events"), "raw_events")


@pytest.fixture
def land(spark, tmp_path):
    def append_events(events):
        frame(spark, events, schemas.RAW_EVENTS).coalesce(1).write.mode(
            "append"
        ).parquet(str(tmp_path / "events"))

    return append_events


def test_streaming_matches_batch_with_revisions_within_and_across_days(
    spark, analysis, job, source, land
):
    rng, all_events = random.Random(5), []

    def make_random_revision(event_number, landed_day):
        event_type = rng.choice(["gap", "fishing"])
        times = (1 + rng.randrange(8) / 4 for _ in range(2))
        return raw_event(
            str(event_number),
            f"v{event_number % 60}",
            event_type,
            rng.choice(LOCATIONS),
            *times,
            landed_day,
        )

    query_chain = job.start(source, "100 milliseconds")
    try:
        for landed_day in (1, 3, 2):
            events = [
                make_random_revision(event_number, landed_day)
                for event_number in rng.sample(range(400), 300)
            ]
            all_events += events
            land(events)
            query_chain.processAllAvailable()
    finally:
        query_chain.stop()
    batch_analysis = analysis.with_activity(
        frame(spark, all_events, schemas.RAW_EVENTS), analysis.raw_effort
    )
    expected = collect_records(apply_rules(batch_analysis.features).drop("reasons"))
    assert (
        collect_records(job.read()) == expected
        and len({row["dark_then_reappear_count"] for row in expected}) > 2
    )


def test_input_rows_and_state_updates_stay_constant_as_history_grows_tenfold(
    job, source, land, monkeypatch
):
    vessel_ids = [f"v{i}" for i in range(1100)]
    seen_metrics = set()

    def process_and_measure(days):
        land(
            [
                raw_event(f"{vessel_id} {day}", vessel_id, start=day)
                for vessel_id in vessel_ids
                for day in days
            ]
        )
        query_chain.processAllAvailable()
        metrics = {
            (
                query_index,
                progress.batchId,
                progress.numInputRows,
                progress.stateOperators[0].numRowsUpdated,
            )
            for query_index, query in enumerate(query_chain.queries)
            for progress in query.recentProgress
            if progress.numInputRows
        }
        new_metrics = sorted(metrics - seen_metrics)
        seen_metrics.update(new_metrics)
        return [batch_metrics[2:] for batch_metrics in new_metrics]

    with monkeypatch.context() as patch:
        patch.setattr(BatchLog, "read", None)
        patch.setattr(BatchLog, "read_batches", None)
        query_chain = job.start(source, "100 milliseconds")
        try:
            first_day = process_and_measure([1])
            _ = process_and_measure(range(2, 11))
            last_day = process_and_measure([11])
        finally:
            query_chain.stop()
    assert first_day == last_day == [(1100, 1100), (2200, 2200), (2200, 1100)]
    assert collect_mapping(job.read(), "vessel_id", "events_inside") == dict.fromkeys(
        vessel_ids, 11
    )


def test_every_query_is_an_aggregation_with_rocksdb_state_store(
    spark, job, source, land
):
    land([raw_event("gap", kind="gap", end=5), raw_event("back", start=6)])
    query_chain = job.start(source, "100 milliseconds")
    try:
        query_chain.processAllAvailable()
    finally:
        query_chain.stop()
    state_operators = [
        progress.stateOperators[0]
        for query in query_chain.queries
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    assert [operator.operatorName for operator in state_operators] == [
        "stateStoreSave"
    ] * 3
    assert all(
        "rocksdbPutCount" in operator.customMetrics for operator in state_operators
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert collect_mapping(job.read(), "vessel_id", "dark_then_reappear_count") == {
        "v1": 1
    }


def test_downstream_crash_stops_all_queries_and_restart_does_not_double_count(
    job, source, land, monkeypatch
):
    events_by_step = {
        VesselTotals: [
            raw_event("gap", kind="gap", end=5),
            raw_event("back", start=6, landed=1),
        ],
        RunningAggregates: [
            raw_event("back", start=4, landed=2),
            raw_event("early gap", kind="gap", end=3),
        ],
    }
    for step, events in events_by_step.items():

        def store_and_crash(
            self, batch_df, batch_id, original_store_batch=step.store_batch
        ):
            original_store_batch(self, batch_df, batch_id)
            raise ConnectionError("made-up crash")

        land(events)
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(step, "store_batch", store_and_crash)
            query_chain = job.start(source, "100 milliseconds")
            query_chain.awaitTermination()
        assert not any(query.isActive for query in query_chain.queries)
    land([raw_event("earliest", start=1)])
    job.catch_up(source)
    assert collect_mapping(job.read(), "events_inside", "dark_then_reappear_count") == {
        4: 1
    }
