import random
from collections import defaultdict

from tests.builders import classified_event, frame
from tests.compare import collect_tuples
from tidemark import schemas
from tidemark.operators.custody import trace_catch_to_port

COLUMNS = (
    "region",
    "event_id",
    "transfers",
    "source_event_id",
    "source_vessel_id",
    "mpa_id",
)


def collect_traces(spark, events):
    classified_df = frame(
        spark, events, f"{schemas.CLASSIFIED_EVENTS}, met_vessel_id string"
    )
    return collect_tuples(trace_catch_to_port(classified_df), *COLUMNS)


def brute_force_traces(events):
    """Replay events in time order, tracking the minimum transfer count of each catch on each vessel."""
    cargo_by_vessel, landings = defaultdict(dict), []
    valid_events = (
        event
        for event in events
        if event["vessel_id"] is not None and event["start_ts"]
    )
    for event in sorted(
        valid_events, key=lambda event: (event["start_ts"], event["event_id"])
    ):
        cargo, met_cargo = (
            cargo_by_vessel[event["region"], event.get(key)]
            for key in ("vessel_id", "met_vessel_id")
        )
        if (event["event_type"], event["proximity_zone"]) == ("fishing", "inside"):
            cargo[
                tuple(
                    event[name]
                    for name in ("start_ts", "event_id", "vessel_id", "mpa_id")
                )
            ] = 0
        elif event["event_type"] == "encounter" and event["met_vessel_id"] is not None:
            for src, dst in ((dict(cargo), met_cargo), (dict(met_cargo), cargo)):
                dst.update(
                    {
                        catch: min(count + 1, dst.get(catch, count + 1))
                        for catch, count in src.items()
                    }
                )
        elif event["event_type"] == "port_visit" and cargo:
            transfers, (_, *source) = min(
                (count, catch) for catch, count in cargo.items()
            )
            landings.append((event["region"], event["event_id"], transfers, *source))
            cargo.clear()
    return sorted(landings)


def test_catch_propagates_only_forward_in_time_and_is_cleared_by_port_visit(spark):
    timeline = [
        ("encounter", "b", "early"),
        ("fishing", "a", None),
        ("fishing", "a", None),
        ("encounter", "b", "a"),
        ("encounter", "b", "c"),
        ("port_visit", "b", None),
        ("encounter", "b", "late"),
        ("encounter", "c", "d"),
        ("fishing", "c", None),
        *(
            ("port_visit", vessel_id, None)
            for vessel_id in ("a", "a", "c", "d", "early", "late")
        ),
    ]
    events = [
        classified_event(
            f"e{n:02d}", event_type, vessel_id=vessel_id, met_vessel_id=met_vessel_id
        )
        for n, (event_type, vessel_id, met_vessel_id) in enumerate(timeline)
    ]
    landings = [
        ("e05", 1, "e01", "a"),
        ("e09", 0, "e01", "a"),
        ("e11", 0, "e08", "c"),
        ("e12", 3, "e01", "a"),
    ]
    assert (
        collect_traces(spark, events)
        == brute_force_traces(events)
        == [("north", *landing, "1") for landing in landings]
    )
    assert collect_traces(spark, []) == []


def test_traces_match_brute_force_with_skew_ties_and_nulls(spark, at_either_size):
    rng = random.Random(11)
    vessel_ids = [*(f"v{n}" for n in range(25)), *["hot"] * 12, "", None]
    events = [
        classified_event(
            f"{rng.choice('aZé')}{n}",
            rng.choice(
                [
                    "fishing",
                    *["encounter"] * 3,
                    "port_visit",
                    "port_visit",
                    "gap",
                    "FISHING",
                ]
            ),
            rng.choice(["1", "2", None, None]),
            start=rng.choice([None, *range(1, 30)]),
            region=rng.choice(["north", "north", "south"]),
            vessel_id=rng.choice(vessel_ids),
            met_vessel_id=rng.choice(vessel_ids),
        )
        for n in range(900)
    ]
    expected = brute_force_traces(events)
    assert (
        max(row[2] for row in expected) >= 3
        and collect_traces(spark, events) == expected
    )
