import random
from collections import defaultdict
from itertools import pairwise

from tests.builders import frame
from tests.compare import collect_tuples
from tidemark.operators import graph
from tidemark.operators.encounters import encounter_groups
from tidemark.operators.graph import connected_components, compute_hop_distances
from tidemark.runtime import written
from tidemark.settings import BROADCAST_BYTES, HOT_KEY_ROWS

EDGES_SCHEMA = "node string, other string"


def bfs_distances(edges, start):
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbour in adjacency[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances


def make_test_graph(chain_length):
    rng = random.Random(7)
    chain = [f"c{i:03d}" for i in rng.sample(range(chain_length), chain_length)]
    random_edges = [tuple(f"r{i}" for i in rng.sample(range(40), 2)) for _ in range(25)]
    return [
        *pairwise(chain),
        *(("hub", f"s{i}") for i in range(30)),
        *random_edges,
        ("", "é"),
    ]


def assert_components_match(spark, edges):
    nodes_by_component = defaultdict(set)
    for node, component in collect_tuples(
        connected_components(frame(spark, edges, EDGES_SCHEMA))
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == {
        frozenset(bfs_distances(edges, node)) for node, _ in edges
    }


def assert_hops_match(spark, edges, sources):
    nearest = {}
    for source in sources:
        for node, hops in bfs_distances(edges, source).items():
            nearest[node] = min(nearest.get(node, (hops, source)), (hops, source))
    actual_df = compute_hop_distances(
        frame(spark, edges, EDGES_SCHEMA),
        frame(spark, [(source,) for source in sources], "node string"),
    )
    assert collect_tuples(actual_df) == sorted(
        (node, *hops_and_source) for node, hops_and_source in nearest.items()
    )


def test_connected_components_match_bfs(spark):
    assert_components_match(spark, make_test_graph(400))
    assert_components_match(spark, [])


def test_connected_components_above_broadcast_threshold(spark, configure):
    configure({BROADCAST_BYTES.key: "1300", HOT_KEY_ROWS.key: "5"})
    assert_components_match(spark, make_test_graph(40))


def test_hop_distances_match_bfs(spark):
    assert_hops_match(
        spark,
        make_test_graph(400),
        ["c007", "c300", "s2", "s1", "s1", "r3", "unlinked"],
    )
    assert_hops_match(spark, make_test_graph(4), [])


def test_hop_distances_with_multiple_sources_on_one_chain(spark):
    assert_hops_match(
        spark,
        [*make_test_graph(9), *pairwise("abcdefghijklm")],
        ["a", "c001", "c005", "s2", "s1"],
    )


def test_plan_size_estimates_stay_bounded_across_iterations(spark, monkeypatch):
    size_digit_counts = []

    def record_size_and_write(df, *args):
        size_digit_counts.append(
            len(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        )
        return written(df, *args)

    monkeypatch.setattr(graph, "written", record_size_and_write)
    assert_components_match(spark, make_test_graph(60))
    assert_hops_match(spark, list(pairwise("abcdefgh")), ["a"])
    assert len(size_digit_counts) > 12 and max(size_digit_counts) < 16


def test_encounter_groups_ignore_direction_duplicates_self_loops_and_null_ids(spark):
    encounters = [
        ("b", "a"),
        ("a", "b"),
        ("b", "c"),
        ("x", "x"),
        ("x", None),
        (None, "y"),
    ]
    rows = [*(("encounter", *pair) for pair in encounters), ("fishing", "c", "d")]
    events_df = frame(
        spark, rows, "event_type string, vessel_id string, met_vessel_id string"
    )
    assert collect_tuples(encounter_groups(events_df)) == [
        ("a", "a", 3, 1),
        ("b", "a", 3, 2),
        ("c", "a", 3, 1),
    ]
