import random

import pytest

from tests import brute_force
from tests.builders import box, frame, raw_area, ring
from tests.compare import collect_mapping, collect_records, collect_tuples
from tidemark import schemas
from tidemark.operators import areas, staging
from tidemark.operators.grid import PolygonGridIndex
from tidemark.operators.nearest import nearest_area
from tidemark.operators.screen import ZoneBitmapFilter
from tidemark.operators.skew import JoinLookup
from tidemark.operators.zones import (
    MercatorZoneClassifier,
    ZoneClassifier,
    with_area_names,
)
from tidemark.settings import CELLS_PER_DEGREE

RADIUS = 10 / 111
POINTS_SCHEMA = "id string, region string, lon double, lat double"
POLYGONS_SCHEMA = f"region string, mpa_id string, polygon_id bigint, radius double, rings {schemas.POLYGON}"


def make_staged_areas(spark, *features):
    return staging.stage_areas(frame(spark, features, schemas.RAW_AREAS))


def make_points_df(spark, coords_by_id):
    return frame(
        spark,
        [(point_id, "north", *coord) for point_id, coord in coords_by_id.items()],
        POINTS_SCHEMA,
    )


class LatticeScenario:
    """Self-intersecting polygons and points on a lattice aligned with cell boundaries, with brute-force results."""

    def __init__(self, spark):
        rng = random.Random(4)

        def random_lattice_point():
            return rng.randint(-24, 24) / 32, rng.randint(-24, 24) / 32

        shapes = [
            (
                str(i % 4),
                [
                    ring(*(random_lattice_point() for _ in range(7)))
                    for _ in range(1 + i % 2)
                ],
            )
            for i in range(6)
        ]
        shapes.append(
            ("10", [box(-0.5, -0.5, 0.5, 0.25), box(-0.25, -0.25, 0.25, 0.125)])
        )
        shapes.append(("9", [brute_force.random_ring(rng, 1.2, 0.3, 0.5, 60)]))
        coords = [random_lattice_point() for _ in range(350)] + [
            (rng.uniform(-1, 2), rng.uniform(-1, 1)) for _ in range(450)
        ]
        coords += [(rng.uniform(-180, 180), rng.uniform(-90, 90)) for _ in range(20)]
        coords += [(180.0, 90.0), (-180.0, -90.0)]
        coords += [coords[0]] * 40

        rows = [
            ("north", mpa_id, i, RADIUS, rings)
            for i, (mpa_id, rings) in enumerate(shapes)
        ]
        self.polygons = frame(spark, rows, POLYGONS_SCHEMA)
        self.points = make_points_df(
            spark, {str(i): coord for i, coord in enumerate(coords)}
        )
        self.facts = {}
        for i, coord in enumerate(coords):
            relations = self.facts[str(i)] = {}
            for mpa_id, rings in shapes:
                inside, distance = relations.get(mpa_id, (False, float("inf")))
                relations[mpa_id] = inside or brute_force.contains_point(
                    rings, *coord
                ), min(distance, brute_force.distance_to_boundary(rings, *coord))

    def matches(self):
        pairs = (
            (point_id, mpa_id, *relation)
            for point_id, relations in self.facts.items()
            for mpa_id, relation in relations.items()
        )
        return sorted(
            (point_id, mpa_id, inside)
            for point_id, mpa_id, inside, distance in pairs
            if inside or distance <= RADIUS
        )


@pytest.fixture(scope="module")
def maze(spark):
    return LatticeScenario(spark)


def test_classify_assigns_zone_and_area(spark):
    areas_df = make_staged_areas(
        spark,
        raw_area(999, [box(0, 0, 2, 2), box(0.5, 0.5, 1, 1)]),
        raw_area(999, [box(0, 0, 2, 2), box(0.5, 0.5, 1, 1)]),
        raw_area(999, name="Another name"),
        raw_area(1000, [box(1.5, 1.5, 3, 3)[::-1]]),
        raw_area(5, [box(179.5, 0, 181.5, 1)]),
        raw_area(6, [box(20, 20, 21, 21)], region="south"),
    )
    cases = {
        "inside": ((0.2, 0.2), "inside", "999"),
        "level with a corner": ((0.2, 0.5), "inside", "999"),
        "on a side": ((0.0, 1.0), "edge", "999"),
        "on a corner": ((0.0, 0.0), "edge", "999"),
        "near": ((-0.09, 1.0), "edge", "999"),
        "just too far": ((-0.0901, 1.0), "outside", None),
        "off a corner": ((-0.07, -0.07), "outside", None),
        "deep in a hole": ((0.75, 0.75), "outside", None),
        "at a hole's rim": ((0.55, 0.75), "edge", "999"),
        "inside two": ((1.75, 1.75), "inside", "1000"),
        "inside one, near another": ((1.45, 1.75), "inside", "999"),
        "across the date line": ((-179.99, 0.5), "outside", None),
        "off the globe": ((181.0, 0.5), "outside", None),
        "nowhere": ((None, 0.2), "outside", None),
        "in another region's area": ((20.5, 20.5), "outside", None),
    }
    classified_df = ZoneClassifier(areas.buffer_polygons(areas_df)).classify(
        make_points_df(spark, {name: case[0] for name, case in cases.items()})
    )
    named_df = with_area_names(classified_df, areas_df)
    assert collect_tuples(named_df, "id", "proximity_zone", "mpa_id") == sorted(
        (name, *case[1:]) for name, case in cases.items()
    )
    assert collect_mapping(named_df, "id", "mpa_name")["inside"] == "Another name"


def test_duplicate_polygons_after_simplification_do_not_cancel_out(spark):
    ring_with_duplicate_vertex = ring((0, 0), (1, 0), (1, 0), (1, 1), (0, 1))
    areas_df = make_staged_areas(
        spark, raw_area(1, [box(0, 0, 1, 1)]), raw_area(1, [ring_with_duplicate_vertex])
    )
    classified_df = ZoneClassifier(areas.buffer_polygons(areas_df)).classify(
        make_points_df(spark, {"a": (0.5, 0.5)})
    )
    assert collect_tuples(classified_df, "proximity_zone") == [("inside",)]


def test_index_size_scales_with_perimeter_not_area(spark):
    def build_index(side):
        return PolygonGridIndex(
            areas.buffer_polygons(
                make_staged_areas(spark, raw_area(1, [box(-side, 0, 0, side)]))
            )
        )

    small_index = build_index(5)
    large_index = build_index(20)
    row_counts = [
        index.cells.table.count() + index.strips.table.count()
        for index in (small_index, large_index)
    ]
    assert row_counts[1] < 5 * row_counts[0]
    coords = {
        str(lon): (lon, 10.0) for lon in (-21.0, -19.5, -16.01, -16.0, -8.0, -0.5, 1.0)
    }
    matched_df = large_index.relate(make_points_df(spark, coords), "around").filter(
        "size(around) = 1"
    )
    assert collect_tuples(matched_df, "lon") == [
        (-19.5,),
        (-16.01,),
        (-16.0,),
        (-8.0,),
        (-0.5,),
    ]


def test_points_are_outside_when_there_are_no_polygons(spark):
    classifier = ZoneClassifier(
        areas.buffer_polygons(make_staged_areas(spark, raw_area(1)))
    )
    assert collect_tuples(
        classifier.classify(make_points_df(spark, {"a": (0.0, 0.0)})), "proximity_zone"
    ) == [("outside",)]


@pytest.mark.parametrize("cells_per_degree", ["1", "16", "64"])
def test_matches_equal_brute_force_at_any_cell_size(maze, configure, cells_per_degree):
    configure({CELLS_PER_DEGREE.key: cells_per_degree})
    matches_df = ZoneClassifier(maze.polygons).matches(maze.points)
    assert collect_tuples(matches_df, "id", "mpa_id", "is_inside") == maze.matches()


def test_zones_equal_brute_force_for_overlapping_areas(maze, at_either_size):
    expected = dict.fromkeys(maze.facts, ("outside", None))
    for point_id, mpa_id, inside in sorted(
        maze.matches(), key=lambda match: (not match[2], match[1]), reverse=True
    ):
        expected[point_id] = "inside" if inside else "edge", mpa_id
    classified_df = ZoneClassifier(maze.polygons).classify(maze.points)
    assert collect_tuples(classified_df, "id", "proximity_zone", "mpa_id") == sorted(
        (key, *value) for key, value in expected.items()
    )


def test_lower_priority_areas_are_pruned_from_cell_before_join(spark, monkeypatch):
    nested_areas = [
        raw_area(100 + n, [box(-n / 10_000, 0, 1, 1)]) for n in range(1, 100)
    ]
    classifier = ZoneClassifier(
        areas.buffer_polygons(make_staged_areas(spark, *nested_areas))
    )
    original_join = JoinLookup.join
    joined_labels = []

    def spy_join(*args):
        joined_df = original_join(*args)
        if "entries" in args[0].table.columns:
            joined_labels.extend(collect_tuples(joined_df.selectExpr("entries.label")))
        return joined_df

    monkeypatch.setattr(JoinLookup, "join", spy_join)
    assert collect_tuples(
        classifier.classify(make_points_df(spark, {"a": (0.03, 0.5)})), "mpa_id"
    ) == [("101",)]
    assert joined_labels == [(["101"],)]


def test_matches_equal_brute_force_when_areas_are_too_large_to_broadcast(
    maze, as_if_large
):
    assert (
        collect_tuples(
            ZoneClassifier(maze.polygons).matches(maze.points),
            "id",
            "mpa_id",
            "is_inside",
        )
        == maze.matches()
    )


def test_nearest_area_equals_brute_force(spark, maze):
    unmatched_df = frame(
        spark,
        [("no areas", "south", 0.0, 0.0), ("not located", "north", 0.0, 91.0)],
        POINTS_SCHEMA,
    )
    rows = collect_records(nearest_area(maze.points.union(unmatched_df), maze.polygons))
    assert sorted(row["id"] for row in rows) == sorted(maze.facts)
    for row in rows:
        expected = min(
            (0 if inside else round(distance, 7), mpa_id)
            for mpa_id, (inside, distance) in maze.facts[row["id"]].items()
        )
        assert (row["distance_deg"], row["mpa_id"]) == expected


def test_bitmap_filter_has_no_false_negatives_and_false_positives_only_at_boundaries(
    spark, maze
):
    bitmap_filter = ZoneBitmapFilter(maze.polygons)
    zones = collect_mapping(bitmap_filter.classify(maze.points), "id", "proximity_zone")
    for point_id, relations in maze.facts.items():
        min_distance = min(distance for _, distance in relations.values())
        if any(inside for inside, _ in relations.values()):
            allowed_zones = {"inside"}
        elif min_distance <= RADIUS:
            allowed_zones = {"edge", "inside" if min_distance <= 0.01 else "edge"}
        else:
            allowed_zones = {
                "outside",
                "edge" if min_distance <= RADIUS + 0.01 else "outside",
            }
        assert zones[point_id] in allowed_zones
    assert collect_tuples(
        bitmap_filter.classify(make_points_df(spark, {"nowhere": (0.4, None)})),
        "proximity_zone",
    ) == [("outside",)]


def test_mercator_edge_zone_narrows_towards_poles(spark):
    areas_df = make_staged_areas(
        spark, raw_area(1, [box(0, 0, 1, 1)]), raw_area(2, [box(0, 70, 1, 71)])
    )
    coords = {
        "inside": (0.5, 70.5),
        "equator": (0.5, -0.05),
        "arctic": (0.5, 69.95),
        "arctic, west": (-0.05, 70.5),
    }
    zones = collect_mapping(
        MercatorZoneClassifier(areas_df).classify(make_points_df(spark, coords)),
        "id",
        "proximity_zone",
    )
    assert zones == {
        "inside": "inside",
        "equator": "edge",
        "arctic": "outside",
        "arctic, west": "edge",
    }


def test_mercator_containment_uses_unprojected_coordinates(spark):
    areas_df = make_staged_areas(
        spark, raw_area(1, [ring((0, 60), (10, 70), (10, 60))])
    )
    coords = {
        "below the straight side": (5.0, 64.9),
        "between the two lines": (5.0, 65.05),
        "on the bent one": (5.0, 65.46),
    }
    zones = collect_mapping(
        MercatorZoneClassifier(areas_df).classify(make_points_df(spark, coords)),
        "id",
        "proximity_zone",
    )
    assert zones == dict(zip(coords, ["inside", "outside", "edge"]))
