"""Tests that dense grid cells are subdivided into quadtree leaves and that results match brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tests.builders import box, frame, ring
from tests.compare import collect_tuples
from tests.test_zones import POLYGONS_SCHEMA, RADIUS, LatticeScenario, make_points_df
from tidemark.operators.grid import PolygonGridIndex
from tidemark.operators.quadtree import MIN_LEAF_SIZE
from tidemark.operators.zones import ZoneClassifier
from tidemark.settings import CELLS_PER_DEGREE, EDGES_PER_CELL


def rows_of(grid):
    edge_count_expr = "aggregate(entries, 0, (sides, e) -> sides + size(e.outline) + size(e.fringe)) AS sides"
    return grid.cells.table.selectExpr("leaf.size", edge_count_expr)


def test_cell_with_100k_vertices_has_bounded_row_size_and_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    angles = np.linspace(0, 2 * np.pi, 100_000, endpoint=False)
    radii = 0.024 + 0.004 * np.sin(9 * angles) + 0.001 * np.sin(200 * angles)
    vertices = 1 / 32 + (radii * [np.cos(angles), np.sin(angles)]).T
    radial_directions = (vertices - 1 / 32) / radii[:, None]
    points = np.concatenate(
        [
            rng.uniform(-0.11, 0.17, (150, 2)),
            vertices[::500] + rng.normal(0, 1e-5, (200, 2)),
            vertices[::500]
            + radial_directions[::500] * rng.uniform(RADIUS, RADIUS + 0.004, (200, 1)),
        ]
    )
    edges = np.roll(vertices, -1, axis=0) - vertices
    expected = []
    for i, point in enumerate(points):
        offsets = point - vertices
        spans_y = (offsets[:, 1] < 0) != np.roll(offsets[:, 1] < 0, -1)
        is_inside = bool(
            (
                offsets[spans_y, 0]
                < offsets[spans_y, 1] * edges[spans_y, 0] / edges[spans_y, 1]
            ).sum()
            % 2
        )
        projections = (
            np.einsum("ij,ij->i", offsets, edges) / np.einsum("ij,ij->i", edges, edges)
        ).clip(0, 1)
        if (
            is_inside
            or np.hypot(*(offsets - projections[:, None] * edges).T).min() <= RADIUS
        ):
            expected.append((str(i), "detailed", is_inside))
        expected.append((str(i), "wide", True))

    shapes = {"detailed": ring(*vertices.tolist()), "wide": box(-2, -2, 2, 2)}
    grid = PolygonGridIndex(
        frame(
            spark,
            [
                ("north", name, 0, RADIUS, [exterior])
                for name, exterior in shapes.items()
            ],
            POLYGONS_SCHEMA,
        )
    )
    points_df = make_points_df(
        spark, {str(i): point for i, point in enumerate(points.tolist())}
    )
    assert collect_tuples(
        ZoneClassifier(grid).matches(points_df), "id", "mpa_id", "is_inside"
    ) == sorted(expected)
    max_edges, total_edges, num_leaf_sizes = (
        rows_of(grid)
        .agg(F.max("sides"), F.sum("sides"), count_distinct("size"))
        .first()
    )
    assert (
        max_edges <= EDGES_PER_CELL.default
        and total_edges < 10 * len(vertices)
        and num_leaf_sizes > 1
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_points_on_polygon_edges_and_leaf_boundaries_match_brute_force(
    spark, configure, request, is_large
):
    configure(
        {CELLS_PER_DEGREE.key: "1", EDGES_PER_CELL.key: "24" if is_large else "6"}
    )
    if is_large:
        request.getfixturevalue("as_if_large")
    scenario = LatticeScenario(spark)
    grid = PolygonGridIndex(scenario.polygons)
    assert grid.cells.table.dropna(subset="leaf").count() > 50
    assert (
        collect_tuples(
            ZoneClassifier(grid).matches(scenario.points), "id", "mpa_id", "is_inside"
        )
        == scenario.matches()
    )


def test_only_grid_rows_with_a_dense_cell_are_reindexed(spark, configure, monkeypatch):
    configure({CELLS_PER_DEGREE.key: "1", EDGES_PER_CELL.key: "60"})
    angles = np.linspace(0, 2 * np.pi, 50, endpoint=False)
    original_sides_by_cell = PolygonGridIndex._sides_by_cell
    grid_rows_per_call = []

    def spy_sides_by_cell(grid, edges_df):
        edges_by_cell_df = original_sides_by_cell(grid, edges_df)
        grid_rows_per_call.append(
            collect_tuples(edges_by_cell_df.select("cell_y").distinct())
        )
        return edges_by_cell_df

    monkeypatch.setattr(PolygonGridIndex, "_sides_by_cell", spy_sides_by_cell)
    circle = 0.5 + 0.3 * np.array([np.cos(angles), np.sin(angles)]).T
    shapes = {"detailed": ring(*circle.tolist()), "tall": box(-1.5, -5.5, 2.5, 5.5)}
    grid = PolygonGridIndex(
        frame(
            spark,
            [
                ("north", name, 0, RADIUS, [exterior])
                for name, exterior in shapes.items()
            ],
            POLYGONS_SCHEMA,
        )
    )
    assert grid_rows_per_call == [[(cell_y,) for cell_y in range(-6, 6)], [(0,)]]
    classified_df = ZoneClassifier(grid).classify(
        make_points_df(spark, {"centre": (0.5, 0.5), "rim": (0.85, 0.5)})
    )
    assert collect_tuples(classified_df, "id", "mpa_id") == [
        ("centre", "detailed"),
        ("rim", "tall"),
    ]


def test_subdivision_stops_at_min_leaf_size_when_edges_share_a_vertex(spark, configure):
    configure({CELLS_PER_DEGREE.key: "4096", EDGES_PER_CELL.key: "8"})
    shared_vertex = (1e-4, 1e-4)
    outer_vertices = [(2e-4, i * 1e-5) for i in range(20)]
    triangles = [
        (
            "north",
            str(n),
            n,
            0.0,
            [ring(shared_vertex, *outer_vertices[2 * n : 2 * n + 2])],
        )
        for n in range(10)
    ]
    grid = PolygonGridIndex(frame(spark, triangles, POLYGONS_SCHEMA))
    assert collect_tuples(
        rows_of(grid).filter("sides > 8").select("size").distinct()
    ) == [(MIN_LEAF_SIZE,)]
    points = {
        "hub": shared_vertex,
        "in the sixth": (1e-4 + 1e-7, 1e-4 + 5e-9),
        "between two": (1e-4 + 1e-7, 1e-4 - 5e-9),
    }
    assert collect_tuples(
        ZoneClassifier(grid).holders(make_points_df(spark, points)), "id", "holders"
    ) == [
        ("between two", []),
        ("hub", []),
        ("in the sixth", ["5"]),
    ]
