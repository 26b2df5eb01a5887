import json
import random

import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.builders import box, frame, ring
from tests.compare import collect_records
from tidemark import schemas
from tidemark.functions.simplify import simplify_shape

SQUARE = [[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]


def to_polygon_geojson(*rings):
    return json.dumps(
        {
            "type": "Polygon",
            "coordinates": [[[p["x"], p["y"]] for p in vertices] for vertices in rings],
        }
    )


@pytest.mark.parametrize("restore_collapsed", [True, False])
def test_simplify_shape_matches_recursive_reference(spark, restore_collapsed):
    rng = random.Random(2)
    shapes = [
        [
            [brute_force.random_ring(rng, 5, 60, size, 150, 0.02)] * 2,
            [box(0, 0, size, size)],
        ]
        for size in (1e-4, 0.01, 1)
    ]
    shapes += [
        [[ring((0, 0), (1, 0), (1, 0), (2, 0), (2, 1), (1, 1), (0, 1))]],
        [[ring((3, 3), (3, 3), (3, 3))]],
        [],
    ]
    rows = [
        (i, shape, tolerance)
        for i, shape in enumerate(shapes)
        for tolerance in (0.001, 0.1)
    ]
    input_df = frame(
        spark, rows, f"id int, geom {schemas.SHAPE}, tolerance double"
    ).coalesce(1)

    def get_expected_ring(vertices, tolerance):
        simplified = brute_force.simplify(vertices, tolerance)
        return vertices if restore_collapsed and len(simplified) < 4 else simplified

    for row in collect_records(
        input_df.withColumn(
            "simpler", simplify_shape(col("geom"), col("tolerance"), restore_collapsed)
        )
    ):
        assert row["simpler"] == [
            [get_expected_ring(vertices, row["tolerance"]) for vertices in polygon]
            for polygon in row["geom"]
        ]
