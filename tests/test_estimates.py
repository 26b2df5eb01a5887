import random

import pytest

from tests.builders import classified_event, frame, vessel
from tests.compare import (
    collect_mapping,
    collect_records,
    collect_sql_records,
    collect_tuples,
)
from tidemark import schemas
from tidemark.operators import estimates
from tidemark.queries.plain_sql import SqlRelations
from tidemark.queries.zones import approx_area_reach


def test_vessels_per_cell_estimate_is_within_tolerance_and_counts_empty_id(spark):
    dense_cell_df = spark.range(200_000).selectExpr(
        "'north' AS region", "'crowded' AS cell_id", "string(id % 50000) AS vessel_id"
    )
    sparse_rows = [
        ("north", "nobody", None),
        ("north", "two", ""),
        ("north", "two", "a"),
        ("north", "two", "a"),
    ]
    events_df = dense_cell_df.union(
        frame(spark, sparse_rows, "region string, cell_id string, vessel_id string")
    )
    assert collect_mapping(
        estimates.estimate_vessels_per_cell(events_df), "cell_id", "vessels_estimate"
    ) == {
        "crowded": pytest.approx(50_000, rel=0.03),
        "nobody": 0,
        "two": 2,
    }


def test_area_reach_counts_distinct_vessels_at_every_rollup_level(spark):
    visits = [
        ("1", 1, "a"),
        ("1", 40, "a"),
        ("2", 40, "a"),
        ("2", 40, "b"),
        ("2", None, "c"),
        (None, 1, "d"),
        ("1", 1, None),
    ]
    events = [
        classified_event(str(i), mpa_id=mpa_id, start=start, vessel_id=vessel_id)
        for i, (mpa_id, start, vessel_id) in enumerate(visits)
    ]
    assert collect_tuples(
        estimates.estimate_area_reach(
            frame(spark, events, schemas.CLASSIFIED_EVENTS)
        ).drop("region")
    ) == [
        ("1", "2024-01", 1, 1),
        ("1", "2024-02", 1, 1),
        ("1", "all", 2, 1),
        ("2", "2024-02", 2, 2),
        ("2", "all", 2, 2),
        ("all", "2024-01", 1, 1),
        ("all", "2024-02", 3, 2),
        ("all", "all", 4, 2),
    ]


def test_area_reach_is_within_tolerance_of_exact_count(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    exact_rows = [
        tuple(row.values())
        for row in collect_sql_records(
            SqlRelations().statement("exact_area_reach"), data_dir
        )
    ]
    assert collect_tuples(approx_area_reach(spark, data_dir)) == [
        (*row[:-1], pytest.approx(row[-1], rel=0.05)) for row in exact_rows
    ]


def test_quantile_estimates_are_input_values_within_rank_tolerance(spark):
    rng = random.Random(12)
    vessels = [
        vessel(str(i), rng.expovariate(1), rng.randrange(4)) for i in range(20_000)
    ]
    vessels += [vessel(str(i), float(i), region="south") for i in range(3)]
    quantiles = collect_records(
        estimates.estimate_feature_quantiles(
            frame(spark, vessels, schemas.VESSEL_FEATURES)
        )
    )
    assert len(quantiles) == 2 * 8 * 3
    for row in quantiles:
        values = [
            record[row["feature"]]
            for record in vessels
            if record["region"] == row["region"]
        ]
        assert row["vessels"] == len(values) and row["estimate"] in values
        assert (
            100 * sum(value < row["estimate"] for value in values) / len(values)
            <= row["pct"] + 0.5
        )
        assert (
            100 * sum(value <= row["estimate"] for value in values) / len(values)
            >= row["pct"] - 0.5
        )
