"""Check the columns, unique keys and invariants of queries that have no SQL equivalent."""

from collections import defaultdict

import pytest

from tests.compare import collect_records, running_ahead
from tidemark.queries.index import all_queries


def group_rows(rows, *keys):
    grouped = defaultdict(list)
    for row in rows:
        grouped[tuple(row[key] for key in keys)].append(row)
    return grouped.values()


def values(rows, column):
    return [row[column] for row in rows]


def spans_the_scale(rows):
    scores_by_region = (
        values(group, "anomaly_score") for group in group_rows(rows, "region")
    )
    return all(
        min(scores) == 0 and max(scores) in (0, 100) for scores in scores_by_region
    )


def is_ranked(rows):
    return all(
        row["rule_floor"] <= row["score"] + 1e-9 <= 100 + 2e-9
        and row["area_rank"]
        == 1
        + sum(
            round(score, 6) > round(row["score"], 6) for score in values(group, "score")
        )
        for group in group_rows(rows, "region")
        for row in group
    )


def is_stable(rows):
    return all(
        0 <= row["min_score"] <= row["mean_score"] <= row["max_score"] <= 100
        for row in rows
    ) and all(
        sum(values(group, "times_in_top")) == 5 * min(len(group), 5)
        for group in group_rows(rows, "region")
    )


# Query name -> (key columns, non-key columns, invariant check).
QUERIES = {
    "approx_zone_screen": (
        "region event_id",
        "proximity_zone",
        lambda rows: set(values(rows, "proximity_zone"))
        == {"inside", "edge", "outside"},
    ),
    "approx_cell_vessels": (
        "region cell_id",
        "intensity vessels_estimate",
        lambda rows: all(
            0 <= row["vessels_estimate"] <= row["intensity"] for row in rows
        ),
    ),
    "approx_feature_quantiles": (
        "region feature pct",
        "vessels estimate",
        lambda rows: all(
            values(group, "pct") == [50, 90, 99]
            and values(group, "estimate") == sorted(values(group, "estimate"))
            for group in group_rows(rows, "region", "feature")
        ),
    ),
    "isolation_forest_scores": (
        "region vessel_id",
        "raw_score anomaly_score",
        spans_the_scale,
    ),
    "score_areas": (
        "region mpa_id",
        "event_count vessel_count rule_floor score area_rank",
        is_ranked,
    ),
    "forest_seed_stability": (
        "region vessel_id",
        "mean_score min_score max_score times_in_top",
        is_stable,
    ),
    "explain_outlier_scores": (
        "region vessel_id feature",
        "raw_score anomaly_score model_only feature_rank feature_value region_median splits_saved share",
        lambda rows: all(
            len(group) == 8 and round(sum(values(group, "share")), 9) in (0, 1)
            for group in group_rows(rows, "region", "vessel_id")
        ),
    ),
    "score_with_saved_forest": (
        "region vessel_id",
        "is_new raw_score anomaly_score",
        lambda rows: all(
            0 <= row["anomaly_score"] <= (100 if row["raw_score"] else 0)
            for row in rows
        ),
    ),
    "export_hotspot_geojson": (
        "region cell_id",
        "intensity geometry_type ring feature",
        lambda rows: all(
            row["ring"][6:] == row["ring"][:1] and row["cell_id"] in row["feature"]
            for row in rows
        ),
    ),
}


@pytest.fixture(scope="module")
def results(spark, data_root, request):
    with running_ahead(
        request,
        lambda name: collect_records(
            all_queries()[name](spark, f"{data_root}/sf0.001")
        ),
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES)
def test_query_has_expected_columns_and_unique_key_and_satisfies_invariant(
    results, name
):
    key_columns, other_columns, invariant = QUERIES[name]
    rows = results[name].result()
    assert sorted(rows[0]) == sorted(f"{key_columns} {other_columns}".split())
    assert len(group_rows(rows, *key_columns.split())) == len(rows)
    assert invariant(rows)
