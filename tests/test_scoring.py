import math
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.builders import classified_event, frame, vessel
from tests.compare import collect_mapping, collect_records, collect_tuples
from tidemark import schemas
from tidemark.functions import trees
from tidemark.operators import forest, scoring
from tidemark.operators.features import FEATURES, aggregate_vessel_activity
from tidemark.plans import models
from tidemark.plans.warehouse import Warehouse


def make_features_df(spark, vessels):
    return frame(spark, vessels, schemas.VESSEL_FEATURES)


def generate_vessels(size, region="north"):
    rng = random.Random(size)
    means = (3, 3, 15, 1, 0.5, 0.5, 0.3)
    return [
        vessel(
            f"v{i}",
            round(rng.expovariate(0.02), 2),
            *(int(rng.expovariate(1 / mean)) for mean in means),
            region=region,
        )
        for i in range(size)
    ]


def average_path_length(n):
    return (
        2 * (math.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n
        if n > 2
        else max(n - 1, 0)
    )


def reference_isolation_scores(rows):
    """Score rows with a simple recursive isolation forest that uses an independent RNG."""
    rng = random.Random(0)
    sample_size = min(256, len(rows))
    path_length_sums = np.zeros(len(rows))

    def split_node(sample, row_indices, depth):
        splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == math.ceil(math.log2(sample_size)) or not len(splittable_features):
            path_length_sums[row_indices] += depth + average_path_length(len(sample))
            return
        feature = rng.choice(list(splittable_features))
        threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
        for op in (np.less_equal, np.greater):
            split_node(
                sample[op(sample[:, feature], threshold)],
                row_indices[op(rows[row_indices, feature], threshold)],
                depth + 1,
            )

    for _ in range(100):
        split_node(
            rows[rng.sample(range(len(rows)), sample_size)], np.arange(len(rows)), 0
        )
    return 2 ** (-path_length_sums / 100 / average_path_length(sample_size))


@pytest.mark.parametrize("size", [120, 38_400, 60_000])
def test_forest_scores_match_reference_implementation(spark, size):
    vessels = generate_vessels(size)
    scores = collect_mapping(
        forest.forest_scores(make_features_df(spark, vessels)), "vessel_id", "raw_score"
    )
    actual = pd.Series([scores[row["vessel_id"]] for row in vessels])
    expected = pd.Series(
        reference_isolation_scores(
            np.array([[row[name] for name in FEATURES] for row in vessels])
        )
    )
    assert (actual - expected).abs().mean() < 0.02
    assert actual.rank().corr(expected.rank()) > 0.9


@pytest.mark.parametrize("population", [300, 30_000, 10**9])
def test_tree_sample_overlap_matches_independent_sampling_from_whole_region(population):
    samples = trees.sample_row_indices(population, np.random.default_rng(0))
    assert [len(set(indices)) for indices in samples] == [256] * 100
    assert samples.max() + 1 == pytest.approx(
        population * (1 - (1 - 256 / population) ** 100), rel=0.01
    )


def test_injected_outlier_ranks_first_and_degenerate_regions_score_zero(spark):
    vessels = [vessel(f"usual {i}", 2.0, 0, 0, 1) for i in range(10)] + [
        vessel("odd", 50.0, 20, 5, 0, 8, 3, 2, 4)
    ]
    vessels += [
        vessel("alone", 7.0, 1, region="one"),
        *(vessel(f"twin {i}", 3.0, region="same") for i in range(3)),
    ]
    scored = {
        row["vessel_id"]: row
        for row in collect_records(
            scoring.score_vessels(make_features_df(spark, vessels))
        )
    }
    assert (scored["odd"]["anomaly_score"], scored["odd"]["score"]) == (100, 100)
    assert {scored[f"usual {i}"]["score"] for i in range(10)} == {0}
    assert (
        scored["alone"]["raw_score"],
        scored["alone"]["anomaly_score"],
        scored["alone"]["score"],
    ) == (None, 0, 10)
    assert (scored["twin 0"]["raw_score"], scored["twin 0"]["score"]) == (
        pytest.approx(0.5),
        0,
    )
    assert scoring.score_vessels(make_features_df(spark, [])).isEmpty()


def test_scores_are_invariant_to_row_order_sharding_other_regions_and_float_noise(
    spark, as_if_large, monkeypatch
):
    vessels = generate_vessels(300)
    expected = collect_mapping(
        forest.forest_scores(make_features_df(spark, vessels)), "vessel_id", "raw_score"
    )
    monkeypatch.setattr(forest, "SHARD_ROWS", 50)
    noisy_vessels = [
        {**row, "total_fishing_hours": row["total_fishing_hours"] + 1e-12}
        for row in reversed(vessels)
    ]
    scored_df = forest.forest_scores(
        make_features_df(
            spark, generate_vessels(40, "south") + noisy_vessels
        ).repartition(5)
    )
    assert (
        collect_mapping(scored_df.where("region = 'north'"), "vessel_id", "raw_score")
        == expected
    )


def test_area_scores_weight_vessels_by_event_count_and_ties_share_rank(spark):
    visits = [
        ("1", "high"),
        ("1", "high"),
        ("1", "high"),
        ("1", "low"),
        ("2", "high"),
        ("3", "high"),
        ("4", None),
        (None, "low"),
    ]
    events = [
        classified_event(str(i), mpa_id=mpa_id, vessel_id=vessel_id)
        for i, (mpa_id, vessel_id) in enumerate(visits)
    ]
    vessels = [
        ("north", "high", 80.0, ["a", "b"]),
        ("north", "low", 0.0, []),
        ("south", "low", 99.0, []),
    ]
    scores_df = scoring.score_areas(
        aggregate_vessel_activity(frame(spark, events, schemas.CLASSIFIED_EVENTS)),
        frame(
            spark,
            vessels,
            "region string, vessel_id string, score double, flags array<string>",
        ),
    )
    assert collect_tuples(scoring.rank_areas(scores_df).drop("region")) == [
        ("1", 4, 2, 15.0, 60.0, 3),
        ("2", 1, 1, 20.0, 80.0, 1),
        ("3", 1, 1, 20.0, 80.0, 1),
    ]


def test_seed_stability_aggregates_five_independent_fits(spark):
    features_df = make_features_df(
        spark,
        [
            *generate_vessels(110),
            *generate_vessels(3, "south"),
            vessel("alone", region="one"),
        ],
    )
    scores_by_vessel = defaultdict(list)
    times_in_top = Counter()
    for seed in scoring.STABILITY_SEEDS:
        rows = collect_tuples(
            scoring.normalize_scores(forest.forest_scores(features_df, seed)),
            "region",
            "vessel_id",
            "anomaly_score",
        )
        for region, vessel_id, score in rows:
            scores_by_vessel[region, vessel_id].append(score)
            rank = sum(
                other[0] == region and (-other[2], other[1]) < (-score, vessel_id)
                for other in rows
            )
            times_in_top[region, vessel_id] += rank < 5
    assert collect_tuples(scoring.measure_seed_stability(features_df)) == [
        (
            *key,
            pytest.approx(np.mean(scores)),
            min(scores),
            max(scores),
            times_in_top[key],
        )
        for key, scores in scores_by_vessel.items()
    ]
    assert sum(min(scores) < max(scores) for scores in scores_by_vessel.values()) > 100


def test_feature_contributions_reproduce_score_and_identify_outlier_feature(spark):
    vessels = [
        *generate_vessels(200),
        vessel("tireless", 9000.0, 0, 2, 10),
        vessel("alone", region="one"),
    ]
    rows_by_vessel = defaultdict(list)
    for row in collect_records(
        scoring.explain_scores(make_features_df(spark, vessels))
    ):
        rows_by_vessel[row["vessel_id"]].append(row)

    assert {row["share"] for row in rows_by_vessel.pop("alone")} == {0}
    top_feature = rows_by_vessel["tireless"][0]
    assert (
        top_feature["feature"],
        top_feature["feature_value"],
        top_feature["model_only"],
    ) == ("total_fishing_hours", 9000, True)
    assert top_feature["share"] > 0.8
    for rows in rows_by_vessel.values():
        assert [row["feature_rank"] for row in rows] == list(range(1, 9))
        total_splits_saved = sum(row["splits_saved"] for row in rows)
        assert 2 ** (
            total_splits_saved / average_path_length(201) - 1
        ) == pytest.approx(rows[0]["raw_score"])


def test_saved_forests_reproduce_training_scores_and_score_new_vessels_on_same_scale(
    spark, warehouse
):
    training_vessels = [*generate_vessels(50), vessel("alone", region="one")]
    training_scores = collect_tuples(
        scoring.score_vessels(make_features_df(spark, training_vessels)),
        "vessel_id",
        "raw_score",
        "anomaly_score",
    )
    models.save_forests(warehouse, make_features_df(spark, training_vessels))

    new_vessels = [
        {**training_vessels[0], "vessel_id": "twin"},
        vessel("wild", 1e6, *[999] * 7),
        vessel("stray", region="unseen"),
    ]
    scored_df = models.score_with_saved_forests(
        Warehouse(spark, str(warehouse.root)),
        make_features_df(spark, training_vessels + new_vessels),
    )
    assert (
        collect_tuples(
            scored_df.where("NOT is_new"), "vessel_id", "raw_score", "anomaly_score"
        )
        == training_scores
    )
    unseen_region_row, duplicate_row, outlier_row = collect_tuples(
        scored_df.where("is_new"), "vessel_id", "raw_score", "anomaly_score"
    )
    assert unseen_region_row[1:] == (None, 0)
    assert ("v0", *duplicate_row[1:]) in training_scores
    assert outlier_row[2] == 100
