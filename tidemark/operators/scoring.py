"""Vessel and area risk scores from 0 to 100. They prioritise review and are not proof of wrongdoing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr

from tidemark.operators.areas import AREA_KEY
from tidemark.operators.features import FEATURES, VESSEL_KEY, VISIT_KEY
from tidemark.operators.forest import SEED, VesselPopulation, forest_scores
from tidemark.operators.rules import RULES, Rule, apply_rules
from tidemark.operators.skew import JoinLookup, RangePartitionedWindow, top_n_per_group
from tidemark.regions import broadcast_per_region
from tidemark.runtime import checkpoint_dataframe

POINTS_PER_FLAG = 10
TOP_VESSELS = 5
STABILITY_SEEDS = tuple(range(SEED, SEED + 5))

# A scorer adds ``raw_score`` to vessel features; higher means more anomalous.
Scorer = Callable[[DataFrame], DataFrame]


def rounded_score() -> Column:
    """Round ``score`` to six decimals so that floating-point error does not affect sorting or filtering."""
    return F.round("score", 6)


def baseline_scores(features: DataFrame) -> DataFrame:
    """Score each vessel as the sum of its features, a baseline that is easy to verify by hand."""
    return features.withColumn("raw_score", expr(" + ".join(FEATURES)))


def compute_score_ranges(
    scored: DataFrame, keys: Sequence[str] = ("region",)
) -> DataFrame:
    """Return the ``lowest`` and ``highest`` raw score of each group."""
    return scored.groupBy(*keys).agg(
        expr("min(raw_score) AS lowest"), expr("max(raw_score) AS highest")
    )


def rescale(scored: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add ``anomaly_score``: ``raw_score`` min-max scaled to 0-100, or 0 if its group's range is missing or zero."""
    keys = [name for name in ranges.columns if name not in ("lowest", "highest")]
    scaled_sql = "coalesce(try_divide(raw_score - lowest, highest - lowest), 0D)"
    with_ranges = scored.join(
        broadcast_per_region(ranges, len(STABILITY_SEEDS)), keys, "left"
    )
    return with_ranges.selectExpr(
        *scored.columns, f"100 * least(greatest({scaled_sql}, 0D), 1D) AS anomaly_score"
    )


def normalize_scores(scored: DataFrame, keys: Sequence[str] = ("region",)) -> DataFrame:
    """Apply :func:`rescale` using the minimum and maximum raw score of each group (by default, each region)."""
    scored = checkpoint_dataframe(scored)
    return rescale(scored, compute_score_ranges(scored, keys))


def merge_scores(vessels: DataFrame) -> DataFrame:
    """Add the final ``score``: ``anomaly_score`` plus ten points per flag, capped at 100."""
    total = f"coalesce(anomaly_score, 0D) + {POINTS_PER_FLAG} * size(flags)"
    return vessels.withColumn("score", expr(f"least({total}, 100D)"))


def score_vessels(
    features: DataFrame, scorer: Scorer = forest_scores, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add each vessel's outlier scores, flags and final score. ``last_seen`` is reserved and always null."""
    scored = merge_scores(apply_rules(normalize_scores(scorer(features)), rules))
    return scored.withColumn("last_seen", expr("CAST(NULL AS timestamp_ntz)"))


def score_areas(activity: DataFrame, vessel_scores: DataFrame) -> DataFrame:
    """Score each area as the average vessel score, weighted by the number of events in or near the area.

    ``rule_floor`` is the lower bound on that score from the flags alone.
    """
    visits = (
        activity.filter("mpa_id IS NOT NULL")
        .groupBy(*VISIT_KEY)
        .agg(expr("sum(events) AS events"))
    )
    return (
        visits.join(vessel_scores.select(*VESSEL_KEY, "score", "flags"), VESSEL_KEY)
        .groupBy(*AREA_KEY)
        .agg(
            expr("sum(events) AS event_count"),
            expr("count(*) AS vessel_count"),
            expr(
                f"sum(events * {POINTS_PER_FLAG} * size(flags)) / sum(events) AS rule_floor"
            ),
            expr("sum(events * score) / sum(events) AS score"),
        )
    )


def rank_areas(area_scores: DataFrame) -> DataFrame:
    """Add ``area_rank`` within each region, using a range-partitioned sort. Ties share a rank and leave a gap."""
    score_window = RangePartitionedWindow(
        area_scores, ["region"], [rounded_score().desc()]
    )
    score_window.add_rank("area_rank")
    return score_window.rows.select(*area_scores.columns, col("area_rank").cast("int"))


def measure_seed_stability(
    features: DataFrame, seeds: Sequence[int] = STABILITY_SEEDS
) -> DataFrame:
    """Summarise each vessel's anomaly score across seeds, and count how often it ranks in its region's top five."""
    population = VesselPopulation(features, seeds)
    fit_key = ["region", "seed"]
    scored = normalize_scores(
        population.score(population.fit()).select(*fit_key, "vessel_id", "raw_score"),
        fit_key,
    )
    top_vessels = top_n_per_group(
        scored, fit_key, [desc("anomaly_score"), "vessel_id"], TOP_VESSELS
    )
    min_sql = "min(anomaly_score)"
    max_sql = "max(anomaly_score)"
    deterministic_mean_sql = "double(avg(CAST(anomaly_score AS decimal(20, 14))))"
    return (
        scored.groupBy(*VESSEL_KEY)
        .agg(
            expr(
                f"least(greatest({deterministic_mean_sql}, {min_sql}), {max_sql}) AS mean_score"
            ),
            expr(f"{min_sql} AS min_score"),
            expr(f"{max_sql} AS max_score"),
        )
        .join(
            top_vessels.groupBy(*VESSEL_KEY).agg(expr("int(count(*)) AS times_in_top")),
            VESSEL_KEY,
            "left",
        )
        .fillna({"times_in_top": 0})
    )


def explain_scores(features: DataFrame) -> DataFrame:
    """Attribute each vessel's outlier score to its features, returning one row per vessel and feature.

    ``splits_saved`` is how much the feature shortens the vessel's isolation path compared with an
    average vessel; it is negative where the feature makes the vessel less anomalous. ``share`` is the
    feature's fraction of all positive contributions, and ``feature_rank`` 1 is the top contributor.
    ``model_only`` marks vessels with no flags, for which this is the only available explanation.
    """
    population = VesselPopulation(features)
    scored = apply_rules(
        normalize_scores(population.score(population.fit(), explain=True))
    )
    medians = array(
        *(expr(f"double(approx_percentile({name}, 0.5))") for name in FEATURES)
    ).alias("medians")
    contributions = ", ".join(
        f"struct(-coalesce(splits_saved[{i}], 0D) AS splits_added, '{name}' AS name,"
        f" double({name}) AS own, medians[{i}] AS usual)"
        for i, name in enumerate(FEATURES)
    )
    return (
        JoinLookup(features.groupBy("region").agg(medians), ["region"])
        .join(scored)
        .withColumn(
            "all_saved",
            expr(
                "aggregate(splits_saved, 0D, (total, saved) -> total + greatest(saved, 0D))"
            ),
        )
        .selectExpr(
            "*",
            "size(flags) = 0 AS model_only",
            f"posexplode(sort_array(array({contributions}))) AS (place, part)",
        )
        .selectExpr(
            *VESSEL_KEY,
            "raw_score",
            "anomaly_score",
            "model_only",
            "place + 1 AS feature_rank",
            "part.name AS feature",
            "part.own AS feature_value",
            "part.usual AS region_median",
            "-part.splits_added AS splits_saved",
            "coalesce(try_divide(greatest(-part.splits_added, 0D), all_saved), 0D) AS share",
        )
    )
