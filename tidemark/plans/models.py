"""Persisted outlier models, which keep scores comparable across data loads."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tidemark.operators.features import VESSEL_KEY
from tidemark.operators.forest import VesselPopulation
from tidemark.operators.scoring import rescale, compute_score_ranges
from tidemark.plans.warehouse import Warehouse
from tidemark.runtime import checkpoint_dataframe, run_concurrently


def save_forests(
    warehouse: Warehouse, features: DataFrame, regions: Collection[str] | None = None
) -> None:
    """Fit a forest per region and save it with its raw score range and training vessels.

    Only ``regions`` are overwritten, defaulting to those present in ``features``.
    """
    population = VesselPopulation(features)
    forests = checkpoint_dataframe(population.fit())
    with_ranges = forests.join(
        compute_score_ranges(population.score(forests)), "region"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.forests.rebuild(with_ranges, [features], regions),
        lambda: warehouse.fitted_vessels.rebuild(features, [features], regions),
    )


def score_with_saved_forests(warehouse: Warehouse, features: DataFrame) -> DataFrame:
    """Score vessels using the saved forests and score ranges, without refitting.

    ``is_new`` marks vessels that were not in the training data.
    """
    forests = warehouse.forests.read()
    scored = rescale(
        VesselPopulation(features).score(forests),
        forests.select("region", "lowest", "highest"),
    )
    training_vessels = warehouse.fitted_vessels.read().withColumn("known", lit(True))
    return scored.join(training_vessels, VESSEL_KEY, "left").selectExpr(
        *VESSEL_KEY, "known IS NULL AS is_new", "raw_score", "anomaly_score"
    )
