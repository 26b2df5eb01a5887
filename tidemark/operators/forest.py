"""Train an isolation forest per region and score every vessel.

Each region's vessels are put in a pseudo-random order by hash. Each tree samples from the whole region,
independently of the other trees, and only a prefix of that order has to be shuffled for training.
For scoring, each region is split into shards of bounded size and its forest is replicated to every shard.
No step depends on row order or on other regions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import explode, expr, lit
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tidemark import schemas
from tidemark.functions import trees
from tidemark.operators.features import FEATURES
from tidemark.operators.skew import repartition_by_keys
from tidemark.regions import broadcast_per_region

SEED = 42
SHARD_ROWS = 10_000

# Floating-point sums of hours vary slightly with summation order. Round them so this cannot change a split.
FEATURE_DECIMALS = 6

_NODE_COLUMNS = ("split_feature", "threshold", "path_length")


class VesselPopulation:
    """Vessel features for one or more regions, prepared for training and scoring once per seed.

    ``features`` is read several times, so it should be materialized or checkpointed. Nulls are treated as 0.
    """

    def __init__(self, features: DataFrame, seeds: Sequence[int] = (SEED,)):
        self._columns = [*features.columns, "seed"]
        self._sizes = broadcast_per_region(
            features.groupBy("region").agg(expr("count(*) AS region_size"))
        )
        self._vessels = features.join(self._sizes, "region").withColumn(
            "seed", explode(lit(list(seeds)))
        )

    def fit(self) -> DataFrame:
        """Train one forest per region and seed. Single-vessel regions are skipped, as there is nothing to compare."""
        hashed = self._vessels.withColumn(
            "place", expr("xxhash64(vessel_id, seed) / pow(2, 64) + 0.5D")
        )
        # The expected sample size is twice what the trees can request, a margin of over 100 standard deviations.
        sample = hashed.filter(
            f"place * region_size <= {2 * trees.NUM_TREES * trees.SAMPLES_PER_TREE}"
        )
        sample = sample.select("region", "seed", "region_size", "place", *FEATURES)
        return _repartition_and_group(sample, "region", "seed").applyInArrow(
            _fit_region, schemas.FORESTS
        )

    def score(self, forests: DataFrame, explain: bool = False) -> DataFrame:
        """Add ``seed`` and ``raw_score``. The score is null for regions without a forest.

        If ``explain`` is set, also add ``splits_saved``: how much each of the ``FEATURES`` reduced the path length.
        """
        num_shards_sql = f"int(ceil(region_size / {SHARD_ROWS}))"
        vessels = self._vessels.selectExpr(
            *self._columns, f"int(pmod(xxhash64(vessel_id), {num_shards_sql})) AS shard"
        )
        replicated_forests = forests.join(self._sizes, "region").selectExpr(
            "region AS forest_region",
            "seed AS forest_seed",
            f"explode(sequence(0, {num_shards_sql} - 1)) AS forest_shard",
            *_NODE_COLUMNS,
        )
        new_fields = [
            StructField("raw_score", DoubleType()),
            StructField("splits_saved", ArrayType(DoubleType())),
        ]
        scored = (
            _repartition_and_group(vessels, "region", "seed", "shard")
            .cogroup(
                _repartition_and_group(
                    replicated_forests, "forest_region", "forest_seed", "forest_shard"
                )
            )
            .applyInArrow(
                lambda shard, forest: _score_shard(shard, forest, explain),
                StructType([*vessels.schema, *new_fields]),
            )
        )
        return scored.drop("shard") if explain else scored.drop("shard", "splits_saved")


def forest_scores(features: DataFrame, seed: int = SEED) -> DataFrame:
    """Add each vessel's ``raw_score``, using a forest trained on its region."""
    population = VesselPopulation(features, [seed])
    return population.score(population.fit()).drop("seed")


def _repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    return repartition_by_keys(rows, *keys).groupBy(*keys)


def _build_feature_matrix(vessels: pa.Table) -> np.ndarray:
    columns = [vessels[name].fill_null(0).to_numpy().astype(float) for name in FEATURES]
    return np.column_stack(columns).round(FEATURE_DECIMALS)


def _fit_region(front: pa.Table) -> pa.Table:
    forest = front.select(["region", "seed"]).slice(0, 1)
    size = front["region_size"][0]
    seed = front["seed"][0]
    node_arrays = trees.fit_forest(
        _build_feature_matrix(front.sort_by("place")), size.as_py(), seed.as_py()
    )
    for name, values in zip(_NODE_COLUMNS, node_arrays):
        forest = forest.append_column(name, pa.array([values]))
    return forest if len(front) > 1 else forest.slice(0, 0)


def _score_shard(vessels: pa.Table, forests: pa.Table, explain: bool) -> pa.Table:
    scores = pa.nulls(len(vessels), pa.float64())
    attributions = pa.nulls(len(vessels), pa.list_(pa.float64()))
    if len(forests) and len(vessels):
        forest = tuple(forests[name][0].values.to_numpy() for name in _NODE_COLUMNS)
        feature_matrix = _build_feature_matrix(vessels)
        scores = pa.array(trees.outlier_score(forest, feature_matrix))
        if explain:
            attributions = pa.array(list(trees.splits_saved(forest, feature_matrix)))
    return vessels.append_column("raw_score", scores).append_column(
        "splits_saved", attributions
    )
