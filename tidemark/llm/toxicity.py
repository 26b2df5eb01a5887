"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-Proximal (McMahan et al., 2013). Per-feature learning rates let a rare insult gain
weight as fast as a common one, and L1 regularization keeps nearly all weights at exactly zero.

Feature selection runs over the entire training sample. A fixed number of shards are then trained in parallel and
their weights averaged. Shard size is based on a full-size sample, so the shards of a smaller sample overlap and
each still gets enough examples.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    xxhash64,
)

from tidemark.llm.batches import (
    BATCH_BYTES_SETTING,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_text_batches,
)
from tidemark.llm.documents import select_texts
from tidemark.llm.words import GOLDEN_GAMMA, mix64, hash_words
from tidemark.own_files import JobScope
from tidemark.runtime import unless_set, written

# Distances between paired words: 1 gives bigrams, and 2 and 3 give skip-grams that skip one or two words.
PAIR_DISTANCES = (1, 2, 3)
BLOCK_BYTES = 2**19

# To stay sparse, the dropout fit may only add features that are this many times more frequent in toxic examples.
SUSPECT_ODDS = 3

# A document's feature column indices, their shared value, and its label.
TrainingExample = tuple[np.ndarray, float, int]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training a toxicity model.

    ``max_rows`` caps the number of labelled documents, which are sampled by id hash. A feature must occur in at
    least ``min_documents`` of the sampled toxic texts. Each of the ``shards`` has up to ``max_rows / shards`` rows,
    shuffles them independently, and trains until it has made ``updates`` steps, for at most ``max_epochs`` epochs.

    Two fits are averaged. The first uses full texts and learns that a single insult is enough. The second drops a
    ``dropout`` fraction of the features at each step, so it learns rare insults that always co-occur with common
    ones. ``alpha``, ``beta``, ``l1`` and ``l2`` are the FTRL hyperparameters. Training raises ``ValueError`` if
    there are more than ``max_weights`` candidate features.
    """

    max_rows: int = 100_000
    shards: int = 8
    min_documents: int = 2
    updates: int = 100_000
    max_epochs: int = 40
    dropout: float = 0.5
    alpha: float = 32.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    max_weights: int = 2**21


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model that stores its nonzero weights sorted by 32-bit feature hash."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that a text is toxic. Null is treated as empty, so only the intercept applies."""
        broadcast_model = spark.sparkContext.broadcast(
            (self.features, self.weights, self.intercept)
        )

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            features, weights, intercept = broadcast_model.value
            feature_index = _FeatureIndex(features)
            for texts in batches:
                margins = [np.empty(0)]
                for block in split_text_batches(
                    [pa.record_batch({"text": texts})], BLOCK_BYTES
                ):
                    rows, hashes, values = _features(block["text"])
                    rows, columns = feature_index.distinct_in(rows, hashes)
                    margins.append(
                        intercept
                        + values * np.bincount(rows, weights[columns], len(block))
                    )
                yield pa.array(_sigmoid(np.concatenate(margins)))

        return toxicity(coalesce(text, lit("")))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the full text of the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Null ids and labels are ignored, rows are deduplicated, and conflicting labels resolve to toxic.
    If there is no training data, the model predicts non-toxic for every text.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    sample = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    sample = sample.orderBy(xxhash64("doc_id"), "doc_id").limit(config.max_rows)
    labelled = select_texts(docs).join(broadcast(sample), "doc_id")
    with JobScope(), unless_set(
        docs.sparkSession, BATCH_BYTES_SETTING, str(4 * BLOCK_BYTES)
    ):
        texts = labelled.select(xxhash64("text", "toxic").alias("key"), "text", "toxic")
        texts = written(texts.dropDuplicates(["key"]))
        if not (num_examples := texts.count()):
            return ToxicityModel(np.empty(0, np.uint32), np.empty(0), -math.inf)
        shard_fraction = min(max(config.max_rows / num_examples, 1) / config.shards, 1)
        epochs = min(
            math.ceil(config.updates / (shard_fraction * num_examples)),
            config.max_epochs,
        )
        features = _select_toxic_features(texts, shard_fraction * epochs, config)
        weights = _fit_and_average_shards(
            written(_vectorize_texts(texts, features)),
            len(features) + 1,
            shard_fraction,
            epochs,
            config,
        )
    nonzero = np.flatnonzero(weights[1:])
    return ToxicityModel(features[nonzero], weights[1:][nonzero], float(weights[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row, based only on its full text."""
    return docs.select(
        "doc_id", model.score(docs.sparkSession, col("text")).alias("score")
    )


def filter_toxic_docs(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(model.score(docs.sparkSession, col("text")) < threshold)


def _sigmoid(margin: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and hash of each feature occurrence, and the feature value for each row.

    Features are binary, scaled by a value that decays slowly with text length. This keeps many small weights
    from adding up in a long text while still letting a few insults affect its score.
    """
    word_hashes, offsets = hash_words(texts, keep_punctuation=False)
    word_rows = offsets_to_parent_indices(offsets)
    rows, hashes = [word_rows], [word_hashes]
    for distance in PAIR_DISTANCES:
        same_row = word_rows[:-distance] == word_rows[distance:]
        rows.append(word_rows[distance:][same_row])
        hashes.append(
            (
                (word_hashes[:-distance] + np.uint64(distance)) * GOLDEN_GAMMA
                + word_hashes[distance:]
            )[same_row]
        )
    values = np.maximum(np.diff(offsets), 1) ** -0.25
    return np.concatenate(rows), mix64(np.concatenate(hashes)).astype(np.uint32), values


def _deduplicate_pairs(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(rows.astype(np.int64) << 32 | hashes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs.astype(np.uint32)


class _FeatureIndex:
    """Sorted feature hashes with a bitmap prefilter that rejects most unknown hashes before the binary search."""

    def __init__(self, features: np.ndarray):
        self._features = features
        self._filter = np.zeros(2**22, bool)
        self._filter[features >> 10] = True

    def distinct_in(
        self, rows: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct (row, feature index) pairs for the hashes present in the index."""
        candidates = np.flatnonzero(self._filter.take(hashes >> 10))
        rows, hashes = _deduplicate_pairs(rows[candidates], hashes[candidates])
        columns = np.searchsorted(self._features, hashes)
        found = self._features.take(columns, mode="clip") == hashes
        return rows[found], columns[found]


def _select_toxic_features(
    texts: DataFrame, passes: float, config: TrainingConfig
) -> np.ndarray:
    """Return the sorted hashes of the features that are frequent enough in toxic texts.

    A feature needs at least ``min_documents`` texts, and enough total value to exceed ``l1`` in ``passes`` passes.
    """

    def extract_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, BLOCK_BYTES):
            rows, hashes, values = _features(block["text"])
            rows, hashes = _deduplicate_pairs(rows, hashes)
            yield pa.record_batch(
                {"feature": hashes.astype(np.int64), "value": values[rows]}
            )

    by_feature = (
        texts.filter("toxic = 1")
        .mapInArrow(extract_occurrences, "feature long, value double")
        .groupBy("feature")
    )
    is_frequent = expr(
        f"count(*) >= {config.min_documents} AND {passes} * sum(value) > {config.l1} AS enough"
    )
    features = (
        by_feature.agg(is_frequent)
        .filter("enough")
        .select("feature")
        .limit(config.max_weights + 1)
        .toArrow()
    )
    if len(features) > config.max_weights:
        raise ValueError(
            f"The model may need more than {config.max_weights} weights; raise l1 or max_weights."
        )
    return np.sort(features["feature"].to_numpy().astype(np.uint32))


def _vectorize_texts(texts: DataFrame, features: np.ndarray) -> DataFrame:
    """Convert each text to a sparse vector: 1-based feature indices in ``columns`` and their shared ``value``."""
    broadcast_features = texts.sparkSession.sparkContext.broadcast(features)

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        feature_index = _FeatureIndex(broadcast_features.value)
        for block in split_text_batches(batches, BLOCK_BYTES):
            rows, hashes, values = _features(block["text"])
            rows, columns = feature_index.distinct_in(rows, hashes)
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(block)))
            vectors = {
                "columns": pa.ListArray.from_arrays(
                    offsets, columns.astype(np.int32) + 1
                ),
                "value": values,
            }
            yield pa.record_batch(
                {"key": block["key"], "toxic": block["toxic"], **vectors}
            )

    return texts.mapInArrow(
        vectorize_batches, "key long, toxic int, columns array<int>, value double"
    )


def _find_toxic_indicator_columns(examples: DataFrame, num_columns: int) -> np.ndarray:
    """Return a mask of the columns that occur in several toxic examples and comparatively few non-toxic ones."""
    is_indicator = expr(
        f"sum(toxic) >= {SUSPECT_ODDS} * (sum(1 - toxic) + 1) AS is_suspect"
    )
    flagged = (
        examples.select(explode("columns").alias("column"), "toxic")
        .groupBy("column")
        .agg(is_indicator)
    )
    return np.isin(
        np.arange(num_columns),
        flagged.filter("is_suspect").toArrow()["column"].to_numpy(),
    )


def _fit_and_average_shards(
    examples: DataFrame,
    num_columns: int,
    shard_fraction: float,
    epochs: int,
    config: TrainingConfig,
) -> np.ndarray:
    """Train one model per shard and return the mean weight of each column.

    Examples are placed on a hash ring, and each shard takes a contiguous range covering ``shard_fraction`` of it.
    """
    broadcast_indicators = examples.sparkSession.sparkContext.broadcast(
        _find_toxic_indicator_columns(examples, num_columns)
    )

    def fit_shard(key: tuple, shard: pa.Table) -> pa.Table:
        shard, rng = shard.sort_by("key"), np.random.default_rng(key[0].as_py())
        row_order = np.concatenate([rng.permutation(len(shard)) for _ in range(epochs)])
        base_weights = _fit_ftrl(_iter_examples(shard, row_order), num_columns, config)
        is_eligible = (base_weights != 0) | broadcast_indicators.value

        def apply_dropout(
            columns: np.ndarray, value: float, label: int
        ) -> TrainingExample:
            columns = columns[is_eligible[columns]]
            return columns[rng.random(len(columns)) >= config.dropout], value, label

        weights = (
            base_weights
            + _fit_ftrl(
                starmap(apply_dropout, _iter_examples(shard, row_order)),
                num_columns,
                config,
            )
        ) / 2
        active_columns = np.union1d([0], np.flatnonzero(weights))
        return pa.table({"column": active_columns, "weight": weights[active_columns]})

    in_shard_range = f"shard -> pmod(pmod(key, {2**32}) / {2**32} - shard / {config.shards}, 1) < {shard_fraction}D"
    sharded = examples.withColumn(
        "shard",
        expr(f"explode(filter(sequence(0, {config.shards - 1}), {in_shard_range}))"),
    )
    by_shard = sharded.repartitionById(config.shards, "shard").groupBy("shard")
    by_column = by_shard.applyInArrow(fit_shard, "column long, weight double").groupBy(
        "column"
    )
    totals = by_column.agg(
        F.sum("weight").alias("weight"), count("*").alias("shards")
    ).toArrow()
    return np.bincount(totals["column"], totals["weight"], num_columns) / np.max(
        totals["shards"]
    )


def _iter_examples(shard: pa.Table, row_order: np.ndarray) -> Iterator[TrainingExample]:
    column_lists = shard["columns"].combine_chunks()
    offsets = column_lists.offsets.to_numpy()
    columns = column_lists.values.to_numpy()
    values = shard["value"].to_numpy()
    labels = shard["toxic"].to_numpy()
    return (
        (columns[offsets[row] : offsets[row + 1]], values[row], labels[row])
        for row in row_order
    )


def _fit_ftrl(
    examples: Iterable[TrainingExample], num_columns: int, config: TrainingConfig
) -> np.ndarray:
    """Fit weights with online FTRL-Proximal updates. Column 0 is the intercept, which has no L1 penalty."""
    z = np.zeros(num_columns)
    sqrt_n = np.zeros(num_columns)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        thresholded = np.copysign(np.maximum(np.abs(z) - config.l1, 0), -z)
        thresholded[0] = -z[0]
        return thresholded / ((config.beta + sqrt_n) / config.alpha + config.l2)

    for feature_columns, value, label in examples:
        columns = np.concatenate([[0], feature_columns])
        values = np.full(len(feature_columns) + 1, value)
        values[0] = 1
        prev_z, prev_sqrt_n = z[columns], sqrt_n[columns]
        weights = compute_weights(prev_z, prev_sqrt_n)
        gradient = (_sigmoid(weights @ values) - label) * values
        sqrt_n[columns] = new_sqrt_n = np.sqrt(
            prev_sqrt_n * prev_sqrt_n + gradient * gradient
        )
        z[columns] = (
            prev_z + gradient - (new_sqrt_n - prev_sqrt_n) / config.alpha * weights
        )
    return compute_weights(z, sqrt_n)
