import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.builders import frame
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, generate_words
from tidemark.llm import queries
from tidemark.llm.toxicity import (
    TrainingConfig,
    _fit_ftrl,
    fit_toxicity,
    score_toxicity,
    filter_toxic_docs,
)
from tidemark.llm.words import hash_words

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic placeholders for insults. The two words of the phrase are toxic only when they occur close together.
TOXIC_WORDS = ["grumblewort", "snarkle", "blörp"]
TOXIC_PHRASE = ("thou", "turnip")


def generate_labelled_texts(count, seed):
    rng = random.Random(seed)
    for i in range(count):
        words = generate_words(rng, rng.randint(10, 120))
        variant = i % 8
        pos = rng.randrange(len(words))
        if variant == 0:
            words[pos:pos] = [rng.choice(TOXIC_WORDS).upper() + "!"]
        elif variant == 1:
            words[pos:pos] = [
                TOXIC_PHRASE[0],
                *generate_words(rng, rng.randint(0, 2)),
                TOXIC_PHRASE[1],
            ]
        elif variant < 5:
            words = [TOXIC_PHRASE[0], *words, TOXIC_PHRASE[1]]
        yield " ".join(words), int(variant < 2)


def fit_model(spark, config, partitions=3):
    texts, labels = zip(*generate_labelled_texts(2400, 1))
    label_rows = [
        *enumerate(labels),
        (0, 0),
        (None, 1),
        (2, None),
        (99_999, 1),
        (2400, 0),
    ]
    docs = documents(spark, [*texts, None]).repartition(partitions)
    return fit_toxicity(docs, frame(spark, label_rows, LABELS_SCHEMA), config)


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark, TrainingConfig(shards=2, max_rows=3000))


def test_sparse_model_detects_toxic_words_and_gapped_phrases_in_unseen_texts(
    spark, model
):
    texts, labels = zip(*generate_labelled_texts(800, 2))
    scores = dict(score_toxicity(documents(spark, texts), model).collect())
    assert sum(
        (scores[doc_id] >= 0.5) == label for doc_id, label in enumerate(labels)
    ) >= 0.98 * len(texts)
    assert len(model.features) < 500


def test_model_is_independent_of_partitioning(spark, model):
    other_model = fit_model(
        spark, TrainingConfig(shards=2, max_rows=3000), partitions=7
    )
    assert (
        other_model.features.tolist() == model.features.tolist()
        and other_model.weights == pytest.approx(model.weights)
    )


def test_scoring_uses_full_text_and_filter_preserves_non_toxic_rows(spark, model):
    long_text = "zzz " * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (None, "plain"),
        (4, "same"),
        (4, "same"),
        (5, "Snarkle, blörp."),
    ]
    scores = dict(
        score_toxicity(
            documents(spark, [*rows, (6, long_text + "snarkle")]), model
        ).collect()
    )
    assert 0 < scores[1] == scores[2] == scores[3] < scores[6] < 1
    actual = filter_toxic_docs(documents(spark, rows), model).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(
        ((*row, *CONFLICTING_COLUMN_NAMES) for row in rows[:-1]), key=repr
    )


def test_predicts_non_toxic_without_labels_or_common_words(spark):
    docs = documents(spark, ["snarkle"])
    for label_rows in ([], [(0, 0)]):
        model = fit_toxicity(docs, frame(spark, label_rows, LABELS_SCHEMA))
        assert 0 <= score_toxicity(docs, model).first().score < 0.5
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than 2 weights"):
        fit_model(spark, TrainingConfig(max_rows=200, max_weights=2))


def test_hashes_are_equal_iff_normalized_words_are_equal():
    texts = [
        "Über “über” überall",
        "",
        "aaaaaaaab aaaaaaaac\x85aaaaaaaa AAAAAAAAB",
        "...",
    ]
    hashes, offsets = hash_words(pa.array(texts), keep_punctuation=False)
    assert offsets.tolist() == [0, 3, 3, 7, 7]
    assert [hashes.tolist().index(value) for value in hashes.tolist()] == [
        0,
        0,
        2,
        3,
        4,
        5,
        3,
    ]


def test_ftrl_weights_match_published_algorithm():
    rng = random.Random(3)
    config = TrainingConfig(alpha=0.5, l1=0.8, l2=0.1)
    examples = [
        (features, rng.random(), int(1 in features))
        for features in (rng.sample(range(1, 30), 4) for _ in range(300))
    ]
    z, n = [0.0] * 30, [0.0] * 30

    def compute_weight(i):
        l1 = config.l1 if i else 0
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return 0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / denominator

    for features, value, label in examples:
        x = {0: 1, **dict.fromkeys(features, value)}
        p = 1 / (1 + math.exp(-sum(compute_weight(i) * x[i] for i in x)))
        for i in x:
            g = (p - label) * x[i]
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += g * g
    actual = _fit_ftrl(
        ((np.array(features), *rest) for features, *rest in examples), 30, config
    )
    assert (
        actual.tolist() == pytest.approx(list(map(compute_weight, range(30))))
        and 0 in actual
    )


@pytest.mark.parametrize("shards", [1, 16])
def test_small_training_set_is_accurate_regardless_of_shard_count(spark, shards):
    texts, labels = zip(*generate_labelled_texts(400, 2))
    model = fit_model(spark, TrainingConfig(shards=shards, updates=30_000))
    scores = dict(score_toxicity(documents(spark, texts), model).collect())
    assert sum(
        (scores[doc_id] >= 0.5) == label for doc_id, label in enumerate(labels)
    ) >= 0.98 * len(texts)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    (texts, labels), results = zip(*generate_labelled_texts(200, 1)), []
    original_df = frame(spark, enumerate(labels), LABELS_SCHEMA)
    flipped_df = original_df.withColumn(
        "toxic", when(queries.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    for name, labels_df in (("given", original_df), ("flipped", flipped_df)):
        documents(spark, texts).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels_df.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        scored_df = queries.score_document_toxicity(spark, f"{tmp_path}/{name}")
        results.append(dict(scored_df.select("doc_id", "score").collect()))
    assert results[0] == pytest.approx(results[1], rel=1e-12)
