import math
import random

import pytest
from pyspark.sql.functions import col

from tests.builders import frame
from tests.llm.corpus import with_conflicting_columns
from tidemark.llm.search import MAX_SCORE, quantize_embedding, top_k

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vector))
            for vec_id, vector in candidates
        }
        ranked = sorted(
            (-max(min(score, MAX_SCORE), -MAX_SCORE), i)
            for i, score in scores.items()
            if i != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def collect_top_k(spark, queries, candidates, k, **options):
    dfs = (
        with_conflicting_columns(frame(spark, rows, VECTORS_SCHEMA))
        for rows in (queries, candidates)
    )
    return sorted(map(tuple, top_k(*dfs, k, **options).collect()))


@pytest.mark.parametrize("largest", [2, 2**20, 2**29, 2**40])
def test_tiled_top_k_matches_brute_force_with_ties_and_large_values(spark, largest):
    rng = random.Random(largest)
    vectors = [
        (n, [rng.randint(-largest, largest) for _ in range(rng.choice([0, 3, 6, 6]))])
        for n in range(-9, 150)
    ]
    actual = collect_top_k(
        spark, vectors[::7], vectors, 5, block_rows=8, shard_rows=12, fan_in=3
    )
    assert actual == sorted(brute_force_top_k(vectors[::7], vectors, 5))


def test_top_k_handles_nulls_duplicates_and_fewer_than_k_candidates(spark):
    rows = [
        (1, [1, 1]),
        (2, [2, 0]),
        (2, [2, 0]),
        (2, [9, 9]),
        (3, None),
        (4, [1, None]),
        (None, [5, 5]),
    ]
    assert collect_top_k(spark, rows, rows, 5) == [(1, 1, 2, 2), (2, 1, 1, 2)]
    assert (
        collect_top_k(spark, rows[:1], rows[:1], 5)
        == collect_top_k(spark, rows, [], 5)
        == collect_top_k(spark, [], rows, 5)
        == []
    )


def test_quantize_embedding_rounds_down_and_returns_null_for_non_finite_values(spark):
    embeddings = [[0.5, -0.001, 0.0], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame(
        [(embedding,) for embedding in embeddings], "embedding array<float>"
    )
    assert [
        row[0] for row in df.select(quantize_embedding(col("embedding"))).collect()
    ] == [[128, -1, 0], [], *[None] * 4]
