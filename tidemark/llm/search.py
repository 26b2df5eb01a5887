"""Exact top-k search by integer inner product.

Queries are hash-partitioned into blocks and candidates into shards, both of bounded size. Each (block, shard) tile
is scored in one task as a matrix product, keeping only the top ``k`` per query. The partial results for each query
are then merged by tree aggregation, so no task holds more than a few of them.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tidemark.llm.batches import lengths_to_offsets, ranges
from tidemark.operators.skew import repartition_by_keys
from tidemark.runtime import written

# Number of queries multiplied with a shard at a time. Bounds the size of the score matrix.
QUERY_BATCH_SIZE = 128
MAX_SCORE = 2**63 - 1
EXCLUDED_SCORE = -(2**63)

# The loss is the negated score, so an ascending sort puts the best candidate first.
TOP_K_SCHEMA = "array<struct<loss: long, vec_id: long>>"


def quantize_embedding(embedding: Column, scale: int = 256) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    doubles = embedding.cast("array<double>")
    is_finite = forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_rows: int = 8192,
    shard_rows: int = 8192,
    fan_in: int = 32,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` column. Self-matches are excluded, and ties are broken
    by the smaller id. Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping
    the smallest vector. Short and empty vectors are zero-padded, and scores that overflow 64 bits saturate.
    """
    if min(k, block_rows, shard_rows) < 1 or fan_in < 2:
        raise ValueError(
            "k and the tile sizes must be positive, and fan_in at least 2."
        )
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    num_blocks = queries.count() // block_rows + 1
    num_shards = candidates.count() // shard_rows + 1

    def group_by_tile(
        vectors: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ):
        bucketed = vectors.withColumn(
            bucket_col, pmod(xxhash64("vec_id"), lit(num_buckets))
        )
        replicated = bucketed.withColumn(
            replica_col, expr(f"explode(sequence(0L, {num_replicas - 1}L))")
        )
        return repartition_by_keys(replicated, "block", "shard").groupBy(
            "block", "shard"
        )

    def search_tile(tile_key: tuple, block: pa.Table, shard: pa.Table) -> pa.Table:
        result = {"query_id": block["vec_id"], "best": _top_k_in_shard(block, shard, k)}
        return pa.table(result | {"shard": np.full(len(block), tile_key[1].as_py())})

    query_tiles = group_by_tile(queries, "block", num_blocks, "shard", num_shards)
    tiles = query_tiles.cogroup(
        group_by_tile(candidates, "shard", num_shards, "block", num_blocks)
    )
    top_k_lists = tiles.applyInArrow(
        search_tile, f"query_id long, best {TOP_K_SCHEMA}, shard long"
    )
    while num_shards > 1:
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k).alias("best")
        top_k_lists = top_k_lists.groupBy(
            "query_id", expr(f"shard div {fan_in} AS shard")
        ).agg(merged)
        num_shards = math.ceil(num_shards / fan_in)
    ranked = top_k_lists.select("query_id", posexplode("best").alias("place", "found"))
    return ranked.selectExpr(
        "query_id", "place + 1 AS rank", "found.vec_id", "-found.loss AS score"
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid = typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return written(valid.groupBy("vec_id").agg(F.min("vector").alias("vector")))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _cast_for_exact_matmul(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the queries and transposed candidates in the fastest dtype that keeps their product exact."""
    dim = min(queries.shape[1], candidates.shape[1])
    max_magnitudes = (
        max(int(matrix.max(initial=0)), -int(matrix.min(initial=0)))
        for matrix in (queries, candidates)
    )
    score_bound = dim * math.prod(max_magnitudes)
    dtype = (
        np.float32
        if score_bound <= 2**24
        else np.float64 if score_bound <= 2**53 else object
    )
    return queries[:, :dim].astype(dtype), candidates[:, :dim].astype(dtype).T


def _top_k_in_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Array:
    """Return the shard's top ``k`` candidates for each query in the block."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    queries, candidates = _cast_for_exact_matmul(
        _to_matrix(block["vector"]), _to_matrix(shard["vector"])
    )
    counts = np.zeros(len(block), np.int64)
    losses = [candidate_ids[:0]]
    match_ids = [candidate_ids[:0]]
    for start in range(0, len(block) if len(shard) else 0, QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        scores = queries[batch] @ candidates
        scores = (
            scores.clip(-MAX_SCORE, MAX_SCORE) if scores.dtype == object else scores
        ).astype(np.int64)
        scores[query_ids[batch, None] == candidate_ids] = EXCLUDED_SCORE
        rows, columns = _top_k_indices(scores, min(k, len(shard)))
        counts[batch] = np.bincount(rows, minlength=len(scores))
        losses.append(-scores[rows, columns])
        match_ids.append(candidate_ids[columns])
    entries = pa.StructArray.from_arrays(
        [np.concatenate(losses), np.concatenate(match_ids)], ["loss", "vec_id"]
    )
    return pa.ListArray.from_arrays(lengths_to_offsets(counts), entries)


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, best first.

    Only scores at or above the k-th highest are sorted.
    """
    kth_score = np.maximum(
        np.partition(scores, -k, axis=1)[:, -k, None], EXCLUDED_SCORE + 1
    )
    rows, columns = np.nonzero(scores >= kth_score)
    order = np.lexsort((columns, -scores[rows, columns], rows))
    row_counts = np.bincount(rows, minlength=len(scores))
    selected = order[
        ranges(lengths_to_offsets(row_counts)[:-1], np.minimum(row_counts, k))
    ]
    return rows[selected], columns[selected]
