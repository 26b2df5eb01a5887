import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.builders import frame
from tests.compare import collect_tuples
from tests.llm.corpus import with_conflicting_columns
from tidemark.llm import queries
from tidemark.llm.vector_codes import (
    MAX_ERROR,
    CodebookIndex,
    quantize_vectors,
    train_codebooks,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>, label int"


def nearest(point, codebook):
    return min(
        (sum((a - b) ** 2 for a, b in zip(point, centroid)), index)
        for index, centroid in enumerate(codebook)
    )


def brute_force_quantize(rows, parts=8, entries=16, rounds=6):
    """Run exhaustive product quantization; return a Counter of (id, label, code, error, label error) and the codebooks."""
    rows = [row for row in rows if row[1] is not None and None not in row[1]]
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    width = math.ceil(max(len(vector) for _, vector, _ in rows) / parts)
    codebooks, nearest_by_part = [], []
    for start in range(0, parts * width, width):
        points = [
            (vector + [0] * parts * width)[start : start + width]
            for _, vector, _ in rows
        ]
        codebook = points[:entries]
        for _ in range(rounds):
            assignments = [nearest(point, codebook)[1] for point in points]
            for index in set(assignments):
                members = [
                    point
                    for point, cluster in zip(points, assignments)
                    if cluster == index
                ]
                codebook[index] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
        codebooks.append(codebook)
        nearest_by_part.append([nearest(point, codebook) for point in points])
    encoded, error_by_label = [], Counter()
    for (vec_id, _, label), part_matches in zip(rows, zip(*nearest_by_part)):
        distances, indexes = zip(*part_matches)
        encoded.append((vec_id, label, bytes(indexes), min(sum(distances), MAX_ERROR)))
        error_by_label[label] += encoded[-1][-1]
    return (
        Counter((*row, min(error_by_label[row[1]], MAX_ERROR)) for row in encoded),
        codebooks,
    )


@pytest.mark.parametrize(
    "count, width, reach",
    [(1, 1, 3), (16, 8, 2), (64, 2, 1000), (65, 3, 4), (256, 2, 10**6)],
)
def test_codebook_index_finds_nearest_centroid_and_breaks_ties_by_lowest_index(
    count, width, reach
):
    rng = np.random.default_rng(count)
    codebook = rng.integers(-reach, reach, (count, width))
    points = rng.integers(-reach - 1, reach + 1, (300, width))
    indexes, distances = CodebookIndex(codebook).nearest(points)
    assert list(zip(distances, indexes)) == [
        nearest(point, codebook.tolist()) for point in points.tolist()
    ]


def test_codebook_index_prunes_most_candidates():
    rng = np.random.default_rng(0)
    assert (
        CodebookIndex(rng.integers(0, 9999, (256, 2)))
        .candidates(rng.integers(0, 9999, (500, 2)))
        .mean()
        < 0.2
    )


@pytest.mark.parametrize(
    "largest, options", [(3, {}), (2**62, {"parts": 3, "entries": 70, "rounds": 2})]
)
def test_codes_and_codebooks_match_brute_force(spark, request, largest, options):
    if options:
        request.getfixturevalue("as_if_large")
    rng = random.Random(5)
    rows = [
        (n, [rng.randint(-3, 3) for _ in range(16)], rng.choice([1, 1, 2, None]))
        for n in range(200)
    ]
    rows += [
        (-9, None, 1),
        (-8, [1, None], 1),
        (-7, [], 3),
        (-6, [2] * 5, 3),
        (None, [1] * 16, 1),
        *[rows[0]] * 70,
    ]
    rows += [(500, [largest] * 16, 4), (501, [-largest] * 16, 4)]
    encoded_df, codebooks = quantize_vectors(
        with_conflicting_columns(frame(spark, rows, VECTORS_SCHEMA)).repartition(5),
        **options,
    )
    assert (
        Counter(collect_tuples(encoded_df)),
        codebooks.entries.tolist(),
    ) == brute_force_quantize(rows, **options)


def test_reported_error_equals_squared_reconstruction_error(spark):
    rng = random.Random(1)
    rows = [(n, [rng.randint(-99, 99) for _ in range(6)], 0) for n in range(400)] + [
        (400, None, 0)
    ]
    vectors_df = frame(spark, rows, VECTORS_SCHEMA)
    codebooks = train_codebooks(vectors_df, parts=2, entries=256, rounds=1)
    encoded_df = vectors_df.select(
        "vector", codebooks.encode(col("vector")).alias("coded")
    )
    decoded_df = encoded_df.withColumn("decoded", codebooks.decode(col("coded.code")))
    (_, *null_result), *actual = collect_tuples(
        decoded_df, "vector", "decoded", "coded.error"
    )
    assert null_result == [None, None] and all(
        nearest(vector, [decoded])[0] == error for vector, decoded, error in actual
    )


def test_handles_few_or_no_valid_rows_and_rejects_invalid_options(spark):
    encoded_df, codebooks = quantize_vectors(
        frame(spark, [(2, [5] * 8, 0), (1, [-5] * 8, 0)], VECTORS_SCHEMA), rounds=1
    )
    assert collect_tuples(encoded_df, "vec_id", "code", "error") == [
        (1, bytes(8), 0),
        (2, b"\1" * 8, 0),
    ]
    encoded_df, codebooks = quantize_vectors(
        frame(spark, [(1, None, 0)], VECTORS_SCHEMA)
    )
    assert encoded_df.isEmpty() and codebooks.as_text() == ""
    with pytest.raises(ValueError):
        train_codebooks(frame(spark, [], VECTORS_SCHEMA), entries=257)


def test_compress_embeddings_matches_brute_force_and_skips_non_finite_vectors(
    spark, data_root, tmp_path
):
    valid_rows = [
        tuple(row.values())
        for row in pq.read_table(f"{data_root}/sf0.001/embeddings.parquet").to_pylist()
    ]
    invalid_rows = [(-1, [math.nan] * 64, 1), (-2, [-math.inf] * 64, 1), (-3, None, 1)]
    embeddings_df = frame(
        spark,
        valid_rows + invalid_rows,
        "vec_id long, embedding array<float>, label int",
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    encoded, codebooks = brute_force_quantize(
        [
            (n, [math.floor(4096 * x) for x in vector], label)
            for n, vector, label in valid_rows
        ]
    )
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(codebooks))).encode()
    ).hexdigest()
    expected = sorted(
        (vec_id, code.hex(), *errors, digest) for vec_id, _, code, *errors in encoded
    )
    assert collect_tuples(queries.compress_embeddings(spark, str(tmp_path))) == expected
