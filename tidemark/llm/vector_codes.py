"""Compress integer vectors into a few bytes with product quantization (Jégou, Douze and Schmid, 2011).

Each vector is split into equal-length subvectors, and each subvector is encoded as the index of the nearest centroid in
its subspace's codebook. Codebooks are trained on all vectors with k-means (Lloyd's algorithm). In each iteration, tasks
emit only per-centroid partial sums and counts.

Nearest-centroid search uses slicing (Nene and Nayar, 1997). A centroid can only beat an initial guess if it lies within
the guess's distance along every axis. Centroids are sorted per axis, with a bitmask for every prefix of that order, so
a range query is the XOR of two masks, and the candidate set is the AND of the ranges across all axes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    asc_nulls_last,
    col,
    conv,
    expr,
    flatten,
    forall,
    from_json,
    lit,
    size,
    struct,
    substr,
    transform,
    when,
)

from tidemark.operators.skew import JoinLookup
from tidemark.runtime import written

# Each centroid index must fit in one byte of the code.
MAX_ENTRIES = 256
MAX_ERROR = 2**63 - 1

# Codebooks are collected to the driver and shipped to every task, so their total size is capped.
MAX_CODEBOOK_COMPONENTS = 2**22

# Vectors are processed in blocks, sized to compute at most this many differences against one codebook's centroids.
MAX_DIFFERENCES_PER_BLOCK = 2**21

# The initial guess is the closest of a point's neighbours along this many axes, chosen by widest centroid range.
INITIAL_GUESS_AXES = 2


class CodebookIndex:
    """Exact nearest-neighbour index over one codebook, given as one centroid per row of ``entries``."""

    def __init__(self, entries: np.ndarray):
        self._entries = entries
        num_centroids, subvector_dim = entries.shape
        self._order = np.argsort(entries.T, axis=1, kind="stable")
        self._coordinates = np.take_along_axis(entries.T, self._order, axis=1)
        centroid_masks = np.zeros(
            (subvector_dim, num_centroids + 1, -(-num_centroids // 64)), np.uint64
        )
        words, bits = np.divmod(self._order, 64)
        centroid_masks[
            np.arange(subvector_dim)[:, None], np.arange(1, num_centroids + 1), words
        ] = np.uint64(1) << bits.astype(np.uint64)
        self._prefix_masks = np.bitwise_or.accumulate(centroid_masks, axis=1)
        self._guessing_axes = np.argsort(
            self._coordinates[:, 0] - self._coordinates[:, -1]
        )[:INITIAL_GUESS_AXES]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance, breaking ties by lowest index."""
        rows, indexes = np.nonzero(self.candidates(points))
        distances = self._squared_distances(points[rows], indexes)
        min_distances = np.minimum.reduceat(
            distances, np.searchsorted(rows, np.arange(len(points)))
        )
        min_positions = np.flatnonzero(distances == min_distances[rows])
        return (
            indexes[
                min_positions[
                    np.searchsorted(rows[min_positions], np.arange(len(points)))
                ]
            ],
            min_distances,
        )

    def candidates(self, points: np.ndarray) -> np.ndarray:
        """Return a point-by-centroid mask of the centroids in a hypercube guaranteed to contain the nearest ones."""
        radii = self._initial_radii(points)
        masks = np.tile(self._prefix_masks[0, -1], (len(points), 1))
        for axis_values, coordinates, prefix_masks in zip(
            points.T, self._coordinates, self._prefix_masks
        ):
            range_start = np.searchsorted(coordinates, axis_values - radii, "left")
            range_end = np.searchsorted(coordinates, axis_values + radii, "right")
            masks &= prefix_masks[range_end] ^ prefix_masks[range_start]
        return np.unpackbits(
            masks.astype("<u8").view(np.uint8),
            axis=1,
            count=len(self._entries),
            bitorder="little",
        )

    def _initial_radii(self, points: np.ndarray) -> np.ndarray:
        guesses = (
            self._order[axis].take(
                np.searchsorted(self._coordinates[axis], points[:, axis]) - offset,
                mode="clip",
            )
            for axis in self._guessing_axes
            for offset in (0, 1)
        )
        squared_radii = np.minimum.reduce(
            [self._squared_distances(points, guess) for guess in guesses]
        )
        if squared_radii.dtype == object:
            return np.frompyfunc(math.isqrt, 1, 1)(squared_radii)
        return np.ceil(np.sqrt(squared_radii)).astype(np.int64)

    def _squared_distances(self, points: np.ndarray, indexes: np.ndarray) -> np.ndarray:
        differences = points - self._entries[indexes]
        return (differences * differences).sum(axis=1)


@dataclass(frozen=True)
class Codebooks:
    """Product quantization codebooks. ``entries`` is an integer array of shape (subspace, centroid, component)."""

    entries: np.ndarray

    def encode(self, vector: Column) -> Column:
        """Encode a vector as a struct of ``code`` (one byte per subvector) and squared reconstruction ``error``.

        Both are null if the vector is null or contains a null, or if the codebooks are empty. Short vectors are
        zero-padded, vectors that are too long raise, and the error saturates instead of overflowing 64 bits.
        """

        @arrow_udf("code binary, error long")
        def encode_batch(vectors: pa.Array) -> pa.Array:
            codes, errors = [], []
            for _, indexes, distances in self._assigned(vectors):
                codes += map(bytes, indexes.astype(np.uint8))
                errors += np.minimum(distances.sum(axis=1), MAX_ERROR).tolist()
            columns = pa.array(codes, pa.binary()), pa.array(errors, pa.int64())
            return pa.StructArray.from_arrays(columns, ["code", "error"])

        if not self.entries.size:
            return lit(None).cast("struct<code: binary, error: long>")
        return when(_has_no_nulls(vector), encode_batch(vector.cast("array<long>")))

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector by concatenating the centroids that its code refers to."""
        codebooks = from_json(
            lit(str(self.entries.tolist())), "array<array<array<long>>>"
        )

        def lookup_centroid(codebook: Column, subspace: Column) -> Column:
            return codebook[
                conv(F.hex(substr(code, subspace + 1, lit(1))), 16, 10).cast("int")
            ]

        return flatten(transform(codebooks, lookup_centroid))

    def as_text(self) -> str:
        """Serialize the codebooks as comma-separated decimals, ordered by subspace, centroid and component."""
        return ",".join(map(str, self.entries.ravel().tolist()))

    def refined(self, vectors_df: DataFrame) -> Codebooks:
        """Run one k-means iteration: move each centroid to its cluster's floored mean, unless the cluster is empty."""
        parts, num_centroids, subvector_dim = self.entries.shape

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((parts * num_centroids, subvector_dim), object)
            counts = np.zeros(parts * num_centroids, np.int64)
            for batch in batches:
                for points, indexes, _ in self._assigned(batch["vector"]):
                    cluster_ids = (indexes + num_centroids * np.arange(parts)).ravel()
                    block_sums = np.zeros(sums.shape, points.dtype)
                    np.add.at(
                        block_sums, cluster_ids, points.reshape(-1, subvector_dim)
                    )
                    sums += block_sums.astype(object)
                    counts += np.bincount(cluster_ids, minlength=len(counts))
            used_components = np.flatnonzero(counts.repeat(subvector_dim))
            totals = pa.array(
                sums.ravel()[used_components].tolist(), pa.decimal128(38, 0)
            )
            yield pa.record_batch(
                {
                    "component": used_components,
                    "total": totals,
                    "members": counts[used_components // subvector_dim],
                }
            )

        partial_sums_df = vectors_df.mapInArrow(
            compute_partial_sums, "component long, total decimal(38, 0), members long"
        )
        totals_df = partial_sums_df.groupBy("component").agg(
            F.sum("total").alias("total"), F.sum("members").alias("members")
        )
        means = totals_df.selectExpr(
            "component", "(total - pmod(total, members)) div members AS mean"
        ).toArrow()
        entries = self.entries.copy()
        entries.flat[means["component"].to_numpy()] = means["mean"].to_numpy()
        return Codebooks(entries)

    def _assigned(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the subvectors, their nearest centroid indexes and their squared distances for each block."""
        parts, num_centroids, subvector_dim = self.entries.shape
        block_size = max(
            MAX_DIFFERENCES_PER_BLOCK // (max(num_centroids, parts) * subvector_dim), 1
        )
        for start in range(0, len(vectors), block_size):
            points = _split_subvectors(
                vectors.slice(start, block_size), parts, subvector_dim
            )
            max_difference = sum(
                max(int(values.max()), -int(values.min()))
                for values in (points, self.entries)
            )
            safe_dtype = (
                np.int64
                if parts * subvector_dim * max_difference**2 <= MAX_ERROR
                else object
            )
            points, codebooks = points.astype(safe_dtype), self.entries.astype(
                safe_dtype
            )
            assignments = [
                CodebookIndex(codebook).nearest(points[:, subspace])
                for subspace, codebook in enumerate(codebooks)
            ]
            yield points, *(
                np.stack(per_subspace, axis=1) for per_subspace in zip(*assignments)
            )


def train_codebooks(
    vectors_df: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6
) -> Codebooks:
    """Train codebooks on ``vectors_df`` (``vec_id`` and an integer ``vector``), seeding from the smallest ids.

    Runs ``rounds`` k-means iterations for ``parts`` subspaces with ``entries`` centroids each.

    Vectors that are null or contain a null are excluded. All other rows are used, including duplicates. For seeding,
    null ids sort last and ties are broken by vector. Short and empty vectors are zero-padded to the maximum length,
    rounded up to a multiple of ``parts``. With fewer rows than ``entries`` there is one centroid per row, so empty
    input produces empty codebooks.
    """
    if parts < 1 or rounds < 0 or not 0 < entries <= MAX_ENTRIES:
        raise ValueError(
            f"parts must be positive, rounds not negative, and entries from 1 to {MAX_ENTRIES}."
        )
    valid_df = vectors_df.select("vec_id", col("vector").cast("array<long>")).filter(
        _has_no_nulls(col("vector"))
    )
    max_length = valid_df.agg(F.max(size("vector"))).first()[0]
    subvector_dim = math.ceil((max_length or 1) / parts)
    if parts * entries * subvector_dim > MAX_CODEBOOK_COMPONENTS:
        raise ValueError(
            f"Vectors of {max_length} components need codebooks of more than {MAX_CODEBOOK_COMPONENTS}."
        )

    seeds = (
        valid_df.orderBy(asc_nulls_last("vec_id"), "vector").limit(entries).toArrow()
    )
    codebooks = Codebooks(
        _split_subvectors(seeds["vector"].combine_chunks(), parts, subvector_dim)
        .swapaxes(0, 1)
        .copy()
    )
    for _ in range(rounds if len(seeds) else 0):
        codebooks = codebooks.refined(valid_df.select("vector"))
    return codebooks


def quantize_vectors(
    vectors_df: DataFrame, **train_kwargs: int
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks with :func:`train_codebooks` and encode the same rows, which must also have a ``label``.

    Each valid row produces ``vec_id``, ``label``, ``code``, ``error`` and ``label_error``. The latter is the total
    error per label, with null labels forming one group, and shows which classes of vector are poorly quantized.
    """
    vectors_df = written(vectors_df.select("vec_id", "label", "vector")).filter(
        _has_no_nulls(col("vector"))
    )
    codebooks = train_codebooks(vectors_df, **train_kwargs)
    encoded_df = vectors_df.select(
        "vec_id", "label", codebooks.encode(col("vector")).alias("coded")
    )
    # Wrap the label in a struct for a null-safe join key: unlike nulls, structs containing a null compare equal.
    encoded_df = written(encoded_df).select(
        "vec_id", "label", "coded.*", struct("label").alias("kind")
    )
    label_error = expr(
        f"bigint(least(sum(CAST(error AS decimal(28, 0))), {MAX_ERROR})) AS label_error"
    )
    return (
        JoinLookup(encoded_df.groupBy("kind").agg(label_error), ["kind"])
        .join(encoded_df)
        .drop("kind"),
        codebooks,
    )


def _has_no_nulls(vector: Column) -> Column:
    return forall(vector, lambda component: component.isNotNull())


def _split_subvectors(vectors: pa.Array, parts: int, subvector_dim: int) -> np.ndarray:
    """Reshape vectors to (row, subspace, component), filling missing values with zeros."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    if lengths.max(initial=0) > parts * subvector_dim:
        raise ValueError(
            f"The codebooks take vectors of at most {parts * subvector_dim} components, not {lengths.max()}."
        )
    matrix = np.zeros((len(vectors), parts * subvector_dim), np.int64)
    matrix[np.arange(parts * subvector_dim) < lengths[:, None]] = (
        pc.list_flatten(vectors).fill_null(0).to_numpy()
    )
    return matrix.reshape(len(vectors), parts, subvector_dim)
