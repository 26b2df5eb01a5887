"""Document self-join on the Jaccard similarity of word n-grams, using MinHash LSH banding.

Documents with identical n-gram sets are deduplicated, keeping the first as the representative. Representatives are
shuffled by band hash, and those sharing a hash are candidate pairs. Candidate pairs are never materialized as rows:
documents are grouped into blocks of bounded size, each pair of blocks sharing a band hash forms a tile, and the
tile's task verifies its candidates on their full sets. This spreads a large near-duplicate cluster over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from tidemark.llm.batches import lengths_to_offsets, split_text_batches
from tidemark.llm.documents import DOC_KEY_COLUMNS, with_document_key
from tidemark.llm.words import GOLDEN_GAMMA, mix64, hash_words
from tidemark.operators.graph import connected_components, deduplicate_edges
from tidemark.operators.skew import JoinLookup, repartition_by_keys
from tidemark.runtime import written

BLOCK_BYTES = 2**19

# When sizing blocks, each document counts as at least this many n-grams.
MIN_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for matching documents.

    A pair exactly at ``threshold`` becomes a candidate with probability ``recall``; more similar pairs have a higher
    probability. ``max_hashes`` caps the MinHash signature length. ``block_ngrams`` is the block size in n-grams.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 288
    block_ngrams: int = 2**20

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), maximizing rows to minimize false positives while meeting the recall."""
        if self.n < 1 or not 0 < self.threshold <= 1 or not 0 < self.recall < 1:
            raise ValueError(
                "n must be positive, and threshold and recall between 0 and 1."
            )
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )


class JaccardJoin:
    """Finds near-duplicates in ``docs`` by comparing their full texts.

    Text is lowercased and split on whitespace. A text with fewer than ``n`` words forms a single n-gram, so all null,
    empty and blank texts are duplicates of each other. Rows with the same id and text are one document, rows with the
    same id but different texts are separate documents, and a null id sorts last.
    """

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
    ):
        self._docs = with_document_key(docs)
        self._similarity = similarity
        sketches = written(_sketches(self._docs, similarity))
        self._members = sketches.select(*DOC_KEY_COLUMNS, "digest").distinct()
        representatives = self._members.groupBy("digest").agg(
            F.min(struct(DOC_KEY_COLUMNS)).alias("key"), count("*").alias("copies")
        )
        self._sets = written(representatives.select("digest", "key.*", "copies"))
        self._sketches = sketches.select("digest", "size", "bands").distinct()

    def pairs(self) -> DataFrame:
        """Return ``doc_id``, the later ``other_id`` and ``jaccard`` for each matching pair of representatives."""
        threshold = self._similarity.threshold
        schema = "doc_id long, other_id long, jaccard double"
        return self._tiles.applyInArrow(
            lambda tile: _find_tile_pairs(tile, threshold), schema
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``representative_id``, ``class_id`` and ``n_links`` for every row.

        A class is a connected component of the similarity graph, identified by its smallest id. ``n_links`` counts
        the other documents whose similarity to this one meets the threshold, including exact duplicates.
        """
        labelled = self._labels.join(self._docs.select(*DOC_KEY_COLUMNS, "row.doc_id"))
        return labelled.selectExpr(
            "doc_id", "representative_id", "class.ordinal AS class_id", "n_links"
        )

    def first_of_each_class(self) -> DataFrame:
        """Remove near-duplicates, returning the original rows of the first document in each class."""
        duplicate_keys = self._labels.table.where(
            struct(DOC_KEY_COLUMNS) != col("class")
        ).select(DOC_KEY_COLUMNS)
        return (
            JoinLookup(duplicate_keys, DOC_KEY_COLUMNS, stored=True)
            .join(self._docs.select(*DOC_KEY_COLUMNS, "row"), "left_anti")
            .select("row.*")
        )

    @cached_property
    def _labels(self) -> JoinLookup:
        threshold = self._similarity.threshold
        schema = "node binary, other binary, links long"
        edges = written(
            self._tiles.applyInArrow(
                lambda tile: _find_tile_components(tile, threshold), schema
            )
        )
        link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
        components = (
            connected_components(deduplicate_edges(edges))
            .join(link_counts, "node")
            .withColumnRenamed("node", "digest")
        )
        representatives = written(self._sets.join(components, "digest", "left"))
        class_keys = (
            representatives.dropna(subset="component")
            .groupBy("component")
            .agg(F.min(struct(DOC_KEY_COLUMNS)).alias("class"))
        )
        labels = (
            JoinLookup(class_keys, ["component"])
            .join(representatives, "left")
            .select(
                "digest",
                col("ordinal").alias("representative_id"),
                coalesce("class", struct(DOC_KEY_COLUMNS)).alias("class"),
                expr("copies - 1 + coalesce(links, 0) AS n_links"),
            )
        )
        return JoinLookup(
            JoinLookup(labels, ["digest"]).join(self._members).drop("digest"),
            DOC_KEY_COLUMNS,
        )

    @cached_property
    def _tiles(self) -> GroupedData:
        """N-gram sets grouped by block pair, limited to documents that share a band hash with the paired block."""
        n = self._similarity.n
        sketches = written(self._sketches)
        block_assignments = _assign_candidate_blocks(
            sketches, self._similarity.block_ngrams
        )
        candidates = JoinLookup(
            block_assignments.join(sketches, "digest")
            .join(self._sets, "digest")
            .drop("size"),
            DOC_KEY_COLUMNS,
        )

        def add_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_text_batches(batches, BLOCK_BYTES):
                ngrams = pa.array(
                    [ngrams.tobytes() for ngrams in _hash_ngrams(batch["text"], n)],
                    pa.binary(),
                )
                yield batch.drop_columns("text").append_column("ngrams", ngrams)

        texts = candidates.join(self._docs.drop("row")).distinct()
        ngram_sets = texts.mapInArrow(
            add_ngrams,
            texts.drop("text").withColumn("ngrams", lit(b"")).schema.toNullable(),
        )
        replicated = ngram_sets.withColumn("partner", explode("partners")).drop(
            "partners"
        )
        tiled = replicated.withColumns(
            {"left": least("block", "partner"), "right": greatest("block", "partner")}
        )
        return repartition_by_keys(tiled, "left", "right").groupBy("left", "right")


def _hash_ngrams(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's n-grams."""
    word_hashes, offsets = hash_words(texts, keep_punctuation=True)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], n), 0)
    ngrams = np.zeros(len(padded) - n + 1, np.uint64)
    for shift in range(n):
        ngrams = ngrams * GOLDEN_GAMMA + padded[shift : shift + len(ngrams)]
    ngrams, ngram_sets = mix64(ngrams), []
    for start, length in zip(
        offsets[:-1] + n * np.arange(len(texts)),
        np.maximum(np.diff(offsets) - n + 1, 1),
    ):
        doc_ngrams = np.sort(ngrams[start : start + length])
        ngram_sets.append(
            np.append(doc_ngrams[:1], doc_ngrams[1:][doc_ngrams[1:] != doc_ngrams[:-1]])
        )
    return ngram_sets


def _sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's key, the ``digest`` and ``size`` of its n-gram set, and its band hashes."""
    bands, rows = similarity.banding()
    multipliers = (
        mix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(np.uint32) | 1
    ).reshape(bands, rows)

    def compute_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, BLOCK_BYTES):
            ngram_sets = _hash_ngrams(batch["text"], similarity.n)
            offsets, values = lengths_to_offsets(
                [len(ngrams) for ngrams in ngram_sets]
            ), np.concatenate(ngram_sets).astype(np.uint32)
            band_hashes = np.repeat(
                np.arange(bands, dtype=np.uint64)[:, None], len(batch), axis=1
            )
            for row in multipliers.T:
                minhashes = np.stack(
                    [
                        np.minimum.reduceat(values * multiplier, offsets[:-1])
                        for multiplier in row
                    ]
                )
                band_hashes = mix64(band_hashes * GOLDEN_GAMMA + minhashes)
            sketch_columns = {
                "digest": [xxhash.xxh3_128_digest(ngrams) for ngrams in ngram_sets],
                "size": np.diff(offsets),
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * bands,
                    band_hashes.T.ravel().view(np.int64),
                ),
            }
            yield pa.record_batch(
                {name: batch[name] for name in DOC_KEY_COLUMNS} | sketch_columns
            )

    schema = "ordinal long, variant long, digest binary, size long, bands array<long>"
    return docs.select(*DOC_KEY_COLUMNS, "text").mapInArrow(compute_sketches, schema)


def _assign_candidate_blocks(sketches: DataFrame, block_ngrams: int) -> DataFrame:
    """Assign each set with a shared band hash a ``block``, and list the blocks sharing its hashes as ``partners``.

    Sets are grouped by ``home``, the minimum digest hash across their LSH buckets, so most candidate pairs land in the
    same group. Each group is hash-partitioned into as many blocks as its size requires. Block assignment only affects
    where a pair is verified, never whether it is.
    """
    band_entries = sketches.selectExpr(
        "digest", f"greatest(size, {MIN_WEIGHT}) AS weight", "explode(bands) AS band"
    )
    buckets = band_entries.groupBy("band").agg(
        count("*").alias("sets"), F.min(xxhash64("digest")).alias("smallest")
    )
    collisions = written(
        JoinLookup(
            written(buckets.where("sets > 1").drop("sets")), ["band"], stored=True
        ).join(band_entries)
    )
    set_groups = collisions.groupBy("digest", "weight").agg(
        F.min("smallest").alias("home")
    )
    block_counts = set_groups.groupBy("home").agg(
        ceil(F.sum("weight") / block_ngrams).alias("parts")
    )
    block_id = xxhash64("home", pmod(F.hash("digest"), "parts")).alias("block")
    assigned = written(
        collisions.join(
            JoinLookup(block_counts, ["home"])
            .join(set_groups)
            .select("digest", block_id),
            "digest",
        )
    )
    blocks_by_band = JoinLookup(
        assigned.select("band", col("block").alias("partner")).distinct(), ["band"]
    )
    return (
        blocks_by_band.join(assigned)
        .groupBy("digest", "block")
        .agg(collect_set("partner").alias("partners"))
    )


def _iter_tile_matches(
    tile: pa.Table, threshold: float
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (left row, matching right rows, Jaccard similarities) for each left-block row that has candidates.

    If the tile's left and right blocks are the same, each pair is yielded once.
    """
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    ngram_bytes = tile["ngrams"].to_pylist()
    codes, unique_ngrams = pd.factorize(np.frombuffer(b"".join(ngram_bytes), np.uint64))
    sizes = np.array([len(ngrams) // 8 for ngrams in ngram_bytes])
    ngram_sets = np.split(codes, lengths_to_offsets(sizes)[1:-1])
    in_current_set = np.zeros(len(unique_ngrams), bool)
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    blocks = tile["block"].to_numpy()
    left = tile["left"][0].as_py()
    right = tile["right"][0].as_py()
    right_rows = np.flatnonzero(blocks == right)
    right_bands = bands[right_rows]
    for row in np.flatnonzero(blocks == left):
        start = row + 1 if left == right else 0
        candidates = right_rows[start:][(right_bands[start:] == bands[row]).any(axis=1)]
        candidates = candidates[
            denominator * np.minimum(sizes[candidates], sizes[row])
            >= numerator * np.maximum(sizes[candidates], sizes[row])
        ]
        if len(candidates):
            in_current_set[ngram_sets[row]] = True
            hits = in_current_set.take(
                np.concatenate(
                    [ngram_sets[candidate] for candidate in candidates.tolist()]
                )
            )
            in_current_set[ngram_sets[row]] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[row] + sizes[candidates] - overlap
            is_match = denominator * overlap >= numerator * union
            yield row, candidates[is_match], (overlap / union)[is_match]


def _find_tile_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    ids = tile["ordinal"].to_numpy()
    chunks = [(ids[:0], ids[:0], np.empty(0))]
    for row, matches, jaccard in _iter_tile_matches(tile, threshold):
        chunks.append(
            (
                np.minimum(ids[row], ids[matches]),
                np.maximum(ids[row], ids[matches]),
                jaccard,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*chunks)],
        ["doc_id", "other_id", "jaccard"],
    )


def _find_tile_components(tile: pa.Table, threshold: float) -> pa.Table:
    """Reduce a tile's matches to one row per matched set, with its matching document count and component root."""
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for row, matches, _ in _iter_tile_matches(tile, threshold):
        link_counts[row] += copy_counts[matches].sum()
        link_counts[matches] += copy_counts[row]
        should_merge = np.zeros(len(tile), bool)
        should_merge[roots[matches]] = True
        roots[should_merge[roots]] = roots[row]
    return pa.table(
        {
            "node": tile["digest"],
            "other": tile["digest"].take(roots),
            "links": link_counts,
        }
    ).filter(link_counts > 0)
