"""NumPy implementation of the line index described in :mod:`tidemark.llm.line_sets`.

Spark interprets array lambdas element by element and shuffles row by row. To avoid that overhead, this module
vectorizes the per-word work over batches and packs signatures into a few large binary rows for the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, monotonically_increasing_id

from tidemark.llm import line_sets
from tidemark.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    split_text_batches,
    get_utf8_buffers,
)
from tidemark.llm.line_sets import (
    BITMAP_COLUMNS,
    MAX_POSITION,
    MAX_CLASS_BITS,
    LINE_KEY_COLUMNS,
    RARITY_BUCKETS,
    SimilarityBounds,
)
from tidemark.llm.words import hash_delimited_tokens, mix64
from tidemark.operators.skew import repartition_by_keys
from tidemark.runtime import written

IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\r\n"))
BLOCK_BYTES = 2**19

# Signatures are sorted per bucket, with one bucket for roughly this many words of indexed lines.
WORDS_PER_BUCKET = 2**19
HOT_SIGNATURE_THRESHOLD = 3

# A word's sort code packs its rarity rank with part of its hash. The high bits are left for the line's batch index.
CODE_BITS, HASH_BITS = 44, 37

# An entry packs a signature with the number of preceding words that a matching line would be missing.
POSITION_BITS = MAX_POSITION.bit_length()

_ENTRY_DTYPE = np.dtype([("entry", "i8"), ("line_id", "i8"), ("size", "i4")])
_NO_LINE_ID = -1
_WORD_SETS_SCHEMA = f"""
    ordinal long, variant long, line_no int, size int, digest long, second_digest long,
    {" long, ".join(BITMAP_COLUMNS)} long, rarest binary"""


def arrow_index(
    docs: DataFrame, bounds: SimilarityBounds
) -> tuple[DataFrame, DataFrame]:
    """Build the line index: the key of the first line with each distinct word set, and those lines' postings."""
    counts = (
        docs.select("text")
        .mapInArrow(_count_words, "bucket long, words long")
        .groupBy("bucket")
        .sum("words")
    )
    ranks = np.array(line_sets.compute_rarity_ranks(counts)[0])
    lines = line_sets.explode_nonblank_lines(docs).select(
        *LINE_KEY_COLUMNS, lower("line").alias("text")
    )
    word_sets = lines.mapInArrow(
        lambda batches: (
            _sets(batch, ranks, bounds)
            for batch in split_text_batches(batches, BLOCK_BYTES)
        ),
        _WORD_SETS_SCHEMA,
    )
    unique_lines = written(
        line_sets.dedupe_word_sets(word_sets).withColumn(
            "line_id", monotonically_increasing_id()
        )
    )

    num_buckets = math.ceil(
        (unique_lines.agg(F.sum("size")).first()[0] or 1) / WORDS_PER_BUCKET
    )
    packed = unique_lines.select(
        "line_id", "size", col("rarest").alias("text")
    ).mapInArrow(
        lambda batches: (
            _pack_by_bucket(_entries(batch, bounds), num_buckets)
            for batch in split_text_batches(batches, 4 * BLOCK_BYTES)
        ),
        "bucket long, entries binary",
    )
    by_bucket = repartition_by_keys(packed, "bucket").groupBy("bucket")
    shared_entries = by_bucket.applyInArrow(
        lambda table: _filter_shared_entries(table, bounds),
        "line_id long, signature long, reach long",
    )
    return line_sets.assemble_index(unique_lines, shared_entries)


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (RARITY_BUCKETS - 1)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(RARITY_BUCKETS, np.int64)
    for batch in split_text_batches(batches, BLOCK_BYTES):
        hashes, _ = hash_delimited_tokens(IS_WHITESPACE, pc.utf8_lower(batch["text"]))
        counts += np.bincount(_hash_to_bucket(hashes), minlength=RARITY_BUCKETS)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "words": counts[counts > 0]}
    )


def _sets(
    lines: pa.RecordBatch, ranks: np.ndarray, bounds: SimilarityBounds
) -> pa.RecordBatch:
    """Compute each line's word set: its line key, ``size``, digests, bitmap and the hashes of its ``rarest`` words."""
    hashes, offsets = hash_delimited_tokens(IS_WHITESPACE, lines["text"])
    sort_codes = ranks[_hash_to_bucket(hashes)] << HASH_BITS | (
        hashes >> np.uint64(64 - HASH_BITS)
    ).view(np.int64)
    line_indices = offsets_to_parent_indices(offsets)
    hashes = hashes[np.argsort(line_indices << CODE_BITS | sort_codes)]
    is_first = _run_start_mask(hashes) | _run_start_mask(line_indices)
    words = hashes[is_first]
    line_indices = line_indices[is_first]
    starts = np.flatnonzero(_run_start_mask(line_indices))
    sizes = np.bincount(line_indices)

    bitmap = np.zeros(len(BITMAP_COLUMNS) * len(lines), np.int64)
    column_indices, bit_indices = np.divmod(
        words.view(np.int64) % (64 * len(BITMAP_COLUMNS)), 64
    )
    np.bitwise_xor.at(
        bitmap, column_indices * len(lines) + line_indices, 1 << bit_indices
    )
    max_prefix_lengths = np.minimum(
        _max_unmatched_words(sizes, bounds)
        + _num_classes(sizes * bounds.whole // bounds.shared, bounds)
        + 1,
        sizes,
    )
    set_columns = {
        "size": sizes.astype(np.int32),
        "digest": np.add.reduceat(words, starts).view(np.int64),
        "second_digest": np.add.reduceat(mix64(words), starts).view(np.int64),
        **dict(zip(BITMAP_COLUMNS, np.split(bitmap, len(BITMAP_COLUMNS)))),
        "rarest": _to_binary_array(
            words[ranges(starts, max_prefix_lengths)], max_prefix_lengths
        ),
    }
    return pa.record_batch(
        {name: lines[name] for name in LINE_KEY_COLUMNS} | set_columns
    )


def _max_unmatched_words(sizes: np.ndarray, bounds: SimilarityBounds) -> np.ndarray:
    return sizes * (bounds.whole - bounds.shared) // bounds.whole


def _num_classes(sizes: np.ndarray, bounds: SimilarityBounds) -> np.ndarray:
    highest_bit = (
        np.frexp(np.maximum(_max_unmatched_words(sizes, bounds) * 3 // 2, 1))[1] - 1
    )
    return 1 << np.minimum(highest_bit & -2, MAX_CLASS_BITS).astype(np.int64)


def _entries(unique_lines: pa.RecordBatch, bounds: SimilarityBounds) -> np.ndarray:
    """Build an entry for each same-class word pair in each prefix. A line has one prefix per class count it needs."""
    sizes, (data, offsets) = unique_lines["size"].to_numpy().astype(
        np.int64
    ), get_utf8_buffers(unique_lines["text"])
    min_classes = _num_classes(sizes, bounds)
    max_classes = _num_classes(sizes * bounds.whole // bounds.shared, bounds)
    two_prefix_lines = np.flatnonzero(min_classes != max_classes)
    max_unmatched_if_shorter = (
        sizes[two_prefix_lines]
        * (bounds.whole - bounds.shared)
        // (bounds.whole + bounds.shared)
    )
    prefix_lines = np.append(np.arange(len(sizes)), two_prefix_lines)
    num_classes = np.append(min_classes, max_classes[two_prefix_lines])
    prefix_lengths = np.minimum(
        np.append(_max_unmatched_words(sizes, bounds), max_unmatched_if_shorter)
        + num_classes
        + 1,
        sizes[prefix_lines],
    )

    prefix_ids = np.repeat(np.arange(len(prefix_lines)), prefix_lengths)
    positions = ranges(0, prefix_lengths)
    words = data.view(np.int64)[offsets[prefix_lines][prefix_ids] // 8 + positions]
    group_keys = (
        prefix_ids << MAX_CLASS_BITS | words >> 16 & num_classes[prefix_ids] - 1
    )
    class_order = np.argsort(group_keys, kind="stable")
    indices = np.arange(len(words))
    class_starts = np.maximum.accumulate(
        np.where(_run_start_mask(group_keys[class_order]), indices, 0)
    )
    first = class_order[ranges(class_starts, indices - class_starts)]
    second = np.repeat(class_order, indices - class_starts)

    pair_num_classes = num_classes[prefix_ids[second]]
    signatures = mix64(
        mix64(words[first].view(np.uint64))
        + (words[second] + pair_num_classes).view(np.uint64)
    )
    num_unmatched = np.clip(positions[second] - pair_num_classes, 0, MAX_POSITION)
    entries = signatures.view(np.int64) << POSITION_BITS | num_unmatched
    line_indices = prefix_lines[prefix_ids[second]]
    return np.rec.fromarrays(
        [
            entries,
            unique_lines["line_id"].to_numpy()[line_indices],
            sizes[line_indices],
        ],
        _ENTRY_DTYPE,
    )


def _pack_by_bucket(entries: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack entries into one binary row per signature bucket.

    A signature that is frequent within this batch may be a hot key, so its bucket is offset by a per-batch salt. A
    sentinel entry with no line id tells both the salted and the original bucket to keep all entries of that signature.
    """
    signatures = entries["entry"] >> POSITION_BITS
    sorted_signatures = np.sort(signatures)
    hot_signatures = np.unique(
        sorted_signatures[HOT_SIGNATURE_THRESHOLD:][
            sorted_signatures[HOT_SIGNATURE_THRESHOLD:]
            == sorted_signatures[:-HOT_SIGNATURE_THRESHOLD]
        ]
    )
    salt = int(mix64(entries["line_id"][:1].astype(np.uint64)).sum()) % num_buckets
    sentinels = np.array(
        [
            (signature << POSITION_BITS, _NO_LINE_ID, 0)
            for signature in hot_signatures.tolist()
        ]
        * 2,
        _ENTRY_DTYPE,
    )
    bucket_ids = (
        np.concatenate(
            [
                signatures + np.isin(signatures, hot_signatures) * salt,
                hot_signatures,
                hot_signatures + salt,
            ]
        )
        % num_buckets
    )
    counts = np.bincount(bucket_ids)
    packed = _to_binary_array(
        np.append(entries, sentinels).take(_stable_argsort(bucket_ids)),
        counts[counts > 0],
    )
    return pa.record_batch({"bucket": np.flatnonzero(counts), "entries": packed})


def _filter_shared_entries(bucket: pa.Table, bounds: SimilarityBounds) -> pa.Table:
    """Keep the entries whose signature may be shared with another line of compatible size."""
    entries = get_utf8_buffers(bucket["entries"].combine_chunks())[0].view(_ENTRY_DTYPE)
    order = np.argsort(entries["entry"])
    is_first = _run_start_mask(entries["entry"][order] >> POSITION_BITS)
    entries = entries[order[~(is_first & np.roll(is_first, -1))]]
    entries = entries[np.lexsort((entries["size"], entries["entry"] >> POSITION_BITS))]

    signatures = entries["entry"] >> POSITION_BITS
    sizes = entries["size"].astype(np.int64)
    reach = (bounds.shared + bounds.whole) * (
        sizes - (entries["entry"] & MAX_POSITION)
    ) // bounds.shared - sizes
    reach[entries["line_id"] == _NO_LINE_ID] = 2**32
    group_offsets = np.cumsum(_run_start_mask(signatures)) << 34
    is_shared = np.zeros(len(entries), bool)
    is_shared[1:] = (
        np.maximum.accumulate(group_offsets + reach)[:-1] >= (group_offsets + sizes)[1:]
    )
    is_shared[:-1] |= (group_offsets + sizes)[1:] <= (group_offsets + reach)[:-1]
    keep_mask = is_shared & (entries["line_id"] != _NO_LINE_ID)
    return pa.table(
        {
            "line_id": entries["line_id"][keep_mask],
            "signature": signatures[keep_mask],
            "reach": reach[keep_mask],
        }
    )


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    return np.sort(keys << 32 | np.arange(len(keys))) & (2**32 - 1)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _to_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack consecutive runs of values into byte strings, which Spark can move without per-element overhead."""
    offsets = (values.itemsize * lengths_to_offsets(counts)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(counts), buffers)
