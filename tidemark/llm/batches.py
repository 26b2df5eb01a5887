"""Helpers for processing Arrow batches with NumPy inside Spark tasks.

Nested lists are stored as flat values plus ``offsets``: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Executors hold several off-heap copies of each Arrow batch, so keep batches only slightly larger than a block.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def split_text_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of about ``block_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        if len(batch):
            _, offsets = get_utf8_buffers(batch["text"])
            split_points = np.flatnonzero(np.diff(offsets[:-1] // block_bytes)) + 1
            for start, end in pairwise([0, *split_points, len(batch)]):
                yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()
    # Python workers are reused across tasks, so release freed memory for the executor's other work.
    pa.system_memory_pool().release_unused()


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array that contains no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def broadcast_with_worker_cache(
    spark: SparkSession, factory: Callable[[Any], Any], source: Any
) -> Callable[[], Any]:
    """Broadcast the plain data ``source`` and return a getter for ``factory(source)``, cached per worker."""
    broadcast_var = spark.sparkContext.broadcast({"source": source})

    def get_or_build() -> Any:
        if "built" not in broadcast_var.value:
            broadcast_var.value["built"] = factory(broadcast_var.value["source"])
        return broadcast_var.value["built"]

    return get_or_build
