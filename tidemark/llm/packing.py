"""Online, bounded-space packing of tokenized documents into training sequences.

Each partition keeps a fixed number of windows (bins) open. A document goes into the best-fitting window; when
none has room, the fullest is emitted (bounded-space best fit, Csirik and Johnson, 2001). The windows that are
still open at the end of their partitions are then merged.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    struct,
)

from tidemark.llm.batches import (
    BATCH_BYTES_SETTING,
    broadcast_with_worker_cache,
    split_text_batches,
)
from tidemark.llm.bpe import BLOCK_BYTES, Codec
from tidemark.llm.documents import select_texts
from tidemark.llm.vocabulary import read_vocabulary_file
from tidemark.operators.skew import RangePartitionedWindow
from tidemark.runtime import unless_set, written

ID_BYTES = 4
PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids",
    "doc_tokens",
    "sequence_id",
    "offset",
]

# A sequence id has the partition id in its upper 32 bits and a counter in the lower 32.
# Ids of merged sequences start at FIRST_MERGED_ID.
PARTITION_SHIFT = 32
FIRST_MERGED_ID = 2**31

# (doc_id, start, length, ids, doc_tokens)
Piece = tuple[int | None, int, int, bytes, int]


def pack(
    docs: DataFrame,
    vocabulary_file: str,
    separator_id: int,
    capacity: int = 2048,
    open_windows: int = 64,
    max_padding: int = 8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize and pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    A document is encoded as all its token ids followed by ``separator_id``, so a null or empty text is just the
    separator. Every row is packed, including those with a null or duplicate id. A piece has ``doc_id``, ``start`` and
    ``length`` in the document, ``ids`` (little-endian, 32 bits each), ``doc_tokens``, ``sequence_id`` and ``offset``.

    A document is split only if it is longer than a sequence, if a window would otherwise be emitted with more than
    ``max_padding`` unused tokens, or when leftovers are merged. Ties between windows go to the older one.

    ``block_bytes`` of text are encoded at a time. Smaller values trade speed for memory and do not affect the result.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding must not be negative."
        )
    get_codec = broadcast_with_worker_cache(
        docs.sparkSession, Codec, read_vocabulary_file(vocabulary_file)
    )
    separator = separator_id.to_bytes(ID_BYTES, "little")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _OpenWindows(
            TaskContext.get().partitionId() << PARTITION_SHIFT,
            capacity,
            open_windows,
            max_padding,
        )
        for batch in split_text_batches(batches, block_bytes):
            encoded = get_codec().encode(batch["text"])
            ids_by_document = np.split(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
            )
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), ids_by_document):
                windows.add(doc_id, ids.astype("<u4").tobytes() + separator)
            yield windows.take_emitted(is_leftover=False)
        windows.emit_all()
        yield windows.take_emitted(is_leftover=True)

    schema = (
        ", ".join(
            f"{name} {'binary' if name == 'ids' else 'long'}" for name in PIECE_COLUMNS
        )
        + ", is_leftover boolean"
    )
    with unless_set(docs.sparkSession, BATCH_BYTES_SETTING, str(block_bytes)):
        pieces = written(select_texts(docs).mapInArrow(pack_partition, schema))
    return (
        pieces.filter("NOT is_leftover")
        .select(PIECE_COLUMNS)
        .union(_merged(pieces.filter("is_leftover"), capacity))
    )


def assemble_sequences(
    pieces: DataFrame, padding_id: int, capacity: int = 2048
) -> DataFrame:
    """Assemble pieces into ``sequence_id``, ``n_tokens`` and ``ids``, padded to ``capacity``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    concatenated = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece.ids)
    )
    padded = rpad(
        concatenated, capacity * ID_BYTES, lit(padding_id.to_bytes(ID_BYTES, "little"))
    )
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def _merged(leftovers: DataFrame, capacity: int) -> DataFrame:
    """Concatenate the leftover windows of all partitions and split them into sequences. Only the last may be partial.

    A piece's global offset is a running sum computed over range partitions, so no single task sees all leftovers.
    """
    running_window = RangePartitionedWindow(
        leftovers.withColumn("first_id", lit(FIRST_MERGED_ID)),
        ["first_id"],
        ["sequence_id", "offset"],
    )
    running_window.add_running("end", "sum", "length")
    return (
        running_window.rows.withColumn("begin", col("end") - col("length"))
        .withColumn(
            "number",
            expr(
                f"explode(sequence(begin div {capacity}, (begin + length - 1) div {capacity}))"
            ),
        )
        .withColumn("skipped", expr(f"greatest(number * {capacity} - begin, 0)"))
        .withColumn(
            "taken", expr(f"least((number + 1) * {capacity} - begin, length) - skipped")
        )
        .selectExpr(
            "doc_id",
            "start + skipped AS start",
            "taken AS length",
            f"substring(ids, int(skipped * {ID_BYTES} + 1), int(taken * {ID_BYTES})) AS ids",
            "doc_tokens",
            "first_id + number AS sequence_id",
            f"(begin + skipped) % {capacity} AS offset",
        )
    )


class _OpenWindows:
    """Best-fit packer for one partition. Open windows are (free tokens, sequence id, pieces), sorted fullest first."""

    def __init__(self, first_id: int, capacity: int, max_open: int, max_padding: int):
        self._capacity = capacity
        self._most_open = max_open
        self._max_padding = max_padding
        self._ids = count(first_id)
        self._open: list[tuple[int, int, list[Piece]]] = []
        self._emitted: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Pack one document, splitting it across windows if needed."""
        start, doc_tokens = 0, len(ids) // ID_BYTES
        while start < doc_tokens:
            free_tokens, sequence_id, pieces = self._window_for(doc_tokens - start)
            length = min(free_tokens, doc_tokens - start)
            pieces.append(
                (
                    doc_id,
                    start,
                    length,
                    ids[start * ID_BYTES : (start + length) * ID_BYTES],
                    doc_tokens,
                )
            )
            start += length
            if length == free_tokens:
                self._emit(sequence_id, pieces)
            else:
                insort(self._open, (free_tokens - length, sequence_id, pieces))

    def emit_all(self) -> None:
        """Emit the windows that are still open."""
        while self._open:
            self._emit(*self._open.pop()[1:])

    def take_emitted(self, is_leftover: bool) -> pa.RecordBatch:
        """Return the pieces emitted since the last call and clear the buffer."""
        rows, self._emitted = self._emitted, []
        columns = {
            name: pa.array(
                [row[index] for row in rows],
                pa.binary() if name == "ids" else pa.int64(),
            )
            for index, name in enumerate(PIECE_COLUMNS)
        }
        return pa.record_batch(
            columns | {"is_leftover": np.full(len(rows), is_leftover)}
        )

    def _window_for(self, length: int) -> tuple[int, int, list[Piece]]:
        best_fit_index = bisect_left(self._open, (length,))
        if best_fit_index < len(self._open):
            return self._open.pop(best_fit_index)
        if length < self._capacity and len(self._open) == self._most_open:
            free_tokens, sequence_id, pieces = self._open.pop(0)
            if free_tokens > self._max_padding:
                return free_tokens, sequence_id, pieces
            self._emit(sequence_id, pieces)
        return self._capacity, next(self._ids), []

    def _emit(self, sequence_id: int, pieces: list[Piece]) -> None:
        offset = 0
        for doc_id, start, length, ids, doc_tokens in pieces:
            self._emitted.append(
                (doc_id, start, length, ids, doc_tokens, sequence_id, offset)
            )
            offset += length
