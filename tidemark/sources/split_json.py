"""Parallel reader that splits JSON documents of any size into items.

An *item* is an object or array two levels below the root, such as a feature in a FeatureCollection. A task that starts
mid-file cannot find item boundaries, because it knows neither the nesting depth nor whether it is inside a string.
The file is therefore read once into blocks, and each block summarizes its effect on that parser state, for a start both
inside and outside a string. A prefix scan over the summaries gives each block its actual start state, and all blocks
are then split into items in parallel. Only the few items that span a block boundary are shuffled.

The JSON surrounding the items is the document's *frame*. In it, each run of items is replaced by ``{"run": n}``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lead

from tidemark.functions.files import OWN_FILE
from tidemark.operators.skew import JoinLookup
from tidemark.runtime import written

# Spark's text reader splits a file by byte ranges at any separator. This one is never escaped in valid JSON.
SEPARATOR = "}"
ITEM_DEPTH = 3

BLOCK_BYTES = 2**20

# Spark batches hundreds or thousands of rows by default. With rows this large, a batch would hold entire splits.
LARGE_ROW_SETTINGS = {
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 * BLOCK_BYTES),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.check.estimate": "false",
}

# A frame is aggregated into one row. It takes a few dozen bytes per block in a valid file, but may cover the whole of
# a malformed one.
MAX_FRAME_BYTES = 64 * 2**20

ESCAPE_PATTERN = re.compile(rb"\\.", re.DOTALL)
NON_BACKSLASH_PATTERN = re.compile(rb"[^\\]")
DEPTH_DELTAS = np.array(
    [(chr(byte) in "[{") - (chr(byte) in "]}") for byte in range(256)], np.int8
)

BLOCK_KEY = ["file", "split", "block"]


class SplitDocuments:
    """Splits the files of a text scan, read with line separator ``SEPARATOR``, into ``items`` and ``frames``.

    ``items`` holds each item's ``file``, ``run`` and ``text``. ``frames`` holds each non-empty ``file`` and its
    ``frame``, which is null if it exceeds ``MAX_FRAME_BYTES``. A file is valid JSON if its frame and all its items are.
    """

    def __init__(self, scan_df: DataFrame):
        records_df = scan_df.select(
            OWN_FILE,
            "_metadata.file_size",
            "_metadata.file_block_start",
            expr("binary(value)"),
        )
        summary_schema = "length long, quotes long, rise_outside long, rise_inside long"
        block_schema = f"file string, file_size long, split long, block long, {summary_schema}, text binary"
        blocks_df = written(records_df.mapInArrow(_assemble_blocks, block_schema))
        with_state_df = JoinLookup(
            _compute_block_start_states(blocks_df.drop("text")), BLOCK_KEY
        ).join(blocks_df.select(*BLOCK_KEY, "text"))
        fragments_df = written(
            with_state_df.mapInArrow(
                _pieces, "file string, kind string, offset long, run long, text binary"
            )
        )

        complete_items_df = fragments_df.filter("kind = 'whole'").select(
            "file", "run", "text"
        )
        self.items = complete_items_df.union(
            _reassemble_items(fragments_df)
        ).withColumn("text", col("text").cast("string"))
        self.frames = _assemble_frames(fragments_df.filter("kind = 'frame'"))


def _scan_brackets(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return each bracket's position, depth delta and preceding quote parity (true if odd), plus the quote count."""
    data = np.frombuffer(ESCAPE_PATTERN.sub(b"__", text), np.uint8)
    deltas = DEPTH_DELTAS.take(data)
    quotes = np.flatnonzero(data == ord('"'))
    positions = np.flatnonzero(deltas)
    return (
        positions,
        deltas[positions].astype(np.int64),
        np.searchsorted(quotes, positions) % 2 == 1,
        len(quotes),
    )


def _assemble_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's records into blocks that never end inside an escape sequence."""
    column_names = (
        "file file_size split block length quotes rise_outside rise_inside text".split()
    )
    block_id = 0
    for batch in batches:
        for split_key, records in groupby(
            zip(*batch.to_pydict().values()), itemgetter(0, 1, 2)
        ):
            text = SEPARATOR.encode().join([*map(itemgetter(3), records), b""])
            start = 0
            while start < len(text):
                end = NON_BACKSLASH_PATTERN.search(
                    text, min(start + BLOCK_BYTES, len(text)) - 1
                ).end()
                block = text[start:end]
                start = end
                block_id = block_id + 1
                _, deltas, is_quoted, num_quotes = _scan_brackets(block)
                row = (
                    *split_key,
                    block_id,
                    len(block),
                    num_quotes,
                    deltas[~is_quoted].sum(),
                    deltas[is_quoted].sum(),
                    block,
                )
                yield pa.record_batch([[value] for value in row], column_names)


def _compute_block_start_states(summaries_df: DataFrame) -> DataFrame:
    """Compute each block's ``offset``, actual ``length`` and start state (``depth`` and ``in_string``).

    The reader does not report whether a file's last record ended with a separator. It did not if the blocks total one
    byte more than the file size, excluding any three-byte byte order mark, which the reader skips.
    """
    file_window = Window.partitionBy("file").orderBy("split", "block")
    depth_delta = expr("if(in_string, rise_inside, rise_outside)")
    extra_bytes = expr("offset + length - file_size")
    has_extra_separator = lead("block").over(file_window).isNull() & extra_bytes.isin(
        1, 1 - 3
    )
    return (
        summaries_df.withColumn(
            "in_string", (F.sum("quotes").over(file_window) - col("quotes")) % 2 == 1
        )
        .withColumn("depth", F.sum(depth_delta).over(file_window) - depth_delta)
        .withColumn("offset", F.sum("length").over(file_window) - col("length"))
        .select(
            *BLOCK_KEY,
            "in_string",
            "depth",
            "offset",
            (col("length") - has_extra_separator.cast("int")).alias("length"),
        )
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            (block,) = batch.slice(row_index, 1).to_pylist()
            fragments = _split_block(
                block["text"][: block["length"]],
                block["offset"],
                block["depth"],
                block["in_string"],
            )
            columns = zip(*((block["file"], *fragment) for fragment in fragments))
            yield pa.record_batch(
                list(map(list, columns)), ["file", "kind", "offset", "run", "text"]
            )


def _split_block(
    text: bytes, offset: int, depth: int, in_string: bool
) -> Iterator[tuple[str, int, int, bytes]]:
    """Yield a block's fragments as (kind, offset, run, text): whole items, first or later item parts, and the frame."""
    positions, deltas, is_quoted, _ = _scan_brackets(text)
    positions = positions[is_quoted == in_string]
    deltas = deltas[is_quoted == in_string]
    depths = depth + np.cumsum(deltas)
    item_ends = iter(
        (positions[(deltas < 0) & (depths == ITEM_DEPTH - 1)] + 1).tolist()
    )
    frame_parts, run_id, cursor = [], None, 0
    if depth >= ITEM_DEPTH:
        cursor = next(item_ends, len(text))
        yield "later", offset, -1, text[:cursor]
    for start in positions[(deltas > 0) & (depths == ITEM_DEPTH)].tolist():
        if run_id is None or text[cursor:start].strip(b" \t\r\n") != b",":
            run_id = offset + start
            frame_parts += text[cursor:start], b'{"run":%d}' % run_id
        end = next(item_ends, None)
        cursor = end or len(text)
        yield "whole" if end else "first", offset + start, run_id, text[start:cursor]
    yield "frame", offset, -1, b"".join([*frame_parts, text[cursor:]])


def _in_order(text: str) -> str:
    """Build a SQL aggregate that concatenates fragments by offset. It joins bytes, so they may end mid-character."""
    return f"array_join(sort_array(collect_list(struct(offset, string({text}) AS piece))).piece, '')"


def _reassemble_items(fragments_df: DataFrame) -> DataFrame:
    """Reassemble the items that span blocks. Each ``later`` part belongs to the nearest preceding ``first`` part."""
    parts = fragments_df.filter("kind IN ('first', 'later')")
    item_start = expr(
        "max(if(kind = 'first', offset, NULL)) OVER (PARTITION BY file ORDER BY offset) AS start"
    )
    by_item = (
        JoinLookup(parts.select("file", "offset", item_start), ["file", "offset"])
        .join(parts)
        .groupBy("file", "start")
    )
    return by_item.agg(
        F.max("run").alias("run"), expr(f"binary({_in_order('text')}) AS text")
    ).drop("start")


def _assemble_frames(parts: DataFrame) -> DataFrame:
    size_lookup = JoinLookup(
        parts.groupBy("file").agg(
            expr(f"sum(length(text)) <= {MAX_FRAME_BYTES} AS fits")
        ),
        ["file"],
    )
    frame_expr = expr(f"if(fits, {_in_order('if(fits, text, NULL)')}, NULL) AS frame")
    return size_lookup.join(parts).groupBy("file", "fits").agg(frame_expr).drop("fits")
