"""Byte-pair encoding (BPE) and decoding using an index of pair positions.

Instead of encoding word by word, each task concatenates the distinct words in a large block of its partition,
indexes the positions of every mergeable pair by merge rank, and processes the ranks in ascending order.
Each step merges one pair throughout the block and indexes the new pairs that result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col

from tidemark.llm.batches import (
    lengths_to_offsets,
    broadcast_with_worker_cache,
    split_text_batches,
    get_utf8_buffers,
)
from tidemark.llm.documents import select_texts
from tidemark.llm.vocabulary import Vocabulary, read_vocabulary_file

BLOCK_BYTES = 16 * 2**20
SPAN_BATCH_SIZE = 2**15
IS_ASCII_LETTER = np.array([byte < 128 and chr(byte).isalpha() for byte in range(256)])
LATIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"

# Sentinel symbols that are not token ids: a word separator, and a tombstone for a symbol consumed by a merge.
GAP, MERGED = -1, -2


def encode(
    docs: DataFrame, vocabulary_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, ``ids`` and optionally the round-tripped ``decoded`` text.

    The ids match the ``tokenizers`` library with ``add_special_tokens=False``. Special token strings in the text
    are encoded as those tokens. Null and empty texts produce no ids. Every row is encoded, regardless of ``doc_id``.
    """
    get_codec = broadcast_with_worker_cache(
        docs.sparkSession, Codec, read_vocabulary_file(vocabulary_file)
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, BLOCK_BYTES):
            ids = get_codec().encode(block["text"])
            decoded = {"decoded": get_codec().decode(ids)} if with_decoded else {}
            yield pa.record_batch({"doc_id": block["doc_id"], "ids": ids, **decoded})

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return select_texts(docs).mapInArrow(encode_blocks, schema)


def decode(encoded_df: DataFrame, vocabulary_file: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and the ``decoded`` text.

    As in ``tokenizers``, tokens are joined with spaces if the vocabulary has no decoder. Null and unknown ids are
    skipped, and a null array decodes to an empty string.
    """
    get_codec = broadcast_with_worker_cache(
        encoded_df.sparkSession, Codec, read_vocabulary_file(vocabulary_file)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": get_codec().decode(batch["ids"])}
            )

    ids = coalesce(
        array_compact(col("ids").cast("array<int>")), array().cast("array<int>")
    )
    ids_df = encoded_df.select(col("doc_id").cast("long"), ids.alias("ids"))
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded string")


class Codec:
    """Vectorized BPE encoder and decoder that processes one block of texts at a time."""

    def __init__(self, definition: str):
        self._vocabulary = vocabulary = Vocabulary(definition)
        self._ranks = pd.Index(
            _pair_keys(vocabulary.merges[:, 0], vocabulary.merges[:, 1])
        )
        # Lookup table of bytes that cannot start Unicode whitespace or a special token.
        self._begins_word = np.arange(256) > ord(" ")
        self._begins_word[
            [
                0xC2,
                0xE1,
                0xE2,
                0xE3,
                *(token.encode()[0] for token in vocabulary.specials),
            ]
        ] = False

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        spans, text_offsets = self._spans(texts)
        ids_by_span = self._encode_spans(spans.dictionary).take(spans.indices)
        return pa.ListArray.from_arrays(
            ids_by_span.offsets.take(text_offsets), ids_by_span.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        offsets = ids.offsets.to_numpy()
        values = ids.values.to_numpy()
        unknown_positions = np.flatnonzero((values < 0) | (values >= len(self._pieces)))
        pieces = self._pieces.take(np.delete(values, unknown_positions))
        piece_lists = pa.ListArray.from_arrays(
            offsets - np.searchsorted(unknown_positions, offsets), pieces
        )
        if not self._vocabulary.decodes_bytes:
            return pc.binary_join(piece_lists, " ")
        joined = pc.binary_join(piece_lists, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    @cached_property
    def _pieces(self) -> pa.Array:
        vocabulary = self._vocabulary
        return pa.array(
            vocabulary.token_bytes() if vocabulary.decodes_bytes else vocabulary.tokens
        )

    def _spans(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts at safe word boundaries: before a word's leading whitespace and its trailing period or comma."""
        data, offsets = get_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        whitespace_positions = np.flatnonzero(
            (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
        )
        is_boundary[whitespace_positions] = self._begins_word.take(
            data.take(whitespace_positions + 1)
        )
        punctuation_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        is_boundary[punctuation_positions] = IS_ASCII_LETTER.take(
            data.take(punctuation_positions - 1)
        )
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        spans = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        return spans.dictionary_encode(), np.searchsorted(boundaries, offsets)

    def _encode_spans(self, spans: pa.Array) -> pa.ListArray:
        """Encode each span. Most spans are a single Latin word; only the rest are pre-tokenized individually."""
        is_word = pc.match_substring_regex(spans, LATIN_WORD_PATTERN).to_numpy(False)
        words = spans.filter(is_word)
        other_spans = spans.filter(~is_word)
        word_arrays = [
            (
                pc.utf8_lower(pc.ascii_ltrim(words, " "))
                if self._vocabulary.word_end
                else words
            )
        ]
        word_counts = [1] * len(words)
        for start in range(0, len(other_spans), SPAN_BATCH_SIZE):
            words_by_span = list(
                map(
                    self._vocabulary.words,
                    other_spans[start : start + SPAN_BATCH_SIZE].to_numpy(False),
                )
            )
            word_counts.extend(map(len, words_by_span))
            word_arrays.append(
                pa.array(list(chain.from_iterable(words_by_span)), spans.type)
            )
        symbols = self._symbols(pa.concat_arrays(word_arrays))
        _PairIndex(symbols, self._ranks).merge_all(self._vocabulary.merges)
        symbols = symbols[symbols != MERGED]
        gap_positions = np.flatnonzero(symbols == GAP)
        word_offsets = gap_positions - np.arange(len(gap_positions))
        encoded = pa.ListArray.from_arrays(
            word_offsets[lengths_to_offsets(word_counts)], symbols[symbols != GAP]
        )
        return encoded.take(
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Map each byte or special token to its id, with a ``GAP`` separator around every word."""
        vocabulary = self._vocabulary
        data, offsets = get_utf8_buffers(words)
        symbols = np.array(vocabulary.inner_ids, np.int32)[data]
        symbols[offsets[1:] - 1] = np.array(vocabulary.last_ids, np.int32)[
            data[offsets[1:] - 1]
        ]
        for token, token_id in vocabulary.specials.items():
            for word_index in pc.indices_nonzero(pc.equal(words, token)).to_pylist():
                symbols[offsets[word_index] : offsets[word_index + 1]] = MERGED
                symbols[offsets[word_index]] = token_id
        return np.insert(symbols, offsets, GAP)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) << 32 | right


class _PairIndex:
    """Doubly linked list of symbols, with the positions of mergeable pairs indexed by merge rank.

    Deletion is lazy: a position invalidated by an adjacent merge stays in the index until its rank is processed.
    """

    def __init__(self, symbols: np.ndarray, ranks: pd.Index):
        self._symbols, self._ranks = symbols, ranks
        positions = np.arange(len(symbols), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active: list[int] = []
        for chunk in np.array_split(positions[:-1], len(symbols) // 2**18 + 1):
            self._enter(chunk)

    def merge_all(self, merges: np.ndarray) -> None:
        """Apply all pending merges in ascending rank order, updating the symbols in place."""
        symbols = self._symbols
        prev_index = self._before
        next_index = self._after
        while self._active:
            rank = heapq.heappop(self._active)
            left, right, merged = merges[rank].tolist()
            positions = np.concatenate(self._positions.pop(rank))
            positions = positions[
                (symbols.take(positions) == left)
                & (symbols.take(next_index.take(positions)) == right)
            ]
            if not len(positions):
                continue
            if left == right:
                positions = self._without_overlaps(np.unique(positions))
            right_positions = next_index.take(positions)
            next_positions = next_index.take(right_positions)
            symbols[positions], symbols[right_positions] = merged, MERGED
            next_index[positions], prev_index[next_positions] = (
                next_positions,
                positions,
            )
            self._enter(np.concatenate([prev_index.take(positions), positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in each run of a repeated symbol, keeping every other pair from the left."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._after[positions[:-1]] == positions[1:]
        )
        return positions[
            (indices - np.maximum.accumulate(np.where(overlaps_previous, 0, indices)))
            % 2
            == 0
        ]

    def _enter(self, positions: np.ndarray) -> None:
        ranks = self._ranks.get_indexer(
            _pair_keys(
                self._symbols.take(positions),
                self._symbols.take(self._after.take(positions)),
            )
        )
        entries = np.sort((ranks << 32 | positions)[ranks >= 0])
        ranks = entries >> 32
        positions = entries.astype(np.int32)
        starts = np.flatnonzero(ranks != np.concatenate([[-1], ranks[:-1]]))
        for rank, start, end in zip(
            ranks[starts].tolist(),
            starts.tolist(),
            [*starts[1:].tolist(), len(positions)],
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active, rank)
            self._positions[rank].append(positions[start:end])
