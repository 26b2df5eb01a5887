"""Exact token counting with a tokenizer compiled into a deterministic finite-state transducer.

The transducer reads characters, and each transition stores the number of tokens it emits, so tokens are never
materialized. Each task splits its texts into fixed-length chunks and processes them in lockstep. Each chunk yields
a map from entry states to exit states and counts, and a parallel prefix scan composes these maps
(Mytkowicz, Musuvathi and Schulte, 2014).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidemark.llm.batches import (
    lengths_to_offsets,
    broadcast_with_worker_cache,
    split_text_batches,
    get_utf8_buffers,
)
from tidemark.llm.documents import select_texts
from tidemark.llm.vocabulary import CONTRACTIONS, Vocabulary, read_vocabulary_file
from tidemark.llm.words import GOLDEN_GAMMA

BLOCK_BYTES = 4 * 2**20
CHUNK_LENGTH = 256
LOOKBACK = 16

# To bound memory use, a worker resets its caches after compiling this many transitions.
MAX_TRANSITIONS = 1_300_000
TABLE_BITS = 22

# Transitions are bit-packed: the key is (state id, code point) and the value is (next state id, token count).
LOW_BITS = 21
LOW_MASK = 2**LOW_BITS - 1

# Character and word classes. A word that starts with an apostrophe may turn out to be a contraction.
SPACE = b" "
LETTER = b"a"
DIGIT = b"0"
OTHER = b"!"
APOSTROPHE = b"'"
CONTRACTION_BYTES = {contraction.encode() for contraction in CONTRACTIONS}
CONTRACTION_STARTS = {contraction[:2] for contraction in CONTRACTION_BYTES}
START_STATE = 0


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for the full text of each row.

    The vocabulary must use an end-of-word marker. Counts match the ``tokenizers`` library without added special
    tokens. A special token that appears in the text counts as one token. Null and empty texts have a count of zero.
    Every row is counted, regardless of its id.
    """
    get_transducer = broadcast_with_worker_cache(
        docs.sparkSession, Transducer, read_vocabulary_file(vocabulary_file)
    )

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_text_batches(batches, BLOCK_BYTES):
            sizes = np.diff(get_utf8_buffers(block["text"])[1])
            counts = get_transducer().count(block["text"].to_pylist())
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "n_bytes": sizes, "n_tokens": counts}
            )

    return select_texts(docs).mapInArrow(
        count_blocks, "doc_id long, n_bytes long, n_tokens long"
    )


class Transducer:
    """A state machine that combines pre-tokenization and BPE merges, with lazily compiled transitions.

    A state is the class of the current word followed by its pending bytes, whose tokenization can still change
    with further input. BPE needs only bounded lookahead (Berglund and van der Merwe, 2023), so the number of
    states is finite.
    """

    def __init__(self, definition: str):
        self._vocabulary = vocabulary = Vocabulary(definition)
        if not vocabulary.word_end:
            raise ValueError(
                "Tokens can only be counted for a vocabulary that marks the ends of words."
            )
        left, right, self._merged_ids = vocabulary.merges.T.tolist()
        self._ranks = {pair: rank for rank, pair in enumerate(zip(left, right))}
        tokens = vocabulary.token_bytes()
        self._token_lengths = [len(token) for token in tokens]
        self._token_starts = {
            token[:end] for token in tokens for end in range(1, len(token) + 1)
        }
        self._kind = cache(self._kind)
        self._start_over()

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the number of tokens in each text."""
        if len(self._transitions) > MAX_TRANSITIONS:
            self._start_over()
        plain_texts, special_counts = zip(
            *(self._vocabulary.special_pattern.subn(" ", text) for text in texts)
        )
        # Padding with spaces terminates the last word and returns the transducer to its start state.
        normalized = map(self._vocabulary.normalized, plain_texts)
        padded = [
            text.ljust((len(text) // CHUNK_LENGTH + 1) * CHUNK_LENGTH)
            for text in normalized
        ]
        chunks = np.frombuffer("".join(padded).encode("utf-32-le"), "<i4").reshape(
            -1, CHUNK_LENGTH
        )
        totals = np.append(0, compute_cumulative_counts(*self._state_maps(chunks)))
        return (
            np.diff(
                totals[
                    lengths_to_offsets([len(text) // CHUNK_LENGTH for text in padded])
                ]
            )
            + special_counts
        )

    def _state_maps(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each chunk and entry state, return the index of the next chunk's entry state and the token count.

        Enumerating all states would be too expensive, so the first entry state is predicted from the last few
        characters before the chunk. More are added until each map covers every exit state of the previous one.
        """
        chunk_indices = np.arange(len(chunks))
        predicted = np.append(
            START_STATE,
            self._run(np.full(len(chunks) - 1, START_STATE), chunks[:-1, -LOOKBACK:])[
                0
            ],
        )
        maps = np.stack([predicted, *self._run(predicted, chunks)])[:, :, None]
        while True:
            entries, exits, counts = maps
            matches = exits[:, :, None] == np.roll(entries, -1, axis=0)[:, None, :]
            is_covered = matches.any(axis=2)
            if is_covered.all():
                return matches.argmax(axis=2), counts
            # Also try a chunk's missing entry state on the remaining chunks of a long word, so that
            # repetitive words converge quickly.
            has_missing = np.roll(~is_covered.all(axis=1), 1)
            missing_states = np.roll(exits[chunk_indices, is_covered.argmin(axis=1)], 1)
            follows_space = np.roll((chunks == ord(" ")).any(axis=1), 1)
            origin = np.maximum.accumulate(
                np.where(has_missing | follows_space, chunk_indices, 0)
            )
            rerun = np.flatnonzero(has_missing[origin])
            maps = np.dstack([maps, maps[:, :, :1]])
            maps[:, rerun, -1] = missing_states[origin[rerun]], *self._run(
                missing_states[origin[rerun]], chunks[rerun]
            )

    def _run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run all chunks in lockstep. A direct-mapped cache serves most transition lookups."""
        values = states << LOW_BITS
        counts = np.zeros(len(chunks), np.int64)
        for code_points in np.ascontiguousarray(chunks.T):
            keys = values & ~LOW_MASK | code_points
            slots = (
                keys.view(np.uint64) * GOLDEN_GAMMA >> np.uint64(64 - TABLE_BITS)
            ).view(np.int64)
            cached_keys, values = self._table.take(slots, axis=0).T
            misses = np.flatnonzero(cached_keys != keys)
            get_transition = self._transitions.get
            values[misses] = [
                get_transition(key) or self._compile(key)
                for key in keys[misses].tolist()
            ]
            self._table[slots[misses]] = np.column_stack([keys[misses], values[misses]])
            counts += values & LOW_MASK
        return values >> LOW_BITS, counts

    def _start_over(self) -> None:
        self._states, self._numbers = [SPACE], {SPACE: START_STATE}
        self._transitions: dict[int, int] = {}
        self._first_lengths: dict[bytes, int] = {}
        self._table = np.full((2**TABLE_BITS, 2), -1)

    def _compile(self, key: int) -> int:
        state, emitted = self._step(self._states[key >> LOW_BITS], chr(key & LOW_MASK))
        state_id = self._numbers.setdefault(state, len(self._states))
        if state_id == len(self._states):
            self._states.append(state)
        self._transitions[key] = value = state_id << LOW_BITS | emitted
        return value

    def _step(self, state: bytes, character: str) -> tuple[bytes, int]:
        """Consume one character and return the next state and the number of tokens emitted."""
        word_kind = state[:1]
        pending = state[1:]
        kind = self._kind(character)
        extended = pending + character.encode()
        if word_kind == APOSTROPHE:
            if extended in CONTRACTION_BYTES:
                return SPACE, self._closing_count(extended)
            if extended in CONTRACTION_STARTS:
                return APOSTROPHE + extended, 0
            if pending != b"'":
                state, emitted = self._step(LETTER + pending[1:], character)
                return state, self._closing_count(b"'") + emitted
            word_kind = OTHER
        if kind == word_kind != SPACE:
            return self._settle(kind, extended, 0)
        emitted = self._closing_count(pending) if pending else 0
        if kind == SPACE:
            return SPACE, emitted
        if kind == DIGIT:
            return SPACE, emitted + self._closing_count(character.encode())
        return self._settle(
            APOSTROPHE if character == "'" else kind, character.encode(), emitted
        )

    def _kind(self, character: str) -> bytes:
        """Classify a character by probing the vocabulary's pre-tokenizer."""
        split_words = self._vocabulary.words
        num_words = len(split_words(character * 2))
        return (
            SPACE,
            LETTER if len(split_words("!" + character)) == 2 else OTHER,
            DIGIT,
        )[num_words]

    def _settle(self, kind: bytes, pending: bytes, emitted: int) -> tuple[bytes, int]:
        """Emit the leading tokens that further input cannot change.

        The token containing the last byte starts at some split point, and the bytes before that point are merged
        independently. If every possible split point gives the same first token, that token is final.
        """
        prefixes = self._token_starts
        while pending not in prefixes:
            lengths = {
                self._first_length(pending[:i])
                for i in range(1, len(pending))
                if pending[i:] in prefixes
            }
            if len(lengths) > 1:
                break
            pending, emitted = pending[lengths.pop() :], emitted + 1
        return kind + pending, emitted

    def _first_length(self, data: bytes) -> int:
        if data not in self._first_lengths:
            first_id = self._merged(
                [self._vocabulary.inner_ids[byte] for byte in data]
            )[0]
            self._first_lengths[data] = self._token_lengths[first_id]
        return self._first_lengths[data]

    def _closing_count(self, pending: bytes) -> int:
        inner_ids = [self._vocabulary.inner_ids[byte] for byte in pending[:-1]]
        return len(self._merged([*inner_ids, self._vocabulary.last_ids[pending[-1]]]))

    def _merged(self, ids: list[int]) -> list[int]:
        no_merge_rank = len(self._merged_ids)
        while len(ids) > 1:
            ranks = list(map(self._ranks.get, pairwise(ids), repeat(no_merge_rank)))
            if (best_rank := min(ranks)) == no_merge_rank:
                break
            pos = ranks.index(best_rank)
            ids[pos : pos + 2] = [self._merged_ids[best_rank]]
        return ids


def compute_cumulative_counts(links: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative count at the end of each chunk, starting from entry state 0 of the first chunk.

    ``links[i, s]`` is the entry state of chunk ``i + 1`` given entry state ``s`` for chunk ``i``. Each step of the
    prefix scan composes every map with the one ``stride`` chunks before it (Hillis and Steele, 1986).
    """
    links = links.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(links):
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], links[:-stride], axis=1
        )
        links[stride:] = np.take_along_axis(links[stride:], links[:-stride], axis=1)
        stride *= 2
    return counts[:, 0]
