"""64-bit hashes of the words in a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.batches import lengths_to_offsets, ranges, get_utf8_buffers

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# Word delimiters: lookup tables for ASCII bytes, and regex patterns for all other characters.
ASCII_SPACE = np.array([byte < 128 and chr(byte).isspace() for byte in range(256)])
ASCII_NON_WORD = np.array(
    [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
)
NON_ASCII_SPACE_PATTERN = r"[^\x00-\x7f\PZ]|\x{85}"
NON_ASCII_NON_WORD_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_words(
    texts: pa.Array, keep_punctuation: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each lowercased word, and each text's offset into the hashes.

    Words are split on whitespace if ``keep_punctuation`` is set, and on any non-alphanumeric character otherwise.
    """
    ascii_delimiters, non_ascii_pattern = (
        (ASCII_SPACE, NON_ASCII_SPACE_PATTERN)
        if keep_punctuation
        else (ASCII_NON_WORD, NON_ASCII_NON_WORD_PATTERN)
    )
    return hash_delimited_tokens(
        ascii_delimiters,
        pc.replace_substring_regex(pc.utf8_lower(texts), non_ascii_pattern, " "),
    )


def hash_delimited_tokens(
    delimiter_table: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each run of non-delimiter bytes, and each text's offset into the hashes.

    ``delimiter_table`` is a boolean lookup table indexed by byte. It must mark the space character as a delimiter.
    """
    data, text_offsets = get_utf8_buffers(texts)
    data = np.append(
        np.insert(data, text_offsets[:-1], ord(" ")), np.full(8, ord(" "), np.uint8)
    )
    is_delimiter = delimiter_table.take(data)
    boundaries = np.flatnonzero(is_delimiter[1:] != is_delimiter[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = mix64(
        uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_tokens = np.flatnonzero(lengths > 8)
    tail_chunk_counts = (lengths[long_tokens] - 1) // 8
    token_indexes = np.repeat(long_tokens, tail_chunk_counts)
    chunk_offsets = 8 * ranges(1, tail_chunk_counts)
    tail_chunks = (
        uint64_view[starts[token_indexes] + chunk_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[token_indexes] - chunk_offsets, 8)]
    )
    hashes[long_tokens] += np.add.reduceat(
        mix64(tail_chunks + GOLDEN_GAMMA * chunk_offsets.astype(np.uint64)),
        lengths_to_offsets(tail_chunk_counts)[:-1],
    )
    return hashes, np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
