"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library.

Two variants are supported: those that preserve whitespace in their tokens, and those that lowercase the text, drop
whitespace and use an end-of-word suffix.
"""

from __future__ import annotations

import json
import os
import re
from pathlib import Path

import numpy as np
import regex
from tokenizers import Tokenizer

# Pre-tokenization patterns for the two variants.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
SPACE_PREFIXED_WORD_PATTERN = "|".join(
    [*CONTRACTIONS, r" ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"]
)
BARE_WORD_PATTERN = "|".join([*CONTRACTIONS, r"[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"])

# Latin, Cyrillic, punctuation, currency signs, kana, Han and Hangul are already NFC-normalized, and their categories
# and lowercase mappings are stable across Unicode versions. Text with any other character falls back to ``tokenizers``.
UNCOMMON_CHAR_PATTERN = re.compile(
    r"[^\x00-įı-˿Ѐ-҂‐-⁞₠-₿" r"、-〠ぁ-ゖァ-ヿ一-鿌가-힣]"
)


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def read_vocabulary_file(path: str) -> str:
    """Read a vocabulary file, which only needs to exist on the driver. Raise ``ValueError`` if it is unsupported."""
    text = Path(path).read_text(encoding="utf-8")
    config = json.loads(text)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model.get("end_of_word_suffix"):
        normalizer_types = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        patterns = [
            step.get("pattern") for step in pre_tokenizer.get("pretokenizers", [])
        ]
        is_supported = normalizer_types == [
            "NFC",
            "Replace",
            "Lowercase",
        ] and patterns == [{"Regex": BARE_WORD_PATTERN}, None]
    else:
        is_supported = (
            not config["normalizer"]
            and pre_tokenizer.get("use_regex")
            and not pre_tokenizer["add_prefix_space"]
        )
    is_supported = is_supported and not any(
        re.search(r"[\s.,]", token["content"]) for token in config["added_tokens"]
    )
    if (
        model["type"] != "BPE"
        or not is_supported
        or model.get("ignore_merges")
        or model.get("dropout")
    ):
        raise ValueError(
            f"{path} is not a byte-level BPE vocabulary of a supported kind."
        )
    return text


def bytes_to_unicode() -> list[str]:
    """Map each byte to its token character: itself if visible, otherwise the next unused code point from U+0100."""
    unused_code_points = iter(range(256, 512))
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != ord(" ")
            else next(unused_code_points)
        )
        for byte in range(256)
    ]


class Vocabulary:
    """The tokens, merges and pre-tokenization rules of a BPE tokenizer."""

    def __init__(self, config_json: str):
        config = json.loads(config_json)
        model = config["model"]
        self.specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, self.specials)) or '(?!)'})"
        )
        token_ids = model["vocab"] | self.specials
        self.tokens = sorted(token_ids, key=token_ids.get)
        self.word_end = model["end_of_word_suffix"] or ""
        self.decodes_bytes = config["decoder"] is not None
        self.inner_ids = [token_ids[character] for character in bytes_to_unicode()]
        self.last_ids = [
            token_ids[character + self.word_end] for character in bytes_to_unicode()
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        # One (left id, right id, merged id) row per merge, ordered by rank.
        self.merges = np.array(
            [
                (token_ids[left], token_ids[right], token_ids[left + right])
                for left, right in pairs
            ]
        ).reshape(-1, 3)

        self._find_words = regex.compile(
            BARE_WORD_PATTERN if self.word_end else SPACE_PREFIXED_WORD_PATTERN
        ).findall
        fallback_config = config | {
            "added_tokens": [],
            "model": model | {"vocab": {}, "merges": []},
        }
        self._library = Tokenizer.from_str(json.dumps(fallback_config))

    def token_bytes(self) -> list[bytes]:
        """Return the raw bytes for each token id, without the end-of-word suffix."""
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(bytes_to_unicode())
        }
        return [
            token.removesuffix(self.word_end).translate(char_to_byte).encode("latin-1")
            for token in self.tokens
        ]

    def normalized(self, text: str) -> str:
        """Normalize text that has no special tokens. Whitespace the tokenizer drops may be left unnormalized."""
        if not self.word_end:
            return text
        use_fast_path = text.isascii() or not UNCOMMON_CHAR_PATTERN.search(text)
        return (
            text.lower()
            if use_fast_path
            else self._library.normalizer.normalize_str(text)
        )

    def words(self, text: str) -> list[str]:
        """Pre-tokenize text into words, whose boundaries merges never cross. Each special token is a separate word."""
        if self.special_pattern.search(text):
            parts = self.special_pattern.split(text)
            return [
                word
                for part in parts
                for word in ([part] if part in self.specials else self.words(part))
            ]
        if text.isascii() or not UNCOMMON_CHAR_PATTERN.search(text):
            return self._find_words(text.lower() if self.word_end else text)
        text = self.normalized(text)
        return [
            text[start:end]
            for _, (start, end) in self._library.pre_tokenizer.pre_tokenize_str(text)
        ]
