"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql.functions import lit

from tests.builders import frame

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "ordinal",
    "variant",
    "lines",
    "score",
    "digest",
    "ids",
    "host",
    "page",
    "node",
    "a.b",
]

# Tokenization edge cases: whitespace variants, contractions, special tokens, combining marks and multiple scripts.
EDGE_CASE_FRAGMENTS = [
    *[
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        " ",
        "　",
    ],
    *[
        "the",
        "The",
        "HELLO",
        "tokenization",
        "antidisestablishmentarianism",
        "a",
        "s",
        "re",
        "l",
        "ll",
        "ve",
    ],
    *[
        "'",
        "'",
        "'s",
        "'T",
        "'re",
        "'r",
        "'l",
        "don't",
        "’s",
        ".",
        ",",
        "...",
        "!!",
        "-",
        "<",
        "|>",
        "_",
        "$",
    ],
    *[
        "1",
        "42",
        "3.14",
        "²",
        "½",
        "٣",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
    ],
    *[
        "é",
        "é",
        "́",
        "Straße",
        "ẞ",
        "İ",
        "ΟΔΟΣ",
        "Привет",
        "µ",
        "ÿ",
        "ǅ",
        "K",
        "ﬁ",
        "​",
    ],
    *[
        "日本語",
        "です。",
        "한글",
        "한",
        "😀",
        "👩‍💻",
        "﻿",
        "\U000e0041",
        "͸",
        "עברית",
        "हिन्दी",
    ],
]


def documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text) tuples or plain texts, adding the conflicting columns.

    Plain texts use their zero-based index as ``doc_id``.
    """
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return with_conflicting_columns(frame(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df):
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def generate_edge_case_texts(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([1, 2, 3, 8, 40, 400])))
        for _ in range(count)
    ]


def generate_words(rng, length, vocabulary=5000):
    """Generate synthetic words with a distribution heavily skewed toward the start of the vocabulary."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(length)]


def apply_random_edits(rng, words, num_edits):
    """Return a copy of ``words`` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words
