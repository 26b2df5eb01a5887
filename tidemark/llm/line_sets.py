"""Word-set representation of lines, and the bounds implied by a similarity threshold.

A line index consists of two tables. One holds the ``LINE_KEY_COLUMNS`` of the first line with each distinct word set.
The other holds those lines' *postings*: a ``signature`` (a pair of prefix words) with the line's ``DETAIL_COLUMNS``.
Any two similar lines share a signature whose postings pass all filters.

- ``size`` is the number of distinct words in the line.
- ``reach`` is the maximum size of a similar line, assuming this is their first shared pair. It combines the length
  filter and the positional filter: before the pair's second word, the lines share at most one word per hash class.
- ``BITMAP_COLUMNS`` hold a bitmap with one bit toggled per word hash, so shared words cancel out under XOR.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    contains,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    replace,
    split,
    when,
)

from tidemark.llm.documents import DOC_KEY_COLUMNS
from tidemark.runtime import PLAIN_PARQUET_OPTIONS, written

LINE_KEY_COLUMNS = [*DOC_KEY_COLUMNS, "line_no"]
BITMAP_COLUMNS = [f"bits_{part}" for part in range(6)]
DETAIL_COLUMNS = [*LINE_KEY_COLUMNS, "size", "reach", *BITMAP_COLUMNS]

# Words are counted per hash bucket, so the rarity table has a fixed size. Any fixed order keeps the join exact.
# Ranks are quantized log counts, coarse enough for their lookup table to fit in the CPU cache.
RARITY_BUCKETS = 2**16
NUM_RANKS = 128
MAX_CLASS_BITS = 18

# Prefix positions are clamped to this value, which only weakens the positional filter.
MAX_POSITION = 2**12 - 1


@dataclass(frozen=True)
class SimilarityBounds:
    """Set-size bounds for a Jaccard threshold of ``shared / whole``, as SQL expressions in integer arithmetic."""

    shared: int
    whole: int

    def overlap(self, size: str, other_size: str) -> str:
        """Return the minimum number of words shared by similar lines of these sizes."""
        denominator = self.shared + self.whole
        return f"(({self.shared}L * ({size} + {other_size}) + {denominator - 1}) div {denominator})"

    def spare(self, size: str) -> str:
        """Return the maximum number of a line's words that can be missing from a similar line."""
        return f"({self.whole - self.shared}L * {size} div {self.whole})"

    def longest(self, size: str) -> str:
        """Return the maximum size of a similar line."""
        return f"({self.whole}L * {size} div {self.shared})"

    def reach(self, size: str, num_unmatched: str) -> str:
        """Return the maximum size of a similar line that is missing ``num_unmatched`` of this line's words."""
        return f"({self.shared + self.whole}L * ({size} - {num_unmatched}) div {self.shared} - {size})"

    def classes(self, size: str) -> str:
        """Return the hash class count for a pair whose longer line has this size: a power of four near :meth:`spare`."""
        return f"shiftleft(1, least((length(bin({self.spare(size)} * 3 div 2)) - 1) & -2, {MAX_CLASS_BITS}))"


LineIndex = Callable[[DataFrame, SimilarityBounds], tuple[DataFrame, DataFrame]]


def has_words(line: Column) -> Column:
    """Check whether a line contains a word. Most lines start with one, which short-circuits the regex."""
    return (line >= "!") | line.rlike("[^ \t\r]")


def split_words(line: Column) -> Column:
    """Split into lowercase words, with empty strings between adjacent delimiters. Much faster than a regex split."""
    normalized = replace(replace(line, lit("\t"), lit(" ")), lit("\r"), lit(" "))
    # Spark searches binary values faster than strings.
    has_tab, has_carriage_return = (
        contains(line.cast("binary"), lit(delimiter)) for delimiter in (b"\t", b"\r")
    )
    return split(
        lower(when(has_tab | has_carriage_return, normalized).otherwise(line)), " "
    )


def explode_nonblank_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with its line key."""
    lines = docs.select(
        *DOC_KEY_COLUMNS, posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(has_words(col("line")))


def compute_rarity_ranks(counts: DataFrame) -> tuple[list[int], list[int]]:
    """Rank the hash buckets, rarest first, from corpus-wide (bucket, word count) rows.

    Also return the rank boundaries that split the words into evenly loaded bands, one per bitmap column.
    """
    bucket_counts = dict(counts.collect())
    log_counts = [
        math.log1p(bucket_counts.get(bucket, 0)) for bucket in range(RARITY_BUCKETS)
    ]
    min_log_count = min(log_counts)
    step = (max(log_counts) - min(log_counts) or 1) / (NUM_RANKS - 1)
    ranks = [round((log_count - min_log_count) / step) for log_count in log_counts]
    words_per_rank = [0] * NUM_RANKS
    count_cap = sum(bucket_counts.values()) / (64 * len(BITMAP_COLUMNS))
    for bucket, count in bucket_counts.items():
        words_per_rank[ranks[bucket]] += min(count, count_cap)
    cumulative_words = list(accumulate(words_per_rank))
    return ranks, [
        bisect_left(cumulative_words, cumulative_words[-1] * band / len(BITMAP_COLUMNS))
        for band in range(1, len(BITMAP_COLUMNS))
    ]


def dedupe_word_sets(word_sets: DataFrame) -> DataFrame:
    """Keep the first line per (``digest``, ``second_digest``) and add a ``line_id`` that is stable once materialized.

    Duplicate sets are dropped map-side before the shuffle, so even a very common line sends only one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy("digest", "second_digest").orderBy(*LINE_KEY_COLUMNS)
    )
    unique_lines = (
        word_sets.withColumn("turn", row_number)
        .filter("turn = 1")
        .drop("turn", "digest", "second_digest")
    )
    return unique_lines.withColumn("line_id", monotonically_increasing_id())


def assemble_index(
    unique_lines: DataFrame, shared_entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build the index from deduplicated lines and their candidate (``line_id``, ``signature``, ``reach``) entries."""
    postings = written(shared_entries, options=PLAIN_PARQUET_OPTIONS).join(
        unique_lines, "line_id"
    )
    return unique_lines.select(LINE_KEY_COLUMNS), postings.select(
        "signature", *DETAIL_COLUMNS
    )
