"""Document fingerprinting with closed syncmers (Edgar, 2021), implemented in Spark SQL.

A k-mer is a sequence of ``k`` consecutive words. It is selected as an anchor if its s-mer (``s`` consecutive words)
with the smallest hash is the first or last one. Selection depends only on the k-mer itself, so a passage has the same
anchors regardless of the surrounding text, and every passage of ``2k - s - 1`` words contains at least one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    char_length,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    lead,
    least,
    left,
    lit,
    lower,
    percentile_approx,
    regexp_replace,
    shiftrightunsigned,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tidemark.functions.barrier import bind_once
from tidemark.llm.documents import MAX_ORDINAL, select_texts
from tidemark.operators.skew import repartition_by_keys, get_partition_count

SLICES_PER_TASK = 8

# Unicode ranges of scripts without spaces: Thai to Myanmar, Khmer, CJK punctuation and kana, and Han.
UNSPACED_SCRIPT_PATTERN = (
    r"[\u0E00-\u109F\u1780-\u17FF\u3001-\u30FF\u3400-\u9FFF\x{20000}-\x{323AF}]"
)


@dataclass(frozen=True)
class Syncmers:
    """Selects anchors of ``k`` lowercased words, at a density of about ``2 / (k - s + 1)`` anchors per word.

    ``separator`` is the regex used to split words. Characters from scripts without spaces are first padded with
    spaces, so by default each one is treated as a word.
    """

    k: int = 8
    s: int = 2
    separator: str = r"\s+"

    def __post_init__(self):
        if not 1 <= self.s < self.k:
            raise ValueError("s must be at least 1 and less than k.")

    def anchors(self, text: Column) -> Column:
        """Return the word ``position`` and 32-bit ``hash`` of each anchor in the full text, in order.

        A k-mer also qualifies if its first or last s-mer ties for the smallest hash. Text that is null, empty or too
        short to contain an anchor gets a single anchor covering all of its words.
        """
        spaced_text = regexp_replace(
            lower(coalesce(text, lit(""))), UNSPACED_SCRIPT_PATTERN, " $0 "
        )
        words = array_remove(split(spaced_text, self.separator), "")
        return bind_once(words, self._anchors_or_whole)

    def _anchors_or_whole(self, words: Column) -> Column:
        smer_hashes = transform(
            words,
            lambda word, i: xxhash64(
                word, *(get(words, i + n) for n in range(1, self.s))
            ),
        )
        fallback = array(_make_anchor(lit(0), words))
        closed_syncmers = bind_once(smer_hashes, self._closed)
        return bind_once(
            closed_syncmers,
            lambda anchors: when(size(anchors) > 0, anchors).otherwise(fallback),
        )

    def _closed(self, smer_hashes: Column) -> Column:
        last_offset = self.k - self.s
        n_kmers = greatest(size(smer_hashes) - (self.k - 1), lit(0))
        edge_minima = zip_with(
            F.slice(smer_hashes, 1, n_kmers),
            F.slice(smer_hashes, last_offset + 1, n_kmers),
            lambda a, b: least(a, b),
        )

        def anchor_if_closed(edge_min: Column, i: Column) -> Column:
            is_closed = reduce(
                and_,
                (edge_min <= smer_hashes[i + n] for n in range(1, last_offset)),
                lit(True),
            )
            return when(
                is_closed,
                _make_anchor(
                    i,
                    *(
                        smer_hashes[i + n]
                        for n in [*range(0, last_offset, self.s), last_offset]
                    ),
                ),
            )

        return array_compact(transform(edge_minima, anchor_if_closed))


def _make_anchor(position: Column, *content: Column) -> Column:
    return struct(
        position.alias("position"),
        shiftrightunsigned(xxhash64(*content), 32).alias("hash"),
    )


def as_text(anchors: Column) -> Column:
    """Format anchors as a space-separated string of ``position:hash`` pairs, with hashes in hexadecimal."""
    return array_join(
        transform(anchors, lambda a: concat(a.position, lit(":"), F.hex(a.hash))), " "
    )


def anchor_similarity(anchors: Column, other_anchors: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two texts' anchor hashes, ignoring position."""
    return size(array_intersect(anchors.hash, other_anchors.hash)) / size(
        array_union(anchors.hash, other_anchors.hash)
    )


def fingerprint(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Return ``doc_id`` and ``anchors`` for every row, including rows with null or duplicate ids."""
    return docs.select("doc_id", syncmers.anchors(col("text")).alias("anchors"))


def find_shared_passages(fingerprints: DataFrame, pairs: DataFrame) -> DataFrame:
    """Locate the matching passages in each document pair (``doc_id``, ``other_id``).

    All anchors in a shared passage have the same word offset between the two documents. Returns one row per pair and
    offset (``shift``), with ``n_anchors`` and their ``first_position`` and ``last_position`` in ``doc_id``. An anchor
    that repeats in the other document is matched to its first occurrence there.
    """
    pair_keys = ["doc_id", "other_id"]
    pairs = pairs.select(pair_keys).distinct()
    doc_anchors = (
        pairs.join(fingerprints, "doc_id")
        .select(*pair_keys, inline("anchors"))
        .distinct()
    )
    other_anchors = pairs.join(
        fingerprints.selectExpr("doc_id AS other_id", "anchors"), "other_id"
    )
    other_anchors = (
        other_anchors.select(*pair_keys, inline("anchors"))
        .groupBy(*pair_keys, "hash")
        .agg(F.min("position").alias("found_at"))
    )
    return (
        doc_anchors.join(other_anchors, [*pair_keys, "hash"])
        .groupBy(*pair_keys, expr("found_at - position AS shift"))
        .agg(
            count("*").alias("n_anchors"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
        )
    )


def compare_with_edits(docs: DataFrame, syncmers: Syncmers = Syncmers()) -> DataFrame:
    """Show how fingerprints change when half of a text is replaced with unrelated text.

    The last half of each text (rounded down) is replaced with up to as many characters from the start of the next
    document. Documents are ordered by descending id (nulls first, ties by text), wrapping around at the end. Each row
    has ``doc_id``, ``text`` (empty if null), ``edited_text``, ``anchors``, ``edited_anchors`` and ``next_anchors``.
    """
    sort_cols = [col("is_guest"), desc("ordinal"), col("text")]
    slice_window = Window.partitionBy("slice").orderBy(*sort_cols)
    half_length = expr("int(char_length(text) div 2)")
    edited_text = concat(
        left("text", char_length("text") - half_length), left("next_text", half_length)
    )
    return (
        repartition_by_keys(_partition_by_id_range(select_texts(docs)), "slice")
        .sortWithinPartitions("slice", *sort_cols)
        .withColumn("anchors", syncmers.anchors(col("text")))
        .withColumns(
            {
                "next_text": lead("text").over(slice_window),
                "next_anchors": lead("anchors").over(slice_window),
            }
        )
        .filter("NOT is_guest")
        .select(
            "doc_id",
            "text",
            edited_text.alias("edited_text"),
            "anchors",
            "next_anchors",
        )
        .withColumn("edited_anchors", syncmers.anchors(col("edited_text")))
    )


def _partition_by_id_range(texts: DataFrame) -> DataFrame:
    """Range-partition rows by id into balanced slices, so ``lead`` does not need a global window.

    The row with a slice's largest id is also copied into the next higher slice (wrapping around) and flagged
    ``is_guest``. There it serves as the successor of that slice's last row.
    """
    texts = texts.withColumn("ordinal", coalesce("doc_id", lit(MAX_ORDINAL)))
    target_slices = SLICES_PER_TASK * get_partition_count(texts)
    percentages = split(
        lit(" ".join(str(n / target_slices) for n in range(1, target_slices))), " "
    ).cast("array<double>")
    quantiles, max_ordinal = texts.agg(
        percentile_approx("ordinal", percentages, 10 * target_slices), F.max("ordinal")
    ).first()
    # Quantiles lose precision in floating point, so look up each slice's exact upper bound in a second pass.
    approx_slice = _find_slice_index(sorted({*(quantiles or []), max_ordinal or 0}))
    upper_bounds = sorted(
        bound
        for _, bound in texts.groupBy(approx_slice).agg(F.max("ordinal")).collect()
    ) or [0]
    is_boundary = _constant_array(upper_bounds)[col("slice")] == col("ordinal")
    return (
        texts.withColumn("slice", _find_slice_index(upper_bounds))
        .withColumn(
            "is_guest",
            explode(when(is_boundary, lit([False, True])).otherwise(lit([False]))),
        )
        .withColumn("slice", expr(f"(slice + int(is_guest)) % {len(upper_bounds)}"))
    )


def _find_slice_index(upper_bounds: list[int]) -> Column:
    """Count how many of the ascending ``upper_bounds`` are less than ``ordinal``, using binary search."""
    bounds_array = _constant_array(upper_bounds)
    steps = lit([2**bit for bit in reversed(range(len(upper_bounds).bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(bounds_array, acc + step - 1) < col("ordinal"), acc + step
        ).otherwise(acc),
    )


def _constant_array(values: list[int]) -> Column:
    return split(lit(" ".join(map(str, values))), " ").cast("array<bigint>")
