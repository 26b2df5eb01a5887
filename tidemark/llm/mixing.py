"""Weighted mixing of data sources, interleaved so that any contiguous range approximates the target weights.

Each source's documents are reshuffled for every epoch, concatenated and split into blocks with a fixed word count.
The mix is a sequence of *slots*, one per block. Slot ``k`` takes the ``k``-th point of a golden-ratio sequence, and is
assigned to the source whose cumulative weight interval contains that point. A source's ``j``-th slot holds its
``j``-th block.

The sequence runs over a lattice with one point per slot. It visits each point once, so even a very small source gets
exactly its number of blocks. It also has low discrepancy, so each source's slots are spread over the whole mix.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from tidemark.functions.barrier import pushdown_barrier
from tidemark.llm.documents import DOC_KEY_COLUMNS, with_document_key
from tidemark.operators.skew import (
    JoinLookup,
    RangePartitionedWindow,
    with_global_row_number,
)
from tidemark.runtime import written

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GOLDEN_RATIO = (1 + math.sqrt(5)) / 2

# Search radius for the best stride, centered on the lattice size divided by the golden ratio.
STRIDE_SEARCH_RANGE = 64

# Bin size, in points, for running the range join between points and sources as an equi-join.
SPAN_POINTS = 256


@dataclass(frozen=True)
class Recipe:
    """Configuration for a :class:`Mix`.

    ``weights`` maps each source to its weight, and unlisted sources get 0. A sequence of weights is instead cycled over
    the sources in code point order, nulls last. ``budget`` times the total word count is allocated by weight. Each
    source is capped at ``max_epochs`` times its own word count, and any shortfall is redistributed to the others.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1,)
    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget) < 0
            or min(self.max_epochs, self.block_words) < 1
        ):
            raise ValueError(
                "Weights and budget must not be negative, and max_epochs and block_words be positive."
            )

    def weight(self) -> Column:
        """Return a row's weight, looked up by ``source`` or by its one-based ``source_no``."""
        if not isinstance(self.weights, Mapping):
            return lit([float(weight) for weight in self.weights])[
                (col("source_no") - 1) % len(self.weights)
            ]
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        )
        return coalesce(*weight_cases, lit(0.0))


class Mix:
    """A weighted mix of ``docs`` (``doc_id``, ``text``, ``source``), independent of row order and partitioning.

    Words are delimited by ASCII whitespace. Each source contributes its target rounded to whole words, so one document
    per source may be truncated. Null or empty texts have no words and are never sampled, long texts span several blocks,
    and null counts as a separate source. Every row is a document, including duplicates and rows with a null id. If the
    sources cannot fill the budget, each contributes up to its cap. Empty input returns empty results.
    """

    def __init__(self, docs: DataFrame, recipe: Recipe = Recipe()):
        self._docs = with_document_key(docs)
        self._recipe = recipe
        word_count = regexp_count("text", lit(WORD_PATTERN)).cast("long").alias("size")
        row_no = monotonically_increasing_id().alias("row_no")
        sizes = self._docs.select(
            *DOC_KEY_COLUMNS, "row.doc_id", "row.source", word_count, row_no
        )
        # Unlike source, origin is never null, so it is a safe join key. It also sorts the null source last.
        self._sizes = written(sizes).withColumn(
            "origin", struct(isnull("source").alias("unknown"), "source")
        )
        self._sources = JoinLookup(
            written(self._with_targets()), ["origin"], stored=True
        )

    def documents(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, its source's ``source_size`` and ``target``, and words ``taken``."""
        words_taken = self._pieces.groupBy("row_no").agg(F.sum("length").alias("taken"))
        doc_stats = self._sources.join(self._sizes.drop("source")).join(
            words_taken, "row_no", "left"
        )
        return doc_stats.selectExpr(
            "doc_id", "size", "source_size", "target", "coalesce(taken, 0) AS taken"
        )

    def pieces(self) -> DataFrame:
        """Return the document slices: ``length`` words from word ``start``, placed at ``offset`` in a ``slot``."""
        return self._pieces.select(
            "slot", "offset", "source", "doc_id", "epoch", "start", "length"
        )

    def blocks(self) -> DataFrame:
        """Return the mixed dataset: each zero-based ``slot`` with its ``source`` and space-separated ``text``."""
        # Rows with the same id and text are read once, and all their pieces are sliced from that copy.
        texts = self._docs.select(*DOC_KEY_COLUMNS, "text").dropDuplicates(
            DOC_KEY_COLUMNS
        )
        by_row = self._pieces.groupBy("row_no", *DOC_KEY_COLUMNS, "source")
        pieces_per_row = by_row.agg(
            collect_list(struct("slot", "offset", "start", "length")).alias("pieces")
        )
        piece_text_expr = "array_join(slice(words, int(piece.start) + 1, int(piece.length)), ' ') AS text"
        return (
            JoinLookup(written(texts), DOC_KEY_COLUMNS, stored=True)
            .join(pieces_per_row)
            .withColumn(
                "words",
                pushdown_barrier(regexp_extract_all("text", lit(WORD_PATTERN), 0)),
            )
            .selectExpr(
                "source",
                f"inline(transform(pieces, piece -> (piece.slot, piece.offset, {piece_text_expr})))",
            )
            .groupBy("slot", "source")
            .agg(
                expr(
                    "array_join(sort_array(collect_list(struct(offset, text))).text, ' ') AS text"
                )
            )
        )

    def schedule(self) -> DataFrame:
        """Return each ``slot`` with its assigned ``source`` and the ``block`` index within that source."""
        return self._schedule.select("slot", "source", "block")

    def _with_targets(self) -> DataFrame:
        """Return each source with its ``target``, the rounded word ``quota`` and the number of ``blocks`` it fills."""
        recipe = self._recipe
        source_sizes = self._sizes.groupBy("origin", "source").agg(
            F.sum("size").alias("source_size")
        )
        allocation_columns = {
            "weight": recipe.weight(),
            "most": col("source_size") * recipe.max_epochs,
        }
        sources = with_global_row_number(
            source_sizes, ["origin"], "source_no"
        ).withColumns(allocation_columns)
        return (
            sources.withColumn("target", _allocate_targets(sources, recipe.budget))
            .withColumn("quota", expr("least(bigint(round(target)), most)"))
            .withColumn(
                "blocks",
                expr(f"(quota + {recipe.block_words - 1}) div {recipe.block_words}"),
            )
        )

    @cached_property
    def _schedule(self) -> DataFrame:
        active_sources = self._sources.table.filter("blocks > 0").select(
            "source_no", "source", "blocks"
        )
        num_slots = active_sources.agg(F.sum("blocks")).first()[0] or 0
        source_window = RangePartitionedWindow(
            active_sources.withColumn("all", lit(0)), ["all"], ["source_no"]
        )
        source_window.add_running("end", "sum", "blocks")
        spans_expr = f"explode(sequence((end - blocks) div {SPAN_POINTS}, (end - 1) div {SPAN_POINTS})) AS span"
        intervals = JoinLookup(
            source_window.rows.selectExpr(
                "source_no", "source", "blocks", "end", spans_expr
            ),
            ["span"],
        )

        point_expr = f"bigint(CAST(id AS decimal(19, 0)) * {golden_stride(num_slots)}BD % {max(num_slots, 1)})"
        points = active_sources.sparkSession.range(num_slots).selectExpr(
            "id AS slot", f"{point_expr} AS point"
        )
        assigned_slots = intervals.join(
            points.withColumn("span", expr(f"point div {SPAN_POINTS}"))
        )
        assigned_slots = assigned_slots.filter(
            "end - blocks <= point AND point < end"
        ).select("slot", "source_no", "source")
        slot_window = RangePartitionedWindow(assigned_slots, ["source_no"], ["slot"])
        slot_window.add_running("rank", "sum", "1")
        return slot_window.rows.selectExpr(
            "slot", "source_no", "source", "rank - 1 AS block"
        )

    @cached_property
    def _pieces(self) -> DataFrame:
        block_words = self._recipe.block_words
        epochs_expr = "explode(sequence(0, int((quota - 1) div source_size))) AS epoch"
        candidates = self._sources.join(
            self._sizes.drop("source").filter("size > 0")
        ).filter("quota > 0")
        candidates = candidates.selectExpr(
            "source_no",
            "quota",
            "row_no",
            *DOC_KEY_COLUMNS,
            "doc_id",
            "size",
            epochs_expr,
        )
        with_shuffle_key = candidates.withColumn(
            "draw", xxhash64(lit(self._recipe.seed), "epoch", *DOC_KEY_COLUMNS)
        )
        shuffled = RangePartitionedWindow(
            with_shuffle_key,
            ["source_no"],
            ["epoch", "draw", *DOC_KEY_COLUMNS, "row_no"],
        )
        shuffled.add_running("through", "sum", "size")
        return written(
            shuffled.rows.selectExpr(
                "*", "through - size AS first", "least(through, quota) AS end"
            )
            .filter("first < end")
            .withColumn(
                "block",
                expr(
                    f"explode(sequence(first div {block_words}, (end - 1) div {block_words}))"
                ),
            )
            .withColumn("begin", expr(f"greatest(first, block * {block_words})"))
            .join(self._schedule, ["source_no", "block"])
            .selectExpr(
                "slot",
                f"begin - block * {block_words} AS offset",
                "source",
                "doc_id",
                "epoch",
                "begin - first AS start",
                f"least(end, (block + 1) * {block_words}) - begin AS length",
                "row_no",
                *DOC_KEY_COLUMNS,
            )
        )


def golden_stride(num_points: int) -> int:
    """Return a stride near ``num_points / GOLDEN_RATIO`` that is coprime to ``num_points``, so it visits every point.

    The sum of the quotients in Euclid's algorithm bounds a stride's discrepancy, so the smallest sum is chosen.
    """

    def sum_quotients(stride: int) -> int:
        total, dividend = 0, num_points
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal_stride = round(num_points / GOLDEN_RATIO)
    candidates = range(
        max(ideal_stride - STRIDE_SEARCH_RANGE, 1),
        ideal_stride + STRIDE_SEARCH_RANGE + 1,
    )
    coprime_strides = (
        stride for stride in candidates if math.gcd(stride, num_points) == 1
    )
    return min(
        coprime_strides,
        key=lambda stride: (sum_quotients(stride), abs(stride - ideal_stride)),
    )


def _allocate_targets(sources: DataFrame, budget: float) -> Column:
    """Allocate the budget by ``weight``, capping each source at ``most`` and redistributing the excess.

    Each iteration caps all sources that the previous one pushed over their limit, so the other shares only increase.
    """
    is_capped, prev_num_capped = lit(False), -1
    while True:
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("most"))),
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        share = (
            float(budget * (total_words or 0) - (capped_words or 0))
            * col("weight")
            / float(uncapped_weight or 1)
        )
        if num_capped == prev_num_capped:
            return when(is_capped, col("most")).otherwise(share)
        is_capped = is_capped | (share > col("most"))
        prev_num_capped = num_capped
