"""Measure how each source's term distribution diverges from that of its language and of every other source.

A *group* is a (language, source) pair. Each vocabulary term has a smoothed probability per group, stored as an integer
scaled by ``scale``. The divergence of probabilities ``p`` and ``q`` is ``floor((p - q)² / q)``, one term of
Pearson's chi-squared statistic. All arithmetic is exact.

Within a group, a probability depends only on the term's count. Terms with equal counts are therefore bucketed into
*cells*, which are far fewer than terms, and the divergence is computed and ranked once per cell. Only the top-ranked
cells are joined back to their terms.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    regexp_extract_all,
    row_number,
    translate,
)

from tidemark.functions.barrier import pushdown_barrier
from tidemark.operators.skew import JoinLookup, repartition_by_keys, top_n_per_group
from tidemark.runtime import written

# A run of ASCII letters and non-ASCII characters.
TERM_PATTERN = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

GROUP_COLUMNS = ["lang", "source"]
CELL_COLUMNS = [*GROUP_COLUMNS, "uses", "lang_uses"]

# Up to this scale, squared probabilities and their sums fit in 64 bits.
MAX_SCALE = 10**9


class DivergenceAudit:
    """Term divergence statistics over the full texts of ``docs``, which has ``text``, ``lang`` and ``source``.

    A language's vocabulary consists of the terms found in at least ``min_documents`` of its rows. Only A to Z are
    lowercased. A null text, language or source is treated as an empty string, duplicate rows count as separate
    documents, and ids are ignored. A group with no vocabulary terms still gets smoothed probabilities. Empty input
    produces empty results.
    """

    def __init__(self, docs: DataFrame, min_documents: int = 3, scale: int = MAX_SCALE):
        if min_documents < 1 or not 0 < scale <= MAX_SCALE:
            raise ValueError(
                f"min_documents must be positive, and scale from 1 to {MAX_SCALE}."
            )
        self._scale = scale
        term_counts = written(_count_terms(docs))
        lang_counts = (
            term_counts.dropna(subset="term")
            .groupBy("lang", "term")
            .agg(
                F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents")
            )
        )
        vocabulary = written(
            lang_counts.filter(col("documents") >= min_documents).drop("documents")
        )
        self._terms = written(
            JoinLookup(vocabulary, ["lang", "term"], stored=True).join(
                term_counts.drop("documents")
            )
        )
        self._cells = written(
            self._terms.groupBy(CELL_COLUMNS).agg(count("*").alias("terms"))
        )
        self._groups = JoinLookup(
            written(self._group_totals(term_counts.select(GROUP_COLUMNS), vocabulary)),
            GROUP_COLUMNS,
            stored=True,
        )

    def distinctive_terms(self, top_n: int = 200) -> DataFrame:
        """Return each group's ``top_n`` terms among those that are overrepresented relative to the language.

        The output columns are ``lang``, ``source``, ``term``, ``value`` (the divergence) and a 1-based ``rank``. Ties
        are broken by term, in UTF-8 order.
        """
        probability_exprs = (
            f"{self._share('uses', 'mass')} AS p",
            f"{self._share('lang_uses', 'lang_mass')} AS q",
        )
        overrepresented = (
            self._groups.join(self._cells)
            .selectExpr("*", *probability_exprs)
            .filter("p > q")
        )
        cells = written(
            overrepresented.selectExpr(
                *CELL_COLUMNS, "terms", f"{_divergence_sql('p', 'q')} AS value"
            )
        )

        # Each distinct value has at least one term, so only a group's ``top_n`` highest values can be in the result.
        value_counts = cells.groupBy(*GROUP_COLUMNS, "value").agg(
            F.sum("terms").alias("terms")
        )
        rank_offset = F.sum("terms").over(
            Window.partitionBy(GROUP_COLUMNS).orderBy(desc("value"))
        ) - col("terms")
        top_values = top_n_per_group(
            value_counts, GROUP_COLUMNS, [desc("value")], top_n
        ).select(*GROUP_COLUMNS, "value", rank_offset.alias("ahead"))
        top_cells = JoinLookup(
            top_values.filter(col("ahead") < top_n), [*GROUP_COLUMNS, "value"]
        ).join(cells.drop("terms"))

        candidate_terms = top_n_per_group(
            JoinLookup(top_cells, CELL_COLUMNS).join(self._terms),
            [*GROUP_COLUMNS, "value"],
            ["term"],
            top_n,
        )
        return candidate_terms.selectExpr(
            *GROUP_COLUMNS, "term", "value", "int(ahead + place) AS rank"
        ).filter(col("rank") <= top_n)

    def source_pairs(self) -> DataFrame:
        """Return each group's divergence from every ``other`` source in its language, summed over the vocabulary.

        The output columns are ``lang``, ``source``, ``other``, ``value`` and a 1-based ``rank``, ordered by descending
        divergence with ties broken in UTF-8 order. The sum is first computed over cells, assuming the two sources have
        no terms in common, and then corrected for their shared terms.
        """
        partial_sums = self._as_if_disjoint().union(self._shared_term_corrections())
        pair_totals = partial_sums.groupBy(*GROUP_COLUMNS, "other").agg(
            F.sum("value").alias("value")
        )
        rank_window = Window.partitionBy(GROUP_COLUMNS).orderBy(desc("value"), "other")
        return pair_totals.withColumn("rank", row_number().over(rank_window))

    def _share(self, count_expr: str, total_expr: str) -> str:
        return f"(1 + CAST({count_expr} + 1 AS decimal(20, 0)) * {self._scale} div greatest({total_expr}, 1))"

    def _group_totals(self, group_keys: DataFrame, vocabulary: DataFrame) -> DataFrame:
        """Compute each group's smoothed totals and the count (``unused``) and probability (``p0``) of unseen terms."""
        lang_totals = vocabulary.groupBy("lang").agg(
            count("*").alias("vocabulary"), F.sum("lang_uses").alias("lang_total")
        )
        group_counts = self._cells.groupBy(GROUP_COLUMNS).agg(
            expr("sum(uses * terms) AS total"), F.sum("terms").alias("terms")
        )
        groups = (
            JoinLookup(lang_totals, ["lang"])
            .join(
                group_keys.distinct().join(group_counts, GROUP_COLUMNS, "left"), "left"
            )
            .fillna(0)
        )
        return groups.selectExpr(
            *GROUP_COLUMNS,
            "total + vocabulary AS mass",
            "lang_total + vocabulary AS lang_mass",
            "vocabulary - terms AS unused",
            f"{self._share('0', 'total + vocabulary')} AS p0",
        )

    def _as_if_disjoint(self) -> DataFrame:
        """Sum each cell's divergence in both directions, assuming its terms do not occur in the other source."""
        groups = self._groups.table
        count_histogram = self._groups.join(
            self._cells.groupBy(*GROUP_COLUMNS, "uses").agg(
                F.sum("terms").alias("terms")
            )
        )
        cells = count_histogram.selectExpr(
            *GROUP_COLUMNS, "terms", f"{self._share('uses', 'mass')} AS p", "p0"
        )
        other_sources = JoinLookup(
            groups.selectExpr("lang", "source AS other", "p0 AS q0"),
            ["lang"],
            stored=True,
        )
        return _sum_both_directions(
            other_sources.join(
                repartition_by_keys(
                    cells.union(groups.select(*GROUP_COLUMNS, "unused", "p0", "p0")),
                    *GROUP_COLUMNS,
                    "p",
                )
            ),
            f"terms * {_divergence_sql('p', 'q0')}",
            f"terms * ({_divergence_sql('q0', 'p')} - {_divergence_sql('q0', 'p0')})",
        )

    def _shared_term_corrections(self) -> DataFrame:
        """Compute shared-term corrections with a co-partitioned self-join, summing the pairs before the shuffle."""
        probabilities = self._groups.join(self._terms).selectExpr(
            *GROUP_COLUMNS, "term", f"{self._share('uses', 'mass')} AS p", "p0"
        )
        probabilities = repartition_by_keys(probabilities, "lang", "term")
        other_probabilities = probabilities.toDF(
            "lang", "other", "term", "q", "q0"
        ).hint("merge")

        def correction_sql(p: str, q: str) -> str:
            disjoint_sql = f"{_divergence_sql(p, f'{q}0')} + {_divergence_sql(f'{p}0', q)} - {_divergence_sql(f'{p}0', f'{q}0')}"
            return f"{_divergence_sql(p, q)} - ({disjoint_sql})"

        pairs = probabilities.join(other_probabilities, ["lang", "term"]).filter(
            "source < other"
        )
        return _sum_both_directions(
            pairs, correction_sql("p", "q"), correction_sql("q", "p")
        )


def _divergence_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div {q})"


def _sum_both_directions(
    pairs: DataFrame, forward_expr: str, backward_expr: str
) -> DataFrame:
    """Sum ``forward_expr`` for each (source, other) pair and ``backward_expr`` for the reversed pair."""
    sums = (
        pairs.filter("source != other")
        .groupBy(*GROUP_COLUMNS, "other")
        .agg(
            expr(f"sum({forward_expr}) AS forward"),
            expr(f"sum({backward_expr}) AS backward"),
        )
    )
    unpivot_expr = "stack(2, source, other, forward, other, source, backward) AS (source, other, value)"
    return sums.selectExpr("lang", unpivot_expr)


def _count_terms(docs: DataFrame) -> DataFrame:
    """Compute term frequency (``uses``) and document frequency (``documents``) per group.

    A text with no terms yields a null term. Each text's terms are concatenated with its distinct terms so that a
    single aggregation computes both counts.
    """
    text, lang, source = (
        coalesce(name, lit("")).alias(name) for name in ("text", *GROUP_COLUMNS)
    )
    terms = regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(TERM_PATTERN),
        0,
    )
    return (
        docs.select(lang, source, pushdown_barrier(terms).alias("terms"))
        .selectExpr(
            *GROUP_COLUMNS,
            "size(terms) AS length",
            "posexplode_outer(terms || array_distinct(terms)) AS (at, term)",
        )
        .groupBy(*GROUP_COLUMNS, "term")
        .agg(
            expr("count_if(at < length) AS uses"),
            expr("count_if(at >= length) AS documents"),
        )
    )
