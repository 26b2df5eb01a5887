"""Near-duplicate line removal using an exact set-similarity join.

Each line is treated as the set of its lowercased words, delimited by spaces, tabs or carriage returns. It is removed
if any earlier line in the corpus, removed or not, has at least the given Jaccard similarity with it. Lines are ordered
by document id and then by line number.

Words are ordered from rare to common, and similar lines must overlap within a short prefix of that order (Xiao et
al., 2008). Joining on a single shared word would produce far too many candidates in a large corpus, so the prefix is
extended until similar lines must share *two* words of one hash class, and that pair is the join key (Wang et al.,
2016). Candidates then go through length and positional filters, and a bitmap filter (Sandes et al., 2020) that rejects
lines which only share a passage. All filters are exact. The remaining pairs are verified against the actual words.

The line index is built in Spark SQL by default. ``arrow_index`` builds it with NumPy in about half the CPU time,
and gives the same result.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from tidemark.functions.barrier import pushdown_barrier, bind_once
from tidemark.llm.documents import DOC_KEY_COLUMNS, with_document_key
from tidemark.llm.line_index import sql_index
from tidemark.llm.line_sets import (
    BITMAP_COLUMNS,
    LINE_KEY_COLUMNS,
    SimilarityBounds,
    LineIndex,
    has_words,
    split_words,
)
from tidemark.operators.skew import JoinLookup, repartition_by_keys, top_n_per_group
from tidemark.runtime import PLAIN_PARQUET_OPTIONS, written

OTHER_LINE_KEY_COLUMNS = [f"other_{name}" for name in LINE_KEY_COLUMNS]

# Number of earliest postings per signature that are used as candidates in the first pass.
NUM_LEADING_CANDIDATES = 4

# A signature's postings are joined in tiles of about this size, which spreads hot signatures across tasks.
TILE_POSTINGS = 256

# Lines with at most this many distinct words are verified directly in the join condition.
SHORT_LINE_WORDS = 512


def dedupe_lines(
    docs: DataFrame, threshold: float = 0.8, index: LineIndex = sql_index
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, original ``n_lines`` and zero-based ``removed_lines``.

    Lines are compared in full, regardless of length. Blank lines are always kept, and a null text stays null. Null ids
    sort last, different texts with the same id are ordered by hash, and duplicate rows all get the same result.
    Empty input returns no rows.
    """
    return _clean_documents(docs, threshold, index).select(
        "doc_id", "text", "n_lines", "removed_lines"
    )


def remove_duplicate_lines(
    docs: DataFrame, threshold: float = 0.8, index: LineIndex = sql_index
) -> DataFrame:
    """Return ``docs`` with the texts from :func:`dedupe_lines`, dropping documents that had all their words removed."""
    remaining = _clean_documents(docs, threshold, index).filter(
        "size(removed_lines) = 0 OR keeps_words"
    )
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _clean_documents(docs: DataFrame, threshold: float, index: LineIndex) -> DataFrame:
    if not 0.5 < threshold <= 1:
        raise ValueError("The threshold must be above 0.5 and at most 1.")
    docs = with_document_key(docs)
    bounds = SimilarityBounds(
        *Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    unique_lines, postings = index(docs, bounds)
    duplicates = _find_duplicate_lines(
        docs, written(postings, options=PLAIN_PARQUET_OPTIONS), bounds
    )
    # A task rarely holds two lines of the same document, so partial aggregation before the shuffle would not help.
    kept_lines = (
        JoinLookup(duplicates, LINE_KEY_COLUMNS)
        .join(unique_lines, "left_anti")
        .repartition(*DOC_KEY_COLUMNS)
    )
    kept_by_document = JoinLookup(
        kept_lines.groupBy(DOC_KEY_COLUMNS).agg(collect_list("line_no").alias("kept")),
        DOC_KEY_COLUMNS,
    )

    lines = col("lines")
    removed_lines = col("removed_lines")
    line_numbers = sequence(lit(0), size(lines) - 1)
    removed_or_blank = array_except(
        line_numbers, coalesce("kept", array().cast("array<int>"))
    )
    deduped_text = array_join(
        transform(
            array_except(line_numbers, removed_lines), lambda line_no: lines[line_no]
        ),
        "\n",
    )
    return (
        kept_by_document.join(docs.select(*DOC_KEY_COLUMNS, "row"), "left")
        .select("row", "row.doc_id", "row.text", "kept")
        .withColumn("lines", pushdown_barrier(split(coalesce("text", lit("")), "\n")))
        .withColumn(
            "removed_lines",
            pushdown_barrier(
                F.filter(removed_or_blank, lambda line_no: has_words(lines[line_no]))
            ),
        )
        .select(
            "row",
            "doc_id",
            when(size(removed_lines) == 0, col("text"))
            .otherwise(deduped_text)
            .alias("text"),
            when(col("text") != "", size(lines)).otherwise(0).alias("n_lines"),
            removed_lines,
            col("kept").isNotNull().alias("keeps_words"),
        )
    )


def _find_duplicate_lines(
    docs: DataFrame, postings: DataFrame, bounds: SimilarityBounds
) -> DataFrame:
    """Return the keys of lines that are similar to an earlier line.

    One match is enough. Each line is first verified against the best candidate among its signatures' earliest postings,
    which resolves most of a large near-duplicate cluster. Only unresolved lines that may have other candidates go on
    to a full search.
    """
    leading_postings = _with_other_prefix(
        top_n_per_group(
            postings, ["signature"], LINE_KEY_COLUMNS, NUM_LEADING_CANDIDATES
        ).drop("place")
    )
    candidate_pairs = postings.join(leading_postings, _is_candidate_pair(bounds))
    best_pairs = written(
        candidate_pairs.groupBy(LINE_KEY_COLUMNS).agg(
            *(
                min_by(name, _excess_bitmap_distance(bounds)).alias(name)
                for name in OTHER_LINE_KEY_COLUMNS
            )
        )
    )
    lines = _fetch_lines(
        docs,
        best_pairs.select(LINE_KEY_COLUMNS).union(
            best_pairs.select(OTHER_LINE_KEY_COLUMNS)
        ),
    )
    verified = JoinLookup(
        written(_verify_pairs(best_pairs, lines, bounds)), LINE_KEY_COLUMNS, stored=True
    )

    frequent_signatures = (
        postings.groupBy("signature")
        .count()
        .filter(col("count") > NUM_LEADING_CANDIDATES + 1)
    )
    tile_counts = JoinLookup(
        frequent_signatures.select(
            "signature", ceil(col("count") / TILE_POSTINGS).alias("tiles")
        ),
        ["signature"],
    )
    postings_with_tiles = tile_counts.join(postings, "left")
    unresolved = (
        verified.join(postings_with_tiles, "left")
        .filter("coalesce(NOT is_match, tiles IS NOT NULL)")
        .drop("is_match")
    )
    return (
        verified.table.filter("is_match")
        .select(LINE_KEY_COLUMNS)
        .union(_search_postings(docs, written(unresolved), postings_with_tiles, bounds))
    )


def _search_postings(
    docs: DataFrame, seekers: DataFrame, postings: DataFrame, bounds: SimilarityBounds
) -> DataFrame:
    """Return the line keys in ``seekers`` (the probe side) that match any posting, using short-circuiting semi joins.

    The first join applies only the filters, so text is fetched only for signatures that have a candidate. A long line
    has too many postings to copy its text to each, so its distinct candidate pairs are listed and verified instead.
    """

    def join_by_tile(
        left: DataFrame, right: DataFrame, condition: Column, how: str = "left_semi"
    ) -> DataFrame:
        left, right = (
            repartition_by_keys(df, "signature", "tile") for df in (left, right)
        )
        return left.join(
            _with_other_prefix(right).hint("merge"),
            expr("tile = other_tile") & condition,
            how,
        )

    replicated_probes = seekers.withColumn(
        "tile", expr("explode(sequence(0, nvl(tiles, 1) - 1))")
    )
    probes = written(
        join_by_tile(
            replicated_probes, _tiles_for(seekers, postings), _is_candidate_pair(bounds)
        )
    )
    candidates = written(_tiles_for(probes, postings))
    lines = _fetch_lines(docs, candidates.select(LINE_KEY_COLUMNS))
    short_probes = probes.filter(f"size <= {SHORT_LINE_WORDS}")
    long_probes = probes.filter(f"size > {SHORT_LINE_WORDS}")
    short_candidates = candidates.filter(
        f"size <= {bounds.longest(str(SHORT_LINE_WORDS))}"
    ).join(lines, LINE_KEY_COLUMNS)
    short_matches = join_by_tile(
        short_probes.join(lines, LINE_KEY_COLUMNS),
        short_candidates,
        _is_candidate_pair(bounds) & _is_match(bounds),
    ).select(LINE_KEY_COLUMNS)
    long_pairs = (
        join_by_tile(long_probes, candidates, _is_candidate_pair(bounds), "inner")
        .select(*LINE_KEY_COLUMNS, *OTHER_LINE_KEY_COLUMNS)
        .distinct()
    )
    return short_matches.union(
        _verify_pairs(long_pairs, lines, bounds)
        .filter("is_match")
        .select(LINE_KEY_COLUMNS)
    ).distinct()


def _verify_pairs(
    pairs: DataFrame, lines: DataFrame, bounds: SimilarityBounds
) -> DataFrame:
    """Return the key of each pair's later line, with an ``is_match`` flag."""
    pairs_with_text = pairs.join(
        _with_other_prefix(lines), OTHER_LINE_KEY_COLUMNS
    ).join(lines, LINE_KEY_COLUMNS)
    return pairs_with_text.select(
        *LINE_KEY_COLUMNS, _is_match(bounds).alias("is_match")
    )


def _tiles_for(seekers: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the postings whose signature appears in ``seekers``, each hashed to one ``tile``."""
    matching_postings = JoinLookup(
        seekers.select("signature").distinct(), ["signature"]
    ).join(postings, "left_semi")
    return matching_postings.withColumn(
        "tile", pmod(F.hash(*LINE_KEY_COLUMNS), expr("nvl(tiles, 1)"))
    )


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.toDF(*(f"other_{name}" for name in rows.columns))


def _excess_bitmap_distance(bounds: SimilarityBounds) -> Column:
    """Return the bitmaps' Hamming distance, a lower bound on differing words, minus the maximum a match allows."""
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in BITMAP_COLUMNS
    )
    return expr(
        f"{hamming_distance} - size - other_size + 2 * {bounds.overlap('size', 'other_size')}"
    )


def _is_candidate_pair(bounds: SimilarityBounds) -> Column:
    """Check whether the other posting has the same signature, comes from an earlier line and passes the filters."""
    is_compatible = expr(
        "signature = other_signature AND size <= other_reach AND other_size <= reach"
    )
    return (
        is_compatible
        & (_excess_bitmap_distance(bounds) <= 0)
        & (struct(OTHER_LINE_KEY_COLUMNS) < struct(LINE_KEY_COLUMNS))
    )


def _is_match(bounds: SimilarityBounds) -> Column:
    """Check whether the Jaccard similarity of ``line`` and ``other_line`` meets the threshold."""

    def meets_threshold(word_sets: Column) -> Column:
        total_size = size(word_sets[0]).cast("long") + size(word_sets[1])
        overlap = size(array_intersect(word_sets[0], word_sets[1]))
        return (
            overlap.cast("long") * (bounds.shared + bounds.whole)
            >= total_size * bounds.shared
        )

    word_sets = (
        array_remove(array_distinct(split_words(col(name))), "")
        for name in ("line", "other_line")
    )
    return bind_once(array(*word_sets), meets_threshold)


def _fetch_lines(docs: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Return each distinct line key with its ``line`` text."""
    by_document = JoinLookup(
        line_keys.groupBy(DOC_KEY_COLUMNS).agg(collect_set("line_no").alias("numbers")),
        DOC_KEY_COLUMNS,
    )
    return written(
        by_document.join(docs.drop("row"))
        .withColumn("lines", pushdown_barrier(split("text", "\n")))
        .selectExpr(
            *DOC_KEY_COLUMNS,
            "inline(transform(numbers, number -> struct(number AS line_no, lines[number] AS line)))",
        )
        .distinct()
    )
