"""Pure Spark SQL implementation of the line index described in :mod:`tidemark.llm.line_sets`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    concat,
    explode,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tidemark.functions.barrier import pushdown_barrier
from tidemark.llm import line_sets
from tidemark.llm.line_sets import (
    BITMAP_COLUMNS,
    MAX_POSITION,
    LINE_KEY_COLUMNS,
    RARITY_BUCKETS,
    SimilarityBounds,
)
from tidemark.operators.skew import get_partition_count
from tidemark.runtime import PLAIN_PARQUET_OPTIONS, written

# Each word is encoded as its rarity rank followed by this many bits of its hash.
RANK_SHIFT = 56

# Each value in ``marks`` packs the low bits of a prefix word's code (class first) and this many position bits.
POSITION_BITS = 20
REACH_MASK = 2**32 - 1

# Each word is paired with the same-class words sorted directly before it. Use the smallest of these lookback windows
# that covers them all, or else scan back to the start of the prefix.
LOOK_BACKS = (1, 2, 4, 16)

# Hot signatures are detected by sampling one in LOAD_SAMPLE_INTERVAL lines. This only affects task assignment.
LOAD_BUCKETS_PER_TASK = 32
LOAD_SAMPLE_INTERVAL = 61

# Each task holds its entries in a hash table, so the partition count is scaled to about this many entries per task.
ENTRIES_PER_TASK = 2**19


def sql_index(docs: DataFrame, bounds: SimilarityBounds) -> tuple[DataFrame, DataFrame]:
    """Return the deduplicated lines and their postings, without running Python on the executors."""
    unique_lines = line_sets.dedupe_word_sets(
        _sets(line_sets.explode_nonblank_lines(docs), bounds)
    )
    prefixes = written(
        _build_prefixes(unique_lines, bounds), options=PLAIN_PARQUET_OPTIONS
    )
    return line_sets.assemble_index(
        prefixes.filter("is_own_size"), _find_shared_signatures(prefixes, bounds)
    )


def _sets(lines: DataFrame, bounds: SimilarityBounds) -> DataFrame:
    """Return each line's key columns, ``size``, digests, bitmap and ``rarest`` words."""
    words = line_sets.split_words(col("line"))
    buckets = lines.select(explode(words).alias("word")).groupBy(
        xxhash64("word").bitwiseAND(RARITY_BUCKETS - 1)
    )
    ranks, band_boundaries = line_sets.compute_rarity_ranks(buckets.count())
    rank_by_bucket = split(lit(" ".join(map(str, ranks))), " ").cast("array<bigint>")

    def prepend_rank(word_hash: Column) -> Column:
        """Prefix the hash with its bucket's rank. The result is non-nullable so Spark can sort it without boxing."""
        rank = shiftleft(
            rank_by_bucket[word_hash.bitwiseAND(lit(RARITY_BUCKETS - 1).cast("long"))],
            RANK_SHIFT,
        )
        return coalesce(
            rank.bitwiseOR(shiftrightunsigned(word_hash, 64 - RANK_SHIFT)),
            lit(0).cast("long"),
        )

    # Hashes and bands get their own columns because direct inputs to a higher-order function bypass codegen.
    hashes = array_except(
        transform(words, lambda word: xxhash64(word)), array(xxhash64(lit("")))
    )

    # Each bitmap column covers one band of ranks, so it is built from one slice of the sorted words. Sentinel values
    # are sorted in with the words to locate the slice boundaries.
    sentinels = [
        f"{(rank << RANK_SHIFT) - len(BITMAP_COLUMNS) + i}L"
        for i, rank in enumerate(band_boundaries)
    ]
    sorted_codes = sort_array(
        concat(transform("hashes", prepend_rank), array(*map(expr, sentinels)))
    )
    sentinel_positions = [
        f"int(array_position(fenced, {sentinel}))" for sentinel in sentinels
    ]
    band_slices = {
        f"band_{n}": f"slice(fenced, ends[{n}] + 1, ends[{n + 1}] - ends[{n}] - 1)"
        for n in range(len(BITMAP_COLUMNS))
    }
    toggle_bit = "(bits, word) -> bits ^ shiftleft(1L, int(word & 63))"
    max_prefix_length = (
        f"{bounds.spare('size')} + {bounds.classes(bounds.longest('size'))} + 1"
    )
    return (
        lines.select(*LINE_KEY_COLUMNS, hashes.alias("hashes"))
        .select(
            *LINE_KEY_COLUMNS,
            size("hashes").alias("size"),
            sorted_codes.alias("fenced"),
        )
        .withColumn(
            "ends", expr(f"array(0, {', '.join(sentinel_positions)}, size(fenced) + 1)")
        )
        .withColumns(
            {band: expr(slice_expr) for band, slice_expr in band_slices.items()}
        )
        .selectExpr(
            *LINE_KEY_COLUMNS,
            "size",
            "xxhash64(fenced) AS digest",
            "xxhash64(1, fenced) AS second_digest",
            *(
                f"aggregate({band}, 0L, {toggle_bit}) AS {name}"
                for band, name in zip(band_slices, BITMAP_COLUMNS)
            ),
            f"slice(concat({', '.join(band_slices)}), 1, int({max_prefix_length})) AS rarest",
        )
    )


def _build_prefixes(unique_lines: DataFrame, bounds: SimilarityBounds) -> DataFrame:
    """Encode each line's prefix as ``marks`` sorted by class, with one row per class count the line may need.

    By the pigeonhole principle, two of the first ``classes + 1`` words shared by two similar lines are in the same
    class. Up to the last of those words, each line contains only these shared words and words missing from the other.
    """
    own_classes = bounds.classes("size")
    max_classes = bounds.classes(bounds.longest("size"))
    max_unmatched = f"if(is_own_size, {bounds.spare('size')}, size - {bounds.overlap('size', 'size')})"
    packed_word = f"coalesce(shiftleft(word, {POSITION_BITS}) | if(position < {MAX_POSITION}, position, {MAX_POSITION}), 0L)"
    return (
        unique_lines.selectExpr(
            "*",
            f"posexplode(array_distinct(array({own_classes}, {max_classes}))) AS (copy, classes)",
        )
        .withColumn("is_own_size", expr("copy = 0"))
        .withColumn(
            "prefix",
            pushdown_barrier(
                expr(f"slice(rarest, 1, int({max_unmatched} + classes + 1))")
            ),
        )
        .withColumn(
            "marks",
            expr(f"sort_array(transform(prefix, (word, position) -> {packed_word}))"),
        )
        .drop("rarest", "copy", "prefix")
    )


def _entries(prefixes: DataFrame, bounds: SimilarityBounds) -> DataFrame:
    """Return ``line_id``, ``signature`` and ``limits`` for each pair of same-class words in a prefix.

    ``limits`` packs the line's size and the signature's reach (the largest line size it can match). All columns must
    be non-nullable, or Spark would filter the two sides of the self-join differently and shuffle each separately.
    """

    def is_same_class(offset: int) -> str:
        return f"((mark ^ get(marks, number - {offset})) & class_mask) <=> 0"

    lookback_cases = " ".join(
        f"WHEN NOT {is_same_class(steps + 1)} THEN least({steps}, number)"
        for steps in LOOK_BACKS
    )
    signature = f"xxhash64(mark & {-(2**POSITION_BITS)} | classes, shiftright(partner, {POSITION_BITS}))"
    n_unmatched = (
        f"greatest(mark & {MAX_POSITION}, partner & {MAX_POSITION}, classes) - classes"
    )
    limits = f"shiftleft(bigint(size), 32) | greatest({bounds.reach('size', f'({n_unmatched})')}, 0)"
    return (
        prefixes.withColumn(
            "class_mask", expr("~shiftrightunsigned(-1L, bit_count(classes - 1))")
        )
        .selectExpr("*", "posexplode(marks) AS (number, mark)")
        .filter(is_same_class(1))
        .withColumn("back", expr(f"CASE {lookback_cases} ELSE number END"))
        .withColumn("partner", expr("explode(slice(marks, number - back + 1, back))"))
        .filter("((mark ^ partner) & class_mask) = 0")
        .selectExpr(
            "nvl(line_id, 0) AS line_id",
            f"{signature} AS signature",
            f"nvl({limits}, 0) AS limits",
        )
    )


def _find_shared_signatures(prefixes: DataFrame, bounds: SimilarityBounds) -> DataFrame:
    """Return each line's signatures that may also occur in another line of compatible size.

    Nearly all signatures are unique and are dropped in a single shuffle of narrow rows. Hash buckets large enough to
    contain a hot signature are salted in that shuffle to avoid skew, and all of their entries are kept.
    """
    n_buckets = LOAD_BUCKETS_PER_TASK * get_partition_count(prefixes)
    bucket = pmod("signature", lit(n_buckets))
    sampled_entries = _entries(
        prefixes.filter(f"line_id % {LOAD_SAMPLE_INTERVAL} = 0"), bounds
    )
    bucket_counts = dict(sampled_entries.groupBy(bucket).count().collect())
    mean_count = sum(bucket_counts.values()) / n_buckets
    is_hot_bucket = bucket.isin(
        [
            bucket_id
            for bucket_id, count in bucket_counts.items()
            if count > 8 * mean_count
        ]
    )

    n_partitions = max(
        sum(bucket_counts.values()) * LOAD_SAMPLE_INTERVAL // ENTRIES_PER_TASK,
        get_partition_count(prefixes),
    )
    salted_key = col("signature").bitwiseXOR(
        when(is_hot_bucket, xxhash64("line_id")).otherwise(0)
    )
    entries = (
        _entries(prefixes, bounds)
        .repartition(n_partitions, salted_key)
        .withColumn("key", salted_key)
    )
    other_entries = entries.selectExpr(
        "key AS other_key", "line_id AS other_id", "limits AS other"
    ).hint("shuffle_hash")
    size_filter = f"shiftright(limits, 32) <= (other & {REACH_MASK}) AND shiftright(other, 32) <= (limits & {REACH_MASK})"
    join_condition = expr("key = other_key") & (
        is_hot_bucket | expr(f"line_id != other_id AND {size_filter}")
    )
    shared_entries = entries.join(other_entries, join_condition, "left_semi")
    return shared_entries.selectExpr(
        "line_id", "signature", f"limits & {REACH_MASK} AS reach"
    )
