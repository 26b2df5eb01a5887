import math
import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, cycle

import pyarrow.parquet as pq
import pytest

from tests.builders import frame
from tests.compare import collect_records, collect_tuples
from tests.llm.corpus import with_conflicting_columns
from tidemark.llm import queries
from tidemark.llm.mixing import Mix, Recipe, golden_stride

RECIPE = Recipe(weights=(3, 1, 2), budget=1.5, block_words=16)


def split_words(text):
    return re.findall("[^ \t-\r]+", text or "")


def make_mix(spark, rows, recipe=RECIPE, partitions=3):
    docs = frame(spark, rows, "doc_id long, text string, source string").selectExpr(
        "*", "1 AS size", "1 AS origin"
    )
    return Mix(with_conflicting_columns(docs).repartition(partitions), recipe)


def compute_expected_targets(rows):
    """Return each source's size and target, redistributing excess budget until no target exceeds twice the size."""
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    targets, excess = dict.fromkeys(sizes, 0), Fraction(3, 2) * sizes.total()
    while excess:
        for source, weight in weights.items():
            targets[source] += excess * weight / sum(weights.values())
        excess = sum(max(targets[source] - 2 * sizes[source], 0) for source in sizes)
        targets = {source: min(targets[source], 2 * sizes[source]) for source in sizes}
        weights = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 2 * sizes[source]
        }
    return sizes, targets


def assert_matches_targets(documents_df, rows):
    (sizes, targets), rows_by_id, sampled_words = (
        compute_expected_targets(rows),
        {row[0]: row for row in rows},
        Counter(),
    )
    actual = collect_records(documents_df)
    assert Counter(row["doc_id"] for row in actual) == Counter(row[0] for row in rows)
    for row in actual:
        _, text, source = rows_by_id[row["doc_id"]]
        assert (row["size"], row["source_size"]) == (
            len(split_words(text)),
            sizes[source],
        )
        assert row["target"] == pytest.approx(float(targets[source]), rel=1e-12)
        epochs = targets[source] / max(sizes[source], 1)
        assert (
            math.floor(epochs) * row["size"]
            <= row["taken"]
            <= math.ceil(epochs) * row["size"]
            <= 2 * row["size"]
        )
        sampled_words[source] += row["taken"]
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    """Build synthetic rows with one dominant source, tiny sources that hit their cap in turn, and one with no words."""
    rng = random.Random(2)
    sources = (
        ["hot"] * 20
        + ["a"] * 9
        + ["B"] * 6
        + ["ﬁ"] * 4
        + ["\U0001f600", "", None, None]
    )
    texts = [
        " ".join(f"d{n}w{pos}" for pos in range(rng.randint(1, 40))) for n in range(400)
    ]
    rows = [(n, text, rng.choice(sources)) for n, text in enumerate(texts)]
    rows += [
        (400, None, "silent"),
        (401, " \n", "a"),
        (402, "one\xa0word\ttwo\x0bthree", "tiny"),
        (None, "no id", "a"),
    ]
    return rows + [rows[0]] * 9 + [(403, "long " * 5000, "hot")]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return make_mix(spark, rows)


def test_sources_meet_targets_without_oversampling_documents(mix, rows):
    assert_matches_targets(mix.documents(), rows)


def test_schedule_follows_golden_stride_and_interleaves_sources_proportionally(mix):
    schedule = collect_tuples(mix.schedule())
    block_counts = Counter(source for _, source, _ in schedule)
    block_sources = sorted(
        block_counts.elements(), key=lambda source: (source is None, source)
    )
    stride = golden_stride(len(block_sources))
    running_counts = Counter()
    for i, (slot, source, block) in enumerate(schedule):
        assert (slot, source, block) == (
            i,
            block_sources[i * stride % len(block_sources)],
            running_counts[source],
        )
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - (i + 1) * count / len(block_sources)) < 4
            for name, count in block_counts.items()
        )


def test_blocks_match_pieces_and_are_full_except_last_per_source(mix, rows):
    words_by_doc = {doc_id: split_words(text) for doc_id, text, _ in rows}
    words_by_block = defaultdict(list)
    for slot, offset, source, doc_id, _, start, length in collect_tuples(mix.pieces()):
        assert offset == len(words_by_block[slot, source]) and start + length <= len(
            words_by_doc[doc_id]
        )
        words_by_block[slot, source] += words_by_doc[doc_id][start : start + length]
    assert collect_tuples(mix.blocks()) == [
        (*key, " ".join(words)) for key, words in words_by_block.items()
    ]
    last_slots = {source: slot for slot, source in words_by_block}
    assert all(
        len(words) == RECIPE.block_words
        for (slot, source), words in words_by_block.items()
        if slot != last_slots[source]
    )


def test_mix_depends_on_seed_but_not_row_order_or_partitioning(
    spark, mix, rows, as_if_large
):
    assert collect_tuples(
        make_mix(spark, rows[::-1], partitions=7).pieces()
    ) == collect_tuples(mix.pieces())
    assert collect_tuples(
        make_mix(spark, rows, Recipe(**vars(RECIPE) | {"seed": 1})).pieces()
    ) != collect_tuples(mix.pieces())


def test_named_weights_are_capped_at_max_epochs_when_budget_is_unreachable(spark):
    rows = [(1, "a b c", "x"), (2, "d e", None), (3, "f", "unnamed")]
    result_df = make_mix(
        spark, rows, Recipe({"x": 0.1, None: 5}, budget=100, max_epochs=3)
    ).documents()
    assert collect_tuples(result_df, "doc_id", "target", "taken") == [
        (1, 9, 9),
        (2, 6, 6),
        (3, 0, 0),
    ]


def test_handles_null_text_and_empty_input_and_rejects_negative_weights(spark):
    assert collect_tuples(make_mix(spark, [(1, None, None)]).documents()) == [
        (1, 0, 0, 0, 0)
    ]
    assert make_mix(spark, []).documents().isEmpty()
    with pytest.raises(ValueError):
        Recipe(weights=(1, -1))


@pytest.mark.parametrize("points", [1, 2, 6, 144, 1000, 30_030, 65_536])
def test_golden_stride_produces_low_discrepancy_permutation(points):
    stride = golden_stride(points)
    permutation = [slot * stride % points for slot in range(points)]
    assert sorted(permutation) == list(range(points))
    cutoff = points // 3
    running_counts = accumulate(point < cutoff for point in permutation)
    assert all(
        abs(count - slot * cutoff / points) < 4
        for slot, count in enumerate(running_counts, 1)
    )


def test_query_matches_expected_targets(spark, data_root):
    table = pq.read_table(
        f"{data_root}/sf0.01/documents.parquet", columns=["doc_id", "text", "source"]
    )
    rows = list(zip(*table.to_pydict().values()))
    assert_matches_targets(
        queries.mix_document_sources(spark, f"{data_root}/sf0.01"), rows
    )
