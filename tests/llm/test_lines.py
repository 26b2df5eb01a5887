import importlib
import random
import re
from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    generate_words,
)
from tidemark.llm import line_index, queries
from tidemark.llm import lines as line_dedup
from tidemark.llm.documents import with_document_key
from tidemark.llm.line_index import sql_index
from tidemark.llm.line_index_arrow import arrow_index
from tidemark.llm.line_sets import SimilarityBounds, explode_nonblank_lines
from tidemark.llm.lines import dedupe_lines, remove_duplicate_lines
from tidemark.runtime import written

parametrize_index = pytest.mark.parametrize("index", [sql_index, arrow_index])


def brute_force_dedupe(texts, threshold):
    """Return each document's remaining text and removed line numbers by comparing each line with all earlier ones."""
    min_similarity = Fraction(str(threshold))
    seen_sets = []
    expected = {}
    for doc_id, text in enumerate(texts):
        lines, removed = text.split("\n"), []
        for line_number, line in enumerate(lines):
            if words := set(re.findall("[^ \t\r]+", line.lower())):
                if any(
                    len(words & other) >= min_similarity * len(words | other)
                    for other in seen_sets
                    if words & other
                ):
                    removed.append(line_number)
                seen_sets.append(words)
        expected[doc_id] = (
            "\n".join(
                line
                for line_number, line in enumerate(lines)
                if line_number not in removed
            ),
            removed,
        )
    return expected


def generate_similar_lines(seed):
    """Generate documents containing chains of line variants near the similarity threshold.

    Line lengths cover a wide range, including the boundaries at which the number of classes changes.
    """
    rng, lines = random.Random(seed), ["", " \t", "\r", *["Accept all cookies"] * 150]
    for size in [*range(1, 27), *range(60, 104, 4), 250, 310, 330, 420]:
        words = list(dict.fromkeys(generate_words(rng, 8 * size)))[:size]
        for _ in range(6):
            lines.append(
                rng.choice([" ", "  ", "\t"]).join(rng.sample(words, len(words)))
            )
            lines.append(" ".join(words[: -(-len(words) * 4 // 5)]).upper())
            words = apply_random_edits(rng, words, rng.randint(0, size // 3 + 1))
    base_words = generate_words(rng, 30)
    lines += [
        " ".join(apply_random_edits(rng, base_words, rng.randint(1, 8)))
        for _ in range(250)
    ]
    rng.shuffle(lines)
    return ["\n".join(lines[i : i + 7]) for i in range(0, len(lines), 7)]


@parametrize_index
@pytest.mark.parametrize(
    "threshold, is_large", [(0.8, False), (0.8, True), (0.6, False), (1, False)]
)
def test_removed_lines_match_brute_force(
    spark, request, monkeypatch, index, threshold, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr("tidemark.llm.line_index_arrow.WORDS_PER_BUCKET", 1000)
        monkeypatch.setattr("tidemark.llm.lines.TILE_POSTINGS", 8)
        monkeypatch.setattr("tidemark.llm.lines.SHORT_LINE_WORDS", 24)
        monkeypatch.setattr("tidemark.llm.line_index.LOOK_BACKS", (1,))
        monkeypatch.setattr("tidemark.llm.line_index.LOAD_BUCKETS_PER_TASK", 2000)
    texts = generate_similar_lines(threshold + is_large)
    actual = dedupe_lines(documents(spark, texts), threshold, index).collect()
    assert {
        row.doc_id: (row.text, row.removed_lines) for row in actual
    } == brute_force_dedupe(texts, threshold)


@parametrize_index
def test_handles_null_blank_duplicate_and_very_large_rows(spark, index):
    long_line_words = [f"v{i}" for i in range(30_000)]
    many_lines_text = "\n".join(f"line{i % 15_000}" for i in range(30_000))
    rows = [
        (None, "a b c d\nlast"),
        (1, None),
        (2, ""),
        (3, "a b c d e"),
        (3, "a b c d e"),
        (4, "E D C B A\n \n"),
    ]
    rows += [
        (5, " ".join(long_line_words)),
        (
            6,
            " ".join(long_line_words[6000:])
            + "\n"
            + " ".join(long_line_words[:23_999]),
        ),
        (7, many_lines_text),
    ]
    deduped_df = remove_duplicate_lines(documents(spark, rows), index=index)
    assert deduped_df.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    expected = [
        (None, "last"),
        *rows[1:5],
        rows[6],
        (6, " ".join(long_line_words[:23_999])),
        (7, many_lines_text[: len(many_lines_text) // 2]),
    ]
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    )


@parametrize_index
def test_handles_empty_input_and_rejects_invalid_threshold(spark, index):
    assert dedupe_lines(documents(spark, []), index=index).isEmpty()
    with pytest.raises(ValueError):
        dedupe_lines(documents(spark, []), 0.5)


def test_skewed_signature_is_split_into_small_tiles_without_losing_matches(
    spark, monkeypatch
):
    rng = random.Random(4)
    original_tiles_for = line_dedup._tiles_for
    posting_counts = []
    texts = [
        " ".join(f"w{word}" for word in rng.sample(range(26), 20)) for _ in range(1200)
    ]

    def spy_tiles_for(*args):
        postings = original_tiles_for(*args)
        by_signature = (
            postings.groupBy("signature", "tile").count().groupBy("signature")
        )
        posting_counts.extend(
            by_signature.agg(F.sum("count"), F.max("count")).drop("signature").collect()
        )
        return postings

    monkeypatch.setattr(line_dedup, "TILE_POSTINGS", 32)
    monkeypatch.setattr(line_dedup, "_tiles_for", spy_tiles_for)
    actual = dedupe_lines(documents(spark, texts)).collect()
    assert {
        row.doc_id: (row.text, row.removed_lines) for row in actual
    } == brute_force_dedupe(texts, 0.8)
    assert (
        max(posting_counts)[0] > 500
        and max(tile_size for _, tile_size in posting_counts) < 2 * 32
    )


def test_index_is_written_without_dictionary_encoding(spark):
    texts = [
        " ".join(f"w{word}" for word in range(30) if word != omitted)
        for omitted in range(30)
    ]
    _, postings = sql_index(
        with_document_key(documents(spark, texts)), SimilarityBounds(4, 5)
    )
    file_metadata = [pq.read_metadata(path).to_dict() for path in postings.inputFiles()]
    chunks = [
        chunk
        for metadata in file_metadata
        for row_group in metadata["row_groups"]
        for chunk in row_group["columns"]
    ]
    assert {"signature", "marks.list.element"} <= {
        chunk["path_in_schema"] for chunk in chunks
    }
    assert not any(chunk["has_dictionary_page"] for chunk in chunks)


def test_index_plan_avoids_slice_in_interpreted_higher_order_functions(spark):
    lines_df = explode_nonblank_lines(
        with_document_key(documents(spark, ["a b c d e"]))
    )
    bounds = SimilarityBounds(4, 5)
    prefixes_df = line_index._build_prefixes(
        line_index._sets(written(lines_df), bounds), bounds
    )
    plan = prefixes_df._jdf.queryExecution().optimizedPlan().toString()
    assert "slice(" in plan and not re.search(r"(aggregate|transform)\(slice\(", plan)


def test_query_uses_no_python_udfs(spark, tmp_path, monkeypatch):
    texts = ["a b c d e\nfirst", "a b c d\nsecond"]
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    # Spark SQL wraps every Python UDF with _wrap_function, so setting it to None makes any UDF fail.
    monkeypatch.setattr(
        importlib.import_module("pyspark.sql.udf"), "_wrap_function", None
    )
    actual = queries.dedupe_document_lines(spark, str(tmp_path)).collect()
    assert {
        row.doc_id: (row.text, row.removed_lines) for row in actual
    } == brute_force_dedupe(texts, 0.8)


def test_query_breaks_doc_id_ties_independently_of_row_order(spark, tmp_path):
    rows = [(1, "same line\nfirst"), (1, "same line\nsecond")]
    results = []
    for name, ordered_rows in (("forwards", rows), ("backwards", rows[::-1])):
        documents(spark, ordered_rows).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        results.append(
            sorted(
                row.text
                for row in queries.dedupe_document_lines(
                    spark, f"{tmp_path}/{name}"
                ).collect()
            )
        )
    assert (
        results[0]
        == results[1]
        in (["first", "same line\nsecond"], ["same line\nfirst", "second"])
    )
