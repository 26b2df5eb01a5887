"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All stages except the last preserve the input columns, regardless of their
names. Every stage processes full texts of any length and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import lines, queries, toxicity
from tidemark.llm.jaccard import JaccardJoin
from tidemark.own_files import JobScope
from tidemark.runtime import kept, written

# The upstream joins leave the executor heaps fully expanded, so packing has less memory here than when run standalone.
PACKING_BLOCK_BYTES = 2 * 2**20


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop the documents it classifies as toxic.

    Null text is scored as an empty string, duplicate rows are kept or dropped together, and a score of exactly 0.5
    counts as toxic.
    """
    return toxicity.filter_toxic_docs(
        docs, queries.train_toxicity_model(spark, docs, sf_dir)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line, and drop documents left empty as a result.

    Among identical lines, the first occurrence in the document with the smallest id is kept; null ids sort last.
    Null, empty and blank texts are unchanged, and duplicate rows each get the result that a single row would.
    """
    return lines.remove_duplicate_lines(docs).withColumn(
        "n_chars", queries.char_count("text")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near-duplicates.

    The document with the smallest id is kept; null ids sort last. Null, empty and blank texts form one cluster, and
    duplicate rows are kept or dropped together.
    """
    return JaccardJoin(docs).first_of_each_class()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack the resulting pieces into sequences.

    Null or empty text becomes a single separator token, long text is split into pieces, and duplicate rows are each
    packed separately.
    """
    return queries.build_packed_pieces(docs, block_bytes=PACKING_BLOCK_BYTES)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage reads the previous stage's Parquet output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    with JobScope():
        for _, stage in STAGES:
            with JobScope():
                docs = kept(written(stage(spark, docs, sf_dir)))
        return kept(docs)
