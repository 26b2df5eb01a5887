"""Projections of a document table that prevent name collisions between input and operator columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

# Composite key that identifies and orders documents. Both columns are non-null.
DOC_KEY_COLUMNS = ["ordinal", "variant"]
MAX_ORDINAL = 2**63 - 1


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return each document's key columns, ``text`` (empty if null) and all input columns as the struct ``row``.

    The key orders documents by id, with nulls last. Rows with the same id but different text are distinct
    documents, while rows with the same id and text share a key.
    """
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(MAX_ORDINAL)).alias("ordinal"),
        xxhash64("doc_id", "text").alias("variant"),
        coalesce("text", lit("")).alias("text"),
        struct("*").alias("row"),
    )
