"""Predefined queries that apply each operator to a full table in ``data_dir``."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    col,
    crc32,
    expr,
    lit,
    lower,
    sha2,
    size,
    stack,
)

from tidemark.llm import (
    bpe,
    extraction,
    fingerprints,
    lines,
    packing,
    search,
    token_counts,
    toxicity,
    urls,
    vector_codes,
)
from tidemark.llm.divergence import DivergenceAudit
from tidemark.llm.jaccard import JaccardJoin
from tidemark.llm.mixing import Mix, Recipe
from tidemark.llm.vocabulary import resolve_vocabulary_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 1
QUANTIZATION_SCALE = 4096
MIX_RECIPE = Recipe(weights=(3, 1, 2), budget=1.5, max_epochs=2)

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Brute-force DuckDB reference implementation of nearest_embeddings.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors AS q JOIN vectors AS c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

# DuckDB reference implementation of audit_source_divergence, computed term by term.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), counts AS (
    SELECT lang, source, term, count(*) AS uses, count(DISTINCT doc) AS docs
    FROM (SELECT *, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs)
    GROUP BY ALL
), kept AS (
    SELECT lang, term, 1 + 1000000000 * (sum(uses) + 1) // sum(sum(uses) + 1) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term HAVING sum(docs) >= 3
), occurring AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, uses, q,
           1 + 1000000000::HUGEINT * (coalesce(uses, 0) + 1)
               // sum(coalesce(uses, 0) + 1) OVER (PARTITION BY lang, source) AS p
    FROM occurring JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
), items AS (
    SELECT g.lang, g.source, 'pair' AS part, h.source AS item,
           coalesce(sum((a.p - b.p) * (a.p - b.p) // b.p), 0) AS value
    FROM occurring g JOIN occurring h ON g.lang = h.lang AND g.source != h.source
    LEFT JOIN (shares a JOIN shares b USING (lang, term)) ON (a.lang, a.source, b.source) = (g.lang, g.source, h.source)
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE uses > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def char_count(text_col: str) -> Column:
    """Return the number of code points in a text column, aliased as ``n_chars``."""
    return char_length(text_col).cast("long").alias("n_chars")


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 20% holdout split reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled rows of ``docs``, excluding the holdout split."""
    return toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def build_packed_pieces(docs: DataFrame, **options: int) -> DataFrame:
    """Pack ``docs`` into 2,048-token sequences and return each piece with its token ids and their checksum."""
    pieces = packing.pack(
        docs,
        resolve_vocabulary_path(BYTE_VOCABULARY),
        SEPARATOR_ID,
        SEQUENCE_TOKENS,
        **options,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extraction.extract_main_text(read_table(spark, data_dir, "pages")).select(
        "*", char_count("text")
    )


def dedupe_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that are near-duplicates of an earlier line in the corpus."""
    return lines.dedupe_lines(read_table(spark, data_dir, "documents"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by ``URL_RULES``, either directly or through an alias."""
    rules = spark.range(1, numPartitions=1).select(
        stack(
            lit(len(URL_RULES)), *(lit(value) for rule in URL_RULES for value in rule)
        )
    )
    return urls.apply_url_rules(
        read_table(spark, data_dir, "pages"), rules.toDF("host", "path", "verdict")
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(docs, train_toxicity_model(spark, docs, data_dir))
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packed_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint each document and compute its similarity to a half-edited copy and to the next document."""
    anchors = col("anchors")
    edited_anchors = col("edited_anchors")
    next_anchors = col("next_anchors")
    return fingerprints.compare_with_edits(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        char_count("text"),
        sha2("edited_text", 256).alias("edited_sha256"),
        fingerprints.as_text(anchors).alias("fingerprint"),
        fingerprints.as_text(edited_anchors).alias("edited_fingerprint"),
        fingerprints.anchor_similarity(anchors, edited_anchors).alias("near_edited"),
        fingerprints.anchor_similarity(anchors, next_anchors).alias("near_next"),
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document and flag those that exceed the sequence length."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(WORD_VOCABULARY),
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize the embeddings and find the top 5 neighbors by inner product for every 50th vector."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", search.quantize_embedding(col("embedding")).alias("vector")
    )
    return search.top_k(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents it is linked to."""
    return (
        JaccardJoin(read_table(spark, data_dir, "documents"))
        .classes()
        .select("doc_id", "class_id", "n_links")
    )


def encode_and_decode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(WORD_VOCABULARY),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from every other source and its top 200 overrepresented terms, per language."""
    audit = DivergenceAudit(read_table(spark, data_dir, "documents"))
    pairs = audit.source_pairs().selectExpr(
        "lang", "source", "'pair' AS part", "other AS item", "value", "rank"
    )
    return pairs.union(
        audit.distinctive_terms(200).selectExpr(
            "lang", "source", "'term'", "term", "value", "rank"
        )
    )


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid vector as eight codebook indices, with its quantization error and a digest of the codebooks."""
    vector = search.quantize_embedding(col("embedding"), QUANTIZATION_SCALE).alias(
        "vector"
    )
    encoded, codebooks = vector_codes.quantize_vectors(
        read_table(spark, data_dir, "embeddings").select("vec_id", "label", vector)
    )
    digest = lit(hashlib.sha256(codebooks.as_text().encode()).hexdigest()).alias(
        "codebooks_sha256"
    )
    return encoded.select(
        "vec_id", lower(F.hex("code")).alias("code"), "error", "label_error", digest
    )


def mix_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words ``MIX_RECIPE`` samples from each document, with its source's size and target."""
    return Mix(read_table(spark, data_dir, "documents"), MIX_RECIPE).documents()
