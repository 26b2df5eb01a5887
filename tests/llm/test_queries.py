import hashlib
import re
import struct
import zlib
from collections import Counter
from html import unescape

import duckdb
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents
from tidemark.llm import queries
from tidemark.llm.vocabulary import resolve_vocabulary_path
from tidemark.paths import SharedPath
from tidemark.runtime import get_shared_folder, written


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def column(data_dir, table, key_col, value_col):
    return dict(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=[key_col, value_col])
            .to_pydict()
            .values()
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_extract_page_texts_returns_article_text(spark, data_dir):
    expected = {}
    for page_id, html in column(data_dir, "pages", "page_id", "html").items():
        article = re.search("(?s)<article>(.*)</article>", html)[1]
        text = " ".join(
            unescape(re.sub("<[^>]*>", " ", re.sub("</?b>", "", article))).split()
        )
        expected[page_id] = text, len(text)
    actual = queries.extract_page_texts(spark, data_dir).collect()
    assert {row.page_id: (row.text, row.n_chars) for row in actual} == expected


def test_every_page_gets_a_verdict(spark, data_dir):
    actual = queries.judge_page_urls(spark, data_dir).collect()
    assert sorted(row.page_id for row in actual) == sorted(
        column(data_dir, "pages", "page_id", "url")
    )
    verdicts = {host + path: verdict for host, path, verdict in queries.URL_RULES}
    assert all(
        row.verdict == verdicts.get(row.rule, "allow") for row in actual
    ) and any(row.rule for row in actual)


def test_token_counts_and_digests_match_reference_tokenizer(spark, data_dir):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.WORD_VOCABULARY))
    texts = column(data_dir, "documents", "doc_id", "text")
    ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in sorted(texts.items())
    }
    assert sorted(
        map(tuple, queries.count_document_tokens(spark, data_dir).collect())
    ) == [
        (doc_id, len(texts[doc_id].encode()), len(ids), len(ids) > 2048)
        for doc_id, ids in ids_by_doc.items()
    ]
    assert sorted(
        map(tuple, queries.encode_and_decode_documents(spark, data_dir).collect())
    ) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in ids_by_doc.items()
    ]


def test_nearest_embeddings_match_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.register("embeddings", pq.read_table(f"{data_dir}/embeddings.parquet"))
    expected = sorted(connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall())
    assert (
        expected
        and sorted(map(tuple, queries.nearest_embeddings(spark, data_dir).collect()))
        == expected
    )


def test_toxicity_is_accurate_on_held_out_documents(spark, data_root):
    labels = column(f"{data_root}/sf0.1", "labels", "doc_id", "toxic")
    scored = queries.score_document_toxicity(spark, f"{data_root}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[1, 0]) > 0
    assert confusion[0, 1] <= 0.01 * confusion[0, 0]


def test_pipeline_stages_filter_deduplicate_and_pack(spark, data_dir):
    # A synthetic text and a near-duplicate with different line breaks, which only the n-gram join can detect.
    words = [f"planted{i}" for i in range(300)]
    rewrapped = "\n".join(" ".join(words[i : i + 10]) for i in range(0, 290, 10))
    extra_docs = documents(
        spark,
        [
            (-2, " ".join(words)),
            (-1, rewrapped),
            (-3, None),
            (None, "no id"),
            (None, "no id"),
        ],
    )
    docs = queries.read_table(spark, data_dir, "documents").unionByName(
        extra_docs, allowMissingColumns=True
    )
    snapshots = [{row.doc_id: row.text for row in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        previous_docs, docs = docs, written(stage(spark, docs, data_dir))
        assert docs.dtypes == previous_docs.dtypes
        snapshots.append({row.doc_id: row.text for row in docs.collect()})

    raw, non_toxic, line_deduped, near_deduped = snapshots
    labels = column(data_dir, "labels", "doc_id", "toxic")
    assert sum(
        (doc_id in non_toxic) != toxic for doc_id, toxic in labels.items()
    ) >= 0.97 * len(labels)
    assert (
        non_toxic.items() < raw.items()
        and line_deduped.keys() < non_toxic.keys()
        and near_deduped.items() < line_deduped.items()
    )
    assert (
        max(
            Counter(
                line
                for text in line_deduped.values()
                if text
                for line in text.split("\n")
            ).values()
        )
        == 1
    )
    assert (
        -1 in line_deduped
        and -1 not in near_deduped
        and {-2, -3, None} <= near_deduped.keys()
    )
    assert docs.filter("n_chars != char_length(text)").isEmpty()
    segments = corpus_pipeline.pack_sequences(spark, docs, data_dir).collect()
    assert {segment.doc_id for segment in segments} == near_deduped.keys()
    assert all(segment.ids_crc32 == zlib.crc32(segment.ids) for segment in segments)


def test_pipeline_stages_handle_empty_input(spark, data_dir):
    assert all(
        stage(spark, documents(spark, []), data_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_pipeline_deduplicates_long_texts_without_truncation_and_removes_intermediates(
    spark, tmp_path
):
    long_text = " ".join(f"word{i}" for i in range(40_000))
    docs = documents(
        spark, [(3, long_text), (2, long_text), (5, "other"), (4, None), (6, "")]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "0 AS toxic").write.parquet(f"{tmp_path}/labels.parquet")
    scratch_dir = SharedPath(spark, get_shared_folder(spark))
    names_before = set(scratch_dir.names())
    token_counts = Counter()
    for segment in corpus_pipeline.run(spark, str(tmp_path)).collect():
        token_counts[segment.doc_id] += segment.length
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.BYTE_VOCABULARY))
    assert token_counts == {
        2: len(tokenizer.encode(long_text, add_special_tokens=False).ids) + 1,
        4: 1,
        5: 2,
    }
    assert len(set(scratch_dir.names()) - names_before) == 1


def test_packed_segment_checksums_match_reference_token_ids(spark, data_root):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.BYTE_VOCABULARY))
    data_dir = f"{data_root}/sf0.001"
    texts = column(data_dir, "documents", "doc_id", "text")
    segments = queries.pack_documents(spark, data_dir).collect()
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for doc_id, text in texts.items()
    }
    assert sum(segment.length for segment in segments) == sum(
        map(len, ids_by_doc.values())
    )
    for segment in segments:
        segment_ids = ids_by_doc[segment.doc_id][
            segment.start : segment.start + segment.length
        ]
        assert segment.ids_crc32 == zlib.crc32(
            struct.pack(f"<{segment.length}I", *segment_ids)
        )


def test_edited_text_digests_and_fingerprint_similarities_match_reference(
    spark, data_root
):
    texts = column(f"{data_root}/sf0.001", "documents", "doc_id", "text")
    actual = sorted(
        queries.fingerprint_documents(spark, f"{data_root}/sf0.001").collect(),
        reverse=True,
    )

    def jaccard_similarity(*fingerprints):
        left, right = (
            {anchor.partition(":")[2] for anchor in fingerprint.split()}
            for fingerprint in fingerprints
        )
        return len(left & right) / len(left | right)

    assert len(actual) == len(texts)
    for row, next_row in zip(actual, [*actual[1:], actual[0]]):
        text, half = texts[row.doc_id], row.n_chars // 2
        assert row.edited_sha256 == sha256(
            text[: len(text) - half] + texts[next_row.doc_id][:half]
        )
        assert row.near_edited == jaccard_similarity(
            row.fingerprint, row.edited_fingerprint
        )
        assert row.near_next == jaccard_similarity(
            row.fingerprint, next_row.fingerprint
        )


def test_similarity_join_link_counts_and_clusters_match_brute_force(spark, data_root):
    ngrams = {}
    for doc_id, text in column(
        f"{data_root}/sf0.001", "documents", "doc_id", "text"
    ).items():
        words = text.lower().split()
        ngrams[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    actual = {
        row.doc_id: row
        for row in queries.join_similar_documents(
            spark, f"{data_root}/sf0.001"
        ).collect()
    }
    for doc_id, left in ngrams.items():
        similar = [
            actual[other_id]
            for other_id, right in ngrams.items()
            if 5 * len(left & right) >= 4 * len(left | right)
        ]
        assert (
            actual[doc_id].n_links == len(similar) - 1
            and len({row.class_id for row in similar}) == 1
        )
    assert any(row.n_links for row in actual.values())
