import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.builders import frame
from tests.llm.corpus import generate_edge_case_texts, documents
from tidemark.llm import bpe, token_counts
from tidemark.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tidemark.llm.vocabulary import read_vocabulary_file, resolve_vocabulary_path

# Words much longer than a chunk. Their token boundaries depend on where they start.
VERY_LONG_WORDS = [
    "b" + "a" * 30_001,
    "x" + "abc" * 9_000,
    "!" + "." * 20_000,
    "語" * 5_000,
    "1" * 3_000,
    "'s" * 2_000,
]
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (None, "no id"),
    (3, "twice"),
    (3, "twice"),
    (4, "some long text, " * 40_000),
]


def load_reference_tokenizer(name):
    return Tokenizer.from_file(resolve_vocabulary_path(name))


def encode_with_reference(name, texts):
    return [
        encoding.ids
        for encoding in load_reference_tokenizer(name).encode_batch(
            texts, add_special_tokens=False
        )
    ]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def generate_unicode_texts():
    """Return texts that place each character of the first two Unicode planes between letters, digits and punctuation."""
    code_points = [cp for cp in range(0x20000) if not 0xD800 <= cp < 0xE000]
    return [
        " ".join(f"a{chr(cp)}b1{chr(cp)}!" for cp in code_points[i : i + 64])
        for i in range(0, len(code_points), 64)
    ]


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_codec_encode_and_decode_match_reference_tokenizer(name):
    texts = [
        "",
        *generate_edge_case_texts(3000, 1),
        *VERY_LONG_WORDS,
        *generate_unicode_texts(),
        "",
    ]
    codec = bpe.Codec(read_vocabulary_file(resolve_vocabulary_path(name)))
    expected = encode_with_reference(name, texts)
    ids = codec.encode(pa.array(texts))
    assert [
        text
        for text, actual_ids, expected_ids in zip(texts, ids.to_pylist(), expected)
        if actual_ids != expected_ids
    ] == []
    assert codec.decode(ids).to_pylist() == load_reference_tokenizer(name).decode_batch(
        expected, skip_special_tokens=False
    )
    assert codec.encode(pa.array(["", ""])).to_pylist() == [[], []]


@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_encode_handles_edge_case_rows_and_empty_input(spark, name):
    actual = bpe.encode(
        documents(spark, EDGE_CASE_ROWS), resolve_vocabulary_path(name)
    ).collect()
    expected = encode_with_reference(name, [text or "" for _, text in EDGE_CASE_ROWS])
    assert sort_rows(actual) == sort_rows(
        (doc_id, ids) for (doc_id, _), ids in zip(EDGE_CASE_ROWS, expected)
    )
    assert bpe.encode(
        documents(spark, []), resolve_vocabulary_path(name), with_decoded=True
    ).isEmpty()


def test_byte_level_encoding_round_trips(spark):
    texts = generate_edge_case_texts(300, 2)
    path = resolve_vocabulary_path(BYTE_VOCABULARY)
    assert dict(
        bpe.decode(bpe.encode(documents(spark, texts), path), path).collect()
    ) == dict(enumerate(texts))


def test_decode_skips_null_and_unknown_ids_and_replaces_truncated_utf8(spark):
    df = frame(
        spark,
        [(1, None), (2, [64, None, -1, 99_999, 65]), (3, [127])],
        "doc_id long, ids array<int>",
    )
    assert dict(bpe.decode(df, resolve_vocabulary_path(BYTE_VOCABULARY)).collect()) == {
        1: "",
        2: "ab",
        3: "�",
    }


def test_transducer_counts_match_reference_tokenizer(monkeypatch):
    texts = [
        "",
        *generate_edge_case_texts(3000, 3),
        *VERY_LONG_WORDS,
        *generate_unicode_texts()[::3],
    ]
    transducer = token_counts.Transducer(
        read_vocabulary_file(resolve_vocabulary_path(WORD_VOCABULARY))
    )
    expected = [len(ids) for ids in encode_with_reference(WORD_VOCABULARY, texts)]
    assert transducer.count(texts).tolist() == expected
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 0)
    assert transducer.count(texts[:50]).tolist() == expected[:50]


def test_count_tokens_handles_edge_case_rows_and_empty_input(spark):
    path = resolve_vocabulary_path(WORD_VOCABULARY)
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    expected = zip(
        (row[0] for row in EDGE_CASE_ROWS),
        map(len, texts),
        map(len, encode_with_reference(WORD_VOCABULARY, texts)),
    )
    assert sort_rows(
        token_counts.count_tokens(documents(spark, EDGE_CASE_ROWS), path).collect()
    ) == sort_rows(expected)
    assert token_counts.count_tokens(documents(spark, []), path).isEmpty()


def test_prefix_scan_matches_sequential_state_transitions():
    rng = random.Random(4)
    transitions, counts = (
        np.array([rng.choices(range(bound), k=3) for _ in range(37)])
        for bound in (3, 9)
    )
    state, totals = 0, [0]
    for step_transitions, step_counts in zip(transitions, counts):
        totals.append(totals[-1] + step_counts[state])
        state = step_transitions[state]
    assert (
        token_counts.compute_cumulative_counts(transitions, counts).tolist()
        == totals[1:]
    )


def test_rejects_unsupported_vocabulary(tmp_path):
    tokenizer = load_reference_tokenizer(BYTE_VOCABULARY)
    tokenizer.normalizer = load_reference_tokenizer(WORD_VOCABULARY).normalizer
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="supported kind"):
        read_vocabulary_file(str(tmp_path / "other.json"))
