import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from tests.llm.corpus import generate_edge_case_texts, documents, generate_words
from tidemark.llm.packing import FIRST_MERGED_ID, pack, assemble_sequences
from tidemark.llm.queries import BYTE_VOCABULARY
from tidemark.llm.vocabulary import resolve_vocabulary_path


def run_pack(docs, **options):
    return pack(docs, resolve_vocabulary_path(BYTE_VOCABULARY), 1, **options)


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def get_sequence_lengths(pieces):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == lengths[piece.sequence_id]
            and piece.length == len(unpack_token_ids(piece)) > 0
        )
        lengths[piece.sequence_id] += piece.length
    return lengths


def test_pieces_reconstruct_every_document_with_bounded_padding(spark):
    rng = random.Random(1)
    texts = [None, "", "long " * 30_000, *generate_edge_case_texts(100, 2)]
    texts += [" ".join(generate_words(rng, rng.randint(1, 150))) for _ in range(500)]
    pieces = run_pack(
        documents(spark, texts).repartition(3),
        capacity=256,
        open_windows=8,
        max_padding=2,
    ).collect()

    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece)
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(BYTE_VOCABULARY))
    assert tokens_by_doc == dict(
        enumerate(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
            for text in texts
        )
    )
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    assert all(
        254 <= length <= 256
        for length in sorted(get_sequence_lengths(pieces).values())[1:]
    )


def test_uses_best_fit_and_evicts_fullest_window(spark):
    docs = documents(
        spark, [" a" * (num_tokens - 1) for num_tokens in (6, 7, 2, 8, 4)]
    ).coalesce(1)
    pieces = run_pack(docs, capacity=10, open_windows=2, max_padding=10).collect()
    placements = {piece.doc_id: (piece.sequence_id, piece.offset) for piece in pieces}
    assert placements == {
        0: (0, 0),
        1: (1, 0),
        2: (1, 7),
        3: (FIRST_MERGED_ID, 0),
        4: (0, 6),
    }


def test_merging_partial_windows_across_tasks_fills_all_but_one_sequence(
    spark, as_if_large
):
    token_counts = {doc_id: doc_id % 9 + 1 for doc_id in range(100)}
    docs = documents(
        spark, [" a" * (length - 1) for length in token_counts.values()]
    ).repartition(6)
    pieces = (
        run_pack(docs, capacity=50).withColumn("task", spark_partition_id()).collect()
    )
    assert (
        len({piece.task for piece in pieces if piece.sequence_id & FIRST_MERGED_ID}) > 1
    )
    assert set(sorted(get_sequence_lengths(pieces).values())[1:]) == {50}
    assert (
        Counter(piece.doc_id for piece in pieces for _ in unpack_token_ids(piece))
        == token_counts
    )


def test_duplicate_rows_and_null_ids_are_packed_and_padded(spark):
    (sequence,) = assemble_sequences(
        run_pack(documents(spark, [(7, "a"), (7, "a"), (None, "a")]), capacity=8), 0, 8
    ).collect()
    assert (sequence.n_tokens, unpack_token_ids(sequence)) == (
        6,
        [64, 1, 64, 1, 64, 1, 0, 0],
    )


def test_handles_empty_input_and_rejects_invalid_options(spark):
    assert run_pack(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        run_pack(documents(spark, []), open_windows=0)


def test_sequences_match_reference_packer(spark):
    sizes, windows, emitted = random.Random(7).choices(range(1, 40), k=300), [], []

    def count_tokens(window):
        return sum(sizes[doc_id] for doc_id in window)

    for doc_id, size in enumerate(sizes):
        if not any(count_tokens(window) + size <= 50 for window in windows):
            if len(windows) == 4:
                emitted.append(max(windows, key=count_tokens))
            windows = [window for window in windows if window not in emitted] + [[]]
        max(
            (window for window in windows if count_tokens(window) + size <= 50),
            key=count_tokens,
        ).append(doc_id)
        emitted += [window for window in windows if count_tokens(window) == 50]
        windows = [window for window in windows if count_tokens(window) < 50]

    docs = documents(spark, [" a" * (size - 1) for size in sizes]).coalesce(1)
    actual = defaultdict(list)
    for piece in (
        run_pack(docs, capacity=50, open_windows=4, max_padding=50)
        .orderBy("offset")
        .collect()
    ):
        actual[piece.sequence_id].append(piece.doc_id)
    assert sorted(
        window
        for sequence_id, window in actual.items()
        if sequence_id < FIRST_MERGED_ID
    ) == sorted(emitted)
