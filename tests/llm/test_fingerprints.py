import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, xxhash64

from tests.builders import frame
from tests.llm.corpus import documents, generate_words
from tidemark.llm.fingerprints import (
    Syncmers,
    compare_with_edits,
    fingerprint,
    anchor_similarity,
    find_shared_passages,
)


def collect_anchors(spark, texts, syncmers=Syncmers()):
    return [
        row.anchors
        for row in sorted(fingerprint(documents(spark, texts), syncmers).collect())
    ]


@pytest.mark.parametrize("k, s", [(8, 2), (5, 1), (4, 3)])
def test_anchors_are_k_mers_with_min_s_mer_at_either_end(spark, k, s):
    words = generate_words(random.Random(k), 400, vocabulary=30)
    s_mers_df = frame(
        spark,
        [(pos, words[pos : pos + s]) for pos in range(len(words))],
        "at int, run array<string>",
    )
    hashes = [
        value for _, value in sorted(s_mers_df.select("at", xxhash64("run")).collect())
    ]
    windows = {pos: hashes[pos : pos + k - s + 1] for pos in range(len(words) - k + 1)}
    (anchors,) = collect_anchors(spark, [" ".join(words)], Syncmers(k, s))

    assert [a.position for a in anchors] == [
        pos for pos, window in windows.items() if min(window) in (window[0], window[-1])
    ]
    assert all(b.position - a.position <= k - s for a, b in pairwise(anchors))
    k_mer_hashes = {
        (tuple(words[a.position : a.position + k]), a.hash) for a in anchors
    }
    assert (
        len(k_mer_hashes)
        == len({k_mer for k_mer, _ in k_mer_hashes})
        == len({value for _, value in k_mer_hashes})
    )


def test_finds_shared_passage_and_its_shift(spark):
    rng = random.Random(1)
    passage = generate_words(rng, 60)
    texts = [
        " ".join(generate_words(rng, prefix_len) + passage + generate_words(rng, 30))
        for prefix_len in (10, 100_000)
    ]
    pairs_df = frame(spark, [(0, 1), (0, 2), (0, None)], "doc_id long, other_id long")
    (result,) = find_shared_passages(
        fingerprint(documents(spark, [*texts, "unrelated"]), Syncmers(12, 3)), pairs_df
    ).collect()
    assert (result.other_id, result.shift) == (1, 99_990)
    assert 9 <= result.first_position < 19 and 49 < result.last_position <= 59


def test_short_and_null_texts_have_one_anchor(spark):
    null, empty, blank, short, equivalent, different = collect_anchors(
        spark, [None, "", " \n", "Two words", "two  WORDS", "two"]
    )
    assert (
        null == empty == blank != short == equivalent != different
        and len(empty) == len(short) == 1
    )


def test_edits_splice_in_text_of_next_lower_id_with_wraparound(spark):
    rng = random.Random(2)
    ids = sorted(
        {-(2**63), *(rng.getrandbits(63) for _ in range(150)), *range(-3, 150)},
        reverse=True,
    )
    texts = [
        rng.choice([None, "", "é😀x", *[" ".join(generate_words(rng, 150))] * 3])
        for _ in ids
    ]
    comparison_df = compare_with_edits(documents(spark, list(zip(ids, texts))))
    similarity_cols = (
        anchor_similarity(col("anchors"), col(name))
        for name in ("edited_anchors", "next_anchors")
    )
    actual = sorted(
        comparison_df.select("doc_id", "edited_text", *similarity_cols).collect(),
        reverse=True,
    )

    texts = [text or "" for text in texts]
    assert [row.doc_id for row in actual] == ids
    for (_, edited, edited_similarity, next_similarity), original, next_text in zip(
        actual, texts, [*texts[1:], texts[0]]
    ):
        assert (
            edited
            == original[: len(original) - len(original) // 2]
            + next_text[: len(original) // 2]
        )
        assert next_similarity == (original == next_text)
        assert len(original) < 9 or 0.15 < edited_similarity < 0.7


def test_comparison_handles_single_row_duplicates_null_ids_and_empty_input(spark):
    assert (
        compare_with_edits(documents(spark, ["abcde"])).first().edited_text == "abcab"
    )
    actual = compare_with_edits(
        documents(spark, [(None, "nn"), (2, "bb"), (2, "bb"), (1, "aa")])
    ).collect()
    assert sorted(row.edited_text for row in actual) == ["an", "ba", "bb", "nb"]
    assert compare_with_edits(documents(spark, [])).isEmpty()


def test_editing_text_without_spaces_changes_only_nearby_anchors(spark):
    rng = random.Random(3)
    # Synthetic text of random Han characters.
    text = "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(5000))
    original, edited, spaced = collect_anchors(
        spark, [text, f"{text[:2500]}word{text[2501:]}", " ".join(text)]
    )
    assert original == spaced and len(original) > 1000
    assert {anchor.position for anchor in set(original) ^ set(edited)} <= set(
        range(2493, 2501)
    ) and original != edited
