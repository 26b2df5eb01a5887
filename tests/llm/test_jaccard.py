import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    generate_words,
)
from tidemark.llm.jaccard import JaccardJoin, SimilarityConfig


def ngrams(text):
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)))


def generate_similar_texts():
    """Generate edit chains, a large cluster, many exact duplicates, a shared passage and a pair at the threshold."""
    rng = random.Random(1)
    texts = [None, "", " \n", "Two words", "two\xa0 WORDS", "two"]
    passage = generate_words(rng, 60)
    base_words = generate_words(rng, 200)
    for length in [8, 30, 100, 100, 400, 20_000]:
        words = generate_words(rng, length)
        for _ in range(6):
            texts.append(" ".join(words))
            words = apply_random_edits(rng, words, length // 50 + 1)
    texts += [
        " ".join(apply_random_edits(rng, base_words, rng.randint(1, 6)))
        for _ in range(80)
    ]
    texts += [
        " ".join(passage + generate_words(rng, rng.randint(5, 60))) for _ in range(40)
    ]
    texts += [texts[20]] * 90 + [
        " ".join(f"é{n}" for n in range(length)) for length in (44, 54)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("is_large", [False, True])
def test_pairs_and_clusters_match_brute_force(spark, request, is_large):
    if is_large:
        request.getfixturevalue("as_if_large")
    texts = generate_similar_texts()
    ngram_sets = [ngrams(text) for text in texts]
    overlaps = {
        (a, b): len(ngram_sets[a] & ngram_sets[b])
        for a, b in combinations(range(len(ngram_sets)), 2)
    }
    edges = {
        (a, b): j
        for (a, b), n in overlaps.items()
        if (j := n / (len(ngram_sets[a]) + len(ngram_sets[b]) - n)) >= 0.8
    }
    cluster_ids = list(range(len(ngram_sets)))
    for pair in edges:
        low, high = sorted(cluster_ids[doc_id] for doc_id in pair)
        cluster_ids = [low if label == high else label for label in cluster_ids]

    join = JaccardJoin(
        documents(spark, texts),
        SimilarityConfig(block_ngrams=8000) if is_large else SimilarityConfig(),
    )
    assert sorted(map(tuple, join.classes().collect())) == [
        (
            n,
            ngram_sets.index(ngram_set),
            cluster_ids[n],
            sum(n in pair for pair in edges),
        )
        for n, ngram_set in enumerate(ngram_sets)
    ]
    canonical_pairs = [
        (a, b, j)
        for (a, b), j in edges.items()
        if (a, b) == (ngram_sets.index(ngram_sets[a]), ngram_sets.index(ngram_sets[b]))
    ]
    assert sorted(map(tuple, join.pairs().collect())) == canonical_pairs
    assert 0.8 in edges.values()


def test_keeps_first_document_per_cluster_with_all_columns(spark):
    text = " ".join(f"w{n}" for n in range(100))
    rows = [
        (None, text),
        (4, text + " more"),
        (4, text + " more"),
        (4, "other"),
        (9, text),
        (5, None),
        (6, ""),
    ]
    actual = JaccardJoin(documents(spark, rows)).first_of_each_class().collect()
    expected = [(*row, *CONFLICTING_COLUMN_NAMES) for row in [*rows[1:4], rows[5]]]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin(documents(spark, [])).classes().isEmpty()


def test_lsh_banding_meets_target_recall():
    assert SimilarityConfig().banding() == (40, 7)
    assert SimilarityConfig(threshold=0.5, recall=0.9, max_hashes=64).banding() == (
        18,
        3,
    )
    with pytest.raises(ValueError):
        SimilarityConfig(max_hashes=2).banding()
