import random
import re
import string
from collections import Counter, defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from tests.builders import frame
from tests.compare import collect_tuples
from tests.llm.corpus import generate_edge_case_texts, with_conflicting_columns
from tidemark.llm import queries
from tidemark.llm.divergence import DivergenceAudit

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_audit(spark, rows, **options):
    docs = frame(spark, rows, "text string, lang string, source string").selectExpr(
        "*", "1 AS term", "1 AS uses"
    )
    return DivergenceAudit(with_conflicting_columns(docs), **options)


def brute_force_divergence(rows, top, min_documents=3, scale=10**9):
    """Compute the expected source pair and term rankings from each (lang, source) group's full term distribution."""
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(
            "[a-z\x80-\U0010ffff]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        term_counts[lang or "", source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_distribution(lang, counts):
        vocabulary = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        smoothed_total = sum(counts[term] + 1 for term in vocabulary)
        return {
            term: 1 + scale * (counts[term] + 1) // smoothed_total
            for term in vocabulary
        }

    def rank_by_score(group, scores):
        sorted_items = sorted(scores, key=lambda item: (-scores[item], item.encode()))
        return [
            (*group, item, scores[item], rank)
            for rank, item in enumerate(sorted_items, 1)
        ]

    pairs, terms = [], []
    for (lang, source), counts in term_counts.items():
        counts_by_source = {
            other: other_counts
            for (other_lang, other), other_counts in term_counts.items()
            if other_lang == lang
        }
        p, q = compute_distribution(lang, counts), compute_distribution(
            lang, sum(counts_by_source.values(), Counter())
        )
        other_dists = {
            other: compute_distribution(lang, other_counts)
            for other, other_counts in counts_by_source.items()
            if other != source
        }
        pairs += rank_by_score(
            (lang, source),
            {
                o: sum((p[t] - s[t]) ** 2 // s[t] for t in p)
                for o, s in other_dists.items()
            },
        )
        terms += rank_by_score(
            (lang, source),
            {t: (p[t] - q[t]) ** 2 // q[t] for t in p if counts[t] and p[t] > q[t]},
        )[:top]
    return sorted(pairs), sorted(terms)


def make_mixed_corpus():
    """Build rows with source skew, tied counts, terms that sort differently in UTF-8 and UTF-16, and empty groups."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abÉéﬁ\U0001f600", k=3)) for _ in range(300)]
    sources = ["hot"] * 4 + ["a", "B", "ﬁ", "\U0001f600", "", None]
    texts = [
        " ".join(words[int(300 ** rng.random()) - 1] for _ in range(rng.randint(0, 30)))
        for _ in range(500)
    ]
    rows = [
        (text, rng.choice(["en", "de", None]), rng.choice(sources))
        for text in texts + generate_edge_case_texts(100, 1)
    ]
    rows += [
        (None, "en", "silent"),
        ("", "en", "silent"),
        ("12 34", "xx", "p"),
        ("rare", "xx", "q"),
        ("x", "zz", "p"),
    ]
    return (
        rows
        + [rows[0]] * 5
        + [("Long " * 100_000, "en", "a"), ("long", "en", "hot"), ("LONG", "en", "B")]
    )


@pytest.mark.parametrize(
    "top, options", [(7, {}), (200, {"min_documents": 1, "scale": 3000})]
)
def test_pairs_and_terms_match_brute_force(spark, request, top, options):
    if options:
        request.getfixturevalue("as_if_large")
    audit = make_audit(spark, make_mixed_corpus(), **options)
    actual = collect_tuples(audit.source_pairs()), collect_tuples(
        audit.distinctive_terms(top)
    )
    assert actual == brute_force_divergence(make_mixed_corpus(), top, **options)


def test_handles_empty_input_and_rejects_invalid_options(spark):
    audit = make_audit(spark, [])
    assert audit.source_pairs().isEmpty() and audit.distinctive_terms().isEmpty()
    with pytest.raises(ValueError):
        make_audit(spark, [], scale=10**10)


def test_query_matches_reference_sql(spark, data_root):
    connection = duckdb.connect()
    connection.register(
        "documents", pq.read_table(f"{data_root}/sf0.01/documents.parquet")
    )
    expected = sorted(connection.sql(queries.SOURCE_DIVERGENCE_SQL).fetchall())
    assert (
        expected
        and collect_tuples(
            queries.audit_source_divergence(spark, f"{data_root}/sf0.01")
        )
        == expected
    )
