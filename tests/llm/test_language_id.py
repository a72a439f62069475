"""Tests for Kneser-Ney models and language identification, using synthetic languages."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from crowdgauge.llm import language_id
from crowdgauge.llm.kneser_ney import ALPHABET_SIZE, fit_model, compute_surprisal
from crowdgauge.llm.language_id import (
    fit_language_identifier,
    identify_languages,
    filter_identified_documents,
)
from tests.llm.corpus import documents, get_executed_plan, random_text, table
from tests.rows import values

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "sch ein ung ber ö te",
    "cc": "eau qué oi le ment ta",
}


def to_code_points(ngrams):
    return np.array([[ord(char) for char in ngram] for ngram in ngrams], "<u4")


def reference_probability(counts, ngram):
    if not ngram:
        return 1 / ALPHABET_SIZE
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    n1, n2 = (list(counts.values()).count(n) for n in (1, 2))
    discount = n1 / (n1 + 2 * n2) if n1 and n2 else 0.75
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_probabilities_match_reference_and_sum_to_one():
    text = random_text(random.Random(0), 60) + " xyz"
    counts = Counter(text[start : start + 3] for start in range(len(text) - 2))
    model = fit_model(to_code_points(counts), np.array(list(counts.values())))
    alphabet = sorted(set(text))
    for context in ("ka", "a ", "zk", "??"):
        ngrams = [context + char for char in [*alphabet, "?"]]
        *seen_probs, unseen_prob = probs = np.exp2(
            -compute_surprisal([model], to_code_points(ngrams))[0]
        )
        assert probs == pytest.approx(
            [reference_probability(counts, ngram) for ngram in ngrams], rel=1e-5
        )
        assert sum(seen_probs) + (
            ALPHABET_SIZE - len(seen_probs)
        ) * unseen_prob == pytest.approx(1)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (0, random_text(rng, 80, SYLLABLES[lang]), lang)
        for lang in SYLLABLES
        for _ in range(80)
    ]
    edge_case_rows = [
        (1, None, "aa"),
        (2, "", "bb"),
        (3, "kalo", None),
        (4, "1 2 3", "digits"),
        rows[0],
    ]
    return table(spark, rows + edge_case_rows, LABELLED_DOCS_SCHEMA)


@pytest.fixture(scope="module")
def identifier(labelled):
    return fit_language_identifier(labelled)


def test_identifies_known_languages_and_rejects_unknown_ones(spark, identifier):
    rng = random.Random(2)
    known_samples = [
        (lang, random_text(rng, 12, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(30)
    ]
    unknown_texts = [
        random_text(rng, 40, "zx qw jy pf vd"),
        random_text(rng, 40, "по ка ми до"),
    ]
    docs = documents(
        spark, enumerate([text for _, text in known_samples] + unknown_texts)
    )
    result_df = identify_languages(docs, identifier)
    rows = result_df.orderBy("doc_id").collect()
    assert identifier.languages == list(SYLLABLES)
    assert [row.language for row in rows[:90]] == [lang for lang, _ in known_samples]
    assert [row.rejected for row in rows] == [False] * 90 + [True] * 2
    assert all(0.9 < row.confidence <= 1 for row in rows[:90])
    assert "Exchange" not in get_executed_plan(result_df)


def test_handles_edge_case_rows(spark, identifier):
    rows = [
        (1, None),
        (2, ""),
        (3, " 12 + 3!\n"),
        (4, "\u0301"),
        *[(5, "KALO mine")] * 2,
    ]
    docs = documents(spark, [*rows, (None, "Kalo, mine!")])
    result_df = identify_languages(docs, identifier)
    assert values(result_df, "doc_id", "language", "rejected") == [
        (None, "aa", False),
        *[(doc_id, "und", True) for doc_id in (1, 2, 3, 4)],
        *[(5, "aa", False)] * 2,
    ]
    assert len(set(values(result_df, "confidence", "cross_entropy")) - {(0, None)}) == 1
    assert values(filter_identified_documents(docs, identifier)) == values(
        docs.filter("text ILIKE 'kalo%'")
    )


def test_long_text_is_scored_without_truncation(spark, identifier):
    rng = random.Random(3)
    prefix, body = (
        random_text(rng, 1000, SYLLABLES[lang]) + " " for lang in ("aa", "bb")
    )
    repeats = math.ceil(1.2 * language_id.WINDOW_CHARACTERS / len(body))
    docs = documents(
        spark, [(1, prefix * 9 + body * repeats), (2, body * repeats), (3, body)]
    )
    mixed_row, long_row, short_row = (
        identify_languages(docs, identifier).orderBy("doc_id").collect()
    )
    assert (
        mixed_row.language == "bb" and mixed_row.cross_entropy > long_row.cross_entropy
    )
    assert long_row.cross_entropy == pytest.approx(short_row.cross_entropy, rel=0.002)


def test_cross_entropy_matches_unpruned_reference_model(spark):
    def extract_trigrams(text):
        padded = f"  {text} "
        return [padded[start : start + 3] for start in range(len(text) + 1)]

    rng = random.Random(4)
    rows = [
        (n, random_text(rng, 15, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 3)
    ]
    counts = {lang: Counter() for lang in SYLLABLES}
    for _, text, lang in rows:
        counts[lang].update(extract_trigrams(text))
    docs = table(spark, rows, LABELLED_DOCS_SCHEMA)
    result_df = identify_languages(docs, fit_language_identifier(docs, order=3))
    for (_, text, _), row in zip(
        rows, result_df.orderBy("doc_id").collect(), strict=True
    ):
        cross_entropies = {
            lang: -np.mean(
                np.log2(
                    [
                        reference_probability(lang_counts, ngram)
                        for ngram in extract_trigrams(text)
                    ]
                )
            )
            for lang, lang_counts in counts.items()
        }
        assert row.language == min(cross_entropies, key=cross_entropies.get)
        assert row.cross_entropy == pytest.approx(
            cross_entropies[row.language], rel=1e-5
        )


def test_downsamples_only_languages_above_max_examples(spark):
    rows = [(n, chr(0x4E00 + n), "many" if n < 1000 else "few") for n in range(1040)]
    identifier = fit_language_identifier(
        table(spark, rows, LABELLED_DOCS_SCHEMA), max_examples=100
    )
    n_minority, n_majority = (
        len(model[-1].shares.keys) / 2 for model in identifier.models
    )
    assert n_minority == 40 and 70 < n_majority < 130


def test_breaks_language_ties_alphabetically(spark):
    identical_docs = table(
        spark, [(1, "kalo mine", "zz"), (2, "kalo mine", "yy")], LABELLED_DOCS_SCHEMA
    )
    result_df = identify_languages(
        identical_docs, fit_language_identifier(identical_docs)
    )
    assert values(result_df, "language", "confidence") == [("yy", 0.5)] * 2


def test_identifier_fitted_on_empty_table_rejects_documents(spark):
    empty_df = table(spark, [], LABELLED_DOCS_SCHEMA)
    empty_identifier = fit_language_identifier(empty_df)
    assert identify_languages(empty_df, empty_identifier).isEmpty()
    result_df = identify_languages(documents(spark, [(1, "kalo")]), empty_identifier)
    assert values(result_df) == [(1, "und", 0, None, True)]
