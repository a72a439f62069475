"""Tests for resampling synthetic domains to target mixture weights."""

import random

import numpy as np
import pytest

from crowdgauge.llm.mixing import (
    MixtureConvergenceError,
    apply_mixture,
    fit_domain_classifier,
    fit_mixture,
)
from tests.llm.corpus import documents, random_text, table
from tests.rows import values

SYLLABLES = {"code": "if for x", "law": "act de jur", "web": "buy now top"}


@pytest.fixture(scope="module")
def classifier(spark):
    rng = random.Random(0)
    rows = [
        (random_text(rng, 200, syllables), domain)
        for domain, syllables in SYLLABLES.items()
        for _ in range(10)
    ]
    edge_case_rows = [(None, "code"), ("", "law"), ("buy", None), (" ", "blank")]
    return fit_domain_classifier(
        table(spark, rows + edge_case_rows, "text string, domain string")
    )


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents by ID: 0-999 web, 1000-1199 code, 1200-1399 law, 1400+ half code, half law."""
    rng = random.Random(1)
    domains = ["web"] * 1000 + ["code"] * 200 + ["law"] * 200
    texts = [
        random_text(rng, rng.randint(10, 50), SYLLABLES[domain]) for domain in domains
    ]
    texts += [
        " ".join(random_text(rng, 8, SYLLABLES[d]) for d in ("code", "law"))
        for _ in range(300)
    ]
    return documents(spark, enumerate(texts))


def test_expected_and_sampled_tokens_match_target_weights(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"code": 5, "law": 3, "web": 2, "absent": 9}
    )
    rows = sorted(mixture.rates.collect())
    posteriors = np.array(
        [[row.posteriors[domain] for domain in SYLLABLES] for row in rows]
    )
    tokens, rates, copies = np.array(
        [(row.n_tokens, row.rate, row.copies) for row in rows]
    ).T
    assert list(posteriors[:1400].argmax(axis=1)) == [2] * 1000 + [0] * 200 + [1] * 200
    assert np.median(posteriors[1400:].max(axis=1)) < 0.9

    targets = np.array([0.5, 0.3, 0.2]) * tokens.sum()
    assert list(mixture.target_tokens.values()) == pytest.approx(targets)
    assert list(mixture.expected_tokens.values()) == pytest.approx(
        tokens * rates @ posteriors
    )
    assert tokens * rates @ posteriors == pytest.approx(targets, rel=0.001)
    assert tokens * copies @ posteriors == pytest.approx(targets, rel=0.15)
    assert rates.min() >= 0 and np.abs(copies - rates).max() < 1

    mixed_df = apply_mixture(docs, mixture)
    assert mixed_df.columns == docs.columns
    assert values(mixed_df, "doc_id") == list(
        np.repeat(np.arange(len(rows)), copies.astype(int))
    )


def test_rare_domain_reaches_target_share_by_true_label(spark, classifier):
    rng = random.Random(2)
    domains = ["web"] * 500 + ["code"] * 500 + ["law"] * 10
    docs = documents(
        spark, enumerate(random_text(rng, 100, SYLLABLES[domain]) for domain in domains)
    )
    mixture = fit_mixture(docs, classifier, dict.fromkeys(SYLLABLES, 1))
    rates = np.array([rate for _, rate in values(mixture.rates, "key.id", "rate")])
    rate_totals = [rates[np.array(domains) == domain].sum() for domain in SYLLABLES]
    assert not mixture.missed and rate_totals == pytest.approx(
        [len(domains) / 3] * 3, rel=0.01
    )


def test_infeasible_targets_warn_and_minimize_squared_error(docs, classifier):
    with pytest.warns(MixtureConvergenceError, match="gets"):
        mixture = fit_mixture(
            docs, classifier, {"code": 1, "law": 1, "web": 0}, max_rate=1.5
        )
    assert {"code", "law"} <= set(mixture.missed)
    rows = sorted(mixture.rates.collect())
    posteriors = np.array(
        [[row.posteriors[domain] for domain in SYLLABLES] for row in rows]
    )
    tokens, rates = np.array([(row.n_tokens, row.rate) for row in rows]).T
    domain_tokens = tokens @ posteriors
    targets = np.array(list(mixture.target_tokens.values()))
    assert np.median(rates[:1000]) == rates.min() == 0 and rates[
        1000:
    ] == pytest.approx(1.5)

    # The loss is convex, so the linearized gain from moving every rate to its best bound
    # is an upper bound on the optimality gap.
    residuals = tokens * rates @ posteriors - targets
    gradient = 2 * tokens * (posteriors @ (residuals / domain_tokens))
    assert (
        gradient @ (rates - np.where(gradient < 0, 1.5, 0))
        < 0.01 * (residuals**2 / domain_tokens).sum()
    )


def test_counts_edge_case_rows_and_preserves_share_of_unlisted_domains(
    spark, classifier
):
    rows = [
        (1, None),
        (2, " \n"),
        *[(3, "buy now")] * 2,
        (3, "act"),
        (None, "x " * 300_000),
    ]
    docs = documents(spark, rows)
    mixture = fit_mixture(docs, classifier, {}, total_tokens=2 * 300_005)
    assert values(mixture.rates, "key.id", "n_rows", "n_tokens", "copies") == [
        (None, 1, 300_000, 2),
        (1, 1, 0, 2),
        (2, 1, 0, 2),
        (3, 1, 1, 2),
        (3, 2, 2, 2),
    ]
    null_text_row = mixture.rates.filter("key.id = 1").first()
    assert null_text_row.posteriors == pytest.approx(dict.fromkeys(SYLLABLES, 1 / 3))
    assert values(apply_mixture(docs, mixture)) == values(documents(spark, rows * 2))


def test_handles_empty_tables(spark, classifier):
    assert fit_mixture(documents(spark, []), classifier, {"web": 1}).rates.isEmpty()
    empty_classifier = fit_domain_classifier(
        table(spark, [], "text string, domain string")
    )
    docs = documents(spark, [(1, "buy now"), (2, None)])
    assert values(
        apply_mixture(docs, fit_mixture(docs, empty_classifier, {"web": 1}))
    ) == values(docs)
