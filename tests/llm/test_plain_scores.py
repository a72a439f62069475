"""Compare the mixing and toxicity queries with plain Python reference implementations."""

import functools
import math
import re

import numpy as np
import pandas as pd
import pytest

from crowdgauge.llm import queries, settings, toxicity
from crowdgauge.llm.fuzzy_lexicon import ANY_ENDING
from crowdgauge.llm.mixing import WORD_BUCKETS
from tests.llm.test_toxicity import levenshtein
from tests.rows import values


def test_mixing_rates_match_reference_naive_bayes_and_gradient_descent(
    spark, small_data
):
    docs, labels = (
        pd.read_parquet(f"{small_data}/{n}.parquet") for n in ("documents", "labels")
    )
    docs = docs.merge(labels, how="left").sort_values("doc_id")
    tokenized_texts = [re.findall(r"\S+", text or "", re.ASCII) for text in docs.text]
    vocab_df = spark.createDataFrame(
        pd.DataFrame({"word": sorted(set().union(*tokenized_texts))})
    )
    bucket_by_word = dict(
        vocab_df.selectExpr("word", f"pmod(hash(word), {WORD_BUCKETS})").collect()
    )
    buckets = [[bucket_by_word[word] for word in words] for words in tokenized_texts]

    domain_labels = docs.lang.mask(docs.quality == 0, settings.NOISE_DOMAIN).where(
        docs.quality.notna()
    )
    domains = sorted(domain_labels.dropna().unique())
    counts = np.zeros((WORD_BUCKETS, len(domains)))
    for doc_buckets, domain in zip(buckets, domain_labels):
        if domain in domains:
            np.add.at(counts[:, domains.index(domain)], doc_buckets, 1)
    log_likelihoods = (
        np.log((counts + 0.5) / (counts + 0.5).sum(axis=0))
        * counts.any(axis=1)[:, None]
    )
    logits = np.array(
        [
            log_likelihoods[doc_buckets].sum(axis=0) / math.sqrt(len(doc_buckets) or 1)
            for doc_buckets in buckets
        ]
    )
    odds = np.exp(logits - logits.max(axis=1, keepdims=True)) * counts.sum(axis=0)
    posteriors = odds / odds.sum(axis=1, keepdims=True)
    tokens = np.array([*map(len, tokenized_texts)])

    weights = np.array([settings.DOMAIN_WEIGHTS[domain] for domain in domains])
    targets = weights / weights.sum() * tokens.sum()
    rates = np.ones(len(docs))
    for _ in range(1000):
        residuals = (rates * tokens @ posteriors - targets) / (tokens @ posteriors)
        rates = np.maximum(rates - posteriors @ residuals, 0)

    rows = queries.mixing_rates(spark, small_data).orderBy("doc_id").collect()
    assert [row.n_tokens for row in rows] == list(tokens)
    actual_posteriors = [[row.posteriors[domain] for domain in domains] for row in rows]
    np.testing.assert_allclose(actual_posteriors, posteriors, atol=1e-9)
    assert [row.rate for row in rows] == pytest.approx(rates, abs=0.01)


def test_toxicity_scores_match_edit_distance_reference(spark, medium_data, monkeypatch):
    fitted_models = []

    def fit_and_capture_model(*tables):
        fitted_models.append(toxicity.fit_toxicity_model(*tables))
        return fitted_models[0]

    monkeypatch.setattr(queries, "fit_toxicity_model", fit_and_capture_model)
    rows = values(
        queries.document_toxicity(spark, medium_data), "doc_id", "score", "n_hits"
    )
    (model,) = fitted_models

    def count_edits(word, term):
        if term.word.endswith(ANY_ENDING):
            return 0 if word.startswith(term.word[:-1]) else math.inf
        is_candidate = len(set(term.word).difference(word)) <= term.max_edits
        return levenshtein(word, term.word) if is_candidate else math.inf

    @functools.cache
    def get_word_weight(word):
        matches = [
            (n, term)
            for term in model.terms
            if (n := count_edits(word, term)) <= term.max_edits
        ]
        if not matches or word in model.ordinary:
            return 0
        n_edits, term = min(matches, key=lambda pair: pair[0])
        return term.misspelled_weight if n_edits else term.weight

    texts = (
        pd.read_parquet(f"{medium_data}/documents.parquet").sort_values("doc_id").text
    )
    assert any(n_hits for *_, n_hits in rows)
    for text, (_, score, n_hits) in zip(texts.fillna(""), rows, strict=True):
        words = [
            (get_word_weight(word[0].lower()), word.span())
            for word in re.finditer(r"[^\W_]+", text)
        ]
        hits = [
            weight * toxicity.compute_context_factor(text, *span)
            for weight, span in words
            if weight
        ]
        features = (
            1,
            math.log1p(sum(hits)),
            math.log1p(100 * sum(hits) / (len(words) + 10)),
        )
        assert n_hits == len(hits)
        assert score == pytest.approx(
            1 / (1 + math.exp(-np.dot(features, model.coefficients)))
        )
