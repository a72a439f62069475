"""Resample a corpus to match target domain weights, using probabilistic domain labels.

A naive Bayes classifier, trained on a labelled table, assigns each document a posterior over the
domains. A document sampled `rate` times contributes `rate * tokens * posterior` tokens to each
domain, and projected gradient descent finds rates whose totals meet the targets. Tokens are
whitespace-delimited words. Everything runs as native DataFrame operations, with no Python UDFs.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm.frames import row_key, text_of, hash_to_uniform
from crowdgauge.sources.folders import materialize

MAX_DOMAINS = 64
WORD_BUCKETS = 1 << 16
STEPS_PER_CHECKPOINT = 8
MAX_TARGET_ERROR = 0.01


class MixtureConvergenceError(UserWarning):
    """Warning issued when a domain's relative error from its target exceeds `MAX_TARGET_ERROR`."""


@dataclass(frozen=True, eq=False)
class DomainClassifier:
    """Naive Bayes model: domains, log priors, and at most `WORD_BUCKETS` log-likelihood rows."""

    domains: list[str]
    log_priors: list[float]
    likelihoods: DataFrame


@dataclass(frozen=True, eq=False)
class Mixture:
    """Fitted sampling rates, with the target and expected token counts for each domain.

    `rates` has one row per distinct id and text, with columns `key` (see `row_key`), `n_rows` (the
    number of matching input rows), `n_tokens`, `posteriors` by domain, `rate`, and `copies` (the
    rate after stochastic rounding).
    """

    rates: DataFrame
    target_tokens: dict[str, float]
    expected_tokens: dict[str, float]

    @property
    def missed(self) -> list[str]:
        """Domains whose relative error exceeds `MAX_TARGET_ERROR`.

        The error is relative to the domain's target, or to the sum of all targets if that is 0.
        """
        total = sum(self.target_tokens.values())
        return [
            domain
            for domain, target in self.target_tokens.items()
            if abs(self.expected_tokens[domain] - target)
            > MAX_TARGET_ERROR * (target or total)
        ]


def fit_domain_classifier(
    labelled_df: DataFrame,
    *,
    smoothing: float = 0.5,
    text_col: str = "text",
    domain_col: str = "domain",
) -> DomainClassifier:
    """Train a multinomial naive Bayes classifier on hashed words, for up to `MAX_DOMAINS` domains.

    Rows with a null domain or no words are ignored. Duplicate rows are each counted.
    """
    examples = labelled_df.select(
        F.col(domain_col).cast("string").alias("domain"), text_of(text_col)
    )
    counts = materialize(
        examples.filter(F.col("domain").isNotNull())
        .select("domain", F.explode(_split_words()).alias("word"))
        .filter(F.col("word") != "")
        .groupBy("domain", _word_bucket().alias("bucket"))
        .count()
    )
    totals = dict(
        counts.groupBy("domain").sum("count").limit(MAX_DOMAINS + 1).collect()
    )
    if len(totals) > MAX_DOMAINS:
        raise ValueError(f"{domain_col} holds more than {MAX_DOMAINS} domains")

    def log_likelihood(domain: str) -> Column:
        word_count = F.sum(
            F.when(F.col("domain") == domain, F.col("count")).otherwise(0)
        )
        return F.log(
            (word_count + smoothing) / (totals[domain] + smoothing * WORD_BUCKETS)
        )

    domains = sorted(totals)
    log_likelihoods = _double_array([log_likelihood(domain) for domain in domains])
    return DomainClassifier(
        domains,
        [math.log(totals[domain] / sum(totals.values())) for domain in domains],
        counts.groupBy("bucket").agg(log_likelihoods.alias("log_likelihoods")),
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    *,
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 200,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Mixture:
    """Fit a nonnegative sampling rate for each document so that the domains match `weights`.

    `total_tokens` is the size of the mixture and defaults to the size of the corpus. Domains
    missing from `weights` keep their current share, and the listed domains split the remainder.
    Domains unknown to the classifier are ignored. Rates have no upper bound unless `max_rate` is
    set. If the targets are infeasible or not reached within `max_steps`, the best least-squares fit
    found is returned and a `MixtureConvergenceError` warning reports the deviation.

    A null or empty text has no tokens, and its posterior equals the prior. Long texts are not
    truncated. Duplicate rows are each counted and share one rate, and a null id is treated like any
    other id. If there are no domains, every rate is 1. Empty input produces no rates.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    domains = classifier.domains
    posteriors_df = materialize(_compute_posteriors(docs, classifier, id_col, text_col))
    corpus_tokens = _compute_expected_tokens(posteriors_df, F.lit(1.0), len(domains))
    scale = (
        total_tokens / sum(corpus_tokens)
        if total_tokens is not None and sum(corpus_tokens)
        else 1.0
    )
    targets = [
        scale * tokens
        for tokens in _compute_token_targets(dict(zip(domains, corpus_tokens)), weights)
    ]

    initial_df = posteriors_df.withColumn("rate", F.lit(float(min(scale, max_rate))))
    fitted_df, expected = _run_gradient_descent(
        initial_df, corpus_tokens, targets, max_rate, tolerance, max_steps
    )
    uniform_sample = hash_to_uniform("key", F.lit(seed))
    posteriors = F.map_from_arrays(F.lit(domains).cast("array<string>"), "posteriors")
    rates = fitted_df.withColumns(
        {"posteriors": posteriors, "copies": F.floor(F.col("rate") + uniform_sample)}
    )
    mixture = Mixture(rates, dict(zip(domains, targets)), dict(zip(domains, expected)))
    for domain in mixture.missed:
        achieved = mixture.expected_tokens[domain]
        target = mixture.target_tokens[domain]
        warnings.warn(
            f"{domain} gets {achieved:.0f} tokens, not {target:.0f}",
            MixtureConvergenceError,
            2,
        )
    return mixture


def apply_mixture(
    docs: DataFrame, mixture: Mixture, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Resample the documents that `mixture` was fitted on, emitting each row `copies` times."""
    keyed_df = docs.select(
        F.struct("*").alias("row"), row_key(id_col, text_of(text_col)).alias("key")
    )
    return (
        keyed_df.join(mixture.rates.select("key", "copies"), "key")
        .withColumn(
            "copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
        )
        .select("row.*")
    )


def _split_words() -> Column:
    return F.split("text", r"\s+")


def _word_bucket() -> Column:
    return F.when(F.col("word") != "", F.pmod(F.hash("word"), F.lit(WORD_BUCKETS)))


def _double_array(values: Sequence[Column]) -> Column:
    return F.array(*values).cast("array<double>")


def _compute_posteriors(
    docs: DataFrame, classifier: DomainClassifier, id_col: str, text_col: str
) -> DataFrame:
    """Return `(key, n_rows, n_tokens, posteriors)`. Words are aggregated before the shuffle."""
    domain_indices = range(len(classifier.domains))
    sums = [
        F.coalesce(F.sum(F.col("log_likelihoods")[i]), F.lit(0.0))
        for i in domain_indices
    ]
    keyed_df = docs.select(
        row_key(id_col, text_of(text_col)).alias("key"), text_of(text_col)
    )
    aggregated_df = (
        keyed_df.select("key.*", "text")
        .select("id", "content", F.posexplode(_split_words()).alias("position", "word"))
        .withColumn("bucket", _word_bucket())
        .join(F.broadcast(classifier.likelihoods), "bucket", "left")
        .groupBy("id", "content")
        .agg(
            F.count_if(F.col("position") == 0).alias("n_rows"),
            F.count("bucket").alias("words"),
            _double_array(sums).alias("sums"),
        )
        .withColumn("n_tokens", F.expr("words div n_rows"))
    )
    # Words are not independent, so weight n words as sqrt(n) observations. This keeps the posterior
    # of a mixed-domain text from collapsing onto a single domain.
    damping = F.col("n_rows") * F.sqrt(F.greatest("n_tokens", F.lit(1)))
    logits = [
        classifier.log_priors[i] + F.col("sums")[i] / damping for i in domain_indices
    ]
    return (
        aggregated_df.withColumn("logits", _double_array(logits))
        .withColumn(
            "odds", F.transform("logits", lambda x: F.exp(x - F.array_max("logits")))
        )
        .withColumn("all_odds", F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x))
        .select(
            F.struct("id", "content").alias("key"),
            "n_rows",
            "n_tokens",
            F.transform("odds", lambda x: x / F.col("all_odds")).alias("posteriors"),
        )
    )


def _compute_token_targets(
    corpus_tokens: Mapping[str, float], weights: Mapping[str, float]
) -> list[float]:
    weighted_domains = [domain for domain in corpus_tokens if domain in weights]
    total_weight = sum(weights[domain] for domain in weighted_domains)
    tokens_per_weight = (
        sum(corpus_tokens[domain] for domain in weighted_domains) / total_weight
        if total_weight
        else 0.0
    )
    return [
        tokens_per_weight * weights[name] if name in weights else corpus_tokens[name]
        for name in corpus_tokens
    ]


def _compute_expected_tokens(
    df: DataFrame, rate: Column, num_domains: int
) -> list[float]:
    """Return the expected token count for each domain at the given sampling rates."""
    if not num_domains:
        return []
    weighted_df = df.select(
        (rate * F.col("n_rows") * F.col("n_tokens")).alias("drawn"), "posteriors"
    )
    domain_totals = [
        F.sum(F.col("drawn") * F.col("posteriors")[i]) for i in range(num_domains)
    ]
    return [tokens or 0.0 for tokens in weighted_df.agg(*domain_totals).first()]


def _run_gradient_descent(
    df: DataFrame,
    corpus_tokens: list[float],
    targets: list[float],
    max_rate: float,
    tolerance: float,
    max_steps: int,
) -> tuple[DataFrame, list[float]]:
    """Minimize the sum of `(expected - target)^2 / corpus_tokens` over the `rate` column.

    Each document's gradient is divided by its token count, so a step size of 1 never overshoots.
    Each step runs one aggregation that returns a value per domain. Rates are computed lazily from
    the gradients since the last checkpoint and materialized every `STEPS_PER_CHECKPOINT` steps.
    """

    def apply_gradient(rate: Column, gradient: Column) -> Column:
        update = sum(F.col("posteriors")[i] * gradient[i] for i in range(len(targets)))
        return F.least(F.greatest(rate - update, F.lit(0.0)), F.lit(float(max_rate)))

    rate, gradients = F.col("rate"), []
    expected = _compute_expected_tokens(df, rate, len(targets))
    for _ in range(max_steps if sum(corpus_tokens) else 0):
        domain_stats = zip(expected, targets, corpus_tokens)
        gradients.append(
            F.lit(
                [
                    (achieved - target) / max(size, 1.0)
                    for achieved, target, size in domain_stats
                ]
            )
        )
        rate = F.aggregate(F.array(*gradients), F.col("rate"), apply_gradient)
        if len(gradients) == STEPS_PER_CHECKPOINT:
            df, rate, gradients = (
                materialize(df.withColumn("rate", rate)),
                F.col("rate"),
                [],
            )
        previous = expected
        expected = _compute_expected_tokens(df, rate, len(targets))
        changes = zip(previous, expected, targets)
        if all(
            abs(new - old) <= tolerance * (target or sum(targets))
            for old, new, target in changes
        ):
            break
    return df.withColumn("rate", rate), expected
