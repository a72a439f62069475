"""URL filtering with allow/block rules, falling back to a token-based classifier.

Host names often concatenate words, as in `bestonlinecasino`. A unigram model segments them with
the Viterbi algorithm, and multinomial naive Bayes scores the host and path tokens. Both models are
DataFrames applied through joins, so they keep their full training vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.sources.folders import materialize

ALLOW, BLOCK = "allow", "block"

# Per-letter segmentation cost of an out-of-vocabulary word.
LETTER_COST = 2.5

_TOKEN_KEYS = ["side", "word"]
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    """An allow or block rule matching a lowercase host, its subdomains and a `path` prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True, eq=False)
class Segmenter:
    """A unigram model: the `cost` (negative log probability) per `word`, and the word lengths.

    An out-of-vocabulary word costs `unknown_cost` (the cost of the rarest known word) plus
    `LETTER_COST` per letter.
    """

    costs: DataFrame
    lengths: list[int]
    unknown_cost: float


@dataclass(frozen=True, eq=False)
class UrlClassifier:
    """A naive Bayes model in log odds of blocking: `prior` and a `weight` per `side` and `word`."""

    prior: float
    weights: DataFrame


def extract_url_host(url: Column) -> Column:
    """Extract the host from the first `://` to `/`, `?` or `#`, lowercasing A-Z; empty if none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER)


def extract_url_path(url: Column) -> Column:
    """Extract the path between the host and `?` or `#`; empty if the URL has no `://`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def fit_segmenter(texts: DataFrame, *, text_col: str = "text") -> Segmenter:
    """Fit a unigram model on all words in `texts`. Null and empty texts are ignored."""
    counts = materialize(
        texts.select(F.explode(_extract_letter_runs(F.col(text_col))).alias("word"))
        .groupBy("word")
        .count()
    )
    total, min_count, lengths = counts.select(
        F.sum("count"), F.min("count"), F.collect_set(F.length("word"))
    ).first()
    costs = counts.select("word", F.log((total or 1) / F.col("count")).alias("cost"))
    return Segmenter(
        costs, sorted(lengths), math.log(total / min_count) if total else 1.0
    )


def viterbi_segment(
    name: str, costs: Mapping[str, float], unknown_cost: float
) -> list[str]:
    """Return the minimum-cost segmentation of `name`, given the `costs` of its known words."""
    lengths = sorted(set(map(len, costs)))
    best, best_unknown_start = [(0.0, 0)], (0.0, 0)
    for end in range(1, len(name) + 1):
        starts = [end - n for n in lengths if n <= end and name[end - n : end] in costs]
        known_candidates = [
            (best[start][0] + costs[name[start:end]], start) for start in starts
        ]
        unknown_candidate = (
            best_unknown_start[0] + unknown_cost + LETTER_COST * end,
            best_unknown_start[1],
        )
        best.append(min([unknown_candidate, *known_candidates]))
        best_unknown_start = min(
            best_unknown_start, (best[end][0] - LETTER_COST * end, end)
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def tokenize_urls(
    urls: DataFrame, segmenter: Segmenter, *, url_col: str = "url"
) -> DataFrame:
    """Materialize the tokens of each distinct URL as `(url_key, side, position, word)`.

    `side` is 'host' or 'path'. Letter runs are deduplicated across URLs, so each is segmented once.
    """
    host = F.col("host")
    path = F.coalesce(F.try_url_decode("path"), "path")
    letter_runs = materialize(
        _parse_urls(urls, url_col)
        .distinct()
        .select("url_key", F.stack(F.lit(2), F.lit("host"), host, F.lit("path"), path))
        .toDF("url_key", "side", "text")
        .select(
            "url_key",
            "side",
            F.posexplode(_extract_letter_runs(F.col("text"))).alias("run", "name"),
        )
    )
    segmented = materialize(
        _segment_names(materialize(letter_runs.select("name").distinct()), segmenter)
    )
    return materialize(
        letter_runs.join(segmented, "name")
        .select("url_key", "side", "run", F.posexplode("words").alias("in_run", "word"))
        .select("url_key", "side", F.struct("run", "in_run").alias("position"), "word")
    )


def label_by_rules(
    urls: DataFrame, rules: Sequence[UrlRule], *, url_col: str = "url"
) -> DataFrame:
    """Return `(url, blocked)` training rows for the URLs that match a rule."""
    parsed = _parse_urls(urls, url_col, F.col(url_col).alias("url"))
    return parsed.select(
        "url", (_match_longest_rule(rules)["verdict"] == BLOCK).alias("blocked")
    ).dropna()


def fit_url_classifier(
    labelled: DataFrame,
    tokens: DataFrame,
    *,
    smoothing: float = 1.0,
    url_col: str = "url",
    label_col: str = "blocked",
) -> UrlClassifier:
    """Fit naive Bayes on `tokens`, the `tokenize_urls` output, which must cover all labelled URLs.

    Host and path tokens are separate features. Rows with a null label are ignored, and duplicate
    rows count each time. With no training rows, every URL gets a probability of 0.5.
    """
    blocked = F.col(label_col).cast("boolean").alias("blocked")
    label_counts = materialize(
        _parse_urls(labelled, url_col, blocked)
        .dropna(subset="blocked")
        .groupBy("url_key")
        .agg(
            F.count_if("blocked").alias("bad"),
            F.count_if(~F.col("blocked")).alias("good"),
        )
    )
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in ("bad", "good")]
    token_counts = materialize(
        tokens.join(label_counts, "url_key").groupBy(*_TOKEN_KEYS).agg(*sums)
    )
    n_blocked_urls, n_allowed_urls = label_counts.select(*sums).first()
    n_blocked_tokens, n_allowed_tokens, vocab_size = token_counts.select(
        *sums, F.count("*")
    ).first()

    def log_likelihood(count_col: str, total: int) -> Column:
        return F.log((F.col(count_col) + smoothing) / (total + smoothing * vocab_size))

    weight = log_likelihood("bad", n_blocked_tokens) - log_likelihood(
        "good", n_allowed_tokens
    )
    prior = math.log((n_blocked_urls + 1) / (n_allowed_urls + 1))
    return UrlClassifier(
        prior, token_counts.select(*_TOKEN_KEYS, weight.alias("weight"))
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    tokens: DataFrame,
    *,
    block_above: float = 0.5,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return each page's id, `host`, `path`, `rule`, `verdict`, `block_chance` and `host_words`.

    The longest matching rule applies, with ties broken by rule order. If none matches, `rule` is
    null and the URL is blocked when the probability from its `tokenize_urls` tokens exceeds
    `block_above`.

    A null URL or one without `://` has an empty host and path, and is scored by the prior alone.
    Long URLs are not truncated. Returns one row per input row, including duplicates and null ids;
    empty input gives no rows.
    """
    host_token = F.when(F.col("side") == "host", F.struct("position", "word"))
    url_scores = materialize(
        tokens.join(classifier.weights, _TOKEN_KEYS, "left")
        .groupBy("url_key")
        .agg(
            F.sum("weight").alias("weight"),
            F.sort_array(F.collect_list(host_token)).alias("listed"),
        )
    )
    block_probability = (
        1 + F.tanh((classifier.prior + F.zeroifnull("weight")) / 2)
    ) / 2
    predicted_verdict = F.when(block_probability > block_above, BLOCK).otherwise(ALLOW)
    return (
        _parse_urls(pages, url_col, F.col(id_col).alias("id"))
        .join(url_scores, "url_key", "left")
        .withColumn("ruling", _match_longest_rule(rules))
        .select(
            F.col("id").alias(id_col),
            "host",
            "path",
            "ruling.rule",
            F.coalesce("ruling.verdict", predicted_verdict).alias("verdict"),
            block_probability.alias("block_chance"),
            F.coalesce("listed.word", F.array()).alias("host_words"),
        )
    )


def _parse_urls(urls: DataFrame, url_col: str, *passthrough_cols: Column) -> DataFrame:
    url = F.col(url_col)
    parsed = urls.select(
        *passthrough_cols,
        extract_url_host(url).alias("host"),
        extract_url_path(url).alias("path"),
    )
    return parsed.withColumn("url_key", F.unhex(F.md5(F.concat("host", "path"))))


def _extract_letter_runs(text: Column) -> Column:
    """Split the text into lowercase runs of consecutive letters."""
    return F.array_remove(F.split(F.lower(text), r"\P{L}+"), "")


def _segment_names(names: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Segment each distinct `name` into `words`, looking up substring costs with a join."""
    lengths = segmenter.lengths
    unknown_cost = segmenter.unknown_cost

    @F.arrow_udf("array<string>")
    def extract_substrings(batch: pa.Array) -> pa.Array:
        substrings = (
            sorted(
                {
                    name[start : start + n]
                    for n in lengths
                    for start in range(len(name) - n + 1)
                }
            )
            for name in batch.to_pylist()
        )
        return pa.array(substrings, pa.list_(pa.string()))

    @F.arrow_udf("array<string>")
    def segment_batch(batch: pa.Array, cost_maps: pa.Array) -> pa.Array:
        rows = zip(batch.to_pylist(), cost_maps.to_pylist())
        segmentations = (
            viterbi_segment(name, dict(costs or ()), unknown_cost)
            for name, costs in rows
        )
        return pa.array(segmentations, pa.list_(pa.string()))

    keyed_names = names.withColumn("name_key", F.xxhash64("name"))
    costs_by_name = (
        keyed_names.select(
            "name_key", F.explode_outer(extract_substrings("name")).alias("word")
        )
        .join(segmenter.costs.hint("merge"), "word")
        .groupBy("name_key")
        .agg(F.map_from_entries(F.collect_set(F.struct("word", "cost"))).alias("known"))
    )
    words = segment_batch("name", "known").alias("words")
    return keyed_names.join(costs_by_name, "name_key", "left").select("name", words)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest rule matching `host` and `path`, or null."""
    host, cases = F.col("host"), []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {rule.verdict}")
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        cases.append(
            F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)
        )
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))
