"""Tests for URL rules, hostname segmentation and the URL classifier. All URLs are synthetic."""

import itertools
import math
import random

import pytest

from crowdgauge.llm import url_filter
from crowdgauge.llm.settings import URL_RULES
from crowdgauge.llm.url_filter import LETTER_COST, UrlRule, viterbi_segment
from tests.llm.corpus import table
from tests.rows import values


def pages(spark, urls):
    return table(spark, enumerate(urls), "page_id long, url string")


@pytest.fixture(scope="module")
def judge(spark):
    """Return a function that classifies pages using rules and `(url, blocked)` training data."""
    texts = [
        ("Lucky slots, lucky garden; rose garden.",),
        ("Win ads, bets",),
        (None,),
        ("",),
    ]
    segmenter = url_filter.fit_segmenter(table(spark, texts, "text string"))

    def run(pages_df, rules=(), examples=()):
        labelled_df = table(spark, examples, "url string, blocked boolean")
        tokens = url_filter.tokenize_urls(
            pages_df.select("url").union(labelled_df.select("url")), segmenter
        )
        classifier = url_filter.fit_url_classifier(labelled_df, tokens)
        return url_filter.classify_urls(pages_df, rules, classifier, tokens)

    return run


def test_viterbi_finds_minimum_cost_segmentation():
    rng = random.Random(0)
    costs = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): rng.uniform(1, 9)
        for _ in range(25)
    }

    def total_cost(words):
        return sum(costs.get(word, 9 + LETTER_COST * len(word)) for word in words)

    for _ in range(100):
        name = "".join(rng.choices("abcd", k=rng.randint(1, 9)))
        positions = range(1, len(name))
        cut_sets = itertools.chain(
            *(itertools.combinations(positions, n) for n in range(len(name)))
        )
        splits = (
            [name[a:b] for a, b in itertools.pairwise([0, *cuts, len(name)])]
            for cuts in cut_sets
        )
        actual = viterbi_segment(name, costs, 9)
        assert "".join(actual) == name and total_cost(actual) == pytest.approx(
            min(map(total_cost, splits))
        )


def test_classifier_learns_blocked_token_and_allows_unseen_tokens(spark, judge):
    examples = [
        (f"http://{name}.test/", "slots" in name)
        for name in ("luckyslots", "slotsgarden")
    ]
    examples += [
        (f"http://{name}.test/", False)
        for name in ("rosegarden", "luckyrose", "garden")
    ]
    urls = [
        f"http://{host}/" for host in ("WinSlots24.org", "salads.org", "alphabets.org")
    ]
    rows = judge(pages(spark, urls), examples=examples).orderBy("page_id").collect()
    assert rows[0].host_words == ["win", "slots", "org"]
    assert [row.verdict for row in rows] == ["block", "allow", "allow"]


def test_scores_match_multinomial_naive_bayes(spark, judge):
    rows = [
        ("a://luckyslots/w%69n", True),
        *[("a://rosegarden/", False)] * 2,
        ("a://rose/", None),
    ]
    classified_df = judge(
        pages(spark, ["a://slotslucky.test/", "a://luckygarden/"]), examples=rows
    )
    # Add-one smoothing over a five-token vocabulary: three occurrences are blocked, four allowed.
    prior_odds = 2 / 3
    lucky_ratio = (2 / 8) / (1 / 9)
    garden_ratio = (1 / 8) / (3 / 9)
    odds = [
        prior_odds * lucky_ratio * lucky_ratio,
        prior_odds * lucky_ratio * garden_ratio,
    ]
    rows = classified_df.orderBy("page_id").collect()
    assert [row.block_chance for row in rows] == pytest.approx(
        [x / (1 + x) for x in odds]
    )
    assert [(row.rule, row.verdict) for row in rows] == [
        (None, "block"),
        (None, "allow"),
    ]


def test_longest_matching_rule_takes_precedence(spark, judge):
    cases = {
        "http://A.Example.COM/en/1?x=/#": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "a://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "x://net/es/a://b\n": ("net", "/es/a://b\n", "net/es/", "block"),
        "http://example.net:80/fr/": ("example.net:80", "/fr/", None, "allow"),
        "://É.Net#/fr/": ("É.net", "", None, "allow"),
        "example.net/fr/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = judge(pages(spark, cases), URL_RULES)
    assert [row[1:5] for row in values(classified_df)] == list(cases.values())


def test_handles_long_urls_null_ids_tied_rules_and_empty_input(spark, judge):
    long_url = f"http://{'rose' * 5000}.test/{'a/' * 100_000}"
    pages_df = table(spark, [(None, long_url)] * 2, "page_id long, url string")
    tied_rules = [UrlRule("block", "test"), UrlRule("allow", "test")]
    for row in (results := judge(pages_df, tied_rules).collect()):
        assert row.verdict == "block"
        assert (len(row.path), row.host_words.count("rose")) == (200_001, 5000)
        assert math.isclose(row.block_chance, 0.5)
    assert len(results) == 2
    assert judge(pages(spark, []), tied_rules).isEmpty()
