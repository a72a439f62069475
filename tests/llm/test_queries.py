"""Tests for the built-in corpus queries and the pipeline, using the shared test tables."""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crowdgauge.llm import queries, settings, url_filter
from crowdgauge.llm.vectors import normalize_rows
from crowdgauge.sources.folders import materialize
from tests.llm.corpus import table
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.llm.test_tokens import reference_token_ids
from tests.rows import values


def stored(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def join_with_input(result_df, data_dir, table_name):
    return result_df.toArrow().to_pandas().merge(stored(data_dir, table_name))


def test_predicts_language_of_held_out_documents(spark, medium_data):
    rows = join_with_input(
        queries.document_languages(spark, medium_data), medium_data, "documents"
    )
    assert list(rows.held_out) == [zlib.crc32(b"%d" % n) % 4 == 2 for n in rows.doc_id]
    assert (rows.lang_pred == rows.lang)[rows.held_out].mean() > 0.98
    assert rows.score.between(0, 1).all() and rows.rejected.mean() < 0.01


def test_flags_held_out_toxic_documents_with_few_false_positives(spark, medium_data):
    rows = join_with_input(
        queries.document_toxicity(spark, medium_data), medium_data, "labels"
    )
    assert list(rows.held_out) == [zlib.crc32(b"%d" % n) % 5 == 0 for n in rows.doc_id]
    flag_rates = rows[rows.held_out].groupby("toxic").predicted.mean()
    assert flag_rates[0] < 0.03 and flag_rates[1] > 0.5


def test_similar_documents_match_brute_force(spark, small_data):
    texts = stored(small_data, "documents").sort_values("doc_id").text
    assert values(queries.similar_documents(spark, small_data)) == brute_force_clusters(
        texts, 3, 0.9
    )


def test_token_counts_and_checksums_match_reference_tokenizer(spark, small_data):
    docs = join_with_input(
        queries.document_token_counts(spark, small_data), small_data, "documents"
    )
    token_ids_by_doc = dict(
        zip(docs.doc_id, reference_token_ids(settings.TOKENIZER_FILENAME, docs.text))
    )
    assert list(docs.n_tokens) == [
        len(token_ids) for token_ids in token_ids_by_doc.values()
    ]
    assert list(docs.over_limit) == [
        len(token_ids) > 1024 for token_ids in token_ids_by_doc.values()
    ]
    pieces = queries.packed_pieces(spark, small_data).collect()
    assert sum(piece.length for piece in pieces) == docs.n_tokens.sum() + len(docs)
    for piece in pieces:
        token_ids = np.array([*token_ids_by_doc[piece.doc_id], 1], "<u4")[
            piece.start :
        ][: piece.length]
        assert piece.ids_crc32 == zlib.crc32(token_ids.tobytes())


def test_mixing_rates_achieve_production_weights(spark, medium_data):
    rows = queries.mixing_rates(spark, medium_data).collect()
    total_tokens = sum(row.n_tokens for row in rows)
    for domain, weight in settings.DOMAIN_WEIGHTS.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * row.posteriors[domain] for row in rows
        )
        assert expected_tokens / total_tokens == pytest.approx(weight, abs=0.001)


def test_embedding_queries_agree_with_brute_force(spark, medium_data):
    rows = stored(medium_data, "embeddings").sort_values("vec_id")
    unit_vectors = normalize_rows(np.stack(rows.embedding).astype(float))
    similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))
    expected = {
        (q, n)
        for q in range(0, len(unit_vectors), 50)
        for n in np.argsort(-similarities[q])[:5]
    }
    actual = values(
        queries.nearest_embeddings(spark, medium_data), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)
    link_counts = values(
        queries.duplicate_embeddings(spark, medium_data), "vec_id", "n_links"
    )
    assert link_counts == list(enumerate((similarities >= 0.9).sum(axis=1)))


def test_url_block_probabilities_match_reference_naive_bayes(spark, small_data):
    def extract_words(text):
        return re.findall(r"[^\W\d_]+", text.lower())

    rows = join_with_input(queries.url_verdicts(spark, small_data), small_data, "pages")
    word_counts = Counter(
        word
        for html in rows.html
        for word in extract_words(re.sub("<[^<>]*>", " ", html))
    )
    costs = dict(
        zip(
            word_counts,
            np.log(word_counts.total() / np.array(list(word_counts.values()))),
        )
    )

    def tokenize_url(row):
        letter_runs = [
            (component, run)
            for component in ("host", "path")
            for run in extract_words(getattr(row, component))
        ]
        max_cost = max(costs.values())
        return [
            (component, w)
            for component, run in letter_runs
            for w in url_filter.viterbi_segment(run, costs, max_cost)
        ]

    rule_matches = [
        rows[rows.rule.notna() & (rows.verdict == verdict)]
        for verdict in ("block", "allow")
    ]
    block_counts, allow_counts = (
        Counter(t for row in group.itertuples() for t in tokenize_url(row))
        for group in rule_matches
    )
    vocab_size = len(block_counts + allow_counts)
    for row in rows.itertuples():
        odds = (len(rule_matches[0]) + 1) / (len(rule_matches[1]) + 1)
        for token in filter((block_counts + allow_counts).get, tokenize_url(row)):
            odds *= (block_counts[token] + 1) / (block_counts.total() + vocab_size)
            odds /= (allow_counts[token] + 1) / (allow_counts.total() + vocab_size)
        assert row.block_chance == pytest.approx(odds / (1 + odds))


def test_classifies_held_out_hosts_and_allows_unknown_hosts(spark, large_data):
    unknown_host_rows = [("http://salads.org/", None), ("http://alphabets.org/", None)]
    unknown_hosts_df = spark.createDataFrame(
        unknown_host_rows, "url string, blocked boolean"
    )
    pages = queries.read_corpus_table(spark, large_data, "pages")
    labelled_df = url_filter.label_by_rules(pages, settings.URL_RULES)
    segmenter = url_filter.fit_segmenter(pages, text_col="html")
    tokens = url_filter.tokenize_urls(labelled_df.union(unknown_hosts_df), segmenter)
    is_held_out = F.crc32(url_filter.extract_url_host(F.col("url"))) % 3 == 0
    classified_df = url_filter.classify_urls(
        labelled_df.where(is_held_out).union(unknown_hosts_df),
        [],
        url_filter.fit_url_classifier(labelled_df.where(~is_held_out), tokens),
        tokens,
        block_above=settings.URL_BLOCK_THRESHOLD,
        id_col="blocked",
    )
    outcomes = Counter(values(classified_df, "blocked", "verdict"))
    assert outcomes.pop((None, "allow")) == 2 and outcomes[True, "block"] > 5
    assert outcomes[True, "block"] + outcomes[False, "allow"] > 0.9 * outcomes.total()


def test_pipeline_runs_on_empty_tables(spark, small_data, tmp_path):
    for name in ("documents", "labels"):
        queries.read_corpus_table(spark, small_data, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
