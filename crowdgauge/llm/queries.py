"""Corpus operators configured with production settings, as functions of `(spark, data_dir)`.

`data_dir` contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic), `embeddings` (vec_id, embedding) and `pages` (page_id, url, html), each as `<name>.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdgauge.llm import settings
from crowdgauge.llm.embedding_dedup import cluster_duplicate_embeddings
from crowdgauge.llm.frames import bounded_sample
from crowdgauge.llm.jaccard_join import jaccard_join
from crowdgauge.llm.language_id import fit_language_identifier, identify_languages
from crowdgauge.llm.mixing import Mixture, fit_domain_classifier, fit_mixture
from crowdgauge.llm.neighbour_search import build_index, search
from crowdgauge.llm.packing import pack_documents
from crowdgauge.llm.secret_scan import BASE_RULES, scan_secrets
from crowdgauge.llm.substring_dedup import remove_repeated_substrings
from crowdgauge.llm.token_counts import count_tokens
from crowdgauge.llm.tokenizing import resolve_tokenizer_path
from crowdgauge.llm.toxicity import fit_toxicity_model, score_toxicity
from crowdgauge.llm.url_filter import (
    fit_segmenter,
    fit_url_classifier,
    classify_urls,
    label_by_rules,
    tokenize_urls,
)
from crowdgauge.sources.folders import create_scratch_folder


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 25% of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _fold_id(4) == 2
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"),
        "cross_entropy",
        "rejected",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of 3-word shingles (threshold 0.9)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard_join(docs, shingle_words=3, threshold=0.9)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, returning base-rule counts and a digest, plus all matched spans."""
    docs = read_corpus_table(spark, data_dir, "documents")
    findings_df = scan_secrets(
        docs, create_scratch_folder(spark, "ledger"), key_cols=["doc_id"]
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum."""
    return build_training_sequences(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("token_ids")


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sampling rates fitted to the target domain weights."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_production_mixture(docs, labels).rates.select(
        F.col("key.id").alias("doc_id"), "n_tokens", "rate", "copies", "posteriors"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out 20% of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _fold_id(5) == 0
    return score_toxicity(
        docs, fit_toxicity_model(docs, labels.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("hits").alias("n_hits"),
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.9 and select one to keep per cluster."""
    return cluster_duplicate_embeddings(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The word segmenter is trained on page text with HTML tags stripped, and the classifier on labels
    generated by the URL rules.
    """
    pages = read_corpus_table(spark, data_dir, "pages")
    segmenter = fit_segmenter(
        pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    )
    rules = settings.URL_RULES
    tokens = tokenize_urls(pages, segmenter)
    classifier = fit_url_classifier(label_by_rules(pages, rules), tokens)
    classified_df = classify_urls(
        pages, rules, classifier, tokens, block_above=settings.URL_BLOCK_THRESHOLD
    )
    return classified_df.withColumn("host_words", F.array_join("host_words", " "))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts_df = count_tokens(docs, resolve_tokenizer_path(settings.TOKENIZER_FILENAME))
    return counts_df.withColumn(
        "over_limit", F.col("n_tokens") > settings.CONTEXT_TOKENS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100+ bytes, returning per-document counts and a digest of the remaining text."""
    deduplicated_df = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=100
    )
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack `docs` with the production tokenizer, returning chunks with token ids and their CRC-32."""
    chunks = pack_documents(
        docs,
        resolve_tokenizer_path(settings.TOKENIZER_FILENAME),
        end_id=settings.END_OF_DOCUMENT_ID,
        sequence_length=settings.SEQUENCE_TOKENS,
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def fit_production_mixture(
    docs: DataFrame, labels: DataFrame, max_examples: int = settings.MAX_DOMAIN_EXAMPLES
) -> Mixture:
    """Fit the production mixture, training the domain classifier on at most `max_examples` labels.

    A labelled document's domain is its language, or the noise domain if its `quality` is 0.
    """
    sampled_labels = bounded_sample(
        labels.select("doc_id", "quality").dropna(), max_examples, "doc_id"
    )
    domain = F.when(F.col("quality") == 0, settings.NOISE_DOMAIN).otherwise(
        F.col("lang")
    )
    examples = docs.select("doc_id", "text", "lang").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    classifier = fit_domain_classifier(examples.withColumn("domain", domain))
    return fit_mixture(docs, classifier, settings.DOMAIN_WEIGHTS)


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
