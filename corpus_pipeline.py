"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)` and processes the full output of the previous stage. All
but the last preserve the columns of `docs`, including extra ones. Empty input yields empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from crowdgauge.llm.jaccard_join import drop_near_duplicates
from crowdgauge.llm.language_id import (
    fit_language_identifier,
    filter_identified_documents,
)
from crowdgauge.llm.mixing import apply_mixture
from crowdgauge.llm.queries import (
    fit_production_mixture,
    read_corpus_table,
    build_training_sequences,
)
from crowdgauge.llm.secret_scan import redact_secrets
from crowdgauge.session import get_session
from crowdgauge.sources.folders import finished_step, create_scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that match none of the languages learned from the `lang` column.

    Null texts and texts with no letters are dropped, as are all rows if none has a language label.
    Each row is classified on its full text only, so other null columns and duplicates don't matter.
    """
    return filter_identified_documents(docs, fit_language_identifier(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Duplicate rows are
    kept once. Rows with no words or no id never match and are kept. Very long texts are compared in
    full, and ties on id within a cluster are broken by hash.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def blank_out_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update `n_chars`.

    No rows are dropped or merged. Rows without secrets, including null texts, are unchanged. Very
    long texts are scanned in full, and rows with a duplicate id or text are each redacted.
    """
    ledger_dir = create_scratch_folder(spark, "ledger")
    return redact_secrets(docs, ledger_dir, key_cols=["doc_id"], length_col="n_chars")


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the domain weights, preserving the total size.

    Domains are learned from the `labels` table. Upsampled documents keep their id. A text with no
    words is sampled like an average one, and if no document is labelled, each is kept once. Very
    long texts count in full, and rows with the same id and text are sampled together. A warning is
    issued if a target weight cannot be reached.
    """
    return apply_mixture(
        docs, fit_production_mixture(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize and pack every row, including duplicates.

    A null or empty text becomes a single end token. Very long texts are split into several chunks.
    Rows with the same id each get their own chunks.
    """
    return build_training_sequences(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", blank_out_secrets),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the packed chunks.

    Each stage writes Parquet to `<output_dir>/<stage>`, which the next stage reads. `output_dir`
    defaults to a new directory under `spark.checkpoint.dir`.
    """
    output_dir = output_dir or create_scratch_folder(spark, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with finished_step():
            stage(spark, docs, data_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("input", help="the folder of the tables documents and labels")
    parser.add_argument("output", help="a new folder for the result of each stage")
    args = parser.parse_args()
    run(get_session("corpus pipeline"), args.input, args.output)
