"""Language identification with one character language model per language.

Each text is normalized to lowercase words separated by single spaces. The predicted language is
the one whose model has the lowest cross-entropy, in bits per character.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm.batches import (
    Batches,
    rebatch_by_bytes,
    to_code_points,
    from_byte_buffers,
    hash_columns,
    lengths_to_offsets,
    to_byte_buffers,
)
from crowdgauge.llm.frames import (
    compute_text_features,
    map_batches,
    text_of,
    approx_sample,
    hash_to_uniform,
)
from crowdgauge.llm.kneser_ney import CharacterModel, fit_model, compute_surprisal

UNDETERMINED = "und"

CALIBRATION_FOLDS = 10
LABEL_NOISE_RATE = 0.01
WINDOW_CHARACTERS = 1 << 20
MAX_BUFFERED_CHARACTERS = 4 * WINDOW_CHARACTERS

_SPACE = ord(" ")


@dataclass(frozen=True, eq=False)
class LanguageIdentifier:
    """Alphabetically sorted languages with their models and calibration parameters.

    `ceilings` holds each language's rejection threshold: the maximum accepted bits per character.
    `sharpness` is the inverse temperature that converts cross-entropy differences to probabilities.
    """

    order: int
    languages: list[str]
    models: list[CharacterModel]
    ceilings: np.ndarray
    sharpness: float


def fit_language_identifier(
    labelled: DataFrame,
    *,
    order: int = 4,
    false_rejections: float = 0.001,
    max_examples: int = 200_000,
    max_calibration_rows: int = 20_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageIdentifier:
    """Fit a character-level Kneser-Ney model of the given `order` for each language.

    Each language is trained on at most about `max_examples` texts, sampled by hash. Texts are not
    truncated, and no n-grams are pruned.

    For calibration, a holdout of 10% of the texts, capped at `max_calibration_rows`, is scored
    forwards and reversed by models trained without it. A language's rejection threshold is one
    third of the way from the median cross-entropy of its texts to that of the reversed texts, which
    have the same letters but are not real language. The threshold is raised if the false rejection
    rate would exceed `false_rejections`.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    rows = labelled.select(
        F.col(lang_col).cast("string").alias("lang"), text_of(text_col)
    )
    langs_over_limit = (
        rows.groupBy("lang").count().filter(F.col("count") > max_examples).collect()
    )
    sample_rates = [
        F.when(F.col("lang") == lang, max_examples / count)
        for lang, count in langs_over_limit
    ]
    examples = (
        rows.filter(F.col("lang").isNotNull())
        .filter(hash_to_uniform("lang", "text") < F.coalesce(*sample_rates, F.lit(1.0)))
        .withColumn("draw", F.xxhash64("text"))
        .withColumn("held", F.pmod("draw", F.lit(CALIBRATION_FOLDS)) == 0)
    )
    counts = _count_ngrams(examples, order).toArrow()

    languages = sorted(counts["lang"].unique().to_pylist())
    models, calibration_models = [], []
    for language in languages:
        lang_counts = counts.filter(pc.equal(counts["lang"], language))
        ngrams = (
            to_byte_buffers(lang_counts["gram"].combine_chunks())[0]
            .view("<u4")
            .reshape(-1, order)
        )
        models.append(fit_model(ngrams, lang_counts["n"].to_numpy()))
        calibration_models.append(
            fit_model(ngrams, lang_counts["n_not_held"].to_numpy())
        )

    labels, entropies, reversed_entropies, lengths = _score_holdout(
        examples, languages, calibration_models, order, max_calibration_rows
    )
    thresholds = [
        _fit_rejection_threshold(
            entropies[labels == i, i],
            reversed_entropies[labels == i, i],
            false_rejections,
        )
        for i in range(len(languages))
    ]
    inverse_temperature = _fit_inverse_temperature(labels, entropies, lengths)
    return LanguageIdentifier(
        order, languages, models, np.array(thresholds), inverse_temperature
    )


def identify_languages(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    *,
    min_confidence: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, `language`, `confidence`, `cross_entropy` and `rejected` flag.

    A text is rejected if its cross-entropy, in bits per character, exceeds its language's rejection
    threshold, as with gibberish and unknown languages, or if its confidence is below
    `min_confidence`. Rejected texts still get the closest language. Ties are broken alphabetically.

    Null texts and texts without letters are labelled `und` and rejected, with confidence 0 and null
    cross-entropy. The same applies to all texts if the identifier has no languages. Long texts are
    not truncated. Each input row produces one output row, including duplicates and rows with a null
    id, and empty input produces empty output.
    """
    schema = (
        "language string, confidence double, cross_entropy double, rejected boolean"
    )
    return compute_text_features(
        docs,
        id_col,
        text_col,
        schema,
        lambda texts: _classify_texts(texts, identifier, min_confidence),
    )


def filter_identified_documents(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    *,
    min_confidence: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that `identify_languages` does not reject, unchanged and without a shuffle."""

    @F.arrow_udf("boolean")
    def is_rejected(texts: pa.Array) -> pa.Array:
        batches = rebatch_by_bytes([pa.record_batch({"text": texts})])
        rejection_masks = [
            _classify_texts(batch["text"], identifier, min_confidence)[-1]
            for batch in batches
        ]
        return pa.array(np.concatenate([np.zeros(0, bool), *rejection_masks]))

    return docs.filter(~is_rejected(text_of(text_col)))


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    def count_partition(batches: Batches) -> Batches:
        for (lang, is_holdout), texts in _batch_by_language_and_fold(batches):
            for _, ngrams, ngram_idx in _iter_ngram_windows(
                _encode_texts(texts, order)[0], order
            ):
                is_valid = ~_is_padding(ngrams)
                size = int(is_valid.sum())
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, size),
                        "held": pa.repeat(is_holdout, size),
                        "gram": from_byte_buffers(
                            ngrams[is_valid].ravel(), np.arange(size + 1) * order
                        ),
                        "n": np.bincount(ngram_idx)[is_valid],
                    }
                )

    train_count = F.when(F.col("held"), 0).otherwise(F.col("n"))
    return (
        map_batches(
            examples, count_partition, "lang string, held boolean, gram binary, n long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"), F.sum(train_count).alias("n_not_held"))
    )


def _batch_by_language_and_fold(
    batches: Batches,
) -> Iterator[tuple[tuple[str, bool], list[str]]]:
    """Buffer texts by language and fold, flushing the largest buffer when over the total limit."""
    buffers, sizes = defaultdict(list), Counter()
    for batch in rebatch_by_bytes(batches):
        for row in batch.to_pylist():
            buffers[row["lang"], row["held"]].append(row["text"])
            sizes[row["lang"], row["held"]] += len(row["text"]) + 1
        while sizes.total() > MAX_BUFFERED_CHARACTERS:
            largest_key = max(sizes, key=sizes.get)
            del sizes[largest_key]
            yield largest_key, buffers.pop(largest_key)
    yield from buffers.items()


def _score_holdout(
    examples: DataFrame,
    languages: list[str],
    models: list[CharacterModel],
    order: int,
    limit: int,
) -> tuple[np.ndarray, ...]:
    """Score up to `limit` distinct holdout texts.

    Return their labels, forward cross-entropies, reversed cross-entropies and lengths.
    """

    def score_batch(batch: pa.Array) -> list:
        texts = batch.to_pylist()
        entropies, lengths = _compute_cross_entropies(texts, models, order)
        reversed_entropies, _ = _compute_cross_entropies(
            [text[::-1] for text in texts], models, order
        )
        return [entropies.tolist(), reversed_entropies.tolist(), lengths]

    holdout = examples.filter(F.col("held") & F.col("lang").isin(languages))
    keyed_texts = approx_sample(holdout, limit, "draw").select(
        F.struct("lang", "draw").alias("key"), "text"
    )
    schema = "forwards array<double>, backwards array<double>, length long"
    scores = compute_text_features(keyed_texts, "key", "text", schema, score_batch)
    sample = (
        scores.filter("length > 0")
        .dropDuplicates(["key"])
        .orderBy("key.draw")
        .take(limit)
    )
    shape = len(sample), len(languages)
    return (
        np.array([languages.index(row.key.lang) for row in sample], int),
        np.reshape([row.forwards for row in sample], shape),
        np.reshape([row.backwards for row in sample], shape),
        np.array([row.length for row in sample]),
    )


def _fit_rejection_threshold(
    entropies: np.ndarray, reversed_entropies: np.ndarray, false_rejections: float
) -> float:
    """Return a language's maximum accepted cross-entropy, or infinity if it has no holdout texts."""
    if not len(entropies):
        return np.inf
    base_threshold = (2 * np.median(entropies) + np.median(reversed_entropies)) / 3
    return max(
        base_threshold, np.quantile(entropies, 1 - false_rejections, method="higher")
    )


def _fit_inverse_temperature(
    labels: np.ndarray, entropies: np.ndarray, lengths: np.ndarray
) -> float:
    """Return the most likely inverse temperature, allowing for label noise.

    The estimate is regularized towards 1, which matters most when there are few texts.
    """
    if not len(labels):
        return 1.0

    def loss(inverse_temperature: float) -> float:
        label_probs = _compute_posteriors(entropies, lengths, inverse_temperature)[
            np.arange(len(labels)), labels
        ]
        return (
            np.log(inverse_temperature) ** 2
            - np.log(label_probs + LABEL_NOISE_RATE).sum()
        )

    return float(min(np.geomspace(1 / 32, 8, 33), key=loss))


def _compute_posteriors(
    entropies: np.ndarray, lengths: np.ndarray, inverse_temperature: float
) -> np.ndarray:
    # Adjacent characters are not independent, so scale the evidence by the square root of length.
    excess_entropy = entropies - entropies.min(axis=1, keepdims=True)
    odds = np.exp2(-inverse_temperature * np.sqrt(lengths)[:, None] * excess_entropy)
    return odds / odds.sum(axis=1, keepdims=True)


def _classify_texts(
    texts: pa.Array, identifier: LanguageIdentifier, min_confidence: float
) -> list:
    size, strings = len(texts), texts.to_pylist()
    if not identifier.languages:
        return [
            [UNDETERMINED] * size,
            np.zeros(size),
            [None] * size,
            np.ones(size, bool),
        ]
    entropies, lengths = _compute_cross_entropies(
        strings, identifier.models, identifier.order
    )
    best_idx = entropies.argmin(axis=1)
    min_entropy = entropies.min(axis=1)
    has_no_letters = np.array([not any(map(str.isalpha, text)) for text in strings])
    confidence = _compute_posteriors(entropies, lengths, identifier.sharpness).max(
        axis=1
    )
    return [
        np.where(
            has_no_letters,
            UNDETERMINED,
            np.array(identifier.languages, object)[best_idx],
        ),
        np.where(has_no_letters, 0.0, confidence),
        np.ma.masked_array(min_entropy, has_no_letters),
        has_no_letters
        | (min_entropy > identifier.ceilings[best_idx])
        | (confidence < min_confidence),
    ]


def _compute_cross_entropies(
    texts: Sequence[str], models: Sequence[CharacterModel], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return bits per character, shaped (texts, models), and each text's scored character count."""
    code_points, offsets = _encode_texts(texts, order)
    bits = np.zeros((len(texts), len(models)))
    for start, ngrams, ngram_idx in _iter_ngram_windows(code_points, order):
        surprisals = compute_surprisal(models, ngrams) * ~_is_padding(ngrams)
        bounds = np.clip(offsets - start, 0, len(ngram_idx))
        text_idx = np.flatnonzero(np.diff(bounds))
        for model_idx, surprisal in enumerate(surprisals):
            bits[text_idx, model_idx] += np.add.reduceat(
                surprisal[ngram_idx], bounds[text_idx]
            )
    lengths = np.diff(offsets) - (order - 1)
    return bits / np.maximum(lengths, 1)[:, None], lengths


def _encode_texts(texts: Sequence[str], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode normalized texts as code points and offsets, with a single space after each word.

    Each text is left-padded so that its n-grams do not depend on the previous text.
    """
    padding = " " * (order - 1)
    code_points, offsets = to_code_points(
        [f"{padding}{text} " for text in texts], _normalize_character
    )
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    keep_mask[offsets[:-1, None] + np.arange(order - 1)] = True
    return code_points[keep_mask], lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)
    )


def _normalize_character(character: str) -> str:
    return character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "


def _iter_ngram_windows(
    code_points: np.ndarray, order: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield `(start, distinct n-grams, n-gram index per position)` for each bounded-size window."""
    for start in range(0, len(code_points) - order + 1, WINDOW_CHARACTERS):
        ngrams = sliding_window_view(
            code_points[start : start + WINDOW_CHARACTERS + order - 1], order
        )
        encoded = pa.array(hash_columns(ngrams.T, len(ngrams))).dictionary_encode()
        ngram_idx = encoded.indices.to_numpy().astype(np.intp)
        distinct_positions = np.empty(len(encoded.dictionary), np.intp)
        distinct_positions[ngram_idx] = np.arange(len(ngrams))
        yield start, ngrams[distinct_positions], ngram_idx


def _is_padding(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams[:, -2:] == _SPACE).all(axis=1)
