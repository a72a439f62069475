"""Lexicon-based toxicity scoring with fuzzy matching for misspellings.

A *hit* is a word that matches a lexicon term exactly or within a small edit distance (see
`fuzzy_lexicon`). Hits are upweighted when the context addresses someone and downweighted in quotes
or reported speech. Logistic regression maps the total hit weight and its density to a score.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm.batches import Batches, rebatch_by_bytes, to_code_points
from crowdgauge.llm.frames import (
    bounded_sample,
    compute_text_features,
    map_batches,
    text_of,
)
from crowdgauge.llm.fuzzy_lexicon import ANY_ENDING, FuzzyLexicon
from crowdgauge.sources.folders import materialize

# Common English insults, used as the initial lexicon before training.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dickhead",
    "dimwit",
    "dumbass",
    "halfwit",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "scumbag",
    "shithead",
    "stupid",
)

# Context cues: pronouns near a hit signal direct address; the others, before it, reported speech.
SECOND_PERSON_PRONOUNS = frozenset({"you", "your", "yours", "yourself", "yourselves"})
REPORTED_SPEECH_WORDS = frozenset(
    {
        "called",
        "calling",
        "insult",
        "quote",
        "quoted",
        "said",
        "says",
        "slur",
        "term",
        "word",
    }
)

ADDRESSED, REPORTED, QUOTED = 2.0, 0.3, 0.1
WINDOW_CHARACTERS, WINDOW_WORDS = 160, 4

MIN_SURPRISE = 6.0
MIN_STEM_SURPRISE = 10.0
STEM_LENGTHS = range(3, 11)
VOTES_PER_TEXT = 5

_WORD_PATTERN = re.compile(r"\w+")
_SENTENCE_END_PATTERN = re.compile(r"[.!?]")
_OPEN_QUOTE_PATTERN = re.compile(
    r"""(?:(?<!\w)["'‘](?!\s)|[“„«])(?:[^"'‘’“”„«»]|(?<=\w)['’](?=\w))*$"""
)
_CLOSING_QUOTE_PATTERN = re.compile(r"""["”“»]|['’](?!\w)""")
_SPACE_CODE_POINT = ord(" ")
_HIT_SCHEMA = (
    "start: long, end: long, word: string, term: string, edits: int, weight: double"
)


class LexiconTerm(NamedTuple):
    """A lowercase word or stem with its maximum edit distance and exact and fuzzy match weights."""

    word: str
    max_edits: int
    weight: float = 1.0
    misspelled_weight: float = 0.8


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of benign words that resemble its terms, and a logistic regression.

    `coefficients` holds the intercept and the weights for log evidence and log evidence density.
    """

    terms: tuple[LexiconTerm, ...]
    ordinary: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = (-4.0, 2.5, 1.5)


def build_seed_model(words: Sequence[str] = SEED_TERMS) -> ToxicityModel:
    """Build an untrained model, allowing one edit for words of 5+ letters and two for 9+."""
    return ToxicityModel(
        tuple(LexiconTerm(w.lower(), (len(w) >= 5) + (len(w) >= 9)) for w in words)
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_examples: int = 200_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Extend the seed lexicon and fit the model on at most `max_examples` labelled documents.

    Adds words that are significantly associated with toxic texts, plus prefixes shared by many such
    words to cover unseen inflections and compounds. The examples are also used to allowlist benign
    fuzzy matches and to calibrate the weight of each term's remaining misspellings.

    Null labels, null ids and labels without a document are ignored. An id with conflicting labels
    is treated as toxic. If either class is missing, returns the `build_seed_model` result.
    """
    deduplicated_labels = (
        labels.select(
            F.col(id_col).alias("id"), F.col(label_col).cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.max("toxic").alias("toxic"))
    )
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col))
    sampled_labels = materialize(
        bounded_sample(deduplicated_labels, max_examples, "id")
    )
    examples = texts.join(F.broadcast(sampled_labels), "id").select("toxic", "text")
    class_counts = dict(examples.groupBy("toxic").count().collect())
    model = build_seed_model(seed_terms)
    if len(class_counts) < 2:
        return model

    base_rate = class_counts[True] / (class_counts[True] + class_counts[False])
    seed_words = {term.word for term in model.terms}
    word_counts = _count_words(examples)
    words = _learn_terms(examples, word_counts, base_rate)
    stems = _learn_stems(word_counts, base_rate)
    learned_terms = [term for term in (*words, *stems) if term.word not in seed_words]
    model = _calibrate_fuzzy_matches(
        examples, ToxicityModel((*model.terms, *learned_terms)), base_rate
    )

    scored = score_toxicity(examples, model, id_col="toxic").select(
        "toxic", "evidence", "n_words"
    )
    feature_counts = materialize(scored.groupBy(*scored.columns).count())
    sample = bounded_sample(feature_counts, max_examples, *scored.columns).toArrow()
    toxic, evidence, n_words, counts = (column.to_numpy() for column in sample.columns)
    coefficients = _fit_logistic_regression(
        _build_features(evidence, n_words), toxic, counts, np.array(model.coefficients)
    )
    return replace(model, coefficients=tuple(coefficients.tolist()))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, `score` (0 to 1), `evidence`, `n_words` and `hits`.

    Each hit holds its `start` and `end` code point offsets, the lowercased `word`, the matched
    `term`, their edit distance (`edits`) and a context-adjusted `weight`. `evidence` is the sum of
    the weights. Ties between terms are broken by lexicon order. No shuffle is required.

    Null and empty texts get the same score as any text without hits. Long texts are not truncated.
    Returns one row per input row, including duplicates and null ids; empty input gives no rows.
    """
    lexicon = FuzzyLexicon(
        [t.word for t in model.terms], [t.max_edits for t in model.terms]
    )

    def score_batch(batch: pa.Array) -> list:
        hits, n_words = _find_hits(batch.to_pylist(), model, lexicon)
        evidence = np.array(
            [sum(hit[-1] for hit in doc_hits) for doc_hits in hits], float
        )
        score = _sigmoid(
            _build_features(evidence, n_words) @ np.array(model.coefficients)
        )
        return [score, evidence, n_words, hits]

    schema = f"score double, evidence double, n_words long, hits array<struct<{_HIT_SCHEMA}>>"
    return compute_text_features(docs, id_col, text_col, schema, score_batch)


def compute_context_factor(text: str, start: int, end: int) -> float:
    """Return the weight multiplier for `text[start:end]` based on its context window."""
    before = text[max(0, start - WINDOW_CHARACTERS) : start].lower().rpartition("\n")[2]
    after = text[end : end + WINDOW_CHARACTERS].lower().partition("\n")[0]
    preceding = _WORD_PATTERN.findall(_SENTENCE_END_PATTERN.split(before)[-1])[
        -WINDOW_WORDS:
    ]
    following = _WORD_PATTERN.findall(_SENTENCE_END_PATTERN.split(after)[0])[
        :WINDOW_WORDS
    ]
    is_reported = not REPORTED_SPEECH_WORDS.isdisjoint(preceding)
    in_quotes = _CLOSING_QUOTE_PATTERN.search(after) and _OPEN_QUOTE_PATTERN.search(
        before
    )
    if in_quotes or before.lstrip().startswith(">"):
        return QUOTED * (REPORTED if is_reported else 1.0)
    if not SECOND_PERSON_PRONOUNS.isdisjoint(preceding + following):
        return 1.0 if is_reported else ADDRESSED
    return REPORTED if is_reported else 1.0


def _find_hits(
    texts: list[str], model: ToxicityModel, lexicon: FuzzyLexicon
) -> tuple[list[list[tuple]], np.ndarray]:
    """Return the lexicon hits and the word count for each text."""
    code_points, offsets = _normalize_texts(texts)
    boundaries = np.flatnonzero(
        np.diff(code_points != _SPACE_CODE_POINT, prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    matched, term_indices, distances = lexicon.match(code_points, starts, ends)
    rows = np.searchsorted(offsets, starts[matched], "right") - 1

    hits = [[] for _ in texts]
    match_columns = (
        rows,
        offsets[rows],
        starts[matched],
        ends[matched],
        term_indices,
        distances,
    )
    for row, offset, start, end, term_index, edits in np.column_stack(
        match_columns
    ).tolist():
        term = model.terms[term_index]
        word = code_points[start:end].tobytes().decode("utf-32-le")
        weight = term.misspelled_weight if edits else term.weight
        if weight and word not in model.ordinary:
            start, end = start - offset, end - offset
            weight *= compute_context_factor(texts[row], start, end)
            hits[row].append((start, end, word, term.word, edits, weight))
    return hits, np.diff(np.searchsorted(starts, offsets))


def _normalize_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased code points and the offsets of the texts.

    Anything but letters, marks and digits becomes a space, and a space is appended to each text.
    """

    def normalize_char(character: str) -> str:
        return (
            character.lower()[0] if unicodedata.category(character)[0] in "LMN" else " "
        )

    return to_code_points([f"{text} " for text in texts], normalize_char)


def _tokenize_distinct_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the batch vocabulary and the distinct (text, word) pairs as two index arrays."""
    code_points, offsets = _normalize_texts(texts.to_pylist())
    normalized = [
        part.tobytes().decode("utf-32-le")
        for part in np.split(code_points, offsets[1:-1])
    ]
    tokens = pc.ascii_split_whitespace(pa.array(normalized))
    encoded = tokens.flatten().dictionary_encode()
    pairs = np.sort(
        pc.list_parent_indices(tokens).to_numpy() << 32 | encoded.indices.to_numpy()
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF


def _learn_terms(
    examples: DataFrame, word_counts: DataFrame, base_rate: float
) -> Iterator[LexiconTerm]:
    """Yield the words associated with toxic texts, by descending log-likelihood ratio.

    Every rare word in a heavily duplicated toxic text looks significant, so a word is kept only if
    it is among the top `VOTES_PER_TEXT` candidates of at least one toxic text.
    """
    candidates = _rank_by_log_likelihood_ratio(word_counts, base_rate, MIN_SURPRISE)
    ranked_words = candidates["word"].combine_chunks()

    def select_top_ranks(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            vocabulary, text_indices, word_indices = _tokenize_distinct_words(
                batch["text"]
            )
            rank = (
                pc.index_in(vocabulary, ranked_words)
                .fill_null(-1)
                .to_numpy()[word_indices]
            )
            pairs = np.sort(text_indices[rank >= 0] << 32 | rank[rank >= 0])
            rank_in_text = np.arange(len(pairs)) - np.searchsorted(
                pairs, pairs >> 32 << 32
            )
            yield pa.record_batch(
                {"rank": pairs[rank_in_text < VOTES_PER_TEXT] & 0xFFFFFFFF}
            )

    top_ranks = map_batches(
        examples.filter("toxic"), select_top_ranks, "rank long"
    ).distinct()
    selected = candidates.take(top_ranks.toArrow().sort_by("rank")["rank"])
    for row in selected.to_pylist():
        weight = _compute_term_weight(row["toxic"], row["clean"], base_rate)
        yield LexiconTerm(row["word"], int(len(row["word"]) >= 5), weight, weight * 0.8)


def _learn_stems(word_counts: DataFrame, base_rate: float) -> Iterator[LexiconTerm]:
    """Yield the word prefixes associated with toxic texts, longest first.

    Each word counts once regardless of document frequency, so duplicate texts cannot create a stem.
    """
    mostly_toxic = F.col("toxic") > F.col("clean")
    stem_counts = (
        word_counts.withColumn("letters", F.explode(F.lit(list(STEM_LENGTHS))))
        .filter(F.length("word") > F.col("letters"))
        .groupBy(F.left("word", "letters").alias("word"))
        .agg(
            F.count_if(mostly_toxic).alias("toxic"),
            F.count_if(~mostly_toxic).alias("clean"),
        )
    )
    significant_stems = _rank_by_log_likelihood_ratio(
        stem_counts, base_rate, MIN_STEM_SURPRISE
    ).to_pylist()
    for row in sorted(significant_stems, key=lambda row: -len(row["word"])):
        yield LexiconTerm(
            row["word"] + ANY_ENDING,
            0,
            _compute_term_weight(row["toxic"], row["clean"], base_rate),
        )


def _count_words(examples: DataFrame) -> DataFrame:
    """Materialize the document frequency of each `word` in `toxic` and in `clean` texts."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            vocabulary, text_indices, word_indices = _tokenize_distinct_words(
                batch["text"]
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
            counts = [
                np.bincount(word_indices[mask], minlength=len(vocabulary))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch([vocabulary, *counts], ["word", "toxic", "clean"])

    return materialize(
        map_batches(examples, count_per_batch, "word string, toxic long, clean long")
        .filter(F.col("word") != "")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )


def _rank_by_log_likelihood_ratio(
    counts: DataFrame, base_rate: float, min_llr: float
) -> pa.Table:
    """Return mostly toxic rows whose log-likelihood ratio is at least `min_llr`, highest first."""
    toxic, clean = F.col("toxic"), F.col("clean")

    def class_llr(class_count: Column, rate: float) -> Column:
        return class_count * F.log(
            F.greatest(class_count, F.lit(1)) / (toxic + clean) / rate
        )

    llr = class_llr(toxic, base_rate) + class_llr(clean, 1 - base_rate)
    significant = counts.filter(
        (toxic / (toxic + clean) >= (1 + base_rate) / 2) & (llr >= min_llr)
    )
    scored = significant.withColumn("surprise", llr).toArrow()
    return scored.sort_by([("surprise", "descending"), ("word", "ascending")])


def _calibrate_fuzzy_matches(
    examples: DataFrame, model: ToxicityModel, base_rate: float
) -> ToxicityModel:
    """Allowlist benign fuzzy matches and lower the misspelled weight of terms that have many."""
    variants = materialize(
        score_toxicity(examples, model, id_col="toxic")
        .select("toxic", F.inline("hits"))
        .filter("word != term")
        .groupBy("term", "word")
        .agg(
            (F.avg(F.col("toxic").cast("int")) > 0.5).alias("abusive"),
            F.count("*").alias("n"),
        )
    )
    benign_variants = variants.filter("not abusive")
    smoothed_precision = (F.count_if("abusive") + 2) / (F.count("*") + 2)
    precision_by_term = dict(variants.groupBy("term").agg(smoothed_precision).collect())

    def calibrate_term(term: LexiconTerm) -> LexiconTerm:
        factor = _rescale_above_floor(
            precision_by_term.get(term.word, 1.0), max(base_rate, 0.5)
        )
        return term._replace(misspelled_weight=term.misspelled_weight * factor)

    allowlist = frozenset(benign_variants.select("word").toArrow()["word"].to_pylist())
    return replace(
        model, terms=tuple(map(calibrate_term, model.terms)), ordinary=allowlist
    )


def _compute_term_weight(toxic_count: int, clean_count: int, base_rate: float) -> float:
    return _rescale_above_floor(
        (toxic_count + base_rate) / (toxic_count + clean_count + 1), base_rate
    )


def _rescale_above_floor(share: float, floor: float) -> float:
    return max(0.0, (share - floor) / (1 - floor))


def _build_features(evidence: np.ndarray, n_words: np.ndarray) -> np.ndarray:
    density_pct = 100 * evidence / (n_words + 10)
    return np.column_stack(
        [np.ones(len(evidence)), np.log1p(evidence), np.log1p(density_pct)]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression by clipped Newton steps, with a weak L2 penalty towards `prior`."""
    coefficients = np.zeros(len(prior))
    l2_penalty = 0.1
    for _ in range(100):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (sample_weights * (probs - labels)) + l2_penalty * (
            coefficients - prior
        )
        hessian = (features.T * sample_weights * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + l2_penalty * np.eye(len(prior)), gradient)
        coefficients -= step / max(1.0, np.linalg.norm(step))
        if np.linalg.norm(step) < 1e-9:
            break
    return coefficients
