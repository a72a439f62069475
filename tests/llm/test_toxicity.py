"""Tests for fuzzy matching, context windows and toxicity model training. The insults are synthetic."""

import random

import pytest

from crowdgauge.llm import fuzzy_lexicon, toxicity
from crowdgauge.llm.batches import to_code_points
from crowdgauge.llm.toxicity import (
    compute_context_factor,
    fit_toxicity_model,
    score_toxicity,
    build_seed_model,
)
from tests.llm.corpus import documents, get_executed_plan, random_text, table
from tests.rows import values

LABELS_SCHEMA = "doc_id long, toxic int"


def levenshtein(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def test_automaton_matches_levenshtein_reference(monkeypatch):
    monkeypatch.setattr(fuzzy_lexicon, "MAX_STATES", 500)
    rng = random.Random(0)
    terms = sorted(
        {"".join(rng.choices("abcé", k=rng.randint(1, 7))) for _ in range(40)}
    )
    max_edits = [rng.randint(0, min(2, len(term))) for term in terms]
    lexicon = fuzzy_lexicon.FuzzyLexicon(terms, max_edits)
    for _ in range(3):
        words = [
            "".join(rng.choices("abcéz語", k=rng.randint(1, 9))) for _ in range(600)
        ]
        expected = []
        for word_index, word in enumerate(words):
            distances = [
                (levenshtein(word, term), term_index)
                for term_index, term in enumerate(terms)
            ]
            if matches := [
                (edits, term_index)
                for edits, term_index in distances
                if edits <= max_edits[term_index]
            ]:
                expected.append((word_index, *reversed(min(matches))))
        codes, offsets = to_code_points(words, str)
        assert list(zip(*lexicon.match(codes, offsets[:-1], offsets[1:]))) == expected


def test_stem_matches_any_suffix_within_its_edit_limit():
    lexicon = fuzzy_lexicon.FuzzyLexicon(["zorbs", "zorb*", "snark*"], [1, 0, 1])
    words = [
        "zorbs",
        "zorbling語",
        "zurbling",
        "azorbling",
        "snurkiest",
        "snurgiest",
        "zor",
    ]
    codes, offsets = to_code_points(words, str)
    matches = list(zip(*lexicon.match(codes, offsets[:-1], offsets[1:])))
    assert matches == [(0, 0, 0), (1, 1, 0), (4, 2, 1)]


@pytest.mark.parametrize(
    "text, factor",
    [
        ("What an idiot.", 1),
        ("You are an idiot", toxicity.ADDRESSED),
        ("Thank you. Some idiot left.", 1),
        ("They called him an idiot", toxicity.REPORTED),
        ('It read "go home, you idiot" in red', toxicity.QUOTED),
        ("It read ‘don’t, idiot’ in red", toxicity.QUOTED),
        ("> you idiot\nPlease be polite.", toxicity.QUOTED),
        ("The word 'idiot' is Greek", toxicity.QUOTED * toxicity.REPORTED),
        ('"Fine" is all an idiot knows, "fine"', 1),
        ("It's an idiot that can't", 1),
    ],
)
def test_context_factor_distinguishes_abuse_from_mention(text, factor):
    start = text.index("idiot")
    assert compute_context_factor(text, start, start + 5) == factor


def test_misspelled_abuse_scores_high_unless_quoted(spark):
    texts = [
        "😀 You stup1d IDIIOT!",
        'The note read "you stup1d idiiot" and was sad.',
        "Fine day.",
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), build_seed_model())
    abuse, quotation, clean = scored_df.orderBy("doc_id").collect()
    assert [hit[:5] for hit in abuse.hits] == [
        (6, 12, "stup1d", "stupid", 1),
        (13, 19, "idiiot", "idiot", 1),
    ]
    assert len(quotation.hits) == 2
    assert abuse.score > 0.9 > 0.2 > quotation.score > clean.score
    assert "Exchange" not in get_executed_plan(scored_df)


def test_learns_toxic_terms_but_not_similar_benign_words(spark):
    rng = random.Random(0)
    slurs = ["grumblefritz", "zorbwit", "snarkle"]
    texts = [f"{random_text(rng, 60)} sparkle" for _ in range(300)]
    texts += [
        f"{random_text(rng, 60)} {' '.join(rng.sample(slurs, 2))}" for _ in range(40)
    ]
    label_rows = [(doc_id, int(doc_id >= 300)) for doc_id in range(340)]
    labels = table(
        spark,
        [*label_rows, label_rows[0], (339, 0), (1, None), (None, 1), (999, 1)],
        LABELS_SCHEMA,
    )
    docs = documents(spark, [*enumerate(texts), (2, None)])
    model = fit_toxicity_model(docs, labels, seed_terms=())
    assert {term.word for term in model.terms[:3]} == set(slurs) and len(
        model.terms
    ) < 6

    suffixes = [
        "zorbwit snarkle",
        "grumblefrits zorbwitt zorwit",
        "sparkle sparkle sparkle",
        "",
    ]
    unseen_docs = documents(
        spark, enumerate(f"{random_text(rng, 60)} {suffix}" for suffix in suffixes)
    )
    scores = [
        score
        for _, score in values(score_toxicity(unseen_docs, model), "doc_id", "score")
    ]
    assert [score >= 0.5 for score in scores] == [True, True, False, False]


def test_learns_very_long_term(spark):
    rng, slur = random.Random(0), "grumble" * 12
    texts = [
        f"{random_text(rng, 30)} {slur * (doc_id >= 100)}" for doc_id in range(120)
    ]
    labels = table(
        spark, [(doc_id, int(doc_id >= 100)) for doc_id in range(120)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        documents(spark, enumerate(texts)), labels, seed_terms=()
    )
    assert model.terms[0].word == slur


def test_learned_stem_matches_unseen_forms_but_not_benign_words(spark):
    rng = random.Random(0)
    texts = [f"{random_text(rng, 60)} zorbital" for _ in range(300)]
    texts += [
        f"{random_text(rng, 60)} zorb{''.join(rng.sample('cdfghjpqwxy', 4))}"
        for _ in range(40)
    ]
    labels = table(
        spark, [(doc_id, int(doc_id >= 300)) for doc_id in range(340)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(
        documents(spark, enumerate(texts)), labels, seed_terms=()
    )
    assert "zorb*" in {term.word for term in model.terms}

    suffixes = ["zorbface", "zorbital", "absorbed"]
    unseen_docs = documents(
        spark, enumerate(f"{random_text(rng, 60)} {suffix}" for suffix in suffixes)
    )
    scores = [
        score
        for _, score in values(score_toxicity(unseen_docs, model), "doc_id", "score")
    ]
    assert [score >= 0.5 for score in scores] == [True, False, False]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "idiot"),
        (3, "idiot"),
        (None, "ka " * 1_000_000 + "moron"),
    ]
    scored_df = score_toxicity(documents(spark, rows), build_seed_model())
    assert values(scored_df, "doc_id", "evidence", "n_words") == [
        (None, 1, 1_000_001),
        (1, 0, 0),
        (2, 0, 0),
        *[(3, 1, 1)] * 2,
    ]
    assert values(scored_df.filter("doc_id < 3"), "score") == pytest.approx(
        [0.018] * 2, abs=0.001
    )


def test_falls_back_to_seed_model_without_both_classes(spark):
    empty_df = documents(spark, [])
    assert (
        fit_toxicity_model(empty_df, table(spark, [], LABELS_SCHEMA))
        == build_seed_model()
    )
    assert score_toxicity(empty_df, build_seed_model()).isEmpty()


def test_learns_no_terms_when_no_word_predicts_labels(spark):
    docs = documents(spark, [(1, "ka lo"), (2, None), (3, "")])
    model = fit_toxicity_model(
        docs, table(spark, [(1, 0), (2, 1), (3, 0)], LABELS_SCHEMA), seed_terms=()
    )
    assert model.terms == ()
    assert all(
        0 < score < 0.5 for score in values(score_toxicity(docs, model), "score")
    )
