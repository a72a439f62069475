"""Tests for token counting and sequence packing, using the tokenizer libraries as a reference."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import BPE

from crowdgauge.llm import tokenizing
from crowdgauge.llm.batches import rebatch_by_bytes
from crowdgauge.llm.packing import SEQUENCES_PER_GROUP, first_fit, pack_documents
from crowdgauge.llm.token_counts import count_tokens
from crowdgauge.llm.tokenizing import load_encoder, resolve_tokenizer_path
from tests.llm.corpus import documents, get_executed_plan, random_text
from tests.rows import values

BYTE_BPE = "byte_bpe_50k.json"


def reference_token_ids(tokenizer_name, texts):
    texts = [text or "" for text in texts]
    if tokenizer_name.endswith(".model"):
        return SentencePieceProcessor(
            model_file=resolve_tokenizer_path(tokenizer_name)
        ).encode(texts)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def generate_edge_case_texts(count):
    """Generate random strings that mix all Unicode whitespace with varied character classes."""
    rng = random.Random(0)
    spaces = [chr(code) for code in range(0x3001) if chr(code).isspace()] + [
        "\u180e",
        "\u200b",
    ]
    parts = [
        "a",
        "the",
        "'s",
        "'",
        "12",
        "!",
        "é",
        "à",
        "…",
        "。",
        "😀",
        "\0",
        "<|endoftext|>",
    ]
    parts = parts * 3 + [" ", "\n"] * 15 + spaces
    return ["".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(count)]


@pytest.mark.parametrize(
    "name, kind",
    [
        (BYTE_BPE, tokenizing.SegmentEncoder),
        ("word_bpe_49k.json", tokenizing.WordBoundaryEncoder),
        ("piece_bpe_32k.model", tokenizing.WordBoundaryEncoder),
    ],
)
def test_splitting_at_safe_boundaries_preserves_token_ids(monkeypatch, name, kind):
    monkeypatch.setattr(tokenizing, "REMEMBERED_SEGMENTS", 3000)
    monkeypatch.setattr(tokenizing, "PART_CHARACTERS", 1)
    encoder = load_encoder(resolve_tokenizer_path(name))
    texts = generate_edge_case_texts(10_000)
    texts.append(random_text(random.Random(0), 50_000))
    assert isinstance(encoder, kind)
    actual, column = [], pa.array(texts)
    for start in range(0, len(texts), 500):
        ids, offsets = encoder.ids(column.slice(start, 500))
        assert list(encoder.lengths(column.slice(start, 500))) == list(np.diff(offsets))
        actual += [ids[a:b].tolist() for a, b in itertools.pairwise(offsets)]
    assert actual == reference_token_ids(name, texts)


def test_text_is_not_split_when_tokens_span_spaces(tmp_path):
    phrase_model = BPE({"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")])
    Tokenizer(phrase_model).save(path := str(tmp_path / "phrases.json"))
    text = "a " * 5000 + "a"
    assert list(load_encoder(path).lengths(pa.array([text]))) == [5000]


def test_batches_are_balanced_by_bytes():
    batch = pa.record_batch({"text": ["aaaa", "éé", "b" * 20, "", "cc", "dddddd", "e"]})
    assert [len(part) for part in rebatch_by_bytes([batch], 8)] == [2, 1, 3, 1]


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_token_counts_match_reference_tokenizer(spark, name):
    long_texts = [random_text(random.Random(0), 50_000), "x" * 30_000]
    rows = [
        *enumerate([None, "", *long_texts, *generate_edge_case_texts(200)]),
        (None, "a b"),
        (None, "a b"),
    ]
    counts_df = count_tokens(
        documents(spark, rows), resolve_tokenizer_path(name), batch_bytes=1000
    )
    encoded = reference_token_ids(name, [text for _, text in rows])
    expected = [
        (n, len((text or "").encode()), len(ids))
        for (n, text), ids in zip(rows, encoded)
    ]
    assert Counter(values(counts_df)) == Counter(expected)
    assert "Exchange" not in get_executed_plan(counts_df)


def test_first_fit_tournament_tree_matches_linear_scan():
    rng = random.Random(0)
    for count in (0, 1, 2, 7, 64, 500):
        lengths = [rng.randint(1, 30) for _ in range(count)]
        bin_loads, expected = [0] * count, []
        for length in lengths:
            first_bin = next(
                index for index, load in enumerate(bin_loads) if load + length <= 30
            )
            expected.append((first_bin, bin_loads[first_bin]))
            bin_loads[first_bin] += length
        assert list(zip(*first_fit(lengths, 30))) == expected


def pack_rows(spark, rows, **options):
    return pack_documents(
        documents(spark, rows), resolve_tokenizer_path(BYTE_BPE), **options
    )


@pytest.mark.parametrize("end_id", [1, 100_000])
def test_packing_preserves_all_tokens_with_little_padding(spark, end_id):
    rng = random.Random(0)
    texts = [None, "", random_text(rng, 30_000), *generate_edge_case_texts(50)]
    texts += [random_text(rng, int(rng.lognormvariate(3, 1))) for _ in range(1500)]
    options = {"end_id": end_id, "sequence_length": 256, "group_bytes": 100_000}
    pieces = pack_rows(spark, enumerate(texts), **options).collect()
    expected = [[*ids, end_id] for ids in reference_token_ids(BYTE_BPE, texts)]

    reconstructed = [[] for _ in texts]
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(reconstructed[piece.doc_id]) and piece.start % 256 == 0
        )
        assert piece.doc_tokens == len(expected[piece.doc_id])
        reconstructed[piece.doc_id] += np.frombuffer(piece.token_ids, "<u4").tolist()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        assert len(piece.token_ids) == 4 * piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert reconstructed == expected
    assert (
        max(sequence_lengths.values()) == 256
        and np.mean(list(sequence_lengths.values())) > 0.99 * 256
    )
    assert (
        len({sequence_id // SEQUENCES_PER_GROUP for sequence_id in sequence_lengths})
        > 3
    )


def test_duplicate_rows_are_all_packed_and_distributed_across_groups(spark):
    pieces = pack_rows(
        spark, [(None, "the same")] * 1000, end_id=1, group_bytes=900
    ).collect()
    group_sizes = Counter(piece.sequence_id // SEQUENCES_PER_GROUP for piece in pieces)
    assert (
        len({(piece.sequence_id, piece.offset) for piece in pieces})
        == len(pieces)
        == 1000
    )
    assert len(group_sizes) == 10 and max(group_sizes.values()) < 150


def test_packing_is_independent_of_row_order(spark):
    rows = list(enumerate(generate_edge_case_texts(300)))
    options = {"end_id": 1, "sequence_length": 32, "group_bytes": 2000}
    assert values(pack_rows(spark, rows, **options)) == values(
        pack_rows(spark, rows[::-1], **options)
    )


def test_empty_table_returns_no_rows(spark):
    assert pack_rows(spark, [], end_id=1).isEmpty()
    assert count_tokens(
        documents(spark, []), resolve_tokenizer_path(BYTE_BPE)
    ).isEmpty()
