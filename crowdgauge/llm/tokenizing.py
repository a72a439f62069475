"""Compute token ids and token counts for Arrow batches of text from a tokenizer vocabulary file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from itertools import chain, product
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from crowdgauge.llm.batches import (
    split_ranges_by_size,
    from_byte_buffers,
    lengths_to_offsets,
    ranges,
    to_byte_buffers,
)

CHUNK_BYTES = 512
CALL_BYTES = 1 << 17
PART_CHARACTERS = 2048
REMEMBERED_SEGMENTS = 1 << 20

# Possible second-to-last bytes in the UTF-8 encoding of a non-ASCII whitespace character.
_BEFORE_WIDE_SPACE_END = (0x80, 0x81, 0x9A, 0xA0, 0xC2)
_WORD_GAP = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_encoder(path: str) -> Encoder | WordBoundaryEncoder:
    """Load the encoder for a `tokenizers` (.json) or SentencePiece (.model) file.

    The file is read on the driver and serialized with the tasks, so executors need no local copy.
    """
    if not path.endswith((".json", ".model")):
        raise ValueError(f"expected a .json or .model vocabulary, not {path}")
    vocabulary = Path(path).read_bytes()
    if path.endswith(".model"):
        base_encoder = SentencePieceEncoder(vocabulary)
        can_split_words = _pieces_stay_within_words(vocabulary)
    elif _splits_before_spaces(json.loads(vocabulary)):
        return SegmentEncoder(vocabulary)
    else:
        base_encoder = Encoder(vocabulary)
        can_split_words = _encodes_words_independently(vocabulary)
    return WordBoundaryEncoder(base_encoder) if can_split_words else base_encoder


class Encoder:
    """Encodes whole texts with `tokenizers`, without adding special tokens, truncating or padding."""

    def __init__(self, vocabulary: bytes) -> None:
        self._vocabulary = vocabulary
        self._loaded = None

    @property
    def tokenizer(self):
        """The underlying tokenizer, loaded lazily on first use in a task."""
        if self._loaded is None:
            self._loaded = self._load()
        return self._loaded

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the texts as a ragged array of `(values, offsets)`."""
        encoded = self._encode(texts.to_pylist())
        offsets = lengths_to_offsets([len(ids) for ids in encoded])
        return (
            np.fromiter(chain.from_iterable(encoded), np.uint32, offsets[-1]),
            offsets,
        )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.array([len(ids) for ids in self._encode(texts.to_pylist())], np.int64)

    def _load(self):
        # Spark already runs one task per core, and each extra thread would use additional memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _encode(self, texts: list[str]) -> list[list[int]]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


class SentencePieceEncoder(Encoder):
    """Encodes whole texts with SentencePiece."""

    def _load(self):
        return SentencePieceProcessor(model_proto=self._vocabulary)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return self.tokenizer.encode(texts, num_threads=1)


class WordBoundaryEncoder:
    """Encodes texts in parts, for tokenizers that encode each word independently of its neighbors.

    Texts are split roughly every `PART_CHARACTERS` at a space between two ASCII letters, and that
    space is dropped. The parts are passed to the tokenizer in batches of about `CALL_BYTES`.
    """

    def __init__(self, base_encoder: Encoder) -> None:
        self._whole = base_encoder

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        batches, text_offsets = self._cut(texts)
        ids, offsets = zip(*map(self._whole.ids, batches))
        lengths = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
        return np.concatenate(ids), lengths_to_offsets(lengths)[text_offsets]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        batches, text_offsets = self._cut(texts)
        lengths = np.concatenate([self._whole.lengths(batch) for batch in batches])
        return np.diff(lengths_to_offsets(lengths)[text_offsets])

    @staticmethod
    def _cut(texts: pa.Array) -> tuple[list[pa.Array], np.ndarray]:
        """Return one batch of parts per tokenizer call, and each text's offset among all parts."""
        parts_per_text = [
            list(_split_at_word_boundaries(text)) for text in texts.to_pylist()
        ]
        parts = pa.array(chain.from_iterable(parts_per_text), pa.string())
        batch_ranges = split_ranges_by_size(
            pc.binary_length(parts).to_numpy(), CALL_BYTES
        )
        return [parts[start:stop] for start, stop in batch_ranges], lengths_to_offsets(
            list(map(len, parts_per_text))
        )


class SegmentEncoder(Encoder):
    """Caching encoder for byte-level BPE, where no token spans from non-whitespace into whitespace.

    Texts are split at those boundaries into segments (roughly words), which yields the same ids as
    encoding the whole text. The tokenizer therefore never receives a long text and encodes each
    segment only once: a task caches up to `REMEMBERED_SEGMENTS` segments, then clears the cache.
    """

    def __init__(self, vocabulary: bytes) -> None:
        super().__init__(vocabulary)
        self._token_bytes = None
        self._forget()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cache_indices, text_offsets = self._look_up(texts)
        lengths = np.diff(self._offsets)[cache_indices]
        return (
            self._ids[ranges(self._offsets[cache_indices], lengths)],
            lengths_to_offsets(lengths)[text_offsets],
        )

    def lengths(self, texts: pa.Array) -> np.ndarray:
        cache_indices, text_offsets = self._look_up(texts)
        return np.diff(
            lengths_to_offsets(np.diff(self._offsets)[cache_indices])[text_offsets]
        )

    def _load(self):
        tokenizer = super()._load()
        token_sizes = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
            token_sizes[token_id] = len(added_token.content.encode())
        self._token_bytes = np.zeros(max(token_sizes) + 1, np.int32)
        self._token_bytes[list(token_sizes)] = list(token_sizes.values())
        return tokenizer

    def _forget(self) -> None:
        self._segments = pa.array([], pa.string())
        self._ids, self._offsets = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's segments as a ragged array of cache indices, encoding cache misses."""
        if len(self._segments) > REMEMBERED_SEGMENTS:
            self._forget()
        data, offsets = to_byte_buffers(texts)
        boundaries = _find_safe_boundaries(data)
        boundaries[offsets] = True
        segment_offsets = np.flatnonzero(boundaries)
        segments = from_byte_buffers(
            data, segment_offsets, pa.string()
        ).dictionary_encode()
        distinct_segments = segments.dictionary

        matches = (
            pc.index_in(self._segments, distinct_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(distinct_segments), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._segments) + np.arange(len(cache_misses))
        if len(cache_misses):
            self._remember(distinct_segments.take(cache_misses))
        return cache_indices[segments.indices.to_numpy()], np.searchsorted(
            segment_offsets, offsets
        )

    def _remember(self, segments: pa.Array) -> None:
        """Encode and cache new segments, concatenating them into chunks across safe boundaries."""
        data, offsets = to_byte_buffers(segments)
        is_chunk_start = ~_find_safe_boundaries(data)[offsets]
        is_chunk_start[1:] |= np.diff(offsets // CHUNK_BYTES) > 0
        chunks = from_byte_buffers(data, offsets[is_chunk_start], pa.string())
        batch_size = CALL_BYTES // CHUNK_BYTES
        batches = (
            chunks.slice(start, batch_size)
            for start in range(0, len(chunks), batch_size)
        )
        ids = np.concatenate([Encoder.ids(self, batch)[0] for batch in batches])
        segment_ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets[1:]
        )

        self._offsets = np.concatenate([self._offsets, len(self._ids) + segment_ends])
        self._ids = np.concatenate([self._ids, ids])
        self._segments = pa.concat_arrays([self._segments, segments])


def _find_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where a space or line feed follows a visible character."""
    is_safe = np.zeros(len(data) + 1, bool)
    is_safe[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_safe[1:] & (data >= 0x80)) + 1
    is_safe[after_multibyte] = ~np.isin(
        data[after_multibyte - 2], _BEFORE_WIDE_SPACE_END
    )
    return is_safe


def _split_at_word_boundaries(text: str) -> Iterator[str]:
    start = 0
    while separator := _WORD_GAP.search(text, start + PART_CHARACTERS):
        yield text[start : separator.start()]
        start = separator.end()
    yield text[start:]


def _pieces_stay_within_words(vocabulary: bytes) -> bool:
    """Check that the model adds a prefix space and no piece has a space after a non-space character."""
    model = SentencePieceProcessor(model_proto=vocabulary)
    pieces = model.id_to_piece(list(range(len(model))))
    adds_prefix_space = "".join(model.encode("a b", out_type=str)) == "▁a▁b"
    return adds_prefix_space and not any("▁" in piece.lstrip("▁") for piece in pieces)


def _encodes_words_independently(vocabulary: bytes) -> bool:
    """Check that splitting at a space between two letters does not change the tokenization.

    Added tokens must not contain a space, or start or end with a letter.
    """
    tokenizer = Tokenizer.from_buffer(vocabulary)

    def pre_tokenize(text: str) -> list[str]:
        text = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    letter_pairs = product(ascii_letters, repeat=2)
    return (
        tokenizer.pre_tokenizer is not None
        and not any(
            " " in token or token[0].isalpha() or token[-1].isalpha()
            for token in added_tokens
        )
        and all(
            pre_tokenize(f"{left} {right}") == pre_tokenize(left) + pre_tokenize(right)
            for left, right in letter_pairs
        )
    )


def _splits_before_spaces(config: dict) -> bool:
    """Check for plain byte-level BPE with no setting that lets a token span a safe boundary."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", ())
        )
    )
