"""Compute the word shingles of texts as sets of 64-bit hashes."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from crowdgauge.llm.batches import hash_columns, lengths_to_offsets


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of `shingle_size` words.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than
    `shingle_size` words yields one shingle of all its words, and a text with no words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = tokens.flatten().dictionary_encode()
    vocab = encoded.dictionary.cast(pa.large_binary())
    vocab_hashes = map(xxhash.xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False))
    token_ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(vocab).to_numpy() > 0)[token_ids]
    word_hashes = np.fromiter(vocab_hashes, np.uint64, len(vocab))[token_ids[is_word]]
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]

    num_shingles = max(0, len(word_hashes) - shingle_size + 1)
    shingles = hash_columns(
        (word_hashes[lag : lag + num_shingles] for lag in range(shingle_size)),
        num_shingles,
    )
    shingle_sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start >= shingle_size:
            hashes = np.sort(shingles[start : stop - shingle_size + 1])
            hashes = np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        else:
            hashes = hash_columns(word_hashes[start:stop, None], min(1, stop - start))
        shingle_sets.append(hashes)
    return shingle_sets
