"""Pack tokenized documents into fixed-length training sequences."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdgauge.llm.batches import (
    Batches,
    rebatch_by_bytes,
    from_byte_buffers,
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_byte_buffers,
    runs,
)
from crowdgauge.llm.frames import map_batches, text_of
from crowdgauge.llm.tokenizing import Encoder, load_encoder

SEQUENCES_PER_GROUP = 1 << 32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    group_bytes: int = 2 << 20,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack all tokens into sequences of at most `sequence_length`, returning one row per chunk.

    Each document is tokenized and terminated with `end_id`. Only documents longer than a sequence
    are split, into full-length chunks and a remainder. A single shuffle hash-partitions the chunks
    into groups of about `group_bytes` of text, and each group is packed by first-fit decreasing.

    Output columns: the id; `start`, the chunk's token offset in its document; `length`;
    `doc_tokens`; `sequence_id`, unique but not consecutive; `offset` within the sequence, where
    chunks are contiguous from 0; and `token_ids`, as little-endian unsigned 32-bit integers.

    A null or empty text produces only the end token. A very long text is spread over many groups.
    All rows are packed, including duplicates and rows with a null id. Chunks of equal length are
    ordered by hash. Empty input produces no rows.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    texts = docs.select(F.col(id_col).alias("id"), text_of(text_col))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    num_groups = math.ceil(total_bytes / group_bytes)

    encoder = load_encoder(tokenizer_path)
    chunk_schema = (
        f"id {dict(texts.dtypes)['id']}, start long, length long, doc_tokens long"
    )
    chunks = map_batches(
        texts.withColumn("draw", F.xxhash64("id", "text", F.lit(seed))),
        lambda batches: _cut(batches, encoder, end_id, sequence_length),
        f"{chunk_schema}, token_ids binary, draw long, copy long",
    )
    sorted_chunks = (
        chunks.withColumn("draw", F.xxhash64("draw", "copy", "start"))
        .withColumn("group", F.pmod("draw", F.lit(num_groups)))
        .drop("copy")
        .repartition("group")
        .sortWithinPartitions("group", F.desc("length"), "draw")
    )
    return map_batches(
        sorted_chunks,
        lambda batches: _pack_groups(batches, sequence_length),
        f"{chunk_schema}, sequence_id long, offset long, token_ids binary",
    ).withColumnRenamed("id", id_col)


def first_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the first bin it fits in. Return the bin indices and in-bin offsets.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space
    in its subtree, so finding a bin and updating it both take logarithmic time.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return bins, offsets


def _cut(
    batches: Batches, encoder: Encoder, end_id: int, sequence_length: int
) -> Batches:
    """Tokenize and chunk documents. Token ids use 16 bits when they fit, to reduce shuffle size."""
    partition_id = TaskContext.get().partitionId()
    hash_counts = Counter()

    def next_salt(row_hash: int) -> int:
        # Salt duplicate rows so that they don't all hash to the same group.
        hash_counts[row_hash] += 1
        return (
            0
            if hash_counts[row_hash] == 1
            else partition_id << 32 | hash_counts[row_hash]
        )

    for batch in rebatch_by_bytes(batches):
        token_ids, offsets = encoder.ids(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        chunk_offsets = lengths_to_offsets(-(-doc_tokens // sequence_length))
        doc_idx = offsets_to_parent_indices(chunk_offsets)
        start = (np.arange(len(doc_idx)) - chunk_offsets[doc_idx]) * sequence_length
        length = np.minimum(sequence_length, doc_tokens[doc_idx] - start)
        downcast_ids = token_ids.astype("<u2" if token_ids.max() < 1 << 16 else "<u4")
        yield pa.record_batch(
            {
                "id": batch["id"].take(doc_idx),
                "start": start,
                "length": length,
                "doc_tokens": doc_tokens[doc_idx],
                "token_ids": from_byte_buffers(
                    downcast_ids, lengths_to_offsets(length)
                ),
                "draw": batch["draw"].take(doc_idx),
                "copy": np.array(
                    [next_salt(row_hash) for row_hash in batch["draw"].to_pylist()]
                )[doc_idx],
            }
        )


def _pack_groups(batches: Batches, sequence_length: int) -> Batches:
    for (group,), chunks in runs(batches, ["group"]):
        lengths = chunks["length"].to_pylist()
        bins, offsets = first_fit(lengths, sequence_length)
        data, byte_offsets = to_byte_buffers(chunks["token_ids"])
        encoded_chunks = zip(np.split(data, byte_offsets[1:-1]), lengths)
        token_ids = np.concatenate(
            [raw.view(f"<u{len(raw) // n}") for raw, n in encoded_chunks], dtype="<u4"
        )
        yield pa.record_batch(
            {
                **{
                    name: chunks[name]
                    for name in ("id", "start", "length", "doc_tokens")
                },
                "sequence_id": group * SEQUENCES_PER_GROUP + np.array(bins),
                "offset": np.array(offsets),
                "token_ids": from_byte_buffers(token_ids, lengths_to_offsets(lengths)),
            }
        )
