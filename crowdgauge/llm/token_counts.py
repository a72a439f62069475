"""Count the tokens in each document with a given tokenizer."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crowdgauge.llm.batches import BATCH_BYTES
from crowdgauge.llm.frames import compute_text_features
from crowdgauge.llm.tokenizing import load_encoder


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    batch_bytes: int = BATCH_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, UTF-8 size (`n_bytes`) and `n_tokens`, without a shuffle.

    Texts are encoded in batches of about `batch_bytes`, and tasks return only their lengths.
    Long texts are first split at boundaries that no token can span; they are encoded whole only if
    the tokenizer has no known safe boundary. BOS and EOS tokens are not added, and special token
    strings within a text follow the tokenizer library's default behavior.

    Null text is treated as empty: 0 bytes and 0 tokens. Long texts are counted in full. Every input
    row produces an output row, including duplicates and null ids. Empty input produces no rows.
    """
    encoder = load_encoder(tokenizer_path)

    def compute_lengths(texts: pa.Array) -> list:
        return [pc.binary_length(texts).to_numpy(), encoder.lengths(texts)]

    feature_schema = "n_bytes long, n_tokens long"
    return compute_text_features(
        docs, id_col, text_col, feature_schema, compute_lengths, batch_bytes
    )
