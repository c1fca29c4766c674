"""Train a language model once and reuse it to score other corpora.

A model is a single-row DataFrame, so it can be written and read like any other table. Its size
depends only on the vocabulary and the ``ModelShape``, not on the corpus.
"""

from __future__ import annotations

import hashlib
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from mediaperf.llm.attention_model import AttentionModel, ModelShape
from mediaperf.llm.corpus import doc_id, identity_columns, sanitize_text
from mediaperf.llm.lm_scoring import (
    TOKENIZER,
    apply_model,
    encode_texts,
    train,
    with_perplexity,
)
from mediaperf.llm.subwords import load_encoder, tokenizer_file
from mediaperf.session import materialize, create_local_dataframe

_SCHEMA = "tokenizer_sha256 string, verbatim boolean, shape array<int>, weights binary"
_WEIGHT_TYPE = np.dtype("<f4")


def train_model(
    docs: DataFrame,
    tokenizer: str | None = None,
    shape: ModelShape = ModelShape(),
    verbatim: bool = False,
) -> DataFrame:
    """Train the same model as ``score_documents``, with no holdout set. Empty input gives an untrained model."""
    encoder = load_encoder(tokenizer, TOKENIZER)
    model = AttentionModel(encoder.n_ids, shape)
    texts = docs.select(*identity_columns(), sanitize_text().alias("text"))
    weights = train(
        materialize(encode_texts(texts, encoder, model, verbatim)), model
    ).flat_weights()
    row = (
        _file_sha256(tokenizer_file(tokenizer, TOKENIZER)),
        verbatim,
        list(shape),
        weights.astype(_WEIGHT_TYPE).tobytes(),
    )
    return create_local_dataframe(docs.sparkSession, [row], _SCHEMA)


def score_with_model(
    docs: DataFrame, model: DataFrame, tokenizer: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``n_subwords`` and ``perplexity`` per row, using a model from ``train_model``.

    Rows are scored independently, so there is no shuffle. Null or empty text is scored on its end-of-text token only.
    """
    rows = model.take(2)
    if len(rows) != 1:
        raise ValueError("A model is a table of exactly one row.")
    (model_row,) = rows
    if model_row["tokenizer_sha256"] != _file_sha256(
        tokenizer_file(tokenizer, TOKENIZER)
    ):
        raise ValueError("The model was trained with another tokenizer.")
    encoder = load_encoder(tokenizer, TOKENIZER)
    network = AttentionModel(encoder.n_ids, ModelShape(*model_row["shape"]))
    network = network.with_flat_weights(
        np.frombuffer(model_row["weights"], _WEIGHT_TYPE)
    )
    texts = docs.select(doc_id(), sanitize_text().alias("text"))
    return with_perplexity(
        apply_model(
            encode_texts(texts, encoder, network, model_row["verbatim"]), network
        )
    )


def _file_sha256(path: Path) -> str:
    return hashlib.sha256(path.read_bytes()).hexdigest()
