"""Score documents with a self-attention model trained on the corpus itself.

Training runs for one epoch, split into a few phases. In each phase, all tasks start from the same
weights and train on their own partition, and Spark averages the resulting weights
(McDonald et al., "Distributed training strategies for the structured perceptron", 2010). Only the
weights, whose size is fixed by the vocabulary, are ever collected or broadcast.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from mediaperf.llm.arrays import (
    to_binary_column,
    split_batches_by_bytes,
    lengths_to_bounds,
    flatten_bytes,
    find_run_bounds,
    segment_sums,
)
from mediaperf.llm.attention_model import AttentionModel, ContextWindows, ModelShape
from mediaperf.llm.blocks import (
    partition_into_blocks,
    aggregate_across_blocks,
    unpack_global_aggregates,
    cogroup_blocks,
)
from mediaperf.llm.corpus import (
    IDENTITY_COLUMNS,
    WHITESPACE,
    broadcast_with_code,
    checkpoint_and_free_shuffle,
    identity_columns,
    sanitize_text,
)
from mediaperf.llm.subwords import SubwordEncoder, load_encoder, with_subword_ids
from mediaperf.operators.joins import lookup_join
from mediaperf.session import materialize

SMOOTHING = 0.1
TOKENIZER = "byte_bpe_multi_50k.tiktoken"

# Training phases, as ranges over 256 hash buckets of documents. Early phases are short because tasks
# that train for long from the initial weights diverge too far to be averaged.
_PHASE_BOUNDS = (0, 1, 4, 16, 64, 256)

_BATCH_BYTES = 2**21
_WEIGHTS_PER_PART = 2**14
_MODELS_PER_SUM = 1024
_WEIGHT_DELTA_SCHEMA = "part long, positions binary, changes binary"
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE.encode(), b" " * len(WHITESPACE))


class _WordCounts(NamedTuple):
    """A block's distinct token hashes, their counts in its training texts, and the tokens of each text."""

    keys: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray
    text_bounds: np.ndarray


def default_holdout() -> Column:
    """Return a predicate that holds out about 10% of documents, based only on ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    tokenizer: str | None = None,
    shape: ModelShape = ModelShape(),
    verbatim: bool = False,
) -> DataFrame:
    """Train on all documents that are not ``held_out``, then score the full text of every document.

    Text is normalized with ``plain_words`` to match the baseline, so the two probabilities are
    comparable. With ``verbatim``, the model also predicts case and whitespace.

    Returns one row per input row: ``doc_id``, the columns of ``score_unigram_baseline``, ``score`` (the
    model's log10 probability of the text and its end token), the ``n_subwords`` predicted, and the
    per-subword ``perplexity``. Null or empty text is scored as just the end token. Training includes
    rows where ``held_out`` is null (e.g. for a null ID) and every copy of a duplicate row.
    If the training set is empty, the untrained model is used. The weights depend on the input
    partitioning, but not on task timing or retries.
    """
    is_held_out = F.coalesce(
        default_holdout() if held_out is None else held_out, F.lit(False)
    )
    baseline = score_unigram_baseline(docs, is_held_out)

    encoder = load_encoder(tokenizer, TOKENIZER)
    model = AttentionModel(encoder.n_ids, shape)
    texts = docs.select(
        *identity_columns(),
        is_held_out.alias("held_out"),
        sanitize_text().alias("text"),
    )
    encoded = materialize(encode_texts(texts, encoder, model, verbatim))
    model = train(encoded.filter("NOT held_out"), model)

    grouped_scores = apply_model(encoded.drop("held_out"), model).groupBy(
        *IDENTITY_COLUMNS
    )
    deduplicated_scores = grouped_scores.agg(
        F.max("score").alias("score"), F.max("n_subwords").alias("n_subwords")
    )
    return with_perplexity(
        lookup_join(baseline, deduplicated_scores, IDENTITY_COLUMNS).drop(
            *IDENTITY_COLUMNS
        )
    )


def with_perplexity(scores: DataFrame) -> DataFrame:
    return scores.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_subwords"))
    )


def encode_texts(
    texts: DataFrame, encoder: SubwordEncoder, model: AttentionModel, verbatim: bool
) -> DataFrame:
    """Replace the ``text`` column with the model's input token ``ids``."""
    return with_subword_ids(
        texts, encoder, token_id_dtype(model), None if verbatim else plain_words
    )


def plain_words(texts: pa.Array) -> pa.Array:
    """Normalize each text to bytes, with ASCII letters lowercased and a single space before each word."""
    data, bounds = flatten_bytes(
        pc.binary_join_element_wise("", pc.ascii_lower(texts).cast(pa.string()), " ")
    )
    in_word = _is_word_byte(data)
    keep_mask = in_word | np.append(in_word[1:], False)
    n_dropped = np.searchsorted(np.flatnonzero(~keep_mask), bounds)
    return to_binary_column(
        np.frombuffer(
            data[keep_mask].tobytes().translate(_WHITESPACE_TO_SPACE), np.uint8
        ),
        bounds - n_dropped,
    )


def token_id_dtype(model: AttentionModel) -> np.dtype:
    return np.dtype("<u2" if model.end_id < 2**16 else "<u4")


def train(encoded: DataFrame, model: AttentionModel) -> AttentionModel:
    """Train for one epoch on documents with identity columns and ``ids``, and return the updated model."""
    bucket = F.pmod(F.xxhash64(*IDENTITY_COLUMNS), F.lit(_PHASE_BOUNDS[-1]))
    for start, end in pairwise(_PHASE_BOUNDS):
        model = _train_phase(
            encoded.filter(bucket.between(start, end - 1)).select("ids"), model
        )
    return model


def apply_model(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    """Replace the ``ids`` column with ``score`` and ``n_subwords``, the number of subwords predicted."""
    broadcast_model = broadcast_with_code(encoded.sparkSession, model)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids", _BATCH_BYTES):
            windows = _build_context_windows(broadcast_model.value, batch)
            n_subwords = pa.array(
                segment_sums(windows.counted.sum(axis=0), windows.bounds).astype(
                    np.int64
                )
            )
            scores = pa.array(broadcast_model.value.log10_probabilities(windows))
            yield batch.drop_columns("ids").append_column(
                "score", scores
            ).append_column("n_subwords", n_subwords)

    score_fields = StructType.fromDDL("score double, n_subwords long")
    return encoded.mapInArrow(
        score_partition, StructType([*encoded.drop("ids").schema, *score_fields])
    )


def score_unigram_baseline(docs: DataFrame, held_out: Column) -> DataFrame:
    """Compute baseline scores with a smoothed unigram model fitted on all training texts.

    Tokens are ASCII-lowercased words, identified by 64-bit hash, plus one end token per text. Returns
    ``doc_id``, the identity columns, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (the total training token count) and the log10 probability ``base_score``.
    """
    blocks = partition_into_blocks(
        docs, sanitize_text(), 2**23, held_out.alias("held_out")
    )
    counts = aggregate_across_blocks(
        blocks, lambda block: _count_words(block)[:2], np.add
    )
    schema = (
        "doc_id long, rank long, text_hash long, held_out boolean, "
        "n_tokens long, n_known long, log_counts double, n_distinct double"
    )
    doc_stats = checkpoint_and_free_shuffle(
        cogroup_blocks(blocks, counts, _sum_word_counts, schema)
    )
    totals = doc_stats.filter("NOT held_out").agg(
        *(F.zeroifnull(F.sum(name)) for name in ("n_tokens", "n_distinct"))
    )
    train_tokens, n_distinct = totals.first()
    log_total = math.log10(train_tokens + SMOOTHING * (round(n_distinct) + 1))
    return doc_stats.withColumns(
        {
            "train_tokens": F.lit(train_tokens).cast("long"),
            "base_score": F.col("log_counts") - F.col("n_tokens") * log_total,
        }
    ).drop("log_counts", "n_distinct")


def _build_context_windows(
    model: AttentionModel, batch: pa.RecordBatch
) -> ContextWindows:
    data, bounds = flatten_bytes(batch["ids"])
    return model.windows(
        data.view(token_id_dtype(model)), bounds // token_id_dtype(model).itemsize
    )


def _train_phase(encoded: DataFrame, model: AttentionModel) -> AttentionModel:
    """Update the model with the mean of all tasks' weight deltas, weighted by each task's window count.

    Each task emits only its nonzero deltas, followed by its window count, which sums to the mean's denominator.
    """
    broadcast_model = broadcast_with_code(encoded.sparkSession, model)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = copy.deepcopy(broadcast_model.value)
        n_windows = 0
        for batch in split_batches_by_bytes(batches, "ids", _BATCH_BYTES):
            windows = _build_context_windows(local_model, batch)
            local_model.learn(windows)
            n_windows += int(windows.bounds[-1])
        if n_windows:
            deltas = local_model.flat_weights() - broadcast_model.value.flat_weights()
            yield _partition_deltas(np.append(deltas, np.float32(1)) * n_windows)

    def merge_deltas(shards: pa.Table) -> pa.Table:
        offset = shards["part"][0].as_py() * _WEIGHTS_PER_PART
        return pa.table(_partition_deltas(_sum_deltas(shards, offset), offset))

    task_deltas = encoded.mapInArrow(train_partition, _WEIGHT_DELTA_SCHEMA).withColumn(
        "team", F.floor(F.spark_partition_id() / _MODELS_PER_SUM)
    )
    partial_sums = task_deltas.groupBy("part", "team").applyInArrow(
        merge_deltas, _WEIGHT_DELTA_SCHEMA
    )
    shards = (
        partial_sums.groupBy("part")
        .applyInArrow(merge_deltas, _WEIGHT_DELTA_SCHEMA)
        .toArrow()
    )
    broadcast_model.destroy()
    if not len(shards):
        return model
    total = _sum_deltas(shards)
    return model.with_flat_weights(model.flat_weights() + total[:-1] / total[-1])


def _partition_deltas(deltas: np.ndarray, offset: int = 0) -> pa.RecordBatch:
    """Encode the nonzero deltas of the weights starting at ``offset``, with one row per model shard."""
    nonzero_indices = np.flatnonzero(deltas != 0)
    positions = (nonzero_indices + offset).astype(np.uint32)
    bounds = find_run_bounds(positions // _WEIGHTS_PER_PART)
    return pa.record_batch(
        {
            "part": positions[bounds[:-1]].astype(np.int64) // _WEIGHTS_PER_PART,
            "positions": to_binary_column(positions, bounds),
            "changes": to_binary_column(
                deltas[nonzero_indices].astype(np.float32), bounds
            ),
        }
    )


def _sum_deltas(shards: pa.Table, offset: int = 0) -> np.ndarray:
    """Sum the weight deltas starting at ``offset``, in a deterministic order independent of row order."""
    total = np.zeros((pc.max(shards["part"]).as_py() + 1) * _WEIGHTS_PER_PART - offset)
    end = 0
    for row in pc.sort_indices(
        shards, [("changes", "ascending"), ("positions", "ascending")]
    ).to_pylist():
        positions = (
            np.frombuffer(shards["positions"][row].as_buffer(), np.uint32) - offset
        )
        total[positions] += np.frombuffer(
            shards["changes"][row].as_buffer(), np.float32
        )
        end = max(end, positions[-1] + 1)
    return total[:end]


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & (data - np.uint8(ord("\t")) > ord("\r") - ord("\t"))


def _count_words(docs: pa.Table) -> _WordCounts:
    """Count a block's words. The end token is represented by the empty string, which cannot be a real word."""
    data, text_bounds = flatten_bytes(pc.ascii_lower(docs["text"]))
    in_word = _is_word_byte(data)
    is_edge = np.diff(in_word, prepend=False, append=False)
    is_edge[text_bounds] = True
    edges = np.flatnonzero(is_edge)
    word_edges = np.flatnonzero(in_word[edges[:-1]])
    first_words = np.searchsorted(edges[word_edges], text_bounds)
    bounds = lengths_to_bounds(np.diff(edges)[word_edges])
    word_bytes = np.frombuffer(
        data.tobytes().translate(None, WHITESPACE.encode()), np.uint8
    )
    words = to_binary_column(
        word_bytes, np.insert(bounds, first_words[1:], bounds[first_words[1:]])
    ).dictionary_encode()

    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    keys, key_indices = np.unique(hashes, return_inverse=True)
    tokens = key_indices[words.indices.to_numpy()]
    token_bounds = first_words + np.arange(len(first_words))
    is_training = np.repeat(~docs["held_out"].to_numpy(), np.diff(token_bounds))
    return _WordCounts(
        keys,
        np.bincount(tokens[is_training], minlength=len(keys)),
        tokens,
        token_bounds,
    )


def _sum_word_counts(docs: pa.Table, answers: pa.Table) -> pa.Table:
    words = _count_words(docs)
    _, global_counts = unpack_global_aggregates(answers, words.counts)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return segment_sums(values[words.tokens], words.text_bounds)

    return pa.table(
        {
            **{name: docs[name] for name in ("doc_id", *IDENTITY_COLUMNS, "held_out")},
            "n_tokens": np.diff(words.text_bounds),
            "n_known": sum_per_text(global_counts > 0).astype(np.int64),
            "log_counts": sum_per_text(np.log10(global_counts + SMOOTHING)),
            # Weight each occurrence by 1 / count, so every distinct word sums to one over the training texts.
            "n_distinct": sum_per_text(1 / np.maximum(global_counts, 1)),
        }
    )
