import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mediaperf.llm.attention_model import AttentionModel, ModelShape
from mediaperf.llm.lm_scoring import _train_phase, plain_words, score_documents
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import documents, prose

VOCAB_SIZE = 6


@pytest.fixture(scope="module")
def trained():
    """Return a model trained on sequences where each token is predictable only from the token two positions back."""
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [np.tile(rng.integers(VOCAB_SIZE, size=2), 25) for _ in range(12_000)]
    )
    model = AttentionModel(VOCAB_SIZE, ModelShape(width=8, n_classes=12))
    model.learn(model.windows(ids, np.arange(0, len(ids) + 1, 50)))
    return model


def predictions(model, texts):
    return model.token_probabilities(
        model.windows(np.concatenate(texts), np.cumsum([0, *map(len, texts)]))
    )


@pytest.mark.parametrize("shape", [ModelShape(), ModelShape(overlap=5, stride=2)])
def test_windows_overlap_and_predict_each_token_once(shape):
    model = AttentionModel(100, shape)
    lengths = [0, 1, 3, 4, 5, 23]
    bounds = np.cumsum([0, *lengths])
    windows = model.windows(np.arange(bounds[-1]), bounds)
    for text_index in range(len(lengths)):
        columns = slice(*windows.bounds[text_index : text_index + 2])
        ids = windows.ids[:, columns]
        target_mask = windows.counted[:, columns]
        assert ids[-shape.stride :].T[target_mask.T].tolist() == [
            *range(bounds[text_index], bounds[text_index + 1]),
            model.end_id,
        ]
        assert (ids[shape.stride :, :-1] == ids[: shape.overlap + 1, 1:]).all()
        assert (ids[: shape.overlap + 1, 0] == model.end_id).all()


def test_predictions_are_normalized_and_causal(trained):
    continuations = [[1, 2, next_id] for next_id in range(VOCAB_SIZE)]
    probabilities = predictions(trained, [*continuations, [1, 2]])
    assert probabilities[2].sum() == pytest.approx(1, abs=1e-5)
    assert np.ptp(probabilities[:2], axis=1) == pytest.approx(0, abs=1e-7)


def test_attention_learns_context_beyond_previous_token(trained):
    assert (
        np.median(predictions(trained, [[0, 3] * 20, [5, 1] * 20, [2, 3] * 20])) > 0.7
    )


def test_gradients_match_finite_differences():
    model = AttentionModel(VOCAB_SIZE)
    rng = np.random.default_rng(1)
    model.weights = {
        name: rng.normal(size=values.shape) for name, values in model.weights.items()
    }
    windows = model.windows(rng.integers(VOCAB_SIZE, size=18), np.array([0, 7, 18]))
    emissions = rng.uniform(
        0.1, 1, (model.shape.stride, model.shape.n_classes, windows.ids.shape[1])
    )
    _, gradients = model.gradients(windows.ids, emissions, windows.counted)
    gradients["embedding"] = np.einsum(
        "jdb,jbv->vd",
        gradients.pop("embedded"),
        np.eye(VOCAB_SIZE + 1)[windows.ids[:-1]],
    )
    previous_ids = windows.ids[model.shape.overlap : -1]
    gradients["direct_embedding"] = np.einsum(
        "idb,ibv->vd", gradients.pop("direct"), np.eye(VOCAB_SIZE + 1)[previous_ids]
    )

    def compute_perturbed_loss(name, delta):
        model.weights[name] += delta
        loss = -np.log(model.forward(windows.ids, emissions).probability)[
            windows.counted
        ].sum()
        model.weights[name] -= delta
        return loss

    for name, gradient in gradients.items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        central_difference = (
            compute_perturbed_loss(name, delta) - compute_perturbed_loss(name, -delta)
        ) / 2
        assert central_difference == pytest.approx((gradient * delta).sum(), 1e-4)


def test_train_phase_averages_task_models_weighted_by_window_count(spark):
    rng = np.random.default_rng(2)
    model = AttentionModel(2000)
    texts = [
        rng.integers(low, low + 900, size).astype("<u2")
        for low, size in ((0, 3000), (500, 700), (1100, 40))
    ]
    ids = F.get(
        F.array(*(F.lit(text.tobytes()) for text in texts)), F.col("id").cast("int")
    )
    averaged_model = _train_phase(
        spark.range(3, numPartitions=4).select(ids.alias("ids")), model
    )

    task_models = [AttentionModel(2000) for _ in texts]
    windows = [model.windows(text, np.array([0, len(text)])) for text in texts]
    for task_model, task_windows in zip(task_models, windows):
        task_model.learn(task_windows)
    expected = np.average(
        [task_model.flat_weights() for task_model in task_models],
        0,
        [task_windows.bounds[-1] for task_windows in windows],
    )
    np.testing.assert_allclose(
        averaged_model.flat_weights(), expected, rtol=1e-4, atol=1e-5
    )


def test_baseline_scores_match_reference_unigram_model(spark, many_partitions):
    texts = [
        None,
        "",
        "\t \n",
        "The THE the É é\u00a0x",
        " a\x0bb\x1cc ",
        "x" * 30_000,
        prose("long", 30_000),
    ]
    rows = [
        *enumerate(texts + [prose(seed, 40, 300).upper() for seed in range(60)]),
        (3, texts[3]),
        (None, "no id"),
    ]
    tokens = [[*(text or "").encode().lower().split(), None] for _, text in rows]
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in rows
    ]
    counts = Counter(
        token
        for text, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in text
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            is_held_out,
            len(text),
            sum(token in counts for token in text),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in text),)
        for (doc_id, _), text, is_held_out in zip(rows, tokens, held_out)
    ]
    result = collect_rows(score_documents(documents(spark, rows)))
    assert_same_rows([tuple(row.values())[:6] for row in result], expected)
    assert all(-math.inf < row["score"] < 0 for row in result)


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    rng = random.Random(3)
    slots = [
        ["the", "a"],
        ["cat", "dog", "bird"],
        ["sees", "likes", "hears"],
        ["rain.", "food.", "music."],
    ]
    texts = [
        [rng.choice(slot) for _ in range(100) for slot in slots] for _ in range(900)
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    rows += [
        (-1 - doc_id, " ".join(rng.sample(words, len(words))))
        for doc_id, words in enumerate(texts[:20])
    ]
    docs = documents(spark, rows)
    perplexity = {
        row["doc_id"]: row["perplexity"]
        for row in collect_rows(score_documents(docs, docs.doc_id < 20))
    }
    assert all(
        perplexity[doc_id] < 5 and perplexity[-1 - doc_id] > 2 * perplexity[doc_id]
        for doc_id in range(20)
    )


@settings(deadline=None)
@given(st.lists(st.text("aZÉ\0 \t\n\x0b\r\x1c\u00a0")))
def test_plain_words_matches_baseline_tokenization(texts):
    expected = [
        b"".join(b" " + word for word in text.encode().lower().split())
        for text in texts
    ]
    assert plain_words(pa.array(texts, pa.string())).to_pylist() == expected


def test_empty_input_returns_no_rows(spark):
    assert score_documents(documents(spark, [])).collect() == []
