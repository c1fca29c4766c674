"""A small causal self-attention language model in numpy.

One attention layer with a learned position bias and a residual connection encodes a window of token ids.
Its output, concatenated with a direct embedding of the last token, determines the mixture weights of
latent classes. Each class is a distribution over the whole vocabulary, so

    P(token | context) = sum over classes of P(class | context) * P(token | class)

is normalized exactly without a softmax over the vocabulary. The network is trained by gradient descent,
and the classes by online expectation maximization (EM). Array axes are the query (i) or key (j)
position, the feature (d) or class (c), and the batch of windows (b), placed last where numpy is fastest.
Vocabulary tables have one row per token id.
"""

from __future__ import annotations

import copy
from typing import NamedTuple

import numpy as np

from mediaperf.llm.arrays import lengths_to_bounds, expand_ranges, segment_sums

_TOKENS_PER_STEP = 8192
_LAYER_RATE, _EMBEDDING_RATE = 0.06, 1.0

# Probability mass reserved for uniform smoothing, so that no token has zero probability.
_UNIFORM_WEIGHT = 1e-3

# Clip logits to this bound so that the sum of their exponentials cannot overflow float32.
_MAX_LOGIT = 60.0

_LAYERS = ("query", "value", "position", "output")

Weights = dict[str, np.ndarray]


class ModelShape(NamedTuple):
    """Model dimensions. A window has ``overlap`` context-only tokens, then ``stride`` tokens to predict from.

    Attention uses embeddings of size ``width``. Another ``direct_width`` features feed the output layer
    directly, at a fraction of the per-feature cost of attention.
    """

    width: int = 6
    n_classes: int = 32
    overlap: int = 4
    stride: int = 4
    direct_width: int = 6


class ContextWindows(NamedTuple):
    """Token ``ids`` (one column per window), the non-padding mask ``counted``, and per-text window ``bounds``."""

    ids: np.ndarray
    counted: np.ndarray
    bounds: np.ndarray


class ForwardPass(NamedTuple):
    """Activations cached for the backward pass. Multiply ``prior`` and ``joint`` by ``scale`` to get probabilities."""

    embedded: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    prior: np.ndarray
    joint: np.ndarray
    scale: np.ndarray
    probability: np.ndarray


class AttentionModel:
    """A language model over ``vocab_size`` subwords, plus one id used for both padding and end-of-text."""

    def __init__(
        self, vocab_size: int, shape: ModelShape = ModelShape(), seed: int = 42
    ):
        self.end_id, self.shape = vocab_size, shape
        width, n_classes, overlap, stride, direct_width = shape
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 0.3, (vocab_size + 1, width)),
            "embedding_energy": np.ones(vocab_size + 1),
            "direct_embedding": rng.normal(0, 0.1, (vocab_size + 1, direct_width)),
            "direct_embedding_energy": np.ones(vocab_size + 1),
            "query": rng.normal(0, 0.1, (width, width)),
            "value": rng.normal(0, width**-0.5, (width, width)),
            "position": np.zeros((stride, overlap + stride)),
            "output": np.pad(
                rng.normal(0, 1, (n_classes, width + direct_width)), [(0, 0), (0, 1)]
            ),
            "class_counts": rng.uniform(0.5, 1.5, (vocab_size + 1, n_classes))
            / (vocab_size + 1),
            "n_steps": np.zeros(1),
        }
        self.weights: Weights = {
            name: values.astype(np.float32) for name, values in weights.items()
        }
        self._visible = np.tri(stride, overlap + stride, overlap, dtype=bool)
        self._least_probability = _UNIFORM_WEIGHT / (vocab_size + 1)

    def flat_weights(self) -> np.ndarray:
        return np.concatenate(
            [values.ravel() for values in self.weights.values()], dtype=np.float32
        )

    def with_flat_weights(self, flat_weights: np.ndarray) -> AttentionModel:
        model = copy.deepcopy(self)
        ends = np.cumsum([values.size for values in model.weights.values()])
        for values, part in zip(model.weights.values(), np.split(flat_weights, ends)):
            values[...] = part.reshape(values.shape)
        return model

    def windows(self, ids: np.ndarray, text_bounds: np.ndarray) -> ContextWindows:
        """Build overlapping windows in which every token, including end-of-text, is a target exactly once."""
        overlap = self.shape.overlap
        stride = self.shape.stride
        lengths = np.diff(text_bounds)
        n_windows = lengths // stride + 1
        padded_bounds = lengths_to_bounds(n_windows * stride + overlap + 1)
        padded = np.full(
            padded_bounds[-1], self.end_id, np.min_scalar_type(self.end_id)
        )
        padded[expand_ranges(padded_bounds[:-1] + overlap + 1, lengths)] = ids
        window_offsets = expand_ranges(np.zeros_like(lengths), n_windows) * stride
        starts = np.repeat(padded_bounds[:-1], n_windows) + window_offsets
        target_mask = (
            np.arange(stride)[:, None] <= np.repeat(lengths, n_windows) - window_offsets
        )
        window_ids = np.stack(
            [padded[offset:][starts] for offset in range(overlap + stride + 1)]
        )
        return ContextWindows(window_ids, target_mask, lengths_to_bounds(n_windows))

    def token_probabilities(self, windows: ContextWindows) -> np.ndarray:
        """Return the probability of each target token, with one column per window."""
        counts = self.weights["class_counts"]
        stride = self.shape.stride
        emissions = counts * (
            (1 - _UNIFORM_WEIGHT) / counts.sum(axis=0, dtype=np.float64)
        ).astype(np.float32)
        probabilities = np.empty(windows.counted.shape, np.float32)
        for batch in self._steps(windows.ids.shape[1]):
            ids = windows.ids[:, batch].astype(np.intp)
            probabilities[:, batch] = self.forward(
                ids, _lookup_embeddings(emissions, ids[-stride:])
            ).probability
        return probabilities

    def log10_probabilities(self, windows: ContextWindows) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text token."""
        return segment_sums(
            (np.log10(self.token_probabilities(windows)) * windows.counted).sum(axis=0),
            windows.bounds,
        )

    def learn(self, windows: ContextWindows) -> None:
        """Train for one epoch over the shuffled windows."""
        weights, stride = self.weights, self.shape.stride
        counts = weights["class_counts"]
        totals = counts.sum(axis=0, dtype=np.float64)
        gradient_norms = dict.fromkeys(_LAYERS, np.float32(0))
        order = np.random.default_rng(int(weights["n_steps"][0])).permutation(
            windows.ids.shape[1]
        )
        shuffled_ids = windows.ids.take(order, axis=1)
        shuffled_mask = windows.counted.take(order, axis=1)
        for batch in self._steps(len(order)):
            ids = shuffled_ids[:, batch].astype(np.intp)
            unique_ids, local_ids = _remap_ids(ids)
            emissions = counts.take(unique_ids, axis=0) * (
                (1 - _UNIFORM_WEIGHT) / totals
            ).astype(np.float32)
            posterior, gradients = self.gradients(
                ids,
                _lookup_embeddings(emissions, local_ids[-stride:]),
                shuffled_mask[:, batch],
            )

            weights["n_steps"] += 1
            n_steps = float(weights["n_steps"][0])
            # Weight later steps more heavily to discount the class assignments of the untrained network.
            count_updates = (
                _sum_by_row(local_ids[-stride:], posterior, len(unique_ids))
                * n_steps**2
            )
            counts[unique_ids] += count_updates
            totals += count_updates.sum(axis=0)

            learning_rate = _LAYER_RATE / (1 + n_steps / 200) ** 0.5
            for name in _LAYERS:
                gradient_norms[name] = np.maximum(
                    0.98 * gradient_norms[name], np.abs(gradients[name]) + 1e-6
                )
                weights[name] -= learning_rate * gradients[name] / gradient_norms[name]
            self._move_embeddings(
                "embedding", unique_ids, local_ids[:-1], gradients["embedded"]
            )
            self._move_embeddings(
                "direct_embedding",
                unique_ids,
                local_ids[-stride - 1 : -1],
                gradients["direct"],
            )

    def gradients(
        self, ids: np.ndarray, emissions: np.ndarray, target_mask: np.ndarray
    ) -> tuple[np.ndarray, Weights]:
        """Return the class posterior for each target and the gradients of the negative log likelihood."""
        weights = self.weights
        overlap = self.shape.overlap
        width = self.shape.width
        activations = self.forward(ids, emissions)
        (
            embedded,
            queries,
            attention,
            context,
            hidden,
            d_logits,
            posterior,
            scale,
            probability,
        ) = activations
        # Reuse the forward-pass buffers in place so that each step fits in the CPU cache.
        posterior *= (target_mask * scale / probability)[:, None]
        d_logits *= (target_mask * scale * (1 - self._least_probability / probability))[
            :, None
        ]
        d_logits -= posterior
        d_hidden, d_direct = np.split(
            weights["output"].T[:-1] @ d_logits, [width], axis=1
        )
        gradients = {
            "output": _sum_outer_products(d_logits, hidden),
            "value": _sum_outer_products(d_hidden, context),
        }
        d_context = np.matmul(weights["value"].T, d_hidden, out=hidden[:, :width])
        d_scores = np.einsum("idb,jdb->ijb", d_context, embedded)
        d_scores -= np.einsum("idb,idb->ib", d_context, context)[:, None]
        d_scores *= attention
        d_queries = np.einsum("ijb,jdb->idb", d_scores, embedded, out=context)
        gradients |= {
            "position": np.einsum("ijb->ij", d_scores),
            "query": _sum_outer_products(d_queries, embedded[overlap:]),
        }
        for key_index, d_embedded in enumerate(embedded):
            query_slice = slice(max(key_index - overlap, 0), None)
            np.einsum(
                "ib,idb->db",
                attention[query_slice, key_index],
                d_context[query_slice],
                out=d_embedded,
            )
            d_embedded += np.einsum(
                "ib,idb->db", d_scores[query_slice, key_index], queries[query_slice]
            )
        embedded[overlap:] += d_hidden
        embedded[overlap:] += np.matmul(weights["query"].T, d_queries, out=queries)
        return posterior, {**gradients, "embedded": embedded, "direct": d_direct}

    def forward(self, ids: np.ndarray, emissions: np.ndarray) -> ForwardPass:
        """Run the forward pass, given P(token | class) for the target tokens in ``emissions``.

        With a single attention head, the embeddings can serve as keys without a projection.
        """
        weights = self.weights
        overlap = self.shape.overlap
        embedded = _lookup_embeddings(weights["embedding"], ids[:-1])
        queries = weights["query"] @ embedded[overlap:]
        scores = np.einsum("idb,jdb->ijb", queries, embedded)
        scores += np.where(self._visible, weights["position"], -np.inf)[:, :, None]
        attention = _softmax(scores)
        context = np.einsum("ijb,jdb->idb", attention, embedded)
        attention_output = weights["value"] @ context
        attention_output += embedded[overlap:]
        direct = _lookup_embeddings(weights["direct_embedding"], ids[overlap:-1])
        hidden = np.concatenate(
            [attention_output, direct, np.ones_like(attention_output[:, :1])], axis=1
        )
        # With centered logits the exponentials cannot all underflow, so the softmax can skip max subtraction.
        logits = (weights["output"] - weights["output"].mean(axis=0)) @ hidden
        prior = np.exp(logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits), out=logits)
        joint = prior * emissions
        scale = 1 / prior.sum(axis=1)
        probability = joint.sum(axis=1) * scale + self._least_probability
        return ForwardPass(
            embedded,
            queries,
            attention,
            context,
            hidden,
            prior,
            joint,
            scale,
            probability,
        )

    def _move_embeddings(
        self,
        table_name: str,
        unique_ids: np.ndarray,
        local_ids: np.ndarray,
        gradients: np.ndarray,
    ) -> None:
        """Apply a row-wise AdaGrad update, so that rare tokens keep learning while frequent ones converge."""
        gradient = _sum_by_row(local_ids, gradients, len(unique_ids))
        accumulator = self.weights[f"{table_name}_energy"]
        accumulator[unique_ids] += np.einsum("vd,vd->v", gradient, gradient)
        self.weights[table_name][unique_ids] -= (
            gradient * (_EMBEDDING_RATE / np.sqrt(accumulator[unique_ids]))[:, None]
        )

    def _steps(self, n_windows: int) -> list[slice]:
        batch_size = max(_TOKENS_PER_STEP // self.shape.stride, 1)
        return [
            slice(start, start + batch_size)
            for start in range(0, n_windows, batch_size)
        ]


def _lookup_embeddings(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(table.take(ids, axis=0).swapaxes(1, 2))


def _remap_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a batch's unique ids and inverse indices. Unlike the full vocabulary, these fit in the CPU cache."""
    is_used = np.zeros(ids.max() + 1, bool)
    is_used[ids] = True
    unique_ids = np.flatnonzero(is_used)
    id_to_index = np.empty(len(is_used), np.intp)
    id_to_index[unique_ids] = np.arange(len(unique_ids))
    return unique_ids, id_to_index.take(ids)


def _sum_by_row(row_indices: np.ndarray, values: np.ndarray, n_rows: int) -> np.ndarray:
    sums = [
        np.bincount(row_indices.ravel(), column.astype(np.float64).ravel(), n_rows)
        for column in values.swapaxes(0, 1)
    ]
    return np.array(sums).T.astype(np.float32, order="C")


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left @ right.swapaxes(1, 2)).sum(axis=0)


def _softmax(scores: np.ndarray) -> np.ndarray:
    """Apply softmax in place along axis 1."""
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores *= 1 / scores.sum(axis=1, keepdims=True)
    return scores
