"""A byte-level language model that predicts one bit at a time by logistic mixing (Mahoney, 2005).

* A *predictor* uses the last 1 to 5 bytes as context and looks up how often each bit followed them in training.
* The *mixer* computes a weighted sum of the predictors' logits. A gate selects the weights by bit position and context
  confidence. An adaptive map then refines the sum. Both are trained online by gradient descent.
* During scoring, a second mixer adapts to each text: every segment is scored first and then used to update the weights
  for the next one. A score therefore depends only on the model and that text.

A *gram* is a byte n-gram (a byte and the five before it) packed into an integer. Logits always refer to the observed
bit. Every step is symmetric in the two bit values, so the probabilities of all texts sum to 1.
"""

from __future__ import annotations

from copy import copy
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from dimkit.llm.arrays import KeyIndex, to_byte_buffer, concat_ranges

ORDERS = (1, 2, 3, 4, 5)

# Marks text boundaries. This byte never occurs in UTF-8.
_BOUNDARY_BYTE = b"\xff"
# Occurrence counts at which a context moves up one confidence level.
_CONFIDENCE_THRESHOLDS = (1, 8, 64)
_NUM_GATES = 8 * (len(ORDERS) * len(_CONFIDENCE_THRESHOLDS) + 1)
_MAP_STEPS = 12
_PSEUDO_COUNT = 0.2
_MAX_LOG_ODDS = 30.0

_LEARNING_STEPS = 400
_LEARNING_RATE = 0.1
_SEGMENT_BYTES = 256
_ADAPTATION_RATE = 0.05
# Sized so that the working arrays fit in the CPU cache.
_NGRAM_BATCH_SIZE = 2048
_TEXT_BATCH_SIZE = 16

# Counts are stored per nibble, in a binary tree where node n has children 2n and 2n + 1.
_TREE_PATHS = (np.arange(16, 32) >> np.arange(4, -1, -1)[:, None]).astype(np.int64)

# Serialised layout of a context and its count tree.
ENTRY_DTYPE = np.dtype([("context", "<i8"), ("tree", "<u2", 32)])


class CountTrees:
    """Count trees keyed by unique context. Missing contexts fall back to ``rest``, or are treated as unseen."""

    def __init__(self, entries: np.ndarray):
        self.contexts = pd.Index(entries["context"].copy())
        self._index = KeyIndex(len(entries))
        self._index.add(self.contexts.to_numpy())
        # Unknown contexts map to row -1, which stays all zeros.
        self.counts = np.zeros((len(entries) + 1, 32), np.uint16)
        self.counts[:-1] = entries["tree"]
        self.rest: CountTrees | None = None

    def with_entries(self, entries: pa.Array) -> CountTrees:
        """Return a copy that falls back to ``entries``: serialised ``ENTRY_DTYPE`` records, possibly duplicated."""
        records = (
            to_byte_buffer(entries)[0].view(ENTRY_DTYPE)
            if len(entries)
            else np.zeros(0, ENTRY_DTYPE)
        )
        combined = copy(self)
        combined.rest = CountTrees(
            records[np.unique(records["context"], return_index=True)[1]]
        )
        return combined

    def rows_of(self, contexts: np.ndarray) -> np.ndarray:
        return self._index.find(contexts.ravel()).reshape(contexts.shape)

    def along(self, contexts: np.ndarray, nibbles: np.ndarray) -> np.ndarray:
        """Return the counts on the path from each context's root to its nibble, along a new second-to-last axis."""
        rows = self.rows_of(contexts)
        counts = self.counts.ravel().take(
            32 * rows[..., None, :] + np.moveaxis(_TREE_PATHS[:, nibbles], 0, -2)
        )
        if self.rest:
            missing = np.nonzero(rows < 0)
            fallback_counts = self.rest.along(
                contexts[missing], np.broadcast_to(nibbles, rows.shape)[missing]
            )
            counts.swapaxes(-1, -2)[missing] = fallback_counts.T
        return counts


class Mixer(NamedTuple):
    """Per-gate predictor ``weights`` and adaptive map ``corrections``, one for each integer logit bucket."""

    weights: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> Mixer:
        equal_weights = np.full((len(ORDERS), _NUM_GATES), 1 / len(ORDERS), np.float32)
        return cls(equal_weights, np.zeros(_NUM_GATES * _MAP_STEPS, np.float32))

    def mix(
        self, logits: np.ndarray, gates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the mixed logits, their adaptive map buckets, and the refined logits."""
        mixed = (self.weights.take(gates, axis=1) * logits).sum(axis=0)
        buckets = gates * _MAP_STEPS + np.minimum(np.abs(mixed), _MAP_STEPS - 1).astype(
            np.int64
        )
        return mixed, buckets, mixed + np.sign(mixed) * self.corrections.take(buckets)


class NgramCache:
    """Caches one model's predictions for the first ``capacity`` n-grams seen, which include the frequent ones.

    Other n-grams are recomputed for every batch of texts, so the capacity affects speed but not scores.
    """

    def __init__(self, capacity: int = 600_000):
        self.capacity = capacity
        self._known: KeyIndex | None = None
        self._inputs = np.empty((0, 8 * (1 + len(ORDERS))), np.float32)

    def inputs_for(
        self, trees: CountTrees, mixer: Mixer, grams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a ``_compute_adaptation_inputs`` table, valid until the next call, and each n-gram's row index."""
        index = self._known = self._known or KeyIndex(self.capacity)
        rows = index.find(grams)
        misses = np.flatnonzero(rows < 0)
        codes, new_grams = pd.factorize(grams[misses])
        rows[misses], end = index.size + codes, index.size + len(new_grams)
        if end > len(self._inputs):
            old_inputs, self._inputs = self._inputs, np.empty(
                (self.capacity + len(new_grams), self._inputs.shape[1]), np.float32
            )
            self._inputs[: index.size] = old_inputs[: index.size]
        _compute_adaptation_inputs(
            trees, mixer, new_grams, self._inputs[index.size : end]
        )
        index.add(new_grams[: self.capacity - index.size])
        return self._inputs, rows


def extract_ngrams(texts: pa.Array) -> np.ndarray:
    """Return the n-grams of the ASCII-lowercased ``texts``: one per byte, plus one for the end of each text."""
    grams, starts, lengths = _extract_padded_ngrams(texts)
    return np.delete(grams, _padding_indices(starts, lengths))


def extract_contexts(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return losslessly packed contexts, indexed by (predictor, nibble, n-gram), and the nibbles that follow them."""
    order = np.array(ORDERS)[:, None, None]
    nibble_index = np.arange(2)[:, None]
    context_bits = (grams & (256 ** (order + 1) - 1)) >> (8 - 4 * nibble_index)
    return (
        context_bits << 4 | (2 * order + nibble_index),
        grams >> (4 - 4 * nibble_index) & 15,
    )


def find_missing_contexts(
    trees: CountTrees, grams: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``grams`` that need a context missing from ``trees``, and those contexts.

    ``trees`` must contain every context above some frequency threshold. An n-gram's longest context is also its
    rarest, so a single lookup is enough for most n-grams.
    """
    # Same packing as ``extract_contexts``: the last nibble is replaced by the predictor order and nibble index.
    longest_contexts = grams & ~15 | 2 * max(ORDERS) + 1
    indices = np.flatnonzero(trees.rows_of(longest_contexts) < 0)
    contexts = extract_contexts(grams[indices])[0]
    is_missing = trees.rows_of(contexts) < 0
    return np.broadcast_to(indices, contexts.shape)[is_missing], contexts[is_missing]


def build_count_trees(leaf_counts: np.ndarray) -> np.ndarray:
    """Build each context's tree from its 16 nibble counts, scaling them down if needed to fit in 16 bits."""
    trees = np.zeros((len(leaf_counts), 32), np.uint16)
    trees[:, 16:] = np.ceil(
        leaf_counts / np.maximum(leaf_counts.sum(axis=1, keepdims=True) / 65000, 1)
    )
    for node in range(15, 0, -1):
        trees[:, node] = trees[:, 2 * node] + trees[:, 2 * node + 1]
    return trees


def train_mixer(trees: CountTrees, grams: np.ndarray, occurrences: np.ndarray) -> Mixer:
    """Train a mixer online on pre-shuffled ``grams``, predicting each one from leave-one-out counts."""
    mixer = Mixer.untrained()
    sample_weights = occurrences / occurrences.mean()
    accumulators = Mixer(
        np.full_like(mixer.weights, 10), np.full_like(mixer.corrections, 100)
    )
    for step in range(max(_LEARNING_STEPS, ceil(len(grams) / _NGRAM_BATCH_SIZE))):
        batch = (
            step * _NGRAM_BATCH_SIZE + np.arange(min(_NGRAM_BATCH_SIZE, len(grams)))
        ) % len(grams)
        logits, gates = _predict(trees, grams[batch], left_out=1)
        mixed, buckets, refined = mixer.mix(logits, gates)
        weight_grads = _prediction_error(mixed) * sample_weights[batch] * logits
        correction_grads = (
            _prediction_error(refined) * sample_weights[batch] * np.sign(mixed)
        )
        for weights, accumulator, weight_grad in zip(
            mixer.weights, accumulators.weights, weight_grads
        ):
            _adagrad_step(
                weights,
                accumulator,
                np.bincount(gates.ravel(), weight_grad.ravel(), _NUM_GATES),
                _LEARNING_RATE,
            )
        gradient = np.bincount(
            buckets.ravel(), correction_grads.ravel(), len(mixer.corrections)
        )
        _adagrad_step(
            mixer.corrections, accumulators.corrections, gradient, _LEARNING_RATE
        )
    return mixer


def compute_code_lengths(
    trees: CountTrees, mixer: Mixer, texts: pa.Array, cache: NgramCache | None = None
) -> np.ndarray:
    """Return each text's code length in bits, including its end marker. A ``cache`` speeds up later calls."""
    grams, starts, lengths = _extract_padded_ngrams(texts)
    # The trees may lack the contexts of the padding between texts, so keep those n-grams out of the cache.
    grams[_padding_indices(starts, lengths)] = grams[0]
    inputs, rows = (cache or NgramCache(0)).inputs_for(trees, mixer, grams)
    bits = np.zeros(len(texts))
    by_length = np.argsort(-lengths)
    for batch in np.array_split(by_length, ceil(len(texts) / _TEXT_BATCH_SIZE)):
        bits[batch] = _read(inputs, rows, starts[batch], lengths[batch]) / log(2)
    return bits


def _extract_padded_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-grams, including padding between texts, and each text's start offset and n-gram count."""
    data, offsets = to_byte_buffer(
        pc.ascii_lower(texts), before=_BOUNDARY_BYTE * 7, after=_BOUNDARY_BYTE
    )
    grams = np.ndarray(len(data) - 7, ">i8", data, strides=(1,)) & (
        256 ** (max(ORDERS) + 1) - 1
    )
    return grams, offsets[:-1], np.diff(offsets) - 7


def _padding_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the indices of the padding n-grams between texts."""
    return concat_ranges((starts + lengths)[:-1], np.diff(starts) - lengths[:-1])


def _predict(
    trees: CountTrees, grams: np.ndarray, left_out: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return logits indexed by (predictor, bit, n-gram) and gates indexed by (bit, n-gram)."""
    counts = trees.along(*extract_contexts(grams))
    if left_out:
        counts = np.maximum(counts, left_out) - left_out
    totals = counts[:, :, :-1]
    observed = counts[:, :, 1:]
    logits = np.log(
        (observed + np.float32(_PSEUDO_COUNT))
        / (totals - observed + np.float32(_PSEUDO_COUNT))
    )
    confidence = sum(
        (totals >= threshold).view(np.uint8) for threshold in _CONFIDENCE_THRESHOLDS
    ).sum(axis=0, dtype=np.uint8)
    return (
        logits.reshape(len(ORDERS), 8, -1),
        8 * confidence.reshape(8, -1) + np.arange(8)[:, None],
    )


def _compute_adaptation_inputs(
    trees: CountTrees, mixer: Mixer, grams: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Return one row per n-gram: the refined logits of its 8 bits, followed by each predictor's logits."""
    inputs = (
        np.empty((len(grams), 8 * (1 + len(ORDERS))), np.float32)
        if out is None
        else out
    )
    for start in range(0, len(grams), _NGRAM_BATCH_SIZE):
        logits, gates = _predict(trees, grams[start : start + _NGRAM_BATCH_SIZE])
        inputs[start : start + _NGRAM_BATCH_SIZE] = np.concatenate(
            [mixer.mix(logits, gates)[2], *logits]
        ).T
    return inputs


def _read(
    inputs: np.ndarray, rows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return code lengths in nats for a batch of texts sorted longest first, adapting separate weights per text."""
    bit_mask = np.tile(np.eye(8, dtype=np.float32), (1 + len(ORDERS), 1))
    weights = np.repeat(
        np.eye(len(bit_mask), 8, dtype=np.float32)[None], len(starts), axis=0
    )
    accumulator = np.full_like(weights, 1000)
    nats = np.zeros(len(starts))
    indices = starts[:, None] + np.arange(_SEGMENT_BYTES)
    for offset in range(0, lengths[0], _SEGMENT_BYTES):
        n_active = np.count_nonzero(lengths > offset)
        logits = inputs.take(
            rows.take(indices[:n_active] + offset, mode="clip"), axis=0
        )
        inverse_probs = 1 + np.exp(
            np.clip(logits @ -weights[:n_active], -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        )
        for text_index in range(
            np.count_nonzero(lengths >= offset + _SEGMENT_BYTES), n_active
        ):
            inverse_probs[text_index, lengths[text_index] - offset :] = 1
        nats[:n_active] += np.log(inverse_probs).reshape(n_active, -1).sum(axis=1)
        _adagrad_step(
            weights[:n_active],
            accumulator[:n_active],
            logits.swapaxes(1, 2) @ (1 - 1 / inverse_probs) * bit_mask,
            _ADAPTATION_RATE,
        )
    return nats


def _prediction_error(logits: np.ndarray) -> np.ndarray:
    """Return the probability assigned to the opposite of the observed bit."""
    return (1 - np.tanh(logits / 2)) / 2


def _adagrad_step(
    weights: np.ndarray,
    accumulator: np.ndarray,
    gradient: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one AdaGrad update in place. ``accumulator`` holds the running sum of squared gradients."""
    accumulator += gradient * gradient
    weights += learning_rate * gradient / np.sqrt(accumulator)
