"""A small network that predicts a masked word from the words on both sides of it."""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from barloom.llm.arrays import segment_sums
from barloom.llm.word_order import Paths, PathSequence

_BATCH_SIZE = 512


def _as_complex_view(rows: np.ndarray) -> np.ndarray:
    """View each pair of columns as one complex column, which halves the steps of a sum."""
    return (
        rows
        if rows.shape[1] % 2
        else rows.view(np.result_type(rows.dtype, np.complex64))
    )


def _scatter_add(table: np.ndarray, indices: np.ndarray, updates: np.ndarray) -> None:
    """Add ``updates`` to the rows at ``indices``; ``np.add.at`` is only fast column by column."""
    for column, update in zip(
        _as_complex_view(table).T, _as_complex_view(updates).T, strict=True
    ):
        np.add.at(column, indices, update)


def _scale_rows(rows: np.ndarray, factors: np.ndarray) -> None:
    """Scale rows in place, using one contiguous loop instead of a short loop per row."""
    rows *= factors.repeat(rows.shape[1]).reshape(rows.shape)


def _sqrt_index_counts(indices: np.ndarray) -> np.ndarray:
    return np.sqrt(np.bincount(indices).take(indices).astype(np.float32))


class Layers(NamedTuple):
    """Views into one flat vector of parameters."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    projection: np.ndarray
    forks: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of ``reach`` context words per side, one ReLU layer, and a softmax over classes.

    Within its class, a word is predicted by a hierarchical softmax over a binary tree. The logit of
    each internal node (``forks``) is its count-based log-odds plus the dot product of its vector
    and a projection of the hidden layer. Nodes share vectors, just as rare inputs share embeddings,
    but every word has a unique path.

    Activations have the batch dimension last, which keeps NumPy's reductions vectorized.
    Embeddings and node vectors are stored as rows, so each lookup touches one cache line.
    """

    reach: int = 2
    inputs: int = 16_384
    embedding_width: int = 8
    hidden_width: int = 32
    classes: int = 64

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (self.inputs, self.embedding_width),
            (self.hidden_width, 2 * self.reach * self.embedding_width),
            (self.hidden_width, 1),
            (self.classes, self.hidden_width),
            (self.classes, 1),
            (self.embedding_width, self.hidden_width),
            (2 * self.inputs, self.embedding_width),
        ]

    def layers(self, parameters: np.ndarray) -> Layers:
        shapes = self._shapes()
        parts = np.split(parameters, np.cumsum(list(map(math.prod, shapes)))[:-1])
        return Layers(
            *(part.reshape(shape) for part, shape in zip(parts, shapes, strict=True))
        )

    def initial(self, class_priors: np.ndarray, seed: int) -> np.ndarray:
        """Return initial parameters that predict ``class_priors`` regardless of context."""
        parameters = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self.layers(parameters)
        rng = np.random.default_rng(seed)
        layers.embeddings[:] = rng.normal(0, 0.1, layers.embeddings.shape)
        shape = layers.hidden.shape
        layers.hidden[:] = rng.normal(0, math.sqrt(2 / shape[1]), shape)
        layers.projection[:] = rng.normal(
            0, 1 / math.sqrt(shape[0]), layers.projection.shape
        )
        layers.output_bias[:, 0] = np.log(np.maximum(class_priors, 1e-12))
        return parameters

    def _forward(self, layers: Layers, contexts: np.ndarray) -> tuple[np.ndarray, ...]:
        embedded = layers.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = layers.hidden @ embedded.T
        hidden += layers.hidden_bias
        np.maximum(hidden, 0, out=hidden)
        logits = layers.output @ hidden
        logits += layers.output_bias
        logits -= logits.max(axis=0)
        return embedded, hidden, logits

    def _contexts(self, sequence: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each position's context window, stacking first so that one gather suffices."""
        offsets = [*range(-self.reach, 0), *range(1, self.reach + 1)]
        return np.column_stack([np.roll(sequence, -offset) for offset in offsets]).take(
            positions, axis=0
        )

    def _at_forks(
        self, layers: Layers, hidden: np.ndarray, paths: Paths
    ) -> tuple[np.ndarray, ...]:
        """Return the vector slot, vector, projected context and log-odds of each path node."""
        slots = (paths.forks % len(layers.forks)).astype(np.intp)
        vectors = layers.forks.take(slots, axis=0)
        projected = (hidden.T @ layers.projection.T).repeat(
            np.diff(paths.offsets), axis=0
        )
        dot_products = (vectors * projected) @ np.ones(
            self.embedding_width, vectors.dtype
        )
        log_odds = paths.odds + paths.turns * dot_products
        return slots, vectors, projected, log_odds

    def _learn_forks(
        self, layers: Layers, hidden: np.ndarray, paths: Paths, step_size: float
    ) -> np.ndarray:
        """Update the node vectors and projection, and return the hidden layer's gradient."""
        slots, vectors, projected, log_odds = self._at_forks(layers, hidden, paths)
        node_grad = step_size / 2 * paths.turns * (np.tanh(log_odds / 2) - 1)
        _scale_rows(vectors, node_grad)
        projected_grad = np.zeros((hidden.shape[1], self.embedding_width), hidden.dtype)
        nonempty = np.flatnonzero(np.diff(paths.offsets))
        _as_complex_view(projected_grad)[nonempty] = np.add.reduceat(
            _as_complex_view(vectors), paths.offsets[nonempty]
        )

        _scale_rows(
            projected,
            node_grad * -math.sqrt(hidden.shape[1]) / _sqrt_index_counts(slots),
        )
        _scatter_add(layers.forks, slots, projected)
        hidden_grad = layers.projection.T @ projected_grad.T
        layers.projection[:] -= (hidden @ projected_grad).T
        return hidden_grad

    def log_probabilities(
        self,
        parameters: np.ndarray,
        sequence: np.ndarray,
        positions: np.ndarray,
        classes: np.ndarray,
        paths: PathSequence | None = None,
    ) -> np.ndarray:
        """Return each target word's log-probability given its context window in ``sequence``.

        A word is identified by its class and path; without ``paths``, only classes are predicted.
        """
        layers = self.layers(parameters)
        log_probs = np.empty(len(positions))
        contexts = self._contexts(sequence, positions)
        for start in range(0, len(positions), 2 * _BATCH_SIZE):
            batch = slice(start, start + 2 * _BATCH_SIZE)
            _, hidden, logits = self._forward(layers, contexts[batch])
            target_logits = logits[classes[batch], np.arange(logits.shape[1])]
            log_probs[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
            if paths is not None:
                batch_paths = paths.part(batch)
                log_odds = self._at_forks(layers, hidden, batch_paths)[3]
                node_log_probs = np.minimum(log_odds, 0) - np.log(
                    1 + np.exp(-np.abs(log_odds))
                )
                log_probs[batch] += segment_sums(node_log_probs, batch_paths.offsets)
        return log_probs

    def learn(
        self,
        parameters: np.ndarray,
        sequence: np.ndarray,
        positions: np.ndarray,
        classes: np.ndarray,
        rate: float,
        paths: PathSequence | None = None,
    ) -> None:
        """Run mini-batch SGD on cross-entropy in example order, updating ``parameters`` in place.

        An embedding's summed gradient is divided by the square root of its count in the batch, so
        rare words learn from few examples and frequent ones stay stable. Node vectors are scaled
        the same way and also divided by the square root of the batch size, because each word's
        path has many nodes.
        """
        layers = self.layers(parameters)
        all_contexts = self._contexts(sequence, positions)
        for start in range(0, len(positions), _BATCH_SIZE):
            contexts = all_contexts[start : start + _BATCH_SIZE].astype(np.intp)
            embedded, hidden, logits = self._forward(layers, contexts)
            step_size = np.float32(rate / len(contexts))
            logits_grad = np.exp(logits, out=logits)
            logits_grad *= step_size / logits_grad.sum(axis=0)
            logits_grad[
                classes[start : start + _BATCH_SIZE], np.arange(len(contexts))
            ] -= step_size
            hidden_grad = layers.output.T @ logits_grad
            if paths is not None:
                batch_paths = paths.part(slice(start, start + _BATCH_SIZE))
                hidden_grad += self._learn_forks(layers, hidden, batch_paths, step_size)
            hidden_grad *= hidden > 0

            input_ids = contexts.ravel()
            embedding_grad = (hidden_grad.T @ layers.hidden).reshape(len(input_ids), -1)
            _scale_rows(embedding_grad, -len(contexts) / _sqrt_index_counts(input_ids))
            _scatter_add(layers.embeddings, input_ids, embedding_grad)
            layers.output[:] -= logits_grad @ hidden.T
            layers.output_bias[:, 0] -= logits_grad.sum(axis=1)
            layers.hidden[:] -= hidden_grad @ embedded
            layers.hidden_bias[:, 0] -= hidden_grad.sum(axis=1)
