"""A small neural network that predicts a masked token from its left and right context."""

from typing import NamedTuple

import numpy as np

from articlemill.llm.arrays import parent_indices
from articlemill.llm.word_trees import TreePaths, WordTrees

#: Input ID used to pad positions before and after a document.
PADDING_ID = 0

_TRAINING_BATCH_SIZE = 512
_SCORING_BATCH_SIZE = 2048
_QUERY_SIZE = 4

#: Learning rate divisor for rarely visited tree nodes, so that no single token dominates them.
_TREE_NODE_DAMPING = 8


class Sequences(NamedTuple):
    """Concatenated token sequences: input IDs, prediction targets and document lengths.

    Each target is a class and a leaf in its tree. Without ``trees``, each class is a single token.
    """

    inputs: np.ndarray
    classes: np.ndarray
    lengths: np.ndarray
    leaves: np.ndarray | None = None
    trees: WordTrees | None = None

    def paths(self, batch: np.ndarray | slice) -> TreePaths | None:
        """Return the tree path of each token in the batch, or None if there are no trees."""
        return (
            self.trees.paths(self.classes[batch], self.leaves[batch])
            if self.trees
            else None
        )


class WindowNetwork(NamedTuple):
    """A context-window model with embeddings, a tanh hidden layer and a hierarchical softmax.

    The output layer produces one logit per class and a query vector. The dot product of the query
    and a row of ``forks`` is the log-odds of branching right at that internal tree node.
    """

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    forks: np.ndarray

    @classmethod
    def untrained(
        cls,
        inputs: int,
        classes: int,
        radius: int,
        dimensions: int,
        units: int,
        seed: int,
        forks: int = 0,
    ) -> "WindowNetwork":
        """Create a randomly initialised network with ``radius`` context tokens on each side."""
        rng = np.random.default_rng(seed)
        input_width = 2 * radius * dimensions
        return cls(
            0.3 * rng.standard_normal((inputs, dimensions), np.float32),
            rng.standard_normal((units, input_width), np.float32) / input_width**0.5,
            np.zeros((units, 1), np.float32),
            rng.standard_normal((classes + _QUERY_SIZE, units), np.float32)
            / units**0.5,
            np.zeros((classes + _QUERY_SIZE, 1), np.float32),
            np.zeros((forks, _QUERY_SIZE), np.float32),
        )

    def flattened(self) -> np.ndarray:
        """Return all weights as a single flat vector."""
        return np.concatenate([layer.ravel() for layer in self])

    def with_weights(self, weights: np.ndarray) -> "WindowNetwork":
        """Build a network of the same shape from a weight vector in the ``flattened`` layout."""
        parts = np.split(
            weights.astype(np.float32), np.cumsum([layer.size for layer in self])[:-1]
        )
        return WindowNetwork(
            *(part.reshape(layer.shape) for part, layer in zip(parts, self))
        )

    def log_probabilities(self, sequences: Sequences) -> np.ndarray:
        """Return the log-probability of each token given only its context window."""
        padded, centres, offsets = self._windows(sequences)
        log_probs = np.empty(len(centres))
        for start in range(0, len(centres), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            _, _, logits, queries = self._forward(
                padded.take(centres[batch, None] + offsets)
            )
            target_logits = logits[sequences.classes[batch], np.arange(logits.shape[1])]
            log_probs[batch] = target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
            if paths := sequences.paths(batch):
                _, _, log_odds = self._along(paths, queries)
                log_odds *= 2 * paths.turns - 1
                log_probs[batch] += paths.sums(
                    np.minimum(log_odds, 0) - np.log(1 + np.exp(-abs(log_odds)))
                )
        return log_probs

    def trained(
        self, sequences: Sequences, learning_rate: float, seed: int
    ) -> "WindowNetwork":
        """Return a copy trained for one epoch of mini-batch SGD, masking each token once."""
        network = self.with_weights(self.flattened())
        padded, centres, offsets = self._windows(sequences)
        # Scale by frequency so that updates to inputs repeated in a batch are averaged, not summed.
        input_freqs = np.bincount(padded, minlength=len(self.embeddings)) / len(padded)
        input_rates = (
            learning_rate / (1 + input_freqs * len(offsets) * _TRAINING_BATCH_SIZE)
        ).astype(np.float32)
        node_freqs = (
            sequences.trees.shares(sequences.classes)
            if sequences.trees
            else np.empty(0)
        )
        node_rates = (
            learning_rate / (_TREE_NODE_DAMPING + node_freqs * _TRAINING_BATCH_SIZE)
        ).astype(np.float32)
        order = np.random.default_rng(seed).permutation(len(centres))
        for start in range(0, len(order), _TRAINING_BATCH_SIZE):
            batch = order[start : start + _TRAINING_BATCH_SIZE]
            contexts = padded.take(centres.take(batch)[:, None] + offsets)
            classes = sequences.classes.take(batch)
            paths = sequences.paths(batch)
            network._descend(
                contexts, classes, paths, learning_rate, input_rates, node_rates
            )
        return network

    def _windows(
        self, sequences: Sequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the inputs padded around each document, token positions and context offsets."""
        radius = self.hidden.shape[1] // self.embeddings.shape[1] // 2
        centres = np.arange(len(sequences.inputs)) + radius * (
            parent_indices(sequences.lengths) + 1
        )
        size = len(centres) + radius * (len(sequences.lengths) + 1)
        padded = np.full(size, PADDING_ID, np.min_scalar_type(len(self.embeddings)))
        padded[centres] = sequences.inputs
        return padded, centres, np.delete(np.arange(-radius, radius + 1), radius)

    def _forward(self, contexts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return embeddings (row per token); activations, logits and queries (column per token)."""
        embedded = self.embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        hidden = self.hidden @ embedded.T
        hidden += self.hidden_bias
        outputs = self.output @ np.tanh(hidden, out=hidden)
        outputs += self.output_bias
        logits = outputs[:-_QUERY_SIZE]
        queries = outputs[-_QUERY_SIZE:]
        logits -= logits.max(axis=0)
        return embedded, hidden, logits, queries

    def _along(self, paths: TreePaths, queries: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each path node's vector, its token's query and the log-odds of branching right."""
        vectors = self.forks.take(paths.rows, axis=0)
        node_queries = queries.T.repeat(paths.depths, axis=0)
        return (
            vectors,
            node_queries,
            (vectors * node_queries) @ np.ones(len(queries), np.float32),
        )

    def _descend(
        self,
        contexts: np.ndarray,
        classes: np.ndarray,
        paths: TreePaths | None,
        learning_rate: float,
        input_rates: np.ndarray,
        node_rates: np.ndarray,
    ) -> None:
        embedded, hidden, logits, queries = self._forward(contexts)
        errors = np.zeros((len(self.output), len(classes)), np.float32)
        class_errors = np.exp(logits, out=errors[: len(logits)])
        class_errors *= -1 / class_errors.sum(axis=0)
        class_errors[classes, np.arange(len(classes))] += 1
        if paths:
            vectors, node_queries, log_odds = self._along(paths, queries)
            node_errors = paths.turns - 0.5 - 0.5 * np.tanh(0.5 * log_odds)
            errors[len(logits) :] = paths.sums(
                _scale_rows_in_place(vectors, node_errors)
            ).T
            _scatter_add_rows(
                self.forks,
                paths.rows,
                _scale_rows_in_place(
                    node_queries, node_errors * node_rates.take(paths.rows)
                ),
            )
        hidden_errors = (self.output.T @ errors) * (1 - hidden * hidden)
        inputs = contexts.ravel().astype(np.intp)
        updates = (hidden_errors.T @ self.hidden).reshape(len(inputs), -1)
        _scatter_add_rows(
            self.embeddings,
            inputs,
            _scale_rows_in_place(updates, input_rates.take(inputs)),
        )
        learning_rate /= _TRAINING_BATCH_SIZE
        self.output[:] += learning_rate * (errors @ hidden.T)
        self.output_bias[:] += learning_rate * errors.sum(axis=1, keepdims=True)
        self.hidden[:] += learning_rate * (hidden_errors @ embedded)
        self.hidden_bias[:] += learning_rate * hidden_errors.sum(axis=1, keepdims=True)


def _scale_rows_in_place(matrix: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply each row by its factor in place. Avoids broadcasting, which is slow on short rows."""
    matrix *= factors.repeat(matrix.shape[1]).reshape(matrix.shape)
    return matrix


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    """Add updates at possibly repeated row indices. A complex view handles two columns per pass."""
    if matrix.shape[1] % 2 == 0:
        matrix = matrix.view(np.complex64)
        updates = updates.view(np.complex64)
    for column, update in zip(matrix.T, updates.T):
        np.add.at(column, row_indices, update)
