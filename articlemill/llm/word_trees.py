"""Hierarchical softmax trees with one leaf per vocabulary word."""

from typing import NamedTuple

import numpy as np

from articlemill.llm.arrays import lengths_to_offsets, concat_ranges


class TreePaths(NamedTuple):
    """Flattened paths: vector indices (``rows``), 0/1 branches (``turns``), lengths (``depths``)."""

    rows: np.ndarray
    turns: np.ndarray
    depths: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-node values along each word's path."""
        sums = np.zeros((len(self.depths), *values.shape[1:]), values.dtype)
        nonempty_indices = self.depths.nonzero()[0]
        sums[nonempty_indices] = np.add.reduceat(
            values, lengths_to_offsets(self.depths)[nonempty_indices]
        )
        return sums


class WordTrees:
    """One complete binary tree per class of ``sizes`` words, with contiguous word IDs per class.

    The trees are implicit: node ``n`` has children ``2n`` and ``2n + 1``, so the bits of a leaf
    index encode its path. Internal nodes in the top ``levels`` have their own vectors. Deeper nodes
    share another ``2**levels``, which bounds the parameter count regardless of vocabulary size.
    """

    def __init__(self, sizes: np.ndarray, levels: int):
        self.sizes = sizes
        self._shared = 1 << levels
        self._vectors = np.minimum(sizes, 2 * self._shared) - 1
        self._first_words, self._first_rows = lengths_to_offsets(
            sizes
        ), lengths_to_offsets(self._vectors)
        self.n_words, self.n_vectors = int(self._first_words[-1]), int(
            self._first_rows[-1]
        )

    def place(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word ID to its class and its leaf index in that class's tree."""
        classes = self._first_words[1:].searchsorted(word_ids, "right")
        leaves = word_ids + (self.sizes - self._first_words[:-1]).take(classes)
        class_dtype, leaf_dtype = map(
            np.min_scalar_type, (len(self.sizes), 2 * self.n_words)
        )
        return classes.astype(class_dtype), leaves.astype(leaf_dtype)

    def paths(self, classes: np.ndarray, leaves: np.ndarray) -> TreePaths:
        """Return the internal nodes and branches on the path from each leaf to its root."""
        depths = np.frexp(leaves)[1].astype(np.intp) - 1
        nodes = leaves.astype(np.intp).repeat(depths)
        nodes >>= concat_ranges(0, depths)
        branches = (nodes.astype(np.uint8) & 1).astype(np.float32)
        nodes >>= 1
        shared_nodes = nodes & (self._shared - 1)
        shared_nodes |= self._shared
        np.minimum(nodes, shared_nodes, out=nodes)
        nodes += (self._first_rows.take(classes) - 1).repeat(depths)
        return TreePaths(nodes, branches, depths)

    def shares(self, classes: np.ndarray) -> np.ndarray:
        """Estimate from token classes the fraction of tokens visiting each vector's topmost node."""
        class_freqs = np.bincount(classes, minlength=len(self.sizes)) / max(
            len(classes), 1
        )
        return class_freqs.repeat(self._vectors) / concat_ranges(1, self._vectors)
