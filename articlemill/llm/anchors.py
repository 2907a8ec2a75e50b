"""Select a content-defined anchor for every sliding window of bytes.

The anchor is the short substring with the minimum hash (winnowing; Schleimer et al., SIGMOD 2003).
Identical windows have identical anchors, and adjacent windows usually share one.
"""

from typing import NamedTuple

import numpy as np

from articlemill.llm.arrays import parent_indices, rabin_karp, concat_ranges, find_runs
from articlemill.llm.texts import Texts

#: Number of windows hashed per chunk; small enough to fit in the CPU cache.
_STEP = 30_000

_POSITION_MASK = np.uint64((1 << 32) - 1)


class Stretches(NamedTuple):
    """Runs of consecutive windows within a text that share an anchor, in input order."""

    rows: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray

    def joined(self, max_windows: int) -> "Stretches":
        """Merge adjacent runs with equal anchors (as in periodic text), up to ``max_windows``."""
        run_starts, _ = find_runs(self.rows, self.anchors)
        totals = np.add.reduceat(self.n_windows, run_starts)
        n_chunks = -(-totals // max_windows)
        run_ids = parent_indices(n_chunks)
        offsets = max_windows * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        indices = run_starts[run_ids]
        sizes = np.minimum(totals[run_ids] - offsets, max_windows)
        starts = self.starts[indices] + offsets
        return Stretches(self.rows[indices], starts, sizes, self.anchors[indices])


def group_windows_by_anchor(
    texts: Texts, window_size: int, anchor_size: int
) -> Stretches:
    """Group each text's windows by the position of their anchor. Both sizes are in bytes.

    Within a run, the anchor has a different offset in each window, so no two windows are equal.
    """
    change_points = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for offset in range(0, len(texts.data) - window_size + 1, _STEP):
        hashes = rabin_karp(
            texts.data[offset : offset + _STEP + window_size - 1], anchor_size
        )
        packed_keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_minimum(packed_keys, window_size - anchor_size + 1)
        run_starts, _ = find_runs(min_keys)
        change_points.append(offset + run_starts)
        anchors.append(hashes[min_keys[run_starts] & _POSITION_MASK])
    change_points = np.concatenate(change_points)
    anchors = np.concatenate(anchors)

    start_limits = np.maximum(texts.offsets[1:] - window_size + 1, texts.offsets[:-1])
    boundaries = np.sort(np.concatenate([change_points, texts.offsets, start_limits]))
    sizes = np.diff(boundaries)
    starts = boundaries[:-1][sizes > 0]
    sizes = sizes[sizes > 0]
    rows = texts.offsets.searchsorted(starts, "right") - 1
    within_text = starts < start_limits[rows]
    rows = rows[within_text]
    starts = starts[within_text]
    sizes = sizes[within_text]
    anchors = anchors[change_points.searchsorted(starts, "right") - 1]
    return Stretches(rows, starts - texts.offsets[rows], sizes, anchors.view(np.int64))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
