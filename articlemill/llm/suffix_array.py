"""Non-recursive suffix array construction by Lyndon grouping (Baier, CPM 2016).

The first phase groups suffixes by their longest Lyndon prefix, and the second sorts within each
group. Both iterate sequentially over groups or slots, which is slow in Python, so they are
vectorized across texts: each numpy call performs the same step for every text in the batch.
"""

import numpy as np

from articlemill.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from articlemill.llm.texts import Texts


def build_suffix_arrays(texts: Texts) -> np.ndarray:
    """Return each text's suffix array at that text's offsets, as positions in ``texts.data``."""
    group_ids, next_smaller = _lyndon_groups(texts)
    return _order_groups(texts, group_ids, next_smaller)


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's id is its first slot in the suffix array.

    Each group's members are stored by position in the append-only buffer ``_roll``. Deletion is
    lazy: a suffix that moves is appended again under its new group, and the stale entry is skipped
    when the old group is processed.
    """

    def __init__(self, texts: Texts):
        size = len(texts.data)
        self.of, self._end, self._listed_at, self._listed = np.empty(
            (4, size), np.int32
        )
        self._ending_at = np.empty(size + 1, np.int32)
        self._roll = np.empty(2 * size, np.int32)
        self._used = 0
        text_ids = parent_indices(texts.lengths).astype(
            np.min_scalar_type(len(texts.offsets))
        )
        by_first_byte = np.lexsort((texts.data, text_ids))
        slots, sizes = find_runs(text_ids, texts.data[by_first_byte])
        self._found(slots, sizes, by_first_byte, slots)

    def below(self, slots: np.ndarray) -> np.ndarray:
        """Return the groups that end immediately before the given slots."""
        return self._ending_at.take(slots).astype(np.intp)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes in the given groups, ordered by position."""
        n_entries = self._listed.take(groups)
        entries = self._roll.take(
            concat_ranges(self._listed_at.take(groups), n_entries)
        ).astype(np.intp)
        return entries.compress(self.of.take(entries) == groups.repeat(n_entries))

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Split suffixes into new groups at the end of their current groups, one per rank."""
        keys = self.of.take(suffixes).astype(np.int64) << 32 | ranks
        order = keys.argsort(kind="stable")
        keys = keys.take(order)
        old_groups = keys >> 32
        old_run_starts, n_moved = find_runs(old_groups)
        old_groups = old_groups.take(old_run_starts)
        ends = self._end.take(old_groups) - n_moved
        self._end[old_groups] = ends
        is_nonempty = ends > old_groups
        self._ending_at[ends.compress(is_nonempty)] = old_groups.compress(is_nonempty)
        new_run_starts, sizes = find_runs(keys)
        slots = (ends - old_run_starts).repeat(n_moved).take(
            new_run_starts
        ) + new_run_starts
        self._found(slots, sizes, suffixes.take(order), new_run_starts)

    def _found(
        self,
        slots: np.ndarray,
        sizes: np.ndarray,
        members: np.ndarray,
        member_offsets: np.ndarray,
    ) -> None:
        ends = slots + sizes
        self._end[slots] = ends
        self._ending_at[ends] = slots
        self._listed_at[slots] = self._used + member_offsets
        self._listed[slots] = sizes
        self.of[members] = slots.repeat(sizes)
        self._roll[self._used : self._used + len(members)] = members
        self._used += len(members)


def _lyndon_groups(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's Lyndon group and the end position of its Lyndon prefix.

    Suffixes are initially grouped by first byte, and groups are processed in descending order. The
    members of the highest unprocessed group share a complete Lyndon prefix. It is appended to the
    prefix of each member's previous smaller suffix, which is then promoted above the rest of its
    group and ranked by the number of copies appended.

    ``prev_pos`` and ``next_pos`` form a doubly linked list of the unprocessed suffixes, ordered by
    position. The previous smaller suffix of a run of adjacent members is therefore the run's
    predecessor in the list.
    """
    sentinel = len(texts.data)
    groups = _SuffixGroups(texts)
    is_nonempty = texts.lengths > 0
    text_starts = texts.offsets[:-1][is_nonempty]
    cursors = texts.offsets[1:][is_nonempty]
    prev_pos = np.arange(-1, sentinel, dtype=np.int32)
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos[text_starts] = next_pos[cursors - 1] = sentinel
    while len(cursors):
        cursors = groups.below(cursors)
        members = groups.members(cursors)
        predecessors = prev_pos.take(members)
        is_run_start = np.ones(len(members) + 1, bool)
        np.not_equal(predecessors[1:], members[:-1], out=is_run_start[1:-1])
        bounds = is_run_start.nonzero()[0]
        previous_smaller = predecessors.take(bounds[:-1]).astype(np.intp)
        successors = next_pos.take(members.take(bounds[1:] - 1))
        next_pos[previous_smaller] = successors
        prev_pos[successors] = previous_smaller
        has_previous = previous_smaller != sentinel
        run_lengths = bounds[1:] - bounds[:-1]
        groups.promote(
            previous_smaller.compress(has_previous), run_lengths.compress(has_previous)
        )
        is_active = cursors > text_starts
        cursors = cursors.compress(is_active)
        text_starts = text_starts.compress(is_active)
    return groups.of, next_pos[:sentinel]


def _order_groups(
    texts: Texts, group_ids: np.ndarray, next_smaller: np.ndarray
) -> np.ndarray:
    """Sort each group's members by the suffixes that follow the group's common prefix.

    Those suffixes are smaller, so a left-to-right scan places them before they are needed.
    """
    size = len(group_ids)
    dependents = np.argsort(next_smaller, kind="stable").astype(np.int32)
    n_dependents = np.bincount(next_smaller, minlength=size + 1).astype(np.int32)
    dependent_offsets = lengths_to_offsets(n_dependents).astype(np.int32)
    result = np.empty(size, np.int32)
    next_free_slot = np.arange(size, dtype=np.int32)

    def induce_from(positions: np.ndarray) -> None:
        suffixes = dependents.take(
            concat_ranges(
                dependent_offsets.take(positions), n_dependents.take(positions)
            )
        )
        groups = group_ids.take(suffixes).astype(np.intp)
        slots = next_free_slot.take(groups)
        result[slots] = suffixes
        next_free_slot[groups] = slots + 1

    induce_from(np.array([size]))
    by_length_desc = np.argsort(-texts.lengths, kind="stable")
    text_starts = texts.offsets[by_length_desc]
    lengths = texts.lengths[by_length_desc]
    n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    for slot, n_texts in enumerate(n_active.tolist()):
        induce_from(result.take(text_starts[:n_texts] + slot).astype(np.intp))
    return result
