"""Exact, linear-time BPE encoding that uses backtracking instead of applying merges.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
compatible, meaning that BPE encodes the pair's bytes as those two tokens (van Antwerpen and
Neubeck, 2024). The encoder therefore tries the longest token first and backtracks when none is
compatible. The path to each position is unique, and dead-end positions are never revisited.
"""

import math

import ahocorasick

from articlemill.llm.token_ids import ByteVocabulary

_MAX_PAIRS = 1 << 18


class BacktrackingTables:
    """Encoder lookup tables for one vocabulary. Bytes are represented as Latin-1 characters."""

    def __init__(self, vocabulary: ByteVocabulary):
        if not vocabulary.merges:
            raise ValueError(f"{vocabulary.version} lists no merges")
        token_strings = [token.decode("latin-1") for token in vocabulary.tokens]
        self._length = [len(token) for token in token_strings]
        self._merge_rank = {
            (a, b): rank for rank, (a, b, _) in enumerate(vocabulary.merges)
        }
        self._origin = {
            n: (-1, n, n) for n, token in enumerate(token_strings) if len(token) == 1
        }
        for rank, (a, b, merged_id) in enumerate(vocabulary.merges):
            if a in self._origin and b in self._origin and self._stay_apart(a, b, rank):
                self._origin[merged_id] = rank, a, b

        token_to_id = {token_strings[n]: n for n in self._origin}
        self._shorter: list[int | None] = [None] * len(token_strings)
        self._automaton = ahocorasick.Automaton()
        for token, n in token_to_id.items():
            self._automaton.add_word(token[::-1], n)
            prefixes = (token[:end] for end in range(len(token) - 1, 0, -1))
            self._shorter[n] = next(
                (token_to_id[p] for p in prefixes if p in token_to_id), None
            )
        self._automaton.make_automaton()
        self._compatible: dict[int, bool] = {}

    def encode(self, piece: bytes) -> list[int]:
        """Return the BPE token ids for ``piece``, which must not be empty."""
        lengths = self._length
        prefix_tokens = self._shorter
        compatibility_cache = self._compatible
        longest_matches = self._longest_tokens(piece)
        tokens, dead_ends = [], set()
        pos, token = 0, longest_matches[0]
        while True:
            end = pos + lengths[token]
            is_valid = end not in dead_ends
            if is_valid and tokens:
                is_valid = compatibility_cache.get(tokens[-1] << 32 | token)
                if is_valid is None:
                    is_valid = self._enter_pair(tokens[-1], token)
            if is_valid:
                tokens.append(token)
                if end == len(piece):
                    return tokens
                pos, token = end, longest_matches[end]
            elif prefix_tokens[token] is not None:
                token = prefix_tokens[token]
            else:
                dead_ends.add(pos)
                token = tokens.pop()
                pos -= lengths[token]

    def _longest_tokens(self, piece: bytes) -> list[int]:
        """Find the longest token starting at each position in one backward Aho-Corasick pass."""
        longest_matches = [None] * len(piece)
        for end, token in self._automaton.iter(piece[::-1].decode("latin-1")):
            if longest_matches[end] is None:
                longest_matches[end] = token
        longest_matches.reverse()
        return longest_matches

    def _enter_pair(self, left: int, right: int) -> bool:
        """Compute and cache a pair's compatibility; the full table is too large to precompute."""
        if len(self._compatible) >= _MAX_PAIRS:
            self._compatible.clear()
        compatible = self._compatible[left << 32 | right] = self._stay_apart(
            left, right, math.inf
        )
        return compatible

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Undo both tokens' merges in reverse and check that no earlier merge spans the boundary."""
        while self._merge_rank.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_suffix = self._origin[left]
            right_rank, right_prefix, _ = self._origin[right]
            if left_rank > right_rank:
                rank_limit, left = left_rank, left_suffix
            elif right_rank >= 0:
                rank_limit, right = right_rank + 1, right_prefix
            else:
                return True
        return False
