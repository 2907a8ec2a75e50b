"""Plain Python reference implementations of the operators, optimized for clarity over speed."""

import re
from collections import Counter
from itertools import combinations, groupby


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(items, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def coverage_mask(flags: list[bool], width: int, size: int) -> list[bool]:
    """Return a mask of length ``size`` marking the items covered by a flagged window."""
    mask = [False] * size
    for start, flag in enumerate(flags):
        if flag:
            mask[start : start + width] = [True] * width
    return mask


def find_true_runs(flags: list[bool]) -> list[dict]:
    runs, start = [], 0
    for flag, run in groupby(flags):
        size = len(list(run))
        if flag:
            runs.append({"start": start, "end": start + size})
        start += size
    return runs


def id_sort_key(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def without_repeated_windows(rows, width: int) -> list[tuple]:
    """Return (id, word count, removed word count, removed spans, remaining text) per row."""
    min_ids = {}
    for doc_id, text in rows:
        for window in windows(tuple(words(text)), width):
            min_ids[window] = min(
                min_ids.get(window, id_sort_key(None)), id_sort_key(doc_id)
            )
    result = []
    for doc_id, text in rows:
        tokens = tuple(words(text))
        removed = coverage_mask(
            [min_ids[w] < id_sort_key(doc_id) for w in windows(tokens, width)],
            width,
            len(tokens),
        )
        kept_text = " ".join(word for word, flag in zip(tokens, removed) if not flag)
        result.append(
            (doc_id, len(tokens), sum(removed), find_true_runs(removed), kept_text)
        )
    return result


def remove_repeated_substrings(rows, length: int) -> list[tuple]:
    """Return (id, byte count, removed byte count, removed spans, remaining bytes) per row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(window for _, data in encoded for window in windows(data, length))
    result = []
    for doc_id, data in encoded:
        removed = coverage_mask(
            [counts[w] > 1 for w in windows(data, length)], length, len(data)
        )
        kept_bytes = bytes(byte for byte, flag in zip(data, removed) if not flag)
        result.append(
            (doc_id, len(data), sum(removed), find_true_runs(removed), kept_bytes)
        )
    return result


def shingles(text: str | None, width: int) -> set:
    tokens = tuple(words((text or "").encode().lower().decode()))
    return set(windows(tokens, width)) or ({tokens} if tokens else set())


def link_summary(ids: list, is_linked) -> list[tuple]:
    """Return each row's degree and the smallest id in its connected component."""
    neighbours = [set() for _ in ids]
    for a, b in combinations(range(len(ids)), 2):
        if is_linked(a, b):
            neighbours[a].add(b)
            neighbours[b].add(a)
    component = {}
    for root in sorted(range(len(ids)), key=lambda row: id_sort_key(ids[row])):
        stack = [root]
        while stack:
            row = stack.pop()
            if row not in component:
                component[row] = ids[root]
                stack.extend(neighbours[row])
    return [(len(neighbours[row]), component[row]) for row in range(len(ids))]


def jaccard_classes(rows, width: int, threshold_percent: int) -> list[tuple]:
    """Return (id, shingle count, link count, component id) per row."""
    shingle_sets = [shingles(text, width) for _, text in rows]

    def is_linked(a: int, b: int) -> bool:
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap > 0 and 100 * overlap >= threshold_percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    summary = link_summary([doc_id for doc_id, _ in rows], is_linked)
    return [
        (row[0], len(shingle_set), *links)
        for row, shingle_set, links in zip(rows, shingle_sets, summary)
    ]


def text_statistics(text: str | None) -> tuple:
    """Count words, code points in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(windows(tokens, 3))
    repeated = coverage_mask(
        [trigram_counts[trigram] > 1 for trigram in windows(tokens, 3)], 3, len(tokens)
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        sum(repeated),
    )


def find_standalone_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for matches that need no other credential part to be reported."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.I | re.A), 2, 8),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
        ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
    ]
    findings = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda span: span[1])


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    bin_ids = [0] * len(sizes)
    bin_loads = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_ids[item] = next(
            n for n, load in enumerate(bin_loads) if load + sizes[item] <= capacity
        )
        bin_loads[bin_ids[item]] += sizes[item]
    return bin_ids


def concatenate_pieces(
    pieces: list[dict], group_col: str, position_col: str
) -> dict[int, bytes]:
    """Concatenate the token ids of each group's pieces, asserting that they are contiguous."""
    ids_by_group = {}
    for piece in sorted(pieces, key=lambda piece: piece[position_col]):
        prefix = ids_by_group.get(piece[group_col], b"")
        assert (len(prefix), len(piece["token_ids"])) == (
            4 * piece[position_col],
            4 * piece["length"],
        )
        ids_by_group[piece[group_col]] = prefix + piece["token_ids"]
    return ids_by_group
