"""Exact substring deduplication using suffix arrays.

A suffix array of the whole corpus would not fit on one machine, so many small ones are built:

1. Assign each window of ``length`` bytes a content-defined anchor, and count the anchors. A window
   whose anchor is unique in the corpus cannot have a duplicate.
2. Extract the remaining windows as segments of consecutive windows that share an anchor.
   Range-partition and sort the segments by anchor, which brings duplicates together and spreads a
   hot anchor across tasks.
3. Concatenate each anchor's distinct segments into a block. Identical windows are adjacent in the
   block's suffix array.
4. Split an anchor with too many segments into several blocks. Each block emits one hash per group
   of identical windows, and groups with the same hash are also treated as duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from articlemill.llm.anchors import group_windows_by_anchor
from articlemill.llm.arrays import (
    HASH_BASES,
    interval_mask,
    merge_intervals,
    sliding_uint64,
    lengths_to_offsets,
    parent_indices,
    rabin_karp,
    concat_ranges,
    find_runs,
)
from articlemill.llm.frames import (
    Corpus,
    Workspace,
    compute_columns,
    field_names,
    join_findings,
    store,
)
from articlemill.llm.parcels import PARCEL_SCHEMA
from articlemill.llm.repeats import Places, RepeatCounter
from articlemill.llm.suffix_array import build_suffix_arrays
from articlemill.llm.texts import (
    Texts,
    iter_chunks,
    flatten,
    make_list_array,
    make_struct_array,
)

_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept_bytes binary"
_SEGMENT_SCHEMA = "anchor long, segment binary, id long, variant long, start long"

#: These four settings only control how work is split and do not affect results. A longer anchor
#: prunes more windows but increases the overlap between segments.
_MAX_ANCHOR_BYTES = 48
_SEGMENT_WINDOWS = 256
_BLOCK_SEGMENTS = 12
_CHUNK_SIZE = 1 << 14


def remove_repeated_strings(
    docs: DataFrame, length: int = 200, whole_characters: bool = False
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once.

    Occurrences may be in the same text and may overlap, but never cross text boundaries. All
    occurrences are removed, and duplicates are detected on the input, not on the remaining text.
    With ``whole_characters``, removed spans are extended to character boundaries so the output is
    valid UTF-8.

    Adds these columns, replacing any with the same name; other columns pass through:

    * ``n_bytes``: the length of the text in UTF-8 bytes
    * ``n_removed``, ``removed``: the removed byte count and the merged spans (end exclusive)
    * ``kept_bytes``: the remaining bytes

    Every row is returned. Null text is treated as empty, and texts are never truncated. Ids do not
    affect the result and may be null or duplicated; identical rows count as duplicates like any
    other matching text. Empty input produces empty output.
    """
    if length < 1:
        raise ValueError(f"a string has at least one byte, not {length}")
    corpus = Corpus.of(docs)
    counter = RepeatCounter(corpus.exchange())
    anchor = min(_MAX_ANCHOR_BYTES, (length + 1) // 2)
    with Workspace(docs.sparkSession) as workspace:
        count_anchors = partial(_count_anchors, counter, length, anchor)
        anchors = corpus.ordered_texts().mapInArrow(count_anchors, PARCEL_SCHEMA)
        candidate_spans = workspace.store(counter.intervals(anchors))
        candidates = join_findings(corpus.texts(), candidate_spans, "inner")
        sort_keys = ["anchor", "content", "id", "variant", "start", "task"]
        segments = (
            candidates.mapInArrow(
                partial(_extract_segments, length, anchor), _SEGMENT_SCHEMA
            )
            .withColumns({"content": xxhash64("segment"), "task": spark_partition_id()})
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        window_records = segments.mapInArrow(
            partial(_find_duplicate_windows, counter, length), PARCEL_SCHEMA
        )
        duplicate_spans = store(counter.intervals(window_records))
    inputs = col("row.text").cast("string"), col("starts"), col("ends")
    result = compute_columns(
        lambda: partial(_remove_byte_spans, length, whole_characters),
        _RESULT_SCHEMA,
        *inputs,
    )
    return corpus.beside(duplicate_spans, field_names(_RESULT_SCHEMA)).select(
        "row.*", result
    )


def _count_anchors(
    counter: RepeatCounter, length: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        groups = group_windows_by_anchor(Texts.of(chunk["text"]), length, anchor)
        spans = Places.of(chunk, groups.rows, groups.starts, groups.n_windows)
        yield from counter.submit(groups.anchors, groups.anchors, spans)


def _extract_segments(
    length: int, anchor: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        texts = Texts.of(chunk["text"])
        (starts, counts), (ends, _) = flatten(chunk["starts"]), flatten(chunk["ends"])
        rows = parent_indices(counts)
        text_starts = texts.offsets[rows]
        candidates = Texts.of(
            texts.excerpts(text_starts + starts, text_starts + ends + length - 1)
        )
        groups = group_windows_by_anchor(candidates, length, anchor).joined(
            _SEGMENT_WINDOWS
        )
        for i in range(0, len(groups.rows), _CHUNK_SIZE):
            candidate_ids, offsets, n_windows, anchors = (
                field[i : i + _CHUNK_SIZE] for field in groups
            )
            segment_starts = candidates.offsets[candidate_ids] + offsets
            yield pa.record_batch(
                {
                    "anchor": anchors,
                    "segment": candidates.excerpts(
                        segment_starts, segment_starts + n_windows + length - 1
                    ),
                    "id": chunk["id"].take(rows[candidate_ids]),
                    "variant": chunk["variant"].take(rows[candidate_ids]),
                    "start": starts[candidate_ids] + offsets,
                }
            )


def _find_duplicate_windows(
    counter: RepeatCounter, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows in segments that are already sorted by anchor and content."""
    for chunk in iter_chunks(batches, "segment"):
        first_rows, n_copies = find_runs(
            chunk["segment"].dictionary_encode().indices.to_numpy()
        )
        segments = Texts.of(chunk["segment"].take(first_rows))
        blocks, is_split = _build_blocks(
            segments, chunk["anchor"].to_numpy()[first_rows]
        )
        windows, run_starts, run_lengths = _group_equal_windows(
            segments, blocks, length
        )
        byte_to_segment = parent_indices(segments.lengths)
        row_starts = chunk["start"].to_numpy()

        occurrences = np.add.reduceat(n_copies[byte_to_segment[windows]], run_starts)
        duplicates = np.sort(windows[(occurrences > 1).repeat(run_lengths)])
        starts, ends, segment_ids = merge_intervals(
            duplicates, duplicates + 1, byte_to_segment[duplicates]
        )
        rows = concat_ranges(first_rows[segment_ids], n_copies[segment_ids])
        n_rows = n_copies[segment_ids]
        offsets = starts - segments.offsets[segment_ids]
        lengths = ends - starts
        yield counter.settle(
            Places.of(
                chunk,
                rows,
                row_starts[rows] + offsets.repeat(n_rows),
                lengths.repeat(n_rows),
            )
        )

        representatives = windows[run_starts]
        representatives = representatives[is_split[byte_to_segment[representatives]]]
        segment_ids = byte_to_segment[representatives]
        rows = first_rows[segment_ids]
        spans = Places.of(
            chunk,
            rows,
            row_starts[rows] + representatives - segments.offsets[segment_ids],
            1,
        )
        yield from counter.submit(
            *_window_hashes(segments.data, representatives, length), spans
        )


def _build_blocks(segments: Texts, anchors: np.ndarray) -> tuple[Texts, np.ndarray]:
    """Group segments into blocks by anchor, and flag segments whose anchor may span blocks."""
    run_starts, run_lengths = find_runs(anchors)
    is_block_start = (
        concat_ranges(np.zeros_like(run_starts), run_lengths) % _BLOCK_SEGMENTS == 0
    )
    is_split = run_lengths > _BLOCK_SEGMENTS
    # The first and last anchors may continue in an adjacent chunk or partition.
    is_split[[0, -1]] = True
    blocks = Texts(segments.data, segments.offsets[np.append(is_block_start, True)])
    return blocks, is_split.repeat(run_lengths)


def _group_equal_windows(
    segments: Texts, blocks: Texts, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the windows in suffix order, and the start and length of each run of equal windows."""
    suffixes = build_suffix_arrays(blocks)
    is_window = interval_mask(
        segments.offsets[:-1], segments.offsets[1:] - length + 1, len(suffixes)
    )
    windows = suffixes[is_window[suffixes]].astype(np.int64)
    prefixes = sliding_uint64(segments.data)[windows] << np.uint64(
        8 * max(8 - length, 0)
    )
    prefix_matches = np.flatnonzero(prefixes[1:] == prefixes[:-1])
    contents = sliding_window_view(segments.data, length)
    is_run_start = np.ones(len(windows), bool)
    for i in range(0, len(prefix_matches), _CHUNK_SIZE):
        pairs = prefix_matches[i : i + _CHUNK_SIZE]
        is_run_start[pairs + 1] = (
            contents[windows[pairs]] != contents[windows[pairs + 1]]
        ).any(axis=1)
    return windows, *find_runs(is_run_start.cumsum())


def _window_hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return two independent 64-bit hashes of the windows at ``starts``, one row per hash base."""
    hashes = np.empty((len(HASH_BASES), len(starts)), np.uint64)
    order = np.argsort(starts)
    for run_start, run_length in zip(*find_runs(starts[order] // _CHUNK_SIZE)):
        indices = order[run_start : run_start + run_length]
        offset = starts[indices[0]] // _CHUNK_SIZE * _CHUNK_SIZE
        for row, base in zip(hashes, HASH_BASES):
            row[indices] = rabin_karp(
                data[offset : offset + _CHUNK_SIZE + length], length, base
            )[starts[indices] - offset]
    return hashes


def _remove_byte_spans(
    length: int,
    whole_characters: bool,
    column: pa.Array,
    starts: pa.Array,
    ends: pa.Array,
) -> pa.StructArray:
    texts = Texts.of(column)
    (starts, counts), (ends, _) = flatten(starts), flatten(ends)
    rows = parent_indices(counts)
    starts = texts.offsets[rows] + starts
    ends = texts.offsets[rows] + ends + length - 1
    if whole_characters:
        starts = _align_to_utf8_boundaries(texts.data, starts, -1, texts.offsets[rows])
        ends = _align_to_utf8_boundaries(texts.data, ends, 1, texts.offsets[rows + 1])
    starts, ends, rows = merge_intervals(starts, ends, rows)
    n_removed = np.bincount(rows, ends - starts, len(column)).astype(np.int64)
    kept_bytes = texts.data[~interval_mask(starts, ends, len(texts.data))]
    spans = make_struct_array(
        start=starts - texts.offsets[rows], end=ends - texts.offsets[rows]
    )
    return make_struct_array(
        n_bytes=texts.lengths,
        n_removed=n_removed,
        removed=make_list_array(spans, np.bincount(rows, minlength=len(column))),
        kept_bytes=Texts(
            kept_bytes, lengths_to_offsets(texts.lengths - n_removed)
        ).to_arrow(),
    )


def _align_to_utf8_boundaries(
    data: np.ndarray, positions: np.ndarray, step: int, limits: np.ndarray
) -> np.ndarray:
    """Align positions to UTF-8 character boundaries by skipping up to three continuation bytes."""
    for _ in range(3):
        is_continuation = (positions != limits) & (
            data.take(positions, mode="clip") & 0xC0 == 0x80
        )
        positions = positions + step * is_continuation
    return positions
