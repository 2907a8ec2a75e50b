"""Tests comparing the jobs with plain Python reference implementations on realistic data."""

import zlib
from collections import Counter
from hashlib import sha256

from articlemill.llm import jobs
from articlemill.llm.token_ids import pack_ids
from tests.helpers import get_physical_plan, collect_rows
from tests.llm import brute
from tests.llm.corpora import sort_rows, collect_sorted_tuples


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()


def assert_leading_columns(result, expected):
    expected = sort_rows(expected)
    assert (
        collect_sorted_tuples(result, *result.columns[: len(expected[0])]) == expected
    )


def test_secret_scan(spark, sample_root, sample_documents):
    expected = []
    for doc_id, text in sample_documents:
        findings = brute.find_standalone_secrets(text)
        counts = Counter(kind for kind, _, _ in findings)
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        expected.append(
            (doc_id, counts["assign"], counts["access"], counts["hex"], digest(spans))
        )
    assert any(row[1] for row in expected)
    assert_leading_columns(jobs.secret_scan(spark, sample_root), expected)


def test_substring_dedup(spark, sample_root, sample_documents):
    reference = brute.without_repeated_windows(sample_documents, 13)
    expected = [(*counts, digest(kept_text)) for *counts, _, kept_text in reference]
    assert_leading_columns(jobs.substring_dedup(spark, sample_root), expected)


def test_suffix_array_dedup(spark, sample_root, sample_documents):
    reference = brute.remove_repeated_substrings(sample_documents, 200)
    expected = [
        (*counts, len(spans), digest(kept_bytes))
        for *counts, spans, kept_bytes in reference
    ]
    assert_leading_columns(jobs.suffix_array_dedup(spark, sample_root), expected)


def test_bpe_round_trip(spark, sample_root, sample_documents, library_tokenizer):
    encoded = (
        (doc_id, text, library_tokenizer.encode(text).ids)
        for doc_id, text in sample_documents
    )
    expected = [
        (doc_id, len(ids), digest(pack_ids(ids)), digest(text))
        for doc_id, text, ids in encoded
    ]
    result = jobs.bpe_round_trip(spark, sample_root)
    assert get_physical_plan(result).count("ArrowEvalPython") == 1
    assert_leading_columns(result, expected)


def test_quality_verdicts(spark, sample_root, sample_documents):
    expected = [
        (doc_id, *brute.text_statistics(text)) for doc_id, text in sample_documents
    ]
    assert_leading_columns(jobs.quality_verdicts(spark, sample_root), expected)


def test_jaccard_classes(spark, sample_root, sample_documents):
    reference = brute.jaccard_classes(sample_documents, 3, 90)
    result = jobs.jaccard_classes(spark, sample_root)
    assert "text" not in get_physical_plan(result)
    assert_leading_columns(
        result, [(doc_id, size, root, links) for doc_id, size, links, root in reference]
    )


def test_packed_pieces(spark, sample_root, sample_documents, library_tokenizer):
    token_ids = {
        doc_id: [*library_tokenizer.encode(text or "").ids, 0]
        for doc_id, text in sample_documents
    }
    pieces = collect_rows(jobs.packed_pieces(spark, sample_root))
    for piece in pieces:
        piece_tokens = token_ids[piece["doc_id"]][piece["start"] :][: piece["length"]]
        assert piece["ids_crc32"] == zlib.crc32(pack_ids(piece_tokens))
    n_tokens = sum(map(len, token_ids.values()))
    sequence_ids = {piece["sequence_id"] for piece in pieces}
    assert (
        sum(piece["length"] for piece in pieces)
        == n_tokens
        > 0.99 * 1024 * len(sequence_ids)
    )
