"""Tests for incrementally updating token totals on inserts, deletes and revisions."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from articlemill.llm.token_ledger import (
    DELETE,
    INSERT,
    REVISE,
    TokenLedger,
    count_tokens,
)
from articlemill.runtime.session import settings
from articlemill.runtime.storage import Storage
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, sort_rows, collect_sorted_tuples

CHANGE_SCHEMA = "change string, doc_id long, tokenizer string, source string, lang string, n_tokens long"
TOTAL_COLUMNS = ("tokenizer", "source", "lang", "n_docs", "n_tokens")


@pytest.fixture
def changes(spark):
    return lambda *rows: spark.createDataFrame(list(rows), CHANGE_SCHEMA).withColumn(
        "n_docs", lit("x")
    )


def recount(active_rows) -> list[tuple]:
    doc_counts, token_counts = Counter(), Counter()
    for _, *group, n_tokens in active_rows:
        doc_counts[tuple(group)] += 1
        token_counts[tuple(group)] += n_tokens or 0
    return sort_rows(
        (*group, doc_counts[group], token_counts[group]) for group in doc_counts
    )


def test_totals_match_full_recount_after_each_batch(spark, tmp_path, changes):
    rng, active_rows = random.Random(0), []
    change_types = [INSERT, INSERT, REVISE, DELETE]
    doc_ids = [None, *range(12)]
    choices = (
        change_types,
        doc_ids,
        ["v1", "v2"],
        ["web", "books", None],
        ["en", None],
        [None, 0, 7, 1 << 40],
    )
    for batch in range(5):
        rows = [tuple(map(rng.choice, choices)) for _ in range(30)] * 2
        ledger = TokenLedger(spark, str(tmp_path), max_journal_folders=2)
        assert ledger.apply(f"day {batch}", changes(*rows))
        retracted_keys = {row[1:3] for row in rows if row[0] != INSERT}
        active_rows = [row for row in active_rows if row[:2] not in retracted_keys]
        active_rows += [row[1:] for row in rows if row[0] != DELETE]
        assert collect_sorted_tuples(ledger.totals(), *TOTAL_COLUMNS) == recount(
            active_rows
        )


def test_batch_is_applied_exactly_once_despite_failures_and_retries(
    spark, tmp_path, changes
):
    ledger = TokenLedger(spark, str(tmp_path))
    first_batch = changes((INSERT, 1, "v", "web", "en", 5))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Storage, "publish", lambda *_: 1 / 0)
        ledger.apply("first", first_batch)
    with pytest.raises(Exception, match="unknown change"):
        ledger.apply("first", changes(("update", 1, "v", "web", "en", 5)))
    assert ledger.totals().collect() == []
    assert ledger.apply("first", first_batch) and ledger.apply("nothing", changes())
    assert not ledger.apply("first", first_batch)
    assert ledger.batches() == ["first", "nothing"]
    assert collect_sorted_tuples(ledger.totals(), *TOTAL_COLUMNS) == [
        ("v", "web", "en", 1, 5)
    ]


def test_stale_writer_does_not_overwrite_concurrent_commit(
    spark, tmp_path, changes, monkeypatch
):
    slow_writer = TokenLedger(spark, str(tmp_path))
    fast_writer = TokenLedger(spark, str(tmp_path))
    stale_state = slow_writer._state()
    fast_writer.apply("fast", changes((INSERT, 1, "v", "web", "en", 5)))
    monkeypatch.setattr(slow_writer, "_state", lambda: stale_state)
    with pytest.raises(Exception, match="already exists"):
        slow_writer.apply("slow", changes((INSERT, 2, "v", "web", "en", 6)))
    assert fast_writer.batches() == ["fast"]


def test_journal_aggregates_hot_key_and_skips_unchanged_counts(
    spark, tmp_path, changes
):
    ledger = TokenLedger(spark, str(tmp_path))
    row = (1, "v", "web", "en", 5)
    ledger.apply(
        "crowd", changes((INSERT, *row), *[(INSERT, None, "v", "web", "en", 2)] * 3000)
    )
    ledger.apply("same again", changes((REVISE, *row)))
    assert spark.read.parquet(*map(str, tmp_path.glob("entries-*"))).count() == 2
    ledger.apply("withdrawn", changes((DELETE, None, "v", None, None, None)))
    assert collect_sorted_tuples(ledger.totals(), *TOTAL_COLUMNS) == [
        ("v", "web", "en", 1, 5)
    ]


def test_insert_only_batch_does_not_read_journal(spark, tmp_path, changes):
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.apply("first", changes((INSERT, 1, "v", "web", "en", 5)))
    for file in tmp_path.glob("entries-*/*.parquet"):
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_text("no Parquet")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        ledger.apply("second", changes((INSERT, 2, "v", "web", "en", 6)))
    assert collect_sorted_tuples(ledger.totals(), *TOTAL_COLUMNS) == [
        ("v", "web", "en", 2, 11)
    ]


def test_rollup_sums_signed_entries_at_every_level(spark, tmp_path):
    schema = "doc_id long, tokenizer string, source string, lang string, n_docs int, n_tokens int"
    entries = [
        (1, "v", "a", "en", 1, 9),
        (1, "v", "a", "en", 0, -2),
        (2, "v", "a", None, 1, 3),
    ]
    ledger = TokenLedger(spark, str(tmp_path))
    ledger.post("signed", spark.createDataFrame(entries, schema))
    assert collect_sorted_tuples(
        ledger.rollup(), "level", *TOTAL_COLUMNS[1:]
    ) == sort_rows(
        [
            ("source and lang", "a", "en", 1, 7),
            ("source and lang", "a", None, 1, 3),
            ("source", "a", None, 2, 10),
            ("lang", None, "en", 1, 7),
            ("lang", None, None, 1, 3),
            ("all", None, None, 2, 10),
        ]
    )


def test_count_tokens_handles_edge_case_rows(spark, library_tokenizer):
    rows = [
        *enumerate(corpora.EDGE_CASE_TEXTS),
        *corpora.make_corpus_with_edge_case_ids(),
    ]
    expected = [
        (doc_id, len(library_tokenizer.encode(text or ""))) for doc_id, text in rows
    ]
    docs = make_documents_df(spark, [*rows, (99, " word" * 900_000)]).withColumn(
        "n_tokens", lit("x")
    )
    assert collect_sorted_tuples(count_tokens(docs), "doc_id", "n_tokens") == sort_rows(
        [*expected, (99, 900_000)]
    )
